"""A bounded sample of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.common import id_share


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """text and label of about ``most`` labelled documents at most, chosen by a hash of the id.

    The chosen ids, a few bytes each, are broadcast; their number doesn't grow beyond ``most``.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(id_share(share)).select("doc_id", F.col(label).cast("int").alias("label"))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
