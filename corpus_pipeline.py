"""Prepare a training corpus: from raw documents to packed sequences of tokens.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run`` writes to the
shared folder and reads again for the next stage. All stages but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import langid, linededup, mixing, neardup, packing
from chatlens.llm.common import materialize, quoted, table


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language is found: noise, and null, blank and letterless texts."""
    languages, network = langid.learn_languages(docs)
    return langid.in_a_language(docs, languages, network)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    return (linededup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Documents are told apart by id and text, so different texts under one id, or under none, each
    count; rows equal in both stay once.
    """
    row = F.struct(*map(quoted, docs.columns)).alias("row")
    rows = docs.select(row, F.xxhash64("doc_id", "text").alias("doc_id"), F.xxhash64("text", "doc_id").alias("other"))
    kept = neardup.near_duplicates(rows.select("doc_id", "row.text")).where("kept").select("doc_id")
    return rows.join(kept.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "other"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources so that these weigh more; no document is lost."""
    return mixing.mix_sources(docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("languages", keep_languages),
    ("lines", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
