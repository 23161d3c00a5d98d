"""Reading, materialising and batching shared by the training-data operations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.session import run_folder

# Rows handed to numpy at once inside a task; bounds its memory with long texts.
SLICE_ROWS = 256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared folder and read it back.

    Cuts the lineage, so later jobs survive a lost executor without computing ``df`` again.
    The table stays under ``<spark.checkpoint.dir>/chatlens/<job>/``.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(name: str) -> Column:
    """A column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def in_fold(modulus: int, remainder: int, doc_id: str = "doc_id") -> Column:
    """Whether the CRC-32 of the id written as text has this remainder (false without an id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % modulus == remainder, F.lit(False))


def id_share(share: float, doc_id: str = "doc_id") -> Column:
    """A repeatable pseudo-random choice of about ``share`` of all ids."""
    buckets = 1 << 30
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(doc_id)), F.lit(buckets)) < math.ceil(share * buckets)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
