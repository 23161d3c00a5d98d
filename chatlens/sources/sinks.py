"""Rollup tables on plain parquet: date-partitioned writes, pruned reads, upserts.

Rollup tables are partitioned by ``date``, the UTC date of ``window_end``.
Writes replace only the dates present in the written rows (dynamic partition
overwrite), so a rerun is idempotent and other dates stay untouched. Live tables are
also partitioned by parts of the day, so that a micro-batch rewrites little.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatlens.session import as_utc, exists, latest_time

DATE_COL = "date"

# Columns and keys of the three rollup tables.
ROLLUP_KEYS = {
    "channel_counts": ["channel", "window_end"],
    "emote_counts": ["window_end", "channel", "emote_name", "is_free"],
    "topic_counts": ["window_end", "emote_name"],
}
ROLLUP_COLUMNS = {
    "channel_counts": ["window_end", "channel", "global_emotes", "subscriber_emotes", "total_emotes"],
    "emote_counts": ["window_end", "channel", "emote_name", "is_free", "count"],
    "topic_counts": ["window_end", "emote_name", "count"],
}

TYPES = {"window_end": "TIMESTAMP", "channel": "STRING", "emote_name": "STRING", "is_free": "BOOLEAN",
         DATE_COL: "DATE", "bucket": "INT", "code": "STRING", "hour": "TIMESTAMP", "kind": "STRING", "username": "STRING"}


def stored_schema(columns: list[str], *more: str) -> StructType:
    """Schema of a stored rollup with its date."""
    return StructType.fromDDL(", ".join(f"{c} {TYPES.get(c, 'BIGINT')}" for c in [*columns, DATE_COL, *more]))


def read_stored(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """A stored rollup with its date; one without rows yet is read as empty."""
    return spark.read.schema(stored_schema(columns)).parquet(path)


def with_date(df: DataFrame, ts_col: str = "window_end") -> DataFrame:
    return df.withColumn(DATE_COL, F.to_date(F.col(ts_col)))


def write_by_date(df: DataFrame, path: str, ts_col: str = "window_end") -> None:
    """Replace the date partitions present in ``df`` (created if absent).

    Rows are gathered by date, but a large date is split over several tasks and files.
    """
    (with_date(df, ts_col).hint("rebalance", DATE_COL).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(DATE_COL).parquet(path))


def read_by_date(spark: SparkSession, path: str, columns: list[str],
                 start: dt.datetime | None = None, end: dt.datetime | None = None,
                 ts_col: str = "window_end") -> DataFrame:
    """Read a date-partitioned table with start < ts <= end (times without a zone are UTC).

    The date predicate is added explicitly: Spark cannot derive a partition
    filter from a predicate on ``window_end``, and without it every date is
    listed and scanned.
    """
    df = read_stored(spark, path, columns)
    if start is not None:
        start = as_utc(start)
        df = df.where((F.col(DATE_COL) >= F.lit(start.date())) & (F.col(ts_col) > F.lit(start)))
    if end is not None:
        end = as_utc(end)
        df = df.where((F.col(DATE_COL) <= F.lit(end.date())) & (F.col(ts_col) <= F.lit(end)))
    return df.select(*columns)


def latest_window(stored: DataFrame) -> dt.datetime | None:
    """The latest window_end of a stored rollup; times are read from its last date only."""
    last = stored.agg(F.max(DATE_COL)).first()[0]
    return latest_time(stored.where(F.col(DATE_COL) == F.lit(last)), "window_end")


# Parts of a day in which live tables are rewritten.
BUCKET_MINUTES = 10
BUCKET = [DATE_COL, "bucket"]


def with_bucket(df: DataFrame, time: Column) -> DataFrame:
    """Add the UTC date and the part of the day that ``time`` falls into."""
    part = F.floor((F.hour(time) * 60 + F.minute(time)) / BUCKET_MINUTES).cast("int")
    return df.withColumns({DATE_COL: F.to_date(time), "bucket": part})


def write_buckets(df: DataFrame, path: str) -> None:
    """Replace the buckets present in ``df``, which has the columns of ``BUCKET``."""
    (df.hint("rebalance", *BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*BUCKET).parquet(path))


# Buckets with more files than this on average are merged.
MOST_FILES = 16

Buckets = set[tuple[dt.date | None, int | None]]


def buckets_between(start: dt.datetime, end: dt.datetime) -> Buckets:
    """The buckets that hold times from ``start`` to ``end`` (UTC)."""
    start, end, step = as_utc(start), as_utc(end), dt.timedelta(minutes=BUCKET_MINUTES)
    times = (start + i * step for i in range(int((end - start) / step) + 1))
    return {(t.date(), (t.hour * 60 + t.minute) // BUCKET_MINUTES) for t in (*times, end)}


def read_buckets(spark: SparkSession, path: str, schema: StructType, buckets: Buckets) -> DataFrame:
    """Some buckets of a stored table, addressed by their folders; others are neither listed nor read."""
    def name(value) -> str:
        return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)

    by_date: dict[dt.date | None, list[str]] = {}
    for date, part in buckets:
        by_date.setdefault(date, []).append(name(part))
    folders = [f"{path}/{DATE_COL}={name(date)}/{BUCKET[1]}={{{','.join(sorted(parts))}}}"
               for date, parts in by_date.items()]
    folders = [f for f in folders if exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def merge_files(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Rewrite buckets of the table ``path``, given whole as ``rows``, with few files.

    The rows are first copied beside the table. If the job ends while a bucket is replaced,
    ``restore_merged`` puts back what is missing.
    """
    copy = f"{path}-merging"
    rows.dropDuplicates(keys).write.mode("overwrite").parquet(copy)
    write_buckets(rows.sparkSession.read.schema(rows.schema).parquet(copy), path)


def restore_merged(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Put back rows that an interrupted ``merge_files`` left out of the table ``path``."""
    if exists(spark, f"{path}-merging"):
        _append_new(spark.read.parquet(f"{path}-merging"), path, keys)


def _append_new(rows: DataFrame, path: str, keys: list[str]) -> Buckets:
    """Append the rows whose keys their buckets don't have yet; the buckets of all rows."""
    buckets = {tuple(r) for r in rows.select(*BUCKET).distinct().collect()}
    stored = read_buckets(rows.sparkSession, path, rows.schema, buckets)
    same = reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in [*BUCKET, *keys]])
    (rows.alias("n").join(stored.select(*BUCKET, *keys).alias("s"), same, "left_anti").hint("rebalance", *BUCKET)
     .write.mode("append").partitionBy(*BUCKET).parquet(path))
    return buckets


def land_new(rows: DataFrame, time: Column, keys: list[str], path: str) -> DataFrame:
    """Store a micro-batch's rows whose keys aren't stored yet; return all rows of the buckets touched.

    Copies of a row have the same time and so the same bucket, hence only the buckets touched are
    listed and read; the driver holds their names. Rows are only ever added, so neither a batch that
    runs again nor another job with its own checkpoint loses or doubles any. One job at a time may
    write a table. The buckets touched are merged when they have many files.
    """
    rows = with_bucket(rows.dropDuplicates(keys), time)
    buckets = _append_new(rows, path, keys)
    landed = read_buckets(rows.sparkSession, path, rows.schema, buckets)
    if len(landed.inputFiles()) > MOST_FILES * len(buckets):
        merge_files(landed, path, keys)
        landed = read_buckets(rows.sparkSession, path, rows.schema, buckets)
    return landed


def write_quarantine(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
