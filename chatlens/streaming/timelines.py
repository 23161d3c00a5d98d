"""Emote counts per channel at several resolutions, so that charts of a day or a week read few rows.

The windows of the live job's ``channel_counts`` are added up to longer ones, aligned to the Unix epoch
and labelled by their end. After each micro-batch only the windows are added up again that hold a
message of the buckets it touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.reports import channel_timeline
from chatlens.operators.rollups import TIER_SUMS, WINDOW_SECONDS
from chatlens.session import as_utc
from chatlens.sources.sinks import (
    BUCKET, BUCKET_MINUTES, Buckets, buckets_between, read_buckets, stored_schema, with_bucket, write_buckets,
)
from chatlens.streaming.jobs import LIVE_TRIGGER, start_rollups

RESOLUTIONS = (WINDOW_SECONDS, 300, 3600)
# A chart takes the coarsest resolution that still gives it this many points.
LEAST_POINTS = 100
COLUMNS = ["window_end", "channel", *TIER_SUMS]

_UTC, _BUCKET = dt.timezone.utc, dt.timedelta(minutes=BUCKET_MINUTES)


def table_of(tables: str, seconds: int) -> str:
    return f"{tables}/channel_counts" + ("" if seconds == WINDOW_SECONDS else f"_{seconds}")


def longer_windows(counts: DataFrame, seconds: int) -> DataFrame:
    """Sums of channel_counts over the windows of ``seconds`` that their ends fall into."""
    end = F.timestamp_seconds(F.ceil(F.unix_seconds("window_end") / seconds) * seconds)
    return (counts.groupBy(end.alias("end"), "channel").agg(*[F.sum(c).alias(c) for c in TIER_SUMS])
            .select(F.col("end").alias("window_end"), "channel", *TIER_SUMS))


def bucket_start(bucket: tuple[dt.date, int]) -> dt.datetime:
    return dt.datetime.combine(bucket[0], dt.time(), _UTC) + bucket[1] * _BUCKET


def buckets_of_longer(touched: Buckets, seconds: int) -> Buckets:
    """Buckets of the longer windows into which the windows of the buckets ``touched`` fall."""
    found, step = set(), dt.timedelta(seconds=seconds)
    for start in map(bucket_start, touched):
        end = dt.datetime.fromtimestamp(-(-start.timestamp() // seconds) * seconds, _UTC)
        while end - step < start + _BUCKET - dt.timedelta(seconds=WINDOW_SECONDS):
            found |= buckets_between(end, end)
            end += step
    return found


def replace_buckets(rows: DataFrame, buckets: Buckets, path: str) -> None:
    """Replace these buckets of a table by the rows whose windows end in them; other rows are left out."""
    named = rows.sparkSession.createDataFrame(list(buckets), f"{BUCKET[0]} DATE, {BUCKET[1]} INT")
    write_buckets(with_bucket(rows, F.col("window_end")).join(F.broadcast(named), BUCKET, "left_semi"), path)


def add_up(spark: SparkSession, tables: str, touched: Buckets) -> None:
    """Bring the longer windows up to date after a change of some buckets of ``channel_counts``."""
    schema = stored_schema(COLUMNS, BUCKET[1])
    for finer, seconds in zip(RESOLUTIONS, RESOLUTIONS[1:]):
        touched = buckets_of_longer(touched, seconds)
        needed = set().union(*(buckets_between(bucket_start(b) - dt.timedelta(seconds=seconds), bucket_start(b) + _BUCKET)
                               for b in touched))
        rows = longer_windows(read_buckets(spark, table_of(tables, finer), schema, needed), seconds)
        replace_buckets(rows, touched, table_of(tables, seconds))


def start_timelines(spark: SparkSession, source: str | DataFrame, dictionary: DataFrame | str, tables: str,
                    checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Keep ``channel_counts`` current at every resolution."""
    def after(messages: DataFrame) -> None:
        add_up(spark, tables, {tuple(r) for r in messages.select(*BUCKET).distinct().collect()})

    return start_rollups(spark, source, dictionary, tables, checkpoint, trigger, names=("channel_counts",), after=after)


def read_resolutions(spark: SparkSession, tables: str) -> DataFrame:
    """All stored windows: resolution, channel, bucket_end and the counts."""
    parts = [spark.read.schema(stored_schema(COLUMNS)).parquet(table_of(tables, s))
             .select(F.lit(s).alias("resolution"), "channel", F.col("window_end").alias("bucket_end"), *TIER_SUMS)
             for s in RESOLUTIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def resolution(minutes: float) -> int:
    """Seconds of the windows that a chart over so many minutes reads."""
    return max((s for s in RESOLUTIONS if minutes * 60 / s >= LEAST_POINTS), default=WINDOW_SECONDS)


def read_timeline(spark: SparkSession, tables: str, channel: str, as_of: dt.datetime, minutes: int) -> DataFrame:
    """A channel's timeline up to ``as_of`` in windows that suit its length."""
    as_of = as_utc(as_of)
    rows = read_buckets(spark, table_of(tables, resolution(minutes)), stored_schema(COLUMNS, BUCKET[1]),
                        buckets_between(as_of - dt.timedelta(minutes=minutes), as_of))
    return channel_timeline(rows.select(*COLUMNS), channel, as_of, minutes)
