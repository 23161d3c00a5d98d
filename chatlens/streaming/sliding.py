"""Counts per channel over windows that overlap, kept current while chat streams in.

The live job's 12-second counts serve as panes. In a running sum over time, a pane is added where the
first window that holds it ends and taken off where the last one is over, so a pane is handled twice,
however many windows it is in. After each micro-batch only those windows are computed again that reach
into the buckets it touched; late messages count like all others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators.rollups import TIER_SUMS, WINDOW_SECONDS
from chatlens.session import exists
from chatlens.sources.sinks import (
    BUCKET, BUCKET_MINUTES, ROLLUP_COLUMNS, buckets_between, read_buckets, read_stored, stored_schema, with_bucket, write_buckets,
)
from chatlens.streaming.jobs import LIVE_TRIGGER, start_rollups
from chatlens.streaming.timelines import bucket_start, replace_buckets

COLUMNS = ROLLUP_COLUMNS["channel_counts"]


def table_of(tables: str, length_seconds: int, slide_seconds: int) -> str:
    return f"{tables}/sliding_{length_seconds}_{slide_seconds}"


def running_windows(panes: DataFrame, length_seconds: int, slide_seconds: int) -> DataFrame:
    """Sums of channel_counts over windows [k*slide, k*slide + length), those with only zeros included."""
    enters = F.ceil(F.unix_seconds("window_end") / slide_seconds) * slide_seconds
    held = ["panes", *TIER_SUMS]
    entering = panes.select("channel", enters.alias("at"), F.lit(1).alias("panes"), *TIER_SUMS)
    leaving = entering.select("channel", (F.col("at") + length_seconds).alias("at"), *[(-F.col(c)).alias(c) for c in held])
    changes = entering.unionByName(leaving).groupBy("channel", "at").agg(*[F.sum(c).alias(c) for c in held])
    by_time = Window.partitionBy("channel").orderBy("at")
    sums = changes.select("channel", "at", F.lead("at").over(by_time).alias("until"),
                          *[F.sum(c).over(by_time).alias(c) for c in held]).where("panes > 0")
    # Between two changes every window has the same sums.
    end = F.explode(F.sequence("at", F.col("until") - slide_seconds, F.lit(slide_seconds).cast("bigint")))
    return sums.withColumn("end", end).select(F.timestamp_seconds("end").alias("window_end"), "channel", *TIER_SUMS)


def start_sliding(spark: SparkSession, source: str | DataFrame, dictionary: DataFrame | str, tables: str, checkpoint: str,
                  length_seconds: int = 60, slide_seconds: int = WINDOW_SECONDS, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Keep ``channel_counts`` and the sliding windows made from it current.

    The slide must be a multiple of 12 seconds and divide the length. Tables that another job has filled
    are taken over: their windows are all computed after the first micro-batch.
    """
    if slide_seconds % WINDOW_SECONDS or length_seconds % slide_seconds:
        raise ValueError(f"slide must be a multiple of {WINDOW_SECONDS} seconds and divide window length")
    counts, path = f"{tables}/channel_counts", table_of(tables, length_seconds, slide_seconds)
    length, bucket = dt.timedelta(seconds=length_seconds), dt.timedelta(minutes=BUCKET_MINUTES)

    def after(messages: DataFrame) -> None:
        if not exists(spark, f"{path}-filled"):
            rows = running_windows(read_stored(spark, counts, COLUMNS), length_seconds, slide_seconds)
            write_buckets(with_bucket(rows, F.col("window_end")), path)
            spark.range(1).write.mode("overwrite").parquet(f"{path}-filled")
            return
        starts = [bucket_start(tuple(r)) for r in messages.select(*BUCKET).distinct().collect()]
        changed = set().union(*(buckets_between(s, s + bucket + length) for s in starts))
        needed = set().union(*(buckets_between(s - length, s) for s in map(bucket_start, changed)))
        panes = read_buckets(spark, counts, stored_schema(COLUMNS, BUCKET[1]), needed)
        replace_buckets(running_windows(panes, length_seconds, slide_seconds), changed, path)

    return start_rollups(spark, source, dictionary, tables, checkpoint, trigger, names=("channel_counts",), after=after)


def read_sliding(spark: SparkSession, tables: str, length_seconds: int = 60, slide_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The stored windows with their start."""
    start = F.col("window_end") - F.make_dt_interval(secs=F.lit(length_seconds))
    return (read_stored(spark, table_of(tables, length_seconds, slide_seconds), COLUMNS)
            .select(start.alias("window_start"), *COLUMNS))
