"""The channel selection job: keeps the watchlist of the chat listeners, one run after each listing snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.watchlist import most_viewed, watchlist_changes
from chatlens.session import exists, latest_time
from chatlens.sources.listings import normalize_streams, stream_snapshots

SNAPSHOTS = "snapshot_at TIMESTAMP, pages BIGINT, failed_pages BIGINT"
CHANGES = "snapshot_at TIMESTAMP, channel STRING, action STRING"


def _label(t: dt.datetime | None) -> int:
    return 0 if t is None else round(t.timestamp() * 1_000_000)


def _last_snapshot(spark: SparkSession, tables: str) -> dt.datetime | None:
    path = f"{tables}/snapshots"
    return latest_time(spark.read.schema(SNAPSHOTS).parquet(path), "snapshot_at") if exists(spark, path) else None


def refresh_watchlist(spark: SparkSession, pages: DataFrame, tables: str) -> None:
    """Take up the snapshots that landed since the last run.

    ``changes`` gets the channels to join and leave, ``watchlist`` the channels now watched, and
    ``snapshots`` a row per snapshot with its failed pages. The latter is written last: a run that
    ends early is done again from the same start and replaces what it wrote.
    """
    done = _last_snapshot(spark, tables)
    if done is not None:
        pages = pages.where(F.col("snapshot_at") > F.lit(done))
    new = stream_snapshots(pages)
    latest = latest_time(new, "snapshot_at")
    if latest is None:
        return
    picked, snapshots = most_viewed(normalize_streams(pages)), new
    watched = read_watchlist(spark, tables).select(F.lit(done).cast("timestamp").alias("snapshot_at"), "channel")
    if done is not None:
        # The present watchlist takes part as a complete snapshot.
        picked = picked.unionByName(watched)
        snapshots = new.unionByName(spark.range(1).select(F.lit(done).alias("snapshot_at"), F.lit(1).alias("pages"),
                                                          F.lit(0).alias("failed_pages")))
    changes = watchlist_changes(picked, snapshots)
    if done is not None:
        changes = changes.where(F.col("snapshot_at") > F.lit(done))
    path = f"{tables}/changes/after={_label(done)}"
    changes.write.mode("overwrite").parquet(path)
    steps = spark.read.schema(CHANGES).parquet(path).unionByName(watched.withColumn("action", F.lit("join")))
    (steps.groupBy("channel").agg(F.max_by("action", "snapshot_at").alias("action")).where(F.col("action") == "join")
     .select("channel").write.mode("overwrite").parquet(f"{tables}/watchlist/as_of={_label(latest)}"))
    new.write.mode("append").parquet(f"{tables}/snapshots")


def read_watchlist(spark: SparkSession, tables: str) -> DataFrame:
    """The channels to listen to after the last snapshot taken up."""
    done = _last_snapshot(spark, tables)
    if done is None:
        return spark.createDataFrame([], "channel STRING")
    return spark.read.schema("channel STRING").parquet(f"{tables}/watchlist/as_of={_label(done)}")


def read_changes(spark: SparkSession, tables: str) -> DataFrame:
    """All joins and leaves so far."""
    if not exists(spark, f"{tables}/changes"):
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(f"{tables}/changes").select("snapshot_at", "channel", "action")
