"""Which channels the chat listeners join and leave after each listing snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import ascii_lower

MOST_CHANNELS = 500


def most_viewed(streams: DataFrame, limit: int = MOST_CHANNELS) -> DataFrame:
    """The most-viewed live channels of every snapshot, names normalised: (snapshot_at, channel)."""
    names = (streams.where(F.col("stream_type") == "live")
             .select("snapshot_at", ascii_lower("channel_name").alias("channel"), "viewers")
             .where(F.col("channel").isNotNull())
             .groupBy("snapshot_at", "channel").agg(F.max("viewers").alias("viewers")))
    best = Window.partitionBy("snapshot_at").orderBy(F.desc("viewers"), "channel")
    return names.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit).select("snapshot_at", "channel")


def watchlist_changes(picked: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Channels to join and to leave: (snapshot_at, channel, action), only where something changes.

    ``picked`` has the channels chosen for each snapshot, ``snapshots`` one row for each with its number
    of ``failed_pages``. A chosen channel stays until the next complete snapshot, as it may have been on
    a page that failed. Stays that touch are one.
    """
    # One row per snapshot, so a single task can order them.
    later = Window.orderBy("snapshot_at").rowsBetween(1, Window.unboundedFollowing)
    complete = F.when(F.col("failed_pages") == 0, F.col("snapshot_at"))
    ends = snapshots.select("snapshot_at", F.min(complete).over(later).alias("until"))
    own = Window.partitionBy("channel").orderBy("snapshot_at")
    stays = picked.join(ends, "snapshot_at").select(
        "channel", "snapshot_at", "until", F.lag("snapshot_at").over(own).alias("before"),
        F.lag("until").over(own).alias("held"), F.lead("snapshot_at").over(own).alias("next"))
    join = F.col("before").isNull() | (F.col("held") < F.col("snapshot_at"))
    leave = F.col("until").isNotNull() & (F.col("next").isNull() | (F.col("next") > F.col("until")))
    events = F.array(F.when(join, F.struct(F.col("snapshot_at").alias("at"), F.lit("join").alias("action"))),
                     F.when(leave, F.struct(F.col("until").alias("at"), F.lit("leave").alias("action"))))
    return (stays.select("channel", F.explode(F.array_compact(events)).alias("e"))
            .select(F.col("e.at").alias("snapshot_at"), "channel", "e.action"))
