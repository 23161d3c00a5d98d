"""Live broadcasts: their viewers over time and the chat written during them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import ascii_lower
from chatlens.operators.joins import small_side

# Chat counts for a broadcast until this long after the last snapshot that lists it.
AFTER_MINUTES = 30
_HOUR = 3600


def broadcasts(streams: DataFrame) -> DataFrame:
    """Per broadcast and channel: when it was listed, and its peak and mean viewers.

    A snapshot that lists a broadcast on several pages counts once, with the most viewers.
    """
    listed = (streams.where((F.col("stream_type") == "live") & F.col("stream_id").isNotNull())
              .select("stream_id", ascii_lower("channel_name").alias("channel"), "snapshot_at", "viewers")
              .where(F.col("channel").isNotNull()))
    return (listed.groupBy("stream_id", "channel", "snapshot_at").agg(F.max("viewers").alias("viewers"))
            .groupBy("stream_id", "channel")
            .agg(F.min("snapshot_at").alias("first_seen"), F.max("snapshot_at").alias("last_seen"),
                 F.max("viewers").alias("peak_viewers"), F.avg("viewers").alias("mean_viewers")))


def broadcast_reports(streams: DataFrame, tier_counts: DataFrame, after_minutes: int = AFTER_MINUTES) -> DataFrame:
    """Per broadcast: viewers, messages, chatters and emote uses of each tier.

    ``tier_counts`` has one row per message with its username. Messages meet broadcasts by channel and
    hour, so a busy channel is spread over the hours it was live. Broadcasts of a channel that
    overlap each count the chat they share.
    """
    found = broadcasts(streams)
    end = F.col("last_seen") + F.make_dt_interval(mins=F.lit(after_minutes))
    hours = F.sequence(F.floor(F.unix_seconds("first_seen") / _HOUR), F.floor(F.unix_seconds(end) / _HOUR))
    live = found.select("stream_id", F.col("channel").alias("name"), F.concat(F.lit("#"), "channel").alias("channel"),
                        "first_seen", end.alias("end"), F.explode(hours).alias("hour"))
    said = tier_counts.select("channel", "username", "ts", "free", "paid", F.floor(F.unix_seconds("ts") / _HOUR).alias("hour"))
    chat = (said.join(small_side(live), ["channel", "hour"])
            .where((F.col("ts") >= F.col("first_seen")) & (F.col("ts") < F.col("end")))
            .groupBy("stream_id", "name", "username")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("free").alias("free"), F.sum("paid").alias("paid"))
            .groupBy("stream_id", F.col("name").alias("channel"))
            .agg(F.sum("n").alias("messages"), F.count("username").alias("chatters"),
                 F.sum("free").alias("global_emotes"), F.sum("paid").alias("subscriber_emotes")))
    counts = ["messages", "chatters", "global_emotes", "subscriber_emotes"]
    return (found.join(chat, ["stream_id", "channel"], "left")
            .select("stream_id", "channel", "first_seen", "last_seen", "peak_viewers", "mean_viewers",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))
