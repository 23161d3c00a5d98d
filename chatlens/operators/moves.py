"""Moves of chatters from one channel to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GAP_MINUTES = 30
# A chatter's messages are put in order within spans of this length, so that no task sorts all of a bot's messages.
SPAN_SECONDS = 600
ORDER = ["ts", "received_at", "topic_partition", "topic_offset"]


def audience_flow(messages: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per two channels: how often chatters went from one to the other, and how many chatters did.

    A move is a message and the same chatter's next one in another channel, at most ``gap_minutes``
    later. Messages are compared with the next one of their span of time; a span's last message is
    compared with the first one of the chatter's next span. Messages without a username are left out.
    """
    named = (messages.where(F.col("username").isNotNull())
             .select("username", F.floor(F.unix_seconds("ts") / SPAN_SECONDS).alias("span"), F.struct(*ORDER, "channel").alias("said")))

    def moves(pairs: DataFrame, first: str, second: Column) -> DataFrame:
        gap = F.make_dt_interval(mins=F.lit(gap_minutes))
        return (pairs.select("username", F.col(first).alias("a"), second.alias("b"))
                .where((F.col("a.channel") != F.col("b.channel")) & (F.col("b.ts") - F.col("a.ts") <= gap))
                .select("username", F.col("a.channel").alias("from_channel"), F.col("b.channel").alias("to_channel")))

    within = moves(named, "said", F.lead("said").over(Window.partitionBy("username", "span").orderBy("said")))
    spans = named.groupBy("username", "span").agg(F.min("said").alias("first"), F.max("said").alias("last"))
    between = moves(spans, "last", F.lead("first").over(Window.partitionBy("username").orderBy("span")))
    return (within.unionByName(between)
            .groupBy("from_channel", "to_channel", "username").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_channel", "to_channel").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("chatters")))
