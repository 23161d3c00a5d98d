"""Leaderboards, timelines and totals served from the stored rollups.

Reports read rollup tables (small next to the chat) and never reach the chat
itself. Everything a dashboard may want to set (lookback, k,
topic, scale, default id) is an argument. Ranking breaks ties by name in binary
order so results are deterministic. Top-k uses ``orderBy().limit()`` (planned
as TakeOrderedAndProject) or a per-group ``row_number`` (WindowGroupLimit).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import IMAGE_URL, channel_name, image_url, scaled_truncate
from chatlens.session import as_utc
from chatlens.operators.joins import small_side

DEFAULT_LOOKBACK_MINUTES = 10
DEFAULT_K = 10
DEFAULT_SERIES = 6
DEFAULT_TOPIC_ID = "1077156"


def in_range(as_of: dt.datetime, lookback_minutes: float, col: str = "window_end") -> Column:
    """as_of - lookback < col <= as_of."""
    as_of = as_utc(as_of)
    start = as_of - dt.timedelta(minutes=lookback_minutes)
    return (F.col(col) > F.lit(start)) & (F.col(col) <= F.lit(as_of))


def lookback_filter(counts: DataFrame, as_of: dt.datetime,
                    lookback_minutes: float = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    return counts.where(in_range(as_of, lookback_minutes))


def channel_tier_filter(emote_counts: DataFrame, channel: str, is_free: bool) -> DataFrame:
    """Rows of one channel (name without '#', compared as a value) and one tier."""
    return emote_counts.where((F.col("channel") == F.lit("#" + channel))
                              & (F.col("is_free") == F.lit(bool(is_free))))


def channel_totals(counts: DataFrame, as_of: dt.datetime,
                   lookback_minutes: float = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    return (lookback_filter(counts, as_of, lookback_minutes)
            .groupBy("channel")
            .agg(F.sum("global_emotes").alias("global_emotes"),
                 F.sum("subscriber_emotes").alias("subscriber_emotes"),
                 F.sum("total_emotes").alias("total_emotes")))


def top_channels(totals: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """First k channels by total uses (ties by name), '#' removed, ranked 1..k."""
    shown = totals.select(channel_name("channel").alias("channel"),
                          "global_emotes", "subscriber_emotes", "total_emotes")
    order = [F.col("total_emotes").desc(), F.col("channel").asc()]
    top = shown.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "channel", "global_emotes", "subscriber_emotes", "total_emotes"))


def emote_totals(emote_counts: DataFrame, channel: str, as_of: dt.datetime,
                 lookback_minutes: float = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    rows = emote_counts.where(F.col("channel") == F.lit("#" + channel))
    return (lookback_filter(rows, as_of, lookback_minutes)
            .groupBy("is_free", "emote_name").agg(F.sum("count").alias("count")))


def attach_emote_ids(rows: DataFrame, dictionary: DataFrame,
                     code_col: str = "emote_name") -> DataFrame:
    """Add the dictionary id of the same code and tier; a miss keeps the row with null."""
    ids = dictionary.select(F.col("code").alias("_code"), F.col("is_free").alias("_tier"), "emote_id")
    cond = (F.col(code_col) == F.col("_code")) & (F.col("is_free") == F.col("_tier"))
    return rows.join(ids, cond, "left").drop("_code", "_tier")


def top_emotes(totals: DataFrame, dictionary: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """First k emotes per tier by uses (ties by name), with their ids."""
    w = Window.partitionBy("is_free").orderBy(F.col("count").desc(), F.col("emote_name").asc())
    ranked = (totals.withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= k))
    return (attach_emote_ids(ranked, dictionary)
            .select("is_free", "rank", "emote_name", "count", "emote_id"))


def emote_boards(emote_counts: DataFrame, dictionary: DataFrame, as_of: dt.datetime,
                 lookback_minutes: float = DEFAULT_LOOKBACK_MINUTES, k: int = DEFAULT_K,
                 url_template: str = IMAGE_URL) -> DataFrame:
    """For every channel, its first k emotes per tier by uses (ties by name), with ids and images."""
    totals = (lookback_filter(emote_counts.where(F.col("channel").startswith("#")), as_of, lookback_minutes)
              .groupBy(channel_name("channel").alias("channel"), "is_free", "emote_name")
              .agg(F.sum("count").alias("count")))
    w = Window.partitionBy("channel", "is_free").orderBy(F.col("count").desc(), F.col("emote_name").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return (attach_emote_ids(ranked, dictionary)
            .select("channel", "is_free", "rank", "emote_name", "count", "emote_id",
                    image_url("emote_id", url_template).alias("image_url")))


def topic_totals(topic_counts: DataFrame) -> DataFrame:
    return topic_counts.groupBy("emote_name").agg(F.sum("count").alias("count"))


def attach_topic_ids(rows: DataFrame, topic_ids: DataFrame,
                     default_id: str = DEFAULT_TOPIC_ID) -> DataFrame:
    """Add the topic file id for emote_name, else ``default_id``."""
    ids = small_side(topic_ids.select(F.col("key").alias("_code"), F.col("value").alias("_id")))
    return (rows.join(ids, F.col("emote_name") == F.col("_code"), "left")
            .withColumn("emote_id", F.coalesce(F.col("_id"), F.lit(default_id)))
            .drop("_code", "_id"))


def _top_names(totals: DataFrame, n: int) -> DataFrame:
    return totals.orderBy(F.col("count").desc(), F.col("emote_name").asc()).limit(n)


def top_topic_emotes(totals: DataFrame, topic_ids: DataFrame, k: int = DEFAULT_K,
                     scale: float = 1.0, default_id: str = DEFAULT_TOPIC_ID) -> DataFrame:
    order = [F.col("count").desc(), F.col("emote_name").asc()]
    top = (_top_names(totals, k)
           .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
           .withColumn("scaled_count", scaled_truncate("count", scale)))
    return (attach_topic_ids(top, topic_ids, default_id)
            .select("rank", "emote_name", "count", "scaled_count", "emote_id"))


def top_topic_series(topic_counts: DataFrame, totals: DataFrame,
                     n: int = DEFAULT_SERIES) -> DataFrame:
    """Every window of the n most used topic tokens (a semi join, no collect)."""
    names = F.broadcast(_top_names(totals, n).select("emote_name"))
    return topic_counts.join(names, "emote_name", "left_semi").select(
        "window_end", "emote_name", "count")


def topic_running_sum(series: DataFrame, scale: float = 1.0) -> DataFrame:
    """Cumulative uses per token in window order, scaled after summing, truncated."""
    w = (Window.partitionBy("emote_name").orderBy("window_end")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return series.select("window_end", "emote_name", "count",
                         scaled_truncate(F.sum("count").over(w), scale).alias("running_sum"))


def channel_timeline(counts: DataFrame, channel: str, as_of: dt.datetime,
                     minutes: int = DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """Stored windows of one channel in (as_of - minutes, as_of], oldest first."""
    rows = counts.where(F.col("channel") == F.lit("#" + channel))
    return (lookback_filter(rows, as_of, minutes)
            .select(F.col("window_end").alias("time"), F.col("global_emotes").alias("free"),
                    F.col("subscriber_emotes").alias("paid"), F.col("total_emotes").alias("total"))
            .orderBy("time"))


def timeline_bounds(timeline: DataFrame) -> DataFrame:
    """One row: time range and value range over the free and paid series."""
    return timeline.agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.min(F.least("free", "paid")).alias("min_value"),
        F.max(F.greatest("free", "paid")).alias("max_value"))
