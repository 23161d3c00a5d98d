"""Entry points of the leaderboards and timelines, read from stored rollups.

``as_of`` defaults to the latest stored window, and a per-channel report
defaults to the channel with the most uses in its horizon, so a report run
without parameters shows the most recent activity. ``tables`` names the folder that
a live job or a backfill keeps; without it the rollups are computed from the landed chat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import reports as r
from chatlens.plans.context import ChatData

_EMPTY_COUNTS = "window_end TIMESTAMP, channel STRING, global_emotes BIGINT, subscriber_emotes BIGINT, total_emotes BIGINT"


def _as_of(data: ChatData, as_of: dt.datetime | None) -> dt.datetime | None:
    return as_of if as_of is not None else data.latest_window()


def _range(data: ChatData, name: str, as_of, minutes) -> DataFrame:
    return data.rollup(name, as_of - dt.timedelta(minutes=minutes), as_of)


def lookback_filter(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                    lookback_minutes: float = r.DEFAULT_LOOKBACK_MINUTES,
                    tables: str | None = None) -> DataFrame:
    """Stored per-channel windows in (as_of - lookback, as_of]."""
    data = ChatData(spark, data_dir, tables)
    as_of = _as_of(data, as_of)
    if as_of is None:
        return spark.createDataFrame([], _EMPTY_COUNTS)
    return r.lookback_filter(_range(data, "channel_counts", as_of, lookback_minutes), as_of,
                             lookback_minutes)


def channel_tier_filter(spark: SparkSession, data_dir: str, channel: str | None = None,
                        is_free: bool = True,
                        tables: str | None = None) -> DataFrame:
    """Stored per-window emote rows of one channel and one tier."""
    data = ChatData(spark, data_dir, tables)
    if channel is None:
        as_of = data.latest_window()
        channel = data.leading_channel(as_of, r.DEFAULT_LOOKBACK_MINUTES) if as_of else ""
    return r.channel_tier_filter(data.rollup("emote_counts"), channel or "", is_free)


def channel_totals(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                   lookback_minutes: float = r.DEFAULT_LOOKBACK_MINUTES,
                   tables: str | None = None) -> DataFrame:
    """Free, paid and total uses per channel over the lookback."""
    data = ChatData(spark, data_dir, tables)
    as_of = _as_of(data, as_of)
    if as_of is None:
        return spark.createDataFrame([], "channel STRING, global_emotes BIGINT, subscriber_emotes BIGINT, total_emotes BIGINT")
    return r.channel_totals(_range(data, "channel_counts", as_of, lookback_minutes), as_of,
                            lookback_minutes)


def top_channels(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                 lookback_minutes: float = r.DEFAULT_LOOKBACK_MINUTES, k: int = r.DEFAULT_K,
                 tables: str | None = None) -> DataFrame:
    """The k channels using the most emotes over the lookback, split free/paid."""
    return r.top_channels(channel_totals(spark, data_dir, as_of, lookback_minutes, tables), k)


def _channel_and_as_of(data: ChatData, channel, as_of, minutes):
    as_of = _as_of(data, as_of)
    if channel is None and as_of is not None:
        channel = data.leading_channel(as_of, minutes)
    return channel, as_of


def emote_totals(spark: SparkSession, data_dir: str, channel: str | None = None,
                 as_of: dt.datetime | None = None,
                 lookback_minutes: float = r.DEFAULT_LOOKBACK_MINUTES,
                 tables: str | None = None) -> DataFrame:
    """Per-emote uses in one channel over the lookback, per tier."""
    data = ChatData(spark, data_dir, tables)
    channel, as_of = _channel_and_as_of(data, channel, as_of, lookback_minutes)
    if as_of is None or channel is None:
        return spark.createDataFrame([], "is_free BOOLEAN, emote_name STRING, count BIGINT")
    return r.emote_totals(_range(data, "emote_counts", as_of, lookback_minutes), channel, as_of,
                          lookback_minutes)


def top_emotes(spark: SparkSession, data_dir: str, channel: str | None = None,
               as_of: dt.datetime | None = None,
               lookback_minutes: float = r.DEFAULT_LOOKBACK_MINUTES, k: int = r.DEFAULT_K,
               tables: str | None = None) -> DataFrame:
    """For one channel: the k most used free and paid emotes, with ids."""
    data = ChatData(spark, data_dir, tables)
    totals = emote_totals(spark, data_dir, channel, as_of, lookback_minutes, tables)
    return r.top_emotes(totals, data.dictionary(), k)


def attach_emote_ids(spark: SparkSession, data_dir: str,
                     tables: str | None = None) -> DataFrame:
    """Per-window emote counts with the id from the same tier."""
    data = ChatData(spark, data_dir, tables)
    return r.attach_emote_ids(data.rollup("emote_counts"), data.dictionary())


def topic_totals(spark: SparkSession, data_dir: str,
                 tables: str | None = None) -> DataFrame:
    """All-time uses of each topic token."""
    return r.topic_totals(ChatData(spark, data_dir, tables).rollup("topic_counts"))


def attach_topic_ids(spark: SparkSession, data_dir: str,
                     default_id: str = r.DEFAULT_TOPIC_ID,
                     tables: str | None = None) -> DataFrame:
    """Topic token totals with their id from the topic file, or the default id."""
    data = ChatData(spark, data_dir, tables)
    return r.attach_topic_ids(r.topic_totals(data.rollup("topic_counts")), data.topic_ids(),
                              default_id).select("emote_name", "count", "emote_id")


def top_topic_emotes(spark: SparkSession, data_dir: str, k: int = r.DEFAULT_K, scale: float = 1.0,
                     default_id: str = r.DEFAULT_TOPIC_ID,
                     tables: str | None = None) -> DataFrame:
    """The k most used topic tokens, with scaled display counts and ids."""
    data = ChatData(spark, data_dir, tables)
    return r.top_topic_emotes(r.topic_totals(data.rollup("topic_counts")), data.topic_ids(), k,
                              scale, default_id)


def top_topic_series(spark: SparkSession, data_dir: str, n: int = r.DEFAULT_SERIES,
                     tables: str | None = None) -> DataFrame:
    """All windows of the n most used topic tokens."""
    data = ChatData(spark, data_dir, tables)
    counts = data.rollup("topic_counts")
    return r.top_topic_series(counts, r.topic_totals(counts), n)


def topic_running_sum(spark: SparkSession, data_dir: str, n: int = r.DEFAULT_SERIES,
                      scale: float = 1.0,
                      tables: str | None = None) -> DataFrame:
    """Cumulative scaled uses per top topic token over time."""
    return r.topic_running_sum(top_topic_series(spark, data_dir, n, tables), scale)


def channel_timeline(spark: SparkSession, data_dir: str, channel: str | None = None,
                     minutes: int = r.DEFAULT_LOOKBACK_MINUTES,
                     as_of: dt.datetime | None = None,
                     tables: str | None = None) -> DataFrame:
    """One channel's free, paid and total uses per window over a recent horizon."""
    data = ChatData(spark, data_dir, tables)
    channel, as_of = _channel_and_as_of(data, channel, as_of, minutes)
    if as_of is None or channel is None:
        return spark.createDataFrame([], "time TIMESTAMP, free BIGINT, paid BIGINT, total BIGINT")
    return r.channel_timeline(_range(data, "channel_counts", as_of, minutes), channel, as_of, minutes)


def timeline_bounds(spark: SparkSession, data_dir: str, channel: str | None = None,
                    minutes: int = r.DEFAULT_LOOKBACK_MINUTES,
                    as_of: dt.datetime | None = None,
                    tables: str | None = None) -> DataFrame:
    """Axis bounds of a channel timeline; one row, nulls when empty."""
    return r.timeline_bounds(channel_timeline(spark, data_dir, channel, minutes, as_of, tables))


def rollup_scan(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                end: dt.datetime | None = None, channel: str | None = None,
                tables: str | None = None) -> DataFrame:
    """Stored per-channel rollup rows with start < window_end <= end, optionally one channel.

    Reads only the date partitions overlapping the range. Without a range the
    whole table is returned.
    """
    df = ChatData(spark, data_dir, tables).rollup("channel_counts", start, end)
    if channel is not None:
        df = df.where(F.col("channel") == F.lit(channel))
    return df
