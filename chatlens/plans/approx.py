"""Entry points of the approximate summaries and the usage forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import sketches
from chatlens.operators.forecast import FORECAST_SCHEMA, forecast_channels
from chatlens.operators.matching import DEFAULT_TOPIC
from chatlens.plans.context import ChatData
from chatlens.operators.reports import topic_totals


def approx_trending_topics(spark: SparkSession, data_dir: str, phi: float = 0.01,
                           topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Topic tokens holding at least a phi share of all topic-token uses."""
    data = ChatData(spark, data_dir)
    counts = topic_totals(data.rollup("topic_counts"))
    return sketches.heavy_hitters(counts, ["emote_name"], "count", phi)


def approx_emote_leaderboard(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Emotes holding at least a phi share of their tier's uses, across all channels."""
    data = ChatData(spark, data_dir)
    counts = (data.rollup("emote_counts").groupBy("emote_name", "is_free")
              .agg(F.sum("count").alias("count")))
    return sketches.heavy_hitters(counts, ["emote_name", "is_free"], "count", phi, tier_col="is_free")


def approx_channel_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct chatters per channel and UTC hour."""
    return sketches.approx_chatters(ChatData(spark, data_dir).messages("channel", "username", "ts"))


def approx_window_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: approximate median, p90 and p99 of per-window emote totals."""
    return sketches.window_quantiles(ChatData(spark, data_dir).rollup("channel_counts"))


def emote_usage_forecast(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                         min_uses: int = 100, history_minutes: int = 60, steps: int = 5) -> DataFrame:
    """Free and paid use forecasts for the next windows of every large channel.

    A channel is large if it used at least ``min_uses`` emotes within the history.
    """
    data = ChatData(spark, data_dir)
    as_of = as_of or data.latest_window()
    if as_of is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    start = as_of - dt.timedelta(minutes=history_minutes)
    counts = data.rollup("channel_counts", start, as_of)
    large = (counts.groupBy("channel").agg(F.sum("total_emotes").alias("t"))
             .where(F.col("t") >= min_uses))
    return forecast_channels(counts, large, as_of, history_minutes, steps)
