"""Entry points of the reports on chatters, audiences, emote owners and video highlights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import audience as a
from chatlens.operators import moves, recommendations, subscriptions
from chatlens.operators.audits import dedupe_content
from chatlens.plans.context import ChatData
from chatlens.session import run_folder


def chatter_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chatter: messages, channels, emote uses and favourite emotes."""
    data = ChatData(spark, data_dir)
    return a.chatter_emotes(data.messages(), data.dictionary())


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels that share chatters, to plan joint promotions."""
    return a.audience_overlap(ChatData(spark, data_dir).messages("channel", "username"))


def paid_emote_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each channel's paid emotes travel beyond its own chat."""
    data = ChatData(spark, data_dir)
    return a.paid_emote_reach(data.messages(), data.dictionary(), data.table("channel_emote_sets"))


def emote_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each dictionary emote first appeared in live chat."""
    data = ChatData(spark, data_dir)
    return a.emote_first_seen(data.dictionary(), data.rollup("emote_counts"))


def video_highlights(spark: SparkSession, data_dir: str, k: int = a.DEFAULT_HIGHLIGHTS) -> DataFrame:
    """The moments of each archived video when most chatters reacted, to pick clips."""
    data = ChatData(spark, data_dir)
    return a.video_highlights(data.archive(), data.dictionary(), k)


def audience_flow(spark: SparkSession, data_dir: str, gap_minutes: int = moves.DEFAULT_GAP_MINUTES) -> DataFrame:
    """Where chatters go when they leave a channel, to plan raids and broadcast times; sender retries count once."""
    return moves.audience_flow(dedupe_content(ChatData(spark, data_dir).messages()), gap_minutes)


def inferred_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who subscribes to which channel, judged by the paid emotes they use, to estimate subscription income."""
    data = ChatData(spark, data_dir)
    path = run_folder(data.spark, "telling_codes")
    subscriptions.telling_codes(data.valid_codes(), data.global_catalog(), data.table("channel_emote_sets")).write.parquet(path)
    return subscriptions.inferred_subscriptions(data.messages("username", "message", "ts"), spark.read.parquet(path))


def emote_recommendations(spark: SparkSession, data_dir: str, k: int = recommendations.DEFAULT_K) -> DataFrame:
    """For each chatter of archived chat, the paid emotes to advertise: unused so far, but probably liked."""
    data = ChatData(spark, data_dir)
    path = run_folder(data.spark, "emote_recommendations")
    recommendations.paid_uses(data.archive(), data.dictionary()).write.parquet(path)
    return recommendations.recommend(spark.read.parquet(path), data.dictionary(), k)
