"""Entry points of the matching and window rollups (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import audits, rollups
from chatlens.operators import matching as m
from chatlens.plans.context import ChatData


def free_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that are free emotes."""
    data = ChatData(spark, data_dir)
    return m.occurrences(m.tokens(data.spoken()), data.dictionary(), True)


def paid_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that are paid emotes."""
    data = ChatData(spark, data_dir)
    return m.occurrences(m.tokens(data.spoken()), data.dictionary(), False)


def emote_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emote occurrences of both tiers; a code in both tiers gives two rows."""
    data = ChatData(spark, data_dir)
    return m.occurrences(m.tokens(data.spoken()), data.dictionary())


def message_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free and paid emote uses within each message."""
    data = ChatData(spark, data_dir)
    return m.message_tier_counts(data.spoken(), data.dictionary()).select(
        *m.POSITION, "channel", "ts", "free", "paid")


def message_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: map of free emote code -> uses."""
    data = ChatData(spark, data_dir)
    return m.message_histogram(data.spoken(), data.dictionary())


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free, paid and total uses per channel and 12-second window, zero rows kept."""
    data = ChatData(spark, data_dir)
    return rollups.channel_counts(data.spoken(), data.dictionary())


def catalog_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses of every emote in the catalogs, frequent or not, per channel and window, zero rows kept."""
    data = ChatData(spark, data_dir)
    return rollups.catalog_counts(data.spoken(), data.catalog_entries().select("code", "is_free").distinct())


def emote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses per emote, channel, tier and 12-second window."""
    data = ChatData(spark, data_dir)
    return rollups.emote_counts(data.spoken(), data.dictionary())


def topic_counts(spark: SparkSession, data_dir: str, topic: str = m.DEFAULT_TOPIC) -> DataFrame:
    """Uses per topic token and 12-second window across channels."""
    return rollups.topic_counts(ChatData(spark, data_dir).spoken(), topic)


def sliding_counts(spark: SparkSession, data_dir: str, length_seconds: int = 12,
                   slide_seconds: int = 12) -> DataFrame:
    """Per-channel uses over windows that may overlap."""
    data = ChatData(spark, data_dir)
    return rollups.sliding_counts(data.spoken(), data.dictionary(), length_seconds, slide_seconds)


def minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel uses over one-minute windows that start every 12 seconds."""
    return sliding_counts(spark, data_dir, 60, 12)


def global_emote_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platform-wide free vs paid uses per window, with message and channel counts."""
    return rollups.global_emote_trend(ChatData(spark, data_dir).tier_counts())


def hourly_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and UTC hour: messages and emote uses."""
    return rollups.hourly_channel_counts(ChatData(spark, data_dir).tier_counts())


def late_window_records(spark: SparkSession, data_dir: str, delay_seconds: int = 60) -> DataFrame:
    """Per window: messages and uses that arrived after the lateness allowance."""
    return rollups.late_window_records(ChatData(spark, data_dir).tier_counts(), delay_seconds)


def histogram_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and window: change of each free emote's count from the previous window."""
    return rollups.free_window_deltas(ChatData(spark, data_dir).rollup("emote_counts"))


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel over the whole input: messages, chatters, time range, emote uses."""
    return audits.channel_activity(ChatData(spark, data_dir).tier_counts())


def unmatched_emote_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog emotes used in live chat but left out of the usage-cut dictionary."""
    data = ChatData(spark, data_dir)
    return audits.unmatched_candidates(m.tokens(data.spoken()), data.catalog_entries(),
                                       data.dictionary())


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: tokens, dictionary hits and case-only misses."""
    data = ChatData(spark, data_dir)
    return audits.dictionary_coverage(m.tokens(data.spoken()), data.dictionary())


def channel_emote_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and UTC hour: emote uses, distinct emotes (per tier) and their ratio.

    A channel whose uses concentrate on one or two emotes while volume spikes is
    typically running an emote-spam wave; a broad spread marks organic chat.
    """
    data = ChatData(spark, data_dir)
    occ = m.occurrences(m.tokens(data.spoken()), data.dictionary())
    return (occ.groupBy("channel", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("uses"),
                 F.count_distinct("emote_name", "is_free").alias("distinct_emotes"))
            .withColumn("uses_per_emote", F.col("uses") / F.col("distinct_emotes")))
