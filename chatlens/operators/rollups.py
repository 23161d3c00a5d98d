"""Event-time window rollups of matched chat.

Windows are epoch-aligned in UTC, [start, end), labelled by ``window_end``; a
message counts in the window containing its ``ts`` however late it arrived.
All rollups are hash aggregations with map-side partial aggregation, so a hot
channel or emote collapses to one partial row per task before the shuffle.
The same functions serve batch DataFrames and streaming ones (with a
watermark applied by the caller).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.joins import left_join_spread
from chatlens.operators.matching import (
    DEFAULT_TOPIC, occurrences, split_tokens, tier_tagged_tokens, tokens, topic_tokens,
)
from chatlens.operators.prefilter import may_be_listed

WINDOW_SECONDS = 12
TIER_SUMS = ["global_emotes", "subscriber_emotes", "total_emotes"]


def _window(seconds: int = WINDOW_SECONDS):
    return F.window("ts", f"{int(seconds)} seconds")


def _tier_counts():
    free = F.count_if(F.col("is_free"))
    paid = F.count_if(~F.col("is_free"))
    return [free.alias("global_emotes"), paid.alias("subscriber_emotes"),
            (free + paid).alias("total_emotes")]


def channel_counts(messages: DataFrame, dictionary: DataFrame,
                   seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Free, paid and total uses per (channel, window_end); zero rows kept."""
    tagged = tier_tagged_tokens(tokens(messages), dictionary)
    return (tagged.groupBy(_window(seconds).alias("w"), "channel")
            .agg(*_tier_counts())
            .select(F.col("w.end").alias("window_end"), "channel", *TIER_SUMS))


def catalog_counts(messages: DataFrame, codes: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """As ``channel_counts``, for a catalog (code, is_free) too large to be broadcast.

    Tokens pass a Bloom filter over the codes where they are read and are counted per window before
    the join. Each message also gives a null token, so windows without emotes keep their zero row.
    """
    tiers = (codes.groupBy(F.col("code").alias("token"))
             .agg(F.count_if("is_free").alias("free"), F.count_if(~F.col("is_free")).alias("paid")))
    token = F.explode(F.concat(F.array(F.lit(None).cast("string")), split_tokens()))
    key = ["window_end", "channel"]
    counted = (messages.select(_window(seconds).end.alias("window_end"), "channel", token.alias("token"))
               .where(F.col("token").isNull() | may_be_listed("token", codes))
               .groupBy(*key, "token").agg(F.count(F.lit(1)).alias("n")))

    def uses(tier: str):
        return F.sum(F.col("n") * F.coalesce(tier, F.lit(0)))

    return (left_join_spread(counted, tiers, "token", key).groupBy(*key)
            .agg(uses("free").alias("global_emotes"), uses("paid").alias("subscriber_emotes"),
                 (uses("free") + uses("paid")).alias("total_emotes")))


def emote_counts(messages: DataFrame, dictionary: DataFrame,
                 seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Uses per (window_end, channel, emote_name, is_free); a code in both tiers gives two rows."""
    occ = occurrences(tokens(messages), dictionary)
    return (occ.groupBy(_window(seconds).alias("w"), "channel", "emote_name", "is_free")
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.end").alias("window_end"), "channel", "emote_name",
                    "is_free", "count"))


def topic_counts(messages: DataFrame, topic: str = DEFAULT_TOPIC,
                 seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Uses per (window_end, topic token) over all channels; no dictionary."""
    tok = topic_tokens(messages, topic)
    return (tok.groupBy(_window(seconds).alias("w"), F.col("token").alias("emote_name"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.end").alias("window_end"), "emote_name", "count"))


def sliding_counts(messages: DataFrame, dictionary: DataFrame,
                   length_seconds: int, slide_seconds: int) -> DataFrame:
    """Per-channel sums over windows [k*S, k*S+L); a message counts in every window holding it.

    Tokens are counted once, in panes as long as the slide; each window adds up its panes.
    """
    if length_seconds % slide_seconds:
        raise ValueError("slide must divide window length")
    panes = channel_counts(messages, dictionary, slide_seconds)
    later = F.explode(F.sequence(F.lit(0), F.lit(length_seconds - slide_seconds), F.lit(slide_seconds)))
    ends = panes.select("window_end", "channel", *TIER_SUMS, later.alias("later"))
    end = F.col("window_end") + F.make_dt_interval(secs=F.col("later"))
    return (ends.groupBy(end.alias("window_end"), "channel")
            .agg(*[F.sum(c).alias(c) for c in TIER_SUMS])
            .select((F.col("window_end") - F.make_dt_interval(secs=F.lit(length_seconds))).alias("window_start"),
                    "window_end", "channel", *TIER_SUMS))


def global_emote_trend(tier_counts: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Platform-wide per-window totals from per-message tier counts."""
    return (tier_counts.groupBy(_window(seconds).alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("channel").alias("channels"),
                 F.sum("free").alias("global_emotes"),
                 F.sum("paid").alias("subscriber_emotes"))
            .select(F.col("w.end").alias("window_end"), "messages", "channels",
                    "global_emotes", "subscriber_emotes",
                    (F.col("global_emotes") + F.col("subscriber_emotes")).alias("total_emotes")))


def hourly_channel_counts(tier_counts: DataFrame) -> DataFrame:
    """Per (channel, UTC hour): messages and free/paid/total uses."""
    return (tier_counts.groupBy("channel", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum("free").alias("global_emotes"),
                 F.sum("paid").alias("subscriber_emotes"))
            .select("channel", "hour", "messages", "global_emotes", "subscriber_emotes",
                    (F.col("global_emotes") + F.col("subscriber_emotes")).alias("total_emotes")))


def late_window_records(tier_counts: DataFrame, delay_seconds: int = 60,
                        seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per window: messages and emote uses, and those that arrived after window_end + delay.

    ``tier_counts`` carries ``received_at`` next to the per-message counts.
    """
    w = tier_counts.withColumn("window_end", _window(seconds).end)
    late = F.col("received_at") > F.col("window_end") + F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    emotes = F.col("free") + F.col("paid")
    return (w.groupBy("window_end")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(late).alias("late_messages"),
                 F.sum(emotes).alias("emotes"),
                 F.coalesce(F.sum(F.when(late, emotes)), F.lit(0)).cast("bigint").alias("late_emotes")))


def free_window_deltas(counts: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per (channel, window_end): map code -> change in free uses from the previous window.

    Each free count contributes +count to its own window and -count to the next
    one, so one aggregation over the union yields every window that has a free
    emote itself or in the window before. Maps are bounded by the dictionary.
    """
    free = counts.where(F.col("is_free")).select("channel", "window_end", "emote_name", "count")
    step = F.expr(f"INTERVAL {int(seconds)} SECONDS")
    shifted = free.select("channel", (F.col("window_end") + step).alias("window_end"),
                          "emote_name", (-F.col("count")).alias("count"))
    per_code = (free.unionByName(shifted)
                .groupBy("channel", "window_end", "emote_name")
                .agg(F.sum("count").alias("delta")))
    return (per_code.groupBy("channel", "window_end")
            .agg(F.map_from_entries(F.collect_list(
                F.struct(F.col("emote_name").alias("key"), F.col("delta").alias("value"))))
                .alias("delta")))
