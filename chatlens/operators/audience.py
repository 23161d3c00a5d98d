"""Who reacts to what: chatters, shared audiences, owners of emotes, highlights of videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.columns import tumbling_end
from chatlens.operators.joins import small_side
from chatlens.operators.matching import dictionary_codes, occurrences, split_tokens, tokens

DEFAULT_HIGHLIGHTS = 10
# Channels of one chatter are paired in blocks of this many, so that no task pairs all of a bot's channels.
PAIRED_CHANNELS = 256


def chatter_emotes(messages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per username: messages, channels, uses per tier and the favourite emote of each tier.

    Uses are counted per chatter and emote before favourites are picked; ties go to the smaller
    name. Messages without a username are left out.
    """
    named = messages.where(F.col("username").isNotNull())
    totals = named.groupBy("username").agg(F.count(F.lit(1)).alias("messages"),
                                           F.count_distinct("channel").alias("channels"))
    uses = (occurrences(tokens(named, ("username",)), dictionary, extra=("username",))
            .groupBy("username", "emote_name", "is_free").agg(F.count(F.lit(1)).alias("n")))
    rank = F.struct(-F.col("n"), F.col("emote_name"))

    def tier(is_free: bool):
        return F.col("is_free") == F.lit(is_free)

    emotes = uses.groupBy("username").agg(
        F.sum(F.when(tier(True), F.col("n"))).alias("free"),
        F.sum(F.when(tier(False), F.col("n"))).alias("paid"),
        F.min(F.when(tier(True), rank))["emote_name"].alias("top_free"),
        F.min(F.when(tier(False), rank))["emote_name"].alias("top_paid"))
    return (totals.join(emotes, "username", "left")
            .select("username", "messages", "channels",
                    F.coalesce("free", F.lit(0)).cast("bigint").alias("global_emotes"),
                    F.coalesce("paid", F.lit(0)).cast("bigint").alias("subscriber_emotes"),
                    "top_free", "top_paid"))


def audience_overlap(messages: DataFrame) -> DataFrame:
    """Per two channels with common chatters: how many, both audience sizes and their similarity.

    Chatters who write in the same channels are counted together first, so pairs of channels are
    listed once per distinct set of channels, not per chatter.
    """
    audience = messages.where(F.col("username").isNotNull()).select("channel", "username").distinct()
    sizes = audience.groupBy("channel").agg(F.count(F.lit(1)).alias("chatters"))
    sets = (audience.groupBy("username").agg(F.sort_array(F.collect_set("channel")).alias("visited"))
            .where(F.size("visited") > 1)
            .groupBy("visited").agg(F.count(F.lit(1)).alias("n")))
    last = F.floor((F.size("visited") - 1) / PAIRED_CHANNELS).cast("int")

    def block(number: str):
        return F.slice("visited", F.col(number) * PAIRED_CHANNELS + 1, PAIRED_CHANNELS)

    blocks = (sets.withColumn("i", F.explode(F.sequence(F.lit(0), last)))
              .withColumn("j", F.explode(F.sequence("i", last)))
              .select("n", block("i").alias("first"), block("j").alias("second"))
              .repartition(F.xxhash64("first", "second")))
    shared = (blocks.select("n", "second", F.explode("first").alias("channel_a"))
              .select("n", "channel_a", F.explode("second").alias("channel_b"))
              .where(F.col("channel_a") < F.col("channel_b"))
              .groupBy("channel_a", "channel_b").agg(F.sum("n").alias("shared")))
    return (shared.join(sizes.toDF("channel_a", "chatters_a"), "channel_a")
            .join(sizes.toDF("channel_b", "chatters_b"), "channel_b")
            .select("channel_a", "channel_b", "shared", "chatters_a", "chatters_b",
                    (F.col("shared") / (F.col("chatters_a") + F.col("chatters_b") - F.col("shared")))
                    .alias("similarity")))


def paid_emote_reach(messages: DataFrame, dictionary: DataFrame, emote_sets: DataFrame) -> DataFrame:
    """Per channel that owns paid dictionary emotes: their uses at home and away, and by how many.

    An emote with several owners counts for each. Uses are counted per emote, channel and chatter
    before owners are attached.
    """
    paid = dictionary.where(~F.col("is_free")).select("emote_id", F.col("code").alias("emote_name"))
    owned = (emote_sets.select(F.col("channel").alias("owner"), F.explode("emotes.id").alias("emote_id"))
             .distinct().join(paid, "emote_id").select("owner", "emote_name"))
    uses = (occurrences(tokens(messages, ("username",)), dictionary, False, extra=("username",))
            .groupBy("emote_name", "channel", "username").agg(F.count(F.lit(1)).alias("n")))
    home = F.col("channel") == F.concat(F.lit("#"), F.col("owner"))
    reach = (uses.join(small_side(owned), "emote_name").groupBy("owner")
             .agg(F.sum(F.when(home, F.col("n"))).alias("home"), F.sum(F.when(~home, F.col("n"))).alias("away"),
                  F.count_distinct(F.when(~home, F.col("channel"))).alias("channels"),
                  F.count_distinct("username").alias("chatters")))

    def count(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint")

    return (owned.groupBy("owner").agg(F.count(F.lit(1)).alias("emotes")).join(reach, "owner", "left")
            .select(F.col("owner").alias("channel"), "emotes", count("home").alias("home_uses"),
                    count("away").alias("away_uses"), count("channels").alias("away_channels"),
                    count("chatters").alias("chatters")))


def emote_first_seen(dictionary: DataFrame, emote_counts: DataFrame) -> DataFrame:
    """Per dictionary emote, the first window it was used in; null if it never was."""
    first = (emote_counts.groupBy(F.col("emote_name").alias("code"), "is_free")
             .agg(F.min("window_end").alias("first_window_end")))
    return (dictionary.select("code", "is_free").join(first, ["code", "is_free"], "left")
            .select(F.col("code").alias("emote_name"), "is_free", "first_window_end"))


def video_highlights(archive: DataFrame, dictionary: DataFrame, k: int = DEFAULT_HIGHLIGHTS) -> DataFrame:
    """Per archived video, the k windows in which most chatters used emotes.

    Uses are counted per chatter first, so one chatter's spam never outranks a moment that two
    share. Rows that are equal in every column are one message downloaded twice.
    """
    said = archive.where(F.col("message").isNotNull() & F.col("ts").isNotNull()).distinct()
    codes = dictionary_codes(dictionary)
    per_chatter = (said.select("video_id", "username", tumbling_end("ts").alias("window_end"),
                               F.explode(split_tokens()).alias("code"))
                   .join(codes, "code")
                   .groupBy("video_id", "window_end", "username").agg(F.count(F.lit(1)).alias("n")))
    moments = (per_chatter.groupBy("video_id", "window_end")
               .agg(F.count("username").alias("chatters"), F.sum("n").alias("emotes")))
    best = Window.partitionBy("video_id").orderBy(F.desc("chatters"), F.desc("emotes"), "window_end")
    return (moments.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("video_id", "rank", "window_end", "chatters", "emotes"))
