"""Subscriptions that paid emotes in chat give away: only subscribers of a channel can use its emotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.matching import split_tokens
from chatlens.operators.prefilter import may_be_listed


def telling_codes(valid: DataFrame, free: DataFrame, emote_sets: DataFrame) -> DataFrame:
    """Paid codes (code, channel) that exactly one channel owns and that are no free emote.

    A channel owns a code when it lists the code's emote id, whatever code it gives for it.
    """
    owned = emote_sets.select("channel", F.explode("emotes.id").alias("emote_id")).join(valid, "emote_id")
    return (owned.groupBy("code").agg(F.min("channel").alias("channel"), F.max("channel").alias("other"))
            .where(F.col("channel") == F.col("other")).select("code", "channel")
            .join(free.select("code"), "code", "left_anti"))


def inferred_subscriptions(messages: DataFrame, codes: DataFrame) -> DataFrame:
    """Per chatter and channel whose paid emotes they used: uses, distinct emotes, first and last time.

    ``codes`` is a stored table as ``telling_codes`` gives it; with a million codes it is too large to
    broadcast. So tokens pass a Bloom filter where they are read, and uses are added up per chatter
    and code before the join.
    """
    used = (messages.where(F.col("username").isNotNull())
            .select("username", "ts", F.explode(split_tokens()).alias("code"))
            .where(may_be_listed("code", codes))
            .groupBy("username", "code")
            .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")))
    return (used.join(codes, "code").groupBy("username", "channel")
            .agg(F.sum("n").alias("uses"), F.count(F.lit(1)).alias("emotes"),
                 F.min("first").alias("first_used"), F.max("last").alias("last_used")))
