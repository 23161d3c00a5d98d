"""Data-quality and activity audits over chat messages and catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.matching import POSITION


def dedupe_content(messages: DataFrame) -> DataFrame:
    """One row per (channel, username, message, ts) with its earliest record and copies.

    Nulls group together. Earliest means smallest (received_at, partition,
    offset); min over a struct and count are both partial aggregates, so a
    spam message repeated a million times collapses map-side. The aggregation
    sorts its keys; a hash of the content leads them, so texts are rarely compared.
    """
    first = F.min(F.struct("received_at", *POSITION))
    content = ["channel", "username", "message", "ts"]
    return (messages.withColumn("_hash", F.xxhash64(*content)).groupBy("_hash", *content)
            .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("channel", "username", "message", "ts",
                    F.col("_first.topic_partition").alias("topic_partition"),
                    F.col("_first.topic_offset").alias("topic_offset"),
                    F.col("_first.received_at").alias("received_at"), "copies"))


def arrival_lag(messages: DataFrame) -> DataFrame:
    """Per channel: message count, late counts and the lag range in seconds."""
    lag = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (messages.withColumn("_lag", lag).groupBy("channel")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("_lag") > 60).alias("late_60s"),
                 F.count_if(F.col("_lag") > 3600).alias("late_3600s"),
                 F.max("_lag").alias("max_lag_seconds"),
                 F.min("_lag").alias("min_lag_seconds")))


def channel_activity(tier_counts: DataFrame) -> DataFrame:
    """Per channel: messages, distinct chatters, time range and emote uses."""
    return (tier_counts.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("username").alias("chatters"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.sum("free").alias("global_emotes"),
                 F.sum("paid").alias("subscriber_emotes")))


def unmatched_candidates(tok: DataFrame, entries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Catalog codes used in chat that the dictionary leaves out, per tier.

    Tokens are counted per (token, channel) before the catalog join, so hot
    tokens never reach the join as individual rows.
    """
    codes = (entries.select("code", "is_free").distinct()
             .join(dictionary.select("code", "is_free"), ["code", "is_free"], "left_anti"))
    per_channel = (tok.groupBy(F.col("token").alias("code"), "channel")
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_channel.join(codes, "code")
            .groupBy("code", "is_free")
            .agg(F.sum("n").alias("uses"), F.count(F.lit(1)).alias("channels")))


def dictionary_coverage(tok: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per channel: non-empty tokens, dictionary hits, and misses only by letter case."""
    codes = dictionary.select(F.col("code").alias("_hit")).distinct()
    lowered = dictionary.select(F.lower("code").alias("_low")).distinct()
    per_token = (tok.where(F.col("token") != "")
                 .groupBy("channel", "token").agg(F.count(F.lit(1)).alias("n")))
    tagged = (per_token.join(codes, F.col("token") == F.col("_hit"), "left")
              .join(lowered, F.lower(F.col("token")) == F.col("_low"), "left"))
    hit = F.col("_hit").isNotNull()
    case_only = ~hit & F.col("_low").isNotNull()
    return (tagged.groupBy("channel")
            .agg(F.sum("n").alias("tokens"),
                 F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).cast("bigint").alias("emote_tokens"),
                 F.coalesce(F.sum(F.when(case_only, F.col("n"))), F.lit(0)).cast("bigint")
                 .alias("case_only_tokens")))


def catalog_collisions(free_entries: DataFrame, paid_entries: DataFrame,
                       free: DataFrame, valid: DataFrame) -> DataFrame:
    """Findings: id_codes, code_ids, both_tiers, case_only (see module docs)."""
    entries = (free_entries.select("emote_id", "code", F.lit(True).alias("is_free"))
               .unionByName(paid_entries.select("emote_id", "code", F.lit(False).alias("is_free"))))
    id_codes = (entries.groupBy("is_free", "emote_id")
                .agg(F.count_distinct("code").alias("partners"))
                .where(F.col("partners") >= 2)
                .select(F.lit("id_codes").alias("kind"), "is_free",
                        F.col("emote_id").alias("subject"), "partners"))
    code_ids = (entries.groupBy("is_free", "code")
                .agg(F.count_distinct("emote_id").alias("partners"))
                .where(F.col("partners") >= 2)
                .select(F.lit("code_ids").alias("kind"), "is_free",
                        F.col("code").alias("subject"), "partners"))
    both = (free.select("code").distinct().join(valid.select("code").distinct(), "code")
            .select(F.lit("both_tiers").alias("kind"), F.lit(None).cast("boolean").alias("is_free"),
                    F.col("code").alias("subject"), F.lit(2).cast("bigint").alias("partners")))
    case_only = (free.select("code").unionByName(valid.select("code")).distinct()
                 .groupBy(F.lower("code").alias("subject"))
                 .agg(F.count(F.lit(1)).alias("partners"))
                 .where(F.col("partners") >= 2)
                 .select(F.lit("case_only").alias("kind"), F.lit(None).cast("boolean").alias("is_free"),
                         "subject", "partners"))
    return id_codes.unionByName(code_ids).unionByName(both).unionByName(case_only)
