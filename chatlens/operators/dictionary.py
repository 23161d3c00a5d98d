"""Building the emote match dictionary from catalogs and archived chat.

Chain: free catalog and subscriber catalog -> paid-only by id -> valid codes
-> historical usage in archived chat of listed videos -> usage cut -> per-code
usage -> code-to-id inversion -> reduced dictionary. Id and code collisions
resolve deterministically: the greatest code (binary order) per id, and the
greatest numeric id per code and tier.

Catalogs are dimension-sized; the archive is the large input. Its tokens are
first filtered against the catalog codes (broadcast when the catalog's size
allows) and pre-aggregated per code, so a code that carries a third of all
usage collapses map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import numeric_id
from chatlens.operators.joins import small_side
from chatlens.sources.catalog import GLOBAL_EMOTES_PATH, object_entries

DEFAULT_MIN_COUNT = 100
# Paid emote codes: one or more ASCII letters, digits, '_' or '-'.
VALID_CODE = r"\A[A-Za-z0-9_-]+\z"


def global_catalog(files: DataFrame, path: str = GLOBAL_EMOTES_PATH) -> DataFrame:
    """Free catalog (code -> {id}) as one row per emote_id with its greatest code."""
    entries = object_entries(files, path).select(
        F.col("key").alias("code"),
        F.from_json("value", "id STRING").getField("id").alias("emote_id"))
    return (entries.where(F.col("emote_id").isNotNull())
            .groupBy("emote_id").agg(F.max("code").alias("code")))


def subscriber_catalog(emote_sets: DataFrame) -> DataFrame:
    """Every channel's paid emotes as one row per emote_id with its greatest code."""
    return (emote_sets.select(F.inline("emotes"))
            .where(F.col("id").isNotNull() & F.col("code").isNotNull())
            .groupBy(F.col("id").alias("emote_id")).agg(F.max("code").alias("code")))


def paid_only_catalog(subscriber: DataFrame, free: DataFrame) -> DataFrame:
    """Subscriber rows whose id is not a free emote id (compared by id, not code)."""
    return subscriber.join(small_side(free.select("emote_id")), "emote_id", "left_anti")


def valid_codes(paid_only: DataFrame) -> DataFrame:
    """Paid rows whose code is non-empty ASCII letters, digits, '_' or '-'."""
    return paid_only.where(F.col("code").rlike(VALID_CODE))


def catalog_entries(free: DataFrame, valid: DataFrame) -> DataFrame:
    """Both tiers as (emote_id, code, is_free)."""
    return (free.select("emote_id", "code", F.lit(True).alias("is_free"))
            .unionByName(valid.select("emote_id", "code", F.lit(False).alias("is_free"))))


def historical_usage(archive_rows: DataFrame, entries: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per catalog entry, how many archive tokens equal its code (>= 1 only).

    Every token adds one to every entry carrying that code. Tokens are semi-
    joined to the catalog codes and counted per code before the join to the
    entries, so the shuffle carries one partial row per code and task. With ``by``,
    uses are counted separately for each value of these archive columns.
    """
    codes = entries.select("code").distinct()
    per_code = (archive_rows.where(F.col("message").isNotNull())
                .select(*by, F.explode(F.split("message", " ", -1)).alias("code"))
                .join(codes, "code", "left_semi")
                .groupBy(*by, "code").agg(F.count(F.lit(1)).alias("n")))
    return (per_code.join(entries, "code")
            .groupBy(*by, "emote_id", "is_free").agg(F.sum("n").alias("usage_count")))


def frequent_emotes(usage: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """Entries used strictly more than ``min_count`` times."""
    return usage.where(F.col("usage_count") > F.lit(min_count))


def _by_greatest_id(value):
    return F.max_by(value, F.struct(numeric_id("emote_id"), F.col("emote_id")))


def invert_dictionary(entries: DataFrame) -> DataFrame:
    """One row per (code, is_free): the id with the greatest numeric value."""
    return (entries.groupBy("code", "is_free")
            .agg(_by_greatest_id(F.col("emote_id")).alias("emote_id")))


def dictionary_usage(frequent: DataFrame, entries: DataFrame) -> DataFrame:
    """Per (code, is_free): usage of the greatest frequent id carrying that code."""
    joined = frequent.join(entries, ["emote_id", "is_free"])
    return (joined.groupBy("code", "is_free")
            .agg(_by_greatest_id(F.col("usage_count")).alias("usage_count")))


def reduced_dictionary(inverted: DataFrame, usage: DataFrame) -> DataFrame:
    """Code-to-id rows whose (code, is_free) passed the usage cut."""
    return inverted.join(usage.select("code", "is_free"), ["code", "is_free"], "left_semi")


def emote_dictionary(reduced: DataFrame, usage: DataFrame) -> DataFrame:
    """The match dictionary: (code, emote_id, is_free, usage_count)."""
    return (reduced.join(usage, ["code", "is_free"])
            .select("code", "emote_id", "is_free", "usage_count"))


def dictionary_exports(dictionary: DataFrame) -> DataFrame:
    """Four small JSON objects: free/paid code -> count and code -> id.

    Each object is built with one aggregation per tier, bounded by the
    dictionary's (usage-cut) size; an empty tier gives '{}'.
    """
    d = dictionary.select("code", "is_free", "usage_count", "emote_id")
    per_tier = (d.groupBy("is_free")
                .agg(F.to_json(F.map_from_entries(F.collect_list(
                        F.struct("code", "usage_count")))).alias("counts"),
                     F.to_json(F.map_from_entries(F.collect_list(
                         F.struct("code", "emote_id")))).alias("ids")))
    names = F.array(
        F.struct(F.lit("free_counts").alias("name"), F.lit(True).alias("tier"), F.lit("counts").alias("kind")),
        F.struct(F.lit("free_ids").alias("name"), F.lit(True).alias("tier"), F.lit("ids").alias("kind")),
        F.struct(F.lit("paid_counts").alias("name"), F.lit(False).alias("tier"), F.lit("counts").alias("kind")),
        F.struct(F.lit("paid_ids").alias("name"), F.lit(False).alias("tier"), F.lit("ids").alias("kind")))
    spark = dictionary.sparkSession
    wanted = spark.range(1).select(F.inline(names))
    return (wanted.join(F.broadcast(per_tier), wanted["tier"] == per_tier["is_free"], "left")
            .select("name", F.coalesce(
                F.when(F.col("kind") == "counts", F.col("counts")).otherwise(F.col("ids")),
                F.lit("{}")).alias("body")))
