"""Matching with catalogs that are too large to be broadcast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatlens.operators import rollups
from chatlens.operators.audience import PAIRED_CHANNELS, audience_overlap
from chatlens.operators.joins import left_join_spread
from chatlens.operators.prefilter import may_be_listed
from chatlens.plans import rollups as plans
from chatlens.plans.context import ChatData
from tests.helpers import assert_same_rows


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_filter_keeps_all_codes_and_few_other_words(spark):
    codes = spark.range(100_000).select(F.concat(F.lit("code"), "id").alias("code"))
    words = spark.range(100_000).select(F.concat(F.lit("word"), "id").alias("word"))
    assert codes.where(may_be_listed("code", codes)).count() == 100_000
    assert words.where(may_be_listed("word", codes)).count() < 3_000
    assert words.where(may_be_listed("word", codes.limit(0))).count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("é",)], "code STRING")
    assert [r[0] for r in odd.select(may_be_listed("code", odd)).collect()] == [None, True, True]


def test_counts_with_a_shuffled_catalog(spark, no_broadcast):
    at = dt.datetime(2026, 3, 14, 18, tzinfo=dt.timezone.utc)
    said = [("#a", "Kappa Kappa  x", at), ("#a", "Pog", at), ("#b", "no emotes here", at), ("#b", "", at + dt.timedelta(seconds=12))]
    messages = spark.createDataFrame(said, "channel STRING, message STRING, ts TIMESTAMP")
    codes = spark.createDataFrame([("Kappa", True), ("Kappa", False), ("Pog", False)], "code STRING, is_free BOOLEAN")
    got = rollups.catalog_counts(messages, codes)
    assert {tuple(r) for r in got.select("channel", F.second("window_end"), "global_emotes", "subscriber_emotes", "total_emotes").collect()} \
        == {("#a", 12, 2, 3, 5), ("#b", 12, 0, 0, 0), ("#b", 24, 0, 0, 0)}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    # The filter lies below the aggregation that the first shuffle serves.
    assert plan.index("Filter (isnull(token") > plan.rindex("Aggregate [window_end")


def test_all_catalog_emotes_in_chat(spark, sf0001, no_broadcast):
    data = ChatData(spark, sf0001)
    codes = data.catalog_entries().select("code", "is_free").distinct()
    messages = data.messages()
    assert_same_rows(plans.catalog_channel_counts(spark, sf0001).select("window_end", "channel", *rollups.TIER_SUMS).collect(),
                     rollups.channel_counts(messages, codes).collect())


def test_rows_without_a_key_are_spread(spark, no_broadcast):
    rows = spark.range(10_000).select("id", F.when(F.col("id") % 100 == 0, F.col("id")).alias("key"))
    other = spark.range(0, 10_000, 200).select(F.col("id").alias("key"), F.lit("x").alias("found"))
    joined = left_join_spread(rows, other, "key", ["id"])
    assert joined.count() == 10_000 and joined.where("found = 'x'").count() == 50
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = joined.where("key is null").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in tasks) < 9_900 / 4


def test_channels_of_a_bot_are_paired_in_blocks(spark):
    """A made-up bot writes in more channels than one block holds; two people share two channels."""
    n = 2 * PAIRED_CHANNELS + 3
    rows = [(f"#c{i:04}", "bot") for i in range(n)] + [("#c0000", "p"), (f"#c{n - 1:04}", "p"), ("#c0000", "q"), (None, "q")]
    found = audience_overlap(spark.createDataFrame(rows, "channel STRING, username STRING")).persist()
    assert found.count() == found.select("channel_a", "channel_b").distinct().count() == n * (n - 1) // 2
    shared = found.where("shared > 1").collect()
    assert [(r["channel_a"], r["channel_b"], r["shared"], r["chatters_a"], r["chatters_b"]) for r in shared] \
        == [("#c0000", f"#c{n - 1:04}", 2, 3, 2)]
