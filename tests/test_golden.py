"""Hand-computed cases for the rollups and reports (times are seconds after 2024-01-01 UTC)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatlens.operators import reports as r
from chatlens.operators import rollups
from chatlens.operators.matching import message_tier_counts, tokens
from tests.helpers import assert_same_rows

T0 = dt.datetime(2024, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


MESSAGES = [
    # second, channel, username, message (the second has a double space; 12 is a boundary)
    (0, "#a", "u1", "Wave Wave subLove"),
    (5, "#b", "u2", "Wave  wAve wave Wave!"),
    (11, "#a", "u3", "Both PogFooty"),
    (12, "#a", "u1", "hello footy"),
    (13, "#b", "u2", "Hype PogFooty PogFooty Footy!"),
    (25, "#c", "u4", "subLove PogFooty"),
]
DICTIONARY = [("Wave", "1", True), ("Hype", "2", True), ("Both", "3", True),
              ("subLove", "10", False), ("wAve", "11", False), ("Both", "12", False)]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(0, i, at(s), ch, u, m, at(s)) for i, (s, ch, u, m) in enumerate(MESSAGES)]
    return spark.createDataFrame(
        rows, "topic_partition INT, topic_offset BIGINT, received_at TIMESTAMP, channel STRING, "
              "username STRING, message STRING, ts TIMESTAMP")


@pytest.fixture(scope="module")
def dictionary(spark):
    return spark.createDataFrame([(c, i, f, 200) for c, i, f in DICTIONARY],
                                 "code STRING, emote_id STRING, is_free BOOLEAN, usage_count BIGINT")


@pytest.fixture(scope="module")
def counts(messages, dictionary):
    return rollups.channel_counts(messages, dictionary).cache()


def test_channel_counts_keep_zero_rows(counts):
    assert_same_rows(counts.collect(), [
        (at(12), "#a", 3, 2, 5), (at(12), "#b", 1, 1, 2), (at(24), "#a", 0, 0, 0),
        (at(24), "#b", 1, 0, 1), (at(36), "#c", 0, 1, 1)])


def test_emote_counts_keep_both_tiers(messages, dictionary):
    got = rollups.emote_counts(messages, dictionary).collect()
    assert_same_rows(got, [
        (at(12), "#a", "Both", False, 1), (at(12), "#a", "Both", True, 1),
        (at(12), "#a", "Wave", True, 2), (at(12), "#a", "subLove", False, 1),
        (at(12), "#b", "Wave", True, 1), (at(12), "#b", "wAve", False, 1),
        (at(24), "#b", "Hype", True, 1), (at(36), "#c", "subLove", False, 1)])


def test_topic_counts_and_running_sum(messages):
    topic = rollups.topic_counts(messages)
    assert_same_rows(topic.collect(), [
        (at(12), "PogFooty", 1), (at(24), "Footy!", 1), (at(24), "PogFooty", 2), (at(36), "PogFooty", 1)])
    series = r.top_topic_series(topic, r.topic_totals(topic), 6)
    got = r.topic_running_sum(series, 5.1).collect()
    assert_same_rows(got, [
        (at(12), "PogFooty", 1, 5), (at(24), "Footy!", 1, 5), (at(24), "PogFooty", 2, 15),
        (at(36), "PogFooty", 1, 20)])


def test_top_channels_ranges_and_ties(counts):
    got = r.top_channels(r.channel_totals(counts, at(60)), 10).collect()
    assert [tuple(x) for x in got] == [(1, "a", 3, 2, 5), (2, "b", 2, 1, 3), (3, "c", 0, 1, 1)]
    got = r.top_channels(r.channel_totals(counts, at(612)), 10).collect()
    assert [tuple(x) for x in got] == [(1, "b", 1, 0, 1), (2, "c", 0, 1, 1), (3, "a", 0, 0, 0)]


def test_top_emotes_per_tier_with_ids(messages, dictionary):
    ec = rollups.emote_counts(messages, dictionary)
    got = r.top_emotes(r.emote_totals(ec, "a", at(60)), dictionary, 10).collect()
    assert sorted(tuple(x) for x in got) == [
        (False, 1, "Both", 1, "12"), (False, 2, "subLove", 1, "10"),
        (True, 1, "Wave", 2, "1"), (True, 2, "Both", 1, "3")]


def test_top_topic_emotes_scaled_with_default_id(spark, messages):
    ids = spark.createDataFrame([("PogFooty", "90")], "key STRING, value STRING")
    totals = r.topic_totals(rollups.topic_counts(messages))
    got = r.top_topic_emotes(totals, ids, 10, 5.1).collect()
    assert [tuple(x) for x in got] == [(1, "PogFooty", 4, 20, "90"), (2, "Footy!", 1, 5, "1077156")]


def test_unknown_channel_gives_empty_timeline_and_null_bounds(counts):
    tl = r.channel_timeline(counts, "nobody", at(60), 10)
    assert tl.count() == 0
    assert tuple(r.timeline_bounds(tl).first()) == (None, None, None, None)


def test_scaling_truncates_in_double(spark):
    from chatlens.functions.columns import scaled_truncate
    df = spark.createDataFrame([(5,), (10,), (50,), (100,)], "c BIGINT")
    assert [x[0] for x in df.select(scaled_truncate("c", 5.1)).collect()] == [25, 51, 254, 509]


def test_message_tier_counts_and_tokens_law(messages, dictionary):
    got = message_tier_counts(messages, dictionary).select("topic_offset", "free", "paid").collect()
    assert sorted(tuple(x) for x in got) == [(0, 2, 1), (1, 1, 1), (2, 1, 1), (3, 0, 0), (4, 1, 0), (5, 0, 1)]
    tok = tokens(messages)
    rebuilt = (tok.groupBy("topic_offset")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "token"))),
                                             lambda s: s["token"]), " ").alias("m")))
    original = {i: m for i, (_, _, _, m) in enumerate(MESSAGES)}
    assert {row["topic_offset"]: row["m"] for row in rebuilt.collect()} == original


def test_sliding_equals_tumbling_when_slide_is_length(messages, dictionary, counts):
    sliding = rollups.sliding_counts(messages, dictionary, 12, 12).drop("window_start")
    assert_same_rows(sliding.collect(), counts.collect())


def test_free_window_deltas(spark):
    ec = spark.createDataFrame(
        [(at(12), "#a", "x", True, 1), (at(24), "#a", "x", True, 1), (at(24), "#a", "y", True, 2),
         (at(24), "#a", "p", False, 5)],
        "window_end TIMESTAMP, channel STRING, emote_name STRING, is_free BOOLEAN, count BIGINT")
    got = {(r_["window_end"], tuple(sorted(r_["delta"].items())))
           for r_ in rollups.free_window_deltas(ec).collect()}
    assert got == {(at(12), (("x", 1),)), (at(24), (("x", 0), ("y", 2))), (at(36), (("x", -1), ("y", -2)))}
