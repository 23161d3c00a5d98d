"""Hand-computed results of listings, sliding windows and per-message counts."""

import datetime as dt
import json

from chatlens.operators import listings as ops
from chatlens.operators import rollups, sketches
from chatlens.operators.audits import catalog_collisions
from chatlens.operators.dictionary import dictionary_exports
from chatlens.operators.forecast import forecast_channels
from chatlens.operators.matching import message_histogram, topic_tokens
from chatlens.operators.reports import channel_tier_filter
from chatlens.sources.listings import normalize_streams, normalize_videos
from tests.helpers import assert_same_rows

T0 = dt.datetime(2024, 1, 1)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def spoken(spark, rows):
    return spark.createDataFrame([(0, i, c, m, at(s)) for i, (s, c, m) in enumerate(rows)],
                                 "topic_partition INT, topic_offset BIGINT, channel STRING, message STRING, ts TIMESTAMP")


def emotes(spark):
    return spark.createDataFrame([("Wave", True), ("Love", False), ("Both", True), ("Both", False)],
                                 "code STRING, is_free BOOLEAN")


def test_sliding_windows_add_up_their_panes(spark):
    chat = spoken(spark, [(0, "#a", "Wave Both"), (13, "#a", "Love"), (13, "#b", "none"), (40, "#a", "Wave")])
    got = rollups.sliding_counts(chat, emotes(spark), 24, 12)
    assert_same_rows(got.collect(), [
        (at(-12), at(12), "#a", 2, 1, 3), (at(0), at(24), "#a", 2, 2, 4), (at(12), at(36), "#a", 0, 1, 1),
        (at(0), at(24), "#b", 0, 0, 0), (at(12), at(36), "#b", 0, 0, 0),
        (at(24), at(48), "#a", 1, 0, 1), (at(36), at(60), "#a", 1, 0, 1)])


def test_histogram_counts_free_emotes_and_is_empty_without(spark):
    chat = spoken(spark, [(0, "#a", "Wave Both Wave Love wave"), (1, "#a", "Love"), (2, "#a", "")])
    got = {r["topic_offset"]: r["histogram"] for r in message_histogram(chat, emotes(spark)).collect()}
    assert got == {0: {"Wave": 2, "Both": 1}, 1: {}, 2: {}}


def test_topic_tokens_hold_the_topic_as_written(spark):
    chat = spoken(spark, [(0, "#a", "a PogFooty,Footy footy"), (1, "#a", "Foo ty"), (2, "#a", "Footy")])
    got = topic_tokens(chat).select("topic_offset", "pos", "token").collect()
    assert_same_rows(got, [(0, 1, "PogFooty,Footy"), (2, 0, "Footy")])


def test_channel_tier_filter_compares_the_name_as_a_value(spark):
    rows = [("#a", "x", True), ("#a", "y", False), ("#A", "x", True), ("a", "x", True), ("#a%", "x", True)]
    counts = spark.createDataFrame(rows, "channel STRING, emote_name STRING, is_free BOOLEAN")
    assert_same_rows(channel_tier_filter(counts, "a", True).collect(), rows[:1])
    assert_same_rows(channel_tier_filter(counts, "a%", True).collect(), rows[4:])


def stream_pages(spark, *snapshots):
    """Made-up pages of the live-stream listing, one a snapshot."""
    rows = [(i, at(i * 1800), 0, json.dumps({"streams": [
        {"_id": n, "game": game, "viewers": viewers, "stream_type": "live", "channel": {"name": name}}
        for n, (name, viewers, game) in enumerate(entries)]})) for i, entries in enumerate(snapshots)]
    return normalize_streams(spark.createDataFrame(
        rows, "page_id BIGINT, snapshot_at TIMESTAMP, request_offset INT, body STRING"))


def test_stream_summary_counts_a_channel_once(spark):
    streams = stream_pages(spark, [("Ann", 5, "g"), ("ann", 7, "g"), ("bob", 1, None)], [(None, 9, "g")], [])
    assert_same_rows(ops.stream_summary(streams).collect(), [(at(0), 2, 8), (at(1800), 0, 0)])
    assert_same_rows(ops.stream_summary(streams, "g").collect(), [(at(0), 1, 7), (at(1800), 0, 0)])


def test_active_channels_rank_by_viewers_then_name(spark):
    streams = stream_pages(spark, [("b", 5, "g"), ("A\u00e9", 5, "g"), ("c", 9, "h"), ("b", 2, "g")], [("z", 99, "g")])
    assert_same_rows(ops.active_channels(streams, T0).collect(), [(1, "c", 9), (2, "a", 5), (3, "b", 5)])
    assert_same_rows(ops.active_channels(streams, T0, game="g", offset=1, limit=1).collect(), [(2, "b", 5)])


def test_top_videos_take_each_video_from_its_latest_page(spark):
    # Made-up pages of the video listing; the second repeats a video with more views.
    def page(*vods):
        return json.dumps({"vods": [{"_id": i, "views": v, "broadcast_type": "archive", "game": "g",
                                     "published_at": "2023-12-31T23:00:00Z", "channel": {"name": "c"}} for i, v in vods]})
    pages = spark.createDataFrame(
        [(1, at(0), page(("v1", 10), ("v2", 8), ("v4", None))), (2, at(60), page(("v2", 12), ("v3", 10))),
         (3, at(60), '{"error": "busy"}')], "page_id BIGINT, fetched_at TIMESTAMP, body STRING")
    videos = normalize_videos(pages)
    assert_same_rows(videos.select("page_id", "item_no", "video_id", "views", "published_at").collect(),
                     [(1, 0, "v1", 10, at(-3600)), (1, 1, "v2", 8, at(-3600)), (1, 2, "v4", None, at(-3600)),
                      (2, 0, "v2", 12, at(-3600)), (2, 1, "v3", 10, at(-3600))])
    top = ops.top_videos(videos, offset=0, limit=10).select("rank", "video_id", "views")
    assert_same_rows(top.collect(), [(1, "v2", 12), (2, "v1", 10), (3, "v3", 10)])


def test_dictionary_exports_hold_each_tier(spark):
    rows = [("Wave", "1", True, 200), (":)", "2", True, 150)]
    got = dictionary_exports(spark.createDataFrame(
        rows, "code STRING, emote_id STRING, is_free BOOLEAN, usage_count BIGINT"))
    assert {r["name"]: json.loads(r["body"]) for r in got.collect()} == {
        "free_counts": {"Wave": 200, ":)": 150}, "free_ids": {"Wave": "1", ":)": "2"},
        "paid_counts": {}, "paid_ids": {}}


def test_catalog_collisions_of_each_kind(spark):
    def entries(*rows):
        return spark.createDataFrame(rows, "emote_id STRING, code STRING")
    free = entries(("1", "Wave"), ("1", "Hi"), ("2", "Both"))
    paid = entries(("7", "Love"), ("8", "Love"), ("9", "Both"), ("10", "wave"))
    assert_same_rows(catalog_collisions(free, paid, free, paid).collect(), [
        ("id_codes", True, "1", 2), ("code_ids", False, "Love", 2), ("both_tiers", None, "Both", 2),
        ("case_only", None, "wave", 2)])


def test_heavy_hitters_reach_their_share_of_the_tier(spark):
    counts = spark.createDataFrame([("a", True, 90), ("b", True, 10), ("c", True, 9), ("d", False, 1)],
                                   "emote_name STRING, is_free BOOLEAN, count BIGINT")
    keys = ["emote_name", "is_free"]
    assert_same_rows(sketches.heavy_hitters(counts, keys, "count", 0.09, "is_free").collect(),
                     [("a", True, 90), ("b", True, 10), ("d", False, 1)])
    assert_same_rows(sketches.heavy_hitters(counts, keys, "count", 0.5).collect(), [("a", True, 90)])


def test_quantiles_and_chatters_of_small_channels_are_exact(spark):
    totals = spark.createDataFrame([("#a", n) for n in range(1, 101)], "channel STRING, total_emotes BIGINT")
    assert_same_rows(sketches.window_quantiles(totals).collect(), [("#a", 100, 50, 90, 99)])
    chat = spark.createDataFrame([("#a", "u", at(0)), ("#a", "v", at(5)), ("#a", "u", at(9)), ("#a", None, at(9)),
                                  ("#a", "u", at(3600))], "channel STRING, username STRING, ts TIMESTAMP")
    assert_same_rows(sketches.approx_chatters(chat).collect(), [("#a", at(0), 2), ("#a", at(3600), 1)])


def test_forecast_continues_a_steady_series(spark):
    counts = spark.createDataFrame([(c, at(12 * i), 4, 0) for c in ("#a", "#b") for i in range(1, 11)],
                                   "channel STRING, window_end TIMESTAMP, global_emotes BIGINT, subscriber_emotes BIGINT")
    got = forecast_channels(counts, counts.where("channel = '#a'").distinct(), at(120), history_minutes=2, steps=2)
    assert_same_rows(got.collect(), [("#a", at(132), 1, 4.0, 0.0), ("#a", at(144), 2, 4.0, 0.0)])
