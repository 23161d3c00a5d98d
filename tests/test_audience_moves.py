"""Moves between channels, subscriptions, broadcasts and the listeners' watchlist, on small made-up rows."""

import datetime as dt
import json
import random

from chatlens.operators.broadcasts import broadcast_reports
from chatlens.operators.moves import audience_flow
from chatlens.operators.subscriptions import inferred_subscriptions, telling_codes
from chatlens.session import run_folder
from chatlens.streaming.watchlist import read_changes, read_watchlist, refresh_watchlist
from tests.helpers import assert_same_rows

START = dt.datetime(2026, 3, 14, 18, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def test_moves_within_the_gap_count(spark):
    said = [("a", "#x", 0), ("a", "#y", 30), ("a", "#x", 60.02), ("a", "#x", 61), ("a", "#y", 61.5), ("a", "#x", 61.6),
            ("b", "#x", 9.9), ("b", "#y", 10.1), (None, "#x", 1), (None, "#y", 2), ("c", "#x", 3)]
    rows = [(user, channel, at(m), START, 0, i) for i, (user, channel, m) in enumerate(said)]
    random.Random(1).shuffle(rows)
    schema = "username STRING, channel STRING, ts TIMESTAMP, received_at TIMESTAMP, topic_partition INT, topic_offset BIGINT"
    # At exactly 30 minutes it is a move, a second later it is none.
    assert_same_rows(audience_flow(spark.createDataFrame(rows, schema)).collect(), [("#x", "#y", 3, 2), ("#y", "#x", 1, 1)])
    assert audience_flow(spark.createDataFrame([], schema)).count() == 0


def test_only_codes_of_one_channel_prove_a_subscription(spark):
    valid = spark.createDataFrame([("1", "aHi"), ("2", "bHi"), ("3", "shared"), ("4", "Kappa")], "emote_id STRING, code STRING")
    free = spark.createDataFrame([("9", "Kappa")], "emote_id STRING, code STRING")
    sets = spark.createDataFrame([("a", [("1", "other"), ("3", "shared"), ("4", "Kappa"), ("1", "aHi")]), ("b", [("2", "bHi"), ("3", "shared")]),
                                  ("c", None)], "channel STRING, emotes ARRAY<STRUCT<id: STRING, code: STRING>>")
    path = run_folder(spark, "codes_test")
    telling_codes(valid, free, sets).write.parquet(path)
    codes = spark.read.parquet(path)
    assert_same_rows(codes.collect(), [("aHi", "a"), ("bHi", "b")])
    said = spark.createDataFrame([("u", "aHi aHi shared", at(0)), ("u", "x aHi", at(5)), ("v", "ahi Kappa", at(1)), (None, "bHi", at(1))],
                                 "username STRING, message STRING, ts TIMESTAMP")
    assert_same_rows(inferred_subscriptions(said, codes).collect(), [("u", "a", 3, 1, at(0), at(5))])


def test_broadcasts_take_the_chat_of_their_time(spark):
    streams = spark.createDataFrame(
        [(1, "Ann", at(0), 10, "live"), (1, "Ann", at(0), 14, "live"), (1, "Ann", at(30), None, "live"), (2, "ann", at(30), 4, "live"),
         (3, "Bob", at(0), None, "live"), (4, "Cy", at(0), 5, "rerun"), (None, "Di", at(0), 5, "live"), (5, None, at(0), 5, "live")],
        "stream_id BIGINT, channel_name STRING, snapshot_at TIMESTAMP, viewers BIGINT, stream_type STRING")
    counts = spark.createDataFrame(
        [("#ann", "u", at(0), 1, 0), ("#ann", "u", at(59.99), 0, 2), ("#ann", None, at(40), 0, 0), ("#ann", "v", at(60), 5, 5),
         ("#ann", "v", at(-1), 5, 5), ("ann", "w", at(1), 5, 5)],
        "channel STRING, username STRING, ts TIMESTAMP, free BIGINT, paid BIGINT")
    assert_same_rows(broadcast_reports(streams, counts).collect(),
                     [(1, "ann", at(0), at(30), 14, 14.0, 3, 1, 1, 2), (2, "ann", at(30), at(30), 4, 4.0, 2, 1, 0, 2),
                      (3, "bob", at(0), at(0), None, None, 0, 0, 0, 0)])


PAGES = "page_id STRING, snapshot_at TIMESTAMP, request_offset BIGINT, body STRING"


def _page(number: int, snapshot: int, names: str | None) -> tuple:
    streams = [{"stream_type": "live", "viewers": 1, "channel": {"name": n}} for n in names or ""]
    return (f"p{number}", at(snapshot), 0, "no page" if names is None else json.dumps({"streams": streams}))


def test_listeners_stay_when_a_page_failed(spark):
    snapshots = [["ab"], ["b", None], ["c"], [None], ["", None], ["cd"], [""], [None], ["a"]]
    rows = [_page(10 * i + j, i, names) for i, pages in enumerate(snapshots) for j, names in enumerate(pages)]
    # The plain rule, snapshot by snapshot.
    watched, want = set(), []
    for i, pages in enumerate(snapshots):
        now = set("".join(p or "" for p in pages)) | (watched if None in pages else set())
        want += [(at(i), c, "join") for c in now - watched] + [(at(i), c, "leave") for c in watched - now]
        watched = now
    pages = spark.createDataFrame(rows, PAGES)
    once, often = run_folder(spark, "watchlist_test"), run_folder(spark, "watchlist_test")
    refresh_watchlist(spark, pages, once)
    # Taking up the snapshots one by one, some runs twice, gives the same.
    for i in range(len(snapshots)):
        for _ in range(1 + i % 2):
            refresh_watchlist(spark, pages.where(pages["snapshot_at"] <= at(i)), often)
    for tables in (once, often):
        assert_same_rows(read_changes(spark, tables).collect(), want)
        assert {r[0] for r in read_watchlist(spark, tables).collect()} == watched
    failed = spark.read.parquet(f"{often}/snapshots").where("failed_pages > 0")
    assert failed.count() == sum(None in p for p in snapshots)
    refresh_watchlist(spark, pages.limit(0), run_folder(spark, "watchlist_test"))
