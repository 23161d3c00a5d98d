"""Edge cases of decoding, chat-server parsing and the dictionary steps (rows built here)."""

import datetime as dt

from pyspark.sql import functions as F

from chatlens.operators import dictionary as dic
from chatlens.operators.listings import viewer_emote_rate
from chatlens.sources import irc, listings
from chatlens.sources.catalog import object_entries, unreadable_files
from chatlens.sources.chat import chat_messages, chat_rejects, classify_records

RECEIVED = dt.datetime(2026, 3, 14, 18, 0, 1)


def records(spark, values):
    return spark.createDataFrame([(0, i, RECEIVED, v) for i, v in enumerate(values)],
                                 "topic_partition INT, topic_offset BIGINT, received_at TIMESTAMP, value STRING")


def test_reject_reasons_in_order(spark):
    # Made-up topic records, each broken in one way.
    values = [
        '{oops', '[1, 2]', '{"message": "m", "time": "2026-03-14 18:00:00"}',
        '{"channel": 5, "message": "m", "time": "2026-03-14 18:00:00"}',
        '{"channel": "#a", "message": null, "time": "2026-03-14 18:00:00"}',
        '{"channel": "#a", "message": "m", "time": "2026-03-14T18:00:00Z"}',
        '{"channel": "#a", "message": "m", "time": "2026-02-30 18:00:00"}',
        '{"channel": "#a", "message": "", "time": "2026-03-14 18:00:00", "color": "red"}',
        '{"channel": "#a", "username": "\\u00e9l\\u00e8ve", "message": "caf\\u00e9 \\ud83d\\ude4f", "time": "2026-03-14 18:00:00"}',
    ]
    got = {r["topic_offset"]: r["reason"] for r in classify_records(records(spark, values)).collect()}
    assert got == {0: "not_json", 1: "not_json", 2: "bad_channel", 3: "bad_channel", 4: "bad_message",
                   5: "bad_time", 6: "bad_time", 7: None, 8: None}
    msgs = {r["topic_offset"]: r for r in chat_messages(records(spark, values)).collect()}
    assert msgs[7]["message"] == "" and msgs[7]["username"] is None
    assert msgs[8]["message"] == "café \U0001F64F" and msgs[8]["username"] == "élève"
    assert msgs[8]["ts"] == dt.datetime(2026, 3, 14, 18, 0, 0)


def test_positions_count_once(spark):
    v = '{"channel": "#a", "message": "m", "time": "2026-03-14 18:00:00"}'
    df = records(spark, [v, "{oops"]).unionByName(records(spark, [v, "{oops"]))
    assert chat_messages(df).count() == 1
    assert chat_rejects(df).count() == 1


def chunks(spark, values):
    return spark.createDataFrame([(i, "a", RECEIVED, v) for i, v in enumerate(values)],
                                 "chunk_id BIGINT, listener STRING, received_at TIMESTAMP, value STRING")


def test_lines_kinds_and_parsing(spark):
    host = "chat.test"
    # Made-up chat-server reads.
    value = ("\r\n:u!u@u.chat.test PRIVMSG #a :x PRIVMSG #b :y\r\n\r\nPING :chat.test\r\n"
             ":v!v@v.chat.test JOIN #room\r\n:w!w@w.chat.test PRIVMSG #a :\r\n"
             ":z!z@z.chat.test PRIVMSG #a :line\u2028two \r\n:chat.test NOTICE * :Login unsuccessful\n")
    lines = irc.raw_lines(chunks(spark, [value]))
    assert [r["line_no"] for r in lines.collect()] == list(range(6))
    kinds = {r["line_no"]: (r["kind"], r["channel"]) for r in irc.line_kinds(lines, host).collect()}
    assert kinds == {0: ("message", None), 1: ("ping", None), 2: ("join", "room"), 3: ("other", None),
                     4: ("message", None), 5: ("login_failure", None)}
    parsed = {r["line_no"]: r for r in irc.parse_chat_lines(lines, host).collect()}
    assert set(parsed) == {0, 4}
    assert (parsed[0]["channel"], parsed[0]["username"], parsed[0]["message"]) == ("#a", "u", "x PRIVMSG #b :y")
    assert parsed[4]["message"] == "line\u2028two "


def test_publish_then_decode_round_trip(spark):
    # Made-up chat-server read with quotes, backslashes and non-ASCII text.
    value = ':u!u@u.irc.chatnet.example PRIVMSG #a :say "hi" \\o/ caf\u00e9 \u2028 \r\n'
    parsed = irc.parse_chat_lines(irc.raw_lines(chunks(spark, [value])))
    published = irc.publish_records(parsed)
    back = chat_messages(published.select(
        F.lit(0).alias("topic_partition"), F.col("line_no").cast("bigint").alias("topic_offset"),
        F.lit(RECEIVED).alias("received_at"), "value")).first()
    src = parsed.first()
    assert (back["channel"], back["username"], back["message"]) == (src["channel"], src["username"], src["message"])
    assert back["ts"] == RECEIVED.replace(microsecond=0)


def test_login_failures_welcome_after_failure(spark):
    h = "irc.chatnet.example"
    df = spark.createDataFrame(
        [(1, "a", dt.datetime(2026, 1, 1, 0, 0, 0), f":{h} NOTICE * :Login unsuccessful\r\n"),
         (2, "a", dt.datetime(2026, 1, 1, 0, 0, 5), f":{h} 001 bot :Welcome\r\n"),
         (3, "b", dt.datetime(2026, 1, 1, 0, 0, 5), f":{h} 001 bot :Welcome\r\n"),
         (4, "b", dt.datetime(2026, 1, 1, 0, 0, 9), f":{h} NOTICE * :Error logging in\r\n")],
        "chunk_id BIGINT, listener STRING, received_at TIMESTAMP, value STRING")
    got = {r["listener"]: (r["failure_lines"], r["welcomed"])
           for r in irc.login_failures(irc.line_kinds(irc.raw_lines(df))).collect()}
    assert got == {"a": (1, True), "b": (1, False)}


def test_repeated_json_key_last_wins(spark):
    files = spark.createDataFrame([("f.json", '{"a":"1","b":"2","a":"3"}')], "path STRING, body STRING")
    assert sorted(tuple(r) for r in object_entries(files, "f.json").collect()) == [("a", "3"), ("b", "2")]


def test_catalog_steps(spark):
    free = spark.createDataFrame([("1", "Wave")], "emote_id STRING, code STRING")
    sub = spark.createDataFrame([("1", "Other"), ("7", "Wave"), ("8", "ok_1"), ("9", "a-b"),
                                 ("10", ":)"), ("11", "\u00e9"), ("12", "")], "emote_id STRING, code STRING")
    paid = dic.paid_only_catalog(sub, free)
    assert sorted(r["emote_id"] for r in paid.collect()) == ["10", "11", "12", "7", "8", "9"]
    assert sorted(r["code"] for r in dic.valid_codes(paid).collect()) == ["Wave", "a-b", "ok_1"]
    usage = spark.createDataFrame([("1", True, 100), ("2", True, 101)], "emote_id STRING, is_free BOOLEAN, usage_count BIGINT")
    assert [r["emote_id"] for r in dic.frequent_emotes(usage, 100).collect()] == ["2"]
    entries = spark.createDataFrame([("9", "Dup", True), ("10", "Dup", True)], "emote_id STRING, code STRING, is_free BOOLEAN")
    assert dic.invert_dictionary(entries).first()["emote_id"] == "10"


def test_global_catalog_ids_text_and_numbers(spark):
    body = '{"A": {"id": "5"}, "B": {"id": 7}, "C": {"id": null}, "D": {"x": 1}, "A2": {"id": "5"}}'
    files = spark.createDataFrame([("catalog/global_emotes.json", body)], "path STRING, body STRING")
    got = sorted(tuple(r) for r in dic.global_catalog(files).collect())
    assert got == [("5", "A2"), ("7", "B")]


def test_catalog_values_that_are_null_and_text_after_the_object(spark):
    files = spark.createDataFrame([("a", '{"x": null, "y": 5, "x2": "null", "y": "6"}'), ("b", '{"x": "1"} junk'),
                                   ("c", '{"x": "1"}, {"y": "2"}'), ("d", "[]"), ("e", None)], "path STRING, body STRING")
    assert {tuple(r) for r in object_entries(files, "a").collect()} == {("x", "null"), ("y", "6"), ("x2", "null")}
    assert object_entries(files, "b").count() == 0
    assert {r["path"] for r in unreadable_files(files, list("abcde")).collect()} == set("bcde")


def test_pages_with_text_after_the_object_are_rejected(spark):
    page = '{"streams": [{"_id": 1, "viewers": 5, "channel": {"name": "a"}}], "vods": [{"_id": "v1"}]}'
    rows = [(i, RECEIVED, RECEIVED, 0, page + end) for i, end in enumerate(["", " \n", " junk", ",{}"])]
    pages = spark.createDataFrame(rows, "page_id BIGINT, fetched_at TIMESTAMP, snapshot_at TIMESTAMP, "
                                        "request_offset INT, body STRING")
    for read, refused in ((listings.normalize_streams, listings.stream_page_rejects),
                          (listings.normalize_videos, listings.video_page_rejects)):
        assert sorted(r["page_id"] for r in read(pages).collect()) == [0, 1]
        assert {(r["page_id"], r["reason"]) for r in refused(pages).collect()} == {(2, "not_json"), (3, "not_json")}


def test_viewer_rate_counts_channels_stored_with_their_mark_only(spark):
    at = dt.datetime(2026, 3, 14, 18)
    streams = spark.createDataFrame([(at, "A", 500)], "snapshot_at TIMESTAMP, channel_name STRING, viewers BIGINT")
    counts = spark.createDataFrame([("#a", at + dt.timedelta(seconds=12), 5), ("a", at + dt.timedelta(seconds=12), 7)],
                                   "channel STRING, window_end TIMESTAMP, total_emotes BIGINT")
    assert [(r["emotes"], r["rate"]) for r in viewer_emote_rate(counts, streams).collect()] == [(5, 10.0)]
