"""Physical plans: broadcast dictionary, no Python evaluation, pruned scans and dates."""

import datetime as dt
import re

from chatlens.plans import chat, dictionary, reports, rollups
from chatlens.plans.context import ChatData


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_channel_counts_broadcasts_dictionary_without_python(spark, sf0001):
    p = plan(rollups.channel_counts(spark, sf0001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_messages_are_shuffled_once_by_position(spark, sf0001):
    for query in (rollups.message_tier_counts, rollups.message_histogram):
        assert len(re.findall(r"Exchange hashpartitioning", plan(query(spark, sf0001)))) == 1
    trend = plan(rollups.hourly_channel_counts(spark, sf0001))
    assert len(re.findall(r"Exchange hashpartitioning\(topic_partition", trend)) == 1


def test_messages_off_topic_are_not_shuffled(spark, sf0001):
    for query in (chat.topic_tokens, rollups.topic_counts):
        p = plan(query(spark, sf0001))
        below = p[p.index("Exchange hashpartitioning(topic_partition"):]
        assert re.search(r"Filter .*Contains\(message#\d+, Footy\)", below)


def test_content_is_sorted_by_its_hash_first(spark, sf0001):
    sorts = re.findall(r"Sort \[(\w+)#", plan(chat.dedupe_records(spark, sf0001)))
    assert sorts and set(sorts) == {"_hash"}


def test_archive_scan_reads_only_needed_columns(spark, sf0001):
    p = plan(dictionary.historical_usage(spark, sf0001))
    assert "ReadSchema: struct<video_id:string,message:string>" in p


def test_rollup_range_read_prunes_dates(spark, sf0001):
    data = ChatData(spark, sf0001)
    as_of = data.latest_window()
    df = data.rollup("channel_counts", as_of - dt.timedelta(minutes=10), as_of)
    p = plan(df)
    assert "PartitionFilters: [isnotnull(date" in p


def test_reports_run_on_empty_range(spark, sf0001):
    far = dt.datetime(2001, 1, 1)
    assert reports.top_channels(spark, sf0001, as_of=far).count() == 0
    assert reports.channel_timeline(spark, sf0001, channel="nobody", as_of=far).count() == 0
    assert reports.timeline_bounds(spark, sf0001, channel="nobody", as_of=far).count() == 1


def test_new_chat_does_not_rebuild_the_dictionary(spark, sf0001, tmp_path):
    """A copy of the landed tables gets one more chat record."""
    for name in ("chat_records", "archive_chat", "video_pages", "catalog_files", "channel_emote_sets"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = ChatData(spark, str(tmp_path))
    paths = before.dictionary_path(), before.rollup_path("channel_counts")
    again = ChatData(spark, str(tmp_path))
    assert (again.dictionary_path(), again.rollup_path("channel_counts")) == paths
    value = '{"channel": "#new", "username": "u", "message": "hi", "time": "2026-03-14 18:00:00"}'
    spark.createDataFrame([(0, 10**9, dt.datetime(2026, 3, 14, 18), value)],
                          "topic_partition INT, topic_offset BIGINT, received_at TIMESTAMP, value STRING") \
        .write.mode("append").parquet(f"{tmp_path}/chat_records.parquet")
    after = ChatData(spark, str(tmp_path))
    assert after.dictionary_path() == paths[0]
    assert after.rollup("channel_counts").where("channel = '#new'").count() == 1
    spark.conf.set("chatlens.dictionary", "/tables/dictionary")
    assert after.dictionary_path() == "/tables/dictionary"
    spark.conf.unset("chatlens.dictionary")
