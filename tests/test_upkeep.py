"""Stored counts per archived video, timelines at several resolutions, and dictionary versions."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from chatlens.operators import dictionary as dic
from chatlens.plans import rollups as rollup_plans
from chatlens.plans import streaming as plans
from chatlens.plans.context import ChatData
from chatlens.session import run_folder
from chatlens.sources.sinks import read_by_date
from chatlens.sources.usage import count_new_videos, total_usage
from chatlens.streaming import jobs, timelines, upkeep
from tests.helpers import assert_same_rows

ENTRIES = [("1", "Kappa", True), ("2", "Kappa", False), ("3", "Pog", True)]
RECORDS = "topic_partition INT, topic_offset BIGINT, received_at TIMESTAMP, value STRING"
UTC = dt.timezone.utc


def test_only_new_videos_are_counted(spark):
    entries = spark.createDataFrame(ENTRIES, "emote_id STRING, code STRING, is_free BOOLEAN")
    table = run_folder(spark, "usage_test")

    def run(chat, listed, catalog=entries):
        archive = spark.createDataFrame(chat, "video_id STRING, message STRING")
        manifest = spark.createDataFrame([(v,) for v in listed], "video_id STRING")
        return {tuple(r) for r in count_new_videos(archive, manifest, catalog, table).collect()}

    first = {("a", "1", True, 2), ("a", "2", False, 2)}
    chat = [("a", "Kappa Kappa x"), ("b", "no emotes"), ("c", "Pog"), ("unlisted", "Pog")]
    assert run(chat[:2], ["a", "b", "c"]) == first
    # Counted chat isn't read again: here it has other texts by now, and the count stays.
    later = [("a", "Pog Pog"), ("b", "Pog"), *chat[2:]]
    assert run(later, ["a", "b", "c"]) == first | {("c", "3", True, 1)}
    assert run(later, ["a", "b", "c"]) == first | {("c", "3", True, 1)}
    # A run that ended before it was marked as done counts for nothing.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table)
    folder = files.first()["path"].split("/catalog=")[1].split("/")[0]
    spark.createDataFrame([("d", "3", True, 9), ("d", None, None, 0)],
                          "video_id STRING, emote_id STRING, is_free BOOLEAN, usage_count BIGINT") \
        .write.parquet(f"{table}/catalog={folder}/counts/run=broken")
    assert ("d", "3", True, 1) in run([*later, ("d", "Pog")], ["a", "b", "c", "d"])
    # Another catalog is counted in full.
    assert run(later, ["a", "b", "c"], entries.where("emote_id = '3'")) == {("a", "3", True, 2), ("b", "3", True, 1), ("c", "3", True, 1)}


def test_usage_of_all_videos_is_the_full_count(spark, sf0001):
    data = ChatData(spark, sf0001)
    table = run_folder(spark, "usage_test")
    stored = data.usage_by_video(table)
    assert_same_rows(total_usage(stored).collect(), dic.historical_usage(data.archive(), data.catalog_entries()).collect())
    assert_same_rows(ChatData(spark, sf0001, usage=table).build_dictionary(10).collect(), data.build_dictionary(10).collect())


def test_timelines_add_up_at_every_resolution(spark):
    """Three batches; the last ones bring late messages to windows at the edges of hours and buckets."""
    run = run_folder(spark, "timeline_test")
    dictionary = spark.createDataFrame([("Kappa", "1", True, 500)],
                                       "code STRING, emote_id STRING, is_free BOOLEAN, usage_count BIGINT")
    times = [["18:00:00", "18:59:50", "19:00:00", "19:05:01", "23:59:59"], ["18:54:59", "18:55:00", "18:59:48", "19:09:59"],
             ["17:59:59", "19:00:05", "19:00:00", "00:00:00"]]
    for i, batch in enumerate(times):
        rows = [(0, 10 * i + j, dt.datetime(2026, 3, 15),
                 '{"channel": "#a", "username": "u", "message": "Kappa", "time": "2026-03-14 %s"}' % t)
                for j, t in enumerate(batch)]
        spark.createDataFrame(rows, RECORDS).write.parquet(f"{run}/landing/part={i}")
        jobs.drain(timelines.start_timelines(spark, f"{run}/landing/", dictionary, f"{run}/tables", f"{run}/checkpoint",
                                             jobs.DRAIN_TRIGGER))
    expected = Counter()
    for t in sum(times, []):
        at = dt.datetime.fromisoformat(f"2026-03-14 {t}+00:00").timestamp()
        window = at // 12 * 12 + 12
        expected.update((s, int(-(-window // s) * s)) for s in (12, 300, 3600))
    got = timelines.read_resolutions(spark, f"{run}/tables").select("resolution", F.unix_seconds("bucket_end"), "total_emotes")
    assert {(s, end): n for s, end, n in got.collect()} == expected
    week = timelines.read_timeline(spark, f"{run}/tables", "a", dt.datetime(2026, 3, 15), 10080)
    day = timelines.read_timeline(spark, f"{run}/tables", "a", dt.datetime(2026, 3, 15), 1440)
    for found, seconds in ((week, 3600), (day, 300)):
        assert sorted(r["total"] for r in found.collect()) == sorted(n for (s, _), n in expected.items() if s == seconds)
        assert all(f"channel_counts_{seconds}/" in f for f in found.inputFiles())
    assert timelines.resolution(10) == 12


def test_timeline_query_keeps_its_laws(spark, sf0001):
    rows = plans.timeline_rollups(spark, sf0001).persist()
    finest = rows.where("resolution = 12").select("bucket_end", "channel", "global_emotes", "subscriber_emotes", "total_emotes")
    assert_same_rows(finest.collect(), rollup_plans.channel_counts(spark, sf0001).collect())
    sums = rows.groupBy("channel", "resolution").agg(F.sum("global_emotes").alias("n"), F.sum("total_emotes").alias("m"))
    assert sums.select("channel", "n", "m").distinct().count() == rows.select("channel").distinct().count()


def test_frequent_emotes_join_from_the_next_whole_hour(spark):
    """Pog is frequent enough after its third use; messages match the version of their own time."""
    run = run_folder(spark, "upkeep_test")
    candidates = spark.createDataFrame([("Kappa", True, "1", 9), ("Pog", True, "3", 0), ("Pog", False, "4", 2), ("Rare", True, "5", 2)],
                                       "code STRING, is_free BOOLEAN, emote_id STRING, archive_uses BIGINT")
    # (arrival, time of the message, text), in two batches
    batches = [[("18:10", "18:10", "Pog Kappa"), ("18:20", "18:20", "Pog")],
               [("19:30", "19:30", "Pog x"), ("20:05", "20:05", "Pog Pog"), ("20:10", "18:59", "Pog"), ("20:11", "19:59", "Pog")]]
    for i, batch in enumerate(batches):
        rows = [(i, j, dt.datetime.fromisoformat(f"2026-03-14 {came}:00+00:00"),
                 '{"channel": "#a", "username": "u", "message": "%s", "time": "2026-03-14 %s:00"}' % (text, sent))
                for j, (came, sent, text) in enumerate(batch)]
        spark.createDataFrame(rows, RECORDS).write.parquet(f"{run}/landing/part={i}")
        jobs.drain(upkeep.start_upkeep(spark, f"{run}/landing/", candidates, f"{run}/tables", f"{run}/checkpoint", 2,
                                       jobs.DRAIN_TRIGGER))
    got = upkeep.read_versions(spark, f"{run}/tables").select("code", "is_free", F.hour("valid_from"), "uses").collect()
    assert {tuple(r) for r in got} == {("Kappa", True, None, 1), ("Pog", True, 20, 2), ("Pog", False, 19, 4)}


def test_refresh_query_keeps_its_law(spark, sf0001):
    data = ChatData(spark, sf0001)
    found = plans.dictionary_refresh(spark, sf0001, min_count=10).persist()
    always = found.where("valid_from is null")
    assert_same_rows(always.select("code", "is_free").collect(), data.build_dictionary(10).select("code", "is_free").collect())
    assert found.where("valid_from is not null").count() > 0
    uses = read_by_date(spark, data.rollup_path("emote_counts"), ["window_end", "channel", "emote_name", "is_free", "count"])
    known = {(r[0], r[1]): r[2] for r in uses.groupBy("emote_name", "is_free").agg(F.sum("count")).collect()}
    assert all(r["uses"] == known[r["code"], r["is_free"]] for r in always.collect() if (r["code"], r["is_free"]) in known)
