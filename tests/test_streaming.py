"""Streaming jobs equal their batch queries, across micro-batches, repeats and restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chatlens.operators import rollups
from chatlens.plans.context import ChatData
from chatlens.sources.chat import chat_messages
from chatlens.session import exists
from chatlens.sources import sinks
from chatlens.sources.sinks import ROLLUP_COLUMNS, land_new
from chatlens.streaming import jobs
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def landed(spark):
    """sf0.001 chat records landed as two batches of files; the second repeats some positions."""
    data = ChatData(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    folder = tempfile.mkdtemp(prefix="chatlens-test-")
    recs = data.table("chat_records")
    first = recs.where(F.col("topic_partition") < 9)
    second = recs.where(F.col("topic_partition") >= 9).unionByName(first.limit(50))
    return data, folder, first, second


def land(df, folder, part):
    df.repartition(3).write.mode("overwrite").parquet(f"{folder}/landing/part={part}")


def stream_source(folder):
    return f"{folder}/landing/"


def test_rollups_stream_equals_batch_across_restart(spark, landed):
    data, folder, first, second = landed
    dictionary = data.dictionary()
    run = tempfile.mkdtemp(prefix="chatlens-run-")
    land(first, folder, 1)
    jobs.drain(jobs.start_rollups(spark, stream_source(folder), dictionary, f"{run}/tables",
                                  f"{run}/ckpt", jobs.DRAIN_TRIGGER, max_files_per_trigger=1,
                                  keep_updates=True))
    land(second, folder, 2)
    jobs.drain(jobs.start_rollups(spark, stream_source(folder), dictionary, f"{run}/tables",
                                  f"{run}/ckpt", jobs.DRAIN_TRIGGER, max_files_per_trigger=1,
                                  keep_updates=True))
    both = first.unionByName(second)
    msgs = chat_messages(both)
    for name, batch in (("channel_counts", rollups.channel_counts(msgs, dictionary)),
                        ("emote_counts", rollups.emote_counts(msgs, dictionary)),
                        ("topic_counts", rollups.topic_counts(msgs))):
        stored = spark.read.parquet(f"{run}/tables/{name}").select(*ROLLUP_COLUMNS[name])
        assert_same_rows(stored.collect(), batch.collect())
    # Compaction of the per-batch update folders gives the same table.
    compacted = jobs.compact_updates(spark, f"{run}/tables/_updates/channel_counts", f"{run}/compacted")
    assert_same_rows(compacted.collect(), rollups.channel_counts(msgs, dictionary).collect())


def test_chat_source_and_running_totals(spark, landed):
    data, folder, first, second = landed
    land(first, folder, 1)
    land(second, folder, 2)
    run = tempfile.mkdtemp(prefix="chatlens-run-")
    jobs.drain(jobs.start_chat_source(spark, stream_source(folder), f"{run}/out", f"{run}/bad",
                                      f"{run}/ckpt", jobs.DRAIN_TRIGGER))
    msgs = chat_messages(first.unionByName(second))
    got = spark.read.parquet(f"{run}/out").select(*msgs.columns)
    assert_same_rows(got.collect(), msgs.collect())
    dictionary = data.dictionary()
    jobs.drain(jobs.start_running_totals(spark, stream_source(folder), dictionary, f"{run}/totals",
                                         f"{run}/ckpt2", jobs.DRAIN_TRIGGER))
    want = (rollups.emote_counts(msgs, dictionary).groupBy("emote_name", "is_free")
            .agg(F.sum("count").alias("total")))
    assert_same_rows(jobs.read_running_totals(spark, f"{run}/totals").collect(), want.collect())


def chat(offset, time, text="Kappa"):
    """A made-up chat record."""
    value = '{"channel": "#a", "username": "u", "message": "%s", "time": "%s"}' % (text, time)
    return 0, offset, dt.datetime(2026, 3, 14, 18, tzinfo=dt.timezone.utc), value


def test_wrong_clocks_and_late_records_lose_nothing(spark):
    """One sender's clock is ten years ahead; later records are hours late or repeat a position."""
    run = tempfile.mkdtemp(prefix="chatlens-run-")
    schema = "topic_partition INT, topic_offset BIGINT, received_at TIMESTAMP, value STRING"
    dictionary = spark.createDataFrame([("Kappa", "1", True, 500)],
                                       "code STRING, emote_id STRING, is_free BOOLEAN, usage_count BIGINT")
    drops = [[chat(1, "2036-01-01 00:00:00"), chat(2, "2026-03-14 18:00:00")],
             [chat(3, "2026-03-14 18:00:01"), chat(4, "2026-03-14 08:00:00"), chat(2, "2026-03-14 18:00:00")],
             [chat(5, "2026-03-14 18:00:02", "Kappa Kappa")]]
    for i, rows in enumerate(drops):
        frame = spark.createDataFrame(rows, schema)
        frame.coalesce(1).write.mode("overwrite").parquet(f"{run}/landing/part={i}")
        jobs.drain([jobs.start_rollups(spark, f"{run}/landing/", dictionary, f"{run}/tables", f"{run}/a",
                                       jobs.DRAIN_TRIGGER),
                    jobs.start_running_totals(spark, f"{run}/landing/", dictionary, f"{run}/totals", f"{run}/b",
                                              jobs.DRAIN_TRIGGER)])
    stored = spark.read.parquet(f"{run}/tables/channel_counts")
    got = {r[0]: r[1] for r in stored.selectExpr("string(window_end)", "global_emotes").collect()}
    assert got == {"2036-01-01 00:00:12": 1, "2026-03-14 18:00:12": 4, "2026-03-14 08:00:12": 1}
    assert [tuple(r) for r in jobs.read_running_totals(spark, f"{run}/totals").collect()] == [("Kappa", True, 6)]


def test_running_a_batch_again_changes_nothing(spark):
    run = tempfile.mkdtemp(prefix="chatlens-run-")
    rows = spark.createDataFrame([(1, dt.datetime(2026, 3, 14, 18)), (2, dt.datetime(2026, 3, 14, 18))],
                                 "k INT, t TIMESTAMP")
    for _ in range(3):
        assert land_new(rows, F.col("t"), ["k"], f"{run}/t").count() == 2
    assert sorted(r["k"] for r in spark.read.parquet(f"{run}/t").collect()) == [1, 2]


KAPPA = [("Kappa", "1", True, 500)], "code STRING, emote_id STRING, is_free BOOLEAN, usage_count BIGINT"


def test_a_job_with_a_new_checkpoint_keeps_what_is_stored(spark):
    """Two jobs, each with its own landing folder and checkpoint, write the same tables."""
    run = tempfile.mkdtemp(prefix="chatlens-run-")
    schema = "topic_partition INT, topic_offset BIGINT, received_at TIMESTAMP, value STRING"
    dictionary = spark.createDataFrame(*KAPPA)
    for job in range(2):
        records = [chat(10 * job + i, "2026-03-14 18:00:00") for i in range(10)]
        spark.createDataFrame(records, schema).write.parquet(f"{run}/landing{job}/part=0")
        jobs.drain(jobs.start_rollups(spark, f"{run}/landing{job}/", dictionary, f"{run}/tables", f"{run}/check{job}",
                                      jobs.DRAIN_TRIGGER, keep_updates=True))
    assert spark.read.parquet(f"{run}/tables/messages").count() == 20
    assert [r["global_emotes"] for r in spark.read.parquet(f"{run}/tables/channel_counts").collect()] == [20]
    compacted = jobs.compact_updates(spark, f"{run}/tables/_updates/channel_counts", f"{run}/compacted")
    assert [r["global_emotes"] for r in compacted.collect()] == [20]


def test_a_batch_reads_only_the_buckets_it_touches_and_merges_their_files(spark, monkeypatch):
    run = tempfile.mkdtemp(prefix="chatlens-run-")
    path, noon = f"{run}/t", dt.datetime(2026, 3, 14, 12)
    many = spark.range(1000).select(F.col("id").alias("k"), (F.lit(noon) + F.make_dt_interval(mins=F.col("id") * 10)).alias("t"))
    land_new(many, F.col("t"), ["k"], path)
    listed = []
    monkeypatch.setattr(sinks, "exists", lambda spark, folder: listed.append(folder) or exists(spark, folder))
    for i in range(sinks.MOST_FILES + 1):
        rows = spark.createDataFrame([(0, noon), (2000 + i, noon)], many.schema)
        landed = land_new(rows, F.col("t"), ["k"], path)
    assert set(listed) == {f"{path}/date=2026-03-14/bucket={{72}}"}
    assert all("/bucket=72/" in f for f in landed.inputFiles())
    assert len(landed.inputFiles()) < sinks.MOST_FILES and landed.count() == sinks.MOST_FILES + 2
    assert spark.read.parquet(path).count() == 1000 + sinks.MOST_FILES + 1


def test_an_interrupted_merge_is_made_good(spark):
    """The copy made before a merge holds a row that the table lost when the job ended."""
    run = tempfile.mkdtemp(prefix="chatlens-run-")
    rows = spark.createDataFrame([(k, dt.datetime(2026, 3, 14, 18)) for k in range(5)], "k INT, t TIMESTAMP")
    landed = land_new(rows, F.col("t"), ["k"], f"{run}/t")
    landed.write.parquet(f"{run}/lost-merging")
    land_new(rows.where("k < 3"), F.col("t"), ["k"], f"{run}/lost")
    for _ in range(2):
        sinks.restore_merged(spark, f"{run}/lost", ["k"])
        assert sorted(r["k"] for r in spark.read.parquet(f"{run}/lost").collect()) == [0, 1, 2, 3, 4]


def test_only_a_missing_path_is_absent(spark):
    assert not exists(spark, tempfile.mkdtemp() + "/none")
    with pytest.raises(Exception, match="nosuchscheme"):
        exists(spark, "nosuchscheme://host/table")


def test_backfill_is_idempotent_and_equals_batch(spark, sf0001):
    from chatlens.plans import rollups as rollup_plans
    from chatlens.plans.streaming import chat_backfill
    run = tempfile.mkdtemp(prefix="chatlens-run-")
    first = chat_backfill(spark, sf0001, tables=f"{run}/tables").collect()
    second = chat_backfill(spark, sf0001, tables=f"{run}/tables").collect()
    assert_same_rows(first, second)
    assert_same_rows(second, rollup_plans.emote_counts(spark, sf0001).collect())
    stored = spark.read.parquet(f"{run}/tables/channel_counts").select(*ROLLUP_COLUMNS["channel_counts"])
    assert_same_rows(stored.collect(), rollup_plans.channel_counts(spark, sf0001).collect())
