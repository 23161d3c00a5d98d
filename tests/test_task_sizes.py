"""What jobs over long chats keep small: repeated decoding, and the memory of one task."""

import datetime as dt

from pyspark.sql import functions as F

from chatlens.operators.sketches import approx_chatters
from chatlens.plans import context, reports
from chatlens.plans.context import ChatData
from chatlens.sources.sinks import ROLLUP_COLUMNS
from tests.helpers import assert_same_rows

RECORDS = "topic_partition INT, topic_offset BIGINT, received_at TIMESTAMP, value STRING"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def made_up_chat(spark, folder, n=40):
    """Chat made up for the test; each record comes twice, and one is invalid."""
    value = '{"channel": "#a%d", "username": "u%d", "message": "Kappa AFooty hi", "time": "2026-03-14 18:%02d:%02d"}'
    rows = [(i % 3, i, dt.datetime(2026, 3, 14, 18), value % (i % 2, i % 5, i // 60, i % 60)) for i in range(n)]
    rows.append((0, n, dt.datetime(2026, 3, 14, 18), "{oops"))
    spark.createDataFrame(rows * 2, RECORDS).write.parquet(f"{folder}/chat_records.parquet")
    spark.createDataFrame([("Kappa", "1", True, 500)], "code STRING, emote_id STRING, is_free BOOLEAN, usage_count BIGINT") \
        .write.parquet(f"{folder}/dictionary")
    return str(folder)


def test_stored_messages_are_decoded_once(spark, tmp_path):
    folder = made_up_chat(spark, tmp_path)
    spark.conf.set("chatlens.dictionary", f"{folder}/dictionary")
    try:
        data, plain = ChatData(spark, folder, store_messages=True), ChatData(spark, folder)
        assert_same_rows(data.messages().select(*plain.messages().columns).collect(), plain.messages().collect())
        for name in ROLLUP_COLUMNS:
            rollup = data.build_rollup(name)
            assert "chat_records" not in plan(rollup) and "parseJson" not in plan(rollup)
            assert rollup.count() and assert_same_rows(rollup.collect(), plain.build_rollup(name).collect()) is None
    finally:
        spark.conf.unset("chatlens.dictionary")


def test_longer_chat_is_divided_among_more_tasks(spark, tmp_path, monkeypatch):
    folder = made_up_chat(spark, tmp_path)
    few, rows = ChatData(spark, folder).messages(), ChatData(spark, folder).messages().collect()
    assert few.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(context, "TASK_BYTES", 100)
    data = ChatData(spark, folder)
    many = data.state("chat_records")[1] / 100
    for chat in (data.messages(), data.rejects()):
        assert many <= chat.rdd.getNumPartitions() < many + 1
    assert_same_rows(data.messages().collect(), rows)
    assert data.rejects().count() == 1


def test_boards_of_divided_chat_are_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(context, "TASK_BYTES", 100)
    folder = made_up_chat(spark, tmp_path)
    spark.conf.set("chatlens.dictionary", f"{folder}/dictionary")
    try:
        assert "hashpartitioning(topic_partition" in plan(ChatData(spark, folder).build_rollup("emote_counts"))
        assert ChatData(spark, folder).chat_parts() > spark.sparkContext.defaultParallelism
        assert_same_rows(reports.top_emotes(spark, folder, "a1").collect(), [(True, 1, "Kappa", 20, "1")])
        assert_same_rows(reports.attach_emote_ids(spark, folder).groupBy("channel", "emote_id").agg(F.sum("count")).collect(),
                         [("#a0", "1", 20), ("#a1", "1", 20)])
    finally:
        spark.conf.unset("chatlens.dictionary")


def test_rollups_of_longer_chat_are_summed_in_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(context, "TASK_BYTES", 100)
    folder = made_up_chat(spark, tmp_path, 600)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("chatlens.dictionary", f"{folder}/dictionary")
    # Without adaptive execution each task that sums counts writes a file of its own.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stored = ChatData(spark, folder).rollup("emote_counts")
        assert len(stored.inputFiles()) > 2 * int(before)
        assert_same_rows(stored.groupBy("channel", "emote_name").agg(F.sum("count")).collect(),
                         [("#a0", "Kappa", 300), ("#a1", "Kappa", 300)])
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("chatlens.dictionary")


def test_chatter_sketches_are_as_small_as_their_groups(spark):
    """One large channel, small ones, and one whose chatters have no name."""
    start = F.lit(dt.datetime(2026, 3, 14, 18))
    large = spark.range(20_000).select(F.lit("#large").alias("channel"), F.col("id").cast("string").alias("username"), start.alias("ts"))
    small = spark.range(600).select(F.concat(F.lit("#s"), (F.col("id") % 200).cast("string")).alias("channel"),
                                    F.when(F.col("id") % 200 > 0, F.element_at(F.array(F.lit(""), F.lit("a"), F.lit("b")),
                                                                              (F.col("id") / 200).cast("int") + 1)), start)
    found = approx_chatters(large.union(small))
    # A sketch of fixed size takes 13 KB for each group of a task.
    assert "approx_count_distinct" not in plan(found)
    got = {r["channel"]: r["est_chatters"] for r in found.collect()}
    assert abs(got.pop("#large") - 20_000) <= 1000
    assert got == {f"#s{i}": 3 if i else 0 for i in range(200)}
