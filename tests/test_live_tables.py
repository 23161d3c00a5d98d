"""Reports, boards and repairs over the tables that live jobs keep; broker records."""

import datetime as dt
import json

from chatlens.plans import reports
from chatlens.plans.context import ChatData
from chatlens.session import run_folder
from chatlens.sources import broker
from chatlens.sources.sinks import ROLLUP_COLUMNS, with_bucket, write_buckets
from chatlens.sources.tables import table_path
from chatlens.streaming import jobs
from chatlens.streaming.repair import repair_table, wrong_windows
from tests.helpers import assert_same_rows


def test_reports_and_boards_come_from_stored_tables(spark, sf0001):
    data, run = ChatData(spark, sf0001), run_folder(spark, "dashboard_test")
    jobs.drain(jobs.start_dashboard(spark, table_path(sf0001, "chat_records"), data.dictionary(), data.topic_ids(),
                                    f"{run}/tables", f"{run}/boards", f"{run}/checkpoint", trigger=jobs.DRAIN_TRIGGER))
    stored = reports.top_channels(spark, sf0001, tables=f"{run}/tables")
    assert_same_rows(stored.collect(), reports.top_channels(spark, sf0001).collect())
    assert_same_rows(spark.read.parquet(f"{run}/boards/channels").collect(), stored.collect())
    boards = spark.read.parquet(f"{run}/boards/emotes")
    channel = boards.orderBy("channel").first()["channel"]
    board = boards.where(boards["channel"] == channel)
    assert_same_rows(board.select("is_free", "rank", "emote_name", "count", "emote_id").collect(),
                     reports.top_emotes(spark, sf0001, channel).collect())
    assert all(r["image_url"].endswith(f"/v1/{r['emote_id']}/5.0") for r in board.collect())


def test_repair_restores_damaged_windows_only(spark):
    at = [dt.datetime(2026, 3, 1, h) for h in (1, 2, 3)]
    schema = "window_end TIMESTAMP, channel STRING, global_emotes BIGINT, subscriber_emotes BIGINT, total_emotes BIGINT"
    truth = spark.createDataFrame([(at[0], "#a", 1, 0, 1), (at[1], "#a", 0, 0, 0), (at[2], "#b", 2, 1, 3)], schema)
    table = run_folder(spark, "repair_test")
    damaged = spark.createDataFrame([(at[0], "#a", 1, 0, 1), (at[2], "#b", 1, 1, 2)], schema)
    write_buckets(with_bucket(damaged, damaged["window_end"]), table)
    untouched = [f for f in spark.read.parquet(table).where("hour(window_end) = 1").inputFiles() if "bucket=6" in f]

    def stored():
        return spark.read.parquet(table).select(*ROLLUP_COLUMNS["channel_counts"])

    assert_same_rows(wrong_windows(truth, stored()).collect(),
                     [(at[1], "#a", None, None, 0, 0), (at[2], "#b", 1, 1, 2, 1)])
    repair_table(truth, table, "channel_counts")
    assert_same_rows(stored().collect(), truth.collect())
    assert wrong_windows(truth, stored()).count() == 0
    assert untouched and set(untouched) <= set(stored().inputFiles())


def test_broker_records_become_chat_records(spark):
    when = dt.datetime(2026, 3, 1)
    sent = spark.createDataFrame([(None, bytearray("{é".encode()), "chat", 3, 7, when)],
                                 "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP")
    assert [tuple(r) for r in broker.chat_records(sent).collect()] == [(3, 7, when, "{é")]
    assert json.loads(broker.starting_offsets("chat", 3, {1: 40})) == {"chat": {"0": -2, "1": 40, "2": -2}}
