"""Windows and boards that live jobs keep current, against the batch results over the same chat."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatlens.operators import reports, rollups
from chatlens.plans import rollups as rollup_plans
from chatlens.plans import streaming as plans
from chatlens.session import run_folder
from chatlens.sources.chat import chat_messages
from chatlens.sources.sinks import with_bucket, write_buckets
from chatlens.streaming import jobs, sliding, trends
from tests.helpers import assert_same_rows

RECORDS = "topic_partition INT, topic_offset BIGINT, received_at TIMESTAMP, value STRING"


def land(spark, run: str, number: int, said: list[tuple[str, str, str]]) -> None:
    """Chat made up for the test: (channel, time of day, text)."""
    rows = [(0, 100 * number + i, dt.datetime(2026, 3, 15),
             '{"channel": "%s", "username": "u", "message": "%s", "time": "2026-03-14 %s"}' % (channel, text, time))
            for i, (channel, time, text) in enumerate(said)]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{run}/landing/part={number}")


@pytest.fixture(scope="module")
def dictionary(spark):
    return spark.createDataFrame([("Kappa", "1", True, 500), ("Pog", "2", False, 500)],
                                 "code STRING, emote_id STRING, is_free BOOLEAN, usage_count BIGINT")


@pytest.mark.parametrize("length, slide", [(60, 12), (1200, 48)])
def test_sliding_windows_take_late_messages(spark, dictionary, length, slide):
    run = run_folder(spark, "sliding_test")
    batches = [[("#a", "18:00:00", "Kappa Kappa"), ("#a", "18:09:59", "Pog"), ("#b", "18:30:00", "nothing"), ("#a", "23:59:59", "Pog")],
               [("#a", "18:09:47", "Kappa"), ("#a", "18:10:00", "Kappa"), ("#b", "18:29:10", "Pog")],
               [("#a", "17:59:59", "Pog"), ("#a", "00:00:00", "x"), ("#c", "18:19:48", "Kappa")]]
    for i, batch in enumerate(batches):
        land(spark, run, i, batch)
        jobs.drain(sliding.start_sliding(spark, f"{run}/landing/", dictionary, f"{run}/tables", f"{run}/checkpoint", length, slide,
                                         jobs.DRAIN_TRIGGER))
    messages = chat_messages(spark.read.schema(RECORDS).parquet(f"{run}/landing").drop("part"))
    assert_same_rows(sliding.read_sliding(spark, f"{run}/tables", length, slide).collect(),
                     rollups.sliding_counts(messages, dictionary, length, slide).collect())


def test_sliding_query_equals_the_batch(spark, sf0001):
    assert_same_rows(plans.live_sliding_counts(spark, sf0001).collect(), rollup_plans.minute_counts(spark, sf0001).collect())


def test_slides_that_cut_panes_are_refused(spark, dictionary):
    for length, slide in ((60, 10), (60, 24)):
        with pytest.raises(ValueError):
            sliding.start_sliding(spark, "landing", dictionary, "tables", "checkpoint", length, slide)


def test_boards_are_ranked_again_only_where_something_changed(spark, dictionary):
    run = run_folder(spark, "boards_test")
    boards, tables = f"{run}/boards", f"{run}/tables"
    counts = "window_end TIMESTAMP, channel STRING, emote_name STRING, is_free BOOLEAN, count BIGINT"
    at = [dt.datetime(2026, 3, 14, 18, m, tzinfo=dt.timezone.utc) for m in range(30)]
    names = [f"#c{i}" for i in range(40)]
    keeper = jobs.EmoteBoards(spark, tables, f"{boards}/emotes", dictionary, 10, 10, "{id}")

    def store(rows):
        write_buckets(with_bucket(spark.createDataFrame(rows, counts), F.col("window_end")), f"{tables}/emote_counts")

    def check(as_of):
        keeper.refresh(as_of)
        full = reports.emote_boards(spark.read.schema(counts).parquet(f"{tables}/emote_counts"), dictionary, as_of, 10, 10, "{id}")
        assert_same_rows(jobs.read_boards(spark, boards).collect(), full.collect())
        return set(spark.read.parquet(f"{boards}/emotes").inputFiles())

    first = [(at[5], "#c0", "Kappa", True, 3)] + [(at[9], n, "Pog", False, 1) for n in names]
    store(first)
    before = check(at[9])
    # One busy channel: the boards of the other groups stay the files they were.
    store([*first, (at[9], "#c1", "Kappa", True, 7)])
    keeper.arrived(spark.createDataFrame([("#c1",)], "channel STRING"))
    after = check(at[9])
    assert len(before - after) == 1 and len(after - before) == 1
    # The only Kappa of #c0 becomes too old without a new message there.
    store([(at[16], "#c2", "Kappa", True, 1)])
    keeper.arrived(spark.createDataFrame([("#c2",)], "channel STRING"))
    check(at[16])
    # Everything but #c3 becomes too old, and groups without a board are emptied.
    store([(at[16], "#c2", "Kappa", True, 1), (at[19], "#c3", "Pog", False, 2)])
    keeper.arrived(spark.createDataFrame([("#c3",)], "channel STRING"))
    check(at[19])
    assert jobs.read_boards(spark, boards).count() == 2


def test_trends_count_chatters_not_uses(spark, dictionary):
    as_of = dt.datetime(2026, 3, 14, 18, 20, tzinfo=dt.timezone.utc)
    old, new = (as_of - dt.timedelta(minutes=m) for m in (10, 9))
    rows = [(new, "free", "Kappa", "a"), (new, "free", "Kappa", "b"), (as_of, "free", "Kappa", "a"), (old, "free", "Kappa", "a"),
            (new, "paid", "Pog", "a"), (old, "paid", "Pog", "b"), (as_of - dt.timedelta(minutes=20), "topic", "Footy", "a"),
            (new, "topic", "Footy", "a")]
    users = spark.createDataFrame(rows, "window_end TIMESTAMP, kind STRING, emote_name STRING, username STRING")
    assert_same_rows(trends.rising_tokens(users, as_of).collect(), [("free", 1, "Kappa", 2, 1), ("topic", 1, "Footy", 1, 0)])


def test_trends_go_on_after_a_restart(spark, dictionary):
    run = run_folder(spark, "trends_test")
    for i, batch in enumerate([[("#a", "18:00:00", "Kappa Kappa")], [("#b", "18:05:00", "Pog"), ("#a", "18:00:00", "Kappa")]]):
        land(spark, run, i, batch)
        jobs.drain(trends.start_trends(spark, f"{run}/landing/", dictionary, f"{run}/tables", f"{run}/board", f"{run}/checkpoint",
                                       trigger=jobs.DRAIN_TRIGGER))
    assert_same_rows(trends.read_board(spark, f"{run}/board").collect(), [("free", 1, "Kappa", 1, 0), ("paid", 1, "Pog", 1, 0)])
