"""Long-running chat jobs on Structured Streaming.

Each job declares its input schema and keeps its progress in a checkpoint folder. The source of
truth is a table of decoded messages in buckets of event time. A micro-batch first adds the
messages whose position is new, then recomputes what depends on them for the buckets it touched,
with the batch operators, and replaces those buckets. Running a batch twice changes nothing, and a
job that starts with a new checkpoint on stored tables goes on with them.

No watermark is used: event times come from the senders' clocks, and one clock that is years ahead
would drop everybody else's messages. A record counts in its window however late it arrives.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.operators import rollups
from chatlens.operators.matching import occurrences, tokens
from chatlens.functions.columns import IMAGE_URL, channel_name, image_url, tumbling_end
from chatlens.operators import reports
from chatlens.operators.reports import DEFAULT_LOOKBACK_MINUTES, channel_timeline
from chatlens.session import exists, latest_time
from chatlens.sources import irc
from chatlens.sources.chat import POSITION, classify_records
from chatlens.sources.sinks import (
    BUCKET, BUCKET_MINUTES, DATE_COL, ROLLUP_COLUMNS, ROLLUP_KEYS, buckets_between, land_new, latest_window, read_buckets,
    read_stored, restore_merged, stored_schema, with_bucket, write_buckets, write_by_date,
)
from chatlens.sources.tables import read_table_stream

LIVE_TRIGGER = {"processingTime": "6 seconds"}
DRAIN_TRIGGER = {"availableNow": True}
MESSAGE_COLUMNS = [*POSITION, "received_at", "channel", "username", "message", "ts"]


# What a job derives from messages: the result has a column window_end.
Derive = Callable[[DataFrame], DataFrame]
# Called after a micro-batch with the messages of the buckets it touched.
After = Callable[[DataFrame], None]


def _start(df: DataFrame, checkpoint: str, trigger: dict, *, path: str | None = None,
           batch: Callable | None = None) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    if batch is not None:
        return w.foreachBatch(batch).start()
    return w.format("parquet").start(path)


def start_messages(records: DataFrame, messages: str, checkpoint: str, trigger: dict = LIVE_TRIGGER,
                   quarantine: str | None = None, derived: dict[str, Derive] | None = None,
                   updates: str | None = None, after: After | None = None,
                   arrived: After | None = None) -> StreamingQuery:
    """Store a stream of chat records as messages, each position once, and tables derived from them.

    ``derived`` maps a table's path to how it is computed from messages. With ``updates``, each
    batch's recomputed rows are also kept there under ``<table name>/updated_at=<microseconds>``.
    ``arrived`` is called first, with the micro-batch's own messages.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        classified = classify_records(batch).persist()
        if arrived is not None:
            arrived(classified.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS))
        if quarantine:
            land_new(classified.where(F.col("reason").isNotNull()).select(*POSITION, "received_at", "value", "reason"),
                     F.col("received_at"), POSITION, quarantine)
        touched = land_new(classified.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS),
                           tumbling_end("ts"), POSITION, messages)
        classified.unpersist()
        for path, derive in (derived or {}).items():
            rows = derive(touched.select(*MESSAGE_COLUMNS))
            write_buckets(with_bucket(rows, F.col("window_end")), path)
            if updates:
                label = f"updated_at={time.time_ns() // 1000}"
                rows.write.mode("overwrite").parquet(f"{updates}/{path.rsplit('/', 1)[-1]}/{label}")
        if after is not None:
            after(touched)

    for table in filter(None, (messages, quarantine)):
        restore_merged(records.sparkSession, table, POSITION)
    return _start(records, checkpoint, trigger, batch=store)


def following(spark: SparkSession, counts: str, refresh: Callable[[dt.datetime], None]) -> After:
    """Call ``refresh`` with the latest window of a stored rollup after each micro-batch.

    The whole rollup is asked for its latest window only once, when the job starts on it.
    """
    latest: list[dt.datetime] = []

    def after(touched: DataFrame) -> None:
        if not latest:
            stored = latest_window(read_stored(spark, counts, ROLLUP_COLUMNS["channel_counts"]))
            latest.extend(filter(None, [stored]))
        latest[:] = [max(filter(None, [*latest, latest_time(touched, tumbling_end("ts"))]))] if latest else []
        if latest:
            refresh(latest[0])
    return after


def read_live(spark: SparkSession, tables: str, name: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The windows of a live rollup with start < window_end <= end; only their buckets are listed."""
    rows = read_buckets(spark, f"{tables}/{name}", stored_schema(ROLLUP_COLUMNS[name], "bucket"), buckets_between(start, end))
    return rows.where((F.col("window_end") > F.lit(start)) & (F.col("window_end") <= F.lit(end))).select(*ROLLUP_COLUMNS[name])


def start_chat_source(spark: SparkSession, source: str, sink: str, quarantine: str,
                      checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Decode the topic continuously into ``sink``; invalid records into ``quarantine``."""
    return start_messages(read_table_stream(spark, source, "chat_records"), sink, checkpoint, trigger, quarantine)


def rollup(name: str, dictionary: DataFrame | str) -> Derive:
    """How the rollup table ``name`` is computed from messages.

    A dictionary given as a folder is read anew each time, so a running job takes up changes.
    """
    if name == "topic_counts":
        return lambda messages: rollups.topic_counts(messages).select(*ROLLUP_COLUMNS[name])
    count = {"channel_counts": rollups.channel_counts, "emote_counts": rollups.emote_counts}[name]

    def derive(messages: DataFrame) -> DataFrame:
        codes = messages.sparkSession.read.parquet(dictionary) if isinstance(dictionary, str) else dictionary
        return count(messages, codes).select(*ROLLUP_COLUMNS[name])
    return derive


def start_rollups(spark: SparkSession, source: str | DataFrame, dictionary: DataFrame | str, tables: str,
                  checkpoint: str, trigger: dict = LIVE_TRIGGER, quarantine: str | None = None,
                  names=("channel_counts", "emote_counts", "topic_counts"),
                  max_files_per_trigger: int | None = None, keep_updates: bool = False,
                  after: After | None = None, arrived: After | None = None) -> StreamingQuery:
    """The live job: keep the rollup tables under ``tables`` current, one row per key.

    The topic is read and decoded once for all of them. ``dictionary`` is a written table
    or its folder, as every micro-batch reads it. ``source`` is a folder of landed records, or a stream of them
    such as ``chatlens.sources.broker.read_topic`` gives.
    """
    records = (source if isinstance(source, DataFrame)
               else read_table_stream(spark, source, "chat_records", max_files_per_trigger))
    return start_messages(records, f"{tables}/messages", checkpoint, trigger, quarantine,
                          {f"{tables}/{n}": rollup(n, dictionary) for n in names},
                          f"{tables}/_updates" if keep_updates else None, after, arrived)


def start_landing(records: DataFrame, sink: str, checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Land a stream of chat records as they are, each position once."""
    def store(batch: DataFrame, batch_id: int) -> None:
        land_new(batch, F.col("received_at"), POSITION, sink)

    restore_merged(records.sparkSession, sink, POSITION)
    return _start(records, checkpoint, trigger, batch=store)


# Boards are stored and refreshed in this many groups of channels.
BOARD_GROUPS = 64
BOARD_COLUMNS = ("channel STRING, is_free BOOLEAN, rank INT, emote_name STRING, count BIGINT, emote_id STRING, "
                 "image_url STRING")


def board_group(channel: str = "channel") -> Column:
    """The group of a channel, with or without its '#'."""
    return F.pmod(F.xxhash64(channel_name(channel)), F.lit(BOARD_GROUPS)).cast("int")


class EmoteBoards:
    """Every channel's top emotes over the latest minutes, stored in groups of channels.

    A board changes when its channel writes, or when some of its windows become too old. After each
    micro-batch only the groups with such channels are ranked again. A job ranks all of them when it
    starts, so it needs to know nothing about the job before it.
    """

    def __init__(self, spark: SparkSession, tables: str, path: str, dictionary: DataFrame, minutes: int, k: int, url_template: str):
        self.spark, self.tables, self.path, self.dictionary = spark, tables, path, dictionary
        self.minutes, self.k, self.url_template = minutes, k, url_template
        self.as_of: dt.datetime | None = None
        self.changed: set[int] = set()

    def arrived(self, messages: DataFrame) -> None:
        self.changed |= self._groups(messages)

    def refresh(self, as_of: dt.datetime) -> None:
        span = dt.timedelta(minutes=self.minutes)
        start = as_of - span
        rows = read_live(self.spark, self.tables, "emote_counts", start, as_of)
        if self.as_of is None or start >= self.as_of:  # no window of the boards before is left
            self._boards(rows, as_of).write.mode("overwrite").partitionBy("part").parquet(self.path)
        else:
            if start > self.as_of - span:
                self.changed |= self._groups(read_live(self.spark, self.tables, "emote_counts", self.as_of - span, start))
            self._replace(self._boards(rows.where(board_group().isin(sorted(self.changed))), as_of))
        self.as_of, self.changed = as_of, set()

    def _groups(self, rows: DataFrame) -> set[int]:
        return {r[0] for r in rows.select(board_group()).distinct().collect()}

    def _boards(self, counts: DataFrame, as_of: dt.datetime) -> DataFrame:
        ranked = reports.emote_boards(counts, self.dictionary, as_of, self.minutes, self.k, self.url_template)
        return ranked.withColumn("part", board_group()).repartition("part")

    def _replace(self, boards: DataFrame) -> None:
        boards = boards.persist()
        (boards.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path))
        filled = {r[0] for r in boards.select("part").distinct().collect()}
        boards.unpersist()
        for part in self.changed - filled:
            if exists(self.spark, f"{self.path}/part={part}"):
                self.spark.createDataFrame([], BOARD_COLUMNS).write.mode("overwrite").parquet(f"{self.path}/part={part}")


def read_boards(spark: SparkSession, boards: str) -> DataFrame:
    """Every channel's top emotes as the dashboard job last stored them."""
    path = f"{boards}/emotes"
    if not exists(spark, path):  # no message ever came
        return spark.createDataFrame([], BOARD_COLUMNS)
    return spark.read.schema(f"{BOARD_COLUMNS}, part INT").parquet(path).drop("part")


def start_dashboard(spark: SparkSession, source: str | DataFrame, dictionary: DataFrame, topic_ids: DataFrame,
                    tables: str, boards: str, checkpoint: str, minutes: int = DEFAULT_LOOKBACK_MINUTES,
                    k: int = reports.DEFAULT_K, url_template: str = IMAGE_URL,
                    trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Keep the rollups current and, after each micro-batch, the boards read from them.

    ``boards`` gets ``emotes`` (each channel's top emotes), ``channels`` and ``topics``. Emotes are
    ranked again only for groups of channels with new messages or with windows that became too old.
    """
    topic_days = f"{tables}/topic_days"
    emote_boards = EmoteBoards(spark, tables, f"{boards}/emotes", dictionary, minutes, k, url_template)

    def refresh(as_of: dt.datetime) -> None:
        emote_boards.refresh(as_of)
        start = as_of - dt.timedelta(minutes=minutes)
        topics = (spark.read.schema("emote_name STRING, total BIGINT").parquet(topic_days)
                  .groupBy("emote_name").agg(F.sum("total").alias("count")))
        made = {
            "channels": reports.top_channels(
                reports.channel_totals(read_live(spark, tables, "channel_counts", start, as_of), as_of, minutes), k),
            "topics": reports.top_topic_emotes(topics, topic_ids, k).withColumn("image_url", image_url("emote_id", url_template)),
        }
        for name, board in made.items():
            board.write.mode("overwrite").parquet(f"{boards}/{name}")

    follow = following(spark, f"{tables}/channel_counts", refresh)

    def after(touched: DataFrame) -> None:
        store_days(touched, f"{tables}/topic_counts", ROLLUP_COLUMNS["topic_counts"], ["emote_name"], "count", topic_days)
        follow(touched)

    return start_rollups(spark, source, dictionary, tables, checkpoint, trigger, after=after, arrived=emote_boards.arrived)


def start_replay(spark: SparkSession, source: str, dictionary: DataFrame, start: dict[int, int],
                 tables: str, checkpoint: str, trigger: dict = DRAIN_TRIGGER) -> StreamingQuery:
    """Recount channel_counts from the given first offsets per partition into a new table.

    Partitions without a first offset are read from their start.
    """
    records = read_table_stream(spark, source, "chat_records")
    if start:
        first = F.lit(None).cast("bigint")
        for p, o in sorted(start.items()):
            first = F.when(F.col("topic_partition") == F.lit(int(p)), F.lit(int(o))).otherwise(first)
        records = records.where(first.isNull() | (F.col("topic_offset") >= first))
    return start_messages(records, f"{tables}/messages", checkpoint, trigger,
                          derived={f"{tables}/channel_counts": rollup("channel_counts", dictionary)})


def store_days(touched: DataFrame, counts: str, columns: list[str], keys: list[str], value: str, days: str) -> None:
    """Add up the stored table ``counts`` per day and keys, for the days of the messages ``touched``.

    So a total over all time reads a few rows per day, not every window since the start.
    """
    spark = touched.sparkSession
    dates = {date for date, _ in {tuple(r) for r in touched.select(*BUCKET).distinct().collect()}}
    parts = {(date, part) for date in dates for part in range(24 * 60 // BUCKET_MINUTES)}
    (read_buckets(spark, counts, stored_schema(columns, "bucket"), parts)
     .groupBy(DATE_COL, *keys).agg(F.sum(value).alias("total"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE_COL).parquet(days))


RUNNING_COLUMNS = ["window_end", "emote_name", "is_free", "total"]


def start_running_totals(spark: SparkSession, source: str, dictionary: DataFrame, table: str,
                         checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Uses per emote, tier and day, kept current; ``read_running_totals`` adds up the days."""
    def totals(messages: DataFrame) -> DataFrame:
        end = F.to_timestamp(F.date_trunc("minute", tumbling_end("ts")))
        found = occurrences(tokens(messages), dictionary)
        return (found.groupBy("emote_name", "is_free", end.alias("window_end")).agg(F.count(F.lit(1)).alias("total"))
                .select(*RUNNING_COLUMNS))

    def after(touched: DataFrame) -> None:
        store_days(touched, f"{table}/by_minute", RUNNING_COLUMNS, ["emote_name", "is_free"], "total", f"{table}/by_day")

    return start_messages(read_table_stream(spark, source, "chat_records"), f"{table}/messages", checkpoint, trigger,
                          derived={f"{table}/by_minute": totals}, after=after)


def read_running_totals(spark: SparkSession, table: str) -> DataFrame:
    """Unbounded total per (emote_name, is_free) as stored so far."""
    return (spark.read.schema("emote_name STRING, is_free BOOLEAN, total BIGINT").parquet(f"{table}/by_day")
            .groupBy("emote_name", "is_free").agg(F.sum("total").alias("total")))


def start_live_timeline(spark: SparkSession, source: str, dictionary: DataFrame, channel: str,
                        tables: str, result: str, checkpoint: str,
                        minutes: int = DEFAULT_LOOKBACK_MINUTES, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Keep channel_counts current and recompute one channel's timeline into ``result``."""
    def refresh(as_of: dt.datetime) -> None:
        recent = read_live(spark, tables, "channel_counts", as_of - dt.timedelta(minutes=minutes), as_of)
        channel_timeline(recent, channel, as_of, minutes).write.mode("overwrite").parquet(result)

    return start_messages(read_table_stream(spark, source, "chat_records"), f"{tables}/messages", checkpoint, trigger,
                          derived={f"{tables}/channel_counts": rollup("channel_counts", dictionary)},
                          after=following(spark, f"{tables}/channel_counts", refresh))


def start_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 host: str = irc.DEFAULT_HOST, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Capture job: chat-server reads -> message lines -> JSON records in a folder sink."""
    chunks = read_table_stream(spark, source, "irc_chunks")
    records = irc.publish_records(irc.parse_chat_lines(irc.raw_lines(chunks), host))
    return _start(records, checkpoint, trigger, path=sink)


def drain(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for run-to-completion queries and raise the first failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def compact_updates(spark: SparkSession, updates: str, table: str, name: str = "channel_counts") -> DataFrame:
    """Compact per-micro-batch update folders (``updated_at=N``) into one row per key.

    Update rows carry cumulative values, so for each key the row of the latest
    micro-batch wins; rows are never summed. The compacted rows replace their
    date partitions in ``table``. The update folders are left in place for the
    operator to remove once the compacted table is verified.
    """
    keys, columns = ROLLUP_KEYS[name], ROLLUP_COLUMNS[name]
    values = [c for c in columns if c not in keys]
    latest = (spark.read.parquet(updates)
              .groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col("updated_at")).alias("_v"))
              .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
              .select(*columns))
    write_by_date(latest, table)
    return spark.read.parquet(table).select(*columns)
