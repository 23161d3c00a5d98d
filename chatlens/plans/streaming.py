"""Entry points of the streaming jobs, each run to completion over the landed topic.

Every function starts its job on a fresh folder under the shared work folder,
drains the available input (``availableNow``), and returns what the job
stored. In production the same ``chatlens.streaming.jobs`` functions run with
the 6-second trigger and a permanent checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens.operators import reports as r
from chatlens.operators.dictionary import DEFAULT_MIN_COUNT
from chatlens.plans.context import ChatData
from chatlens.session import exists, run_folder
from chatlens.sources import irc
from chatlens.sources.chat import POSITION
from chatlens.sources.sinks import ROLLUP_COLUMNS
from chatlens.sources.tables import table_path
from chatlens.streaming import jobs, sliding, timelines, trends, upkeep


def _setup(spark: SparkSession, data_dir: str, job: str):
    data = ChatData(spark, data_dir)
    return data, run_folder(data.spark, job), table_path(data.data_dir, "chat_records")


def chat_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded chat messages read from the topic as a stream; rejects quarantined."""
    data, run, source = _setup(spark, data_dir, "chat_stream_source")
    jobs.drain(jobs.start_chat_source(spark, source, f"{run}/messages", f"{run}/quarantine",
                                      f"{run}/checkpoint", jobs.DRAIN_TRIGGER))
    return spark.read.parquet(f"{run}/messages").select(
        *POSITION, "received_at", "channel", "username", "message", "ts")


def streaming_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job's stored channel_counts table (emote and topic tables beside it)."""
    data, run, source = _setup(spark, data_dir, "streaming_rollups")
    jobs.drain(jobs.start_rollups(spark, source, data.dictionary(), f"{run}/tables",
                                  f"{run}/checkpoint", jobs.DRAIN_TRIGGER,
                                  quarantine=f"{run}/quarantine"))
    return spark.read.parquet(f"{run}/tables/channel_counts").select(*ROLLUP_COLUMNS["channel_counts"])


def chat_backfill(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Rebuild the three rollup tables in batch; only dates present are replaced."""
    data = ChatData(spark, data_dir)
    run = run_folder(data.spark, "chat_backfill")
    tables = tables or f"{run}/tables"
    # Decode and de-duplicate the history once; the three rollups read the result.
    data.messages().write.mode("overwrite").parquet(f"{run}/messages")
    messages = spark.read.parquet(f"{run}/messages")
    for name in ("channel_counts", "emote_counts", "topic_counts"):
        data.write_rollup(data.build_rollup(name, messages), f"{tables}/{name}")
    return spark.read.parquet(f"{tables}/emote_counts").select(*ROLLUP_COLUMNS["emote_counts"])


def chat_replay(spark: SparkSession, data_dir: str, start: dict[int, int] | None = None) -> DataFrame:
    """channel_counts recomputed from given starting offsets, into a new table."""
    data, run, source = _setup(spark, data_dir, "chat_replay")
    jobs.drain(jobs.start_replay(spark, source, data.dictionary(), start or {}, f"{run}/tables",
                                 f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/tables/channel_counts").select(*ROLLUP_COLUMNS["channel_counts"])


def rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """channel_counts kept by idempotent per-micro-batch upserts of updated windows."""
    data, run, source = _setup(spark, data_dir, "rollup_upsert")
    jobs.drain(jobs.start_rollups(spark, source, data.dictionary(), f"{run}/tables",
                                  f"{run}/checkpoint", jobs.DRAIN_TRIGGER, names=("channel_counts",)))
    return spark.read.parquet(f"{run}/tables/channel_counts").select(*ROLLUP_COLUMNS["channel_counts"])


def rollup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update folders of a streaming channel_counts run compacted to one row per key."""
    data, run, source = _setup(spark, data_dir, "rollup_compaction")
    jobs.drain(jobs.start_rollups(spark, source, data.dictionary(), f"{run}/tables", f"{run}/checkpoint",
                                  jobs.DRAIN_TRIGGER, names=("channel_counts",), keep_updates=True))
    return jobs.compact_updates(spark, f"{run}/tables/_updates/channel_counts", f"{run}/compacted")


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total per emote and tier, kept current by a stream."""
    data, run, source = _setup(spark, data_dir, "running_totals")
    jobs.drain(jobs.start_running_totals(spark, source, data.dictionary(), f"{run}/totals",
                                         f"{run}/checkpoint", jobs.DRAIN_TRIGGER))
    return jobs.read_running_totals(spark, f"{run}/totals")


def live_timeline(spark: SparkSession, data_dir: str, channel: str | None = None,
                  minutes: int = r.DEFAULT_LOOKBACK_MINUTES) -> DataFrame:
    """One channel's timeline, recomputed after every micro-batch of the live job.

    Without a channel, the channel with the most uses over the final horizon is
    followed.
    """
    data, run, source = _setup(spark, data_dir, "live_timeline")
    if channel is None:
        as_of = data.latest_window()
        channel = (data.leading_channel(as_of, minutes) if as_of else None) or ""
    jobs.drain(jobs.start_live_timeline(spark, source, data.dictionary(), channel, f"{run}/tables",
                                        f"{run}/timeline", f"{run}/checkpoint", minutes,
                                        jobs.DRAIN_TRIGGER))
    if not exists(spark, f"{run}/timeline"):  # no emote was ever counted
        return spark.createDataFrame([], "time TIMESTAMP, free BIGINT, paid BIGINT, total BIGINT")
    return spark.read.parquet(f"{run}/timeline").select("time", "free", "paid", "total").orderBy("time")


def live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel's board of top emotes, as the dashboard job last refreshed it."""
    data, run, source = _setup(spark, data_dir, "live_dashboard")
    jobs.drain(jobs.start_dashboard(spark, source, data.dictionary(), data.topic_ids(), f"{run}/tables",
                                    f"{run}/boards", f"{run}/checkpoint", trigger=jobs.DRAIN_TRIGGER))
    return jobs.read_boards(spark, f"{run}/boards")


def trending_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The emotes and topic tokens that more and more chatters use, as the trend job last refreshed them."""
    data, run, source = _setup(spark, data_dir, "trending_emotes")
    jobs.drain(trends.start_trends(spark, source, data.dictionary(), f"{run}/tables", f"{run}/board", f"{run}/checkpoint",
                                   trigger=jobs.DRAIN_TRIGGER))
    return trends.read_board(spark, f"{run}/board")


def timeline_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every channel's emote counts at three resolutions, kept current as chat streams in."""
    data, run, source = _setup(spark, data_dir, "timeline_rollups")
    jobs.drain(timelines.start_timelines(spark, source, data.dictionary(), f"{run}/tables", f"{run}/checkpoint",
                                         jobs.DRAIN_TRIGGER))
    return timelines.read_resolutions(spark, f"{run}/tables")


def live_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses per channel over one-minute windows that start every 12 seconds, kept current by a stream."""
    data, run, source = _setup(spark, data_dir, "live_sliding_counts")
    jobs.drain(sliding.start_sliding(spark, source, data.dictionary(), f"{run}/tables", f"{run}/checkpoint",
                                     trigger=jobs.DRAIN_TRIGGER))
    return sliding.read_sliding(spark, f"{run}/tables")


def dictionary_refresh(spark: SparkSession, data_dir: str, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """The dictionary with the emotes that became frequent in live chat, and since when each holds."""
    data, run, source = _setup(spark, data_dir, "dictionary_refresh")
    upkeep.candidates(data.invert_dictionary(), data.historical_usage(), data.catalog_entries()).write.parquet(f"{run}/candidates")
    jobs.drain(upkeep.start_upkeep(spark, source, spark.read.parquet(f"{run}/candidates"), f"{run}/tables",
                                   f"{run}/checkpoint", min_count, jobs.DRAIN_TRIGGER))
    return upkeep.read_versions(spark, f"{run}/tables")


def chat_ingest(spark: SparkSession, data_dir: str, host: str = irc.DEFAULT_HOST) -> DataFrame:
    """Capture job: raw reads to published JSON records; login failures reported beside them."""
    data = ChatData(spark, data_dir)
    run = run_folder(data.spark, "chat_ingest")
    source = table_path(data.data_dir, "irc_chunks")
    jobs.drain(jobs.start_ingest(spark, source, f"{run}/records", f"{run}/checkpoint", host,
                                 jobs.DRAIN_TRIGGER))
    kinds = irc.line_kinds(irc.raw_lines(data.table("irc_chunks")), host)
    irc.login_failures(kinds, host).write.mode("overwrite").parquet(f"{run}/login_failures")
    return spark.read.parquet(f"{run}/records").select("chunk_id", "line_no", "value")
