"""Entry points over the live-stream and top-video listing pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import listings as li
from chatlens.operators import broadcasts
from chatlens.plans.context import ChatData
from chatlens.session import latest_time, run_folder
from chatlens.sources import listings as pages
from chatlens.sources.archive import load_archive, read_manifest, write_manifest
from chatlens.streaming import watchlist


def normalize_videos(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Top-video listing pages as one typed row per listed video; bad pages to a rejects table."""
    data = ChatData(spark, data_dir)
    raw = data.table("video_pages")
    pages.video_page_rejects(raw).write.mode("overwrite").parquet(
        rejects or run_folder(data.spark, "video_page_rejects"))
    return pages.normalize_videos(raw)


def normalize_streams(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Live-stream listing pages as one typed row per listed stream; bad pages to a rejects table."""
    data = ChatData(spark, data_dir)
    raw = data.table("stream_pages")
    pages.stream_page_rejects(raw).write.mode("overwrite").parquet(
        rejects or run_folder(data.spark, "stream_page_rejects"))
    return pages.normalize_streams(raw)


def _streams(data: ChatData) -> DataFrame:
    return pages.normalize_streams(data.table("stream_pages"))


def active_channels(spark: SparkSession, data_dir: str, snapshot_at: dt.datetime | None = None,
                    stream_type: str | None = "live", game: str | None = None,
                    language: str | None = None, offset: int = 0, limit: int = 500) -> DataFrame:
    """The most-viewed live channels of a snapshot (latest by default), names normalised."""
    data = ChatData(spark, data_dir)
    streams = _streams(data)
    if snapshot_at is None:
        snapshot_at = latest_time(streams, "snapshot_at")
    if snapshot_at is None:
        return spark.createDataFrame([], "rank INT, channel STRING, viewers BIGINT")
    return li.active_channels(streams, snapshot_at, stream_type, game, language, offset, limit)


def stream_summary(spark: SparkSession, data_dir: str, game: str | None = None) -> DataFrame:
    """Per snapshot: live channels and their total viewers."""
    return li.stream_summary(_streams(ChatData(spark, data_dir)), game)


def top_videos(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
               game: str | None = None, broadcast_types: tuple[str, ...] = (),
               period: str = "all", offset: int = 1100, limit: int = 1000) -> DataFrame:
    """A ranked slice of top videos by views."""
    data = ChatData(spark, data_dir)
    videos = pages.normalize_videos(data.table("video_pages"))
    if period != "all" and as_of is None:
        as_of = latest_time(data.table("video_pages"), "fetched_at")
    return li.top_videos(videos, as_of, game, broadcast_types, period, offset, limit)


def video_manifest(spark: SparkSession, data_dir: str, path: str | None = None,
                   offset: int = 1100, limit: int = 1000) -> DataFrame:
    """Write the chosen slice of top videos as a manifest file and read it back."""
    data = ChatData(spark, data_dir)
    ranked = top_videos(spark, data_dir, offset=offset, limit=limit)
    path = path or run_folder(data.spark, "video_manifest")
    write_manifest(ranked.select("rank", F.regexp_replace("video_id", "^v", "").alias("video_id")), path)
    ids = read_manifest(spark, path)
    return (ids.join(ranked.select("rank", F.regexp_replace("video_id", "^v", "").alias("video_id")),
                     "video_id").select("rank", "video_id"))


def archive_load(spark: SparkSession, data_dir: str, manifest: list[str] | None = None) -> DataFrame:
    """Archived chat of the manifest's videos (all listed videos by default), typed."""
    data = ChatData(spark, data_dir)
    ids = (data.manifest() if manifest is None
           else spark.createDataFrame([(v,) for v in manifest], "video_id STRING"))
    return load_archive(data.table("archive_chat"), ids)


def game_emote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emote uses per game, each window credited to its channel's latest listed game."""
    data = ChatData(spark, data_dir)
    return li.game_emote_totals(data.rollup("channel_counts"), _streams(data))


def viewer_emote_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and channel: emotes in the next half hour per thousand viewers."""
    data = ChatData(spark, data_dir)
    return li.viewer_emote_rate(data.rollup("channel_counts"), _streams(data))


def broadcast_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report card of every live broadcast: its viewers, and what its chat wrote."""
    data = ChatData(spark, data_dir)
    return broadcasts.broadcast_reports(_streams(data), data.tier_counts())


def watchlist_refresh(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Channels that the chat listeners join and leave after each snapshot; the watchlist is stored in ``tables``."""
    data = ChatData(spark, data_dir)
    tables = tables or run_folder(data.spark, "watchlist_refresh")
    watchlist.refresh_watchlist(spark, data.table("stream_pages"), tables)
    return watchlist.read_changes(spark, tables)
