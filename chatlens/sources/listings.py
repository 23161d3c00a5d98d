"""Landed pages of the platform's live-stream and top-video listings.

Bodies are parsed with declared nested schemas. Numeric fields are read as
text and converted with ``try_cast`` so that one odd value nulls one field
rather than the whole page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.columns import iso_timestamp, json_object

VIDEO_PAGE_SCHEMA = (
    "_total STRING, vods ARRAY<STRUCT<_id: STRING, title: STRING, game: STRING, "
    "broadcast_type: STRING, views: STRING, length: STRING, published_at: STRING, "
    "channel: STRUCT<_id: STRING, name: STRING>>>")

STREAM_PAGE_SCHEMA = (
    "_total STRING, streams ARRAY<STRUCT<_id: STRING, game: STRING, viewers: STRING, "
    "stream_type: STRING, created_at: STRING, video_height: STRING, "
    "channel: STRUCT<_id: STRING, name: STRING, display_name: STRING, "
    "language: STRING, followers: STRING>>>")


def _parsed(pages: DataFrame, schema: str, array_field: str) -> DataFrame:
    return pages.withColumn("_p", json_object("body", f"struct<{schema}>")).withColumn(
        "_items", F.col(f"_p.{array_field}"))


def _rejects(parsed: DataFrame, array_field: str) -> DataFrame:
    return (parsed.where(F.col("_items").isNull())
            .select("page_id", F.when(F.col("_p").isNull(), F.lit("not_json"))
                    .otherwise(F.lit(f"no_{array_field}")).alias("reason"), "body"))


def normalize_videos(pages: DataFrame) -> DataFrame:
    """One row per listed video entry of every page with a ``vods`` array."""
    parsed = _parsed(pages, VIDEO_PAGE_SCHEMA, "vods")
    return (parsed.where(F.col("_items").isNotNull())
            .select("page_id", "fetched_at", F.posexplode("_items").alias("item_no", "v"))
            .select(
                "page_id", F.col("item_no").cast("int").alias("item_no"), "fetched_at",
                F.col("v._id").alias("video_id"), F.col("v.title").alias("title"),
                F.col("v.game").alias("game"), F.col("v.broadcast_type").alias("broadcast_type"),
                F.col("v.views").try_cast("bigint").alias("views"),
                F.col("v.length").try_cast("bigint").alias("length"),
                iso_timestamp(F.col("v.published_at")).alias("published_at"),
                F.col("v.channel._id").try_cast("bigint").alias("channel_id"),
                F.col("v.channel.name").alias("channel_name")))


def video_page_rejects(pages: DataFrame) -> DataFrame:
    """Pages without a ``vods`` array: (page_id, reason, body)."""
    return _rejects(_parsed(pages, VIDEO_PAGE_SCHEMA, "vods"), "vods")


def normalize_streams(pages: DataFrame) -> DataFrame:
    """One row per listed stream entry of every page with a ``streams`` array."""
    parsed = _parsed(pages, STREAM_PAGE_SCHEMA, "streams")
    return (parsed.where(F.col("_items").isNotNull())
            .select("page_id", "snapshot_at", "request_offset",
                    F.posexplode("_items").alias("item_no", "s"))
            .select(
                "page_id", F.col("item_no").cast("int").alias("item_no"), "snapshot_at",
                "request_offset",
                F.col("s._id").try_cast("bigint").alias("stream_id"),
                F.col("s.game").alias("game"),
                F.col("s.viewers").try_cast("bigint").alias("viewers"),
                F.col("s.stream_type").alias("stream_type"),
                iso_timestamp(F.col("s.created_at")).alias("created_at"),
                F.col("s.channel._id").try_cast("bigint").alias("channel_id"),
                F.col("s.channel.name").alias("channel_name"),
                F.col("s.channel.display_name").alias("display_name"),
                F.col("s.channel.language").alias("language")))


def stream_page_rejects(pages: DataFrame) -> DataFrame:
    """Pages without a ``streams`` array: (page_id, reason, body)."""
    return _rejects(_parsed(pages, STREAM_PAGE_SCHEMA, "streams"), "streams")


def stream_snapshots(pages: DataFrame) -> DataFrame:
    """Per snapshot, its pages and how many of them have no ``streams`` array: (snapshot_at, pages, failed_pages)."""
    return (_parsed(pages, STREAM_PAGE_SCHEMA, "streams").groupBy("snapshot_at")
            .agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("_items").isNull()).alias("failed_pages")))


def listed_video_ids(pages: DataFrame) -> DataFrame:
    """Archive manifest from listings: every vod id of a parseable page, 'v' removed."""
    return (normalize_videos(pages)
            .select(F.regexp_replace("video_id", "^v", "").alias("video_id"))
            .where(F.col("video_id").isNotNull())
            .distinct())
