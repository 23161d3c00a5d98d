"""Archived chat of past broadcasts and the video manifest that selects it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.columns import parse_seconds
from chatlens.operators.joins import small_side


def load_archive(archive: DataFrame, manifest: DataFrame) -> DataFrame:
    """Archive rows of the videos in ``manifest`` (column ``video_id``), typed.

    Repeated rows stay repeated. The manifest is a listing-sized set of ids; it
    is broadcast only when its measured size allows, otherwise the semi join
    shuffles both sides.
    """
    ids = small_side(manifest.select("video_id").distinct())
    return (archive.join(ids, "video_id", "left_semi")
            .select("video_id", "channel", "username", "message",
                    parse_seconds(F.col("time")).alias("ts")))


def write_manifest(ranked: DataFrame, path: str) -> None:
    """Write the chosen vod ids ('v' plus digits), one per line, in rank order."""
    (ranked.select(F.concat(F.lit("v"), F.col("video_id")).alias("value"), "rank")
     .repartition(1).sortWithinPartitions("rank").select("value")
     .write.mode("overwrite").text(path))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest back: one row per line, ``video_id`` without its 'v'."""
    return (spark.read.text(path)
            .where(F.col("value") != "")
            .select(F.regexp_replace("value", "^v", "").alias("video_id")))
