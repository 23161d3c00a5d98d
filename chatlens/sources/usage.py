"""Emote uses per archived video, stored so that each video's chat is read only once.

The table has a folder for each state of the emote catalog, and in it one for each run. What a run
counted is valid once a single row in ``done`` names it, so a run that failed half way counts for
nothing and its videos are counted again. A change of the catalog starts a new count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.dictionary import historical_usage
from chatlens.operators.joins import small_side
from chatlens.session import exists

COUNTS = "video_id STRING, emote_id STRING, is_free BOOLEAN, usage_count BIGINT, run STRING"
# Up to so many new videos are named to the archive's scan, which then skips files without them.
NAMED_VIDEOS = 1000


def _catalog_state(entries: DataFrame) -> str:
    row = entries.agg(F.count("code").alias("n"), F.bit_xor(F.xxhash64("emote_id", "code", "is_free")).alias("h")).first()
    return f"{row['n']}-{(row['h'] or 0) & (2**64 - 1):016x}"


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of finished runs; a counted video also has one without an emote."""
    if not exists(spark, f"{folder}/done"):
        return spark.createDataFrame([], COUNTS)
    done = spark.read.schema("run STRING").parquet(f"{folder}/done")
    return spark.read.schema(COUNTS).parquet(f"{folder}/counts").join(done, "run", "left_semi")


def count_new_videos(archive: DataFrame, manifest: DataFrame, entries: DataFrame, table: str) -> DataFrame:
    """Count the listed videos that have chat but no stored count yet; return the counts of all.

    Returns video_id, emote_id, is_free and usage_count (at least 1). A video's chat must have landed
    whole. Videos without emotes are remembered too. One run at a time may write a table.
    """
    spark = archive.sparkSession
    folder = f"{table}/catalog={_catalog_state(entries)}"
    known = _stored(spark, folder).where("emote_id is null").select("video_id")
    run = uuid.uuid4().hex
    new = (archive.select("video_id").distinct().join(manifest.select("video_id"), "video_id", "left_semi")
           .join(known, "video_id", "left_anti"))
    new.write.parquet(f"{folder}/new/run={run}")
    new = spark.read.schema("video_id STRING").parquet(f"{folder}/new/run={run}")
    if not new.isEmpty():
        some = [r["video_id"] for r in new.limit(NAMED_VIDEOS + 1).collect()]
        rows = (archive.where(F.col("video_id").isin(some)) if len(some) <= NAMED_VIDEOS
                else archive.join(small_side(new), "video_id", "left_semi"))
        counted = new.select("video_id", F.lit(None).cast("string").alias("emote_id"),
                             F.lit(None).cast("boolean").alias("is_free"), F.lit(0).cast("bigint").alias("usage_count"))
        (historical_usage(rows, entries, ("video_id",)).unionByName(counted)
         .write.parquet(f"{folder}/counts/run={run}"))
        spark.createDataFrame([(run,)], "run STRING").coalesce(1).write.mode("append").parquet(f"{folder}/done")
    return _stored(spark, folder).where("emote_id is not null").select("video_id", "emote_id", "is_free", "usage_count")


def total_usage(per_video: DataFrame) -> DataFrame:
    """Uses per catalog entry over all videos, as a full count of the archive gives them."""
    return per_video.groupBy("emote_id", "is_free").agg(F.sum("usage_count").alias("usage_count"))
