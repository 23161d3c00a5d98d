"""Entry points of the dictionary preparation job and its steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import audits
from chatlens.operators import dictionary as dic
from chatlens.plans.context import ChatData
from chatlens.session import run_folder
from chatlens.sources.catalog import TOPIC_IDS_PATH, object_entries, unreadable_files


def dictionary_read(spark: SparkSession, data_dir: str, path: str = TOPIC_IDS_PATH,
                    errors: str | None = None) -> DataFrame:
    """One landed JSON object as (key, value); the later of repeated keys wins.

    A body that is no JSON object gives no rows and is reported in the table ``errors``.
    """
    data = ChatData(spark, data_dir)
    files = data.table("catalog_files")
    unreadable_files(files, [path]).write.mode("overwrite").parquet(errors or run_folder(data.spark, "catalog_errors"))
    return object_entries(files, path)


def global_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free emote catalog, one code per emote id."""
    return ChatData(spark, data_dir).global_catalog()


def subscriber_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid emote catalog over all channels, one code per emote id."""
    return ChatData(spark, data_dir).subscriber_catalog()


def paid_only_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid emotes whose id is not also a free emote id."""
    return ChatData(spark, data_dir).paid_only_catalog()


def valid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid-only emotes with well-formed codes."""
    return ChatData(spark, data_dir).valid_codes()


def historical_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses of each catalog emote in archived chat of listed videos."""
    return ChatData(spark, data_dir).historical_usage()


def usage_by_video(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Uses of each catalog emote per archived video; a later run on the same ``table`` counts new videos only."""
    return ChatData(spark, data_dir).usage_by_video(table)


def frequent_emotes(spark: SparkSession, data_dir: str,
                    min_count: int = dic.DEFAULT_MIN_COUNT) -> DataFrame:
    """Catalog emotes used more than ``min_count`` times in archived chat."""
    return ChatData(spark, data_dir).frequent_emotes(min_count)


def invert_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code-to-id lookups, one id per code and tier."""
    return ChatData(spark, data_dir).invert_dictionary().select("code", "is_free", "emote_id")


def dictionary_usage(spark: SparkSession, data_dir: str,
                     min_count: int = dic.DEFAULT_MIN_COUNT) -> DataFrame:
    """Usage count per frequent code and tier."""
    return ChatData(spark, data_dir).dictionary_usage(min_count)


def reduced_dictionary(spark: SparkSession, data_dir: str,
                       min_count: int = dic.DEFAULT_MIN_COUNT) -> DataFrame:
    """Code-to-id lookups of the codes that passed the usage cut."""
    return ChatData(spark, data_dir).reduced_dictionary(min_count).select("code", "is_free", "emote_id")


def emote_dictionary(spark: SparkSession, data_dir: str, out: str | None = None,
                     min_count: int = dic.DEFAULT_MIN_COUNT, usage: str | None = None) -> DataFrame:
    """The preparation job: write the match dictionary, its JSON exports and catalog errors.

    With ``usage``, the folder of ``usage_by_video``, only new videos are counted. Output folder layout: ``table/`` (parquet), ``exports/<name>.json``
    (one small JSON object each) and ``catalog_errors/``.
    """
    data = ChatData(spark, data_dir, usage=usage)
    out = out or run_folder(data.spark, "emote_dictionary")
    data.build_dictionary(min_count).write.mode("overwrite").parquet(f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_exports(dic.dictionary_exports(table), f"{out}/exports")
    data.catalog_errors().write.mode("overwrite").parquet(f"{out}/catalog_errors")
    return table.select("code", "emote_id", "is_free", "usage_count")


def write_exports(exports: DataFrame, folder: str) -> None:
    """Write each export body as ``<folder>/<name>.json/`` text."""
    (exports.select("name", F.col("body").alias("value")).write.mode("overwrite")
     .partitionBy("name").text(folder))


def dictionary_write(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The four JSON exports of the match dictionary, written next to the table."""
    data = ChatData(spark, data_dir)
    out = out or run_folder(data.spark, "dictionary_exports")
    exports = dic.dictionary_exports(data.dictionary())
    write_exports(exports, out)
    return (spark.read.text(out).select("name", F.col("value").alias("body")))


def catalog_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of id and code collisions across the emote catalogs."""
    data = ChatData(spark, data_dir)
    free_entries = (object_entries(data.table("catalog_files"), "catalog/global_emotes.json")
                    .select(F.col("key").alias("code"),
                            F.from_json("value", "id STRING").getField("id").alias("emote_id"))
                    .where(F.col("emote_id").isNotNull()))
    paid_entries = (data.table("channel_emote_sets").select(F.inline("emotes"))
                    .where(F.col("id").isNotNull() & F.col("code").isNotNull())
                    .select(F.col("id").alias("emote_id"), "code").distinct())
    return audits.catalog_collisions(free_entries.distinct(), paid_entries,
                                     data.global_catalog(), data.valid_codes())
