"""Keep the match dictionary current while chat streams in.

Uses of all catalog codes are counted in live chat by the hour in which they arrived. A code whose
uses, those in archived chat included, exceed the least number joins the dictionary from the next
whole hour on: the stored versions name the time from which each code holds. Emote counts match every
message with the codes that hold at its time, so they are recounted from the start of a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.functions.columns import tumbling_end
from chatlens.operators.dictionary import DEFAULT_MIN_COUNT
from chatlens.operators.matching import tokens
from chatlens.session import exists
from chatlens.sources.sinks import (
    BUCKET, BUCKET_MINUTES, DATE_COL, ROLLUP_COLUMNS, read_buckets, stored_schema, with_bucket, write_buckets,
)
from chatlens.sources.tables import read_table_stream
from chatlens.streaming.jobs import LIVE_TRIGGER, MESSAGE_COLUMNS, rollup, start_messages, store_days

VERSIONS = "code STRING, is_free BOOLEAN, emote_id STRING, valid_from TIMESTAMP"


def candidates(inverted: DataFrame, usage: DataFrame, entries: DataFrame) -> DataFrame:
    """Codes that may join, (code, is_free, emote_id, archive_uses), from catalog and archive.

    The archive uses of a code are those of the greatest id that carries it.
    """
    per_code = (entries.join(usage, ["emote_id", "is_free"]).groupBy("code", "is_free")
                .agg(F.max("usage_count").alias("archive_uses")))
    return (inverted.join(per_code, ["code", "is_free"], "left")
            .select("code", "is_free", "emote_id", F.coalesce("archive_uses", F.lit(0)).alias("archive_uses")))


def hourly_uses(messages: DataFrame, codes: DataFrame) -> DataFrame:
    """Uses of catalog codes by hour of arrival, for each stored bucket of messages."""
    end = F.unix_seconds(tumbling_end("ts"))
    found = tokens(messages, ("received_at",)).join(codes, F.col("token") == F.col("code"))
    return (found.groupBy(F.timestamp_seconds(end - end % (BUCKET_MINUTES * 60)).alias("window_end"), "code",
                          F.date_trunc("hour", "received_at").alias("hour"))
            .agg(F.count("code").alias("uses")))


def versions(candidates: DataFrame, uses: DataFrame, min_count: int = DEFAULT_MIN_COUNT) -> DataFrame:
    """(code, is_free, emote_id, valid_from) of the codes used more than ``min_count`` times.

    ``uses`` has the live uses per code and hour of arrival. ``valid_from`` is null for codes whose
    archive uses are enough; otherwise it is the first whole hour before which enough had arrived.
    """
    so_far = F.sum("uses").over(Window.partitionBy("code").orderBy("hour"))
    grown = uses.select("code", "hour", so_far.alias("so_far"))
    always = candidates.where(F.col("archive_uses") > min_count).select("code", "is_free", "emote_id",
                                                                       F.lit(None).cast("timestamp").alias("valid_from"))
    joined = (candidates.where(F.col("archive_uses") <= min_count).join(grown, "code")
              .where(F.col("archive_uses") + F.col("so_far") > min_count)
              .groupBy("code", "is_free", "emote_id")
              .agg((F.min("hour") + F.expr("INTERVAL 1 HOUR")).alias("valid_from")))
    return always.unionByName(joined)


def start_upkeep(spark: SparkSession, source: str, candidates: DataFrame, tables: str, checkpoint: str,
                 min_count: int = DEFAULT_MIN_COUNT, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Keep ``dictionary`` (versions) and ``emote_counts`` under ``tables`` current.

    Other jobs can be started with the folder ``<tables>/dictionary`` as their dictionary.
    """
    codes = candidates.select("code").distinct()
    dictionary, counts = f"{tables}/dictionary", f"{tables}/emote_counts"
    message_schema = with_bucket(spark.createDataFrame([], f"topic_partition INT, topic_offset BIGINT, "
                                 "received_at TIMESTAMP, channel STRING, username STRING, message STRING, ts TIMESTAMP"),
                                 F.col("ts")).schema

    def after(touched: DataFrame) -> None:
        store_days(touched, f"{tables}/code_uses", ["window_end", "code", "hour", "uses"], ["code", "hour"], "uses",
                   f"{tables}/code_days")
        uses = (spark.read.schema("code STRING, hour TIMESTAMP, total BIGINT").parquet(f"{tables}/code_days")
                .groupBy("code", "hour").agg(F.sum("total").alias("uses")))
        before = (spark.read.schema(VERSIONS).parquet(dictionary) if exists(spark, dictionary)
                  else spark.createDataFrame([], VERSIONS))
        now = versions(candidates, uses, min_count).persist()
        # A version that is new, or that holds from another time, changes the counts since then.
        changed = now.exceptAll(before).where("valid_from is not null").agg(F.to_date(F.min("valid_from"))).first()[0]
        now.write.mode("overwrite").parquet(f"{dictionary}-next")
        now.unpersist()
        spark.read.schema(VERSIONS).parquet(f"{dictionary}-next").write.mode("overwrite").parquet(dictionary)
        buckets = {tuple(r) for r in touched.select(*BUCKET).distinct().collect()}
        if changed is not None:
            stored = spark.read.schema(message_schema).parquet(f"{tables}/messages").where(F.col(DATE_COL) >= F.lit(changed))
            buckets |= {tuple(r) for r in stored.select(*BUCKET).distinct().collect()}
        messages = read_buckets(spark, f"{tables}/messages", message_schema, buckets).select(*MESSAGE_COLUMNS)
        write_buckets(with_bucket(rollup("emote_counts", dictionary)(messages), F.col("window_end")), counts)

    return start_messages(read_table_stream(spark, source, "chat_records"), f"{tables}/messages", checkpoint, trigger,
                          derived={f"{tables}/code_uses": lambda messages: hourly_uses(messages, codes)}, after=after)


def read_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The dictionary's versions with the uses counted since each holds."""
    columns = ROLLUP_COLUMNS["emote_counts"]
    uses = (spark.read.schema(stored_schema(columns)).parquet(f"{tables}/emote_counts")
            .groupBy(F.col("emote_name").alias("code"), "is_free").agg(F.sum("count").alias("uses")))
    return (spark.read.schema(VERSIONS).parquet(f"{tables}/dictionary").join(uses, ["code", "is_free"], "left")
            .select("code", "is_free", "emote_id", "valid_from", F.coalesce("uses", F.lit(0)).alias("uses")))
