"""The live trend job: emotes and topic tokens that more chatters use than shortly before.

Chatters are counted, not uses, so one chatter's spam makes no trend. The job stores who used what in
each window; after each micro-batch the board is counted from the last two horizons only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatlens.functions.columns import tumbling_end
from chatlens.operators.matching import DEFAULT_TOPIC, occurrences, tokens
from chatlens.operators.reports import DEFAULT_K, DEFAULT_LOOKBACK_MINUTES, in_range
from chatlens.session import exists
from chatlens.sources.sinks import buckets_between, read_buckets, stored_schema
from chatlens.streaming.jobs import LIVE_TRIGGER, following, rollup, start_messages
from chatlens.sources.tables import read_table_stream

USERS = ["window_end", "kind", "emote_name", "username"]
BOARD = "kind STRING, rank INT, emote_name STRING, recent BIGINT, before BIGINT"


def token_users(messages: DataFrame, dictionary: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Who used which emote or topic token in which window, each once; kind is free, paid or topic."""
    said = tokens(messages.where(F.col("username").isNotNull()), ("username",))
    emotes = (occurrences(said, dictionary, extra=("username",))
              .withColumn("kind", F.when(F.col("is_free"), F.lit("free")).otherwise(F.lit("paid"))))
    topics = said.where(F.col("token").contains(F.lit(topic))).select("ts", "username", F.col("token").alias("emote_name"),
                                                                      F.lit("topic").alias("kind"))
    used = emotes.select(*topics.columns).unionByName(topics)
    return used.withColumn("window_end", tumbling_end("ts")).select(*USERS).distinct()


def rising_tokens(users: DataFrame, as_of: dt.datetime, minutes: int = DEFAULT_LOOKBACK_MINUTES, k: int = DEFAULT_K) -> DataFrame:
    """Per kind, the k tokens that gained most chatters in the last ``minutes`` against the same time before."""
    recent = in_range(as_of, minutes)
    each = (users.where(in_range(as_of, 2 * minutes)).groupBy("kind", "emote_name", "username")
            .agg(F.max(recent.cast("bigint")).alias("recent"), F.max((~recent).cast("bigint")).alias("before")))
    counts = (each.groupBy("kind", "emote_name").agg(F.sum("recent").alias("recent"), F.sum("before").alias("before"))
              .where(F.col("recent") > F.col("before")))
    best = Window.partitionBy("kind").orderBy(F.desc(F.col("recent") - F.col("before")), F.desc("recent"), "emote_name")
    return (counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("kind", "rank", "emote_name", "recent", "before"))


def start_trends(spark: SparkSession, source: str, dictionary: DataFrame, tables: str, board: str, checkpoint: str,
                 minutes: int = DEFAULT_LOOKBACK_MINUTES, k: int = DEFAULT_K, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Keep ``board`` current as chat streams in."""
    counts, users = f"{tables}/channel_counts", f"{tables}/token_users"

    def refresh(as_of: dt.datetime) -> None:
        horizon = buckets_between(as_of - dt.timedelta(minutes=2 * minutes), as_of)
        rows = read_buckets(spark, users, stored_schema(USERS, "bucket"), horizon)
        rising_tokens(rows, as_of, minutes, k).write.mode("overwrite").parquet(board)

    return start_messages(read_table_stream(spark, source, "chat_records"), f"{tables}/messages", checkpoint, trigger,
                          derived={counts: rollup("channel_counts", dictionary), users: lambda m: token_users(m, dictionary)},
                          after=following(spark, counts, refresh))


def read_board(spark: SparkSession, board: str) -> DataFrame:
    """The board as last refreshed; empty before the first message."""
    if not exists(spark, board):
        return spark.createDataFrame([], BOARD)
    return spark.read.schema(BOARD).parquet(board)
