"""Entry points over the message topic and the chat-server reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import audits
from chatlens.operators.matching import DEFAULT_TOPIC, topic_tokens as _topic_tokens, tokens as _tokens
from chatlens.plans.context import ChatData
from chatlens.session import run_folder
from chatlens.sources import irc
from chatlens.sources.chat import POSITION
from chatlens.sources.sinks import write_quarantine


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed topic records as typed chat messages, one per record position."""
    return ChatData(spark, data_dir).messages()


def rejected_records(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Records that do not decode, with the first failing reason, written to a quarantine table."""
    data = ChatData(spark, data_dir)
    path = quarantine or run_folder(data.spark, "quarantine")
    write_quarantine(data.rejects(), path)
    return spark.read.parquet(path).select(*POSITION, "received_at", "value", "reason")


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per distinct decoded content, keeping its earliest record."""
    return audits.dedupe_content(ChatData(spark, data_dir).messages())


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-space token of every valid message."""
    return _tokens(ChatData(spark, data_dir).spoken())


def topic_tokens(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Tokens containing the topic word, case-sensitively."""
    return _topic_tokens(ChatData(spark, data_dir).spoken(), topic)


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: how late messages arrive relative to their event time."""
    return audits.arrival_lag(ChatData(spark, data_dir).messages("received_at", "channel", "ts"))


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat-server reads split into non-empty protocol lines."""
    return irc.raw_lines(ChatData(spark, data_dir).table("irc_chunks"))


def line_kinds(spark: SparkSession, data_dir: str, host: str = irc.DEFAULT_HOST) -> DataFrame:
    """Each chat-server line labelled login_failure, ping, join, message or other."""
    lines = irc.raw_lines(ChatData(spark, data_dir).table("irc_chunks"))
    return irc.line_kinds(lines, host).select("chunk_id", "line_no", "listener", "kind", "channel")


def parse_chat_lines(spark: SparkSession, data_dir: str, host: str = irc.DEFAULT_HOST) -> DataFrame:
    """Message lines as chat messages with channel, user, text and receipt time."""
    lines = irc.raw_lines(ChatData(spark, data_dir).table("irc_chunks"))
    return irc.parse_chat_lines(lines, host)


def chat_publish(spark: SparkSession, data_dir: str, host: str = irc.DEFAULT_HOST,
                 sink: str | None = None) -> DataFrame:
    """Every parsed chat message encoded as a JSON topic record, written to a folder sink."""
    data = ChatData(spark, data_dir)
    records = irc.publish_records(irc.parse_chat_lines(irc.raw_lines(data.table("irc_chunks")), host))
    path = sink or run_folder(data.spark, "published")
    records.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("chunk_id", "line_no", "value")


def login_failures(spark: SparkSession, data_dir: str, host: str = irc.DEFAULT_HOST) -> DataFrame:
    """Per listener: login failures and whether the connection was later welcomed."""
    lines = irc.raw_lines(ChatData(spark, data_dir).table("irc_chunks"))
    return irc.login_failures(irc.line_kinds(lines, host), host)


def topic_channel_spread(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per topic token: distinct channels, uses and first appearance."""
    tok = _topic_tokens(ChatData(spark, data_dir).spoken(), topic)
    return (tok.groupBy(F.col("token").alias("emote_name"))
            .agg(F.count_distinct("channel").alias("channels"),
                 F.count(F.lit(1)).alias("count"), F.min("ts").alias("first_seen")))
