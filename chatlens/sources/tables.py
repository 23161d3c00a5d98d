"""Landed tables: declared schemas and readers (batch and stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the landed tables; nothing is inferred at read time.
SCHEMAS = {
    "chat_records": "topic_partition INT, topic_offset BIGINT, received_at TIMESTAMP, value STRING",
    "irc_chunks": "chunk_id BIGINT, listener STRING, received_at TIMESTAMP, value STRING",
    "archive_chat": "video_id STRING, channel STRING, username STRING, message STRING, time STRING",
    "video_pages": "page_id BIGINT, fetched_at TIMESTAMP, request STRING, body STRING",
    "stream_pages": "page_id BIGINT, snapshot_at TIMESTAMP, request_offset INT, body STRING",
    "channel_emote_sets": "channel STRING, emotes ARRAY<STRUCT<id: STRING, code: STRING>>",
    "catalog_files": "path STRING, modified_at TIMESTAMP, body STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _glob_literal(path: str) -> str:
    # A file stream source lists a folder or a glob; a bracketed last character
    # turns a single-file (or folder) path into a glob that matches only itself.
    return path[:-1] + "[" + path[-1] + "]"


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of landed parquet files of one table.

    ``path`` is a folder that receives files, or a single landed file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    target = path if path.endswith("/") else _glob_literal(path)
    return reader.parquet(target)
