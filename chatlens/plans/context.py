"""Shared inputs of the query entry points.

``ChatData`` reads the landed tables of one folder and derives the inputs that
many queries share: decoded chat messages, the match dictionary and the three
rollup tables. In production these are kept by their own jobs: the setting
``chatlens.dictionary`` names a stored dictionary, and reports take the folder of
stored rollups as ``tables``. Without them, the dictionary and the rollups are
written once per session to the shared work folder (``spark.checkpoint.dir``), and
again once a table that they are made from has changed; new chat doesn't rebuild
the dictionary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import dictionary as dic
from chatlens.operators import rollups
from chatlens.operators.matching import message_tier_counts
from chatlens.session import run_folder, shuffle_partitions, use_utc
from chatlens.sources import chat as chat_src
from chatlens.sources.archive import load_archive
from chatlens.sources.catalog import TOPIC_IDS_PATH, object_entries, unreadable_files, GLOBAL_EMOTES_PATH
from chatlens.sources.listings import listed_video_ids
from chatlens.sources.sinks import ROLLUP_COLUMNS, latest_window, read_by_date, read_stored, write_by_date
from chatlens.sources.tables import read_table, table_path
from chatlens.sources.usage import count_new_videos, total_usage

# What is written once per session, and the landed tables it is made from.
CATALOG = ("catalog_files", "channel_emote_sets")
DICTIONARY = (*CATALOG, "archive_chat", "video_pages")
DICTIONARY_SETTING = "chatlens.dictionary"

# Stored chat that one task takes in when copies are dropped and stored rollups are summed.
TASK_BYTES = 8 << 20

# Folders of written tables, per session, name and state of the landed tables.
_WRITTEN: dict[tuple, str] = {}


class ChatData:
    """``store_messages`` decodes the chat once and stores it, for jobs that make several tables from it."""

    def __init__(self, spark: SparkSession, data_dir: str, tables: str | None = None, usage: str | None = None,
                 store_messages: bool = False):
        self.spark = use_utc(spark)
        self.store_messages = store_messages
        self.usage = usage
        self.data_dir = data_dir.rstrip("/")
        self.tables = tables
        self._states: dict[str, tuple] = {}

    # -- landed tables -------------------------------------------------------
    def state(self, name: str) -> tuple:
        """Number, size and a hash of a landed table's files; changes when files come, go or change."""
        if name not in self._states:
            files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                     .load(table_path(self.data_dir, name)))
            self._states[name] = tuple(files.agg(
                F.count("path"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
        return self._states[name]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # -- chat ----------------------------------------------------------------
    def messages(self, *columns: str) -> DataFrame:
        """Valid chat messages, one per record position, with these columns (all by default)."""
        columns = columns or chat_src.MESSAGE_COLUMNS
        if self.store_messages:
            return self._stored_messages().select(*chat_src.POSITION, *columns)
        return chat_src.chat_messages(self.table("chat_records"), columns, self.chat_parts())

    def chat_parts(self) -> int:
        """Tasks among which chat is divided: one per core, and more once it is long."""
        stored = self.state("chat_records")[1] or 0
        return max(self.spark.sparkContext.defaultParallelism, -(-stored // TASK_BYTES))

    def _stored_messages(self) -> DataFrame:
        def write(df, path):
            df.write.mode("overwrite").parquet(path)
        path = self._written("messages", ("chat_records",),
                             lambda: chat_src.chat_messages(self.table("chat_records"), parts=self.chat_parts()), write)
        return self.spark.read.parquet(path)

    def spoken(self) -> DataFrame:
        """Channel, time and text of the messages: all that matching and window rollups need."""
        return self.messages("channel", "message", "ts")

    def rejects(self) -> DataFrame:
        return chat_src.chat_rejects(self.table("chat_records"), self.chat_parts())

    def tier_counts(self) -> DataFrame:
        """Per-message free/paid counts, with username and received_at."""
        return message_tier_counts(self.messages(), self.dictionary(),
                                   extra=("username", "received_at"))

    # -- catalogs and dictionary ---------------------------------------------
    def global_catalog(self) -> DataFrame:
        return dic.global_catalog(self.table("catalog_files"))

    def subscriber_catalog(self) -> DataFrame:
        return dic.subscriber_catalog(self.table("channel_emote_sets"))

    def paid_only_catalog(self) -> DataFrame:
        return dic.paid_only_catalog(self.subscriber_catalog(), self.global_catalog())

    def valid_codes(self) -> DataFrame:
        return dic.valid_codes(self.paid_only_catalog())

    def catalog_entries(self) -> DataFrame:
        """Both catalog tiers as (emote_id, code, is_free), written once and reused.

        The entries feed the usage count, the inversion and the per-code usage;
        writing them once keeps the catalog JSON from being parsed per use.
        """
        def write(df, path):
            df.write.mode("overwrite").parquet(path)
        path = self._written("catalog_entries", CATALOG,
                             lambda: dic.catalog_entries(self.global_catalog(), self.valid_codes()),
                             write)
        return self.spark.read.parquet(path)

    def catalog_errors(self) -> DataFrame:
        return unreadable_files(self.table("catalog_files"), [GLOBAL_EMOTES_PATH, TOPIC_IDS_PATH])

    def manifest(self) -> DataFrame:
        return listed_video_ids(self.table("video_pages"))

    def archive(self, manifest: DataFrame | None = None) -> DataFrame:
        return load_archive(self.table("archive_chat"),
                            self.manifest() if manifest is None else manifest)

    def usage_by_video(self, table: str | None = None) -> DataFrame:
        """Uses per archived video from the stored counts in ``table``, after adding those of new videos."""
        return count_new_videos(self.table("archive_chat"), self.manifest(), self.catalog_entries(),
                                table or run_folder(self.spark, "usage_by_video"))

    def historical_usage(self) -> DataFrame:
        if self.usage:
            return total_usage(self.usage_by_video(self.usage))
        return dic.historical_usage(self.archive(), self.catalog_entries())

    def frequent_emotes(self, min_count: int = dic.DEFAULT_MIN_COUNT) -> DataFrame:
        return dic.frequent_emotes(self.historical_usage(), min_count)

    def dictionary_usage(self, min_count: int = dic.DEFAULT_MIN_COUNT) -> DataFrame:
        return dic.dictionary_usage(self.frequent_emotes(min_count), self.catalog_entries())

    def invert_dictionary(self) -> DataFrame:
        return dic.invert_dictionary(self.catalog_entries())

    def reduced_dictionary(self, min_count: int = dic.DEFAULT_MIN_COUNT) -> DataFrame:
        return dic.reduced_dictionary(self.invert_dictionary(), self.dictionary_usage(min_count))

    def build_dictionary(self, min_count: int = dic.DEFAULT_MIN_COUNT) -> DataFrame:
        """The match dictionary as a lazy plan (see ``dictionary`` for the written one)."""
        usage = self.dictionary_usage(min_count)
        return dic.emote_dictionary(dic.reduced_dictionary(self.invert_dictionary(), usage), usage)

    def _written(self, name: str, sources: tuple[str, ...], build, write) -> str:
        key = (id(self.spark), self.data_dir, name, *map(self.state, sources))
        if key not in _WRITTEN:
            path = run_folder(self.spark, name.split()[0])
            write(build(), path)
            _WRITTEN[key] = path
        return _WRITTEN[key]

    def dictionary_path(self) -> str:
        stored = self.spark.conf.get(DICTIONARY_SETTING, None)
        if stored:
            return stored

        def write(df, path):
            df.write.mode("overwrite").parquet(path)
        return self._written("dictionary", DICTIONARY, self.build_dictionary, write)

    def dictionary(self) -> DataFrame:
        """The match dictionary (code, emote_id, is_free, usage_count), written once."""
        return self.spark.read.parquet(self.dictionary_path())

    def topic_ids(self) -> DataFrame:
        return object_entries(self.table("catalog_files"), TOPIC_IDS_PATH)

    # -- rollups -------------------------------------------------------------
    def build_rollup(self, name: str, messages: DataFrame | None = None) -> DataFrame:
        messages = self.spoken() if messages is None else messages
        if name == "channel_counts":
            return rollups.channel_counts(messages, self.dictionary())
        if name == "emote_counts":
            return rollups.emote_counts(messages, self.dictionary())
        if name == "topic_counts":
            return rollups.topic_counts(messages)
        raise ValueError(name)

    def write_rollup(self, counts: DataFrame, path: str) -> None:
        """Store a rollup by date. It has rows in proportion to the chat, so as many tasks sum and write them."""
        with shuffle_partitions(self.spark, self.chat_parts()):
            write_by_date(counts, path)

    def rollup_path(self, name: str) -> str:
        if self.tables:
            return f"{self.tables.rstrip('/')}/{name}"
        if name == "topic_counts":
            return self._written(name, ("chat_records",), lambda: self.build_rollup(name), self.write_rollup)
        return self._written(f"{name} {self.dictionary_path()}", ("chat_records",), lambda: self.build_rollup(name),
                             self.write_rollup)

    def rollup(self, name: str, start: dt.datetime | None = None,
               end: dt.datetime | None = None) -> DataFrame:
        """A stored rollup table, optionally limited to start < window_end <= end."""
        return read_by_date(self.spark, self.rollup_path(name), ROLLUP_COLUMNS[name], start, end)

    # -- report defaults -----------------------------------------------------
    def latest_window(self) -> dt.datetime | None:
        """Latest stored window_end: the default reference time of reports."""
        return latest_window(read_stored(self.spark, self.rollup_path("channel_counts"), ROLLUP_COLUMNS["channel_counts"]))

    def leading_channel(self, as_of: dt.datetime, minutes: float) -> str | None:
        """Channel (without '#') with most uses in (as_of - minutes, as_of]; default subject."""
        start = as_of - dt.timedelta(minutes=minutes)
        row = (self.rollup("channel_counts", start, as_of)
               .groupBy("channel").agg(F.sum("total_emotes").alias("t"))
               .orderBy(F.col("t").desc(), F.col("channel").asc()).first())
        return None if row is None else row["channel"][1:]
