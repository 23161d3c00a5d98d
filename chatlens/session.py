"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Chat times are UTC wall-clock strings; all parsing and windowing assumes a
# UTC session so that window boundaries align to the Unix epoch in UTC.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    # The last of repeated keys in a chat record's JSON wins.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


@contextmanager
def shuffle_partitions(spark: SparkSession, least: int) -> Iterator[None]:
    """Run what is written within with at least so many shuffle partitions; then the session's number holds again."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, max(int(before), least))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def as_utc(t: dt.datetime) -> dt.datetime:
    """The instant with its zone; a time without one is UTC, whatever the process's time zone."""
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t.astimezone(dt.timezone.utc)


def latest_time(df: DataFrame, time: Column | str) -> dt.datetime | None:
    """The latest value of a time column, with its zone; None without rows."""
    micros = df.agg(F.unix_micros(F.max(time))).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a
    local-mode session with neither setting gets a fresh temporary folder, so a
    cluster job never writes state to a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for streaming "
                "checkpoints and intermediate tables")
        root = tempfile.mkdtemp(prefix="chatlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/chatlens/{job}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists in the file system that Spark resolves ``path`` to.

    Only "path not found" means absent; any other failure to list the path is raised.
    """
    try:
        spark.read.schema("x INT").parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True
