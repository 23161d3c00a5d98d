"""Compare stored live tables with what the retained chat gives, and repair them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import run_folder
from chatlens.sources.sinks import BUCKET, ROLLUP_COLUMNS, with_bucket, write_buckets


def wrong_windows(truth: DataFrame, stored: DataFrame) -> DataFrame:
    """Windows of channel_counts whose stored row is absent or has other counts."""
    was = stored.select("window_end", "channel", F.col("global_emotes").alias("stored_global"),
                        F.col("subscriber_emotes").alias("stored_subscriber"))
    same = ((F.col("stored_global") == F.col("global_emotes"))
            & (F.col("stored_subscriber") == F.col("subscriber_emotes")))
    return (truth.join(was, ["window_end", "channel"], "left").where(~F.coalesce(same, F.lit(False)))
            .select("window_end", "channel", "stored_global", "stored_subscriber", "global_emotes", "subscriber_emotes"))


def repair_table(truth: DataFrame, table: str, name: str) -> None:
    """Replace the buckets of a stored rollup in which rows of ``truth`` are missing or differ.

    Other buckets aren't touched. What is written comes from ``truth`` alone, so a repair that
    failed half way is completed by running it again.
    """
    columns = ROLLUP_COLUMNS[name]
    stored = truth.sparkSession.read.parquet(table).select(*columns).alias("s")
    truth = with_bucket(truth.select(*columns), F.col("window_end"))
    equal = reduce(lambda a, b: a & b, [F.col(f"t.{c}") == F.col(f"s.{c}") for c in columns])
    damaged = truth.alias("t").join(stored, equal, "left_anti").select(*BUCKET).distinct()
    # Written first: the table can't be read for the comparison while its buckets are replaced.
    fixed = run_folder(truth.sparkSession, f"repaired_{name}")
    truth.join(damaged, BUCKET, "left_semi").write.parquet(fixed)
    write_buckets(truth.sparkSession.read.schema(truth.schema).parquet(fixed), table)
