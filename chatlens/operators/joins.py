"""Joins for sides of unknown size and for rows without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a side may measure and still be sent to every executor.
BROADCAST_MAX_BYTES = 64 << 20
_ROW_BYTES = 32


def small_side(df: DataFrame, most: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` if its values take at most ``most`` bytes, else ``df`` unchanged.

    For derived sides of plain columns; a stored table needs no check, as Spark knows its size.
    Larger sides join by shuffle, with adaptive skew handling. Streaming DataFrames are returned
    unchanged.
    """
    if df.isStreaming:
        return df
    row = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(_ROW_BYTES))
    size = df.agg(F.sum(row.cast("bigint"))).first()[0] or 0
    return F.broadcast(df) if size <= most else df


def left_join_spread(rows: DataFrame, other: DataFrame, key: str, by: list[str]) -> DataFrame:
    """Left join on ``key`` that spreads rows without a key over the tasks, by their columns ``by``.

    A plain left join sends all of them to one task, though they match nothing.
    """
    place = F.when(F.col(key).isNull(), F.xxhash64(*by)).otherwise(F.xxhash64(key))
    return (rows.withColumn("_place", place).join(other.withColumn("_place", F.xxhash64(key)), [key, "_place"], "left")
            .drop("_place"))
