"""Approximate summaries with stated error bounds.

* Heavy hitters: per-key counts are hash aggregates with map-side partial
  aggregation (memory per task is bounded by the keys it sees, and spills),
  and the reporting threshold phi*N needs only the scalar N. Exact counts meet
  the error bounds trivially.
* Distinct chatters: HyperLogLog sketches that grow with what they count (``hll_sketch_agg``).
  ``approx_count_distinct`` takes 13 KB at this accuracy for every group, however few its chatters.
* Quantiles: Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the sketches: 1% keeps 95% of estimates within 2-3%.
CHATTER_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def heavy_hitters(counts: DataFrame, keys: list[str], count_col: str, phi: float,
                  tier_col: str | None = None) -> DataFrame:
    """Keys whose count reaches phi * N, with N the total (per tier when given).

    ``counts`` is already aggregated per key. N is computed by one small
    aggregation and joined back as a constant per tier.
    """
    if tier_col is None:
        total = counts.agg(F.sum(count_col)).first()[0] or 0
        return (counts.where(F.col(count_col) >= F.lit(phi * total))
                .select(*keys, F.col(count_col).alias("est_count")))
    totals = counts.groupBy(tier_col).agg(F.sum(count_col).alias("_n"))
    return (counts.join(F.broadcast(totals), tier_col)
            .where(F.col(count_col) >= F.lit(phi) * F.col("_n"))
            .select(*keys, F.col(count_col).alias("est_count")))


def approx_chatters(messages: DataFrame, rsd: float = CHATTER_RSD) -> DataFrame:
    """Estimated distinct non-null usernames per (channel, UTC hour)."""
    # Merged sketches of 2**k registers deviate by 1.04 / sqrt(2**k).
    k = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    # Sketches leave out nulls, but also empty texts; a hash counts these.
    chatter = F.when(F.col("username").isNotNull(), F.xxhash64("username"))
    return (messages.groupBy("channel", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(chatter, k)).alias("est_chatters")))


def window_quantiles(counts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per channel: window count and approximate p50/p90/p99 of total_emotes."""
    q = F.percentile_approx("total_emotes", [0.5, 0.9, 0.99], accuracy)
    return (counts.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("windows"), q.alias("_q"))
            .select("channel", "windows",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))
