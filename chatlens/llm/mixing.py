"""Mix sources by temperature: large sources weigh less than their size, small ones more.

A source's weight is its share of all tokens to the power of an exponent between 0 (all sources
alike) and 1 (as they are). The exponent is found by bisection from the evenness or the number of
repetitions asked for. The weights are then realised in passes over permuted blocks of documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.common import materialize, quoted

MAX_REPEATS = 2.0
# Blocks of a source, whatever its size: a source's budget is met to about one part in BLOCKS.
BLOCKS = 1024
BYTES_PER_TOKEN = 4
# Halvings of the interval that one pass over the sources decides, and passes.
HALVINGS, PASSES = 4, 5
_ADDED = ("epoch", "block", "position")


def _exponent(sources: DataFrame, max_repeats: float | None, evenness: float | None,
              passes_over_corpus: float | None) -> tuple[float, dict]:
    """The exponent that meets the target, and the sums over all sources at it."""
    low, high = 0.0, 1.0

    def measure(exponents: list[float]) -> dict:
        columns = [F.count(F.lit(1)).alias("n"), F.min("share").alias("least"), F.max("share").alias("most")]
        for i, a in enumerate(exponents):
            columns += [F.sum(F.pow("share", F.lit(a))).alias(f"z{i}"),
                        F.sum(F.pow("share", F.lit(a)) * F.log("share")).alias(f"l{i}")]
        return sources.agg(*columns).first().asDict()

    def meets(m: dict, i: int, a: float) -> bool:
        if not m["n"]:
            return True
        if evenness is not None:
            entropy = math.log(m[f"z{i}"]) - a * m[f"l{i}"] / m[f"z{i}"]
            return entropy >= evenness * math.log(m["n"]) - 1e-12
        if passes_over_corpus is None:
            return (m["most"] / m["least"]) ** (1 - a) <= max_repeats
        return passes_over_corpus * m["least"] ** (a - 1) / m[f"z{i}"] <= max_repeats

    # Repetitions and evenness fall as the exponent grows: the first have an upper limit, so the
    # smallest exponent within it is sought, the second a lower one.
    rising = evenness is None
    extreme = low if rising else high
    now = measure([extreme])
    if meets(now, 0, extreme):
        return extreme, now
    for _ in range(PASSES):
        cuts = 1 << HALVINGS
        grid = [low + (high - low) * i / cuts for i in range(1, cuts)]
        now, left, right = measure(grid), 0, cuts
        while right - left > 1:
            middle = (left + right) // 2
            if meets(now, middle - 1, grid[middle - 1]) == rising:
                right = middle
            else:
                left = middle
        low, high = low + (high - low) * left / cuts, low + (high - low) * right / cuts
    best = high if rising else low
    return best, measure([best])


def mix_sources(documents: DataFrame, max_repeats: float = MAX_REPEATS, evenness: float | None = None,
                budget_tokens: int | None = None, tokens: Column | None = None, seed: int = 1) -> DataFrame:
    """The documents, each as often as its source's weight asks for, with epoch, block and position.

    Without ``evenness`` the exponent is the smallest at which no source is passed over more than
    ``max_repeats`` times; with it, the largest at which the entropy of the weights is that part
    of the highest possible. ``budget_tokens`` is the size of the mix; by default it is the smallest
    at which no source loses a document. ``tokens`` sizes a document, by default a quarter of its
    bytes.

    A source's tokens are spent in whole passes and one partial pass, which takes blocks of
    documents in a pseudo-random order while they fit. ``epoch`` numbers the passes from 1;
    reading by ``position`` permutes all blocks of all passes. The columns of ``documents`` are
    kept, but for any of these three names.

    A null source is a source of its own. Sources whose texts are all null or empty have no
    weight: their documents come once. Repeated rows count as often as they come.
    """
    size = F.coalesce(tokens if tokens is not None
                      else F.ceil(F.octet_length("text") / BYTES_PER_TOKEN), F.lit(0)).cast("double")
    columns = [c for c in documents.columns if c not in _ADDED]
    placed = documents.select(
        F.struct(*map(quoted, columns)).alias("_row"), size.alias("_size"), F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.length("text")), F.lit(BLOCKS)).cast("int").alias("_block"))
    blocks = materialize(placed.groupBy("_source", "_block").agg(F.sum("_size").alias("_tokens")), "source_blocks")
    totals = blocks.groupBy("_source").agg(F.sum("_tokens").alias("_total")).where("_total > 0")
    everything = totals.agg(F.sum("_total")).first()[0] or 0.0
    sources = materialize(totals.withColumn("share", F.col("_total") / F.lit(everything)), "source_shares")

    over = budget_tokens / everything if budget_tokens is not None and everything else None
    exponent, sums = _exponent(sources, max_repeats, evenness, over)
    # Passes over a source: weight * budget / its tokens.
    if over is None:
        passes = F.pow(F.lit(sums["most"] or 1.0) / F.col("share"), F.lit(1 - exponent))
    else:
        passes = F.lit(over) * F.pow("share", F.lit(exponent - 1)) / F.lit(sums["z0"])
    passes = F.floor(passes * (1 << 20) + 0.5) / (1 << 20)

    order = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed), "_source", "_block"), "_block")
    plan = (blocks.join(sources.select("_source", "_total", passes.alias("_passes")), "_source")
            .withColumn("_spent", F.sum("_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .select("_source", "_block",
                    (F.floor("_passes") + F.when(F.col("_spent") <= (F.col("_passes") - F.floor("_passes"))
                                                 * F.col("_total"), 1).otherwise(0)).cast("int").alias("_copies")))
    epochs = F.when(F.coalesce("_copies", F.lit(1)) > 0, F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1))))
    return (placed.join(materialize(plan, "mixing_plan"), ["_source", "_block"], "left")
            .withColumn("epoch", F.explode(epochs))
            .select(*[F.col("_row")[c].alias(c) for c in columns], "epoch", F.col("_block").alias("block"),
                    F.xxhash64(F.lit(seed), "_source", "epoch", "_block").alias("position")))
