"""Paid emotes that a chatter would probably use, learned from who used which in archived chat.

Emotes that the same chatters use get similar vectors: the main directions of the table of chatters and
emotes, found by subspace iteration. Every pass over the chatters adds up a short vector per emote,
so no pairs of emotes are listed, however many a chatter uses. A chatter's score for an emote is the
inner product of its vector with the sum of those of the emotes they used, an estimate of how many
chatters used it together with them. The dictionary is small after its usage cut, so the vectors
of all its emotes go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.matching import dictionary_codes, split_tokens

DEFAULT_K = 10
FACTORS = 16
PASSES = 4
# Scores held in memory at once.
BLOCK_SCORES = 1 << 22
RESULT = "username STRING, rank INT, emote_name STRING, score DOUBLE"


def paid_uses(archive: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per chatter of archived chat, the paid emotes they used: (username, used)."""
    said = archive.where(F.col("username").isNotNull() & F.col("message").isNotNull())
    return (said.select("username", F.explode(split_tokens()).alias("code"))
            .join(dictionary_codes(dictionary, False).select("code"), "code")
            .groupBy("username").agg(F.collect_set("code").alias("used")))


def _blocks(batches: Iterator[pa.RecordBatch], codes: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with a matrix of who used what: 1 where the chatter (row) used the emote (column)."""
    known, size = {code: i for i, code in enumerate(codes)}, max(1, BLOCK_SCORES // len(codes))
    for whole in batches:
        for batch in (whole.slice(i, size) for i in range(0, whole.num_rows, size)):
            used = np.zeros((batch.num_rows, len(codes)))
            for row, own in zip(used, batch.column("used").to_pylist()):
                row[[known[c] for c in own]] = 1
            yield batch, used


def emote_vectors(uses: DataFrame, codes: list[str], factors: int = FACTORS, passes: int = PASSES) -> np.ndarray:
    """A vector per emote; inner products approximate how many chatters used both."""
    factors = min(factors, len(codes))
    columns = [f"v{i}" for i in range(factors)]
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(codes), factors)))[0]

    def shared(basis: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum((used.T @ (used @ basis) for _, used in _blocks(batches, codes)), np.zeros_like(basis))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(codes)), pa.int32()), *map(pa.array, total.T)], ["item", *columns])

        rows = (uses.select("used").mapInArrow(add_up, "item INT, " + ", ".join(f"{c} DOUBLE" for c in columns))
                .groupBy("item").agg(*[F.sum(c) for c in columns]).orderBy("item").collect())
        return np.array([r[1:] for r in rows])

    for _ in range(passes):
        basis = np.linalg.qr(shared(basis))[0]
    strength, turn = np.linalg.eigh(basis.T @ shared(basis))
    return basis @ turn * np.sqrt(np.maximum(strength, 0))


def recommend(uses: DataFrame, dictionary: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per chatter, the k paid emotes with the best scores among those never used; all if fewer.

    ``uses`` is a stored table as ``paid_uses`` gives it, since it is read several times.
    """
    codes = sorted(r[0] for r in dictionary_codes(dictionary, False).select("code").distinct().collect())
    if uses.isEmpty():
        return uses.sparkSession.createDataFrame([], RESULT)
    vectors = emote_vectors(uses, codes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, used in _blocks(batches, codes):
            scores = np.where(used > 0, -np.inf, used @ vectors @ vectors.T)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            values = np.take_along_axis(scores, best, 1)
            rows, ranks = np.nonzero(np.isfinite(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column("username").take(pa.array(rows)), pa.array(ranks + 1, pa.int32()),
                 pa.array([codes[i] for i in best[rows, ranks]], pa.string()), pa.array(values[rows, ranks], pa.float64())],
                ["username", "rank", "emote_name", "score"])

    return uses.select("username", "used").mapInArrow(score, RESULT)
