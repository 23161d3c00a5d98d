"""Exact top-k search by inner product over sorted lists, without random access.

For each component there is a list of all vectors sorted by it. A query reads all lists from the
end that suits the sign of its own component. A vector's score is at least what has been read of
it plus the worst of each unread list, and at most that plus the last value read of each. Reading
stops once few vectors can still reach the k-th best; their scores are then resolved in full.
The bounds of many queries are kept together, as matrix products over what has been read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.common import materialize

K = 20
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
# How far the lists are read, as parts of their length, before the bounds are compared again.
DEPTHS = (0.7, 0.85, 1.0)


class SortedLists:
    """The components of a block of integer vectors (rows), each as a sorted list."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.values = vectors.astype(np.float32)
        self.rising = np.sort(self.values, axis=0)

    def read(self, depth: float) -> tuple[np.ndarray, np.ndarray]:
        """What the components can be at best and at worst once every list is read this far.

        The left half is for lists read from their largest value on, as positive query components
        want, the right half for lists read from the smallest on. A value that was read is known;
        any other lies between the last value read and the far end of its list.
        """
        x, last = self.values, math.ceil(depth * len(self.values)) - 1
        low, high = self.rising[0], self.rising[-1]
        falling, rising = self.rising[-1 - last], self.rising[last]
        return (np.hstack([np.maximum(x, falling), np.minimum(x, rising)]),
                np.hstack([np.where(x >= falling, x, low), np.where(x <= rising, x, high)]))

    def top(self, queries: np.ndarray, k: int, own: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per query: its number, all rows that can be among its k best, and their scores.

        ``own`` has the row of each query itself, which is left out, or -1.
        """
        signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(np.float32)
        # Bounds are sums in single precision; this is more than they can be off.
        slack = 1 + 2e-5 * (np.abs(queries).astype(np.float64) @ np.abs(self.values).max(axis=0))
        left = np.arange(len(queries))
        for depth in DEPTHS:
            best, worst = self.read(depth)
            most, least = signed[left] @ best.T, signed[left] @ worst.T
            inside = np.flatnonzero(own[left] >= 0)
            most[inside, own[left][inside]] = least[inside, own[left][inside]] = -np.inf
            if k < len(self.vectors) - 1:
                # The scores of the k that lead so far are resolved: they are a bound for all others.
                leaders = np.argpartition(-(most + least), k - 1, axis=1)[:, :k]
                bound = np.einsum("qkd,qd->qk", self.vectors[leaders], queries[left]).min(axis=1) - slack[left]
            else:
                bound = np.full(len(left), -np.inf)
            able = most >= bound[:, None]
            done = (able.sum(axis=1) <= max(4 * k, len(self.vectors) // 16)) | (depth == DEPTHS[-1])
            for i in np.flatnonzero(done):
                rows = np.flatnonzero(able[i])
                rows = rows[rows != own[left[i]]]
                yield left[i], rows, self.vectors[rows] @ queries[left[i]]
            left = left[~done]
            if not len(left):
                return


def _search(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(candidates):
            ids, asked = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            place = {v: i for i, v in enumerate(ids.tolist())}
            lists = SortedLists(np.stack(candidates["vector"].to_numpy()).astype(np.int64))
            own = np.array([place.get(v, -1) for v in asked.tolist()])
            for i, rows, scores in lists.top(np.stack(queries["vector"].to_numpy()).astype(np.int64), k, own):
                best = np.lexsort([ids[rows], -scores])[:k]
                out.append(np.stack([np.full(len(best), asked[i]), ids[rows][best], scores[best]], axis=1))
        found = np.concatenate(out) if out else np.empty((0, 3), np.int64)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k vectors of highest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers. The rows that ``is_query``
    selects are searched against all others; equal scores rank by ``vec_id``. Rows without an id or
    vector, with a null component or without components take no part. Of rows that repeat a
    ``vec_id`` one takes part, the one with the smallest vector. Vectors of different length are
    not compared.

    Queries and vectors meet in blocks of bounded size, each in its own task.
    """
    rows = materialize(
        vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", F.isnull))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.col("vector").cast("array<bigint>")).alias("vector"))
        .withColumn("d", F.size("vector")), "vectors")
    queries = rows.where(is_query)
    blocks = max(1, math.ceil(rows.count() / CANDIDATE_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = queries.select("*", block(query_blocks).alias("q"), every(blocks).alias("c"))
    offered = rows.select("*", block(blocks).alias("c"), every(query_blocks).alias("q"))
    found = (asked.groupBy("d", "q", "c").cogroup(offered.groupBy("d", "q", "c"))
             .applyInPandas(_search(k), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
