"""Near-duplicate documents: MinHash with tensored banding, verified on full shingle sets.

Ordinary banding needs fresh MinHash values for every table. Here two small collections of keys
(each key made of a few MinHash values) are computed per document, and a table key is formed from
every pair of one key of each collection: 2 * KEYS * ROWS values serve KEYS * KEYS tables.

Copies with equal shingle sets are collapsed first. In each bucket every member is compared with
the smallest id only, which joins most groups; then only members that are still in another
component than the smallest id are compared with the rest, in blocks that return one link for each
component met. So no pairs within a group are listed, and no pair that shares a table and could
change a component goes unchecked.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.common import materialize, slices
from chatlens.llm.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Two documents of similarity 0.8 share a table with probability 0.998, of 0.9 with 0.999999.
KEYS = 10
ROWS = 3
# Of 60 one-bit sketches, documents of similarity 0.8 differ in 6 on average and in more than 20
# with probability 2e-7.
MAX_SKETCH_BITS = 20
# Documents on either side of a block, and in a bundle of small blocks.
BLOCK = 512
BUNDLE = 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 8192


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle has one shingle, the whole sequence; one without words has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    size = min(words, len(tokens))
    last = len(tokens) - size + 1
    out = np.full(last, size, np.uint64)
    for i in range(size):
        out = _mixed(out * _MIX + hashes[i:i + last])
    return np.unique(out)


def _factors(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return (rng.integers(0, 2**32, n, np.uint32) | np.uint32(1), rng.integers(0, 2**32, n, np.uint32))


def minhashes(hashed: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One MinHash value per factor and offset for a non-empty set of hashes."""
    folded = (hashed >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(factors), 2**32 - 1, np.uint32)
    for start in range(0, len(folded), _CHUNK):
        part = folded[start:start + _CHUNK]
        values = part[None, :] * factors[:, None] + offsets[:, None]
        np.minimum(out, values.min(axis=1), out=out)
    return out


def _signatures(words: int, keys: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 2 * keys * rows
        functions = _factors(n)
        bits = np.uint64(1) << np.arange(min(n, 63), dtype=np.uint64)
        for batch in slices(batches):
            out = {"n_shingles": [], "set_1": [], "set_2": [], "sketch": [], "left": [], "right": []}
            for text in batch.column("text").to_pylist():
                hashed = shingles(text, words)
                out["n_shingles"].append(len(hashed))
                digest = xxhash.xxh3_128_digest(hashed.tobytes())
                one, two = np.frombuffer(digest, np.int64).tolist()
                out["set_1"].append(one)
                out["set_2"].append(two)
                if not len(hashed):
                    for c in ("sketch", "left", "right"):
                        out[c].append(None)
                    continue
                values = minhashes(hashed, *functions)
                odd = _mixed(values.astype(np.uint64) * _MIX) & np.uint64(1)
                out["sketch"].append(int((odd[:63] * bits).sum()))
                key = np.arange(2 * keys, dtype=np.uint64)
                for i in range(rows):
                    key = _mixed(key * _MIX + values[i::rows])
                key = key.view(np.int64).tolist()
                out["left"].append(key[:keys])
                out["right"].append(key[keys:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out["n_shingles"], pa.int64()),
                 pa.array(out["set_1"], pa.int64()), pa.array(out["set_2"], pa.int64()),
                 pa.array(out["sketch"], pa.int64()), pa.array(out["left"], pa.list_(pa.int64())),
                 pa.array(out["right"], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_1", "set_2", "sketch", "left", "right"])
    return run


def _confirm(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = functools.lru_cache(maxsize=64)(lambda text: shingles(text, words))
        for batch in slices(batches):
            keep = []
            for a, b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                a, b = of(a), of(b)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    one = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return materialize(pairs.join(two, "b").join(one, "a").select("a", "b", "text_a", "text_b")
                       .mapInArrow(_confirm(words, percent), "a bigint, b bigint"), "near_links")


def _meet(words: int, percent: int):
    """Compare the probes of each block with its targets; one link per probe and component linked."""
    def run(probes: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        found = []
        of = functools.lru_cache(maxsize=2 * BLOCK)(lambda text: shingles(text, words))
        blocks = targets.groupby(["home", "p", "t"]).indices
        for key, rows in probes.groupby(["home", "p", "t"]).indices.items():
            if key not in blocks:
                continue
            other = targets.iloc[blocks[key]].sort_values("id")
            sets = [of(text) for text in other["text"]]
            flat, sizes = np.concatenate(sets), np.array([len(s) for s in sets])
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            ids, components = other["id"].to_numpy(), other["component"].to_numpy()
            for row in rows:
                own = of(probes["text"].iat[row])
                at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
                common = np.add.reduceat((own[at] == flat).astype(np.int64), starts)
                near = ((100 * common >= percent * (len(own) + sizes - common))
                        & (components != probes["component"].iat[row]))
                _, first = np.unique(components[near], return_index=True)
                found += [(int(probes["id"].iat[row]), int(b)) for b in ids[near][first]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return run


def _links_in_blocks(probes: DataFrame, targets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links from probes to targets (home, id, component) of the same home but another component."""
    def blocks(n: str):
        return F.ceil(F.col(n) / BLOCK).cast("int")

    def block(n: str):
        return F.pmod(F.xxhash64("id"), blocks(n)).cast("int")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), blocks(n) - 1))

    sizes = materialize(probes.groupBy("home").agg(F.count("id").alias("n_probes"))
                        .join(targets.groupBy("home").agg(F.count("id").alias("n_targets")), "home"), "home_sizes")
    copies = sizes.agg(F.sum(F.col("n_probes") * blocks("n_targets") + F.col("n_targets") * blocks("n_probes"))).first()[0]
    bundles = max(1, math.ceil((copies or 0) / BUNDLE))
    bundle = F.pmod(F.xxhash64("home", "p", "t"), F.lit(bundles)).alias("bundle")
    one = probes.join(sizes, "home").select("home", "id", "component", block("n_probes").alias("p"),
                                            every("n_targets").alias("t"))
    two = targets.join(sizes, "home").select("home", "id", "component", block("n_targets").alias("t"),
                                             every("n_probes").alias("p"))
    one, two = (side.join(texts.toDF("id", "text"), "id").select("*", bundle).groupBy("bundle") for side in (one, two))
    return materialize(one.cogroup(two).applyInPandas(_meet(words, percent), "a bigint, b bigint"), "block_links")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
                    keys: int = KEYS, rows: int = ROWS) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of distinct ``words``-word shingles have at least
    ``percent`` percent of their union in common. ``component_id`` is the smallest ``doc_id`` that
    links reach, ``kept`` whether that is the document's own. A null or blank text has no
    shingles and is linked with nothing. A row without ``doc_id`` gets the component of its
    copies, or null, and is never kept for them; rows that repeat a ``doc_id`` are each returned.
    """
    source = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = materialize(source.mapInArrow(
        _signatures(words, keys, rows),
        "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, sketch bigint, "
        "left array<bigint>, right array<bigint>"), "signatures")
    full = signed.where("n_shingles > 0")
    groups = full.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("first"))
    groups = materialize(groups.where(F.col("first").isNotNull()), "equal_sets")
    firsts = signed.join(groups.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    tables = (firsts.select(F.col("doc_id").alias("id"), F.explode("left").alias("l"), "right")
              .select("id", "l", F.explode("right").alias("r"))
              .select(F.xxhash64("l", "r").alias("key"), "id"))
    buckets = (tables.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last"))
               .where(F.col("hub") < F.col("last")).select("key", "hub"))
    shared = materialize(tables.join(buckets, "key"), "shared_buckets")

    traits = firsts.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "sketch")

    def alike(n1, s1, n2, s2):
        return ((F.least(n1, n2) * 100 >= F.greatest(n1, n2) * percent)
                & (F.bit_count(F.col(s1).bitwiseXOR(F.col(s2))) <= MAX_SKETCH_BITS))

    near_hub = materialize(
        shared.where(F.col("id") != F.col("hub")).select("id", "hub").distinct()
        .join(traits, "id")
        .join(traits.toDF("hub", "hub_n", "hub_sketch"), "hub")
        .where(alike("n", "sketch", "hub_n", "hub_sketch"))
        .select(F.col("hub").alias("a"), F.col("id").alias("b")), "hub_pairs")
    members = shared.select("id").distinct()
    texts = materialize(source.select(F.col("doc_id").alias("id"), "text")
                        .join(members, "id", "left_semi").dropDuplicates(["id"]), "bucket_texts")
    links = _verified(near_hub, texts, words, percent)
    found = materialize(connected_components(links), "hub_components")

    label = F.coalesce("component", "id").alias("component")
    placed = (shared.join(found, "id", "left").select("key", "hub", "id", label)
              .join(found.toDF("hub", "hub_component"), "hub", "left")
              .withColumn("hub_component", F.coalesce("hub_component", "hub"))
              .join(traits, "id"))
    placed = materialize(placed, "placed_members")
    outside = placed.where(F.col("component") != F.col("hub_component"))
    other = [F.col(c).alias(f"o_{c}") for c in ("id", "component", "n", "sketch")]

    def with_partner(side: DataFrame, partners: DataFrame) -> DataFrame:
        """Who shares a bucket with a plausible partner that wasn't compared yet; none are paired."""
        return materialize(
            side.join(partners.select(F.col("key").alias("o_key"), *other),
                      (F.col("key") == F.col("o_key")) & (F.col("component") != F.col("o_component"))
                      & (F.col("o_id") != F.col("hub")) & (F.col("id") != F.col("hub"))
                      & alike("n", "sketch", "o_n", "o_sketch"), "left_semi")
            .select(F.col("hub_component").alias("home"), "id", "component").distinct(), "partners")

    more = _links_in_blocks(with_partner(outside, placed), with_partner(placed, outside), texts, words, percent)
    links = links.unionByName(more)
    components = connected_components(links)

    equal = (groups.join(components, F.col("first") == F.col("id"), "left")
             .select("set_1", "set_2", F.coalesce("component", "first").alias("component_id")))
    return (signed.join(equal, ["set_1", "set_2"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
