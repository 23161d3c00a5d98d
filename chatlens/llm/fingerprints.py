"""Document fingerprints made of improbable features.

Every window of a few bytes has an entropy, and some entropies are rare in the corpus. In each
neighbourhood of a text the window with the rarest entropy is picked; windows picked often enough
are the text's features. They depend on nearby bytes only, so texts with a common part have common
features. Features are put into a chain of Bloom filters in order, and two fingerprints are
compared by how many bits their filters share beyond what chance gives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.common import slices

WINDOW = 16
NEIGHBOURHOOD = 32
LEAST_PICKS = 8
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
LEVELS = 256
# Windows of repeated bytes are rare too, but say little; they rank last.
LEAST_BITS = 2.0
_CHUNK = 1 << 20


def _entropy_levels(data: np.ndarray) -> np.ndarray:
    """The level of entropy (0 to LEVELS - 1) of every window of the bytes.

    From one window to the next one byte leaves and one enters. The sum of c * log2(c) over the
    counts c of a window's bytes changes by what those two add, which depends on how often each
    occurs among its neighbours.
    """
    counts = np.arange(WINDOW + 1)
    weights = np.round(counts * np.log2(np.maximum(counts, 1)) * 1024).astype(np.int64)
    gain = np.diff(weights, prepend=0)
    out = np.empty(max(0, len(data) - WINDOW + 1), np.uint8)
    for start in range(0, len(out), _CHUNK):
        part = data[start:start + _CHUNK + WINDOW - 1]
        ahead, behind = np.ones(len(part), np.uint8), np.ones(len(part), np.uint8)
        for shift in range(1, WINDOW):
            same = part[shift:] == part[:-shift]
            ahead[:-shift] += same
            behind[shift:] += same
        first = weights[np.bincount(part[:WINDOW])].sum()
        n = len(part) - WINDOW + 1
        sums = np.empty(n, np.int64)
        sums[0] = first
        np.cumsum(gain[behind[WINDOW:]] - gain[ahead[:n - 1]], out=sums[1:])
        sums[1:] += first
        out[start:start + n] = (LEVELS - 1) - sums * (LEVELS - 1) // weights[-1]
    return out


def _features(data: bytes, ranks: np.ndarray) -> np.ndarray:
    """64-bit hashes of the selected windows, in order."""
    if len(data) < WINDOW:
        return np.frombuffer(hashlib.sha256(data).digest()[:8], np.uint64)[:1 if data else 0]
    array = np.frombuffer(data, np.uint8)
    edge = np.full(NEIGHBOURHOOD - 1, 255, np.uint8)
    rank = np.concatenate([edge, ranks[_entropy_levels(array)], edge])
    places, picks = [], []
    for start in range(0, len(rank) - NEIGHBOURHOOD + 1, _CHUNK):
        part = rank[start:start + _CHUNK + NEIGHBOURHOOD - 1].astype(np.int32)
        part = (part << 22) | np.arange(len(part), dtype=np.int32)  # the first of equals wins
        width = 1
        while width < NEIGHBOURHOOD:
            step = min(width, NEIGHBOURHOOD - width)
            part = np.minimum(part[:-step], part[step:])
            width += step
        place = part & ((1 << 22) - 1)
        turn = np.flatnonzero(np.diff(place, prepend=-1))
        places.append(place[turn].astype(np.int64) + start)
        picks.append(np.diff(turn, append=len(place)))
    place, pick = np.concatenate(places), np.concatenate(picks)
    turn = np.flatnonzero(np.diff(place, prepend=-1))
    place = place[turn][np.add.reduceat(pick, turn) >= LEAST_PICKS] - (NEIGHBOURHOOD - 1)
    place = place[(place >= 0) & (place <= len(data) - WINDOW)]
    words = np.lib.stride_tricks.sliding_window_view(array, WINDOW)[place].copy().view(np.uint64)
    out = np.zeros(len(place), np.uint64)
    for column in words.T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def fingerprint(text: str | None, ranks: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters of a text, one row of 64-bit words each; none for an empty text."""
    features = _features((text or "").encode("utf-8", "surrogatepass"), ranks)
    bits = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), bool)
    width = FILTER_BITS.bit_length() - 1
    row = np.arange(len(features)) // FILTER_FEATURES
    for i in range(HASHES):
        bits[row, (features >> np.uint64(i * width)).astype(np.int64) & (FILTER_BITS - 1)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def likeness(one: np.ndarray, two: np.ndarray) -> float:
    """From 0 (no more alike than by chance) to 1 (equal).

    Each filter of the shorter chain counts with its best match in the other. Two empty
    fingerprints are equal, an empty one is unlike all others.
    """
    if len(one) > len(two):
        one, two = two, one
    if not len(one):
        return float(not len(two))
    if one.shape == two.shape and (one == two).all():
        return 1.0
    total, sizes = 0.0, np.bitwise_count(two).sum(axis=1, dtype=np.int64)
    for bits in one:
        size = int(np.bitwise_count(bits).sum())
        common = np.bitwise_count(two & bits).sum(axis=1, dtype=np.int64)
        chance = size * sizes / FILTER_BITS
        total += float(((common - chance) / (np.minimum(size, sizes) - chance)).max(initial=0))
    return min(1.0, total / len(one))


def _count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(LEVELS, np.int64)
    for batch in slices(batches):
        for text in batch.column("text").to_pylist():
            data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
            total += np.bincount(_entropy_levels(data), minlength=LEVELS)
    yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(total, pa.int64())],
                                     ["level", "windows"])


def rarity_ranks(documents: DataFrame) -> np.ndarray:
    """Rank of every level of entropy, rarest in the texts of ``documents`` first.

    Fingerprints can only be compared if they were made with the same ranks, so keep them with
    the fingerprints.
    """
    counted = (documents.select("text").mapInArrow(_count_levels, "level int, windows bigint")
               .groupBy("level").agg(F.sum("windows").alias("windows")).collect())
    windows = np.zeros(LEVELS, np.int64)
    for row in counted:
        windows[row["level"]] = row["windows"]
    dull = np.arange(LEVELS) < LEAST_BITS / np.log2(WINDOW) * LEVELS
    ranks = np.empty(LEVELS, np.uint8)
    ranks[np.lexsort([np.arange(LEVELS), windows, dull])] = np.minimum(np.arange(LEVELS), 254)
    return ranks


def written(chain: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(chain.tobytes()).decode()


def with_next(documents: DataFrame, order: str = "doc_id") -> DataFrame:
    """Rows arranged so that each is followed by its successor in the order of ``order``.

    The values are cut into ranges at quantiles. Rows of a range (``_range``) come sorted in one
    partition; the first row of the next range follows them once more, marked ``_follows``. After
    the last range comes the first row of all. Rows without a value come first.
    """
    spark = documents.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    least = -(2**63)
    place = F.coalesce(F.col(order).cast("bigint"), F.lit(least))
    found = documents.select(place.alias("o")).agg(
        F.min("o").alias("first"),
        F.percentile_approx("o", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("cuts")).first()
    cuts = sorted({c for c in found["cuts"] or [] if c > found["first"]})

    def number(value, cuts: list[int]):
        """How many cuts are at or below the value, in two steps of about the root of their number."""
        if not cuts:
            return F.lit(0)
        step = max(1, int(len(cuts) ** 0.5))
        listed, tops = (F.split(F.lit(",".join(map(str, c))), ",").cast("array<bigint>")
                        for c in (cuts, cuts[step - 1::step]))
        coarse = F.size(F.filter(tops, lambda c: c <= value)) * step
        return coarse + F.size(F.filter(F.slice(listed, coarse + 1, F.lit(step)), lambda c: c <= value))

    # Quantiles are rounded; the smallest value present in each range takes their place.
    present = documents.select(place.alias("o")).groupBy(number(F.col("o"), cuts).alias("own")).agg(F.min("o").alias("o"))
    cuts = sorted(r["o"] for r in present.collect())[1:]
    listed = F.split(F.lit(",".join(map(str, cuts))), ",").cast("array<bigint>") if cuts else None
    rows = documents.withColumn("_order", place).withColumn("_own", number(F.col("_order"), cuts))
    starts = F.get(listed, F.col("_own") - 1) == F.col("_order") if listed is not None else F.lit(False)

    def copy(at, follows):
        return F.struct(at.cast("int").alias("at"), F.lit(follows).alias("follows"))

    copies = F.array(copy(F.col("_own"), False),
                     F.when(F.col("_order") == F.lit(found["first"]), copy(F.lit(len(cuts)), True)),
                     F.when(starts, copy(F.col("_own") - 1, True)))
    return (rows.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
            .select(*documents.columns, F.col("_copy.at").alias("_range"), F.col("_copy.follows").alias("_follows"),
                    "_order")
            .repartition("_range").sortWithinPartitions("_range", "_follows", "_order", "text"))


def _edit_tests(ranks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        last = None
        for batch in slices(batches):
            out = []
            for doc_id, text, at, follows in zip(*(batch.column(c).to_pylist()
                                                   for c in ("doc_id", "text", "_range", "_follows"))):
                text = text or ""
                now = (at, follows, doc_id, text, fingerprint(text, ranks))
                if last and last[0] == at and not last[1]:
                    _, _, own_id, own, chain = last
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    changed = fingerprint(edited, ranks)
                    out.append((own_id, len(own), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                                written(chain), written(changed), likeness(chain, changed), likeness(chain, now[4])))
                last = now
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    return run


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of an edited form, and how alike they are.

    A text is edited by replacing its last half with the first as many characters of the next
    document by ``doc_id``; after the last document comes the first. Null texts are empty. Rows
    without an id come first, rows that repeat one follow each other.
    """
    rows = documents.select("doc_id", "text")
    return with_next(rows).mapInArrow(_edit_tests(rarity_ranks(rows)), (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))
