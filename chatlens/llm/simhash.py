"""Near-duplicate documents by SimHash, with candidates found by pigeonring filtering.

A fingerprint's 64 bits are cut into 8 segments that lie on a ring. If two fingerprints differ in
at most 2 bits, there is a segment from which every chain of k segments, for all k from 1 to 8,
differs in at most k * 2 / 8 bits. Hence the first three segments of that chain are equal, and the
next four differ in one bit at most, so that one half of them is equal too. These 40 equal bits
are what fingerprints are grouped by. Within a group the whole chain is checked, and only then the
whole fingerprints.

Equal fingerprints are collapsed first, so a group holds at most the 2**24 fingerprints that have
40 bits in common, however often a text is copied. A group gives no pairs but at most one link for
each member, which is enough to connect all that are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.common import materialize, slices
from chatlens.llm.components import connected_components

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2
SEGMENT = 8
# Segments of a chain and the bits in which they may differ, wherever that number rises next.
CHAIN = ((3, 0), (7, 1))
# The bits of a fingerprint, turned so that its chain comes first, that a group has in common.
COMMON = (0xFFFFFFFFFF000000, 0xFFFFFF0000FFFF00)

_CHUNK = 8192


def fingerprint(text: str | None) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle has one shingle, the whole sequence. A bit is 1 if it is set in more than
    half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _CHUNK):
        octets = hashes[start:start + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = np.array([fingerprint(text) for text in batch.column("text").to_pylist()], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def _connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the rows ``a`` and ``b``, linked one to one, and all linked with them a common label."""
    while True:
        one, two = label[a], label[b]
        apart = one != two
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(one, two)[apart], np.minimum(one, two)[apart])
        while (label[label] != label).any():
            label[:] = label[label]


def near_in_groups(group: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """For every row, the first row of its group that links within the group lead to.

    Rows are ordered by ``group``; ``turned`` are fingerprints whose chain comes first.
    """
    label, rows, step = np.arange(len(group)), np.arange(len(group) - 1), 1
    while len(rows):
        rows = rows[group[rows] == group[rows + step]]
        differing = turned[rows] ^ turned[rows + step]
        left = np.ones(len(rows), bool)
        for segments, bits in CHAIN:
            left &= np.bitwise_count(differing >> np.uint64(64 - SEGMENT * segments)) <= bits
        left &= np.bitwise_count(differing) <= MAX_BITS
        _connect(label, rows[left], rows[left] + step)
        step += 1
        rows = rows[rows + step < len(group)]
    return label


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) within groups; rows come ordered by ``start`` and ``common``."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        start, common, turned, first = (rows.column(c).to_numpy() for c in ("start", "common", "turned", "first"))
        new = (start[1:] != start[:-1]) | (common[1:] != common[:-1])
        label = near_in_groups(np.concatenate([[0], np.cumsum(new)]), turned.view(np.uint64))
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(first[linked]), pa.array(first[label[linked]])], ["a", "b"])

    waiting: list[pa.RecordBatch] = []  # rows of the group that the next batch may continue
    for batch in batches:
        if not batch.num_rows:
            continue
        start, common = batch.column("start").to_numpy(), batch.column("common").to_numpy()
        last = int(np.argmax((start == start[-1]) & (common == common[-1])))
        if waiting and last == 0:
            previous = waiting[-1]
            if (previous.column("start")[-1].as_py(), previous.column("common")[-1].as_py()) == (start[0], common[0]):
                waiting.append(batch)
                continue
        yield links(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
        waiting = [batch.slice(last)]
    if waiting:
        yield links(pa.Table.from_batches(waiting))


def _chains(groups: DataFrame) -> DataFrame:
    """Every fingerprint once for each segment a chain may start from and each half that may be equal."""
    bits = F.col("bits")
    turned = [F.shiftleft(bits, s).bitwiseOR(F.shiftrightunsigned(bits, 64 - s)) for s in range(0, 64, SEGMENT)]
    masks = [m - (1 << 64) for m in COMMON]
    keys = [F.struct(F.lit(2 * i + half).alias("start"), t.bitwiseAND(F.lit(mask)).alias("common"), t.alias("turned"))
            for i, t in enumerate(turned) for half, mask in enumerate(masks)]
    return groups.select("first", F.inline(F.array(*keys)))


def near_fingerprints(groups: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``bits`` wherever two differ in at most two bits.

    Fingerprints go by the number ``first``.
    """
    return (_chains(groups).repartition("start", "common").sortWithinPartitions("start", "common")
            .mapInArrow(_group_links, "a bigint, b bigint"))


def simhash_groups(documents: DataFrame) -> DataFrame:
    """Per document: doc_id, fingerprint (16 lowercase hex digits) and component_id.

    Documents are linked if their fingerprints differ in at most two bits; ``component_id`` is the
    smallest ``doc_id`` that links reach, the document's own included. Null, empty and blank texts
    have the fingerprint zero and are linked like any other. A row without ``doc_id`` gets the
    component of the documents with its fingerprint, or null if there are none, and links nothing.
    Rows that repeat a ``doc_id`` are each returned. Other columns are ignored.
    """
    signed = materialize(
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_fingerprints, "doc_id bigint, bits bigint"), "simhash_fingerprints")
    groups = materialize(signed.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("first")),
                         "simhash_groups")
    components = connected_components(near_fingerprints(groups))
    found = materialize(groups.join(components, F.col("first") == F.col("id"), "left")
                        .select("bits", F.coalesce("component", "first").alias("component_id")), "simhash_components")
    return (signed.join(found, "bits", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
