"""Pack documents into training sequences of a fixed number of tokens with little padding.

Every document is cut into full sequences and one rest. The rests are packed by first-fit
decreasing, independently in pseudo-random groups of documents; a tournament tree over the free
space of the bins finds the first bin that fits in logarithmic time.
"""

from __future__ import annotations

import base64
import functools
import json
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.common import slices

SEQUENCE_TOKENS = 1024
GROUP_DOCUMENTS = 4096
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
# The same tokenizer's description, which lists the tokens that are found in a text as a whole.
DESCRIPTION = "byte_bpe_50k.json"
# How the byte-level tokenizer cuts a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Sequence numbers of a group start at a multiple of this.
GROUP_NUMBERS = 1 << 40

_PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item; longer items are placed first, each in the first bin with room.

    The leaves of the tree hold the free space of the bins, each inner node the larger of its two
    children, so going down from the root and left where possible ends in the first fitting bin.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def _tokenize(folder: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(os.path.join(folder, DESCRIPTION), encoding="utf-8") as description:
            added = {token["content"]: token["id"] for token in json.load(description)["added_tokens"]}
        coder = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

        @functools.cache
        def plain_coder():
            """The same tokenizer in a slower library that takes every text."""
            import tokenizers

            return tokenizers.Tokenizer.from_file(os.path.join(folder, DESCRIPTION))

        def encode(text: str) -> list[int]:
            try:
                return coder.encode(text, allowed_special="all")
            except ValueError:  # its regular expression fails on very long white space
                return plain_coder().encode(text, add_special_tokens=False).ids

        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), END_OF_TEXT], "<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def _pack(capacity: int):
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start", "ids_crc32"], kind="stable").reset_index(drop=True)
        lengths = pieces["length"].to_numpy()
        full = lengths == capacity
        number, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        number[~full], offset[~full] = first_fit_decreasing(lengths[~full], capacity)
        used = number[~full].max(initial=-1) + 1
        number[full] = used + np.arange(full.sum())
        return pieces.drop(columns="group").assign(sequence_id=int(key[0]) * GROUP_NUMBERS + number, offset=offset)
    return run


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS,
                   group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``tokenizer_dir`` (default: the environment variable TOKENIZER_DIR) holds the vocabulary
    and the tokenizer's description. A document is its token ids, with added tokens such as
    ``<|endoftext|>`` found in the text, and a closing 0; a null or empty text is only that. ``start`` counts
    the document's tokens before the piece, ``ids_crc32`` is the CRC-32 of its ids as little-endian
    32-bit numbers, ``offset`` its place in the sequence. Repeated rows are packed as often as
    they come. No group holds much more than ``group_documents`` documents, whatever their number.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    groups = max(1, math.ceil(documents.count() / group_documents))
    pieces = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
              .mapInArrow(_tokenize(folder, capacity), _PIECES))
    # By the last piece as well, so that rows without an id spread too.
    spread = F.xxhash64("doc_id", "doc_tokens", F.when(F.col("doc_id").isNull(), F.col("ids_crc32")))
    return (pieces.withColumn("group", F.pmod(spread, F.lit(groups)))
            .groupBy("group").applyInPandas(_pack(capacity), _PIECES + ", sequence_id bigint, offset bigint"))
