"""Spelling variants: words one letter apart, found with k-d trees over letter counts.

One inserted, deleted or replaced letter changes the number of times each letter occurs in a word
by at most two in all: by one more of some letter, one less of another, or both. So the words near
a given one lie close to it in the space of letter counts. Words of each length are put into a k-d
tree; a search skips every box that is too far away, and compares letter by letter in the rest.

The upper part of each tree deals the words out to tasks. It is grown from a sample, which decides
only how evenly they are dealt; each task grows the lower part from all of its words. Searches
return per word how many words are near and which of them is most frequent, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.common import materialize

LETTERS = "a-zÀ-ÿ"
LEAST_LENGTH = 6
LEAST_USES = 5
# How many times as frequent as a word its form must be.
FORM_FACTOR = 5
# Words that a task compares with others, that a leaf of its tree holds, and in the sample.
CELL_WORDS = 1 << 15
LEAF_WORDS = 64
SAMPLE_WORDS = 1 << 17

_AXES = 32
_CELLS_AT_ONCE = 1 << 22

# A leaf's number, or (axis, most, node with up to that count, node with more).
Node = int | tuple


def text_words(documents: DataFrame) -> DataFrame:
    """One row (doc_id, word) per run of letters in the texts, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.translate("text", upper, upper.lower())
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(f"([{LETTERS}]+)"))).alias("word"))


def frequent_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_uses: int = LEAST_USES) -> DataFrame:
    """(word, n) of the words with enough letters and uses."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("word").alias("n"))
            .where(F.col("n") >= least_uses))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs per word; letters beyond a-z share the last axes."""
    axis = np.where((letters >= 97) & (letters < 123), letters - 97, 26 + letters % (_AXES - 26))
    row = np.arange(len(letters))[:, None] * _AXES
    return np.bincount((row + axis).ravel(), minlength=len(letters) * _AXES).reshape(-1, _AXES).astype(np.int32)


def grow(counts: np.ndarray, rows: np.ndarray, size: float, leaves: list[np.ndarray]) -> Node:
    """A k-d tree over ``rows``, split most evenly until leaves hold ``size`` rows; fills ``leaves``."""
    if len(rows) > size:
        own = counts[rows]
        middle = np.partition(own, len(rows) // 2, axis=0)[len(rows) // 2]
        cuts = np.stack([middle - 1, middle])
        low = np.stack([(own <= cut).sum(axis=0) for cut in cuts])
        side, axis = np.unravel_index(np.minimum(low, len(rows) - low).argmax(), low.shape)
        if 0 < low[side, axis] < len(rows):
            most = int(cuts[side, axis])
            below = own[:, axis] <= most
            return int(axis), most, grow(counts, rows[below], size, leaves), grow(counts, rows[~below], size, leaves)
    leaves.append(rows)
    return len(leaves) - 1


def search(node: Node, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, rows of ``counts``) wherever the leaf's box has a point near enough to the rows.

    Near enough are points with at most ``more`` letters that the row lacks and ``fewer`` that it
    has beyond them.
    """
    none = np.zeros(len(counts), np.int32)
    todo = [(node, np.arange(len(counts)), none, none, {}, {})]
    while todo:
        node, rows, lacking, beyond, least, most = todo.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
            continue
        axis, cut, low, high = node
        own = counts[rows, axis]
        now = beyond + np.maximum(own - cut, 0) - (np.maximum(own - most[axis], 0) if axis in most else 0)
        near = now <= fewer
        todo.append((low, rows[near], lacking[near], now[near], least, most | {axis: cut}))
        now = lacking + np.maximum(cut + 1 - own, 0) - (np.maximum(least[axis] - own, 0) if axis in least else 0)
        near = now <= more
        todo.append((high, rows[near], now[near], beyond[near], least | {axis: cut + 1}, most))


def one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which words ``a`` (rows) differ from which words ``b`` (columns) by exactly one letter.

    Words of ``b`` are as long as those of ``a``, or one letter longer or shorter.
    """
    if a.shape[1] > b.shape[1]:
        return one_apart(b, a).T
    size = a.shape[1]
    start = a[:, None, :] == b[None, :, :size]
    if size == b.shape[1]:
        return start.sum(axis=2) == size - 1
    end = (a[:, None, :] == b[None, :, 1:])[:, :, ::-1]
    alike = sum(np.logical_and.accumulate(side, axis=2).sum(axis=2) for side in (start, end))
    return alike >= size


def _upper_trees(words: DataFrame) -> dict[int, tuple[Node, int]]:
    """Per length: the upper tree and the number of its first cell."""
    sizes = {r["size"]: r["n"] for r in words.groupBy(F.length("word").alias("size")).agg(F.count("word").alias("n"))
             .collect()}
    share = min(1.0, SAMPLE_WORDS / max(1, sum(sizes.values())))
    chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
    # Long words are rare; a length without sampled words has one cell.
    sample: dict[int, list[str]] = {}
    for r in words.where(chosen).select("word").toLocalIterator():
        sample.setdefault(len(r["word"]), []).append(r["word"])
    trees, first = {}, 0
    for size, n in sorted(sizes.items()):
        leaves: list[np.ndarray] = []
        some = _letters(sample.get(size, []) or ["a" * size])
        trees[size] = grow(_counts(some), np.arange(len(some)), max(1.0, CELL_WORDS * len(some) / n), leaves), first
        first += len(leaves)
    return trees


def _by_length(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for size in np.unique(sizes):
        yield int(size), np.flatnonzero(sizes == size)


def _reach(size: int, other: int) -> tuple[int, int]:
    """How many letters a near word of length ``other`` has beyond one of length ``size``, and lacks."""
    return int(other >= size), int(other <= size)


def _deal(trees: dict[int, tuple[Node, int]]):
    """Send each word to all cells that may hold words near it, its own among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("word", "n"))
            for size, rows in _by_length(words):
                counts = _counts(_letters(list(words[rows])))
                own = np.full(len(rows), -1)
                for leaf, there in search(trees[size][0], counts, 0, 0):
                    own[there] = leaf
                for other in (size - 1, size, size + 1):
                    if other not in trees:
                        continue
                    tree, first = trees[other]
                    for leaf, there in search(tree, counts, *_reach(size, other)):
                        home = (own[there] == leaf) & (other == size)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(there), first + leaf, np.int32)), pa.array(words[rows[there]], pa.string()),
                             pa.array(n[rows[there]]), pa.array(home)], ["cell", "word", "n", "home"])
    return run


def _near_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Per word sent to a cell: how many words that are at home there are near, and the first by use."""
    home = rows[rows["home"]].sort_values(["n", "word"], ascending=[False, True])
    if home.empty:
        return pd.DataFrame(columns=["word", "n_near", "near", "near_n"])
    letters = _letters(list(home["word"]))
    leaves: list[np.ndarray] = []
    tree = grow(_counts(letters), np.arange(len(letters)), LEAF_WORDS, leaves)
    words, size = rows["word"].to_numpy(), letters.shape[1]
    found, best = np.zeros(len(words), np.int64), np.full(len(words), len(home))
    for other, asking in _by_length(words):
        own = _letters(list(words[asking]))
        for leaf, there in search(tree, _counts(own), *_reach(other, size)):
            order = np.sort(leaves[leaf])
            for targets in np.array_split(order, -(-len(order) // 1024)):
                step = max(1, _CELLS_AT_ONCE // (len(targets) * size))
                for start in range(0, len(there), step):
                    some = there[start:start + step]
                    near = one_apart(own[some], letters[targets])
                    hit = near.any(axis=1)
                    at = asking[some[hit]]
                    found[at] += near[hit].sum(axis=1)
                    best[at] = np.minimum(best[at], targets[near[hit].argmax(axis=1)])
    hit = np.flatnonzero(found)
    first = home.iloc[best[hit]]
    return pd.DataFrame({"word": words[hit], "n_near": found[hit], "near": first["word"].to_numpy(),
                         "near_n": first["n"].to_numpy()})


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that forms lead to, for words that have a form.

    Each form is several times as frequent as its word, so chains are short; every round doubles
    the steps taken.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.select("word", "root").join(further, "root", "left")
                            .select("word", F.coalesce("further", "root").alias("root"),
                                    F.col("further").isNotNull().alias("moved")), "spelling_roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Per word of (word, n): word, form, root, n, n_near, form_n.

    Two words are near if they differ by exactly one inserted, deleted or replaced code point. A
    word's ``form`` is its near word with the largest ``n`` (of equals the first in code-point
    order) if that is at least ``FORM_FACTOR`` times its own; else ``form`` and ``form_n`` are null.
    ``root`` is where forms lead in the end, the word itself without a form. Null and empty words
    are left out; of a word given more than once the uses are added up. Other columns are ignored.
    """
    words = materialize(words.where(F.length("word") > 0).groupBy("word").agg(F.sum("n").cast("bigint").alias("n")),
                        "words")
    near = (words.mapInArrow(_deal(_upper_trees(words)), "cell int, word string, n bigint, home boolean")
            .groupBy("cell").applyInPandas(_near_in_cell, "word string, n_near bigint, near string, near_n bigint")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                 F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    form = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    known = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(form, F.col("best.near")).alias("form"), F.when(form, -F.col("best.less")).alias("form_n")), "near_words")
    return (known.join(_roots(known.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
