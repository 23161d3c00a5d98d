"""Quality scores by Bradley-Terry ranking of pairs of documents.

Which of two documents is better is easier to learn than an absolute grade. The chance that one is
preferred is modelled as the logistic function of the difference of their scores, and a score is a
weighted sum over statistics of the text. Documents are then cut at a quantile of the scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatlens.llm.common import slices
from chatlens.llm.labelled import labelled_sample

# Labelled documents that fitting reads at most, and preference pairs drawn among them.
MOST_LABELLED = 20_000
PAIRS = 100_000
# Each statistic is cut into ranges of about equal numbers of documents, one weight per range.
RANGES = 16
STATISTICS = 20
STEPS = 600
BATCH = 1024


def text_statistics(text: str | None) -> list[float]:
    """What a text looks like: kinds of characters, lengths and repetition; zeros if it is empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), data.split(b"\n")
    if not words:
        return [0.0] * STATISTICS
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    upper, lower, digits = count[65:91].sum(), count[97:123].sum(), count[48:58].sum()
    marks = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum()
    seen, by_line = Counter(words), Counter(lines)
    n = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n)
    same = sum(a == b for a, b in zip(words, words[1:]))
    return [upper, lower, digits, marks, count[46] + count[44], count[33] + count[63], count[35:39].sum() + count[42],
            count[124], count[10], count[128:].sum(), float(n), lengths.mean(), lengths.std(), float(lengths.max()),
            len(seen) / n, seen.most_common(1)[0][1] / n, same / n, len(by_line) / len(lines),
            n / len(lines), sum(c for c in seen.values() if c == 1) / n]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        stats = [text_statistics(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(stats, pa.list_(pa.float64()))],
                                         ["label", "stats"])


def _ranges(stats: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The number of each statistic's range, counted through all statistics."""
    return np.stack([j * (edges.shape[1] + 1) + np.searchsorted(e, stats[:, j], "right")
                     for j, e in enumerate(edges)], axis=1)


def fit_ranking(stats: np.ndarray, labels: np.ndarray, seed: int = 5) -> dict:
    """Weights learned from pairs of a good and a bad document, and the score that parts them.

    The cut is the quantile of the scores at the share of bad documents.
    """
    stats = stats.reshape(len(labels), STATISTICS)
    edges = (np.quantile(stats, np.linspace(0, 1, RANGES + 1)[1:-1], axis=0).T if len(stats)
             else np.zeros((STATISTICS, RANGES - 1)))
    weight = np.zeros(edges.size + len(edges))
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return {"edges": edges, "weight": weight, "cut": -1.0 if len(good) else 1.0 if len(bad) else 0.0}
    rng = np.random.default_rng(seed)
    places = _ranges(stats, edges)
    winners, losers = places[rng.choice(good, PAIRS)], places[rng.choice(bad, PAIRS)]
    mean, square = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, STEPS + 1):
        now = rng.integers(0, PAIRS, BATCH)
        a, b = winners[now], losers[now]
        error = 0.5 * np.tanh(0.5 * (weight[a].sum(1) - weight[b].sum(1))) - 0.5
        spread = np.repeat(error, a.shape[1]) / BATCH
        grad = (np.bincount(a.ravel(), spread, len(weight)) - np.bincount(b.ravel(), spread, len(weight))
                + 1e-4 * weight)
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad**2 - square)
        weight -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    scores = np.sort(weight[places].sum(1))
    at = min(max(len(bad), 1), len(scores) - 1)
    return {"edges": edges, "weight": weight, "cut": float(scores[at - 1] + scores[at]) / 2}


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> dict:
    """Fit on the ``quality`` labels (1 good, 0 bad) of at most about ``most`` documents."""
    rows = (labelled_sample(documents, labels, "quality", most)
            .mapInArrow(_measured, "label int, stats array<double>").collect())
    rows.sort()
    return fit_ranking(np.array([r["stats"] for r in rows], np.float64), np.array([r["label"] for r in rows]))


def _score(model: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            stats = np.array([text_statistics(t) for t in batch.column("text").to_pylist()])
            scores = model["weight"][_ranges(stats, model["edges"])].sum(1) - model["cut"]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(0.5 * np.tanh(0.5 * scores) + 0.5, pa.float64())],
                ["doc_id", "score"])
    return run


def score_quality(documents: DataFrame, model: dict) -> DataFrame:
    """doc_id and score (0 to 1; 0.5 is the cut between bad and good) of every whole text.

    A null or blank text is scored like one whose statistics are all zero. Repeated rows are each
    scored.
    """
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(_score(model), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
