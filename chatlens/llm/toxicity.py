"""Toxicity scores from a factorization machine over hashed terms.

Additive weights can't tell an insult alone from an insult aimed at someone. A factorization
machine also learns how strongly every pair of terms counts together, through a short vector per
term whose inner products are the pair weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatlens.llm.common import slices
from chatlens.llm.labelled import labelled_sample

# Labelled documents that fitting reads at most.
MOST_LABELLED = 20_000
TERM_BITS = 20
# Terms that enter the model: those whose presence differs most between the labels.
MODEL_TERMS = 2048
LEAST_DOCUMENTS = 5
LEAST_SURPRISE = 5  # in standard deviations
FACTORS = 8
EPOCHS = 30
BATCH = 512

_TERM = re.compile(rb"[A-Za-z0-9_\x80-\xff]+")


def hashed_terms(text: str | None, bits: int = TERM_BITS) -> np.ndarray:
    """Numbers below 2**bits for the distinct lower-case terms of a text."""
    terms = set(_TERM.findall((text or "").lower().encode("utf-8", "surrogatepass")))
    return np.unique(np.fromiter(map(zlib.crc32, terms), np.uint32, len(terms)) >> np.uint32(32 - bits))


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        terms = [hashed_terms(t).tobytes() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(terms, pa.binary())], ["label", "terms"])


def _logistic(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


def fit_machine(terms: list[np.ndarray], labels: np.ndarray, seed: int = 3) -> dict:
    """Weights, pair vectors and the model's terms, learned by logistic loss with Adam."""
    size, positives = 1 << TERM_BITS, labels.sum()
    rows = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    flat = np.concatenate([*terms, np.empty(0, np.uint32)]).astype(np.int64)
    in_all = np.bincount(flat, minlength=size)
    in_positive = np.bincount(flat, labels[rows], size)
    rate = positives / max(1, len(labels))
    surprise = np.abs(in_positive - in_all * rate) / np.sqrt(in_all * rate * (1 - rate) + 1e-9)
    surprise[in_all < LEAST_DOCUMENTS] = 0
    chosen = np.argsort(-surprise, kind="stable")[:MODEL_TERMS]
    chosen = np.sort(chosen[surprise[chosen] > LEAST_SURPRISE])
    place = np.full(size, -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(terms), len(chosen)), np.float32)
    known = place[flat] >= 0
    x[rows[known], place[flat[known]]] = 1

    rng = np.random.default_rng(seed)
    # Both labels weigh the same in total, so 0.5 parts them evenly.
    even = np.where(labels > 0, 0.5 / max(rate, 1e-6), 0.5 / max(1 - rate, 1e-6))
    p = {"bias": np.zeros(1),
         "weight": np.zeros(len(chosen)), "pairs": rng.normal(0, 0.02, (len(chosen), FACTORS))}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for start in range(0, len(x), BATCH):
            now, step = order[start:start + BATCH], step + 1
            part, w, v = x[now], p["weight"], p["pairs"]
            sums = part @ v
            score = p["bias"] + part @ w + 0.5 * ((sums**2).sum(1) - part @ (v**2).sum(1))
            error = ((_logistic(score) - labels[now]) * even[now] / len(now)).astype(np.float32)
            one = part.T @ error
            grads = {"bias": error.sum(keepdims=True), "weight": one + 1e-4 * w,
                     "pairs": part.T @ (error[:, None] * sums) - one[:, None] * v + 1e-3 * v}
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                p[k] -= 0.02 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return p | {"terms": chosen.astype(np.uint32)}


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> dict:
    """Fit on the ``toxic`` labels (0 or 1) of at most about ``most`` documents."""
    rows = (labelled_sample(documents, labels, "toxic", most)
            .mapInArrow(_listed, "label int, terms binary").collect())
    rows.sort()
    return fit_machine([np.frombuffer(r["terms"], np.uint32) for r in rows],
                       np.array([r["label"] for r in rows], np.float64))


def _score(model: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, pairs = model["terms"], model["weight"], model["pairs"]
        own = (pairs**2).sum(1)
        place = np.full(1 << TERM_BITS, -1, np.int32)
        place[terms] = np.arange(len(terms))
        for batch in slices(batches):
            scores = []
            for text in batch.column("text").to_pylist():
                found = place[hashed_terms(text)]
                found = found[found >= 0]
                together = pairs[found].sum(0)
                scores.append(float(model["bias"][0] + weight[found].sum()
                                    + 0.5 * (together @ together - own[found].sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_logistic(np.array(scores)), pa.float64())], ["doc_id", "score"])
    return run


def score_toxicity(documents: DataFrame, model: dict) -> DataFrame:
    """doc_id and score (0 to 1, higher: toxic likelier) of every whole text.

    A null or empty text gets the score of a text without known terms. Repeated rows are each scored.
    """
    rows = documents.select("doc_id", "text")
    return rows.mapInArrow(_score(model), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
