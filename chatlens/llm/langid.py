"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes, forwards and backwards, and gives every byte a
distribution over the learned languages and "none of them"; a document's distribution is the mean
over its bytes. It is trained here, in numpy, by backpropagation through time on windows of labelled
documents, and for "none of them" on noise, code and other scripts made from these windows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.common import id_share, slices

UNDETERMINED = "und"
# Training reads at most about this many documents of each language, and these windows of each.
DOCUMENTS_PER_LANGUAGE = 1500
WINDOWS_PER_DOCUMENT = 4
# Few documents are cut into more windows, up to this many in all.
LEAST_WINDOWS = 4000
WINDOW_BYTES = 64
HIDDEN = 12
STEPS = 350
BATCH = 256
LEARNING_RATE = 0.01
# Windows that go through the network side by side when texts are labelled.
WINDOWS_AT_ONCE = 8192
# A text is in a learned language if the network gives the languages more than this share of it,
# counted as if the text began with some more bytes in one of them: in a short clean text one password
# can make up most of the bytes. Of documents held out of learning none comes below 0.4; random
# characters and other scripts stay below 0.11.
LANGUAGE_SHARE = 0.2
CLEAR_BYTES = 32
# The fewer documents were learned from, the smaller the share that will do, down to none at this
# number: a network that has seen little takes clean texts for noise.
FEW_DOCUMENTS = 20
# First letters of alphabets from which texts in unknown languages are made.
_ALPHABETS = "αаאاअกあ一가"
_CODE_SIGNS = ["(", ")", "_", ".", " = ", "();\n    ", "[", "]: ", " {\n  ", " == ", "->", "::", ", ", "='"]

_LETTER = re.compile(r"[^\W\d_]")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run_states(p: dict, side: str, x: np.ndarray):
    """States of one direction over the bytes ``x`` (time, windows), with what the gradient needs."""
    table, recurrent = p["in_" + side], p["re_" + side]
    size, h = recurrent.shape[1], np.zeros((recurrent.shape[1], x.shape[1]), np.float32)
    order = range(len(x)) if side == "f" else range(len(x) - 1, -1, -1)
    for t in order:
        g = np.take(table, x[t], axis=1, mode="clip")
        u = recurrent @ h
        gates = _sigmoid(g[:2 * size] + u[:2 * size])
        r, z = gates[:size], gates[size:]
        n = np.tanh(g[2 * size:] + r * u[2 * size:])
        before, h = h, n + z * (h - n)
        yield t, before, r, z, n, u[2 * size:], h


def _gradients(p: dict, x: np.ndarray, mask: np.ndarray, target: np.ndarray) -> dict:
    """Gradients of the mean cross entropy of all unmasked positions."""
    trail = {side: list(_run_states(p, side, x)) for side in "fb"}
    states = {side: {s[0]: s[-1] for s in trail[side]} for side in "fb"}
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    scale, d_states = np.float32(1 / max(mask.sum(), 1)), {"f": {}, "b": {}}
    hot = np.eye(len(p["bias"]), dtype=np.float32)[target].T
    for t in range(len(x)):
        logits = p["out_f"] @ states["f"][t] + p["out_b"] @ states["b"][t] + p["bias"][:, None]
        e = np.exp(logits - logits.max(axis=0))
        d = (e / e.sum(axis=0) - hot) * (mask[t] * scale)
        grads["bias"] += d.sum(axis=1)
        for side in "fb":
            grads["out_" + side] += d @ states[side][t].T
            d_states[side][t] = p["out_" + side].T @ d
    for side in "fb":
        recurrent, inputs = p["re_" + side], np.zeros((*x.shape, len(p["re_" + side])), np.float32)
        carried = np.float32(0)
        for t, before, r, z, n, u, _ in reversed(trail[side]):
            dh = d_states[side][t] + carried
            dn = dh * (1 - z) * (1 - n * n)
            dr, dz = dn * u * r * (1 - r), dh * (before - n) * z * (1 - z)
            du = np.concatenate([dr, dz, dn * r])
            inputs[t] = np.concatenate([dr, dz, dn]).T
            grads["re_" + side] += du @ before.T
            carried = dh * z + recurrent.T @ du
        flat, rows = x.ravel(), inputs.reshape(-1, inputs.shape[2])
        for j in range(rows.shape[1]):
            grads["in_" + side][j] = np.bincount(flat, rows[:, j], 256)
    return grads


def fit_network(windows: list[bytes], labels: np.ndarray, classes: int, hidden: int = HIDDEN,
                steps: int = STEPS, seed: int = 7) -> dict:
    """Train on byte windows of equal length (zero-padded) and their class numbers, with Adam."""
    rng = np.random.default_rng(seed)
    data = np.frombuffer(b"".join(windows), np.uint8).reshape(len(windows), -1).astype(np.intp)
    p = {"bias": np.zeros(classes)}
    for side in "fb":
        p["in_" + side] = rng.normal(0, 0.3, (3 * hidden, 256))
        p["re_" + side] = rng.normal(0, 1 / np.sqrt(hidden), (3 * hidden, hidden))
        p["out_" + side] = rng.normal(0, 0.3, (classes, hidden))
    p = {k: v.astype(np.float32) for k, v in p.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(data), BATCH)
        x = np.ascontiguousarray(data[pick].T)
        rate = LEARNING_RATE * (1 - 0.9 * step / steps)
        for k, g in _gradients(p, x, (x > 0).astype(np.float32), labels[pick]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            p[k] -= (rate * (mean[k] / (1 - 0.9**step))
                     / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return p


def _label_windows(p: dict, x: np.ndarray) -> np.ndarray:
    """Summed class probabilities of the non-zero bytes of each window; ``x`` is (time, windows)."""
    logits = np.empty((len(x), len(p["bias"]), x.shape[1]), np.float32)
    for side in "fb":
        table, recurrent, size = p["in_" + side].copy(), p["re_" + side].copy(), p["re_" + side].shape[1]
        table[:2 * size] *= 0.5  # sigmoid(x) is (1 + tanh(x / 2)) / 2
        recurrent[:2 * size] *= 0.5
        h, d = np.zeros((2, size, x.shape[1]), np.float32)
        g, u = np.empty((2, 3 * size, x.shape[1]), np.float32)
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            np.take(table, x[t], axis=1, out=g, mode="clip")
            np.matmul(recurrent, h, out=u)
            gates, n = u[:2 * size], g[2 * size:]
            gates += g[:2 * size]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            u[2 * size:] *= gates[:size]
            n += u[2 * size:]
            np.tanh(n, out=n)
            np.subtract(h, n, out=d)
            d *= gates[size:]
            np.add(n, d, out=h)
            if side == "f":
                np.matmul(p["out_f"], h, out=logits[t])
            else:
                logits[t] += p["out_b"] @ h
    total = np.zeros(logits.shape[1:], np.float32)
    for t in range(len(x)):
        e = np.exp(np.minimum(logits[t] + p["bias"][:, None], 60))
        total += e * ((x[t] > 0) / e.sum(axis=0))
    return total


def _windows(data: bytes, size: int) -> bytes:
    """The bytes padded with zeros to whole windows; zero bytes of the text become blanks."""
    return data.replace(b"\0", b" ").ljust(-(-len(data) // size) * size, b"\0")


def _predict(texts: list[str | None], network: dict, languages: list[str], window: int):
    """Best language and score of each text, and its share in any language; None without a letter."""
    data = [t.encode("utf-8", "surrogatepass") if t and _LETTER.search(t) else b"" for t in texts]
    counts = np.array([-(-len(d) // window) for d in data])
    sums = np.zeros((len(data), len(languages) + 1))
    owner, held, part = [], 0, []
    for i, d in enumerate(data):
        if d:
            part.append(_windows(d, window))
            owner.append(np.full(counts[i], i))
            held += counts[i]
        if held >= WINDOWS_AT_ONCE or held and i == len(data) - 1:
            x, whose = np.frombuffer(b"".join(part), np.uint8).reshape(-1, window), np.concatenate(owner)
            for j in range(0, len(x), WINDOWS_AT_ONCE):
                now = slice(j, j + WINDOWS_AT_ONCE)
                got = _label_windows(network, np.ascontiguousarray(x[now].T).astype(np.intp))
                for c in range(len(languages) + 1):
                    sums[:, c] += np.bincount(whose[now], got[c], len(data))
            owner, held, part = [], 0, []
    lengths = np.array([len(d) for d in data])
    best = sums[:, :-1].argmax(axis=1)
    score = np.clip(sums[np.arange(len(data)), best] / np.maximum(lengths, 1), 0, 1)
    share = (lengths - sums[:, -1] + CLEAR_BYTES) / (lengths + CLEAR_BYTES)
    return [languages[b] if n else None for b, n in zip(best, lengths)], score, share


def _label(network: dict, languages: list[str], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            named, score, _ = _predict(batch.column("text").to_pylist(), network, languages, window)
            named = [n or UNDETERMINED for n in named]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(named, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"])
    return run


def _keep(network: dict, languages: list[str], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            named, _, share = _predict(batch.column("text").to_pylist(), network, languages, window)
            yield batch.filter(pa.array([n is not None and s > network["least_share"] for n, s in zip(named, share)],
                                        pa.bool_()))
    return run


def _windows_in_no_language(windows: list[bytes], count: int, seed: int = 7) -> list[bytes]:
    """Made-up windows in none of the languages of ``windows``: these with other letters or as code,
    random characters, and letters of alphabets that hardly occur in them."""
    rng = np.random.default_rng(seed)
    alphabets = [a for a in _ALPHABETS if 1000 * sum(a.encode()[:-1] in w for w in windows) < len(windows)]
    size, made = len(windows[0]), []
    for i in range(count):
        model = windows[rng.integers(len(windows))].rstrip(b"\0")
        if i % 4 == 0:
            other = np.arange(256, dtype=np.uint8)
            other[97:123] = rng.permutation(other[97:123])
            other[65:91] = other[97:123] - 32
            other[128:192] = rng.permutation(other[128:192])
            part = other[np.frombuffer(model, np.uint8)].tobytes()
        elif i % 4 == 1:
            part = b"".join(word + rng.choice(_CODE_SIGNS).encode() for word in model.split())
        elif i % 4 == 2 or not alphabets:
            part = rng.choice(rng.integers(33, 127, rng.integers(4, 95)), len(model)).astype(np.uint8).tobytes()
        else:
            first, letters = ord(rng.choice(list(alphabets))), rng.integers(20, 80)
            part = "".join(" " if rng.random() < 0.15 else chr(first + rng.integers(letters)) for _ in range(size)).encode()
        made.append(part[:size].ljust(size, b"\0"))
    return made


def _cut(window: int, windows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs, parts = [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                data = text.encode("utf-8", "surrogatepass")
                last = max(0, len(data) - window)
                for start in {last * i // max(1, windows - 1) for i in range(windows)}:
                    langs.append(lang)
                    parts.append(_windows(data[start:start + window], window))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(parts, pa.binary())],
                                             ["lang", "part"])
    return run


def learn_languages(documents: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE,
                    window: int = WINDOW_BYTES, steps: int = STEPS) -> tuple[list[str], dict]:
    """Languages and network learned from documents with a text and a ``lang``.

    Fitting uses about ``per_language`` documents of each language, chosen by a hash of the id, so
    the sample is bounded by the number of languages; every language present is learned.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return [], {}
    share = F.lit(False)
    for lang in languages:
        share = share | ((F.col("lang") == lang) & id_share(min(1.0, per_language / counts[lang])))
    chosen = sum(min(n, per_language) for n in counts.values())
    windows = max(WINDOWS_PER_DOCUMENT, min(window, LEAST_WINDOWS // chosen))
    rows = (known.where(share).select("lang", "text")
            .mapInArrow(_cut(window, windows), "lang string, part binary").collect())
    rows.sort()
    number = {lang: i for i, lang in enumerate(languages)}
    by_language = [[bytes(r["part"]) for r in rows if r["lang"] == lang] for lang in languages]
    even = max(map(len, by_language))
    windows = [w for own in by_language for w in (own * -(-even // max(1, len(own))))[:even]]
    labels = [number[lang] for lang, own in zip(languages, by_language) if own for _ in range(even)]
    windows += _windows_in_no_language(windows, even)
    labels += [len(languages)] * even
    network = fit_network(windows, np.array(labels), len(languages) + 1, steps=steps)
    return languages, network | {"least_share": LANGUAGE_SHARE * max(0.0, 1 - FEW_DOCUMENTS / chosen)}


def identify_languages(documents: DataFrame, languages: list[str], network: dict,
                       window: int = WINDOW_BYTES) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    A null text or one without any letter is ``und`` with score 0, as is every text if no language
    was learned. Any other text gets the likeliest of the learned languages. Rows that repeat a
    ``doc_id`` or have none are each labelled.
    """
    rows = documents.select("doc_id", "text")
    if not languages:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_label(network, languages, window), f"doc_id {kind}, lang_pred string, score double")


def in_a_language(documents: DataFrame, languages: list[str], network: dict,
                  window: int = WINDOW_BYTES) -> DataFrame:
    """The documents, with all their columns, whose text is in one of the learned languages.

    Noise, code and texts in other scripts are in none, nor are texts without a letter. If no
    language was learned, all documents whose text has a letter are returned.
    """
    if not languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    return documents.mapInArrow(_keep(network, languages, window), documents.schema)
