"""Each operation on small made-up rows against a plain Python version, and on odd rows."""

import datetime as dt
import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.llm import fingerprints, langid, linededup, mixing, neardup, packing, quality, revisits, topk, toxicity

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, component_id STRING, epoch STRING"
WORDS = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen".split()


def made_up(seed: int, words: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words).tolist())


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null and empty texts, a null id, a repeated row and one long text."""
    shared = "This line is shared by very many documents here."
    texts = {i: made_up(i) + "\n" + shared for i in range(1, 13)}
    texts |= {20: texts[1], 21: texts[2] + " x", 22: None, 23: "", 24: " \t\n", 25: "1234 ?!", 26: made_up(99, 30_000)}
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, None, "c", "e") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, "c", "e")], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def texts_of(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def test_shared_lines_stay_in_the_last_document_only(docs, empty):
    cleaned = linededup.dedup_lines(docs)
    assert set(docs.columns) < set(cleaned.columns) and cleaned.count() == docs.count()
    rows = [r for r in cleaned.collect() if "This line is shared by very many documents here." in r["text"].split("\n")]
    assert [r["doc_id"] for r in rows] == [20]
    by_id = {r["doc_id"]: r for r in cleaned.collect()}
    assert (by_id[1]["n_lines"], by_id[1]["n_dropped"], by_id[1]["text"]) == (2, 1, made_up(1))
    assert (by_id[22]["n_lines"], by_id[22]["text"], by_id[24]["n_lines"]) == (1, "", 2)
    assert linededup.dedup_lines(empty).count() == 0


def test_near_duplicates_equal_all_pairs(docs, empty):
    rows = {i: (t or "").lower().split() for i, t in texts_of(docs) if i is not None}
    sets = {i: {tuple(w[j:j + 2]) for j in range(max(1, len(w) - 1))} if w else set() for i, w in rows.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = neardup.near_duplicates(docs, words=2).collect()
    assert len(got) == docs.count()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got if r["doc_id"] is not None} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert component[20] == 1
    assert neardup.near_duplicates(empty).count() == 0


def test_links_that_miss_the_smallest_id_are_found(spark):
    """Documents close to a text in the middle but not to the smallest id of their group."""
    base = [f"w{i}" for i in range(200)]

    def changed(first, n):
        return " ".join(f"x{first}{i}" if first <= i < first + n else w for i, w in enumerate(base))

    rows = [(1, changed(0, 18)), (2, " ".join(base)), (3, changed(150, 18)), (4, changed(60, 18))]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), words=1)
    assert {r["component_id"] for r in got.collect()} == {1}


def test_packing_returns_every_token_once(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    import os
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs).toPandas()
    for doc_id, text in texts_of(docs):
        if doc_id is None or doc_id == 1:
            continue
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own, at = pieces[pieces.doc_id == doc_id].sort_values("start"), 0
        for p in own.itertuples():
            assert (p.start, p.ids_crc32) == (at, zlib.crc32(ids[at:at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(empty).count() == 0


def test_added_tokens_inside_a_text_are_one_id(spark):
    tokenizers = pytest.importorskip("tokenizers")
    import os
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one<|endoftext|>two", "one  <|endoftext|> \n two<|endoftext|><|endoftext|>", "<|endoftext|", "<|endoftext|>"]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"))
    got = {r["doc_id"]: (r["doc_tokens"], r["ids_crc32"]) for r in pieces.collect()}
    for i, text in enumerate(texts):
        ids = np.array([*coder.encode(text, add_special_tokens=False).ids, 0], "<u4")
        assert got[i] == (len(ids), zlib.crc32(ids.tobytes()))
    assert got[0][0] == 4


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 100, 300)
    room, expected = [], {}
    for item in np.argsort(-lengths, kind="stable"):
        place = next((b for b, free in enumerate(room) if free >= lengths[item]), len(room))
        room[place:] = room[place:] or [100]
        expected[item] = (place, 100 - room[place])
        room[place] -= lengths[item]
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    assert {i: (b, o) for i, (b, o) in enumerate(zip(bins, offsets))} == expected


def test_mixing_repeats_small_sources_and_loses_nothing(spark, docs, empty):
    rows = [(i, "x" * 40, "big" if i < 800 else "small") for i in range(1000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING"), max_repeats=1.5)
    count = {r["source"]: (r["n"], r["d"]) for r in mixed.groupBy("source").agg(
        F.count("doc_id").alias("n"), F.count_distinct("doc_id").alias("d")).collect()}
    assert count["big"] == (800, 800) and count["small"][1] == 200 and 290 <= count["small"][0] <= 300
    assert mixing.mix_sources(docs).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert mixing.mix_sources(empty).count() == 0


def test_evenness_and_budget_are_met(spark):
    rows = [(i, "x" * 40, "big" if i < 800 else "small") for i in range(1000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING"),
                               evenness=1.0, budget_tokens=4000)
    count = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(190 <= n <= 200 for n in count.values())


def test_top_k_equals_all_products(spark, empty):
    vectors = np.random.default_rng(2).integers(-30, 30, (400, 12))
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1] * 12)]
    frame = spark.createDataFrame(rows, "vec_id BIGINT, vector ARRAY<BIGINT>")
    got = {}
    for r in topk.top_k(frame, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    scores = vectors @ vectors.T
    assert got == {q: [(i, scores[q, i]) for i in sorted(set(range(400)) - {q}, key=lambda i: (-scores[q, i], i))[:5]]
                   for q in range(0, 400, 50)}
    assert topk.top_k(frame.limit(0), F.lit(True)).count() == 0


def test_fingerprints_follow_the_next_document(docs, empty):
    rows = docs.where("doc_id > 1")
    texts = [t or "" for _, t in sorted(texts_of(rows))]
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(rows).collect()}
    for (doc_id, _), text, after in zip(sorted(texts_of(rows)), texts, texts[1:] + texts[:1]):
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_likeness_follows_the_common_part(spark):
    rng = np.random.default_rng(6)
    one, two = ("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz     "), 6000)) for _ in range(2))
    ranks = fingerprints.rarity_ranks(spark.createDataFrame([(one,), (two,)], "text STRING"))
    whole, half, other = (fingerprints.fingerprint(t, ranks) for t in (one, one[:3000] + two[:3000], two))
    assert fingerprints.likeness(whole, whole) == 1.0
    assert fingerprints.likeness(whole, other) < 0.1
    assert 3 * fingerprints.likeness(whole, other) < fingerprints.likeness(whole, half) < 0.7


def test_entropy_levels_equal_a_direct_count():
    data = np.random.default_rng(3).integers(97, 110, 200).astype(np.uint8)
    levels = fingerprints._entropy_levels(data)
    for i in range(0, len(levels), 17):
        share = np.bincount(data[i:i + fingerprints.WINDOW]) / fingerprints.WINDOW
        bits = -(share[share > 0] * np.log2(share[share > 0])).sum()
        assert abs(levels[i] / 255 - bits / np.log2(fingerprints.WINDOW)) < 0.01


def test_languages_are_told_apart(spark, empty):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(["the", "that", "with"] if i % 2 else ["der", "und", "nicht"], 40)),
             "en" if i % 2 else "de") for i in range(200)]
    rows += [(900, None, None), (901, "12 ?", None)]
    frame = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    languages, network = langid.learn_languages(frame.where("doc_id < 100"), steps=60)
    got = {r["doc_id"]: r["lang_pred"] for r in langid.identify_languages(frame, languages, network).collect()}
    assert np.mean([got[i] == rows[i][2] for i in range(100, 200)]) > 0.98
    assert got[900] == got[901] == "und"
    assert langid.in_a_language(frame, languages, network).count() == 200
    assert langid.identify_languages(frame, *langid.learn_languages(empty)).where("lang_pred = 'und'").count() == 202


def test_documents_without_any_language_label_stay(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = langid.in_a_language(unlabelled, *langid.learn_languages(unlabelled))
    assert kept.columns == docs.columns
    assert kept.count() == docs.where(F.col("text").rlike("[a-z]")).count() > 12


@pytest.mark.parametrize("documents", [50, 245, 300])
def test_texts_in_no_learned_language_are_dropped(spark, documents):
    rng = np.random.default_rng(8)
    words = {"en": "the that with have this from they would there their about which".split(),
             "de": "der und nicht eine auch sich werden haben einen wurde zwischen".split()}
    text = {lang: [" ".join(rng.choice(own, 30)) for _ in range(documents)] for lang, own in words.items()}
    known = [(i, t, lang) for lang in words for i, t in enumerate(text[lang])]
    clean = ["the that", "nicht", text["en"][0] + " " + text["de"][0], text["de"][1]]
    # Noise and another script, made up for the test.
    noise = ["".join(map(chr, rng.integers(33, 127, 300))), "".join(map(chr, rng.integers(0x430, 0x450, 300)))]
    rows = [(i, t, None) for i, t in enumerate(clean + noise)]
    known, frame = (spark.createDataFrame(r, "doc_id BIGINT, text STRING, lang STRING") for r in (known, rows))
    learned = langid.learn_languages(known, steps=150)
    assert sorted(r["doc_id"] for r in langid.in_a_language(frame, *learned).collect()) == list(range(len(clean)))
    assert {r["lang_pred"] for r in langid.identify_languages(frame, *learned).collect()} == {"en", "de"}


def test_classifiers_learn_held_out_labels(spark, docs, empty):
    rng = np.random.default_rng(5)
    rows = [(i, made_up(i, 40) + (" fool you" if i % 4 == 0 else rng.choice([" fool", " you"]) if i % 4 == 1 else ""))
            for i in range(800)]
    frame = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    labels = frame.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"),
                          F.lit(None).cast("int").alias("quality"))
    model = toxicity.learn_toxicity(frame, labels.where("doc_id < 600"))
    scored = toxicity.score_toxicity(frame.where("doc_id >= 600"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored]) > 0.95
    shouted = frame.select("doc_id", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")).alias("text"))
    grades = frame.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.learn_quality(shouted, grades.where("doc_id < 600"))
    scored = quality.score_quality(shouted.where("doc_id >= 600"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in scored]) > 0.95
    for learn, score, table in ((toxicity.learn_toxicity, toxicity.score_toxicity, labels),
                                (quality.learn_quality, quality.score_quality, grades)):
        scores = [r["score"] for r in score(docs, learn(empty, table.limit(0))).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)


def test_revisits_find_the_latest_earlier_response(spark):
    def record(name, url, hour, status, tag):
        when = hour if hour is None else dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
        return name, url, when, status, [("ETag", tag), ("Date", name)] if tag else None

    rows = [record("a", "http://www.Ex.com/p/?ref=x&b=1", 1.0, 200, '"1"'), record("b", "https://ex.com/p?b=1", 5.0, 200, '"2"'),
            record("r1", "ex.com/p?b=1#top", 4.0, 304, 'W/"1"'), record("r2", "ex.com/p?b=1", 5.0, 304, '"2"'),
            record("r3", "ex.com/p?b=1", 5.1, 304, '"2"'), record("r4", "ex.com/p?b=1", 0.5, 304, '"1"'),
            record("r5", "ex.com/p?b=1", 9.0, 304, None), record("r6", None, None, 304, None)]
    frame = spark.createDataFrame(rows, "record_id STRING, url STRING, fetched_at TIMESTAMP, status INT, "
                                        "headers ARRAY<STRUCT<name: STRING, value: STRING>>")
    got = {r["record_id"]: (r["response_id"], r["outcome"]) for r in revisits.resolve_revisits(frame).collect()}
    assert got == {"r1": ("a", "resolved"), "r2": ("a", "changed"), "r3": ("b", "resolved"), "r4": (None, "no_response"),
                   "r5": ("b", "unchecked"), "r6": (None, "no_response")}


def test_revisits_equal_a_scan_of_all_records(spark):
    """Made-up records of a few pages: ties, nulls, repeated revisits, other columns and no rows at all."""
    rng = np.random.default_rng(7)
    urls = ["http://a.org/x", "https://www.a.org/x/", "a.org/x?utm_source=y", "b.org/", "b.org/?q=1", None]
    page = {u: u and ("a" if "/x" in u else u) for u in urls}
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for n in range(600):
        when = None if rng.random() < 0.05 else start + dt.timedelta(minutes=int(rng.integers(0, 400)))
        tag = [None, '"1"', '"2"'][rng.integers(0, 3)]
        rows.append((f"r{n:03}", urls[rng.integers(0, len(urls))], when, int(rng.choice([200, 304, 404])),
                     [("ETag", tag)] if tag else None, "kept out", n))
    rows += [r for r in rows if r[3] == 304][:20]
    schema = ("record_id STRING, url STRING, fetched_at TIMESTAMP, status INT, headers ARRAY<STRUCT<name: STRING, value: STRING>>, "
              "outcome STRING, slice INT")
    expected = []
    for name, url, when, status, sent, *_ in rows:
        if status != 304:
            continue
        found = max(((r[2], r[0], r[4]) for r in rows if r[3] == 200 and None not in (url, when, r[1], r[2])
                     and page[r[1]] == page[url] and r[2] < when), key=lambda r: r[:2], default=None)
        outcome = ("no_response" if found is None else "unchecked" if None in (sent, found[2])
                   else "resolved" if sent == found[2] else "changed")
        expected.append((name, found and found[1], outcome))
    frame = spark.createDataFrame(rows, schema)
    got = revisits.resolve_revisits(frame).select("record_id", "response_id", "outcome").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert revisits.resolve_revisits(frame.limit(0)).count() == 0


def test_fingerprints_of_64_bit_ids(spark):
    """Ids beyond 2**53 are no exact doubles."""
    ids = [int(i) for i in np.random.default_rng(1).integers(-2**63, 2**63 - 1, 600)]
    ids += [2**62 + i for i in range(50)]
    texts = {i: made_up(n, 3) for n, i in enumerate(sorted(ids))}
    got = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.fingerprint_edits(
        spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")).collect()}
    order = sorted(texts)
    for i, after in zip(order, order[1:] + order[:1]):
        half = len(texts[i]) // 2
        assert got[i] == hashlib.sha256((texts[i][:len(texts[i]) - half] + texts[after][:half]).encode()).hexdigest()
    assert len(got) == len(texts)


def test_very_long_white_space_is_packed(spark):
    tokenizers = pytest.importorskip("tokenizers")
    import os
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000]
    got = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING"), capacity=1 << 21)
    for r in got.collect():
        ids = np.array([*coder.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0], "<u4")
        assert (r["length"], r["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))


def test_lines_and_mix_take_columns_of_any_name(spark):
    """Names that the operations use themselves, or that need quotes, and strict arithmetic turned off."""
    names = ["row", "_row", "lines", "gone", "own", "_source", "_copies", "_size", "a.b", "a`b"]
    shared = "This line is shared by very many documents here."
    rows = [(i, f"{i}\n{shared}" if i < 6 else "other", "s", *names) for i in range(8)]
    frame = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        cleaned = linededup.dedup_lines(frame).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert {(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in cleaned} == {
        *((i, str(i), 2, 1) for i in range(5)), (5, f"5\n{shared}", 2, 0), (6, "other", 1, 0), (7, "other", 1, 0)}
    for found in (cleaned, mixing.mix_sources(frame).collect()):
        assert len(found) == 8 and all([r[n] for n in names] == names for r in found)


def test_lines_equal_a_plain_version(spark):
    rng = np.random.default_rng(11)
    pool = [" Shared LINE number %d, long enough to be dropped \t" % i for i in range(6)] + ["short", "", "é" * 40]
    texts = {i: "\n".join(rng.choice([*pool, pool[0].upper()], 6)) for i in range(40)}

    def key(line):
        line = line.strip(" \t\n\x0b\x0c\r")
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line)

    holders = {}
    for i, text in texts.items():
        for k in set(map(key, text.split("\n"))):
            holders.setdefault(k, []).append(i)
    got = linededup.dedup_lines(spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {
        i: "\n".join(x for x in text.split("\n")
                     if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)]))
        for i, text in texts.items()}


def test_blocks_of_near_duplicates_stay_small(spark, monkeypatch):
    """No group of documents that are compared with each other gets many more than the stated number."""
    monkeypatch.setattr(neardup, "BUNDLE", 300)
    monkeypatch.setattr(neardup, "BLOCK", 16)
    one, two = (spark.range(600).select(F.lit(1).alias("home"), "id", F.col("id").alias("component")) for _ in range(2))
    monkeypatch.setattr(neardup, "_meet", lambda words, percent: _sizes)
    texts = spark.range(600).select("id", F.lit("x").alias("text"))
    seen = neardup._links_in_blocks(one, two, texts, 2, 80).collect()
    assert sum(r["a"] for r in seen) == 2 * 600 * 38 and max(r["a"] for r in seen) < 2 * 300


def _sizes(probes, targets):
    import pandas as pd
    return pd.DataFrame({"a": [len(probes) + len(targets)], "b": [0]})
