"""SimHash groups and spelling variants, compared with plain versions on small made-up rows."""

import itertools
import random

import numpy as np
import xxhash

from chatlens.llm import simhash, spelling


def components(ids, linked):
    """Smallest id reachable, by repeated passes over all pairs."""
    label = {i: i for i in ids}
    pairs = [(a, b) for a, b in itertools.combinations(ids, 2) if linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def plain_fingerprint(text):
    words = [w for w in "".join(c if c not in "\t\n\x0b\f\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_near_each_other_are_connected(spark):
    draw = random.Random(5)
    bits = set()
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(40):
            value ^= 1 << draw.randrange(64)
            value ^= 1 << draw.randrange(64) if draw.random() < 0.6 else 0
            bits.add(value)
        value ^= 0b111 << draw.randrange(60)  # three bits away: too far from the last one
        bits.add(value)
    bits = dict(enumerate(bits))
    rows = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b) for i, b in bits.items()], "first bigint, bits bigint")
    links = [tuple(r) for r in simhash.near_fingerprints(rows.repartition(7)).collect()]
    assert all((bits[a] ^ bits[b]).bit_count() <= 2 or a != b for a, b in links)
    linked = {frozenset(link) for link in links}
    expected = components(bits, lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    assert components(bits, lambda a, b: frozenset((a, b)) in linked) == expected
    assert len(set(expected.values())) > 12


def test_a_group_that_spans_batches_is_compared_whole():
    value = np.arange(64, dtype=np.uint64)
    label = simhash.near_in_groups(np.zeros(64, int), value)
    assert (label == 0).all()
    import pyarrow as pa
    rows = pa.table({"start": pa.array([0] * 64, pa.int32()), "common": [5] * 64, "turned": value.astype(np.int64),
                     "first": range(64)})
    links = [tuple(r.values()) for b in simhash._group_links(iter(rows.to_batches(max_chunksize=5))) for r in b.to_pylist()]
    assert len(links) == 63 and {a for a, _ in links} == set(range(1, 64))


def test_simhash_groups_equal_a_plain_version(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice(["so", "wie", "Été", "the", "A", "b\x1c"]) for _ in range(draw.randrange(1, 7)))
             for _ in range(150)]
    texts += [None, "", " \t\n", "one", "One\x0btwo", "one  TWO", "x " * 30_000, "x  " * 30_000]
    rows = [(i * 3, t, "kept") for i, t in enumerate(texts)] + [(6, texts[2], "again"), (None, texts[2], None)]
    found = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id bigint, text string, bits string")).collect()
    of = {i: plain_fingerprint(t) for i, t, _ in rows if i is not None}
    expected = components(of, lambda a, b: (of[a] ^ of[b]).bit_count() <= 2)
    assert len(found) == len(rows)
    for r in found:
        i = 6 if r["doc_id"] is None else r["doc_id"]
        assert (r["fingerprint"], r["component_id"]) == (f"{of[i]:016x}", expected[i])


def test_simhash_of_no_documents(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def differ_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 50)  # several cells for each length
    draw = random.Random(3)
    uses = {}
    for _ in range(60):
        word = "".join(draw.choice("abcdeéß") for _ in range(draw.randrange(1, 9)))
        for _ in range(12):
            uses.setdefault(word, draw.choice([1, 5, 25, 125, 700]))
            at = draw.randrange(len(word) + 1)
            word = word[:at] + draw.choice(["", "a", "b", "é"]) + word[at + draw.randrange(2):] or "a"
    uses["a" * 400], uses["a" * 401] = 1, 5
    rows = [(w, n, 0) for w, n in uses.items()] + [(None, 3, 0), ("", 9, 0)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n bigint, near int")).collect()

    near = {w: [v for v in uses if differ_by_one(w, v)] for w in uses}
    first = {w: min(near[w], key=lambda v: (-uses[v], v), default=None) for w in uses}
    form = {w: v if v and uses[v] >= 5 * uses[w] else None for w, v in first.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), uses.get(form[w])) for w, n in uses.items()}
    assert {tuple(r) for r in found} == expected and len(found) == len(uses)
    assert any(root(w) != form[w] for w in uses if form[w])


def test_uses_of_repeated_words_add_up_and_none_give_none(spark):
    rows = spark.createDataFrame([("planet", 3), ("planet", 4), ("planets", 35)], "word string, n bigint")
    assert {tuple(r) for r in spelling.spelling_variants(rows).collect()} == {
        ("planet", "planets", "planets", 7, 1, 35), ("planets", None, "planets", 35, 1, None)}
    assert spelling.spelling_variants(rows.limit(0)).collect() == []


def test_frequent_words_of_texts(spark):
    rows = [(1, "Planet planet-PLANET Élan\nplanet's", 0), (2, None, 0), (3, "", 0), (None, "plañet planet", 0)]
    words = spelling.text_words(spark.createDataFrame(rows, "doc_id bigint, text string, word int"))
    assert sorted(r["word"] for r in words.collect()) == sorted(
        ["planet"] * 5 + ["Élan", "s", "plañet"])
    assert [tuple(r) for r in spelling.frequent_words(words).collect()] == [("planet", 5)]
