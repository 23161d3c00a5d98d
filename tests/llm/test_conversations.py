"""Repair of made-up conversations, compared with a search that keeps whole strings."""

import hashlib
import random
from collections import defaultdict

from chatlens.llm import conversations as c

SCHEMA = "conv_id bigint, turn bigint, role string, text string, step string"


def plain(rows):
    """Summary of one conversation; candidates are kept as plain strings and compared as such."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        end = (text or "").strip(" \t\n\x0b\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def offer(best, last, candidate):
        if last not in best or candidate[:2] < best[last][:2]:
            best[last] = candidate

    def inserted(best):
        for _ in range(3):
            for last, (cost, audit, out) in list(best.items()):
                for new in follows[last].replace("s", ""):
                    offer(best, new, (cost + 3, audit + "I", [*out, f"{names[new]}:"]))
        return best

    best = inserted({"": (0, "", [])})
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for last, (cost, audit, out) in best.items():
            offer(after, last, (cost + 4, audit + "D", out))
            if fault in ("blank", "duplicate"):
                continue
            extra = 3 if fault else 0
            for new in follows[last]:
                if (role or "")[:1] == new:
                    offer(after, new, (cost + extra, audit + "K", [*out, f"{role}:{text}"]))
                if new in names:
                    offer(after, new, (cost + extra + 3, audit + "R", [*out, f"{names[new]}:{text}"]))
        best = inserted(after)
    cost, audit, out = min((best[last] for last in ("", "a") if last in best), key=lambda b: b[:2])
    turns = {r[0] for r in rows} - {None}
    pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def repaired(spark, rows):
    return {r["conv_id"]: tuple(r)[1:] for r in c.summarize_repairs(c.repair_conversations(
        spark.createDataFrame(rows, SCHEMA))).collect()}


def test_repairs_equal_a_plain_version(spark):
    draw = random.Random(9)
    rows = []
    for conv in [None, *range(150)]:
        for _ in range(draw.randrange(1, 12)):
            rows.append((conv, draw.choice([None, 0, 1, 2, 3, 4, 5, 9]),
                         draw.choice(["user", "assistant", "user", "assistant", "system", "tool", " ", "", None]),
                         draw.choice(["Yes.", "No!", "Why? \n", "cut off", "Long. And cut", " \t", "", None, "é.\x1c"]), "x"))
    by_conversation = defaultdict(list)
    for conv, *row, _ in rows:
        by_conversation[conv].append(row)
    assert repaired(spark, rows) == {conv: plain(own) for conv, own in by_conversation.items()}


def test_long_conversation(spark):
    """More rows than an Arrow batch holds, so that edits are given out on the way."""
    draw = random.Random(2)
    rows = [(1, i, draw.choice(["user", "assistant"]), f"{i}.", None) for i in range(12_000)]
    found = repaired(spark, rows)[1]
    assert found == plain([r[1:4] for r in rows])


def test_edits_carry_the_repaired_rows(spark):
    rows = [(7, 0, "system", "Be kind.", None), (7, 1, "user", "Hello", None), (7, 1, "user", "Hello", None),
            (7, 3, "user", "I am here.", None)]
    found = c.repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(r["edit"], r["role"], r["text"], r["turn"], r["old_role"], r["fault"]) for r in found] == [
        ("K", "system", "Be kind.", 0, "system", None), ("K", "user", "Hello", 1, "user", "truncated"),
        ("D", "user", "Hello", 1, "user", "duplicate"), ("R", "assistant", "I am here.", 3, "user", None)]


def test_equal_hashes_are_checked_by_letters():
    root = c.Edits("", 0, None)
    a = c.Edits("K", 0, c.Edits("D", 0, root))
    b = c.Edits("D", 0, c.Edits("K", 0, root))
    b.up[0].hash = a.up[0].hash  # as if two different beginnings had the same hash
    assert c.precedes(a, b) and not c.precedes(b, a)


def test_no_conversations(spark):
    assert repaired(spark, []) == {}
