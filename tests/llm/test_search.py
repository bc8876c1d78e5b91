"""Ranked search against a plain computation over all pairs of items and documents."""

import math
import random
import re
from collections import Counter

from sondeo.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def plain(documents, items, best):
    counts = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in documents]
    counts = [(i, c) for i, c in counts if c]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(TERM.findall((t or "").translate(UPPER)))
    out = {}
    for item, terms in asked.items():
        rows = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            if score > 0:
                rows.append((-score, doc is not None, doc))
        for rank, (score, _, doc) in enumerate(sorted(rows, key=lambda r: (r[0], r[1], r[2] or 0))[:best], 1):
            out[item, rank] = (doc, -score)
    return out


def test_against_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(search, "ITEMS_PER_BUNDLE", 7)
    rng = random.Random(5)
    vocabulary = [a + b for a in "aeéx9" for b in "bcdñZ"] + ["The", "of"] * 20
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    documents = [(i, text(rng.choice([1, 5, 60]))) for i in range(400)]
    documents += [(1000 + i, "same words here") for i in range(30)] + [(None, text(9)), (2000, None), (2001, ""), (2002, ".,-"), (3, text(40)), (2003, text(9000))]
    items = [(i, text(12)) for i in range(25)] + [(50, "SAME here"), (51, None), (52, "unseen"), (None, "same"), (7, text(3)), (7, text(3))]
    docs = spark.createDataFrame([(*r, 1, 2) for r in documents], "doc_id long, text string, row int, n int").repartition(5)
    asked = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, bundle int")
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in search.best_documents(docs, asked).collect()}
    assert got == plain(documents, items, 10)
    assert search.best_documents(docs.limit(0), asked).count() == 0
    assert search.best_documents(docs, asked.limit(0)).count() == 0


def test_owners_hold_equal_shares():
    assert search.owner_limits([(1, 60), (3, 20), (10, 6), (60, 1)], 3) == [3, 10]
    assert search.owner_limits([], 3) == []
