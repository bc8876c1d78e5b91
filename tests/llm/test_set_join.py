"""The Jaccard join against all pairs."""

import random

import numpy as np
import pytest

from sondeo.llm import set_join

from .test_groups_and_vectors import plain_components


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    links = [(rows[i][0], rows[j][0]) for i in range(len(rows)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    group = plain_components(links)
    return sorted((i, len(s), group.get(i, i)) for (i, _), s in zip(rows, sets))


def documents(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("the of and in to a is was for on".split()) if rng.random() < 0.5 else "".join(rng.choices("abcdefghij", k=4))
    fresh = lambda n: [word() for _ in range(n)]
    passage, out = fresh(60), []
    for size, copies in ((200, 60), (60, 40), (400, 25), (30, 30), (12, 20), (7, 12)):
        base = fresh(size)
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, 5, 8]) * size // 100):
                own[rng.randrange(size)] = word()
            cut = rng.choice([0, 0, size // 10, size // 5])
            out.append(own[cut:] if rng.random() < 0.5 else own + fresh(cut))
    out += [fresh(rng.randint(1, 150)) for _ in range(60)]
    out += [fresh(rng.choice([2, 8, 40, 100])) + passage for _ in range(80)]
    texts = [" ".join(x) for x in out]
    texts += texts[:20] + ["", None, " \n", "One two", "one  TWO", "one two three four five", None]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return list(zip(order, texts))


@pytest.mark.parametrize("seed,tile", [(0, 1024), (1, 16)])
def test_all_links_count(spark, monkeypatch, seed, tile):
    monkeypatch.setattr(set_join, "TILE_SETS", tile)
    rows = documents(seed)
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_shingles int")
    got = set_join.document_groups(table).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected(rows)


def test_repeated_ids_and_no_rows(spark):
    text = "a b c d e f g h"
    table = spark.createDataFrame([(3, text), (3, text), (3, "x y"), (None, text), (5, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in set_join.document_groups(table).collect())
    assert got == [(0, 4, 3), (3, 1, 3), (3, 4, 3), (3, 4, 3), (5, 4, 3)]
    assert set_join.document_groups(table.limit(0)).count() == 0


def test_derived_answers():
    rng = np.random.default_rng(0)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(200) > p], rng.integers(200, 400, int(200 * p)).astype(np.uint64)])) for p in rng.choice([0, 0.05, 0.1, 0.3, 0.8], 60)]
    want = {(i, j) for i in range(60) for j in range(60) if i != j and 5 * len(np.intersect1d(sets[i], sets[j])) >= 4 * len(np.union1d(sets[i], sets[j]))}
    assert set(zip(*(x.tolist() for x in set_join.family_links(np.arange(60), sets, 0, 80)))) == want
    assert set(zip(*(x.tolist() for x in set_join.family_links(np.arange(60), sets, 25, 80)))) == {(i, j) for i, j in want if i < 25 <= j}
