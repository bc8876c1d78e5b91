"""Components against a plain search, and vector links against all pairs in double precision."""

import numpy as np
import pytest

from sondeo.llm import groups, vectors


def plain_components(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start] if start not in out else []
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = start
                todo += near[x]
    return out


@pytest.mark.parametrize("seed", [0, 1])
def test_components(spark, seed):
    rng = np.random.default_rng(seed)
    links = [(int(a), int(b)) for a, b in rng.integers(-60, 60, (70, 2))]
    links += [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 600)] + [(7, 7)]
    got = groups.components(spark.createDataFrame(links, "a long, b long")).collect()
    want = plain_components([x for x in links if x[0] != x[1]])
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    a, b = np.array(links).T + 60
    root = groups.local_roots(a, b, 700)
    assert {i - 60: r - 60 for i, r in enumerate(root.tolist()) if i - 60 in want} == want


def expected(rows, threshold=0.9):
    good = []
    for i, v in rows:
        ok = v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
        good.append(np.array(v, np.float32).astype(float) if ok else None)
    links = set()
    for i, x in enumerate(good):
        for j in range(i):
            y = good[j]
            if x is not None and y is not None and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                links |= {(i, j), (j, i)}
    group = plain_components([(rows[i][0], rows[j][0]) for i, j in links])
    return sorted((rows[i][0], sum(a == i for a, _ in links), group.get(rows[i][0], rows[i][0])) for i in range(len(rows)))


def test_vector_groups(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 12] + rng.normal(size=16) * rng.choice([0.02, 0.3, 0.45, 0.6])]) for i in range(260)]
    rows += [(300 + i, rows[5][1]) for i in range(4)] + [(400, None), (401, []), (402, [0.0] * 16), (403, [float("nan")] * 16),
             (404, [None] + [1.0] * 15), (405, [1.0, 0.0]), (406, [2.0, 0.1]), (407, [float("inf")] * 16), (-5, [x * 1e-20 for x in rows[7][1]])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, component_id int")
    got = vectors.vector_groups(table, tile_rows=100).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == expected(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_no_vectors(spark):
    assert vectors.vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
