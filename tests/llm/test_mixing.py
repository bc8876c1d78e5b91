"""Mixing: exact quotas, targets that stop at their source's limit, and repeatable draws."""

import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeo.llm import mixing

ROWS = [(i, " ".join(f"w{j}" for j in range(i * 37 % 90)), ["b", "a", None, "é", "z"][i % 7 % 5], 9) for i in range(400)]
ROWS += [(1000, None, "a", 9), (1001, "", "a", 9), (1001, "x \x1c y", "a", 9), (None, " one\ttwo ", "only", 9), (1002, "", "empty", 9)] + ROWS[3:5]


def plain_targets(sizes, weights, share, most):
    """Excess reshared by weight again and again until no target is above its limit."""
    out = [share * sum(sizes) * w / sum(weights) for w in weights]
    full = set()
    while over := [i for i in range(len(sizes)) if out[i] > most * sizes[i] + 1e-9]:
        full |= set(over)
        excess = sum(out[i] - most * sizes[i] for i in over)
        for i in over:
            out[i] = most * sizes[i]
        rest = [i for i in range(len(sizes)) if i not in full]
        for i in rest:
            out[i] += excess * weights[i] / sum(weights[j] for j in rest)
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=1, max_size=12))
def test_targets(sizes):
    weights = np.resize([5.0, 2.0, 1.0], len(sizes))
    got = mixing.targets(np.array(sizes), weights, 1.5, 2.0)
    assert got == pytest.approx(plain_targets(sizes, weights.tolist(), 1.5, 2.0), abs=1e-6)


def test_splitting_tree():
    blocks = np.array([1000, 0, 37, 5])
    got = mixing.split_quotas(blocks, 7, np.random.default_rng(0))
    assert got.shape == (4, 7) and (got.sum(1) == blocks).all() and (got >= 0).all()
    assert np.ptp(got.sum(0)) <= 3


def test_plan_and_draws(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, source string, size int")
    mix = mixing.Mix(block_words=50, shard_words=5000)
    plan = mixing.planned_mix(documents, mix).collect()
    assert len(plan) == len(ROWS)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in plan:
        assert r["size"] == len(re.findall("[^\x20\x09-\x0D]+", r.text or ""))
        own = sum(d.words for d in r.draws)
        assert own <= 2 * r["size"]
        size[r.source] += r["size"]
        taken[r.source] += own
        target[r.source] = r.target
    names = sorted(size, key=lambda s: (s is None, s))
    want = plain_targets([size[s] for s in names], np.resize([5, 2, 1], len(names)).tolist(), 1.5, 2.0)
    assert [target[s] for s in names] == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in names)
    again = mixing.planned_mix(documents.repartition(7), mix).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))

    drawn = mixing.drawn_documents(documents, mix).collect()
    assert sum(len(re.findall("[^\x20\x09-\x0D]+", r.text)) for r in drawn) == sum(taken.values())
    by_shard = defaultdict(int)
    for r in drawn:
        by_shard[r.shard] += len(r.text.split())
    assert len(by_shard) > 2 and max(by_shard.values()) < 1.5 * min(by_shard.values())


def test_empty_table(spark):
    assert mixing.planned_mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
