"""Toxicity: held-out accuracy on made-up texts, all best segments against a plain search, and odd rows."""

import random

import numpy as np
import pyarrow as pa

from sondeo.llm import toxicity


def plain_segments(x, lo, hi):
    """The best segment, then the same on both sides of it."""
    pairs = [(sum(x[a:b]), a, b) for a in range(lo, hi) for b in range(a + 1, hi + 1)]
    if not pairs or max(pairs)[0] <= 0:
        return []
    _, a, b = max(pairs)
    return plain_segments(x, lo, a) + [(a, b)] + plain_segments(x, b, hi)


def test_segments():
    rng = random.Random(4)
    for _ in range(300):
        x = [rng.gauss(rng.choice([-0.5, 0, 0.5]), 1) for _ in range(rng.randint(0, 25))]
        got = toxicity.segments(np.array(x, float))
        assert [s[:2] for s in got] == plain_segments(x, 0, len(x))
        assert np.allclose([s[2] for s in got], [sum(x[a:b]) for a, b, _ in got])


def test_extreme_values_are_found_again():
    rng = np.random.default_rng(0)
    n = rng.integers(20, 2000, 20_000)
    best = (np.log(0.03 * n) - np.log(-np.log(rng.random(len(n))))) / 1.7
    decay, chance = toxicity.extreme_values(best, n)
    assert abs(decay - 1.7) < 0.05 and abs(chance - 0.03) < 0.004


def made_up(rng, toxic, words):
    text = ["".join(rng.choices(["ka", "lo", "mi", "tu", "re", "ñu"], k=rng.randint(1, 4))) for _ in range(words)]
    for _ in range(rng.randint(3, 6) if toxic else 0):
        text.insert(min(len(text), words // 2 + rng.randint(0, 4)), "grumpf" + rng.choice(["", "el", "ing", "tulo", "miré"]))
    return " ".join(text)


def test_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up(rng, i % 7 == 0, rng.choice([8, 50, 900])), 0.5) for i in range(1500)]
    rows += [(5000, None, 0.5), (5001, "", 0.5), (5002, "., !", 0.5), (None, made_up(rng, True, 30), 0.5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxicity double").repartition(4)
    labels = [(i, int(i % 7 == 0)) for i in range(1500) if i % 3] + [(5000, 0), (5001, None), (14, 1), (14, 0), (99999, 1), (None, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.trained(documents, labels)
    got = {r.doc_id: r for r in toxicity.with_toxicity(documents, model).collect()}
    assert len(got) == len(rows) and all(0 <= r.toxicity.score <= 1 for r in got.values())
    held = [i for i in range(1500) if i % 3 == 0]
    assert sum((got[i].toxicity.score >= 0.5) == (i % 7 == 0) for i in held) >= 0.98 * len(held)
    assert all(got[i].toxicity.score < 0.5 and not got[i].toxicity.passages for i in (5000, 5001, 5002))
    found = [r.text[p.begin:p.end] for r in got.values() for p in r.toxicity.passages if r.toxicity.score >= 0.5]
    assert found and all("grumpf" in p and p == p.strip() for p in found)


def test_nothing_to_learn_from(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.trained(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.with_toxicity(documents, model).first().toxicity.score < 0.5
    assert toxicity.with_toxicity(documents.limit(0), model).count() == 0


def test_own_label_is_left_out():
    toxic = np.array([1, 0, 0])
    model = toxicity.ToxicityModel(*map(np.float32, toxicity.bucket_counts(pa.array(["aaaa bbbb", "cccc dddd", "aaaa cccc"]), toxic)))
    text = np.frombuffer(b"aaaa bbbb", np.uint8)
    buckets = toxicity.features(text, toxicity.words_of(text, np.array([0, len(text)])))
    seen_elsewhere, seen_here_only = model.word_scores(buckets, np.array([1, 1]))
    assert abs(seen_here_only + model.toll) < 1e-6 and seen_elsewhere < -model.toll
