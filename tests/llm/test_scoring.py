"""Language-model scores: base scores by hand, probabilities that add up to one, and held-out gains."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sondeo.llm import scoring
from sondeo.llm.words import text_slices


def tokens(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def rows():
    rng = random.Random(4)
    ends = {"a": ["ka", "lo", "mi"], "b": ["ung", "ver", "ein"]}
    word = lambda x: "".join(rng.choices(ends[x], k=rng.randint(1, 4)))
    out = [(i, " ".join(word("ab"[i % 2]) for _ in range(rng.randint(1, 120)))) for i in range(400)]
    return out + [(900, None), (901, ""), (902, "UNSEEN word\x1cs here"), (902, "UNSEEN word\x1cs here"), (None, "ka lo")]


@pytest.mark.parametrize("shared", [1_000_000, 40])
def test_scores(spark, shared):
    data = rows()
    table = spark.createDataFrame([(i, t, 1) for i, t in data], "doc_id long, text string, score int")
    got = scoring.scored(table, F.col("doc_id") % 5 >= 3, shared).collect()
    counts = Counter(t for i, text in data if i is None or i % 5 < 3 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((i if i is not None else -1, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
                   sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens(t))) for i, t in data)
    have = sorted((r.doc_id if r.doc_id is not None else -1, r.n_tokens, r.n_known, r.base_score) for r in got)
    assert [h[:3] for h in have] == [w[:3] for w in want] and [h[3] for h in have] == pytest.approx([w[3] for w in want])
    assert all(r.train_tokens == total and r.held_out == ((r.doc_id or 0) % 5 >= 3) for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 900]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_of_the_next_word_add_up_to_one(spark):
    table = spark.createDataFrame(rows(), "doc_id long, text string")
    counts = scoring.counted_words(table).cache()
    found, _ = scoring.word_table(counts)
    ending = {r.word: (r.ending, r.n) for r in counts.collect()}
    share = np.zeros(scoring.CLASSES)
    for word, (end, n) in ending.items():
        t = scoring.Tokens(np.array([word]).view(np.uint64), np.array([end]), np.array([0, 1]))
        c = found.classes(t)[0]
        share[c] += (n + 0.5) / 10 ** found.class_logs[c]
    for c in range(len(found.own), scoring.CLASSES):  # one unseen word for each class that has room for it
        if c >= scoring.OWN_CLASSES:
            share[c] += 0.5 / 10 ** found.class_logs[c]
    used = [*range(len(found.own)), *range(scoring.OWN_CLASSES, scoring.CLASSES)]
    assert share[used] == pytest.approx(1)


def test_histories_stay_within_their_text():
    texts = ["b c", "a b c", "", "b c"]
    (_, _, raw, at), = text_slices(pa.array(texts))
    t = scoring.tokens_of(raw, at)
    f = scoring.features_of(t)
    own = [f[a:b].tolist() for a, b in zip(t.first, t.first[1:])]
    assert own[0] == own[3] and own[1][0] == own[0][0] == own[2][0] and own[1][1:] != own[0]
    assert f.max() < scoring.ROWS


def test_words_of_one_class_depend_on_the_words_before():
    tree = scoring.WordTree.of(np.array([9.5, 9.5, 3.5, 1.5, 0.5]), np.array([0, 5]))
    rng = np.random.default_rng(1)
    before = rng.integers(1, 2**63, (2, scoring.WORD_FEATURES), np.uint64)
    one_class, every = np.zeros(5, np.int64), np.arange(5)
    weights = rng.normal(size=1 << 12).astype(np.float32)
    chances = lambda w, k: np.exp(scoring.choice_logs(w, tree, np.repeat(before[k:k + 1], 5, 0), one_class, every))
    assert chances(weights, 0).sum() == pytest.approx(1) and chances(weights, 1).sum() == pytest.approx(1)
    assert chances(weights * 0, 0) == pytest.approx(np.array([9.5, 9.5, 3.5, 1.5, 0.5]) / 24.5)

    weights, speed, slope = np.zeros(1 << 12, np.float32), np.ones(1 << 12, np.float32), np.zeros(1 << 12, np.float32)
    which = rng.integers(0, 2, 400)  # the first history always leads to the first word, the other to the second
    for _ in range(20):
        scoring.choice_steps(weights, speed, slope, tree, before[which], which * 0, which, 0.3)
    assert chances(weights, 0)[0] > 0.8 and chances(weights, 1)[1] > 0.8 and not slope.any()


def test_tables_grow_with_the_training_tokens():
    assert [scoring.table_rows(n) // scoring.ROWS for n in (0, 1 << 22, 1 << 24, 1 << 26, 1 << 32)] == [1, 1, 2, 4, 32]


def test_weights_travel_in_slices_of_one_size(spark):
    table = spark.createDataFrame(rows(), "doc_id long, text string")
    found, _ = scoring.word_table(scoring.counted_words(table))
    slices = scoring.trained_weights(table, spark.sparkContext.broadcast(found))
    assert len(slices) > 1 and all(x.value.shape == (scoring.SLICE,) for x in slices)
    whole = scoring.whole_weights(slices)
    assert whole.shape == (2, scoring.ROWS * scoring.CLASSES) and np.isfinite(whole).all() and whole[0].any() and whole[1].any()


def test_sums_by_key():
    keys = np.array([5] * 20 + [1, 7, 1, 5, 7, 7, 9], np.uint16)
    values = np.arange(2 * len(keys), dtype=np.float32).reshape(-1, 2)
    found, sums = scoring.sums_by_key(keys, values)
    assert found.tolist() == [1, 5, 7, 9] and sums.tolist() == [values[keys == k].sum(0).tolist() for k in found]


def test_empty_table(spark):
    assert scoring.scored(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
