"""Language identification: held-out accuracy, odd rows, and the folded weights against the plain kernel."""

import random

import numpy as np
import pyarrow as pa

from sondeo.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ver", "ein"], "cc": ["é", "que", "oi", "tion"]}


def text(lang, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_folded_weights_equal_the_kernel_form():
    rng = random.Random(2)
    labels = [x for x in SYLLABLES for _ in range(12)]
    sets = np.concatenate(list(languages.presence(pa.array([text(x, 9, rng) for x in labels]))))
    model = languages.fit(sets, labels, landmarks=36, ridge=0.5)
    unit = sets / np.sqrt(sets.sum(1, keepdims=True))
    kernel = (unit @ unit.T).astype(float)
    target = np.array([[a == b for b in model.languages] for a in labels], float)
    # With every text a landmark and equal shares, this is plain kernel ridge regression.
    plain = kernel @ np.linalg.solve(kernel + 0.5 * np.eye(36), target)
    assert np.abs(model.scores(sets) - plain).max() < 1e-3


def test_rows(spark):
    rng = random.Random(1)
    rows = [(i, text(x, rng.choice([3, 40, 400]), rng), x, 7.0) for i, x in enumerate(list(SYLLABLES) * 60)]
    rows += [(500, None, "aa", 7.0), (501, "", None, 7.0), (502, "12 .,! 34", "bb", 7.0), (503, "東京", None, 7.0), (None, text("bb", 9, rng), None, 7.0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = languages.trained(table.where("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in languages.with_language(table, model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (500, 501, 502)] == ["und"] * 3 and got[503].lang_pred in SYLLABLES and got[None].lang_pred == "bb"
    assert sum(got[i].lang_pred == x for i, _, x, _ in rows[:180]) >= 178


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "ab", None)], "doc_id long, text string, lang string")
    assert languages.with_language(table, languages.trained(table)).first().lang_pred == "und"
    assert languages.with_language(table.limit(0), languages.trained(table.limit(0))).count() == 0
