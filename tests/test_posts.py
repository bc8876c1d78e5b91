"""Post text jobs: plain-SQL checks, a brute-force tokenizer and hand-sized golden cases."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from sondeo.functions.text import LINK_NOISE, WORD_PATTERN
from sondeo.models import lda
from sondeo.operators import topics
from sondeo.operators.ranking import holm_adjust, top_k_with_ties
from sondeo.plans import post_jobs as P
from tests.oracle import assert_same

SQL_CHECKS = [
    (P.author_post_counts, P.AUTHOR_POST_COUNTS_SQL),
    (P.normalize_text, P.NORMALIZE_TEXT_SQL),
    (P.post_lemmas, P.POST_LEMMAS_SQL),
    (P.doc_term_counts, P.DOC_TERM_COUNTS_SQL),
    (P.prune_vocabulary, P.PRUNE_VOCABULARY_SQL),
    (P.dtm_summary, P.DTM_SUMMARY_SQL),
    (P.post_tf_idf, P.TF_IDF_SQL),
    (P.quantize_weights, P.QUANTIZE_WEIGHTS_SQL),
    (P.term_totals, P.TERM_TOTALS_SQL),
    (P.doc_term_grid, P.DOC_TERM_GRID_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


ODD_CHECKS = [SQL_CHECKS[i] for i in (0, 1, 2, 7)]


@pytest.mark.parametrize("job,sql", ODD_CHECKS, ids=[j.__name__ for j, _ in ODD_CHECKS])
def test_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    """The small copy with NULL and empty texts, repeats, decomposed accents and odd spacing."""
    import os

    folder = os.path.normpath(os.path.join(data_dir, "odd"))
    if not os.path.exists(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same(job(spark, folder), folder, sql)


def _brute_tokens(folder):
    import duckdb

    con = duckdb.connect()
    posts = con.execute(f"SELECT DISTINCT id, name, text FROM read_parquet('{folder}/posts.parquet')").fetchall()
    stops = {unicodedata.normalize("NFC", w).lower() for (w,) in con.execute(
        f"SELECT word FROM read_parquet('{folder}/stopwords.parquet')").fetchall()}
    pattern = regex.compile(WORD_PATTERN)
    out = []
    for pid, name, text in posts:
        if text is None:
            continue
        for pos, m in enumerate(pattern.finditer(unicodedata.normalize("NFC", text).lower()), start=1):
            w = m.group(0)
            if w not in LINK_NOISE and w not in stops:
                out.append((pid, name, pos, w))
    return out


def test_tokens_match_brute_force(spark, sf0001):
    got = sorted(tuple(r) for r in P.post_tokens(spark, sf0001).collect())
    assert got == sorted(_brute_tokens(sf0001))


def test_top_words_match_brute_force(spark, sf0001):
    counts = Counter(w for _, _, _, w in _brute_tokens(sf0001) if w not in {str(i) for i in range(11)})
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = P.top_words(spark, sf0001).orderBy("rank").collect()
    assert [(r.word, r.n) for r in got] == expected


def test_normalize_example(spark):
    # made-up post for the test
    posts = spark.createDataFrame([("p1", "ana", "¡La Educación en 2022: año1x, #Paz! https://t.co/Ab1"), ("p2", "ana", None)],
                                  "id string, name string, text string")
    stops = spark.createDataFrame([("la", "es"), ("en", "es")], "word string, lang string")
    got = {r.id: r.clean_text for r in topics.normalize_text(posts, stops).collect()}
    assert got == {"p1": "educacion anox paz https t co ab", "p2": None}


def test_decomposed_accents_fold_like_composed(spark):
    posts = spark.createDataFrame([("a", "x", "Educación"), ("b", "x", unicodedata.normalize("NFD", "Educación"))],
                                  "id string, name string, text string")
    stops = spark.createDataFrame([("de", "es")], "word string, lang string")
    assert {r.clean_text for r in topics.normalize_text(posts, stops).collect()} == {"educacion"}


def test_holm_golden_and_ties(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([0.005, 0.01, 0.03, 0.04, None])], "k int, p double")
    got = {r.k: r.p_adjusted for r in holm_adjust(df, "p", ["k"]).collect()}
    assert [round(got[i], 6) for i in range(4)] == [0.02, 0.03, 0.06, 0.06]
    assert got[4] is None


def test_holm_matches_brute_force_over_many_partitions(spark):
    import random

    rnd = random.Random(7)
    ps = [round(rnd.random() ** 3, 4) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(ps)), "k int, p double").repartition(7)
    got = {r.k: r.p_adjusted for r in holm_adjust(df, "p", ["k"]).collect()}
    order = sorted(range(len(ps)), key=lambda i: (ps[i], i))
    m, run, expected = len(ps), 0.0, {}
    for rank, i in enumerate(order, start=1):
        run = max(run, (m - rank + 1) * ps[i])
        expected[i] = min(1.0, run)
    assert all(math.isclose(got[i], expected[i], abs_tol=1e-12) for i in range(m))


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(5.0,), (4.0,), (4.0,), (1.0,)], "x double")
    assert sorted(r.x for r in top_k_with_ties(df, "x", 2).collect()) == [4.0, 4.0, 5.0]


def test_prune_strict_bounds(spark):
    counts = [(f"d{d}", t, 1) for t, k in (("a", 5), ("b", 6), ("c", 49), ("e", 50)) for d in range(k)]
    df = spark.createDataFrame(counts, "id string, term string, n long")
    assert sorted(r.term for r in topics.prune_vocabulary(df, 100).collect()) == ["b", "c"]


def test_tf_idf_and_quantize_golden(spark):
    rows = [("d1", "a", 2), ("d1", "b", 1), ("d2", "a", 1), ("d2", "c", 1), ("d3", "c", 3), ("d4", "a", 1)]
    counts = spark.createDataFrame(rows, "id string, term string, n long")
    w = topics.tf_idf(counts)
    got = {(r.id, r.term): r.tf_idf for r in w.collect()}
    assert got[("d1", "a")] == pytest.approx(0.276692, abs=1e-6)
    assert got[("d1", "b")] == pytest.approx(0.666667, abs=1e-6)
    assert got[("d3", "c")] == pytest.approx(1.0)
    q = {(r.id, r.term): r.weight for r in topics.quantize_weights(w, spark.createDataFrame([(3,)], "terms long")).collect()}
    assert q == {("d1", "a"): 277, ("d1", "b"): 667, ("d2", "a"): 208, ("d2", "c"): 500, ("d3", "c"): 1000, ("d4", "a"): 415}


def test_lda_recovers_planted_topics(spark):
    # Every topic has four terms of its own; documents hold one topic mainly, and the last term is everywhere.
    rng, docs = np.random.default_rng(8), []
    for i in range(150):
        shares = np.full(3, 0.1)
        shares[i % 3] = 0.8
        counts = np.append(rng.multinomial(60, np.repeat(shares, 4) / 4), 5)
        docs.append((f"d{i}", np.flatnonzero(counts).tolist(), counts[counts > 0].astype(float).tolist()))
    table = spark.createDataFrame(docs, "id string, indices array<int>, counts array<double>").repartition(5).cache()
    model = lda.fit_lda(table, 13)
    own = {tuple(sorted(np.argsort(-beta[:12])[:4] // 4)) for beta in model.terms}
    assert own == {(0,) * 4, (1,) * 4, (2,) * 4}
    index = spark.createDataFrame([(f"t{i}", i) for i in range(13)], "term string, index int")
    assert all(abs(r[1] - 1) < 1e-9 for r in topics.topic_terms(model, index).groupBy("topic").agg(F.sum("beta")).collect())
    gamma = {}
    for r in topics.document_topics(model, table).collect():
        gamma.setdefault(r.id, {})[r.topic] = r.gamma
    assert all(abs(sum(g.values()) - 1) < 1e-9 for g in gamma.values())
    main = {i: max(gamma[f"d{i}"], key=gamma[f"d{i}"].get) for i in range(150)}
    assert len({(i % 3, topic) for i, topic in main.items()}) == 3
    assert np.mean([gamma[f"d{i}"][main[i]] for i in range(150)]) > 0.75


def test_digamma():
    assert np.allclose(lda.digamma(np.array([1.0, 0.5, 10.0, 1e-3])), [-0.5772156649, -1.9635100260, 2.2517525890, -1000.5755719318])


def test_topic_jobs_share_one_model(spark, sf001):
    first = P.fitted_topics(spark, sf001)
    profile = P.author_topic_profile(spark, sf001).collect()
    assert P.fitted_topics(spark, sf001) == first
    documents = P.document_topics(spark, sf001).select("id").distinct().count()
    assert sum(r.n_posts for r in profile if r.topic == 1) == documents
    shares = {}
    for r in profile:
        shares.setdefault(r["name"], []).append(r.share)
    assert all(len(s) == 3 and abs(sum(s) - 1) < 1e-6 for s in shares.values())
    assert max(max(s) for s in shares.values()) > 0.4  # authors lean towards a theme


def test_long_stopword_list_takes_the_join_path(spark, monkeypatch):
    from sondeo.operators import lookup

    # made-up posts for the test
    posts = spark.createDataFrame([("p1", "ana", "La casa de la Montaña"), ("p2", "ana", None), ("p3", "ana", "")],
                                  "id string, name string, text string")
    stops = spark.createDataFrame([("la", "es"), ("de", "es")], "word string, lang string")
    inline = {r.id: r.clean_text for r in topics.normalize_text(posts, stops).collect()}
    monkeypatch.setattr(topics, "word_set", lambda w, c, k: lookup.word_set(w, c, k, max_rows=1))
    joined = {r.id: r.clean_text for r in topics.normalize_text(posts, stops).collect()}
    assert inline == joined == {"p1": "casa montana", "p2": None, "p3": ""}


def test_uses_of_the_pruned_counts_do_not_derive_the_vocabulary_again(spark, sf0001, capsys):
    t = P.term_tables(spark, sf0001)
    t.pruned.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert {r.term for r in t.pruned.select("term").distinct().collect()} == {r.term for r in t.vocabulary.collect()}


def test_stopwords_are_looked_up_without_a_join(spark, capsys):
    # made-up post for the test
    posts = spark.createDataFrame([("p1", "ana", "la casa de la casa")], "id string, name string, text string")
    stops = spark.createDataFrame([("la", "es"), ("de", "es"), (None, "es")], "word string, lang string")
    clean = topics.normalize_text(posts, stops)
    clean.explain()
    assert "Join" not in capsys.readouterr().out
    assert clean.first().clean_text == "casa casa"
    assert topics.normalize_text(posts, stops.limit(0)).first().clean_text == "la casa de la casa"


def test_dense_matrix_matches_long_form(spark):
    rows = [("d1", "a", 3), ("d1", "c", 1), ("d2", "b", 2)]
    weights = spark.createDataFrame(rows, "id string, term string, weight int")
    index = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "term string, index int")
    got = {r.id: (r.a, r.b, r.c) for r in topics.dense_matrix(weights, index).collect()}
    assert got == {"d1": (3, 0, 1), "d2": (0, 2, 0)}
    grid = {(r.id, r.term): r.weight for r in topics.doc_term_grid(weights, index).collect()}
    assert all(grid[(d, t)] == v for d, vals in got.items() for t, v in zip("abc", vals))
