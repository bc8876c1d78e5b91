"""Household model jobs on the smallest tables: shapes and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sondeo.plans import holdout, household_models as M


def test_holdout_counts_add_up(spark, sf0001):
    rows = {r.sample: r for r in holdout.poverty_ols_holdout(spark, sf0001).collect()}
    assert set(rows) == {"train", "test"}
    for r in rows.values():
        assert r.n == r.tp + r.fp + r.tn + r.fn
        assert r.score == pytest.approx(0.75 * r.sensitivity + 0.25 * r.specificity)


def test_logit_mean_probability_is_class_share(spark, sf0001):
    df = M.logit_poverty_fit(spark, sf0001)
    fitted = df.where("probability is not null")
    r = fitted.agg(F.avg("probability").alias("p"), F.avg(F.col("pobre").cast("double")).alias("s")).first()
    assert r.p == pytest.approx(r.s, abs=1e-6)


def test_tree_segments_partition_train_rows(spark, sf0001):
    seg = M.tree_segments(spark, sf0001, min_n=6).collect()
    assert sum(r.share for r in seg) == pytest.approx(1.0)
    assert all(r.n_rows >= 0 for r in seg)


def test_feature_importance_laws(spark, sf0001):
    imp = M.feature_importance(spark, sf0001, model="ols").collect()
    assert sum(r.share for r in imp) == pytest.approx(1.0)
    assert [r.scaled for r in imp if r.rank == 1] == [100.0]


def test_batch_predict_keeps_every_row(spark, sf0001):
    out = M.household_batch_predict(spark, sf0001)
    assert out.count() == spark.read.parquet(f"{sf0001}/households_score.parquet").count()


def test_ols_interactions_holdout_matches_numpy(spark, sf0001):
    import numpy as np

    from sondeo.operators.households import SELECTED_INTERACTIONS, TERM_NAMES_37, TERMS_37, with_terms
    from sondeo.plans.modelling import model_tables
    from sondeo.sources.tables import read_table

    names = TERM_NAMES_37 + [n for n, _, _ in SELECTED_INTERACTIONS]
    t = model_tables(read_table(spark, sf0001, "households"))
    down = with_terms(t.down, TERMS_37, SELECTED_INTERACTIONS).select(*names, "log_ingtot").dropna().toPandas()
    x = np.hstack([np.ones((len(down), 1)), down[names].to_numpy(float)])
    beta = np.linalg.lstsq(x, down["log_ingtot"].to_numpy(float), rcond=None)[0]
    test = with_terms(t.test, TERMS_37, SELECTED_INTERACTIONS).select(*names, "npersug", "lp", "pobre").dropna().toPandas()
    pred = np.hstack([np.ones((len(test), 1)), test[names].to_numpy(float)]) @ beta
    label = (np.exp(pred) / test["npersug"] <= test["lp"]).astype(int)
    tp = int(((label == 1) & (test["pobre"] == 1)).sum())
    fn = int(((label == 0) & (test["pobre"] == 1)).sum())
    got = {r.sample: r for r in holdout.ols_interactions_holdout(spark, sf0001).collect()}["test"]
    assert (got.tp, got.fn) == (tp, fn)


def test_leaf_rules_select_exactly_their_rows(spark, sf0001):
    from sondeo.models import trees

    t = M.tables(spark, sf0001)
    design, down, _, _ = M.tree_inputs(t)
    train = down.withColumn("pobre", F.col("pobre").cast("double"))
    model = trees.fit_tree(train, trees.TreeParams(min_n=6), "pobre")
    wide = t.down.select(*design.columns(), design.complete().alias("_ok")).where("_ok")
    counts = {r.leaf: r.n_rows for r in trees.tree_segments(model, design.names, train).collect()}
    for leaf, rule, _ in trees.leaf_rules(model, design.names):
        expected = counts[leaf]
        selected = wide.where(rule).count() if rule != "(all rows)" else wide.count()
        assert selected == expected, rule
