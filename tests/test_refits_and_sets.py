"""Refitted household models, the final classifier and the comparison of predictor sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sondeo.models.linear import auto_lambdas, elastic_net_path
from sondeo.models.moments import complete_rows, design_moments
from sondeo.operators.households import PREDICTOR_SETS, TERM_NAMES_37, with_terms
from sondeo.plans import household_models as M
from sondeo.plans import household_reports as R
from sondeo.plans import household_search as S


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return M.tables(spark, sf0001)


def test_zero_penalty_is_least_squares(spark, sf0001, scratch, tables):
    got = M.elastic_net_zero_penalty_predict(spark, sf0001, f"{scratch}/out").toPandas().set_index("id")
    rows = with_terms(tables.train.unionByName(tables.test)).select("id", "log_ingtot", *TERM_NAMES_37).toPandas().set_index("id").loc[got.index]
    x = np.column_stack([np.ones(len(rows)), rows[TERM_NAMES_37].to_numpy(float)])
    fit = got["in_fit"].to_numpy()
    assert fit.sum() == complete_rows(with_terms(tables.down), TERM_NAMES_37).count()
    beta = np.linalg.lstsq(x[fit], rows["log_ingtot"].to_numpy()[fit], rcond=None)[0]
    assert np.allclose(got["prediction"][fit], x[fit] @ beta, atol=1e-6)
    assert got["prediction"][fit].mean() == pytest.approx(rows["log_ingtot"][fit].mean())
    lacking = np.isnan(x).any(1)
    assert got["prediction"][lacking].isna().all() and not fit[lacking].any()
    report = {r["sample"]: r for r in spark.read.parquet(f"{scratch}/out/confusion_report.parquet").collect()}
    assert set(report) == {"train", "test"}


def test_final_classifier(spark, tables):
    classify = M.fit_final_classifier(tables)
    rows = [("a", 0.1, 2.0, -0.3, 0.2, 4, "x"), ("b", 0.1, 2.0, -0.3, 0.2, 4, None), ("c", 0.1, None, -0.3, 0.2, 4, "x"),
            ("d", 0.1, 2.0, float("nan"), 0.2, 4, "x")]
    table = spark.createDataFrame(rows, "id string, prop_cotiza double, valor_arriendo double, ppc double, prop_ocupados_pet double, "
                                        "npersug int, depto string")
    got = {r.id: (r.probability, r.label) for r in classify(table).collect()}
    assert got["a"] == got["b"] and 0 <= got["a"][0] <= 1 and got["a"][1] == int(got["a"][0] >= 0.5)
    assert got["c"] == got["d"] == (None, None)
    found = classify(tables.test).where("label is not null")
    right = found.agg(F.avg((F.col("label") == F.col("pobre")).cast("double"))).first()[0]
    assert right > 0.6


def test_error_groups_add_up(spark, sf0001, tables):
    rows = R.poverty_error_groups(spark, sf0001).collect()
    sums = {g: tuple(sum(r[c] for r in rows if r.grouping == g) for c in ("n", "n_null", "tp", "fp", "tn", "fn")) for g in ("dominio", "clase", "jefe_mujer")}
    assert len(set(sums.values())) == 1 and sums["clase"][0] == sum(sums["clase"][1:]) == tables.test.count()
    assert all(r.missed_share == (r.fn / (r.tp + r.fn) if r.tp + r.fn else None) for r in rows)


def test_predictor_sets_equal_separate_searches(spark, sf0001, tables):
    alphas, n = (0.0, 0.6), 7
    got = {r.predictor_set: r for r in S.predictor_set_comparison(spark, sf0001, alphas, n).collect()}
    assert [got[k].n_terms for k in (1, 2, 3, 4)] == [50, 31, 32, 37]
    assert len({(r.tp + r.fn, r.fp + r.tn) for r in got.values()}) == 1 and sum(r.best for r in got.values()) == 1
    everything = {t[0]: t for s in PREDICTOR_SETS for t in s}
    down = complete_rows(with_terms(tables.down, everything.values()), list(everything))
    test = complete_rows(with_terms(tables.test, everything.values()), list(everything)).toPandas()
    for k, terms in enumerate(PREDICTOR_SETS, 1):
        names, scores = [t[0] for t in terms], []
        m = design_moments(down, names, "log_ingtot")
        for a in alphas:
            b0, b = elastic_net_path(m, a, auto_lambdas(m, a, n), tol=1e-6)
            for i in range(n):
                label = np.exp(b0[i] + test[names].to_numpy() @ b[i]) / test["npersug"] < test["lp"]
                poor = test["pobre"] == 1
                scores.append(0.75 * (label & poor).sum() / poor.sum() + 0.25 * (~label & ~poor).sum() / (~poor).sum())
        assert got[k].score == pytest.approx(max(scores))


def test_refit_of_the_best_threshold_model(spark, sf0001, tables):
    grid = {"alphas": [0.0, 0.5], "lambdas": [0.0, 0.2], "cutoffs": [0.3, 0.5]}
    search = S.threshold_search(tables, **grid).collect()
    assert len(search) == 8 and sum(r.best for r in search) == 1
    # More terms than rows: without a penalty the classes are separable, so nothing is reported for it.
    assert all((r.tp is None) == (r["lambda"] == 0) for r in search)
    best = next(r for r in search if r.best)
    rows = {r["sample"]: r for r in R.probit_refit_report(spark, sf0001, **grid).collect()}
    assert set(rows) == {"train", "test"}
    for name, r in rows.items():
        assert (r.alpha, r["lambda"], r.cutoff) == (best.alpha, best["lambda"], best.cutoff)
        assert r.n == r.n_null + r.tp + r.fp + r.tn + r.fn == getattr(tables, name).count()
