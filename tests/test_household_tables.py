"""Household preparation, profiles and exact sampling: plain-SQL checks and hand-sized cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sondeo.functions.labels import per_capita_label, probability_label
from sondeo.operators.sampling import downsample, stratified_folds, train_test_split
from sondeo.operators.scaling import apply_standardizer, fit_standardizer, stats_to_dict
from sondeo.plans import household_tables as H
from tests.oracle import assert_same

SQL_CHECKS = [
    (H.household_missing_counts, H.MISSING_COUNTS_SQL),
    (H.domain_counts, H.DOMAIN_COUNTS_SQL),
    (H.household_prepare, H.PREPARED_HOUSEHOLDS_SQL),
    (H.poverty_class_proportions, H.CLASS_PROPORTIONS_SQL),
    (H.poverty_share_by_group, H.SHARE_BY_GROUP_SQL),
    (H.household_column_extrema, H.COLUMN_EXTREMA_SQL),
    (H.household_correlation, H.CORRELATION_SQL),
    (H.poverty_box_stats, H.BOX_STATS_SQL),
    (H.income_scatter_bins, H.SCATTER_BINS_SQL),
    (H.household_factor_levels, H.FACTOR_LEVELS_SQL),
    (H.household_train_test_split, H.TRAIN_TEST_SPLIT_SQL),
    (H.household_downsample, H.DOWNSAMPLE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CHECKS, ids=[j.__name__ for j, _ in SQL_CHECKS])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", SQL_CHECKS[:4], ids=[j.__name__ for j, _ in SQL_CHECKS[:4]])
def test_matches_sql_on_odd_rows(spark, data_dir, job, sql):
    """The small copy with NULLs, NaN, repeated rows and repeated keys, next to the scale folders."""
    import os

    folder = os.path.normpath(os.path.join(data_dir, "odd"))
    if not os.path.exists(folder):
        folder = os.path.normpath(os.path.join(data_dir, "..", "odd"))
    if not os.path.exists(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    assert_same(job(spark, folder), folder, sql)


def test_profile_lists_every_column(spark, sf001):
    prof = H.household_profile(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/households.parquet")
    assert [r["column_name"] for r in sorted(prof, key=lambda r: r["column_position"])] == raw.columns
    assert {r["n_rows"] for r in prof} == {raw.count()}


def test_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"h{i}",) for i in range(11)], "id string")
    a = train_test_split(df).where("sample = 'train'").select("id").collect()
    b = train_test_split(df.repartition(5)).where("sample = 'train'").select("id").collect()
    assert len(a) == 8
    assert sorted(r.id for r in a) == sorted(r.id for r in b)


def test_downsample_keeps_minority_and_caps_majority(spark):
    rows = [(f"p{i}", 1) for i in range(3)] + [(f"n{i}", 0) for i in range(10)]
    df = spark.createDataFrame(rows, "id string, pobre int")
    out = downsample(df).groupBy("pobre").count().collect()
    assert {r["pobre"]: r["count"] for r in out} == {1: 3, 0: 4}


def test_folds_balanced_within_class(spark):
    rows = [(f"h{i}", i % 3 == 0) for i in range(53)]
    df = spark.createDataFrame(rows, "id string, pobre boolean")
    sizes = stratified_folds(df, ["pobre"], v=5).groupBy("pobre", "fold").count().collect()
    by_class = {}
    for r in sizes:
        by_class.setdefault(r["pobre"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in by_class.values())


def test_standardizer_uses_train_only(spark):
    train = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    test = spark.createDataFrame([(5.0,)], "x double")
    stats = stats_to_dict(fit_standardizer(train, ["x"]))
    assert [r.x for r in apply_standardizer(train, stats).orderBy("x").collect()] == [-1.0, 0.0, 1.0]
    assert apply_standardizer(test, stats).first().x == 3.0


def test_labels_inclusive_strict_and_null(spark):
    df = spark.createDataFrame([(0.0, 1, 1.0), (None, 1, 1.0)], "p double, n int, lp double")
    got = df.select(per_capita_label(F.col("p"), F.col("n"), F.col("lp"), True).alias("a"),
                    per_capita_label(F.col("p"), F.col("n"), F.col("lp"), False).alias("b")).collect()
    assert (got[0].a, got[0].b) == (1, 0)
    assert (got[1].a, got[1].b) == (None, None)
    probs = spark.createDataFrame([(0.5,), (float("nan"),), (None,)], "p double")
    out = probs.select(probability_label(F.col("p"), 0.5, True).alias("i"), probability_label(F.col("p"), 0.5).alias("s")).collect()
    assert (out[0].i, out[0].s) == (1, 0)
    assert out[1].i is None and out[2].i is None


def test_half_to_even_rounding(spark):
    got = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "x double").select(F.bround("x", 0).alias("r")).collect()
    assert [r.r for r in got] == [0.0, 2.0, 2.0]


def test_exact_quantiles_match_numpy_with_heavy_ties(spark):
    import numpy as np

    from sondeo.operators.ranking import exact_quantiles

    rng = np.random.default_rng(5)
    vals = np.where(rng.random(3000) < 0.35, 0.0, rng.normal(size=3000).round(2))
    groups = rng.integers(0, 3, size=3000)
    df = spark.createDataFrame([(int(g), float(v)) for g, v in zip(groups, vals)], "g int, v double").repartition(6)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()}
    for g in range(3):
        x = vals[groups == g]
        assert got[g].n == len(x)
        assert np.allclose([got[g].q1, got[g].q2, got[g].q3], np.percentile(x, [25, 50, 75]))


def test_row_ids_are_consecutive_in_order(spark):
    from sondeo.operators.ranking import row_ids

    df = spark.createDataFrame([(f"k{i:04d}", i % 7) for i in range(500)], "k string, g int").repartition(9)
    got = row_ids(df, ["g", "k"]).orderBy("row_id").collect()
    assert [r.row_id for r in got] == list(range(1, 501))
    assert [(r.g, r.k) for r in got] == sorted((r.g, r.k) for r in got)
