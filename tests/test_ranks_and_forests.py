"""Global ranks on more rows than the range sampler reads, forests scored in one pass, and rows with NaN."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from sondeo.models import trees
from sondeo.operators import encoding, metrics, ranking
from sondeo.operators.households import TERMS_37
from sondeo.plans import household_models
from sondeo.sources.tables import read_table

N = 400_000


@pytest.fixture(scope="module")
def many(spark):
    return spark.range(N).select("id", (F.rand(3) ** 9).alias("p"), F.repeat(F.lit("x"), 40).alias("extra")).cache()


def test_holm_on_many_rows(spark, many):
    got = ranking.holm_adjust(many, "p", ["id"]).select("id", "p", "p_adjusted").toPandas().sort_values(["p", "id"])
    want = np.minimum(1, np.maximum.accumulate((N - np.arange(N)) * got["p"].to_numpy()))
    assert len(got) == N and np.allclose(got["p_adjusted"], want, rtol=1e-12)


def test_row_ids_on_many_rows(spark, many):
    got = ranking.row_ids(many, ["p", "id"]).select("id", "p", "row_id").toPandas().sort_values(["p", "id"])
    assert (got["row_id"].to_numpy() == np.arange(1, N + 1)).all()


def test_forest_votes_equal_a_count_tree_by_tree(spark):
    from pyspark.ml.classification import RandomForestClassifier

    rows = spark.range(600).select("id", *[F.rand(i).alias(f"x{i}") for i in range(4)]).withColumn(
        "y", (F.col("x0") + F.col("x1") * F.rand(9) > 0.8).cast("double"))
    data = VectorAssembler(inputCols=["x0", "x1", "x2", "x3"], outputCol="features").transform(rows).cache()
    model = RandomForestClassifier(labelCol="y", numTrees=12, maxDepth=5, seed=1).fit(data)
    got = trees.tree_means(model, data, {"all": 12, "some": 5}).select("id", "features", "all", "some").collect()
    for r in got[::7]:
        votes = [t.predict(r.features) for t in model.trees]
        assert r["all"] == pytest.approx(sum(votes) / 12) and r["some"] == pytest.approx(sum(votes[:5]) / 5)


def test_partitions_hold_a_bounded_part_of_a_forest_fit(spark):
    rows = spark.range(1000, numPartitions=2).select("id", F.rand(1).alias("x"))
    cut = trees.sized_for_forest(rows, num_trees=50, draws_per_task=5000)
    sizes = [r["count"] for r in cut.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 110
    assert cut.orderBy("id").collect() == rows.orderBy("id").collect()
    assert trees.sized_for_forest(rows, num_trees=5, draws_per_task=5000) is rows


def test_poverty_forest_remembers_the_nodes_of_rows(spark):
    rows = spark.range(600).select(*[F.rand(i).alias(f"x{i}") for i in range(4)]).withColumn(
        "pobre", (F.col("x0") + F.col("x1") * F.rand(9) > 0.8).cast("double"))
    data = VectorAssembler(inputCols=["x0", "x1", "x2", "x3"], outputCol="features").transform(rows).cache()
    est = household_models._forest_classifier(num_trees=12)
    assert est.getCacheNodeIds()
    grown = [e.fit(data).toDebugString.split("\n", 1)[1] for e in (est, est.copy().setCacheNodeIds(False))]
    assert grown[0] == grown[1]


def test_nan_ratio_scores_like_a_missing_one(spark, sf0001):
    score = read_table(spark, sf0001, "households_score").limit(20)
    stats = household_models.tables(spark, sf0001).stats
    with_value = lambda v: household_models.prepare_for_scoring(score.withColumn("prop_cotiza", F.lit(v).cast("double")), stats)
    assert with_value(float("nan")).orderBy("id").collect() == with_value(None).orderBy("id").collect()


def test_constant_outcome_has_no_r_squared(spark):
    rows = spark.range(1000).select(F.lit("m").alias("model"), F.lit(14.123456789).alias("log_ingtot"), F.rand(1).alias("prediction"))
    assert metrics.regression_metrics(rows, ["model"]).first().r2 is None


def test_interactions_equal_all_products(spark, sf0001):
    t = household_models.tables(spark, sf0001).down.limit(50)
    got = {(r.id, r.term): r.value for r in encoding.interaction_terms(t).collect()}
    names = encoding.pairwise_names([n for n, _, _ in TERMS_37])
    want = {}
    for r in encoding.complete_terms(t).select("id", encoding.pairwise_values(encoding.main_effect_array()).alias("v")).collect():
        want |= {(r.id, n): v for n, v in zip(names, r.v) if v != 0}
    assert got == want


def test_logit_keeps_every_household(spark, sf0001):
    down = household_models.tables(spark, sf0001).down
    assert household_models.logit_poverty_fit(spark, sf0001).count() == down.count()


def test_unknown_names_are_refused(spark, sf0001):
    for call in (lambda: household_models.feature_importance(spark, sf0001, model="trees"),
                 lambda: household_models.household_batch_predict(spark, sf0001, model="x"),
                 lambda: household_models.ols_income_fit(spark, sf0001, terms=["nothing"]),
                 lambda: trees.TreeParams(depth=31).spark_params()):
        with pytest.raises(ValueError):
            call()


@pytest.mark.parametrize("regression", [False, True])
def test_trees_cut_at_a_depth_are_those_grown_to_it(spark, regression):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.regression import RandomForestRegressor

    rows = spark.range(600).select("id", *[F.rand(i).alias(f"x{i}") for i in range(4)]).withColumn(
        "y", (F.col("x0") + F.col("x1") * F.rand(9) > 0.8).cast("double"))
    data = VectorAssembler(inputCols=["x0", "x1", "x2", "x3"], outputCol="features").transform(rows).cache()
    kind = RandomForestRegressor if regression else RandomForestClassifier
    fit = lambda depth: kind(labelCol="y", numTrees=9, maxDepth=depth, featureSubsetStrategy="2", subsamplingRate=0.8, seed=1).fit(data)
    got = trees.tree_means(fit(7), data, {"deep": 9, "low": (9, 3), "lowest": (4, 1)}).select("features", "deep", "low", "lowest").collect()
    deep, low, lowest = (fit(d).trees for d in (7, 3, 1))
    for r in got[::7]:
        mean = lambda members: pytest.approx(sum(t.predict(r.features) for t in members) / len(members))
        assert r.deep == mean(deep) and r.low == mean(low) and r.lowest == mean(lowest[:4])
