"""Factor levels, dummy terms and interaction terms on hand-sized rows."""

from __future__ import annotations

from sondeo.operators.encoding import dummy_terms, factor_levels, first_levels, pairwise_names, pairwise_values
from pyspark.sql import functions as F


def test_levels_sort_numerically_and_first_level_dropped(spark):
    df = spark.createDataFrame([("r1", 1, 1), ("r2", 2, 2), ("r3", 1, 10)], "id string, a int, b int")
    levels = factor_levels(df, ["a", "b"]).orderBy("column_name", "level_index").collect()
    assert [r.level for r in levels if r.column_name == "b"] == ["1", "2", "10"]
    terms = dummy_terms(df, first_levels(df, ["a", "b"]), categorical=["a", "b"], full_level_column="a")
    names = {r.term for r in terms.collect()}
    assert names == {"a1", "a2", "b2", "b10"}


def test_pairwise_products(spark):
    df = spark.createDataFrame([(2.0, 3.0, 0.0)], "a double, b double, c double")
    vals = df.select(pairwise_values(F.array("a", "b", "c")).alias("v")).first().v
    assert pairwise_names(["a", "b", "c"]) == ["a", "b", "c", "a:b", "a:c", "b:c"]
    assert vals == [2.0, 3.0, 0.0, 6.0, 0.0, 0.0]
    assert len(pairwise_names([f"x{i}" for i in range(37)])) == 703


def test_main_effects_are_computed_once_for_all_products(spark):
    df = spark.createDataFrame([(2.0, 3.0, None), (5.0, 7.0, 11.0)], "a double, b double, c double")
    found = df.select(pairwise_values(F.array(F.sqrt("a") * F.sqrt("a"), "b", "c")).alias("v"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("SQRT(") == 2
    rows = [[None if v is None else round(v, 9) for v in r.v] for r in found.collect()]
    assert rows == [[2, 3, None, 6, None, None], [5, 7, 11, 35, 55, 77]]
