"""Ingest round trips and the filled delivery template."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sondeo.plans import household_delivery, household_tables, post_jobs
from sondeo.sources.ingest import ingest_posts


def test_household_ingest_round_trip(spark, sf0001, scratch):
    out = household_tables.household_ingest(spark, sf0001, os.path.join(scratch, "h.parquet"))
    raw = spark.read.parquet(f"{sf0001}/households.parquet")
    assert out.count() == raw.select("id").distinct().count()
    assert out.columns == raw.columns
    doubles = [f.name for f in out.schema.fields if f.dataType.simpleString() == "double"]
    assert out.where(" OR ".join(f"isnan({c})" for c in doubles)).count() == 0
    first = sorted(map(tuple, out.collect()), key=str)
    again = household_tables.household_ingest(spark, sf0001, os.path.join(scratch, "h2.parquet"))
    assert sorted(map(tuple, again.collect()), key=str) == first


def test_posts_ingest_keeps_text_exactly(spark, sf0001, scratch):
    out = post_jobs.posts_ingest(spark, sf0001, os.path.join(scratch, "p.parquet"))
    raw = spark.read.parquet(f"{sf0001}/posts.parquet").distinct()
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)


def test_posts_csv_with_line_breaks_in_quotes(spark, scratch):
    path = os.path.join(scratch, "posts.csv")
    # made-up posts for the test: one with a line break and a tab inside its quoted text, one repeated
    with open(path, "w", encoding="utf-8") as f:
        f.write('id,name,text\n"a1","ana","hola\nmundo\tadiós"\n"a2","beto","¿qué?"\n"a2","beto","¿qué?"\n')
    out = ingest_posts(spark, path, os.path.join(scratch, "posts.parquet"), fmt="csv")
    rows = {r.id: r for r in out.collect()}
    assert set(rows) == {"a1", "a2"}
    assert rows["a1"].text == "hola\nmundo\tadiós"


def test_submission_fills_every_template_id(spark, sf0001, scratch):
    out = household_delivery.household_submission(spark, sf0001, os.path.join(scratch, "sub.csv"),
                                                   classifier_trees=20, regressor_trees=20)
    template = spark.read.parquet(f"{sf0001}/submission_template.parquet")
    score_ids = spark.read.parquet(f"{sf0001}/households_score.parquet").select("id")
    assert out.count() == template.count()
    stale = out.join(score_ids, "id", "left_anti")
    assert stale.where(F.col("classification_model").isNotNull() | F.col("regression_model").isNotNull()).count() == 0
    written = spark.read.option("header", True).csv(os.path.join(scratch, "sub.csv"))
    assert written.count() == template.count()
