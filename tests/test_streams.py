"""Streaming jobs: the same result as the batch job, and no double counting after a restart."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F
from sondeo.sources.tables import read_table
from sondeo.streaming import streams


def test_household_stream_scores_each_id_once_across_restarts(spark, sf0001, scratch):
    from sondeo.plans.household_delivery import fit_delivery_models

    src = os.path.join(scratch, "score_in")
    os.makedirs(src)
    shutil.copy(os.path.join(sf0001, "households_score.parquet"), os.path.join(src, "households_score.parquet"))
    out = os.path.join(scratch, "score_out")
    models = fit_delivery_models(spark, sf0001, classifier_trees=10, regressor_trees=10)
    streams.score_household_stream(spark, streams.table_stream(spark, src, "households_score"), models, out).awaitTermination()
    first = spark.read.parquet(f"{out}/scores")
    n_ids = spark.read.parquet(f"{sf0001}/households_score.parquet").select("id").distinct().count()
    assert first.count() == n_ids
    batch = models.score(read_table(spark, sf0001, "households_score"))
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    # the same households arrive again in a new file; a restarted query adds nothing
    shutil.copy(os.path.join(sf0001, "households_score.parquet"), os.path.join(src, "households_score_again.parquet"))
    streams.score_household_stream(spark, streams.table_stream(spark, src, "households_score"), models, out).awaitTermination()
    assert spark.read.parquet(f"{out}/scores").count() == n_ids


def test_streams_read_tables_stored_as_folders_of_part_files(spark, scratch):
    from sondeo.sources.tables import POST_SCHEMA, STOPWORD_SCHEMA

    rows = [(str(i), f"author{i % 3}", "pan queso pan") for i in range(12)]
    spark.createDataFrame(rows, POST_SCHEMA).repartition(3).write.parquet(f"{scratch}/in/posts.parquet")
    spark.createDataFrame([("de", "es")], STOPWORD_SCHEMA).write.parquet(f"{scratch}/in/stopwords.parquet")
    counts = {(r["name"], r["word"]): r["n"] for r in streams.post_word_count_stream(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert counts == {(f"author{a}", w): n for a in range(3) for w, n in (("pan", 8), ("queso", 4))}
    # a further part of the same table arrives: only its posts are added
    spark.createDataFrame([("12", "author0", "queso")], POST_SCHEMA).write.mode("append").parquet(f"{scratch}/in/posts.parquet")
    again = {(r["name"], r["word"]): r["n"] for r in streams.post_word_count_stream(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert again == counts | {("author0", "queso"): 5}


def test_households_stored_as_a_folder_of_part_files_are_scored(spark, sf0001, scratch):
    class Constant:
        def score(self, households):
            return households.select("id", F.lit(1).alias("classification_model"), F.lit(0).alias("regression_model"))

    households = read_table(spark, sf0001, "households_score")
    households.repartition(3).write.parquet(f"{scratch}/in/households_score.parquet")
    stream = streams.table_stream(spark, f"{scratch}/in", "households_score")
    streams.score_household_stream(spark, stream, Constant(), f"{scratch}/out").awaitTermination()
    found = spark.read.parquet(f"{scratch}/out/scores")
    assert sorted(r["id"] for r in found.collect()) == sorted(r["id"] for r in households.select("id").distinct().collect())
