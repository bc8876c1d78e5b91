"""Delivery jobs: the written modelling tables, the filled submission template and a model leaderboard.

Every write goes to a new folder under the shared checkpoint location (or a path the
caller gives, which must not exist yet); nothing is overwritten, and a rerun on the same
input writes the same rows to its own new folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import per_capita_label as capita_label
from ..functions.labels import probability_label as prob_label
from ..models import trees
from ..models.design import LINEAR_DESIGN
from ..models.linear import elastic_net_path, fit_ols
from ..models.moments import design_moments
from ..operators import metrics
from ..operators.encoding import factor_levels
from ..operators.households import SCALED_COLUMNS, TERM_NAMES_37
from ..sources.tables import read_table, write_csv_table
from ..session import cut_lineage, work_folder
from .household_models import (_linear, _logit_fit, fit_forest_classifier, fit_forest_regressor, prepare_for_scoring,
                               tables, tree_inputs)


def household_prepare_export(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Write the standardized train, test and downsampled train tables plus the fitted levels and
    scaling statistics; return (id, sample, in_downsample, pobre, log_ingtot) per prepared household."""
    out = output_folder or work_folder(spark, "modelling_tables")
    t = tables(spark, folder)
    t.train.write.parquet(f"{out}/train.parquet")
    t.test.write.parquet(f"{out}/test.parquet")
    t.down.write.parquet(f"{out}/train_downsampled.parquet")
    factor_levels(t.split).write.parquet(f"{out}/levels.parquet")
    stats = [(c, t.stats[c][0], t.stats[c][1]) for c in SCALED_COLUMNS]
    spark.createDataFrame(stats, "column_name string, mean double, sd double").write.parquet(
        f"{out}/scaling.parquet")
    down_ids = spark.read.parquet(f"{out}/train_downsampled.parquet").select("id", F.lit(True).alias("_d"))
    rows = spark.read.parquet(f"{out}/train.parquet").unionByName(spark.read.parquet(f"{out}/test.parquet"))
    return rows.join(down_ids, "id", "left").select(
        "id", "sample", F.coalesce("_d", F.lit(False)).alias("in_downsample"), "pobre", "log_ingtot")


class DeliveryModels:
    """The fitted classifier and income regressor with the training preparation they need."""

    def __init__(self, design, classifier, regressor, stats):
        self.design, self.classifier, self.regressor, self.stats = design, classifier, regressor, stats

    def score(self, households: DataFrame) -> DataFrame:
        """(id, classification_model, regression_model) for rows with usable predictors.

        Only column expressions and model transforms: works on batch and streaming frames.
        """
        from pyspark.ml.functions import array_to_vector

        prepared = prepare_for_scoring(households, self.stats)
        # Every row is scored in the same pass; a row with a missing predictor gets a
        # placeholder vector and NULL labels.
        zeros = array_to_vector(F.array(*[F.lit(0.0)] * len(self.design.terms)))
        feats = prepared.select("id", "npersug", "lp", self.design.complete().alias("_ok"),
                                F.when(self.design.complete(), self.design.vector()).otherwise(zeros).alias("features"))
        voted = trees.vote_share(self.classifier, feats).withColumn(
            "classification_model", F.when(F.col("_ok"), prob_label(F.col("probability"), 0.5, inclusive=True)))
        scored = self.regressor.transform(voted).withColumn(
            "regression_model", F.when(F.col("_ok"), capita_label(F.col("prediction"), F.col("npersug"), F.col("lp"))))
        return scored.select("id", "classification_model", "regression_model")


def fit_delivery_models(spark: SparkSession, folder: str, classifier_trees: int = 200,
                        regressor_trees: int = 500) -> DeliveryModels:
    """Forest classifier on the downsampled rows and forest regressor on all train rows."""
    t = tables(spark, folder)
    design, down, train, _ = tree_inputs(t)
    classifier = fit_forest_classifier(down, num_trees=classifier_trees)
    regressor = fit_forest_regressor(train, num_trees=regressor_trees)
    return DeliveryModels(design, classifier, regressor, t.stats)


def household_submission(spark: SparkSession, folder: str, output_path: str | None = None,
                         classifier_trees: int = 200, regressor_trees: int = 500) -> DataFrame:
    """Fill the delivery template: forest classifier label and forest-regressor per-capita label.

    The score rows get the training preparation (levels, ratio fill, scaling); nothing is
    refitted on them. Template ids without a usable score row get NULL in both columns.
    The filled template is written as CSV with a header.
    """
    models = fit_delivery_models(spark, folder, classifier_trees, regressor_trees)
    scored = models.score(read_table(spark, folder, "households_score"))
    template = read_table(spark, folder, "submission_template").select("id")
    filled = cut_lineage(template.join(scored.select("id", "classification_model", "regression_model"), "id", "left"))
    out = output_path or work_folder(spark, "submission") + "/submission.csv"
    write_csv_table(filled, out)
    return filled


def _holdout_rows(t, name: str, scored: DataFrame) -> DataFrame:
    return t.test.select("id", "pobre").join(scored.select("id", "label"), "id", "left").select(
        F.lit(name).alias("model"), "id", "pobre", "label")


def poverty_model_leaderboard(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Every model family scored on the same holdout by weighted score, ranked; the best family's
    test predictions are written out."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import vector_to_array

    t = tables(spark, folder)
    parts = []
    ols = fit_ols(_linear(t.down), TERM_NAMES_37, "log_ingtot")
    parts.append(_holdout_rows(t, "ols", _linear(t.test).select(
        "id", capita_label(ols.prediction(), F.col("npersug"), F.col("lp"), inclusive=True).alias("label"))))
    m = design_moments(_linear(t.down), TERM_NAMES_37, "log_ingtot")
    b0, b = elastic_net_path(m, 0.5, [0.005])
    enet = reduce(lambda a, c: a + c, [F.lit(float(v)) * F.col(n) for n, v in zip(TERM_NAMES_37, b[0])], F.lit(float(b0[0])))
    parts.append(_holdout_rows(t, "elastic_net", _linear(t.test).select(
        "id", capita_label(enet, F.col("npersug"), F.col("lp")).alias("label"))))
    logit, _ = _logit_fit(t)
    parts.append(_holdout_rows(t, "logit", logit.transform(LINEAR_DESIGN.with_features(t.test, ["id"])).select(
        "id", prob_label(F.col("probability"), 0.5, inclusive=True).alias("label"))))
    _, down, train, test = tree_inputs(t)
    down_d = down.withColumn("pobre", F.col("pobre").cast("double"))
    tree = trees.fit_tree(down_d, trees.TreeParams(), "pobre")
    parts.append(_holdout_rows(t, "tree", tree.transform(test).select("id", F.col("prediction").cast("int").alias("label"))))
    forest = fit_forest_classifier(down, num_trees=100)
    parts.append(_holdout_rows(t, "forest", forest.transform(test).select(
        "id", prob_label(vector_to_array("probability")[1], 0.5, inclusive=True).alias("label"))))
    gbt = GBTClassifier(labelCol="pobre", featuresCol="features", maxIter=30, maxDepth=3, seed=2023).fit(down_d)
    parts.append(_holdout_rows(t, "boosting", gbt.transform(test).select(
        "id", prob_label(vector_to_array("probability")[1], 0.5, inclusive=True).alias("label"))))
    ada = trees.fit_adaboost(down, rounds=10, depth=3)
    parts.append(_holdout_rows(t, "adaboost", ada.score(test).select(
        "id", (F.col("score") > F.lit(0.5)).cast("int").alias("label"))))
    reg = fit_forest_regressor(train, num_trees=100)
    parts.append(_holdout_rows(t, "forest_regressor", reg.transform(test).select(
        "id", capita_label(F.col("prediction"), F.col("npersug"), F.col("lp")).alias("label"))))
    rows = reduce(DataFrame.unionByName, parts)
    out = output_folder or work_folder(spark, "leaderboard")
    rows.write.partitionBy("model").parquet(f"{out}/test_predictions.parquet")
    rows = spark.read.parquet(f"{out}/test_predictions.parquet")
    conf = metrics.confusion_matrix(rows, ["model"])
    board = metrics.classification_metrics(conf, ["model"]).join(conf, "model")
    from pyspark.sql import Window

    ranked = board.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc_nulls_last(), "model")).cast("int"))
    ranked = ranked.select("rank", "model", "tp", "fp", "tn", "fn", "sensitivity", "specificity", "accuracy", "score")
    best = ranked.where(F.col("rank") == 1).select("model")
    rows.join(best, "model", "left_semi").write.parquet(f"{out}/best_predictions.parquet")
    return ranked
