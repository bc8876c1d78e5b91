"""Household model jobs: linear and penalized income models, binary GLMs, trees, forests, boosting.

Every job starts from the shared modelling tables (prepared, split, standardized and
downsampled households, see ``modelling.py``), fits on Spark and returns a DataFrame.
Parameters default to the settings of the original analysis.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import per_capita_label as capita_label
from ..functions.labels import probability_label as prob_label
from ..models import glm, trees
from ..models.candidates import predict_candidates
from ..models.design import LINEAR_DESIGN, Design, fit_tree_design
from ..models.linear import (INTERCEPT, coefficient_table, elastic_net_path, fit_ols, interpolate_path, path_table)
from ..models.moments import design_moments
from ..operators import metrics
from ..operators.encoding import interaction_vectors, pairwise_names, pairwise_values, main_effect_array
from ..operators.households import RATIO_COLUMNS, SELECTED_INTERACTIONS, TERM_NAMES_37, TERMS_37, with_terms
from ..operators.scaling import apply_standardizer
from ..session import cut_lineage, work_folder
from ..sources.tables import nan_to_null, read_table
from .modelling import ModelTables, model_tables

DEFAULT_LAMBDAS = [round(i * 0.001, 3) for i in range(5001)]  # 0 to 5 by 0.001


def tables(spark: SparkSession, folder: str) -> ModelTables:
    return model_tables(read_table(spark, folder, "households"))


def _linear(df: DataFrame, interactions: bool = False) -> DataFrame:
    return with_terms(df, TERMS_37, SELECTED_INTERACTIONS if interactions else ())


def _linear_names(interactions: bool = False) -> list[str]:
    return TERM_NAMES_37 + ([n for n, _, _ in SELECTED_INTERACTIONS] if interactions else [])


# ----------------------------------------------------------------------------- least squares


def ols_income_fit(spark: SparkSession, folder: str, interactions: bool = False, terms: list[str] | None = None) -> DataFrame:
    """Coefficient table of least squares of log income on the 37 terms (optionally 13 products), or on ``terms`` among them."""
    t = tables(spark, folder)
    names = _linear_names(interactions)
    if unknown := set(terms or ()) - set(names):
        raise ValueError(f"unknown terms: {sorted(unknown)}")
    fit = fit_ols(_linear(t.down, interactions), list(terms or names), "log_ingtot")
    return coefficient_table(spark, fit)


def _path(t: ModelTables, alpha: float, lambdas) -> tuple:
    m = design_moments(_linear(t.down), TERM_NAMES_37, "log_ingtot")
    b0, b = elastic_net_path(m, alpha, lambdas)
    return np.asarray(lambdas, float), b0, b


def elastic_net_income_fit(spark: SparkSession, folder: str, alpha: float = 0.5, lam: float = 0.005) -> DataFrame:
    """One penalized fit of log income, no internal scaling; zero coefficients listed."""
    t = tables(spark, folder)
    _, b0, b = _path(t, alpha, [lam])
    rows = [(INTERCEPT, float(b0[0]))] + [(n, float(v)) for n, v in zip(TERM_NAMES_37, b[0])]
    return spark.createDataFrame(rows, "term string, estimate double").select(
        "term", F.lit(float(alpha)).alias("alpha"), F.lit(float(lam)).alias("lambda"), "estimate")


def regularization_path(spark: SparkSession, folder: str, alpha: float = 1.0, lambdas=None,
                        automatic: bool = False, n_lambda: int = 300) -> DataFrame:
    """(lambda, term, estimate) along a given penalty list or an automatic log-spaced path."""
    from ..models.linear import auto_lambdas

    t = tables(spark, folder)
    m = design_moments(_linear(t.down), TERM_NAMES_37, "log_ingtot")
    lams = auto_lambdas(m, alpha, n_lambda) if automatic else np.asarray(lambdas or DEFAULT_LAMBDAS, float)
    b0, b = elastic_net_path(m, alpha, lams)
    return path_table(spark, TERM_NAMES_37, lams, b0, b)


def path_predict(spark: SparkSession, folder: str, alpha: float = 1.0, lambdas=None, requested=None) -> DataFrame:
    """(id, lambda, prediction) for every test household and requested penalty.

    Requested penalties between path values use linearly interpolated coefficients and are
    clamped to the ends of the path.
    """
    t = tables(spark, folder)
    lams, b0, b = _path(t, alpha, lambdas or DEFAULT_LAMBDAS)
    req = np.asarray(requested if requested is not None else lams, float)
    i0, i = interpolate_path(lams, b0, b, req)
    return predict_candidates(_linear(t.test), "id", TERM_NAMES_37, req, i0, i)


def elastic_net_zero_penalty_predict(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Every prepared household's log income as the penalized income model would predict it without its penalty.

    Whatever the mixing value, that is least squares on the downsampled train rows; ``in_fit`` marks the
    rows fitted on. The confusion report of the labels on all train and test households is written beside.
    """
    t = tables(spark, folder)
    fit = fit_ols(_linear(t.down), TERM_NAMES_37, "log_ingtot")
    rows = _linear(t.train.unionByName(t.test))
    fitted = t.down.select("id", F.lit(True).alias("_down"))
    scored = rows.withColumn("prediction", fit.prediction()).join(fitted, "id", "left")
    scored = scored.select("id", "sample", "pobre", (F.coalesce("_down", F.lit(False)) & F.col("prediction").isNotNull()).alias("in_fit"),
                           "prediction", capita_label(F.col("prediction"), F.col("npersug"), F.col("lp")).alias("label"))
    out = output_folder or work_folder(spark, "zero_penalty")
    scored.write.parquet(f"{out}/predictions.parquet")
    scored = spark.read.parquet(f"{out}/predictions.parquet")
    metrics.confusion_report(metrics.confusion_matrix(scored, ["sample"]), ["sample"]).write.parquet(f"{out}/confusion_report.parquet")
    return scored.drop("pobre")


# ----------------------------------------------------------------------------- labels, metrics


def _ols_scores(t: ModelTables) -> DataFrame:
    """OLS (37 terms) predictions of log income on train and test rows, labelled inclusively."""
    fit = fit_ols(_linear(t.down), TERM_NAMES_37, "log_ingtot")
    pred = fit.prediction()
    rows = [_linear(d).select(F.lit(s).alias("sample"), "id", "pobre", "log_ingtot", "npersug", "lp",
                              pred.alias("prediction")) for s, d in (("train", t.train), ("test", t.test))]
    out = reduce(DataFrame.unionByName, rows)
    return out.withColumn("label", capita_label(F.col("prediction"), F.col("npersug"), F.col("lp"), inclusive=True))


def _logit_fit(t: ModelTables):
    from pyspark.ml.regression import GeneralizedLinearRegression

    data = LINEAR_DESIGN.with_features(t.down, ["id", "pobre"]).withColumn("pobre_d", F.col("pobre").cast("double"))
    est = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="pobre_d", featuresCol="features",
                                      predictionCol="probability", maxIter=50, tol=1e-10)
    return est.fit(data), data


def per_capita_label(spark: SparkSession, folder: str, inclusive: bool = False) -> DataFrame:
    """(id, label) for test households from OLS-predicted log income against the poverty line."""
    s = _ols_scores(tables(spark, folder)).where(F.col("sample") == "test")
    return s.select("id", capita_label(F.col("prediction"), F.col("npersug"), F.col("lp"), inclusive).alias("label"))


def probability_label(spark: SparkSession, folder: str, cutoff: float = 0.5, inclusive: bool = False) -> DataFrame:
    """(id, label) for test households from logit probabilities at a cutoff."""
    t = tables(spark, folder)
    model, _ = _logit_fit(t)
    test = LINEAR_DESIGN.with_features(t.test, ["id"])
    p = model.transform(test)
    scored = t.test.select("id").join(p.select("id", "probability"), "id", "left")
    return scored.select("id", prob_label(F.col("probability"), cutoff, inclusive).alias("label"))


def scored_households(spark: SparkSession, folder: str) -> DataFrame:
    """(model, sample, id, pobre, log_ingtot, prediction, label) of the linear and logit models."""
    t = tables(spark, folder)
    ols = _ols_scores(t).select(F.lit("ols").alias("model"), "sample", "id", "pobre", "log_ingtot", "prediction", "label")
    model, _ = _logit_fit(t)
    parts = []
    for s, d in (("train", t.train), ("test", t.test)):
        p = model.transform(LINEAR_DESIGN.with_features(d, ["id"]))
        parts.append(d.select("id", "pobre").join(p.select("id", "probability"), "id", "left").select(
            F.lit("logit").alias("model"), F.lit(s).alias("sample"), "id", "pobre",
            F.lit(None).cast("double").alias("log_ingtot"), F.col("probability").alias("prediction"),
            prob_label(F.col("probability"), 0.5, inclusive=True).alias("label")))
    return reduce(DataFrame.unionByName, [ols] + parts)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(scored_households(spark, folder), ["model", "sample"])


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_metrics(confusion_matrix(spark, folder), ["model", "sample"])


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """R squared and RMSE of OLS and elastic-net predicted log income on train and test."""
    t = tables(spark, folder)
    ols = _ols_scores(t).select(F.lit("ols").alias("model"), "sample", "id", "log_ingtot", "prediction")
    _, b0, b = _path(t, 0.5, [0.005])
    enet = reduce(DataFrame.unionByName, [
        _linear(d).select(F.lit("elastic_net").alias("model"), F.lit(s).alias("sample"), "id", "log_ingtot",
                          reduce(lambda a, c: a + c, [F.lit(float(v)) * F.col(n) for n, v in zip(TERM_NAMES_37, b[0])],
                                 F.lit(float(b0[0]))).alias("prediction"))
        for s, d in (("train", t.train), ("test", t.test))])
    return metrics.regression_metrics(ols.unionByName(enet), ["model", "sample"])


def logit_poverty_fit(spark: SparkSession, folder: str) -> DataFrame:
    """(id, pobre, probability, label) of the maximum-likelihood logit on the downsampled train rows.

    A household that lacks a predictor keeps its row, without probability and label.
    """
    t = tables(spark, folder)
    model, data = _logit_fit(t)
    p = t.down.select("id", "pobre").join(model.transform(data).select("id", "probability"), "id", "left")
    return p.select("id", "pobre", "probability", prob_label(F.col("probability"), 0.5, inclusive=True).alias("label"))


def logit_poverty_report(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion report of the logit model in sample (downsampled train) and on the holdout."""
    t = tables(spark, folder)
    model, data = _logit_fit(t)
    parts = [model.transform(data).select(F.lit("train").alias("sample"), "pobre", "probability"),
             model.transform(LINEAR_DESIGN.with_features(t.test, ["id", "pobre"])).select(
                 F.lit("test").alias("sample"), "pobre", "probability")]
    scored = reduce(DataFrame.unionByName, parts).withColumn(
        "label", prob_label(F.col("probability"), 0.5, inclusive=True))
    conf = metrics.confusion_matrix(scored, ["sample"])
    return metrics.confusion_report(conf, ["sample"])


# ----------------------------------------------------------------------------- penalized binary models on interactions


def _interaction_data(df: DataFrame, label: str = "pobre") -> DataFrame:
    from ..operators.encoding import complete_terms

    return glm.glm_data(complete_terms(df), pairwise_values(main_effect_array()), label)


def penalized_logit_poverty(spark: SparkSession, folder: str, alpha: float = 0.0, lam: float = 0.05,
                            cutoff: float = 0.2) -> DataFrame:
    """Elastic-net logit on the 703 interaction terms (MLlib, no rescaling); strict cutoff on test."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array
    from ..operators.encoding import complete_terms

    t = tables(spark, folder)
    train = complete_terms(t.down).select(interaction_vectors().alias("features"), F.col("pobre").cast("double").alias("y"))
    est = LogisticRegression(featuresCol="features", labelCol="y", elasticNetParam=alpha, regParam=lam,
                             standardization=False, maxIter=200, tol=1e-8)
    model = est.fit(train)
    test = complete_terms(t.test).select("id", interaction_vectors().alias("features"))
    p = model.transform(test).select("id", vector_to_array("probability")[1].alias("probability"))
    out = t.test.select("id").join(p, "id", "left")
    return out.select("id", "probability", prob_label(F.col("probability"), cutoff).alias("label"))


def penalized_probit_poverty(spark: SparkSession, folder: str, alpha: float = 0.0, lam: float = 0.05,
                             cutoff: float = 0.2) -> DataFrame:
    """Elastic-net probit on the 703 interaction terms by IRLS on distributed moments; strict cutoff."""
    t = tables(spark, folder)
    data = cut_lineage(glm.sized_for_gram(_interaction_data(t.down)))
    names = pairwise_names(TERM_NAMES_37)
    fit = glm.fit_penalized_glm(data, len(names), alpha, lam, link="probit", names=names)
    from ..operators.encoding import complete_terms

    scored = glm.score_glm(complete_terms(t.test), fit, pairwise_values(main_effect_array()), ["id"])
    out = t.test.select("id").join(scored, "id", "left")
    return out.select("id", "probability", prob_label(F.col("probability"), cutoff).alias("label"))


# ----------------------------------------------------------------------------- trees and ensembles


def tree_inputs(t: ModelTables) -> tuple[Design, DataFrame, DataFrame, DataFrame]:
    """Design fitted on the prepared rows; (downsampled train, full train, test) with features."""
    design = fit_tree_design(t.split)
    keep = ["id", "pobre", "log_ingtot", "npersug", "lp"]
    return (design, design.with_features(t.down, keep), design.with_features(t.train, keep),
            design.with_features(t.test, keep))


def _with_all_test(t: ModelTables, scored: DataFrame, cols: list[str]) -> DataFrame:
    """Every test household, NULL where a predictor was missing."""
    return t.test.select("id").join(scored.select("id", *cols), "id", "left")


def tree_classifier_poverty(spark: SparkSession, folder: str, depth: int = 30, min_n: int = 20,
                            cost_complexity: float = 0.01) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    t = tables(spark, folder)
    _, down, _, test = tree_inputs(t)
    model = trees.fit_tree(down.withColumn("pobre", F.col("pobre").cast("double")), trees.TreeParams(depth, min_n, cost_complexity), "pobre")
    p = model.transform(test).select("id", vector_to_array("probability")[1].alias("probability"),
                                     F.col("prediction").cast("int").alias("label"))
    return _with_all_test(t, p, ["probability", "label"])


def tree_regressor_income(spark: SparkSession, folder: str, depth: int = 30, min_n: int = 20,
                          cost_complexity: float = 0.01) -> DataFrame:
    t = tables(spark, folder)
    _, down, _, test = tree_inputs(t)
    model = trees.fit_tree(down, trees.TreeParams(depth, min_n, cost_complexity), "log_ingtot", regression=True)
    p = model.transform(test).withColumn("label", capita_label(F.col("prediction"), F.col("npersug"), F.col("lp")))
    return _with_all_test(t, p, ["prediction", "label"])


def tree_segments(spark: SparkSession, folder: str, depth: int = 30, min_n: int = 20,
                  cost_complexity: float = 0.01) -> DataFrame:
    t = tables(spark, folder)
    design, down, _, _ = tree_inputs(t)
    train = down.withColumn("pobre", F.col("pobre").cast("double"))
    model = trees.fit_tree(train, trees.TreeParams(depth, min_n, cost_complexity), "pobre")
    return trees.tree_segments(model, design.names, train)


def _forest_regressor(num_trees=500, mtry=1, depth=10, fraction=0.8, seed=2023):
    from pyspark.ml.regression import RandomForestRegressor

    return RandomForestRegressor(labelCol="log_ingtot", featuresCol="features", numTrees=num_trees,
                                 featureSubsetStrategy=str(mtry), maxDepth=depth, subsamplingRate=fraction,
                                 bootstrap=True, seed=seed)


def fit_forest_regressor(train: DataFrame, num_trees=500, mtry=1, depth=10, fraction=0.8, seed=2023):
    return _forest_regressor(num_trees, mtry, depth, fraction, seed).fit(trees.sized_for_forest(train, num_trees))


def _forest_classifier(num_trees=200, mtry=3, depth=10, fraction=1.0, seed=2023):
    from pyspark.ml.classification import RandomForestClassifier

    # Every level starts from the nodes that rows have reached, instead of sending them down from the root again.
    return RandomForestClassifier(labelCol="pobre", featuresCol="features", numTrees=num_trees,
                                  featureSubsetStrategy=str(mtry), maxDepth=depth, subsamplingRate=fraction,
                                  bootstrap=True, seed=seed, cacheNodeIds=True, checkpointInterval=-1)


def forest_regressor_income(spark: SparkSession, folder: str, num_trees: int = 500, mtry: int = 1, depth: int = 10,
                            fraction: float = 0.8, seed: int = 2023) -> DataFrame:
    t = tables(spark, folder)
    _, _, train, test = tree_inputs(t)
    model = fit_forest_regressor(train, num_trees, mtry, depth, fraction, seed)
    p = model.transform(test).withColumn("label", capita_label(F.col("prediction"), F.col("npersug"), F.col("lp")))
    return _with_all_test(t, p, ["prediction", "label"])


def fit_forest_classifier(down: DataFrame, num_trees=200, mtry=3, depth=10, fraction=1.0, seed=2023):
    return _forest_classifier(num_trees, mtry, depth, fraction, seed).fit(
        trees.sized_for_forest(down.withColumn("pobre", F.col("pobre").cast("double")), num_trees))


def forest_classifier_poverty(spark: SparkSession, folder: str, num_trees: int = 200, mtry: int = 3, depth: int = 10,
                              fraction: float = 1.0, seed: int = 2023) -> DataFrame:
    t = tables(spark, folder)
    _, down, _, test = tree_inputs(t)
    model = fit_forest_classifier(down, num_trees, mtry, depth, fraction, seed)
    p = trees.vote_share(model, test).withColumn("label", prob_label(F.col("probability"), 0.5, inclusive=True))
    return _with_all_test(t, p, ["probability", "label"])


def adaboost_poverty(spark: SparkSession, folder: str, rounds: int = 20, depth: int = 3) -> DataFrame:
    t = tables(spark, folder)
    _, down, _, test = tree_inputs(t)
    model = trees.fit_adaboost(down, rounds, depth)
    p = model.score(test).withColumn("label", (F.col("score") > F.lit(0.5)).cast("int"))
    return _with_all_test(t, p, ["score", "label"])


def gradient_boosting_poverty(spark: SparkSession, folder: str, rounds: int = 50, depth: int = 3,
                              learning_rate: float = 0.1, row_fraction: float = 0.8, col_fraction: float = 0.8,
                              seed: int = 2023) -> DataFrame:
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import vector_to_array

    if learning_rate <= 0:
        raise ValueError("learning rate must be positive")
    t = tables(spark, folder)
    _, down, _, test = tree_inputs(t)
    est = GBTClassifier(labelCol="pobre", featuresCol="features", maxIter=rounds, maxDepth=depth, stepSize=learning_rate,
                        subsamplingRate=row_fraction, featureSubsetStrategy=str(col_fraction), seed=seed)
    model = est.fit(down.withColumn("pobre", F.col("pobre").cast("double")))
    p = model.transform(test).select("id", vector_to_array("probability")[1].alias("probability"))
    p = p.withColumn("label", prob_label(F.col("probability"), 0.5, inclusive=True))
    return _with_all_test(t, p, ["probability", "label"])


def feature_importance(spark: SparkSession, folder: str, model: str = "forest") -> DataFrame:
    """Importance of the predictors of a fitted 'tree', 'forest', 'boosting' or linear ('ols') model."""
    if model not in ("tree", "forest", "boosting", "ols"):
        raise ValueError(f"unknown model: {model}")
    t = tables(spark, folder)
    if model == "ols":
        fit = fit_ols(_linear(t.down), TERM_NAMES_37, "log_ingtot")
        vals = [abs(v) if np.isfinite(v) else 0.0 for v in fit.coef]
        return trees.importance_table(spark, TERM_NAMES_37, vals)
    design, down, _, _ = tree_inputs(t)
    if model == "boosting":
        from pyspark.ml.classification import GBTClassifier

        fitted = GBTClassifier(labelCol="pobre", featuresCol="features", maxIter=50, maxDepth=3, seed=2023).fit(
            down.withColumn("pobre", F.col("pobre").cast("double")))
    elif model == "tree":
        fitted = trees.fit_tree(down.withColumn("pobre", F.col("pobre").cast("double")), trees.TreeParams(), "pobre")
    else:
        fitted = fit_forest_classifier(down)
    return trees.importance_table(spark, design.names, fitted.featureImportances.toArray())


# ----------------------------------------------------------------------------- scoring new households


def prepare_for_scoring(df: DataFrame, stats: dict) -> DataFrame:
    """Score rows prepared like training rows: NaN is missing, ratios filled with 0, training scaling applied."""
    df = nan_to_null(df)
    filled = df.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in RATIO_COLUMNS})
    return apply_standardizer(filled, stats)


FINAL_PREDICTORS = ["prop_cotiza", "valor_arriendo", "ppc", "prop_ocupados_pet", "npersug"]


def fit_final_classifier(t: ModelTables):
    """The forest classifier of poverty on five predictors: a function that adds ``probability`` and ``label`` to
    prepared rows, NULL where a predictor is missing."""
    from pyspark.ml.functions import array_to_vector

    design = Design([(c, c, None) for c in FINAL_PREDICTORS])
    model = fit_forest_classifier(design.with_features(t.down, ["pobre"]))

    def scored(prepared: DataFrame) -> DataFrame:
        # Every row goes through in one pass; a missing predictor counts as 0 until the result is dropped.
        filled = array_to_vector(F.array(*(F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in FINAL_PREDICTORS)))
        voted = trees.vote_share(model, prepared.withColumn("features", filled), "_share")
        share = F.when(design.complete(), F.col("_share"))
        return voted.withColumns({"probability": share, "label": prob_label(share, 0.5, inclusive=True)}).drop("features", "_share")

    return scored


def household_poverty_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Every unlabelled household's probability of being poor: the share of 200 trees that say so."""
    t = tables(spark, folder)
    score = prepare_for_scoring(read_table(spark, folder, "households_score"), t.stats)
    return fit_final_classifier(t)(score).select("id", "probability", "label")


def household_batch_predict(spark: SparkSession, folder: str, model: str = "income") -> DataFrame:
    """(id, prediction) for every household of households_score: log income by least squares
    (``model="income"``) or the probability of being poor by the logit model (``"poverty"``)."""
    if model not in ("income", "poverty"):
        raise ValueError(f"unknown model: {model}")
    t = tables(spark, folder)
    if model == "poverty":
        logit, _ = _logit_fit(t)
        score = prepare_for_scoring(read_table(spark, folder, "households_score"), t.stats)
        p = logit.transform(LINEAR_DESIGN.with_features(score, ["id"]))
        return score.select("id").join(p.select("id", F.col("probability").alias("prediction")), "id", "left")
    fit = fit_ols(_linear(t.down), TERM_NAMES_37, "log_ingtot")
    score = prepare_for_scoring(read_table(spark, folder, "households_score"), t.stats)
    return _linear(score).select("id", fit.prediction().alias("prediction"))
