"""How well does least-squares predicted income identify poor households on a holdout?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import per_capita_label
from ..models.linear import fit_ols
from ..operators.metrics import confusion_matrix, sensitivity, specificity, weighted_score
from .modelling import ModelTables, model_tables

OLS_HOLDOUT_TERMS = ["prop_cotiza", "valor_arriendo", "npersug"]


def ols_holdout(households: DataFrame, terms: list[str] = OLS_HOLDOUT_TERMS,
                tables: ModelTables | None = None) -> DataFrame:
    """Fit OLS of log income on the downsampled train rows and score train and test.

    A household is labelled poor when exp(prediction)/npersug <= lp. Train metrics use
    the full train rows; rows with a missing used value get no label and are not counted.
    """
    t = tables or model_tables(households)
    fit = fit_ols(t.down, terms, "log_ingtot")
    pred = fit.prediction()
    scored = [
        t.train.select(F.lit("train").alias("sample"), "pobre", pred.alias("prediction"), "npersug", "lp"),
        t.test.select(F.lit("test").alias("sample"), "pobre", pred.alias("prediction"), "npersug", "lp"),
    ]
    rows = reduce(DataFrame.unionByName, scored)
    rows = rows.withColumn("label", per_capita_label(F.col("prediction"), F.col("npersug"), F.col("lp"), inclusive=True))
    conf = confusion_matrix(rows, ["sample"])
    sens, spec = sensitivity(), specificity()
    return conf.select(
        "sample",
        (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("long").alias("n"),
        "tp", "fp", "tn", "fn",
        sens.alias("sensitivity"), spec.alias("specificity"),
        weighted_score(sens, spec).alias("score"),
    )


def poverty_ols_holdout(spark, folder: str, terms: list[str] = OLS_HOLDOUT_TERMS):
    """Holdout confusion counts and weighted score of the least-squares income model."""
    from ..sources.tables import read_table

    return ols_holdout(read_table(spark, folder, "households"), terms)


def _linear_holdout(t: ModelTables, terms, interactions, intercept: float, coefs, inclusive: bool) -> DataFrame:
    """Confusion counts and weighted score of a fixed linear income model on train and test."""
    from ..operators.households import TERMS_37, with_terms

    pred = reduce(lambda a, c: a + c, [F.lit(float(b)) * F.col(n) for n, b in zip(terms, coefs)], F.lit(float(intercept)))
    parts = [with_terms(d, TERMS_37, interactions).select(F.lit(s).alias("sample"), "pobre", pred.alias("prediction"),
                                                          "npersug", "lp")
             for s, d in (("train", t.train), ("test", t.test))]
    rows = reduce(DataFrame.unionByName, parts).withColumn(
        "label", per_capita_label(F.col("prediction"), F.col("npersug"), F.col("lp"), inclusive=inclusive))
    conf = confusion_matrix(rows, ["sample"])
    sens, spec = sensitivity(), specificity()
    return conf.select("sample", (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).cast("long").alias("n"),
                       "tp", "fp", "tn", "fn", sens.alias("sensitivity"), spec.alias("specificity"),
                       weighted_score(sens, spec).alias("score"))


def ols_interactions_holdout(spark, folder: str) -> DataFrame:
    """Least squares of log income on the 37 terms plus the 13 female-head products, fitted on the
    downsampled train rows; confusion counts and weighted score on train and test (inclusive rule)."""
    from ..operators.households import SELECTED_INTERACTIONS, TERM_NAMES_37, TERMS_37, with_terms
    from ..sources.tables import read_table

    t = model_tables(read_table(spark, folder, "households"))
    names = TERM_NAMES_37 + [n for n, _, _ in SELECTED_INTERACTIONS]
    fit = fit_ols(with_terms(t.down, TERMS_37, SELECTED_INTERACTIONS), names, "log_ingtot")
    coefs = [0.0 if not (b == b) else b for b in fit.coef]  # aliased terms contribute nothing
    return _linear_holdout(t, names, SELECTED_INTERACTIONS, fit.intercept, coefs, inclusive=True)


def tuned_elastic_net_holdout(spark, folder: str) -> DataFrame:
    """The best candidate of the elastic-net search refitted on the downsampled train rows and
    evaluated on train and test with the strict per-capita rule."""
    from ..models.linear import elastic_net_path
    from ..models.moments import design_moments
    from ..operators.households import TERM_NAMES_37, TERMS_37, with_terms
    from ..sources.tables import read_table
    from .household_search import elastic_net_search

    best = elastic_net_search(spark, folder).where("best").select("alpha", "lambda").first()
    t = model_tables(read_table(spark, folder, "households"))
    m = design_moments(with_terms(t.down, TERMS_37), TERM_NAMES_37, "log_ingtot")
    b0, b = elastic_net_path(m, best["alpha"], [best["lambda"]])
    out = _linear_holdout(t, TERM_NAMES_37, (), b0[0], b[0], inclusive=False)
    return out.select(F.lit(best["alpha"]).alias("alpha"), F.lit(best["lambda"]).alias("lambda"), *out.columns)
