"""Reports around household models: a check of the rows to score, and labels tested against guessing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import probability_label
from ..models import glm
from ..models.design import PREDICTOR_CATEGORICALS
from ..operators import metrics
from ..operators.encoding import complete_terms, factor_levels, main_effect_array, pairwise_names, pairwise_values
from ..operators.households import SCALED_COLUMNS, TERM_NAMES_37, prepare_households
from ..session import cut_lineage
from ..sources.tables import nan_to_null, read_table
from .holdout import poverty_ols_holdout
from .household_models import fit_final_classifier, tables
from .household_search import threshold_search


def confusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Is the least-squares income model better at finding poor households than guessing?"""
    return metrics.guessing_tests(poverty_ols_holdout(spark, folder), ["sample"])


def probit_refit_report(spark: SparkSession, folder: str, **search) -> DataFrame:
    """How well does the best model of the probit cutoff search find poor households, refitted as a logit?

    ``search`` may narrow the search's grid (``alphas``, ``lambdas``, ``cutoffs``). Households without a
    probability, because a predictor is missing, are counted apart.
    """
    t = tables(spark, folder)
    best = threshold_search(t, **search).where("best").select("alpha", "lambda", "cutoff").first()
    x, names = pairwise_values(main_effect_array()), pairwise_names(TERM_NAMES_37)
    data = cut_lineage(glm.sized_for_gram(glm.glm_data(complete_terms(t.down), x)))
    fit = glm.fit_penalized_glm(data, len(names), best["alpha"], best["lambda"], link="logit", names=names)
    rows = t.train.unionByName(t.test)
    found = glm.score_glm(complete_terms(rows), fit, x, ["id"])
    scored = rows.select("id", "sample", "pobre").join(found, "id", "left").withColumn(
        "label", probability_label(F.col("probability"), best["cutoff"]))
    sens, spec = metrics.sensitivity(), metrics.specificity()
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn") + F.col("n_null")
    return metrics.confusion_matrix(scored, ["sample"]).select(
        "sample", *(F.lit(best[c]).alias(c) for c in ("alpha", "lambda", "cutoff")), n.alias("n"), "n_null", "tp", "fp", "tn", "fn",
        sens.alias("sensitivity"), spec.alias("specificity"), metrics.weighted_score(sens, spec).alias("score"))


def poverty_error_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Whom does the final classifier miss? Its errors on the test households by area, urban or rural class, and sex of the head."""
    t = tables(spark, folder)
    groupings = [F.struct(F.lit(c).alias("grouping"), F.col(c).cast("string").alias("level")) for c in ("dominio", "clase", "jefe_mujer")]
    scored = fit_final_classifier(t)(t.test).select("pobre", "label", F.inline(F.array(*groupings)))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return metrics.confusion_matrix(scored, ["grouping", "level"]).select(
        "grouping", "level", (tp + fp + tn + fn + F.col("n_null")).alias("n"), "n_null", "tp", "fp", "tn", "fn",
        F.try_divide(fn.cast("double"), (tp + fn).cast("double")).alias("missed_share"),
        F.try_divide(fp.cast("double"), (fp + tn).cast("double")).alias("false_alarm_share"))


def household_score_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For every predictor: households to score with a missing value, or one the labelled households never had.

    A category counts as unseen when no prepared household has it, a number when it lies outside
    their range. Values are counted before they meet the known ones, so the join is as
    small as the number of different values.
    """
    known = prepare_households(read_table(spark, folder, "households"))
    score = nan_to_null(read_table(spark, folder, "households_score"))
    codes = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in PREDICTOR_CATEGORICALS]
    counts = score.select(F.inline(F.array(*codes))).groupBy("column_name", "level").agg(F.count("*").alias("times"))
    levels = factor_levels(known, PREDICTOR_CATEGORICALS).select("column_name", "level", F.lit(True).alias("seen"))
    times = F.col("times")
    found = counts.join(levels, ["column_name", "level"], "left").groupBy("column_name").agg(
        F.sum(times).alias("n"), F.sum(F.when(F.col("level").isNull(), times)).alias("n_missing"),
        F.sum(F.when(F.col("level").isNotNull() & F.col("seen").isNull(), times)).alias("n_unseen"))
    columns = spark.createDataFrame([(c,) for c in PREDICTOR_CATEGORICALS], "column_name string")
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    categorical = columns.join(found, "column_name", "left").select(
        "column_name", F.lit("categorical").alias("kind"), none("n"), none("n_missing"), none("n_unseen"))

    ends = known.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in SCALED_COLUMNS for f in (F.min, F.max)]).first()

    def outside(c: str):
        low, high = ends[f"min_{c}"], ends[f"max_{c}"]
        return F.col(c).isNotNull() if low is None else (F.col(c) < low) | (F.col(c) > high)

    summed = score.agg(*[F.struct(F.lit(c).alias("column_name"), F.lit("numeric").alias("kind"), F.count("*").alias("n"),
                                  F.count_if(F.col(c).isNull()).alias("n_missing"), F.count_if(outside(c)).alias("n_unseen"))
                         .alias(c) for c in SCALED_COLUMNS])
    return categorical.unionByName(summed.select(F.inline(F.array(*SCALED_COLUMNS))))
