"""Confusion counts, classification and regression metrics as grouped aggregates."""

from __future__ import annotations

from math import erfc, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENSITIVITY_WEIGHT = 0.75


def confusion_matrix(scored: DataFrame, group_cols: list[str], truth: str = "pobre",
                     label: str = "label") -> DataFrame:
    """tp, fp, tn, fn per group (class 1 positive); NULL label or truth goes to n_null.

    One aggregate with map-side partial counts, so only one row per group and partition
    is shuffled.
    """
    t, p = F.col(truth), F.col(label)
    valid = t.isNotNull() & p.isNotNull()
    return scored.groupBy(*group_cols).agg(
        F.count_if(valid & (p == 1) & (t == 1)).alias("tp"),
        F.count_if(valid & (p == 1) & (t == 0)).alias("fp"),
        F.count_if(valid & (p == 0) & (t == 0)).alias("tn"),
        F.count_if(valid & (p == 0) & (t == 1)).alias("fn"),
        F.count_if(~valid).alias("n_null"),
    )


def _div(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


def sensitivity(tp="tp", fn="fn"):
    return _div(F.col(tp), F.col(tp) + F.col(fn))


def specificity(tn="tn", fp="fp"):
    return _div(F.col(tn), F.col(tn) + F.col(fp))


def weighted_score(sens, spec, weight: float = SENSITIVITY_WEIGHT):
    return F.lit(weight) * sens + F.lit(1.0 - weight) * spec


def classification_metrics(confusion: DataFrame, keys: list[str], weight: float = SENSITIVITY_WEIGHT) -> DataFrame:
    """Sensitivity, specificity, accuracy, precision, NPV, kappa, balanced accuracy and score.

    Every ratio with a zero denominator is NULL.
    """
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    acc = _div(tp + tn, total)
    pe = _div((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp), total * total)
    sens, spec = sensitivity(), specificity()
    return confusion.select(
        *keys,
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        acc.alias("accuracy"),
        _div(tp, tp + fp).alias("precision"),
        _div(tn, tn + fn).alias("npv"),
        F.try_divide(acc - pe, F.lit(1.0) - pe).alias("kappa"),
        ((sens + spec) / F.lit(2.0)).alias("balanced"),
        weighted_score(sens, spec, weight).alias("score"),
    )


def regression_metrics(scored: DataFrame, group_cols: list[str], truth: str = "log_ingtot",
                       prediction: str = "prediction") -> DataFrame:
    """n, R squared (1 - SSE/SST, NULL when SST = 0) and RMSE per group, NULL pairs left out.

    SST is the population variance times n, which is exactly 0 for a constant outcome.
    """
    y, p = F.col(truth), F.col(prediction)
    valid = scored.where(y.isNotNull() & p.isNotNull() & ~F.isnan(y) & ~F.isnan(p))
    agg = valid.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
    )
    sst = F.col("_sst")
    return agg.select(
        *group_cols,
        F.col("n").cast("long").alias("n"),
        F.when(sst > 0, F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
    )


def binomial_interval(spark, successes: int, trials: int, level: float = 0.95) -> tuple[float | None, float | None]:
    """Exact (Clopper-Pearson) interval of a binomial proportion, from beta quantiles in the JVM."""
    if trials <= 0:
        return None, None
    jvm = spark.sparkContext._jvm
    beta = jvm.org.apache.commons.math3.distribution.BetaDistribution
    tail = (1.0 - level) / 2.0
    lo = 0.0 if successes == 0 else beta(float(successes), float(trials - successes + 1)).inverseCumulativeProbability(tail)
    hi = 1.0 if successes == trials else beta(float(successes + 1), float(trials - successes)).inverseCumulativeProbability(1 - tail)
    return float(lo), float(hi)


def confusion_report(confusion: DataFrame, keys: list[str], weight: float = SENSITIVITY_WEIGHT) -> DataFrame:
    """Counts, sensitivity, specificity, accuracy, kappa, no-information rate, exact 95% accuracy
    interval and weighted score per group.

    The input has one row per group, so the interval is computed on those few rows at the
    driver with the JVM's beta quantiles.
    """
    spark = confusion.sparkSession
    m = classification_metrics(confusion, keys, weight)
    rows = confusion.join(m, keys).collect()
    out = []
    for r in rows:
        total = r["tp"] + r["fp"] + r["tn"] + r["fn"]
        lo, hi = binomial_interval(spark, r["tp"] + r["tn"], total)
        nir = max(r["tp"] + r["fn"], r["tn"] + r["fp"]) / total if total else None
        out.append(tuple(r[k] for k in keys) + (r["tp"], r["fp"], r["tn"], r["fn"], r["sensitivity"], r["specificity"],
                                                 r["accuracy"], r["kappa"], nir, lo, hi, r["score"]))
    key_schema = ", ".join(f"{k} string" for k in keys)
    schema = (f"{key_schema}, tp bigint, fp bigint, tn bigint, fn bigint, sensitivity double, specificity double, "
              "accuracy double, kappa double, no_information_rate double, accuracy_lower double, "
              "accuracy_upper double, score double")
    return spark.createDataFrame(out, schema)


def guessing_tests(confusion: DataFrame, keys: list[str]) -> DataFrame:
    """Confusion counts per group with tests of the labels against guessing.

    ``accuracy_p_value`` is the exact chance to be right as often by always naming the more
    frequent class, ``mcnemar_p_value`` tests whether both kinds of mistake are equally
    frequent. The input has one row per group; its few counts go through the JVM's beta distribution.
    """
    beta = confusion.sparkSession.sparkContext._jvm.org.apache.commons.math3.distribution.BetaDistribution
    out = []
    for r in confusion.select(*keys, "tp", "fp", "tn", "fn").collect():
        tp, fp, tn, fn = r["tp"], r["fp"], r["tn"], r["fn"]
        n, right = tp + fp + tn + fn, tp + tn
        differing = None if fp + fn == 0 else 1.0 if fp == fn else erfc(sqrt((abs(fp - fn) - 1) ** 2 / (fp + fn) / 2))
        if n == 0:
            out.append(tuple(r) + (None,) * 7)
            continue
        guess = max(tp + fn, fp + tn) / n
        by_chance = 1.0 if right == 0 or guess == 1 else beta(float(right), float(n - right + 1)).cumulativeProbability(guess)
        out.append(tuple(r) + (right / n, guess, by_chance, differing, (tp + fn) / n, tp / n, (tp + fp) / n))
    return confusion.sparkSession.createDataFrame(
        out, ", ".join(f"{k} string" for k in keys) + ", tp long, fp long, tn long, fn long, accuracy double, "
        "no_information_rate double, accuracy_p_value double, mcnemar_p_value double, prevalence double, "
        "detection_rate double, detection_prevalence double")


def tuning_curve(candidates: DataFrame, parameter: str, metric: str) -> DataFrame:
    """One row per parameter value: candidates, and mean, minimum and maximum of the metric (NULLs ignored)."""
    return candidates.groupBy(F.col(parameter).cast("double").alias("parameter_value")).agg(
        F.count(F.lit(1)).cast("long").alias("n_candidates"), F.avg(metric).alias("mean_metric"),
        F.min(metric).cast("double").alias("min_metric"), F.max(metric).cast("double").alias("max_metric"))


def weighted_score_evaluator(label: str = "pobre", prediction: str = "prediction", weight: float = SENSITIVITY_WEIGHT):
    """An MLlib evaluator of ``weight * sensitivity + (1 - weight) * specificity`` (larger is better),
    usable with ``CrossValidator`` and ``TrainValidationSplit``; one aggregate per evaluation."""
    from pyspark.ml.evaluation import Evaluator

    class WeightedScoreEvaluator(Evaluator):
        def _evaluate(self, dataset):
            conf = confusion_matrix(dataset.withColumn("_label", F.col(prediction).cast("int")), [], label, "_label")
            r = conf.first()
            sens = r["tp"] / (r["tp"] + r["fn"]) if r["tp"] + r["fn"] else 0.0
            spec = r["tn"] / (r["tn"] + r["fp"]) if r["tn"] + r["fp"] else 0.0
            return weight * sens + (1.0 - weight) * spec

        def isLargerBetter(self):
            return True

    return WeightedScoreEvaluator()
