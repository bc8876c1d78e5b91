"""Tuning searches over household models: penalty paths, cutoffs, cross-validation and forest grids.

Linear searches fit every candidate from one distributed moment pass (a p x p summary)
and score all candidates against the validation rows in one more pass, in which each
task aggregates its rows per candidate before anything is shuffled. Tree and forest
searches fit with MLlib on cached training rows, several fits at a time.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import per_capita_label as capita_label
from ..models import glm, trees
from ..models.candidates import score_candidates
from ..models.linear import auto_lambdas, elastic_net_path
from ..models.moments import Moments, array_moments, complete_rows, design_moments
from ..operators import metrics
from ..operators.encoding import complete_terms, main_effect_array, pairwise_names, pairwise_values
from ..operators.households import PREDICTOR_SETS, TERM_NAMES_37, with_terms
from ..operators.sampling import stratified_folds
from ..session import cut_lineage, ship_package, work_folder
from .household_models import DEFAULT_LAMBDAS, _linear, tables, tree_inputs
from .household_tables import quartile_of
from .modelling import ModelTables

ALPHAS_EN = [round(0.05 * i, 2) for i in range(21)]
ALPHAS_PROBIT = [round(0.1 * i, 1) for i in range(11)]
LAMBDAS_PROBIT = [round(0.1 * i, 1) for i in range(11)]
CUTOFFS = [round(0.1 + 0.05 * i, 2) for i in range(9)]
FIT_THREADS = 8
# Searches only need each candidate's labels on the validation rows: a looser solver
# tolerance (scaled coefficient change) than the reported single fits and paths.
SEARCH_TOL = 1e-6
SEARCH_SWEEPS = 1000


def _candidate_table(spark: SparkSession, meta: list[tuple], schema: str) -> DataFrame:
    """Candidate settings as a small table keyed by ``cand`` (grid order)."""
    return spark.createDataFrame([(i,) + tuple(m) for i, m in enumerate(meta)], f"cand long, {schema}")


def _with_rates(scores: DataFrame) -> DataFrame:
    sens, spec = metrics.sensitivity(), metrics.specificity()
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return scores.withColumns({
        "sensitivity": sens, "specificity": spec, "score": metrics.weighted_score(sens, spec),
        "r2": F.when(sst > 1e-12 * F.col("syy"),  # below that, only rounding is left
                      F.lit(1.0) - F.col("sse") / sst), "rmse": F.sqrt(F.col("sse") / F.col("n")),
    })


def _flag_first_best(df: DataFrame, metric: str, order_cols, out: str = "best") -> DataFrame:
    """True on the first candidate (by ``order_cols``) among those with the highest metric.

    The candidate table is model-sized (one row per setting), so one window suffices.
    """
    w = Window.orderBy(F.col(metric).desc_nulls_last(), *order_cols)
    return df.withColumn(out, F.row_number().over(w) == 1)


# ----------------------------------------------------------------------------- linear penalty searches


def elastic_net_search(spark: SparkSession, folder: str, alphas=ALPHAS_EN, n_lambda: int = 300,
                       validation: DataFrame | None = None) -> DataFrame:
    """21 mixing values x each one's automatic 300-penalty path, scored by weighted score on validation.

    The best candidate is refitted on the downsampled train rows and its coefficients are
    written to the work folder.
    """
    t = tables(spark, folder)
    m = design_moments(_linear(t.down), TERM_NAMES_37, "log_ingtot")
    meta, b0s, bs = [], [], []
    for a in alphas:
        lams = auto_lambdas(m, a, n_lambda)
        b0, b = elastic_net_path(m, a, lams, tol=SEARCH_TOL, max_sweeps=SEARCH_SWEEPS)
        meta += [(float(a), float(lam)) for lam in lams]
        b0s.append(b0)
        bs.append(b)
    valid = _linear(validation if validation is not None else t.test)
    scores = score_candidates(valid, TERM_NAMES_37, np.concatenate(b0s), np.vstack(bs))
    cands = _candidate_table(spark, meta, "alpha double, lambda double")
    out = _with_rates(scores.join(cands, "cand"))
    out = _flag_first_best(out, "score", ["cand"])
    out = cut_lineage(out)
    best = out.where("best").select("alpha", "lambda").first()
    if best is not None:
        b0, b = elastic_net_path(m, best["alpha"], [best["lambda"]])
        rows = [("(Intercept)", float(b0[0]))] + [(n, float(v)) for n, v in zip(TERM_NAMES_37, b[0])]
        refit = spark.createDataFrame(rows, "term string, estimate double").select(
            F.lit(best["alpha"]).alias("alpha"), F.lit(best["lambda"]).alias("lambda"), "term", "estimate")
        refit.write.parquet(work_folder(spark, "elastic_net_best") + "/coefficients.parquet")
    return out.select("alpha", "lambda", "tp", "fp", "tn", "fn", "sensitivity", "specificity", "score", "best")


def _lasso_search(spark, m, valid: DataFrame, terms, x_array, lambdas) -> DataFrame:
    lams = np.asarray(lambdas, float)
    b0, b = elastic_net_path(m, 1.0, lams, tol=SEARCH_TOL, max_sweeps=SEARCH_SWEEPS)
    scores = score_candidates(valid, terms, b0, b, x_array=x_array)
    cands = _candidate_table(spark, [(float(x),) for x in lams], "lambda double")
    out = _with_rates(scores.join(cands, "cand")).withColumn("recall", F.col("sensitivity"))
    out = _flag_first_best(out, "recall", [F.col("lambda").asc()])
    return out.select("lambda", "recall", "r2", "rmse", "best")


def lasso_search(spark: SparkSession, folder: str, lambdas=None) -> DataFrame:
    """Lasso on the 37 terms for lambda 0..5 by 0.001: validation recall, R squared and RMSE."""
    t = tables(spark, folder)
    m = design_moments(_linear(t.down), TERM_NAMES_37, "log_ingtot")
    return _lasso_search(spark, m, _linear(t.test), TERM_NAMES_37, None, lambdas or DEFAULT_LAMBDAS)


def lasso_interactions_search(spark: SparkSession, folder: str, lambdas=None) -> DataFrame:
    """As lasso_search on the 703 main-effect and pairwise-product terms."""
    t = tables(spark, folder)
    x = pairwise_values(main_effect_array())
    names = pairwise_names(TERM_NAMES_37)
    train = cut_lineage(glm.sized_for_gram(complete_terms(t.down).select(x.alias("x"), F.col("log_ingtot").alias("y"))))
    m = array_moments(train, len(names), names)
    return _lasso_search(spark, m, complete_terms(t.test), None, x, lambdas or DEFAULT_LAMBDAS)


def probit_threshold_search(spark: SparkSession, folder: str, link: str = "probit", alphas=ALPHAS_PROBIT,
                            lambdas=LAMBDAS_PROBIT, cutoffs=CUTOFFS) -> DataFrame:
    """Penalized probit (or logit) on the 703 interaction terms over alpha x lambda, each fitted once,
    then every cutoff applied to the same validation scores (one aggregate for all).

    Without a penalty the predictors may separate the classes; such a setting has no fit and NULL results.
    """
    return threshold_search(tables(spark, folder), link, alphas, lambdas, cutoffs)


def threshold_search(t: ModelTables, link: str = "probit", alphas=ALPHAS_PROBIT, lambdas=LAMBDAS_PROBIT,
                     cutoffs=CUTOFFS) -> DataFrame:
    """The search of ``probit_threshold_search`` on given modelling tables."""
    x = pairwise_values(main_effect_array())
    p = len(pairwise_names(TERM_NAMES_37))
    data = cut_lineage(glm.sized_for_gram(glm.glm_data(complete_terms(t.down), x)))
    # With lambda = 0 every alpha is the same unpenalized fit, which takes Newton steps of its own.
    grid = [(float(a), float(lam)) for a in alphas for lam in sorted(lambdas, reverse=True)]
    penalized = [s for s in grid if s[1] > 0]
    fitted: dict = {}
    try:
        fitted = dict(zip(penalized, glm.fit_penalized_glms(data, p, penalized, link=link))) if penalized else {}
        if len(penalized) < len(grid):
            # From the first alpha's weakest penalty: where terms are collinear, the start decides among equal fits.
            start = next((fitted[s] for s in reversed(penalized) if s[0] == grid[0][0]), None)
            unpenalized = glm.fit_penalized_glm(data, p, 0.0, 0.0, link=link, start=start, tol=1e-4)
            fitted |= {s: unpenalized for s in grid if s[1] == 0}
    except glm.NoMaximum:
        pass
    settings = [(a, lam, fitted.get((a, lam))) for a, lam in grid]
    # Settings with a fit come first, so their numbers are those of the scored candidates.
    settings.sort(key=lambda s: s[2] is None)
    fits = [fit for _, _, fit in settings if fit]
    scores = score_candidates(complete_terms(t.test), None, np.array([f.intercept for f in fits]),
                              np.array([f.coef for f in fits]).reshape(len(fits), p), outcome=None,
                              rule="probability", cutoffs=cutoffs, link=link, x_array=x)
    grid = [(a, lam, float(c)) for a, lam, _ in settings for c in cutoffs]
    cands = _candidate_table(t.test.sparkSession, grid, "alpha double, lambda double, cutoff double")
    out = _with_rates(cands.join(scores, "cand", "left"))
    # grid order: alpha, lambda, cutoff ascending
    out = _flag_first_best(out, "score", ["alpha", "lambda", "cutoff"])
    return out.select("alpha", "lambda", "tp", "fp", "tn", "fn", "sensitivity", "specificity", "score", "best", "cutoff")


def _solved_paths(spark: SparkSession, m: Moments, sets: list[list[str]], alphas, n_lambda: int) -> list[tuple]:
    """(set number, alpha, lambda, intercept, slopes) of every penalty path, solved side by side in Spark tasks.

    Every set of terms uses its own block of the one summary ``m``.
    """
    ship_package(spark)
    bc = spark.sparkContext.broadcast(m)

    def solve(batches):
        import pandas as pd

        for pdf in batches:
            for k, alpha in zip(pdf["predictor_set"], pdf["alpha"]):
                own = bc.value.of(sets[k])
                lams = auto_lambdas(own, alpha, n_lambda)
                b0, b = elastic_net_path(own, alpha, lams, tol=SEARCH_TOL, max_sweeps=SEARCH_SWEEPS)
                yield pd.DataFrame({"predictor_set": k, "alpha": alpha, "lambda": lams, "intercept": b0, "slopes": list(b)})

    jobs = [(k, float(a)) for k in range(len(sets)) for a in alphas]
    todo = spark.createDataFrame(jobs, "predictor_set int, alpha double").repartition(len(jobs), "predictor_set", "alpha")
    found = todo.mapInPandas(solve, "predictor_set int, alpha double, lambda double, intercept double, slopes array<double>")
    return sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[1], -r[2]))  # one row per candidate


def predictor_set_comparison(spark: SparkSession, folder: str, alphas=ALPHAS_EN, n_lambda: int = 300) -> DataFrame:
    """Which predictor set finds poor households best, when each gets its own tuned penalized income model?

    One pass sums the products of all terms of all sets, one more scores every candidate of every
    set; households that lack a predictor of any set are left out for all of them.
    """
    t = tables(spark, folder)
    terms = {name: (name, source, level) for s in PREDICTOR_SETS for name, source, level in s}
    names, sets = list(terms), [[name for name, _, _ in s] for s in PREDICTOR_SETS]
    m = design_moments(with_terms(t.down, terms.values()), names, "log_ingtot")
    found = _solved_paths(spark, m, sets, alphas, n_lambda)
    slopes = np.zeros((len(found), len(names)))
    for row, (k, *_, own) in zip(slopes, found):
        row[[names.index(x) for x in sets[k]]] = own
    test = complete_rows(with_terms(t.test, terms.values()), names)
    scores = score_candidates(test, names, np.array([r[3] for r in found]), slopes)
    cands = _candidate_table(spark, [(k + 1, len(sets[k]), a, lam) for k, a, lam, *_ in found],
                             "predictor_set int, n_terms int, alpha double, lambda double")
    rated = _with_rates(scores.join(cands, "cand"))
    first = Window.partitionBy("predictor_set").orderBy(F.col("score").desc_nulls_last(), "cand")  # one row per candidate
    own_best = rated.withColumn("_place", F.row_number().over(first)).where("_place = 1")
    out = _flag_first_best(own_best, "score", ["predictor_set"])
    return out.select("predictor_set", "n_terms", "alpha", "lambda", "tp", "fp", "tn", "fn", "sensitivity", "specificity", "score",
                      (F.col("best") & F.col("score").isNotNull()).alias("best"))


# ----------------------------------------------------------------------------- cross-validation and forest grids


def fit_in_parallel(estimator, data: DataFrame, param_maps: list, evaluate, threads: int = FIT_THREADS) -> dict:
    """Fit one model per parameter map on ``data`` (several at a time) and evaluate each.

    ``evaluate(model)`` returns a dict of metrics; the result maps grid index to it.
    """
    fits = estimator.fitMultiple(data, param_maps)

    def one(_):
        index, model = next(fits)
        return index, evaluate(model)

    with ThreadPool(min(threads, max(1, len(param_maps)))) as pool:
        return dict(pool.imap_unordered(one, range(len(param_maps))))


def _mean_sd(values):
    vals = [x for x in values if x is not None]
    if not vals:
        return None, None
    sd = float(np.std(vals, ddof=1)) if len(vals) > 1 else None
    return float(np.mean(vals)), sd


TREE_CP = [round(0.005 + 0.01 * i, 3) for i in range(10)]


def _tree_settings(data: DataFrame, v: int, label: str, min_sizes, settings: list[tuple[float, int]], predicted,
                   regression: bool = False) -> dict[tuple[int, int], list[dict]]:
    """Held-out results by (fold, minimum size): one dict for every (complexity, depth) in ``settings``.

    One tree is grown for each fold and size. Cut and pruned, it gives the trees of all other
    settings, so held-out rows find their leaf once and are then counted for each setting.
    ``predicted`` turns a tree's prediction into a class.
    """
    deepest = max(depth for _, depth in settings)
    data = data.cache()

    def results(job):
        fold, size = job
        model = trees.grow_tree(data.where(F.col("fold") != fold), trees.TreeParams(deepest, size), label, regression=regression)
        nodes = trees.TreeNodes(model)
        values = np.stack([nodes.prediction[nodes.ends(cp, depth)[nodes.leaves]] for cp, depth in settings], 1)
        leaves = data.sparkSession.createDataFrame([(float(i), row) for i, row in enumerate(values.tolist())], "leaf double, values array<double>")
        found = model.setLeafCol("leaf").transform(data.where(F.col("fold") == fold)).drop("prediction").join(F.broadcast(leaves), "leaf")  # model-sized
        rows = found.select(*{"pobre", label, "npersug", "lp"}, F.posexplode("values").alias("setting", "prediction"))
        rows = rows.withColumn("label", predicted(F.col("prediction")))
        sums = rows.groupBy("setting").agg(
            F.avg((F.col("prediction") - F.col(label)) ** 2).alias("mse"), F.count_if(F.expr("label = 1 and pobre = 1")).alias("tp"),
            F.count_if(F.expr("label = 0 and pobre = 1")).alias("fn")).collect()
        out: list[dict] = [{"rmse": None, "recall": None} for _ in settings]
        for r in sums:
            out[r["setting"]] = {"rmse": None if r["mse"] is None else r["mse"] ** 0.5,
                                 "recall": r["tp"] / (r["tp"] + r["fn"]) if r["tp"] + r["fn"] else None}
        return job, out

    jobs = [(fold, size) for fold in range(1, v + 1) for size in min_sizes]
    with ThreadPool(min(FIT_THREADS, len(jobs))) as pool:
        found = dict(pool.imap_unordered(results, jobs))
    data.unpersist()
    return found


def cv_tree_classifier(spark: SparkSession, folder: str, v: int = 5, complexities=TREE_CP,
                       min_sizes=(450, 550, 650), depths=(5, 8, 10)) -> DataFrame:
    """5-fold CV of classification trees by recall of class 1; the best setting is refitted on all
    downsampled train rows and saved."""
    t = tables(spark, folder)
    _, down, _, _ = tree_inputs(t)
    folds = stratified_folds(t.split.where(F.col("sample") == "train"), ["pobre"], v=v).select("id", "fold")
    data = cut_lineage(down.join(folds, "id").withColumn("pobre", F.col("pobre").cast("double")))
    settings = [(cp, d) for cp in complexities for d in depths]
    found = _tree_settings(data, v, "pobre", min_sizes, settings, lambda p: p)
    rows = []
    for cp, n, d in [(cp, n, d) for cp in complexities for n in min_sizes for d in depths]:
        mean, sd = _mean_sd([found[f, n][settings.index((cp, d))]["recall"] for f in range(1, v + 1)])
        rows.append((float(cp), int(d), int(n), mean, float(sd / np.sqrt(v)) if sd is not None else None))
    best = max(range(len(rows)), key=lambda i: (-1 if rows[i][3] is None else rows[i][3], -i))
    cp, d, n = rows[best][:3]
    trees.fit_tree(data, trees.TreeParams(d, n, cp), "pobre").write().save(work_folder(spark, "cv_tree_classifier") + "/best_model")
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "cost_complexity double, tree_depth int, min_n int, mean_recall double, std_err double, best boolean")


def cv_tree_regressor(spark: SparkSession, folder: str, v: int = 5, complexities=TREE_CP,
                      min_sizes=(330, 450, 550, 650), depths=(5, 8, 10)) -> DataFrame:
    """5-fold CV (folds stratified by income quartile) of regression trees by RMSE, with recall after
    per-capita labelling; the best setting is refitted on all train rows and saved."""
    t = tables(spark, folder)
    _, _, train, _ = tree_inputs(t)
    split_train = quartile_of(t.split.where(F.col("sample") == "train"), "log_ingtot")
    folds = stratified_folds(split_train, ["quartile"], v=v, seed=1003).select("id", "fold")
    data = cut_lineage(train.join(folds, "id"))
    settings = [(cp, d) for cp in complexities for d in depths]
    found = _tree_settings(data, v, "log_ingtot", min_sizes, settings,
                           lambda p: capita_label(p, F.col("npersug"), F.col("lp")), regression=True)
    rows = []
    for cp, n, d in [(cp, n, d) for cp in complexities for n in min_sizes for d in depths]:
        own = [found[f, n][settings.index((cp, d))] for f in range(1, v + 1)]
        rows.append((float(cp), int(d), int(n), _mean_sd([r["rmse"] for r in own])[0], _mean_sd([r["recall"] for r in own])[0]))
    best = min(range(len(rows)), key=lambda i: (np.inf if rows[i][3] is None else rows[i][3], i))
    cp, d, n = rows[best][:3]
    model = trees.fit_tree(data, trees.TreeParams(d, n, cp), "log_ingtot", regression=True)
    model.write().save(work_folder(spark, "cv_tree_regressor") + "/best_model")
    return spark.createDataFrame([(*r, i == best) for i, r in enumerate(rows)],
                                 "cost_complexity double, tree_depth int, min_n int, mean_rmse double, mean_recall double, best boolean")


def _forest_grid_table(spark, rows, schema, cutoff: float = 0.78) -> DataFrame:
    table = spark.createDataFrame(rows, schema).withColumn("_g", F.monotonically_increasing_id())
    table = table.withColumn("shortlisted", F.col("score") > F.lit(cutoff))
    return _flag_first_best(table, "score", ["_g"]).drop("_g")


def _forest_rows(est, data: DataFrame, test: DataFrame, mtrys, depths, fractions, tree_counts, label) -> list[tuple]:
    """Grid rows of a forest search: one forest of the largest size and depth per other setting.

    The first trees of a forest are themselves a forest of that size, and trees cut at a depth are
    those grown to it, so smaller sizes and depths are read off the same fit, in one pass over the
    test rows. ``label`` turns the trees' mean prediction into a class.
    """
    data = trees.sized_for_forest(data, max(tree_counts))
    fitted = [(m, fr) for m in mtrys for fr in fractions]
    maps = [{est.featureSubsetStrategy: str(m), est.maxDepth: max(depths), est.subsamplingRate: fr, est.numTrees: max(tree_counts)}
            for m, fr in fitted]
    means = {f"_mean_{n}_{d}": (n, d) for n in tree_counts for d in depths}

    def evaluate(model):
        scored = trees.tree_means(model, test, means)
        labels = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(d).alias("d"), label(F.col(c)).alias("label")) for c, (n, d) in means.items()])
        counts = scored.select("pobre", F.inline(labels)).groupBy("n", "d").agg(*_holdout_counts()).collect()
        return {(r["n"], r["d"]): _holdout_rates(r) for r in counts}

    # Fits that keep the nodes of rows take several times the memory, so fewer run side by side.
    res = fit_in_parallel(est, data, maps, evaluate, threads=2 if est.getCacheNodeIds() else 4)
    none = dict.fromkeys(("score", "sensitivity", "specificity"))  # without test rows
    found = {(n, m, d, fr): res[i].get((n, d), none) for i, (m, fr) in enumerate(fitted) for d in depths for n in tree_counts}
    return [(n, m, d, float(fr), *(found[n, m, d, fr][c] for c in ("score", "sensitivity", "specificity")))
            for m in mtrys for d in depths for fr in fractions for n in tree_counts]


def _holdout_counts() -> list:
    return [F.count_if((F.col("label") == predicted) & (F.col("pobre") == actual)).alias(name)
            for name, predicted, actual in (("tp", 1, 1), ("fp", 1, 0), ("tn", 0, 0), ("fn", 0, 1))]


def _holdout_rates(r) -> dict:
    sens = r["tp"] / (r["tp"] + r["fn"]) if (r["tp"] + r["fn"]) else None
    spec = r["tn"] / (r["tn"] + r["fp"]) if (r["tn"] + r["fp"]) else None
    score = 0.75 * sens + 0.25 * spec if sens is not None and spec is not None else None
    return {"sensitivity": sens, "specificity": spec, "score": score}


def forest_classifier_search(spark: SparkSession, folder: str, mtrys=(3, 4), depths=(10,), fractions=(0.6, 0.8, 1.0),
                             tree_counts=(200, 300, 500), seed: int = 2023) -> DataFrame:
    """Holdout search of forest classifiers by weighted score; label 1 when at least half the trees vote 1."""
    from ..functions.labels import probability_label
    from .household_models import _forest_classifier

    t = tables(spark, folder)
    _, down, _, test = tree_inputs(t)
    down = cut_lineage(down.withColumn("pobre", F.col("pobre").cast("double")))
    test = cut_lineage(test)
    est = _forest_classifier(seed=seed)
    rows = _forest_rows(est, down, test, mtrys, depths, fractions, tree_counts,
                        lambda share: probability_label(share, 0.5, True))
    out = _forest_grid_table(spark, rows, "num_trees int, mtry int, max_depth int, sample_fraction double, "
                                          "score double, sensitivity double, specificity double")
    return out.select("num_trees", "mtry", "max_depth", "sample_fraction", "score", "sensitivity", "specificity",
                      "shortlisted", "best")


def forest_regressor_search(spark: SparkSession, folder: str, mtrys=(1, 2), depths=(4, 6, 10), fractions=(0.6, 0.8, 1.0),
                            tree_counts=(200, 300, 500), seed: int = 2023) -> DataFrame:
    """Holdout search of income forests by weighted score after per-capita labelling."""
    from .household_models import _forest_regressor

    t = tables(spark, folder)
    _, _, train, test = tree_inputs(t)
    train = cut_lineage(train)
    test = cut_lineage(test)
    est = _forest_regressor(seed=seed)
    rows = _forest_rows(est, train, test, mtrys, depths, fractions, tree_counts,
                        lambda mean: capita_label(mean, F.col("npersug"), F.col("lp")))
    out = _forest_grid_table(spark, rows, "num_trees int, mtry int, max_depth int, sample_fraction double, "
                                          "score double, sensitivity double, specificity double")
    return out.select("num_trees", "mtry", "max_depth", "sample_fraction", "score", "sensitivity", "specificity",
                      "shortlisted", "best")


def cv_ensemble_classifiers(spark: SparkSession, folder: str, v: int = 5, output_folder: str | None = None) -> DataFrame:
    """5-fold CV of forest, AdaBoost and gradient-boosting settings by sensitivity.

    Out-of-fold predictions of every setting are written to the work folder; the result has
    one row per setting with the mean and standard deviation of fold sensitivity.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import vector_to_array
    from .household_models import _forest_classifier

    t = tables(spark, folder)
    _, down, _, _ = tree_inputs(t)
    folds = stratified_folds(t.split.where(F.col("sample") == "train"), ["pobre"], v=v).select("id", "fold")
    data = cut_lineage(down.join(folds, "id").withColumn("pobre", F.col("pobre").cast("double")))
    out = output_folder or work_folder(spark, "cv_ensemble")

    def save(fold: int, family: str, setting: str, scored: DataFrame) -> None:
        label = (F.col("probability") > 0.5) if family == "adaboost" else (F.col("probability") >= 0.5)
        scored.select(F.lit(family).alias("family"), F.lit(setting).alias("setting"), F.lit(fold).alias("fold"), "id",
                      F.col("pobre").cast("int").alias("pobre"), "probability", label.cast("int").alias("label")
                      ).write.parquet(f"{out}/oof/family={family}/setting={setting}/fold={fold}")

    def fit(job: tuple) -> None:
        fold, family, value = job
        train, held = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
        if family == "adaboost":  # the first rounds of a longer boosting are the shorter one
            model = trees.fit_adaboost(train, rounds=max(value), depth=3)
            for n in value:
                save(fold, family, f"rounds={n}", model.first(n).score(held, "probability"))
            return
        if family == "forest":
            setting, model = f"mtry={value}", _forest_classifier(num_trees=100, mtry=value).fit(train)
        else:
            setting = f"rounds={value}"
            model = GBTClassifier(labelCol="pobre", featuresCol="features", maxIter=value, maxDepth=3, seed=2023).fit(train)
        save(fold, family, setting, model.transform(held).withColumn("probability", vector_to_array("probability")[1]))

    # Boosting runs many short jobs in a row, so the folds' fits run side by side, the longest first.
    settings = [("boosting", 50), ("adaboost", (10, 20)), ("boosting", 20), ("forest", 3), ("forest", 4)]
    with ThreadPool(FIT_THREADS) as pool:
        list(pool.imap_unordered(fit, [(f, family, value) for family, value in settings for f in range(1, v + 1)]))
    oof = spark.read.parquet(f"{out}/oof")
    per_fold = oof.groupBy("family", "setting", "fold").agg(
        (F.count_if((F.col("label") == 1) & (F.col("pobre") == 1)) / F.count_if(F.col("pobre") == 1)).alias("sens"))
    summary = per_fold.groupBy("family", "setting").agg(F.avg("sens").alias("mean_sensitivity"),
                                                        F.stddev_samp("sens").alias("sd_sensitivity"))
    return _flag_first_best(summary, "mean_sensitivity", ["family", "setting"])


def tuning_curve(spark: SparkSession, folder: str, parameter: str = "lambda", metric: str = "recall",
                 candidates: DataFrame | None = None) -> DataFrame:
    """Mean, minimum and maximum of a metric per parameter value over a search's candidates
    (by default the lasso penalty search and its recall)."""
    cands = candidates if candidates is not None else lasso_search(spark, folder)
    return metrics.tuning_curve(cands, parameter, metric)


def cv_penalized_logit(spark: SparkSession, folder: str, v: int = 10, alphas=(0.0, 1.0), lambdas=None) -> DataFrame:
    """10-fold CV of ridge and lasso logit of poverty on the 37 terms over lambda 0..1 by 0.01, by accuracy.

    All 2 x 101 x 10 fits run together: each IRLS round is one pass over the training rows.
    """
    from ..models.design import LINEAR_DESIGN

    lams = list(lambdas) if lambdas is not None else [round(0.01 * i, 2) for i in range(101)]
    t = tables(spark, folder)
    train = t.train
    folds = stratified_folds(t.split.where(F.col("sample") == "train"), ["pobre"], v=v).select("id", "fold")
    rows = _linear(train.join(folds, "id")).where(LINEAR_DESIGN.complete())
    data = cut_lineage(rows.select(F.array(*[F.col(n) for n in TERM_NAMES_37]).alias("x"),
                                   F.col("pobre").cast("double").alias("y"), "fold"))
    p = len(TERM_NAMES_37)
    stats = data.groupBy("fold").agg(F.count(F.lit(1)).alias("n"),
                                     *[F.sum(F.col("x")[j]).alias(f"s{j}") for j in range(p)],
                                     *[F.sum(F.col("x")[j] * F.col("x")[j]).alias(f"q{j}") for j in range(p)]).collect()
    total_n = sum(r["n"] for r in stats)
    tot_s = np.array([sum(r[f"s{j}"] for r in stats) for j in range(p)])
    tot_q = np.array([sum(r[f"q{j}"] for r in stats) for j in range(p)])
    fold_n, fold_sd = {}, {}
    for r in stats:
        n = total_n - r["n"]
        sm = tot_s - np.array([r[f"s{j}"] for j in range(p)])
        sq = tot_q - np.array([r[f"q{j}"] for j in range(p)])
        fold_n[r["fold"]] = n
        fold_sd[r["fold"]] = np.sqrt(np.maximum(sq / n - (sm / n) ** 2, 0.0))
    cands, _, _, accuracy = glm.cv_logistic_lockstep(data, p, sorted(fold_n), list(alphas), lams, fold_n, fold_sd)
    per = spark.createDataFrame([(int(f), float(a), float(lam), None if np.isnan(x) else float(x))
                                 for (f, a, lam), x in zip(cands, accuracy)],
                                "fold int, alpha double, lambda double, accuracy double")
    summary = per.groupBy("alpha", "lambda").agg(F.avg("accuracy").alias("mean_accuracy"),
                                                 F.stddev_samp("accuracy").alias("sd_accuracy"))
    w = Window.partitionBy("alpha").orderBy(F.col("mean_accuracy").desc_nulls_last(), F.col("lambda").desc())
    return summary.withColumn("best", F.row_number().over(w) == 1)
