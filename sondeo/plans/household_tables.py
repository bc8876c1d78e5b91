"""Jobs over the labelled households: ingest, profiles, preparation, sampling and encoding.

Each job takes a session and the folder holding the tables and returns a DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the raw tables (used as
independent checks in the tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import encoding, profile
from ..operators.households import (CATEGORICAL_COLUMNS, RATIO_COLUMNS, SCALED_COLUMNS, SELECTED_INTERACTIONS,
                                    prepare_households)
from ..operators.sampling import FOLD_SEED, QUARTILE_FOLD_SEED, downsample, stratified_folds, train_test_split
from ..operators.scaling import apply_standardizer, fit_standardizer, stats_to_dict
from ..session import work_folder
from ..sources.ingest import clean_households, ingest_households
from ..sources.tables import HOUSEHOLD_COLUMNS, read_raw, read_table, table_path
from .modelling import model_tables

# ----------------------------------------------------------------------------- SQL statements of the results

_DOUBLES = [n for n, t in HOUSEHOLD_COLUMNS if t.simpleString() == "double"]
_ALL = [n for n, _ in HOUSEHOLD_COLUMNS]


def _clean_select() -> str:
    cols = [f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in _DOUBLES else c for c in _ALL]
    return ", ".join(cols)


# Households with NaN as NULL and exact repeats once.
CLEAN_HOUSEHOLDS_SQL = f"SELECT DISTINCT {_clean_select()} FROM households"

# Prepared households: capital removed, ratios filled, log income added.
PREPARED_HOUSEHOLDS_SQL = (
    "SELECT " + ", ".join(f"coalesce({c}, 0.0) AS {c}" if c in RATIO_COLUMNS else c for c in _ALL)
    + ", ln(ingtotugarr + 1) AS log_ingtot FROM (" + CLEAN_HOUSEHOLDS_SQL + ") WHERE dominio IS DISTINCT FROM 'BOGOTA'"
)

DOMAIN_COUNTS_SQL = "SELECT dominio, count(DISTINCT id)::BIGINT AS n FROM households GROUP BY dominio"

CLASS_PROPORTIONS_SQL = (
    f"SELECT pobre, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share FROM ({PREPARED_HOUSEHOLDS_SQL}) GROUP BY pobre"
)

SHARE_BY_GROUP_SQL = " UNION ALL ".join(
    f"SELECT '{g}' AS grouping, {g}::INT AS level, pobre, count(*)::BIGINT AS n, "
    f"count(*) / sum(count(*)) OVER (PARTITION BY {g}) AS perc FROM ({PREPARED_HOUSEHOLDS_SQL}) GROUP BY {g}, pobre"
    for g in ("jefe_mujer", "clase"))

MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL{' OR isnan(' + c + ')' if c in _DOUBLES else ''})::BIGINT AS missing, "
    f"count_if(NOT ({c} IS NULL{' OR isnan(' + c + ')' if c in _DOUBLES else ''}))::BIGINT AS present FROM households"
    for c in _ALL)

_EXTREMA_COLS = [c for c in _ALL if c not in ("id", "dominio")] + ["log_ingtot"]
COLUMN_EXTREMA_SQL = "WITH p AS (" + PREPARED_HOUSEHOLDS_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n_values, min({c})::DOUBLE AS minimum, max({c})::DOUBLE AS maximum FROM p"
    for c in _EXTREMA_COLS)

CORRELATION_SQL = (
    "WITH h AS (" + CLEAN_HOUSEHOLDS_SQL + "), c AS (SELECT count(*) AS n_rows, "
    "count_if(cant_cotiza_recibe IS NOT NULL AND prop_cotiza IS NOT NULL) AS n_complete, "
    "covar_samp(cant_cotiza_recibe, prop_cotiza) / nullif(stddev_samp(cant_cotiza_recibe) FILTER (WHERE prop_cotiza IS NOT NULL) "
    "* stddev_samp(prop_cotiza) FILTER (WHERE cant_cotiza_recibe IS NOT NULL), 0) AS r "
    "FROM h) SELECT 'cant_cotiza_recibe' AS x_column, 'prop_cotiza' AS y_column, n_rows::BIGINT AS n_rows, "
    "n_complete::BIGINT AS n_complete, CASE WHEN n_rows = n_complete AND n_complete >= 2 THEN r END AS pearson, "
    "CASE WHEN n_complete >= 2 THEN r END AS pearson_complete FROM c"
)

BOX_VARIABLES = ["prop_cotiza", "prop_ocupados_pet", "ppc"]
BOX_STATS_SQL = (
    "WITH p AS (" + PREPARED_HOUSEHOLDS_SQL + "), l AS (" + " UNION ALL ".join(
        f"SELECT '{v}' AS variable, pobre, {v} AS value FROM p WHERE {v} IS NOT NULL" for v in BOX_VARIABLES)
    + "), q AS (SELECT variable, pobre, count(*)::BIGINT AS n, quantile_cont(value, 0.25) AS q1, "
    "quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY variable, pobre) "
    "SELECT q.variable, q.pobre, n, q1, median, q3, "
    "min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_low, "
    "max(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS whisker_high, "
    "count_if(value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers "
    "FROM q JOIN l USING (variable, pobre) GROUP BY q.variable, q.pobre, n, q1, median, q3"
)

SCATTER_VARIABLES = ["p6040", "prop_desocupados_pet", "prop_cotiza", "anos_educ_promedio", "horas_hogar"]
SCATTER_BINS_SQL = (
    "WITH p AS (" + PREPARED_HOUSEHOLDS_SQL + "), l AS (" + " UNION ALL ".join(
        f"SELECT '{v}' AS variable, {v}::DOUBLE AS value, log_ingtot FROM p WHERE {v} IS NOT NULL" for v in SCATTER_VARIABLES)
    + "), r AS (SELECT variable, min(value) AS mn, max(value) AS mx FROM l GROUP BY variable), "
    "b AS (SELECT l.variable, mn, mx, log_ingtot, CASE WHEN mx > mn THEN "
    "least(floor((value - mn) / (mx - mn) * 20) + 1, 20) ELSE 1 END::INT AS bin FROM l JOIN r USING (variable)) "
    "SELECT variable, bin, mn + (bin - 1) * ((mx - mn) / 20) AS bin_low, mn + bin * ((mx - mn) / 20) AS bin_high, "
    "count(*)::BIGINT AS n, avg(log_ingtot) AS mean_log_income FROM b GROUP BY variable, bin, mn, mx"
)

FACTOR_LEVELS_SQL = "WITH p AS (" + PREPARED_HOUSEHOLDS_SQL + ") " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c}::VARCHAR AS level, "
    f"(row_number() OVER (ORDER BY {c}))::INT AS level_index, n FROM "
    f"(SELECT {c}, count(*)::BIGINT AS n FROM p WHERE {c} IS NOT NULL GROUP BY {c})"
    for c in CATEGORICAL_COLUMNS)

# Seeded split: the first floor(0.8 n) prepared rows in md5('1000:' || id) order are train.
TRAIN_TEST_SPLIT_SQL = (
    "WITH p AS (" + PREPARED_HOUSEHOLDS_SQL + "), r AS (SELECT id, row_number() OVER (ORDER BY md5('1000:' || id), id) AS rn, "
    "count(*) OVER () AS n FROM p) SELECT id, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS sample FROM r"
)

DOWNSAMPLE_SQL = (
    "WITH s AS (" + TRAIN_TEST_SPLIT_SQL + "), t AS (SELECT p.id, p.pobre FROM (" + PREPARED_HOUSEHOLDS_SQL
    + ") p JOIN s USING (id) WHERE s.sample = 'train'), c AS (SELECT pobre, count(*) AS cn FROM t GROUP BY pobre), "
    "m AS (SELECT min(cn) AS mn FROM c), r AS (SELECT id, pobre, row_number() OVER (PARTITION BY pobre ORDER BY md5('1001:' || id), id) AS rn FROM t) "
    "SELECT r.id, r.pobre FROM r JOIN c USING (pobre), m WHERE rn <= least(cn, floor(1.5 * mn))"
)

# ----------------------------------------------------------------------------- jobs


def households(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "households")


def household_ingest(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Typed household table: declared schema, NaN as NULL, one row per exact repeat, written out."""
    out = output_path or work_folder(spark, "households_typed") + "/households.parquet"
    return ingest_households(spark, table_path(folder, "households"), out)


def household_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_profile(read_raw(spark, folder, "households"))


def household_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_counts(read_raw(spark, folder, "households"))


def domain_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct households per area, no area excluded."""
    return profile.group_counts(households(spark, folder), ["dominio"], distinct_key="id")


def household_prepare(spark: SparkSession, folder: str) -> DataFrame:
    return prepare_households(households(spark, folder))


def poverty_class_proportions(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_proportions(household_prepare(spark, folder))


def poverty_share_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return profile.share_by_group(household_prepare(spark, folder), ["jefe_mujer", "clase"])


def household_column_extrema(spark: SparkSession, folder: str) -> DataFrame:
    prepared = household_prepare(spark, folder)
    return profile.column_extrema(prepared, profile.numeric_columns(prepared, exclude=("id", "dominio")))


def household_correlation(spark: SparkSession, folder: str, x: str = "cant_cotiza_recibe", y: str = "prop_cotiza") -> DataFrame:
    return profile.correlation(clean_households(households(spark, folder)), x, y)


def poverty_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(household_prepare(spark, folder), BOX_VARIABLES)


def income_scatter_bins(spark: SparkSession, folder: str) -> DataFrame:
    return profile.scatter_bins(household_prepare(spark, folder), SCATTER_VARIABLES)


def household_factor_levels(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.factor_levels(household_prepare(spark, folder))


def household_dummy_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse one-hot design of the prepared households (rows with any NULL used value dropped)."""
    prepared = household_prepare(spark, folder)
    numeric = [c for c in profile.numeric_columns(prepared) if c not in CATEGORICAL_COLUMNS
               and c not in ("ingtotugarr", "log_ingtot")]
    first = encoding.first_levels(prepared)
    return encoding.dummy_terms(prepared, first, numeric=numeric)


def household_train_test_split(spark: SparkSession, folder: str, seed: int = 1000) -> DataFrame:
    return train_test_split(household_prepare(spark, folder), seed=seed).select("id", "sample")


def household_downsample(spark: SparkSession, folder: str) -> DataFrame:
    split = train_test_split(household_prepare(spark, folder))
    return downsample(split.where(F.col("sample") == "train")).select("id", "pobre")


def household_standardize(spark: SparkSession, folder: str) -> DataFrame:
    split = train_test_split(household_prepare(spark, folder))
    stats = stats_to_dict(fit_standardizer(split.where(F.col("sample") == "train"), SCALED_COLUMNS))
    return apply_standardizer(split, stats).select("id", "sample", "pobre", "log_ingtot", *SCALED_COLUMNS)


def household_stratified_folds(spark: SparkSession, folder: str, v: int = 5, seed: int = FOLD_SEED) -> DataFrame:
    split = train_test_split(household_prepare(spark, folder))
    train = split.where(F.col("sample") == "train")
    return stratified_folds(train, ["pobre"], v=v, seed=seed).select("id", "pobre", "fold")


def quartile_of(df: DataFrame, column: str, out: str = "quartile") -> DataFrame:
    """Quartile 1-4 of a column, cut at its interpolated quartiles; a value on a cut goes lower."""
    from ..operators.ranking import exact_quantiles

    keyed = df.select(F.lit(1).alias("_all"), column)
    cuts = exact_quantiles(keyed, ["_all"], column, [0.25, 0.5, 0.75], ["a", "b", "c"]).first()
    cuts = [cuts["a"], cuts["b"], cuts["c"]]
    v = F.col(column)
    q = (F.when(v <= F.lit(cuts[0]), 1).when(v <= F.lit(cuts[1]), 2).when(v <= F.lit(cuts[2]), 3).otherwise(4))
    return df.withColumn(out, q.cast("int"))


def income_quartile_folds(spark: SparkSession, folder: str, v: int = 5, seed: int = QUARTILE_FOLD_SEED) -> DataFrame:
    split = train_test_split(household_prepare(spark, folder))
    train = quartile_of(split.where(F.col("sample") == "train"), "log_ingtot")
    return stratified_folds(train, ["quartile"], v=v, seed=seed).select("id", "quartile", "fold")


def household_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Main effects and pairwise products of the 37-term set over the standardized train rows."""
    t = model_tables(households(spark, folder), checkpoint=False)
    return encoding.interaction_terms(t.train)


def household_selected_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return encoding.selected_interaction_terms(household_prepare(spark, folder), SELECTED_INTERACTIONS)
