"""Table profiles and descriptive aggregates of the household table.

Each operator is one or two aggregates whose output is sized by the number of columns,
groups or bins, never by the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ranking import exact_quantiles

_NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def _is_float(dt) -> bool:
    return isinstance(dt, (T.DoubleType, T.FloatType))


def _missing(f: T.StructField):
    c = F.col(f"`{f.name}`")
    return (c.isNull() | F.isnan(c)) if _is_float(f.dataType) else c.isNull()


def table_profile(df: DataFrame) -> DataFrame:
    """Position, name, type, row count, column count and non-NULL count of every column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)]
    one = df.agg(*aggs)
    meta = df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), f"c{i}") for i, f in enumerate(fields)],
        "column_position int, column_name string, data_type string, _slot string")
    long = one.unpivot(["_rows"], [f"c{i}" for i in range(len(fields))], "_slot", "non_null")
    return (meta.join(long, "_slot").select(
        "column_position", "column_name", "data_type", F.col("_rows").cast("long").alias("n_rows"),
        F.lit(len(fields)).cast("int").alias("n_columns"), F.col("non_null").cast("long").alias("non_null")))


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing (NULL, or NaN in float columns) and present values of every column."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(_missing(f)).alias(f"c{i}") for i, f in enumerate(fields)]
    long = df.agg(*aggs).unpivot(["_rows"], [f"c{i}" for i in range(len(fields))], "_slot", "missing")
    names = df.sparkSession.createDataFrame([(f"c{i}", f.name) for i, f in enumerate(fields)], "_slot string, column_name string")
    return names.join(long, "_slot").select(
        "column_name", F.col("missing").cast("long").alias("missing"),
        (F.col("_rows") - F.col("missing")).cast("long").alias("present"))


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def column_extrema(df: DataFrame, columns: list[str]) -> DataFrame:
    """Non-NULL count, minimum and maximum (as double) of each listed column, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("n_values"),
                     F.col(f"lo{i}").alias("minimum"), F.col(f"hi{i}").alias("maximum")) for i, c in enumerate(columns)]
    return one.select(F.inline(F.array(*rows)))


def group_counts(df: DataFrame, keys: list[str], distinct_key: str | None = None) -> DataFrame:
    """Rows (or distinct ``distinct_key`` values) per key combination."""
    if distinct_key:
        return df.select(*keys, distinct_key).distinct().groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n"))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("n"))


def class_proportions(df: DataFrame, label: str = "pobre") -> DataFrame:
    """n and share of each label value; the per-class counts are tiny, so the total is a window over them."""
    counts = group_counts(df, [label])
    return counts.select(label, "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"))


def share_by_group(df: DataFrame, groupings: list[str], label: str = "pobre") -> DataFrame:
    """n and perc of each label value within each level of each grouping column."""
    parts = []
    for g in groupings:
        counts = group_counts(df, [g, label])
        parts.append(counts.select(
            F.lit(g).alias("grouping"), F.col(g).cast("int").alias("level"), F.col(label).cast("int").alias(label), "n",
            (F.col("n") / F.sum("n").over(Window.partitionBy(g))).alias("perc")))
    return reduce(DataFrame.unionByName, parts)


def pearson(x, y):
    """Sample correlation; NULL for a constant column (no error under ANSI mode)."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """Correlation over all rows (NULL if any is incomplete) and over complete rows only."""
    cx, cy = F.col(x).cast("double"), F.col(y).cast("double")
    complete = cx.isNotNull() & ~F.isnan(cx) & cy.isNotNull() & ~F.isnan(cy)
    xc, yc = F.when(complete, cx), F.when(complete, cy)
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(complete).alias("n_complete"),
                 pearson(xc, yc).alias("_r"))
    r = F.when(F.col("n_complete") >= 2, F.col("_r"))
    return agg.select(F.lit(x).alias("x_column"), F.lit(y).alias("y_column"),
                      F.col("n_rows").cast("long").alias("n_rows"), F.col("n_complete").cast("long").alias("n_complete"),
                      F.when(F.col("n_rows") == F.col("n_complete"), r).alias("pearson"), r.alias("pearson_complete"))


def _long(df: DataFrame, variables: list[str], keep: list[str]) -> DataFrame:
    """Stack the listed variables into (variable, value) rows; narrow, no shuffle."""
    items = [F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in variables]
    return df.select(*keep, F.inline(F.array(*items)))




def box_stats(df: DataFrame, variables: list[str], group: str = "pobre") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (extreme values inside the fences) and outlier counts."""
    long = _long(df, variables, [group]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    q = exact_quantiles(long, ["variable", group], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = q.select("variable", group, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    v = F.col("value")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    w = long.join(F.broadcast(fences), ["variable", group]).groupBy("variable", group).agg(
        F.min(F.when(inside, v)).alias("whisker_low"), F.max(F.when(inside, v)).alias("whisker_high"),
        F.count_if(~inside).cast("long").alias("n_outliers"))
    return q.join(w, ["variable", group]).select(
        "variable", F.col(group).cast("int").alias(group), F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        "whisker_low", "whisker_high", "n_outliers")


def scatter_bins(df: DataFrame, variables: list[str], y: str = "log_ingtot", bins: int = 20) -> DataFrame:
    """Mean of ``y`` over equal-width bins of each variable's [min, max] range.

    The maximum falls in the last bin and a constant variable puts every row in bin 1.
    """
    long = _long(df, variables, [y]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    rng = long.groupBy("variable").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    span = F.col("_mx") - F.col("_mn")
    b = F.when(span > 0, F.least(F.floor((F.col("value") - F.col("_mn")) / span * F.lit(bins)) + 1, F.lit(bins))).otherwise(1)
    binned = long.join(F.broadcast(rng), "variable").withColumn("bin", b.cast("int"))
    agg = binned.groupBy("variable", "bin", "_mn", "_mx").agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(y).alias("mean_log_income"))
    width = (F.col("_mx") - F.col("_mn")) / F.lit(bins)
    return agg.select("variable", "bin", (F.col("_mn") + (F.col("bin") - 1) * width).alias("bin_low"),
                      (F.col("_mn") + F.col("bin") * width).alias("bin_high"), "n", "mean_log_income")
