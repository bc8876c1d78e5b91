"""Factor levels, one-hot terms and interaction terms as sparse long tables.

Levels sort by native value (so 10 follows 9 for integer codes, strings by code point).
Wide designs are written as (id, term, value) rows with zeros left out, which is the sparse
form of the design matrix and keeps the row width independent of the number of terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .households import CATEGORICAL_COLUMNS, FULL_LEVEL_COLUMN, TERMS_37, term_column

_LEVEL_CAP = 10_000  # levels per column beyond which a column is not treated as categorical


def factor_levels(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """(column_name, level, level_index, n) for every non-NULL value of every listed column.

    One pass: each row becomes one (column, value) item per column, the items are counted
    with map-side partial aggregation, and the small result is ranked per column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    items = []
    for c in columns:
        numeric = not isinstance(types[c], T.StringType)
        items.append(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"),
                              (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("_num")))
    long = df.select(F.inline(F.array(*items))).where(F.col("level").isNotNull())
    counts = long.groupBy("column_name", "level", "_num").agg(F.count(F.lit(1)).cast("long").alias("n"))
    order = Window.partitionBy("column_name").orderBy(F.col("_num").asc_nulls_last(), F.col("level"))
    out = counts.select("column_name", "level", F.row_number().over(order).cast("int").alias("level_index"), "n")
    return out


def first_levels(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> dict:
    """The first (smallest) level of each column, in its native type: one aggregate row."""
    row = df.agg(*[F.min(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def dummy_terms(df: DataFrame, first: dict, categorical: list[str] = CATEGORICAL_COLUMNS,
                numeric: list[str] = (), key: str = "id", full_level_column: str = FULL_LEVEL_COLUMN) -> DataFrame:
    """Sparse one-hot design: (key, term, value) for every non-zero term.

    Indicators are named column + level text; ``full_level_column`` keeps all its levels,
    every other categorical drops its first level. Numeric columns are terms under their
    own name. Rows with NULL in any used column are dropped first.
    """
    used = list(categorical) + list(numeric)
    complete = F.lit(True)
    for c in used:
        complete = complete & F.col(c).isNotNull()
        if c in numeric:
            complete = complete & ~F.isnan(F.col(c))
    rows = df.where(complete)
    items = []
    for c in categorical:
        keep = F.lit(True) if c == full_level_column else (F.col(c) != F.lit(first[c]))
        items.append(F.when(keep, F.struct(F.concat(F.lit(c), F.col(c).cast("string")).alias("term"),
                                           F.lit(1.0).alias("value"))))
    for c in numeric:
        v = F.col(c).cast("double")
        items.append(F.when(v != 0, F.struct(F.lit(c).alias("term"), v.alias("value"))))
    return (rows.select(F.col(key), F.explode(F.array(*items)).alias("_t")).where(F.col("_t").isNotNull())
            .select(key, "_t.term", "_t.value"))


def main_effect_array(terms=TERMS_37):
    """The listed design terms of a row as one array<double> (NULL where a source is NULL)."""
    return F.array(*[term_column(src, lvl) for _, src, lvl in terms])


def pairwise_names(names: list[str]) -> list[str]:
    """Main effects, then 'a:b' for every pair i < j in the given order."""
    p = len(names)
    return list(names) + [f"{names[i]}:{names[j]}" for i in range(p) for j in range(i + 1, p)]


def pairwise_values(main):
    """Main effects followed by every product of two different terms, i < j (no squares).

    Built with higher-order functions, so the expression stays small for any number of terms.
    The outer one only names the array of main effects, which is then computed once for a row
    and not again for every product.
    """
    every = lambda m: F.concat(m, F.flatten(F.transform(m, lambda a, i: F.transform(
        F.slice(m, i + 2, F.size(m)), lambda b: a * b))))
    return F.transform(F.array(main), every)[0]


def complete_terms(df: DataFrame, terms=TERMS_37) -> DataFrame:
    """Rows whose sources of the listed terms are all present."""
    cond = F.lit(True)
    for src in {s for _, s, _ in terms}:
        cond = cond & F.col(src).isNotNull() & ~F.isnan(F.col(src).cast("double"))
    return df.where(cond)


def interaction_terms(df: DataFrame, terms=TERMS_37, key: str = "id") -> DataFrame:
    """Sparse long table of the main effects and all pairwise products (703 terms for 37)."""
    every = F.array(*[F.struct(F.lit(t).alias("term"), term_column(src, lvl).alias("value")) for t, src, lvl in terms])
    # Only non-zero terms have non-zero products; a household has few of them.
    rows = complete_terms(df, terms).select(key, F.filter(every, lambda t: t["value"] != 0).alias("own"))
    products = F.flatten(F.transform("own", lambda a, i: F.transform(
        F.slice("own", i + 2, F.size("own")),
        lambda b: F.struct(F.concat(a["term"], F.lit(":"), b["term"]).alias("term"), (a["value"] * b["value"]).alias("value")))))
    return rows.select(key, F.inline(F.concat("own", products))).where(F.col("value") != 0)


def selected_interaction_terms(df: DataFrame, pairs, terms=TERMS_37, key: str = "id") -> DataFrame:
    """Sparse long table of the listed product terms only."""
    src = {t: (s, lvl) for t, s, lvl in terms}
    used = {src[a][0] for _, a, b in pairs} | {src[b][0] for _, a, b in pairs}
    rows = df
    for c in used:
        rows = rows.where(F.col(c).isNotNull())
    items = [F.struct(F.lit(name).alias("term"), (term_column(*src[a]) * term_column(*src[b])).alias("value"))
             for name, a, b in pairs]
    return rows.select(key, F.inline(F.array(*items))).where(F.col("value") != 0).select(key, "term", "value")


def interaction_vectors(terms=TERMS_37):
    """Dense feature vector of main effects and pairwise products, for MLlib estimators."""
    from pyspark.ml.functions import array_to_vector

    return array_to_vector(pairwise_values(main_effect_array(terms)))
