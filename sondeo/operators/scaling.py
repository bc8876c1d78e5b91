"""Standardization fitted on one table and applied to any other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_standardizer(train: DataFrame, columns: list[str]) -> DataFrame:
    """One row of training means and sample standard deviations (NULLs ignored).

    The result is a single row whose size depends only on the column list, so it is
    safe to broadcast to every table that needs scaling.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd")]
    return train.agg(*aggs)


def stats_to_dict(stats: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Bring the one-row fitted statistics to the driver as plain numbers."""
    row = stats.first().asDict()
    cols = sorted({k.rsplit("__", 1)[0] for k in row})
    return {c: (row[f"{c}__mean"], row[f"{c}__sd"]) for c in cols}


def apply_standardizer(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Replace each fitted column by (x - mean) / sd; NULL stays NULL and sd = 0 gives NULL."""
    exprs = {}
    for c, (mean, sd) in stats.items():
        if c not in df.columns:
            continue
        if mean is None or sd is None or sd == 0:
            exprs[c] = F.lit(None).cast("double")
        else:
            exprs[c] = (F.col(c) - F.lit(float(mean))) / F.lit(float(sd))
    return df.withColumns(exprs)
