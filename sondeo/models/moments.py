"""Distributed second moments of a design: n, sums and the cross-product matrix.

One pass over the data produces a summary whose size depends only on the number of terms
(p x p), never on the number of rows. Small designs use one SQL aggregate (whole-stage
codegen, partial aggregation per partition); wide designs accumulate per-partition
cross products with NumPy in Arrow batches and add the partial matrices up in a JVM
vector aggregate, one row per matrix row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

_SQL_LIMIT = 24  # up to this many columns (with the label) the plain SQL aggregate is used


@dataclass
class Moments:
    """Weighted moments of [1, x_1..x_p, y]: ``zz[i, j] = sum w z_i z_j``."""

    names: list[str]
    zz: np.ndarray
    n_rows: int

    @property
    def p(self) -> int:
        return len(self.names)

    @property
    def sw(self) -> float:
        return float(self.zz[0, 0])

    @property
    def xtx(self) -> np.ndarray:
        return self.zz[1:-1, 1:-1]

    @property
    def xty(self) -> np.ndarray:
        return self.zz[1:-1, -1]

    @property
    def x_sum(self) -> np.ndarray:
        return self.zz[0, 1:-1]

    @property
    def y_sum(self) -> float:
        return float(self.zz[0, -1])

    @property
    def yty(self) -> float:
        return float(self.zz[-1, -1])

    def of(self, names: list[str]) -> Moments:
        """The moments of some of the terms, from the same rows."""
        at = [0, *(1 + self.names.index(n) for n in names), self.p + 1]
        return Moments(list(names), self.zz[np.ix_(at, at)], self.n_rows)

    def centered(self):
        """Weighted covariance of x and of (x, y), with weighted means (all divided by n)."""
        sw = self.sw
        xm = self.x_sum / sw
        ym = self.y_sum / sw
        n = float(self.n_rows)
        cov = (self.xtx - np.outer(self.x_sum, self.x_sum) / sw) / n
        cxy = (self.xty - self.x_sum * self.y_sum / sw) / n
        return xm, ym, cov, cxy


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where every listed column holds a number (NULL and NaN dropped)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def design_moments(df: DataFrame, features: list[str], label: str, weight: str | None = None) -> Moments:
    """Moments over complete rows of ``features`` and ``label`` (optionally weighted)."""
    cols = list(features) + [label]
    data = complete_rows(df, cols + ([weight] if weight else []))
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    z = [F.lit(1.0)] + [F.col(c).cast("double") for c in cols]
    q = len(z)
    if q <= _SQL_LIMIT:
        aggs = [F.count(F.lit(1)).alias("_n")]
        for i in range(q):
            for j in range(i, q):
                aggs.append(F.sum(w * z[i] * z[j]).alias(f"m_{i}_{j}"))
        row = data.agg(*aggs).first()
        zz = np.zeros((q, q))
        for i in range(q):
            for j in range(i, q):
                v = row[f"m_{i}_{j}"] or 0.0
                zz[i, j] = zz[j, i] = v
        return Moments(list(features), zz, int(row["_n"]))
    return _moments_by_partition(data, cols, weight)


def array_moments(data: DataFrame, p: int, names: list[str] | None = None) -> Moments:
    """Moments of [1, x, y] where ``x`` is an array<double> column of length p and ``y`` a double.

    For wide designs (hundreds of terms) kept as one array per row instead of p columns;
    rows with a NULL or NaN anywhere are left out.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    ship_package(data.sparkSession)
    q = p + 2
    clean = data.where(F.col("y").isNotNull() & ~F.isnan("y") & F.col("x").isNotNull()
                       & ~F.exists("x", lambda v: v.isNull() | F.isnan(v)))

    def partial(batches):
        import pandas as pd

        acc = np.zeros((q, q))
        count = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            z = np.empty((len(pdf), q))
            z[:, 0] = 1.0
            z[:, 1:-1] = np.stack(pdf["x"].to_numpy()).astype(float)
            z[:, -1] = pdf["y"].to_numpy(dtype=float)
            acc += z.T @ z
            count += len(pdf)
        yield pd.DataFrame({"i": np.arange(q, dtype=np.int32), "n": [float(count)] + [0.0] * (q - 1),
                            "v": [acc[i] for i in range(q)]})

    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("n", T.DoubleType()),
                           T.StructField("v", T.ArrayType(T.DoubleType()))])
    summed = (clean.select("x", "y").mapInPandas(partial, schema).withColumn("v", array_to_vector("v"))
              .groupBy("i").agg(Summarizer.sum(F.col("v")).alias("v"), F.sum("n").alias("n")))
    zz = np.zeros((q, q))
    n = 0
    for r in summed.collect():  # q rows of q numbers: the model-sized summary
        zz[r["i"]] = r["v"].toArray()
        if r["i"] == 0:
            n = int(r["n"])
    return Moments(names or [f"x{j}" for j in range(p)], zz, n)


def _moments_by_partition(data: DataFrame, cols: list[str], weight: str | None) -> Moments:
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer

    ship_package(data.sparkSession)
    q = len(cols) + 1
    wcol = weight

    def partial(batches):
        import pandas as pd

        acc = np.zeros((q, q))
        count = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            z = np.empty((len(pdf), q))
            z[:, 0] = 1.0
            z[:, 1:] = pdf[cols].to_numpy(dtype=float)
            w = pdf[wcol].to_numpy(dtype=float) if wcol else None
            acc += z.T @ (z * w[:, None]) if w is not None else z.T @ z
            count += len(pdf)
        rows = [[i, float(count) if i == 0 else 0.0, acc[i].tolist()] for i in range(q)]
        yield pd.DataFrame(rows, columns=["i", "n", "v"])

    schema = T.StructType([
        T.StructField("i", T.IntegerType()), T.StructField("n", T.DoubleType()),
        T.StructField("v", T.ArrayType(T.DoubleType())),
    ])
    select = cols + ([wcol] if wcol else [])
    parts = data.select(*[F.col(c).cast("double") for c in select]).mapInPandas(partial, schema)
    summed = (parts.withColumn("v", array_to_vector("v")).groupBy("i")
              .agg(Summarizer.sum(F.col("v")).alias("v"), F.sum("n").alias("n")))
    zz = np.zeros((q, q))
    n = 0
    for r in summed.collect():  # q rows of q numbers: the model-sized summary
        zz[r["i"]] = r["v"].toArray()
        if r["i"] == 0:
            n = int(r["n"])
    return Moments(cols[:-1], zz, n)
