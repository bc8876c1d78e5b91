"""Least squares and penalized linear models solved from distributed moments.

The data pass is :func:`design_moments` (one Spark aggregate). What runs on the driver is
a p x p solve, the same split MLlib's normal-equation solver makes. Scoring many candidate
coefficient vectors against many rows runs inside Spark tasks, in Arrow batches, and is
aggregated before anything is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.labels import two_sided_t_p
from .moments import Moments, design_moments

INTERCEPT = "(Intercept)"


@dataclass
class LinearFit:
    """Coefficients on named terms plus an intercept; NaN marks an aliased term."""

    terms: list[str]
    intercept: float
    coef: np.ndarray
    std_error: np.ndarray | None = None
    intercept_se: float | None = None
    df_resid: int | None = None
    extra: dict = field(default_factory=dict)

    def prediction(self):
        """Column expression intercept + sum coef * term (aliased terms contribute nothing)."""
        expr = F.lit(float(self.intercept))
        for t, b in zip(self.terms, self.coef):
            if np.isfinite(b) and b != 0.0:
                expr = expr + F.lit(float(b)) * F.col(t)
            elif np.isfinite(b):
                expr = expr + F.lit(0.0) * F.col(t)  # keeps NULL propagation for used terms
        return expr


def _aliased(gram: np.ndarray, tol: float = 1e-9) -> list[bool]:
    """Mark columns that are linear combinations of earlier columns (in order)."""
    kept: list[int] = []
    out = []
    for j in range(gram.shape[0]):
        gjj = gram[j, j]
        if kept:
            g_k = gram[np.ix_(kept, kept)]
            g_kj = gram[kept, j]
            sol = np.linalg.lstsq(g_k, g_kj, rcond=None)[0]
            resid = gjj - g_kj @ sol
        else:
            resid = gjj
        is_alias = not (resid > tol * max(gjj, 1e-300)) or gjj <= 0
        out.append(is_alias)
        if not is_alias:
            kept.append(j)
    return out


def ols_from_moments(m: Moments) -> LinearFit:
    """Least squares with intercept; aliased terms get NaN estimates and statistics."""
    q = m.p + 1
    gram = m.zz[:q, :q]
    xty = m.zz[:q, -1]
    alias = _aliased(gram)
    keep = [j for j in range(q) if not alias[j]]
    gk = gram[np.ix_(keep, keep)]
    beta_k = np.linalg.solve(gk, xty[keep])
    rss = m.yty - 2 * beta_k @ xty[keep] + beta_k @ gk @ beta_k
    df_resid = m.n_rows - len(keep)
    beta = np.full(q, np.nan)
    se = np.full(q, np.nan)
    beta[keep] = beta_k
    if df_resid > 0:
        sigma2 = max(rss, 0.0) / df_resid
        cov = sigma2 * np.linalg.inv(gk)
        se[keep] = np.sqrt(np.clip(np.diag(cov), 0, None))
    return LinearFit(m.names, float(beta[0]), beta[1:], se[1:], float(se[0]), df_resid, {"rss": rss})


def fit_ols(df: DataFrame, terms: list[str], label: str = "log_ingtot", weight: str | None = None) -> LinearFit:
    """Least squares of ``label`` on ``terms`` with intercept, rows with a NULL used value dropped."""
    return ols_from_moments(design_moments(df, terms, label, weight))


def coefficient_table(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """term, estimate, std_error, t_value, p_value (two-sided t with n - p degrees)."""
    rows = [(INTERCEPT, _num(fit.intercept), _num(fit.intercept_se))]
    if fit.std_error is None:
        rows += [(t, _num(b), None) for t, b in zip(fit.terms, fit.coef)]
    else:
        rows += [(t, _num(b), _num(s)) for t, b, s in zip(fit.terms, fit.coef, fit.std_error)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
                           T.StructField("std_error", T.DoubleType())])
    tab = spark.createDataFrame(rows, schema)
    t = F.try_divide(F.col("estimate"), F.col("std_error"))
    dfr = F.lit(float(fit.df_resid or 0))
    return tab.select("term", "estimate", "std_error", t.alias("t_value"),
                      F.when(t.isNotNull() & (dfr > 0), two_sided_t_p(t, dfr)).alias("p_value"))


def _num(v):
    return None if v is None or not np.isfinite(v) else float(v)


# ---------------------------------------------------------------------------------------------
# Penalized least squares: SSE/(2n) + lambda*alpha*|b|_1 + lambda*(1-alpha)*|b|^2/(2*sd_y)


def lambda_max(m: Moments, alpha: float) -> float:
    """Smallest penalty at which every slope is zero (alpha floored at 0.001 for ridge)."""
    _, _, _, cxy = m.centered()
    return float(np.max(np.abs(cxy))) / max(alpha, 1e-3) if cxy.size else 0.0


def auto_lambdas(m: Moments, alpha: float, n_lambda: int = 300, ratio: float = 1e-4) -> np.ndarray:
    lmax = lambda_max(m, alpha)
    return np.exp(np.linspace(np.log(lmax), np.log(lmax * ratio), n_lambda))


def coordinate_descent(cov: np.ndarray, cxy: np.ndarray, l1: float, l2: float, beta0: np.ndarray,
                       tol: float = 1e-9, max_sweeps: int = 2000) -> np.ndarray:
    """Minimize b'Cb/2 - c'b + l1|b|_1 + l2|b|^2/2 by cyclic coordinate descent.

    Works on the p x p covariance only; an active-set pass repeats over nonzero
    coordinates and a full sweep confirms convergence.
    """
    beta = beta0.copy()
    p = len(cxy)
    diag = np.diag(cov)
    grad_part = cov @ beta  # C b
    scale = np.maximum(diag, 1e-12)

    def sweep(idx):
        delta = 0.0
        for j in idx:
            d = diag[j] + l2
            if d <= 0:
                continue
            r = cxy[j] - grad_part[j] + diag[j] * beta[j]
            new = np.sign(r) * max(abs(r) - l1, 0.0) / d
            diff = new - beta[j]
            if diff != 0.0:
                grad_part[:] += cov[:, j] * diff
                beta[j] = new
                delta = max(delta, abs(diff) * np.sqrt(scale[j]))
        return delta

    all_idx = range(p)
    for _ in range(max_sweeps):
        if sweep(all_idx) < tol:
            break
        for _ in range(max_sweeps):
            active = np.flatnonzero(beta)
            if sweep(active) < tol:
                break
    return beta


def batch_coordinate_descent(cov: np.ndarray, cxy: np.ndarray, l1: np.ndarray, l2: np.ndarray,
                             start: np.ndarray, tol: float = 1e-8, max_sweeps: int = 3000) -> np.ndarray:
    """Solve many penalized quadratics at once: row k minimizes b'Cb/2 - c'b + l1_k|b|_1 + l2_k|b|^2/2.

    ``cxy`` is the c of all rows, or has one column for each.
    Coordinates are updated for all rows together (vectorized over candidates), keeping
    R = B C current with rank-one updates. As in pathwise solvers, sweeps alternate between
    the active set (columns non-zero in some row) until it settles and one full sweep that
    confirms no other column enters.
    """
    b = np.array(start, dtype=float, copy=True)
    k, p = b.shape
    if k == 0 or p == 0:
        return b
    l1 = np.broadcast_to(np.asarray(l1, float), (k,))
    l2 = np.broadcast_to(np.asarray(l2, float), (k,))
    diag = np.diag(cov).copy()
    scale = np.sqrt(np.maximum(diag, 1e-12))
    r = b @ cov

    def sweep(cols) -> float:
        delta = 0.0
        for j in cols:
            denom = diag[j] + l2
            old = b[:, j]
            z = cxy[j] - r[:, j] + diag[j] * old
            new = np.where(denom > 0, np.sign(z) * np.maximum(np.abs(z) - l1, 0.0) / np.where(denom > 0, denom, 1.0), 0.0)
            d = new - old
            if np.any(d != 0.0):
                b[:, j] = new
                r[:] += np.outer(d, cov[j])
                delta = max(delta, float(np.max(np.abs(d))) * scale[j])
        return delta

    sweeps = 0
    everything = range(p)
    while sweeps < max_sweeps:
        sweeps += 1
        if sweep(everything) < tol:
            break
        active = np.flatnonzero(np.any(b != 0.0, axis=0))
        while sweeps < max_sweeps:
            sweeps += 1
            if sweep(active) < tol:
                break
    return b


def ridge_path(cov: np.ndarray, cxy: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Ridge solutions for many penalties from one eigendecomposition of the covariance."""
    vals, vecs = np.linalg.eigh(cov)
    proj = vecs.T @ cxy
    denom = vals[None, :] + l2[:, None]
    safe = np.where(np.abs(denom) > 1e-12, denom, np.inf)
    return (proj[None, :] / safe) @ vecs.T


def elastic_net_path(m: Moments, alpha: float, lambdas, sd_scaled_l2: bool = True,
                     chunk: int = 64, tol: float = 1e-8, max_sweeps: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    """Intercepts (L) and slopes (L x p) for each lambda.

    The l2 part carries the 1/sd_y factor of the label-scaled objective. Penalties at or
    above lambda_max give all-zero slopes; the rest are solved in chunks from large to
    small, each chunk starting from the previous chunk's smallest-penalty solution.
    Returned in the given order.
    """
    xm, ym, cov, cxy = m.centered()
    sd_y = np.sqrt(max(m.yty / m.sw - ym * ym, 0.0)) if sd_scaled_l2 else 1.0
    sd_y = sd_y if sd_y > 0 else 1.0
    lambdas = np.asarray(lambdas, dtype=float)
    coefs = np.zeros((len(lambdas), m.p))
    if m.p == 0 or len(lambdas) == 0:
        return ym - coefs @ xm, coefs
    if alpha == 0:
        coefs = ridge_path(cov, cxy, lambdas / sd_y)
        return ym - coefs @ xm, coefs
    lmax = float(np.max(np.abs(cxy))) / alpha
    order = np.argsort(-lambdas, kind="stable")
    todo = [i for i in order if lambdas[i] < lmax]
    warm = np.zeros(m.p)
    for s in range(0, len(todo), chunk):
        idx = np.asarray(todo[s:s + chunk])
        lam = lambdas[idx]
        sol = batch_coordinate_descent(cov, cxy, lam * alpha, lam * (1 - alpha) / sd_y,
                                       np.tile(warm, (len(idx), 1)), tol=tol, max_sweeps=max_sweeps)
        coefs[idx] = sol
        warm = sol[-1]
    intercepts = ym - coefs @ xm
    return intercepts, coefs


def path_table(spark: SparkSession, terms: list[str], lambdas, intercepts, coefs) -> DataFrame:
    """Long table (lambda, term, estimate) with zeros listed; size is lambdas x terms.

    One row per lambda leaves the driver (its coefficient array); the long form is built
    on the executors.
    """
    names = [INTERCEPT] + list(terms)
    rows = [(float(lam), [float(b0)] + [float(v) for v in b]) for lam, b0, b in zip(lambdas, intercepts, coefs)]
    wide = spark.createDataFrame(rows, "lambda double, estimates array<double>")
    cells = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("term"), F.col("estimates").alias("estimate"))
    return wide.select("lambda", F.inline(cells)).select("lambda", "term", "estimate")


def interpolate_path(lambdas, intercepts, coefs, requested):
    """Coefficients at requested lambdas: linear between path values, clamped at the ends."""
    lam = np.asarray(lambdas, float)
    order = np.argsort(lam)
    lam, b0, b = lam[order], np.asarray(intercepts)[order], np.asarray(coefs)[order]
    out0, out = [], []
    for s in np.asarray(requested, float):
        s = min(max(s, lam[0]), lam[-1])
        k = int(np.searchsorted(lam, s))
        if k < len(lam) and lam[k] == s:
            out0.append(b0[k]); out.append(b[k]); continue
        lo, hi = k - 1, k
        f = (s - lam[lo]) / (lam[hi] - lam[lo])
        out0.append(b0[lo] + f * (b0[hi] - b0[lo]))
        out.append(b[lo] + f * (b[hi] - b[lo]))
    return np.array(out0), np.array(out)
