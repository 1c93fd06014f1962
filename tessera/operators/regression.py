"""Least squares from distributed cross-products.

Each partition reduces its rows to X'X, X'y, y'y and n with NumPy inside a
``mapInPandas`` task and Spark sums them; the driver only solves a
features-by-features system. Columns that are linear combinations of earlier
ones are detected by sequential sweeping and reported as aliased (NULL), as
R's ``lm`` does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.distributions import t_two_sided_p
from tessera.operators.stats import summed_arrays


def cross_products(df: DataFrame, features: list[str], y: str, intercept: bool = True):
    """(n, X'X, X'y, y'y) over rows with no NULL among features and y."""
    k = len(features) + (1 if intercept else 0)
    src = df.select(F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
                    F.col(y).cast("double").alias("y")).dropna()

    def part(batches):
        xtx = np.zeros((k, k)); xty = np.zeros(k); yty = 0.0; n = 0
        for b in batches:
            if len(b) == 0:
                continue
            X = np.stack(b["x"].to_numpy()) if len(b) else np.zeros((0, k))
            if X.ndim == 1:
                X = X.reshape(len(b), -1)
            if intercept:
                X = np.hstack([np.ones((len(b), 1)), X])
            v = b["y"].to_numpy(dtype=float)
            xtx += X.T @ X; xty += X.T @ v; yty += float(v @ v); n += len(b)
        yield pd.DataFrame({"m": [[float(n), yty, *xty.tolist(), *xtx.ravel().tolist()]]})

    total = summed_arrays(src.mapInPandas(part, "m array<double>"), "m", 2 + k + k * k)
    return int(total[0]), total[2 + k:].reshape(k, k), total[2:2 + k], float(total[1])


def kept_columns(xtx: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Indices of columns not aliased with earlier ones."""
    kept: list[int] = []
    for j in range(xtx.shape[0]):
        ajj = xtx[j, j]
        if ajj <= 0:
            continue
        if kept:
            a = xtx[np.ix_(kept, kept)]
            b = xtx[kept, j]
            resid = ajj - b @ np.linalg.solve(a, b)
        else:
            resid = ajj
        if resid > tol * ajj:
            kept.append(j)
    return kept


def ols_table(df: DataFrame, features: list[str], y: str, names: list[str] | None = None,
              df_resid: int | None = None) -> DataFrame:
    """Coefficient table of y on an intercept and ``features``: estimate,
    standard error, t and two-sided p; aliased terms are all NULL. The
    residual degrees of freedom default to n minus the number of terms."""
    spark = df.sparkSession
    n, xtx, xty, yty = cross_products(df, features, y)
    terms = ["(Intercept)"] + (names or features)
    kept = kept_columns(xtx)
    a = xtx[np.ix_(kept, kept)]
    inv = np.linalg.inv(a)
    beta = inv @ xty[kept]
    rss = max(float(yty - beta @ xty[kept]), 0.0)
    dof = df_resid if df_resid is not None else n - len(terms)
    sigma2 = rss / dof if dof > 0 else float("nan")
    se = np.sqrt(np.maximum(np.diag(inv) * sigma2, 0.0))
    rows = []
    pos = {j: i for i, j in enumerate(kept)}
    for j, term in enumerate(terms):
        if j in pos:
            i = pos[j]
            rows.append((term, float(beta[i]), float(se[i])))
        else:
            rows.append((term, None, None))
    out = spark.createDataFrame(rows, "term string, estimate double, std_error double")
    out = out.withColumn("t_value", F.try_divide(F.col("estimate"), F.col("std_error")))
    return out.withColumn("p_value", t_two_sided_p(F.col("t_value"), F.lit(float(dof))))


def ols_coefficients(df: DataFrame, features: list[str], y: str) -> tuple[float, np.ndarray]:
    """(intercept, slopes) of least squares; aliased slopes are 0."""
    n, xtx, xty, _ = cross_products(df, features, y)
    kept = kept_columns(xtx)
    beta = np.zeros(len(features) + 1)
    beta[kept] = np.linalg.solve(xtx[np.ix_(kept, kept)], xty[kept])
    return float(beta[0]), beta[1:]


def weighted_quantiles(x: np.ndarray, n: np.ndarray, probs: list[float]) -> np.ndarray:
    """Quantiles (linear interpolation) of sorted distinct values that occur ``n`` times each."""
    ends = np.cumsum(n)
    at = np.array(probs) * (ends[-1] - 1)
    low, high = (x[np.searchsorted(ends, side(at), side="right")] for side in (np.floor, np.ceil))
    return low + (at - np.floor(at)) * (high - low)


def natural_spline(x: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Intercept and natural cubic spline basis at ``x``: one column more than inner knots plus one.

    ``knots`` ascend and differ; the outer two bound the curved part, beyond
    which the curve is straight.
    """
    width = (knots[-1] - knots[0]) or 1.0
    t, k = (x - knots[0]) / width, (knots - knots[0]) / width
    cube = lambda c: np.maximum(t - c, 0) ** 3
    bend = [(cube(c) - cube(k[-1])) / (k[-1] - c) for c in k[:-1]]
    return np.column_stack([np.ones_like(t), t, *(b - bend[-1] for b in bend[:-1])])


def spline_fold_errors(cells: list[tuple], deg_free: int) -> list[float]:
    """Held-out root mean squared error per fold of a natural spline regression.

    ``cells`` holds ``fold, x, n, sum of y, sum of y squared`` for each fold and
    distinct x, which is all that least squares needs. Knots and coefficients
    come from the other folds; a fold without rows in it or beside it is left
    out.
    """
    fold, x, n, y, yy = np.array(cells, float).reshape(-1, 5).T
    errors = []
    for k in np.unique(fold):
        fit, held = fold != k, fold == k
        if not fit.any():
            continue
        values, inverse = np.unique(x[fit], return_inverse=True)
        weight, total = np.bincount(inverse, n[fit]), np.bincount(inverse, y[fit])
        inner = weighted_quantiles(values, weight, [i / deg_free for i in range(1, deg_free)]) if deg_free > 1 else []
        knots = np.unique([values[0], *inner, values[-1]])
        root = np.sqrt(weight)
        coefficients = np.linalg.lstsq(natural_spline(values, knots) * root[:, None], total / root, rcond=None)[0]
        p = natural_spline(x[held], knots) @ coefficients
        errors.append(float(np.sqrt(max((yy[held] - 2 * p * y[held] + n[held] * p * p).sum(), 0.0) / n[held].sum())))
    return errors
