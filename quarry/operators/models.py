"""Model fitting helpers built on one-pass sufficient statistics.

Least-squares fits (straight line, polynomial, gradient descent) only need a
handful of sums over the table; those are one aggregate, and the small solve
happens on the driver. Iterative recurrences that are linear in those sums
(full-batch gradient descent) then run on the driver without re-reading data.
"""

from __future__ import annotations

import math
from math import comb

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _slope_p_value(points: DataFrame) -> float:
    """Two-sided p value of the slope of y on x."""
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(points)
    return float(LinearRegression(labelCol="y", solver="normal").fit(rows).summary.pValues[0])


def fit_line(df: DataFrame, x: str, y: str) -> dict:
    """Least-squares line of y on x: n, slope, intercept, r, two-sided p of the slope, its standard error."""
    X, Y = F.col(x).cast("double"), F.col(y).cast("double")
    d = df.where(X.isNotNull() & Y.isNotNull())
    row = d.agg(F.count(F.lit(1)).alias("n"), F.avg(X).alias("mx"), F.avg(Y).alias("my"),
                F.var_pop(X).alias("vx"), F.var_pop(Y).alias("vy"), F.covar_pop(X, Y).alias("cxy")).first()
    n = row["n"]
    out = {"n": n, "slope": None, "intercept": None, "r": None, "p_value": None, "std_err": None}
    if n < 2 or not row["vx"]:
        return out
    sxx, syy, sxy = row["vx"] * n, row["vy"] * n, row["cxy"] * n
    slope = sxy / sxx
    out["slope"] = slope
    out["intercept"] = row["my"] - slope * row["mx"]
    if syy > 0:
        out["r"] = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
    if n > 2:
        sse = max(syy - slope * sxy, 0.0)
        se = math.sqrt(sse / (n - 2) / sxx)
        out["std_err"] = se
        out["p_value"] = 0.0 if se == 0 else _slope_p_value(d.select(X.alias("x"), Y.alias("y")))
    return out


def fit_polynomial(df: DataFrame, x: str, y: str, degree: int = 4) -> list[float]:
    """Least-squares polynomial coefficients c0..c_degree of raw x.

    x is standardised before forming the power sums (one aggregate), which
    keeps the normal equations well conditioned; the solution is mapped back
    to powers of raw x by binomial expansion.
    """
    X, Y = F.col(x).cast("double"), F.col(y).cast("double")
    d = df.where(X.isNotNull() & Y.isNotNull())
    head = d.agg(F.avg(X).alias("m"), F.stddev_pop(X).alias("s")).first()
    m, s = head["m"], head["s"]
    if m is None:
        return [None] * (degree + 1)
    s = s or 1.0
    u = (X - F.lit(m)) / F.lit(s)
    aggs = [F.sum(F.pow(u, F.lit(k))).alias(f"u{k}") for k in range(2 * degree + 1)]
    aggs += [F.sum(F.pow(u, F.lit(k)) * Y).alias(f"uy{k}") for k in range(degree + 1)]
    row = d.agg(*aggs).first()
    A = np.array([[row[f"u{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)], dtype=float)
    b = np.array([row[f"uy{i}"] for i in range(degree + 1)], dtype=float)
    beta = np.linalg.lstsq(A, b, rcond=None)[0]
    coef = np.zeros(degree + 1)
    for k, bk in enumerate(beta):
        for j in range(k + 1):
            coef[j] += bk * comb(k, j) * (-m) ** (k - j) / s ** k
    return [float(c) for c in coef]


def exact_mean_square(residual: Column) -> Column:
    """Mean of squared residuals summed as decimals: the same value whatever the task order."""
    sq = (residual * residual).cast("decimal(38,12)")
    return F.avg(sq).cast("double")


def gradient_descent_sums(df: DataFrame, features: list[str], label: str) -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, G, b)`` with ``G = sum x x^T`` and ``b = sum y x`` over rows with no NULL."""
    k = len(features)
    xs = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    cond = y.isNotNull()
    for c in xs:
        cond = cond & c.isNotNull()
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(xs[i] * xs[j]).alias(f"g{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(y * xs[i]).alias(f"b{i}") for i in range(k)]
    row = df.where(cond).agg(*aggs).first()
    G = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            G[i, j] = G[j, i] = row[f"g{i}_{j}"] or 0.0
    b = np.array([row[f"b{i}"] or 0.0 for i in range(k)])
    return int(row["n"]), G, b


def gradient_descent(n: int, G: np.ndarray, b: np.ndarray, iterations: int = 100, step: float = 1e-5,
                     tol: float = 1e-3) -> tuple[np.ndarray, int]:
    """Full-batch least squares with no intercept, step ``step / sqrt(t)``, from w = 0.

    The mean gradient ``(G w - b) / n`` is exactly the per-row mean of
    ``(w . x - y) x``, so each iteration needs no pass over the data. Stops
    after iteration t once the move is below ``tol * max(|w|, 1)``.
    """
    w = np.zeros(len(b))
    if n == 0:
        return w, 0
    t = 0
    for t in range(1, iterations + 1):
        g = (G @ w - b) / n
        new = w - (step / math.sqrt(t)) * g
        moved = float(np.linalg.norm(new - w))
        w = new
        if moved < tol * max(float(np.linalg.norm(w)), 1.0):
            break
    return w, t


def dot_expr(weights, features: list[str]) -> Column:
    """``w . x`` as a column expression."""
    expr = F.lit(0.0)
    for w, f in zip(weights, features):
        expr = expr + F.lit(float(w)) * F.col(f).cast("double")
    return expr
