"""Column statistics, correlation and covariance matrices, and distribution helpers.

Summaries are single grouped aggregates whose wide result is turned long
afterwards, so each input row is read once and partially aggregated on the map
side whatever the skew of the grouping key. Matrices come back as long
``(col_a, col_b, value)`` rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.evaluation import prefix_sums
from quarry.session import cut_lineage, ship_package

MATRIX_SCHEMA = T.StructType([
    T.StructField("col_a", T.StringType()),
    T.StructField("col_b", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

#: Distinct values, over all columns, whose ranks every task may hold (16 bytes each).
RANKS_HELD = 1_000_000


def _stat_cols(c: str) -> list[Column]:
    x = F.col(c).cast("double")
    return [
        F.count(x).alias(f"{c}__n"),
        F.avg(x).alias(f"{c}__mean"),
        F.var_samp(x).alias(f"{c}__var"),
        F.min(x).alias(f"{c}__min"),
        F.max(x).alias(f"{c}__max"),
        F.count_if(x != 0).alias(f"{c}__nz"),
    ]


def column_stats(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Per column (and group): n, mean, sample variance (0 for one value), min, max, non-zeros.

    One aggregate over all columns, then one row per column via an exploded
    array of structs.
    """
    by = by or []
    aggs = [e for c in cols for e in _stat_cols(c)]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__n") == 1, F.lit(0.0)).otherwise(F.col(f"{c}__var")).alias("variance"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
            F.col(f"{c}__nz").alias("nonzeros"),
        ) for c in cols
    ])).alias("s")
    return wide.select(*by, per_col).select(*by, "s.*")


def _long_matrix(spark, cols: list[str], values) -> DataFrame:
    rows = [(a, b, values(i, j)) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return spark.createDataFrame(rows, MATRIX_SCHEMA)


def centred_gram(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, means, S)`` with ``S = sum (x - mean)(x - mean)^T`` over rows with no NULL in ``cols``.

    Two passes: one aggregate for the means, then each partition multiplies its
    centred Arrow batches with NumPy and emits one k x k partial; Spark sums the
    partials cell by cell. Centring by the global mean keeps the sums free of
    the cancellation that raw moments suffer on large values.
    """
    k = len(cols)
    x = df.select(*cols).na.drop()
    head = x.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(head["n"])
    if n == 0:
        return 0, np.full(k, np.nan), np.zeros((k, k))
    means = np.array([head[f"m{i}"] for i in range(k)], dtype=float)
    return n, means, gram_around(x, means)


def gram_around(x: DataFrame, means: np.ndarray) -> np.ndarray:
    """``sum (x - means)(x - means)^T`` over the rows of ``x``, which has no NULL."""
    ship_package(x.sparkSession)
    k = len(means)

    def partial(batches):
        acc = np.zeros((k, k))
        for pdf in batches:
            centred = pdf.to_numpy(dtype=float) - means
            acc += centred.T @ centred
        yield pd.DataFrame({"cells": [acc.ravel()]})

    sums = (x.mapInPandas(partial, "cells array<double>")
            .select(F.posexplode("cells").alias("pos", "v"))
            .groupBy("pos").agg(F.sum("v").alias("v")).collect())
    gram = np.zeros(k * k)
    for r in sums:
        gram[r["pos"]] = r["v"]
    return gram.reshape(k, k)


def covariance_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sample covariance (divisor n - 1) of every ordered column pair; NULL when n < 2."""
    n, _, gram = centred_gram(df, cols)
    cov = gram / (n - 1) if n >= 2 else None
    return _long_matrix(df.sparkSession, cols, lambda i, j: None if cov is None else float(cov[i, j]))


def pearson_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair; NULL if either column is constant."""
    n, _, gram = centred_gram(df, cols)
    diag = np.diag(gram)
    constant = _constant_flags(df, cols)

    def corr(i, j):
        if n < 2 or constant[i] or constant[j] or not diag[i] or not diag[j]:
            return None
        if i == j:
            return 1.0
        return max(-1.0, min(1.0, float(gram[i, j] / math.sqrt(diag[i] * diag[j]))))

    return _long_matrix(df.sparkSession, cols, corr)


def average_ranks(x: DataFrame, cols: list[str], n: int) -> DataFrame:
    """``(position, value, rank)`` of each column's distinct values; ``x`` has ``n`` rows and no NULL.

    Rows are first counted by value, so a value that most rows share is one row. Its
    average rank follows from the number of rows with smaller values, a running total.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("position"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)]))
    counts = cut_lineage(x.select(cells.alias("cell")).groupBy("cell").agg(F.count("*").alias("n")))
    upto = F.col("cum_n") - F.col("cell.position") * F.lit(n)
    return cut_lineage(prefix_sums(counts, "cell", ["n"], descending=False).select("cell.*", (upto - (F.col("n") - 1) / 2).alias("rank")))


def rank_gram(df: DataFrame, cols: list[str], held_values: int = RANKS_HELD) -> tuple[np.ndarray, list[bool]]:
    """The Gram matrix of centred average ranks over rows with no NULL, and which columns are constant.

    Tasks look ranks up in tables of at most ``held_values`` values in all; columns with more
    distinct values than fit are joined with their ranks instead.
    """
    ship_package(df.sparkSession)
    x = df.select(*cols).na.drop()
    n = x.count()
    ranks = average_ranks(x, cols, n)
    sizes = {r["position"]: r["count"] for r in ranks.groupBy("position").count().collect()}
    held, room = [], held_values
    for i in sorted(sizes, key=sizes.get):
        if sizes[i] > room:
            own = ranks.where(F.col("position") == i).select(F.col("value").alias("_value"), F.col("rank").alias("_rank"))
            x = x.join(own, F.col(cols[i]).cast("double") == F.col("_value")).drop(cols[i], "_value").withColumnRenamed("_rank", cols[i])
        else:
            held.append(i)
            room -= sizes[i]
    found = ranks.where(F.col("position").isin(held)).toPandas().sort_values(["position", "value"])
    tables = {cols[i]: (t["value"].to_numpy(), t["rank"].to_numpy()) for i, t in found.groupby("position")}
    tables = df.sparkSession.sparkContext.broadcast(tables)

    def look_up(batches):
        for rows in batches:
            known = {c: ranks[np.searchsorted(values, rows[c].to_numpy(dtype=float))] for c, (values, ranks) in tables.value.items()}
            yield pd.DataFrame({c: known.get(c, rows[c]) for c in cols})

    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in cols])
    ranked = x.select(*cols).mapInPandas(look_up, schema)
    return gram_around(ranked, np.full(len(cols), (n + 1) / 2)), [sizes.get(i, 0) < 2 for i in range(len(cols))]


def spearman_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Spearman rank correlation (ties share the average rank); NULL for constant columns.

    Rows with a NULL in any of the columns are left out. Only the k x k matrix reaches the driver.
    """
    gram, constant = rank_gram(df, cols)

    def corr(i, j):
        if constant[i] or constant[j]:
            return None
        return 1.0 if i == j else max(-1.0, min(1.0, float(gram[i, j] / math.sqrt(gram[i, i] * gram[j, j]))))

    return _long_matrix(df.sparkSession, cols, corr)


def _constant_flags(df: DataFrame, cols: list[str]) -> list[bool]:
    row = df.agg(*[(F.min(c) == F.max(c)).alias(f"k{i}") for i, c in enumerate(cols)]).first()
    return [row[f"k{i}"] is not False for i in range(len(cols))]


def pearson_pair(x: str, y: str) -> Column:
    """Pearson of two columns as an aggregate; NULL when either side is constant."""
    cov = F.covar_samp(F.col(x).cast("double"), F.col(y).cast("double"))
    sx, sy = F.stddev_samp(F.col(x).cast("double")), F.stddev_samp(F.col(y).cast("double"))
    return F.when((sx > 0) & (sy > 0), F.least(F.greatest(cov / (sx * sy), F.lit(-1.0)), F.lit(1.0)))


def spearman_pair(df: DataFrame, x: str, y: str) -> float | None:
    """Spearman correlation of two columns; None when either is constant."""
    return spearman_matrix(df, [x, y]).where((F.col("col_a") == x) & (F.col("col_b") == y)).first()["value"]
