"""Kernel classifiers of any input size, by Nyström features, and predictions over a grid.

A kernel machine compares every row with every other. Here each row is compared with a
bounded set of landmark rows only. The inverse square root of the landmarks' own kernel
matrix turns these comparisons into features whose dot products come close to the
kernel, so that a linear classifier on them is the kernel classifier.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage, ship_package

LANDMARKS = 128


@dataclass(frozen=True)
class Kernel:
    """``rbf``: exp(-gamma |x - y|^2); ``poly``: (gamma x.y + 1)^degree; ``sigmoid``: tanh(gamma x.y)."""

    kind: str
    gamma: float = 0.5
    degree: int = 3

    def __call__(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        dot = x @ y.T
        if self.kind == "rbf":
            return np.exp(-self.gamma * np.maximum((x**2).sum(axis=1)[:, None] - 2 * dot + (y**2).sum(axis=1), 0))
        if self.kind == "poly":
            return (self.gamma * dot + 1) ** self.degree
        if self.kind == "sigmoid":
            return np.tanh(self.gamma * dot)
        raise ValueError(f"unknown kernel {self.kind!r}")


def nystroem_basis(kernel: Kernel, landmarks: np.ndarray) -> np.ndarray:
    """Inverse square root of the landmarks' kernel matrix, on the directions in which it is positive."""
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    keep = values > 1e-8 * max(values.max(), 1e-300)
    return vectors[:, keep] / np.sqrt(values[keep])


@dataclass(frozen=True)
class KernelSVM:
    """A fitted classifier: its decision is the weighted kernel to the landmarks, plus a constant."""

    kernel: Kernel
    mean: np.ndarray
    deviation: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    intercept: float

    def predict(self, *inputs: str | Column) -> Column:
        """0 or 1 for each row, from the inputs in the order of the fit; NULL if one of them is."""
        model = self

        @F.pandas_udf("int")
        def label(rows: pd.DataFrame) -> pd.Series:
            x = (rows.to_numpy(dtype=float) - model.mean) / model.deviation
            return pd.Series(model.kernel(x, model.landmarks) @ model.weights + model.intercept > 0).astype("int32")

        columns = [F.col(c) if isinstance(c, str) else c for c in inputs]
        known = F.lit(True)
        for c in columns:
            known = known & c.isNotNull()
        return F.when(known, label(F.struct(*[F.coalesce(c.cast("double"), F.lit(0.0)).alias(f"x{k}") for k, c in enumerate(columns)])))


def fit_kernel_svm(df: DataFrame, inputs: list[str], label: str, kernel: Kernel, penalty: float = 1.0,
                   landmarks: int = LANDMARKS, iterations: int = 100) -> KernelSVM:
    """Fit on the rows of ``df`` that have all inputs and a label of 0 or 1.

    Inputs are brought to mean 0 and deviation 1. At most ``landmarks`` distinct rows, those of the smallest hash, are
    landmarks; all rows are learned from. If all labels are equal, so are all predictions.
    """
    ship_package(df.sparkSession)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in inputs], F.col(label).cast("double").alias("label")).na.drop()
    stats = rows.agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"), *[f(c) for c in inputs for f in (F.avg, F.stddev_pop)]).first()
    if not stats["n"]:
        raise ValueError("no row has all inputs and a label")
    mean, deviation = np.array(stats[3::2], dtype=float), np.array([s or 1.0 for s in stats[4::2]], dtype=float)
    chosen = rows.select(*inputs).distinct().orderBy(F.xxhash64(*inputs), *inputs).limit(landmarks)
    marks = (np.array([tuple(r) for r in chosen.collect()], dtype=float) - mean) / deviation
    if stats["low"] == stats["high"]:
        return KernelSVM(kernel, mean, deviation, marks, np.zeros(len(marks)), 1.0 if stats["high"] else -1.0)
    basis = nystroem_basis(kernel, marks)

    @F.pandas_udf("array<double>")
    def features(x: pd.DataFrame) -> pd.Series:
        return pd.Series(list(kernel((x.to_numpy() - mean) / deviation, marks) @ basis))

    data = cut_lineage(rows.select("label", array_to_vector(features(F.struct(*inputs))).alias("features")))
    model = LinearSVC(regParam=1.0 / (penalty * stats["n"]), maxIter=iterations, standardization=False).fit(data)
    return KernelSVM(kernel, mean, deviation, marks, basis @ model.coefficients.toArray(), float(model.intercept))


def half_open_steps(low: float, high: float, step: float, pad: float = 0.0) -> int:
    """How many of ``low - pad``, ``low - pad + step``, ... are below ``high + pad``."""
    low, high = low - pad, high + pad
    count = max(0, math.ceil((high - low) / step))
    return count + (low + count * step < high) - (count > 0 and low + (count - 1) * step >= high)


def input_grid(df: DataFrame, x: str, y: str, steps: tuple[float, float], pad: float = 0.0) -> DataFrame:
    """``x_step, y_step`` and the inputs ``x, y`` at each point of a grid over their ranges in ``df``.

    Both ranges are first widened by ``pad`` at each end; the upper ends are left out.
    Any model that takes the two columns can score it. Without values there are no points.
    """
    low_x, high_x, low_y, high_y = df.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    empty = low_x is None or low_y is None
    nx, ny = (0, 0) if empty else (half_open_steps(low_x, high_x, steps[0], pad), half_open_steps(low_y, high_y, steps[1], pad))
    at = df.sparkSession.range(nx * ny).select((F.col("id") % max(nx, 1)).cast("int").alias("x_step"), F.floor(F.col("id") / max(nx, 1)).cast("int").alias("y_step"))
    return at.withColumns({x: F.lit(float(low_x or 0) - pad) + F.col("x_step") * float(steps[0]), y: F.lit(float(low_y or 0) - pad) + F.col("y_step") * float(steps[1])})
