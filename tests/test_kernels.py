"""Kernel classifiers and prediction grids, on made-up points and on the housing table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.kernels import Kernel, fit_kernel_svm, half_open_steps, input_grid, nystroem_basis
from quarry.plans import housing_grids


@pytest.mark.parametrize("kernel", [Kernel("rbf", 0.7), Kernel("poly")])
def test_nystroem_features_give_back_the_kernel(kernel):
    x = np.random.default_rng(1).normal(size=(40, 2))
    features = kernel(x, x) @ nystroem_basis(kernel, x)
    assert np.allclose(features @ features.T, kernel(x, x), atol=1e-5)


def test_ring_is_learned_by_rbf(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(-2, 2, size=(600, 2))
    rows = [(float(a), float(b), int(a * a + b * b < 1.5)) for a, b in x]
    df = spark.createDataFrame([*rows, (None, 0.0, 1)], "a double, b double, inside int")
    model = fit_kernel_svm(df, ["a", "b"], "inside", Kernel("rbf", 0.7))
    scored = df.select("inside", model.predict("a", "b").alias("p"))
    assert scored.where("p is null").count() == 1
    assert scored.where("p is not null").agg(F.avg((F.col("p") == F.col("inside")).cast("int"))).first()[0] > 0.95


def test_equal_labels_give_equal_predictions(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "a double, y int")
    assert {r[0] for r in df.select(fit_kernel_svm(df, ["a"], "y", Kernel("rbf")).predict("a")).collect()} == {1}


def test_grid_is_half_open_and_padded(spark):
    assert [half_open_steps(0, 3, 1), half_open_steps(0, 3.1, 1), half_open_steps(2, 2, 1), half_open_steps(2, 2, 1, pad=1)] == [3, 4, 0, 2]
    df = spark.createDataFrame([(0.5, 10.0), (2.5, 14.0)], "a double, b double")
    assert sorted((r["a"], r["b"]) for r in input_grid(df, "a", "b", (1, 2)).collect()) == [(0.5, 10), (0.5, 12), (1.5, 10), (1.5, 12)]


def test_housing_kernels_share_a_grid_and_learn(spark, sf001):
    plain = housing_grids.kernel_svm_decision_grid(spark, sf001).toPandas()
    assert list(plain.columns) == ["kernel", "income", "age", "predicted", "accuracy"]
    grids = [set(zip(g["income"], g["age"])) for _, g in plain.groupby("kernel")]
    assert len(grids) == 3 and grids[0] == grids[1] == grids[2]
    assert plain.groupby("kernel")["accuracy"].nunique().eq(1).all()
    assert plain.loc[plain["kernel"] == "rbf", "accuracy"].iloc[0] >= 0.65
