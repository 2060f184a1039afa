"""Rank correlation from counts per value against MLlib's, on made-up columns with many ties."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation

from quarry.operators import stats


@pytest.mark.parametrize("held", [1_000_000, 60, 0])
def test_ranks_from_counts_equal_ranks_of_rows(spark, held):
    rng = np.random.default_rng(1)
    zeros = np.where(rng.random(3000) < 0.8, 0.0, rng.integers(-3, 40, 3000))
    rows = np.stack([zeros, rng.normal(size=3000) + zeros, rng.integers(0, 3, 3000), np.full(3000, 7.0)], axis=1)
    cols = ["a", "b", "c", "constant"]
    df = spark.createDataFrame(rows.tolist(), ", ".join(f"{c} double" for c in cols))
    want = Correlation.corr(VectorAssembler(inputCols=cols[:3], outputCol="v").transform(df), "v", "spearman").first()[0].toArray()
    gram, constant = stats.rank_gram(df, cols, held_values=held)
    size = np.sqrt(np.diag(gram)[:3])
    assert constant == [False, False, False, True]
    assert np.allclose(gram[:3, :3] / np.outer(size, size), want, atol=1e-9)


def test_missing_values_and_no_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 3.0), (None, 9.0)], "a double, b double")
    assert stats.spearman_pair(df, "a", "b") == pytest.approx(0.5)
    assert stats.spearman_pair(df.limit(0), "a", "b") is None
