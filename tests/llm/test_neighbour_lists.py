"""Vector search on made-up vectors in tight groups and without any structure."""

import numpy as np
import pytest

from quarry.llm import neighbours


def search(spark, x):
    rows = [(k, r.tolist()) for k, r in enumerate(x)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    for q in range(0, len(x), 50):
        score = unit @ unit[q]
        score[q] = -9
        hits += len(found[q] & set(np.argsort(-score)[:5].tolist()))
    assert all(len(v) == 5 for v in found.values())
    return hits / (5 * len(found))


@pytest.mark.parametrize("spread", [0.05, None])
def test_every_query_gets_its_neighbours(spark, spread):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(10_000, 16)) if spread is None else rng.normal(size=(200, 16))[rng.integers(0, 200, 10_000)] + spread * rng.normal(size=(10_000, 16))
    assert search(spark, x) >= 0.95


def test_queries_with_empty_lists_are_compared_with_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "learned_ratio", lambda *_: 0.0)  # lists beside the nearest aren't read
    monkeypatch.setattr(neighbours, "LIST_SIZE", 2)
    x = np.random.default_rng(4).normal(size=(300, 8))
    search(spark, x)
