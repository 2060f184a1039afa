"""Bounded searches and repeated fits against plain versions of them."""

import numpy as np
import pytest

from quarry.operators.top_products import blocks_by_length, open_blocks, top_products
from quarry.plans import clicks, points, ratings


def _vectors(spark, matrix, name):
    return spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(matrix)], f"{name} long, vector array<float>")


@pytest.mark.parametrize("sign", [1, -1])
def test_top_products_equal_scoring_every_item(spark, sign):
    """Small whole numbers make many ties; with negative products all bounds stay open."""
    rng = np.random.default_rng(5)
    users, items = rng.integers(0, 4, (30, 3)), sign * rng.integers(0, 6, (90, 3))
    users[0] = items[0] = 0
    got = {(r["user_id"], r["rank"]): (r["item_id"], r["score"]) for r in
           top_products(_vectors(spark, users, "user_id"), _vectors(spark, items, "item_id"), 4, items_per_block=10).collect()}
    scores = users @ items.T
    want = {(u, rank + 1): (int(i), float(scores[u, i])) for u in range(30)
            for rank, i in enumerate(sorted(range(90), key=lambda i: (-scores[u, i], i))[:4])}
    assert got == want


def test_top_products_of_few_or_no_items(spark):
    users = _vectors(spark, [[1.0], [2.0]], "user_id")
    assert top_products(users, _vectors(spark, [[3.0], [4.0]], "item_id"), 5).count() == 4
    assert top_products(users, _vectors(spark, [[3.0]], "item_id").limit(0), 5).count() == 0


def test_short_vectors_are_not_read(spark):
    """One long item per user direction: blocks of short vectors can't hold the best item."""
    items = blocks_by_length(_vectors(spark, [[100.0, 100.0]] * 10 + [[1.0, 1.0]] * 40, "item_id"), 10)
    tops = [r[0] for r in items.groupBy("block").agg({"length": "max"}).orderBy("block").select("max(length)").collect()]
    users = _vectors(spark, [[1.0, 2.0], [3.0, 1.0]], "user_id")
    first = spark.createDataFrame([(0, 1, 300.0), (1, 1, 400.0)], "user_id long, rank int, score double")
    later = sum(top > 100 for top in tops[1:])  # block edges come from a sample
    assert open_blocks(users, first, tops, 1).count() == 2 * later


def test_recommendations_for_chosen_users_equal_those_for_all(spark, sf0001):
    everyone = ratings.als_recommendations(spark, sf0001)
    some = [r[0] for r in everyone.select("user_id").distinct().orderBy("user_id").limit(3).collect()]
    few = ratings.als_recommendations(spark, sf0001, users=some + some[:1])
    want = {(r["user_id"], r["rank"]): r["predicted_rating"] for r in everyone.where(everyone.user_id.isin(some)).collect()}
    got = {(r["user_id"], r["rank"]): r["predicted_rating"] for r in few.collect()}
    assert got.keys() == want.keys() and all(got[key] == pytest.approx(want[key], abs=1e-3) for key in want)


def test_best_of_several_kmeans_starts(spark):
    """Groups of very unequal distance, where single random starts often share one group."""
    rng = np.random.default_rng(3)
    middles = [(0, 0, 0), (1, 0, 0), (50, 0, 0), (51, 0, 0), (0, 80, 0)]
    rows = [tuple(float(x) for x in np.array(m) + rng.normal(0, 0.05, 3)) for m in middles for _ in range(40)]
    data = points._vectors(spark.createDataFrame(rows, "x1 double, x2 double, x3 double")).cache()
    costs = [points.best_kmeans(data, 5, seeds=[seed], start="random").summary.trainingCost for seed in range(6)]
    best = points.best_kmeans(data, 5, seeds=range(6), start="random").summary.trainingCost
    assert max(costs) > 1.01 * min(costs)
    assert best == pytest.approx(min(costs))


def test_click_sweep_has_one_error_per_setting(spark, sf001):
    rows = clicks.click_model_sweep(spark, sf001).collect()
    assert [(r["model"], r["tune_key"], r["tune_value"]) for r in sorted(rows, key=lambda r: clicks.SWEEP.index(tuple(r)[:3]))] == list(clicks.SWEEP)
    assert all(0 <= r["test_error"] <= 1 for r in rows)
