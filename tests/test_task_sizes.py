"""Jobs whose tasks once grew with the input, on small rows made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import similarity, votes
from quarry.operators.similarity import block_size_for, short_history_sums
from quarry.plans import clicks


def test_item_blocks_stay_small_for_many_items():
    assert block_size_for(400_000) <= 512


def test_short_histories_are_dealt_out_by_their_pairs(spark):
    means = spark.createDataFrame([(u, i, 1.0 + i) for u in range(9) for i in range(4)], "user_id long, item_id long, rating double")
    sums = short_history_sums(means, 5_000_000)
    assert sums.rdd.getNumPartitions() == 3 and sums.count() == 9 * 6


def test_feature_vectors_carry_no_names_of_levels(spark, sf0001):
    assert not clicks.click_linear_features(spark, sf0001).schema["features"].metadata


def test_classifiers_get_no_columns_of_levels_that_no_training_row_has(spark, sf0001):
    train, test, _ = clicks._prepared(spark, sf0001)
    vectors = [r["features"] for r in train.select("features").collect()]
    first = len(clicks.CLICK_NUMERIC)
    used = {int(i) for v in vectors for i in np.flatnonzero(v.toArray()) if i >= first}
    assert used == set(range(first, vectors[0].size))
    assert {r["features"].size for r in test.select("features").collect()} <= {vectors[0].size}


@pytest.mark.parametrize("job", [clicks.click_linear_features, clicks.click_tree_features])
def test_features_of_both_sides_take_one_pass(spark, sf0001, job):
    rows = job(spark, sf0001)
    assert {r["side"] for r in rows.select("side").distinct().collect()} == {"train", "test"}
    assert "Union" not in rows._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def sparse_means(spark):
    """60 users with 12 ratings each of 400 items, and one user with 150."""
    draw = np.random.default_rng(3)
    rows = [(u, int(i), float(draw.integers(1, 6))) for u in range(61) for i in draw.choice(400, 12 if u else 150, replace=False)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double").persist()


def test_item_pairs_are_added_up_by_as_many_tasks_as_they_need(sparse_means, monkeypatch):
    monkeypatch.setattr(similarity, "_PAIRS_PER_TASK", 1000)
    sums = similarity.co_rating_sums(sparse_means)
    n_pairs = 60 * 66 + 150 * 149 // 2
    assert sums.rdd.getNumPartitions() == -(-n_pairs // 1000)
    assert sorted(sums.collect()) == sorted(similarity.co_rating_sums(sparse_means, items_per_block=150).collect())


def test_cosine_of_many_pairs_takes_many_tasks(sparse_means, monkeypatch):
    monkeypatch.setattr(similarity, "_PAIRS_PER_TASK", 1000)
    assert similarity.item_pair_cosine(sparse_means).rdd.getNumPartitions() == 16


def test_a_history_is_searched_once_however_many_tasks_get_a_part(sparse_means):
    plan = short_history_sums(sparse_means, 50_000_000)._jdf.queryExecution().optimizedPlan().toString()
    searches = [line for line in plan.splitlines() if "lambdafunction" in line]
    assert len(searches) == 1 and "Generate inline" in searches[0]


def test_norms_join_without_a_shuffle_of_the_pairs(sparse_means, monkeypatch):
    monkeypatch.setattr(similarity, "_PAIRS_PER_TASK", 1000)
    sparse_means.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert similarity.item_cosine_all_raters(sparse_means).rdd.getNumPartitions() == 16
    finally:
        sparse_means.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_neighbours_among_many_items_are_found_without_dense_matrices(sparse_means):
    pairs = similarity.item_cosine_all_raters(sparse_means)
    plan = similarity.top_k_per_item(similarity.both_directions(pairs), 20)._jdf.queryExecution().toString()
    assert "Pandas" not in plan


def _best(ratings, near, n):
    rated = {}
    for user, item, rating in ratings:
        rated.setdefault(user, {})[item] = rating
    for user, own in rated.items():
        found = {}
        for item, neighbour, score in near:
            if neighbour in own and item not in own:
                found.setdefault(item, []).append((score, own[neighbour]))
        means = [(-round(sum(s * r for s, r in v) / sum(s for s, _ in v), 6), -len(v), item) for item, v in found.items()]
        yield from ((user, item, -mean, -used) for mean, used, item in sorted(means)[:n])


def test_votes_are_made_in_cells_of_users_and_items(spark, sparse_means, monkeypatch):
    draw = np.random.default_rng(4)
    near = [(i, int(j), float(draw.random())) for i in range(400) for j in draw.choice(400, 20, replace=False) if i != j]
    ratings = [tuple(r) for r in sparse_means.collect()]
    expected = sorted(_best(ratings, near, 10**6))
    frame = spark.createDataFrame(near, "item_id long, neighbour_id long, score double")
    monkeypatch.setattr(votes, "_VOTES_PER_CELL", 1000)
    found = votes.best_by_votes(sparse_means, frame, 10**6)
    assert found.rdd.getNumPartitions() > 10
    np.testing.assert_allclose(sorted(map(tuple, found.collect())), expected, rtol=1e-9)
    monkeypatch.setattr(votes, "_VOTES_HELD", 300)
    tables = [pa.table(dict(zip(names, map(list, zip(*rows))))) for names, rows in (
        (("user_id", "item_id", "rating"), ratings), (("item_id", "neighbour_id", "score"), near))]
    best = votes._best_of_cell(*tables, 5).to_pylist()
    np.testing.assert_allclose(sorted(tuple(b.values()) for b in best), sorted(_best(ratings, near, 5)), rtol=1e-9)
