"""Hand-worked answers on small rows built here, and brute-force cross-checks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import blank_to_null, message_body, split_single_space, words_lower
from quarry.operators import features as fx
from quarry.operators import models as md
from quarry.operators import similarity as sim
from quarry.operators import stats
from quarry.plans.points import nearest_centre_distance, parse_point_lines, well_formed
from quarry.streaming.kmeans import StreamingKMeans


def _matrix(df):
    return {(r["col_a"], r["col_b"]): r["value"] for r in df.collect()}


def test_column_stats(spark):
    df = spark.createDataFrame([(1.0, 10.0, 100.0), (2.0, 20.0, 200.0), (3.0, 30.0, 300.0)], "a double, b double, c double")
    got = {r["column_name"]: r for r in stats.column_stats(df, ["a", "b", "c"]).collect()}
    for c, mean, var in [("a", 2, 1), ("b", 20, 100), ("c", 200, 10000)]:
        assert got[c]["mean"] == pytest.approx(mean)
        assert got[c]["variance"] == pytest.approx(var)
        assert got[c]["nonzeros"] == 3


def test_column_stats_single_row_variance_is_zero(spark):
    df = spark.createDataFrame([(5.0,)], "a double")
    assert stats.column_stats(df, ["a"]).first()["variance"] == 0.0


ROWS4 = [(1.0, 0.0, 0.0, -2.0), (4.0, 5.0, 0.0, 3.0), (6.0, 7.0, 0.0, 8.0), (9.0, 0.0, 0.0, 1.0)]


def test_pearson_matrix_known(spark):
    df = spark.createDataFrame(ROWS4, "a double, b double, c double, d double")
    m = _matrix(stats.pearson_matrix(df, ["a", "b", "c", "d"]))
    assert m[("a", "b")] == pytest.approx(0.055641, abs=1e-6)
    assert m[("a", "d")] == pytest.approx(0.400471, abs=1e-6)
    assert m[("b", "d")] == pytest.approx(0.913596, abs=1e-6)
    assert m[("a", "c")] is None and m[("c", "c")] is None
    assert m[("a", "a")] == 1.0


def test_spearman_matrix_known(spark):
    df = spark.createDataFrame(ROWS4, "a double, b double, c double, d double")
    m = _matrix(stats.spearman_matrix(df, ["a", "b", "c", "d"]))
    assert m[("a", "b")] == pytest.approx(0.105409, abs=1e-6)
    assert m[("a", "d")] == pytest.approx(0.4, abs=1e-6)
    assert m[("b", "d")] == pytest.approx(0.948683, abs=1e-6)
    assert m[("c", "d")] is None


def test_covariance_matrix_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) * [1.0, 1e6, 1e-3] + [0.0, 1e9, 5.0]
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    m = _matrix(stats.covariance_matrix(df, ["a", "b", "c"]))
    ref = np.cov(x.T)
    for i, a in enumerate("abc"):
        for j, b in enumerate("abc"):
            assert m[(a, b)] == pytest.approx(ref[i, j], rel=1e-9, abs=1e-12)


def test_kmeans_cost_example(spark):
    pts = spark.createDataFrame([(v, v, v) for v in (0.0, 0.1, 0.2, 9.0, 9.1, 9.2)], "x1 double, x2 double, x3 double")
    d = pts.select(nearest_centre_distance([(0.1,) * 3, (9.1,) * 3]).alias("d"))
    row = d.agg(F.sum("d").alias("s"), F.sum(F.col("d") * F.col("d")).alias("q")).first()
    assert row["s"] == pytest.approx(0.692820, abs=1e-6)
    assert row["q"] == pytest.approx(0.12, abs=1e-9)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double")


def test_pair_scores_opposite_items(spark):
    r = _ratings(spark, [(u, 1, float(x)) for u, x in zip(range(4), (5, 5, 1, 1))]
                 + [(u, 2, float(x)) for u, x in zip(range(4), (1, 1, 5, 5))])
    p = sim.item_pair_pearson(r).first()
    c = sim.item_pair_cosine(r).first()
    assert p["score"] == pytest.approx(-1.0) and p["support"] == 4
    assert c["score"] == pytest.approx(0.384615, abs=1e-6)


def test_pair_scores_one_shared_rater(spark):
    r = _ratings(spark, [(0, 1, 3.0), (1, 1, 4.0), (0, 2, 5.0)])
    assert sim.item_pair_pearson(r).first()["score"] == 0.0
    assert sim.item_pair_cosine(r).first()["score"] == pytest.approx(1.0)
    assert sim.item_cosine_all_raters(r).first()["score"] == pytest.approx(0.6)


def test_repeated_ratings_are_averaged_and_nulls_ignored(spark):
    r = _ratings(spark, [(0, 1, 2.0), (0, 1, 4.0), (0, 1, None), (0, 2, 3.0), (1, 1, 1.0), (1, 2, 5.0)])
    m = {(x["user_id"], x["item_id"]): x["rating"] for x in sim.user_item_means(r).collect()}
    assert m[(0, 1)] == 3.0 and len(m) == 4


def test_blocked_sums_equal_brute_force(spark):
    """Many item blocks and user blocks, with a hot user and a hot item, against plain loops."""
    rng = np.random.default_rng(11)
    rows = []
    for u in range(60):
        items = range(40) if u == 0 else rng.choice(40, size=rng.integers(1, 8), replace=False)
        for i in items:
            rows.append((u, int(i), float(rng.integers(1, 6))))
    rows += [(u, 7, float(rng.integers(1, 6))) for u in range(60, 120)]
    r = _ratings(spark, rows)
    got = {(x["item_a"], x["item_b"]): x for x in
           sim.co_rating_sums(sim.user_item_means(r), items_per_block=7, rows_per_cell=40).collect()}
    by_user = {}
    for u, i, x in rows:
        by_user.setdefault(u, {})[i] = x
    want = {}
    for items in by_user.values():
        for a in items:
            for b in items:
                if a < b:
                    s = want.setdefault((a, b), [0, 0.0, 0.0, 0.0, 0.0, 0.0])
                    x, y = items[a], items[b]
                    for k, v in enumerate((1, x, y, x * x, y * y, x * y)):
                        s[k] += v
    assert set(got) == set(want)
    for key, s in want.items():
        g = got[key]
        assert [g["n"], g["sx"], g["sy"], g["sxx"], g["syy"], g["sxy"]] == pytest.approx(s)


def test_mean_imputation(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (None,), (4.0,), (6.0,)], "v double")
    assert [r["v"] for r in fx.impute_mean(df, ["v"]).collect()] == [0.0, 2.0, 3.0, 4.0, 6.0]
    assert [r["v"] for r in fx.impute_mean(df, ["v"], missing_zero=True).collect()] == [4.0, 2.0, 4.0, 4.0, 6.0]


def test_all_null_column_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert [r["v"] for r in fx.impute_mean(df, ["v"]).collect()] == [None, None]


def test_frequency_codes(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("c",)], "v string")
    codes = {r["value"]: r["code"] for r in fx.frequency_codes(df, ["v"]).collect()}
    assert codes == {"c": 0, "a": 1, "b": 2}


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "v string")
    assert fx.column_modes(df, ["v"]) == {"v": "a"}


def test_hash_split_is_a_function_of_key_and_seed(spark):
    ids = spark.range(20000).withColumnRenamed("id", "k")
    a = {r["k"]: r["s"] for r in ids.select("k", fx.hash_split_side(F.col("k"), 5).alias("s")).collect()}
    b = {r["k"]: r["s"] for r in ids.repartition(7).select("k", fx.hash_split_side(F.col("k"), 5).alias("s")).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.8) < 0.01


def test_gradient_descent_known(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0)], "x double, y double")
    n, G, b = md.gradient_descent_sums(df, ["x"], "y")
    w, t = md.gradient_descent(n, G, b, iterations=2, step=0.1)
    assert t == 2 and w[0] == pytest.approx(0.765165, abs=1e-6)


def test_gradient_descent_matches_row_by_row(spark):
    rng = np.random.default_rng(5)
    x = rng.uniform(0, 10, size=(50, 2))
    y = x @ [3.0, -1.0] + rng.normal(size=50)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    n, G, bb = md.gradient_descent_sums(df, ["a", "b"], "y")
    w, t = md.gradient_descent(n, G, bb, iterations=30, step=1e-3)
    ref = np.zeros(2)
    for k in range(1, t + 1):
        g = np.mean([(ref @ xi - yi) * xi for xi, yi in zip(x, y)], axis=0)
        ref = ref - (1e-3 / math.sqrt(k)) * g
    assert w == pytest.approx(ref, rel=1e-9)


def test_streaming_kmeans_update_known():
    model = StreamingKMeans("unused", "unused", [(0, 0, 0), (10, 10, 10)], decay=0.5)
    c, w = model._update([[0.0] * 3, [10.0] * 3], [1.0, 1.0], {0: (2, [4.0, 4.0, 4.0])})
    assert c[0] == pytest.approx([1.6] * 3) and c[1] == [10.0] * 3
    assert w == pytest.approx([2.5, 0.5])


def _two_sided_p(t, dof):
    """Student t tail by the trapezoid rule, over angles so that the range is finite."""
    angle = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 200_001)
    density = np.cos(angle) ** (dof - 1)
    front = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(math.pi)
    return 2 * front * float(np.trapezoid(density, angle))


def test_two_sided_p_of_published_quantiles():
    assert _two_sided_p(2.228, 10) == pytest.approx(0.05, abs=2e-4)
    assert _two_sided_p(12.706, 1) == pytest.approx(0.05, abs=2e-4)


def test_fit_line_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, 100)
    y = 2.5 * x + 1 + rng.normal(size=100)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    fit = md.fit_line(df, "x", "y")
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (slope * x + intercept)
    se = math.sqrt(resid @ resid / (len(x) - 2) / np.sum((x - x.mean()) ** 2))
    assert fit["slope"] == pytest.approx(slope) and fit["intercept"] == pytest.approx(intercept)
    assert fit["r"] == pytest.approx(np.corrcoef(x, y)[0, 1]) and fit["std_err"] == pytest.approx(se)
    assert fit["p_value"] == pytest.approx(_two_sided_p(slope / se, len(x) - 2))


def test_polynomial_matches_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(0.5, 15, 300)
    y = 1000 - 50 * x + 30 * x ** 2 - 2 * x ** 3 + 0.05 * x ** 4 + rng.normal(size=300)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    got = md.fit_polynomial(df, "x", "y", 4)
    want = np.polyfit(x, y, 4)[::-1]
    assert got == pytest.approx(list(want), rel=1e-6, abs=1e-6)


def test_text_functions(spark):
    # Made-up strings for the test.
    df = spark.createDataFrame([(" a\t",), ("\t",), ("",), ("B ",), (None,)], "v string")
    assert [r[0] for r in df.select(blank_to_null("v")).collect()] == ["a", None, None, "B", None]
    s = spark.createDataFrame([("a  b\tc ",)], "v string")
    assert s.select(split_single_space("v")).first()[0] == ["a", "", "b\tc", ""]
    w = spark.createDataFrame([("  İstanbul  Straße\tX ",)], "v string")
    assert w.select(words_lower("v")).first()[0] == ["i̇stanbul", "straße", "x"]


def test_message_body(spark):
    # Made-up mail texts for the test.
    rows = [("H: 1\r\n\r\nbody\r\nmore",), ("H: 1\nH: 2\n\nb\n\nc",), ("no blank line\n",), ("\nstarts empty",)]
    df = spark.createDataFrame(rows, "raw string")
    assert [r[0] for r in df.select(message_body("raw")).collect()] == ["body\r\nmore", "b\n\nc", "", "starts empty"]


def test_point_line_parsing(spark):
    # Made-up stream lines, including malformed ones.
    rows = [(1, 0, "train", " 1.5 -2 3e1 "), (2, 0, "train", "1 2"), (3, 0, "train", "nan 1 2"),
            (4, 0, "test", "(2.0), [1, 2, 3]"), (5, 0, "test", "(x), [1, 2, 3]"), (6, 0, "train", ""),
            (7, 0, "test", "1 2 3"), (1, 0, "train", " 1.5 -2 3e1 ")]
    df = spark.createDataFrame(rows, "line_id long, batch_no long, stream string, line string").withColumn(
        "arrived_at", F.current_timestamp())
    got = {r["line_id"]: r for r in well_formed(parse_point_lines(df)).collect()}
    assert set(got) == {1, 4}
    assert (got[1]["x1"], got[1]["x2"], got[1]["x3"], got[1]["label"]) == (1.5, -2.0, 30.0, None)
    assert (got[4]["label"], got[4]["x3"]) == (2.0, 3.0)
