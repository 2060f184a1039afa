"""Results that once were wrong in rare cases, on small rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from quarry.operators.features import dummies, dummy_levels
from quarry.operators.similarity import item_cosine_all_raters
from quarry.operators.stats import pearson_matrix
from quarry.plans import clicks, mail, points


def test_small_scale_columns_have_correlations(spark):
    df = spark.createDataFrame([(1e9 * k, 1e-6 * (k % 3), 5.0) for k in range(50)], "big double, small double, same double")
    cells = [tuple(r) for r in pearson_matrix(df, ["big", "small", "same"]).collect()]
    found = {c[:2]: c[2] for c in cells}
    assert found["small", "small"] == 1.0 and found["big", "small"] is not None
    assert found["same", "same"] is None and found["big", "same"] is None


def test_point_line_with_line_end_is_malformed(spark):
    rows = [(1, "1.0 2.0 3.0"), (2, "1.0 2.0 3.0\n"), (3, "1.0 2.0 3.0\r"), (4, " 1 2 3 ")]
    df = spark.createDataFrame(rows, "line_id long, line string").select(
        "line_id", F.lit(0).cast("long").alias("batch_no"), F.lit("train").alias("stream"), "line", F.lit(None).cast("timestamp").alias("arrived_at"))
    assert {r["line_id"]: r["ok"] for r in points.parse_point_lines(df).collect()} == {1: True, 2: False, 3: False, 4: True}


def test_levels_that_differ_in_case_get_columns_of_their_own(spark, tmp_out):
    df = spark.createDataFrame([(1, "ab"), (2, "AB"), (3, None)], "id long, c string")
    wide = dummies(df, dummy_levels(df, ["c"]), ["id"])
    wide.write.parquet(f"{tmp_out}/dummies")
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_out}/dummies").collect()) == [(1, 0, 1), (2, 1, 0), (3, 0, 0)]


def test_more_than_a_thousand_levels(spark):
    df = spark.range(1200).select(F.concat(F.lit("v"), "id").alias("c"))
    assert len(dummy_levels(df, ["c"])["c"]) == 1200


def test_cosine_of_equal_items_is_at_most_one(spark):
    rows = [(u, i, float(1 + (u * 7) % 5) + 0.1) for u in range(40) for i in (1, 2)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double")
    (row,) = item_cosine_all_raters(df).collect()
    assert row["score"] == pytest.approx(1.0) and row["score"] <= 1.0


@pytest.mark.parametrize("job", [clicks.click_linear_features, clicks.click_tree_features])
def test_every_valid_impression_has_features(spark, sf0001, job):
    rows = job(spark, sf0001)
    assert rows.count() == clicks.ingested(spark, sf0001).count() and rows.where("features is null").count() == 0


def test_classifiers_know_as_many_classes_as_there_are(spark, sf0001):
    train, test, classes = points._labelled_split(spark, sf0001, points.SPLIT_SEED)
    labels = train.union(test).select("y").distinct().count()
    assert classes == labels


def test_files_outside_of_folders_have_no_class(spark, tmp_out):
    rows = [(1, "a/1", "spam", "h: x\n\nbody"), (2, "2", None, "\nall")]
    spark.createDataFrame(rows, "message_id long, path string, folder string, raw string").write.parquet(f"{tmp_out}/mail_messages.parquet")
    found = {r["message_id"]: (r["class"], r["body"]) for r in mail.spam_corpus_load(spark, tmp_out).collect()}
    assert found == {1: ("spam", "body"), 2: (None, "all")}
