"""Loads of text formats that can hold damaged values, on small rows made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.text import escape_field, finite_number, unescape_field
from quarry.operators.features import dense_codes, frequency_codes
from quarry.plans import documents, images, points, ratings, reviews, streams, weather
from quarry.sources.files import field_types


def test_finite_number(spark):
    texts = ["1", "-2.5e3", ".5", "5.", "+7", "1e999", "nan", "Infinity", "1d", "0x1p3", " 1", "1\n", "", "?", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(finite_number("t")).collect()] == [1.0, -2500.0, 0.5, 5.0, 7.0] + [None] * 10


def test_escaped_fields_round_trip(spark):
    texts = ["a,b", "%2C", "%252C", "x\ny\r\n", "", "%", "100%25,"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escape_field("t").alias("e"))
    rows = df.select("t", "e", unescape_field("e").alias("u")).collect()
    assert all(r["t"] == r["u"] and not set(r["e"]) & set(",\r\n") for r in rows)


def test_labelled_lines(spark):
    lines = [("many", "1,2 3 4"), ("many", "1,2 3"), ("many", "1,2  3 4"), ("many", "1,2 3 4 "), ("many", "nan,2 3 4"),
             ("one", "-1.5,2e1"), ("one", "1,2,3"), ("one", ",2"), ("one", "1,"), ("one", "1"), ("one", ""), ("other", "1,2")]
    df = spark.createDataFrame(lines, "style string, value string")
    got = {r["value"]: (r["label"], r["features"]) for r in points.parse_labelled_lines(df).collect() if r["label"] is not None}
    assert got == {"1,2 3 4": (1.0, [2.0, 3.0, 4.0]), "-1.5,2e1": (-1.5, [20.0])}


def test_damaged_review_lines_go_to_quarantine(spark, tmp_out):
    good = ['{"review_id":1,"summary":"a \\"b\\"\\n\u00e9","helpful":[2,1],"review_text":""}', "{}"]
    bad = ['{"review_id":2', '{"review_id":3}}', '{"review_id":4} x', "null", "5", "", '{"review_id":5,"summary":"x', "[]"]
    spark.createDataFrame([(v,) for v in good + bad], "value string").coalesce(1).write.text(f"{tmp_out}/in")
    rows = {r["review_id"]: r for r in reviews.load_review_json(spark, f"{tmp_out}/in", f"{tmp_out}/out").collect()}
    assert set(rows) == {1, None}
    assert rows[1]["summary"] == 'a "b"\n\u00e9' and rows[1]["helpful"] == [2, 1]
    assert rows[1]["review_text"] == "" and rows[1]["overall"] is None
    kept = spark.read.option("recursiveFileLookup", True).text(f"{tmp_out}/out/quarantine/review_json")
    assert sorted(r[0] for r in kept.collect()) == sorted(bad)


def test_field_types(spark):
    rows = [("1", "1", "x", None, "9223372036854775808", " "), (" -2\t", "1e3", "1", "", "1", "+7"), (None, "NaN", "2", " \t", "2", "7")]
    got = {r["position"]: (r["inferred_type"], r["n_missing"])
           for r in field_types(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")).collect()}
    assert got == {0: ("bigint", 1), 1: ("double", 0), 2: ("string", 0), 3: ("string", 3), 4: ("double", 0), 5: ("bigint", 1)}


def test_training_arrays(spark):
    rows = [(1, [[0, 255], [51, None]], 3), (2, None, None), (3, [], 10)]
    a, b, c = images.training_arrays(spark.createDataFrame(rows, "vec_id long, image array<array<int>>, label int")).orderBy("vec_id").collect()
    assert a["pixels"] == [0.0, 1.0, 0.2, None] and a["class_flags"] == [float(i == 3) for i in range(10)]
    assert b["pixels"] is None and b["class_flags"] is None and c["pixels"] == [] and c["class_flags"] is None


def test_attack_rates_survive_a_restart(spark, tmp_out):
    def line(service, label):
        return ",".join(["0", "tcp", service, *["0"] * 38, label])
    landing, sink, checkpoint = (f"{tmp_out}/{p}" for p in ("in", "sink", "checkpoint"))
    first, then = [("http", "normal."), ("http", "normal."), ("a%2Cb", "smurf.")], [("http", "smurf"), ("a%2Cb", "normal"), (" x ", "Normal.")]
    for part in (first, then):
        spark.createDataFrame([(line(*p),) for p in part], "value string").repartition(2).write.mode("append").text(landing)
        streams.run_attack_counts(spark, landing, sink, checkpoint, max_files_per_trigger=1)
    got = {r["service"]: (r["connections"], r["attacks"]) for r in streams.read_attack_rates(spark, sink).collect()}
    assert got == {"http": (3, 1), "a,b": (2, 1), " x ": (1, 1)}


def test_keywords_by_hand(spark):
    rows = [(1, "Dog dog, CAT!", "en", None, 0), (2, "cat", "en", None, 0), (3, None, "en", None, 0), (4, "?!", None, None, 0), (5, "cat", None, None, 0)]
    got = documents.keywords(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"))
    ln = math.log
    assert sorted((r["doc_id"], r["rank"], r["word"], r["n"], r["weight"]) for r in got.collect()) == [
        (1, 1, "dog", 2, round(2 * ln(3 / 2), 6)), (1, 2, "cat", 1, 0.0), (2, 1, "cat", 1, 0.0), (5, 1, "cat", 1, round(ln(3 / 2), 6))]


def test_level_forecast_follows_a_moving_series_and_averages_a_noisy_one():
    days = np.array([d for d in range(200) if d % 7])
    assert weather.forecast_level(days, 0.5 * days) == pytest.approx(0.5 * days[-1], abs=1.0)
    noise = np.where(np.arange(len(days)) % 2, 1.0, -1.0)
    assert abs(weather.forecast_level(days, 60 + noise)) == pytest.approx(60, abs=0.3)
    assert weather.forecast_level(days[:1], np.array([4.0])) == 4.0


def test_station_forecasts_beat_the_mean(spark, sf001):
    rows = weather.station_temperature_forecast(spark, sf001).toPandas()
    assert (rows.groupby("station").size() == 30).all() and rows["forecast_f"].notna().all()
    past = weather.tmax_readings(spark.read.parquet(f"{sf001}/weather_readings.parquet").where("q_flag IS NULL")).where(
        F.col("obs_day") < rows["obs_day"].min()).groupBy("station").agg(F.avg("temp_f").alias("mean")).toPandas()
    rows = rows.merge(past, on="station").dropna()
    error = ((rows["forecast_f"] - rows["actual_f"]) ** 2).mean() ** 0.5
    assert error <= 0.8 * ((rows["mean"] - rows["actual_f"]) ** 2).mean() ** 0.5


def test_rating_settings_are_compared_on_the_same_pairs(spark, sf0001):
    rows = ratings.rating_model_selection(spark, sf0001).collect()
    assert len({(r["rank"], r["regularisation"]) for r in rows}) == 6 and sum(r["chosen"] for r in rows) == 1
    assert len({(r["n_train"], r["n_test"], r["item_mean_rmse"]) for r in rows}) == 1
    assert next(r for r in rows if r["chosen"])["test_rmse"] == min(r["test_rmse"] for r in rows)


def test_codes_in_one_distributed_order(spark):
    df = spark.createDataFrame([(7 << 40,), (5,), (5,), (-3,)], "id long")
    assert {r["id"]: r["code"] for r in dense_codes(df, "id").collect()} == {-3: 0, 5: 1, 7 << 40: 2}
    values = spark.createDataFrame([("b", "x"), ("b", "y"), ("a", "y"), ("c", None)], "p string, q string")
    got = {(r["column_name"], r["value"]): r["code"] for r in frequency_codes(values, ["p", "q"]).collect()}
    assert got == {("p", "b"): 0, ("p", "a"): 1, ("p", "c"): 2, ("q", "y"): 0, ("q", "x"): 1}
