"""Round trips: tables written in their raw text formats read back equal to the table."""

import os
import tempfile

from pyspark.sql import functions as F

from quarry.functions.numeric import rescale, to_indicator, to_label
from quarry.functions.text import json_fields
from quarry.plans import clicks
from quarry.sources import files
from quarry.sources.tables import CLICK_CATEGORICAL, CLICK_NUMERIC, CONNECTION_NUMERIC, read_table


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_click_tsv_round_trip(spark, sf001):
    # A TSV field cannot hold a tab, so rows whose raw categoricals contain one are left out.
    raw = read_table(spark, sf001, "ad_impressions").dropDuplicates(["impression_id"])
    for c in CLICK_CATEGORICAL:
        raw = raw.where(F.col(c).isNull() | ~F.col(c).contains("\t"))
    src = clicks.clean_clicks(raw)
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-tsv-"), "clicks")
    (raw.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ["label", *CLICK_NUMERIC, *CLICK_CATEGORICAL]])
     .write.option("sep", "\t").option("quote", "\u0000").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    back = files.read_click_log(spark, path)
    cols = ["label", *CLICK_NUMERIC, *CLICK_CATEGORICAL]
    assert _rows(back, cols) == _rows(src, cols)


def test_connection_csv_round_trip(spark, sf001):
    src = read_table(spark, sf001, "net_connections")
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-csv-"), "conn")
    src.write.csv(path)
    back = files.read_keyed_vectors(spark, path)
    cols = ["label", *CONNECTION_NUMERIC]
    assert _rows(back, cols) == _rows(src, cols)


def test_csv_null_token_and_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-votes-"), "votes.csv")
    with open(path, "w") as fh:
        fh.write("party,v1,v2\nA,y,?\nB,?,n\n")
    df = files.read_csv(spark, path, "party string, v1 string, v2 string", null_token="?")
    assert [tuple(r) for r in df.orderBy("party").collect()] == [("A", "y", None), ("B", None, "n")]


def test_json_lines_with_absent_keys(spark):
    # Made-up review records for the test.
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-json-"), "r.json")
    with open(path, "w") as fh:
        fh.write('{"reviewText": "good", "overall": 5.0}\n{"overall": 3.0}\n')
    df = files.read_json_records(spark, path, "reviewText string, overall double")
    assert [tuple(r) for r in df.collect()] == [("good", 5.0), (None, 3.0)]


def test_corpus_folders(spark):
    # Made-up mail files for the test.
    root = tempfile.mkdtemp(prefix="quarry-corpus-")
    for cls, body in (("spam", "Subject: x\n\nbuy now"), ("ham", "Subject: y\n\nhello")):
        os.makedirs(os.path.join(root, cls))
        with open(os.path.join(root, cls, "00001.txt"), "w", encoding="latin-1") as fh:
            fh.write(body)
    df = files.read_corpus(spark, {"spam": os.path.join(root, "spam"), "ham": os.path.join(root, "ham")})
    got = sorted((r["class"], r["message"]) for r in df.collect())
    assert got == [("ham", "Subject: y\n\nhello"), ("spam", "Subject: x\n\nbuy now")]


def test_whitespace_lines_and_text_writer(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="quarry-ws-"), "pts.txt")
    with open(path, "w") as fh:
        fh.write("0.0 0.0  0.0\n 9.1\t9.1 9.1 \n")
    df = files.read_whitespace(spark, path, ["a", "b", "c"])
    assert [tuple(r) for r in df.collect()] == [("0.0", "0.0", "0.0"), ("9.1", "9.1", "9.1")]
    out = os.path.join(tempfile.mkdtemp(prefix="quarry-txt-"), "out")
    files.write_text(df, out, ["a", "b", "c"])
    assert sorted(r[0] for r in files.read_lines(spark, out).collect()) == ["0.0 0.0 0.0", "9.1 9.1 9.1"]


def test_array_and_json_functions(spark):
    df = spark.createDataFrame([(2, [0, 255], '{"k": 69}')], "y int, px array<int>, props string")
    row = df.select(to_indicator("y", 4).alias("ind"), rescale("px").alias("r"),
                    json_fields("props", "k long").alias("j")).first()
    assert row["ind"] == [0.0, 0.0, 1.0, 0.0] and row["r"] == [0.0, 1.0] and row["j"]["k"] == 69
    back = spark.createDataFrame([([0.1, 0.7, 0.2],)], "a array<double>").select(to_label("a")).first()[0]
    assert back == 1


def test_text_folder_stream_counts_words_per_batch(spark):
    from quarry.streaming.replay import drain, run_each_batch, text_stream

    # Made-up lines for the test.
    folder = tempfile.mkdtemp(prefix="quarry-textstream-")
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("to be or\nnot  to be\n")
    seen = []

    def handle(df, batch_id):
        words = df.select(F.explode(F.split("value", " ", -1)).alias("w")).groupBy("w").count()
        seen.extend((r["w"], r["count"]) for r in words.collect())

    ckpt = tempfile.mkdtemp(prefix="quarry-textckpt-")
    drain(run_each_batch(text_stream(spark, folder), handle, ckpt))
    assert dict(seen) == {"to": 2, "be": 2, "or": 1, "not": 1, "": 1}
    drain(run_each_batch(text_stream(spark, folder), handle, ckpt))
    assert len(seen) == 5
