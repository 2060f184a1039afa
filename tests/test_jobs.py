"""Job-level laws on the generated tables: round trips, restarts, model quality and invariants."""

import os
import struct
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import clicks, mail, points, ratings, reviews, streams
from quarry.session import fresh_path
from quarry.sources.tables import read_table
from quarry.streaming.kmeans import StreamingKMeans
from quarry.streaming.replay import drain, first_deliveries, run_each_batch, stage_batches


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit written out in plain Python, signed result."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4
    for i in range(n):
        k = struct.unpack_from("<I", data, 4 * i)[0]
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashed_terms_match_murmur3(spark, sf001):
    got = reviews.review_hashed_terms(spark, sf001)
    sample = read_table(spark, sf001, "product_reviews").dropDuplicates(["review_id"]).where(
        F.col("review_text").isNotNull()).orderBy("review_id").limit(20).collect()
    want = {}
    for r in sample:
        for term in r["review_text"].split(" "):
            b = _murmur3_32(term.encode("utf-8")) % (1 << 20)
            want[(r["review_id"], b)] = want.get((r["review_id"], b), 0) + 1
    ids = [r["review_id"] for r in sample]
    rows = {(r["review_id"], r["bucket"]): r["n"] for r in got.where(F.col("review_id").isin(ids)).collect()}
    assert rows == want


def test_pair_text_export_round_trips(spark, sf001):
    lines = ratings.item_pairs_text_export(spark, sf001).collect()
    parsed = {}
    for r in lines:
        a, b, score, support = r["line"].split(" ")
        parsed[(int(a), int(b))] = (float(score), int(support))
    want = {(r["item_a"], r["item_b"]): (r["score"], r["support"])
            for r in ratings.item_pair_pearson(spark, sf001).collect()}
    assert parsed == want


def test_similar_items_ranked_and_named(spark, sf001):
    rows = ratings.similar_items(spark, sf001, min_score=0.0, min_support=1).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
    keys = [(-round(r["score"], 10), -r["support"], r["neighbour_id"]) for r in rows]
    assert keys == sorted(keys)
    pairs = {(r["item_a"], r["item_b"]): r["score"] for r in ratings.item_pair_pearson(spark, sf001).collect()}
    for r in rows:
        key = (min(50, r["neighbour_id"]), max(50, r["neighbour_id"]))
        assert r["score"] == pytest.approx(pairs[key], abs=1e-9)


def test_als_recommendation_laws(spark, sf001):
    recs = ratings.als_recommendations(spark, sf001).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert len(rows) <= 10 and len({r["item_id"] for r in rows}) == len(rows)
        preds = [r["predicted_rating"] for r in rows]
        assert all(a >= b - 1e-6 for a, b in zip(preds, preds[1:]))


def _staged_run(spark, table, run, tmp, pieces=3, **limits):
    """Deliver every batch in several files, with a stop and a restart after each piece."""
    df = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01", table).where("batch_no < 20")
    landing, ckpt = (os.path.join(tmp, p) for p in ("landing", "ckpt"))
    for k in range(pieces):
        stage_batches(df.where(F.pmod(F.xxhash64("line_id", "batch_no"), F.lit(pieces)) == k), "batch_no", landing)
        if k == 0:  # a repeated line that arrives again later
            again = df.where(F.pmod(F.xxhash64("line_id", "batch_no"), F.lit(pieces)) == 0).limit(50).persist()
            again.count()
        else:
            stage_batches(again, "batch_no", landing)
        run(spark, landing, ckpt, **limits)
    run(spark, landing, ckpt, **limits)


def test_lines_to_table_survives_restart(spark):
    tmp = tempfile.mkdtemp(prefix="quarry-stream-")
    _staged_run(spark, "socket_lines", lambda s, a, c: streams.run_lines_to_table(s, a, f"{tmp}/sink", c), tmp)
    rows = sorted(map(tuple, streams.read_lines(spark, f"{tmp}/sink").collect()))
    src = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01", "socket_lines").where("batch_no < 20")
    assert rows == sorted(map(tuple, src.select("line_id", "batch_no", "received_at", "value").distinct().collect()))


def test_word_counts_restart_equals_one_pass(spark):
    tmp = tempfile.mkdtemp(prefix="quarry-words-")
    _staged_run(spark, "socket_lines", lambda s, a, c: streams.run_word_counts(s, a, f"{tmp}/sink", c), tmp)
    src = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01", "socket_lines").where("batch_no < 20")
    want = streams.word_counts(src.select("line_id", "batch_no", "value").distinct())
    key = ["batch_no", "word", "n"]
    got = streams.read_word_counts(spark, f"{tmp}/sink")
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


def test_lateness_bounds_the_remembered_keys(spark):
    tmp = tempfile.mkdtemp(prefix="quarry-late-")
    rows = [(day * 100 + k, f"2024-01-{day:02} 12:00:00") for day in range(1, 11) for k in range(100)]
    kept, held = [], []
    for day in range(1, 11):  # each day's rows arrive twice, the second time with the next day's
        part = [r for r in rows if r[0] // 100 in (day, day - 1)]
        frame = spark.createDataFrame(part, "id long, at string").select("id", F.to_timestamp("at").alias("at"))
        frame.coalesce(1).write.mode("append").parquet(f"{tmp}/in")
        stream = first_deliveries(spark.readStream.schema("id long, at timestamp").parquet(f"{tmp}/in"), "id", "at", "2 days")
        query = run_each_batch(stream, lambda df, n: kept.extend(r["id"] for r in df.collect()), f"{tmp}/ckpt")
        drain(query)
        held.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert sorted(kept) == [r[0] for r in rows]
    assert max(held) <= 400  # not the 1,000 keys seen


def test_streaming_kmeans_restart_equals_one_pass(spark):
    src = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01", "point_lines").where("batch_no < 6")
    found = []
    for pieces in (1, 2):
        tmp = tempfile.mkdtemp(prefix="quarry-points-")
        model = StreamingKMeans(f"{tmp}/state", f"{tmp}/predictions", streams.INITIAL_CENTRES)
        for k in range(pieces):
            stage_batches(src.where(F.pmod("line_id", F.lit(pieces)) == k), "batch_no", f"{tmp}/landing")
            streams.run_streaming_kmeans(spark, f"{tmp}/landing", model, f"{tmp}/ckpt")
        _, centres, weights = model.latest(spark)
        clusters = spark.read.schema("line_id long, label double, cluster int, batch_no long").parquet(f"{tmp}/predictions")
        found.append((np.array(centres), weights, sorted((r["line_id"], r["cluster"]) for r in clusters.collect())))
    assert np.allclose(found[0][0], found[1][0]) and found[0][1] == found[1][1] and found[0][2] == found[1][2]
    train = points.well_formed(points.parse_point_lines(src)).where("stream = 'train'").count()
    assert sum(found[0][1]) == 2 + train


def test_streaming_kmeans_matches_sequential_loop(spark, sf001):
    got = {r["centre_id"]: r for r in streams.streaming_kmeans_centres(spark, sf001).collect()}
    pts = points.well_formed(points.parse_point_lines(read_table(spark, sf001, "point_lines"))).where(
        F.col("stream") == "train").collect()
    centres = np.array([[0.0] * 3, [1.0] * 3])
    weights = np.array([1.0, 1.0])
    for b in sorted({p["batch_no"] for p in pts}):
        xs = np.array([[p["x1"], p["x2"], p["x3"]] for p in pts if p["batch_no"] == b])
        d = ((xs[:, None, :] - centres[None]) ** 2).sum(-1)
        nearest = np.argmin(d, axis=1)
        for j in range(2):
            m = int((nearest == j).sum())
            if m:
                s = xs[nearest == j].sum(0)
                centres[j] = (centres[j] * weights[j] + s) / (weights[j] + m)
                weights[j] += m
    for j in range(2):
        assert [got[j]["x1"], got[j]["x2"], got[j]["x3"]] == pytest.approx(list(centres[j]), rel=1e-9)
        assert got[j]["weight"] == weights[j]
    assert sum(r["weight"] for r in got.values()) == 2 + len(pts)


def test_click_split_and_estimates(spark, sf001):
    split = clicks.click_train_test_split(spark, sf001)
    share = split.where(F.col("side") == "train").count() / split.count()
    assert abs(share - 0.8) <= 0.01
    approx = {r["column_name"]: r["distinct_estimate"] for r in clicks.click_cardinality_approx(spark, sf001).collect()}
    exact = {r["column_name"]: r["n_distinct"] for r in clicks.click_cardinality_exact(spark, sf001).collect()}
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.15 * n


def test_click_roc_laws(spark, sf001):
    roc = clicks.click_logistic_roc(spark, sf001).collect()
    assert roc[-1]["fpr"] == 1.0 and roc[-1]["tpr"] == 1.0
    assert 0.6 <= roc[0]["auc"] <= 1.0
    for a, b in zip(roc, roc[1:]):
        assert a["threshold"] > b["threshold"] and a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"]


def test_kmeans_cluster_laws(spark, sf001):
    rows = points.kmeans_clusters(spark, sf001).collect()
    n = points._points(spark, sf001, "train").count()
    assert sum(r["size"] for r in rows) == n and len(rows) == 2


def test_spam_corpus_and_classifier(spark, sf001):
    corpus = mail.spam_corpus_load(spark, sf001).collect()
    raw = {r["message_id"]: r["raw"] for r in read_table(spark, sf001, "mail_messages").collect()}
    for r in corpus:
        assert raw[r["message_id"]].endswith(r["body"])
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert mail.spam_naive_bayes(spark, big).first()["test_accuracy"] >= 0.9


def test_outputs_go_to_fresh_folders(spark):
    a, b = fresh_path(spark, "tables", "x"), fresh_path(spark, "tables", "x")
    assert a != b and not os.path.exists(a)
