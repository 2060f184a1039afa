"""Corpus jobs against brute-force versions, exact round trips and held-out labels.

All documents here are made up for the tests, odd ones included: NULL, empty, repeated
and very long texts, and columns named like those that the jobs add.
"""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import (
    fingerprints, html_text, line_dedup, mixing, neighbours, packing, quality, simhash, token_files, toxicity,
)
from quarry.llm.common import running_totals, tokenizer_file
from quarry.llm.components import connected_components

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score double, copies int"
WORDS = "red blue green stone river house cloud light under over where paper window music garden".split()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    plain = [" ".join(rng.choices(WORDS, k=rng.randint(4, 60))) for _ in range(60)]
    long = " ".join(rng.choices(WORDS, k=9000))
    return [None, "", " \n\t ", "one", *plain, plain[0], plain[0], plain[1].upper(), long, f"{long} end", "a\nb\n", "é ü\nShared line\n!"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None, None if k % 7 == 0 else f"s{k % 3}", None, 0.5, 9) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "en", "s1", 5, None, None)], DOCUMENT)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)


def ids_of(text, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_running_totals_cross_ranges(spark):
    rows = [("hot" if k % 3 else None, k, k % 5) for k in range(500)]
    found = running_totals(spark.createDataFrame(rows, "g string, o long, v long"), "g", ["o"], "v", "before").collect()
    totals = Counter()
    for g, o, v in rows:
        assert next(r["before"] for r in found if r["o"] == o) == totals[g]
        totals[g] += v


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 150)}}


@pytest.mark.parametrize("planes", [4, 32])
def test_token_files_give_back_all_ids(docs, texts, tmp_out, planes):
    files = token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), f"{tmp_out}/ids", planes=planes, ids_per_file=3000)
    rows = sorted(token_files.read_token_files(files).collect(), key=lambda r: r["start"])
    want = [(None, "no id"), *sorted([*enumerate(texts), (5, texts[5])], key=lambda x: x[0])]
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in rows] == [(k, ids_of(t, 2)) for k, t in want]
    assert [r["start"] for r in rows] == np.concatenate(([0], np.cumsum([r["n_tokens"] for r in rows])[:-1])).tolist()


def test_planes_of_any_count():
    ids = np.arange(1, 100_000, 7777, dtype="<u4")
    for planes in (4, 32):
        for n in (0, 1, 9, len(ids)):
            assert (token_files.join_planes(token_files.shuffle_planes(ids[:n], planes), n) == ids[:n]).all()


def test_packing_places_every_piece_once(docs, texts, no_docs):
    tokenizer = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack(packing.token_pieces(docs, tokenizer, 512), 512).collect()
    want = Counter()
    for k, t in [*enumerate(texts), (5, texts[5]), (None, "no id")]:
        ids = np.array(ids_of(t, 1), dtype="<u4")
        want.update((k, n, at, len(part := ids[at : at + 512]), zlib.crc32(part.tobytes())) for n, at in enumerate(range(0, len(ids), 512)))
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == want
    end = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == end[r["sequence_id"]]
        end[r["sequence_id"]] += r["length"]
    assert max(end.values()) <= 512 and len(end) <= -(-sum(end.values()) // 512) + 1
    assert packing.pack(packing.token_pieces(no_docs, tokenizer)).count() == 0


def test_packing_plan_holds_the_histogram():
    rng = random.Random(1)
    for scale in (1, 500):
        histogram = {rng.randint(1, 256): scale * rng.randint(1, 9) for _ in range(60)}
        plan = packing.packing_plan(histogram, 256)
        held = Counter()
        for pattern, times in plan.items():
            assert sum(pattern) <= 256
            held.update({k: n * times for k, n in Counter(pattern).items()})
        assert held == histogram
        assert plan.total() <= packing.best_fit(histogram, 256).total() * 1.01 + 1


def test_near_duplicates_match_all_pairs(docs, texts, no_docs):
    def naive(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]).encode(), 42) for k in range(max(len(words) - 2, 1))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: naive(t) for k, t in [*enumerate(texts), (None, "no id")]}
    rows = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in rows} == prints and len(rows) == len(texts) + 2
    group = {k: k for k in range(len(texts))}
    for _ in group:
        for a in group:
            for b in group:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None} == group
    assert simhash.without_near_duplicates(docs).count() == len(set(group.values())) + 1
    assert simhash.near_duplicates(no_docs).count() == 0


def test_near_duplicates_of_missing_and_repeated_ids(spark):
    rng = random.Random(12)
    a, b, c, d, e = (" ".join(rng.choices(WORDS, k=60)) + f" {k}" * 9 for k in range(5))
    rows = [(None, a), (None, b), (None, b), (None, c), (7, c), (8, d), (8, e), (8, e), (9, d)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, a), (None, b), (7, c), (8, d), (8, e)]))


def test_large_groups_keep_all_links(spark):
    base, rng = 0x0123456789ABCDEF, random.Random(2)
    values = {base}
    while len(values) < 300:
        value = rng.choice(sorted(values))
        values.add(value ^ 1 << rng.randrange(0, 60) ^ (1 << rng.randrange(0, 60) if rng.random() < 0.7 else 0))
    values |= {base ^ 0x7 << 58 ^ 0xFF}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    rows = links.collect()
    assert all((a ^ b).bit_count() <= 2 for a, b in rows)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    parts = []
    for pairs in (rows, [(a, b) for a in values for b in values if (a ^ b).bit_count() <= 2]):
        root = {v: v for v in values}
        for a, b in pairs:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        parts.append({v: find(v) for v in values})
    assert parts[0] == parts[1]


def test_covering_masks_leave_no_pair_out():
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        rng = random.Random(radius)
        for _ in range(500):
            change = sum(1 << b for b in rng.sample(range(64), radius))
            assert any(not m & change for m in masks)


def test_repeated_lines_go_and_come_back(spark, no_docs):
    rows = [(k, f"only {k}\n Shared LINE \n\nx{k % 4}") for k in range(12)] + [(50, None), (51, ""), (52, "shared line\nshared line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_lines", F.lit("clash"))
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[3]["text"] == "only 3\n\nx3" and (found[3]["n_lines"], found[3]["n_dropped"]) == (4, 1)
    assert found[52]["text"] == "" and found[52]["n_dropped"] == 2 and found[50]["text"] == "" and found[50]["n_lines"] == 1
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0

    counts, more = line_dedup.line_counts(docs), line_dedup.line_counts(docs.where("doc_id < 5"))
    back = line_dedup.add_counts(line_dedup.add_counts(counts, more), more, sign=-1)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, counts.collect()))
    filters = line_dedup.update_filters(None, counts, min_docs=3)
    fewer = line_dedup.add_counts(counts, line_dedup.line_counts(docs.where("doc_id % 4 = 1")), sign=-1)
    changed = line_dedup.update_filters(filters, fewer, before=counts, min_docs=3)
    held = line_dedup.CuckooFilter(slots=np.frombuffer(changed.first()["slots"], dtype=np.uint16).reshape(-1, 4))
    frequent = {r["k1"] for r in fewer.where("docs >= 3").collect()}
    gone = {r["k1"] for r in counts.where("docs >= 3").collect()} - frequent
    assert gone and held.contains(np.array(sorted(frequent))).all() and not held.contains(np.array(sorted(gone))).any()


def test_cuckoo_filter_under_load():
    keys = np.random.default_rng(3).integers(-(2**63), 2**63, 20_000)
    held = line_dedup.CuckooFilter(len(keys))
    assert held.add(keys) and held.contains(keys).all()
    held.remove(keys[:10_000])
    assert held.contains(keys[10_000:]).all() and held.contains(keys[:10_000]).mean() < 0.01


def test_targets_and_flow_of_overlapping_sources():
    targets = mixing.source_targets({"a": 100, "b": 1000, None: 10})
    assert targets[None] == 20.0 and targets["a"] == 200.0 and sum(targets.values()) == pytest.approx(1665.0)
    sizes = {("a",): 100, ("b", "a"): 100, ("b",): 50}
    for quotas in ({"a": 180.0, "b": 150.0}, {"a": 100.0, "b": 220.0}, {"a": 10.0, "b": 20.0}):
        taken = mixing.route(sizes, quotas)
        assert sum(taken.values()) == sum(quotas.values()) and all(taken[m] <= 2 * size for m, size in sizes.items())
        repeated = sum(max(0, taken[m] - size) for m, size in sizes.items())
        assert repeated == max(0, sum(quotas.values()) - 250)  # nothing is used again while anything is unused


def test_mix_meets_its_targets(docs, no_docs):
    rows = mixing.mix(mixing.document_sizes(docs)).collect()
    again = mixing.mix(mixing.document_sizes(docs.repartition(5))).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == docs.count()
    for source in {tuple(r["sources"]) for r in rows}:
        own = [r for r in rows if tuple(r["sources"]) == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 60 and all(0 <= r["copies"] <= 2 for r in own)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    assert mixing.mixed_documents(no_docs).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_mix_goes_on_after_a_document_that_is_too_long(spark, seed):
    rows = [(k, k, ["a"], 100) for k in range(1000)] + [(1000, 1000, ["a"], 100_000)]
    sizes = spark.createDataFrame(rows, "doc_id long, text_hash long, sources array<string>, size long")
    assert mixing.mix(sizes, share=0.5, seed=seed).agg(F.sum(F.col("copies") * F.col("size"))).first()[0] == 100_000


def test_fingerprints_follow_edits(spark):
    rng = random.Random(4)
    text = " ".join(rng.choices(WORDS, k=400)) + "".join(chr(rng.randrange(97, 123)) for _ in range(2000))
    moved = text[len(text) // 2 :] + text[: len(text) // 2]
    other = "".join(chr(rng.randrange(97, 123)) for _ in range(4000))
    marks = {name: fingerprints.order_minhash(t) for name, t in {"text": text, "edited": text[:-100] + other[:100], "moved": moved, "other": other}.items()}
    near = {name: (m == marks["text"]).mean() for name, m in marks.items()}
    assert near["text"] == 1 and near["edited"] > 0.7 and near["other"] < 0.1
    assert near["moved"] < near["edited"]
    rows = spark.createDataFrame([(None,), ("",), ("a",), ("a",), ("ab" * 50_000,)], "t string").select(fingerprints.fingerprint("t").alias("f"))
    found = [r["f"] for r in rows.collect()]
    assert found[0] == found[1] != found[2] == found[3] and all(len(f) == 256 for f in found)


def test_main_text_leaves_the_rest_out(spark):
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies so that this site is as good as it can be for you and all of us.</div>
    <article><h1>A &amp; B</h1><p>First   paragraph of the\n article<script>var x = "</p>";</script>, with <b>bold</b>text.<p>Short.
    <form><input><p>Your name and the rest of it</p></form></article>
    <section id="comments"><p>This is what I think of the article, and it is not good at all.</p></section><footer>&copy; Me</footer></body></html>"""
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p"), (5, "<div " * 3000)], "id int, html string")
    found = {r["id"]: r["t"] for r in rows.select("id", html_text.main_text_column().alias("t")).collect()}
    assert found[1] == "A & B First paragraph of the article, with boldtext. Short."
    assert found[2] == found[3] == ""
    good = "It is the text of the page that we are after, and it has all of the words that a text has in it."
    plain = f"<div><h2>Title</h2><p>{good}</p><p>So it is.</p><p>{good}</p></div><ul><li><a href=x>The other page of it</a></ul>"
    assert html_text.main_text(plain) == f"Title {good} So it is. {good}"


def test_main_text_goes_on_after_custom_and_self_closed_elements():
    good = "It is the text of the page that we are after, and it has all of the words that a text has in it."
    for tag in ("<svg-icon name=x></svg-icon>", "<title-bar></title-bar>", '<svg viewBox="0 > 1"/>', "<math />", "<select-box>", "<svg><path/><text>no</text></svg>"):
        assert html_text.main_text(f"<p>{good}</p>{tag}<p>{good}</p>") == f"{good} {good}"
    assert html_text.main_text(f"<html><head/><body><p>{good}</p></body></html>") == good


def test_main_text_of_elements_named_after_what_stands_beside():
    good = "It is the text of the page that we are after, and it has all of the words that a text has in it."
    notice = "<div class='cookie-notice'><p>We use cookies so that this site is as good as it can be for you and all of us.</p></div>"
    for start, end in (
        ("<div class='content-sidebar-wrap'>", "</div>"), ("<div class='site has-sidebar'>", "</div>"), ("<article class='post no-comments'>", "</article>"),
        ("<div class=sidebar><article>", "</article></div>"), ("<form id=page><main class=widget>", "</main></form>"),
    ):
        assert html_text.main_text(f"{start}<p>{good}</p>{notice}{end}") == good
    long = " ".join([good] * 3)
    assert html_text.main_text(f"<div class='layout sidebar'><p>{long}</p>{notice}<p>{long}</p></div><div class=comments><p>{good}</p></div>") == f"{long} {long}"


def test_main_text_outside_of_articles_and_by_stop_words_inside():
    good = "It is the text of the page that we are after, and it has all of the words that a text has in it."
    teasers = "<article><a href=x>The other page of it</a></article><article><a href=y>One more page of it</a></article>"
    assert html_text.main_text(f"<div><p>{good}</p><p>So it is.</p><p>{good}</p></div>{teasers}") == f"{good} So it is. {good}"
    links = "<ul><li><a href=x>The other page of it</a><li><a href=y>One more page of it</a></ul>"
    tags = "laptop camera printer keyboard monitor speaker charger adapter headset microphone"
    assert html_text.main_text(f"<article><p>{good}</p>{links}<p>{tags}</p>{links}</article>") == good
    unknown = "Olen lukenut monta kirjaa talvella, mutta kesällä kävelen mieluummin metsässä ystävieni kanssa."
    assert html_text.main_text(f"<article>{links}<p>{unknown}</p>{links}</article>") == unknown


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 8)).astype(np.float32)
    x[100:160] = x[100]
    rows = [(k, [float(v) for v in r]) for k, r in enumerate(x)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [float("nan")] * 8), (1004, [None] * 8), (1005, [1.0, 2.0]), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 600, 20):
        score = unit @ unit[q]
        score[q] = -9
        want = np.lexsort((np.arange(600), -score.round(12)))[:5].tolist()
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and np.allclose([r["score"] for r in own], score[[r["vec_id"] for r in own]])
        hits += len({r["vec_id"] for r in own} & set(want))
        if q in range(100, 160):
            assert [r["vec_id"] for r in own] == want
    assert hits >= 0.9 * 150 and len(found) == 150
    few = vectors.where("vec_id in (1, 2, 1000)")
    assert neighbours.nearest_neighbours(few, few).count() == 2
    assert neighbours.nearest_neighbours(vectors.where("vec_id > 999"), vectors).where("vec_id <> 1005").count() == 0
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_quality_and_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for job, label, least in ((quality.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.95)):
        rows = job(spark, folder).where("held_out").join(labels, "doc_id").select("score", "predicted", F.col(label).alias("label")).toPandas()
        assert (rows["predicted"] == rows["label"]).mean() >= least and rows["score"].between(0, 1).all()


def test_toxic_sentences_are_located(spark, docs, no_docs):
    rng = random.Random(8)
    rows = [(k, ". ".join(" ".join(rng.choices(WORDS, k=8)) + (" grumblefrog" if k % 5 == 0 and s == 2 else "") for s in range(5))) for k in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(texts, texts.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("label")))
    found = texts.select("doc_id", toxicity.toxic_sentences(model).alias("s")).collect()
    assert all([s["sentence"].endswith("grumblefrog") for s in r["s"]] == [True] * (r["doc_id"] % 5 == 0) for r in found)
    assert docs.select(toxicity.toxicity_score(model).alias("p")).where("p between 0 and 0.5").count() == docs.count()
    none = toxicity.fit_toxicity(no_docs, texts.selectExpr("doc_id", "1 as label"))
    assert none.score("any text") == 0


@pytest.mark.parametrize("toxic", [5, 9])
def test_toxicity_of_balanced_and_mostly_toxic_labels(spark, toxic):
    rng = random.Random(9)
    rows = [(k, ". ".join(" ".join(rng.choices(WORDS, k=8)) + (" grumblefrog" if k % 10 < toxic and s == 2 else "") for s in range(5))) for k in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit_toxicity(texts, texts.select("doc_id", (F.col("doc_id") % 10 < toxic).cast("int").alias("label")))
    found = texts.select("doc_id", toxicity.toxicity_score(model).alias("p")).collect()
    assert all((r["p"] >= toxicity.THRESHOLD) == (r["doc_id"] % 10 < toxic) for r in found)


def test_quality_without_labels_or_rows(docs, no_docs):
    measured = quality.statistics_table(docs)
    model = quality.fit_quality(measured, docs.selectExpr("doc_id", "cast(null as int) as label"))
    assert measured.select(quality.quality_score(model).alias("p")).where("p = 0.5").count() == docs.count()
    assert quality.statistics_table(no_docs).select(quality.quality_score(model)).count() == 0
