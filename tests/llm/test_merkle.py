"""The Merkle manifest against a brute-force tree. All documents are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm.merkle import fold, manifest, verify

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string, tree string, place int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[at : at + 16])) for at in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows():
    many = [(k, "hot", "en", 3, f"text {k}") for k in range(4200)]  # more than one builder's block
    odd = [(7, None, None, None, None), (None, "é", "fr", 0, ""), (None, "é", "fr", 2, "no id"), (5, "z", "de", 1, "twice"), (5, "z", "de", 1, "twice")]
    return [*many, *odd]


def test_roots_and_proofs_equal_those_of_a_plain_tree(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCUMENT)
    known = manifest(docs)
    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append(r)
    subroots = {s: root_of([leaf(r) for r in sorted(part, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))]) for s, part in trees.items()}
    root = root_of([subroots[s] for s in sorted(trees, key=lambda s: (s is not None, (s or "").encode()))])
    found = verify(docs.where("doc_id is null or doc_id != 11").withColumn("text", F.when(F.col("doc_id") == 4199, "new").otherwise(F.col("text"))), known).collect()
    assert len(found) == len(rows)
    assert {r["root"] for r in found} == {known.root} == {root}
    assert sorted(r["leaf"] for r in found) == sorted(map(leaf, rows))
    assert {r["subroot"] for r in found} == set(subroots.values())
    assert all(fold(r["leaf"], r["places"], r["siblings"]) == root for r in found)
    assert {r["doc_id"]: r["folded_root"] is None for r in found if not r["verified"]} == {11: True, 4199: False}


def test_no_documents_have_no_root(spark):
    docs = spark.createDataFrame([], DOCUMENT)
    known = manifest(docs)
    assert known.root is None and verify(docs, known).count() == 0
