"""The n-gram join against a comparison of all pairs. All documents are made up for the tests."""

import random

import pytest

from quarry.llm import ngram_join
from quarry.llm.ngram_join import similar_components

DOCUMENT = "doc_id long, text string, key string, size string, grams int"


def grams_of(text):
    words = (text or "").encode().lower().split()
    return {b" ".join(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def compare_all(rows):
    sets = [grams_of(t) for _, t in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    ids = {}
    for (doc, _), r in zip(rows, root):
        ids.setdefault(r, []).append(doc)
    return [(d, len(s), min((i for i in ids[r] if i is not None), default=None) if s else d) for (d, _), s, r in zip(rows, sets, root)]


@pytest.mark.parametrize("part", [512, 7])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(ngram_join, "PART", part)
    rng = random.Random(8)
    words = [f"w{k}" for k in range(3000)]
    shared = " ".join(rng.choices(words, k=40))
    texts = [None, "", " \t", "one", "ONE", "a b c", "é ü x y z q", " ".join(rng.choices(words, k=9000))]
    for size in (8, 30, 120):
        for _ in range(4):
            first = rng.choices(words, k=size)
            texts.append(" ".join(first))
            for _ in range(12):  # copies that drift away from the first one
                first[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(first) + rng.choice(["", " ", f" {shared}"]))
    rows = [*enumerate(texts), (3, "one"), (None, "no id at all here now"), (None, "no id at all here now"), (None, texts[-1])]
    docs = spark.createDataFrame([(*r, "k", "s", 1) for r in rows], DOCUMENT)
    order = lambda found: sorted(tuple(-1 if v is None else v for v in r) for r in found)
    assert order(similar_components(docs).collect()) == order(compare_all(rows))


def test_no_documents(spark):
    assert similar_components(spark.createDataFrame([], DOCUMENT)).count() == 0
