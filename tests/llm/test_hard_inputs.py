"""Corpus jobs on inputs that are rare but real. All texts here are made up for the tests."""

import random
import time

import pyarrow as pa
import pytest

from quarry.llm import line_dedup
from quarry.llm.common import tokenizer_file
from quarry.llm.html_text import main_text
from quarry.llm.mixing import mixed_documents, route
from quarry.llm.simhash import without_near_duplicates
from quarry.llm.tokens import TextEncoder

STORY = "The story of the house is in the book and it was with us for a long time."


def test_special_tokens_are_encoded_as_written():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    with open(path) as definition:
        encoder = TextEncoder(definition.read())
    plain, rng = Tokenizer.from_file(path), random.Random(4)
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|StartOfText|>", "<|", "|>", "Word", "word's", " ", " ", "\n", "É", "<", "12"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(3000)]
    ids, starts = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("part", ["<div ", "<script ", '<a "', "<a b='", "<div></ul>", "<div>"])
def test_broken_pages_take_time_in_proportion(part):
    began = time.process_time()
    main_text(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 10


def test_forms_adverts_notices_and_comments_inside_an_article():
    page = (f"<article><p>{STORY * 3}</p><button>Share this page</button><label>Mail</label><div class='ad-slot'>Buy now</div>"
            f"<div id='cookie-banner-inner'>We use cookies</div><div id='reader-comments'><p>{STORY}</p></div><p>{STORY * 2}</p></article>")
    assert main_text(page) == f"{STORY * 3} {STORY * 2}"


def test_flow_over_overlapping_sources_with_a_missing_one():
    rng = random.Random(6)
    for _ in range(300):
        names = [None, "a", "b", "c"][: rng.randint(2, 4)]
        capacity = {tuple(sorted(rng.sample(names, rng.randint(1, len(names))), key=lambda s: (s is None, s or ""))): rng.randint(1, 9) for _ in range(5)}
        sources = {s for m in capacity for s in m}
        targets = {s: float(rng.randint(0, 12)) for s in sources}
        taken = route(capacity, targets)
        assert all(0 <= taken[m] <= 2 * capacity[m] for m in capacity)
        # By the cut with the least room: no set of sources can get more than what its documents hold twice.
        groups = [[s for k, s in enumerate(sorted(sources, key=str)) if bits >> k & 1] for bits in range(2 ** len(sources))]
        most = min(sum(targets[s] for s in sources if s not in g) + 2 * sum(c for m, c in capacity.items() if set(m) & set(g)) for g in groups)
        assert sum(taken.values()) == most


def test_many_shared_lines_and_filters_of_any_size(spark, monkeypatch):
    text = "\n".join(f"line {k}" for k in range(20_000))
    docs = spark.createDataFrame([(k, text + f"\nown {k}", "clash", 1) for k in range(12)], "doc_id long, text string, lines string, row int")
    for size in (line_dedup.FILTER_BYTES, 0):
        monkeypatch.setattr(line_dedup, "FILTER_BYTES", size)
        found = line_dedup.drop_repeated_lines(docs).collect()
        assert {(r["text"], r["n_lines"], r["n_dropped"], r["lines"]) for r in found} == {(f"own {k}", 20_001, 20_000, "clash") for k in range(12)}


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a b c d", "s", 7, 8, 9), (2, "", "s", 7, 8, 9)], "doc_id long, text string, source string, _text int, hash int, copy int")
    for found in (without_near_duplicates(docs), mixed_documents(docs)):
        assert found.columns == docs.columns
        assert {(r["_text"], r["hash"], r["copy"]) for r in found.collect()} == {(7, 8, 9)}
    empty = mixed_documents(docs).where("doc_id = 2").count()
    assert empty <= 2
