"""The whole corpus pipeline on a small table with odd rows, all made up for the test."""

import os
import random

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_packs_what_its_stages_keep(spark, tmp_out):
    rng = random.Random(2)
    words = [f"word{k}" for k in range(500)]
    texts = ["\n".join([" ".join(rng.choices(words, k=40)), "Shared by many documents"]) for _ in range(60)]
    rows = [(k, t, "en", "big" if k % 3 else None, len(t)) for k, t in enumerate(texts)]
    rows += [(100, None, None, None, None), (101, "", "en", "big", 0), (102, texts[0], "en", "big", 1), rows[5], (None, "no id " * 9, "en", "big", 54)]
    spark.createDataFrame(rows, DOCUMENT).write.parquet(os.path.join(tmp_out, "documents.parquet"))
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 60, 2)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(tmp_out, "labels.parquet"))
    pieces = corpus_pipeline.run(spark, tmp_out).collect()
    packed = {}
    for p in pieces:
        packed.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in packed.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 4096
    kept = {p["doc_id"] for p in pieces}
    assert not {0, 102} <= kept  # copies
    assert len(kept & set(range(60))) > 30
