"""Toxic documents and their offending sentences, learned from document labels alone.

Labels say which documents are toxic, not which sentences. Each sentence with known
terms gets a probability from them, and a document is toxic unless none of its
sentences is: a noisy-or, 1 - (1 - leak) * product(1 - p). Fitting it on document
labels finds the sentences by itself. The leak stands for labels without visible cause.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored, table
from quarry.llm.quality import held_out
from quarry.session import ship_package

THRESHOLD = 0.7
#: Labelled documents that a model learns from at most.
SAMPLE = 20_000
#: Least association of a term with toxic documents: G-squared, about one chance in a million.
ASSOCIATION = 24.0
SENTENCE = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w+")


def terms_of(word: str) -> tuple[str, ...]:
    """What a lower-case word may be known by: itself, or its first letters for families of words."""
    return (word, *(f"{word[:n]}*" for n in (4, 5) if len(word) > n))


@dataclass(frozen=True)
class SentenceModel:
    """Weights of terms, the weight that every sentence with terms has, and the leak."""

    weights: dict[str, float]
    bias: float
    leak: float

    def sentences(self, text: str, known: dict[str, tuple[str, ...]] | None = None) -> list[tuple[int, int, float]]:
        """Start, end and probability of each sentence that holds known terms."""
        known = {} if known is None else known
        out, at = [], 0
        for stop in [*(m.start() for m in SENTENCE.finditer(text)), len(text)]:
            found = set()
            for word in WORD.findall(text[at:stop].lower()):
                terms = known.get(word)
                if terms is None:
                    terms = known[word] = tuple(t for t in terms_of(word) if t in self.weights)
                found.update(terms)
            if found:
                z = self.bias + sum(self.weights[t] for t in sorted(found))
                out.append((at, stop, float(1 / (1 + np.exp(-np.clip(z, -30, 30))))))
            at = stop + 1
        return out

    def score(self, text: str, known: dict[str, tuple[str, ...]] | None = None) -> float:
        """Probability that the whole text is toxic."""
        clean = 1 - self.leak
        for _, _, p in self.sentences(text, known):
            clean *= 1 - p
        return 1 - clean


def fit_sentences(bags: list[list[list[int]]], labels: np.ndarray, size: int, steps: int = 400, rate: float = 0.1,
                  decay: float = 1e-4) -> tuple[np.ndarray, float, float]:
    """Weights, bias and leak of the noisy-or, by Adam on the label likelihood.

    ``bags`` holds for each document the term numbers of each sentence that has any.
    """
    doc = np.array([d for d, bag in enumerate(bags) for _ in bag], dtype=np.int64)
    flat = [s for bag in bags for s in bag]
    row, term = np.repeat(np.arange(len(flat)), [len(s) for s in flat]), np.array([t for s in flat for t in s], dtype=np.int64)
    theta = np.concatenate((np.full(size, 1.0), [-1.0, np.log(0.02)]))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(row, theta[term], minlength=len(flat)) + theta[-2]
        p, leak = 1 / (1 + np.exp(-np.clip(z, -30, 30))), 1 / (1 + np.exp(-theta[-1]))
        log_clean = np.log1p(-leak) + np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-9)), minlength=len(bags))
        clean = np.minimum(np.exp(log_clean), 1 - 1e-9)
        by_doc = np.where(labels == 1, -clean / (1 - clean), 1.0)  # of the loss by -log(clean)
        by_z = by_doc[doc] * p
        gradient = np.concatenate((np.bincount(term, by_z[row], minlength=size), [by_z.sum(), by_doc.sum() * leak])) / len(bags)
        gradient[:size] += decay * theta[:size]
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        theta -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return theta[:size], float(theta[-2]), float(1 / (1 + np.exp(-theta[-1])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    """Learn from the documents that ``labels`` (``doc_id, label`` 0 or 1) marks, at most ``sample`` of them.

    The sample is those of the smallest id hash. All terms that are associated with toxic documents are learned. Without
    a toxic label, or without such terms, the model gives every text the share of toxic labels.
    """
    ship_package(docs.sparkSession)
    chosen = labels.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "toxicity_labels")
    texts = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"), "toxicity_sample")

    @F.pandas_udf("array<string>")
    def terms_in(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({t for w in set(WORD.findall(x.lower())) for t in terms_of(w)}) for x in texts], dtype=object)

    toxic, all_ = texts.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    share = toxic / max(all_, 1)
    counts = texts.select("label", F.explode(terms_in("text")).alias("term")).groupBy("term").agg(
        F.sum("label").cast("double").alias("a"), F.count("*").cast("double").alias("n")
    )
    g = "2 * (a * ln(a / (n * {p})) + IF(n > a, (n - a) * ln((n - a) / (n * (1 - {p}))), 0))".format(p=max(share, 1e-9))
    least = max(2 * share / (1 + share), 0.5)  # twice the odds of the labels, so below 1 for any share
    linked = counts.where(F.col("a") > F.col("n") * least).withColumn("g", F.expr(g)).where(F.col("g") > ASSOCIATION)
    names = [r["term"] for r in linked.orderBy(F.desc("g"), "term").collect()] if 0 < toxic < all_ else []
    if not names:
        return SentenceModel({}, 0.0, share)
    number = {t: k for k, t in enumerate(names)}

    @F.pandas_udf("array<array<int>>")
    def known_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [s for part in SENTENCE.split(x.lower()) if (s := sorted({number[t] for w in WORD.findall(part) for t in terms_of(w) if t in number}))]
            for x in texts
        ], dtype=object)

    rows = texts.orderBy("doc_id").select("label", known_terms("text").alias("bags")).collect()
    weights, bias, leak = fit_sentences([r["bags"] for r in rows], np.array([r["label"] for r in rows]), len(names))
    return SentenceModel(dict(zip(names, weights.tolist())), bias, leak)


def toxicity_score(model: SentenceModel, text: str | Column = "text") -> Column:
    """Probability from 0 to 1 that a text is toxic; NULL and empty texts get the leak alone."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known: dict[str, tuple[str, ...]] = {}
        return pd.Series([model.score(t, known) for t in texts], dtype=float)

    return score(F.coalesce(text, F.lit("")))


def toxic_sentences(model: SentenceModel, text: str | Column = "text", threshold: float = 0.5) -> Column:
    """Array of the offending sentences of a text: ``start, stop`` in characters, ``p`` and ``sentence``."""

    @F.pandas_udf("array<struct<start:int,stop:int,p:double,sentence:string>>")
    def locate(texts: pd.Series) -> pd.Series:
        return pd.Series([
            [{"start": a, "stop": b, "p": p, "sentence": t[a:b]} for a, b, p in model.sentences(t) if p >= threshold] for t in texts
        ], dtype=object)

    return locate(F.coalesce(text, F.lit("")))


def corpus_model(spark: SparkSession, data_dir: str) -> SentenceModel:
    """The model learned from the labelled documents that aren't held out."""
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1)).select("doc_id", F.col("toxic").alias("label"))
    return fit_toxicity(table(spark, data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), toxicity_score(corpus_model(spark, data_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
