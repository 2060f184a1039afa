"""Document quality from a regularised quadratic discriminant over text statistics.

Each class (worth keeping or not) gets a mean and a covariance of transformed document
statistics. The covariances are shrunk towards their pooled diagonal. A score is the
difference of the two log densities: Mahalanobis distances by the Cholesky factors that
the model keeps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored, table
from quarry.session import ship_package

THRESHOLD = 0.7
STATISTICS = [
    "chars", "word_chars", "distinct_words", "repeated_lines", "upper", "marks", "stops", "digits", "bare_marks",
    "short_words", "doubled_marks", "byte_entropy",
]
#: Kinds of bytes: 1 capital letter, 2 digit, 3 full stop or comma, 4 other ASCII mark, 5 white space, 0 the rest.
KINDS = np.zeros(256, dtype=np.int64)
KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = 1
KINDS[list(b"0123456789")] = 2
KINDS[list(b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~")] = 4
KINDS[list(b".,")] = 3
KINDS[list(b" \t\n\x0b\x0c\r")] = 5


def text_statistics(text: bytes) -> list[float]:
    """The transformed statistics of a whole UTF-8 text, in the order of ``STATISTICS``."""
    raw = np.frombuffer(text, dtype=np.uint8)
    counts = np.bincount(raw, minlength=256)
    _, upper, digits, stops, marks, white = np.bincount(KINDS, weights=counts, minlength=6).tolist()
    size, words, lines = max(len(raw), 1), text.split(), text.split(b"\n")
    n = max(len(words), 1)
    share = counts[counts > 0] / size
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    is_mark = KINDS[raw] == 4
    root = np.sqrt
    return [
        float(np.log1p(len(raw))),
        float(np.log1p((size - white) / n)),
        len(set(words)) / n,
        1 - len(set(lines)) / len(lines),
        float(root(upper / size)),
        float(root(marks / size)),
        float(root(stops / n)),
        float(root(digits / size)),
        float(root(words.count(b"|") / n)),
        float(root((lengths <= 3).sum() / n)),
        float(root((is_mark[1:] & is_mark[:-1]).sum() / size)),
        float(-(share * np.log(share)).sum()),
    ]


@dataclass(frozen=True)
class Discriminant:
    """A fitted model; class 1 is what is worth keeping."""

    prior: np.ndarray
    mean: np.ndarray
    factor: np.ndarray  # lower Cholesky factor of each class's covariance

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        if not self.factor.size:
            return np.full(len(x), self.prior[1])
        density = []
        for prior, mean, factor in zip(self.prior, self.mean, self.factor):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(np.log(prior) - np.log(np.diag(factor)).sum() - 0.5 * (z**2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -50, 50)))


def fit(count: np.ndarray, total: np.ndarray, product: np.ndarray, shrink: float = 0.1) -> Discriminant:
    """The model from each class's row count, sum and sum of outer products.

    A class without rows leaves a model that gives the other's share to everything.
    """
    prior = (count + 1) / (count.sum() + 2)
    if (count == 0).any():
        return Discriminant(prior, total, np.empty(0))
    mean = total / count[:, None]
    scatter = product - count[:, None, None] * mean[:, :, None] * mean[:, None, :]
    pooled = np.diag(np.diag(scatter.sum(axis=0)) / count.sum() + 1e-6)
    degrees = total.shape[1]
    factors = []
    for n, s in zip(count, scatter):
        weight = max(shrink, degrees / (n + degrees))  # few rows say little about a covariance
        factors.append(np.linalg.cholesky((1 - weight) * s / n + weight * pooled))
    return Discriminant(prior, mean, np.array(factors))


def statistics_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``x`` of text statistics of every row; a NULL text is an empty one."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return docs.select(F.col("doc_id").cast("long"), measure(F.coalesce("text", F.lit("")).cast("binary")).alias("x"))


def fit_quality(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on all rows of ``measured`` that ``labels`` (``doc_id, label`` 0 or 1) marks; other labels are ignored.

    Every task adds up its own rows, so only sums travel.
    """
    size = len(STATISTICS)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            for label, rows in batch.groupby("label"):
                x = np.stack(rows["x"].to_numpy())
                sums[label] += np.concatenate(([len(x)], x.sum(axis=0), (x.T @ x).ravel()))
        yield pd.DataFrame({"label": [0, 1], "sums": list(sums)})

    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    found = measured.join(known, "doc_id").select("label", "x").mapInPandas(add_up, "label int, sums array<double>")
    parts = found.select("label", F.posexplode("sums").alias("k", "v")).groupBy("label", "k").agg(F.sum("v").alias("v")).collect()
    sums = np.zeros((2, 1 + size + size * size))
    for row in parts:
        sums[row["label"], row["k"]] = row["v"]
    return fit(sums[:, 0], sums[:, 1 : 1 + size], sums[:, 1 + size :].reshape(2, size, size))


def quality_score(model: Discriminant, x: str | Column = "x") -> Column:
    """Column of the model's scores, from 0 to 1."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return score(x)


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model may learn from, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    measured = stored(statistics_table(table(spark, data_dir, "documents")), "statistics")
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id", 4, 2)).select("doc_id", F.col("quality").alias("label"))
    scored = measured.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), quality_score(fit_quality(measured, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
