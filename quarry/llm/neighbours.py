"""Approximate nearest neighbours by balanced posting lists.

Lists are the leaves of a balanced tree over a sample. A vector near the boundary of
several lists is kept in each of them. Which lists a vector belongs to, and which lists
a query reads, is found by walking a graph of the lists' centres that every task holds.
A query reads all lists whose centre is nearly as close as the closest one; how nearly
is learned on the sample, so that hard data leads to longer searches, not to misses.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import shuffle_partitions, stored, table
from quarry.session import ship_package

NEAREST = 5
#: Vectors that the lists are laid out from at most, and the least number of these that make up a list.
SAMPLE = 10_000
LIST_SIZE = 8
#: Lists that a boundary vector is kept in at most, and how much farther their centres may be.
COPIES = 4
BOUNDARY = 1.08
#: Share of true neighbours on the sample that the searched lists have to hold.
RECALL = 0.98
#: Vectors and queries that are compared in one step.
BLOCK = 1024


def balanced_leaves(x: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of ``x`` in groups of at most ``size``, split in equal halves along the widest direction."""
    groups, out = [np.arange(len(x))], []
    while groups:
        rows = groups.pop()
        if len(rows) <= size:
            out.append(rows)
            continue
        part = x[rows] - x[rows].mean(axis=0)
        axis = part[np.argmax((part**2).sum(axis=1))]
        for _ in range(8):  # power iteration
            axis = part.T @ (part @ axis)
            axis /= np.linalg.norm(axis) or 1.0
        order = rows[np.argsort(part @ axis, kind="stable")]
        groups += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return out


class CentreGraph:
    """Centres joined to their nearest ones and to a few far ones; searches walk along the edges."""

    def __init__(self, centres: np.ndarray, near: int = 24, far: int = 8) -> None:
        self.centres = centres
        count = len(centres)
        edges = np.random.default_rng(7).integers(0, count, (count, near + far))
        for at in range(0, count, BLOCK):
            gaps = (centres**2).sum(axis=1) - 2 * centres[at : at + BLOCK] @ centres.T
            closest = np.argsort(gaps, axis=1, kind="stable")[:, :near]
            edges[at : at + BLOCK, : closest.shape[1]] = closest
        self.edges = edges

    def search(self, x: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``x``, centres and distances, for every centre found within ``ratio`` times the least distance.

        All rows walk at once, from the nearest of some centres that are spread evenly. From the
        centres reached last, those that are near enough so far lead on to their neighbours.
        """
        distance = np.full((len(x), len(self.centres)), np.inf)
        doors = np.unique(np.linspace(0, len(self.centres) - 1, 4 * math.isqrt(len(self.centres)) + 8).astype(np.int64))
        near = np.argsort(_gaps(x, self.centres[doors]), axis=1, kind="stable")[:, :8]
        row, at = np.repeat(np.arange(len(x)), near.shape[1]), doors[near].ravel()
        while len(row):
            gap = np.sqrt(np.maximum(((x[row] - self.centres[at]) ** 2).sum(axis=1), 0))
            distance[row, at] = gap
            on = gap <= distance.min(axis=1)[row] * max(ratio, 1.05)
            row, at = np.repeat(row[on], self.edges.shape[1]), self.edges[at[on]].ravel()
            pairs = np.unique(row * len(self.centres) + at)
            row, at = pairs // len(self.centres), pairs % len(self.centres)
            new = np.isinf(distance[row, at])
            row, at = row[new], at[new]
        row, at = np.nonzero(distance <= distance.min(axis=1, keepdims=True) * ratio + 1e-12)
        return row, at, distance[row, at]


def learned_ratio(x: np.ndarray, graph: CentreGraph, k: int, recall: float = RECALL) -> float:
    """How much farther than the closest centre a search has to look to find ``recall`` of the sample's neighbours."""
    home = np.concatenate([_gaps(x[at : at + BLOCK], graph.centres).argmin(axis=1) for at in range(0, len(x), BLOCK)])
    queries = np.linspace(0, len(x) - 1, min(len(x), 300)).astype(np.int64)
    likeness = x[queries] @ x.T
    likeness[np.arange(len(queries)), queries] = -np.inf
    found = np.argsort(-likeness, axis=1, kind="stable")[:, : min(k, len(x) - 1)]
    gaps = _gaps(x[queries], graph.centres)
    needed = gaps[np.arange(len(queries))[:, None], home[found]] / np.maximum(gaps.min(axis=1, keepdims=True), 1e-9)
    return float(np.quantile(needed, recall)) if needed.size else 1.0


def _gaps(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distances from rows of length one to centres."""
    return np.sqrt(np.maximum(1 - 2 * x @ centres.T + (centres**2).sum(axis=1), 0))


def usable(column: str) -> F.Column:
    """Whether a vector has components, none of them NULL or not finite, and a length above zero."""
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(column) > 0) & finite & F.exists(column, lambda v: v != 0), F.lit(False))


def units(vectors: pd.Series) -> np.ndarray:
    """Vectors of one size as rows of length one, in double precision."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of the largest cosine found for each query, itself left out.

    ``vectors`` has ``vec_id, embedding``; ``queries`` has the ``vec_id`` of some of them. Ties
    go to the smaller id. NULL, empty, zero and non-finite vectors, those without an
    id, and those of another size than most take no part. Equal vectors are
    searched once, and only the smallest ``k + 1`` ids of each can be among the nearest.
    A query whose lists hold fewer than ``k`` others is compared with all vectors instead.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    valid = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    size = valid.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if size is None:
        return spark.createDataFrame([], result)
    valid = valid.where(F.size("embedding") == size["size"]).withColumn("hash", F.xxhash64("embedding"))
    same = Window.partitionBy("hash", "embedding").orderBy("vec_id")
    ranked = valid.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    distinct = stored(
        ranked.groupBy("hash", "embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct_vectors"
    )

    sample = distinct.orderBy(F.xxhash64("hash")).limit(SAMPLE).toPandas()
    x = units(sample["embedding"])
    lists_wanted = math.isqrt(distinct.count()) + 1  # so that their number and their length grow alike
    centres = np.stack([x[rows].mean(axis=0) for rows in balanced_leaves(x, max(LIST_SIZE, len(x) // lists_wanted))])
    graph = CentreGraph(centres)
    held = spark.sparkContext.broadcast((graph, learned_ratio(x, graph, k)))

    def lists(batches: Iterator[pd.DataFrame], reading: bool) -> Iterator[pd.DataFrame]:
        graph, ratio = held.value
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at : at + BLOCK]
                row, centre, gap = graph.search(units(part["embedding"]), ratio if reading else BOUNDARY)
                if not reading:  # the nearest few
                    order = np.lexsort((gap, row))
                    row, centre = row[order], centre[order]
                    first = np.searchsorted(row, row)
                    near = np.arange(len(row)) - first < COPIES
                    row, centre = row[near], centre[near]
                yield part.iloc[row].assign(list=centre)

    rows = distinct.select(F.col("ids")[0].alias("rep"), "embedding")
    schema = "rep long, embedding array<double>, list int"
    wanted = queries.select(F.col("vec_id").cast("long")).distinct()
    asked = stored(valid.join(wanted, "vec_id").select("vec_id", "hash", "embedding")
                   .join(distinct, ["hash", "embedding"]).select("vec_id", F.col("ids")[0].alias("rep")), "queries")
    sought = rows.join(asked.select("rep").distinct(), "rep")

    def blocks(listed: DataFrame, name: str) -> DataFrame:
        """The entries of each list in blocks of bounded size, one row each."""
        listed = stored(listed, name)
        parts = listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
        packed = listed.join(parts, "list").groupBy("list", F.pmod(F.xxhash64("rep"), "parts").alias("part")).agg(
            F.collect_list("rep").alias(f"{name}_reps"), F.flatten(F.collect_list("embedding")).alias(name)
        )
        return packed.drop("part")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for reps, vectors, asking, asked_vectors in zip(batch["postings_reps"], batch["postings"], batch["reads_reps"], batch["reads"]):
                score = units(pd.Series(list(asked_vectors.reshape(len(asking), -1)))) @ units(pd.Series(list(vectors.reshape(len(reps), -1)))).T
                keep = min(k + 1, len(reps))
                order = np.lexsort((np.broadcast_to(reps, score.shape), -score.round(12)), axis=1)[:, :keep]
                yield pd.DataFrame({
                    "asking": np.repeat(asking, keep), "rep": reps[order].ravel(), "score": np.take_along_axis(score, order, 1).ravel(),
                })

    ids = distinct.select(F.col("ids")[0].alias("rep"), "ids")
    ranked_from = F.transform("ids", lambda i: F.struct((-F.round("score", 12)).alias("far"), i.alias("vec_id"), F.col("score").alias("score")))

    def nearest(asked: DataFrame, read: DataFrame, posted: DataFrame) -> DataFrame:
        """The result for ``asked``, from the lists that their vectors read."""
        met = blocks(read, "reads").join(blocks(posted, "postings"), "list").select("postings_reps", "postings", "reads_reps", "reads")
        found = met.mapInPandas(compare, "asking long, rep long, score double").groupBy("asking", "rep").agg(F.max("score").alias("score"))
        best = Window.partitionBy("asking").orderBy(F.desc(F.round("score", 12)), "rep")
        found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
        near = found.join(ids, "rep").groupBy("asking").agg(F.sort_array(F.flatten(F.collect_list(ranked_from))).alias("near"))
        others = F.slice(F.filter("near", lambda c: c["vec_id"] != F.col("query_id")), 1, k)
        return (
            asked.withColumnRenamed("vec_id", "query_id").join(near.withColumnRenamed("asking", "rep"), "rep")
            .select("query_id", F.posexplode(others).alias("rank", "c"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "c.vec_id", F.least(F.greatest("c.score", F.lit(-1.0)), F.lit(1.0)).alias("score"))
        )

    result = stored(nearest(asked, sought.mapInPandas(lambda b: lists(b, True), schema), rows.mapInPandas(lambda b: lists(b, False), schema)), "nearest")
    enough = min(k, valid.select("vec_id").limit(k + 1).count() - 1)
    full = result.groupBy("query_id").count().where(F.col("count") >= enough).select(F.col("query_id").alias("vec_id"))
    short = stored(asked.join(full, "vec_id", "left_anti"), "short_queries")
    if enough < 1 or short.isEmpty():
        return result
    parts = shuffle_partitions(spark)
    posted = rows.withColumn("list", F.pmod(F.xxhash64("rep"), F.lit(parts)).cast("int"))
    read = rows.join(short.select("rep").distinct(), "rep").withColumn("list", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return result.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(nearest(short, read, posted))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
