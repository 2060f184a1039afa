"""The items with the largest dot products for each user vector, found without scoring every pair.

Items are cut into blocks by falling vector length. By Cauchy-Schwarz, no item of a block
scores above the user's length times the block's greatest length. The first block, that of the
longest vectors, gives each user a k-th score; later blocks are then read only by the users for
whom that bound still reaches it. Every pair left out is certain to lie below the k-th score,
so the result equals that of scoring all items.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage, ship_package

ITEMS_PER_BLOCK = 4096
# Users that one task compares with a block at a time.
USERS_PER_CELL = 20_000
# Room for rounding between a bound and a score, as a share of the bound.
SLACK = 1e-9
_SCORES = "user_id long, item_id long, score double"


def _length(vector: str):
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double")))


def blocks_by_length(items: DataFrame, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """``items`` with ``length`` and ``block``: numbered from 0 by falling length, written once."""
    n_blocks = max(1, math.ceil(items.count() / items_per_block))
    measured = items.select("item_id", "vector", _length("vector").alias("length"))
    return cut_lineage(measured.repartitionByRange(n_blocks, F.desc("length"), "item_id")
                       .withColumn("block", F.spark_partition_id()))


def _best_of_cell(k: int):
    """Each user's k best items of one block, equal scores by smaller item id."""
    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        if users.empty or items.empty:
            return pd.DataFrame({"user_id": pd.Series(dtype="int64"), "item_id": pd.Series(dtype="int64"),
                                 "score": pd.Series(dtype="float64")})
        items = items.sort_values("item_id")
        ids, matrix = items["item_id"].to_numpy(), np.stack(items["vector"].to_numpy()).astype(float)
        out, step = [], max(1, (1 << 22) // len(ids))
        for at in range(0, len(users), step):
            some = users.iloc[at:at + step]
            scores = np.stack(some["vector"].to_numpy()).astype(float) @ matrix.T
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            out.append(pd.DataFrame({"user_id": np.repeat(some["user_id"].to_numpy(), top.shape[1]), "item_id": ids[top].ravel(),
                                     "score": np.take_along_axis(scores, top, 1).ravel()}))
        return pd.concat(out)
    return best


def _scored(cells: DataFrame, items: DataFrame, n_chunks: int, k: int) -> DataFrame:
    """The k best items of every ``(user_id, vector, block)`` row within that block."""
    left = cells.withColumn("chunk", F.pmod(F.xxhash64("user_id"), F.lit(n_chunks)))
    right = items.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))).withColumn("chunk", F.col("chunk").cast("long"))
    return (left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk"))
            .applyInPandas(_best_of_cell(k), _SCORES))


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def open_blocks(users: DataFrame, first: DataFrame, tops: list[float], k: int) -> DataFrame:
    """``(user_id, vector, block)`` for each later block that may still hold one of the user's k best items.

    ``tops`` has the greatest length of each block, falling. A user with fewer than k items so far reads all blocks.
    """
    kth = first.where(F.col("rank") == k).select("user_id", F.col("score").alias("kth"))
    bound = _length("vector") * (1 + SLACK)
    reach = F.filter(F.array(*[F.struct(F.lit(b).alias("block"), F.lit(float(top)).alias("top"))
                               for b, top in enumerate(tops) if b]),
                     lambda block: F.col("kth").isNull() | (F.col("bound") * block["top"] >= F.col("kth")))
    return (users.join(kth, "user_id", "left").withColumn("bound", bound)
            .select("user_id", "vector", F.explode(reach).alias("b")).select("user_id", "vector", "b.block"))


def top_products(users: DataFrame, items: DataFrame, k: int, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """``(user_id, rank, item_id, score)``: each user's k items of largest dot product, ties to the smaller id.

    ``users`` has ``(user_id, vector)``, ``items`` ``(item_id, vector)``, both with distinct
    ids and vectors of one size. Fewer than k items give fewer rows.
    """
    ship_package(users.sparkSession)
    items = blocks_by_length(items, items_per_block)
    lengths = {r["block"]: r["top"] for r in items.groupBy("block").agg(F.max("length").alias("top")).collect()}
    if not lengths:
        return users.sparkSession.createDataFrame([], "user_id long, rank int, item_id long, score double")
    numbers = sorted(lengths)
    users = cut_lineage(users.select("user_id", "vector"))
    n_chunks = max(1, math.ceil(users.count() / USERS_PER_CELL))
    items = items.select("item_id", "vector", "block")
    start = users.withColumn("block", F.lit(numbers[0]))
    scores = _ranked(_scored(start, items.where(F.col("block") == numbers[0]), n_chunks, k), k)
    if len(numbers) > 1:
        scores = cut_lineage(scores)
        rest = open_blocks(users, scores, [lengths.get(b, -1.0) for b in range(numbers[-1] + 1)], k)
        scores = _ranked(scores.drop("rank").unionByName(_scored(rest, items, n_chunks, k)), k)
    return scores.select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score")
