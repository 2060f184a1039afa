"""Ratings predicted from each item's nearest neighbours.

A user has a vote for an item wherever they rated one of its neighbours. Votes far outnumber
both the ratings and the neighbours, so they are never shuffled: users and items are dealt
into blocks, and each cell of a user and an item block makes its own votes and keeps only
the best items of each user.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

# Votes that a cell makes in all, and that it holds at a time.
_VOTES_PER_CELL, _VOTES_HELD = 20_000_000, 1_000_000
_BEST_SCHEMA = "user_id long, item_id long, predicted_rating double, n_used long"


def _best_of_cell(ratings: pa.Table, near: pa.Table, n: int) -> pa.Table:
    """Each user's ``n`` best unrated items among those of ``near``."""
    users, rated, rating = (ratings[c].to_numpy() for c in ("user_id", "item_id", "rating"))
    order = np.argsort(users, kind="stable")
    users, rated, rating = users[order], rated[order], rating[order]
    items, item = np.unique(near["item_id"].to_numpy(), return_inverse=True)
    neighbour, score = near["neighbour_id"].to_numpy(), near["score"].to_numpy()
    order = np.argsort(neighbour, kind="stable")
    item, neighbour, score = item[order], neighbour[order], score[order]
    first, last = np.searchsorted(neighbour, rated, "left"), np.searchsorted(neighbour, rated, "right")
    before = np.concatenate([[0], np.cumsum(last - first)])  # votes of all earlier ratings
    ends = np.append(np.flatnonzero(np.diff(users)) + 1, len(users))  # of each user's ratings
    found, start = [], 0
    while start < len(users):
        stop = ends[max(np.searchsorted(before[ends], before[start] + _VOTES_HELD, "right") - 1, np.searchsorted(ends, start, "right"))]
        count = (last - first)[start:stop]
        vote = np.repeat(first[start:stop] - (before[start:stop] - before[start]), count) + np.arange(count.sum())
        names, user = np.unique(users[start:stop], return_inverse=True)
        place = np.repeat(user, count) * len(items) + item[vote]
        order = np.argsort(place)
        place, weight = place[order], score[vote][order]
        heads = np.flatnonzero(np.diff(place, prepend=-1))
        if len(heads):
            total = np.add.reduceat(weight * np.repeat(rating[start:stop], count)[order], heads)
            mean = total / np.add.reduceat(weight, heads)
            mean = np.copysign(np.floor(np.abs(mean) * 1e6 + 0.5), mean) / 1e6
            used, place = np.diff(heads, append=len(place)), place[heads]
            at = np.minimum(np.searchsorted(items, rated[start:stop]), len(items) - 1)
            own = (user * len(items) + at)[items[at] == rated[start:stop]]
            new = ~np.isin(place, own)
            mean, used, place = mean[new], used[new], place[new]
            who, what = place // len(items), place % len(items)
            order = np.lexsort((what, -used, np.where(np.isnan(mean), -np.inf, -mean), who))
            who = who[order]
            best = order[np.arange(len(who)) - np.searchsorted(who, who) < n]
            found.append((names[place[best] // len(items)], items[what[best]], mean[best], used[best]))
        start = stop
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["user_id", "item_id", "predicted_rating", "n_used"])


def best_by_votes(means: DataFrame, near: DataFrame, n: int) -> DataFrame:
    """At least the ``n`` best unrated items of each user: ``(user_id, item_id, predicted_rating, n_used)``.

    ``means`` holds one ``(user_id, item_id, rating)`` row per user and item, ``near`` the
    ``(item_id, neighbour_id, score)`` of each item's neighbours, with scores above 0. A prediction is
    the mean of the user's ratings of the item's neighbours, weighted by their scores. Every user has up
    to ``n`` rows for each block of items.
    """
    ship_package(means.sparkSession)
    raters = means.groupBy(F.col("item_id").alias("neighbour_id")).agg(F.count("*").alias("raters"))
    lists = near.groupBy("neighbour_id").agg(F.count("*").alias("items"))
    n_ratings, n_near, n_votes = raters.join(lists, "neighbour_id", "left").agg(
        F.sum("raters"), F.sum("items"), F.sum(F.col("raters") * F.col("items"))).first()
    # Ratings are copied to each item block and neighbours to each user block: the fewest copies for so many cells.
    n_cells = max(1, math.ceil((n_votes or 0) / _VOTES_PER_CELL))
    item_blocks = max(1, round(math.sqrt(n_cells * (n_near or 0) / max(n_ratings or 0, 1))))
    user_blocks = math.ceil(n_cells / item_blocks)

    def cells(rows: DataFrame, key: str, blocks: int, others: int, user_side: bool) -> DataFrame:
        own, other = F.pmod(F.xxhash64(key), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other")
        cell = own * others + F.col("other") if user_side else F.col("other") * blocks + own
        return rows.select("*", other).withColumn("cell", cell.cast("int")).drop("other").repartitionById(user_blocks * item_blocks, F.col("cell"))

    left = cells(means.where("user_id is not null"), "user_id", user_blocks, item_blocks, True)
    right = cells(near, "item_id", item_blocks, user_blocks, False)
    return left.groupBy("cell").cogroup(right.groupBy("cell")).applyInArrow(lambda a, b: _best_of_cell(a, b, n), _BEST_SCHEMA)
