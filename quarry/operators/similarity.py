"""Item-to-item similarity over user ratings.

All pair measures (Pearson and cosine over co-raters, cosine over all raters)
derive from six co-rating sums per item pair::

    n   = #users rating both        sx  = sum of a's ratings     sy  = sum of b's ratings
    sxx = sum of a's squares        syy = sum of b's squares     sxy = sum of products

with every sum taken over the co-raters only. Those sums are entries of
matrix products ``A^T B`` where the rows of ``A`` and ``B`` are users and the
columns items (ratings, squared ratings, or 0/1 indicators).

Where users rated a fair part of the items, the product is computed block-wise: users are
hashed into user blocks, items into item blocks, and every cell
``(user block, item block p, item block q)`` multiplies two small dense matrices
in chunks of users with NumPy. Each cell emits at most one row per item pair of
its two blocks, already summed over its users, and the cells are combined by a
partial-then-final aggregation on the pair. The user-block count is chosen
from the largest block, so no cell grows with the skew of a single user or item.

Usually a user rated few of the items, and most products would be of zeros. Then only pairs
that users did rate are made. Each item belongs to one task, and a user's history is sent
once to each task that owns some of its items, not as pairs, of which there are far more.
That task makes the pairs and adds them up, so they are never shuffled, and a long
history is shared out among as many tasks as any other work.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import broadcast_if_small, cut_lineage, ship_package

PAIR_SUMS_SCHEMA = T.StructType([
    T.StructField("item_a", T.LongType()),
    T.StructField("item_b", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("sx", T.DoubleType()),
    T.StructField("sy", T.DoubleType()),
    T.StructField("sxx", T.DoubleType()),
    T.StructField("syy", T.DoubleType()),
    T.StructField("sxy", T.DoubleType()),
])

# Upper bound on the number of matrix cells (users x items) held densely at once.
_DENSE_CELLS = 1 << 20
# Pairs of items that one task makes from histories: it may hold a sum for each.
_PAIRS_PER_TASK = 2_000_000
# The block product takes this many cells in the time that one pair takes on its own.
_CELLS_PER_PAIR = 100
# A variance below this share of the sum of squares is rounding noise of a constant.
_REL_TOL = 1e-9


def user_item_means(ratings: DataFrame, user: str = "user_id", item: str = "item_id",
                    value: str = "rating") -> DataFrame:
    """One rating per (user, item): the mean of its non-NULL ratings.

    Repeated and duplicate rows collapse here, with a map-side partial
    aggregate, so a user who re-rates one item many times costs one row.
    """
    return (ratings.where(F.col(value).isNotNull())
            .groupBy(F.col(user).alias("user_id"), F.col(item).alias("item_id"))
            .agg(F.avg(value).alias("rating")))


def _empty_sums() -> pd.DataFrame:
    return pd.DataFrame({f.name: pd.Series(dtype="int64" if isinstance(f.dataType, T.LongType) else "float64")
                         for f in PAIR_SUMS_SCHEMA.fields})


def _gram_cell(key, pdf):
    """Co-rating sums of one (user block, item block p, item block q) cell."""
    lo, hi = int(key[1]), int(key[2])
    a = pdf[pdf["blk"] == lo]
    b = a if lo == hi else pdf[pdf["blk"] == hi]
    if a.empty or b.empty:
        return _empty_sums()
    items_a, col_a = np.unique(a["i"].to_numpy(), return_inverse=True)
    if lo == hi:
        items_b, col_b = items_a, col_a
    else:
        items_b, col_b = np.unique(b["i"].to_numpy(), return_inverse=True)
    users, rows = np.unique(np.concatenate([a["u"].to_numpy(), b["u"].to_numpy()]), return_inverse=True)
    row_a, row_b = rows[: len(a)], rows[len(a):]
    xa, xb = a["x"].to_numpy(dtype=float), b["x"].to_numpy(dtype=float)

    ord_a, ord_b = np.argsort(row_a, kind="stable"), np.argsort(row_b, kind="stable")
    row_a, col_a, xa = row_a[ord_a], col_a[ord_a], xa[ord_a]
    row_b, col_b, xb = row_b[ord_b], col_b[ord_b], xb[ord_b]

    na, nb = len(items_a), len(items_b)
    acc = np.zeros((6, na, nb))
    chunk = max(1, _DENSE_CELLS // max(na, nb))
    for start in range(0, len(users), chunk):
        stop = min(start + chunk, len(users))
        a0, a1 = np.searchsorted(row_a, [start, stop])
        b0, b1 = np.searchsorted(row_b, [start, stop])
        if a0 == a1 or b0 == b1:
            continue
        c = stop - start
        XA = np.zeros((c, na))
        MA = np.zeros((c, na))
        XA[row_a[a0:a1] - start, col_a[a0:a1]] = xa[a0:a1]
        MA[row_a[a0:a1] - start, col_a[a0:a1]] = 1.0
        XB = np.zeros((c, nb))
        MB = np.zeros((c, nb))
        XB[row_b[b0:b1] - start, col_b[b0:b1]] = xb[b0:b1]
        MB[row_b[b0:b1] - start, col_b[b0:b1]] = 1.0
        acc[0] += MA.T @ MB
        acc[1] += XA.T @ MB
        acc[2] += MA.T @ XB
        acc[3] += (XA * XA).T @ MB
        acc[4] += MA.T @ (XB * XB)
        acc[5] += XA.T @ XB

    ia, ib = np.nonzero(acc[0] > 0)
    ida, idb = items_a[ia], items_b[ib]
    if lo == hi:
        keep = ida < idb
        ia, ib, ida, idb = ia[keep], ib[keep], ida[keep], idb[keep]
    if len(ia) == 0:
        return _empty_sums()
    vals = acc[:, ia, ib]
    swap = ida > idb
    return pd.DataFrame({
        "item_a": np.where(swap, idb, ida).astype("int64"),
        "item_b": np.where(swap, ida, idb).astype("int64"),
        "n": np.rint(vals[0]).astype("int64"),
        "sx": np.where(swap, vals[2], vals[1]),
        "sy": np.where(swap, vals[1], vals[2]),
        "sxx": np.where(swap, vals[4], vals[3]),
        "syy": np.where(swap, vals[3], vals[4]),
        "sxy": vals[5],
    })


def block_size_for(n_items: int) -> int:
    """Items per block: grows like sqrt(items) from 256 up to 512.

    Larger blocks mean fewer copies of each long history's ratings; the cap keeps a cell's
    dense accumulators and the rows made of them below 50 MB, however many items there are.
    """
    return int(min(512, max(256, 4 * math.sqrt(max(n_items, 1)))))


def _added_up(sums: DataFrame, *keys: str) -> DataFrame:
    """One row per item pair (and value of ``keys``) from partial sums."""
    return (sums.groupBy(*keys, "item_a", "item_b")
            .agg(F.sum("n").alias("n"), F.sum("sx").alias("sx"), F.sum("sy").alias("sy"),
                 F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy"), F.sum("sxy").alias("sxy")))


def short_history_sums(means: DataFrame, n_pairs: int) -> DataFrame:
    """Co-rating sums of one user each: a row per user and pair of items, ``n_pairs`` in all.

    All rows of a pair are in the partition numbered ``task``. The items are dealt out to as
    many tasks as the pairs need. A history is ordered by task, then item, and each task gets it
    from the first of its own items onwards: it pairs these with all that come after them.
    """
    n_tasks = max(1, math.ceil(n_pairs / _PAIRS_PER_TASK))
    task = F.pmod(F.xxhash64("item_id"), F.lit(n_tasks)).cast("int").alias("task")
    history = F.sort_array(F.collect_list(F.struct(task, "item_id", "rating")))
    n = F.size("tasks")

    def changes(i: Column) -> Column:
        return F.get("tasks", i) != F.get("tasks", i - 1)

    starts = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | changes(i))
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (i == n) | changes(i))
    runs = F.zip_with(starts, ends, lambda start, end: F.struct(start.alias("start"), (end - start).alias("own")))
    parts = (means.groupBy("user_id").agg(history.alias("h"))
             .select(F.col("h.task").alias("tasks"), F.col("h.item_id").alias("item_ids"), F.col("h.rating").alias("ratings"))
             .select("*", F.inline(runs)).where(n - F.col("start") > 1)
             .select(F.get("tasks", F.col("start")).alias("task"), "own",
                     *[F.slice(c, F.col("start") + 1, n).alias(c) for c in ("item_ids", "ratings")]))
    later = parts.repartitionById(n_tasks, F.col("task")).select("*", F.posexplode("item_ids").alias("j", "b")).where("j > 0")
    pairs = (later.select("*", F.explode(F.sequence(F.lit(0), F.least("j", "own") - 1)).alias("i"))
             .select("task", "b", F.get("item_ids", F.col("i")).alias("a"), F.get("ratings", F.col("i")).alias("x"),
                     F.get("ratings", F.col("j")).alias("y")))
    in_order = F.col("a") < F.col("b")
    x, y = F.when(in_order, F.col("x")).otherwise(F.col("y")), F.when(in_order, F.col("y")).otherwise(F.col("x"))
    return (pairs.select("task", F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b"), x.alias("sx"), y.alias("sy"))
            .select("task", "item_a", "item_b", F.lit(1).cast("long").alias("n"), "sx", "sy", (F.col("sx") * F.col("sx")).alias("sxx"),
                    (F.col("sy") * F.col("sy")).alias("syy"), (F.col("sx") * F.col("sy")).alias("sxy")))


def _block_sums(means: DataFrame, n_item_blocks: int, rows_per_cell: int) -> DataFrame:
    """Partial co-rating sums of every cell of the block product."""
    blocked = means.withColumn("blk", F.pmod(F.xxhash64("item_id"), F.lit(n_item_blocks)))
    biggest = (blocked.groupBy("blk").count().agg(F.max("count")).first()[0]) or 1
    n_user_blocks = max(1, math.ceil(2 * biggest / rows_per_cell))
    cells = (blocked
             .withColumn("ub", F.pmod(F.xxhash64("user_id"), F.lit(n_user_blocks)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_item_blocks - 1))))
             .select("ub",
                     F.least("blk", "other").alias("lo"),
                     F.greatest("blk", "other").alias("hi"),
                     "blk",
                     F.col("user_id").alias("u"),
                     F.col("item_id").alias("i"),
                     F.col("rating").alias("x")))
    partial = cells.groupBy("ub", "lo", "hi").applyInPandas(_gram_cell, PAIR_SUMS_SCHEMA)
    return partial if n_user_blocks == 1 else _added_up(partial)


def co_rating_sums(means: DataFrame, items_per_block: int | None = None,
                   rows_per_cell: int = 500_000) -> DataFrame:
    """Six co-rating sums for every pair ``item_a < item_b`` with at least one co-rater.

    ``means`` holds one ``(user_id, item_id, rating)`` row per user and item.
    Small aggregate jobs count the pairs that users rated. If these are few beside all cells of
    the users' and items' matrix, they are made one by one, by as many tasks as they need. Else,
    or if ``items_per_block`` is given, the block product is taken, with about ``rows_per_cell``
    rows at most in a cell.
    """
    ship_package(means.sparkSession)
    means = means.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
    n_items = means.agg(F.approx_count_distinct("item_id")).first()[0]
    if not n_items:
        return means.sparkSession.createDataFrame([], PAIR_SUMS_SCHEMA)
    n_users, n_pairs = means.groupBy("user_id").count().agg(
        F.count("*"), F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()
    if not items_per_block and n_pairs * _CELLS_PER_PAIR < n_users * n_items**2:
        return _added_up(short_history_sums(means, n_pairs), "task").drop("task")
    items_per_block = items_per_block or block_size_for(n_items)
    return _block_sums(means, max(1, math.ceil(n_items / items_per_block)), rows_per_cell)


def sums_with_item(means: DataFrame, item: int) -> DataFrame:
    """Co-rating sums of one item (x side) with every item it shares a rater with.

    A join of the item's raters to all ratings on the user, then one aggregate
    by the other item: linear in the ratings, no pairs beyond the chosen item.
    The chosen item itself is included.
    """
    target = means.where(F.col("item_id") == F.lit(item)).select("user_id", F.col("rating").alias("x"))
    joined = means.join(target, "user_id").select("item_id", "x", F.col("rating").alias("y"))
    return (joined.groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                 F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("y")).alias("syy"),
                 F.sum(F.col("x") * F.col("y")).alias("sxy")))


def sums_with_item_from_ratings(ratings: DataFrame, item: int) -> DataFrame:
    """``sums_with_item`` straight from raw ratings, touching only the item's co-raters.

    The raw ratings are semi-joined to the users who rated ``item`` before any
    deduplication, so only co-raters' rows are shuffled; the per-(user, item)
    means then reuse that partitioning by user.
    """
    raters = (ratings.where((F.col("item_id") == F.lit(item)) & F.col("rating").isNotNull())
              .select("user_id").distinct())
    co = ratings.join(raters, "user_id", "left_semi")
    return sums_with_item(user_item_means(co), item)


def _centred(sq: Column, s: Column, n: Column) -> Column:
    v = sq - s * s / n
    return F.when(v <= F.lit(_REL_TOL) * sq, F.lit(0.0)).otherwise(v)


def centred_variances(n="n", sx="sx", sy="sy", sxx="sxx", syy="syy", sxy="sxy"):
    """(covariance sum, x variance sum, y variance sum) from raw sums, noise clamped."""
    n, sx, sy, sxx, syy, sxy = (F.col(c) for c in (n, sx, sy, sxx, syy, sxy))
    return sxy - sx * sy / n, _centred(sxx, sx, n), _centred(syy, sy, n)


def pearson_score(zero_if_undefined: bool = True) -> Column:
    """Pearson correlation from the six sums; 0 (or NULL) when a side has no variance."""
    cov, vx, vy = centred_variances()
    denom = F.sqrt(vx * vy)
    r = F.least(F.greatest(cov / denom, F.lit(-1.0)), F.lit(1.0))
    return F.when(denom > 0, r).otherwise(F.lit(0.0) if zero_if_undefined else F.lit(None).cast("double"))


def cosine_score() -> Column:
    """Cosine over co-raters; 0 when either side's co-rater norm is 0."""
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    return F.when(denom > 0, F.least(F.col("sxy") / denom, F.lit(1.0))).otherwise(F.lit(0.0))


def checkpointed_means(ratings: DataFrame) -> DataFrame:
    """Per (user, item) means, written once to the shared folder.

    Block sizing, the blocked product and the norms all read them; the
    checkpoint keeps the deduplicating shuffle from running once per reader.
    """
    return cut_lineage(user_item_means(ratings))


def item_pair_pearson(ratings: DataFrame, **block_args) -> DataFrame:
    """``(item_a, item_b, score, support)`` Pearson over co-raters, 0 if undefined."""
    sums = co_rating_sums(checkpointed_means(ratings), **block_args)
    return sums.select("item_a", "item_b", pearson_score().alias("score"), F.col("n").alias("support"))


def item_pair_cosine(ratings: DataFrame, **block_args) -> DataFrame:
    """``(item_a, item_b, score, support)`` cosine with norms over co-raters only."""
    sums = co_rating_sums(checkpointed_means(ratings), **block_args)
    return sums.select("item_a", "item_b", cosine_score().alias("score"), F.col("n").alias("support"))


def item_norms(means: DataFrame) -> DataFrame:
    """Euclidean norm of each item's ratings over all of its raters."""
    return means.groupBy("item_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))


def item_cosine_all_raters(ratings: DataFrame, **block_args) -> DataFrame:
    """``(item_a, item_b, score, support)``: co-rater dot product over all-rater norms."""
    means = checkpointed_means(ratings)
    sums = co_rating_sums(means, **block_args)
    norms = broadcast_if_small(item_norms(means))  # else each join would shuffle all pairs
    na = norms.select(F.col("item_id").alias("item_a"), F.col("norm").alias("norm_a"))
    nb = norms.select(F.col("item_id").alias("item_b"), F.col("norm").alias("norm_b"))
    return (sums.join(na, "item_a").join(nb, "item_b")
            .select("item_a", "item_b",
                    F.when(F.col("norm_a") * F.col("norm_b") > 0,
                           F.least(F.col("sxy") / (F.col("norm_a") * F.col("norm_b")), F.lit(1.0))).otherwise(F.lit(0.0)).alias("score"),
                    F.col("n").alias("support")))


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each unordered pair as two rows ``(item_id, neighbour_id, score, support)``.

    One pass over the pairs (an exploded two-element array), so the pair
    computation upstream runs once rather than once per direction.
    """
    two = F.explode(F.array(
        F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbour_id")),
        F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("neighbour_id")))).alias("d")
    return pairs.select(two, "score", "support").select("d.item_id", "d.neighbour_id", "score", "support")


def rank_key(score: str = "score") -> Column:
    """Score at 1e-10 resolution, so ties exact in real arithmetic stay ties."""
    return F.bround(F.col(score), 10)


def top_k_per_item(neigh: DataFrame, k: int) -> DataFrame:
    """Best k neighbours per item by score, then neighbour id.

    ``row_number() <= k`` over a window lets Spark insert a partial
    per-partition group limit before the shuffle, so a popular item never sends
    more than k candidates per partition to its final task.
    """
    w = Window.partitionBy("item_id").orderBy(rank_key().desc(), F.col("neighbour_id").asc())
    return (neigh.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "neighbour_id", "score"))
