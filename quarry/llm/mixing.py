"""Mixing overlapping sources to target sizes.

A document may belong to several sources. Documents of the same set of sources are
alike to the mix, so it is planned on these sets: a minimum-cost flow brings words from
the sets to the sources' targets. Taking a set's words again costs more each time, which
spreads repetition evenly. The planned words of each set are then filled with whole
documents in a seeded order.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import running_totals, stored, table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
SEED = 17
#: Sets of sources up to which tables with one row each are sent to all tasks.
FEW_SETS = 10_000

Members = tuple[str | None, ...]


def source_targets(sizes: dict[str | None, int], share: float = SHARE, repeats: int = REPEATS,
                   weights: tuple[int, ...] = WEIGHTS) -> dict[str | None, float]:
    """The words each source should give: ``share`` of all words, dealt by weight.

    Sources take the weights in turn, by code point, NULL last. None gets more than
    ``repeats`` times its own words; what it can't take is dealt anew among the rest.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit > repeats * sizes[s]}
        for s in sorted(full or open_, key=order.index):
            targets[s] = float(repeats * sizes[s]) if full else weight[s] * unit
            left -= targets[s] if full else 0
        open_ -= full or open_
    return targets


def route(capacity: dict[Members, int], targets: dict[str | None, float], repeats: int = REPEATS) -> dict[Members, int]:
    """Words to take from each set of sources: a minimum-cost flow to the targets.

    The k-th use of a set's words costs k, so the costs are convex. Solved by shortest
    augmenting paths; sources of one set alone are met at once.
    """
    sets_of = defaultdict(list)
    for members in capacity:
        for s in members:
            sets_of[s].append(members)
    flow: dict[tuple[str | None, Members], int] = defaultdict(int)
    used: dict[Members, int] = defaultdict(int)
    for source in sorted(targets, key=lambda s: (s is None, s or "")):
        need = round(targets[source])
        while need > 0:
            # Dijkstra from the source over sets; a full set may free words by moving another source's flow on.
            best, back, heap, reached, turn = {}, {}, [], None, count()  # equal costs go in turn
            for m in sets_of[source]:
                heapq.heappush(heap, (0, next(turn), m, source, None))
            while heap:
                cost, _, m, s, via = heapq.heappop(heap)
                if m in best:
                    continue
                best[m], back[m] = cost, (s, via)
                price = used[m] // max(capacity[m], 1) + 1
                if used[m] < repeats * capacity[m] and (reached is None or cost + price < reached[0]):
                    reached = (cost + price, m)
                for other in m:
                    if flow[other, m] and other != s:
                        for n in sets_of[other]:
                            if n not in best:
                                heapq.heappush(heap, (cost, next(turn), n, other, m))
            if reached is None:
                break  # the sets that the source reaches are used up
            end = reached[1]
            amount, m = min(need, capacity[end] - used[end] % capacity[end]), end
            while back[m][1] is not None:
                amount, m = min(amount, flow[back[m][0], back[m][1]]), back[m][1]
            used[end] += amount
            m = end
            while True:
                s, via = back[m]
                flow[s, m] += amount
                if via is None:
                    break
                flow[s, via] -= amount
                m = via
            need -= amount
    return {m: used[m] for m in capacity}


def word_count(text: str | Column = "text") -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(rows: DataFrame, share: float = SHARE, repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """Add ``source_size, target, copies`` to rows of ``doc_id, text_hash, sources, size``.

    ``sources`` is the array of a document's sources. ``source_size`` and ``target`` are
    those of its first source. ``copies``, from 0 to ``repeats``, is how often the mix takes the document. Each set
    of sources misses its planned words by less than any document that is left out. A rerun takes the same documents.
    """
    spark = rows.sparkSession
    rows = stored(rows.withColumn("sources", F.sort_array(F.array_distinct("sources"), asc=False)), "sizes")
    totals = {tuple(r["sources"]): r["size"] for r in rows.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = defaultdict(int)
    for members, size in totals.items():
        for s in members:
            sizes[s] += size
    targets = source_targets(sizes, share, repeats)
    taken = route(totals, targets, repeats)
    plan = spark.createDataFrame(
        [(list(m), sizes[m[0]], targets[m[0]], taken[m] // max(totals[m], 1), taken[m] % max(totals[m], 1)) for m in totals],
        "sources array<string>, source_size long, target double, rounds int, rest long",
    )
    order = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    placed = running_totals(rows.withColumn("_order", order), "sources", ["_order", "doc_id", "text_hash"], "size", "_before")
    small = F.broadcast if len(totals) <= FEW_SETS else (lambda df: df)  # tables with a row per set
    placed = placed.join(small(plan), "sources").withColumn("_in", F.col("_before") + F.col("size") <= F.col("rest"))
    gap = F.first("rest") - F.sum(F.when(F.col("_in"), F.col("size")).otherwise(0))
    # A document that is too long ends the running total: go on with those that fit what it leaves open, until none does.
    while True:
        placed = stored(placed, "placed")
        gaps = stored(placed.groupBy("sources").agg(gap.alias("_gap")), "gaps")
        fitting = placed.where("not _in and size > 0").join(small(gaps), "sources").where("size <= _gap").select("sources", "_before", "size", "_gap")
        if fitting.isEmpty():
            break
        filled = running_totals(fitting, "sources", ["_before"], "size", "_filled").where("_filled + size <= _gap")
        ends = filled.groupBy("sources").agg(F.max("_before").alias("_end"), F.first("_gap").alias("_gap"))
        fits = F.coalesce((F.col("size") > 0) & (F.col("size") <= F.col("_gap")) & (F.col("_before") <= F.col("_end")), F.lit(False))
        placed = placed.join(small(ends), "sources", "left").withColumn("_in", F.col("_in") | fits).drop("_end", "_gap")
    # The rest is less than a document: let the one that comes nearest to it in or out, while that brings the mix closer.
    while True:
        left = F.abs(F.abs("_gap") - F.col("size"))
        moved = placed.where("size > 0").join(small(gaps), "sources").where((left < F.abs("_gap")) & (F.col("_in") == (F.col("_gap") < 0)))
        moved = stored(moved.groupBy("sources").agg(F.min(F.struct(left, "_order", "_before"))["_before"].alias("_moved")), "moved")
        if moved.isEmpty():
            break
        moves = F.coalesce((F.col("_before") == F.col("_moved")) & (F.col("size") > 0), F.lit(False))
        placed = stored(placed.join(small(moved), "sources", "left").withColumn("_in", F.col("_in") != moves).drop("_moved"), "placed")
        gaps = stored(placed.groupBy("sources").agg(gap.alias("_gap")), "gaps")
    copies = F.least(F.col("rounds") + F.col("_in").cast("int"), F.lit(repeats))  # documents without words are always in
    return placed.select(*rows.columns, "source_size", "target", copies.alias("copies"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, sources, size`` of every document; its one source may be NULL."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.array("source").alias("sources"), word_count().alias("size"))


def mixed_documents(docs: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """``docs`` as the mix takes them: some not at all, some several times, each time as a row."""
    chosen = mix(document_sizes(docs), share, repeats).where("copies > 0").groupBy(
        F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")
    ).agg(F.sum("copies").alias("_copies"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("hash")).dropDuplicates(["doc_id", "hash"])
    same = rows["doc_id"].eqNullSafe(chosen["_doc"]) & (rows["hash"] == chosen["_hash"])
    return rows.join(chosen, same).withColumn("copy", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, beside its source's size and target."""
    mixed = mix(document_sizes(table(spark, data_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
