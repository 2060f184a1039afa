"""A Merkle manifest of a dataset, written as logs of nodes in the order of their completion.

Every document is a leaf, leaves of one source form a tree, and the trees' roots form one
more. Builders work on aligned blocks of leaves and append each node as soon as its last
leaf is in, so a node's place in its block's log follows from the sizes of the subtrees
before it alone. A proof for a document is read off the logs by these places, without
searching or building the tree again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import running_totals, stored
from quarry.session import ship_package

FANOUT = 16
#: Levels that one builder completes, and the leaves that its block has at most.
LEVELS = 3
SPAN = FANOUT**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SEGMENT = "tree string, block long, leaves int, nodes binary, top binary, early binary"
PATH = "tree string, block long, places binary, siblings binary"


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """Lowercase hex SHA-256 of a row: each field as its UTF-8 length, ``:`` and its value, or ``-`` for NULL."""
    values = [F.col(name).cast("string") for name in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def place_in_log(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where a block's log holds the nodes ``index`` of a level (0: leaves).

    A node completes with its last leaf, after that leaf's nodes of lower levels.
    Before a leaf stand the earlier leaves and every subtree that they filled.
    """
    last = np.minimum((index + 1) * FANOUT**level, leaves) - 1
    return last + sum(last // FANOUT**k for k in range(1, LEVELS + 1)) + level


def complete(leaves: list[str]) -> tuple[bytes, str, str]:
    """A block's log, its node after ``LEVELS`` levels, and the first node that stands alone."""
    log = np.zeros(int(place_in_log(LEVELS, np.array(0), len(leaves))) + 1, dtype="V32")
    level, early = leaves, None
    for k in range(LEVELS + 1):
        log[place_in_log(k, np.arange(len(level)), len(leaves))] = np.frombuffer(bytes.fromhex("".join(level)), dtype="V32")
        early = level[0] if early is None and len(level) == 1 else early
        if k < LEVELS:
            level = [hashlib.sha256("".join(level[at : at + FANOUT]).encode()).hexdigest() for at in range(0, len(level), FANOUT)]
    return log.tobytes(), level[0], early


def block_proofs(nodes: bytes, leaves: int, alone: bool) -> list[tuple[bytes, bytes]]:
    """For each leaf of a block: per level its place in the run and the number of siblings, and all siblings in order."""
    log, proofs = np.frombuffer(nodes, dtype="V32"), [(b"", b"")] * leaves
    for k in range(LEVELS):
        count = -(-leaves // FANOUT**k)
        if alone and count == 1:
            break
        runs = [log[place_in_log(k, np.arange(at, min(at + FANOUT, count)), leaves)].tobytes() for at in range(0, count, FANOUT)]
        for leaf, (places, siblings) in enumerate(proofs):
            run, slot = divmod(leaf // FANOUT**k, FANOUT)
            run = runs[run]
            proofs[leaf] = places + bytes((slot, len(run) // 32 - 1)), siblings + run[: 32 * slot] + run[32 * slot + 32 :]
    return proofs


def fold(leaf: str, places: bytes, siblings: bytes) -> str:
    """The root that a leaf digest and its proof lead to."""
    others, at = siblings.hex(), 0
    for slot, count in zip(places[::2], places[1::2]):
        left, end = at + 64 * slot, at + 64 * count
        leaf = hashlib.sha256((others[at:left] + leaf + others[left:end]).encode()).hexdigest()
        at = end
    return leaf


@dataclass(frozen=True)
class Manifest:
    """Logs of a dataset: ``entries`` (``tree, doc_id, leaf, place``), the logs' segments by tier, and all roots."""

    entries: DataFrame
    tiers: list[DataFrame]
    subroots: DataFrame
    source_tiers: list[DataFrame]
    root: str | None


def grow(items: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Segments of the logs over ``tree, place, digest``, tier by tier, and each tree's root.

    The tops of one tier's blocks are the leaves of the next, until one block holds a tree's rest.
    """

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        digests = rows.sort_by("place")["digest"].to_pylist()
        nodes, top, early = complete(digests)
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "leaves": pa.array([len(digests)], pa.int32()),
                         "nodes": pa.array([nodes], pa.binary()), "top": [bytes.fromhex(top)], "early": [bytes.fromhex(early)]})

    tiers, roots = [], None
    while True:
        blocks = items.withColumn("block", F.floor(F.col("place") / SPAN)).groupBy("tree", "block").applyInArrow(build, SEGMENT)
        blocks = stored(blocks, "segments")
        tiers.append(stored(blocks.join(blocks.groupBy("tree").agg((F.count("*") == 1).alias("alone")), "tree"), "segments"))
        done = tiers[-1].where("alone").select("tree", F.lower(F.hex("early")).alias("root"))
        roots = done if roots is None else roots.union(done)
        items = tiers[-1].where("not alone").select("tree", F.col("block").alias("place"), F.lower(F.hex("top")).alias("digest"))
        if items.isEmpty():
            return tiers, stored(roots, "roots")


def manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """Build the logs over all rows of ``docs``, which has ``doc_id``, ``source`` and ``fields``.

    Leaves stand by ``doc_id`` (NULL first), rows of one id by digest. Rows without a
    source form a tree of their own, which comes first; the others follow in UTF-8
    order. Repeated rows are leaves each. An empty table has no root.
    """
    spark = docs.sparkSession
    ship_package(spark)
    leaves = docs.select(tree_name().alias("tree"), F.col("doc_id").cast("long"), leaf_digest(fields).alias("leaf"), F.lit(1).alias("one"))
    entries = stored(running_totals(leaves, "tree", ["doc_id", "leaf"], "one", "place").drop("one"), "entries")
    if entries.isEmpty():
        return Manifest(entries, [], spark.createDataFrame([], "tree string, root string, place long"), [], None)
    tiers, roots = grow(entries.select("tree", "place", F.col("leaf").alias("digest")))
    placed = running_totals(roots.select(F.lit("").alias("all"), "*", F.lit(1).alias("one")), "all", ["tree"], "one", "place")
    subroots = stored(placed.select("tree", "root", "place"), "subroots")
    source_tiers, top = grow(subroots.select(F.lit("").alias("tree"), "place", F.col("root").alias("digest")))
    return Manifest(entries, tiers, subroots, source_tiers, top.first()["root"])


def tree_name() -> Column:
    """A source's name in the logs; unlike a source, never NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From segments with the proof above them to the proof of each of their leaves, whose place is called ``block``."""
    for batch in batches:
        for row in batch.to_pylist():
            found = block_proofs(row["nodes"], row["leaves"], row["alone"])
            yield pa.RecordBatch.from_pydict({
                "tree": [row["tree"]] * len(found), "block": [row["block"] * SPAN + k for k in range(len(found))],
                "places": [p + row["places"] for p, _ in found], "siblings": [s + row["siblings"] for _, s in found],
            }, pa.schema([("tree", pa.string()), ("block", pa.int64()), ("places", pa.binary()), ("siblings", pa.binary())]))


def proofs_above(tiers: list[DataFrame], outer: DataFrame | None = None) -> DataFrame:
    """The lowest tier's segments with the proof (``places, siblings``) of what stands above each.

    ``outer`` has the proof above each whole tree, if its root isn't the last.
    """
    led = None
    for segments in reversed(tiers):
        tops, none = segments.where("alone"), F.lit(b"")
        tops = tops.join(outer, "tree") if outer is not None else tops.withColumns({"places": none, "siblings": none})
        if led is not None:
            tops = tops.unionByName(segments.where("not alone").join(leaf_proofs(led), ["tree", "block"]))
        led = tops
    return led


def leaf_proofs(segments: DataFrame) -> DataFrame:
    return segments.select("tree", "block", "leaves", "nodes", "alone", "places", "siblings").mapInArrow(spread, PATH)


def verify(docs: DataFrame, known: Manifest, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check ``docs`` against a manifest: a row for each document that the manifest knows.

    ``doc_id, leaf, subroot, root`` are as recorded; ``places, siblings`` are the
    document's proof, for ``fold``; ``folded_root`` is what the digest of the present
    row leads to, and ``verified`` whether that is the root. A document that is gone has
    no folded root and isn't verified. Rows that share source and id are compared with
    any of these rows. Documents that the manifest doesn't know are left out.
    """
    result = "doc_id long, leaf string, subroot string, root string, places binary, siblings binary, folded_root string, verified boolean"
    if known.root is None:
        return docs.sparkSession.createDataFrame([], result)
    ship_package(docs.sparkSession)
    now = stored(docs.select(tree_name().alias("tree_"), F.col("doc_id").cast("long").alias("id_"), leaf_digest(fields).alias("leaf_")), "present")
    same = (F.col("tree") == F.col("tree_")) & F.col("doc_id").eqNullSafe(F.col("id_"))
    entries = known.entries.join(now.groupBy("tree_", "id_").agg(F.min("leaf_").alias("other")), same, "left").drop("tree_", "id_")
    entries = entries.join(now.distinct(), same & (F.col("leaf") == F.col("leaf_")), "left").select(
        "tree", F.floor(F.col("place") / SPAN).alias("block"), "place", "doc_id", "leaf", F.coalesce("leaf_", "other").alias("present")
    )
    sources = leaf_proofs(proofs_above(known.source_tiers)).select(F.col("block").alias("place"), "places", "siblings")
    sources = stored(known.subroots.join(sources, "place"), "source_proofs")
    segments = proofs_above(known.tiers, sources.select("tree", "places", "siblings"))
    segments = segments.join(sources.select("tree", F.col("root").alias("subroot")), "tree")
    root = known.root

    def check(rows: pa.Table, segment: pa.Table) -> pa.Table:
        rows, part = rows.sort_by("place"), segment.to_pylist()[0]
        proofs = block_proofs(part["nodes"], part["leaves"], part["alone"])
        places, siblings = [p + part["places"] for p, _ in proofs], [s + part["siblings"] for _, s in proofs]
        folded = [leaf and fold(leaf, p, s) for leaf, p, s in zip(rows["present"].to_pylist(), places, siblings)]
        n = len(rows)
        return pa.table({
            "doc_id": rows["doc_id"], "leaf": rows["leaf"], "subroot": [part["subroot"]] * n, "root": [root] * n,
            "places": pa.array(places, pa.binary()), "siblings": pa.array(siblings, pa.binary()),
            "folded_root": pa.array(folded, pa.string()), "verified": [x == root for x in folded],
        })

    return entries.groupBy("tree", "block").cogroup(segments.groupBy("tree", "block")).applyInArrow(check, result)
