"""The trie of conversation prefixes: which openings are shared, and what sharing them saves.

Conversations are sorted by their turns, so those with a common opening stand side by
side, and how many turns two neighbours share tells where their paths part. Sorted
blocks turn these lengths into a forest each, by union-find from the longest to the
shortest: every union of two components is a branching node. Nodes at a block's edges may
go on in the next block. Only these are merged across blocks; all others are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import shuffle_partitions, stored
from quarry.session import broadcast_if_small, ship_package

#: Bytes of a turn's digest, and turns that a sorted block is made for.
DIGEST = 16
BLOCK_TURNS = 200_000
NODE = {
    "node": pa.binary(), "parent": pa.binary(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(), "depth": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved": pa.int64(), "block": pa.int64(), "ends": pa.string(),
}
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, bytes``: the digests of a conversation's turns in a row, and the size of each turn's text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes")).alias("t")
    rows = turns.select(F.col("conv_id").cast("long"), turn)
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return gathered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.bytes").alias("bytes"))


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """How many first turns each path has in common with the one before it; 0 for the first."""
    turns = np.array([len(p) // DIGEST for p in paths], dtype=np.int64)
    flat = np.frombuffer(b"".join(paths), dtype=f"V{DIGEST}")
    starts, shared = np.cumsum(turns) - turns, np.zeros(len(paths), dtype=np.int64)
    least, rows, d = np.minimum(turns[1:], turns[:-1]), np.arange(1, len(paths)), 0
    while len(rows := rows[least[rows - 1] > d]):
        rows = rows[flat[starts[rows] + d] == flat[starts[rows - 1] + d]]
        d += 1
        shared[rows] = d
    return shared


def prefix_keys(path: bytes) -> list[bytes]:
    """A key for each prefix of a path, the empty one first."""
    running, keys = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(path) + 1, DIGEST):
        keys.append(running.copy().digest())
        running.update(path[at : at + DIGEST])
    return keys


def join_neighbours(depths: list[int], shared: np.ndarray) -> tuple[list[int], list[int], list[list[int]]]:
    """The forest over sorted paths: each node's depth, its parent (-1: none) and the rows that end in it.

    Every path starts as a component with one node, its end. Neighbours are united in
    descending order of the turns they share; where they part there is a node, a new one
    unless one of the two components ends there already.
    """
    depth, parent = list(depths), [-1] * len(depths)
    ends, into = [[k] for k in range(len(depths))], list(range(len(depths)))
    component, top = list(range(len(depths))), list(range(len(depths)))

    def find(links: list[int], k: int) -> int:
        while links[k] != k:
            links[k] = k = links[links[k]]
        return k

    for row in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
        at, left, right = int(shared[row]), find(component, row - 1), find(component, row)
        a, b = top[left], top[right]
        if depth[a] == at == depth[b]:
            into[b] = a
            ends[a] += ends[b]
        elif depth[a] == at:
            parent[b] = a
        elif depth[b] == at:
            parent[a] = a = b
        else:
            depth.append(at)
            parent.append(-1)
            ends.append([])
            into.append(len(into))
            parent[a] = parent[b] = a = len(depth) - 1
        component[right] = left
        top[left] = a
    live = [k for k in range(len(depth)) if into[k] == k]
    number = {k: n for n, k in enumerate(live)}
    return [depth[k] for k in live], [number[find(into, parent[k])] if parent[k] >= 0 else -1 for k in live], [sorted(ends[k]) for k in live]


def block_nodes(ids: list[int], paths: list[bytes], sizes: list[list[int]], before: bytes | None, block: int) -> Iterator[tuple]:
    """All prefixes of a block of sorted conversations, as rows of ``NODE``.

    ``before`` is the last path of the block before. Prefixes that the next or the
    previous block may share have a key in ``node``; what their rows say adds up over the
    blocks, as a block leaves out what the one before has counted. ``parent`` is the key
    of a parent of that kind, else ``parent_conv_id`` is known.
    """
    count = len(paths)
    depths = [len(p) // DIGEST for p in paths]
    back = int(shared_turns([before, paths[0]])[1]) if before is not None else -1
    follows = before is not None and back == len(before) // DIGEST  # the first path goes on from it
    depth, parent, ends = join_neighbours(depths, shared_turns(paths))
    upto: dict[int, np.ndarray] = {}  # text bytes of a row's first turns
    size = len(depth)
    member, convs, least, total = [count] * size, [len(e) for e in ends], [2**63] * size, [0] * size
    last, children, leaves, below = [-1] * size, [0] * size, [0] * size, [0] * size

    def text_bytes(node: int, turns: int) -> int:
        row = member[node]
        if row not in upto:
            upto[row] = np.concatenate(([0], np.cumsum(sizes[row], dtype=np.int64)))
        return int(upto[row][turns])

    order = sorted(range(size), key=lambda k: -depth[k])
    for k in order:  # children before parents
        if ends[k]:
            member[k], last[k] = min(member[k], ends[k][0]), max(last[k], ends[k][-1])
            least[k] = min(least[k], min(ids[r] for r in ends[k]))
            total[k] += sum(sum(sizes[r]) for r in ends[k])
        leaves[k] = leaves[k] or 1
        if (p := parent[k]) >= 0:
            member[p], last[p], least[p] = min(member[p], member[k]), max(last[p], last[k]), min(least[p], least[k])
            convs[p] += convs[k]
            total[p] += total[k]
            children[p] += 1
            leaves[p] += leaves[k]
            below[p] += below[k] + text_bytes(k, depth[k]) - text_bytes(k, depth[p])
    first_keys, last_keys = prefix_keys(paths[0][: max(back, 0) * DIGEST]), prefix_keys(paths[-1])

    def key(node: int, turns: int) -> bytes | None:
        if last[node] == count - 1:
            return last_keys[turns]
        return first_keys[turns] if member[node] == 0 and turns <= back else None

    for k in order:
        p = parent[k]
        for turns in range(depth[p] + 1 if p >= 0 else 0, depth[k] + 1):
            counted = member[k] == 0 and turns <= back  # by the block before
            above = text_bytes(k, max(turns - 1, 0))
            own = text_bytes(k, depth[k]) - (text_bytes(k, back) if counted else above)
            holder = k if p < 0 or turns > depth[p] + 1 else p
            up = key(holder, turns - 1) if turns else None
            node = key(k, turns)
            ended = ",".join(str(ids[r]) for r in ends[k]) if turns == depth[k] else ""
            yield (
                node, up, least[k], least[holder] if turns and up is None else None, turns, convs[k],
                (children[k] if turns == depth[k] else 1) - (counted and turns < back), leaves[k] - (counted and follows),
                total[k] - convs[k] * above - below[k] - own, block, ended if node else hashlib.sha256(ended.encode()).hexdigest(),
            )


def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's comma-joined ``ends``, whose pieces follow one another."""
    node, running = None, None
    for batch in batches:
        found = []
        for now, piece in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if now != node:
                if node is not None:
                    found.append((node, running.hexdigest()))
                node, running = now, hashlib.sha256(piece.encode())
            else:
                running.update(f",{piece}".encode())
        yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in found], pa.binary()), "ends": pa.array([e for _, e in found], pa.string())})
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends": [running.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct sequence of first turns among conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``. Turns follow by ``turn``, NULL first, and
    equal ones in an order of their content; a NULL role or text is an empty one. Rows
    without a ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may name further ``conv_id``, which have no turns. Without any
    conversation there are no rows. A node's ``conv_id`` is its smallest member,
    ``n_leaves`` and ``saved_tokens`` (text bytes that members needn't repeat) cover its
    whole subtree, and ``ends_sha256`` is the digest of the ids, joined by commas, of the
    conversations that end there. A conversation's turns are held by one task, as 24 bytes each.
    """
    spark = turns.sparkSession
    ship_package(spark)
    paths = stored(conversation_paths(turns, conversations), "conversation_paths")
    blocks = max(shuffle_partitions(spark), -(-(paths.agg(F.sum(F.size("bytes"))).first()[0] or 0) // BLOCK_TURNS))
    ordered = stored(paths.repartitionByRange(blocks, "path", "conv_id").withColumn("block", F.spark_partition_id()), "sorted_paths")
    edges = ordered.groupBy("block").agg(F.max("path").alias("before"))  # a row for each block
    edges = edges.select(F.lead("block").over(Window.orderBy("block")).alias("block"), "before").where("block is not null")

    def nodes(key: tuple, rows: pa.Table, edge: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({name: pa.array([], kind) for name, kind in NODE.items()})
        rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
        before = edge["before"][0].as_py() if len(edge) else None
        found = block_nodes(rows["conv_id"].to_pylist(), rows["path"].to_pylist(), rows["bytes"].to_pylist(), before, key[0].as_py())
        return pa.table([pa.array(values, kind) for values, kind in zip(zip(*found), NODE.values())], names=list(NODE))

    schema = ", ".join(f"{name} {({pa.binary(): 'binary', pa.string(): 'string'}).get(kind, 'long')}" for name, kind in NODE.items())
    found = stored(ordered.groupBy("block").cogroup(edges.groupBy("block")).applyInArrow(nodes, schema), "prefixes")
    pieces = found.where("node is not null and ends != ''").select("node", "block", "ends")
    pieces = pieces.repartition("node").sortWithinPartitions("node", "block").select("node", "ends").mapInArrow(hash_pieces, "node binary, ends string")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved")]
    edge = found.where("node is not null").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
    edge = stored(edge.join(pieces, "node", "left").withColumn("ends", F.coalesce("ends", F.lit(NO_ENDS))), "edge_prefixes")
    columns = ["parent", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    whole = found.where("node is null").select(columns).unionByName(edge.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    parents = broadcast_if_small(edge.select(F.col("node").alias("parent"), F.col("conv_id").alias("upper")))
    return whole.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "upper").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"),
    )
