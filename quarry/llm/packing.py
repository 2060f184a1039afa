"""Packing documents into training sequences with little padding.

How many pieces there are of each length is all that a packing plan depends on, so the
plan is made from the length histogram, whose size the sequence length bounds. The
plan's patterns (which lengths share a sequence, and how often) come from the
configuration linear program. The pieces themselves are then given their places by a
distributed running count.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import running_totals, slices, stored, table, tokenizer_file
from quarry.llm.tokens import shared_encoder
from quarry.session import ship_package

SEQUENCE_LENGTH = 4096
END_ID = 1

Pattern = tuple[int, ...]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut what is longer than ``capacity``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32``. A NULL text is an
    empty one, of the end id alone. Repeated rows give repeated pieces; other columns
    are ignored.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in slices(batches, 512):
            ids, ends = encoder.encode(batch.column(1))
            raw = memoryview(ids.tobytes())
            rows = []
            for doc_id, a, b in zip(batch.column(0).to_pylist(), ends.tolist(), ends[1:].tolist()):
                own = bytes(raw[4 * a : 4 * b]) + end
                for piece, start in enumerate(range(0, b - a + 1, capacity)):
                    part = own[4 * start : 4 * (start + capacity)]
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def priced_patterns(prices: np.ndarray, lengths: np.ndarray, capacity: int, wanted: np.ndarray) -> list[np.ndarray]:
    """For each index in ``wanted``, the pattern worth most among those that hold that length.

    One unbounded knapsack by dynamic programming prices them all. ``lengths`` descend, so
    that of equally good patterns the one of fewer pieces wins. A pattern is the sorted
    indices of its lengths.
    """
    best = np.zeros(capacity + 1)
    took = np.full(capacity + 1, -1, dtype=np.int64)
    first = len(lengths) - np.searchsorted(lengths[::-1], np.arange(capacity + 1), side="right")
    for room in range(int(lengths[-1]), capacity + 1):
        options = prices[first[room] :] + best[room - lengths[first[room] :]]
        k = int(options.argmax())
        best[room], took[room] = options[k], first[room] + k
    sizes, chain, patterns = lengths.tolist(), took.tolist(), []
    for k in wanted.tolist():
        pattern, room = [k], capacity - sizes[k]
        while (k := chain[room]) >= 0:
            pattern.append(k)
            room -= sizes[k]
        patterns.append(np.sort(pattern))
    return patterns


def fractional_patterns(histogram: dict[int, int], capacity: int, rounds: int = 40, rate: float = 8.0) -> dict[Pattern, float]:
    """An approximate solution of the configuration program by multiplicative weights.

    Minimises the number of sequences such that the patterns hold every piece. In round
    t of T each length has to be held to the share t/T. Those that lag get the patterns
    worth most at the current prices, as often as they need; the price of a length
    falls exponentially in how far it is ahead.
    """
    lengths = np.array(sorted(histogram, reverse=True), dtype=np.int64)
    count = np.array([histogram[x] for x in lengths.tolist()], dtype=float)
    held = np.zeros(len(lengths))
    use: dict[Pattern, float] = defaultdict(float)
    for share in np.arange(1, rounds + 1) / rounds:
        prices = lengths / capacity * np.exp(-rate * np.maximum(held / count - share, -1))
        behind = np.flatnonzero(held < share * count)
        for k, pattern in zip(behind.tolist(), priced_patterns(prices, lengths, capacity, behind)):
            lack = share * count[k] - held[k]
            if lack > 0:
                at, each = np.unique(pattern, return_counts=True)
                times = lack / int((pattern == k).sum())
                held[at] += times * each
                use[tuple(lengths[pattern].tolist())] += times
    return dict(use)


def best_fit(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Longest pieces first, each into the fullest sequence that has room; equal cases are placed together."""
    open_: dict[int, Counter[Pattern]] = defaultdict(Counter)
    rooms: list[int] = []

    def put(room: int, pattern: Pattern, times: int) -> None:
        if room not in open_ or not open_[room]:
            bisect.insort(rooms, room)
        open_[room][pattern] += times

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            k = bisect.bisect_left(rooms, length)
            if k == len(rooms):
                each = min(capacity // length, left)
                times = left // each
                put(capacity - each * length, (length,) * each, times)
                left -= each * times
                continue
            room = rooms[k]
            pattern, times = next(iter(open_[room].items()))
            each = min(room // length, left)
            use = min(times, left // each)
            open_[room][pattern] -= use
            if not open_[room][pattern]:
                del open_[room][pattern]
            if not open_[room]:
                rooms.pop(k)
            put(room - each * length, pattern + (length,) * each, use)
            left -= each * use
    return sum((c for c in open_.values()), Counter())


def packing_plan(histogram: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> Counter[Pattern]:
    """Patterns of lengths and how many sequences follow each; together they hold exactly the histogram.

    The fractional solution is rounded down. Then its full patterns, those with the
    largest remainders first, are used once more while their pieces last, and what is
    left is placed by best fit.
    """
    left, plan = Counter(histogram), Counter()
    shares = fractional_patterns(histogram, capacity) if histogram else {}
    for up in (0, 1):
        for pattern, share in sorted(shares.items(), key=lambda x: (-(x[1] % 1) if up else -x[1], x[0])):
            need = Counter(pattern)
            times = min(up or int(share), *(left[k] // n for k, n in need.items()))
            if times and (not up or sum(pattern) == capacity):
                plan[pattern] += times
                left.subtract({k: n * times for k, n in need.items()})
    return plan + best_fit(+left, capacity)


def plan_table(plan: Counter[Pattern]) -> pd.DataFrame:
    """The plan by length: the ranks of pieces that a pattern takes, and their places in its sequences."""
    rows, first, taken = [], 0, Counter()
    for pattern, times in sorted(plan.items(), reverse=True):
        offset = 0
        for length, each in sorted(Counter(pattern).items(), reverse=True):
            rows.append((length, taken[length], each, first, offset))
            taken[length] += each * times
            offset += each * length
        first += times
    return pd.DataFrame(rows, columns=["length", "rank", "each", "first", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` needs ``doc_id, piece, start`` too, which order pieces of equal length.
    An empty table stays empty. Rows that are alike get places of their own.
    """
    ship_package(pieces.sparkSession)
    pieces = stored(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_table(packing_plan(histogram, capacity))
    by_length = {int(k): g[["rank", "each", "first", "offset"]].to_numpy().T for k, g in plan.groupby("length")}
    places = pieces.sparkSession.sparkContext.broadcast(by_length)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            for length, at in batch.groupby("length").indices.items():
                ranks, each, first, start = places.value[length]
                rank = batch["_rank"].to_numpy()[at]
                k = np.searchsorted(ranks, rank, side="right") - 1
                nth = rank - ranks[k]
                sequence[at] = first[k] + nth // each[k]
                offset[at] = start[k] + nth % each[k] * length
            yield batch.drop(columns="_rank").assign(sequence_id=sequence, offset=offset)

    ranked = running_totals(pieces.withColumn("_one", F.lit(1)), "length", ["doc_id", "piece", "start"], "_one", "_rank")
    ranked = ranked.select(*pieces.columns, "_rank")
    schema = pieces.schema.simpleString()[len("struct<"):-1]
    return ranked.mapInPandas(place, f"{schema},sequence_id:bigint,offset:bigint")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document of the corpus in sequences of at most 4,096 ids."""
    return pack(token_pieces(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")))
