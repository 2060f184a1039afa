"""Dropping lines that many documents share, with a state that can grow and shrink.

The state is an exact table of how many documents hold each line. Adding documents adds
to the counts, deleting them subtracts, and a line whose count reaches zero leaves the
table, so every step can be taken back. Beside it, one cuckoo filter per shard of the
line keys remembers which lines are over the threshold. Keys enter and leave a filter
one by one, as their counts cross the threshold. Documents ask the filters first: most
lines are in none, and only the rest are looked up in the exact table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored, table
from quarry.session import ship_package

MIN_DOCS = 10
WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["k1", "k2"]
#: Keys per shard that a filter is made for, bytes of filters that every task may hold, and copies of each filter beyond that.
SHARD_KEYS = 50_000
FILTER_BYTES = 64 << 20
COPIES = 16


class CuckooFilter:
    """A set of 64-bit keys with deletion: 16-bit marks, four to a bucket, two buckets a key.

    Holds no false negatives; a key that was never added passes with a chance of about 1 in 8,000.
    """

    def __init__(self, keys: int = 0, slots: np.ndarray | None = None) -> None:
        buckets = 1 << max(1, int(np.ceil(np.log2(max(keys, 1) / 3.2))))
        self.slots = np.zeros((buckets, 4), dtype=np.uint16) if slots is None else slots

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.int64).view(np.uint64)
        marks = (keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (keys & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (marks.astype(np.int64) * 0x5BD1E995 & len(self.slots) - 1)

    def add(self, keys: np.ndarray) -> bool:
        """Add the keys; False if there was no room, when a larger filter has to be made."""
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in (first, second):
                free = np.flatnonzero(self.slots[bucket] == 0)
                if len(free):
                    self.slots[bucket, free[0]] = mark
                    break
            else:
                for turn in range(500):  # move marks to their other bucket until one finds room
                    slot = (mark + turn) % 4
                    mark, self.slots[bucket, slot] = int(self.slots[bucket, slot]), mark
                    bucket = int(self._other(np.array([bucket]), np.array([mark]))[0])
                    free = np.flatnonzero(self.slots[bucket] == 0)
                    if len(free):
                        self.slots[bucket, free[0]] = mark
                        break
                else:
                    return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in buckets:
                held = np.flatnonzero(self.slots[bucket] == mark)
                if len(held):
                    self.slots[bucket, held[0]] = 0
                    break

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.slots[first] == marks[:, None]) | (self.slots[second] == marks[:, None])).any(axis=1)


def line_keys(text: Column) -> Column:
    """The array of a text's line keys: stripped of ASCII white space, A-Z in lower case."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    return F.transform(lines, lambda x: F.translate(F.btrim(x, F.lit(WHITE)), UPPER, LOWER))


def hashed(key: Column) -> list[Column]:
    """128 bits of a key as two longs."""
    return [F.xxhash64(key).alias("k1"), F.xxhash64(F.lit(1), key).alias("k2")]


def line_counts(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """How many rows of ``docs`` hold each line: ``k1, k2, docs``. Shorter keys don't count."""
    keys = docs.select(F.explode(F.array_distinct(line_keys(F.col("text")))).alias("key"))
    return keys.where(F.length("key") >= min_chars).select(*hashed(F.col("key"))).groupBy(*KEY).agg(F.count("*").alias("docs"))


def add_counts(counts: DataFrame, added: DataFrame, sign: int = 1) -> DataFrame:
    """The exact table after documents with the counts ``added`` came (``sign`` 1) or went (-1)."""
    both = counts.unionByName(added.withColumn("docs", F.col("docs") * sign))
    return both.groupBy(*KEY).agg(F.sum("docs").alias("docs")).where("docs > 0")


def in_shard(shards: int) -> Column:
    return F.pmod("k2", F.lit(shards)).cast("int")


def update_filters(filters: DataFrame | None, counts: DataFrame, before: DataFrame | None = None,
                   min_docs: int = MIN_DOCS) -> DataFrame:
    """One cuckoo filter per shard, ``shard, slots``, of the lines that at least ``min_docs`` documents hold.

    Given the filters and counts of before, only the keys that crossed the threshold
    since are added and removed. A filter that runs full is made anew, twice as large.
    """
    ship_package(counts.sparkSession)
    frequent = counts.where(F.col("docs") >= min_docs).select(*KEY)
    if filters is None:
        shards = max(1, -(-frequent.count() // SHARD_KEYS))
        filters = counts.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(None).cast("binary").alias("slots"))
    else:
        shards = filters.count()
    keys = frequent.withColumn("now", F.lit(True))
    if before is not None:
        old = before.where(F.col("docs") >= min_docs).select(*KEY).withColumn("was", F.lit(True))
        keys = keys.join(old, KEY, "full").select(*KEY, F.coalesce("now", F.lit(False)).alias("now"), F.coalesce("was", F.lit(False)).alias("was"))
    else:
        keys = keys.withColumn("was", F.lit(False))

    def update(key: tuple, held: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        slots = held["slots"].iloc[0]
        k1, now, was = changed["k1"].to_numpy(), changed["now"].to_numpy(), changed["was"].to_numpy()
        made = None if slots is None else CuckooFilter(slots=np.frombuffer(slots, dtype=np.uint16).reshape(-1, 4).copy())
        if made is not None:
            made.remove(k1[was & ~now])
        room = int(now.sum())
        while made is None or not made.add(k1[now & ~was]):
            made, was, room = CuckooFilter(room), np.zeros_like(was), 2 * max(room, 1)
        return pd.DataFrame({"shard": [key[0]], "slots": [made.slots.tobytes()]})

    grouped = keys.withColumn("shard", in_shard(shards)).groupBy("shard")
    return filters.groupBy("shard").cogroup(grouped).applyInPandas(update, "shard int, slots binary")


def passed_filters(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """The ``lines`` (with ``k1, k2``) that pass their shard's filter.

    Tasks hold all filters up to ``FILTER_BYTES``. Larger sets stay spread out: each line
    is sent to one of its filter's copies, so that a very common line is asked in several tasks.
    """
    spark = lines.sparkSession
    shards, size = filters.agg(F.count("*"), F.sum(F.length("slots"))).first()
    if size <= FILTER_BYTES:
        held = spark.sparkContext.broadcast({r["shard"]: bytes(r["slots"]) for r in filters.collect()})

        @F.pandas_udf("boolean")
        def may_repeat(k1: pd.Series, shard: pd.Series) -> pd.Series:
            found = np.zeros(len(k1), dtype=bool)
            for at, rows in shard.groupby(shard).indices.items():
                slots = np.frombuffer(held.value[at], dtype=np.uint16).reshape(-1, 4)
                found[rows] = CuckooFilter(slots=slots).contains(k1.to_numpy()[rows])
            return pd.Series(found)

        return lines.where(may_repeat("k1", in_shard(shards)))

    columns = lines.columns

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            keys, found = batch["k1"].fill_null(0).to_numpy(), np.zeros(len(batch), dtype=bool)
            starts = np.flatnonzero(batch["slots"].is_valid().to_numpy(zero_copy_only=False)).tolist()
            for first, end in pairwise([-1, *starts, len(batch)]):
                if first >= 0:
                    held = CuckooFilter(slots=np.frombuffer(batch["slots"][first].as_py(), dtype=np.uint16).reshape(-1, 4))
                if end > first + 1:
                    found[first + 1 : end] = held.contains(keys[first + 1 : end])
            yield batch.filter(pa.array(found)).select(columns)

    asked = lines.withColumn("shard", in_shard(shards)).withColumn("copy", F.pmod(F.xxhash64(*columns), F.lit(COPIES)).cast("int"))
    copies = filters.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    both = asked.unionByName(copies, allowMissingColumns=True).repartition("shard", "copy")
    return both.sortWithinPartitions("shard", "copy", F.col("slots").isNull()).mapInArrow(ask, lines.schema)


def repeated_lines(docs: DataFrame, counts: DataFrame, filters: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Rows ``doc_id, text_hash, lines``: which lines (from 0) of a document at least ``min_docs`` documents hold.

    Documents without such lines are missing.
    """
    ship_package(docs.sparkSession)
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), line_keys(F.col("text")).alias("keys"))
    lines = lines.select("doc_id", "text_hash", F.posexplode("keys").alias("line", "key")).select(
        "doc_id", "text_hash", "line", *hashed(F.col("key"))
    )
    frequent = counts.where(F.col("docs") >= min_docs).select(*KEY)
    return passed_filters(lines, filters).join(frequent, KEY).groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))


def without_lines(text: Column, lines: Column) -> Column:
    """Texts without the lines of the given numbers; NULL stays NULL."""

    @F.pandas_udf("string")
    def free(texts: pd.Series, lines: pd.Series) -> pd.Series:
        out = []
        for text, gone in zip(texts, lines):
            drop = set() if text is None else set(gone.tolist())
            out.append(text and "\n".join(line for k, line in enumerate(text.split("\n")) if k not in drop))
        return pd.Series(out, dtype=object)

    return free(text, lines)


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = 1) -> DataFrame:
    """``docs`` with ``text`` freed of all lines that at least ``min_docs`` rows hold.

    Adds ``n_lines`` (before) and ``n_dropped``; columns of these names are replaced. A
    NULL or empty text is one empty line and becomes an empty text. Every row counts as
    a document, repeated ones too. All columns and rows of ``docs`` stay.
    """
    counts = stored(line_counts(docs, min_chars), "line_counts")
    filters = stored(update_filters(None, counts, min_docs=min_docs), "line_filters")
    found = repeated_lines(docs, counts, filters, min_docs)
    rows, text = docs.select(F.struct("*").alias("row")), F.coalesce("row.text", F.lit(""))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    some = F.size(F.coalesce("lines", F.array().cast("array<int>"))) > 0
    freed = F.when(some, without_lines(F.when(some, text), F.col("lines"))).otherwise(text)
    changed = F.col("row").withField("text", freed).withField("n_lines", F.size(F.split(text, "\n", -1)).cast("long")).withField(
        "n_dropped", F.when(some, F.size("lines")).otherwise(0).cast("long"))
    return rows.join(found, same, "left").select(changed.alias("row")).select("row.*")


def line_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the checksum of the text that stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
