"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints within the radius are found by covering hashing: each of 2^(r+1) - 1
tables compares some of the 64 bits, and the bits are chosen such that any r of them
are left out together by at least one table. So no pair within the radius is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import stored, table
from quarry.llm.components import connected_components
from quarry.session import ship_package

RADIUS = 2
SHINGLE_WORDS = 3
#: Fingerprints that share a table's bits are compared pair by pair up to this many.
PAIRWISE = 64


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a UTF-8 text: bit i is set if it is in over half of the shingles' hashes."""
    import xxhash

    parts = text.lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    if not parts:
        return 0
    ends = (np.cumsum([len(p) + 1 for p in parts]) - 1).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    spans = zip(starts, ends[words - 1 :]) if len(parts) >= words else [(0, len(joined))]
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def simhash_column(text: str | Column, words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long; a NULL text counts as empty."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return fingerprint(F.coalesce(text, F.lit("")).cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks of the bits that each table compares.

    Bit i carries a non-zero vector of radius + 1 bits, and table v compares the bits
    whose vector has an odd product with v. Any ``radius`` vectors are orthogonal to
    some v, whose table ignores these bits.
    """
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    masks = [sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) that connect all within ``radius`` bits.

    Small groups that share a table's bits are compared pair by pair. In large ones
    every member is listed under the values that differ from it in at most half the
    radius; those listed together are linked to the one nearest the value. That keeps
    the same components with a number of rows in proportion to the group.
    """
    spark, masks = prints.sparkSession, covering_masks(radius)
    entry = F.explode(F.array(*[
        F.struct(F.lit(k).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(masks)
    ]))
    entries = prints.select("fingerprint", entry.alias("e")).select("e.slot", "e.bits", "fingerprint")
    sizes = entries.groupBy("slot", "bits").count().where("count > 1")
    shared = stored(entries.join(sizes, ["slot", "bits"]), "shared_bits")

    few = shared.where(F.col("count") <= PAIRWISE)
    other = few.select("slot", "bits", F.col("fingerprint").alias("other"))
    near = (F.col("fingerprint") < F.col("other")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius)
    pairs = few.join(other, ["slot", "bits"]).where(near).select("fingerprint", "other")

    flips = []
    for k, mask in enumerate(masks):
        free = [1 << i for i in range(64) if not mask >> i & 1]
        for n in range(-(-radius // 2) + 1):
            flips += [(k, n, int(np.uint64(sum(c)).astype(np.int64))) for c in combinations(free, n)]
    flips = F.broadcast(spark.createDataFrame(flips, "slot int, n int, flip long"))
    listed = shared.where(F.col("count") > PAIRWISE).join(flips, "slot").groupBy(
        "slot", "bits", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")
    ).agg(F.sort_array(F.collect_list(F.struct("n", "fingerprint"))).alias("near")).where("size(near) > 1")
    stars = listed.select(F.col("near")[0].alias("centre"), F.explode("near").alias("x")).where(
        (F.col("centre.n") + F.col("x.n") <= radius) & (F.col("centre.fingerprint") != F.col("x.fingerprint"))
    ).select("centre.fingerprint", F.col("x.fingerprint").alias("other"))
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, radius: int = RADIUS, words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows ``doc_id, text_hash, fingerprint, component_id, root`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach, over fingerprints that
    differ in at most ``radius`` bits. Texts without words (NULL, empty) have
    fingerprint 0 and are linked like any other. A component whose ids are all NULL has
    a NULL id, and repeated ids may name several components; ``root``, one of its
    fingerprints, tells each from all others. Other columns are ignored; an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    prints = stored(
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                    simhash_column("text", words).alias("fingerprint")),
        "fingerprints",
    )
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "classes")
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), radius))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def without_near_duplicates(docs: DataFrame, radius: int = RADIUS, words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one of the smallest ``doc_id``, NULL last."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))
    stay = near_duplicates(docs, radius, words).groupBy("root").agg(first.alias("_first")).select(
        F.col("_first.doc_id").alias("_doc"), F.col("_first.text_hash").alias("_hash")
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("hash"))
    same = rows["doc_id"].eqNullSafe(stay["_doc"]) & (rows["hash"] == stay["_hash"])
    return rows.join(stay, same, "left_semi").dropDuplicates(["doc_id", "hash"]).select("row.*")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
