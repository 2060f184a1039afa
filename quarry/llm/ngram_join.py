"""Documents that share most of their word n-grams, as an exact similarity join.

Overlaps are entries of the product of the document by n-gram matrix with its transpose.
Only blocks of it that can hold similar pairs are worked out. Sizes decide which: a pair
at the threshold shares so many n-grams that each side has one of the other's among its
rarest few. Documents are grouped by those. In a group the product is summed up one block
of n-grams at a time, and documents whose counts can't reach any bound any more drop out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import slices, stored, table
from quarry.llm.components import connected_components
from quarry.session import broadcast_if_small, ship_package

WORDS = 5
#: Documents of one part of a large group; a task compares two parts. N-grams that are multiplied at once.
PART = 512
COLUMNS = 2048


def ngram_hashes(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams of a UTF-8 text, of all its words if they are fewer."""
    import xxhash

    parts = text.lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    if not parts:
        return np.zeros(0, dtype=np.int64)
    ends = (np.cumsum([len(p) + 1 for p in parts]) - 1).tolist()
    joined, digest = b" ".join(parts), xxhash.xxh3_64_intdigest
    spans = zip([0, *(e + 1 for e in ends)], ends[words - 1 :]) if len(parts) >= words else [(0, len(joined))]
    return np.unique(np.array([digest(joined[a:b]) for a, b in spans], dtype=np.uint64).view(np.int64))


def least_shared(size: int | np.ndarray | Column) -> int | np.ndarray | Column:
    """N-grams that a document of ``size`` shares at least with any similar one: four fifths, rounded up."""
    return F.ceil(size * 4 / 5) if isinstance(size, Column) else -(-4 * size // 5)


def similar(overlap: Column, size: Column, other: Column) -> Column:
    """Whether the overlap is at least four fifths of the union."""
    return 9 * overlap >= 4 * (size + other)


def ngram_sets(docs: DataFrame, whole: bool, words: int = WORDS) -> DataFrame:
    """``doc_id, text_hash, size, key, grams`` per row: ``key`` names the set, and is NULL for an empty one.

    ``grams`` has the whole set, or else its first few in the order of their hashes: the
    differing ones that a similar set allows for, and a twentieth more.
    """
    import xxhash

    ship_package(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [ngram_hashes(t.as_py() or b"", words) for t in part["text"]]
            keep = [s if whole else s[: len(s) - least_shared(len(s)) + max(1, len(s) // 20)] for s in sets]
            keys = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64)
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            starts = np.concatenate(([0], np.cumsum([len(s) for s in keep]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_hash"], pa.array(sizes), pa.array(keys, mask=sizes == 0),
                 pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(keep)))],
                names=["doc_id", "text_hash", "size", "key", "grams"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary"))
    return texts.mapInArrow(read, "doc_id long, text_hash long, size long, key long, grams array<long>")


def possible_sets(rows: DataFrame) -> DataFrame:
    """One document (``doc_id, text_hash``) for each set that may have a similar one.

    A similar set shares a twentieth of the first few n-grams at least. Most sets
    have hardly any in common with others, so an n-gram that only one set has is
    counted for it, and sets with too many of these are left out.
    """
    grams = rows.select("key", F.explode("grams").alias("gram"))
    alone = grams.groupBy("gram").agg(F.min("key").alias("key"), F.max("key").alias("last")).where("key = last").groupBy("key").agg(F.count("*").alias("alone"))
    sets = rows.where("key is not null").groupBy("key").agg(
        F.first("size").alias("size"), F.first(F.size("grams")).alias("taken"), F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("one")
    )
    shared = F.col("taken") - F.coalesce("alone", F.lit(0))
    least = F.greatest(F.lit(1), F.floor(least_shared(F.col("size")) / 20))
    return sets.join(alone, "key", "left").where(shared >= least).select("one.doc_id", "one.text_hash")


def shared_grams(sets: DataFrame) -> DataFrame:
    """``key, size, grams`` of the sets that share enough n-grams with any others; ``grams`` are those, rarest first."""
    grams = sets.select("key", "size", F.explode("grams").alias("gram"))
    counts = stored(grams.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1"), "shared_ngrams")
    held = grams.join(counts, "gram").groupBy("key", "size").agg(F.sort_array(F.collect_list(F.struct("n", "gram")))["gram"].alias("grams"))
    return held.where(F.size("grams") >= least_shared(F.col("size")))


def product_links(sets: list[np.ndarray], sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar pairs among ``sets``: the first of each component with the others."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, column = row[times[column] > 1], (np.cumsum(times > 1) - 1)[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    on = np.arange(len(sets))  # documents still in question
    rest = np.bincount(row, minlength=len(sets))
    overlap, bound = np.zeros((len(sets),) * 2, dtype=np.float32), -(-4 * (sizes[:, None] + sizes) // 9)
    np.fill_diagonal(bound, np.iinfo(np.int64).max)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        block = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        block[row[a:b], column[a:b] - first] = 1
        block = block[on]
        overlap += block @ block.T
        rest = rest - np.bincount(row[a:b], minlength=len(sets))
        stay = (overlap + np.minimum(rest[on][:, None], rest[on]) >= bound).any(axis=1)
        if not stay.all():
            on, overlap, bound = on[stay], overlap[np.ix_(stay, stay)], bound[np.ix_(stay, stay)]
    near, links, seen = overlap >= bound, [], np.zeros(len(on), dtype=bool)
    for k in range(len(on)):
        reached = ~seen & near[k] if not seen[k] else seen & False
        seen[k] = True
        while (new := reached & ~seen).any():
            links += [(int(on[k]), int(m)) for m in on[new]]
            seen |= new
            reached = near[new].any(axis=0)
    return links


def similar_sets(sets: DataFrame) -> DataFrame:
    """Links between keys of ``sets`` (``key, size, grams`` as of ``shared_grams``) that connect all similar ones.

    Sets that have one of their rarest few n-grams in common are in one group. Up to
    ``PART`` sets are compared in one task. In a larger group all are compared with one
    central set first; those that are similar to it are linked, and needn't be compared with
    each other. Every other one is compared with all, in pairs of parts.
    """
    few = F.slice("grams", 1, (F.size("grams") - least_shared(F.col("size")) + 1).cast("int"))
    groups = connected_components(sets.select("key", F.explode(few).alias("gram")))
    members = stored(sets.join(groups.select(F.col("node").alias("key"), F.col("root").alias("group")), "key"), "ngram_groups")
    counts = stored(members.groupBy("group").agg(F.count("*").alias("n")).where("n > 1"), "ngram_group_sizes")

    large = members.join(broadcast_if_small(counts.where(F.col("n") > PART)), "group")
    centre = large.groupBy("group").agg(F.min_by(F.struct("key", "size", "grams"), F.struct(F.size("grams") - F.col("size"), F.xxhash64("key"))).alias("c"))
    overlap = F.size(F.array_intersect("grams", "c.grams"))
    compared = large.join(centre, "group").select("group", "key", F.col("c.key").alias("other"), similar(overlap, F.col("size"), F.col("c.size")).alias("near"))
    compared = stored(compared, "central_overlaps")
    stars = compared.where("near and key != other").select("key", "other")

    # Parts of a group: first those of sets that are still to be compared with all, then those linked to the centre.
    parts = compared.groupBy("group").agg(F.ceil(F.count_if(~F.col("near")) / PART).alias("far"), F.ceil(F.count_if("near") / PART).alias("close"))
    parts = counts.join(parts, "group", "left").select("group", F.coalesce("far", F.lit(1)).alias("far"), F.coalesce("close", F.lit(0)).alias("close"))
    own = F.when(F.col("near"), F.col("far") + F.pmod(F.xxhash64("key"), F.greatest("close", F.lit(1)))).otherwise(F.pmod(F.xxhash64("key"), F.greatest("far", F.lit(1))))
    with_all = F.when(F.col("near"), F.col("far")).otherwise(F.col("far") + F.col("close"))
    dealt = members.join(compared.select("key", "near"), "key", "left").withColumn("near", F.coalesce("near", F.lit(False)))
    dealt = dealt.join(parts, "group").where("far > 0").withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), with_all - 1)))
    cells = dealt.select("group", F.least("own", "with").alias("a"), F.greatest("own", "with").alias("b"), "key", "size", "grams")

    def multiply(rows: pa.Table) -> pa.Table:
        keys = rows["key"].to_numpy()
        links = product_links([g.values.to_numpy() for g in rows["grams"]], rows["size"].to_numpy())
        return pa.table({"key": keys[[a for a, _ in links]].astype(np.int64), "other": keys[[b for _, b in links]].astype(np.int64)})

    return stars.union(cells.groupBy("group", "a", "b").applyInArrow(multiply, "key long, other long"))


def similar_components(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Two documents are linked if the n-grams that they share are at least four fifths of
    those that either has. ``component_id`` is the smallest ``doc_id`` that links reach.
    Texts without words (NULL, empty) have no n-grams and are linked with nothing. Rows
    may repeat; a component whose ids are all NULL has a NULL id. Texts with the same
    n-grams are compared once, whatever their number.
    """
    rows = stored(ngram_sets(docs, whole=False, words=words), "ngram_samples")
    chosen = broadcast_if_small(possible_sets(rows).select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")))
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left_semi")
    whole = ngram_sets(texts, whole=True, words=words).groupBy("key").agg(F.first("size").alias("size"), F.first("grams").alias("grams"))
    links = similar_sets(stored(shared_grams(stored(whole, "ngram_sets")), "shared_sets"))
    roots = connected_components(links).select(F.col("node").alias("key"), "root")

    sets = rows.select("doc_id", "size", "key")
    named = sets.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("first")).join(roots, "key", "left")
    named = stored(named.withColumn("root", F.coalesce("root", "key")), "named_sets")
    smallest = stored(named.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    named = stored(named.join(smallest, "root").select("key", "component_id"), "named_sets")
    return sets.join(named, "key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct five-word shingles and group of similar documents of every document."""
    return similar_components(table(spark, data_dir, "documents"))
