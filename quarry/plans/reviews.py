"""Product review jobs (``product_reviews``): typed load, length statistics and term counts.

Re-delivered reviews are exact copies, so each ``review_id`` counts once.
``review_length`` is the number of Unicode characters of the text, 0 when the
text is absent or empty.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import split_single_space, text_length, words_lower
from quarry.operators.relational import one_row_per_key
from quarry.operators.stats import column_stats, pearson_pair, spearman_pair
from quarry.session import fresh_path
from quarry.sources.tables import SCHEMAS, read_table

_DISTINCT_CTE = """
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id) AS k FROM product_reviews) WHERE k = 1),
l AS (SELECT review_id, overall, CAST(coalesce(length(review_text), 0) AS INTEGER) AS review_length FROM r)
"""


def distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_row_per_key(read_table(spark, data_dir, "product_reviews"), ["review_id"])


def with_length(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("review_length", text_length("review_text"))


REVIEW_LOAD_SQL = f"""
WITH {_DISTINCT_CTE}
SELECT review_id, reviewer_id, item_code, overall,
       CAST(coalesce(length(review_text), 0) AS INTEGER) AS review_length,
       helpful[1] AS helpful_yes, helpful[2] AS helpful_total,
       to_timestamp(unix_review_time) AS reviewed_at
FROM r
"""


def typed_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id", "reviewer_id", "item_code", "overall",
        text_length("review_text").alias("review_length"),
        F.get(F.col("helpful"), 0).alias("helpful_yes"),
        F.get(F.col("helpful"), 1).alias("helpful_total"),
        F.timestamp_seconds("unix_review_time").alias("reviewed_at"),
    )


def review_load(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Typed review table (length, vote counts, review time) written as Parquet and returned."""
    path = fresh_path(spark, "tables", "reviews", out_base)
    typed_reviews(distinct_reviews(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def review_json_lines(reviews: DataFrame) -> DataFrame:
    """One JSON object per review as ``value``; a NULL column has no key."""
    return reviews.select(F.to_json(F.struct(*reviews.columns)).alias("value"))


def load_review_json(spark: SparkSession, path: str, out_base: str | None = None) -> DataFrame:
    """Typed reviews from JSON lines; lines that aren't a complete JSON object go to quarantine unchanged.

    Each line is read as a member of an object that goes on after it, so that neither a
    line that breaks off nor one with text behind its object can pass. Absent keys, and
    values of another type, are NULL.
    """
    wrapped = F.concat(F.lit('{"review":'), "value", F.lit(',"complete":true}'))
    schema = T.StructType([T.StructField("review", SCHEMAS["product_reviews"]), T.StructField("complete", T.BooleanType())])
    parsed = spark.read.text(path).select("value", F.from_json(wrapped, schema).alias("line"))
    ok = F.coalesce(F.col("line.complete") & F.col("line.review").isNotNull(), F.lit(False))
    (parsed.where(~ok).select("value")
     .write.mode("overwrite").text(fresh_path(spark, "quarantine", "review_json", out_base)))
    return parsed.where(ok).select("line.review.*")


REVIEW_STATS_SQL = f"""
WITH {_DISTINCT_CTE}
SELECT 'review_length' AS column_name, count(review_length) AS n, avg(review_length) AS mean,
       CASE WHEN count(review_length) = 1 THEN 0.0 ELSE var_samp(review_length) END AS variance,
       CAST(min(review_length) AS DOUBLE) AS min, CAST(max(review_length) AS DOUBLE) AS max,
       count(*) FILTER (WHERE review_length <> 0) AS nonzeros FROM l
UNION ALL
SELECT 'overall', count(overall), avg(overall),
       CASE WHEN count(overall) = 1 THEN 0.0 ELSE var_samp(overall) END,
       min(overall), max(overall), count(*) FILTER (WHERE overall <> 0) FROM l
"""


def review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample variance, extremes and non-zeros of review length and stars."""
    return column_stats(with_length(distinct_reviews(spark, data_dir)), ["review_length", "overall"])


REVIEW_LENGTH_RATING_CORRELATION_SQL = f"""
WITH {_DISTINCT_CTE},
rk AS (SELECT review_length, overall,
              rank() OVER (ORDER BY review_length) + (count(*) OVER (PARTITION BY review_length) - 1) / 2.0 AS lr,
              rank() OVER (ORDER BY overall) + (count(*) OVER (PARTITION BY overall) - 1) / 2.0 AS orr
       FROM l)
SELECT count(*) AS n,
       CASE WHEN stddev_samp(review_length) > 0 AND stddev_samp(overall) > 0
            THEN covar_samp(review_length, overall) / (stddev_samp(review_length) * stddev_samp(overall)) END AS pearson,
       CASE WHEN stddev_samp(lr) > 0 AND stddev_samp(orr) > 0
            THEN covar_samp(lr, orr) / (stddev_samp(lr) * stddev_samp(orr)) END AS spearman
FROM rk
"""


def review_length_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman (average ranks for ties) of review length against stars."""
    rev = with_length(distinct_reviews(spark, data_dir)).select("review_length", "overall").persist()
    try:
        head = rev.agg(F.count(F.lit(1)).alias("n"), pearson_pair("review_length", "overall").alias("p")).first()
        rho = spearman_pair(rev, "review_length", "overall") if head["n"] > 1 else None
    finally:
        rev.unpersist()
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("pearson", T.DoubleType()),
                           T.StructField("spearman", T.DoubleType())])
    return spark.createDataFrame([(head["n"], head["p"], rho)], schema)


HISTOGRAM_BINS = 50

REVIEW_LENGTH_HISTOGRAM_SQL = f"""
WITH {_DISTINCT_CTE},
b AS (SELECT min(review_length) AS lo, max(review_length) AS hi FROM l),
x AS (SELECT CASE WHEN b.hi = b.lo THEN 0
                  ELSE least(CAST(floor((review_length - b.lo) * 50.0 / (b.hi - b.lo)) AS INTEGER), 49) END AS bin
      FROM l, b),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(50) t(i))
SELECT bins.bin,
       b.lo + bins.bin * (b.hi - b.lo) / 50.0 AS lower,
       CASE WHEN bins.bin = 49 THEN CAST(b.hi AS DOUBLE) ELSE b.lo + (bins.bin + 1) * (b.hi - b.lo) / 50.0 END AS upper,
       count(x.bin) AS n
FROM bins CROSS JOIN b LEFT JOIN x ON x.bin = bins.bin
GROUP BY bins.bin, b.lo, b.hi
"""


def equal_width_histogram(df: DataFrame, col: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin is closed; empty bins included.

    The bounds are one aggregate (two numbers on the driver); binning is a
    column expression and the counts a small grouped aggregate.
    """
    spark = df.sparkSession
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    schema = "bin int, lower double, upper double, n long"
    if lo is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(lo), float(hi)
    span = hi - lo
    x = F.col(col).cast("double")
    bin_of = (F.lit(0) if span == 0 else
              F.least(F.floor((x - F.lit(lo)) * F.lit(float(bins)) / F.lit(span)).cast("int"), F.lit(bins - 1)))
    counts = df.where(x.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = spark.createDataFrame(
        [(i, lo + i * span / bins, hi if i == bins - 1 else lo + (i + 1) * span / bins) for i in range(bins)],
        "bin int, lower double, upper double")
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def review_length_histogram(spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Fifty equal-width bins of review length, empty bins included."""
    return equal_width_histogram(with_length(distinct_reviews(spark, data_dir)), "review_length", bins)


REVIEW_TERM_COUNTS_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id) AS k FROM product_reviews) WHERE k = 1),
t AS (SELECT review_id, unnest(regexp_split_to_array(lower(replace(review_text, 'İ', 'i̇')), '\\s+')) AS term FROM r
      WHERE review_text IS NOT NULL)
SELECT review_id, term, count(*) AS n FROM t WHERE term <> '' GROUP BY review_id, term
"""


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag of words per review: lower-cased, split on white-space runs, punctuation kept."""
    r = distinct_reviews(spark, data_dir).where(F.col("review_text").isNotNull())
    terms = r.select("review_id", F.explode(words_lower("review_text")).alias("term"))
    return terms.groupBy("review_id", "term").agg(F.count(F.lit(1)).alias("n"))


HASH_BUCKETS = 1 << 20

_SPARSE_VECTOR = T.StructType([
    T.StructField("type", T.ByteType()), T.StructField("size", T.IntegerType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.DoubleType())),
])


def hashed_term_counts(df: DataFrame, id_col: str, terms_col: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """``(id, bucket, n)`` rows of hashed term frequencies, with no inverse document weighting.

    MLlib's ``HashingTF`` hashes each term's UTF-8 bytes with 32-bit
    MurmurHash3 (x86, seed 42) and takes the non-negative remainder. The sparse
    vector's indices and values are read through its struct form, JVM-side.
    """
    tf = HashingTF(inputCol=terms_col, outputCol="_tf", numFeatures=buckets).transform(df)
    parsed = tf.select(id_col, F.from_json(F.to_json(F.struct(F.col("_tf").alias("v"))),
                                           T.StructType([T.StructField("v", _SPARSE_VECTOR)])).alias("j"))
    return (parsed.select(id_col, F.explode(F.arrays_zip("j.v.indices", "j.v.values")).alias("e"))
            .select(id_col, F.col("e.indices").alias("bucket"), F.col("e.values").cast("long").alias("n")))


def review_hashed_terms(spark: SparkSession, data_dir: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Hashed term frequencies of each review's single-space-separated terms in 2^20 buckets."""
    r = distinct_reviews(spark, data_dir).where(F.col("review_text").isNotNull())
    terms = r.select("review_id", split_single_space("review_text").alias("terms"))
    return hashed_term_counts(terms, "review_id", "terms", buckets)
