"""Rating jobs: loading, summaries, item similarity, neighbours and recommendations.

Inputs are ``item_ratings`` (one row per rating event; repeats and NULL
ratings occur) and ``catalog_titles`` (the item catalogue). Wherever a job needs
"a user's rating of an item" it uses the mean of that user's non-NULL ratings
of it, so re-ratings and duplicate deliveries count once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import similarity as sim
from quarry.operators.evaluation import regression_metrics
from quarry.operators.features import dense_codes, hash_split_side
from quarry.operators.top_products import top_products
from quarry.operators.votes import best_by_votes
from quarry.session import broadcast_if_small, cut_lineage, fresh_path, shared_dir, ship_package
from quarry.sources.tables import read_table

# Catalogue size bound for broadcasting title lookups without a shuffle.
_CATALOG_BROADCAST_ROWS = 2_000_000


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_ratings")


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = read_table(spark, data_dir, "catalog_titles").select("item_id", "title")
    return broadcast_if_small(cat, _CATALOG_BROADCAST_ROWS)


# --- simple summaries -------------------------------------------------------

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n FROM item_ratings GROUP BY rating
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per star value, NULL ratings as their own group, every logged row counted."""
    return _ratings(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


ITEM_RATING_SUMMARY_SQL = """
SELECT item_id, count(*) AS size, avg(rating) AS mean_rating FROM item_ratings GROUP BY item_id
"""


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: all its rows (NULLs and repeats included) and the mean non-NULL rating."""
    return (_ratings(spark, data_dir).groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("size"), F.avg("rating").alias("mean_rating")))


ITEM_POPULARITY_SQL = """
SELECT r.item_id, c.title, r.n_ratings
FROM (SELECT item_id, count(*) AS n_ratings FROM item_ratings GROUP BY item_id) r
LEFT JOIN catalog_titles c USING (item_id)
ORDER BY n_ratings, item_id
"""


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per item with its title (NULL when not catalogued), least rated first."""
    counts = _ratings(spark, data_dir).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return (counts.join(_titles(spark, data_dir), "item_id", "left")
            .select("item_id", "title", "n_ratings")
            .orderBy("n_ratings", "item_id"))


USER_ITEM_MATRIX_ITEMS = (1, 2, 3, 4, 5)

USER_ITEM_MATRIX_SQL = """
SELECT user_id,
       avg(rating) FILTER (WHERE item_id = 1) AS item_1,
       avg(rating) FILTER (WHERE item_id = 2) AS item_2,
       avg(rating) FILTER (WHERE item_id = 3) AS item_3,
       avg(rating) FILTER (WHERE item_id = 4) AS item_4,
       avg(rating) FILTER (WHERE item_id = 5) AS item_5
FROM item_ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def user_item_matrix(spark: SparkSession, data_dir: str, items=USER_ITEM_MATRIX_ITEMS) -> DataFrame:
    """Wide matrix for a bounded list of items: one column per item, repeats averaged.

    A single grouped aggregate of conditional means (no pivot discovery job);
    the column list is fixed by the caller, so the width never grows with data.
    """
    r = _ratings(spark, data_dir).where(F.col("rating").isNotNull())
    cols = [F.avg(F.when(F.col("item_id") == F.lit(int(i)), F.col("rating"))).alias(f"item_{int(i)}")
            for i in items]
    return r.groupBy("user_id").agg(*cols)


DEFAULT_USER = 1000

USER_RATING_HISTORY_SQL = """
SELECT r.item_id, c.title, r.rating, r.rated_at
FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM item_ratings WHERE user_id = 1000) r
LEFT JOIN catalog_titles c USING (item_id)
"""


def user_rating_history(spark: SparkSession, data_dir: str, user_id: int = DEFAULT_USER) -> DataFrame:
    """One user's distinct rating rows with titles; re-ratings stay separate rows."""
    mine = (_ratings(spark, data_dir).where(F.col("user_id") == F.lit(int(user_id)))
            .dropDuplicates(["user_id", "item_id", "rating", "rated_at"]))
    return (mine.join(_titles(spark, data_dir), "item_id", "left")
            .select("item_id", "title", "rating", "rated_at"))


# --- loading ----------------------------------------------------------------

RATINGS_LOAD_SQL = """
SELECT DISTINCT r.user_id, r.item_id, r.rating, r.rated_at
FROM item_ratings r JOIN catalog_titles c USING (item_id)
WHERE r.rating IN (1, 2, 3, 4, 5)
"""


def classify_ratings(ratings: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """Distinct rating rows with a ``reason`` column: NULL when usable, else why not."""
    known = catalog_ids.select("item_id", F.lit(True).alias("_known"))
    return (ratings.dropDuplicates(["user_id", "item_id", "rating", "rated_at"])
            .join(known, "item_id", "left")
            .withColumn("reason",
                        F.when(F.col("rating").isNull(), F.lit("null rating"))
                        .when(~F.col("rating").isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit("rating out of range"))
                        .when(F.col("_known").isNull(), F.lit("unknown item")))
            .drop("_known"))


def ratings_load(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Typed ratings: usable rows to a clean Parquet table, the rest to quarantine with a reason.

    Returns the clean table as written.
    """
    cat = broadcast_if_small(read_table(spark, data_dir, "catalog_titles").select("item_id"),
                             _CATALOG_BROADCAST_ROWS)
    tagged = classify_ratings(_ratings(spark, data_dir), cat)
    tagged = tagged.persist()
    clean_path = fresh_path(spark, "tables", "ratings", out_base)
    quarantine_path = fresh_path(spark, "quarantine", "ratings", out_base)
    try:
        (tagged.where(F.col("reason").isNull()).select("user_id", "item_id", "rating", "rated_at")
         .write.mode("overwrite").parquet(clean_path))
        (tagged.where(F.col("reason").isNotNull())
         .select("user_id", "item_id", "rating", "rated_at", "reason")
         .write.mode("overwrite").parquet(quarantine_path))
    finally:
        tagged.unpersist()
    return spark.read.parquet(clean_path)


# --- pair similarity --------------------------------------------------------

_MEANS_CTE = """
m AS (SELECT user_id, item_id, avg(rating) AS r FROM item_ratings
      WHERE rating IS NOT NULL GROUP BY user_id, item_id)
"""

ITEM_PAIR_PEARSON_SQL = f"""
WITH {_MEANS_CTE},
p AS (SELECT a.item_id AS item_a, b.item_id AS item_b, a.r AS x, b.r AS y
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.item_id < b.item_id),
s AS (SELECT item_a, item_b, count(*) AS n, avg(x) AS mx, avg(y) AS my FROM p GROUP BY item_a, item_b),
q AS (SELECT p.item_a, p.item_b, any_value(s.n) AS n,
             sum((x - mx) * (y - my)) AS cxy, sum((x - mx) * (x - mx)) AS cxx, sum((y - my) * (y - my)) AS cyy
      FROM p JOIN s USING (item_a, item_b) GROUP BY p.item_a, p.item_b)
SELECT item_a, item_b,
       CASE WHEN cxx > 1e-9 AND cyy > 1e-9 THEN greatest(-1.0, least(1.0, cxy / sqrt(cxx * cyy))) ELSE 0.0 END AS score,
       n AS support
FROM q
"""


def item_pair_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson score and support for every co-rated item pair ``item_a < item_b``."""
    return sim.item_pair_pearson(_ratings(spark, data_dir))


ITEM_PAIR_COSINE_SQL = f"""
WITH {_MEANS_CTE}
SELECT a.item_id AS item_a, b.item_id AS item_b,
       CASE WHEN sum(a.r * a.r) * sum(b.r * b.r) > 0
            THEN least(1.0, sum(a.r * b.r) / sqrt(sum(a.r * a.r) * sum(b.r * b.r))) ELSE 0.0 END AS score,
       count(*) AS support
FROM m a JOIN m b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id
"""


def item_pair_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine score (norms over co-raters) and support for every co-rated pair."""
    return sim.item_pair_cosine(_ratings(spark, data_dir))


_COSINE_ALL_CTE = f"""
WITH {_MEANS_CTE},
nrm AS (SELECT item_id, sqrt(sum(r * r)) AS norm FROM m GROUP BY item_id),
d AS (SELECT a.item_id AS item_a, b.item_id AS item_b, sum(a.r * b.r) AS dot, count(*) AS support
      FROM m a JOIN m b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY a.item_id, b.item_id),
c AS (SELECT d.item_a, d.item_b, d.dot / (na.norm * nb.norm) AS score, d.support
      FROM d JOIN nrm na ON na.item_id = d.item_a JOIN nrm nb ON nb.item_id = d.item_b)
"""

ITEM_COSINE_ALL_USERS_SQL = _COSINE_ALL_CTE + "SELECT item_a, item_b, score, support FROM c"


def item_cosine_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of co-rated pairs with each item's norm over all of its raters."""
    return sim.item_cosine_all_raters(_ratings(spark, data_dir))


ITEM_NEIGHBOURS_K = 20

ITEM_NEIGHBOURS_SQL = _COSINE_ALL_CTE + """,
both_ways AS (SELECT item_a AS item_id, item_b AS neighbour_id, score FROM c
              UNION ALL SELECT item_b, item_a, score FROM c),
ranked AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 10) DESC, neighbour_id) AS rank,
                  neighbour_id, score FROM both_ways)
SELECT item_id, rank, neighbour_id, score FROM ranked WHERE rank <= 20
"""


def item_neighbours(spark: SparkSession, data_dir: str, k: int = ITEM_NEIGHBOURS_K) -> DataFrame:
    """Each item's k nearest other items by all-rater cosine, ranked from 1."""
    pairs = sim.item_cosine_all_raters(_ratings(spark, data_dir))
    return sim.top_k_per_item(sim.both_directions(pairs), k)


def item_pairs_text_export(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Write every Pearson pair as a text line ``item_a item_b score support``; return the lines read back.

    The score is written in its shortest round-trip decimal form, so parsing a
    line gives back the exact double.
    """
    ship_package(spark)
    pairs = sim.item_pair_pearson(_ratings(spark, data_dir))
    lines = pairs.select(F.concat_ws(" ", F.col("item_a").cast("string"), F.col("item_b").cast("string"),
                                     shortest_decimal(F.col("score")), F.col("support").cast("string"))
                         .alias("value"))
    path = fresh_path(spark, "text", "item_pairs", out_base)
    lines.write.mode("overwrite").text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


@F.pandas_udf(T.StringType())
def _shortest_repr(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if pd.isna(v) else repr(float(v)))


def shortest_decimal(col):
    """Shortest decimal text that parses back to the same double (Arrow-batched)."""
    return _shortest_repr(col)


# --- single-item similarity -------------------------------------------------

DEFAULT_ITEM = 50

SIMILAR_ITEMS_SQL = f"""
WITH {_MEANS_CTE},
t AS (SELECT user_id, r AS x FROM m WHERE item_id = 50),
p AS (SELECT m.item_id, t.x, m.r AS y FROM m JOIN t USING (user_id) WHERE m.item_id <> 50),
s AS (SELECT item_id, count(*) AS n, avg(x) AS mx, avg(y) AS my FROM p GROUP BY item_id),
q AS (SELECT p.item_id, any_value(s.n) AS n, sum((x - mx) * (y - my)) AS cxy,
             sum((x - mx) * (x - mx)) AS cxx, sum((y - my) * (y - my)) AS cyy
      FROM p JOIN s USING (item_id) GROUP BY p.item_id),
sc AS (SELECT item_id, n, CASE WHEN cxx > 1e-9 AND cyy > 1e-9
                               THEN greatest(-1.0, least(1.0, cxy / sqrt(cxx * cyy))) ELSE 0.0 END AS score FROM q),
top AS (SELECT item_id, score, n FROM sc WHERE score > 0.7 AND n > 50
        ORDER BY round(score, 10) DESC, n DESC, item_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY round(score, 10) DESC, n DESC, item_id) AS INTEGER) AS rank,
       top.item_id AS neighbour_id, c.title, top.score, top.n AS support
FROM top LEFT JOIN catalog_titles c USING (item_id)
"""


def similar_items(spark: SparkSession, data_dir: str, item: int = DEFAULT_ITEM, min_score: float = 0.7,
                  min_support: int = 50, k: int = 10) -> DataFrame:
    """Named top-k neighbours of one item by Pearson over shared raters.

    Only pairs involving the chosen item are scored: its raters are joined to
    all ratings on the user and summed per other item. Candidates must beat
    both thresholds strictly; ranking is score, then support, then id.
    """
    sums = sim.sums_with_item_from_ratings(_ratings(spark, data_dir), item)
    scored = (sums.where(F.col("item_id") != F.lit(item))
              .select(F.col("item_id").alias("neighbour_id"), sim.pearson_score().alias("score"),
                      F.col("n").alias("support"))
              .where((F.col("score") > F.lit(min_score)) & (F.col("support") > F.lit(min_support))))
    order = [sim.rank_key().desc(), F.col("support").desc(), F.col("neighbour_id").asc()]
    top = scored.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.join(_titles(spark, data_dir).withColumnRenamed("item_id", "neighbour_id"), "neighbour_id", "left")
            .select("rank", "neighbour_id", "title", "score", "support"))


CORRELATE_WITH_ITEM_SQL = f"""
WITH {_MEANS_CTE},
t AS (SELECT user_id, r AS x FROM m WHERE item_id = 50),
p AS (SELECT m.item_id, t.x, m.r AS y FROM m JOIN t USING (user_id)),
s AS (SELECT item_id, count(*) AS n, avg(x) AS mx, avg(y) AS my FROM p GROUP BY item_id),
q AS (SELECT p.item_id, any_value(s.n) AS n, sum((x - mx) * (y - my)) AS cxy,
             sum((x - mx) * (x - mx)) AS cxx, sum((y - my) * (y - my)) AS cyy
      FROM p JOIN s USING (item_id) GROUP BY p.item_id)
SELECT item_id, greatest(-1.0, least(1.0, cxy / sqrt(cxx * cyy))) AS correlation, n AS n_users
FROM q WHERE n >= 2 AND cxx > 1e-9 AND cyy > 1e-9
"""


def correlations_with(ratings: DataFrame, item: int) -> DataFrame:
    """``(item_id, correlation, n_users)`` for every item with a defined Pearson against ``item``."""
    sums = sim.sums_with_item_from_ratings(ratings, item)
    _, vx, vy = sim.centred_variances()
    return (sums.where((F.col("n") >= 2) & (vx > 0) & (vy > 0))
            .select("item_id", sim.pearson_score(zero_if_undefined=False).alias("correlation"),
                    F.col("n").alias("n_users")))


def correlate_with_item(spark: SparkSession, data_dir: str, item: int = DEFAULT_ITEM) -> DataFrame:
    """Pearson of every item with one chosen item over their shared users; undefined ones dropped."""
    return correlations_with(_ratings(spark, data_dir), item)


CUTOFFS = tuple(range(25, 500, 25))

SIMILARITY_CUTOFF_SWEEP_SQL = f"""
WITH corr AS ({CORRELATE_WITH_ITEM_SQL}),
sizes AS (SELECT item_id, count(*) AS size FROM item_ratings GROUP BY item_id),
cut AS (SELECT unnest(range(25, 500, 25)) AS cutoff),
cand AS (SELECT cut.cutoff, s.item_id, round_even(c.correlation, 2) AS rc
         FROM cut JOIN sizes s ON s.size > cut.cutoff LEFT JOIN corr c USING (item_id)),
ranked AS (SELECT cutoff, rc, row_number() OVER (PARTITION BY cutoff ORDER BY rc DESC NULLS LAST, item_id) AS pos
           FROM cand),
kept AS (SELECT cutoff, count(rc) AS n_items, avg(rc) AS mean_correlation FROM ranked
         WHERE pos BETWEEN 2 AND 6 GROUP BY cutoff)
SELECT CAST(cut.cutoff AS INTEGER) AS cutoff, CAST(coalesce(k.n_items, 0) AS INTEGER) AS n_items, k.mean_correlation
FROM cut LEFT JOIN kept k USING (cutoff)
"""


def similarity_cutoff_sweep(spark: SparkSession, data_dir: str, item: int = DEFAULT_ITEM,
                            cutoffs=CUTOFFS) -> DataFrame:
    """For each popularity cutoff, mean rounded correlation at positions 2-6 among items above it.

    Position 1 is skipped because the chosen item itself normally holds it.
    Rounding is half-to-even at two decimals.
    """
    ratings = _ratings(spark, data_dir)
    corr = correlations_with(ratings, item).select(
        "item_id", F.bround("correlation", 2).alias("rc"))
    sizes = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("size"))
    cut = spark.createDataFrame([(int(c),) for c in cutoffs], "cutoff int")
    cand = (sizes.join(corr, "item_id", "left")
            .join(F.broadcast(cut), F.col("size") > F.col("cutoff")))
    w = Window.partitionBy("cutoff").orderBy(F.col("rc").desc_nulls_last(), F.col("item_id").asc())
    kept = (cand.withColumn("pos", F.row_number().over(w))
            .where(F.col("pos") <= 6).where(F.col("pos") >= 2)
            .groupBy("cutoff").agg(F.count("rc").alias("n_items"), F.avg("rc").alias("mean_correlation")))
    return (cut.join(kept, "cutoff", "left")
            .select("cutoff", F.coalesce(F.col("n_items"), F.lit(0)).cast("int").alias("n_items"),
                    "mean_correlation"))


# --- factorisation ------------------------------------------------------------

def fit_als(means: DataFrame, rank: int = 10, max_iter: int = 20, reg: float = 0.01, seed: int = 7):
    """Explicit-feedback ALS with periodic lineage checkpoints into the shared folder."""
    shared_dir(means.sparkSession)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user_id", itemCol="item_id",
              ratingCol="rating", seed=seed, checkpointInterval=5, coldStartStrategy="drop",
              nonnegative=False, implicitPrefs=False)
    return als.fit(means)


def _coded(means: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings with ids numbered from 0 (ALS takes 32-bit ids only), and the users' and items' numbers."""
    users = dense_codes(means, "user_id").withColumnRenamed("code", "user_code")
    items = dense_codes(means, "item_id").withColumnRenamed("code", "item_code")
    coded = means.join(users, "user_id").join(items, "item_id")
    return coded.select(F.col("user_code").alias("user_id"), F.col("item_code").alias("item_id"), "rating"), users, items


def als_recommendations(spark: SparkSession, data_dir: str, users=None, k: int = 10) -> DataFrame:
    """Each user's k best-predicted items with titles; already rated items are not excluded."""
    means, user_codes, item_codes = _coded(sim.checkpointed_means(_ratings(spark, data_dir)))
    model = fit_als(means)

    def vectors(factors: DataFrame, name: str) -> DataFrame:
        return factors.select(F.col("id").cast("long").alias(name), F.col("features").alias("vector"))

    wanted = vectors(model.userFactors, "user_id")
    if users is not None:
        subset = spark.createDataFrame([(int(u),) for u in users], "user_id long").join(user_codes, "user_id")
        wanted = wanted.join(subset.select(F.col("user_code").alias("user_id")).distinct(), "user_id", "left_semi")
    best = (top_products(wanted, vectors(model.itemFactors, "item_id"), k)
            .withColumnsRenamed({"user_id": "user_code", "item_id": "item_code", "score": "predicted_rating"}))
    return (best.join(user_codes, "user_code").join(item_codes, "item_code")
            .join(_titles(spark, data_dir), "item_id", "left")
            .select("user_id", "rank", "item_id", "title", "predicted_rating"))


RANKS, REGULARISATIONS = (5, 10), (0.01, 0.1, 1.0)


def rating_model_selection(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out error of each factorisation setting beside that of the items' mean ratings, and which is best.

    User-item pairs are split about 80/20 by a seeded hash. Test pairs whose user or item
    has no training pair are left out. Ties go to the lower rank, then the higher regularisation.
    """
    means, _, _ = _coded(sim.checkpointed_means(_ratings(spark, data_dir)))
    means = cut_lineage(means.withColumn("side", hash_split_side(F.struct("user_id", "item_id"), seed)))
    train = means.where("side = 'train'").drop("side")
    item_means = train.groupBy("item_id").agg(F.avg("rating").alias("item_mean"))
    test = cut_lineage(means.where("side = 'test'").drop("side").join(item_means, "item_id")
                       .join(train.select("user_id").distinct(), "user_id", "left_semi"))
    n_train = train.count()
    base = regression_metrics(test, "rating", "item_mean")
    errors = {}
    for rank in RANKS:
        for reg in REGULARISATIONS:
            scored = fit_als(train, rank=rank, reg=reg).transform(test) if base["n"] else None
            errors[rank, reg] = regression_metrics(scored, "rating")["rmse"] if scored else None
    best = min(errors, key=lambda s: (errors[s] is None, errors[s] or 0.0, s[0], -s[1]))
    rows = [(*s, n_train, base["n"], error, base["rmse"], s == best) for s, error in errors.items()]
    return spark.createDataFrame(rows, "rank int, regularisation double, n_train long, n_test long, test_rmse double, "
                                       "item_mean_rmse double, chosen boolean")


ITEM_BASED_RECOMMENDATIONS_SQL = _COSINE_ALL_CTE + """,
both_ways AS (SELECT item_a AS item_id, item_b AS neighbour_id, score FROM c
              UNION ALL SELECT item_b, item_a, score FROM c),
near AS (SELECT * FROM both_ways
         QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY round(score, 10) DESC, neighbour_id) <= 20),
votes AS (SELECT m.user_id, near.item_id, round(sum(score * r) / sum(score), 6) AS predicted_rating, count(*) AS n_used
          FROM near JOIN m ON m.item_id = near.neighbour_id WHERE score > 0 GROUP BY ALL),
best AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY predicted_rating DESC, n_used DESC, item_id) AS INTEGER) AS rank
         FROM votes ANTI JOIN m USING (user_id, item_id))
SELECT user_id, rank, item_id, title, predicted_rating, n_used
FROM best LEFT JOIN catalog_titles USING (item_id) WHERE rank <= 10
"""


def item_based_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each user's n best unrated items, rated by how the user rated the items' nearest neighbours.

    A prediction is the mean of the user's ratings among an item's neighbours, weighted by
    their scores.
    """
    means = sim.checkpointed_means(_ratings(spark, data_dir))
    near = cut_lineage(item_neighbours(spark, data_dir).where("score > 0").select("item_id", "neighbour_id", "score"))
    predicted = best_by_votes(means, near, n)
    best = Window.partitionBy("user_id").orderBy(F.col("predicted_rating").desc(), F.col("n_used").desc(), "item_id")
    return (predicted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .join(_titles(spark, data_dir), "item_id", "left")
            .select("user_id", "rank", "item_id", "title", "predicted_rating", "n_used"))
