"""Point-cloud jobs over stream lines (``point_lines``): parsing, clustering and classifiers.

Train lines hold three numbers separated by single spaces; test lines read
``(y), [a, b, c]`` with a class label y. A replayed ``line_id`` counts once.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, MultilayerPerceptronClassifier, OneVsRest
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import NUMBER, finite_number
from quarry.operators.features import hash_split_side
from quarry.operators.relational import one_row_per_key
from quarry.session import cut_lineage, fresh_path
from quarry.sources.tables import read_table

COORDS = ["x1", "x2", "x3"]
SPLIT_SEED = 42

TRAIN_LINE = rf"^({NUMBER}) ({NUMBER}) ({NUMBER})\z"
TEST_LINE = rf"^\(({NUMBER})\), \[({NUMBER}), ({NUMBER}), ({NUMBER})\]\z"


def _strip_spaces(col: Column) -> Column:
    return F.regexp_replace(col, r"^ +| +\z", "")


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line with its parse: ``ok`` plus label and coordinates when well formed."""
    return parse_each_line(one_row_per_key(lines, ["line_id"]))


def parse_each_line(lines: DataFrame) -> DataFrame:
    """The parse of every row, repeats included; works on streams, too."""
    s = _strip_spaces(F.col("line"))
    is_train = (F.col("stream") == "train") & s.rlike(TRAIN_LINE)
    is_test = (F.col("stream") == "test") & s.rlike(TEST_LINE)

    def grab(pattern, i):
        return F.regexp_extract(s, pattern, i).cast("double")

    return lines.select(
        "line_id", "batch_no", "stream", "line", "arrived_at",
        (is_train | is_test).alias("ok"),
        F.when(is_test, grab(TEST_LINE, 1)).alias("label"),
        *[F.when(is_train, grab(TRAIN_LINE, i + 1)).when(is_test, grab(TEST_LINE, i + 2)).alias(c)
          for i, c in enumerate(COORDS)])


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("ok")).select("line_id", "batch_no", "stream", "label", *COORDS)


POINT_LINES_PARSE_SQL = rf"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS k FROM point_lines) WHERE k = 1),
s AS (SELECT line_id, batch_no, stream, regexp_replace(line, '^ +| +$', '', 'g') AS t FROM d)
SELECT line_id, batch_no, stream,
       CASE WHEN stream = 'test' THEN CAST(regexp_extract(t, '{TEST_LINE}', 1) AS DOUBLE) END AS label,
       CAST(CASE WHEN stream = 'train' THEN regexp_extract(t, '{TRAIN_LINE}', 1)
                 ELSE regexp_extract(t, '{TEST_LINE}', 2) END AS DOUBLE) AS x1,
       CAST(CASE WHEN stream = 'train' THEN regexp_extract(t, '{TRAIN_LINE}', 2)
                 ELSE regexp_extract(t, '{TEST_LINE}', 3) END AS DOUBLE) AS x2,
       CAST(CASE WHEN stream = 'train' THEN regexp_extract(t, '{TRAIN_LINE}', 3)
                 ELSE regexp_extract(t, '{TEST_LINE}', 4) END AS DOUBLE) AS x3
FROM s
WHERE (stream = 'train' AND regexp_matches(t, '{TRAIN_LINE}'))
   OR (stream = 'test' AND regexp_matches(t, '{TEST_LINE}'))
"""


def point_lines_parse(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Labelled 3-D points of well-formed lines; malformed lines are written to quarantine."""
    parsed = parse_point_lines(read_table(spark, data_dir, "point_lines"))
    (parsed.where(~F.col("ok")).select("line_id", "line")
     .write.mode("overwrite").parquet(fresh_path(spark, "quarantine", "point_lines", out_base)))
    return well_formed(parsed)


# The lines of each style: a label, a comma and that many features between single spaces.
LABELLED_STYLES = {"many": 3, "one": 1}


def parse_labelled_lines(lines: DataFrame) -> DataFrame:
    """``(style, value)`` lines with their label and features; both are NULL for malformed lines.

    A well-formed line is one finite number, a comma, and as many finite numbers
    between single spaces as its style has. Lines of an unknown style are malformed.
    """
    parts = F.split("value", ",", -1)
    features = F.transform(F.split(F.get(parts, 1), " ", -1), finite_number)
    size = F.coalesce(*[F.when(F.col("style") == style, n) for style, n in LABELLED_STYLES.items()])
    label = finite_number(F.get(parts, 0))
    parsed = lines.select("style", "value", F.size(parts).alias("n_parts"), label.alias("label"), features.alias("features"), size.alias("size"))
    ok = ((F.col("n_parts") == 2) & F.col("label").isNotNull() & (F.size("features") == F.col("size"))
          & F.forall("features", lambda x: x.isNotNull()))
    return parsed.select("style", "value", F.when(ok, F.col("label")).alias("label"), F.when(ok, F.col("features")).alias("features"))


def load_labelled_lines(spark: SparkSession, path: str, out_base: str | None = None) -> DataFrame:
    """Label and features of each well-formed line below ``path/style=<style>``; the others go to quarantine."""
    parsed = parse_labelled_lines(spark.read.schema("value string, style string").text(path))
    (parsed.where(F.col("label").isNull()).select("style", "value")
     .write.mode("overwrite").parquet(fresh_path(spark, "quarantine", "labelled_lines", out_base)))
    return parsed.where(F.col("label").isNotNull()).select("style", "label", "features")


def _points(spark: SparkSession, data_dir: str, stream: str) -> DataFrame:
    return (well_formed(parse_point_lines(read_table(spark, data_dir, "point_lines")))
            .where(F.col("stream") == stream))


def _vectors(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=COORDS, outputCol="features").transform(df)


def _centres_frame(spark: SparkSession, centres, sizes: dict[int, int], extra=None) -> DataFrame:
    rows = [(i, *[float(v) for v in c], int(sizes.get(i, 0)), *(extra or [])) for i, c in enumerate(centres)]
    schema = "centre_id int, x1 double, x2 double, x3 double, size long"
    if extra:
        schema += ", cost double"
    return spark.createDataFrame(rows, schema)


def best_kmeans(points: DataFrame, k: int, max_iter: int = 100, seeds=(7, 8, 9, 10), start: str = "k-means||"):
    """The k-means model of lowest squared cost among one fit per seed; ties go to the earlier seed.

    A single start can end in a poor local optimum, such as two centres sharing a group.
    """
    fits = (KMeans(k=k, maxIter=max_iter, seed=seed, tol=1e-6, initMode=start).fit(points) for seed in seeds)
    return min(fits, key=lambda model: model.summary.trainingCost)


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 2, max_iter: int = 100) -> DataFrame:
    """k-means of the training points, the best of several seeded starts: centres and sizes."""
    pts = cut_lineage(_vectors(_points(spark, data_dir, "train")).select("features"))
    model = best_kmeans(pts, k, max_iter)
    sizes = {r["prediction"]: r["count"] for r in model.transform(pts).groupBy("prediction").count().collect()}
    return _centres_frame(spark, model.clusterCenters(), sizes)


def bisecting_kmeans(spark: SparkSession, data_dir: str, k: int = 2, max_iter: int = 5, seed: int = 7) -> DataFrame:
    """Divisive k-means into two clusters (at most five iterations per split) with its squared cost."""
    pts = _vectors(_points(spark, data_dir, "train"))
    model = BisectingKMeans(k=k, maxIter=max_iter, seed=seed).fit(pts)
    sizes = {r["prediction"]: r["count"] for r in model.transform(pts).groupBy("prediction").count().collect()}
    return _centres_frame(spark, model.clusterCenters(), sizes, [float(model.summary.trainingCost)])


DEFAULT_CENTRES = ((0.0, 0.0, 0.0), (1.0, 1.0, 1.0))


def nearest_centre_distance(centres) -> Column:
    """Euclidean distance from (x1, x2, x3) to the nearest of the given centres."""
    dists = [F.sqrt(sum(((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(COORDS, ctr)),
                        F.lit(0.0))) for ctr in centres]
    return F.least(*dists) if len(dists) > 1 else dists[0]


def nearest_centre_id(centres) -> Column:
    """Index of the nearest centre; ties go to the lower id."""
    sq = [sum(((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(COORDS, ctr)),
              F.lit(0.0)) for ctr in centres]
    best, best_d = F.lit(0), sq[0]
    for i in range(1, len(sq)):
        closer = sq[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, sq[i]).otherwise(best_d)
    return best.cast("int")


KMEANS_COST_SQL = rf"""
WITH p AS ({POINT_LINES_PARSE_SQL}),
d AS (SELECT least(sqrt(x1 * x1 + x2 * x2 + x3 * x3),
                   sqrt((x1 - 1) * (x1 - 1) + (x2 - 1) * (x2 - 1) + (x3 - 1) * (x3 - 1))) AS dist
      FROM p WHERE stream = 'train')
SELECT count(*) AS n, coalesce(sum(dist), 0.0) AS distance_sum, coalesce(sum(dist * dist), 0.0) AS squared_sum FROM d
"""


def kmeans_cost(spark: SparkSession, data_dir: str, centres=DEFAULT_CENTRES) -> DataFrame:
    """Sum of distances and of squared distances from training points to their nearest centre."""
    d = _points(spark, data_dir, "train").select(nearest_centre_distance(centres).alias("d"))
    return d.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("d"), F.lit(0.0)).alias("distance_sum"),
                 F.coalesce(F.sum(F.col("d") * F.col("d")), F.lit(0.0)).alias("squared_sum"))


def _labelled_split(spark: SparkSession, data_dir: str, seed: int):
    test_pts = _points(spark, data_dir, "test")
    side = hash_split_side(F.col("line_id"), seed)
    indexer = StringIndexer(inputCol="label_text", outputCol="y", stringOrderType="alphabetAsc")
    data = _vectors(test_pts.withColumn("label_text", F.col("label").cast("string")))
    train, test = data.where(side == "train"), data.where(side == "test")
    idx = indexer.fit(data)  # the classes, whichever side they fall on
    # Iterative fits scan these rows many times: checkpoint them once.
    keep = ["line_id", "features", "y"]
    return (cut_lineage(idx.transform(train).select(*keep)), cut_lineage(idx.transform(test).select(*keep)),
            len(idx.labels))


def _accuracy_row(spark, train: DataFrame, scored: DataFrame) -> DataFrame:
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("prediction") == F.col("y")).cast("double")).alias("acc")).first()
    return spark.createDataFrame([(train.count(), row["n"], row["acc"])],
                                 "n_train long, n_test long, test_accuracy double")


def points_linear_svm(spark: SparkSession, data_dir: str, C: float = 1.0, seed: int = SPLIT_SEED) -> DataFrame:
    """One-vs-rest linear SVMs (penalty 1 / (C n)) on labelled test-stream points; held-out accuracy."""
    train, test, _ = _labelled_split(spark, data_dir, seed)
    n = train.count()
    # The per-class fits are independent: run them concurrently.
    ovr = OneVsRest(classifier=LinearSVC(regParam=1.0 / (C * max(n, 1)), maxIter=100), labelCol="y",
                    parallelism=8)
    model = ovr.fit(train)
    return _accuracy_row(spark, train, model.transform(test))


def points_mlp_classifier(spark: SparkSession, data_dir: str, hidden: int = 512, seed: int = SPLIT_SEED) -> DataFrame:
    """Feed-forward network 3 -> 512 -> classes (softmax) on labelled points; held-out accuracy."""
    train, test, n_classes = _labelled_split(spark, data_dir, seed)
    mlp = MultilayerPerceptronClassifier(layers=[3, hidden, max(n_classes, 2)], labelCol="y", maxIter=200, seed=seed)
    model = mlp.fit(train)
    return _accuracy_row(spark, train, model.transform(test))
