"""Network connection jobs over 42-field records (``net_connections``).

Every record counts, exact repeats included: identical records are separate
connections. Labels are compared as given, so ``normal`` and ``normal.`` differ.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.numeric import normal_density
from quarry.operators.features import hash_split_side
from quarry.operators.stats import column_stats, covariance_matrix, pearson_matrix, spearman_matrix
from quarry.session import broadcast_if_small, fresh_path
from quarry.sources.tables import CONNECTION_NUMERIC, read_table

N_FEATURES = len(CONNECTION_NUMERIC)


def _connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "net_connections")


def keyed_vectors(records: DataFrame) -> DataFrame:
    """The label and the 38 numeric fields; the three symbolic fields are skipped."""
    return records.select("label", *CONNECTION_NUMERIC)


CONNECTION_LABEL_COUNTS_SQL = "SELECT label, count(*) AS n FROM net_connections GROUP BY label"


def connection_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per label."""
    return _connections(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("n"))


CONNECTION_STATS_BY_LABEL_SQL = "\nUNION ALL\n".join(
    f"""SELECT label, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       CASE WHEN count({c}) = 1 THEN 0.0 ELSE var_samp({c}) END AS variance,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max,
       count(*) FILTER (WHERE {c} <> 0) AS nonzeros
FROM net_connections GROUP BY label""" for c in CONNECTION_NUMERIC)


def connection_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label and numeric field: n, mean, sample variance, min, max, non-zeros.

    One grouped aggregate over all 38 fields (a skewed label is combined on the
    map side), then one row per field.
    """
    return column_stats(keyed_vectors(_connections(spark, data_dir)), CONNECTION_NUMERIC, by=["label"])


CONNECTION_DURATION_DENSITY_SQL = """
WITH s AS (SELECT label, avg(duration) AS m, stddev_pop(duration) AS sd FROM net_connections GROUP BY label)
SELECT c.label, c.duration,
       CASE WHEN s.sd > 0 THEN exp(-((c.duration - s.m) * (c.duration - s.m)) / (2 * s.sd * s.sd)) / (s.sd * sqrt(2 * pi()))
       END AS density
FROM net_connections c JOIN s USING (label)
"""


def connection_duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's duration density under a normal fitted (population deviation) to its label.

    Label statistics are a grouped aggregate joined back on the label, never a
    per-label window, so a label holding most records is not one task.
    """
    c = _connections(spark, data_dir).select("label", "duration")
    fit = c.groupBy("label").agg(F.avg("duration").alias("_m"), F.stddev_pop("duration").alias("_s"))
    # One row per label: sent to all tasks once counted, so that no task gets all records of a label.
    return (c.join(broadcast_if_small(fit, 10_000), "label")
            .select("label", "duration",
                    normal_density(F.col("duration").cast("double"), F.col("_m"), F.col("_s")).alias("density")))


def connection_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the 38 numeric fields; NULL where a field is constant."""
    return pearson_matrix(_connections(spark, data_dir), CONNECTION_NUMERIC)


def connection_covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance matrix of the 38 numeric fields."""
    return covariance_matrix(_connections(spark, data_dir), CONNECTION_NUMERIC)


def connection_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rank correlation matrix of the 38 numeric fields; NULL where a field is constant."""
    return spearman_matrix(_connections(spark, data_dir), CONNECTION_NUMERIC)


def _pairs_sql(expr: str) -> str:
    """Every ordered pair's value in one scan, then one row per pair (NULLs kept)."""
    cells = ", ".join(f'{expr.format(a=a, b=b)} AS "{a}|{b}"' for a in CONNECTION_NUMERIC for b in CONNECTION_NUMERIC)
    names = ", ".join(f'"{a}|{b}"' for a in CONNECTION_NUMERIC for b in CONNECTION_NUMERIC)
    return (f"WITH agg AS (SELECT {cells} FROM net_connections)\n"
            "SELECT split_part(k, '|', 1) AS col_a, split_part(k, '|', 2) AS col_b, CAST(value AS DOUBLE) AS value "
            f"FROM agg UNPIVOT INCLUDE NULLS (value FOR k IN ({names}))")


CONNECTION_COVARIANCE_MATRIX_SQL = _pairs_sql("covar_samp({a}, {b})")

CONNECTION_CORRELATION_MATRIX_SQL = _pairs_sql(
    "CASE WHEN var_samp({a}) > 0 AND var_samp({b}) > 0 THEN "
    "CASE WHEN '{a}' = '{b}' THEN 1.0 ELSE greatest(-1.0, least(1.0, "
    "covar_samp({a}, {b}) / sqrt(var_samp({a}) * var_samp({b})))) END END")


def label_code_table(labels: DataFrame) -> DataFrame:
    """Code of each distinct label: its position in ascending code-point order, from 0."""
    distinct = labels.select("label").distinct()
    return distinct.withColumn("label_code", (F.row_number().over(Window.orderBy("label")) - 1).cast("double"))


def to_labeled_vectors(records: DataFrame) -> DataFrame:
    """``(label double, features vector)`` with the label coded and the 38 fields as a vector."""
    codes = broadcast_if_small(label_code_table(records))
    coded = records.join(codes, "label")
    vec = VectorAssembler(inputCols=CONNECTION_NUMERIC, outputCol="features").transform(
        coded.select("label_code", *[F.col(c).cast("double").alias(c) for c in CONNECTION_NUMERIC]))
    return vec.select(F.col("label_code").alias("label"), "features")


def connection_libsvm_roundtrip(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Write records as LIBSVM text (1-based, zeros omitted), read back with 38 features.

    Returns one row per non-zero feature of every record read back.
    """
    path = fresh_path(spark, "libsvm", "connections", out_base)
    to_labeled_vectors(_connections(spark, data_dir)).write.mode("overwrite").format("libsvm").save(path)
    back = spark.read.format("libsvm").option("numFeatures", N_FEATURES).load(path)
    flat = back.select("label", F.posexplode(vector_to_array("features")).alias("pos", "value"))
    return (flat.where(F.col("value") != 0)
            .select(F.col("label").alias("label_code"), (F.col("pos") + 1).cast("int").alias("index"), "value"))


CONNECTION_LIBSVM_ROUNDTRIP_SQL = """
WITH codes AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS DOUBLE) AS label_code
               FROM (SELECT DISTINCT label FROM net_connections)),
v AS (SELECT codes.label_code, """ + ", ".join(f"CAST({c} AS DOUBLE) AS f{i + 1}" for i, c in enumerate(CONNECTION_NUMERIC)) + """
      FROM net_connections JOIN codes USING (label)),
u AS (UNPIVOT v ON """ + ", ".join(f"f{i + 1}" for i in range(N_FEATURES)) + """ INTO NAME k VALUE value)
SELECT label_code, CAST(substr(k, 2) AS INTEGER) AS index, value FROM u WHERE value <> 0
"""


def connection_label_tree(spark: SparkSession, data_dir: str, seed: int = 42, out_base: str | None = None) -> DataFrame:
    """Decision tree on connection records read back from LIBSVM text, with held-out accuracy.

    Records are split about 70/30 by a seeded hash of their content (so identical
    records land on the same side), and the tree predicts the label code.
    """
    path = fresh_path(spark, "libsvm", "connections", out_base)
    to_labeled_vectors(_connections(spark, data_dir)).write.mode("overwrite").format("libsvm").save(path)
    data = spark.read.format("libsvm").option("numFeatures", N_FEATURES).load(path)
    side = hash_split_side(F.to_json(F.struct("label", vector_to_array("features").alias("f"))), seed, 0.7)
    train, test = data.where(side == "train"), data.where(side == "test")
    model = DecisionTreeClassifier(featuresCol="features", labelCol="label", seed=seed).fit(train)
    row = model.transform(test).agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return spark.createDataFrame([(train.count(), row["n"], row["acc"])],
                                 "n_train long, n_test long, test_accuracy double")
