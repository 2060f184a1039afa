"""Click log jobs (``ad_impressions``): ingest, profiling, imputation, encoding and models.

The log holds a label, 13 integer counts (``i1``..``i13``) and 26 hashed
categories (``c1``..``c26``). A categorical is *cleaned* by stripping leading
and trailing spaces and tabs; a value left empty becomes NULL; case is kept.
A re-delivered record is an exact copy, so each ``impression_id`` counts once.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import blank_to_null
from quarry.operators import evaluation as ev
from quarry.operators import features as fx
from quarry.operators import flag_trees
from quarry.session import cut_lineage, fresh_path
from quarry.sources.tables import CLICK_CATEGORICAL, CLICK_NUMERIC, read_table, require_columns

# Categoricals left out of model features: near-unique or mostly missing.
EXCLUDED_FROM_FEATURES = ("c1", "c10", "c20", "c22")
FEATURE_CATEGORICALS = [c for c in CLICK_CATEGORICAL if c not in EXCLUDED_FROM_FEATURES]
DATA_FIELDS = ["label", *CLICK_NUMERIC, *CLICK_CATEGORICAL]
SPLIT_SEED = 42
TRAIN_SHARE = 0.8

_CLEAN_SQL = "nullif(regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g'), '')"
_DISTINCT_CTE = ("d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY impression_id) AS k "
                 "FROM ad_impressions) WHERE k = 1),\n"
                 "cl AS (SELECT impression_id, event_time, label, "
                 + ", ".join(CLICK_NUMERIC) + ", "
                 + ", ".join(f"{_CLEAN_SQL.format(c=c)} AS {c}" for c in CLICK_CATEGORICAL) + " FROM d)")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(read_table(spark, data_dir, "ad_impressions"), DATA_FIELDS)


def clean_clicks(raw: DataFrame) -> DataFrame:
    """Keep impression id, event time, label and counts; clean every categorical."""
    return raw.select("impression_id", "event_time", "label", *CLICK_NUMERIC,
                      *[blank_to_null(c).alias(c) for c in CLICK_CATEGORICAL])


def distinct_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per impression id (copies are identical, so any one is kept)."""
    return clean_clicks(_raw(spark, data_dir).dropDuplicates(["impression_id"]))


def _label_reason() -> F.Column:
    lab = F.col("label")
    return (F.when(lab.isNull(), F.lit("missing label"))
            .when(~lab.isin(0.0, 1.0), F.lit("label not 0 or 1")))


def ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, distinct, cleaned impressions (the rows ``click_log_ingest`` writes)."""
    return distinct_impressions(spark, data_dir).where(_label_reason().isNull())


CLICK_LOG_INGEST_SQL = f"""
WITH {_DISTINCT_CTE}
SELECT * FROM cl WHERE label IN (0.0, 1.0)
"""


def click_log_ingest(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Clean click table: explicit schema, distinct ids, cleaned categoricals, invalid labels quarantined.

    Writes the clean table and the quarantine (id and reason) as Parquet and
    returns the clean table as written.
    """
    tagged = distinct_impressions(spark, data_dir).withColumn("reason", _label_reason()).persist()
    clean_path = fresh_path(spark, "tables", "clicks", out_base)
    try:
        tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
        (tagged.where(F.col("reason").isNotNull()).select("impression_id", "reason")
         .write.mode("overwrite").parquet(fresh_path(spark, "quarantine", "clicks", out_base)))
    finally:
        tagged.unpersist()
    return spark.read.parquet(clean_path)


# --- profiling ------------------------------------------------------------------

def _long_cardinality_sql(expr: str, alias: str) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {expr.format(c=c)} AS {alias} FROM cl"
                                for c in CLICK_CATEGORICAL)


CLICK_CARDINALITY_EXACT_SQL = f"WITH {_DISTINCT_CTE}\n" + _long_cardinality_sql("count(DISTINCT {c})", "n_distinct")


def click_cardinality_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct cleaned values per categorical (NULL not counted, case kept).

    Values are unpivoted and deduplicated per (column, value) with map-side
    combining, instead of 26 separate distinct aggregates that would each copy
    every row.
    """
    cleaned = clean_clicks(_raw(spark, data_dir))
    pairs = fx.long_values(cleaned, CLICK_CATEGORICAL).where(F.col("value").isNotNull()).distinct()
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = spark.createDataFrame([(c,) for c in CLICK_CATEGORICAL], "column_name string")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct")))


def click_cardinality_approx(spark: SparkSession, data_dir: str, rsd: float = 0.05,
                             out_base: str | None = None) -> DataFrame:
    """HyperLogLog++ distinct estimates per categorical in one pass; written as CSV with a header."""
    cleaned = clean_clicks(_raw(spark, data_dir))
    row = cleaned.agg(*[F.approx_count_distinct(c, rsd).alias(c) for c in CLICK_CATEGORICAL]).first()
    est = spark.createDataFrame([(c, float(row[c])) for c in CLICK_CATEGORICAL],
                                "column_name string, distinct_estimate double")
    path = fresh_path(spark, "csv", "click_cardinality", out_base)
    est.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema("column_name string, distinct_estimate double").option("header", True).csv(path)


CLICK_DESCRIBE_SQL = f"WITH {_DISTINCT_CTE}\n" + "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev,
       min({c}) AS min_value, max({c}) AS max_value, CAST(NULL AS VARCHAR) AS min_text,
       CAST(NULL AS VARCHAR) AS max_text FROM cl""" for c in ["label", *CLICK_NUMERIC]]
    + [f"""SELECT '{c}', count({c}), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), min({c}), max({c}) FROM cl""" for c in CLICK_CATEGORICAL])


def describe_columns(df: DataFrame, numeric: list[str], text: list[str]) -> DataFrame:
    """n, mean, sample deviation, min and max of numeric columns; n and code-point extremes of text."""
    aggs = []
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__sd"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    for c in text:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                      F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
                      F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
                      null_s.alias("min_text"), null_s.alias("max_text")) for c in numeric]
    items += [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), null_d.alias("mean"),
                       null_d.alias("stddev"), null_d.alias("min_value"), null_d.alias("max_value"),
                       F.col(f"{c}__min").alias("min_text"), F.col(f"{c}__max").alias("max_text")) for c in text]
    return wide.select(F.explode(F.array(*items)).alias("s")).select("s.*")


def click_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation and extremes of every click column, numeric and text, in one pass."""
    return describe_columns(distinct_impressions(spark, data_dir), ["label", *CLICK_NUMERIC], CLICK_CATEGORICAL)


CLICK_RATE_BY_VALUE_SQL = f"""
WITH {_DISTINCT_CTE}
SELECT c6 AS value, count(*) AS impressions, count(*) FILTER (WHERE label = 1.0) AS clicks,
       count(*) FILTER (WHERE label = 1.0) / count(*) AS click_rate
FROM cl GROUP BY c6
"""


def click_rate_by_value(spark: SparkSession, data_dir: str, column: str = "c6") -> DataFrame:
    """P(click | value) of one cleaned categorical, NULL as its own group, with counts."""
    d = distinct_impressions(spark, data_dir)
    return (d.groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("label") == 1.0).alias("clicks"))
            .withColumn("click_rate", F.col("clicks") / F.col("impressions")))


# --- imputation and encoding -------------------------------------------------------

CLICK_IMPUTE_MEAN_SQL = f"""
WITH {_DISTINCT_CTE},
m AS (SELECT {", ".join(f"avg({c}) AS m_{c}" for c in CLICK_NUMERIC)} FROM cl)
SELECT impression_id, {", ".join(f"coalesce({c}, m_{c}) AS {c}" for c in CLICK_NUMERIC)} FROM cl, m
"""


def click_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts replaced by the column mean over distinct impressions."""
    d = distinct_impressions(spark, data_dir).select("impression_id", *CLICK_NUMERIC)
    return fx.impute_mean(d, CLICK_NUMERIC)


CLICK_IMPUTE_ZERO_AS_MISSING_SQL = f"""
WITH {_DISTINCT_CTE},
m AS (SELECT {", ".join(f"avg({c}) FILTER (WHERE {c} <> 0) AS m_{c}" for c in CLICK_NUMERIC)} FROM cl)
SELECT impression_id,
       {", ".join(f"CASE WHEN ({c} IS NULL OR {c} = 0) AND m_{c} IS NOT NULL THEN m_{c} ELSE {c} END AS {c}"
                  for c in CLICK_NUMERIC)}
FROM cl, m
"""


def click_impute_zero_as_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeros and NULLs replaced by the mean of the remaining (non-zero) values."""
    d = distinct_impressions(spark, data_dir).select("impression_id", *CLICK_NUMERIC)
    return fx.impute_mean(d, CLICK_NUMERIC, missing_zero=True)


CLICK_IMPUTE_MODE_SQL = f"""
WITH {_DISTINCT_CTE},
u AS (UNPIVOT (SELECT impression_id, {", ".join(CLICK_CATEGORICAL)} FROM cl)
      ON {", ".join(CLICK_CATEGORICAL)} INTO NAME column_name VALUE value),
f AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY column_name, value),
best AS (SELECT column_name, first(value ORDER BY n DESC, value) AS mode FROM f GROUP BY column_name),
m AS (SELECT {", ".join(f"max(mode) FILTER (WHERE column_name = '{c}') AS m_{c}" for c in CLICK_CATEGORICAL)}
      FROM best)
SELECT impression_id, {", ".join(f"coalesce(cl.{c}, m.m_{c}) AS {c}" for c in CLICK_CATEGORICAL)}
FROM cl, m
"""


def click_impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing categories replaced by each column's commonest cleaned value (ties: smallest)."""
    d = distinct_impressions(spark, data_dir).select("impression_id", *CLICK_CATEGORICAL)
    return fx.fill_modes(d, fx.column_modes(d, CLICK_CATEGORICAL))


CLICK_INDEX_CATEGORIES_SQL = f"""
WITH {_DISTINCT_CTE},
u AS (UNPIVOT (SELECT impression_id, {", ".join(FEATURE_CATEGORICALS)} FROM cl)
      ON {", ".join(FEATURE_CATEGORICALS)} INTO NAME column_name VALUE value),
f AS (SELECT column_name, value, count(*) AS frequency FROM u GROUP BY column_name, value)
SELECT column_name, value, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS code
FROM f
"""


def click_index_categories(spark: SparkSession, data_dir: str, columns=tuple(FEATURE_CATEGORICALS)) -> DataFrame:
    """Frequency-ordered codes of every cleaned categorical value (ties by value)."""
    return fx.frequency_codes(distinct_impressions(spark, data_dir), list(columns))


def click_train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                           train_share: float = TRAIN_SHARE) -> DataFrame:
    """Seeded hash split of distinct impression ids into 'train' and 'test'."""
    ids = _raw(spark, data_dir).select("impression_id").distinct()
    return ids.select("impression_id", fx.hash_split_side(F.col("impression_id"), seed, train_share).alias("side"))


DUMMY_COLUMNS = ("c9", "c17")


def click_category_dummies(spark: SparkSession, data_dir: str, columns=DUMMY_COLUMNS) -> DataFrame:
    """One ``<column>=<level>`` 0/1 column per cleaned level of the chosen categoricals."""
    d = distinct_impressions(spark, data_dir).select("impression_id", *columns)
    return fx.dummies(d, fx.dummy_levels(d, list(columns)), ["impression_id"])


# --- model features and the classifier sweep ------------------------------------------

class ClickFeatures:
    """Feature preparation fitted on training rows only.

    ``linear``: numerics mean-imputed, categoricals frequency-indexed and
    one-hot encoded (last level dropped). ``tree``: zeros and NULLs
    mean-imputed, categoricals indexed without one-hot. A NULL or unseen level
    gets an index of its own (all zeros as one-hot), so every row has a vector;
    with ``invalid="skip"`` such rows are dropped instead.
    """

    def __init__(self, kind: str = "linear", categoricals=tuple(FEATURE_CATEGORICALS),
                 invalid: str = "keep"):
        self.kind = kind
        self.invalid = invalid
        self.categoricals = list(categoricals)
        self.means: dict[str, float | None] = {}
        self.model = None

    def fit(self, train: DataFrame) -> "ClickFeatures":
        zero = self.kind == "tree"
        self.means = fx.column_means(train, CLICK_NUMERIC, missing_zero=zero)
        idx = [f"{c}_idx" for c in self.categoricals]
        stages = [StringIndexer(inputCols=self.categoricals, outputCols=idx, handleInvalid=self.invalid,
                                stringOrderType="frequencyDesc")]
        if self.kind == "linear":
            vec = [f"{c}_vec" for c in self.categoricals]
            stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True))
            inputs = [*CLICK_NUMERIC, *vec]
        else:
            inputs = [*CLICK_NUMERIC, *idx]
        stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
        self.model = Pipeline(stages=stages).fit(self._filled(train))
        return self

    def _filled(self, df: DataFrame) -> DataFrame:
        return fx.fill_means(df, self.means, missing_zero=self.kind == "tree")

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(self._filled(df))

    def one_hot_levels(self) -> list[int]:
        """How many 0/1 columns each categorical has."""
        return [size - 1 for size in self.model.stages[1].categorySizes]


def _with_sides(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Impressions with their ``side``, cleaned and deduplicated once for all the passes over them."""
    rows = cut_lineage(ingested(spark, data_dir).select("impression_id", "label", *CLICK_NUMERIC, *FEATURE_CATEGORICALS))
    return rows.withColumn("side", fx.hash_split_side(F.col("impression_id"), seed, TRAIN_SHARE))


def split_clicks(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED):
    """Training and test impressions."""
    rows = _with_sides(spark, data_dir, seed)
    return rows.where("side = 'train'").drop("side"), rows.where("side = 'test'").drop("side")


def _prepared(spark: SparkSession, data_dir: str):
    """Prepared training and test rows, and the features' preparation."""
    train, test = split_clicks(spark, data_dir)
    feats = ClickFeatures("linear", invalid="skip").fit(train)
    codes = [F.col(f"{c}_idx").cast("int").alias(f"{c}_idx") for c in FEATURE_CATEGORICALS]
    coded = [_written(feats.transform(side).select("impression_id", "label", *CLICK_NUMERIC, *codes)) for side in (train, test)]
    # Every fit below iterates over these rows, so they are written once. The names of all
    # one-hot levels, which would travel with each task of each iteration, are left out.
    sides = [_written(side.withMetadata("features", {})) for side in _with_held_levels(*coded, feats.one_hot_levels())]
    return *sides, feats


def _with_held_levels(train: DataFrame, test: DataFrame, levels: list[int]) -> list[DataFrame]:
    """Both sides with ``features``, whose 0/1 columns are those that some row of ``train`` has set.

    Most levels occur only in rows that another column's gap has dropped. Their columns would be
    zero throughout and get no weight, but lengthen what each iteration of a fit sends and adds up.
    """
    held = {c: F.when(F.col(f"{c}_idx") < n, F.col(f"{c}_idx")) for c, n in zip(FEATURE_CATEGORICALS, levels)}
    feats = ClickFeatures("linear").fit(train.select(*CLICK_NUMERIC, *[level.alias(c) for c, level in held.items()]))
    names = [f"{c}_idx" for c in FEATURE_CATEGORICALS]
    return [feats.transform(side.select("impression_id", "label", *CLICK_NUMERIC, F.struct(*names).alias("codes"),
                                        *[level.alias(c) for c, level in held.items()]))
            .select("impression_id", "label", "features", *CLICK_NUMERIC, "codes.*") for side in (train, test)]


def _written(df: DataFrame) -> DataFrame:
    path = fresh_path(df.sparkSession, "tables", "click_features")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


SWEEP = (
    ("LR", "regulization", 0.1), ("LR", "regulization", 1.0), ("LR", "regulization", 10.0),
    ("DT", "maxDepth", 10.0), ("DT", "maxDepth", 15.0),
    ("RDT", "numTree", 25.0),
    ("GBT", "stepsize", 0.1),
    ("SVM", "regulization", 0.1), ("SVM", "regulization", 1.0),
)


# Settings of a sweep that are fitted at the same time.
FITS_AT_ONCE = 3


def classifier(model: str, value: float):
    """A linear classifier of the sweep."""
    if model == "LR":
        return LogisticRegression(family="multinomial", maxIter=10, elasticNetParam=0.8, regParam=value)
    if model == "SVM":
        return LinearSVC(regParam=value)
    raise ValueError(model)


def sweep_predictions(spark: SparkSession, data_dir: str, settings=SWEEP) -> DataFrame:
    """Test-row predictions of every setting, tagged ``(model, tune_key, tune_value)``.

    Features are fitted on training rows only and written once for all settings. Several
    settings are fitted at a time, so that one's last tasks don't leave the executors idle,
    and the result is one union evaluated in a single job. Trees read the level codes in
    place of the one-hot columns, which MLlib's trees would lay out in full for each row.
    """
    tr, te, feats = _prepared(spark, data_dir)
    table = flag_trees.Table(tr.withColumnRenamed("impression_id", "key"), CLICK_NUMERIC,
                             [f"{c}_idx" for c in FEATURE_CATEGORICALS], feats.one_hot_levels())
    depths = [int(value) for model, _, value in settings if model == "DT"]

    def fitted(job):
        model, value = job
        if model == "DT":  # the shallower trees are the upper part of the deepest
            tree = flag_trees.decision_tree(table, max(depths))
            return {(model, float(d)): flag_trees.predict(te, table, [tree], d) for d in depths}
        if model == "RDT":
            return {job: flag_trees.predict(te, table, flag_trees.random_forest(table, int(value)), 5)}
        if model == "GBT":
            return {job: flag_trees.predict(te, table, flag_trees.boosted_trees(table, value), 5, step=value)}
        return {job: classifier(model, value).fit(tr).transform(te).select("label", "prediction")}

    jobs = dict.fromkeys((model, 0.0 if model == "DT" else float(value)) for model, _, value in settings)
    # Boosting has the longest chain of jobs, so it starts first.
    with ThreadPool(FITS_AT_ONCE) as pool:
        found = pool.map(inheritable_thread_target(spark)(fitted), sorted(jobs, key=lambda job: job[0] != "GBT"), chunksize=1)
    predictions = {setting: rows for part in found for setting, rows in part.items()}
    return reduce(DataFrame.unionByName, [
        predictions[model, float(value)].select(F.lit(model).alias("model"), F.lit(key).alias("tune_key"),
                                                F.lit(float(value)).alias("tune_value"), "label", "prediction")
        for model, key, value in settings])


SWEEP_SCHEMA = "model string, tune_key string, tune_value double, test_error double"


def click_model_sweep(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Test error of nine classifier settings, written as CSV with a header and read back."""
    preds = sweep_predictions(spark, data_dir)
    errors = (preds.groupBy("model", "tune_key", "tune_value")
              .agg((1.0 - F.avg((F.col("prediction") == F.col("label")).cast("double"))).alias("test_error")))
    path = fresh_path(spark, "csv", "click_model_sweep", out_base)
    errors.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema(SWEEP_SCHEMA).option("header", True).csv(path)


def click_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per setting and label: precision, recall, accuracy and weighted F1 on test rows."""
    keys = ["model", "tune_key", "tune_value"]
    conf = ev.confusion_counts(sweep_predictions(spark, data_dir), keys)
    return ev.per_label_metrics(conf, keys)


def click_logistic_roc(spark: SparkSession, data_dir: str, reg: float = 0.1) -> DataFrame:
    """ROC points and AUC of the logistic model's click probability on test rows."""
    tr, te, _ = _prepared(spark, data_dir)
    model = classifier("LR", reg).fit(tr)
    scored = model.transform(te).select("label", vector_to_array("probability")[1].alias("score"))
    return ev.roc_curve(scored, "label", "score")


def _features_of_both_sides(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Vectors without the names of their columns: one per level, these would be written into each file again."""
    rows = _with_sides(spark, data_dir)
    feats = ClickFeatures(kind).fit(rows.where("side = 'train'"))
    # Each task loads all levels first, so both sides go through the same tasks.
    return feats.transform(rows).withMetadata("features", {}).select("impression_id", "side", "label", "features")


def click_linear_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-model feature vectors (one-hot categoricals, mean-imputed counts) of both sides."""
    return _features_of_both_sides(spark, data_dir, "linear")


def click_tree_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-model feature vectors (zero-as-missing means, indexed categoricals) of both sides."""
    return _features_of_both_sides(spark, data_dir, "tree")
