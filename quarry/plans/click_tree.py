"""A click tree that is trained in one job and scores new impressions in another.

The tree takes categories as numbers, without one-hot columns: levels are placed by their
click rate, and for a yes/no label the best split of the levels is one along this order.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.features import column_means, long_values
from quarry.session import cut_lineage
from quarry.sources.files import click_log_schema
from quarry.sources.tables import CLICK_CATEGORICAL, CLICK_NUMERIC

#: Least rows, and least share of all rows, that a level of its own has. Rarer ones count as unseen.
LEVEL_ROWS, LEVEL_SHARE = 30, 1e-4
#: Rows of average click rate that are added to each level's own.
PRIOR_ROWS = 20


def read_impressions(spark: SparkSession, path: str) -> DataFrame:
    """Headerless tab-separated impressions: ``impression_id`` and the 40 fields of the click log; blanks are NULL."""
    schema = T.StructType([T.StructField("impression_id", T.LongType()), *click_log_schema().fields])
    return spark.read.schema(schema).option("sep", "\t").csv(path)


def ordered_levels(train: DataFrame) -> tuple[dict[str, list[str]], dict[str, int]]:
    """Each category column's levels by ascending click rate, and how many of them are below the average rate.

    A column has at most ``1 / LEVEL_SHARE`` levels, whatever the number of rows.
    """
    n, rate = train.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
    levels = long_values(train, CLICK_CATEGORICAL, ["label"]).where("value is not null").groupBy("column_name", "value").agg(
        F.count("*").alias("n"), F.sum("label").alias("clicks")).where(F.col("n") >= max(LEVEL_ROWS, LEVEL_SHARE * n))
    levels = levels.withColumn("rate", (F.col("clicks") + PRIOR_ROWS * rate) / (F.col("n") + PRIOR_ROWS))
    names, below = {c: [] for c in CLICK_CATEGORICAL}, dict.fromkeys(CLICK_CATEGORICAL, 0)
    for row in levels.orderBy("rate", "value").collect():
        names[row["column_name"]].append(row["value"])
        below[row["column_name"]] += row["rate"] < rate
    return names, below


def fit_click_tree(train: DataFrame, depth: int = 10, seed: int = 7) -> PipelineModel:
    """Feature preparation and decision tree, fitted on ``train`` (``label`` and the click fields).

    Zero and missing counts become the mean of the others. Missing, rare and unseen
    levels take the place of an average one, so that every impression can be scored.
    """
    train = cut_lineage(train.select("label", *CLICK_NUMERIC, *CLICK_CATEGORICAL))
    names, below = ordered_levels(train)
    means = column_means(train, CLICK_NUMERIC, missing_zero=True)
    codes = [f"{c}_index" for c in CLICK_CATEGORICAL]
    indexer = StringIndexerModel.from_arrays_of_labels([names[c] or [""] for c in CLICK_CATEGORICAL], CLICK_CATEGORICAL, codes, handleInvalid="keep")
    counts = [f"COALESCE(NULLIF({c}, 0), DOUBLE({means[c] or 0.0!r})) AS {c}_count" for c in CLICK_NUMERIC]
    places = [f"IF({c}_index < {len(names[c])}, {c}_index, {below[c]} - 0.5D) AS {c}_place" for c in CLICK_CATEGORICAL]
    features = [f"{c}_count" for c in CLICK_NUMERIC] + [f"{c}_place" for c in CLICK_CATEGORICAL]
    preparation = PipelineModel([
        indexer, SQLTransformer(statement=f"SELECT *, {', '.join(counts + places)} FROM __THIS__"),
        VectorAssembler(inputCols=features, outputCol="features")])
    prepared = preparation.transform(train).select("label", "features").persist()  # fitting reads it four times
    try:
        tree = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=LEVEL_ROWS, seed=seed).fit(prepared)
    finally:
        prepared.unpersist()
    return PipelineModel([*preparation.stages, tree])


def train_click_tree(spark: SparkSession, log: str, model: str) -> None:
    """Fit on the click file ``log`` and save preparation and tree together in the new folder ``model``."""
    fit_click_tree(read_impressions(spark, log)).save(model)


def score_impressions(spark: SparkSession, log: str, model: str) -> DataFrame:
    """Click probability of each impression of the file ``log``, by the pipeline saved in ``model``."""
    scored = PipelineModel.load(model).transform(read_impressions(spark, log))
    chance = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select("impression_id", "label", chance.alias("click_probability")).withColumn(
        "predicted", (F.col("click_probability") > 0.5).cast("double"))
