"""Mail corpus jobs (``mail_messages``): one row per file, class from its folder."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import message_body
from quarry.operators.features import hash_split_side
from quarry.sources.tables import read_table

SPLIT_SEED = 42


def union_labeled(frames_by_label: dict[str | None, DataFrame], label_col: str = "class") -> DataFrame:
    """UNION ALL of several inputs, each tagged with its class; a class may be NULL."""
    order = sorted(frames_by_label.items(), key=lambda x: (x[0] is None, x[0] or ""))
    tagged = [df.withColumn(label_col, F.lit(label).cast("string")) for label, df in order]
    return reduce(lambda a, b: a.unionByName(b), tagged)


SPAM_CORPUS_LOAD_SQL = r"""
SELECT message_id, path, folder AS class, regexp_extract(raw, '(?s)^(?:|.*?\n)\r?\n(.*)$', 1) AS body
FROM mail_messages
"""


def spam_corpus_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file with its class (its folder) and its body: the text after the first empty line.

    Each class folder is read with a pushed-down filter and tagged, then the
    folders are unioned. Bodies keep their line ends, CR included; a file
    without an empty line has an empty body.
    """
    mail = read_table(spark, data_dir, "mail_messages")
    classes = [r["folder"] for r in mail.select("folder").distinct().collect()]
    frames = {c: mail.where(F.col("folder").eqNullSafe(F.lit(c))) for c in classes or [None]}
    return union_labeled(frames).select("message_id", "path", "class", message_body("raw").alias("body"))


def spam_naive_bayes(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on lower-cased word counts of bodies; held-out accuracy.

    The vocabulary and class codes are fitted on the training side only.
    """
    corpus = spam_corpus_load(spark, data_dir)
    side = hash_split_side(F.col("message_id"), seed)
    train, test = corpus.where(side == "train"), corpus.where(side == "test")
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="class", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="body", outputCol="words", pattern=r"\s+", toLowercase=True, minTokenLength=1),
        CountVectorizer(inputCol="words", outputCol="features", vocabSize=2**31 - 1),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ])
    model = pipe.fit(train)
    scored = model.transform(test)
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    n_train = train.count()
    return spark.createDataFrame([(n_train, row["n"], row["acc"])],
                                 "n_train long, n_test long, test_accuracy double")
