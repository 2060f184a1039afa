"""A spam filter that one job learns from folders of mail files and another applies to an inbox.

The filter is multinomial naive Bayes on word counts, with one added to every count. It is
saved as two tables: the words with their counts per class, and the classes with their totals.
Both jobs are joins and aggregates by word, so neither needs the vocabulary in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import message_body
from quarry.session import cut_lineage

# Scores that agree to this many decimals are ties.
SCORE_DECIMALS = 9


def _one_slash(path: Column) -> Column:
    """``file:/a`` for ``file:///a``, which names the same file."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def read_mail_files(spark: SparkSession, folders: str) -> DataFrame:
    """Every file in the folders that a path or pattern names: ``path``, ``class`` (its folder's name) and ``body``.

    Files are read as Latin-1. Each is opened once: later steps read the stored rows.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
    # This source lists files of zero length, but gives no rows for them. Listed names are URL-encoded.
    listed = spark.createDataFrame([(name,) for name in files.inputFiles()], "name string")
    name = F.url_decode(F.replace("name", F.lit("+"), F.lit("%2B")))
    read = cut_lineage(files.select("path", "content"))
    empty = listed.select(_one_slash(name).alias("path")).join(read.select(_one_slash(F.col("path")).alias("path")), "path", "left_anti")
    files = read.unionByName(empty.withColumn("content", F.lit(b"")))
    return files.select("path", F.element_at(F.split("path", "/"), -2).alias("class"),
                        message_body(F.decode("content", "ISO-8859-1")).alias("body"))


def _words(mail: DataFrame, by: str) -> DataFrame:
    """How often each lower-cased word occurs per value of ``by``."""
    words = F.regexp_extract_all(F.lower("body"), F.lit(r"([^ \t\r\n]+)"), 1)
    return mail.select(by, F.explode(words).alias("word")).groupBy(by, "word").agg(F.count("*").alias("n"))


def train_mail_filter(spark: SparkSession, folder: str, model: str) -> None:
    """Learn from ``folder``, which holds one folder of files per class, and save the filter in the new folder ``model``."""
    mail = read_mail_files(spark, f"{folder}/*")
    counts = cut_lineage(_words(mail, "class"))
    counts.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("counts")).write.parquet(f"{model}/words")
    vocabulary = spark.read.parquet(f"{model}/words").count()
    totals = counts.groupBy("class").agg(F.sum("n").alias("n_words"))
    (mail.groupBy("class").agg(F.count("*").alias("n_files")).join(totals, "class", "left").na.fill(0, ["n_words"])
     .withColumn("vocabulary", F.lit(vocabulary)).write.parquet(f"{model}/classes"))


def sort_inbox(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """The likelier class of each file in ``folder`` by a saved filter: ``path, body, predicted``.

    Words that the filter has never seen don't count. A file without known words gets the
    commonest class, and a tie goes to the class whose name comes first.
    """
    classes = sorted(spark.read.parquet(f"{model}/classes").collect(), key=lambda c: c["class"])
    if not classes:
        raise ValueError(f"the filter in {model} was learned from no files")
    total = sum(c["n_files"] for c in classes)
    inbox = read_mail_files(spark, folder).drop("class")
    known = _words(inbox, "path").join(spark.read.parquet(f"{model}/words"), "word")
    likelihoods = []
    for k, c in enumerate(classes):
        seen = F.coalesce(F.try_element_at("counts", F.lit(c["class"])), F.lit(0))
        likelihoods.append(F.sum(F.col("n") * (F.log(seen + 1.0) - math.log(max(c["n_words"] + c["vocabulary"], 1)))).alias(f"score_{k}"))
    scored = inbox.join(known.groupBy("path").agg(*likelihoods), "path", "left")
    # The largest score wins, then the smallest place in the order of names.
    ranked = [F.struct(F.round(F.coalesce(f"score_{k}", F.lit(0.0)) + math.log(c["n_files"] / total), SCORE_DECIMALS).alias("score"),
                       F.lit(-k).alias("place"), F.lit(c["class"]).alias("class")) for k, c in enumerate(classes)]
    return scored.select("path", "body", F.array_max(F.array(*ranked))["class"].alias("predicted"))
