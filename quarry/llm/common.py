"""Helpers that several corpus jobs share: stored intermediate tables and running totals."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import fresh_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Cuts the lineage: later steps survive lost executors without repeating what
    led here, and every reader sees the same rows.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, group: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same ``group``.

    Rows are dealt by ranges of (group, order), so a group of any size is spread over
    many tasks: each range adds up its own rows and starts from the totals of the
    ranges before it. Meant for narrow rows. Rows that tie in ``order`` follow one
    another in any order; NULL groups form one group.
    """
    ranged = stored(
        df.repartitionByRange(shuffle_partitions(df.sparkSession), group, *order)
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy(F.col("_range").alias("_at"), F.col(group).alias("_group"))
        .agg(F.sum(value).alias("_sum"))
        .select("_at", "_group", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(starts, (F.col("_range") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group")), "left")
        .withColumn(out, F.col("_start") + F.col("_within"))
        .drop("_range", "_within", "_at", "_group", "_start")
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(batches, rows: int = 256):
    """Arrow batches cut into slices of at most ``rows`` rows, to bound what a task holds at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
