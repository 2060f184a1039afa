"""Replaying stored batches as a stream, and sinks that keep every row exactly once.

A stored table with a batch column is laid out as folders per batch
(``<landing>/<batch_col>=<k>/``), and a file stream over that folder delivers them.
A batch may arrive in any number of files and micro-batches. The sinks therefore key
what they write by micro-batch: one that is replayed after a stop replaces its own rows
and nothing else. Rows delivered again are dropped before the sink, by keys in Spark's state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICRO_BATCH = "micro_batch"
# Files that one micro-batch of a replay reads at most.
FILES_PER_TRIGGER = 32


def stage_batches(df: DataFrame, batch_col: str, landing_dir: str) -> None:
    """Write ``df`` as Parquet folders per batch value; a large batch is spread over several files."""
    df.hint("rebalance", batch_col).write.mode("append").partitionBy(batch_col).parquet(landing_dir)


def read_batches(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame over a staged landing folder; the batch column comes from the folder names."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def overwrite_batches(df: DataFrame, batch_col: str, sink_dir: str) -> None:
    """Write ``df`` into ``sink_dir`` replacing only the batch folders it holds; ``df`` must hold them whole."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(batch_col).parquet(sink_dir))


def write_micro_batch(df: DataFrame, micro_batch: int, sink_dir: str, *by: str) -> None:
    """Write the rows of one micro-batch to a folder of its own (below one for each value of ``by``),
    replacing what an earlier try left there."""
    rows = df.hint("rebalance", *by) if by else df
    (rows.withColumn(MICRO_BATCH, F.lit(micro_batch).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, MICRO_BATCH).parquet(sink_dir))


def first_deliveries(stream: DataFrame, key: str, event_time: str | None = None, lateness: str | None = None) -> DataFrame:
    """The stream with each ``key`` once, however often and in whichever micro-batch its row is delivered.

    Spark's state store remembers the keys under the query's checkpoint. Without ``lateness``
    it keeps them all, so no repeat gets through. With one (such as ``"2 days"``) a key is
    forgotten when ``event_time`` has moved on by that much, which bounds the state; rows
    that are later still are left out.
    """
    if lateness is None:
        return stream.dropDuplicates([key])
    return stream.withWatermark(event_time, lateness).dropDuplicatesWithinWatermark([key])


def drain(query) -> None:
    """Wait for an ``availableNow`` query to consume all input and stop; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines (``value``) of text files as they arrive in a folder."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines (``value``) read from a TCP text source as a client; not fault tolerant, for live feeds only."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def run_each_batch(stream: DataFrame, handle, checkpoint: str, interval: str | None = None):
    """Start ``handle(batch_df, batch_id)`` on every micro-batch under a checkpoint.

    With an ``interval`` (such as ``"2 seconds"``) the query runs on that
    trigger until stopped; without one it drains what is available and stops.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()
