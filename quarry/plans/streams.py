"""Streaming jobs: per-batch word counts, a replayed table sink and online k-means.

Each job replays a stored table as a stream (one folder per batch number),
drains it with ``trigger(availableNow=True)`` under a checkpoint, and writes
through sinks keyed by micro-batch, so stopping and restarting the same job
on the same checkpoint neither loses nor repeats a line, however batches are
spread over files and micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import split_single_space, unescape_field
from quarry.plans.points import COORDS, parse_each_line, well_formed
from quarry.session import fresh_path
from quarry.sources.tables import read_table
from quarry.streaming.kmeans import StreamingKMeans
from quarry.streaming.replay import (
    FILES_PER_TRIGGER, drain, first_deliveries, overwrite_batches, read_batches, run_each_batch, stage_batches, text_stream,
    write_micro_batch,
)

SOCKET_STREAM_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()), T.StructField("batch_no", T.LongType()),
])
POINT_STREAM_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("arrived_at", T.TimestampType()),
    T.StructField("stream", T.StringType()), T.StructField("line", T.StringType()),
    T.StructField("batch_no", T.LongType()),
])
WORD_COUNT_SCHEMA = "word string, n long, batch_no long, micro_batch long"
LINES_SCHEMA = "line_id long, received_at timestamp, value string, batch_no long, micro_batch long"


def _empty_sink(spark: SparkSession, schema: str, path: str, by: str = "micro_batch") -> None:
    """Make the folder of a table without rows, if it isn't there yet."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(by).parquet(path)


def word_counts(lines: DataFrame, by: str = "batch_no") -> DataFrame:
    """Words of each batch, split on single spaces with empty words kept, and how often each occurs."""
    words = lines.select(by, F.explode(split_single_space("value")).alias("word"))
    return words.groupBy(by, "word").agg(F.count(F.lit(1)).alias("n"))


def run_word_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = FILES_PER_TRIGGER, lateness: str | None = None) -> None:
    """Drain a staged line stream, writing the word counts of each micro-batch's new lines below ``sink``."""
    def count(df: DataFrame, micro_batch: int) -> None:
        if micro_batch == 0:
            _empty_sink(spark, WORD_COUNT_SCHEMA, sink)
        write_micro_batch(word_counts(df), micro_batch, sink)

    lines = first_deliveries(read_batches(spark, landing, SOCKET_STREAM_SCHEMA, max_files_per_trigger),
                             "line_id", "received_at", lateness)
    drain(run_each_batch(lines, count, checkpoint))


def read_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Counts per batch and word, added up over the micro-batches that a batch's lines came in."""
    parts = spark.read.schema(WORD_COUNT_SCHEMA).parquet(sink)
    return parts.groupBy("batch_no", "word").agg(F.sum("n").alias("n"))


def stream_word_counts(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Word counts of every batch of the socket line stream, per batch and not cumulative."""
    landing = fresh_path(spark, "landing", "socket_lines", out_base)
    sink = fresh_path(spark, "streams", "word_counts", out_base)
    stage_batches(read_table(spark, data_dir, "socket_lines"), "batch_no", landing)
    _empty_sink(spark, WORD_COUNT_SCHEMA, sink)
    run_word_counts(spark, landing, sink, fresh_path(spark, "checkpoints", "word_counts", out_base))
    return read_word_counts(spark, sink)


def run_lines_to_table(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = FILES_PER_TRIGGER, lateness: str | None = None) -> None:
    """Drain a staged line stream into a Parquet table, one row per line id."""
    def add(df: DataFrame, micro_batch: int) -> None:
        if micro_batch == 0:
            _empty_sink(spark, LINES_SCHEMA, sink)
        write_micro_batch(df, micro_batch, sink)

    lines = first_deliveries(read_batches(spark, landing, SOCKET_STREAM_SCHEMA, max_files_per_trigger),
                             "line_id", "received_at", lateness)
    drain(run_each_batch(lines, add, checkpoint))


def read_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The table that ``run_lines_to_table`` filled."""
    rows = spark.read.schema(LINES_SCHEMA).parquet(sink)
    return rows.select("line_id", "batch_no", "received_at", "value")


def stream_lines_to_table(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Replay stored socket lines as a stream into a Parquet table sink and return the table."""
    landing = fresh_path(spark, "landing", "socket_lines", out_base)
    sink = fresh_path(spark, "streams", "lines", out_base)
    stage_batches(read_table(spark, data_dir, "socket_lines"), "batch_no", landing)
    _empty_sink(spark, LINES_SCHEMA, sink)
    run_lines_to_table(spark, landing, sink, fresh_path(spark, "checkpoints", "lines", out_base))
    return read_lines(spark, sink)


CLICK_STREAM_SCHEMA = "impression_id long, event_time timestamp, label double, logged_day date"
HOURLY_SCHEMA = "hour timestamp, impressions long, clicks long, micro_batch long"


def run_click_rates(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = FILES_PER_TRIGGER, lateness: str | None = None) -> None:
    """Drain a staged impression stream, writing hourly counts of each micro-batch's new impressions."""
    def count(df: DataFrame, micro_batch: int) -> None:
        if micro_batch == 0:
            _empty_sink(spark, HOURLY_SCHEMA, sink)
        hours = df.groupBy(F.date_trunc("hour", "event_time").alias("hour"))
        write_micro_batch(hours.agg(F.count(F.lit(1)).alias("impressions"), F.sum("label").cast("long").alias("clicks")),
                          micro_batch, sink)

    log = read_batches(spark, landing, T._parse_datatype_string(CLICK_STREAM_SCHEMA), max_files_per_trigger)
    valid = log.where(F.col("label").isin(0.0, 1.0) & F.col("event_time").isNotNull())
    drain(run_each_batch(first_deliveries(valid, "impression_id", "event_time", lateness), count, checkpoint))


def read_click_rates(spark: SparkSession, sink: str) -> DataFrame:
    """Impressions, clicks and click rate per hour so far; late records correct the hour they belong to."""
    parts = spark.read.schema(HOURLY_SCHEMA).parquet(sink)
    hours = parts.groupBy("hour").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    return hours.withColumn("click_rate", F.col("clicks") / F.col("impressions"))


def stream_click_rate_hourly(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Hourly click rate by event time from the impression stream, in the order the records were logged."""
    landing = fresh_path(spark, "landing", "ad_impressions", out_base)
    sink = fresh_path(spark, "streams", "click_rates", out_base)
    log = read_table(spark, data_dir, "ad_impressions")
    stage_batches(log.select("impression_id", "event_time", "label", F.to_date("logged_at").alias("logged_day")),
                  "logged_day", landing)
    _empty_sink(spark, HOURLY_SCHEMA, sink)
    run_click_rates(spark, landing, sink, fresh_path(spark, "checkpoints", "click_rates", out_base))
    return read_click_rates(spark, sink)


STREAM_CLICK_RATE_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT impression_id, event_time, label FROM ad_impressions WHERE label IN (0.0, 1.0))
SELECT date_trunc('hour', event_time) AS hour, count(*) AS impressions, CAST(sum(label) AS BIGINT) AS clicks,
       sum(label) / count(*) AS click_rate
FROM d GROUP BY 1
"""

ATTACK_COUNTS_SCHEMA = "service string, connections long, attacks long, micro_batch long"
# Places of the two fields in a 42-field connection line.
SERVICE_FIELD, LABEL_FIELD = 2, 41


def run_attack_counts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                      max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> None:
    """Drain a folder of connection lines, writing each micro-batch's connections and attacks per service.

    Every line counts, also one that equals another. A micro-batch that is replayed
    after a stop replaces its own counts.
    """
    def count(df: DataFrame, micro_batch: int) -> None:
        fields = F.split("value", ",", -1)
        label = unescape_field(F.get(fields, LABEL_FIELD))
        counts = (df.select(F.get(fields, SERVICE_FIELD).alias("service"), label.alias("label")).groupBy("service")
                  .agg(F.count(F.lit(1)).alias("connections"),
                       F.count_if(~F.col("label").isin("normal.", "normal")).alias("attacks")))
        overwrite_batches(counts.select(unescape_field("service").alias("service"), "connections", "attacks",
                                        F.lit(micro_batch).cast("long").alias("micro_batch")), "micro_batch", sink)

    drain(run_each_batch(text_stream(spark, landing, max_files_per_trigger), count, checkpoint))


def read_attack_rates(spark: SparkSession, sink: str) -> DataFrame:
    """Connections, attacks and the share of attacks per service so far."""
    parts = spark.read.schema(ATTACK_COUNTS_SCHEMA).parquet(sink)
    totals = parts.groupBy("service").agg(F.sum("connections").alias("connections"), F.sum("attacks").alias("attacks"))
    return totals.withColumn("attack_share", F.col("attacks") / F.col("connections"))


def attack_rates(spark: SparkSession, landing: str, out_base: str | None = None) -> DataFrame:
    """Each service's share of attacks in the connection lines that a folder holds, read as a stream."""
    sink = fresh_path(spark, "streams", "attack_counts", out_base)
    _empty_sink(spark, ATTACK_COUNTS_SCHEMA, sink)
    run_attack_counts(spark, landing, sink, fresh_path(spark, "checkpoints", "attack_counts", out_base))
    return read_attack_rates(spark, sink)


INITIAL_CENTRES = ((0.0, 0.0, 0.0), (1.0, 1.0, 1.0))


def run_streaming_kmeans(spark: SparkSession, landing: str, model: StreamingKMeans, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Drain a staged point stream, training then predicting within each batch."""
    lines = read_batches(spark, landing, POINT_STREAM_SCHEMA, max_files_per_trigger)
    points = well_formed(parse_each_line(first_deliveries(lines, "line_id")))
    drain(run_each_batch(points, model.process, checkpoint))


def _streaming_kmeans(spark: SparkSession, data_dir: str, out_base: str | None, initial, decay: float):
    landing = fresh_path(spark, "landing", "point_lines", out_base)
    stage_batches(read_table(spark, data_dir, "point_lines"), "batch_no", landing)
    model = StreamingKMeans(fresh_path(spark, "state", "streaming_kmeans", out_base),
                            fresh_path(spark, "streams", "kmeans_predictions", out_base), initial, decay)
    _empty_sink(spark, "line_id long, label double, cluster int, batch_no long", model.predictions_dir, "batch_no")
    run_streaming_kmeans(spark, landing, model, fresh_path(spark, "checkpoints", "streaming_kmeans", out_base))
    return model


def streaming_kmeans_centres(spark: SparkSession, data_dir: str, out_base: str | None = None,
                             initial=INITIAL_CENTRES, decay: float = 1.0) -> DataFrame:
    """Centres and weights after the last batch of online k-means over the point stream."""
    model = _streaming_kmeans(spark, data_dir, out_base, initial, decay)
    _, centres, weights = model.latest(spark)
    rows = [(j, *[float(v) for v in c], float(w)) for j, (c, w) in enumerate(zip(centres, weights))]
    return spark.createDataFrame(rows, "centre_id int, " + ", ".join(f"{c} double" for c in COORDS)
                                 + ", weight double")


def streaming_kmeans_predictions(spark: SparkSession, data_dir: str, out_base: str | None = None,
                                 initial=INITIAL_CENTRES, decay: float = 1.0) -> DataFrame:
    """Nearest current centre of every test point, using the centres updated by its own batch."""
    model = _streaming_kmeans(spark, data_dir, out_base, initial, decay)
    return (spark.read.schema("line_id long, label double, cluster int, batch_no long")
            .parquet(model.predictions_dir).select("line_id", "batch_no", "label", "cluster"))


STREAM_WORD_COUNTS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS k FROM socket_lines) WHERE k = 1),
w AS (SELECT batch_no, unnest(string_split(value, ' ')) AS word FROM d)
SELECT batch_no, word, count(*) AS n FROM w GROUP BY batch_no, word
"""

STREAM_LINES_TO_TABLE_SQL = """
SELECT line_id, batch_no, received_at, value
FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS k FROM socket_lines) WHERE k = 1
"""
