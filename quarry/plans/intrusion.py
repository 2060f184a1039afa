"""Alerts for network connections that deviate from normal traffic, from raw 42-field lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import finite_number, unescape_field
from quarry.operators.evaluation import prefix_sums
from quarry.session import cut_lineage, fresh_path
from quarry.sources.tables import CONNECTION_NUMERIC, SCHEMAS

NORMAL = "label IN ('normal.', 'normal')"
# At most one normal connection in so many raises an alert.
NORMALS_PER_ALERT = 100


def parse_connection_lines(lines: DataFrame) -> DataFrame:
    """``line``, its label and ``numbers``, the 38 numeric fields; ``numbers`` is NULL for lines of another form."""
    names = SCHEMAS["net_connections"].names
    parts = F.split("value", ",", -1)
    others = [i for i, name in enumerate(names) if name not in CONNECTION_NUMERIC]
    numbers = F.transform(F.filter(parts, lambda x, i: ~i.isin(others)), finite_number)
    whole = (F.size(parts) == len(names)) & F.forall(numbers, lambda x: x.isNotNull())
    return lines.select(F.col("value").alias("line"), unescape_field(F.get(parts, F.lit(names.index("label")))).alias("label"),
                        F.when(whole, numbers).alias("numbers"))


def deviation_scores(connections: DataFrame) -> DataFrame:
    """``connections`` with ``score``: their largest distance from a field's normal mean, in normal deviations.

    A field that never varies in normal traffic is infinitely far off at any other value.
    Without normal connections every score is NULL.
    """
    usual = (connections.where(NORMAL).select(F.posexplode("numbers").alias("at", "x")).groupBy("at")
             .agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("dev"), F.min("x").alias("lo"), F.max("x").alias("hi"))
             .orderBy("at").collect())
    if not usual:
        return connections.withColumn("score", F.lit(None).cast("double"))
    fields = F.array(*[F.struct(*[F.lit(float(r[name])).alias(name) for name in ("mean", "dev", "lo", "hi")]) for r in usual])

    def far(x, field):
        constant = F.when(x == field["lo"], 0.0).otherwise(float("inf"))
        return F.when(field["lo"] == field["hi"], constant).otherwise(F.abs(x - field["mean"]) / field["dev"])

    return connections.withColumn("score", F.round(F.array_max(F.zip_with("numbers", fields, far)), 6))


def alert_threshold(scored: DataFrame) -> float | None:
    """The lowest score of a normal connection that at most one in a hundred of them exceeds."""
    counts = cut_lineage(scored.where(NORMAL).groupBy("score").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    above = F.col("cum_n") - F.col("n")
    return prefix_sums(counts, "score", ["n"]).where(above * NORMALS_PER_ALERT <= total).agg(F.min("score")).first()[0]


def intrusion_alerts(spark: SparkSession, path: str, alerts_path: str | None = None) -> DataFrame:
    """Connections and alerts per label of the lines below ``path``.

    Lines of another form go to quarantine, alerted connections with their scores to ``alerts_path``
    (by default a new folder). Equal lines are separate connections.
    """
    parsed = cut_lineage(parse_connection_lines(spark.read.text(path)))
    parsed.where("numbers IS NULL").select("line").write.parquet(fresh_path(spark, "quarantine", "connection_lines"))
    scored = cut_lineage(deviation_scores(parsed.where("numbers IS NOT NULL").select("label", "numbers")))
    alerted = F.coalesce(F.col("score") > F.lit(alert_threshold(scored)).cast("double"), F.lit(False))
    fields = [F.get("numbers", F.lit(i)).alias(c) for i, c in enumerate(c for c in SCHEMAS["net_connections"].names if c in CONNECTION_NUMERIC)]
    scored.where(alerted).select("label", "score", *fields).write.parquet(alerts_path or fresh_path(spark, "tables", "intrusion_alerts"))
    return (scored.groupBy("label").agg(F.count(F.lit(1)).alias("connections"), F.count_if(alerted).alias("alerts"))
            .withColumn("alert_share", F.col("alerts") / F.col("connections")))
