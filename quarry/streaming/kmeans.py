"""Online k-means over a stream of point batches, with checkpointed centre state.

For a batch, each training point goes to its nearest centre (ties to the
lower id). A centre given m points summing to s, with weight w and decay a,
becomes ``w' = w a + m`` and ``c' = (c w a + s) / w'``; with no points only
``w' = w a``. Test points of a batch are assigned with the centres as updated
by that batch.

The points seen so far and the centres after each batch are Parquet tables in the
shared folder. A micro-batch adds its new points, goes back to the centres saved before
the earliest batch among them, applies the batches from there on in ascending order and
saves the centres after each of them in one write. In order of arrival that is the new batch alone; a line
that comes late has its batch and all later ones applied again. A replayed micro-batch
finds the same points and gives the same centres.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.points import COORDS, nearest_centre_id
from quarry.streaming.replay import overwrite_batches, write_micro_batch

STATE_SCHEMA = "batch_no long, centre_id int, x1 double, x2 double, x3 double, weight double"
POINT_SCHEMA = ("line_id long, stream string, label double, x1 double, x2 double, x3 double, "
                "batch_no long, micro_batch long")


class StreamingKMeans:
    def __init__(self, state_dir: str, predictions_dir: str, initial, decay: float = 1.0):
        self.state_dir = state_dir
        self.points_dir = f"{state_dir}-points"
        self.predictions_dir = predictions_dir
        self.initial = [tuple(float(v) for v in c) for c in initial]
        self.decay = float(decay)

    def latest(self, spark: SparkSession, before: int | None = None):
        """``(last batch applied or None, centres, weights)`` saved, of the batches below ``before``."""
        try:
            state = spark.read.schema(STATE_SCHEMA).parquet(self.state_dir)
            state = state if before is None else state.where(F.col("batch_no") < before)
            last = state.agg(F.max("batch_no")).first()[0]
        except AnalysisException:
            last = None
        if last is None:
            return None, [list(c) for c in self.initial], [1.0] * len(self.initial)
        rows = sorted(state.where(F.col("batch_no") == last).collect(), key=lambda r: r["centre_id"])
        return last, [[r[c] for c in COORDS] for r in rows], [r["weight"] for r in rows]

    def _update(self, centres, weights, sums):
        a = self.decay
        out_c, out_w = [], []
        for j, (c, w) in enumerate(zip(centres, weights)):
            m, s = sums.get(j, (0, [0.0] * len(COORDS)))
            w2 = w * a + m
            if m == 0:
                out_c.append(list(c))
            else:
                out_c.append([(cv * w * a + sv) / w2 for cv, sv in zip(c, s)])
            out_w.append(w2)
        return out_c, out_w

    def process(self, points: DataFrame, micro_batch: int) -> None:
        """``foreachBatch`` body: ``points`` are parsed, well-formed lines of any batches, each delivered once."""
        spark = points.sparkSession
        if micro_batch == 0:
            spark.createDataFrame([], POINT_SCHEMA).write.mode("append").parquet(self.points_dir)
        write_micro_batch(points, micro_batch, self.points_dir, "batch_no")
        seen = spark.read.schema(POINT_SCHEMA).parquet(self.points_dir)
        first = seen.where(F.col("micro_batch") == micro_batch).agg(F.min("batch_no")).first()[0]
        if first is None:
            return
        todo = sorted(r[0] for r in seen.where(F.col("batch_no") >= first).select("batch_no").distinct().collect())
        _, centres, weights = self.latest(spark, before=first)
        # Each batch is summed in a job of its own, as it needs the centres of the one before.
        train = seen.where((F.col("batch_no") >= first) & (F.col("stream") == "train")).select("batch_no", *COORDS).persist()
        rows = []
        try:
            for b in todo:
                agg = (train.where(F.col("batch_no") == b).groupBy(nearest_centre_id(centres).alias("cid"))
                       .agg(F.count(F.lit(1)).alias("m"), *[F.sum(c).alias(c) for c in COORDS]).collect())
                sums = {r["cid"]: (r["m"], [r[c] for c in COORDS]) for r in agg}
                centres, weights = self._update(centres, weights, sums)
                rows += [(int(b), j, *[float(v) for v in c], float(w)) for j, (c, w) in enumerate(zip(centres, weights))]
        finally:
            train.unpersist()
        # A stop before this write leaves the micro-batch to be replayed from the centres saved before it.
        overwrite_batches(spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1), "batch_no", self.state_dir)
        state = spark.read.schema(STATE_SCHEMA).parquet(self.state_dir).where(F.col("batch_no") >= first)
        self._score(seen.where((F.col("batch_no") >= first) & (F.col("stream") == "test")), state)

    def _score(self, tests: DataFrame, state: DataFrame) -> None:
        """Nearest per-batch centre of each test point, written per batch."""
        k = len(self.initial)
        wide = state.groupBy("batch_no").agg(*[
            F.first(F.when(F.col("centre_id") == j, F.array(*COORDS)), ignorenulls=True).alias(f"c{j}")
            for j in range(k)])
        joined = tests.join(wide, "batch_no")
        sq = [F.aggregate(F.zip_with(F.array(*COORDS), F.col(f"c{j}"), lambda x, y: (x - y) * (x - y)),
                          F.lit(0.0), lambda acc, v: acc + v) for j in range(k)]
        best, best_d = F.lit(0), sq[0]
        for j in range(1, k):
            closer = sq[j] < best_d
            best = F.when(closer, F.lit(j)).otherwise(best)
            best_d = F.when(closer, sq[j]).otherwise(best_d)
        out = joined.select("line_id", "batch_no", "label", best.cast("int").alias("cluster"))
        overwrite_batches(out, "batch_no", self.predictions_dir)
