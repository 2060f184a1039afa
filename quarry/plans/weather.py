"""Weather station jobs over daily readings (``weather_readings``).

A maximum-temperature (TMAX) reading is a row whose ``kind`` contains the
text ``TMAX`` (case-sensitive, so a trailing space still counts) and whose value
is neither NULL nor the missing marker -9999. Temperatures arrive in tenths of
a degree Celsius and are reported in Fahrenheit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import MISSING_MARKER, tenths_c_to_f
from quarry.session import cut_lineage, fresh_path, ship_package
from quarry.sources.tables import read_table

_TMAX_CTE = """
t AS (SELECT station, obs_day, CAST(value AS DOUBLE) * 0.1::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE AS temp_f
      FROM weather_readings
      WHERE contains(kind, 'TMAX') AND value IS NOT NULL AND value <> -9999)
"""


def tmax_readings(readings: DataFrame) -> DataFrame:
    """``(station, obs_day, temp_f)`` for every usable TMAX reading, repeats kept."""
    return (readings
            .where(F.col("kind").contains("TMAX") & F.col("value").isNotNull()
                   & (F.col("value") != F.lit(MISSING_MARKER)))
            .select("station", "obs_day", tenths_c_to_f("value").alias("temp_f")))


STATION_MAX_TEMPERATURE_SQL = f"""
WITH {_TMAX_CTE}
SELECT station, max(temp_f) AS max_f FROM t GROUP BY station
"""


def station_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest TMAX temperature per station, in Fahrenheit."""
    t = tmax_readings(read_table(spark, data_dir, "weather_readings"))
    return t.groupBy("station").agg(F.max("temp_f").alias("max_f"))


HOTTEST_STATION_SQL = f"""
WITH {_TMAX_CTE},
s AS (SELECT station, max(temp_f) AS max_f, avg(temp_f) AS mean_f, count(*) AS n_readings
      FROM t GROUP BY station)
SELECT station, max_f, mean_f, n_readings FROM s ORDER BY max_f DESC, station LIMIT 1
"""


def _station_summaries(t: DataFrame) -> DataFrame:
    return t.groupBy("station").agg(F.max("temp_f").alias("max_f"), F.avg("temp_f").alias("mean_f"),
                                    F.count(F.lit(1)).alias("n_readings"))


def hottest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station holding the highest TMAX (ties to the smallest id), with its mean and count.

    One partial-then-final aggregate per station and a top-1; no driver round trip.
    """
    t = tmax_readings(read_table(spark, data_dir, "weather_readings"))
    return (_station_summaries(t).orderBy(F.col("max_f").desc(), F.col("station").asc()).limit(1)
            .select("station", "max_f", "mean_f", "n_readings"))


HOTTEST_STATION_READINGS_SQL = f"""
WITH {_TMAX_CTE},
top AS (SELECT station FROM t GROUP BY station ORDER BY max(temp_f) DESC, station LIMIT 1)
SELECT t.station, t.obs_day, t.temp_f FROM t JOIN top USING (station)
"""


def hottest_station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every TMAX reading of the hottest station, repeats kept as logged.

    The one-row top station is broadcast (its size is fixed at one row) into a
    semi join, so the readings are filtered in a single scan.
    """
    t = tmax_readings(read_table(spark, data_dir, "weather_readings"))
    top = (t.groupBy("station").agg(F.max("temp_f").alias("max_f"))
           .orderBy(F.col("max_f").desc(), F.col("station").asc()).limit(1).select("station"))
    return t.join(F.broadcast(top), "station", "left_semi").select("station", "obs_day", "temp_f")


WEATHER_LOAD_SQL = """
SELECT station, obs_day, kind, CASE WHEN value = -9999 THEN NULL ELSE value END AS value, q_flag
FROM weather_readings
"""


def typed_readings(readings: DataFrame) -> DataFrame:
    """The typed reading table: missing marker to NULL, other fields unchanged."""
    value = F.when(F.col("value") == F.lit(MISSING_MARKER), F.lit(None).cast("long")).otherwise(F.col("value"))
    return readings.select("station", "obs_day", "kind", value.alias("value"), "q_flag")


def weather_load(spark: SparkSession, data_dir: str, out_base: str | None = None) -> DataFrame:
    """Write the typed readings as Parquet, rows without a usable value also to quarantine.

    Returns the typed table as written (every input row, repeats kept).
    """
    typed = typed_readings(read_table(spark, data_dir, "weather_readings"))
    table_path = fresh_path(spark, "tables", "weather_readings", out_base)
    typed.write.mode("overwrite").parquet(table_path)
    written = spark.read.parquet(table_path)
    (written.where(F.col("value").isNull()).withColumn("reason", F.lit("missing value"))
     .write.mode("overwrite").parquet(fresh_path(spark, "quarantine", "weather_readings", out_base)))
    return written


# Step variance of the level as a share of the noise variance: the settings among which each station chooses.
LEVEL_STEPS = np.concatenate([[0.0], np.logspace(-4, 2, 25)])


def forecast_level(days: np.ndarray, temps: np.ndarray) -> float:
    """Forecast of an ARIMA(0, 1, 1) series, the same for every later day.

    The model is fitted in its local-level form, which allows for missing days: a level that
    wanders from day to day, measured with noise. All ``LEVEL_STEPS`` are filtered side by side
    and the likeliest one's last level is the forecast. ``days`` are ascending day numbers.
    """
    level = np.full(len(LEVEL_STEPS), temps[0])
    variance = np.ones(len(LEVEL_STEPS))
    squares, log_scale = np.full(len(LEVEL_STEPS), 1e-9), np.zeros(len(LEVEL_STEPS))
    for gap, temp in zip(np.diff(days), temps[1:]):
        variance = variance + gap * LEVEL_STEPS
        scale, error = variance + 1.0, temp - level
        level = level + variance / scale * error
        variance = variance / scale
        squares += error * error / scale
        log_scale += np.log(scale)
    return float(level[np.argmin((len(temps) - 1) * np.log(squares) + log_scale)])


def station_temperature_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Daily maximum temperature of the last ``horizon`` days per station, forecast from the days before.

    A station's day is its highest reading that has no quality flag; days may be missing.
    One row per station and forecast day, with what was measured, if anything.
    """
    ship_package(spark)
    readings = read_table(spark, data_dir, "weather_readings").where("q_flag IS NULL AND obs_day RLIKE '^[0-9]{8}\\\\z'")
    daily = cut_lineage(tmax_readings(readings).withColumn("day", F.try_to_date("obs_day", "yyyyMMdd"))
                        .where("day IS NOT NULL").groupBy("station", "day").agg(F.max("temp_f").alias("temp_f")))
    cut = F.date_sub(F.lit(daily.agg(F.max("day")).first()[0]).cast("date"), horizon)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        return pd.DataFrame({"station": pdf["station"][:1], "forecast_f": forecast_level(pdf["day"].to_numpy(), pdf["temp_f"].to_numpy())})

    past = daily.where(F.col("day") <= cut).select("station", F.unix_date("day").alias("day"), "temp_f")
    ahead = F.explode(F.sequence(F.date_add(cut, 1), F.date_add(cut, horizon)))
    forecasts = past.groupBy("station").applyInPandas(fit, "station string, forecast_f double").select("*", ahead.alias("day"))
    return (forecasts.join(daily, ["station", "day"], "left")
            .select("station", F.date_format("day", "yyyyMMdd").alias("obs_day"), "forecast_f", F.col("temp_f").alias("actual_f")))
