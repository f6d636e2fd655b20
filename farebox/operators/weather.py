"""Hourly weather: a clean, gap-marked hour table and its join to trips.

The hour grid spans the fixed trip period (a bounded table of about 2,200
rows), so the weather side of the trip join is always broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import hour_start, wall_clock

PERIOD_START = dt.datetime(2024, 1, 1)
PERIOD_END = dt.datetime(2024, 4, 1)  # exclusive

# Temperature bands (degrees C): below 0, 0-10, 10-20, 20 and above.
TEMP_BAND_EDGES = (0.0, 10.0, 20.0)
# Precipitation bands (mm): exactly 0, up to 2.5, 2.5-7.6, 7.6 and above.
PRECIP_BAND_EDGES = (2.5, 7.6)


def hour_grid(spark: SparkSession, start: dt.datetime = PERIOD_START, end: dt.datetime = PERIOD_END) -> DataFrame:
    """One row per hour in [start, end)."""
    s = wall_clock(start)
    e = wall_clock(end) - F.expr("INTERVAL 1 HOUR")
    return spark.range(1).select(F.explode(F.sequence(s, e, F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))


def distinct_hours(weather: DataFrame) -> DataFrame:
    """One row per hour; repeated rows for an hour are identical copies."""
    return weather.dropDuplicates(["hour_ts"])


def clean_weather_hourly(weather: DataFrame, start: dt.datetime = PERIOD_START,
                         end: dt.datetime = PERIOD_END) -> DataFrame:
    grid = hour_grid(weather.sparkSession, start, end)
    w = distinct_hours(weather).withColumn("_seen", F.lit(True))
    return (grid.join(w, "hour_ts", "left")
            .select("hour_ts", "temperature_c", "precipitation_mm",
                    F.col("_seen").isNull().alias("is_missing")))


def temp_band(t: Column) -> Column:
    a, b, c = TEMP_BAND_EDGES
    return (F.when(t.isNull(), -1).when(t < a, 1).when(t < b, 2).when(t < c, 3).otherwise(4)).cast("int")


def precip_band(p: Column) -> Column:
    a, b = PRECIP_BAND_EDGES
    return (F.when(p.isNull(), -1).when(p == 0, 0).when(p < a, 1).when(p < b, 2).otherwise(3)).cast("int")


def trips_with_weather(clean: DataFrame, weather: DataFrame) -> DataFrame:
    hours = distinct_hours(weather).select("hour_ts", "temperature_c", "precipitation_mm")
    trips = clean.select("trip_id", hour_start(F.col("pickup_ts")).alias("hour_ts"))
    joined = trips.join(hours, "hour_ts", "left")
    return joined.select("trip_id", "hour_ts", "temperature_c", "precipitation_mm",
                         temp_band(F.col("temperature_c")).alias("temp_band"),
                         precip_band(F.col("precipitation_mm")).alias("precip_band"))


def trips_by_weather_band(clean: DataFrame, weather: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per weather band pair.

    Bands are attached to the trip rows directly (the same broadcast hour join
    as ``trips_with_weather``), which avoids joining the banded rows back to
    the trips by id.
    """
    hours = distinct_hours(weather).select("hour_ts", "temperature_c", "precipitation_mm")
    trips = clean.select("total_amount", "trip_duration_min",
                         hour_start(F.col("pickup_ts")).alias("hour_ts"))
    banded = trips.join(hours, "hour_ts", "left").select(
        temp_band(F.col("temperature_c")).alias("temp_band"),
        precip_band(F.col("precipitation_mm")).alias("precip_band"), "total_amount", "trip_duration_min")
    return banded.groupBy("temp_band", "precip_band").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(T.DecimalType(20, 2)).alias("revenue"),
        F.avg("trip_duration_min").alias("mean_duration_min"))


# Cross-check SQL (DuckDB dialect) over the input views.
CLEAN_WEATHER_HOURLY_SQL = """
WITH g AS (SELECT h AS hour_ts FROM range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-04-01 00:00:00',
                                          INTERVAL 1 HOUR) t(h)),
w AS (SELECT DISTINCT hour_ts, temperature_c, precipitation_mm FROM weather_hourly)
SELECT g.hour_ts, w.temperature_c, w.precipitation_mm, w.hour_ts IS NULL AS is_missing
FROM g LEFT JOIN w USING (hour_ts)
"""

_BANDS_SQL = """
CAST(CASE WHEN temperature_c IS NULL THEN -1 WHEN temperature_c < 0 THEN 1 WHEN temperature_c < 10 THEN 2
          WHEN temperature_c < 20 THEN 3 ELSE 4 END AS INTEGER) AS temp_band,
CAST(CASE WHEN precipitation_mm IS NULL THEN -1 WHEN precipitation_mm = 0 THEN 0 WHEN precipitation_mm < 2.5 THEN 1
          WHEN precipitation_mm < 7.6 THEN 2 ELSE 3 END AS INTEGER) AS precip_band"""


TRIPS_WITH_WEATHER_SQL = f"""
WITH w AS (SELECT DISTINCT hour_ts, temperature_c, precipitation_mm FROM weather_hourly),
c AS (SELECT trip_id, date_trunc('hour', pickup_ts) AS hour_ts, total_amount, trip_duration_min FROM clean_trips)
SELECT c.trip_id, c.hour_ts, w.temperature_c, w.precipitation_mm, {_BANDS_SQL}
FROM c LEFT JOIN w USING (hour_ts)
"""

TRIPS_BY_WEATHER_BAND_SQL = f"""
WITH w AS (SELECT DISTINCT hour_ts, temperature_c, precipitation_mm FROM weather_hourly),
c AS (SELECT trip_id, date_trunc('hour', pickup_ts) AS hour_ts, total_amount, trip_duration_min FROM clean_trips),
b AS (SELECT c.total_amount, c.trip_duration_min, {_BANDS_SQL} FROM c LEFT JOIN w USING (hour_ts))
SELECT temp_band, precip_band, count(*) AS trips, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue,
       avg(trip_duration_min) AS mean_duration_min
FROM b GROUP BY ALL
"""
