"""How long data takes from happening to arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import wall_micros
from farebox.functions.columns import HOUR_MICROS
from farebox.operators.fleet import distinct_events
from farebox.operators.quantiles import exact_quantiles

# Delays are counted through within ranges of a minute.
RANGE_HOURS = 1 / 60


def data_freshness(raw: DataFrame, events: DataFrame) -> DataFrame:
    """Median, 99th percentile and largest delay in hours, per source and day of happening.

    Trips happen at drop-off and arrive with their file; of an event's repeated
    deliveries one counts. Rows without a time of happening are left out. A delay is
    negative where the arrival is earlier.
    """
    sources = {"trip_records": raw.select(F.col("tpep_dropoff_datetime").alias("happened"), F.col("landed_at").alias("arrived")),
               "vehicle_events": distinct_events(events).select(F.col("event_ts").alias("happened"), F.col("ingest_ts").alias("arrived"))}
    trips, fleet = (rows.where("happened is not null").select(
        F.lit(name).alias("source_name"), F.col("happened").cast("date").alias("event_date"),
        ((wall_micros("arrived") - wall_micros("happened")) / HOUR_MICROS).alias("delay")) for name, rows in sources.items())
    delays, keys = trips.unionByName(fleet), ["source_name", "event_date"]
    totals = delays.groupBy(*keys).agg(F.count("*").alias("row_count"), F.max("delay").alias("max_delay_h"))
    return (totals.join(exact_quantiles(delays, keys, "delay", {"median_delay_h": 0.5, "p99_delay_h": 0.99}, width=RANGE_HOURS), keys, "left")
            .select(*keys, "row_count", "median_delay_h", "p99_delay_h", "max_delay_h"))


# Cross-check SQL (DuckDB dialect) over views trip_records and vehicle_events.
DATA_FRESHNESS_SQL = """
WITH d AS (
  SELECT 'trip_records' AS source_name, tpep_dropoff_datetime AS a, landed_at AS b FROM trip_records
  UNION ALL SELECT 'vehicle_events', event_ts, ingest_ts FROM (SELECT DISTINCT ON (event_id) * FROM vehicle_events)),
h AS (SELECT source_name, CAST(a AS DATE) AS event_date, (epoch_us(b) - epoch_us(a)) / 3.6e9 AS delay FROM d WHERE a IS NOT NULL)
SELECT source_name, event_date, count(*) AS row_count, quantile_cont(delay, 0.5) AS median_delay_h,
       quantile_cont(delay, 0.99) AS p99_delay_h, max(delay) AS max_delay_h FROM h GROUP BY ALL
"""
