"""Idle vehicles beside the demand of their zone.

A vehicle's events are read in the order in which they happened, so neither the order
of arrival nor repeated deliveries matter. A vehicle's events are bounded by what one
vehicle can do, which keeps the windows over them small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import hour_at, wall_micros
from farebox.functions.columns import EPOCH, HOUR_MICROS
from farebox.operators.demand import FORECAST_FROM, trailing_forecast
from farebox.operators.fleet import distinct_events, normalised_state
from farebox.operators.weather import PERIOD_END


def _hour_of(ts: str):
    """Number of the hour that a wall-clock time lies in."""
    return F.floor(wall_micros(ts) / HOUR_MICROS).cast("long")


def idle_hours(events: DataFrame) -> DataFrame:
    """(location_id, hour, idle_micros): time that vehicles stood idle in a zone in each hour.

    A state holds until the vehicle's next event, so the last one opens no interval.
    """
    by_time = Window.partitionBy("vehicle_id").orderBy("event_ts", "event_id")
    held = (distinct_events(events).withColumns({"begin": wall_micros("event_ts"), "end": F.lead(wall_micros("event_ts")).over(by_time)})
            .where((normalised_state(F.col("state")) == "idle") & F.col("location_id").isNotNull() & (F.col("end") > F.col("begin"))))
    hours = F.sequence(F.floor(F.col("begin") / HOUR_MICROS), F.floor((F.col("end") - 1) / HOUR_MICROS))
    within = F.least("end", (F.col("hour") + 1) * HOUR_MICROS) - F.greatest("begin", F.col("hour") * HOUR_MICROS)
    return (held.select("location_id", "begin", "end", F.explode(hours).alias("hour"))
            .groupBy("location_id", "hour").agg(F.sum(within).alias("idle_micros")))


def idle_supply_vs_demand(events: DataFrame, clean: DataFrame) -> DataFrame:
    """Idle vehicle-hours per zone and hour beside its pickups, each with its share of the hour's total.

    The shares of pickups are of all trips of the hour, also those of other zones.
    """
    idle = idle_hours(events)
    pickups = clean.where("pickup_ts is not null").groupBy(F.col("pu_location_id").alias("location_id"), _hour_of("pickup_ts").alias("hour")).agg(F.count("*").alias("trips"))
    in_hour = pickups.groupBy("hour").agg(F.sum("trips").alias("all_trips"))
    idle_in_hour = F.sum("idle_micros").over(Window.partitionBy("hour"))
    return (idle.withColumn("idle_share", F.col("idle_micros") / idle_in_hour)
            .join(pickups, ["location_id", "hour"], "left").join(in_hour, "hour", "left")
            .select("location_id", hour_at("hour").alias("hour_ts"), (F.col("idle_micros") / HOUR_MICROS).alias("idle_hours"),
                    F.coalesce("trips", F.lit(0)).alias("pickups"), "idle_share", (F.coalesce("trips", F.lit(0)) / F.col("all_trips")).alias("pickup_share")))


def next_hour_supply_gap(events: DataFrame, demand: DataFrame, start: dt.datetime = FORECAST_FROM, end: dt.datetime = PERIOD_END) -> DataFrame:
    """Idle vehicles known at each hour less the pickups forecast for it, per zone.

    An event counts from the first whole hour at which it has happened and arrived. Of
    the events known at an hour a vehicle's latest one gives its state. Vehicles are
    counted as changes of a zone's number, so no row per vehicle and hour is made.
    """
    first, last = (int((t - EPOCH).total_seconds()) // 3600 for t in (start, end))
    known = F.ceil(F.greatest(wall_micros("event_ts"), wall_micros("ingest_ts")) / HOUR_MICROS).cast("long")
    latest = F.max(F.struct("event_ts", "event_id", normalised_state(F.col("state")).alias("state"), "location_id"))
    steps = events.withColumn("hour", known).groupBy("vehicle_id", "hour").agg(latest.alias("event"))
    by_hour = Window.partitionBy("vehicle_id").orderBy("hour")
    states = steps.select("hour", F.lead("hour").over(by_hour).alias("next_hour"),
                          F.max("event").over(by_hour.rowsBetween(Window.unboundedPreceding, 0)).alias("event"))
    idle = (states.where("event.state = 'idle' and event.location_id is not null")
            .select(F.col("event.location_id").alias("location_id"), F.greatest("hour", F.lit(first)).alias("begin"), F.coalesce("next_hour", F.lit(last)).alias("end"))
            .where(F.col("begin") < F.col("end")))
    changes = idle.select("location_id", F.explode(F.array(*[F.struct(F.col(at).alias("hour"), F.lit(change).alias("change"))
                                                            for at, change in (("begin", 1), ("end", -1))])).alias("c"))
    changes = changes.groupBy("location_id", hour_at("c.hour").alias("hour_ts")).agg(F.sum("c.change").alias("change"))
    so_far = Window.partitionBy("location_id").orderBy("hour_ts").rowsBetween(Window.unboundedPreceding, 0)
    return (trailing_forecast(demand, start).join(changes, ["location_id", "hour_ts"], "left")
            .select("location_id", "hour_ts", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("idle_vehicles"),
                    F.col("forecast").alias("forecast_pickups"))
            .withColumn("surplus", F.col("idle_vehicles") - F.col("forecast_pickups")))


# Cross-check SQL (DuckDB dialect) over views vehicle_events, taxi_zones and clean_trips.
IDLE_SUPPLY_VS_DEMAND_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM vehicle_events),
i AS (SELECT location_id, lower(trim(state)) AS state, event_ts AS a,
             lead(event_ts) OVER (PARTITION BY vehicle_id ORDER BY event_ts, event_id) AS b FROM e),
h AS (SELECT location_id, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS hour_ts, a, b
      FROM i WHERE state = 'idle' AND location_id IS NOT NULL AND b > a),
s AS (SELECT location_id, hour_ts, sum(epoch_us(least(b, hour_ts + INTERVAL 1 HOUR)) - epoch_us(greatest(a, hour_ts))) / 3.6e9 AS idle_hours
      FROM h GROUP BY ALL HAVING idle_hours > 0),
p AS (SELECT pu_location_id AS location_id, date_trunc('hour', pickup_ts) AS hour_ts, count(*) AS n FROM clean_trips GROUP BY ALL)
SELECT location_id, hour_ts, idle_hours, coalesce(p.n, 0) AS pickups, idle_hours / sum(idle_hours) OVER (PARTITION BY hour_ts) AS idle_share,
       coalesce(p.n, 0) / (SELECT sum(n) FROM p q WHERE q.hour_ts = s.hour_ts) AS pickup_share
FROM s LEFT JOIN p USING (location_id, hour_ts)
"""

NEXT_HOUR_SUPPLY_GAP_SQL = """
WITH h AS (SELECT t AS hour_ts FROM range(TIMESTAMP '2024-01-29', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR) r(t)),
k AS (SELECT vehicle_id, event_ts, event_id, location_id, lower(trim(state)) AS state, greatest(event_ts, ingest_ts) AS known FROM vehicle_events),
s AS (SELECT hour_ts, vehicle_id, max_by(CASE WHEN state = 'idle' THEN coalesce(location_id, -9) ELSE -9 END, (event_ts, event_id)) AS z
      FROM h JOIN k ON known <= hour_ts GROUP BY ALL),
i AS (SELECT z, hour_ts, count(*) AS n FROM s GROUP BY ALL),
p AS (SELECT pu_location_id AS z, date_trunc('hour', pickup_ts) AS hour_ts, count(*) AS n FROM clean_trips GROUP BY ALL),
f AS (SELECT p.z, p.hour_ts + w.k * INTERVAL 7 DAY AS hour_ts, sum(p.n) / 4.0 AS f FROM p, range(1, 5) w(k) GROUP BY ALL)
SELECT LocationID AS location_id, h.hour_ts, coalesce(i.n, 0) AS idle_vehicles, CAST(coalesce(f.f, 0) AS DOUBLE) AS forecast_pickups,
       coalesce(i.n, 0) - CAST(coalesce(f.f, 0) AS DOUBLE) AS surplus
FROM taxi_zones CROSS JOIN h LEFT JOIN i ON i.z = LocationID AND i.hour_ts = h.hour_ts LEFT JOIN f ON f.z = LocationID AND f.hour_ts = h.hour_ts
"""
