"""Vehicle measures from trips and from the vehicle event feed.

Per-vehicle work is grouped by (vehicle, day) or by vehicle, which physically
bounds a group's size; event-feed aggregates use max_by / counts with a
map-side partial step, so neither arrival order nor repeated deliveries change
the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIP_STATES = ("on_trip", "cancelled")


def _seconds(start: Column, end: Column) -> Column:
    """Wall-clock seconds from start to end (timestamps without zone)."""
    gap = end - start  # an interval of wall-clock time, whatever the session's time zone
    return (F.extract(F.lit("DAY"), gap) * 86400 + F.extract(F.lit("HOUR"), gap) * 3600
            + F.extract(F.lit("MINUTE"), gap) * 60 + F.extract(F.lit("SECOND"), gap)).cast("double")


def vehicle_days(clean_with_vehicle: DataFrame) -> DataFrame:
    return clean_with_vehicle.filter(F.col("vehicle_id").isNotNull())


def revenue_per_vehicle_hour(clean_with_vehicle: DataFrame) -> DataFrame:
    trips = vehicle_days(clean_with_vehicle)
    out = trips.groupBy("vehicle_id", F.col("partition_date").alias("service_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(T.DecimalType(20, 2)).alias("revenue"),
        _seconds(F.min("pickup_ts"), F.max("dropoff_ts")).alias("_span_s"))
    span = F.col("_span_s") / 3600.0
    return out.select("vehicle_id", "service_date", "trips", "revenue", span.alias("span_hours"),
                      F.when(span > 0, F.col("revenue").cast("double") / span).alias("revenue_per_hour"))


def idle_time_pct(clean_with_vehicle: DataFrame) -> DataFrame:
    """Share of each vehicle-day's working span not covered by any trip.

    Busy time is the union of the [pickup, drop-off) intervals: walking the
    trips in pickup order, each adds only the part beyond the latest drop-off
    seen so far.
    """
    trips = vehicle_days(clean_with_vehicle).select(
        "vehicle_id", F.col("partition_date").alias("service_date"), "pickup_ts", "dropoff_ts")
    w = (Window.partitionBy("vehicle_id", "service_date").orderBy("pickup_ts", "dropoff_ts")
         .rowsBetween(Window.unboundedPreceding, -1))
    prev_end = F.max("dropoff_ts").over(w)
    start = F.when(prev_end.isNull(), F.col("pickup_ts")).otherwise(F.greatest("pickup_ts", prev_end))
    added = F.greatest(_seconds(start, F.col("dropoff_ts")), F.lit(0.0))
    steps = trips.withColumn("_added", added)
    out = steps.groupBy("vehicle_id", "service_date").agg(
        (_seconds(F.min("pickup_ts"), F.max("dropoff_ts")) / 3600.0).alias("span_hours"),
        (F.sum("_added") / 3600.0).alias("busy_hours"))
    return out.withColumn("idle_pct", F.when(
        F.col("span_hours") > 0,
        100.0 * (F.col("span_hours") - F.col("busy_hours")) / F.col("span_hours")))


def normalised_state(c: Column) -> Column:
    return F.lower(F.trim(c))


def vehicle_latest_state(events: DataFrame) -> DataFrame:
    """Each vehicle's event with the latest event_ts (ties: larger event_id).

    Repeated deliveries are exact copies, so they cannot change the arg-max and
    need no separate de-duplication pass.
    """
    latest = events.groupBy("vehicle_id").agg(F.max_by(
        F.struct(normalised_state(F.col("state")).alias("state"), "location_id",
                 F.col("event_ts").alias("last_event_ts")),
        F.struct("event_ts", "event_id")).alias("e"))
    return latest.select("vehicle_id", "e.state", "e.location_id", "e.last_event_ts")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; rows equal in event_id are copies."""
    return events.dropDuplicates(["event_id"])


def cancellation_rate(events: DataFrame) -> DataFrame:
    ev = distinct_events(events.filter(F.col("location_id").isNotNull()))
    s = normalised_state(F.col("state"))
    out = ev.groupBy("location_id").agg(
        F.count_if(s.isin(*TRIP_STATES)).alias("trip_events"),
        F.count_if(s == "cancelled").alias("cancellations"))
    return out.withColumn("rate", F.when(F.col("trip_events") > 0,
                                         F.col("cancellations") / F.col("trip_events")))


def cancellation_alerts_batch(events: DataFrame, min_events: int = 5, threshold: float = 0.2,
                              max_lateness_hours: int = 24) -> DataFrame:
    """Hourly zone windows whose cancellation rate passes ``threshold``, over the whole feed.

    The batch counterpart of the streaming alerts, for reconciling a stream run
    with a rebuild: one event per event_id, events later than the lateness
    cut-off and events without a zone dropped, states trimmed and lower-cased,
    windows on whole wall-clock hours of event_ts.
    """
    from farebox.functions import hour_start
    kept = distinct_events(events.filter(F.col("location_id").isNotNull()).filter(
        1_000_000 * _seconds(F.col("event_ts"), F.col("ingest_ts"))
        <= F.lit(max_lateness_hours * 3_600_000_000)))
    s = normalised_state(F.col("state"))
    counts = kept.groupBy("location_id", hour_start(F.col("event_ts")).alias("window_start")).agg(
        F.count_if(s.isin(*TRIP_STATES)).alias("trip_events"),
        F.count_if(s == "cancelled").alias("cancellations"))
    rated = counts.select(
        "location_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "trip_events", "cancellations", (F.col("cancellations") / F.col("trip_events")).alias("cancel_rate"))
    return rated.filter((F.col("trip_events") >= min_events) & (F.col("cancel_rate") >= threshold))


# Cross-check SQL (DuckDB dialect) over the input views.
def _clean_vehicle_sql() -> str:
    from farebox.operators.cleanse import clean_trips_sql
    return clean_trips_sql(("vehicle_id",))


REVENUE_PER_VEHICLE_HOUR_SQL = f"""
WITH g AS (SELECT vehicle_id, partition_date AS service_date, count(*) AS trips,
                  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue,
                  epoch_us(max(dropoff_ts)) - epoch_us(min(pickup_ts)) AS span_us
           FROM ({_clean_vehicle_sql()}) WHERE vehicle_id IS NOT NULL GROUP BY ALL)
SELECT vehicle_id, service_date, trips, revenue, span_us / 3.6e9 AS span_hours,
       CASE WHEN span_us > 0 THEN CAST(revenue AS DOUBLE) / (span_us / 3.6e9) END AS revenue_per_hour
FROM g
"""

IDLE_TIME_PCT_SQL = f"""
WITH t AS (SELECT vehicle_id, partition_date AS service_date, pickup_ts, dropoff_ts
           FROM ({_clean_vehicle_sql()}) WHERE vehicle_id IS NOT NULL),
s AS (SELECT *, max(dropoff_ts) OVER (PARTITION BY vehicle_id, service_date ORDER BY pickup_ts, dropoff_ts
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM t),
a AS (SELECT vehicle_id, service_date, pickup_ts, dropoff_ts,
             greatest(epoch_us(dropoff_ts) - epoch_us(CASE WHEN prev_end IS NULL THEN pickup_ts
                                                      ELSE greatest(pickup_ts, prev_end) END), 0) AS added_us
      FROM s),
g AS (SELECT vehicle_id, service_date, (epoch_us(max(dropoff_ts)) - epoch_us(min(pickup_ts))) / 3.6e9 AS span_hours,
             sum(added_us) / 3.6e9 AS busy_hours FROM a GROUP BY ALL)
SELECT vehicle_id, service_date, span_hours, busy_hours,
       CASE WHEN span_hours > 0 THEN 100.0 * (span_hours - busy_hours) / span_hours END AS idle_pct
FROM g
"""

VEHICLE_LATEST_STATE_SQL = """
SELECT vehicle_id, lower(trim(state)) AS state, location_id, event_ts AS last_event_ts
FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_ts DESC, event_id DESC) AS rn
      FROM vehicle_events)
WHERE rn = 1
"""

CANCELLATION_RATE_SQL = """
WITH e AS (SELECT DISTINCT event_id, location_id, lower(trim(state)) AS state FROM vehicle_events
           WHERE location_id IS NOT NULL)
SELECT location_id, count(*) FILTER (WHERE state IN ('on_trip', 'cancelled')) AS trip_events,
       count(*) FILTER (WHERE state = 'cancelled') AS cancellations,
       CASE WHEN count(*) FILTER (WHERE state IN ('on_trip', 'cancelled')) > 0
            THEN count(*) FILTER (WHERE state = 'cancelled')
                 / count(*) FILTER (WHERE state IN ('on_trip', 'cancelled')) END AS rate
FROM e GROUP BY location_id
"""

STREAM_IDLE_VEHICLES_SQL = f"""
SELECT vehicle_id, location_id, last_event_ts FROM ({VEHICLE_LATEST_STATE_SQL}) WHERE state = 'idle'
"""

CANCELLATION_ALERTS_BATCH_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_ts, location_id, lower(trim(state)) AS state FROM vehicle_events
           WHERE location_id IS NOT NULL AND ingest_ts - event_ts <= INTERVAL 1 DAY),
g AS (SELECT location_id, date_trunc('hour', event_ts) AS window_start,
             count(*) FILTER (WHERE state IN ('on_trip', 'cancelled')) AS trip_events,
             count(*) FILTER (WHERE state = 'cancelled') AS cancellations FROM e GROUP BY ALL)
SELECT location_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, trip_events, cancellations,
       cancellations / trip_events AS cancel_rate
FROM g WHERE trip_events >= 5 AND cancellations / trip_events >= 0.2
"""

STREAM_CANCELLATION_ALERTS_SQL = CANCELLATION_ALERTS_BATCH_SQL
