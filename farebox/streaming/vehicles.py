"""Streaming monitors over the vehicle event feed.

Idle vehicles: a running arg-max per vehicle of (event_ts, event_id), kept in
the state store in update mode. Arrival order and repeated deliveries cannot
change an arg-max, so no watermark is needed and the state holds one row per
vehicle.

Cancellation alerts: repeated deliveries are dropped with watermark-bounded
de-duplication, and hourly tumbling windows are counted per zone. The
watermark trails the newest event time by the lateness cut-off plus a margin,
so an event accepted by the cut-off is never dropped as late, and window state
older than that is evicted.

Both write every updated state row to a batch-keyed log; the live table is the latest
row per key, kept cheap to read by a snapshot every few batches. A window that passes
the threshold for the first time is written to the list of alerts, once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import as_utc_instant, from_utc_instant
from farebox.operators.fleet import normalised_state
from farebox.plans.publish import path_exists
from farebox.sources.tables import VEHICLE_EVENTS_SCHEMA
from farebox.streaming.sinks import SNAPSHOT_EVERY, live_table, read_log, write_batch, write_snapshot

STATE_SCHEMA = "vehicle_id bigint, state string, location_id int, last_event_ts timestamp_ntz"
WINDOW_SCHEMA = ("location_id int, window_start timestamp_ntz, window_end timestamp_ntz, "
                 "trip_events bigint, cancellations bigint")
WINDOW_KEYS = ["location_id", "window_start"]


def event_stream(spark: SparkSession, pattern: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(VEHICLE_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _run(df: DataFrame, schema: str, keys: list[str], sink_path: str, checkpoint: str, every: str | None = None,
         then: Callable[[SparkSession, int], None] | None = None):
    """Run until the available input is processed, or, with ``every``, keep running on that interval
    and return the query handle. ``then`` follows each batch's write."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, sink_path, batch_id)
        if then:
            then(batch.sparkSession, batch_id)
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            write_snapshot(batch.sparkSession, sink_path, schema, keys, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_vehicle_state_stream(spark: SparkSession, pattern: str, sink_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, every: str | None = None):
    events = event_stream(spark, pattern, max_files_per_trigger)
    latest = events.groupBy("vehicle_id").agg(F.max_by(
        F.struct(normalised_state(F.col("state")).alias("state"), "location_id",
                 F.col("event_ts").alias("last_event_ts")),
        F.struct("event_ts", "event_id")).alias("e")).select(
        "vehicle_id", "e.state", "e.location_id", "e.last_event_ts")
    return _run(latest, STATE_SCHEMA, ["vehicle_id"], sink_path, checkpoint, every)


def idle_vehicles(spark: SparkSession, sink_path: str) -> DataFrame:
    live = live_table(spark, sink_path, STATE_SCHEMA, ["vehicle_id"])
    return live.filter(F.col("state") == "idle").select("vehicle_id", "location_id", "last_event_ts")


def run_cancellation_stream(spark: SparkSession, pattern: str, sink_path: str, checkpoint: str,
                            window: str = "1 hour", max_lateness: str = "1 day", margin: str = "1 hour",
                            max_files_per_trigger: int | None = None, every: str | None = None,
                            min_events: int = 5, threshold: float = 0.2):
    """Count trip events per zone and hour, and write an alert when a zone's hour first passes ``threshold``."""
    events = event_stream(spark, pattern, max_files_per_trigger)
    lateness = F.expr(f"INTERVAL {max_lateness}")
    kept = (events.filter(F.col("location_id").isNotNull())
            .filter((F.col("ingest_ts") - F.col("event_ts")) <= lateness)
            # Event-time watermarks need zoned timestamps: read the wall clock as UTC.
            .withColumn("event_time", as_utc_instant("event_ts"))
            .withColumn("state", normalised_state(F.col("state"))))
    delay = f"{_hours(max_lateness) + _hours(margin)} hours"
    deduped = kept.withWatermark("event_time", delay).dropDuplicates(["event_id", "event_time"])
    counts = deduped.groupBy("location_id", F.window("event_time", window).alias("w")).agg(
        F.count_if(F.col("state").isin("on_trip", "cancelled")).alias("trip_events"),
        F.count_if(F.col("state") == "cancelled").alias("cancellations"))
    out = counts.select("location_id",
                        from_utc_instant("w.start").alias("window_start"),
                        from_utc_instant("w.end").alias("window_end"),
                        "trip_events", "cancellations")
    
    def alert(session: SparkSession, batch_id: int) -> None:
        new = _passing(read_log(session, sink_path, WINDOW_SCHEMA).where(F.col("batch_id") == batch_id), min_events, threshold)
        if path_exists(session, alerts_path(sink_path)):
            earlier = emitted_alerts(session, sink_path).where(F.col("batch_id") < batch_id)
            new = new.join(earlier, WINDOW_KEYS, "left_anti")
        write_batch(new, alerts_path(sink_path), batch_id)

    return _run(out, WINDOW_SCHEMA, WINDOW_KEYS, sink_path, checkpoint, every, alert)


def _hours(interval: str) -> int:
    n, unit = interval.split()
    return int(n) * {"hour": 1, "hours": 1, "day": 24, "days": 24}[unit]


def _passing(windows: DataFrame, min_events: int, threshold: float) -> DataFrame:
    rated = windows.withColumn("cancel_rate", F.try_divide("cancellations", "trip_events"))
    return rated.filter((F.col("trip_events") >= min_events) & (F.col("cancel_rate") >= threshold)).select(
        "location_id", "window_start", "window_end", "trip_events", "cancellations", "cancel_rate")


def alerts_path(sink_path: str) -> str:
    return f"{sink_path}_alerts"


def emitted_alerts(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every alert as it was first raised, with the batch that raised it; a zone's hour is there at most once."""
    return read_log(spark, alerts_path(sink_path), WINDOW_SCHEMA + ", cancel_rate double")


def cancellation_alerts(spark: SparkSession, sink_path: str, min_events: int = 5,
                        threshold: float = 0.2) -> DataFrame:
    """Zones and hours that pass the threshold by all events so far."""
    return _passing(live_table(spark, sink_path, WINDOW_SCHEMA, WINDOW_KEYS), min_events, threshold)
