"""Streams give the batch answer, across several micro-batches and a restart."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.operators import fleet
from farebox.session import new_work_dir
from farebox.sources import tables
from farebox.streaming import sinks, vehicles


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _event_files(spark, data_root, root, parts):
    events = tables.read_vehicle_events(spark, tables.table_path(f"{data_root}/sf0.001", "vehicle_events"))
    ordered = events.withColumn("_n", F.ntile(parts).over(Window.orderBy("ingest_ts", "event_id")))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(f"{root}/in/part{i:02d}")
    return events


def test_idle_vehicles_equal_batch_answer_across_batches(spark, data_root):
    root = new_work_dir(spark, "test-idle")
    events = _event_files(spark, data_root, root, 4)
    pattern = f"{root}/in/part*"
    vehicles.run_vehicle_state_stream(spark, pattern, f"{root}/state", f"{root}/cp", max_files_per_trigger=1)
    got = vehicles.idle_vehicles(spark, f"{root}/state")
    want = fleet.vehicle_latest_state(events).filter("state = 'idle'").select(
        "vehicle_id", "location_id", "last_event_ts")
    assert _sorted(got) == _sorted(want)


def test_cancellation_stream_restart_neither_drops_nor_repeats(spark, data_root):
    root = new_work_dir(spark, "test-cancel")
    _event_files(spark, data_root, root, 4)
    pattern = f"{root}/in/part*"
    vehicles.run_cancellation_stream(spark, pattern, f"{root}/w", f"{root}/cp", max_files_per_trigger=2)
    before = _sorted(vehicles.cancellation_alerts(spark, f"{root}/w", min_events=1, threshold=0.0))
    vehicles.run_cancellation_stream(spark, pattern, f"{root}/w", f"{root}/cp", max_files_per_trigger=2)
    after = _sorted(vehicles.cancellation_alerts(spark, f"{root}/w", min_events=1, threshold=0.0))
    assert before == after and len(before) > 0


def test_cancellation_stream_equals_the_batch_alerts(spark, data_root):
    root = new_work_dir(spark, "test-cancel-batch")
    events = _event_files(spark, data_root, root, 3)
    vehicles.run_cancellation_stream(spark, f"{root}/in/part*", f"{root}/w", f"{root}/cp", max_files_per_trigger=1)
    got = vehicles.cancellation_alerts(spark, f"{root}/w", min_events=1, threshold=0.1)
    want = fleet.cancellation_alerts_batch(events, min_events=1, threshold=0.1)
    assert _sorted(got) == _sorted(want) and len(_sorted(want)) > 0


def test_each_alert_is_written_once_across_batches_and_a_restart(spark, data_root):
    root = new_work_dir(spark, "test-alerts-once")
    _event_files(spark, data_root, root, 4)
    for pattern in (f"{root}/in/part0[12]", f"{root}/in/part0*", f"{root}/in/part0*"):  # more files, then a restart without any
        vehicles.run_cancellation_stream(spark, pattern, f"{root}/w", f"{root}/cp", max_files_per_trigger=1, min_events=1, threshold=0.1)
    emitted = vehicles.emitted_alerts(spark, f"{root}/w")
    keys = [tuple(r) for r in emitted.select("location_id", "window_start").collect()]
    passing = vehicles.cancellation_alerts(spark, f"{root}/w", min_events=1, threshold=0.1).select("location_id", "window_start")
    assert len(keys) == len(set(keys)) and set(keys) >= {tuple(r) for r in passing.collect()}
    assert emitted.select("batch_id").distinct().count() > 1


def test_live_table_reads_the_last_snapshot_and_what_follows(spark):
    path, schema = f"{new_work_dir(spark, 'test-snapshot')}/log", "k int, v string"
    for batch_id, rows in enumerate([[(1, "a"), (2, "a")], [(1, "b")], [(3, "c")]]):
        sinks.write_batch(spark.createDataFrame(rows, schema), path, batch_id)
        if batch_id == 1:
            sinks.write_snapshot(spark, path, schema, ["k"], batch_id)
            sinks.write_snapshot(spark, path, schema, ["k"], batch_id)  # a replayed batch
    live = sinks.live_table(spark, path, schema, ["k"])
    assert _sorted(live) == [(1, "b"), (2, "a"), (3, "c")]
