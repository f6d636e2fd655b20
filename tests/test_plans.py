"""Physical plans: no Python in the hot path, pruned scans, broadcast lookups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox import jobs
from farebox.operators import demand, star
from farebox.plans import daily


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_trips", "dq_results", "fact_trip", "profile_findings",
                                  "trips_with_weather", "idle_time_pct", "vehicle_latest_state",
                                  "zone_hourly_demand", "borough_filtered_trips"])
def test_no_python_evaluation(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(jobs.clean_trips(spark, f"{data_root}/sf0.001"))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(read)
    for unused in ("tip_amount", "tolls_amount", "mta_tax", "cbd_congestion_fee"):
        assert unused not in text


def test_zone_lookups_are_broadcast_hash_joins(spark, data_root):
    plan = plan_of(jobs.zone_asof_lookup(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def below_the_last_exchange(plan: str, partitioning: str) -> str:
    return plan[plan.rindex(f"Exchange hashpartitioning({partitioning}"):]


def test_trips_are_not_sorted_before_they_are_shuffled(spark, data_root):
    scan_side = below_the_last_exchange(plan_of(jobs.clean_trips(spark, f"{data_root}/sf0.001")), "trip_id")
    assert "Sort" not in scan_side and "WindowGroupLimit" not in scan_side


@pytest.mark.parametrize("name, partitioning", [("key_collisions", "key_name"), ("refund_pairs", "dealt")])
def test_almost_unique_keys_are_not_counted_before_they_are_shuffled(spark, data_root, name, partitioning):
    assert "HashAggregate" not in below_the_last_exchange(plan_of(getattr(jobs, name)(spark, f"{data_root}/sf0.001")), partitioning)


def test_only_what_the_fact_keeps_is_put_in_order(spark, data_root, monkeypatch):
    seen = []
    monkeypatch.setattr(star, "sequence_numbers", lambda df, order: seen.append(df.columns) or df.withColumn("trip_sk", F.lit(1)))
    jobs.fact_trip(spark, f"{data_root}/sf0.001")
    assert {*seen[0], "trip_sk"} == {*star.FACT_COLUMNS, "pickup_ts"}


def test_unseen_trips_are_found_from_flagged_rows(spark, data_root):
    flagged, clean, _ = jobs._silver(spark, f"{data_root}/sf0.001")
    assert daily._unseen(flagged, spark.createDataFrame([], daily.FACT_SCHEMA)).count() == clean.count()


def test_the_forecast_reads_the_trips_once(spark, data_root):
    rows = jobs.zone_hourly_demand(spark, f"{data_root}/sf0.001")
    assert "FileScan" in plan_of(rows) and "FileScan" not in plan_of(demand.demand_forecast_model(rows))
