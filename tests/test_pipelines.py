"""Publishing, landing and incremental loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox import jobs
from farebox.plans import incremental, publish, silver
from farebox.session import new_work_dir
from farebox.sources import tables


def _raw(spark, data_root):
    return tables.read_trips(spark, tables.table_path(f"{data_root}/sf0.001", "trip_records"))


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_silver_build_is_repeatable_and_published_after_checks(spark, data_root):
    raw, root = _raw(spark, data_root), new_work_dir(spark, "test-silver")
    first = silver.silver_build(raw, root, dt.date(2024, 4, 10))
    second = silver.silver_build(raw, root, dt.date(2024, 4, 10))
    assert publish.published_paths(spark, root) == second
    assert _sorted(silver.read_clean(spark, first["silver_trip"])) == _sorted(
        silver.read_clean(spark, second["silver_trip"]))


def test_dq_history_replaces_only_the_rerun_date(spark, data_root):
    out = jobs.dq_history_append(spark, f"{data_root}/sf0.001")
    runs = {r.run_date: r.n for r in out.groupBy("run_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(runs) == {dt.date(2024, 3, 4), dt.date(2024, 4, 10)}
    dup = out.groupBy("run_date", "partition_month", "flag").count().filter("count > 1").count()
    assert dup == 0


def test_full_refresh_counts_match_the_built_tables(spark, data_root):
    counts = {r.table_name: r.row_count for r in jobs.full_refresh(spark, f"{data_root}/sf0.001").collect()}
    clean = jobs.clean_trips(spark, f"{data_root}/sf0.001").count()
    assert counts["silver_trip"] == clean == counts["fact_trip"]
    assert counts["dim_date"] == 367 and counts["dim_vendor"] == 4 and counts["dim_payment"] == 7
