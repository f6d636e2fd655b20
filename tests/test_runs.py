"""Runs that are stopped and started again."""

import datetime as dt

import pytest

from farebox import jobs
from farebox.sources import tables

DATE = dt.date(2024, 4, 10)


class Stopped(Exception):
    pass


def _inputs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    return (tables.read_trips(spark, tables.table_path(folder, "trip_records")), tables.read_zone_lookup(spark, tables.table_path(folder, "taxi_zones")),
            tables.read_zone_updates(spark, tables.table_path(folder, "zone_updates")))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_registered_daily_refresh_equals_the_fact_but_for_its_numbers(spark, data_root):
    folder = f"{data_root}/sf0.001"
    columns = ["trip_id", "date_sk", "pickup_zone_sk", "dropoff_zone_sk", "vendor_sk", "payment_sk", "total_amount"]
    assert _rows(jobs.daily_refresh(spark, folder).select(columns)) == _rows(jobs.fact_trip(spark, folder, numbered=False).select(columns))


def test_nullability_comes_from_the_files(spark, data_root):
    found = {r.column_name: r.nullable for r in jobs.profile_schema(spark, f"{data_root}/sf0.001").collect()}
    import pyarrow.parquet as pq
    assert found == {f.name: f.nullable for f in pq.read_schema(f"{data_root}/sf0.001/trip_records.parquet")}
