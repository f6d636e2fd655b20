"""Reading under fixed schemas: drift, CSV lookup, snapshot edits."""


import pytest
from pyspark.sql import functions as F

from farebox.operators import frames, profile
from farebox.session import new_work_dir
from farebox.sources import tables
from tests.trip_rows import frame, trip


def test_newer_column_reads_null_in_older_files(spark):
    root = new_work_dir(spark, "test-drift")
    old = frame(spark, [trip(source_file="old.parquet", cbd_congestion_fee=None)]).drop("cbd_congestion_fee")
    new = frame(spark, [trip(source_file="new.parquet", cbd_congestion_fee=0.75)])
    old.write.parquet(f"{root}/files/a")
    new.write.parquet(f"{root}/files/b")
    raw = tables.read_trips(spark, f"{root}/files/*")
    report = {r.source_file: (r.row_count, r.cbd_filled_rows)
              for r in profile.evolving_file_report(raw).collect()}
    assert report == {"old.parquet": (1, 0), "new.parquet": (1, 1)}


def test_type_mismatch_fails_instead_of_nulling(spark):
    root = new_work_dir(spark, "test-mismatch")
    frame(spark, [trip()]).withColumn("VendorID", F.lit("one")).write.parquet(f"{root}/bad")
    with pytest.raises(Exception):
        tables.read_trips(spark, f"{root}/bad").collect()


def test_zone_csv_reads_under_fixed_schema(spark):
    root = new_work_dir(spark, "test-csv")
    # Made-up lookup rows, including a NULL zone and a trailing blank.
    spark.createDataFrame([(1, "Airfield", "Port Field", "Airports"), (264, "Unknown", None, "N/A"),
                           (7, "Eastmoor", "Yarrow ", "Outer Zone")], tables.ZONE_SCHEMA) \
        .coalesce(1).write.option("header", True).option("ignoreTrailingWhiteSpace", False).csv(f"{root}/zones")
    rows = sorted(tuple(r) for r in tables.read_zone_csv(spark, f"{root}/zones").collect())
    assert rows[1] == (7, "Eastmoor", "Yarrow ", "Outer Zone") and rows[2][2] is None


def test_update_where_and_append_make_a_new_snapshot(spark):
    dims = spark.createDataFrame([(1, "a", True), (2, "b", True)], "k int, v string, cur boolean")
    updated = frames.update_where(dims, F.col("k") == 1, {"cur": F.lit(False)})
    grown = frames.append_rows(updated, spark.createDataFrame([(3, "c", True)], dims.schema))
    assert sorted(tuple(r) for r in grown.collect()) == [(1, "a", False), (2, "b", True), (3, "c", True)]
    assert dims.filter("cur").count() == 2  # the input snapshot is unchanged
