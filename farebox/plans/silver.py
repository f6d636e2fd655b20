"""Silver build: raw trips to the clean table, the quarantine table and telemetry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.operators import checks, cleanse, telemetry
from farebox.plans.publish import commit, new_run_id, stage_table

SILVER_TABLES = ("silver_trip", "silver_trip_quarantine", "dq_results")


def stage_silver(raw: DataFrame, root: str, run_id: str, run_date: dt.date) -> tuple[dict, DataFrame]:
    """Write the three Silver tables for this run and check them.

    Raw rows are typed and flagged in one pass into a staging table (never
    published); the clean and quarantine tables and the checks all read that
    table, so the key hashing and decimal casts run once per row. The clean
    table is partitioned by pickup date. The shuffle that collapses repeats deals
    each date over a few tasks, so the table is written without another. Raises ``CheckFailed`` if an invariant does
    not hold; returns the staged paths and the check rows.
    """
    spark = raw.sparkSession
    flagged_path = stage_table(cleanse.flagged_trips(cleanse.typed_trips(raw)), root, "_silver_flagged", run_id)
    flagged = spark.read.parquet(flagged_path)
    clean, quarantine = cleanse.clean_trips(flagged, by_date=True), cleanse.quarantine_trips(flagged)
    paths = {
        "silver_trip": stage_table(clean, root, "silver_trip", run_id, ("partition_date",)),
        "silver_trip_quarantine": stage_table(quarantine, root, "silver_trip_quarantine", run_id),
    }
    staged_clean = read_clean(spark, paths["silver_trip"])
    staged_quarantine = spark.read.parquet(paths["silver_trip_quarantine"])
    paths["dq_results"] = stage_table(telemetry.dq_results(staged_clean, run_date), root, "dq_results", run_id)
    results = checks.silver_checks(raw, flagged, staged_clean, staged_quarantine)
    checks.run_checks(results)
    return paths, results


def silver_build(raw: DataFrame, root: str, run_date: dt.date, run_id: str | None = None) -> dict[str, str]:
    """Stage, check and publish the Silver tables; returns the published paths."""
    run_id = run_id or new_run_id()
    paths, _ = stage_silver(raw, root, run_id, run_date)
    commit(raw.sparkSession, root, run_id, paths)
    return paths


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(cleanse.CLEAN_SCHEMA).parquet(path).select(*cleanse.CLEAN_COLUMNS)
