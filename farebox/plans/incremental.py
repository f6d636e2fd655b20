"""Incremental maintenance of Silver tables: trip upserts and telemetry history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.cleanse import CLEAN_COLUMNS
from farebox.plans.publish import path_exists
from farebox.session import checkpoint_root

DQ_SCHEMA = "run_date date, partition_month date, flag string, row_count bigint"


def upsert_trips(spark: SparkSession, target_path: str, batch: DataFrame) -> DataFrame:
    """Add the batch's clean trips whose trip_id the target lacks; returns the target.

    trip_id includes the pickup time, so a trip can only already exist in its
    own pickup-date partition: the anti-join reads just the partitions the
    batch touches (pruned at runtime from the batch's dates), and the new rows
    are appended into those partitions. Existing rows are never rewritten, and
    applying the same batch again adds nothing. A first batch is written in the
    layout it has; ``cleanse.clean_trips`` can give it by date.
    """
    batch = batch.select(*CLEAN_COLUMNS)
    if path_exists(spark, target_path):
        checkpoint_root(spark)
        # The batch is read for its dates and for its rows.
        batch = batch.checkpoint()
        target = spark.read.schema(batch.schema).parquet(target_path)
        touched = batch.select("partition_date").distinct()
        existing = target.join(touched, "partition_date", "left_semi").select(
            "partition_date", "trip_id")
        new_rows = batch.join(existing, ["partition_date", "trip_id"], "left_anti").hint("rebalance", "partition_date")
    else:
        new_rows = batch
    new_rows.write.mode("append").option("compression", "zstd").partitionBy("partition_date").parquet(target_path)
    return spark.read.schema(batch.schema).parquet(target_path).select(*CLEAN_COLUMNS)


def dq_history_append(spark: SparkSession, history_path: str, run: DataFrame) -> DataFrame:
    """Keep every run's telemetry; a repeated run_date replaces only its own partition."""
    (run.select("run_date", "partition_month", "flag", "row_count")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(history_path))
    return spark.read.schema(DQ_SCHEMA).parquet(history_path).select(
        "run_date", "partition_month", "flag", "row_count")
