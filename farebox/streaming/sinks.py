"""Idempotent micro-batch sinks.

Each micro-batch's output is written to its own ``batch_id`` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces
what it wrote before instead of adding to it. The live view of a keyed state
table is the row from the latest batch per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.publish import path_exists


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows; a replay of the batch replaces exactly these partitions."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema + ", batch_id long").parquet(path)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row written by the latest batch for each key."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, "_v.*")


# Batches after which the live table is written as a whole.
SNAPSHOT_EVERY = 20


SNAPSHOT_RECORD = "through long, path string"


def _snapshots(spark: SparkSession, path: str) -> DataFrame | None:
    records = f"{path}_snapshots/records"
    return spark.read.schema(SNAPSHOT_RECORD).parquet(records) if path_exists(spark, records) else None


def live_table(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """Latest row of each key: the last snapshot and the batches since, however old the stream is."""
    log, records = read_log(spark, path, schema), _snapshots(spark, path)
    if records is not None:
        last = records.orderBy(F.desc("through")).first()
        snapshot = spark.read.schema(schema).parquet(last.path).withColumn("batch_id", F.lit(last.through).cast("long"))
        log = log.where(F.col("batch_id") > last.through).unionByName(snapshot)
    return latest_per_key(log, keys)


def write_snapshot(spark: SparkSession, path: str, schema: str, keys: list[str], batch_id: int) -> None:
    """Write the live table after ``batch_id``; readers use it once its record is there."""
    records = _snapshots(spark, path)
    if records is not None and not records.where(F.col("through") >= batch_id).isEmpty():
        return  # a replayed batch
    snapshot = f"{path}_snapshots/{uuid.uuid4().hex}"
    live_table(spark, path, schema, keys).write.parquet(snapshot)
    spark.createDataFrame([(batch_id, snapshot)], SNAPSHOT_RECORD).coalesce(1).write.mode("append").parquet(f"{path}_snapshots/records")
