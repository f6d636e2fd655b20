"""Streaming Silver: apply the Silver rules to trip files as they land.

The stream's source is the landing manifest, to which a landing run adds its files only
after their rows are committed to the landing table. A micro-batch takes the files of one
or more such runs and reads their rows from the landing table. No watermark is used:
pickups can be years old and must be kept.

A trip keeps the row from the first file where it arrived clean, files being ordered by
landing time and name; within a batch the ranking sees to that, and trips that earlier
batches hold are skipped. The clean table is partitioned by pickup date and batch id, so
only the dates of a batch are read for this. Quarantined rows accumulate. Both sinks are
keyed by batch id, so a replayed batch rewrites its own output, and the checkpoint
records which manifest files are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import cleanse
from farebox.plans.landing import read_landing
from farebox.plans.publish import path_exists
from farebox.sources.tables import INGEST_LOG_SCHEMA
from farebox.streaming.sinks import write_batch


def _clean_log(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.schema(cleanse.CLEAN_SCHEMA + ", batch_id long").parquet(path) if path_exists(spark, path) else None


def silver_batch(files: DataFrame, landing_path: str, clean_path: str, quarantine_path: str, batch_id: int) -> None:
    """Apply the Silver rules to the landed ``files`` (source_file) and write what is new."""
    spark = files.sparkSession
    raw = read_landing(spark, landing_path).join(files, "source_file", "left_semi")
    flagged = cleanse.flagged_trips(cleanse.typed_trips(raw, ("landed_at", "source_file")))
    first = [F.col("landed_at").asc_nulls_last(), F.col("source_file").asc_nulls_last(), *cleanse.survivor_order()]
    clean = cleanse.collapse_duplicates(flagged.where("disposition = 'clean'"), "trip_id", first, "partition_date").select(*cleanse.CLEAN_COLUMNS)
    earlier = _clean_log(spark, clean_path)
    if earlier is not None:
        # trip_id fixes the pickup date, so only the batch's own dates can hold it;
        # the semi-join prunes the clean table to those date partitions.
        seen = (earlier.filter(F.col("batch_id") < batch_id)
                .join(clean.select("partition_date").distinct(), "partition_date", "left_semi")
                .select("partition_date", "trip_id"))
        clean = clean.join(seen, ["partition_date", "trip_id"], "left_anti")
    write_batch(clean, clean_path, batch_id, ("partition_date",))
    write_batch(cleanse.quarantine_trips(flagged), quarantine_path, batch_id)


def run_silver_stream(spark: SparkSession, manifest_path: str, landing_path: str, out_root: str,
                      checkpoint: str, every: str | None = None):
    """Process every landed file not yet processed, one landing run per micro-batch, then stop; with
    ``every``, keep running on that interval and return the query handle."""
    clean_path, quarantine_path = f"{out_root}/silver_trip", f"{out_root}/silver_trip_quarantine"
    manifest = (spark.readStream.schema(INGEST_LOG_SCHEMA).option("maxFilesPerTrigger", 1)
                .parquet(manifest_path))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        silver_batch(batch.filter(F.col("status") == "done").select("source_file").distinct(), landing_path, clean_path, quarantine_path, batch_id)

    writer = manifest.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def streamed_clean(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(cleanse.CLEAN_SCHEMA).parquet(f"{out_root}/silver_trip").select(*cleanse.CLEAN_COLUMNS)


def streamed_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(cleanse.QUARANTINE_SCHEMA).parquet(f"{out_root}/silver_trip_quarantine").select(*cleanse.QUARANTINE_COLUMNS)
