"""The daily run: newly landed trips join the stored star schema, which is not rebuilt."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators import checks, cleanse, dimensions, star, telemetry
from farebox.plans.landing import high_water_mark, rows_after
from farebox.plans.publish import commit, new_run_id, path_exists, published_parts, stage_table
from farebox.sources.tables import LOAD_CONTROL_SCHEMA

SOURCE = "trip_records"
FACT_SCHEMA = ("trip_sk bigint, trip_id string, date_sk int, pickup_zone_sk bigint, dropoff_zone_sk bigint, vendor_sk int, payment_sk int, "
               "passenger_count int, trip_distance decimal(10,2), trip_duration_min bigint, fare_amount decimal(10,2), total_amount decimal(10,2), "
               "congestion_surcharge decimal(10,2), airport_fee decimal(10,2), is_billable boolean, is_null_block boolean, is_zero_distance boolean, "
               "is_negative_amount boolean, is_unknown_vendor boolean, dq_flag_count bigint")


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The published fact, all its parts together."""
    parts = published_parts(spark, root).get("fact_trip", [])
    return spark.read.schema(FACT_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], FACT_SCHEMA)


def _unseen(flagged: DataFrame, fact: DataFrame) -> DataFrame:
    """Clean trips that the fact lacks. A trip's id fixes its date, so only the dates of clean rows are read (at most a calendar's)."""
    day = star.date_key(F.col("partition_date"))
    dates = [r.d for r in flagged.where("disposition = 'clean'").select(day.alias("d")).distinct().collect()]
    return cleanse.clean_trips(flagged).join(fact.where(F.col("date_sk").isin(dates)).select("trip_id"), "trip_id", "left_anti")


def daily_refresh(raw: DataFrame, control_path: str, zones: DataFrame, updates: DataFrame, root: str, run_date: dt.date) -> DataFrame:
    """Take in the trips that landed after the stored mark; returns the whole fact.

    Unseen trips become new parts of the fact, numbered on from its highest key; stored
    rows are not touched. Quarantined rows and flag counts of the batch are added beside
    those of earlier ones. All new parts become visible in one commit, once the checks
    have passed, and only then does the mark move. A run that stopped in between is
    simply run again: its trips are known by then, and its other parts are replaced.
    """
    spark = raw.sparkSession
    mark = high_water_mark(spark.read.schema(LOAD_CONTROL_SCHEMA).parquet(control_path), SOURCE) if path_exists(spark, control_path) else None
    batch, run_id = rows_after(raw, mark), new_run_id()
    latest = batch.agg(F.max("landed_at")).first()[0]
    if latest is None:
        return read_fact(spark, root)
    tag = f"after={mark:%Y%m%dT%H%M%S.%f}" if mark else "after=start"
    stage = lambda df, name: stage_table(df, f"{root}/parts", f"{name}/{tag}", run_id)

    flagged = spark.read.parquet(stage(cleanse.flagged_trips(cleanse.typed_trips(batch)), "_flagged"))
    stored = read_fact(spark, root)
    clean = spark.read.schema(cleanse.CLEAN_SCHEMA).parquet(stage(_unseen(flagged, stored), "silver_trip"))
    dim_zone = spark.read.parquet(stage(dimensions.zone_history_merge(dimensions.dim_zone_initial(zones), updates)[0].coalesce(1), "dim_zone"))
    dim_vendor, dim_payment = dimensions.dim_vendor(spark), dimensions.dim_payment(spark)
    top = stored.agg(F.coalesce(F.max("trip_sk"), F.lit(0))).first()[0]
    fact = star.fact_trip(clean, dim_zone, dim_vendor, dim_payment).withColumn("trip_sk", F.col("trip_sk") + top)
    new = {"fact_trip": stage(fact, "fact_trip"), "silver_trip_quarantine": stage(cleanse.quarantine_trips(flagged), "silver_trip_quarantine"),
           "dq_results": stage(telemetry.dq_results(clean, run_date), "dq_results")}
    added = spark.read.schema(FACT_SCHEMA).parquet(new["fact_trip"])
    keys = star.fact_dimension_keys(dimensions.dim_date(spark), dim_vendor, dim_payment, dim_zone)
    checks.run_checks(checks.gold_checks(clean, added, keys, dim_zone))

    before = published_parts(spark, root)
    parts = {name: [p for p in before.get(name, []) if name == "fact_trip" or f"/{tag}/" not in p] + [path] for name, path in new.items()}
    commit(spark, root, run_id, parts)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(SOURCE, latest, now)], LOAD_CONTROL_SCHEMA).coalesce(1).write.mode("append").parquet(control_path)
    return read_fact(spark, root)
