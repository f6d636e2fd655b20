"""Gold build: the four dimensions and the trip fact, checked before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.operators import checks, dimensions, star
from farebox.plans.publish import commit, new_run_id, stage_table

GOLD_TABLES = ("dim_date", "dim_vendor", "dim_payment", "dim_zone", "fact_trip")


def stage_gold(clean: DataFrame, zones: DataFrame, updates: DataFrame, root: str,
               run_id: str) -> tuple[dict, DataFrame]:
    """Write dimensions, then the fact against the written dimensions, then check."""
    spark = clean.sparkSession
    dim_zone, _rejected = dimensions.zone_history_merge(dimensions.dim_zone_initial(zones), updates)
    paths = {
        "dim_date": stage_table(dimensions.dim_date(spark), root, "dim_date", run_id),
        "dim_vendor": stage_table(dimensions.dim_vendor(spark), root, "dim_vendor", run_id),
        "dim_payment": stage_table(dimensions.dim_payment(spark), root, "dim_payment", run_id),
        "dim_zone": stage_table(dim_zone.coalesce(1), root, "dim_zone", run_id),
    }
    dims = {k: spark.read.parquet(p) for k, p in paths.items()}
    fact = star.fact_trip(clean, dims["dim_zone"], dims["dim_vendor"], dims["dim_payment"])
    paths["fact_trip"] = stage_table(fact, root, "fact_trip", run_id)
    staged_fact = spark.read.parquet(paths["fact_trip"])
    keys = star.fact_dimension_keys(dims["dim_date"], dims["dim_vendor"], dims["dim_payment"], dims["dim_zone"])
    results = checks.gold_checks(clean, staged_fact, keys, dims["dim_zone"])
    checks.run_checks(results)
    return paths, results


def gold_build(clean: DataFrame, zones: DataFrame, updates: DataFrame, root: str,
               run_id: str | None = None) -> dict[str, str]:
    run_id = run_id or new_run_id()
    paths, _ = stage_gold(clean, zones, updates, root, run_id)
    commit(clean.sparkSession, root, run_id, paths)
    return paths
