"""End-to-end refresh: land, build Silver, build Gold, check, publish together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.gold import GOLD_TABLES, stage_gold
from farebox.plans.landing import land_trip_files, read_landing
from farebox.plans.publish import commit, new_run_id, path_exists, published_paths, read_commits
from farebox.plans.silver import SILVER_TABLES, read_clean, stage_silver


JOURNAL_SCHEMA = "run_id string, run_date date, stage string, table_name string, path string, finished_at timestamp_ntz"


def _stopped_run(spark: SparkSession, root: str, run_date: dt.date) -> tuple[str | None, dict[str, dict[str, str]]]:
    """The latest run for this date if it was never published, with the tables of its finished stages."""
    if not path_exists(spark, f"{root}/_journal"):
        return None, {}
    journal = spark.read.schema(JOURNAL_SCHEMA).parquet(f"{root}/_journal").where(F.col("run_date") == F.lit(run_date))
    # A handful of rows for each run.
    rows = journal.orderBy("finished_at").collect()
    published = {r.commit_id for r in read_commits(spark, root).select("commit_id").distinct().collect()}
    if not rows or rows[-1].run_id in published:
        return None, {}
    stages: dict[str, dict[str, str]] = {}
    for r in rows:
        if r.run_id == rows[-1].run_id:
            stages.setdefault(r.stage, {})[r.table_name] = r.path
    return rows[-1].run_id, stages


def full_refresh(raw: DataFrame, zones: DataFrame, updates: DataFrame, root: str, run_date: dt.date) -> DataFrame:
    """Run the whole refresh; returns one row per published table with its row count.

    Landing goes by the manifest under ``root``; one commit publishes all eight tables
    after the Silver and Gold checks have passed. Each finished stage is noted in a
    journal. A run that was stopped is taken up after its last finished stage, unless
    more files have landed since; then its tables are staged anew.
    """
    spark = raw.sparkSession
    landed = land_trip_files(raw, f"{root}/_manifest", f"{root}/landing", restore=True)
    run_id, done = _stopped_run(spark, root, run_date)
    if run_id is None or not landed.isEmpty():
        run_id, done = new_run_id(), {}

    def stage(name: str, build) -> dict[str, str]:
        if name not in done:
            done[name] = build()
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            rows = [(run_id, run_date, name, table, path, now) for table, path in done[name].items()]
            spark.createDataFrame(rows, JOURNAL_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_journal")
        return done[name]

    silver = stage("silver", lambda: stage_silver(read_landing(spark, f"{root}/landing"), root, run_id, run_date)[0])
    gold = stage("gold", lambda: stage_gold(read_clean(spark, silver["silver_trip"]), zones, updates, root, run_id)[0])
    commit(spark, root, run_id, {**silver, **gold})
    return published_counts(spark, root)


def published_counts(spark: SparkSession, root: str) -> DataFrame:
    paths = published_paths(spark, root)
    parts = [spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in SILVER_TABLES + GOLD_TABLES if name in paths]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
