"""Staged publishing: write every table of a run, check, then commit them together.

Each run writes its tables under ``<root>/<table>/run=<run_id>``; nothing is
visible until a commit record naming all of them is appended to
``<root>/_commits``. Readers resolve a table through the latest commit, so a
failed check publishes nothing and the previous tables stay readable, and a
stopped run that is started again simply stages under a new run id.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "commit_id string, table_name string, path string, committed_at timestamp_ntz"


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def stage_table(df: DataFrame, root: str, name: str, run_id: str,
                partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the staged version of table ``name`` for this run; returns its path."""
    path = f"{root}/{name}/run={run_id}"
    # Trip ids are hexadecimal digests, which zstd packs into half their length.
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, root: str, run_id: str, paths: dict[str, str] | dict[str, list[str]]) -> None:
    """Publish staged tables together with one small append to the commit log; a table may have several parts."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(run_id, name, part, now) for name, path in sorted(paths.items()) for part in ([path] if isinstance(path, str) else path)]
    spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_commits")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_commits(spark: SparkSession, root: str) -> DataFrame:
    log = f"{root}/_commits"
    return spark.read.schema(COMMIT_SCHEMA).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], COMMIT_SCHEMA)


def published_parts(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Paths of each table's parts in its latest commit, in the order of their names."""
    commits = read_commits(spark, root).groupBy("table_name", "committed_at", "commit_id").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    latest = commits.groupBy("table_name").agg(F.max_by("paths", F.struct("committed_at", "commit_id")).alias("paths"))
    return {r["table_name"]: r["paths"] for r in latest.collect()}


def published_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Path of each table that is published as a whole."""
    return {name: paths[0] for name, paths in published_parts(spark, root).items() if len(paths) == 1}


def replace_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``df`` as the only version of table ``name`` and return it as stored."""
    spark, run_id = df.sparkSession, new_run_id()
    commit(spark, root, run_id, {name: stage_table(df, root, name, run_id)})
    return read_published(spark, root, name, df.schema)


def read_published(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    path = published_paths(spark, root)[name]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
