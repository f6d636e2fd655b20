"""Reading corpus tables and keeping intermediate ones on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_work_dir
from farebox.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the corpus folder, columns as its files declare them."""
    return spark.read.parquet(table_path(data_dir, name))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns text operators read, as (doc_id long, text string); nothing else can clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


# A group of rows with the same key is broadcast to them if it holds more than this part of all rows.
LARGE_GROUPS = 1000


def attach_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str = "size") -> DataFrame:
    """Inner join of stored ``rows`` with one row per key, where no key's rows meet in one task.

    ``size`` says how many rows a group has. Those with more than a thousandth of all rows,
    fewer than a thousand groups, are broadcast; the rest is joined by key.
    """
    limit = groups.agg((F.sum(size) / LARGE_GROUPS).alias("limit")).first()["limit"] or 0
    large, small = groups.where(F.col(size) > limit), groups.where(F.col(size) <= limit)
    return rows.join(F.broadcast(large), keys).unionByName(rows.join(F.broadcast(large.select(*keys)), keys, "left_anti").join(small, keys))


class Workspace:
    """A fresh folder on the session's shared storage for one run's intermediate tables.

    Tables written here cut the plan, so a lost executor costs a read and not a
    recomputation of everything before it.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = new_work_dir(spark, label)
        self._count = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it read back."""
        self._count += 1
        path = f"{self.path}/{self._count:03d}-{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
