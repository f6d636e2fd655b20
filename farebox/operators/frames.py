"""Snapshot-style table edits: appends and conditional updates as new frames.

Parquet tables are immutable here; an "update" produces the next snapshot of
the table, which the caller writes as a new version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table with ``rows`` added, matched by column name."""
    return table.unionByName(rows)


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows matching ``predicate`` get the assigned values; other rows are unchanged."""
    return df.withColumns({
        name: F.when(predicate, value).otherwise(F.col(name)).cast(df.schema[name].dataType)
        for name, value in assignments.items()})
