"""Invariant checks. Each returns rows of (check_name, violations, passed).

Row-level checks over one table are fused into a single aggregate, so a check
suite costs one pass per table plus one join for disjointness. ``run_checks``
is the only action: it pulls the handful of result rows and raises if any
check failed, naming every failed check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.cleanse import MONEY_COLUMNS
from farebox.functions import to_money
from farebox.operators.rules import TRIP_RULES, Rule, quarantine_rules


class CheckFailed(AssertionError):
    """Raised when one or more invariant checks report violations."""


def _one_row(spark, parts: list[DataFrame]) -> DataFrame:
    """Attach one-row aggregates side by side, each as a scalar subquery."""
    cols = []
    for i, part in enumerate(parts):
        cols.append(part.select(F.struct(*part.columns).alias("s")).scalar().alias(f"_p{i}"))
    one = spark.range(1).select(*cols)
    return one.select(*[f"_p{i}.*" for i in range(len(parts))])


def _as_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of violation counts into (check_name, violations, passed)."""
    stacked = one_row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations"))
        for n in names])).alias("c")).select("c.*")
    return stacked.withColumn("passed", F.col("violations") == 0)


def silver_checks(source: DataFrame, flagged: DataFrame, clean: DataFrame,
                  quarantine: DataFrame, rules: tuple[Rule, ...] = TRIP_RULES) -> DataFrame:
    """The seven Silver invariants over the staged tables."""
    breaks = F.lit(False)
    for r in quarantine_rules(rules):
        breaks = breaks | F.coalesce(r.column(), F.lit(False))
    clean_side = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("dq_flags").isNull()).alias("flags_not_null"),
        F.count_if(breaks).alias("clean_rules"),
        F.count_if(~F.col("partition_date").eqNullSafe(F.col("pickup_ts").cast("date")))
        .alias("partition"),
    )
    quarantine_side = quarantine.agg(
        F.count(F.lit(1)).alias("quarantined_rows"),
        F.count_if(F.coalesce(F.size("quarantine_flags"), F.lit(0)) <= 0).alias("has_reason"),
    )
    source_side = source.agg(F.count(F.lit(1)).alias("source_rows"))
    # Repeats are counted from the flagged rows, so a clean row that went missing shows.
    candidates = flagged.filter(F.col("disposition") == "clean")
    candidate_side = candidates.agg(F.count(F.lit(1)).alias("candidate_rows"))
    # One shuffle of the ids tells which of the three tables hold each.
    sides = [df.select("trip_id", F.lit(1 << i).alias("side")) for i, df in enumerate((clean, quarantine, candidates))]
    held = (sides[0].unionAll(sides[1]).unionAll(sides[2]).where("trip_id is not null")
            .groupBy("trip_id").agg(F.bit_or("side").alias("sides")))
    ids = held.agg(F.count_if(F.col("sides").bitwiseAND(1) > 0).alias("clean_ids"),
                   F.count_if(F.col("sides").bitwiseAND(3) == 3).alias("disjoint"),
                   F.count_if(F.col("sides").bitwiseAND(4) > 0).alias("candidate_ids"))
    one = (_one_row(clean.sparkSession, [clean_side, quarantine_side, source_side, candidate_side, ids])
           .withColumn("repeats", F.col("candidate_rows") - F.col("candidate_ids"))
           .withColumns({
               "conservation": F.abs(
                   F.col("source_rows") - F.col("clean_rows") - F.col("quarantined_rows")
                   - F.col("repeats")),
               "unique": F.col("clean_rows") - F.col("clean_ids"),
           }))
    return _as_rows(one, ["conservation", "disjoint", "has_reason", "flags_not_null",
                          "clean_rules", "partition", "unique"])


def money_not_lost(raw: DataFrame) -> DataFrame:
    """Per typed money or distance column: raw values present that became NULL."""
    counts = raw.agg(*[
        F.count_if(F.col(src).isNotNull() & to_money(src).isNull()).alias(dst)
        for src, dst in MONEY_COLUMNS.items()])
    rows = _as_rows(counts, list(MONEY_COLUMNS.values()))
    return rows.withColumnRenamed("check_name", "column_name")


def gold_checks(clean: DataFrame, fact: DataFrame, dims: dict[str, DataFrame],
                dim_zone: DataFrame) -> DataFrame:
    """Gold invariants: grain, no NULL keys, keys resolve, one current version, money.

    ``dims`` maps a fact key column to (dimension frame with that key column);
    a key without a partner in its dimension is a violation.
    """
    keys = list(dims)
    unresolved = F.lit(False)
    resolved = fact
    for k, dim in dims.items():
        flag = f"_has_{k}"
        resolved = resolved.join(
            dim.select(F.col(k)).distinct().withColumn(flag, F.lit(True)),
            k, "left")
        unresolved = unresolved | F.col(flag).isNull()
    # One pass over the fact for grain, NULL keys, unresolved keys and money.
    fact_side = resolved.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(F.greatest(*[F.col(k).isNull() for k in keys])).alias("keys_not_null"),
        F.count_if(unresolved).alias("foreign_keys"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("fact_money"),
    )
    clean_side = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("clean_money"),
    )
    current = (dim_zone.groupBy("location_id")
               .agg(F.count_if(F.col("is_current")).alias("n"))
               .agg(F.count_if(F.col("n") != 1).alias("one_current")))
    one = (_one_row(fact.sparkSession, [fact_side, clean_side, current])
           .withColumns({
               "grain": F.abs(F.col("fact_rows") - F.col("clean_rows")),
               "money": F.abs(F.col("fact_money") - F.col("clean_money")) * 100,
           }))
    return _as_rows(one, ["grain", "keys_not_null", "foreign_keys", "one_current", "money"])


def run_checks(results: DataFrame, expect_positive: tuple[str, ...] = ()) -> list[tuple[str, int]]:
    """Evaluate check rows (one small action) and raise if any failed.

    A check passes when its count is zero, or, for names in ``expect_positive``
    (counts that prove something was found), when it is above zero.
    """
    rows = [(r["check_name"], int(r["violations"])) for r in results.collect()]
    failed = [f"{name} ({n})" for name, n in rows
              if (n <= 0 if name in expect_positive else n != 0)]
    if failed:
        raise CheckFailed("failed checks: " + ", ".join(failed))
    return rows


def passed_checks(results: DataFrame) -> DataFrame:
    """The check rows, once all of them passed; raises ``CheckFailed`` naming those that did not."""
    rows = [(name, n, True) for name, n in run_checks(results)]
    return results.sparkSession.createDataFrame(rows, results.schema)


# Cross-check SQL (DuckDB dialect) over a view named trip_records.
MONEY_NOT_LOST_CHECK_SQL = """
WITH v AS (
  SELECT 'trip_distance' AS column_name, count(*) FILTER (WHERE trip_distance IS NOT NULL
         AND TRY_CAST(CAST(trip_distance AS VARCHAR) AS DECIMAL(10,2)) IS NULL) AS violations FROM trip_records
  UNION ALL SELECT 'fare_amount', count(*) FILTER (WHERE fare_amount IS NOT NULL
         AND TRY_CAST(CAST(fare_amount AS VARCHAR) AS DECIMAL(10,2)) IS NULL) FROM trip_records
  UNION ALL SELECT 'total_amount', count(*) FILTER (WHERE total_amount IS NOT NULL
         AND TRY_CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(10,2)) IS NULL) FROM trip_records
  UNION ALL SELECT 'congestion_surcharge', count(*) FILTER (WHERE congestion_surcharge IS NOT NULL
         AND TRY_CAST(CAST(congestion_surcharge AS VARCHAR) AS DECIMAL(10,2)) IS NULL) FROM trip_records
  UNION ALL SELECT 'airport_fee', count(*) FILTER (WHERE Airport_fee IS NOT NULL
         AND TRY_CAST(CAST(Airport_fee AS VARCHAR) AS DECIMAL(10,2)) IS NULL) FROM trip_records)
SELECT column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v
"""
