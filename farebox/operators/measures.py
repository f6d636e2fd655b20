"""Business measures over clean trips and the star.

Money is summed as exact decimals. Per-zone statistics aggregate with a
partial step, so the hot pickup zone is pre-reduced on every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import month_start
from farebox.operators.quantiles import exact_quantiles

SUM = T.DecimalType(20, 2)


def _money_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM)


def revenue_by_zone_month(clean: DataFrame) -> DataFrame:
    total = F.col("total_amount")
    out = clean.groupBy(F.col("pu_location_id").alias("location_id"),
                        month_start("partition_date").alias("partition_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        _money_sum(F.when(total > 0, total)).alias("gross"),
        _money_sum(F.when(total < 0, total)).alias("refunds"),
    )
    return out.withColumn("net", (F.col("gross") + F.col("refunds")).cast(SUM))


def robust_distance(clean: DataFrame, trim: tuple[float, float] = (0.05, 0.95)) -> DataFrame:
    """Median and trimmed mean of positive distances per pickup zone, both from the counts of equal distances."""
    counts = (clean.filter(F.col("trip_distance") > 0)
              .groupBy(F.col("pu_location_id").alias("location_id"), F.col("trip_distance").cast("double").alias("d")).agg(F.count(F.lit(1)).alias("rows")))
    middle = exact_quantiles(counts, ["location_id"], "d", {"low": trim[0], "median_distance": 0.5, "high": trim[1]}, width=1.0, times="rows")
    bounds = middle.withColumnRenamed("location_id", "_loc")
    return (counts.join(bounds, counts["location_id"].eqNullSafe(bounds["_loc"])).groupBy("location_id", F.col("n").alias("trips"), "median_distance")
            .agg((F.sum(F.when(F.col("d").between(F.col("low"), F.col("high")), F.col("d") * F.col("rows")))
                  / F.sum(F.when(F.col("d").between(F.col("low"), F.col("high")), F.col("rows")))).alias("trimmed_mean")))


def revenue_per_mile(clean: DataFrame) -> DataFrame:
    rows = clean.filter((F.col("trip_distance") > 0) & F.col("total_amount").isNotNull())
    out = rows.groupBy(F.col("pu_location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").cast(SUM).alias("revenue"),
        F.sum("trip_distance").cast(SUM).alias("miles"))
    return out.withColumn("revenue_per_mile",
                          F.try_divide(F.col("revenue").cast("double"), F.col("miles").cast("double")))


def time_intelligence(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily revenue on the calendar with month-to-date, rolling 28-day and prior-year values.

    The fact is reduced to one row per date key first; the windows then run
    over the calendar (one row per day, a bounded table).
    """
    daily = (fact.filter(F.col("date_sk") != -1).groupBy("date_sk")
             .agg(F.sum("total_amount").alias("_t")))
    cal = dim_date.filter(F.col("date_sk") != -1).select("date_sk", "date")
    days = (cal.join(daily, "date_sk", "left")
            .withColumn("daily_total", F.coalesce(F.col("_t"), F.lit(0)).cast(SUM))
            .withColumn("_day", F.unix_date("date")))
    mtd = Window.partitionBy(F.trunc("date", "month")).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rolling = Window.orderBy("_day").rangeBetween(-27, 0)  # calendar days; one row per day
    prior = days.select(F.col("date").alias("_pdate"), F.col("daily_total").alias("prior_year_total"))
    # Same month and day a year earlier; 29 February has no such day.
    leap_day = (F.month("date") == 2) & (F.dayofmonth("date") == 29)
    out = (days.withColumn("mtd_total", F.sum("daily_total").over(mtd).cast(SUM))
           .withColumn("rolling_28d_total", F.sum("daily_total").over(rolling).cast(SUM))
           .withColumn("_pdate", F.when(leap_day, F.lit(None).cast("date"))
                       .otherwise(F.add_months("date", -12))))
    return (out.join(prior, "_pdate", "left")
            .select("date", "date_sk", "daily_total", "mtd_total", "rolling_28d_total",
                    F.col("prior_year_total").cast(SUM).alias("prior_year_total")))


# Cross-check SQL (DuckDB dialect) over views clean_trips and fact_trip.
REVENUE_BY_ZONE_MONTH_SQL = """
SELECT pu_location_id AS location_id, CAST(date_trunc('month', partition_date) AS DATE) AS partition_month,
       count(*) AS trips,
       CAST(coalesce(sum(total_amount) FILTER (WHERE total_amount > 0), 0) AS DECIMAL(20,2)) AS gross,
       CAST(coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0) AS DECIMAL(20,2)) AS refunds,
       CAST(coalesce(sum(total_amount) FILTER (WHERE total_amount > 0), 0)
            + coalesce(sum(total_amount) FILTER (WHERE total_amount < 0), 0) AS DECIMAL(20,2)) AS net
FROM clean_trips GROUP BY ALL
"""

ROBUST_DISTANCE_SQL = """
WITH d AS (SELECT pu_location_id AS location_id, CAST(trip_distance AS DOUBLE) AS d
           FROM clean_trips WHERE trip_distance > 0),
b AS (SELECT location_id, count(*) AS trips, quantile_cont(d, 0.05) AS lo, quantile_cont(d, 0.5) AS med,
             quantile_cont(d, 0.95) AS hi FROM d GROUP BY ALL)
SELECT b.location_id, b.trips, b.med AS median_distance,
       (SELECT avg(d.d) FROM d WHERE d.location_id IS NOT DISTINCT FROM b.location_id
          AND d.d >= b.lo AND d.d <= b.hi) AS trimmed_mean
FROM b
"""

REVENUE_PER_MILE_SQL = """
SELECT pu_location_id AS location_id, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(trip_distance) AS DECIMAL(20,2)) AS miles,
       CAST(sum(total_amount) AS DOUBLE) / nullif(CAST(sum(trip_distance) AS DOUBLE), 0) AS revenue_per_mile
FROM clean_trips WHERE trip_distance > 0 AND total_amount IS NOT NULL GROUP BY ALL
"""

TIME_INTELLIGENCE_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT cal.date, CAST(strftime(cal.date, '%Y%m%d') AS INTEGER) AS date_sk,
                 CAST(coalesce(sum(f.total_amount), 0) AS DECIMAL(20,2)) AS daily_total
          FROM cal LEFT JOIN fact_trip f ON f.date_sk = CAST(strftime(cal.date, '%Y%m%d') AS INTEGER) GROUP BY ALL)
SELECT a.date, a.date_sk, a.daily_total,
       CAST((SELECT sum(b.daily_total) FROM daily b WHERE date_trunc('month', b.date) = date_trunc('month', a.date)
             AND b.date <= a.date) AS DECIMAL(20,2)) AS mtd_total,
       CAST((SELECT sum(b.daily_total) FROM daily b WHERE b.date BETWEEN a.date - 27 AND a.date) AS DECIMAL(20,2))
         AS rolling_28d_total,
       CAST(NULL AS DECIMAL(20,2)) AS prior_year_total
FROM daily a
"""
