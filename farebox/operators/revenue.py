"""Why revenue moved: volume against value per trip, and trips that landed late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import month_start, wall_clock
from farebox.operators.measures import SUM

COMPARED_MONTHS = (dt.date(2024, 2, 1), dt.date(2024, 3, 1))


def share_in_cents(amount: Column, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` in cents, half away from zero, in whole numbers all the way."""
    top = (amount * 100).cast("decimal(24,0)") * part.cast("decimal(12,0)")
    doubled = (F.abs(top) * 2 + whole).cast("decimal(38,0)")
    cents = F.call_function("div", doubled, (whole * 2).cast("decimal(38,0)"))
    return (F.signum(top).cast("int") * cents).cast("decimal(20,0)") / 100


def revenue_change_drivers(monthly: DataFrame, months: tuple[dt.date, ...] = COMPARED_MONTHS) -> DataFrame:
    """Each zone's revenue change from one month to the next, split into an effect of volume and one of value.

    ``monthly`` holds net revenue and trips per zone and month. The volume effect is what
    the change in trips is worth at the earlier revenue per trip; the rest is the value
    effect, so both always add up to the change. A zone without earlier trips has a
    volume effect only.
    """
    own = monthly.select("location_id", "partition_month", "trips", F.col("net").alias("revenue"), F.lit(0).cast("long").alias("prior_trips"),
                         F.lit(0).cast(SUM).alias("prior_revenue"))
    before = monthly.select("location_id", F.add_months("partition_month", 1).alias("partition_month"), F.lit(0).cast("long").alias("trips"),
                            F.lit(0).cast(SUM).alias("revenue"), F.col("trips").alias("prior_trips"), F.col("net").alias("prior_revenue"))
    values = ("trips", "prior_trips", "revenue", "prior_revenue")
    both = (own.unionByName(before).where(F.col("partition_month").isin(*months)).groupBy("location_id", "partition_month")
            .agg(*[F.sum(c).cast(own.schema[c].dataType).alias(c) for c in values]))
    change = (F.col("revenue") - F.col("prior_revenue")).cast(SUM)
    volume = F.when(F.col("prior_trips") == 0, change).otherwise(
        share_in_cents(F.col("prior_revenue"), F.col("trips") - F.col("prior_trips"), F.col("prior_trips")).cast(SUM))
    return (both.withColumns({"revenue_change": change, "volume_effect": volume})
            .withColumn("value_effect", (F.col("revenue_change") - F.col("volume_effect")).cast(SUM))
            .select("location_id", "partition_month", *values, "revenue_change", "volume_effect", "value_effect"))


def revenue_restatement(flagged: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Trips and money of closed months that landed after ``mark``, beside what was reported by then.

    ``flagged`` carries ``landed_at``. Amount, zone and date belong to a trip's key, so all
    rows of a trip agree on them; a trip is late if none of its rows had landed. A month is
    closed once the next one had begun by ``mark``. Without a mark nothing was reported.
    """
    trips = (flagged.where("disposition = 'clean'").groupBy("trip_id")
             .agg(F.min("landed_at").alias("landed_at"), F.min("pu_location_id").alias("location_id"), F.min("partition_date").alias("date"),
                  F.min("total_amount").alias("amount")))
    at = wall_clock(mark) if mark else F.lit(None).cast("timestamp_ntz")
    late = F.col("landed_at") > at
    money = lambda which: F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast(SUM)
    out = (trips.groupBy("location_id", month_start("date").alias("partition_month"))
           .agg(F.count_if(~late).alias("reported_trips"), money(~late).alias("reported_net"), F.count_if(late).alias("late_trips"), money(late).alias("late_net")))
    return (out.where((F.add_months("partition_month", 1).cast("timestamp_ntz") <= at) & (F.col("late_trips") > 0))
            .withColumn("current_net", (F.col("reported_net") + F.col("late_net")).cast(SUM)))


# Cross-check SQL (DuckDB dialect) over views clean_trips, flagged_trips and load_control.
REVENUE_CHANGE_DRIVERS_SQL = """
WITH r AS (SELECT pu_location_id AS z, CAST(date_trunc('month', partition_date) AS DATE) AS m, count(*) AS n,
                  CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS v FROM clean_trips GROUP BY ALL),
k AS (SELECT DISTINCT z, x.m FROM r, (VALUES (DATE '2024-02-01'), (DATE '2024-03-01')) x(m) WHERE r.m IN (x.m, x.m - INTERVAL 1 MONTH)),
b AS (SELECT k.z AS location_id, k.m AS partition_month, coalesce(t.n, 0) AS trips, coalesce(p.n, 0) AS prior_trips,
             coalesce(t.v, 0) AS revenue, coalesce(p.v, 0) AS prior_revenue
      FROM k LEFT JOIN r t ON t.z IS NOT DISTINCT FROM k.z AND t.m = k.m
             LEFT JOIN r p ON p.z IS NOT DISTINCT FROM k.z AND p.m = k.m - INTERVAL 1 MONTH)
SELECT * EXCLUDE (x), revenue - prior_revenue AS revenue_change,
       CASE WHEN prior_trips = 0 THEN revenue - prior_revenue
            ELSE CAST(sign(x) * ((2 * abs(x) + prior_trips) // (2 * prior_trips)) AS DECIMAL(20,2)) / 100 END AS volume_effect,
       revenue_change - volume_effect AS value_effect
FROM (SELECT *, CAST((trips - prior_trips) * prior_revenue * 100 AS HUGEINT) AS x FROM b)
"""

REVENUE_RESTATEMENT_SQL = """
WITH h AS (SELECT max(high_water_mark) AS at FROM load_control WHERE source_name = 'trip_records'),
reported AS (SELECT DISTINCT trip_id FROM flagged_trips, h WHERE disposition = 'clean' AND landed_at <= h.at),
t AS (SELECT c.*, r.trip_id IS NULL AS late FROM clean_trips c LEFT JOIN reported r USING (trip_id))
SELECT pu_location_id AS location_id, CAST(date_trunc('month', partition_date) AS DATE) AS partition_month,
       count(*) FILTER (WHERE NOT late) AS reported_trips, coalesce(sum(total_amount) FILTER (WHERE NOT late), 0) AS reported_net,
       count(*) FILTER (WHERE late) AS late_trips, coalesce(sum(total_amount) FILTER (WHERE late), 0) AS late_net, reported_net + late_net AS current_net
FROM t, h GROUP BY location_id, partition_month, h.at HAVING late_trips > 0 AND partition_month + INTERVAL 1 MONTH <= h.at
"""
