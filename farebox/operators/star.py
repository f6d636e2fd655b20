"""The trip fact: surrogate-key lookups, as-of zone versions and sequence keys.

Every dimension is small (calendar, code tables, zone versions). Which join a
lookup takes is left to Spark, which measures the dimension as it runs: a small
one is broadcast, so a hot pickup zone causes no skew. The date key needs no join at all:
the calendar is gapless, so the key is computed from the date.

Numbering the fact 1..N in pickup order must not send all rows to one task.
The rows are range-partitioned on the full, unique ordering key, which keeps
partitions even however the dates are skewed; each partition is numbered
locally, and per-partition counts (one row per partition) give the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.dimensions import CALENDAR_END, CALENDAR_START, date_key
from farebox.session import checkpoint_root

FACT_COLUMNS = (
    "trip_sk", "trip_id", "date_sk", "pickup_zone_sk", "dropoff_zone_sk", "vendor_sk", "payment_sk",
    "passenger_count", "trip_distance", "trip_duration_min", "fare_amount", "total_amount",
    "congestion_surcharge", "airport_fee", "is_billable", "is_null_block", "is_zero_distance",
    "is_negative_amount", "is_unknown_vendor", "dq_flag_count",
)

def lookup_surrogate(fact: DataFrame, dim: DataFrame, natural: str, dim_natural: str, sk: str,
                     out: str) -> DataFrame:
    """Left lookup of a surrogate key; a miss or a NULL code becomes -1."""
    keys = dim.select(F.col(dim_natural).alias("_nk"), F.col(sk).alias("_sk"))
    joined = fact.join(keys, fact[natural] == F.col("_nk"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_sk"), F.lit(-1)).cast("int")).drop("_nk", "_sk")


def zone_versions(dim_zone: DataFrame) -> DataFrame:
    """The versioned rows of the zone dimension, shaped for as-of lookups."""
    return dim_zone.filter(F.col("location_id") != -1).select(
        F.col("location_id").alias("_loc"), F.col("zone_sk").alias("_zsk"),
        F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"))


def asof_lookup(fact: DataFrame, versions: DataFrame, location: str, on_date: str, out: str) -> DataFrame:
    """Zone version in force on ``on_date``: valid_from <= d < valid_to (open end allowed).

    The equality on location keeps this a hash join; the interval is a residual
    condition. Empty intervals match nothing and at most one version matches.
    ``versions`` comes from ``zone_versions``.
    """
    cond = ((fact[location] == versions["_loc"]) & (versions["_vf"] <= fact[on_date])
            & (versions["_vt"].isNull() | (fact[on_date] < versions["_vt"])))
    joined = fact.join(versions, cond, "left")
    return joined.withColumn(out, F.coalesce(F.col("_zsk"), F.lit(-1)).cast("long")).drop(
        "_loc", "_zsk", "_vf", "_vt")


def zone_asof_lookup(clean: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Both zone roles resolved on the pickup date."""
    versions = zone_versions(dim_zone)
    out = asof_lookup(clean, versions, "pu_location_id", "partition_date", "pickup_zone_sk")
    return asof_lookup(out, versions.alias("dropoff_versions"), "do_location_id", "partition_date",
                       "dropoff_zone_sk")


def sequence_numbers(df: DataFrame, order: list[str], out: str = "trip_sk",
                     partitions: int | None = None) -> DataFrame:
    """Add a gapless 1..N number in ``order``; ``order`` must be unique per row.

    The ordered rows are checkpointed to the shared checkpoint folder, which
    pins each row's partition and position, so the counts and the numbering
    see the same layout even if a task is re-run.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input first; what lies before the input's last
    # shuffle is not computed again for that.
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_pos", F.monotonically_increasing_id())).checkpoint(eager=True)
    part = F.shiftright(F.col("_pos"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos") - F.shiftleft(F.col("_part"), 33)
    numbered = (ordered.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(out, (F.col("_offset") + local + 1).cast("long")))
    return numbered.drop("_part", "_pos", "_offset")


def fact_sequence_numbers(clean: DataFrame) -> DataFrame:
    return sequence_numbers(clean.select("trip_id", "pickup_ts"), ["pickup_ts", "trip_id"]).select(
        "trip_id", "trip_sk")


def flag_indicators() -> dict[str, Column]:
    flags = F.col("dq_flags")
    return {
        "is_null_block": F.array_contains(flags, "NULL_BLOCK"),
        "is_zero_distance": F.array_contains(flags, "ZERO_DISTANCE"),
        "is_negative_amount": F.array_contains(flags, "NEGATIVE_FARE") | F.array_contains(flags, "NEGATIVE_TOTAL"),
        "is_unknown_vendor": F.array_contains(flags, "UNKNOWN_VENDOR"),
        "dq_flag_count": F.size(flags).cast("long"),
    }


def fact_trip(clean: DataFrame, dim_zone: DataFrame, dim_vendor: DataFrame, dim_payment: DataFrame,
              calendar=(CALENDAR_START, CALENDAR_END), numbered: bool = True) -> DataFrame:
    """The trip fact at Silver grain.

    ``numbered=False`` leaves out ``trip_sk`` for consumers that only aggregate
    the fact, which spares the ordered pass the sequence key needs.
    """
    f = clean.withColumn("date_sk", date_key(F.col("partition_date"), *calendar))
    f = zone_asof_lookup(f, dim_zone)
    f = lookup_surrogate(f, dim_vendor, "vendor_id", "vendor_id", "vendor_sk", "vendor_sk")
    f = lookup_surrogate(f, dim_payment, "payment_type", "payment_type", "payment_sk", "payment_sk")
    f = f.withColumns(flag_indicators())
    columns = [c for c in FACT_COLUMNS if c != "trip_sk"]
    if not numbered:
        return f.select(*columns)
    # Only what the fact keeps is put in order.
    return sequence_numbers(f.select(*columns, "pickup_ts"), ["pickup_ts", "trip_id"]).select(*FACT_COLUMNS)


def fact_dimension_keys(dim_date: DataFrame, dim_vendor: DataFrame, dim_payment: DataFrame,
                        dim_zone: DataFrame) -> dict[str, DataFrame]:
    """For each fact key column, the dimension keys it may take (for the key check)."""
    return {
        "date_sk": dim_date.select("date_sk"),
        "pickup_zone_sk": dim_zone.select(F.col("zone_sk").alias("pickup_zone_sk")),
        "dropoff_zone_sk": dim_zone.select(F.col("zone_sk").alias("dropoff_zone_sk")),
        "vendor_sk": dim_vendor.select("vendor_sk"),
        "payment_sk": dim_payment.select("payment_sk"),
    }


def fact_amounts(clean: DataFrame, calendar=(CALENDAR_START, CALENDAR_END)) -> DataFrame:
    """The fact's date key and money columns, at the same grain.

    These columns come from the clean row alone (the date key is computed, not
    looked up), so measures over dates and amounts need no dimension joins.
    """
    return clean.select("trip_id", date_key(F.col("partition_date"), *calendar).alias("date_sk"),
                        "fare_amount", "total_amount")


def unknown_member_usage(fact: DataFrame) -> DataFrame:
    roles = {"date": "date_sk", "pickup_zone": "pickup_zone_sk", "dropoff_zone": "dropoff_zone_sk",
             "vendor": "vendor_sk", "payment": "payment_sk"}
    one = fact.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(c) == -1).alias(r) for r, c in roles.items()])
    stacked = one.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(r).alias("unknown_rows")) for r in roles])).alias("u"))
    return stacked.select("u.role", "u.unknown_rows",
                          F.when(F.col("_rows") > 0, F.col("u.unknown_rows") / F.col("_rows")).alias("share"))


def borough_filtered_trips(fact: DataFrame, dim_zone: DataFrame, grants: DataFrame, user: str) -> DataFrame:
    """Fact rows whose pickup-zone borough the user is granted (a filter, not security).

    Grants match the user and the borough after trimming and case folding; a
    NULL borough grants nothing and '*' is only text. The visible zone versions
    form a small set that is broadcast into the fact.
    """
    def norm(c):
        return F.lower(F.trim(c))
    granted = (grants.filter((norm(F.col("user_name")) == norm(F.lit(user))) & F.col("borough").isNotNull())
               .select(norm(F.col("borough")).alias("_b")).distinct())
    visible = (dim_zone.filter(F.col("zone_sk") != -1)
               .join(granted, norm(F.col("borough")) == F.col("_b"), "left_semi")
               .select(F.col("zone_sk").alias("pickup_zone_sk"), F.col("borough").alias("pickup_borough")))
    return fact.join(visible, "pickup_zone_sk", "inner").select(
        "trip_id", "pickup_zone_sk", "pickup_borough")


# Cross-check SQL (DuckDB dialect). The views clean_trips, dim_zone and fact_trip hold the rows of
# earlier stages, whose own values are tested on rows worked out by hand.
FACT_SEQUENCE_NUMBERS_SQL = """
SELECT trip_id, CAST(row_number() OVER (ORDER BY pickup_ts, trip_id) AS BIGINT) AS trip_sk FROM clean_trips
"""

UNKNOWN_MEMBER_USAGE_SQL = """
WITH f AS (SELECT * FROM fact_trip), n AS (SELECT count(*) AS total FROM f),
u AS (SELECT 'date' AS role, count(*) FILTER (WHERE date_sk = -1) AS unknown_rows FROM f
      UNION ALL SELECT 'pickup_zone', count(*) FILTER (WHERE pickup_zone_sk = -1) FROM f
      UNION ALL SELECT 'dropoff_zone', count(*) FILTER (WHERE dropoff_zone_sk = -1) FROM f
      UNION ALL SELECT 'vendor', count(*) FILTER (WHERE vendor_sk = -1) FROM f
      UNION ALL SELECT 'payment', count(*) FILTER (WHERE payment_sk = -1) FROM f)
SELECT role, unknown_rows, CASE WHEN total > 0 THEN unknown_rows / total END AS share FROM u, n
"""

BOROUGH_FILTERED_TRIPS_SQL = """
WITH g AS (SELECT DISTINCT lower(trim(borough)) AS b FROM borough_grants
      WHERE lower(trim(user_name)) = 'analyst_03' AND borough IS NOT NULL)
SELECT f.trip_id, f.pickup_zone_sk, z.borough AS pickup_borough
FROM fact_trip f JOIN dim_zone z ON z.zone_sk = f.pickup_zone_sk
WHERE z.zone_sk <> -1 AND lower(trim(z.borough)) IN (SELECT b FROM g)
"""
