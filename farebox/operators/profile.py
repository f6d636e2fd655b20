"""Profiling of raw trip rows, before any cleaning.

Every report is one aggregate with a partial (map-side) step, followed by a
reshape of its few result rows. Reports that need a derived key per row
(month from a file name, period rollups) aggregate on the cheap raw key first
and derive on the reduced rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions import month_start
from farebox.operators.cleanse import TRIP_KEY_COLUMNS, business_key
from farebox.operators.quantiles import exact_quantiles
from farebox.operators.rules import TRIP_RULES, Rule

PICKUP = "tpep_pickup_datetime"


def _segment() -> Column:
    return F.when(F.col("passenger_count").isNull(), F.lit("null_block")).otherwise(F.lit("normal"))


def _unpivot(one_row: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias(label), F.col(n).alias(value)) for n in names])).alias("u")).select("u.*")


def profile_schema(spark: SparkSession, stored: T.StructType) -> DataFrame:
    """Column position, name, SQL type and nullability of a stored schema."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(stored.fields)]
    return spark.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, nullable boolean")


def profile_range(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(PICKUP).alias("min_pickup"),
        F.max(PICKUP).alias("max_pickup"),
        F.count_if(F.col(PICKUP).isNull()).alias("null_pickups"),
    )


def profile_nulls(raw: DataFrame) -> DataFrame:
    cols = raw.columns
    one = raw.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = one.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols]))
        .alias("u")).select("_rows", "u.*")
    return stacked.select(
        "column_name", "null_count",
        F.when(F.col("_rows") > 0, F.col("null_count") * 100.0 / F.col("_rows")).alias("null_pct"))


def null_patterns(raw: DataFrame) -> DataFrame:
    """Rows per pattern of NULL columns (stored column order)."""
    pattern = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in raw.columns]))
    return raw.groupBy(pattern.alias("null_columns")).agg(F.count(F.lit(1)).alias("rows"))


def profile_findings(flagged: DataFrame, rules: tuple[Rule, ...] = TRIP_RULES) -> DataFrame:
    """Hits and share of all rows for every rule, zero-hit rules included."""
    one = flagged.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.coalesce(r.column(), F.lit(False))).alias(r.name) for r in rules])
    stacked = one.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("flag"), F.col(r.name).alias("hits")) for r in rules]))
        .alias("u")).select("_rows", "u.*")
    return stacked.select(
        "flag", "hits",
        F.when(F.col("_rows") > 0, F.col("hits") * 100.0 / F.col("_rows")).alias("pct"))


def rows_by_month(raw: DataFrame) -> DataFrame:
    return raw.groupBy(month_start(PICKUP).alias("pickup_month")).agg(F.count(F.lit(1)).alias("rows"))


def file_month(path: Column) -> Column:
    """First day of the month named by the first 'YYYY-MM' in a path; NULL if none."""
    found = F.regexp_extract(path, r"([0-9]{4})-([0-9]{2})", 0)
    year = F.regexp_extract(path, r"([0-9]{4})-([0-9]{2})", 1)
    month = F.regexp_extract(path, r"([0-9]{4})-([0-9]{2})", 2)
    valid = (found != "") & (month.cast("int").between(1, 12))
    return F.when(valid, F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def file_period_mismatch(raw: DataFrame) -> DataFrame:
    """Rows per landed file whose pickup month differs from the file's named month.

    Aggregates by (file, pickup month) first, so the path parsing runs once per
    reduced row instead of once per trip.
    """
    per = raw.groupBy("source_file", month_start(PICKUP).alias("m")).agg(F.count(F.lit(1)).alias("n"))
    per = per.withColumn("file_month", file_month(F.col("source_file")))
    mismatch = F.col("m").isNotNull() & F.col("file_month").isNotNull() & (F.col("m") != F.col("file_month"))
    return per.groupBy("source_file", "file_month").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(mismatch, F.col("n"))), F.lit(0)).cast("long").alias("mismatched"),
    )


def flag_rate_by_vendor(raw: DataFrame) -> DataFrame:
    return (raw.groupBy(F.col("VendorID").alias("vendor_id"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("passenger_count").isNull()).alias("null_block_rows"))
            .withColumn("rate", F.col("null_block_rows") / F.col("rows")))


def segment_zone_profile(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Null-block trips and mean distance per pickup and per drop-off zone.

    One scan: each row is emitted once per role, then aggregated; the zone
    lookup is a fixed, small table and is broadcast.
    """
    seg = raw.filter(F.col("passenger_count").isNull())
    roles = seg.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id"),
                 F.col("trip_distance").alias("d")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id"),
                 F.col("trip_distance").alias("d")))).alias("r")).select("r.*")
    agg = roles.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"),
                                                    F.avg("d").alias("mean_distance"))
    names = zones.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone"))
    return (agg.join(names, "location_id", "left")
            .select("role", "location_id", "zone", "trips", "mean_distance"))


SEGMENT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def segment_percentiles(raw: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Distance distribution per segment: exact interpolated quantiles, or approximate ones.

    The exact form counts equal distances and never holds a segment's distances in one
    task; the approximate form (``approx_accuracy`` = 1 / relative rank error) keeps a
    fixed-size sketch per segment and needs one pass.
    """
    rows = raw.select(_segment().alias("segment"), "trip_distance")
    stats = [F.count(F.lit(1)).alias("rows"), F.max("trip_distance").alias("max_distance"), F.avg("trip_distance").alias("mean_distance")]
    if approx_accuracy:
        sketch = F.percentile_approx("trip_distance", list(SEGMENT_QUANTILES.values()), approx_accuracy).alias("_q")
        out = rows.groupBy("segment").agg(*stats, sketch).withColumns({c: F.col("_q")[i] for i, c in enumerate(SEGMENT_QUANTILES)})
    else:
        out = rows.groupBy("segment").agg(*stats).join(exact_quantiles(rows, ["segment"], "trip_distance", SEGMENT_QUANTILES, width=1.0), "segment", "left")
    return out.select("segment", "rows", *SEGMENT_QUANTILES, "max_distance", "mean_distance")


def outlier_share(raw: DataFrame, limit: float = 100.0) -> DataFrame:
    return (raw.groupBy(_segment().alias("segment"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("trip_distance") > F.lit(limit)).alias("over_limit"))
            .withColumn("share_pct", F.col("over_limit") * 100.0 / F.col("rows")))


def _clamped(value: Column, cap: float) -> Column:
    """``value``, at most ``cap``; NULL stays NULL, unlike with ``least``."""
    return F.when(value > F.lit(cap), F.lit(cap)).otherwise(value)


def capped_mean(raw: DataFrame, cap: float = 100.0) -> DataFrame:
    d = F.col("trip_distance")
    agg = raw.groupBy(_segment().alias("segment")).agg(
        F.count(F.when(d <= F.lit(cap), d)).alias("drop_n"),
        F.avg(F.when(d <= F.lit(cap), d)).alias("drop_mean"),
        F.count(d).alias("clamp_n"),
        F.avg(_clamped(d, cap)).alias("clamp_mean"),
    )
    return agg.select("segment", F.explode(F.array(
        F.struct(F.lit("drop").alias("mode"), F.col("drop_n").alias("rows_used"),
                 F.col("drop_mean").alias("mean_distance")),
        F.struct(F.lit("clamp").alias("mode"), F.col("clamp_n").alias("rows_used"),
                 F.col("clamp_mean").alias("mean_distance")))).alias("m")).select("segment", "m.*")


def corrupt_distance_recovery(raw: DataFrame, limit: float = 100.0) -> DataFrame:
    """Every row with a distance over ``limit``, with the median distance of plausible trips between the same two zones.

    The direction counts. Rows without a zone, or whose pair has no plausible trip, get no distance.
    """
    trips = raw.select(business_key().alias("trip_id"), F.col("PULocationID").cast("int").alias("pu_location_id"),
                       F.col("DOLocationID").cast("int").alias("do_location_id"), "trip_distance")
    pair, distance = ["pu_location_id", "do_location_id"], F.col("trip_distance")
    corrupt = trips.where(distance > limit)
    plausible = trips.where((distance > 0) & (distance <= limit)).join(corrupt.select(*pair).distinct(), pair, "left_semi")
    typical = exact_quantiles(plausible, pair, "trip_distance", {"recovered_distance": 0.5}, width=1.0)
    return (corrupt.join(typical, pair, "left")
            .select("trip_id", *pair, "trip_distance", F.coalesce("n", F.lit(0)).alias("pair_trips"), "recovered_distance"))


def null_block_zone_excess(raw: DataFrame) -> DataFrame:
    """Null-block rows of each pickup zone against what its vendors and months alone would give.

    A row is expected to be one at the rate of its vendor and pickup month over all zones.
    Rows are counted per zone, vendor and month first; the rest works on these counts.
    """
    cells = raw.groupBy(F.col("PULocationID").cast("int").alias("location_id"), "VendorID", month_start(PICKUP).alias("month")).agg(
        F.count("*").alias("trips"), F.count_if(F.col("passenger_count").isNull()).alias("hits"))
    alike = Window.partitionBy("VendorID", "month")
    expected = F.col("trips") * F.sum("hits").over(alike) / F.sum("trips").over(alike)
    return (cells.withColumn("expected", expected).groupBy("location_id")
            .agg(F.sum("trips").alias("trips"), F.sum("hits").alias("hits"), F.sum("expected").alias("expected_hits"))
            .withColumn("excess_ratio", F.when(F.col("expected_hits") > 0, F.col("hits") / F.col("expected_hits"))))


def flag_rate_over_time(raw: DataFrame) -> DataFrame:
    """Null-block rate per pickup day and month; months are rolled up from days."""
    daily = (raw.filter(F.col(PICKUP).isNotNull())
             .groupBy(F.col(PICKUP).cast("date").alias("period_start"))
             .agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col("passenger_count").isNull()).alias("hits")))
    monthly = (daily.groupBy(F.trunc("period_start", "month").alias("period_start"))
               .agg(F.sum("rows").cast("long").alias("rows"), F.sum("hits").cast("long").alias("hits")))
    both = (monthly.withColumn("grain", F.lit("month"))
            .unionByName(daily.withColumn("grain", F.lit("day"))))
    return both.select("grain", "period_start", "rows", "hits",
                       (F.col("hits") / F.col("rows")).alias("rate"))


def flag_rate_projection(rates: DataFrame, first_month: str = "2024-01-01", months: int = 3,
                         horizon: int = 3) -> DataFrame:
    """Least-squares line through the monthly rates, extrapolated ``horizon`` months on."""
    start = F.to_date(F.lit(first_month))
    fit_rows = (rates.filter(F.col("grain") == "month")
                .withColumn("x", F.months_between("period_start", start).cast("int") + 1)
                .filter(F.col("x").between(1, months)))
    fit = fit_rows.agg(F.regr_slope("rate", "x").alias("slope"),
                       F.regr_intercept("rate", "x").alias("intercept"),
                       F.count(F.lit(1)).alias("n"))
    ahead = fit.filter(F.col("n") >= 2).select(
        "slope", "intercept", F.explode(F.sequence(F.lit(months + 1), F.lit(months + horizon))).alias("x"))
    return ahead.select(
        F.add_months(start, F.col("x") - 1).alias("month"),
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("projected_rate"),
        "slope", "intercept")


def top_zones_by_rate(raw: DataFrame, zones: DataFrame, min_rows: int = 10_000, k: int = 10) -> DataFrame:
    """Busiest-enough pickup zones ranked by null-block rate (a top-k report)."""
    per = (raw.filter(F.col("PULocationID").isNotNull())
           .groupBy(F.col("PULocationID").alias("location_id"))
           .agg(F.count(F.lit(1)).alias("trips"),
                F.count_if(F.col("passenger_count").isNull()).alias("hits"))
           .filter(F.col("trips") >= F.lit(min_rows))
           .withColumn("rate", F.col("hits") / F.col("trips")))
    top = per.orderBy(F.col("rate").desc(), F.col("location_id").asc()).limit(k)
    names = zones.select(F.col("LocationID").alias("location_id"), F.col("Zone").alias("zone"))
    ranked = top.join(names, "location_id", "left")
    w = Window.orderBy(F.col("rate").desc(), F.col("location_id").asc())
    return ranked.select(F.row_number().over(w).alias("rank"), "location_id", "zone", "trips",
                         "hits", "rate")


def orphan_zone_keys(raw: DataFrame, zones: DataFrame) -> DataFrame:
    roles = raw.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
        F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id"))))
        .alias("r")).select("r.*").filter(F.col("location_id").isNotNull())
    counts = roles.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))
    known = zones.select(F.col("LocationID").alias("location_id"))
    return counts.join(known, "location_id", "left_anti").select("role", "location_id", "trips")


SEVEN_KEY = ("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
             "trip_distance", "fare_amount", "VendorID")


def _grouping_form(df: DataFrame, c: str) -> Column:
    """A column as grouping compares it: -0.0 equals 0.0 and every NaN equals every NaN."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (F.when(F.isnan(c), F.lit(float("nan"))).when(F.col(c) == 0, F.lit(0.0))
                .otherwise(F.col(c)))
    return F.col(c)


# Tasks that count almost unique keys. Counting them where they are read would take
# memory for every row of a split of the input.
KEY_TASKS = 200


def key_collisions(raw: DataFrame, candidates: dict[str, tuple[str, ...]]) -> DataFrame:
    """Duplicate groups and surplus rows under each candidate key (NULL equals NULL).

    One scan: a row gives a digest of its values under every key, and equal digests are
    counted where they meet. The digests have 128 bits, and the
    length of each value is part of them, so different values do not fall together.
    """
    def digest(columns: tuple[str, ...]) -> Column:
        texts = [_grouping_form(raw, c).cast("string") for c in columns]
        return F.unhex(F.md5(F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])))

    keys = F.explode(F.array(*[F.struct(F.lit(name).alias("key_name"), digest(columns).alias("digest")) for name, columns in candidates.items()]))
    repeats = raw.select(keys.alias("k")).select("k.*").repartition(KEY_TASKS, "key_name", "digest").groupBy("key_name", "digest").agg(F.count("*").alias("n"))
    return repeats.groupBy("key_name").agg(F.count_if(F.col("n") > 1).alias("duplicate_groups"), F.sum(F.col("n") - 1).alias("surplus_rows"))


def refund_pairs(raw: DataFrame) -> DataFrame:
    """Charges matched with an opposite-signed reversal of the same trip values."""
    keys = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
            "trip_distance", "payment_type", "VendorID"]
    rows = raw.select(*keys, "total_amount", F.abs("total_amount").alias("abs_total"))
    rows = rows.withColumn("dealt", F.xxhash64(*keys, "abs_total")).repartition(KEY_TASKS, "dealt")
    groups = rows.groupBy("dealt", *keys, "abs_total").agg(
        F.count_if(F.col("total_amount") > 0).alias("pos"),
        F.count_if(F.col("total_amount") < 0).alias("neg"))
    return groups.agg(
        F.coalesce(F.sum(F.least("pos", "neg")), F.lit(0)).cast("long").alias("refund_pairs"),
        F.count_if((F.col("pos") > 0) & (F.col("neg") > 0)).alias("groups_with_pairs"))


def evolving_file_report(raw: DataFrame) -> DataFrame:
    """Per landed file: landing time, rows and rows where the newer column is filled."""
    return raw.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count("cbd_congestion_fee").alias("cbd_filled_rows"))


def _shared_scan_sections(raw: DataFrame, limit: float = 100.0) -> DataFrame:
    """(section, item, value, detail) of all sections that need only counts and sums.

    One scan counts the rows of each file, month, vendor and pattern of NULL columns. Every such
    cell then adds to an entry in each section, so the sections cost no further pass.
    """
    distance = F.col("trip_distance")
    pattern = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in raw.columns]))
    cells = raw.groupBy("source_file", month_start(PICKUP).alias("month"), F.col("VendorID").alias("vendor"), pattern.alias("missing")).agg(
        F.count(F.lit(1)).alias("n"), F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last"),
        F.count_if(distance > limit).alias("far"), F.count(distance).alias("known"), F.count_if(distance <= limit).alias("near"),
        F.sum(F.when(distance <= limit, distance)).alias("near_sum"), F.sum(_clamped(distance, limit)).alias("clamped_sum"))
    null_block = F.array_contains("missing", "passenger_count")
    segment = F.when(null_block, "null_block").otherwise("normal")
    n, none = F.col("n"), F.lit(0)
    moved = F.coalesce(F.col("month") != file_month(F.col("source_file")), F.lit(False))

    def entry(section: str, item: Column, part: Column, whole: Column = n) -> Column:
        return F.struct(F.lit(section).alias("section"), item.cast("string").alias("item"),
                        part.cast("double").alias("part"), whole.cast("long").alias("whole"))

    entries = F.array(
        *[entry("nulls", F.lit(c), F.when(F.array_contains("missing", c), n).otherwise(none)) for c in raw.columns],
        entry("null_patterns", F.array_join("missing", ","), n),
        entry("rows_by_month", F.col("month"), n),
        entry("file_period_mismatch", F.col("source_file"), F.when(moved, n).otherwise(none)),
        entry("null_block_by_vendor", F.col("vendor"), F.when(null_block, n).otherwise(none)),
        entry("over_100_miles", segment, F.col("far")),
        entry("capped_mean", F.concat(segment, F.lit(":drop")), F.col("near_sum"), F.col("near")),
        entry("capped_mean", F.concat(segment, F.lit(":clamp")), F.col("clamped_sum"), F.col("known")),
        entry("range", F.lit("row_count"), n),
        entry("range", F.lit("null_pickups"), F.when(F.col("month").isNull(), n).otherwise(none)),
        entry("range", F.lit("min_pickup"), F.lit(None)),
        entry("range", F.lit("max_pickup"), F.lit(None)))
    sums = (cells.select("first", "last", F.explode(entries).alias("e")).groupBy("e.section", "e.item")
            .agg(F.sum("e.part").alias("part"), F.sum("e.whole").alias("whole"), F.min("first").alias("first"), F.max("last").alias("last")))
    section, share = F.col("section"), F.try_divide("part", "whole")
    return sums.select(
        "section", "item", F.when(section.isin("null_block_by_vendor", "capped_mean"), share).otherwise(F.col("part")).alias("value"),
        F.when(section.isin("nulls", "over_100_miles"), (share * 100).cast("string"))
        .when(section.isin("file_period_mismatch", "null_block_by_vendor", "capped_mean"), F.col("whole").cast("string"))
        .when(F.col("item") == "min_pickup", F.col("first").cast("string"))
        .when(F.col("item") == "max_pickup", F.col("last").cast("string")).alias("detail"))


def bronze_profile(raw: DataFrame, flagged: DataFrame, zones: DataFrame, stored: T.StructType) -> DataFrame:
    """One long-format report over raw trips: (section, item, value, detail).

    Sections: schema, range, nulls, null patterns, findings, months, files, vendors, segments,
    outliers, key collisions, refund pairs and zones. Those that need only counts share one scan;
    an empty table has no entries there.
    """
    def rows(df: DataFrame, section: str, item: Column, value: Column, detail: Column = F.lit(None)) -> DataFrame:
        return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                         value.cast("double").alias("value"), detail.cast("string").alias("detail"))

    quantiles = segment_percentiles(raw).select("segment", F.explode(F.create_map(
        *[c for name in SEGMENT_QUANTILES for c in (F.lit(name), F.col(name))])).alias("quantile", "distance"))
    keys = {"seven": SEVEN_KEY, "nine": TRIP_KEY_COLUMNS, "all": tuple(raw.columns)}
    parts = [
        rows(profile_schema(raw.sparkSession, stored), "schema", F.col("column_name"), F.col("ordinal"),
             F.concat("data_type", F.when(F.col("nullable"), "").otherwise(" not null"))),
        _shared_scan_sections(raw),
        rows(profile_findings(flagged), "findings", F.col("flag"), F.col("hits"), F.col("pct")),
        rows(quantiles, "distance_quantiles", F.concat_ws(":", "segment", "quantile"), F.col("distance")),
        rows(key_collisions(raw, keys), "key_collisions", F.col("key_name"), F.col("surplus_rows"), F.col("duplicate_groups")),
        rows(refund_pairs(raw), "refund_pairs", F.lit("refund_pairs"), F.col("refund_pairs")),
        rows(orphan_zone_keys(raw, zones), "orphan_zone_keys", F.concat_ws(":", "role", "location_id"), F.col("trips")),
        rows(segment_zone_profile(raw, zones), "null_block_zones", F.concat_ws(":", "role", "location_id"), F.col("trips"), F.col("zone")),
    ]
    return reduce(DataFrame.unionByName, parts)


# Cross-check SQL (DuckDB dialect) over views trip_records and taxi_zones.
def _flagged_sql() -> str:
    from farebox.operators.cleanse import FLAGGED_TRIPS_SQL
    return FLAGGED_TRIPS_SQL


def _trip_columns() -> list[str]:
    from farebox.sources.tables import TRIP_SCHEMA
    return TRIP_SCHEMA.fieldNames()


SEGMENT_SQL = "CASE WHEN passenger_count IS NULL THEN 'null_block' ELSE 'normal' END"

PROFILE_SCHEMA_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'trip_records'
"""

PROFILE_RANGE_SQL = """
SELECT count(*) AS row_count, min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickups
FROM trip_records
"""

PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) END AS null_pct "
    f"FROM trip_records" for c in _trip_columns())

NULL_PATTERNS_SQL = (
    "SELECT list_filter([" + ", ".join(f"CASE WHEN \"{c}\" IS NULL THEN '{c}' END" for c in _trip_columns())
    + "], lambda x: x IS NOT NULL) AS null_columns, count(*) AS rows FROM trip_records GROUP BY ALL")

PROFILE_FINDINGS_SQL = f"""
WITH f AS ({_flagged_sql()}),
n AS (SELECT count(*) AS total FROM f),
names(flag) AS (VALUES ('IMPOSSIBLE_DURATION'), ('EXCESSIVE_DURATION'), ('IMPOSSIBLE_DISTANCE'), ('NULL_BLOCK'),
                       ('NEGATIVE_FARE'), ('NEGATIVE_TOTAL'), ('ZERO_DISTANCE'), ('ZERO_PASSENGERS'),
                       ('UNKNOWN_VENDOR'), ('OUT_OF_PERIOD')),
h AS (SELECT flag, count(*) AS hits FROM f, UNNEST(f.flags) AS t(flag) GROUP BY flag)
SELECT names.flag, coalesce(h.hits, 0) AS hits,
       CASE WHEN n.total > 0 THEN 100.0 * coalesce(h.hits, 0) / n.total END AS pct
FROM names LEFT JOIN h USING (flag), n
"""

ROWS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, count(*) AS rows
FROM trip_records GROUP BY ALL
"""

FILE_PERIOD_MISMATCH_SQL = """
WITH r AS (
  SELECT source_file, tpep_pickup_datetime AS p,
         CASE WHEN regexp_matches(source_file, '[0-9]{4}-[0-9]{2}')
               AND CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 2) AS INTEGER) BETWEEN 1 AND 12
              THEN make_date(CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 1) AS INTEGER),
                             CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})', 2) AS INTEGER), 1)
         END AS file_month
  FROM trip_records)
SELECT source_file, file_month, count(*) AS rows,
       count(*) FILTER (WHERE p IS NOT NULL AND file_month IS NOT NULL
                        AND CAST(date_trunc('month', p) AS DATE) <> file_month) AS mismatched
FROM r GROUP BY ALL
"""

FLAG_RATE_BY_VENDOR_SQL = """
SELECT VendorID AS vendor_id, count(*) AS rows, count(*) FILTER (WHERE passenger_count IS NULL) AS null_block_rows,
       count(*) FILTER (WHERE passenger_count IS NULL) / count(*) AS rate
FROM trip_records GROUP BY ALL
"""

SEGMENT_ZONE_PROFILE_SQL = """
WITH s AS (SELECT * FROM trip_records WHERE passenger_count IS NULL),
r AS (SELECT 'pickup' AS role, PULocationID AS location_id, trip_distance FROM s
      UNION ALL SELECT 'dropoff', DOLocationID, trip_distance FROM s)
SELECT role, location_id, z.Zone AS zone, count(*) AS trips, avg(trip_distance) AS mean_distance
FROM r LEFT JOIN taxi_zones z ON z.LocationID = r.location_id GROUP BY ALL
"""

SEGMENT_PERCENTILES_SQL = f"""
SELECT {SEGMENT_SQL} AS segment, count(*) AS rows,
       quantile_cont(trip_distance, 0.5) AS p50, quantile_cont(trip_distance, 0.9) AS p90,
       quantile_cont(trip_distance, 0.99) AS p99, max(trip_distance) AS max_distance,
       avg(trip_distance) AS mean_distance
FROM trip_records GROUP BY ALL
"""

OUTLIER_SHARE_SQL = f"""
SELECT {SEGMENT_SQL} AS segment, count(*) AS rows, count(*) FILTER (WHERE trip_distance > 100) AS over_limit,
       100.0 * count(*) FILTER (WHERE trip_distance > 100) / count(*) AS share_pct
FROM trip_records GROUP BY ALL
"""

CAPPED_MEAN_SQL = f"""
SELECT {SEGMENT_SQL} AS segment, 'drop' AS mode, count(trip_distance) FILTER (WHERE trip_distance <= 100) AS rows_used,
       avg(trip_distance) FILTER (WHERE trip_distance <= 100) AS mean_distance
FROM trip_records GROUP BY ALL
UNION ALL
SELECT {SEGMENT_SQL}, 'clamp', count(trip_distance), avg(CASE WHEN trip_distance > 100 THEN 100.0 ELSE trip_distance END)
FROM trip_records GROUP BY ALL
"""

FLAG_RATE_OVER_TIME_SQL = """
SELECT 'month' AS grain, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS period_start, count(*) AS rows,
       count(*) FILTER (WHERE passenger_count IS NULL) AS hits,
       count(*) FILTER (WHERE passenger_count IS NULL) / count(*) AS rate
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'day', CAST(tpep_pickup_datetime AS DATE), count(*), count(*) FILTER (WHERE passenger_count IS NULL),
       count(*) FILTER (WHERE passenger_count IS NULL) / count(*)
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY ALL
"""

FLAG_RATE_PROJECTION_SQL = f"""
WITH m AS (SELECT month(period_start) AS x, rate FROM ({FLAG_RATE_OVER_TIME_SQL})
           WHERE grain = 'month' AND period_start BETWEEN DATE '2024-01-01' AND DATE '2024-03-01'),
fit AS (SELECT regr_slope(rate, x) AS slope, regr_intercept(rate, x) AS intercept, count(*) AS n FROM m)
SELECT CAST(DATE '2024-01-01' + INTERVAL (x - 1) MONTH AS DATE) AS month, intercept + slope * x AS projected_rate,
       slope, intercept
FROM fit, (SELECT unnest([4, 5, 6]) AS x) WHERE n >= 2
"""

TOP_ZONES_BY_RATE_SQL = """
WITH z AS (SELECT PULocationID AS location_id, count(*) AS trips,
                  count(*) FILTER (WHERE passenger_count IS NULL) AS hits
           FROM trip_records WHERE PULocationID IS NOT NULL GROUP BY ALL HAVING count(*) >= 10000)
SELECT CAST(row_number() OVER (ORDER BY hits / trips DESC, location_id) AS INTEGER) AS rank, location_id,
       t.Zone AS zone, trips, hits, hits / trips AS rate
FROM z LEFT JOIN taxi_zones t ON t.LocationID = z.location_id
QUALIFY rank <= 10
"""

ORPHAN_ZONE_KEYS_SQL = """
WITH r AS (SELECT 'pickup' AS role, PULocationID AS location_id FROM trip_records
           UNION ALL SELECT 'dropoff', DOLocationID FROM trip_records)
SELECT role, location_id, count(*) AS trips FROM r
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY ALL
"""

KEY_COLLISIONS_SQL = """
WITH seven AS (SELECT count(*) AS n FROM trip_records GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime,
                 PULocationID, DOLocationID, trip_distance, fare_amount, VendorID HAVING count(*) > 1),
nine AS (SELECT count(*) AS n FROM trip_records GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime,
                 PULocationID, DOLocationID, trip_distance, fare_amount, total_amount, payment_type, VendorID
         HAVING count(*) > 1),
everything AS (SELECT count(*) AS n FROM trip_records GROUP BY {all_columns} HAVING count(*) > 1)
SELECT 'seven' AS key_name, count(*) AS duplicate_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM seven
UNION ALL SELECT 'nine', count(*), CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM nine
UNION ALL SELECT 'all', count(*), CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM everything
""".format(all_columns=", ".join(f'"{c}"' for c in _trip_columns()))

REFUND_PAIRS_SQL = """
WITH g AS (SELECT count(*) FILTER (WHERE total_amount > 0) AS pos, count(*) FILTER (WHERE total_amount < 0) AS neg
           FROM trip_records GROUP BY tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
                                      trip_distance, payment_type, VendorID, abs(total_amount))
SELECT CAST(coalesce(sum(least(pos, neg)), 0) AS BIGINT) AS refund_pairs,
       count(*) FILTER (WHERE pos > 0 AND neg > 0) AS groups_with_pairs
FROM g
"""

SCAN_EVOLVING_SCHEMA_SQL = """
SELECT source_file, max(landed_at) AS landed_at, count(*) AS row_count, count(cbd_congestion_fee) AS cbd_filled_rows
FROM trip_records GROUP BY ALL
"""

CORRUPT_DISTANCE_RECOVERY_SQL = """
WITH p AS (SELECT PULocationID AS a, DOLocationID AS b, count(*) AS n, quantile_cont(trip_distance, 0.5) AS d
           FROM trip_records WHERE trip_distance > 0 AND trip_distance <= 100 GROUP BY ALL)
SELECT f.trip_id, r.PULocationID AS pu_location_id, r.DOLocationID AS do_location_id, r.trip_distance, coalesce(p.n, 0) AS pair_trips, p.d AS recovered_distance
FROM trip_records r LEFT JOIN p ON r.PULocationID = p.a AND r.DOLocationID = p.b
JOIN (SELECT DISTINCT trip_id, trip_distance, pickup_ts, dropoff_ts, pu_location_id, do_location_id, vendor_id, payment_type, fare_amount, total_amount FROM flagged_trips) f
  ON f.pickup_ts IS NOT DISTINCT FROM r.tpep_pickup_datetime AND f.dropoff_ts IS NOT DISTINCT FROM r.tpep_dropoff_datetime
 AND f.pu_location_id IS NOT DISTINCT FROM r.PULocationID AND f.do_location_id IS NOT DISTINCT FROM r.DOLocationID
 AND f.vendor_id IS NOT DISTINCT FROM r.VendorID AND f.payment_type IS NOT DISTINCT FROM r.payment_type
 AND f.trip_distance IS NOT DISTINCT FROM CAST(CAST(r.trip_distance AS VARCHAR) AS DECIMAL(10,2)) AND f.fare_amount IS NOT DISTINCT FROM CAST(CAST(r.fare_amount AS VARCHAR) AS DECIMAL(10,2))
 AND f.total_amount IS NOT DISTINCT FROM CAST(CAST(r.total_amount AS VARCHAR) AS DECIMAL(10,2))
WHERE r.trip_distance > 100
"""

NULL_BLOCK_ZONE_EXCESS_SQL = """
WITH r AS (SELECT PULocationID AS z, CAST(passenger_count IS NULL AS INT) AS hit,
                  avg(CAST(passenger_count IS NULL AS INT)) OVER (PARTITION BY VendorID, date_trunc('month', tpep_pickup_datetime)) AS rate FROM trip_records)
SELECT z AS location_id, count(*) AS trips, CAST(sum(hit) AS BIGINT) AS hits, sum(rate) AS expected_hits,
       CASE WHEN sum(rate) > 0 THEN sum(hit) / sum(rate) END AS excess_ratio FROM r GROUP BY z
"""
