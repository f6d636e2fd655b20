"""Named jobs over a folder of input tables, one function per published query.

Each function takes a session and the folder holding the input tables
(``<data_dir>/<table>.parquet``) and returns a lazy DataFrame; jobs that
publish tables write them under a fresh folder in the session's shared
checkpoint location and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import wall_clock
from farebox.operators import (
    checks, cleanse, demand, dimensions, fleet, freshness, measures, profile, revenue, star, supply, telemetry, weather,
)
from farebox.plans import control, daily, incremental, landing, publish, refresh
from farebox.plans import gold as gold_plan
from farebox.plans import silver as silver_plan
from farebox.session import checkpoint_root, new_work_dir
from farebox.sources import tables
from farebox.streaming import trips as trip_stream
from farebox.streaming import vehicles as vehicle_stream

# Run date used when a job is asked for a repeatable result.
DEFAULT_RUN_DATE = dt.date(2024, 4, 10)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_trips(spark, tables.table_path(data_dir, "trip_records"))


def _silver(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ()):
    return cleanse.silver_frames(_trips(spark, data_dir), carry)


# --- scans ---------------------------------------------------------------

def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed trip rows under the fixed raw schema, every row and value as stored."""
    return _trips(spark, data_dir)


def scan_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup under its fixed schema, with the library's column names."""
    zones = tables.read_zone_lookup(spark, tables.table_path(data_dir, "taxi_zones"))
    return zones.select(F.col("LocationID").alias("location_id"), F.col("Borough").alias("borough"),
                        F.col("Zone").alias("zone"), F.col("service_zone"))


# --- Silver --------------------------------------------------------------

def trip_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key text and MD5 trip_id of every raw row."""
    return cleanse.with_business_key(_trips(spark, data_dir)).select("key_text", "trip_id")


def trip_duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed minute-boundary counts between pickup and drop-off for every raw row."""
    return cleanse.trip_durations(_trips(spark, data_dir))


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with the library's column types, decodings, duration and billability."""
    return cleanse.typed_trips(_trips(spark, data_dir)).select(*cleanse.TYPED_COLUMNS)


def flagged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule flags, quarantine reasons and the clean/quarantine decision of every typed row."""
    flagged, _, _ = _silver(spark, data_dir)
    return flagged.select("trip_id", "flags", "quarantine_flags", "disposition")


def quarantine_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing a quarantine rule, with every reason; repeats kept."""
    return _silver(spark, data_dir)[2]


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver clean table: rows passing all quarantine rules, one per trip_id, with keep-flags."""
    return _silver(spark, data_dir)[1]


def dq_results(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Telemetry for one run; the job replaces its dq_results table and returns it."""
    return publish.replace_table(telemetry.dq_results(_silver(spark, data_dir)[1], run_date or dt.date.today()),
                                 f"{checkpoint_root(spark)}/warehouse", "dq_results")


def flag_trend(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Telemetry rows for the NULL_BLOCK flag in month order, to follow it over time."""
    return telemetry.flag_trend(telemetry.dq_results(_silver(spark, data_dir)[1], run_date or dt.date.today()), "NULL_BLOCK")


def trip_flag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean trip and keep-flag, for flag-level analysis."""
    return telemetry.trip_flag_rows(_silver(spark, data_dir)[1])


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of each quarantine rule and of any of them, over every typed row."""
    return telemetry.rule_hit_counts(_silver(spark, data_dir)[0])


def row_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every source row went: clean, quarantined or collapsed as a repeat."""
    return telemetry.row_disposition(_silver(spark, data_dir)[0])


def duplicate_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean candidate rows, their exact distinct trip_ids, and the surplus copies."""
    return telemetry.duplicate_surplus(_silver(spark, data_dir)[0])


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver invariants as (check, violations, passed) rows; raises if any failed."""
    raw = _trips(spark, data_dir)
    # The checks read the flagged rows several times; write them once to the shared
    # checkpoint folder (no session-wide cache entry that later queries could pick up).
    checkpoint_root(spark)
    flagged = cleanse.flagged_trips(cleanse.typed_trips(raw)).checkpoint(eager=True)
    clean, quarantine = cleanse.clean_trips(flagged), cleanse.quarantine_trips(flagged)
    return checks.passed_checks(checks.silver_checks(raw, flagged, clean, quarantine))


def money_not_lost_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed money or distance column, present raw values that typing turned into NULL."""
    return checks.money_not_lost(_trips(spark, data_dir))


# --- profiling -----------------------------------------------------------

def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_zone_lookup(spark, tables.table_path(data_dir, "taxi_zones"))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and nullability of each stored raw column."""
    return profile.profile_schema(spark, tables.declared_schema(spark, tables.table_path(data_dir, "trip_records")))


def scan_evolving_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: landing time, rows, and rows where the newer fee column is filled."""
    return profile.evolving_file_report(_trips(spark, data_dir))


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long-format profiling report over the raw trips, before any cleaning."""
    raw = _trips(spark, data_dir)
    stored = tables.declared_schema(spark, tables.table_path(data_dir, "trip_records"))
    return profile.bronze_profile(raw, cleanse.flagged_trips(cleanse.typed_trips(raw)), _zones(spark, data_dir), stored)


def profile_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row count and the earliest and latest pickup."""
    return profile.profile_range(_trips(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share for every raw column."""
    return profile.profile_nulls(_trips(spark, data_dir))


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per pattern of raw columns that are NULL together."""
    return profile.null_patterns(_trips(spark, data_dir))


def profile_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and share of raw rows for each of the ten quality rules."""
    return profile.profile_findings(_silver(spark, data_dir)[0])


def rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per pickup month, exposing stray years and late months."""
    return profile.rows_by_month(_trips(spark, data_dir))


def file_period_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, rows whose pickup month differs from the month in the file name."""
    return profile.file_period_mismatch(_trips(spark, data_dir))


def flag_rate_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-block rows and rate per raw vendor code."""
    return profile.flag_rate_by_vendor(_trips(spark, data_dir))


def segment_zone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-block trips and mean distance per pickup and drop-off zone."""
    return profile.segment_zone_profile(_trips(spark, data_dir), _zones(spark, data_dir))


def segment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distance quantiles, maximum and mean of null-block and normal rows."""
    return profile.segment_percentiles(_trips(spark, data_dir))


def segment_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distance quantiles (bounded rank error) beside exact count, maximum and mean."""
    return profile.segment_percentiles(_trips(spark, data_dir), approx_accuracy=10_000)


def corrupt_distance_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a distance over 100 miles, with the median distance of other trips between the same zones."""
    return profile.corrupt_distance_recovery(_trips(spark, data_dir))


def null_block_zone_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-block rows of each pickup zone against what its vendors and months explain."""
    return profile.null_block_zone_excess(_trips(spark, data_dir))


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from event to arrival, per source and day."""
    return freshness.data_freshness(_trips(spark, data_dir), _events(spark, data_dir))


def outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows above 100 miles per segment and their share."""
    return profile.outlier_share(_trips(spark, data_dir), 100.0)


def capped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance per segment with outliers dropped or clamped at 100 miles."""
    return profile.capped_mean(_trips(spark, data_dir), 100.0)


def flag_rate_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-block rate per pickup month and per pickup day."""
    return profile.flag_rate_over_time(_trips(spark, data_dir))


def flag_rate_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line projection of the monthly null-block rate three months ahead."""
    return profile.flag_rate_projection(profile.flag_rate_over_time(_trips(spark, data_dir)))


def top_zones_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy pickup zones (at least 10,000 trips) ranked by null-block rate, top 10."""
    return profile.top_zones_by_rate(_trips(spark, data_dir), _zones(spark, data_dir), 10_000, 10)


def orphan_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids used by raw trips that the lookup lacks, per role."""
    return profile.orphan_zone_keys(_trips(spark, data_dir), _zones(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups and surplus rows under the seven-column, nine-column and all-column keys."""
    raw = _trips(spark, data_dir)
    return profile.key_collisions(raw, {"seven": profile.SEVEN_KEY, "nine": cleanse.TRIP_KEY_COLUMNS,
                                        "all": tuple(raw.columns)})


def refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges matched by an opposite-signed reversal of the same trip."""
    return profile.refund_pairs(_trips(spark, data_dir))


# --- dimensions and the star ------------------------------------------------

def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_zone_updates(spark, tables.table_path(data_dir, "zone_updates"))


def zone_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of each zone's tracked attributes, for change detection."""
    return dimensions.zone_row_hash(_zones(spark, data_dir))


def dim_zone_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """First version of every zone plus the unknown member."""
    return dimensions.dim_zone_initial(_zones(spark, data_dir))


def zone_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed, unchanged or conflicting locations of zone load 2 against the first versions."""
    initial = dimensions.dim_zone_initial(_zones(spark, data_dir))
    return dimensions.zone_change_detection(initial, _updates(spark, data_dir), 2)


def _zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    initial = dimensions.dim_zone_initial(_zones(spark, data_dir))
    return dimensions.zone_history_merge(initial, _updates(spark, data_dir))[0]


def zone_history_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-load rows that cannot become a version of their zone, with the reason."""
    return dimensions.zone_history_rejections(_updates(spark, data_dir))


def zone_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes a new dim_zone snapshot and the rejected load rows; returns the snapshot."""
    initial = dimensions.dim_zone_initial(_zones(spark, data_dir))
    dim, rejected = dimensions.zone_history_merge(initial, _updates(spark, data_dir))
    work, run = new_work_dir(spark, "dim-zone"), publish.new_run_id()
    publish.stage_table(rejected, work, "dim_zone_rejected", run)
    path = publish.stage_table(dim.coalesce(1), work, "dim_zone", run)
    return spark.read.parquet(path).select(*dimensions.ZONE_COLUMNS)


def zone_asof_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone versions in force on each clean trip's pickup date, for both zone roles."""
    clean = _silver(spark, data_dir)[1]
    return star.zone_asof_lookup(clean, _zone_history(spark, data_dir)).select(
        "trip_id", "pickup_zone_sk", "dropoff_zone_sk")


def fact_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """trip_sk 1..N over clean trips in pickup order, gapless and repeatable."""
    return star.fact_sequence_numbers(_silver(spark, data_dir)[1])


def fact_trip(spark: SparkSession, data_dir: str, numbered: bool = True) -> DataFrame:
    """The trip fact at Silver grain with surrogate keys, measures and flag indicators."""
    clean = _silver(spark, data_dir)[1]
    return star.fact_trip(clean, _zone_history(spark, data_dir), dimensions.dim_vendor(spark),
                          dimensions.dim_payment(spark), numbered=numbered)


def unknown_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows falling to the unknown member, per dimension role."""
    return star.unknown_member_usage(fact_trip(spark, data_dir, numbered=False))


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold invariants as (check, violations, passed) rows; raises if any failed."""
    # Both the fact and the clean-side totals read the clean rows; checkpoint them once.
    checkpoint_root(spark)
    clean = _silver(spark, data_dir)[1].checkpoint(eager=True)
    dim_zone = _zone_history(spark, data_dir)
    fact = star.fact_trip(clean, dim_zone, dimensions.dim_vendor(spark), dimensions.dim_payment(spark),
                          numbered=False)
    return checks.passed_checks(checks.gold_checks(clean, fact, star.fact_dimension_keys(
        dimensions.dim_date(spark), dimensions.dim_vendor(spark), dimensions.dim_payment(spark), dim_zone),
        dim_zone))


def borough_filtered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose pickup borough user analyst_03 is granted."""
    grants = tables.read_borough_grants(spark, tables.table_path(data_dir, "borough_grants"))
    return star.borough_filtered_trips(fact_trip(spark, data_dir, numbered=False), _zone_history(spark, data_dir),
                                       grants, "analyst_03")


# --- measures ------------------------------------------------------------

def revenue_by_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross takings, refunds and net revenue per pickup zone and month."""
    return measures.revenue_by_zone_month(_silver(spark, data_dir)[1])


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's monthly revenue change, split into trip volume and revenue per trip."""
    return revenue.revenue_change_drivers(revenue_by_zone_month(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and money of closed months that landed after the stored high-water mark."""
    return revenue.revenue_restatement(_silver(spark, data_dir, carry=("landed_at",))[0], _mark(spark, data_dir))


def robust_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 5-95% trimmed mean of positive distances per pickup zone."""
    return measures.robust_distance(_silver(spark, data_dir)[1])


def revenue_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per mile per pickup zone, as a ratio of sums."""
    return measures.revenue_per_mile(_silver(spark, data_dir)[1])


def time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue on the calendar with month-to-date, rolling 28-day and prior-year values."""
    fact = star.fact_amounts(_silver(spark, data_dir)[1])
    return measures.time_intelligence(fact, dimensions.dim_date(spark))


# --- weather -------------------------------------------------------------

def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_weather(spark, tables.table_path(data_dir, "weather_hourly"))


def clean_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes one weather row per hour of the trip period, repeats removed and gaps marked."""
    work = new_work_dir(spark, "weather")
    path = publish.stage_table(weather.clean_weather_hourly(_weather(spark, data_dir)), work,
                               "weather_hourly_clean", publish.new_run_id())
    return spark.read.parquet(path)


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trip with its pickup hour's weather and bands."""
    return weather.trips_with_weather(_silver(spark, data_dir)[1], _weather(spark, data_dir))


def trips_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per temperature and precipitation band."""
    return weather.trips_by_weather_band(_silver(spark, data_dir)[1], _weather(spark, data_dir))


# --- fleet ---------------------------------------------------------------

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_vehicle_events(spark, tables.table_path(data_dir, "vehicle_events"))


def revenue_per_vehicle_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's daily revenue over the hours from first pickup to last drop-off."""
    return fleet.revenue_per_vehicle_hour(_silver(spark, data_dir, carry=("vehicle_id",))[1])


def idle_time_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle-day's share of its working span not covered by any trip."""
    return fleet.idle_time_pct(_silver(spark, data_dir, carry=("vehicle_id",))[1])


def vehicle_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest state and zone, robust to late and repeated events."""
    return fleet.vehicle_latest_state(_events(spark, data_dir))


def idle_supply_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle vehicle-hours beside pickups, per zone and hour."""
    return supply.idle_supply_vs_demand(_events(spark, data_dir), _silver(spark, data_dir)[1])


def next_hour_supply_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle vehicles known at each hour less the pickups forecast for it, per zone."""
    return supply.next_hour_supply_gap(_events(spark, data_dir), zone_hourly_demand(spark, data_dir))


def cancellation_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cancellation alerts recomputed over the whole event feed, to reconcile with the stream."""
    return fleet.cancellation_alerts_batch(_events(spark, data_dir))


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations over trip events per zone, from the vehicle event feed."""
    return fleet.cancellation_rate(_events(spark, data_dir))


# --- demand --------------------------------------------------------------

def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pickups per zone and hour on the dense, zero-filled trip-period grid."""
    return demand.zone_hourly_demand(_silver(spark, data_dir)[1], _zones(spark, data_dir))


def holiday_demand_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's pickups on each holiday against its usual pickups on that weekday."""
    return demand.holiday_demand_shift(_silver(spark, data_dir)[1], _zones(spark, data_dir), dimensions.dim_date(spark))


def demand_forecast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of a trailing same-hour-of-week mean against seasonal naive, per zone."""
    return demand.demand_forecast_mape(zone_hourly_demand(spark, data_dir))


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned next-hour demand forecasts for every zone and March hour."""
    return demand.demand_forecast_model(zone_hourly_demand(spark, data_dir))


# --- pipelines -----------------------------------------------------------

def _copy_table(spark: SparkSession, data_dir: str, name: str, schema, dest: str) -> str:
    """Start a job's own copy of a small state table (manifest, control log)."""
    tables.read_table(spark, tables.table_path(data_dir, name), schema).coalesce(1).write.mode(
        "overwrite").parquet(dest)
    return dest


def _mark(spark: SparkSession, data_dir: str):
    control = tables.read_load_control(spark, tables.table_path(data_dir, "load_control"))
    return landing.high_water_mark(control, "trip_records")


def land_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands files the manifest does not record as done; returns what was landed."""
    work = new_work_dir(spark, "land")
    manifest = _copy_table(spark, data_dir, "ingest_log", tables.INGEST_LOG_SCHEMA, f"{work}/_manifest")
    return landing.land_trip_files(_trips(spark, data_dir), manifest, f"{work}/landing")


def incremental_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands files that arrived after the stored high-water mark, then advances it."""
    work = new_work_dir(spark, "incremental")
    control = _copy_table(spark, data_dir, "load_control", tables.LOAD_CONTROL_SCHEMA, f"{work}/_control")
    return landing.incremental_trip_load(_trips(spark, data_dir), control, f"{work}/landing")


def control_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every source of the control table past its own mark; returns what was loaded and the new marks."""
    sources = {"trip_records": control.Source(_trips(spark, data_dir), "landed_at"),
               "vehicle_events": control.Source(_events(spark, data_dir), "ingest_ts"),
               "weather_hourly": control.Source(_weather(spark, data_dir), "hour_ts")}
    marks = tables.read_load_control(spark, tables.table_path(data_dir, "load_control"))
    return control.load_by_control_table(sources, marks, new_work_dir(spark, "control-load"))


def daily_refresh(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Brings a star schema that holds the trips up to the stored mark up to date; returns its fact."""
    work, raw, mark = new_work_dir(spark, "daily"), _trips(spark, data_dir), _mark(spark, data_dir)
    zones, updates = _zones(spark, data_dir), _updates(spark, data_dir)
    if mark is not None:
        daily.daily_refresh(raw.filter(F.col("landed_at") <= wall_clock(mark)), f"{work}/_control", zones, updates, work, run_date)
    return daily.daily_refresh(raw, f"{work}/_control", zones, updates, work, run_date)


def silver_build(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Stages, checks and publishes the Silver tables; returns the published clean table."""
    work = new_work_dir(spark, "silver")
    paths = silver_plan.silver_build(_trips(spark, data_dir), work, run_date)
    return silver_plan.read_clean(spark, paths["silver_trip"])


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds, checks and publishes the star schema; returns the published fact."""
    work = new_work_dir(spark, "gold")
    silver_paths = silver_plan.silver_build(_trips(spark, data_dir), work, DEFAULT_RUN_DATE)
    clean = silver_plan.read_clean(spark, silver_paths["silver_trip"])
    paths = gold_plan.gold_build(clean, _zones(spark, data_dir), _updates(spark, data_dir), work)
    return spark.read.parquet(paths["fact_trip"]).select(*star.FACT_COLUMNS)


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds a later batch's unseen trips to the clean table built from earlier files."""
    work = new_work_dir(spark, "upsert")
    raw, mark = _trips(spark, data_dir), _mark(spark, data_dir)
    target = f"{work}/silver_trip"
    if mark is not None:
        earlier = cleanse.silver_frames(raw.filter(F.col("landed_at") <= wall_clock(mark)))[0]
        incremental.upsert_trips(spark, target, cleanse.clean_trips(earlier, by_date=True))
    batch = cleanse.silver_frames(landing.rows_after(raw, mark))[1]
    return incremental.upsert_trips(spark, target, batch)


def dq_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry history over two runs, the second repeated, one partition per run date."""
    work = new_work_dir(spark, "dq-history")
    raw, mark = _trips(spark, data_dir), _mark(spark, data_dir)
    history = f"{work}/dq_history"
    first = raw.filter(F.col("landed_at") <= wall_clock(mark)) if mark is not None else raw.limit(0)
    incremental.dq_history_append(spark, history, telemetry.dq_results(
        cleanse.silver_frames(first)[1], dt.date(2024, 3, 4)))
    second = telemetry.dq_results(cleanse.silver_frames(raw)[1], dt.date(2024, 4, 10))
    incremental.dq_history_append(spark, history, second)
    return incremental.dq_history_append(spark, history, second)


def full_refresh(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Lands, builds Silver and Gold, checks and publishes everything; returns table row counts."""
    work = new_work_dir(spark, "refresh")
    _copy_table(spark, data_dir, "ingest_log", tables.INGEST_LOG_SCHEMA, f"{work}/_manifest")
    return refresh.full_refresh(_trips(spark, data_dir), _zones(spark, data_dir), _updates(spark, data_dir), work, run_date)


# --- streams -------------------------------------------------------------

def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver rules applied to landed files as a stream; returns the merged clean table."""
    work = new_work_dir(spark, "stream-silver")
    landing.land_trip_files(_trips(spark, data_dir), f"{work}/_manifest", f"{work}/landing")
    trip_stream.run_silver_stream(spark, f"{work}/_manifest", f"{work}/landing", f"{work}/out",
                                  f"{work}/_checkpoint")
    return trip_stream.streamed_clean(spark, f"{work}/out")


def _event_pattern(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/vehicle_events*.parquet"


def stream_idle_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live list of idle vehicles kept by a stream over the vehicle event files."""
    work = new_work_dir(spark, "stream-idle")
    vehicle_stream.run_vehicle_state_stream(spark, _event_pattern(data_dir), f"{work}/state",
                                            f"{work}/_checkpoint")
    return vehicle_stream.idle_vehicles(spark, f"{work}/state")


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly zone windows whose cancellation rate passes the threshold, from a stream."""
    work = new_work_dir(spark, "stream-cancel")
    vehicle_stream.run_cancellation_stream(spark, _event_pattern(data_dir), f"{work}/windows",
                                           f"{work}/_checkpoint")
    return vehicle_stream.cancellation_alerts(spark, f"{work}/windows")


# --- fixed dimensions ----------------------------------------------------

def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar with holidays, each day with the number of clean trips picked up on it."""
    trips = _silver(spark, data_dir)[1].groupBy(F.col("partition_date").alias("date")).agg(F.count("*").alias("trips"))
    days = dimensions.dim_date(spark)
    return days.join(trips, "date", "left").select(*days.columns, F.coalesce("trips", F.lit(0)).alias("trips"))


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendors with their clean trips; trips without a known vendor count for the unknown one."""
    return dimensions.members_with_trips(dimensions.dim_vendor(spark), "vendor_sk", "vendor_id", _silver(spark, data_dir)[1])


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payment types with their clean trips; trips without a known type count for the unknown one."""
    return dimensions.members_with_trips(dimensions.dim_payment(spark), "payment_sk", "payment_type", _silver(spark, data_dir)[1])
