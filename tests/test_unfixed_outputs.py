"""Queries without a fixed result: held-out accuracy, rank-error bounds, round trips."""

import bisect

import pytest
from pyspark.sql import functions as F

from farebox import jobs
from farebox.operators import demand


def test_forecast_model_beats_seasonal_naive_on_held_out_march(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    counts = jobs.zone_hourly_demand(spark, data_dir).cache()
    forecasts = demand.demand_forecast_model(counts).cache()
    assert forecasts.filter(F.col("hour_ts") < "2024-03-01").count() == 0
    assert forecasts.filter(F.col("forecast") < 0).count() == 0
    assert forecasts.count() == counts.filter(F.col("hour_ts") >= "2024-03-01").count()
    score = demand.forecast_mape(forecasts, counts).first()
    assert score.mape_model < score.mape_naive


def test_approximate_quantiles_stay_within_the_rank_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    raw = jobs.scan_trips(spark, data_dir)
    approx = {r.segment: r for r in jobs.segment_percentiles_approx(spark, data_dir).collect()}
    exact = {r.segment: r for r in jobs.segment_percentiles(spark, data_dir).collect()}
    for segment, row in approx.items():
        is_null_block = F.col("passenger_count").isNull()
        seg = raw.filter(is_null_block if segment == "null_block" else ~is_null_block)
        values = sorted(r[0] for r in seg.select("trip_distance").dropna().collect())
        n = len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = bisect.bisect_left(values, got) + 1, bisect.bisect_right(values, got)
            assert lo <= hi, "reported value must be one of the segment's distances"
            best = min(abs(r - q * n) for r in (lo, hi, min(max(round(q * n), lo), hi)))
            assert best <= 0.01 * n + 1
        assert (row.rows, row.max_distance) == (exact[segment].rows, exact[segment].max_distance)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bronze_profile_repeats_the_individual_reports(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    report: dict = {}
    for r in jobs.bronze_profile(spark, data_dir).collect():
        assert r.item not in report.setdefault(r.section, {})
        report[r.section][r.item] = (r.value, r.detail)

    def values(section):
        return {item: value for item, (value, _) in report[section].items()}

    def expected(job, item, value):
        return {item(r): value(r) for r in job(spark, data_dir).collect()}

    def text(value):
        return None if value is None else str(value)

    assert {i: d for i, (_, d) in report["schema"].items()} == expected(
        jobs.profile_schema, lambda r: r.column_name, lambda r: r.data_type + ("" if r.nullable else " not null"))
    assert values("findings") == expected(jobs.profile_findings, lambda r: r.flag, lambda r: r.hits)
    assert values("nulls") == expected(jobs.profile_nulls, lambda r: r.column_name, lambda r: r.null_count)
    assert values("null_patterns") == expected(jobs.null_patterns, lambda r: ",".join(r.null_columns), lambda r: r.rows)
    assert values("rows_by_month") == expected(jobs.rows_by_month, lambda r: text(r.pickup_month), lambda r: r.rows)
    assert values("file_period_mismatch") == expected(jobs.file_period_mismatch, lambda r: r.source_file, lambda r: r.mismatched)
    assert values("null_block_by_vendor") == pytest.approx(expected(jobs.flag_rate_by_vendor, lambda r: text(r.vendor_id), lambda r: r.rate))
    assert values("over_100_miles") == expected(jobs.outlier_share, lambda r: r.segment, lambda r: r.over_limit)
    assert values("capped_mean") == pytest.approx(expected(jobs.capped_mean, lambda r: f"{r.segment}:{r.mode}", lambda r: r.mean_distance))
    assert values("key_collisions") == expected(jobs.key_collisions, lambda r: r.key_name, lambda r: r.surplus_rows)
    assert values("refund_pairs") == expected(jobs.refund_pairs, lambda r: "refund_pairs", lambda r: r.refund_pairs)
    reach = jobs.profile_range(spark, data_dir).first()
    assert values("range") == {"row_count": reach.row_count, "null_pickups": reach.null_pickups, "min_pickup": None, "max_pickup": None}
    assert [report["range"][i][1] for i in ("min_pickup", "max_pickup")] == [str(reach.min_pickup), str(reach.max_pickup)]
