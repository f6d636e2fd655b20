"""Results over wall-clock timestamps do not depend on the session time zone."""

import pytest

from farebox import jobs


@pytest.mark.parametrize("name", ["trips_with_weather", "zone_hourly_demand", "stream_cancellation_alerts",
                                  "incremental_trip_load", "trip_duration_minutes"])
def test_same_answer_in_other_session_zones(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    job = getattr(jobs, name)
    if name == "stream_cancellation_alerts":
        from farebox.streaming import vehicles
        from farebox.session import new_work_dir

        def job(spark, data_dir):
            work = new_work_dir(spark, "tz-cancel")
            vehicles.run_cancellation_stream(spark, f"{data_dir}/vehicle_events*.parquet", f"{work}/w",
                                             f"{work}/cp")
            return vehicles.cancellation_alerts(spark, f"{work}/w", min_events=1, threshold=0.0)
    base = sorted(tuple(r) for r in job(spark, data_dir).collect())
    for zone in ("America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            other = sorted(tuple(r) for r in job(spark, data_dir).collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert other == base
