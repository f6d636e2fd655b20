"""Fact sequence keys are gapless, ordered and independent of partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.operators import star


def test_numbers_are_gapless_ordered_and_repeatable(spark):
    base = dt.datetime(2024, 1, 1)
    # Made-up trips: one date holds most rows, and many rows share a pickup time.
    rows = [(f"id{i:05d}", base + dt.timedelta(minutes=(i % 7) if i % 3 else i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "trip_id string, pickup_ts timestamp_ntz")
    expected = [r[0] for r in sorted(rows, key=lambda r: (r[1], r[0]))]
    for parts in (1, 3, 16):
        got = star.sequence_numbers(df.repartition(parts), ["pickup_ts", "trip_id"], partitions=parts + 2)
        ordered = [r.trip_id for r in got.orderBy("trip_sk").collect()]
        assert ordered == expected
        agg = got.agg(F.min("trip_sk"), F.max("trip_sk"), F.count_distinct("trip_sk")).first()
        assert tuple(agg) == (1, 3000, 3000)
