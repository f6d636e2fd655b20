"""Silver behaviour on hand-built edge cases (all rows here are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from farebox.operators import checks
from tests.trip_rows import frame, trip

T = dt.datetime


def test_money_check_counts_values_lost_in_typing(spark):
    raw = frame(spark, [trip(fare_amount=float("nan"), total_amount=1e12)])
    rows = {r.column_name: r.violations for r in checks.money_not_lost(raw).collect()}
    assert rows["fare_amount"] == 1 and rows["total_amount"] == 1 and rows["trip_distance"] == 0


def test_key_collisions_group_signed_zero_and_nan_like_grouping_does(spark):
    from farebox.operators import profile
    raw = frame(spark, [trip(fare_amount=0.0), trip(fare_amount=-0.0),
                        trip(trip_distance=float("nan")), trip(trip_distance=float("nan"))])
    out = {r.key_name: (r.duplicate_groups, r.surplus_rows)
           for r in profile.key_collisions(raw, {"seven": profile.SEVEN_KEY}).collect()}
    assert out == {"seven": (2, 2)}
