"""Flag counts and number rendering on rows worked out by hand (rows are made up)."""

import datetime as dt
from decimal import Decimal

from farebox.functions import double_text

RUN = dt.date(2024, 4, 10)


def test_doubles_of_any_size_are_written_without_exponent(spark):
    values = [0.0, -0.5, 1.0, 12345678.9, 1e7, 1e22, 1.5e28, -1.7976931348623157e308, 123456789.123, 1e-3, 1e-4, -1.25e-20, 5e-324, 1.0000001e7]
    found = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text("v").alias("t")).collect()
    for r in found:
        plain = format(Decimal(repr(r.v)), "f")
        plain = plain if "." in plain else plain + ".0"
        assert "E" not in r.t and float(r.t) == r.v and (r.t == plain or r.v == 5e-324), r
