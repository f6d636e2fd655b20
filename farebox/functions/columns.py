"""Column-level building blocks.

Everything here composes ``pyspark.sql.functions`` built-ins, so the
expressions stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c: str | Column) -> Column:
    """Render a double in shortest round-trip decimal form, never in exponent form.

    Spark's string cast already gives the shortest digits, but writes them with an
    exponent below 1e-3 and from 1e7 up ('1.5E7'). There the point is moved by the
    exponent, so 1e7 reads '10000000.0' and 1e-4 reads '0.0001'. At least one
    fractional digit is always present.
    """
    s = _col(c).cast("string")
    mantissa, exponent = F.substring_index(s, "E", 1), F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    # One digit stands before the point of an exponent form.
    digits = F.regexp_replace(F.translate(mantissa, "-.", ""), "(?<=.)0$", "")
    padded = F.rpad(digits, F.greatest(exponent + 2, F.length(digits)), "0")
    large = F.concat(F.substring(padded, F.lit(1), exponent + 1), F.lit("."), F.substring(padded, exponent + 2, F.length(padded)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    # Only exponent forms contain 'E' ('NaN' and 'Infinity' do not).
    return F.when(s.contains("E"), F.concat(sign, F.when(exponent > 0, large).otherwise(small))).otherwise(s)


def value_text(c: str | Column, dtype: T.DataType) -> Column:
    """Text form of a raw value for hashing: doubles via double_text, others cast."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return double_text(c)
    return _col(c).cast("string")


def hash_key(parts: list[Column]) -> Column:
    """Lower-case hex MD5 of the parts joined by '|', NULL rendered as empty text."""
    return F.md5(F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts]))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Signed count of minute boundaries crossed from ``start`` to ``end``.

    Built from wall-clock date, hour and minute fields, so it does not depend on
    the session time zone or on daylight-saving changes. NULL if either is NULL.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(e.cast("date"), s.cast("date")).cast("long")
    minute_of_day_e = F.hour(e).cast("long") * 60 + F.minute(e)
    minute_of_day_s = F.hour(s).cast("long") * 60 + F.minute(s)
    return days * 1440 + minute_of_day_e - minute_of_day_s


def wall_clock(value: dt.datetime) -> Column:
    """A timestamp literal without zone; the same wall-clock value in any session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def hour_start(ts: str | Column) -> Column:
    """Wall-clock timestamp truncated to the hour, built from its own fields (zone-free)."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


EPOCH = dt.datetime(1970, 1, 1)
HOUR_MICROS = 3_600_000_000


def wall_micros(ts: str | Column) -> Column:
    """Microseconds from the start of 1970 to a wall-clock timestamp, both without zone, as a bigint."""
    t = _col(ts)
    return (F.unix_date(t.cast("date")).cast("long") * (24 * HOUR_MICROS) + F.hour(t) * F.lit(HOUR_MICROS) + F.minute(t) * F.lit(60_000_000).cast("long")
            + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long"))


def hour_at(number: str | Column) -> Column:
    """Wall-clock start of the hour with this number, counted from the start of 1970."""
    return F.timestamp_add("HOUR", _col(number), wall_clock(EPOCH))


def as_utc_instant(ts: str | Column) -> Column:
    """A zone-less wall-clock timestamp as the instant with the same UTC reading.

    Needed where Spark requires zoned timestamps (event-time watermarks); the
    result does not depend on the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", wall_clock(EPOCH), _col(ts)))


def from_utc_instant(ts: str | Column) -> Column:
    """Inverse of ``as_utc_instant``: the instant's UTC reading as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), wall_clock(EPOCH))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or wall-clock timestamp, as a DATE."""
    return F.trunc(_col(c).cast("date"), "month")


def sentinel_to_null(c: str | Column, sentinel, dtype: str | None = None) -> Column:
    """NULL where the value equals ``sentinel``, optionally cast to ``dtype``."""
    out = F.when(_col(c) == F.lit(sentinel), F.lit(None)).otherwise(_col(c))
    return out.cast(dtype) if dtype else out


def decode_boolean(c: str | Column, yes: str = "Y", no: str = "N") -> Column:
    """Exactly ``yes`` is true, exactly ``no`` false, anything else NULL."""
    return (F.when(_col(c) == F.lit(yes), F.lit(True))
            .when(_col(c) == F.lit(no), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def to_money(c: str | Column, dtype: T.DecimalType = MONEY) -> Column:
    """Cast to a two-decimal amount, half away from zero on the shortest decimal form.

    A value that cannot be represented (NaN, infinity, overflow) becomes NULL;
    the money-conservation check counts those rather than failing the load.
    """
    return _col(c).try_cast(dtype)
