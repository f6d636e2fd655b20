"""Column expressions shared by the operators; all are JVM-side built-ins."""

from farebox.functions.columns import (
    as_utc_instant, decode_boolean, double_text, from_utc_instant, duration_minutes, hash_key, hour_at, hour_start, month_start,
    sentinel_to_null, to_money, value_text, wall_clock, wall_micros,
)

__all__ = [
    "as_utc_instant", "decode_boolean", "double_text", "from_utc_instant", "duration_minutes", "hash_key", "hour_at", "hour_start", "month_start",
    "sentinel_to_null", "to_money", "value_text", "wall_clock", "wall_micros",
]
