"""Column expressions shared by the jobs.  All run inside the JVM (no Python UDFs)."""

from shoplens.functions.text import (
    ends_with_any,
    is_decimal_integer,
    offset_hash,
    strict_int,
    strict_long,
)
from shoplens.functions.time import (
    epoch_day_at_offset,
    hour_end_seconds,
    millis_to_ts,
    seconds_to_ts,
    valid_epoch_seconds,
)

__all__ = [
    "ends_with_any",
    "is_decimal_integer",
    "offset_hash",
    "strict_int",
    "strict_long",
    "epoch_day_at_offset",
    "hour_end_seconds",
    "millis_to_ts",
    "seconds_to_ts",
    "valid_epoch_seconds",
]
