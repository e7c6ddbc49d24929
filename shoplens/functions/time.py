"""Time helpers on epoch columns.

The logs carry event times as epoch seconds or milliseconds.  Window ends are
computed on those integers (no time-zone dependence) and turned into
``TIMESTAMP`` only for output.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range a
# timestamp column can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def seconds_to_ts(col: Column | str) -> Column:
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def millis_to_ts(col: Column | str) -> Column:
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def valid_epoch_seconds(col: Column) -> Column:
    """True where ``col`` as epoch seconds is a time in years 1 to 9999."""
    return col.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))


def hour_end_seconds(epoch_s: Column) -> Column:
    """End of the UTC hour [end - 1 h, end) holding ``epoch_s``."""
    return (F.floor(epoch_s / 3600) + 1) * 3600


def epoch_day_at_offset(epoch_s: Column, offset_hours: int = 8) -> Column:
    """Calendar date of an epoch-second time seen at a fixed UTC offset."""
    return F.date_from_unix_date(F.floor((epoch_s + offset_hours * 3600) / 86400).cast("int"))


def duration_seconds(text: str) -> int:
    """Seconds in a duration such as '10 seconds', '1 minute' or '2 hours'."""
    return int(pd.Timedelta(text).total_seconds())
