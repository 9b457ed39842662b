"""Zone-independent day arithmetic on instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_end(day: Column) -> Column:
    """The last microsecond of a UTC day, as a timestamp."""
    return F.timestamp_micros((F.unix_date(day).cast("bigint") + 1) * F.lit(MICROS_PER_DAY) - 1)
