"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_id(d: Column) -> Column:
    """The integer key yyyymmdd."""
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def day_of_week(d: Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7."""
    return F.weekday(d) + 1


def day_name(d: Column) -> Column:
    """English day name, blank-padded to 9 characters."""
    return F.rpad(F.date_format(d, "EEEE"), 9, " ")


def month_name(d: Column) -> Column:
    """English month name, blank-padded to 9 characters."""
    return F.rpad(F.date_format(d, "MMMM"), 9, " ")


def is_weekend(d: Column) -> Column:
    """Saturday or Sunday; there is no holiday list."""
    return day_of_week(d) >= 6


def in_calendar(d: Column, start: str, end: str) -> Column:
    """True when the date lies in [start, end]; NULL for a NULL date."""
    return d.between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def calendar_parts(d: Column) -> dict[str, Column]:
    """All calendar dimension attributes of a date, as a ``withColumns`` mapping."""
    return {
        "date_id": date_id(d),
        "day_of_week": day_of_week(d),
        "day_name": day_name(d),
        "day_of_month": F.dayofmonth(d),
        "month": F.month(d),
        "month_name": month_name(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
        "is_weekend": is_weekend(d),
    }
