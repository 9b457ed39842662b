"""The calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.calendar import calendar_parts
from tickwright.schemas import CALENDAR_COLUMNS, CALENDAR_END, CALENDAR_START


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from start to end, both inclusive, with its key and parts.

    The row count is fixed by the two dates (7,670 for the default range), so the table
    is safe to broadcast.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    return days.withColumns(calendar_parts(F.col("date"))).select(*CALENDAR_COLUMNS)


def missing_calendar_keys(facts: DataFrame, cal: DataFrame) -> DataFrame:
    """Distinct fact date_id values (NULL included) with no calendar row."""
    return (facts.select("date_id").distinct()
            .join(F.broadcast(cal.select("date_id")), "date_id", "left_anti"))


# DuckDB statement computing the default calendar, for checking ``calendar``.
CALENDAR_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS date,
       CAST(isodow(d) AS INTEGER) AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(month(d) AS INTEGER) AS month,
       rpad(monthname(d), 9, ' ') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend
FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS t(d)
"""
