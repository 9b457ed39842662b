"""Bar enrichment: per-bar metrics, the per-symbol windows and the key lookups.

The windows partition by symbol and order by date. After the latest-bar step a symbol
has at most one row per day, so a window partition is bounded by the length of the
calendar, not by the number of deliveries. Both windows share one partitioning and one
sort order, so Spark plans a single exchange and a single sort for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.calendar import date_id, in_calendar
from tickwright.functions.metrics import bar_metrics, percent_change
from tickwright.schemas import CALENDAR_END, CALENDAR_START, MOVING_AVERAGE_BARS


def with_bar_metrics(bars: DataFrame) -> DataFrame:
    """Add price_change, price_change_pct, daily_volatility_pct, approximate_vwap and the flags."""
    return bars.withColumns(bar_metrics())


def with_windows(bars: DataFrame, window: int = MOVING_AVERAGE_BARS) -> DataFrame:
    """Add moving_avg (mean of the non-NULL closes of this bar and up to window-1 before it),
    prev_close (the previous bar's close, NULLs not skipped) and daily_return."""
    if window < 1:
        raise ValueError("window must be at least one bar")
    ordered = Window.partitionBy("symbol").orderBy("date")
    frame = ordered.rowsBetween(-(window - 1), Window.currentRow)
    return (bars
            .withColumns({"moving_avg": F.avg("close_price").over(frame),
                          "prev_close": F.lag("close_price").over(ordered)})
            .withColumn("daily_return", percent_change(F.col("close_price"), F.col("prev_close"))))


def enrich(bars: DataFrame, window: int = MOVING_AVERAGE_BARS) -> DataFrame:
    """Metrics and windows over every latest bar of every symbol."""
    return with_windows(with_bar_metrics(bars), window)


def with_keys(bars: DataFrame, dimension: DataFrame, start: str = CALENDAR_START,
              end: str = CALENDAR_END) -> DataFrame:
    """Attach stock_id (exact, case-sensitive symbol match) and date_id (yyyymmdd inside the
    calendar range); NULL where there is no match. No bar is dropped or repeated, provided
    the dimension's symbols are unique (``assert_unique`` checks that before loads)."""
    stocks = dimension.select("symbol", "stock_id")
    keyed = bars.join(stocks, "symbol", "left")
    return keyed.withColumn("date_id", F.when(in_calendar(F.col("date"), start, end), date_id(F.col("date"))))
