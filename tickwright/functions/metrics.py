"""Per-bar price metrics.

Prices are doubles and nothing is rounded; percentages are scaled so 5.0 means 5%.
Divisions use ``try_divide`` so a zero divisor gives NULL in every ANSI mode, and the
operation order is fixed so results are reproducible to the last bit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_change(new: Column, base: Column) -> Column:
    """(new - base) / base * 100, NULL when either is NULL or base is 0."""
    return F.try_divide(new - base, base) * F.lit(100.0)


def price_change(o: Column, c: Column) -> Column:
    return c - o


def price_change_pct(o: Column, c: Column) -> Column:
    return percent_change(c, o)


def daily_volatility_pct(o: Column, h: Column, low: Column) -> Column:
    """The day's range relative to the open; not a standard deviation."""
    return F.try_divide(h - low, o) * F.lit(100.0)


def approximate_vwap(o: Column, h: Column, low: Column, c: Column) -> Column:
    """Plain mean of the four prices; volume plays no part."""
    return (o + h + low + c) / F.lit(4.0)


def is_bullish_day(o: Column, c: Column) -> Column:
    """Close strictly above open; false, never NULL, when a price is missing."""
    return F.coalesce(c > o, F.lit(False))


def is_bearish_day(o: Column, c: Column) -> Column:
    """Close strictly below open; a flat day is neither bullish nor bearish."""
    return F.coalesce(c < o, F.lit(False))


def bar_metrics(o: str = "open_price", h: str = "high_price", low: str = "low_price",
                c: str = "close_price") -> dict[str, Column]:
    """The six per-bar metrics as a ``withColumns`` mapping."""
    oc, hc, lc, cc = F.col(o), F.col(h), F.col(low), F.col(c)
    return {
        "price_change": price_change(oc, cc),
        "price_change_pct": price_change_pct(oc, cc),
        "daily_volatility_pct": daily_volatility_pct(oc, hc, lc),
        "approximate_vwap": approximate_vwap(oc, hc, lc, cc),
        "is_bullish_day": is_bullish_day(oc, cc),
        "is_bearish_day": is_bearish_day(oc, cc),
    }
