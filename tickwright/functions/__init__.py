"""Column expressions. Every function takes and returns ``Column`` objects and stays
inside Spark's generated code: no Python runs per row."""

from tickwright.functions.calendar import (calendar_parts, date_id, day_name, day_of_week, in_calendar,
                                           is_weekend, month_name)
from tickwright.functions.json import canonical_json, content_hash, last_wins_members, looks_like_object
from tickwright.functions.metrics import (approximate_vwap, bar_metrics, daily_volatility_pct, is_bearish_day,
                                          is_bullish_day, percent_change, price_change, price_change_pct)
from tickwright.functions.text import parse_decimal, parse_iso_date, parse_whole_number
from tickwright.functions.time import utc_date, utc_day_end

__all__ = [
    "approximate_vwap", "bar_metrics", "calendar_parts", "canonical_json", "content_hash", "daily_volatility_pct",
    "date_id", "day_name", "day_of_week", "in_calendar", "is_bearish_day", "is_bullish_day", "is_weekend",
    "last_wins_members", "looks_like_object", "month_name", "parse_decimal", "parse_iso_date",
    "parse_whole_number", "percent_change", "price_change", "price_change_pct", "utc_date", "utc_day_end",
]
