"""Payload schemas, table column lists and warehouse limits."""

from __future__ import annotations

# Keys of the daily-price document as the vendor names them.
META = "Meta Data"
SERIES = "Time Series (Daily)"
META_FIELDS = ("1. Information", "2. Symbol", "3. Last Refreshed", "4. Output Size", "5. Time Zone")
BAR_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")

# The header is read as a struct; the series as an ordered map of raw entry texts, so that
# entry order and repeated dates survive and one odd entry cannot void the whole series.
PAYLOAD_SCHEMA = (
    "struct<`Meta Data`: struct<" + ", ".join(f"`{f}`: string" for f in META_FIELDS) + ">, "
    "`Time Series (Daily)`: map<string, string>>"
)
BAR_SCHEMA = "struct<" + ", ".join(f"`{f}`: string" for f in BAR_FIELDS) + ">"
# The members of a document whose entries are all objects. Names are in order, as in canonical JSON.
DOCUMENT_SCHEMA = (f"`{META}`: struct<" + ", ".join(f"`{f}`: string" for f in META_FIELDS) + ">, "
                   f"`{SERIES}`: map<string, {BAR_SCHEMA}>")

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

BAR_COLUMNS = ("symbol", "date", "open_price", "high_price", "low_price", "close_price", "trade_volume")

METRIC_COLUMNS = ("moving_avg", "price_change", "price_change_pct", "daily_volatility_pct",
                  "approximate_vwap", "is_bullish_day", "is_bearish_day", "daily_return")

# The fifteen fact columns after the surrogate key, in table order.
FACT_MEASURES = ("open_price", "high_price", "low_price", "close_price", "trade_volume") + METRIC_COLUMNS
FACT_COLUMNS = ("stock_price_id", "stock_id", "date_id") + FACT_MEASURES

DIMENSION_COLUMNS = ("stock_id", "symbol", "name", "sector", "exchange", "industry", "ipo_date",
                     "is_active", "ingestion_timestamp")
PROFILE_FIELDS = ("name", "sector", "industry", "exchange", "ipo_date", "is_active")

STAGED_PAYLOAD_COLUMNS = ("id", "data_hash", "raw_json", "ingestion_timestamp", "response_id",
                          "request_symbol")

CALENDAR_COLUMNS = ("date_id", "date", "day_of_week", "day_name", "day_of_month", "month",
                    "month_name", "quarter", "year", "is_weekend")

# Default calendar range, both ends inclusive.
CALENDAR_START = "2010-01-01"
CALENDAR_END = "2030-12-31"

# Bars in the moving-average frame, the current one included.
MOVING_AVERAGE_BARS = 7

# Warehouse text limits in characters.
TEXT_LIMITS = {"name": 255, "sector": 100, "exchange": 50, "industry": 50, "ipo_date": 50}

# The landing key packs stock and day into one number: stock_id * 10^8 + yyyymmdd.
STOCK_KEY_FACTOR = 100_000_000

ENDPOINTS = ("overview", "profile", "daily_prices")
