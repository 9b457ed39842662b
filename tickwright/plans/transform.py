"""The transform job: staged payloads to landing rows and bar rejects.

Steps: parse every staged payload, keep the latest bar per symbol and day, add metrics
and windows over each symbol's full series, look up the stock and calendar keys, then
split into landing rows (both keys present) and rejected bars (with a reason). The
windows run before the key filter, so a bar's average can draw on bars that do not load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.bars import enrich, with_keys
from tickwright.operators.loads import landing_key
from tickwright.operators.payloads import latest_of_payloads, staged_as_payloads
from tickwright.schemas import CALENDAR_END, CALENDAR_START, FACT_COLUMNS, MOVING_AVERAGE_BARS

KEYED_COLUMNS = ("symbol", "date", "source_response_id", "stock_id", "date_id") + FACT_COLUMNS[3:]


def latest_staged_bars(staged: DataFrame) -> DataFrame:
    """Latest bar per (symbol, date) over a staged payload table."""
    return latest_of_payloads(staged_as_payloads(staged))


def keyed_bars(latest: DataFrame, dimension: DataFrame, window: int = MOVING_AVERAGE_BARS,
               start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Latest bars with metrics, windows, both keys and the reason a bar cannot load."""
    return with_reason(enrich(latest, window), dimension, start, end).select(*KEYED_COLUMNS, "reason")


def with_reason(bars: DataFrame, dimension: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Bars with both keys and the reason a bar cannot load."""
    reason = (F.when(F.col("stock_id").isNull(), "unknown_stock")
              .when(F.col("date_id").isNull(), "date_out_of_range"))
    return with_keys(bars, dimension, start, end).withColumn("reason", reason)


def landing_rows(keyed: DataFrame) -> DataFrame:
    """The 16 landing columns of the bars that pass both key rules."""
    return (keyed.where(F.col("reason").isNull())
            .withColumn("stock_price_id", landing_key(F.col("stock_id"), F.col("date_id")))
            .select(*FACT_COLUMNS))


def landing_with_symbol(keyed: DataFrame) -> DataFrame:
    """Landing rows with the bar's symbol in front."""
    return (keyed.where(F.col("reason").isNull())
            .withColumn("stock_price_id", landing_key(F.col("stock_id"), F.col("date_id")))
            .select("symbol", *FACT_COLUMNS))


def key_rejects(keyed: DataFrame) -> DataFrame:
    """Latest bars kept out of the load, in the rejected-bar layout."""
    return (keyed.where(F.col("reason").isNotNull())
            .select("reason", F.col("source_response_id").alias("response_id"),
                    F.lit(None).cast("int").alias("entry_pos"), "symbol",
                    F.date_format("date", "yyyy-MM-dd").alias("date_text")))


def parse_rejects(parsed: DataFrame) -> DataFrame:
    """Series entries with no symbol or no valid date, in the rejected-bar layout."""
    reason = (F.when(F.col("symbol").isNull(), "no_symbol")
              .when(F.col("date").isNull(), "bad_date"))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("reason", "response_id", "entry_pos", "symbol", "date_text"))
