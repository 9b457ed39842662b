"""How far the landing table lags behind what has been staged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.calendar import in_calendar
from tickwright.functions.time import utc_date
from tickwright.operators.payloads import first_deliveries, payload_bars
from tickwright.operators.profiles import profile_blend
from tickwright.schemas import CALENDAR_END, CALENDAR_START


def known_symbols(overview: DataFrame, profile: DataFrame, dimension: DataFrame, before) -> DataFrame:
    """Symbols of the stock dimension as profile staging left it before a point in time."""
    earlier = F.col("fetched_at") < F.lit(before).cast("timestamp")
    return (dimension.select("symbol").unionByName(profile_blend(overview.where(earlier), profile.where(earlier)).select("symbol"))
            .distinct())


def stage_backlog(price: DataFrame, overview: DataFrame, profile: DataFrame, dimension: DataFrame, load_time) -> DataFrame:
    """Per day, the staged contents with bars that the load at ``load_time`` left out.

    A load brings in every bar delivered before it whose stock was known then. A content was
    staged before the load exactly when its first delivery was, so the landing table need not
    be rebuilt: the earliest delivery of each symbol and day tells whether the load had it.
    Bodies are parsed once; everything after that works on narrow rows.

    Columns: run_day (UTC day of the first delivery), staged_contents, waiting_contents (with
    a waiting bar), unknown_stock_contents (waiting because their stock was unknown) and
    waiting_bars (distinct symbols and days).
    """
    contents = first_deliveries(price)
    staged = contents.groupBy(utc_date(F.col("fetched_at")).alias("run_day")).agg(F.count("*").alias("staged_contents"))
    bars = (payload_bars(contents).where(in_calendar(F.col("date"), CALENDAR_START, CALENDAR_END))
            .select("payload_id", "payload_time", "symbol", "date").distinct())
    delivered = bars.groupBy("symbol", "date").agg(F.min("payload_time").alias("first_time"))
    known = known_symbols(overview, profile, dimension, load_time).withColumn("known", F.lit(True))
    landed = F.col("known").isNotNull() & (F.col("first_time") < F.lit(load_time).cast("timestamp"))
    missing = delivered.join(known, "symbol", "left").where(~landed).select("symbol", "date", F.col("known").isNull().alias("unknown"))
    waiting = (bars.join(missing, ["symbol", "date"]).groupBy(utc_date(F.col("payload_time")).alias("run_day"))
               .agg(F.count_distinct("payload_id").alias("waiting_contents"),
                    F.count_distinct(F.when(F.col("unknown"), F.col("payload_id"))).alias("unknown_stock_contents"),
                    F.count_distinct("symbol", "date").alias("waiting_bars")))
    return (staged.join(waiting, "run_day", "left").na.fill(0)
            .select("run_day", "staged_contents", "waiting_contents", "unknown_stock_contents", "waiting_bars"))
