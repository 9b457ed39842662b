"""Dashboard reports that each load adds to, instead of reading all facts again.

The stored state has one row per stock and month with everything that the reports need and
that two loads can be combined from: counts, sums and extremes, the first and last bars, and
mean and squared deviation of the returns. A load is summed up by itself and joined to the
state. The state's new version notes which loads it holds, so a repeated load counts once and
a stopped one is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.metrics import percent_change
from tickwright.operators.analytics import missing
from tickwright.operators.calendar import calendar
from tickwright.plans.state import TableStore, version_label

KEYS = ["stock_id", "period_start"]
# How two values of a measure combine; a missing one leaves the other.
LEAST = ("first_bar", "first_known", "low_price")
GREATEST = ("last_bar", "last_known", "high_price", "max_volatility")
SUMS = ("trade_volume", "bar_count", "bullish_days", "bearish_days", "average_sum", "average_count", "volatility_sum", "volatility_count")


def summed_up(facts: DataFrame) -> DataFrame:
    """The state that one load of facts gives by itself. Days outside the calendar are left out."""
    days = calendar(facts.sparkSession).select("date_id", "date")
    close = missing("close_price")
    known = F.when(close.isNotNull(), F.struct("date", close.alias("value")))
    average, volatility, change = missing("moving_avg"), missing("daily_volatility_pct"), missing("daily_return")
    return (facts.join(F.broadcast(days), "date_id").groupBy("stock_id", F.trunc("date", "month").alias("period_start"))
            .agg(F.min(F.struct("date", F.col("open_price").alias("value"))).alias("first_bar"),
                 F.max(F.struct("date", F.col("close_price").alias("value"))).alias("last_bar"),
                 F.min(known).alias("first_known"), F.max(known).alias("last_known"),
                 F.min(missing("low_price")).alias("low_price"), F.max(missing("high_price")).alias("high_price"),
                 F.sum("trade_volume").alias("trade_volume"), F.count("*").alias("bar_count"),
                 F.count_if("is_bullish_day").alias("bullish_days"), F.count_if("is_bearish_day").alias("bearish_days"),
                 F.sum(average).alias("average_sum"), F.count(average).alias("average_count"),
                 F.sum(volatility).alias("volatility_sum"), F.count(volatility).alias("volatility_count"),
                 F.max(volatility).alias("max_volatility"),
                 F.count(change).alias("return_count"), F.avg(change).alias("return_mean"),
                 (F.var_pop(change) * F.count(change)).alias("return_squares")))


def combined(state: DataFrame, load: DataFrame) -> DataFrame:
    """The state after a load."""
    a, b = state.alias("a"), load.alias("b")

    def either(name: str) -> tuple[Column, Column]:
        return F.coalesce(f"a.{name}", f"b.{name}"), F.coalesce(f"b.{name}", f"a.{name}")

    columns = {name: F.least(*either(name)) for name in LEAST} | {name: F.greatest(*either(name)) for name in GREATEST}
    for name in SUMS:
        total = F.coalesce(f"a.{name}", F.lit(0)) + F.coalesce(f"b.{name}", F.lit(0))
        columns[name] = F.when(F.coalesce(f"a.{name}", f"b.{name}").isNotNull(), total)
    n, m = (F.coalesce(f"{side}.return_count", F.lit(0)) for side in "ab")
    mean, other = either("return_mean")
    columns["return_count"] = n + m
    columns["return_mean"] = mean + (other - mean) * F.try_divide(m, n + m)
    spread = (other - mean) * (other - mean) * F.try_divide(n * m, n + m)
    columns["return_squares"] = F.when(n + m > 0, F.coalesce("a.return_squares", F.lit(0.0)) + F.coalesce("b.return_squares", F.lit(0.0)) + spread)
    return a.join(b, KEYS, "full").select(*KEYS, *(columns[c].alias(c) for c in state.columns if c not in KEYS))


def add_load(store: TableStore, facts: DataFrame, label: str) -> None:
    """Add a load of new facts to the stored reports, unless a load with this label is in already."""
    version = store.newest_version("report_state")
    notes = store.read("report_loads")
    loads = [] if version is None else [r["load"] for r in notes.where(F.col("version") == version).collect()]
    if label in loads:
        return
    state = summed_up(facts)
    if version is not None:
        state = combined(store.read_whole("report_state"), state)
    version = version_label()
    store.append("report_loads", store.spark.createDataFrame([(version, load) for load in [*loads, label]], "version string, load string"))
    store.overwrite("report_state", state, version)


def _named(store: TableStore, *columns: str) -> DataFrame:
    """The stored state with attributes of each stock; months of unknown stocks drop out."""
    return store.read_whole("report_state").join(store.read("dimension").select("stock_id", "symbol", *columns), "stock_id")


def _deviation(count: Column, squares: Column) -> Column:
    return F.when(count > 1, F.sqrt(squares / (count - 1)))


def monthly_report(store: TableStore) -> DataFrame:
    """Per symbol and month: closes, extremes, volume, day counts, mean range and spread of returns."""
    return _named(store).select(
        "symbol", "period_start", F.col("first_known.value").alias("first_close"), F.col("last_known.value").alias("last_close"),
        "high_price", "low_price", "trade_volume", "bar_count", "bullish_days", "bearish_days",
        F.try_divide("volatility_sum", "volatility_count").alias("avg_volatility_pct"),
        _deviation(F.col("return_count"), F.col("return_squares")).alias("return_stddev"))


def monthly_trends(store: TableStore) -> DataFrame:
    """The monthly price trends of ``analytics.price_trends``, from the stored state."""
    return _named(store).select(
        "symbol", "period_start", F.col("first_bar.value").alias("first_open"), "high_price", "low_price",
        F.col("last_bar.value").alias("last_close"), "trade_volume", F.try_divide("average_sum", "average_count").alias("avg_moving_avg"), "bar_count")


def stock_performance(store: TableStore) -> DataFrame:
    """``analytics.stock_performance`` from the stored state."""
    stocks = (_named(store, "sector").groupBy("symbol", "sector")
              .agg(F.min("first_known")["value"].alias("first_close"), F.max("last_known")["value"].alias("last_close"),
                   F.sum("bullish_days").alias("bullish_days"), F.sum("bearish_days").alias("bearish_days"))
              .withColumn("return_pct", percent_change(F.col("last_close"), F.col("first_close"))))
    rank = F.rank().over(Window.partitionBy("sector").orderBy(F.desc("return_pct")))
    return (stocks.withColumn("sector_rank", F.when(F.col("return_pct").isNotNull(), rank))
            .select("symbol", "sector", "first_close", "last_close", "return_pct", "bullish_days", "bearish_days", "sector_rank"))


def volatility_ranking(store: TableStore, k: int = 10) -> DataFrame:
    """``analytics.volatility_ranking`` from the stored state."""
    stock = Window.partitionBy("symbol")
    mean = F.try_divide(F.sum(F.col("return_mean") * F.col("return_count")).over(stock), F.sum("return_count").over(stock))
    months = _named(store).withColumn("apart", F.col("return_mean") - mean)
    squares = F.sum(F.col("return_squares") + F.col("return_count") * F.col("apart") * F.col("apart"))
    stocks = (months.groupBy("symbol")
              .agg(F.try_divide(F.sum("volatility_sum"), F.sum("volatility_count")).alias("avg_volatility_pct"),
                   F.max("max_volatility").alias("max_volatility_pct"), _deviation(F.sum("return_count"), squares).alias("return_stddev"))
              .where(F.col("avg_volatility_pct").isNotNull()))
    order = [F.desc("avg_volatility_pct"), F.asc("symbol")]
    top = stocks.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return top.select("rank", "symbol", "avg_volatility_pct", "max_volatility_pct", "return_stddev")
