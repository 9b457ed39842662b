"""Dashboard analytics over the star: facts joined to stock and calendar attributes.

Each report is one or two aggregates over the star. Grouping keys are (symbol, period),
(sector, period) or the day, so partial aggregation shrinks the data before any shuffle.
Ranked reports (top movers, volume leaders, sector ranks) rank already-aggregated rows,
whose groups are bounded by the number of stocks, never by the number of bars. Where a
measure may hold NaN (the facts store each stock's first return as NaN), ``missing``
turns it into NULL so that means and extremes skip it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.metrics import percent_change
from tickwright.schemas import FACT_COLUMNS

STAR_STOCK_COLUMNS = ("symbol", "name", "sector", "exchange", "industry")
STAR_DAY_COLUMNS = ("date", "year", "quarter", "month", "day_of_week", "is_weekend")


def missing(c: str) -> Column:
    """A double column with NaN read as NULL."""
    col = F.col(c)
    return F.when(~F.isnan(col), col)


def star_view(facts: DataFrame, dimension: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts with their stock's and day's attributes; facts without both matches drop out.

    The calendar is broadcast (its size is fixed by its date range); for the dimension Spark
    chooses the join from its size.
    """
    stocks = dimension.select("stock_id", *STAR_STOCK_COLUMNS)
    days = calendar.select("date_id", *STAR_DAY_COLUMNS)
    joined = facts.select(*FACT_COLUMNS[1:]).join(stocks, "stock_id")
    joined = joined.join(F.broadcast(days), "date_id", "inner")
    return joined.select(*STAR_STOCK_COLUMNS, *STAR_DAY_COLUMNS, *FACT_COLUMNS[1:])


def _first_by_date(value: str, where: Column | None = None) -> Column:
    pick = F.struct(F.col("date"), F.col(value))
    if where is not None:
        pick = F.when(where, pick)
    return F.min(pick).getField(value)


def _last_by_date(value: str, where: Column | None = None) -> Column:
    pick = F.struct(F.col("date"), F.col(value))
    if where is not None:
        pick = F.when(where, pick)
    return F.max(pick).getField(value)


PERIOD_START = {
    "week": lambda d: F.date_trunc("week", d).cast("date"),
    "month": lambda d: F.trunc(d, "month"),
    "quarter": lambda d: F.trunc(d, "quarter"),
}


def price_trends(star: DataFrame, grain: str) -> DataFrame:
    """Per symbol and week (ISO, from Monday), month or quarter: first open, extremes, last
    close, volume, mean moving average and bar count."""
    period = PERIOD_START[grain](F.col("date"))
    return (star.groupBy("symbol", period.alias("period_start"))
            .agg(_first_by_date("open_price").alias("first_open"),
                 F.max(missing("high_price")).alias("high_price"),
                 F.min(missing("low_price")).alias("low_price"),
                 _last_by_date("close_price").alias("last_close"),
                 F.sum("trade_volume").alias("trade_volume"),
                 F.avg(missing("moving_avg")).alias("avg_moving_avg"),
                 F.count("*").alias("bar_count")))


def _close_known() -> Column:
    return F.col("close_price").isNotNull() & ~F.isnan("close_price")


def stock_performance(star: DataFrame) -> DataFrame:
    """Per stock: first-to-last close return, bullish and bearish days, rank in its sector."""
    per_stock = (star.groupBy("symbol", "sector")
                 .agg(_first_by_date("close_price", _close_known()).alias("first_close"),
                      _last_by_date("close_price", _close_known()).alias("last_close"),
                      F.count_if(F.coalesce(F.col("is_bullish_day"), F.lit(False))).alias("bullish_days"),
                      F.count_if(F.coalesce(F.col("is_bearish_day"), F.lit(False))).alias("bearish_days"))
                 .withColumn("return_pct", percent_change(F.col("last_close"), F.col("first_close"))))
    ranked = Window.partitionBy("sector").orderBy(F.col("return_pct").desc())
    return per_stock.withColumn(
        "sector_rank", F.when(F.col("return_pct").isNotNull(), F.rank().over(ranked)).cast("int")
    ).select("symbol", "sector", "first_close", "last_close", "return_pct", "bullish_days", "bearish_days",
             "sector_rank")


def _top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows in a total order, numbered 1..k (a distributed take-ordered)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def volatility_ranking(star: DataFrame, k: int = 10) -> DataFrame:
    """The k stocks with the highest mean intraday range."""
    per_stock = (star.groupBy("symbol")
                 .agg(F.avg(missing("daily_volatility_pct")).alias("avg_volatility_pct"),
                      F.max(missing("daily_volatility_pct")).alias("max_volatility_pct"),
                      F.stddev_samp(missing("daily_return")).alias("return_stddev"))
                 .where(F.col("avg_volatility_pct").isNotNull()))
    ranked = _top_k(per_stock, k, [F.col("avg_volatility_pct").desc(), F.col("symbol").asc()])
    return ranked.select("rank", "symbol", "avg_volatility_pct", "max_volatility_pct", "return_stddev")


def yearly_returns(star: DataFrame) -> DataFrame:
    """Per stock and calendar year: first-to-last close return and bar count."""
    return (star.groupBy("symbol", F.year("date").alias("year"))
            .agg(_first_by_date("close_price", _close_known()).alias("first_close"),
                 _last_by_date("close_price", _close_known()).alias("last_close"),
                 F.count("*").alias("bar_count"))
            .withColumn("return_pct", percent_change(F.col("last_close"), F.col("first_close")))
            .select("symbol", F.col("year").cast("int"), "first_close", "last_close", "return_pct", "bar_count"))


def _bullish() -> Column:
    return F.coalesce(F.col("is_bullish_day"), F.lit(False))


def _bearish() -> Column:
    return F.coalesce(F.col("is_bearish_day"), F.lit(False))


def sector_performance(star: DataFrame) -> DataFrame:
    """Per sector: stocks, bars, mean daily return, bullish share and total volume."""
    return (star.groupBy("sector")
            .agg(F.count_distinct("symbol").alias("stock_count"),
                 F.count("*").alias("bar_count"),
                 F.avg(missing("daily_return")).alias("avg_daily_return"),
                 (F.count_if(_bullish()) / F.count("*")).alias("bullish_share"),
                 F.sum("trade_volume").alias("total_volume")))


def sector_daily_breadth(star: DataFrame) -> DataFrame:
    """Per day and sector: advancing, declining and unchanged stocks and the mean move."""
    return (star.groupBy("date", "sector")
            .agg(F.count_if(_bullish()).alias("advancers"),
                 F.count_if(_bearish()).alias("decliners"),
                 F.count("*").alias("_n"),
                 F.avg(missing("price_change_pct")).alias("avg_price_change_pct"))
            .withColumn("unchanged", F.col("_n") - F.col("advancers") - F.col("decliners"))
            .select("date", "sector", "advancers", "decliners", "unchanged", "avg_price_change_pct"))


def daily_market_summary(star: DataFrame) -> DataFrame:
    """Per trading day: stocks reporting, advancers, decliners, volume and mean return."""
    return (star.groupBy("date")
            .agg(F.count("*").alias("stock_count"),
                 F.count_if(_bullish()).alias("advancers"),
                 F.count_if(_bearish()).alias("decliners"),
                 F.sum("trade_volume").alias("total_volume"),
                 F.avg(missing("daily_return")).alias("avg_daily_return")))


def exchange_monthly_summary(star: DataFrame) -> DataFrame:
    """Per exchange and month: stocks trading, total volume and mean intraday range."""
    return (star.groupBy("exchange", F.trunc("date", "month").alias("month_start"))
            .agg(F.count_distinct("symbol").alias("stock_count"),
                 F.sum("trade_volume").alias("total_volume"),
                 F.avg(missing("daily_volatility_pct")).alias("avg_volatility_pct")))


def top_daily_movers(star: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the k stocks with the largest intraday percentage gain."""
    moves = star.where(missing("price_change_pct").isNotNull())
    order = Window.partitionBy("date").orderBy(F.col("price_change_pct").desc(), F.col("symbol").asc())
    return (moves.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("date", "rank", "symbol", "price_change_pct", "close_price"))


def bullish_streaks(star: DataFrame) -> DataFrame:
    """Per stock, the longest run of consecutive bullish rows and its first and last dates.

    Gaps and islands: within a symbol, row number minus the row number among bullish rows
    is constant along a run, so runs become ordinary groups.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    by_flag = Window.partitionBy("symbol", "_bull").orderBy("date")
    rows = (star.select("symbol", "date", _bullish().alias("_bull"))
            .withColumn("_island", F.row_number().over(by_date) - F.row_number().over(by_flag)))
    runs = (rows.where("_bull").groupBy("symbol", "_island")
            .agg(F.count("*").alias("n"), F.min("date").alias("s"), F.max("date").alias("e")))
    best = (runs.groupBy("symbol")
            .agg(F.max(F.struct(F.col("n"), F.negative(F.unix_date("s")).alias("neg"), "s", "e")).alias("b")))
    symbols = star.select("symbol").distinct()
    return (symbols.join(best, "symbol", "left")
            .select("symbol",
                    F.coalesce(F.col("b.n"), F.lit(0)).cast("int").alias("longest_streak"),
                    F.col("b.s").alias("streak_start"), F.col("b.e").alias("streak_end")))


def volume_leaders(star: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the k stocks with the highest total volume."""
    monthly = (star.groupBy(F.trunc("date", "month").alias("month_start"), "symbol")
               .agg(F.sum("trade_volume").alias("total_volume"))
               .where(F.col("total_volume").isNotNull()))
    order = Window.partitionBy("month_start").orderBy(F.col("total_volume").desc(), F.col("symbol").asc())
    return (monthly.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("month_start", "rank", "symbol", "total_volume"))


def weekday_returns(star: DataFrame) -> DataFrame:
    """Mean daily return and bullish share per ISO day of week."""
    return (star.groupBy("day_of_week")
            .agg(F.count("*").alias("bar_count"),
                 F.avg(missing("daily_return")).alias("avg_daily_return"),
                 (F.count_if(_bullish()) / F.count("*")).alias("bullish_share")))


QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_volatility_quantiles(star: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of the intraday range per sector.

    ``percentile_approx`` returns observed values; with accuracy 10,000 its rank error is
    at most n/10,000, well inside the 1% of n a dashboard tolerates.
    """
    values = star.select("sector", missing("daily_volatility_pct").alias("v")).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", list(QUANTILES), accuracy)
    return (values.groupBy("sector")
            .agg(F.count("*").alias("value_count"), q.alias("q"))
            .select("sector", "value_count", *[F.col("q")[i].alias(n) for i, n in
                                               enumerate(("p25", "p50", "p75", "p90"))]))


def sector_monthly_volatility(star: DataFrame) -> DataFrame:
    """Per sector and month: bars, mean and maximum intraday range, spread of daily returns."""
    return (star.groupBy("sector", F.trunc("date", "month").alias("month_start"))
            .agg(F.count("*").alias("bar_count"),
                 F.avg(missing("daily_volatility_pct")).alias("avg_volatility_pct"),
                 F.max(missing("daily_volatility_pct")).alias("max_volatility_pct"),
                 F.stddev_samp(missing("daily_return")).alias("return_stddev")))


def max_drawdown(star: DataFrame) -> DataFrame:
    """Per stock, the deepest fall from a closing high to a later close, and its recovery.

    Only closes above 0 count. A stock that never closed below an earlier close has a fall
    of 0 and no dates. Among equal falls the earliest counts. Both windows and the final
    aggregate share one shuffle by symbol.
    """
    closes = star.where(missing("close_price") > 0).select("symbol", "date", "close_price")
    stock = Window.partitionBy("symbol")
    so_far = stock.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    falls = (closes.withColumn("peak", F.max(F.struct("close_price", "date")).over(so_far))
             .withColumn("fall", percent_change(F.col("close_price"), F.col("peak.close_price")))
             .withColumn("worst", F.min(F.struct("fall", "date", "close_price", "peak")).over(stock)))
    regained = (F.col("date") > F.col("worst.date")) & (F.col("close_price") >= F.col("worst.peak.close_price"))
    found = falls.groupBy("symbol").agg(F.min("worst").alias("w"), F.min(F.when(regained, F.col("date"))).alias("back"))
    fell = F.col("w.fall") < 0
    return found.select("symbol", F.col("w.fall").alias("drawdown_pct"),
                        F.when(fell, F.col("w.peak.date")).alias("peak_date"),
                        F.when(fell, F.col("w.peak.close_price")).alias("peak_close"),
                        F.when(fell, F.col("w.date")).alias("trough_date"),
                        F.when(fell, F.col("w.close_price")).alias("trough_close"),
                        F.when(fell, F.col("back")).alias("recovery_date"))


def market_beta(star: DataFrame) -> DataFrame:
    """Per stock, how its daily returns move with the mean return of all stocks that day.

    Beta is NULL with fewer than two returns or a market that did not move; the correlation
    also when the stock did not. The market's return is a window over the day, whose rows are
    bounded by the number of stocks, so the star is computed once.
    """
    returns = star.select("symbol", "date", missing("daily_return").alias("own")).where(F.col("own").isNotNull())
    returns = returns.withColumn("market", F.avg("own").over(Window.partitionBy("date")))
    market_moves = F.max("market") > F.min("market")
    own_moves = F.max("own") > F.min("own")
    # Not ``corr``, which divides by zero for constant returns.
    correlation = F.try_divide(F.covar_samp("own", "market"), F.stddev_samp("own") * F.stddev_samp("market"))
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return (returns.groupBy("symbol")
            .agg(F.count("*").alias("return_count"),
                 F.when(market_moves, F.try_divide(F.covar_samp("own", "market"), F.var_samp("market"))).alias("beta"),
                 F.when(market_moves & own_moves, within).alias("correlation")))


def approx_active_symbols(bars: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct symbols with bars per month, from a mergeable HLL sketch.

    With 2^14 buckets the standard error is under 1%; below a few hundred symbols the
    sketch still holds the exact hash list, so small counts come out exact.
    """
    per_month = (bars.groupBy(F.trunc("date", "month").alias("month_start"))
                 .agg(F.hll_sketch_agg("symbol", lg_config_k).alias("sketch"),
                      F.count("*").alias("bar_count")))
    return per_month.select("month_start",
                            F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("symbols_estimate"),
                            "bar_count")
