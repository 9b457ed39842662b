"""Reports over a loaded warehouse: nothing here reads a vendor response.

``publish`` defines a SQL view of the stored star and writes the report tables that
dashboards read. The same functions serve any finished refresh.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.metrics import percent_change
from tickwright.operators import analytics as an
from tickwright.operators.calendar import calendar
from tickwright.plans.state import TableStore

# Every report that can be published, by table name.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "weekly_trends": lambda star: an.price_trends(star, "week"),
    "monthly_trends": lambda star: an.price_trends(star, "month"),
    "quarterly_trends": lambda star: an.price_trends(star, "quarter"),
    "stock_performance": an.stock_performance,
    "volatility_ranking": an.volatility_ranking,
    "yearly_returns": an.yearly_returns,
    "sector_performance": an.sector_performance,
    "sector_daily_breadth": an.sector_daily_breadth,
    "daily_market_summary": an.daily_market_summary,
    "exchange_monthly_summary": an.exchange_monthly_summary,
    "top_daily_movers": an.top_daily_movers,
    "bullish_streaks": an.bullish_streaks,
    "volume_leaders": an.volume_leaders,
    "weekday_returns": an.weekday_returns,
    "sector_monthly_volatility": an.sector_monthly_volatility,
    "approx_volatility_quantiles": an.approx_volatility_quantiles,
    "max_drawdown": an.max_drawdown,
    "market_beta": an.market_beta,
}
DASHBOARD = ("monthly_trends", "stock_performance", "volatility_ranking")


def stored_star(store: TableStore) -> DataFrame:
    """The star of the warehouse as stored, with the key of each fact."""
    facts, days = store.read("facts"), calendar(store.spark)
    stocks = store.read("dimension").select("stock_id", *an.STAR_STOCK_COLUMNS)
    return (facts.join(stocks, "stock_id").join(F.broadcast(days.select("date_id", *an.STAR_DAY_COLUMNS)), "date_id")
            .select(*an.STAR_STOCK_COLUMNS, *an.STAR_DAY_COLUMNS, *facts.columns))


def stock_overview(star: DataFrame) -> DataFrame:
    """One line per stock: its bars, closes, return, mean intraday range and rank in its sector.

    Rows of a stock are ordered by date, then by fact key; NaN counts as missing.
    """
    at = F.struct("date", "stock_price_id", "close_price")
    known = F.when(an.missing("close_price").isNotNull(), at)
    lines = (star.groupBy("stock_id", "symbol", "name", "sector")
             .agg(F.count("*").alias("bar_count"), F.max("date").alias("last_date"),
                  F.min(known)["close_price"].alias("first_close"), F.max(known)["close_price"].alias("last_close"),
                  F.avg(an.missing("daily_volatility_pct")).alias("avg_volatility_pct"))
             .withColumn("return_pct", percent_change(F.col("last_close"), F.col("first_close"))))
    rank = F.rank().over(Window.partitionBy("sector").orderBy(F.desc("return_pct")))
    return (lines.withColumn("sector_rank", F.when(F.col("return_pct").isNotNull(), rank))
            .select("stock_id", "symbol", "name", "sector", "bar_count", "last_date", "first_close", "last_close",
                    "return_pct", "avg_volatility_pct", "sector_rank"))


def publish(store: TableStore, reports: tuple[str, ...] = DASHBOARD, view: str = "star") -> DataFrame:
    """Define the SQL view, write the report tables from it, and return one line per stock.

    Each report becomes a new version of its table in the store; readers of an older version
    are not disturbed.
    """
    stored_star(store).createOrReplaceTempView(view)
    star = store.spark.table(view)
    for name in reports:
        store.overwrite(name, REPORTS[name](star))
    return stock_overview(star)


# DuckDB statement for the overview over the stored tables, for checking ``publish``.
STOCK_OVERVIEW_SQL = """
WITH star AS (
    SELECT f.*, s.symbol, s.name, s.sector, strptime(CAST(date_id AS VARCHAR), '%Y%m%d')::DATE AS date,
           CASE WHEN NOT isnan(close_price) THEN close_price END AS known_close
    FROM fact_prices f JOIN stock_dim s USING (stock_id)
    WHERE date_id BETWEEN 20100101 AND 20301231 AND try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') IS NOT NULL),
line AS (
    SELECT stock_id, symbol, name, sector, count(*) AS bar_count, max(date) AS last_date,
           first(known_close ORDER BY date, stock_price_id) FILTER (known_close IS NOT NULL) AS first_close,
           last(known_close ORDER BY date, stock_price_id) FILTER (known_close IS NOT NULL) AS last_close,
           avg(daily_volatility_pct) FILTER (NOT isnan(daily_volatility_pct)) AS avg_volatility_pct
    FROM star GROUP BY ALL),
returned AS (SELECT *, (last_close - first_close) / nullif(first_close, 0) * 100 AS return_pct FROM line)
SELECT stock_id, symbol, name, sector, bar_count, last_date, first_close, last_close, return_pct, avg_volatility_pct,
       CASE WHEN return_pct IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY sector ORDER BY return_pct DESC NULLS LAST) AS INTEGER) END AS sector_rank
FROM returned
"""
