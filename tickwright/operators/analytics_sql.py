"""Reference SQL for the dashboard reports, in DuckDB's dialect, over a view named ``star``
holding ``star_view`` rows. Tests run each statement on the same rows and compare."""

_NUM = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _clean(c: str) -> str:
    return _NUM.format(c=c)


def _trend(period: str) -> str:
    return f"""
SELECT symbol, {period} AS period_start,
       first(open_price ORDER BY date) AS first_open,
       max({_clean('high_price')}) AS high_price,
       min({_clean('low_price')}) AS low_price,
       last(close_price ORDER BY date) AS last_close,
       CAST(sum(trade_volume) AS BIGINT) AS trade_volume,
       avg({_clean('moving_avg')}) AS avg_moving_avg,
       count(*) AS bar_count
FROM star GROUP BY 1, 2"""


WEEKLY_TRENDS_SQL = _trend("CAST(date_trunc('week', date) AS DATE)")
MONTHLY_TRENDS_SQL = _trend("CAST(date_trunc('month', date) AS DATE)")
QUARTERLY_TRENDS_SQL = _trend("CAST(date_trunc('quarter', date) AS DATE)")

STOCK_PERFORMANCE_SQL = """
WITH s AS (
  SELECT symbol, sector,
         first(close_price ORDER BY date) FILTER (WHERE close_price IS NOT NULL AND NOT isnan(close_price)) AS first_close,
         last(close_price ORDER BY date) FILTER (WHERE close_price IS NOT NULL AND NOT isnan(close_price)) AS last_close,
         count(*) FILTER (WHERE is_bullish_day) AS bullish_days,
         count(*) FILTER (WHERE is_bearish_day) AS bearish_days
  FROM star GROUP BY 1, 2),
r AS (SELECT *, (last_close - first_close) / NULLIF(first_close, 0) * 100 AS return_pct FROM s)
SELECT symbol, sector, first_close, last_close, return_pct, bullish_days, bearish_days,
       CASE WHEN return_pct IS NULL THEN NULL
            ELSE CAST(rank() OVER (PARTITION BY sector, return_pct IS NULL ORDER BY return_pct DESC) AS INTEGER)
       END AS sector_rank
FROM r"""

VOLATILITY_RANKING_SQL = f"""
WITH s AS (
  SELECT symbol, avg({_clean('daily_volatility_pct')}) AS avg_volatility_pct,
         max({_clean('daily_volatility_pct')}) AS max_volatility_pct,
         stddev_samp({_clean('daily_return')}) AS return_stddev
  FROM star GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_volatility_pct DESC, symbol) AS INTEGER) AS rank,
       symbol, avg_volatility_pct, max_volatility_pct, return_stddev
FROM s WHERE avg_volatility_pct IS NOT NULL
ORDER BY rank LIMIT 10"""

YEARLY_RETURNS_SQL = """
WITH s AS (
  SELECT symbol, CAST(year(date) AS INTEGER) AS year,
         first(close_price ORDER BY date) FILTER (WHERE close_price IS NOT NULL AND NOT isnan(close_price)) AS first_close,
         last(close_price ORDER BY date) FILTER (WHERE close_price IS NOT NULL AND NOT isnan(close_price)) AS last_close,
         count(*) AS bar_count
  FROM star GROUP BY 1, 2)
SELECT symbol, year, first_close, last_close,
       (last_close - first_close) / NULLIF(first_close, 0) * 100 AS return_pct, bar_count
FROM s"""

SECTOR_PERFORMANCE_SQL = f"""
SELECT sector, count(DISTINCT symbol) AS stock_count, count(*) AS bar_count,
       avg({_clean('daily_return')}) AS avg_daily_return,
       count(*) FILTER (WHERE is_bullish_day) / count(*) AS bullish_share,
       CAST(sum(trade_volume) AS BIGINT) AS total_volume
FROM star GROUP BY 1"""

SECTOR_DAILY_BREADTH_SQL = f"""
SELECT date, sector,
       count(*) FILTER (WHERE is_bullish_day) AS advancers,
       count(*) FILTER (WHERE is_bearish_day) AS decliners,
       count(*) - count(*) FILTER (WHERE is_bullish_day) - count(*) FILTER (WHERE is_bearish_day) AS unchanged,
       avg({_clean('price_change_pct')}) AS avg_price_change_pct
FROM star GROUP BY 1, 2"""

DAILY_MARKET_SUMMARY_SQL = f"""
SELECT date, count(*) AS stock_count,
       count(*) FILTER (WHERE is_bullish_day) AS advancers,
       count(*) FILTER (WHERE is_bearish_day) AS decliners,
       CAST(sum(trade_volume) AS BIGINT) AS total_volume,
       avg({_clean('daily_return')}) AS avg_daily_return
FROM star GROUP BY 1"""

EXCHANGE_MONTHLY_SUMMARY_SQL = f"""
SELECT exchange, CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(DISTINCT symbol) AS stock_count, CAST(sum(trade_volume) AS BIGINT) AS total_volume,
       avg({_clean('daily_volatility_pct')}) AS avg_volatility_pct
FROM star GROUP BY 1, 2"""

TOP_DAILY_MOVERS_SQL = f"""
SELECT date, rank, symbol, price_change_pct, close_price FROM (
  SELECT date, symbol, price_change_pct, close_price,
         CAST(row_number() OVER (PARTITION BY date ORDER BY price_change_pct DESC, symbol) AS INTEGER) AS rank
  FROM star WHERE {_clean('price_change_pct')} IS NOT NULL)
WHERE rank <= 5"""

BULLISH_STREAKS_SQL = """
WITH o AS (
  SELECT symbol, date, coalesce(is_bullish_day, false) AS bull,
         row_number() OVER (PARTITION BY symbol ORDER BY date)
           - row_number() OVER (PARTITION BY symbol, coalesce(is_bullish_day, false) ORDER BY date) AS island
  FROM star),
runs AS (
  SELECT symbol, count(*) AS n, min(date) AS s, max(date) AS e FROM o WHERE bull GROUP BY symbol, island),
best AS (
  SELECT symbol, n, s, e, row_number() OVER (PARTITION BY symbol ORDER BY n DESC, s) AS k FROM runs)
SELECT d.symbol, CAST(coalesce(b.n, 0) AS INTEGER) AS longest_streak, b.s AS streak_start, b.e AS streak_end
FROM (SELECT DISTINCT symbol FROM star) d LEFT JOIN best b ON b.symbol = d.symbol AND b.k = 1"""

VOLUME_LEADERS_SQL = """
SELECT month_start, rank, symbol, total_volume FROM (
  SELECT month_start, symbol, total_volume,
         CAST(row_number() OVER (PARTITION BY month_start ORDER BY total_volume DESC, symbol) AS INTEGER) AS rank
  FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, symbol,
               CAST(sum(trade_volume) AS BIGINT) AS total_volume
        FROM star GROUP BY 1, 2) WHERE total_volume IS NOT NULL)
WHERE rank <= 10"""

WEEKDAY_RETURNS_SQL = f"""
SELECT day_of_week, count(*) AS bar_count, avg({_clean('daily_return')}) AS avg_daily_return,
       count(*) FILTER (WHERE is_bullish_day) / count(*) AS bullish_share
FROM star GROUP BY 1"""

SECTOR_MONTHLY_VOLATILITY_SQL = f"""
SELECT sector, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS bar_count,
       avg({_clean('daily_volatility_pct')}) AS avg_volatility_pct,
       max({_clean('daily_volatility_pct')}) AS max_volatility_pct,
       stddev_samp({_clean('daily_return')}) AS return_stddev
FROM star GROUP BY 1, 2"""

MAX_DRAWDOWN_SQL = """
WITH closes AS (SELECT symbol, date, close_price FROM star WHERE close_price > 0 AND NOT isnan(close_price)),
falls AS (
    SELECT *, (close_price - peak) / peak * 100 AS fall
    FROM (SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM closes)),
troughs AS (
    SELECT symbol, fall, date, close_price, peak FROM falls
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall, date) = 1)
SELECT t.symbol, any_value(t.fall) AS drawdown_pct,
       max(c.date) FILTER (t.fall < 0 AND c.date <= t.date AND c.close_price = t.peak) AS peak_date,
       any_value(t.peak) FILTER (t.fall < 0) AS peak_close,
       any_value(t.date) FILTER (t.fall < 0) AS trough_date,
       any_value(t.close_price) FILTER (t.fall < 0) AS trough_close,
       min(c.date) FILTER (t.fall < 0 AND c.date > t.date AND c.close_price >= t.peak) AS recovery_date
FROM troughs t JOIN closes c ON c.symbol = t.symbol GROUP BY t.symbol"""

MARKET_BETA_SQL = """
WITH returns AS (SELECT symbol, date, daily_return AS own FROM star WHERE NOT isnan(daily_return)),
days AS (SELECT date, avg(own) AS market FROM returns GROUP BY date)
SELECT symbol, count(*) AS return_count,
       CASE WHEN max(market) > min(market) THEN covar_samp(own, market) / var_samp(market) END AS beta,
       CASE WHEN max(market) > min(market) AND max(own) > min(own) THEN corr(own, market) END AS correlation
FROM returns JOIN days USING (date) GROUP BY symbol"""

REPORT_SQL = {
    "max_drawdown": MAX_DRAWDOWN_SQL,
    "market_beta": MARKET_BETA_SQL,
    "weekly_trends": WEEKLY_TRENDS_SQL,
    "monthly_trends": MONTHLY_TRENDS_SQL,
    "quarterly_trends": QUARTERLY_TRENDS_SQL,
    "stock_performance": STOCK_PERFORMANCE_SQL,
    "volatility_ranking": VOLATILITY_RANKING_SQL,
    "yearly_returns": YEARLY_RETURNS_SQL,
    "sector_performance": SECTOR_PERFORMANCE_SQL,
    "sector_daily_breadth": SECTOR_DAILY_BREADTH_SQL,
    "daily_market_summary": DAILY_MARKET_SUMMARY_SQL,
    "exchange_monthly_summary": EXCHANGE_MONTHLY_SUMMARY_SQL,
    "top_daily_movers": TOP_DAILY_MOVERS_SQL,
    "bullish_streaks": BULLISH_STREAKS_SQL,
    "volume_leaders": VOLUME_LEADERS_SQL,
    "weekday_returns": WEEKDAY_RETURNS_SQL,
    "sector_monthly_volatility": SECTOR_MONTHLY_VOLATILITY_SQL,
}
