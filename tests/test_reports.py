"""Dashboard reports compared with DuckDB over the same star rows."""

import datetime as dt

import duckdb
import pytest

from tests.compare import assert_same_rows
from tickwright import jobs
from tickwright.operators import analytics as an
from tickwright.operators.analytics_sql import REPORT_SQL

KEYS = {"weekly_trends": 2, "monthly_trends": 2, "quarterly_trends": 2, "stock_performance": 1,
        "volatility_ranking": 1, "yearly_returns": 2, "sector_performance": 1, "sector_daily_breadth": 2,
        "daily_market_summary": 1, "exchange_monthly_summary": 2, "top_daily_movers": 2, "bullish_streaks": 1,
        "volume_leaders": 2, "weekday_returns": 1, "sector_monthly_volatility": 2, "max_drawdown": 1,
        "market_beta": 1}

REPORTS = {
    "weekly_trends": lambda s: an.price_trends(s, "week"),
    "monthly_trends": lambda s: an.price_trends(s, "month"),
    "quarterly_trends": lambda s: an.price_trends(s, "quarter"),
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
    "max_drawdown": an.max_drawdown,
    "market_beta": an.market_beta,
}


@pytest.fixture(scope="module")
def star(spark, any_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("star") / "star.parquet")
    jobs.star_view(spark, any_dir).write.parquet(path)
    return spark.read.parquet(path), path


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_duckdb(spark, star, name):
    df, path = star
    got = REPORTS[name](df)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW star AS SELECT * FROM read_parquet('{path}/*.parquet')")
    want = con.execute(REPORT_SQL[name]).fetchall()
    names = [d[0] for d in con.description]
    assert names == got.columns
    key = KEYS[name]
    assert_same_rows([tuple(r) for r in got.collect()], want, key, rel=1e-9)


def test_approx_quantiles_within_rank_bounds(spark, star):
    df, _ = star
    got = {r.sector: r for r in an.approx_volatility_quantiles(df).collect()}
    values = {}
    for r in df.select("sector", "daily_volatility_pct").collect():
        v = r.daily_volatility_pct
        if v is not None and v == v:
            values.setdefault(r.sector, []).append(v)
    assert got.keys() == values.keys()
    for sector, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[sector].value_count == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            lo, hi = max(1, int(q * n - 0.01 * n)), min(n, -int(-(q * n + 0.01 * n)))
            allowed = set(vs[lo - 1: hi])
            assert getattr(got[sector], name) in allowed, (sector, name)


def test_star_keeps_only_resolving_facts(spark, star):
    df, _ = star
    assert df.where("symbol IS NULL OR date IS NULL").count() == 0
    assert df.count() == df.select("stock_id", "date_id").distinct().count()


def test_drawdown_finds_peak_trough_and_recovery(spark):
    closes = {"A": [10.0, 20.0, 20.0, 5.0, float("nan"), 19.0, 20.0], "B": [1.0, 1.0, 2.0], "C": [8.0, None, 6.0, 0.0, 6.0]}
    star = spark.createDataFrame([(s, dt.date(2024, 1, 1 + i), c) for s, row in closes.items() for i, c in enumerate(row)],
                                 "symbol string, date date, close_price double")
    got = {r[0]: tuple(r)[1:] for r in an.max_drawdown(star).collect()}

    def day(n):
        return dt.date(2024, 1, n)

    assert got == {"A": (-75.0, day(3), 20.0, day(4), 5.0, day(7)), "B": (0.0, None, None, None, None, None),
                   "C": (-25.0, day(1), 8.0, day(3), 6.0, None)}


def test_beta_is_missing_where_nothing_moves(spark):
    rows = [("A", 1, 1.0), ("A", 2, 3.0), ("B", 1, 2.0), ("B", 2, 2.0), ("C", 1, 3.0), ("C", 2, float("nan"))]
    star = spark.createDataFrame([(s, dt.date(2024, 1, d), r) for s, d, r in rows], "symbol string, date date, daily_return double")
    got = {r[0]: tuple(r)[1:] for r in an.market_beta(star).collect()}
    assert got["A"] == (2, pytest.approx(4.0), pytest.approx(1.0))
    assert got["B"] == (2, pytest.approx(0.0), None)
    assert got["C"] == (1, None, None)
