"""The stored warehouse: dashboards, running reports, facts by year, and landed vendor answers."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import model
from tests.compare import assert_same_rows
from tickwright.operators import analytics as an
from tickwright.operators.backlog import stage_backlog
from tickwright.plans import running_reports
from tickwright.plans.dashboard import REPORTS, STOCK_OVERVIEW_SQL, publish, stored_star
from tickwright.plans.fetch import land_calls, landed_inputs
from tickwright.plans.parts import SymbolParts
from tickwright.plans.refresh import RefreshInputs, new_store, run_refresh
from tickwright.plans.state import TableStore
from tickwright.plans.yearly import YearlyFacts
from tickwright.session import new_run_dir
from tickwright.sources.tables import read_table


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def stored(spark, any_dir):
    bases = {"facts": read_table(spark, any_dir, "fact_prices"), "dimension": read_table(spark, any_dir, "stock_dim")}
    return TableStore(spark, new_run_dir(spark, "test-warehouse"), bases)


def test_dashboard_overview_matches_duckdb(spark, any_dir, stored):
    got = publish(stored, view="star_of_a_test")
    con = duckdb.connect()
    for table in ("fact_prices", "stock_dim"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{any_dir}/{table}.parquet')")
    want = con.execute(STOCK_OVERVIEW_SQL)
    assert [d[0] for d in want.description] == got.columns
    assert_same_rows(rows_of(got), want.fetchall(), 1)
    view = spark.table("star_of_a_test")
    assert {"stock_price_id", "symbol", "date"} <= set(view.columns)
    assert_same_rows(rows_of(stored.read_whole("monthly_trends")), rows_of(an.price_trends(view, "month")), 2)
    assert stored.read_whole("stock_performance").count() == view.select("symbol").distinct().count()


def test_every_report_can_be_published(spark, sf001):
    bases = {"facts": read_table(spark, sf001, "fact_prices"), "dimension": read_table(spark, sf001, "stock_dim")}
    store = TableStore(spark, new_run_dir(spark, "test-reports"), bases)
    publish(store, tuple(REPORTS), view="star_of_all_reports")
    assert all(store.read_whole(name).count() > 0 for name in REPORTS)


def test_overview_orders_rows_and_skips_nan(spark):
    nan = float("nan")
    rows = [(1, 3, 20240103, nan, 2.0), (1, 2, 20240102, 5.0, nan), (1, 9, 20240102, 8.0, 4.0), (1, 1, 20240101, None, None),
            (2, 4, 20240101, 0.0, 1.0), (3, 5, 20240101, 1.0, 1.0), (3, 6, 20500101, 9.0, 1.0), (4, 7, 20240101, 1.0, 1.0)]
    facts = spark.createDataFrame(rows, "stock_id long, stock_price_id long, date_id int, close_price double, daily_volatility_pct double")
    stocks = spark.createDataFrame([(i, f"S{i}", None, None, None, None) for i in (1, 2, 3)], "stock_id long, symbol string, name string, sector string, exchange string, industry string")
    store = TableStore(spark, new_run_dir(spark, "test-overview"), {"facts": facts, "dimension": stocks})
    got = {r["stock_id"]: tuple(r)[4:] for r in publish(store, (), view="star_of_small_rows").collect()}
    day = dt.date(2024, 1, 1)
    assert got == {1: (4, dt.date(2024, 1, 3), 5.0, 8.0, pytest.approx(60.0), 3.0, 1), 2: (1, day, 0.0, 0.0, None, 1.0, None), 3: (1, day, 1.0, 1.0, 0.0, 1.0, 2)}


def test_running_reports_equal_a_full_computation(spark, any_dir):
    inputs = RefreshInputs.read(spark, any_dir)
    store = new_store(spark, inputs, "test-running")
    run_refresh(store, inputs)
    new = store.appended("facts").withColumn("part", F.pmod(F.xxhash64("stock_price_id"), F.lit(3)))
    loads = [(f"part {i}", new.where(F.col("part") == i).drop("part")) for i in range(3)]
    # Late loads come first, and one is repeated.
    for label, facts in [loads[2], ("before", inputs.fact_prices), loads[0], loads[2], loads[1]]:
        running_reports.add_load(store, facts, label)
    star = stored_star(store)
    assert_same_rows(rows_of(running_reports.monthly_trends(store)), rows_of(an.price_trends(star, "month")), 2)
    assert_same_rows(rows_of(running_reports.stock_performance(store)), rows_of(an.stock_performance(star)), 1)
    assert_same_rows(rows_of(running_reports.volatility_ranking(store)), rows_of(an.volatility_ranking(star)), 1)
    month = F.trunc("date", "month")
    known = F.when(an.missing("close_price").isNotNull(), F.struct("date", "close_price"))
    want = star.groupBy("symbol", month.alias("period_start")).agg(
        F.min(known)["close_price"], F.max(known)["close_price"], F.max(an.missing("high_price")), F.min(an.missing("low_price")),
        F.sum("trade_volume"), F.count("*"), F.count_if("is_bullish_day"), F.count_if("is_bearish_day"),
        F.avg(an.missing("daily_volatility_pct")), F.stddev_samp(an.missing("daily_return")))
    assert_same_rows(rows_of(running_reports.monthly_report(store)), rows_of(want), 2)


def test_merging_keeps_every_fact(spark, any_dir, stored):
    facts = YearlyFacts(stored, "by_year")
    assert facts.read() is None and facts.merge() == 0
    given = stored.read("facts")
    columns = ["stock_price_id", "date_id", "close_price", "daily_return"]
    want = sorted(map(repr, rows_of(given.select(*columns))))

    def current():
        assert facts.read().where("year IS DISTINCT FROM floor(date_id / 10000)").count() == 0
        return sorted(map(repr, rows_of(facts.read().select(*columns))))

    for i in range(3):
        facts.append(given.where(F.col("stock_price_id") % 3 == i), f"load{i}")
    facts.append(given.where(F.col("stock_price_id") % 3 == 1), "load1")
    assert current() == want
    # A merge that stopped: its note is there, some of its files too, but not the mark of a finished write.
    stopped = [("piece=stopped", piece, year) for piece, year in facts.pieces()]
    stored.append("by_year_merged", spark.createDataFrame(stopped, "piece string, replaced string, year string"))
    given.limit(5).withColumn("year", F.lit(2023)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("year").parquet(facts._folder("stopped"))
    assert current() == want
    assert facts.merge() >= 3
    assert current() == want and facts.merge() == 0
    assert len(facts.pieces()) == given.selectExpr("floor(date_id / 10000)").distinct().count()
    facts.append(given.limit(1).withColumn("date_id", F.lit(19990101)))
    assert len(current()) == len(want) + 1


def test_large_pieces_are_left_alone(spark, stored):
    facts = YearlyFacts(stored, "by_year")
    for label in ("a", "b"):
        facts.append(stored.read("facts").where(f"stock_price_id % 2 = {ord(label) % 2}"), label)
    assert facts.merge(piece_bytes=10) == 0


def test_an_upsert_leaves_other_parts_alone(spark, sf001):
    store = TableStore(spark, new_run_dir(spark, "test-parts"))
    table = SymbolParts(store, parts=8)
    assert table.read() is None
    symbols = [f"S{i}" for i in range(40)]
    table.upsert(spark.createDataFrame([(s, 1) for s in symbols], "symbol string, v int"), spark.createDataFrame([(s,) for s in symbols], "symbol string"))
    before = table.current()
    changed = spark.createDataFrame([("S3", 2), ("S3", 3), ("new", 4)], "symbol string, v int")
    table.upsert(changed, changed.select("symbol").distinct())
    after = table.current()
    assert 1 <= sum(before[p] != after[p] for p in before) <= 2
    assert sorted(rows_of(table.read())) == sorted([(s, 1) for s in symbols if s != "S3"] + [("S3", 2), ("S3", 3), ("new", 4)])


@pytest.mark.parametrize("when", ["2024-05-15T00:00", "2024-03-20T12:00"])
def test_backlog_equals_the_landing_of_an_earlier_load(spark, any_dir, when):
    inputs = RefreshInputs.read(spark, any_dir)
    load_time = dt.datetime.fromisoformat(when)
    price, overview, profile = (model.read_rows(f"{any_dir}/{t}_responses.parquet") for t in ("price", "overview", "profile"))

    def at(row):
        return row["fetched_at"].replace(tzinfo=None)

    known = {r["symbol"] for r in model.read_rows(f"{any_dir}/stock_dim.parquet")}
    known |= {p[0] for p in model.profile_blend([r for r in overview if at(r) < load_time], [r for r in profile if at(r) < load_time]).values()}
    first, last = dt.date(2010, 1, 1), dt.date(2030, 12, 31)
    landed = {k for k in model.latest_bars([r for r in price if at(r) < load_time]) if k[0] in known and first <= k[1] <= last}
    want = {}
    for fetched_at, _, body in model.first_deliveries(price).values():
        symbol, items = model.entries(body) or (None, [])
        days = {d for d in (model.iso_date(key) for _, key, _ in items) if symbol is not None and d and first <= d <= last}
        waiting = {(symbol, d) for d in days} - landed
        line = want.setdefault(model.utc_day(fetched_at), [0, 0, 0, set()])
        line[0] += 1
        line[1] += bool(waiting)
        line[2] += bool(waiting) and symbol not in known
        line[3] |= waiting
    got = stage_backlog(inputs.price, inputs.overview, inputs.profile, inputs.stock_dim, load_time.replace(tzinfo=dt.timezone.utc))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {day: (a, b, c, len(bars)) for day, (a, b, c, bars) in want.items()}
    assert any(bars for *_, bars in want.values())


def test_each_call_lands_once(spark, sf001):
    """The vendor answers are made up for this test."""
    inputs = RefreshInputs.read(spark, sf001)
    store = new_store(spark, inputs, "test-calls")
    run_time = dt.datetime(2024, 7, 1, 6, tzinfo=dt.timezone.utc)
    bars = {"Meta Data": {"2. Symbol": "NEWCO"}, "Time Series (Daily)": {"2024-06-28": {"1. open": "1", "2. high": "3", "3. low": "1", "4. close": "2", "5. volume": "10"}}}
    bodies = {("NEWCO", "daily_prices"): json.dumps(bars), ("NEWCO", "overview"): '{"Symbol": "NEWCO", "Name": "New Co"}', ("NEWCO", "profile"): '[{"ipoDate": "2024-01-02"}]'}
    asked = []

    def call(requests):
        rows = [(r["symbol"], r["endpoint"]) for r in requests.collect()]
        asked.extend(rows)
        return spark.createDataFrame([(*r, 200 if r in bodies else None, run_time, bodies.get(r)) for r in rows],
                                     "symbol string, endpoint string, http_status int, fetched_at timestamp, body string")

    wanted = spark.createDataFrame([(s, e) for s in ("NEWCO", "GONE") for e in ("daily_prices", "overview", "profile")], "symbol string, endpoint string")
    # The first attempt stopped after one symbol; the run is then repeated twice.
    land_calls(store, wanted.where("symbol = 'NEWCO'"), call, "monday")
    for _ in range(2):
        land_calls(store, wanted, call, "monday")
    assert len(asked) == len(set(asked)) == 6
    landed = landed_inputs(store, inputs)
    for table in landed.responses():
        rows = {r["request_symbol"]: r for r in table.collect()}
        assert rows.keys() == {"NEWCO", "GONE"} and len({r["response_id"] for r in rows.values()}) == 2
        assert rows["GONE"]["http_status"] is None and rows["GONE"]["body"] is None
    facts = run_refresh(store, landed, run_time)
    assert [(r["date_id"], r["close_price"]) for r in facts.where("symbol = 'NEWCO'").collect()] == [(20240628, 2.0)]
    assert facts.count() == inputs.fact_prices.count() + 1


def test_nothing_loads_from_an_empty_landing(spark, sf001):
    inputs = RefreshInputs.read(spark, sf001)
    silent = RefreshInputs(*(t.limit(0) for t in inputs.responses()), inputs.stock_dim, inputs.fact_prices)
    facts = run_refresh(new_store(spark, inputs, "test-silent"), silent, dt.datetime(2024, 7, 1))
    assert facts.count() == inputs.fact_prices.count()
