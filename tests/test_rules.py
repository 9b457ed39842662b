"""Golden values and edge cases on small inputs built here (all rows are made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickwright.functions.text import parse_decimal, parse_iso_date, parse_whole_number
from tickwright.operators import payloads as pl
from tickwright.operators.bars import enrich
from tickwright.operators.calendar import calendar
from tickwright.operators.profiles import profile_blend, profile_versions, reject_profiles

RESPONSES = "response_id long, request_symbol string, output_size string, http_status int, fetched_at timestamp, body string"


def payload(symbol, bars, meta=True):
    series = ", ".join(f'"{d}": ' + ("null" if b is None else json.dumps(
        dict(zip(["1. open", "2. high", "3. low", "4. close", "5. volume"], b)))) for d, b in bars)
    head = f'"Meta Data": {{"2. Symbol": "{symbol}"}}, ' if meta else ""
    return "{" + head + '"Time Series (Daily)": {' + series + "}}"


def responses(spark, rows):
    t0 = dt.datetime(2024, 2, 1, 6, 0, 0)
    return spark.createDataFrame(
        [(i + 1, "GOLD", "compact", 200, t0 + dt.timedelta(hours=i), body) for i, body in enumerate(rows)], RESPONSES)


GOLDEN = [  # date, open, high, low, close, then expected metrics
    ("2024-01-02", "100", "110", "95", "105", 105, 5, 5, 15, 102.5, True, False, None),
    ("2024-01-03", "105", "108", "99", "100", 102.5, -5, -4.761905, 8.571429, 103, False, True, -4.761905),
    ("2024-01-04", "100", "104", "96", "100", 101.666667, 0, 0, 8, 100, False, False, 0),
    ("2024-01-05", "100", "125", "100", "120", 106.25, 20, 20, 25, 111.25, True, False, 20),
    ("2024-01-08", "120", "126", "108", "114", 107.8, -6, -5, 15, 117, False, True, -5),
    ("2024-01-09", "0", "114", "0", "110", 108.166667, 110, None, None, 56, True, False, -3.508772),
    ("2024-01-10", "110", "112", "106", "None", 108.166667, None, None, 5.454545, None, False, False, None),
    ("2024-01-11", "108", "120", "108", "117", 110.166667, 9, 8.333333, 11.111111, 113.25, True, False, None),
    ("2024-01-12", "120", "132", "114", "126", 114.5, 6, 5, 15, 123, True, False, 7.692308),
]


def _r(v):
    return None if v is None else round(v, 6)


def test_golden_series(spark):
    body = payload("GOLD", [(g[0], g[1:5] + ("1000",)) for g in reversed(GOLDEN)])
    out = {r.date.isoformat(): r for r in enrich(pl.latest_bars(responses(spark, [body]))).collect()}
    for g in GOLDEN:
        r = out[g[0]]
        got = (_r(r.moving_avg), _r(r.price_change), _r(r.price_change_pct), _r(r.daily_volatility_pct),
               _r(r.approximate_vwap), r.is_bullish_day, r.is_bearish_day, _r(r.daily_return))
        want = tuple(_r(float(x)) if isinstance(x, (int, float)) and not isinstance(x, bool) else x for x in g[5:])
        assert got == want, (g[0], got, want)


def test_overlapping_payloads_do_not_weight_the_average(spark):
    days = [f"2024-03-{d:02d}" for d in range(4, 12)]
    bars = [(d, ("1", "1", "1", str(10 * (i + 1)), "1")) for i, d in enumerate(days)]
    a = payload("OVL", bars[:7])
    b = payload("OVL", bars)
    out = {r.date.isoformat(): r.moving_avg for r in enrich(pl.latest_bars(responses(spark, [a, b]))).collect()}
    assert out[days[-1]] == 50.0


def test_repeated_date_in_one_body_keeps_the_later_entry(spark):
    body = ('{"Meta Data": {"2. Symbol": "DUP"}, "Time Series (Daily)": {'
            '"2024-01-03": {"4. close": "1"}, "2024-01-03": {"4. close": "2"}}}')
    rows = pl.latest_bars(responses(spark, [body])).collect()
    assert [r.close_price for r in rows] == [2.0]
    assert pl.parse_bars(responses(spark, [body])).count() == 2


def test_null_bar_gives_null_prices_and_false_flags(spark):
    body = payload("NUL", [("2024-01-03", None)])
    r = enrich(pl.latest_bars(responses(spark, [body]))).collect()[0]
    assert r.open_price is None and r.close_price is None and r.trade_volume is None
    assert r.is_bullish_day is False and r.is_bearish_day is False


@pytest.mark.parametrize("text,want", [("12.7", 12), (" 5 ", 5), ("1e3", None), ("", None), ("n/a", None),
                                       ("-3", -3), ("99999999999999999999", None)])
def test_volume_text(spark, text, want):
    assert spark.range(1).select(parse_whole_number(F.lit(text)).alias("v")).first().v == want


@pytest.mark.parametrize("text,want", [("12.5", 12.5), ("None", None), ("", None), ("-", None), ("1,234.50", None),
                                       ("+3", 3.0), ("NaN", None), ("1e3", None), ("12\n", None)])
def test_price_text(spark, text, want):
    assert spark.range(1).select(parse_decimal(F.lit(text)).alias("v")).first().v == want


@pytest.mark.parametrize("text,ok", [("2024-02-29", True), ("2024-02-30", False), ("2024/03/05", False),
                                     ("2024-1-05", False), (" 2024-01-05", False)])
def test_date_text(spark, text, ok):
    got = spark.range(1).select(parse_iso_date(F.lit(text)).alias("d")).first().d
    assert (got is not None) == ok


def test_reject_reasons(spark):
    bodies = [None, "  ", "<html>", '{"a": 1', "[1, 2]", '{"Information": "quota"}',
              '{"Meta Data": {}, "Time Series (Daily)": {}}', payload("OK", [("2024-01-02", ("1", "1", "1", "1", "1"))])]
    df = responses(spark, bodies)
    got = {r.response_id: r.reason for r in pl.reject_payloads(df).collect()}
    assert got == {1: "no_body", 2: "no_body", 3: "not_json", 4: "not_json", 5: "not_json", 6: "no_series",
                   7: "empty_series"}


def test_calendar_shape(spark):
    cal = calendar(spark)
    assert cal.count() == 7670
    assert cal.where("is_weekend").count() == 2192
    r = cal.where("date = DATE'2025-04-28'").first()
    assert (r.date_id, r.day_of_week, r.day_name, r.day_of_month, r.month, r.month_name, r.quarter, r.year,
            r.is_weekend) == (20250428, 1, "Monday   ", 28, 4, "April    ", 2, 2025, False)
    assert cal.where("day_name = 'Wednesday'").count() > 0


COMPANY = "response_id long, request_symbol string, http_status int, fetched_at timestamp, body string"


def test_profile_blend_edges(spark):
    t = dt.datetime(2024, 1, 8, 6, 0, 0)
    overview = spark.createDataFrame([
        (1, "AAA", 200, t, '{"Symbol": "AAA", "Name": "A \\u00e9", "Sector": "None"}'),
        (2, "BBB", 200, t, '{"Symbol": "BBB", "Name": "B"}'),
        (3, "CCC", 500, t, ""),
        (4, "DDD", 200, t, "{}"),
        (5, "EEE", 200, t, '{"Symbol": "EEE"}'),
        (6, "FFF", 200, t, '{"Symbol": "FFF"}'),
    ], COMPANY)
    profile = spark.createDataFrame([
        (11, "AAA", 200, t, '[{"ipoDate": "", "isActivelyTrading": null}, {"ipoDate": "x"}]'),
        (12, "AAA", 200, t - dt.timedelta(minutes=1), '[{"ipoDate": "old"}]'),
        (13, "BBB", 200, t, "[]"),
        (14, "EEE", 500, t, '{"error": "x"}'),
    ], COMPANY)
    blended = {r.symbol: r for r in profile_blend(overview, profile).collect()}
    assert set(blended) == {"AAA"}
    a = blended["AAA"]
    assert (a.name, a.sector, a.ipo_date, a.is_active, a.industry) == ("A é", "None", "", None, None)
    reasons = {r.overview_response_id: r.reason for r in reject_profiles(overview, profile).collect()}
    assert reasons == {2: "profile_empty", 3: "overview_status", 4: "overview_invalid", 5: "profile_status",
                       6: "profile_missing"}


def test_column_defaults_apply_only_to_missing_columns(spark):
    from tickwright.operators.loads import with_column_defaults

    df = spark.createDataFrame([("A", None)], "symbol string, is_active boolean")
    assert with_column_defaults(df, {"is_active": True}).first().is_active is None
    assert with_column_defaults(df.drop("is_active"), {"is_active": True}).first().is_active is True


def test_integrity_counts_on_small_tables(spark):
    """Rows below are made up for the test: two stocks share an id, one name is too long."""
    from tickwright.operators.calendar import calendar as build_calendar
    from tickwright.operators.quality import integrity_counts, orphans

    dim = spark.createDataFrame([
        (1, "AAA", "n" * 256, "s", "x", "i" * 51, "2001-01-01", True, None),
        (1, "BBB", "b", None, "x", "i", None, None, None),
        (2, None, "c", "s", "x", "i", "", False, None),
    ], "stock_id long, symbol string, name string, sector string, exchange string, industry string, "
       "ipo_date string, is_active boolean, ingestion_timestamp timestamp")
    facts_schema = ("stock_price_id long, stock_id long, date_id int, open_price double, high_price double, "
                    "low_price double, close_price double, trade_volume long, moving_avg double, price_change double, "
                    "price_change_pct double, daily_volatility_pct double, approximate_vwap double, "
                    "is_bullish_day boolean, is_bearish_day boolean, daily_return double")
    nulls = (None,) * 13
    facts = spark.createDataFrame([
        (10, 1, 20240102) + nulls,
        (10, 1, 20240102) + nulls,
        (11, None, 20240103) + nulls,
        (12, 9, 20240104) + nulls,
        (13, 2, 20311231) + nulls,
    ], facts_schema)
    landing = spark.createDataFrame([(20, 2, 20240105) + nulls], facts_schema)
    cal = build_calendar(spark)
    got = {(r.table_name, r.rule): r.violations for r in integrity_counts(dim, facts, landing, cal).collect()}
    assert len(got) == 20
    assert got[("dimension", "pk_stock_id")] == 2 and got[("dimension", "uq_symbol")] == 0
    assert got[("dimension", "nn_symbol")] == 1 and got[("dimension", "len_name")] == 1
    assert got[("dimension", "len_industry")] == 1 and got[("dimension", "len_ipo_date")] == 0
    assert got[("facts", "pk_stock_price_id")] == 2 and got[("facts", "uq_stock_date")] == 2
    assert got[("facts", "nn_stock_id")] == 1 and got[("facts", "nn_date_id")] == 0
    assert got[("facts", "fk_stock")] == 2 and got[("facts", "fk_date")] == 1
    assert all(v == 0 for (t, _), v in got.items() if t == "landing")
    rules = sorted((r.stock_price_id, r.rule) for r in orphans(facts, dim, cal).collect())
    assert rules == [(11, "fk_stock"), (12, "fk_stock"), (13, "fk_date")]


def test_profile_versions_follow_changes_and_returns(spark):
    calls = [(1, "Tech", True), (2, "Tech", True), (3, None, True), (4, None, True), (5, "Tech", True), (6, "tech", None)]
    blended = spark.createDataFrame(
        [(i, "AA", f"2024-01-0{i} 00:00:00", "Name", sector, active) for i, sector, active in reversed(calls)],
        "overview_response_id long, symbol string, at string, name string, sector string, is_active boolean")
    blended = blended.selectExpr("*", "cast(at as timestamp) fetched_at", "'X' exchange", "'I' industry", "cast(null as string) ipo_date")
    rows = profile_versions(blended).orderBy("version_no").collect()
    assert [(r.version_no, r.sector, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.seen_count) for r in rows] == [
        (1, "Tech", 1, 3, False, 2), (2, None, 3, 5, False, 2), (3, "Tech", 5, 6, False, 1), (4, "tech", 6, None, True, 1)]


def test_profile_bodies_must_be_json_as_a_whole(spark):
    """The bodies are made up for this test."""
    when = dt.datetime(2024, 5, 6, 9, 0)
    rows = [("A", '{"Symbol": "A"}', "[{}]"), ("B", '{"Symbol": "B"} trailing', "[{}]"), ("C", '{"Symbol": "C"}', "[{}] <html>"), ("D", '{"Symbol": "D]"}', "[{}, 1]")]
    schema = "response_id long, request_symbol string, http_status int, fetched_at timestamp, body string"
    overview, profile = (spark.createDataFrame([(i, r[0], 200, when, r[side]) for i, r in enumerate(rows)], schema) for side in (1, 2))
    assert {r["symbol"] for r in profile_blend(overview, profile).collect()} == {"A", "D]"}
    assert {r["request_symbol"]: r["reason"] for r in reject_profiles(overview, profile).collect()} == {"B": "overview_invalid", "C": "profile_empty"}
