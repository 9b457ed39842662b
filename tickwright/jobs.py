"""One function per named query: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the landed tables as ``<name>.parquet``. Queries that write tables
(staging, landing, warehouse loads) write under a new folder in the session's shared
folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.time import utc_date
from tickwright.operators import analytics as an
from tickwright.operators import audits as au
from tickwright.operators import backlog
from tickwright.operators import quality as qa

from tickwright.operators import payloads as pl
from tickwright.operators.bars import with_bar_metrics, with_keys, with_windows
from tickwright.operators.calendar import calendar as build_calendar
from tickwright.operators.calendar import missing_calendar_keys
from tickwright.operators.loads import new_dimension_rows, new_fact_rows, new_staged_payloads, new_stocks
from tickwright.operators.profiles import profile_blend as blend_profiles
from tickwright.operators.profiles import profile_versions
from tickwright.operators.profiles import reject_profiles as profile_rejects
from tickwright.operators.quality import reject_responses as response_rejects
from tickwright.plans import dashboard, running_reports
from tickwright.plans.reconcile import reconcile
from tickwright.plans.refresh import RefreshInputs, new_store, refresh_frames, run_refresh
from tickwright.plans.refresh import transform as run_transform
from tickwright.plans import variants as rv
from tickwright.plans.state import TableStore
from tickwright.plans.transform import key_rejects, keyed_bars, landing_rows, latest_staged_bars, parse_rejects
from tickwright.plans.yearly import YearlyFacts
from tickwright.schemas import BAR_COLUMNS, FACT_COLUMNS
from tickwright.session import new_run_dir
from tickwright.sources import jdbc, vendor
from tickwright.streaming import run as streams
from tickwright.sources.tables import read_table


def _price(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_responses")


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.latest_bars(_price(spark, data_dir))


# --- payloads and bars -------------------------------------------------------------------

def parse_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series entry of every daily-price response, typed."""
    return pl.parse_bars(_price(spark, data_dir))


def reject_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-price responses that yield no bars, with the reason."""
    return pl.reject_payloads(_price(spark, data_dir))


def payload_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content hash of each response body, blind to white space and member order."""
    return pl.payload_hashes(_price(spark, data_dir))


def payload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields, entry count and date range of each parseable body."""
    return pl.payload_headers(_price(spark, data_dir))


def stage_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage distinct payload contents into a new staged table; returns the table."""
    store = TableStore(spark, new_run_dir(spark, "stage-payloads"))
    price = _price(spark, data_dir)
    store.append("staged_payloads", new_staged_payloads(pl.first_deliveries(price), store.read("staged_payloads")))
    return store.read("staged_payloads")


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered bar per symbol and date."""
    return _latest(spark, data_dir)


def preview_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 latest bars in symbol and date order."""
    return _latest(spark, data_dir).orderBy("symbol", "date").limit(20).select(*BAR_COLUMNS)


def bar_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six per-bar metrics of each latest bar."""
    return with_bar_metrics(_latest(spark, data_dir)).select(
        "symbol", "date", "price_change", "price_change_pct", "daily_volatility_pct", "approximate_vwap",
        "is_bullish_day", "is_bearish_day")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-bar moving average of the close per symbol."""
    return with_windows(_latest(spark, data_dir)).select("symbol", "date", "close_price", "moving_avg")


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change from the previous bar's close per symbol."""
    return with_windows(_latest(spark, data_dir)).select("symbol", "date", "close_price", "prev_close",
                                                         "daily_return")


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock and calendar keys of every latest bar, NULL where none matches."""
    dim = read_table(spark, data_dir, "stock_dim")
    return with_keys(_latest(spark, data_dir), dim).select("symbol", "date", "stock_id", "date_id")


def valid_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bars that pass both key rules, with keys, metrics and windows."""
    dim = read_table(spark, data_dir, "stock_dim")
    keyed = keyed_bars(_latest(spark, data_dir), dim)
    return keyed.where(F.col("reason").isNull()).select("symbol", "date", *FACT_COLUMNS[1:])


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars kept out of the fact load, with the reason."""
    price = _price(spark, data_dir)
    dim = read_table(spark, data_dir, "stock_dim")
    keyed = keyed_bars(pl.latest_bars(price), dim)
    return parse_rejects(pl.parse_bars(price)).unionByName(key_rejects(keyed))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calendar dimension and any fact date keys it lacks; returns the calendar."""
    store = TableStore(spark, new_run_dir(spark, "calendar"))
    store.overwrite("dim_date", build_calendar(spark))
    cal = store.read_whole("dim_date")
    store.append("unknown_fact_dates", missing_calendar_keys(read_table(spark, data_dir, "fact_prices"), cal))
    return cal


# --- profiles and the dimension ------------------------------------------------------------

def _companies(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "overview_responses"), read_table(spark, data_dir, "profile_responses")


def profile_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview and same-day profile responses blended into company profiles."""
    return blend_profiles(*_companies(spark, data_dir))


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company profile version per symbol with the period it was current."""
    return profile_versions(blend_profiles(*_companies(spark, data_dir)))


def reject_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview calls that yield no profile, with the first reason."""
    return profile_rejects(*_companies(spark, data_dir))


def reject_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor calls that did not return HTTP 200."""
    return response_rejects(_price(spark, data_dir), *_companies(spark, data_dir))


def _run_time(inputs: RefreshInputs):
    return inputs.last_fetch()


def stage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unseen symbols to the stock dimension; returns the dimension after staging."""
    inputs = RefreshInputs.read(spark, data_dir)
    store = new_store(spark, inputs, "stage-profiles")
    blended = blend_profiles(inputs.overview, inputs.profile)
    store.append("staging_dimension", new_stocks(blended, store.read("staging_dimension"), _run_time(inputs)))
    return store.read("staging_dimension")


def load_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the staged dimension into the warehouse dimension, unseen stock ids only."""
    inputs = RefreshInputs.read(spark, data_dir)
    store = new_store(spark, inputs, "load-dimension")
    run_time = _run_time(inputs)
    blended = blend_profiles(inputs.overview, inputs.profile)
    store.append("staging_dimension", new_stocks(blended, store.read("staging_dimension"), run_time))
    store.append("dimension", new_dimension_rows(store.read("dimension"), store.read("staging_dimension"),
                                                 run_time))
    return store.read("dimension")


def _transform_to_store(spark: SparkSession, data_dir: str, label: str) -> tuple[TableStore, DataFrame]:
    inputs = RefreshInputs.read(spark, data_dir)
    store = new_store(spark, inputs, label)
    store.append("staged_payloads", new_staged_payloads(pl.first_deliveries(inputs.price), None))
    return store, run_transform(store)


def transform_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all payloads, then overwrite the landing table from them; returns landing."""
    return _transform_to_store(spark, data_dir, "transform")[1]


def landing_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the landing table this run wrote, and whether the load may start."""
    _, landing = _transform_to_store(spark, data_dir, "landing-ready")
    return landing.agg(F.count("*").alias("row_count")).withColumn("ready", F.col("row_count") > 0)


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append landing rows for stock-days not loaded yet; returns the fact table."""
    store, landing = _transform_to_store(spark, data_dir, "load-facts")
    store.append("facts", new_fact_rows(store.read("facts"), landing))
    return store.read("facts").select(*FACT_COLUMNS)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole daily run; returns the facts after it, with symbol."""
    inputs = RefreshInputs.read(spark, data_dir)
    return run_refresh(new_store(spark, inputs, "daily-refresh"), inputs)


# --- the star and its reports ---------------------------------------------------------------

def _refreshed(spark: SparkSession, data_dir: str):
    """Facts and dimensions as a daily refresh over everything leaves them (no writes)."""
    inputs = RefreshInputs.read(spark, data_dir)
    run_time = inputs.last_fetch()
    return refresh_frames(inputs.until(run_time), run_time)


def _star(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = _refreshed(spark, data_dir)
    return an.star_view(frames.facts, frames.warehouse_dimension, build_calendar(spark))


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts after the daily refresh joined to stock and calendar attributes."""
    return _star(spark, data_dir)


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price trend per stock and ISO week."""
    return an.price_trends(_star(spark, data_dir), "week")


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price trend per stock and month."""
    return an.price_trends(_star(spark, data_dir), "month")


def quarterly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price trend per stock and quarter."""
    return an.price_trends(_star(spark, data_dir), "quarter")


def stock_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock: return, bullish and bearish days, rank within sector."""
    return an.stock_performance(_star(spark, data_dir))


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 most volatile stocks by mean intraday range."""
    return an.volatility_ranking(_star(spark, data_dir))


def yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock and year: first-to-last close return."""
    return an.yearly_returns(_star(spark, data_dir))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector: stocks, bars, mean return, bullish share, volume."""
    return an.sector_performance(_star(spark, data_dir))


def sector_daily_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and sector: advancers, decliners, unchanged, mean move."""
    return an.sector_daily_breadth(_star(spark, data_dir))


def daily_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day across all stocks."""
    return an.daily_market_summary(_star(spark, data_dir))


def exchange_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exchange and month: stocks, volume, mean range."""
    return an.exchange_monthly_summary(_star(spark, data_dir))


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the 5 largest intraday percentage gains."""
    return an.top_daily_movers(_star(spark, data_dir))


def bullish_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock, the longest run of bullish days."""
    return an.bullish_streaks(_star(spark, data_dir))


def volume_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the 10 stocks with the most volume."""
    return an.volume_leaders(_star(spark, data_dir))


def weekday_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return and bullish share per day of week."""
    return an.weekday_returns(_star(spark, data_dir))


def approx_volatility_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of the intraday range per sector."""
    return an.approx_volatility_quantiles(_star(spark, data_dir))


def sector_monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector and month: mean and maximum range, spread of returns."""
    return an.sector_monthly_volatility(_star(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock, the deepest fall from a closing high, and when it was made good."""
    return an.max_drawdown(_star(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock, how strongly its daily returns move with the market."""
    return an.market_beta(_star(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct symbols with bars per month."""
    return an.approx_active_symbols(_latest(spark, data_dir))


def warehouse_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star view and report tables of the stored warehouse; one line per stock."""
    stored = {"facts": read_table(spark, data_dir, "fact_prices"), "dimension": read_table(spark, data_dir, "stock_dim")}
    return dashboard.publish(TableStore(spark, new_run_dir(spark, "dashboard"), stored))


def incremental_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly report per stock, kept current by adding each load's facts to it."""
    inputs = RefreshInputs.read(spark, data_dir)
    store = new_store(spark, inputs, "running-reports")
    run_refresh(store, inputs)
    running_reports.add_load(store, inputs.fact_prices, "before")
    # The new facts arrive in one load per half of each month.
    loaded = store.appended("facts")
    for label, late in (("first-halves", False), ("second-halves", True)):
        running_reports.add_load(store, loaded.where((F.col("date_id") % 100 > 15) == late), label)
    return running_reports.monthly_report(store)


# --- integrity over the tables a refresh leaves ---------------------------------------------

def _audited(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Dimension, facts and landing as written by a daily refresh."""
    inputs = RefreshInputs.read(spark, data_dir)
    store = new_store(spark, inputs, "audit")
    run_refresh(store, inputs)
    return store.read("dimension"), store.read("facts"), store.read_whole("landing")


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation count per warehouse rule and table."""
    dim, facts, landing = _audited(spark, data_dir)
    return qa.integrity_counts(dim, facts, landing, build_calendar(spark))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values occurring more than once in the warehouse tables."""
    dim, facts, landing = _audited(spark, data_dir)
    parts = [qa.duplicate_keys(dim, "dimension", "stock_id", ["stock_id"]),
             qa.duplicate_keys(dim, "dimension", "symbol", ["symbol"])]
    for name, df in (("facts", facts), ("landing", landing)):
        parts.append(qa.duplicate_keys(df, name, "stock_price_id", ["stock_price_id"]))
        parts.append(qa.duplicate_keys(df, name, "stock_id|date_id", ["stock_id", "date_id"]))
    return reduce(DataFrame.unionByName, parts)


def null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required key columns holding NULLs, per warehouse table."""
    dim, facts, landing = _audited(spark, data_dir)
    keys = ["stock_price_id", "stock_id", "date_id"]
    return (qa.null_counts(dim, "dimension", ["stock_id", "symbol"])
            .unionByName(qa.null_counts(facts, "facts", keys))
            .unionByName(qa.null_counts(landing, "landing", keys)))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose stock or date key resolves to nothing."""
    return qa.orphans(read_table(spark, data_dir, "fact_prices"), read_table(spark, data_dir, "stock_dim"),
                      build_calendar(spark))


def _staged_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = RefreshInputs.read(spark, data_dir)
    run_time = inputs.last_fetch()
    blended = blend_profiles(inputs.overview, inputs.profile)
    return inputs.stock_dim.unionByName(new_stocks(blended, inputs.stock_dim, run_time))


def text_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile values longer than the warehouse limits."""
    return qa.length_violations(_staged_dimension(spark, data_dir))


def ohlc_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bars with missing or inconsistent prices, one row per broken rule."""
    return qa.ohlc_anomalies(_latest(spark, data_dir))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject counts per stage and reason."""
    price = _price(spark, data_dir)
    overview, profile = _companies(spark, data_dir)
    responses = response_rejects(price, overview, profile).select(
        F.lit("response").alias("stage"),
        F.concat(F.col("endpoint"), F.lit(":"),
                 F.coalesce(F.col("http_status").cast("string"), F.lit("timeout"))).alias("reason"))
    payloads = pl.reject_payloads(price).select(F.lit("payload").alias("stage"), "reason")
    profiles = profile_rejects(overview, profile).select(F.lit("profile").alias("stage"), "reason")
    bars = rejected_bars(spark, data_dir).select(F.lit("bar").alias("stage"), "reason")
    return (responses.unionByName(payloads).unionByName(profiles).unionByName(bars)
            .groupBy("stage", "reason").agg(F.count("*").alias("row_count")))


# --- audits of the deliveries ------------------------------------------------------------------

def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-days whose values changed between deliveries."""
    return au.restatement_audit(_price(spark, data_dir))


def late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars first delivered after a later date of the symbol had arrived."""
    return au.late_bars(_price(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays missing inside each symbol's bar series."""
    return au.series_gaps(_latest(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: bar range and count, responses and contents carrying it."""
    price = _price(spark, data_dir)
    return au.symbol_coverage(price, pl.parse_bars(price), pl.latest_bars(price))


def delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested symbol and day: calls, successes, calls with bars, contents."""
    price = _price(spark, data_dir)
    return au.delivery_stats(price, pl.parse_bars(price))


def stale_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose newest bar lags the run date by more than 3 weekdays."""
    price = _price(spark, data_dir)
    as_of = price.agg(utc_date(F.max("fetched_at"))).first()[0]
    return au.stale_symbols(pl.latest_bars(price), as_of)


def unknown_watchlist_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked symbols the vendor never served a price series for."""
    price = _price(spark, data_dir)
    return au.unknown_watchlist_symbols(read_table(spark, data_dir, "watchlist"), price, pl.parse_bars(price))


def symbol_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses whose header symbol differs from the requested one."""
    price = _price(spark, data_dir)
    return au.symbol_mismatch(pl.payload_headers(price), price)


def orphan_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar symbols with no stock in the staged dimension."""
    overview, _ = _companies(spark, data_dir)
    return au.orphan_symbols(_latest(spark, data_dir), _staged_dimension(spark, data_dir), overview)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended profiles that disagree with the frozen dimension row."""
    return au.profile_drift(blend_profiles(*_companies(spark, data_dir)), _staged_dimension(spark, data_dir))


def fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded facts that differ from the latest payloads."""
    dim = read_table(spark, data_dir, "stock_dim")
    price = _price(spark, data_dir)
    landing = landing_rows(keyed_bars(latest_staged_bars(
        new_staged_payloads(pl.first_deliveries(price), None)), dim))
    return au.fact_drift(read_table(spark, data_dir, "fact_prices"), landing, dim)


def stage_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, staged contents with bars that the load at the start of the last day left out."""
    inputs = RefreshInputs.read(spark, data_dir)
    last_day = inputs.price.agg(utc_date(F.max("fetched_at"))).first()[0] or dt.date.min
    load_time = dt.datetime.combine(last_day, dt.time(), dt.timezone.utc)
    return backlog.stage_backlog(inputs.price, inputs.overview, inputs.profile, inputs.stock_dim, load_time)


def fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vendor request per tracked symbol and endpoint."""
    return vendor.fetch_requests(read_table(spark, data_dir, "watchlist"))


# --- refresh variants ------------------------------------------------------------------------

def extract_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the run's payloads and profiles; returns the staged payload table."""
    inputs = RefreshInputs.read(spark, data_dir)
    return rv.extract_and_stage(new_store(spark, inputs, "extract-stage"), inputs)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load step after staging and transform; returns the facts with symbol."""
    inputs = RefreshInputs.read(spark, data_dir)
    return rv.warehouse_load_job(new_store(spark, inputs, "warehouse-load"), inputs)


def rerun_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh twice on the same inputs; the second run must change nothing."""
    inputs = RefreshInputs.read(spark, data_dir)
    return rv.rerun_refresh(new_store(spark, inputs, "rerun"), inputs)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and account for its rows, from vendor responses to facts."""
    inputs = RefreshInputs.read(spark, data_dir)
    store = new_store(spark, inputs, "reconcile")
    run_refresh(store, inputs)
    return reconcile(store, inputs)


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the facts so every stock-day carries its latest delivered values."""
    inputs = RefreshInputs.read(spark, data_dir)
    return rv.full_rebuild(new_store(spark, inputs, "rebuild"), inputs)


def landing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing built up to the middle of the fetch history, then merged with the rest."""
    inputs = RefreshInputs.read(spark, data_dir)
    span = inputs.price.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    cut = span[0] + (span[1] - span[0]) / 2
    return rv.landing_merge(new_store(spark, inputs, "landing-merge"), inputs, cut)


def compact_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the facts by year in several loads, merge the small pieces, and read them back."""
    store, landing = _transform_to_store(spark, data_dir, "compact-facts")
    facts = YearlyFacts(store)
    facts.append(read_table(spark, data_dir, "fact_prices").select(*FACT_COLUMNS))
    # One load per half of each month, as a backfill of daily loads would leave.
    for late in (False, True):
        batch = landing.where((F.col("date_id") % 100 > 15) == late)
        facts.append(new_fact_rows(facts.read().drop("year"), batch))
    facts.merge()
    return facts.read()


def streaming_stage_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage daily-price responses from the response table read as a stream."""
    store = TableStore(spark, new_run_dir(spark, "stream-stage"))
    return streams.stage_payloads_stream(spark, data_dir, store)


def streaming_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bar per symbol and day, maintained while responses stream in."""
    store = TableStore(spark, new_run_dir(spark, "stream-latest"))
    return streams.latest_bars_stream(spark, data_dir, store)


def streaming_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh run continuously over the three response streams; returns landing."""
    inputs = RefreshInputs.read(spark, data_dir)
    return streams.refresh_stream(spark, data_dir, new_store(spark, inputs, "stream-refresh"))


# --- database round trip ---------------------------------------------------------------------

DERBY_DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def database_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the warehouse tables to a database and read them back in parallel key ranges.

    Uses an embedded in-memory Derby database, which lives inside this JVM (a local
    session's executors share it); on a cluster pass a real database URL to
    ``sources.jdbc`` instead.
    """
    import uuid

    url = f"jdbc:derby:memory:tickwright_{uuid.uuid4().hex[:12]};create=true"
    dim = read_table(spark, data_dir, "stock_dim")
    facts = read_table(spark, data_dir, "fact_prices")
    jdbc.write_table(dim, url, "STOCK_DIM", DERBY_DRIVER)
    jdbc.write_table(facts, url, "FACT_PRICES", DERBY_DRIVER)
    # The landing table is reloaded by truncation: its definition survives the reload.
    jdbc.write_table(facts, url, "LANDING_STOCK_PRICES", DERBY_DRIVER)
    jdbc.write_table(facts, url, "LANDING_STOCK_PRICES", DERBY_DRIVER, truncate=True)
    landing_rows_back = jdbc.read_table(spark, url, "LANDING_STOCK_PRICES", DERBY_DRIVER, "stock_price_id").count()
    if landing_rows_back != facts.count():
        raise RuntimeError("landing reload by truncation did not replace the rows")
    back_dim = jdbc.restore_types(jdbc.read_table(spark, url, "STOCK_DIM", DERBY_DRIVER, "stock_id"), dim)
    back_facts = jdbc.restore_types(jdbc.read_table(spark, url, "FACT_PRICES", DERBY_DRIVER, "stock_price_id"),
                                    facts)
    return back_facts.join(back_dim.select("stock_id", "symbol"), "stock_id", "left").select(
        "symbol", *FACT_COLUMNS)


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, days between each bar's date and its first delivery."""
    return au.delivery_latency(_price(spark, data_dir))
