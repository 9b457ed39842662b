"""Audits of what the vendor delivered: restatements, late bars, gaps, coverage, staleness.

All audits work on payload bars (first-delivery bodies, one version per payload) or on
latest bars, and aggregate by (symbol, date) or by symbol before anything is compared,
so their groups are bounded by a symbol's days and payloads, not by raw deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.time import utc_date
from tickwright.operators.payloads import first_deliveries, payload_bars, with_content_hash
from tickwright.schemas import FACT_MEASURES, PROFILE_FIELDS

VERSION_FIELDS = ("open_price", "high_price", "low_price", "close_price", "trade_volume")


def payload_versions(responses: DataFrame) -> DataFrame:
    """One row per (symbol, date, payload): the payload's version of the bar (its last entry)."""
    bars = payload_bars(first_deliveries(responses))
    return (bars.groupBy("symbol", "date", "payload_time", "payload_id")
            .agg(F.max(F.struct("entry_pos", *VERSION_FIELDS)).alias("v"))
            .select("symbol", "date", "payload_time", "payload_id",
                    *[F.col(f"v.{c}").alias(c) for c in VERSION_FIELDS]))


def restatement_audit(responses: DataFrame) -> DataFrame:
    """Stock-days delivered with more than one version, with the first and latest versions.

    Two aggregates and no join: first per (symbol, date, version) its earliest and latest
    payload, then per (symbol, date) the count of versions, the earliest payload's close,
    and the latest version together with the time it first appeared.
    """
    versions = payload_versions(responses).withColumn("version", F.to_json(F.struct(*VERSION_FIELDS)))
    per_version = (versions.groupBy("symbol", "date", "version")
                   .agg(F.min(F.struct("payload_time", "payload_id", "close_price")).alias("first"),
                        F.max(F.struct("payload_time", "payload_id")).alias("last")))
    summary = (per_version.groupBy("symbol", "date")
               .agg(F.count("*").cast("int").alias("version_count"),
                    F.min("first").alias("earliest"),
                    F.max(F.struct(F.col("last"), F.col("first"))).alias("final"))
               .where(F.col("version_count") > 1))
    return summary.select("symbol", "date", "version_count",
                          F.col("earliest.close_price").alias("first_close"),
                          F.col("final.first.close_price").alias("latest_close"),
                          F.col("earliest.payload_time").alias("first_seen"),
                          F.col("final.first.payload_time").alias("last_changed"))


def late_bars(responses: DataFrame) -> DataFrame:
    """Bars first delivered after a later date of the same symbol had already arrived.

    Per (symbol, date) the first-seen time is aggregated first. Then, per symbol and in
    first-seen order, a range frame over strictly earlier times gives the greatest date
    seen before this bar; when that date is later than the bar's own, the bar came late.
    A symbol's window holds at most one row per day.
    """
    bars = payload_bars(first_deliveries(responses))
    seen = (bars.groupBy("symbol", "date").agg(F.min("payload_time").alias("first_seen"))
            .withColumn("_t", F.unix_micros("first_seen")))
    earlier = Window.partitionBy("symbol").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct(F.col("date").alias("d"), F.col("first_seen").alias("t"))).over(earlier)
    return (seen.withColumn("_b", best)
            .where(F.col("_b.d") > F.col("date"))
            .select("symbol", "date", "first_seen", F.col("_b.d").alias("later_date"),
                    F.col("_b.t").alias("later_seen")))


def _weekday_count_before(day: Column) -> Column:
    """Number of Monday-to-Friday days from a fixed Monday up to (not including) ``day``."""
    s = F.unix_date(day).cast("bigint") + 3
    return F.floor(s / 7) * 5 + F.least(F.pmod(s, F.lit(7)), F.lit(5))


def weekdays_between(after: Column, before: Column) -> Column:
    """Monday-to-Friday days d with after < d < before (0 when none)."""
    n = _weekday_count_before(before) - _weekday_count_before(F.date_add(after, 1))
    return F.greatest(n, F.lit(0)).cast("int")


def series_gaps(latest: DataFrame) -> DataFrame:
    """Weekdays missing between a symbol's first and last bar, each with its gap's bounds.

    A gap lies between two consecutive bars, so only gaps are expanded, never whole series.
    A weekend bar inside the series does not split a gap.
    """
    series = Window.partitionBy("symbol")
    nxt = F.lead("date").over(series.orderBy("date"))
    bars = (latest.select("symbol", "date", F.min("date").over(series).alias("_first"), F.max("date").over(series).alias("_last"))
            .where((F.weekday("date") < 5) | F.col("date").isin(F.col("_first"), F.col("_last"))))
    pairs = bars.select("symbol", "date").withColumn("next_date", nxt).where(
        F.col("next_date").isNotNull() & (F.datediff("next_date", "date") > 1))
    days = F.filter(F.sequence(F.date_add("date", 1), F.date_sub("next_date", 1)),
                    lambda d: F.weekday(d) < 5)
    gaps = pairs.select("symbol", days.alias("missing")).where(F.size("missing") > 0)
    return gaps.select("symbol", F.explode("missing").alias("missing_date"),
                       F.array_min("missing").alias("gap_start"), F.array_max("missing").alias("gap_end"))


def stale_symbols(latest: DataFrame, as_of, max_lag: int = 3) -> DataFrame:
    """Symbols whose newest bar before ``as_of`` lags it by more than ``max_lag`` weekdays."""
    cut = F.lit(as_of).cast("date")
    last = latest.where(F.col("date") < cut).groupBy("symbol").agg(F.max("date").alias("last_bar_date"))
    return (last.withColumn("lag_weekdays", weekdays_between(F.col("last_bar_date"), cut))
            .where(F.col("lag_weekdays") > max_lag))


def symbol_coverage(responses: DataFrame, parsed: DataFrame, latest: DataFrame) -> DataFrame:
    """Per symbol: bar date range and count, and the responses and contents that carried it."""
    hashed = with_content_hash(responses.where(F.col("body").isNotNull()).select("response_id", "body"))
    carriers = (parsed.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
                .select("symbol", "response_id").distinct()
                .join(hashed.select("response_id", "data_hash").distinct(), "response_id"))
    carried = carriers.groupBy("symbol").agg(F.count_distinct("response_id").alias("response_count"),
                                             F.count_distinct("data_hash").alias("payload_count"))
    spans = latest.groupBy("symbol").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                         F.count("*").alias("bar_count"))
    return (spans.join(carried, "symbol", "left")
            .select("symbol", "first_date", "last_date", "bar_count",
                    F.coalesce("response_count", F.lit(0)).alias("response_count"),
                    F.coalesce("payload_count", F.lit(0)).alias("payload_count")))


def delivery_stats(responses: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per requested symbol and UTC day: calls, successful calls, calls with bars, contents."""
    distinct = responses.dropDuplicates(["response_id"])
    hashed = with_content_hash(distinct)
    with_bars = parsed.select("response_id").distinct().withColumn("_bars", F.lit(True))
    rows = hashed.join(with_bars, "response_id", "left")
    return (rows.groupBy("request_symbol", utc_date(F.col("fetched_at")).alias("fetch_date"))
            .agg(F.count("*").alias("responses"),
                 F.count_if(F.col("http_status") == 200).alias("ok_responses"),
                 F.count_if(F.col("_bars").isNotNull()).alias("with_bars"),
                 F.count_distinct(F.when(F.col("body").isNotNull(), F.col("data_hash"))).alias(
                     "distinct_contents")))


def normalise_symbol(c: Column) -> Column:
    """Trim blanks and tabs, upper-case letters."""
    return F.upper(F.regexp_replace(c, r"^[ \t]+|[ \t]+$", ""))


def tracked_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct tracked symbols: normalised, non-empty, with at least one active or unset row."""
    rows = watchlist.select(normalise_symbol(F.col("symbol")).alias("symbol"), "active").where(
        F.col("symbol") != "")
    return (rows.groupBy("symbol")
            .agg(F.max(F.coalesce(F.col("active"), F.lit(True)).cast("int")).alias("_tracked"))
            .where(F.col("_tracked") == 1).select("symbol"))


def unknown_watchlist_symbols(watchlist: DataFrame, responses: DataFrame, parsed: DataFrame) -> DataFrame:
    """Tracked symbols for which no price response yielded a bar."""
    calls = responses.select("response_id", normalise_symbol(F.col("request_symbol")).alias("symbol"),
                             "fetched_at").dropDuplicates(["response_id"])
    served = calls.join(parsed.select("response_id").distinct(), "response_id", "left_semi").select(
        "symbol").distinct()
    stats = calls.groupBy("symbol").agg(F.count_distinct("response_id").alias("price_calls"),
                                        F.max("fetched_at").alias("last_call"))
    return (tracked_symbols(watchlist).join(served, "symbol", "left_anti").join(stats, "symbol", "left")
            .select("symbol", F.coalesce("price_calls", F.lit(0)).alias("price_calls"), "last_call"))


def symbol_mismatch(headers: DataFrame, responses: DataFrame) -> DataFrame:
    """Responses whose header symbol is missing or differs from the requested symbol."""
    req = responses.select("response_id", "request_symbol").dropDuplicates(["response_id"])
    rows = headers.select("response_id", F.col("symbol").alias("header_symbol")).join(req, "response_id")
    differs = F.col("header_symbol").isNull() | (F.col("header_symbol") != F.col("request_symbol"))
    case_only = F.coalesce(F.upper("header_symbol") == F.upper("request_symbol"), F.lit(False))
    return rows.where(differs).select("response_id", "request_symbol", "header_symbol",
                                      case_only.alias("case_only"))


def orphan_symbols(latest: DataFrame, dimension: DataFrame, overview: DataFrame) -> DataFrame:
    """Bar symbols with no dimension row, with their stranded bars and overview presence."""
    orphans = latest.join(dimension.select("symbol"), "symbol", "left_anti")
    stats = orphans.groupBy("symbol").agg(F.count("*").alias("bar_count"), F.min("date").alias("first_date"),
                                          F.max("date").alias("last_date"))
    asked = overview.select(F.col("request_symbol").alias("symbol")).distinct().withColumn("has_overview",
                                                                                         F.lit(True))
    return (stats.join(asked, "symbol", "left")
            .select("symbol", "bar_count", "first_date", "last_date",
                    F.coalesce("has_overview", F.lit(False)).alias("has_overview")))


def _changed(fields: tuple[str, ...], same) -> Column:
    return F.filter(F.array(*[F.when(~same(f), F.lit(f)) for f in fields]), lambda x: x.isNotNull())


def profile_drift(blended: DataFrame, dimension: DataFrame) -> DataFrame:
    """Blended profiles that disagree with their symbol's frozen dimension row."""
    dim = dimension.select("symbol", *[F.col(f).alias(f"dim_{f}") for f in PROFILE_FIELDS])
    pairs = blended.join(dim, "symbol")
    changed = _changed(PROFILE_FIELDS, lambda f: F.col(f).eqNullSafe(F.col(f"dim_{f}")))
    return (pairs.withColumn("changed_fields", changed).where(F.size("changed_fields") > 0)
            .select("symbol", "overview_response_id", "fetched_at", "changed_fields"))


def _agree(a: Column, b: Column, relative: float = 1e-9) -> Column:
    both_nan = F.isnan(a) & F.isnan(b)
    close = (a == b) | (F.abs(a - b) <= F.lit(relative) * F.greatest(F.abs(a), F.abs(b)))
    return (a.isNull() & b.isNull()) | F.coalesce(both_nan, F.lit(False)) | F.coalesce(
        close & ~F.isnan(a) & ~F.isnan(b), F.lit(False))


def fact_drift(facts: DataFrame, landing: DataFrame, dimension: DataFrame) -> DataFrame:
    """Loaded facts whose measures differ from what the latest payloads now say."""
    latest = landing.select("stock_id", "date_id", *[F.col(m).alias(f"new_{m}") for m in FACT_MEASURES])
    pairs = facts.join(latest, ["stock_id", "date_id"])

    def same(m: str) -> Column:
        a, b = F.col(m), F.col(f"new_{m}")
        if m.startswith("is_"):
            return a.eqNullSafe(b)
        return _agree(a.cast("double"), b.cast("double"))

    changed = _changed(FACT_MEASURES, same)
    rows = pairs.withColumn("changed_fields", changed).where(F.size("changed_fields") > 0)
    return (rows.join(dimension.select("stock_id", "symbol"), "stock_id", "left")
            .select("symbol", "stock_id", "date_id", "changed_fields", F.col("close_price").alias("fact_close"),
                    F.col("new_close_price").alias("latest_close")))


def delivery_latency(responses: DataFrame, late_after_days: int = 5) -> DataFrame:
    """Per symbol: how many days after its trading date each bar was first delivered.

    Uses the first-delivery time of the earliest payload holding each (symbol, date).
    Reports bar count, mean, approximate median and maximum latency in days, and the share
    of bars first delivered more than ``late_after_days`` days late (backfills, outages).
    """
    bars = payload_bars(first_deliveries(responses))
    seen = bars.groupBy("symbol", "date").agg(F.min("payload_time").alias("first_seen"))
    lag = F.datediff(utc_date(F.col("first_seen")), F.col("date"))
    return (seen.withColumn("lag", lag).groupBy("symbol")
            .agg(F.count("*").alias("bar_count"),
                 F.avg("lag").alias("avg_latency_days"),
                 F.percentile_approx("lag", 0.5, 10_000).cast("int").alias("median_latency_days"),
                 F.max("lag").cast("int").alias("max_latency_days"),
                 (F.count_if(F.col("lag") > late_after_days) / F.count("*")).alias("late_share")))
