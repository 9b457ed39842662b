"""Integrity checks the warehouse declares but files do not enforce, and reject reports.

Every check returns the violating rows (or counts) as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.schemas import TEXT_LIMITS


def reject_responses(price: DataFrame, overview: DataFrame, profile: DataFrame) -> DataFrame:
    """Calls of the three endpoints whose status is not 200 (timeouts, NULL status, included).

    Replayed price rows count once.
    """
    def failed(df: DataFrame, endpoint: str) -> DataFrame:
        return (df.where(F.col("http_status").isNull() | (F.col("http_status") != 200))
                .select(F.lit(endpoint).alias("endpoint"), "response_id", "request_symbol", "fetched_at",
                        "http_status"))
    return (failed(price, "price").dropDuplicates(["response_id"])
            .unionByName(failed(overview, "overview"))
            .unionByName(failed(profile, "profile")))


def duplicate_keys(df: DataFrame, table: str, key_name: str, keys: list[str]) -> DataFrame:
    """Key values (non-NULL) that occur in more than one row, as 'a|b' text with the count."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return (df.where(cond).groupBy(*keys).count().where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"),
                    text.alias("key_value"), F.col("count").alias("row_count")))


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL count per required column, only for columns with at least one NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])).alias("s"))
    return (stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_count")
            .where(F.col("null_count") > 0))


def orphans(facts: DataFrame, dimension: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows whose stock_id or date_id (NULL included) resolves to no dimension row."""
    stocks = dimension.select("stock_id").distinct().withColumn("_stock_ok", F.lit(True))
    days = calendar.select("date_id").withColumn("_date_ok", F.lit(True))
    checked = (facts.select("stock_price_id", "stock_id", "date_id")
               .join(stocks, "stock_id", "left").join(days, "date_id", "left"))
    rule = F.explode(F.array(F.when(F.col("_stock_ok").isNull(), F.lit("fk_stock")),
                             F.when(F.col("_date_ok").isNull(), F.lit("fk_date"))))
    return (checked.select("stock_price_id", "stock_id", "date_id", rule.alias("rule"))
            .where(F.col("rule").isNotNull()))


def length_violations(dimension: DataFrame, limits: dict[str, int] = TEXT_LIMITS) -> DataFrame:
    """Profile values longer than the warehouse limits, in Unicode characters."""
    rows = dimension.select("symbol", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("length"),
                 F.lit(n).alias("max_length")) for c, n in limits.items()])).alias("v"))
    return (rows.select("symbol", "v.column_name", F.col("v.length").cast("int").alias("length"),
                        F.col("v.max_length").cast("int").alias("max_length"))
            .where(F.col("length") > F.col("max_length")))


def _key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose non-NULL key value occurs more than once (each such row counts)."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(cond).groupBy(*keys).count().where(F.col("count") > 1).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("violations"))


def _stacked(table: str, counts: DataFrame) -> DataFrame:
    """One (table_name, rule, violations) row per column of a one-row count frame."""
    pairs = F.array(*[F.struct(F.lit(c).alias("rule"), F.col(c).cast("bigint").alias("violations"))
                      for c in counts.columns])
    return counts.select(F.explode(pairs).alias("r")).select(
        F.lit(table).alias("table_name"), "r.rule", "r.violations")


def integrity_counts(dimension: DataFrame, facts: DataFrame, landing: DataFrame, calendar: DataFrame) -> DataFrame:
    """Violation count per (table_name, rule); every rule listed, zeros included.

    NULL and length rules of a table share one aggregate; key rules need a grouping and
    foreign keys an anti-join each.
    """
    parts = []

    def add(table: str, rule: str, counted: DataFrame) -> None:
        parts.append(counted.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                    F.col("violations").cast("bigint")))

    add("dimension", "pk_stock_id", _key_violations(dimension, ["stock_id"]))
    add("dimension", "uq_symbol", _key_violations(dimension, ["symbol"]))
    parts.append(_stacked("dimension", dimension.agg(
        F.count_if(F.col("symbol").isNull()).alias("nn_symbol"),
        *[F.count_if(F.char_length(F.col(column)) > limit).alias(f"len_{column}")
          for column, limit in TEXT_LIMITS.items()])))
    stocks = dimension.select("stock_id").where(F.col("stock_id").isNotNull()).distinct()
    days = calendar.select("date_id")
    for table, df in (("facts", facts), ("landing", landing)):
        add(table, "pk_stock_price_id", _key_violations(df, ["stock_price_id"]))
        add(table, "uq_stock_date", _key_violations(df, ["stock_id", "date_id"]))
        parts.append(_stacked(table, df.agg(F.count_if(F.col("stock_id").isNull()).alias("nn_stock_id"),
                                            F.count_if(F.col("date_id").isNull()).alias("nn_date_id"))))
        add(table, "fk_stock", df.select("stock_id").join(stocks, "stock_id", "left_anti")
            .agg(F.count("*").alias("violations")))
        add(table, "fk_date", df.select("date_id").join(F.broadcast(days), "date_id", "left_anti")
            .agg(F.count("*").alias("violations")))
    return reduce(DataFrame.unionByName, parts)


OHLC_RULES = ("missing_price", "missing_volume", "zero_open", "high_below_low", "open_out_of_range",
              "close_out_of_range", "negative")


def ohlc_anomalies(bars: DataFrame) -> DataFrame:
    """One row per bar and broken price rule; comparisons apply only to non-NULL operands."""
    o, h, low, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    checks = {
        "missing_price": o.isNull() | h.isNull() | low.isNull() | c.isNull(),
        "missing_volume": F.col("trade_volume").isNull(),
        "zero_open": o == 0,
        "high_below_low": h < low,
        "open_out_of_range": o.isNotNull() & low.isNotNull() & h.isNotNull() & ((o < low) | (o > h)),
        "close_out_of_range": c.isNotNull() & low.isNotNull() & h.isNotNull() & ((c < low) | (c > h)),
        "negative": (o < 0) | (h < 0) | (low < 0) | (c < 0),
    }
    rules = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    return (bars.select("symbol", "date", F.explode(rules).alias("rule"))
            .where(F.col("rule").isNotNull()))


# DuckDB statement listing non-200 vendor calls, for checking ``reject_responses``.
REJECT_RESPONSES_SQL = """
SELECT DISTINCT 'price' AS endpoint, response_id, request_symbol, fetched_at, http_status
FROM price_responses WHERE http_status IS NULL OR http_status <> 200
UNION ALL
SELECT 'overview', response_id, request_symbol, fetched_at, http_status
FROM overview_responses WHERE http_status IS NULL OR http_status <> 200
UNION ALL
SELECT 'profile', response_id, request_symbol, fetched_at, http_status
FROM profile_responses WHERE http_status IS NULL OR http_status <> 200
"""

# DuckDB statement listing fact rows whose keys resolve to nothing, for checking ``orphans``.
ORPHAN_FACTS_SQL = """
WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id
  FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS t(d))
SELECT f.stock_price_id, f.stock_id, f.date_id, 'fk_stock' AS rule FROM fact_prices f
WHERE NOT EXISTS (SELECT 1 FROM stock_dim s WHERE s.stock_id = f.stock_id)
UNION ALL
SELECT f.stock_price_id, f.stock_id, f.date_id, 'fk_date' AS rule FROM fact_prices f
WHERE NOT EXISTS (SELECT 1 FROM cal c WHERE c.date_id = f.date_id)
"""
