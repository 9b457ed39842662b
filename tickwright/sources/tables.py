"""Readers for the landed input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder. Reads
are lazy: Catalyst prunes columns and pushes filters into the scan, so callers should
select what they need rather than pre-projecting here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.json import use_last_wins_members

TABLES = ("price_responses", "overview_responses", "profile_responses", "stock_dim", "fact_prices",
          "watchlist")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name (and make the session read JSON members last-wins)."""
    use_last_wins_members(spark)
    return spark.read.parquet(table_path(data_dir, name))
