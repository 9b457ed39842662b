"""Insert-only loads: staging payloads and profiles, copying the dimension, loading facts.

All four loads are one pattern, *insert if absent*: keep one batch row per key, anti-join
the batch against the target's keys, append. Existing rows never change, and running a
load twice adds nothing the second time. The target is read only for its key columns,
which Parquet serves without touching the other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.keys import dense_sequence
from tickwright.schemas import DIMENSION_COLUMNS, FACT_COLUMNS, STAGED_PAYLOAD_COLUMNS, STOCK_KEY_FACTOR


def absent_from(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is not in the target."""
    return batch.join(target.select(*keys), keys, "left_anti").select(*batch.columns)


def new_staged_payloads(first: DataFrame, staged: DataFrame | None) -> DataFrame:
    """Staged rows to append: one per content not yet staged.

    ``first`` is ``payloads.first_deliveries`` over the responses of the run. The staged
    id is the first delivery's response_id: unique, since two contents never share a
    first delivery, and repeatable, since it depends only on the data.
    """
    rows = first.select(F.col("response_id").alias("id"), "data_hash", F.col("body").alias("raw_json"),
                        F.col("fetched_at").alias("ingestion_timestamp"), "response_id", "request_symbol")
    if staged is not None:
        rows = absent_from(rows, staged, ["data_hash"])
    return rows.select(*STAGED_PAYLOAD_COLUMNS)


def with_column_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Add a column with its default only when the input lacks it, as a table default does.

    A column that is present keeps its values, NULLs included (an explicit NULL is_active
    stays NULL).
    """
    missing = {c: F.lit(v) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def earliest_profiles(blended: DataFrame) -> DataFrame:
    """Each symbol's earliest blended profile (earliest overview time, then smallest id)."""
    first = (blended.groupBy("symbol")
             .agg(F.min(F.struct("fetched_at", "overview_response_id", "name", "sector", "exchange", "industry",
                                 "ipo_date", "is_active")).alias("p")))
    return first.select("symbol", "p.name", "p.sector", "p.exchange", "p.industry", "p.ipo_date", "p.is_active")


def new_stocks(blended: DataFrame, dimension: DataFrame, run_time) -> DataFrame:
    """Dimension rows to append for blended symbols the dimension does not know.

    New stock ids follow the largest existing one, numbered in symbol order, so they are
    unique, unused and repeatable for equal inputs.
    """
    blended = with_column_defaults(blended, {"is_active": True})
    unseen = absent_from(earliest_profiles(blended), dimension, ["symbol"])
    top = dimension.agg(F.max("stock_id")).first()[0] or 0
    numbered = dense_sequence(unseen, ["symbol"], int(top) + 1, "stock_id")
    return (numbered.withColumn("ingestion_timestamp", F.lit(run_time).cast("timestamp"))
            .select(*DIMENSION_COLUMNS))


def new_dimension_rows(target: DataFrame, batch: DataFrame, load_time) -> DataFrame:
    """Warehouse dimension rows to append: batch stocks whose id and symbol are both unseen.

    Attributes are copied as they are (an explicit NULL is_active stays NULL); the
    ingestion time is the load time, not the batch's.
    """
    rows = absent_from(absent_from(batch, target, ["stock_id"]), target, ["symbol"])
    return (rows.withColumn("ingestion_timestamp", F.lit(load_time).cast("timestamp"))
            .select(*DIMENSION_COLUMNS))


def ids_can_clash(target: DataFrame) -> bool:
    """Whether a new landing id could equal an existing fact's id.

    Landing ids are stock_id * 10^8 + yyyymmdd: at least 10,000,101 for a non-negative
    stock id, negative otherwise. An existing id of that form for its own key, or between 0
    and 10,000,100, can never equal the id of a key not yet loaded. One aggregate over the
    target's key columns decides it, without computing the batch.
    """
    sid = F.col("stock_price_id")
    formula = F.coalesce(sid == landing_key(F.col("stock_id"), F.col("date_id")), F.lit(False))
    in_range = (sid >= 10_000_101) | (sid < 0)
    return bool(target.agg(F.count_if(in_range & ~formula)).first()[0])


def new_fact_rows(target: DataFrame, batch: DataFrame, day_range: tuple[int, int] | None = None) -> DataFrame:
    """Fact rows to append: batch rows whose (stock_id, date_id) is not loaded yet.

    The landing id stock_id * 10^8 + date_id is kept unless the target already uses that
    value for another key; such rows get the next ids above the target's largest.
    ``day_range`` (the batch's least and greatest date_id, when known) bounds the target's
    key scan: the filter reaches the Parquet reader, whose statistics skip row groups of
    other days.
    """
    keys = target
    if day_range is not None:
        keys = target.where(F.col("date_id").between(day_range[0], day_range[1]))
    rows = absent_from(batch.select(*FACT_COLUMNS), keys, ["stock_id", "date_id"])
    if not ids_can_clash(target):
        return rows
    taken = target.select("stock_price_id")
    clash = rows.join(taken, "stock_price_id", "left_semi")
    if clash.isEmpty():
        return rows
    free = rows.join(taken, "stock_price_id", "left_anti")
    top = max(target.agg(F.max("stock_price_id")).first()[0] or 0,
              rows.agg(F.max("stock_price_id")).first()[0] or 0)
    moved = dense_sequence(clash.drop("stock_price_id"), ["stock_id", "date_id"], int(top) + 1, "stock_price_id")
    return free.unionByName(moved.select(*FACT_COLUMNS))


def landing_key(stock_id, day_id):
    """The repeatable landing row id."""
    return stock_id.cast("bigint") * F.lit(STOCK_KEY_FACTOR) + day_id
