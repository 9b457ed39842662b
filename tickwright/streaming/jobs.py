"""Micro-batch bodies of the streaming jobs, and views over the tables they keep.

Each batch writes its outputs as units labelled by the batch id, reading the other units
but never its own; a batch that fails half-way and runs again (Spark replays an
uncommitted batch after a restart) therefore rewrites exactly the units it owns.

Tables kept:
    staged_log   staged payload candidates; the view keeps, per content hash, the first
                 delivery across all units, so a late row with an earlier fetch time wins
    latest_log   latest bars of the symbols each batch touched, with what decided that they are
                 the latest; the view keeps, per symbol, the rows of the newest batch that touched it
    landing_log  landing rows, kept the same way as latest_log
    companies    raw company responses received so far (for same-day pairing)
    staging_dimension, facts   insert-only, as in the batch refresh
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators import payloads as pl
from tickwright.operators.loads import new_fact_rows, new_staged_payloads, new_stocks
from tickwright.operators.profiles import profile_blend
from tickwright.plans.refresh import payload_symbols
from tickwright.plans.state import TableStore
from tickwright.plans.transform import keyed_bars, landing_with_symbol
from tickwright.schemas import BAR_COLUMNS, FACT_COLUMNS, STAGED_PAYLOAD_COLUMNS


def batch_label(epoch_id: int) -> str:
    return f"b{epoch_id:010d}"


def staged_view(store: TableStore, exclude: str | None = None) -> DataFrame | None:
    """Per content hash, the earliest delivery over all staged units."""
    log = store.read("staged_log", exclude)
    if log is None:
        return None
    first = log.groupBy("data_hash").agg(F.min(F.struct(
        "ingestion_timestamp", "response_id", "id", "raw_json", "request_symbol")).alias("s"))
    return first.select(F.col("s.id").alias("id"), "data_hash", F.col("s.raw_json").alias("raw_json"),
                        F.col("s.ingestion_timestamp").alias("ingestion_timestamp"),
                        F.col("s.response_id").alias("response_id"),
                        F.col("s.request_symbol").alias("request_symbol"))


def first_staged(store: TableStore, exclude: str | None = None) -> DataFrame | None:
    """Per content hash, time and response of the earliest delivery staged; no body is read."""
    log = store.read("staged_log", exclude)
    return None if log is None else log.groupBy("data_hash").agg(F.min(F.struct("ingestion_timestamp", "response_id")).alias("first"))


def stage_batch(store: TableStore, price: DataFrame, label: str) -> DataFrame:
    """Stage the batch's contents: new hashes, or earlier deliveries of known hashes.

    Returns the staged rows this batch wrote.
    """
    candidates = new_staged_payloads(pl.first_deliveries(price), None)
    known = first_staged(store, exclude=label)
    if known is not None:
        candidates = (candidates.join(known, "data_hash", "left")
                      .where(F.col("first").isNull()
                             | (F.struct("ingestion_timestamp", "response_id") < F.col("first")))
                      .select(*STAGED_PAYLOAD_COLUMNS))
    store.append("staged_log", candidates, label)
    written = store.read_unit("staged_log", label).drop("unit")
    store.append("payload_symbols", payload_symbols(written), label)
    return written


def touched_symbols(store: TableStore, label: str) -> DataFrame:
    """Header symbols of the payloads one batch staged."""
    return (store.read_unit("payload_symbols", label).select("symbol")
            .where(F.col("symbol").isNotNull()).distinct())


def touched_history(store: TableStore, touched: DataFrame) -> DataFrame:
    """Latest bars over every staged payload of the touched symbols (only those bodies are parsed)."""
    hashes = store.read("payload_symbols").join(touched, "symbol", "left_semi").select("data_hash").distinct()
    payloads = staged_view(store).join(hashes, "data_hash", "left_semi")
    return _latest_staged(payloads)


def _latest_staged(payloads: DataFrame) -> DataFrame:
    return pl.latest_payload_versions(pl.staged_as_payloads(payloads)).withColumnRenamed("source_response_id", "payload_id")


def touched_latest(store: TableStore, touched: DataFrame, epoch_id: int) -> DataFrame:
    """Latest bars of the touched symbols, which this adds to ``latest_log``.

    The batch's own bars are merged into the latest ones before it. Earlier bodies are parsed only
    for symbols of which a late row moved a known content's first delivery to an earlier time: a
    bar that was the latest may then give way to another.
    """
    label = batch_label(epoch_id)
    order = ["payload_time", "payload_id", "entry_pos"]
    columns = ["symbol", "date", *order, "open_price", "high_price", "low_price", "close_price", "trade_volume"]
    bars = _latest_staged(store.read_unit("staged_log", label)).select(*columns)
    known = store.read("latest_log", exclude=label)
    if known is not None:
        earlier = store.read("payload_symbols", exclude=label).select("data_hash")
        moved = (store.read_unit("payload_symbols", label).where("symbol IS NOT NULL")
                 .join(earlier, "data_hash", "left_semi").select("symbol").distinct())
        kept = symbol_latest(known).join(touched, "symbol", "left_semi").withColumnRenamed("source_response_id", "payload_id")
        if not moved.isEmpty():
            kept = kept.join(moved, "symbol", "left_anti")
            bars = bars.unionByName(touched_history(store, moved).select(*columns))
        bars = bars.unionByName(kept.select(*columns))
    store.append("latest_log", pl.latest_versions(bars).withColumn("batch", F.lit(epoch_id).cast("bigint")), label)
    return store.read_unit("latest_log", label).drop("batch")


def symbol_latest(log: DataFrame) -> DataFrame:
    """Rows of the newest batch per symbol.

    The newest batch per symbol is an aggregate (partial per task, one row per symbol),
    then a semi-join keeps the matching rows; a symbol that every batch touches never
    gathers its whole log in one task.
    """
    newest = log.groupBy("symbol").agg(F.max("batch").alias("batch"))
    return log.join(newest, ["symbol", "batch"], "left_semi").drop("batch")


def latest_batch(store: TableStore, price: DataFrame, epoch_id: int) -> None:
    """One batch of the streaming latest-bar job."""
    label = batch_label(epoch_id)
    stage_batch(store, price, label)
    touched_latest(store, touched_symbols(store, label), epoch_id)


def latest_view(store: TableStore) -> DataFrame:
    return symbol_latest(store.read("latest_log")).select(*BAR_COLUMNS, "source_response_id")


def refresh_batch(store: TableStore, batch: DataFrame, epoch_id: int) -> None:
    """One batch of the streaming refresh: stage, extend the dimension, rewrite the landing
    rows of the touched symbols, append facts for unloaded keys."""
    label = batch_label(epoch_id)
    price = batch.where(F.col("endpoint") == "price").drop("endpoint")
    companies = batch.where(F.col("endpoint") != "price").drop("output_size")
    stage_batch(store, price, label)

    store.append("companies", companies, label)
    received = store.read("companies")
    overview = received.where(F.col("endpoint") == "overview").drop("endpoint")
    profile = received.where(F.col("endpoint") == "profile").drop("endpoint")
    dimension_before = store.read("staging_dimension", exclude=label)
    run_time = batch.agg(F.max("fetched_at")).first()[0]
    added = new_stocks(profile_blend(overview, profile), dimension_before, run_time)
    store.append("staging_dimension", added, label)
    dimension = store.read("staging_dimension")

    touched = (touched_symbols(store, label)
               .unionByName(store.read_unit("staging_dimension", label).select("symbol")).distinct())
    landing = landing_with_symbol(keyed_bars(touched_latest(store, touched, epoch_id), dimension))
    store.append("landing_log", landing.withColumn("batch", F.lit(epoch_id).cast("bigint")), label)

    fresh = store.read_unit("landing_log", label).drop("unit", "batch", "symbol")
    span = fresh.agg(F.min("date_id"), F.max("date_id")).first()
    day_range = None if span[0] is None else (span[0], span[1])
    store.append("facts", new_fact_rows(store.read("facts", exclude=label), fresh.select(*FACT_COLUMNS),
                                        day_range), label)


def landing_view(store: TableStore) -> DataFrame:
    return symbol_latest(store.read("landing_log"))
