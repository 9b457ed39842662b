"""Accounting for the rows of a refresh, so that a run that loses data is noticed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.payloads import distinct_responses, parse_bars, staged_as_payloads
from tickwright.plans.refresh import RefreshInputs
from tickwright.plans.state import TableStore

BALANCE = "stage string, rows_in long, rows_passed long, rows_repeated long, rows_rejected long, balanced boolean"

log = logging.getLogger(__name__)


def _responses(store: TableStore, inputs: RefreshInputs) -> tuple[int, ...]:
    """Responses: staged as a new content, repeating one, or without a body."""
    staged = store.read("staged_payloads").select("response_id", F.lit(True).alias("staged"))
    calls = distinct_responses(inputs.price.select("response_id", F.col("body").isNull().alias("empty")))
    return tuple(calls.join(staged, "response_id", "left").agg(
        F.count("*"), F.count("staged"), F.count_if(~F.col("empty") & F.col("staged").isNull()), F.count_if("empty")).first())


def _entries(store: TableStore) -> tuple[int, ...]:
    """Series entries: the latest of their symbol and date, replaced by another, or without either."""
    usable = F.col("symbol").isNotNull() & F.col("date").isNotNull()
    days = parse_bars(staged_as_payloads(store.read("staged_payloads"))).groupBy("symbol", "date").count()
    row = days.agg(F.sum("count"), F.count_if(usable), F.sum(F.when(usable, F.col("count") - 1))).first()
    return tuple(n or 0 for n in row)


def reconcile(store: TableStore, inputs: RefreshInputs) -> DataFrame:
    """One row per stage of the first refresh of a store: rows in, passed, repeated and rejected.

    Every count comes from the tables that the run wrote, each on its own, so a stage that
    lost or doubled rows does not balance. Such stages are also logged as errors.
    """
    rejected = dict(store.read("rejects/bars").groupBy("reason").count().collect())
    entries, latest, replaced = _entries(store)
    landing = store.read_whole("landing")
    landed = landing.count()
    loaded_before = landing.join(inputs.fact_prices.select("stock_id", "date_id"), ["stock_id", "date_id"], "left_semi").count()
    appended = store.appended("facts")
    stages = {
        "responses": _responses(store, inputs),
        "entries": (entries, latest, replaced, rejected.get("no_symbol", 0) + rejected.get("bad_date", 0)),
        "bars": (latest, landed, 0, rejected.get("unknown_stock", 0) + rejected.get("date_out_of_range", 0)),
        "facts": (landed, 0 if appended is None else appended.count(), loaded_before, 0),
    }
    rows = [(stage, *counts, counts[0] == sum(counts[1:])) for stage, counts in stages.items()]
    for row in rows:
        if not row[-1]:
            log.error("stage %s does not balance: %d rows in, %d passed, %d repeated, %d rejected", *row[:-1])
    return store.spark.createDataFrame(rows, BALANCE)
