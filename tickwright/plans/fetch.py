"""From the watchlist to landed vendor answers, ready for a refresh.

A run calls the vendor once per tracked symbol and endpoint. The answers are written before
anything reads them, so no later step repeats a call. A run that was stopped is started again
with the same name: it makes only the calls that have no answer yet.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.keys import dense_sequence
from tickwright.plans.refresh import RefreshInputs, run_refresh
from tickwright.plans.state import TableStore
from tickwright.sources.vendor import fetch_requests

# The response table of each endpoint, and its columns.
RESPONSE_COLUMNS = "response_id long, request_symbol string, http_status int, fetched_at timestamp, body string"
RESPONSE_SCHEMAS = {
    "daily_prices": ("price_responses", RESPONSE_COLUMNS + ", output_size string"),
    "overview": ("overview_responses", RESPONSE_COLUMNS),
    "profile": ("profile_responses", RESPONSE_COLUMNS),
}


def land_calls(store: TableStore, requests: DataFrame, call: Callable[[DataFrame], DataFrame], run: str,
               output_size: str = "compact") -> None:
    """Land the answer to every request of a run once, in the response table of its endpoint.

    ``call`` turns requests (symbol, endpoint) into answers: those two columns, http_status,
    fetched_at and body, and optionally response_id and output_size. An answer without an id
    gets the next free one of its table. A call without an answer is landed too, with a NULL
    status.
    """
    earlier = store.read("calls")
    if earlier is not None:
        requests = requests.join(earlier.where(F.col("run") == run), ["symbol", "endpoint"], "left_anti")
    if not requests.isEmpty():
        answers = call(requests)
        defaults = {"response_id": F.lit(None).cast("long"), "output_size": F.lit(output_size)}
        answers = answers.withColumns({c: v for c, v in defaults.items() if c not in answers.columns})
        store.append("calls", answers.withColumn("run", F.lit(run)))
    for endpoint, (table, schema) in RESPONSE_SCHEMAS.items():
        for unit in sorted(store.units("calls") - store.units(table)):
            answers = store.read_unit("calls", unit).where(F.col("endpoint") == endpoint).withColumnRenamed("symbol", "request_symbol")
            _land(store, table, answers, store.spark.createDataFrame([], schema).columns, unit)


def _land(store: TableStore, table: str, answers: DataFrame, columns: list[str], unit: str) -> None:
    """Write one unit of answers to a response table, numbering those without an id."""
    landed = store.read(table)
    ids = answers.select("response_id") if landed is None else answers.select("response_id").unionByName(landed.select("response_id"))
    top = ids.agg(F.max("response_id")).first()[0] or 0
    unnumbered = answers.where(F.col("response_id").isNull()).drop("response_id")
    numbered = dense_sequence(unnumbered, ["request_symbol"], top + 1, "response_id")
    rows = answers.where(F.col("response_id").isNotNull()).unionByName(numbered)
    store.append(table, rows.select(*columns), unit)


def landed_inputs(store: TableStore, inputs: RefreshInputs) -> RefreshInputs:
    """The inputs of a refresh with the landed answers as their response tables."""
    tables = {}
    for field, endpoint in (("price", "daily_prices"), ("overview", "overview"), ("profile", "profile")):
        name, schema = RESPONSE_SCHEMAS[endpoint]
        rows = store.read(name)
        tables[field] = store.spark.createDataFrame([], schema) if rows is None else rows
    return replace(inputs, **tables)


def watchlist_refresh(store: TableStore, watchlist: DataFrame, call: Callable[[DataFrame], DataFrame],
                      inputs: RefreshInputs, run_time) -> DataFrame:
    """Call the vendor for every tracked symbol, land the answers, and refresh the warehouse from them.

    Only the landed answers count as responses; ``inputs`` gives the warehouse to start from.
    Returns the facts after the run, with symbol.
    """
    land_calls(store, fetch_requests(watchlist), call, f"{run_time:%Y-%m-%dT%H:%M:%S.%f}")
    return run_refresh(store, landed_inputs(store, inputs), run_time)
