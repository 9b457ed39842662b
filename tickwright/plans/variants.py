"""Variants of the daily refresh: staging only, load only, reruns, rebuilds, merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators import payloads as pl
from tickwright.operators.loads import absent_from, new_staged_payloads
from tickwright.plans.parts import SymbolParts
from tickwright.plans.refresh import (RefreshInputs, facts_with_symbol, run_refresh,
                                      stage, transform, warehouse_load)
from tickwright.plans.state import TableStore
from tickwright.plans.transform import keyed_bars, landing_with_symbol, latest_staged_bars
from tickwright.schemas import FACT_COLUMNS


def extract_and_stage(store: TableStore, inputs: RefreshInputs, run_time=None) -> DataFrame:
    """Stage payloads and profiles from the responses up to the run time; returns staged payloads."""
    run_time = run_time or inputs.last_fetch()
    stage(store, inputs.until(run_time), run_time)
    return store.read("staged_payloads")


def fingerprint(df: DataFrame) -> tuple:
    """Order-independent summary of a table: row count and the sum of 64-bit row hashes."""
    row = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()
    return row[0], row[1]


def rerun_refresh(store: TableStore, inputs: RefreshInputs, run_time=None) -> DataFrame:
    """Run the daily refresh twice with the same run time and check the second changed nothing.

    Staged payloads, both dimensions, landing and facts are compared by fingerprint.
    """
    run_time = run_time or inputs.last_fetch()
    names = ("staged_payloads", "staging_dimension", "dimension", "facts")

    def snapshot() -> dict:
        prints = {n: fingerprint(store.read(n)) for n in names}
        prints["landing"] = fingerprint(store.read_whole("landing"))
        return prints

    run_refresh(store, inputs, run_time)
    before = snapshot()
    second = run_refresh(store, inputs, run_time)
    after = snapshot()
    changed = [n for n in before if before[n] != after[n]]
    if changed:
        raise RuntimeError(f"second run changed: {', '.join(changed)}")
    return second


def full_rebuild(store: TableStore, inputs: RefreshInputs, run_time=None) -> DataFrame:
    """Rebuild facts from all staged payloads: latest values replace loaded ones.

    Stock ids are kept (the dimension is staged as usual). Facts become all landing rows
    plus the old facts whose key no landing row has, written as a whole new table.
    """
    run_time = run_time or inputs.last_fetch()
    stage(store, inputs.until(run_time), run_time)
    landing = transform(store, whole=True)
    old = absent_from(store.read("facts"), landing, ["stock_id", "date_id"])
    rebuilt = landing.select(*FACT_COLUMNS).unionByName(old.select(*FACT_COLUMNS))
    store.replace("facts", rebuilt)
    return facts_with_symbol(store.read("facts"), store.read("staging_dimension"))


def landing_merge(store: TableStore, inputs: RefreshInputs, cut) -> DataFrame:
    """Build landing from responses up to ``cut``, then upsert the later responses into it.

    Only symbols whose payloads arrive after the cut are recomputed (over their full
    history), and only the parts of the table that hold them are written again. Returns
    landing with symbol.
    """
    early, late = inputs.until(cut), inputs.between(cut, dt.datetime.max)
    store.append("staged_payloads", new_staged_payloads(pl.first_deliveries(early.price), None))
    dimension = store.read("staging_dimension")
    landing = SymbolParts(store)
    first = landing_with_symbol(keyed_bars(latest_staged_bars(store.read("staged_payloads")), dimension))
    landing.upsert(first, dimension)

    label = store.append("staged_payloads", new_staged_payloads(pl.first_deliveries(late.price), store.read("staged_payloads")))
    store.append("touched", pl.payload_bars(pl.staged_as_payloads(store.read_unit("staged_payloads", label))).select("symbol").distinct())
    touched = store.read("touched")
    bars = pl.payload_bars(pl.staged_as_payloads(store.read("staged_payloads"))).join(touched, "symbol", "left_semi")
    landing.upsert(landing_with_symbol(keyed_bars(pl.latest_from_payload_bars(bars), dimension)), touched)
    return landing.read()


def warehouse_load_job(store: TableStore, inputs: RefreshInputs, run_time=None) -> DataFrame:
    """Stage and transform, then load the warehouse only if landing holds rows."""
    run_time = run_time or inputs.last_fetch()
    stage(store, inputs.until(run_time), run_time)
    transform(store)
    return warehouse_load(store, run_time)

