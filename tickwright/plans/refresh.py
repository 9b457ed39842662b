"""The daily refresh and its variants.

``RefreshInputs`` are the landed tables of a run, cut at the run time. ``run_refresh``
executes the run against a ``TableStore`` in the order the warehouse needs: stage
payloads, stage profiles, overwrite landing, check landing, load dimension, load facts,
and writes every reject with its reason. ``refresh_frames`` gives the same results as
lazy DataFrames without writing anything, for reports that only read the outcome.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.calendar import date_id
from tickwright.operators.keys import assert_unique
from tickwright.operators.loads import absent_from, new_dimension_rows, new_fact_rows, new_staged_payloads, new_stocks
from tickwright.operators.payloads import first_deliveries, latest_payload_versions, parse_bars, reject_payloads, staged_as_payloads
from tickwright.operators.profiles import profile_blend, reject_profiles
from tickwright.operators.quality import reject_responses
from tickwright.plans.kept_bars import KEPT_COLUMNS, first_changes, merged, numbered, recomputed, unchanged
from tickwright.plans.state import TableStore, version_label
from tickwright.plans.transform import key_rejects, keyed_bars, landing_rows, latest_staged_bars, parse_rejects, with_reason
from tickwright.schemas import FACT_COLUMNS, META, MOVING_AVERAGE_BARS, PAYLOAD_SCHEMA
from tickwright.session import new_run_dir
from tickwright.sources.tables import read_table

RESPONSE_TABLES = ("price_responses", "overview_responses", "profile_responses")


@dataclass(frozen=True)
class RefreshInputs:
    """The landed tables a run reads."""

    price: DataFrame
    overview: DataFrame
    profile: DataFrame
    stock_dim: DataFrame
    fact_prices: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "RefreshInputs":
        return cls(*(read_table(spark, data_dir, n) for n in RESPONSE_TABLES + ("stock_dim", "fact_prices")))

    def responses(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.price, self.overview, self.profile

    def until(self, run_time) -> "RefreshInputs":
        """Only responses fetched at or before the run time count."""
        cut = F.col("fetched_at") <= F.lit(run_time).cast("timestamp")
        return replace(self, price=self.price.where(cut), overview=self.overview.where(cut),
                       profile=self.profile.where(cut))

    def between(self, after, until) -> "RefreshInputs":
        """Responses fetched after one time and at or before another."""
        cut = ((F.col("fetched_at") > F.lit(after).cast("timestamp"))
               & (F.col("fetched_at") <= F.lit(until).cast("timestamp")))
        return replace(self, price=self.price.where(cut), overview=self.overview.where(cut),
                       profile=self.profile.where(cut))

    def last_fetch(self) -> dt.datetime | None:
        """The latest fetched_at over the three response tables (one small aggregate)."""
        parts = [t.select("fetched_at") for t in self.responses()]
        union = parts[0].unionByName(parts[1]).unionByName(parts[2])
        return union.agg(F.max("fetched_at")).first()[0]


def new_store(spark: SparkSession, inputs: RefreshInputs, label: str = "warehouse") -> TableStore:
    """A fresh store whose warehouse starts from the landed stock dimension and facts."""
    return TableStore(spark, new_run_dir(spark, label),
                      {"staging_dimension": inputs.stock_dim, "dimension": inputs.stock_dim,
                       "facts": inputs.fact_prices})


def facts_with_symbol(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Fact rows with the symbol of their stock (NULL when the stock is unknown)."""
    return facts.join(dimension.select("stock_id", "symbol"), "stock_id", "left").select(
        "symbol", *FACT_COLUMNS)


@dataclass
class RefreshFrames:
    staged: DataFrame
    staged_new: DataFrame
    dimension: DataFrame
    keyed: DataFrame
    landing: DataFrame
    warehouse_dimension: DataFrame
    facts: DataFrame


def _union(base: DataFrame | None, extra: DataFrame) -> DataFrame:
    return extra if base is None else base.unionByName(extra)


def refresh_frames(inputs: RefreshInputs, run_time, window: int = MOVING_AVERAGE_BARS) -> RefreshFrames:
    """A refresh from the landed state, as lazy DataFrames (nothing is written).

    Stock ids of new symbols are assigned here (a small numbering job).
    """
    staged_new = new_staged_payloads(first_deliveries(inputs.price), None)
    blended = profile_blend(inputs.overview, inputs.profile)
    dimension = inputs.stock_dim.unionByName(new_stocks(blended, inputs.stock_dim, run_time))
    keyed = keyed_bars(latest_staged_bars(staged_new), dimension, window)
    landing = landing_rows(keyed)
    warehouse_dimension = inputs.stock_dim.unionByName(new_dimension_rows(inputs.stock_dim, dimension, run_time))
    facts = inputs.fact_prices.unionByName(new_fact_rows(inputs.fact_prices, landing))
    return RefreshFrames(staged_new, staged_new, dimension, keyed, landing, warehouse_dimension, facts)


def payload_symbols(staged_rows: DataFrame) -> DataFrame:
    """Header symbol of each staged payload (NULL when the body has none)."""
    header = F.from_json(F.col("raw_json"), PAYLOAD_SCHEMA).getField(META).getField("2. Symbol")
    return staged_rows.select("data_hash", header.alias("symbol"))


def stage(store: TableStore, inputs: RefreshInputs, run_time) -> None:
    """Extract and stage: new payload contents, new stocks, and the rejects of the responses.

    Only responses no earlier run has staged are hashed: the run's new responses are
    written once (cutting the lineage), staged, and marked as seen only after staging, so
    a failed run is simply repeated. Contents already staged are skipped by hash.
    """
    seen = store.read("seen_responses")
    fresh = inputs.price if seen is None else inputs.price.join(seen, "response_id", "left_anti")
    fresh = store.read_unit("run_input", store.append("run_input", fresh))
    staged_before = store.read("staged_payloads")
    store.append("staged_payloads", new_staged_payloads(first_deliveries(fresh), staged_before))
    for table, rows, keys in (
            ("rejects/payloads", reject_payloads(fresh), ["response_id"]),
            ("rejects/responses", reject_responses(fresh, inputs.overview, inputs.profile), ["endpoint", "response_id"]),
            ("rejects/profiles", reject_profiles(inputs.overview, inputs.profile), ["overview_response_id"])):
        earlier = store.read(table)
        store.append(table, rows if earlier is None else absent_from(rows, earlier, keys))
    dimension = store.read("staging_dimension")
    blended = profile_blend(inputs.overview, inputs.profile)
    store.append("staging_dimension", new_stocks(blended, dimension, run_time))
    store.append("seen_responses", fresh.select("response_id").distinct())


def _not_landed(store: TableStore, table: str) -> set[str]:
    """Units of a staging table that no finished landing version includes."""
    landed = store.read("landed_units")
    done = set() if landed is None else {r["unit_label"] for r in landed.where(F.col("table_name") == table).collect()}
    return store.units(table) - done


def transform(store: TableStore, window: int = MOVING_AVERAGE_BARS, whole: bool = False) -> DataFrame:
    """Bring the landing table up to date with the staged payloads; write the bar rejects.

    Only payloads that no landing version includes yet are parsed. Their bars are merged into
    the latest bars kept beside the previous landing version, and each symbol is computed again
    from its first changed day on (a new stock: from its first bar). All other landing rows are
    carried over, so the new version is exactly what a full recomputation (``whole``) writes.

    Kept bars belong to the landing version of the same label, and units count as included only
    after landing and rejects are written. A run that starts after a stop therefore goes on from
    the last finished version and picks up whatever the stopped one had staged.
    """
    dimension = store.read("staging_dimension")
    assert_unique(dimension, ["symbol"], "stock dimension")
    assert_unique(dimension, ["stock_id"], "stock dimension")
    pending = {table: _not_landed(store, table) for table in ("staged_payloads", "staging_dimension")}
    previous, version = store.newest_version("landing"), version_label()
    kept = None if whole else store.read_version("bars", previous)
    if kept is not None and not any(pending.values()):
        return store.read_whole("landing")
    new_payloads = store.read_units("staged_payloads", pending["staged_payloads"])
    if kept is None:
        bars = touched = latest_payload_versions(staged_as_payloads(store.read("staged_payloads"))).checkpoint()
        changed = numbered(bars, window)
        store.overwrite("bars", changed.select(*KEPT_COLUMNS), version)
        landing = landing_rows(with_reason(changed, dimension))
    else:
        fresh = (kept.drop("position").limit(0) if new_payloads is None
                 else latest_payload_versions(staged_as_payloads(new_payloads)).checkpoint())
        stocks = store.read_units("staging_dimension", pending["staging_dimension"])
        stocks = (dimension.limit(0) if stocks is None else stocks).select("symbol")
        bars = merged(kept, fresh).checkpoint()
        starts = first_changes(bars, stocks).checkpoint()
        changed = recomputed(bars, starts, window).checkpoint()
        store.overwrite("bars", unchanged(bars, starts).select(*KEPT_COLUMNS).unionByName(changed.select(*KEPT_COLUMNS)), version)
        stock_starts = dimension.join(starts, "symbol").select("stock_id", date_id(F.col("start")).alias("start_id"))
        carried = (store.read_version("landing", previous).join(stock_starts, "stock_id", "left")
                   .where("start_id IS NULL OR date_id < start_id").select(*FACT_COLUMNS))
        landing = carried.unionByName(landing_rows(with_reason(changed, dimension)))
        touched = bars.join(fresh.select("symbol").union(stocks).distinct(), "symbol", "left_semi")
    assert_unique(landing, ["stock_id", "date_id"], "landing")
    store.overwrite("landing", landing, version)
    rejects = key_rejects(with_reason(touched, dimension))
    if new_payloads is not None:
        rejects = rejects.unionByName(parse_rejects(parse_bars(new_payloads.select(
            "response_id", F.col("ingestion_timestamp").alias("fetched_at"), F.col("raw_json").alias("body")))))
    earlier = store.read("rejects/bars")
    store.append("rejects/bars", rejects if earlier is None else rejects.subtract(earlier.select(*rejects.columns)))
    included = [(table, unit) for table, units in pending.items() for unit in sorted(units)]
    store.append("landed_units", store.spark.createDataFrame(included, "table_name string, unit_label string"))
    return store.read_whole("landing")


def landing_ready(store: TableStore) -> tuple[int, bool]:
    landing = store.read_whole("landing")
    n = 0 if landing is None else landing.count()
    return n, n > 0


def warehouse_load(store: TableStore, load_time) -> DataFrame:
    """Dimension first, then facts for stock-days not loaded yet; nothing is loaded from an empty landing."""
    if not landing_ready(store)[1]:
        return facts_with_symbol(store.read("facts"), store.read("dimension"))
    target = store.read("dimension")
    store.append("dimension", new_dimension_rows(target, store.read("staging_dimension"), load_time))
    facts = store.read("facts")
    landing = store.read_whole("landing")
    span = landing.agg(F.min("date_id"), F.max("date_id")).first()
    store.append("facts", new_fact_rows(facts, landing, (span[0], span[1])))
    return facts_with_symbol(store.read("facts"), store.read("dimension"))


def run_refresh(store: TableStore, inputs: RefreshInputs, run_time=None,
                window: int = MOVING_AVERAGE_BARS) -> DataFrame:
    """The whole daily run; returns the facts after it, with symbol."""
    if run_time is None:
        run_time = inputs.last_fetch()
    cut = inputs.until(run_time)
    stage(store, cut, run_time)
    transform(store, window)
    return warehouse_load(store, run_time)
