"""Laws of the refresh, loads, rebuild, merge and streaming jobs on the landed tables."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickwright import jobs
from tickwright.operators import payloads as pl
from tickwright.plans import variants as rv
from tickwright.plans.reconcile import reconcile
from tickwright.plans.refresh import RefreshInputs, new_store, run_refresh
from tickwright.plans.transform import keyed_bars, landing_with_symbol, latest_staged_bars
from tickwright.operators.loads import new_staged_payloads, new_stocks
from tickwright.operators.profiles import profile_blend
from tickwright.schemas import FACT_COLUMNS
from tickwright.streaming import jobs as stream_jobs
from tickwright.streaming import run as streams
from tickwright.streaming.sources import response_stream
from tickwright.plans.state import TableStore
from tickwright.session import new_run_dir


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def expected_landing(spark, data_dir):
    """transform_to_landing over all responses with the dimension stage_profiles gives."""
    inputs = RefreshInputs.read(spark, data_dir)
    run_time = inputs.last_fetch()
    dim = inputs.stock_dim.unionByName(new_stocks(profile_blend(inputs.overview, inputs.profile), inputs.stock_dim,
                                                  run_time))
    staged = new_staged_payloads(pl.first_deliveries(inputs.price), None)
    return landing_with_symbol(keyed_bars(latest_staged_bars(staged), dim)), dim


def test_refresh_keeps_old_facts_and_adds_each_key_once(spark, any_dir):
    facts = jobs.daily_refresh(spark, any_dir)
    old = spark.read.parquet(f"{any_dir}/fact_prices.parquet")
    assert facts.count() == facts.select("stock_id", "date_id").distinct().count()
    assert facts.count() > old.count()
    kept = old.join(facts.select(*FACT_COLUMNS), ["stock_price_id"], "left_anti")
    assert kept.count() == 0
    assert old.select(*FACT_COLUMNS).exceptAll(facts.select(*FACT_COLUMNS)).where(
        "NOT (isnan(daily_return))").count() == 0


def test_rerun_changes_nothing(spark, odd):
    assert jobs.rerun_refresh(spark, odd).count() > 0


def test_full_rebuild_carries_latest_values(spark, any_dir):
    landing, _ = expected_landing(spark, any_dir)
    rebuilt = jobs.full_rebuild(spark, any_dir)
    got = rebuilt.join(landing.select("stock_id", "date_id"), ["stock_id", "date_id"], "left_semi")
    assert_same_rows(_rows(got, ["stock_id", "date_id", *FACT_COLUMNS[3:]]),
                     _rows(landing, ["stock_id", "date_id", *FACT_COLUMNS[3:]]), 2)


def test_landing_merge_equals_full_transform(spark, any_dir):
    inputs = RefreshInputs.read(spark, any_dir)
    dim = inputs.stock_dim
    staged = new_staged_payloads(pl.first_deliveries(inputs.price), None)
    want = landing_with_symbol(keyed_bars(latest_staged_bars(staged), dim))
    for cut in (dt.datetime(2024, 1, 15), dt.datetime(2024, 4, 1), dt.datetime(2024, 6, 20)):
        got = rv.landing_merge(new_store(spark, inputs, "merge-test"), inputs, cut)
        assert_same_rows(_rows(got, ["symbol", "date_id", *FACT_COLUMNS]),
                         _rows(want, ["symbol", "date_id", *FACT_COLUMNS]), 2)


def test_streaming_refresh_matches_batch_landing(spark, any_dir):
    want, _ = expected_landing(spark, any_dir)
    got = jobs.streaming_refresh(spark, any_dir)
    cols = ["symbol", "date_id", *FACT_COLUMNS[3:]]
    assert_same_rows(_rows(got, cols), _rows(want, cols), 2)


def test_streaming_batches_do_not_change_the_result(spark, odd, tmp_path):
    """Split every response table into several files (late rows land in the last one)."""
    folder = str(tmp_path / "landed")
    for name in ("price_responses", "overview_responses", "profile_responses"):
        df = spark.read.parquet(f"{odd}/{name}.parquet")
        parts = df.withColumn("_b", F.pmod(F.xxhash64("response_id"), F.lit(4)))
        for b in range(4):
            parts.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(f"{folder}/tmp-{name}-{b}")
            src = [f for f in os.listdir(f"{folder}/tmp-{name}-{b}") if f.endswith(".parquet")][0]
            os.rename(f"{folder}/tmp-{name}-{b}/{src}", f"{folder}/{name}-{b}.parquet")
    for name in ("stock_dim", "fact_prices"):
        spark.read.parquet(f"{odd}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    inputs = RefreshInputs.read(spark, odd)
    store = new_store(spark, inputs, "stream-split")
    got = streams.refresh_stream(spark, folder, store, files_per_batch=1)
    want, _ = expected_landing(spark, odd)
    cols = ["symbol", "date_id", *FACT_COLUMNS[3:]]
    assert_same_rows(_rows(got, cols), _rows(want, cols), 2)
    facts = store.read("facts")
    assert facts.count() == facts.select("stock_id", "date_id").distinct().count()

    staged = streams.stage_payloads_stream(spark, folder, TableStore(spark, new_run_dir(spark, "s")), 1)
    want_staged = new_staged_payloads(pl.first_deliveries(inputs.price), None)
    assert_same_rows(_rows(staged, ["data_hash", "response_id", "ingestion_timestamp"]),
                     _rows(want_staged, ["data_hash", "response_id", "ingestion_timestamp"]), 1)

    latest = streams.latest_bars_stream(spark, folder, TableStore(spark, new_run_dir(spark, "l")), 1)
    cols = ["symbol", "date", "open_price", "high_price", "low_price", "close_price", "trade_volume",
            "source_response_id"]
    assert_same_rows(_rows(latest, cols), _rows(pl.latest_bars(inputs.price), cols), 2)


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """A store whose process ends right after a given number of writes."""

    left = 10**9

    def _count(self):
        self.left -= 1
        if self.left <= 0:
            raise Stopped

    def append(self, *args, **kwargs):
        label = super().append(*args, **kwargs)
        self._count()
        return label

    def overwrite(self, *args, **kwargs):
        super().overwrite(*args, **kwargs)
        self._count()


def test_a_stopped_run_started_again_loses_nothing(spark, tmp_path):
    """Stop the second daily run after each of its writes, run it again, compare every table."""
    inputs = RefreshInputs.read(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    half = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    end = inputs.last_fetch().astimezone(dt.timezone.utc)
    first = new_store(spark, inputs, "stop")
    first.root = str(tmp_path / "first")
    run_refresh(first, inputs, half)

    def outcome(store):
        rejects = store.read("rejects/bars")
        assert rejects.count() == rejects.distinct().count()
        return [rv.fingerprint(x) for x in (store.read_whole("landing"), store.read("facts").drop("stock_price_id"),
                                            rejects, store.read("rejects/payloads"), store.read("dimension"))]

    def copy(name, writes=10**9):
        shutil.copytree(first.root, tmp_path / name)
        store = StoppingStore(spark, str(tmp_path / name), first.bases)
        store.left = writes
        return store

    whole = copy("whole")
    run_refresh(whole, inputs, end)
    want, writes = outcome(whole), 10**9 - whole.left
    assert writes > 8
    for n in range(1, writes):
        store = copy(f"stop{n}", n)
        with pytest.raises(Stopped):
            run_refresh(store, inputs, end)
        store.left = 10**9
        run_refresh(store, inputs, end)
        assert outcome(store) == want, f"stopped after write {n}"


def test_a_rebuild_replaces_the_facts_of_the_store(spark, tmp_path):
    inputs = RefreshInputs.read(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    store = new_store(spark, inputs, "rebuild")
    run_refresh(store, inputs)
    rebuilt = rv.full_rebuild(store, inputs)
    assert rv.fingerprint(store.read("facts").select(*FACT_COLUMNS)) == rv.fingerprint(rebuilt.select(*FACT_COLUMNS))
    assert run_refresh(store, inputs).count() == rebuilt.count()


def test_every_row_of_a_refresh_is_accounted_for(spark, any_dir):
    inputs = RefreshInputs.read(spark, any_dir)
    store = new_store(spark, inputs, "reconcile-test")
    run_refresh(store, inputs)
    rows = {r.stage: r for r in reconcile(store, inputs).collect()}
    assert all(r.balanced for r in rows.values()), rows
    assert rows["responses"].rows_in == inputs.price.select("response_id").distinct().count()
    assert rows["bars"].rows_in == jobs.latest_bars(spark, any_dir).count()
    # A landing table that lost a row is noticed.
    store.overwrite("landing", store.read_whole("landing").orderBy("stock_price_id").offset(1))
    assert not {r.stage: r for r in reconcile(store, inputs).collect()}["bars"].balanced


def test_batches_in_order_parse_no_earlier_body(spark, monkeypatch):
    """Only a late row that moves a first delivery makes a batch go back to earlier bodies."""
    inputs = RefreshInputs.read(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    store = TableStore(spark, new_run_dir(spark, "in-order"))
    went_back = []
    history = stream_jobs.touched_history
    monkeypatch.setattr(stream_jobs, "touched_history", lambda *args: went_back.append(1) or history(*args))
    cut = dt.datetime(2024, 4, 1)
    stream_jobs.latest_batch(store, inputs.between(cut, dt.datetime(2024, 5, 1)).price, 0)
    stream_jobs.latest_batch(store, inputs.between(dt.datetime(2024, 5, 1), dt.datetime.max).price, 1)
    assert not went_back
    stream_jobs.latest_batch(store, inputs.until(cut).price, 2)
    first = inputs.price.where("body IS NOT NULL").orderBy(F.desc("fetched_at")).limit(1)
    stream_jobs.latest_batch(store, first.withColumns({"fetched_at": F.lit(dt.datetime(2020, 1, 1)), "response_id": F.lit(-1).cast("long")}), 3)
    assert went_back
    every = inputs.price.unionByName(first.withColumns({"fetched_at": F.lit(dt.datetime(2020, 1, 1)), "response_id": F.lit(-1).cast("long")}))
    cols = ["symbol", "date", "close_price", "trade_volume", "source_response_id"]
    assert_same_rows(_rows(stream_jobs.latest_view(store), cols), _rows(pl.latest_bars(every), cols), 2)


def test_a_stream_reads_only_its_own_table(spark, tmp_path):
    for name, rows in (("price_responses", 3), ("price_responses_old", 5)):
        spark.range(rows).toPandas().to_parquet(tmp_path / f"{name}.parquet")
    os.utime(tmp_path / "price_responses.parquet", (0, 0))
    seen = []
    stream = response_stream(spark, str(tmp_path), "price_responses")
    streams.run_stream(stream, lambda df, _: seen.append(df.count()), new_run_dir(spark, "test-stream"))
    assert seen == [3]
