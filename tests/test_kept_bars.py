"""Bars kept between runs: every load must end where a full recomputation would."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickwright.plans import kept_bars as kb
from tickwright.plans.refresh import RefreshInputs, new_store, run_refresh, transform
from tickwright.plans.variants import fingerprint

FIELDS = "symbol string, date date, payload_time int, source_response_id int, entry_pos int, open_price double, high_price double, low_price double, close_price double, trade_volume long"
COMPUTED = ["symbol", "date", "position", "close_price", "moving_avg", "prev_close", "daily_return", "source_response_id"]


def bars(spark, rows, load):
    """Made-up bars: (symbol, day of the year, close) as one load delivers them."""
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame([(s, day + dt.timedelta(d), load, load, 1, 1.0, 9.0, 1.0, c, 5) for s, d, c in rows], FIELDS)


def load(kept, fresh, stocks, window):
    """The kept table after a load, and the rows that were computed again."""
    rows = kb.merged(kept, fresh)
    starts = kb.first_changes(rows, stocks)
    again = kb.recomputed(rows, starts, window)
    return kb.unchanged(rows, starts).select(*kb.KEPT_COLUMNS).unionByName(again.select(*kb.KEPT_COLUMNS)), again


def test_only_days_from_the_first_change_are_computed_again(spark):
    kept = kb.numbered(bars(spark, [(s, d, float(d)) for s in "AB" for d in range(20)], 1), 7).select(*kb.KEPT_COLUMNS)
    # A: one day delivered again as it was, one restated, one new. B: only delivered again.
    fresh = bars(spark, [("A", 3, 3.0), ("A", 15, 99.0), ("A", 20, 20.0), ("B", 19, 19.0), ("C", 0, None)], 2)
    after, again = load(kept, fresh, spark.createDataFrame([], "symbol string"), 7)
    got = {(r.symbol, r.date.timetuple().tm_yday - 1): r for r in again.collect()}
    assert set(got) == {("A", d) for d in range(15, 21)} | {("C", 0)}
    assert got["A", 15].prev_close == 14.0 and got["A", 15].moving_avg == (sum(range(9, 15)) + 99) / 7
    assert after.count() == 42
    assert after.where("symbol = 'B' AND source_response_id = 2").count() == 1


def test_loads_in_any_order_equal_a_full_computation(spark):
    random.seed(3)
    for window in (1, 3):
        delivered = [[(s, d, random.choice([None, 1.0, 2.0, 3.0])) for s in "ABC" for d in random.sample(range(12), 4)] for _ in range(4)]
        kept = kb.numbered(bars(spark, delivered[0], 1), window).select(*kb.KEPT_COLUMNS).checkpoint()
        latest = {(s, d): (c, 1) for s, d, c in delivered[0]}
        for number, rows in enumerate(delivered[1:], 2):
            latest |= {(s, d): (c, number) for s, d, c in rows}
            stock = spark.createDataFrame([("B",)], "symbol string")
            kept, again = (x.checkpoint() for x in load(kept, bars(spark, rows, number), stock, window))
            full = spark.createDataFrame([], FIELDS)
            for n in range(1, number + 1):
                full = full.union(bars(spark, [(s, d, c) for (s, d), (c, m) in latest.items() if m == n] or [("Z", 0, 0.0)], n).where("symbol <> 'Z'"))
            full = kb.numbered(full, window).checkpoint()
            assert_same_rows(kept.select(*kb.KEPT_COLUMNS).collect(), full.select(*kb.KEPT_COLUMNS).collect(), 2)
            want = full.join(again.select("symbol", "date"), ["symbol", "date"], "left_semi")
            assert_same_rows(again.select(*COMPUTED).collect(), want.select(*COMPUTED).collect(), 2)


def test_daily_runs_land_what_one_full_run_lands(spark):
    inputs = RefreshInputs.read(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")
    store = new_store(spark, inputs, "kept-bars")
    for day in ((2024, 1, 20), (2024, 4, 1), (2024, 4, 2)):
        run_refresh(store, inputs, dt.datetime(*day, tzinfo=dt.timezone.utc))
    run_refresh(store, inputs)
    step_by_step = fingerprint(store.read_whole("landing"))
    kept = store.read_whole("bars").select(*kb.KEPT_COLUMNS)
    assert fingerprint(transform(store, whole=True)) == step_by_step
    assert fingerprint(store.read_whole("bars").select(*kb.KEPT_COLUMNS)) == fingerprint(kept)
    assert kept.groupBy("symbol").agg(F.max("position").alias("n"), F.count("*").alias("c")).where("n <> c").count() == 0
