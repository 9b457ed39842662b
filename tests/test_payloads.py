"""Payload parsing, hashing and the latest bar, checked against the plain-Python model."""

from collections import defaultdict

from tests import model
from tickwright import jobs
from tickwright.operators import payloads as pl
from tickwright.sources.tables import table_path


def _rows(data_dir):
    return model.read_rows(table_path(data_dir, "price_responses"))


def test_parse_bars_matches_model(spark, any_dir):
    got = {(r.response_id, r.entry_pos): (r.response_id, r.symbol, r.date_text, r.date, r.entry_pos, r.open_price,
                                          r.high_price, r.low_price, r.close_price, r.trade_volume)
           for r in jobs.parse_bars(spark, any_dir).collect()}
    want = {(t[0], t[4]): t for t in model.parse_bars(_rows(any_dir))}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert all(model.close_enough(a, b) for a, b in zip(got[k], w)), (k, got[k], w)


def test_parse_bars_one_row_per_entry(spark, any_dir):
    df = jobs.parse_bars(spark, any_dir)
    assert df.count() == df.select("response_id", "entry_pos").distinct().count()


def test_payload_hash_follows_content_equality(spark, any_dir):
    rows = model.distinct_by_id(_rows(any_dir))
    bodies = {r["response_id"]: r["body"] for r in rows if r["body"] is not None}
    hashes = {r.response_id: r.data_hash for r in jobs.payload_hash(spark, any_dir).collect()}
    assert hashes.keys() == bodies.keys()
    assert all(len(h) == 64 and h == h.lower() for h in hashes.values())
    groups_spark, groups_model = defaultdict(set), defaultdict(set)
    for rid, body in bodies.items():
        c = model.canonical(body)
        groups_model[("json", c) if c is not None else ("raw", body)].add(rid)
        groups_spark[hashes[rid]].add(rid)
    assert sorted(map(sorted, groups_spark.values())) == sorted(map(sorted, groups_model.values()))


def test_hash_ignores_white_space_and_member_order(spark):
    bodies = ['{"a": {"x": "1", "y": "2"}, "b": [1, 2]}', '{"b":[1,2],"a":{"y":"2","x":"1"}}',
              '{"b":[2,1],"a":{"y":"2","x":"1"}}', '{"a": {"x": "1", "y": "2"}, "b": [1, 2]', 'not json',
              '{"k": "1", "k": "2"}', '{"k":"2"}', '{"k": "\\u00e9"}', '{"k": "é"}', '{"k": "E"}']
    df = spark.createDataFrame([(i, "S", None, b) for i, b in enumerate(bodies)],
                               "response_id long, request_symbol string, fetched_at timestamp, body string")
    h = [r.data_hash for r in pl.payload_hashes(df).orderBy("response_id").collect()]
    assert h[0] == h[1] and h[0] != h[2]
    assert len({h[3], h[4], h[0]}) == 3
    assert h[5] == h[6]
    assert h[7] == h[8] != h[9]


def test_latest_bars_match_model(spark, any_dir):
    want = model.latest_bars(_rows(any_dir))
    got = {(r.symbol, r.date): (r.open_price, r.high_price, r.low_price, r.close_price, r.trade_volume,
                                r.source_response_id) for r in jobs.latest_bars(spark, any_dir).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert all(model.close_enough(a, b) for a, b in zip(got[k], w)), (k, got[k], w)


def test_latest_bars_ignore_row_order_and_replays(spark, odd):
    price = spark.read.parquet(table_path(odd, "price_responses"))
    shuffled = price.unionByName(price).repartition(5).orderBy("body")
    a = pl.latest_bars(price).collect()
    b = pl.latest_bars(shuffled).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_windows_match_model(spark, any_dir):
    latest = model.latest_bars(_rows(any_dir))
    want = model.windows(latest)
    ma = {(r.symbol, r.date): r.moving_avg for r in jobs.moving_average(spark, any_dir).collect()}
    dr = {(r.symbol, r.date): (r.prev_close, r.daily_return) for r in jobs.daily_return(spark, any_dir).collect()}
    assert ma.keys() == want.keys() == dr.keys()
    for k, (avg, prev, ret) in want.items():
        assert model.close_enough(ma[k], avg), (k, ma[k], avg)
        assert model.close_enough(dr[k][0], prev) and model.close_enough(dr[k][1], ret), (k, dr[k], prev, ret)


def test_reject_payload_reasons(spark, any_dir):
    got = {r.response_id: r.reason for r in jobs.reject_payloads(spark, any_dir).collect()}
    want = {}
    for r in model.distinct_by_id(_rows(any_dir)):
        body = r["body"]
        if body is None or body.strip(" \t\r\n\f\v") == "":
            want[r["response_id"]] = "no_body"
            continue
        obj = model.object_body(body)
        if obj is None:
            want[r["response_id"]] = "not_json"
            continue
        series = obj.get("Time Series (Daily)")
        if not isinstance(series, model.Pairs):
            want[r["response_id"]] = "no_series"
        elif len(series) == 0:
            want[r["response_id"]] = "empty_series"
    assert got == want


def test_payload_headers_match_model(spark, any_dir):
    want = []
    for r in model.distinct_by_id(_rows(any_dir)):
        obj = model.object_body(r["body"])
        if obj is None or "Meta Data" not in obj or not isinstance(obj.get("Meta Data"), model.Pairs):
            continue
        meta = obj.get("Meta Data")
        series = obj.get("Time Series (Daily)")
        keys = [k for k, _ in series] if isinstance(series, model.Pairs) else []
        dates = [d for d in (model.iso_date(k) for k in keys) if d is not None]
        want.append((r["response_id"],) + tuple(model.as_text(meta.get(f)) for f in (
            "1. Information", "2. Symbol", "3. Last Refreshed", "4. Output Size", "5. Time Zone"))
            + (len(keys), len(dates), min(dates) if dates else None, max(dates) if dates else None))
    got = [(r.response_id, r.information, r.symbol, r.last_refreshed, r.output_size, r.time_zone, r.entry_count,
            r.valid_dates, r.oldest_date, r.newest_date) for r in jobs.payload_headers(spark, any_dir).collect()]
    assert sorted(got) == sorted(want)
