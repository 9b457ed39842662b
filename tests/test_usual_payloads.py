"""Bodies in the vendor's usual form are read in one pass; all others must give the same as before.

All bodies here are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from tickwright.functions.json import canonical_json, content_hash, use_last_wins_members
from tickwright.operators import payloads as pl

META = {"1. Information": "Daily", "2. Symbol": "AB C", "3. Last Refreshed": "2024-01-03", "4. Output Size": "Compact", "5. Time Zone": "UTC"}
BAR = {"1. open": "1.5", "2. high": "2", "3. low": "1", "4. close": "1.25", "5. volume": " 7 "}


def _body(series, meta=META, **more):
    return {"Meta Data": meta, "Time Series (Daily)": series, **more}


def _texts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "response_id long, body string")


def test_usual_text_is_the_canonical_text(spark):
    use_last_wins_members(spark)
    days = {"2024-01-03": BAR, "2024-01-02": {**BAR, "4. close": "-"}}
    usual = [json.dumps(_body(days)), json.dumps(_body(days), separators=(",", ":")),
             json.dumps({k: dict(reversed(v.items())) for k, v in reversed(_body(days).items())}), json.dumps(_body({**days, "2024-01-01": None}))]
    rest = {k: v for k, v in BAR.items() if k != "5. volume"}
    others = [json.dumps(_body({"2024-01-03": bar})) for bar in (
        {**BAR, "6. more": "1"}, {**BAR, "1. open": 1.5}, {**rest, "5. volumf": " 7 "}, {**BAR, "1. open": 15, "": 1}, {**BAR, "1. open": ["a", "b"], "a": 1},
        {**BAR, "1. open": True}, {**BAR, "1. open": None}, "text", [BAR], 5, {**BAR, "1. open": "é"}, {**BAR, "1. open": 'a"b'})]
    text = json.dumps(_body(days))
    others += [json.dumps(_body(days, note="")), text + "]", text + '""', text[:-1], text.replace('"', "'"), text.replace("01-02", "01-03"),
               text.replace("1.5", "\\u0031.5"), text.replace(", ", ",\n"), '{"Information": "limit"}', "[]", "1", ""]
    rows = pl.with_usual_text(_texts(spark, usual + others), "body", "usual")
    got = (pl.with_content_hash(rows).withColumns({"canonical": canonical_json(F.col("body")), "slow": content_hash(F.col("body"))})
           .orderBy("response_id").collect())
    assert [r.usual is not None for r in got] == [True] * len(usual) + [False] * len(others)
    assert all(r.usual in (None, r.canonical) and r.data_hash == r.slow and r.is_json == (r.canonical is not None) for r in got)
    assert len({r.data_hash for r in got[:3]}) == 1


def test_text_is_canonical_wherever_the_series_and_its_text_stand(spark):
    use_last_wins_members(spark)
    names = ["2024-01-03", "2024-01-03 b", "2024-01-03!", "2024", ""]
    series = {name: BAR for name in names}
    inner = json.dumps(series, separators=(",", ":"))[1:-1]
    bodies = [_body(series), _body({}), _body(series, {**META, "2. Symbol": ': , "'.replace('"', "'")}), _body(series, {"2. Symbol": ": x"}), _body(series, None),
              _body(series, more=series), _body(series, {**META, "1. Information": 5, "": " "}), _body({**series, "a": {"1. open": "1"}}), {"Time Series (Daily)": series}]
    texts = [json.dumps(b, separators=s) for b in bodies for s in ((",", ":"), (", ", ": "))] + [f'{{"Time Series (Daily)":{{{inner},{inner}}}}}']
    rows = pl.with_content_hash(pl.with_usual_text(_texts(spark, texts), "body", "usual"))
    got = rows.withColumns({"canonical": canonical_json(F.col("body")), "slow": content_hash(F.col("body"))}).orderBy("response_id").collect()
    assert all(r.usual in (None, r.canonical) and r.data_hash == r.slow for r in got)
    assert [r.usual is not None for r in got[:4]] == [True] * 4
    assert all(a.data_hash == b.data_hash for a, b in zip(got[:-1:2], got[1:-1:2]))


def test_text_of_plain_series_is_canonical(spark):
    use_last_wins_members(spark)
    days = {"2024-01-03": BAR, "2024-01-02": {**BAR, "1. open": "1,234.50", "4. close": ""}, "2024-01-01": None}
    body = _body(days)
    plain = [json.dumps(b, ensure_ascii=False, separators=s) for b in (body, dict(reversed(body.items())), _body(days, note=["é", 5]), {"data": body})
             for s in ((",", ":"), (", ", ": "))]
    text, short = json.dumps(body), json.dumps(body, separators=(",", ":"))
    inner = json.dumps(days, separators=(",", ":"))
    twice = [f'{{"Time Series (Daily)":{inner},"Time Series (Daily)"{more}}}' for more in (":{}", " :{}", f":{inner}", ':{"a":"1"}')]
    twice += [f'{{"Time Series (Daily)":{{}},"Time Series \\u0028Daily)":{inner}}}', text.replace("01-02", "01-03"), short.replace("01-01", "01-03")]
    values = [": 5", ":5", "5, ", "5,", "é", "\n", "a}", 'a"', "\\", 5, None, {}]
    odd = [json.dumps(_body({**days, "2024-01-02": {**BAR, field: v}}), ensure_ascii=False) for v in values for field in ("1. open", "5. volume")]
    odd += [json.dumps(_body(days, {**META, "2. Symbol": v}), ensure_ascii=False) for v in (*values[:4], 1e30)]
    odd += [json.dumps(_body({**days, v: BAR}), ensure_ascii=False) for v in (": 24-01-02", "2024-01-, ", "2024-01-é2", "2024")]
    broken = [text[:-1], text[:-2], text + "]", text + " 1", text.replace("Compact", "Com\tpact"), text.replace("1.25", "1.\t5"), text.replace("null", "nul"), inner]
    rows = pl.with_plain_series_text(_texts(spark, plain + twice + odd + broken), "body", "plain")
    got = (pl.with_content_hash(rows).withColumns({"canonical": canonical_json(F.col("body")), "slow": content_hash(F.col("body"))})
           .orderBy("response_id").collect())
    assert [r.body for r in got if r.plain is not None and r.plain != r.canonical or r.data_hash != r.slow or r.is_json != (r.canonical is not None)] == []
    assert all(r.plain is not None for r in got[:len(plain)])
    assert len({r.data_hash for r in got[:4]}) == 1


def test_texts_beside_a_plain_series_stay_as_they_are(spark):
    use_last_wins_members(spark)
    days = {"2024-01-03": {**BAR, "1. open": "1,5 é", "2. high": "{null"}, "2024-01-02": None, "2024-01-04": {**BAR, "5. volume": ","}}
    headers = [{**META, "2. Symbol": text} for text in (": X", ":X", "X, ", "X,", ":{null}", ":null", "é", "\x7f", "")] + [None, {"b": [1, -2, None, True], "a": {}}]
    texts = [json.dumps(_body(days, header), ensure_ascii=False, separators=s) for header in headers for s in ((",", ":"), (", ", ": "))]
    rows = pl.with_content_hash(pl.with_plain_series_text(_texts(spark, texts), "body", "plain"))
    got = rows.withColumns({"canonical": canonical_json(F.col("body")), "slow": content_hash(F.col("body"))}).orderBy("response_id").collect()
    assert [r.body for r in got if r.plain is None or r.plain != r.canonical or r.data_hash != r.slow] == []
    assert len({r.data_hash for r in got}) == len(headers)


def test_one_odd_entry_does_not_void_the_series(spark):
    odd = [None, "text", "", 5, ["a"], [], {}, {"1. open": 3, "2. high": {"a": 1}}]
    bodies = [json.dumps(_body({"2024-01-03": BAR, "2024-01-02": entry, "2024-01-01": BAR})) for entry in odd]
    whole = json.dumps(_body({"2024-01-03": BAR}))
    broken = [whole + "]", whole + " x", whole + ", " + whole, whole[:-2], f"[{whole}]", whole + ', "a": 1', "", "{}"]
    kept = [whole.replace("Daily\"", "Daily [x]\"", 1), f" \n{whole}\n"]
    rows = pl.explode_entries(_texts(spark, bodies + broken + kept)).orderBy("response_id", "entry_pos").collect()
    found = [[r for r in rows if r.response_id == i] for i in range(len(bodies + broken + kept))]
    assert [len(f) for f in found] == [3] * len(bodies) + [0] * len(broken) + [1] * len(kept)
    full = (1.5, 2.0, 1.0, 1.25, 7)
    for series in found[:len(bodies)]:
        assert [tuple(r)[-5:] for r in (series[0], series[2])] == [full, full]
        assert [(r.symbol, str(r.date), r.entry_pos) for r in series] == [("AB C", f"2024-01-0{4 - i}", i) for i in (1, 2, 3)]
    assert [series[1].open_price for series in found[:len(bodies)]] == [None] * 7 + [3.0]


def test_latest_version_is_chosen_among_texts(spark):
    def bar(close):
        return {**BAR, "4. close": close}

    bodies = [_body({"2024-01-03": bar("1"), "2024-01-02": bar("2"), "2024-02-30": BAR}), _body({"2024-01-03": bar("n/a"), "2024/01/02": bar("9")}),
              _body({"2024-01-03": bar("5")}, {k: v for k, v in META.items() if k != "2. Symbol"})]
    payloads = _texts(spark, map(json.dumps, bodies)).withColumn("fetched_at", F.timestamp_seconds(F.col("response_id")))
    got = pl.latest_payload_versions(payloads)
    want = pl.latest_versions(pl.payload_bars(payloads))
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert sorted((str(r.date), r.close_price) for r in got.collect()) == [("2024-01-02", 2.0), ("2024-01-03", None)]
