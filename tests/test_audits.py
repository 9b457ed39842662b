"""Delivery audits and profile blending, checked against the plain-Python model."""

import datetime as dt

from tests import model
from tests.compare import assert_same_rows
from tickwright import jobs
from tickwright.sources.tables import table_path


def _read(data_dir, name):
    return model.read_rows(table_path(data_dir, name))


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def test_profile_blend_matches_model(spark, any_dir):
    want = model.profile_blend(_read(any_dir, "overview_responses"), _read(any_dir, "profile_responses"))
    got = {r.overview_response_id: (r.symbol, r.name, r.sector, r.industry, r.exchange, r.ipo_date, r.is_active)
           for r in jobs.profile_blend(spark, any_dir).collect()}
    assert got == want


def test_restatements_match_model(spark, any_dir):
    versions = model.payload_version_rows(_read(any_dir, "price_responses"))
    latest = model.latest_bars(_read(any_dir, "price_responses"))
    want = []
    for (s, d), vs in versions.items():
        distinct = {v for _, _, v in vs}
        if len(distinct) < 2:
            continue
        vs.sort(key=lambda x: (x[0], x[1]))
        final = latest[(s, d)][:5]
        last_changed = min(t for t, _, v in vs if v == final)
        want.append((s, d, len(distinct), vs[0][2][3], final[3], _utc(vs[0][0]), _utc(last_changed)))
    got = [tuple(r) for r in jobs.restatement_audit(spark, any_dir).collect()]
    assert_same_rows(got, want, 2)


def test_late_bars_match_model(spark, any_dir):
    versions = model.payload_version_rows(_read(any_dir, "price_responses"))
    seen = {k: min(t for t, _, _ in v) for k, v in versions.items()}
    want = []
    for (s, d), t in seen.items():
        later = [(d2, t2) for (s2, d2), t2 in seen.items() if s2 == s and d2 > d and t2 < t]
        if later:
            d2, t2 = max(later)
            want.append((s, d, _utc(t), d2, _utc(t2)))
    got = [tuple(r) for r in jobs.late_bars(spark, any_dir).collect()]
    assert_same_rows(got, want, 2)


def test_series_gaps_match_model(spark, any_dir):
    latest = model.latest_bars(_read(any_dir, "price_responses"))
    by_symbol = {}
    for s, d in latest:
        by_symbol.setdefault(s, set()).add(d)
    want = []
    for s, days in by_symbol.items():
        lo, hi = min(days), max(days)
        missing = []
        d = lo + dt.timedelta(days=1)
        while d < hi:
            if d.weekday() < 5 and d not in days:
                missing.append(d)
            d += dt.timedelta(days=1)
        runs, cur = [], []
        for m in missing:
            if cur and any(x not in days and x.weekday() < 5 for x in [cur[-1]]) and \
                    all((cur[-1] + dt.timedelta(days=k)).weekday() >= 5 for k in range(1, (m - cur[-1]).days)):
                cur.append(m)
            else:
                if cur:
                    runs.append(cur)
                cur = [m]
        if cur:
            runs.append(cur)
        for run in runs:
            for m in run:
                want.append((s, m, run[0], run[-1]))
    got = [tuple(r) for r in jobs.series_gaps(spark, any_dir).collect()]
    assert_same_rows(got, want, 2)


def test_delivery_stats_match_model(spark, any_dir):
    rows = model.distinct_by_id(_read(any_dir, "price_responses"))
    with_bars = {t[0] for t in model.parse_bars(rows)}
    groups = {}
    for r in rows:
        k = (r["request_symbol"], model.utc_day(r["fetched_at"]))
        g = groups.setdefault(k, [0, 0, 0, set()])
        g[0] += 1
        g[1] += r["http_status"] == 200
        g[2] += r["response_id"] in with_bars
        if r["body"] is not None:
            c = model.canonical(r["body"])
            g[3].add(("json", c) if c is not None else ("raw", r["body"]))
    want = [(k[0], k[1], g[0], g[1], g[2], len(g[3])) for k, g in groups.items()]
    got = [tuple(r) for r in jobs.delivery_stats(spark, any_dir).collect()]
    assert_same_rows(got, want, 2)


def test_active_symbol_estimate_is_exact_for_small_counts(spark, any_dir):
    latest = model.latest_bars(_read(any_dir, "price_responses"))
    months = {}
    for s, d in latest:
        m = months.setdefault(d.replace(day=1), [set(), 0])
        m[0].add(s)
        m[1] += 1
    got = {r.month_start: (r.symbols_estimate, r.bar_count) for r in jobs.approx_active_symbols(spark, any_dir).collect()}
    assert got.keys() == months.keys()
    for k, (syms, n) in months.items():
        est, bars = got[k]
        assert bars == n
        exact = len(syms)
        assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_delivery_latency_matches_model(spark, any_dir):
    versions = model.payload_version_rows(_read(any_dir, "price_responses"))
    per_symbol = {}
    for (s, d), vs in versions.items():
        first = min(t for t, _, _ in vs)
        per_symbol.setdefault(s, []).append((model.utc_day(first) - d).days)
    got = {r.symbol: r for r in jobs.delivery_latency(spark, any_dir).collect()}
    assert got.keys() == per_symbol.keys()
    for s, lags in per_symbol.items():
        r = got[s]
        assert r.bar_count == len(lags) and r.max_latency_days == max(lags)
        assert abs(r.avg_latency_days - sum(lags) / len(lags)) < 1e-9
        assert abs(r.late_share - sum(x > 5 for x in lags) / len(lags)) < 1e-12
        ordered = sorted(lags)
        assert r.median_latency_days in ordered


def _weekdays_between(a, b):
    n, d = 0, a + dt.timedelta(days=1)
    while d < b:
        n += d.weekday() < 5
        d += dt.timedelta(days=1)
    return n


def test_stale_symbols_match_model(spark, any_dir):
    rows = _read(any_dir, "price_responses")
    as_of = max(model.utc_day(r["fetched_at"]) for r in rows)
    last = {}
    for s, d in model.latest_bars(rows):
        if d < as_of:
            last[s] = max(last.get(s, d), d)
    want = [(s, d, _weekdays_between(d, as_of)) for s, d in last.items() if _weekdays_between(d, as_of) > 3]
    got = [tuple(r) for r in jobs.stale_symbols(spark, any_dir).collect()]
    assert_same_rows(got, want, 1)


def _norm_symbol(s):
    return s.strip(" \t").upper()


def test_unknown_watchlist_symbols_match_model(spark, any_dir):
    tracked = {}
    for r in _read(any_dir, "watchlist"):
        s = _norm_symbol(r["symbol"])
        if s:
            tracked[s] = tracked.get(s, False) or r["active"] is None or r["active"] is True
    rows = model.distinct_by_id(_read(any_dir, "price_responses"))
    with_bars = {t[0] for t in model.parse_bars(rows)}
    calls = {}
    for r in rows:
        calls.setdefault(_norm_symbol(r["request_symbol"]), []).append(r)
    want = []
    for s, ok in tracked.items():
        if not ok or any(r["response_id"] in with_bars for r in calls.get(s, [])):
            continue
        mine = calls.get(s, [])
        want.append((s, len(mine), _utc(max(r["fetched_at"] for r in mine)) if mine else None))
    got = [tuple(r) for r in jobs.unknown_watchlist_symbols(spark, any_dir).collect()]
    assert_same_rows(got, want, 1)


def test_ohlc_anomalies_match_model(spark, any_dir):
    want = []
    for (s, d), (o, h, low, c, v, _) in model.latest_bars(_read(any_dir, "price_responses")).items():
        rules = []
        if None in (o, h, low, c):
            rules.append("missing_price")
        if v is None:
            rules.append("missing_volume")
        if o == 0:
            rules.append("zero_open")
        if h is not None and low is not None and h < low:
            rules.append("high_below_low")
        if None not in (o, h, low) and (o < low or o > h):
            rules.append("open_out_of_range")
        if None not in (c, h, low) and (c < low or c > h):
            rules.append("close_out_of_range")
        if any(x is not None and x < 0 for x in (o, h, low, c)):
            rules.append("negative")
        want += [(s, d, r) for r in rules]
    got = [tuple(r) for r in jobs.ohlc_anomalies(spark, any_dir).collect()]
    assert_same_rows(got, want, 3)


def test_symbol_mismatch_matches_model(spark, any_dir):
    want = []
    for r in model.distinct_by_id(_read(any_dir, "price_responses")):
        obj = model.object_body(r["body"])
        if obj is None or not isinstance(obj.get("Meta Data"), model.Pairs):
            continue
        header = model.as_text(obj.get("Meta Data").get("2. Symbol"))
        if header != r["request_symbol"]:
            case_only = header is not None and header.upper() == r["request_symbol"].upper()
            want.append((r["response_id"], r["request_symbol"], header, case_only))
    got = [tuple(r) for r in jobs.symbol_mismatch(spark, any_dir).collect()]
    assert_same_rows(got, want, 1)


def test_symbol_coverage_matches_model(spark, any_dir):
    rows = model.distinct_by_id(_read(any_dir, "price_responses"))
    latest = model.latest_bars(rows)
    spans = {}
    for s, d in latest:
        lo, hi, n = spans.get(s, (d, d, 0))
        spans[s] = (min(lo, d), max(hi, d), n + 1)
    carriers = {}
    for t in model.parse_bars(rows):
        if t[1] is not None and t[3] is not None:
            carriers.setdefault(t[1], set()).add(t[0])
    bodies = {r["response_id"]: r["body"] for r in rows}
    want = []
    for s, (lo, hi, n) in spans.items():
        ids = carriers.get(s, set())
        contents = {model.canonical(bodies[i]) for i in ids}
        want.append((s, lo, hi, n, len(ids), len(contents)))
    got = [tuple(r) for r in jobs.symbol_coverage(spark, any_dir).collect()]
    assert_same_rows(got, want, 1)


def test_stage_profiles_and_load_dimension_match_model(spark, any_dir):
    dim_rows = _read(any_dir, "stock_dim")
    blended = model.profile_blend(_read(any_dir, "overview_responses"), _read(any_dir, "profile_responses"))
    overview = {r["response_id"]: r for r in _read(any_dir, "overview_responses")}
    known = {r["symbol"] for r in dim_rows}
    earliest = {}
    for rid, b in blended.items():
        key = (overview[rid]["fetched_at"], rid)
        if b[0] not in known and (b[0] not in earliest or key < earliest[b[0]][0]):
            earliest[b[0]] = (key, b)
    want = {r["symbol"]: (r["name"], r["sector"], r["exchange"], r["industry"], r["ipo_date"], r["is_active"])
            for r in dim_rows}
    for s, (_, b) in earliest.items():
        want[s] = (b[1], b[2], b[4], b[3], b[5], b[6])
    for job in (jobs.stage_profiles, jobs.load_dimension):
        got = job(spark, any_dir).collect()
        assert {r.symbol: (r.name, r.sector, r.exchange, r.industry, r.ipo_date, r.is_active) for r in got} == want
        ids = [r.stock_id for r in got]
        assert len(ids) == len(set(ids))
        old = {r["symbol"]: r["stock_id"] for r in dim_rows}
        assert all(r.stock_id == old[r.symbol] for r in got if r.symbol in old)
        assert not {r.stock_id for r in got if r.symbol not in old} & set(old.values())


def test_reject_summary_counts_every_stage(spark, any_dir):
    got = {(r.stage, r.reason): r.row_count for r in jobs.reject_summary(spark, any_dir).collect()}
    responses = {}
    for r in jobs.reject_responses(spark, any_dir).collect():
        key = ("response", f"{r.endpoint}:{'timeout' if r.http_status is None else r.http_status}")
        responses[key] = responses.get(key, 0) + 1
    for stage, rows in (("payload", jobs.reject_payloads(spark, any_dir).collect()),
                        ("profile", jobs.reject_profiles(spark, any_dir).collect()),
                        ("bar", jobs.rejected_bars(spark, any_dir).collect())):
        for r in rows:
            responses[(stage, r.reason)] = responses.get((stage, r.reason), 0) + 1
    assert got == responses


def _metrics(o, h, low, c):
    def div(a, b):
        return None if a is None or b in (None, 0) else a / b * 100

    return (None if None in (o, c) else c - o, div(None if None in (o, c) else c - o, o),
            div(None if None in (h, low) else h - low, o),
            None if None in (o, h, low, c) else (o + h + low + c) / 4,
            bool(o is not None and c is not None and c > o), bool(o is not None and c is not None and c < o))


def test_key_lookup_and_valid_facts_match_model(spark, any_dir):
    rows = _read(any_dir, "price_responses")
    latest = model.latest_bars(rows)
    wins = model.windows(latest)
    stock = {r["symbol"]: r["stock_id"] for r in _read(any_dir, "stock_dim")}
    lo, hi = dt.date(2010, 1, 1), dt.date(2030, 12, 31)
    keys, facts = [], []
    for (s, d), (o, h, low, c, v, _) in latest.items():
        did = d.year * 10000 + d.month * 100 + d.day if lo <= d <= hi else None
        keys.append((s, d, stock.get(s), did))
        if stock.get(s) is not None and did is not None:
            avg, _, ret = wins[(s, d)]
            pc, pcp, vol, vwap, bull, bear = _metrics(o, h, low, c)
            facts.append((s, d, stock[s], did, o, h, low, c, v, avg, pc, pcp, vol, vwap, bull, bear, ret))
    assert_same_rows([tuple(r) for r in jobs.key_lookup(spark, any_dir).collect()], keys, 2)
    assert_same_rows([tuple(r) for r in jobs.valid_facts(spark, any_dir).collect()], facts, 2)


def test_lengths_and_orphan_symbols_match_model(spark, any_dir):
    dim = {r.symbol: r for r in jobs.stage_profiles(spark, any_dir).collect()}
    limits = {"name": 255, "sector": 100, "exchange": 50, "industry": 50, "ipo_date": 50}
    want = [(s, c, len(getattr(r, c)), n) for s, r in dim.items() for c, n in limits.items()
            if getattr(r, c) is not None and len(getattr(r, c)) > n]
    assert_same_rows([tuple(r) for r in jobs.text_length_violations(spark, any_dir).collect()], want, 2)

    latest = model.latest_bars(_read(any_dir, "price_responses"))
    asked = {r["request_symbol"] for r in _read(any_dir, "overview_responses")}
    spans = {}
    for s, d in latest:
        if s in dim:
            continue
        n, lo, hi = spans.get(s, (0, d, d))
        spans[s] = (n + 1, min(lo, d), max(hi, d))
    want = [(s, n, lo, hi, s in asked) for s, (n, lo, hi) in spans.items()]
    assert_same_rows([tuple(r) for r in jobs.orphan_symbols(spark, any_dir).collect()], want, 1)


def test_profile_drift_matches_model(spark, any_dir):
    dim = {r.symbol: r for r in jobs.stage_profiles(spark, any_dir).collect()}
    overview = {r["response_id"]: r for r in _read(any_dir, "overview_responses")}
    fields = ("name", "sector", "industry", "exchange", "ipo_date", "is_active")
    want = []
    for rid, b in model.profile_blend(_read(any_dir, "overview_responses"), _read(any_dir, "profile_responses")).items():
        row = dim.get(b[0])
        if row is None:
            continue
        changed = [f for f, v in zip(fields, b[1:]) if getattr(row, f) != v]
        if changed:
            want.append((b[0], rid, _utc(overview[rid]["fetched_at"]), changed))
    got = [(r.symbol, r.overview_response_id, r.fetched_at, list(r.changed_fields))
           for r in jobs.profile_drift(spark, any_dir).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
