"""A plain-Python model of the payload rules, used to check the Spark jobs row by row.

It reads the same Parquet files with pyarrow and applies each rule directly with the
json module, one response at a time. It is deliberately simple and slow.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
WHOLE = re.compile(r"([+-]?[0-9]+)(\.[0-9]*)?")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


class Pairs(list):
    """A JSON object kept as its ordered (name, value) pairs, repeated names included."""

    def get(self, key, default=None):
        found = default
        for k, v in self:
            if k == key:
                found = v
        return found

    def __contains__(self, key):
        return any(k == key for k, _ in self)


def load_pairs(text):
    return json.loads(text, object_pairs_hook=Pairs)


def to_plain(value):
    if isinstance(value, Pairs):
        return {k: to_plain(v) for k, v in value}
    if isinstance(value, list):
        return [to_plain(v) for v in value]
    return value


def canonical(body):
    """Canonical text (last member wins, sorted names) or None when the body is not JSON."""
    try:
        value = json.loads(body)
    except (ValueError, TypeError):
        return None
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def read_rows(path, columns=None):
    return pq.read_table(path, columns=columns).to_pylist()


def distinct_by_id(rows):
    seen, out = set(), []
    for r in rows:
        if r["response_id"] not in seen:
            seen.add(r["response_id"])
            out.append(r)
    return out


def price(v):
    return float(v) if isinstance(v, str) and DECIMAL.fullmatch(v) else None


def volume(v):
    if not isinstance(v, str):
        return None
    m = WHOLE.fullmatch(v.strip(" "))
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def iso_date(text):
    if not ISO.fullmatch(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(to_plain(v), separators=(",", ":"))


def object_body(body):
    if body is None:
        return None
    try:
        value = load_pairs(body)
    except ValueError:
        return None
    return value if isinstance(value, Pairs) else None


def entries(body):
    """(symbol, [(pos, date_text, bar_pairs_or_other)]) of a body that is a JSON object, else None."""
    obj = object_body(body)
    if obj is None:
        return None
    meta = obj.get("Meta Data")
    symbol = as_text(meta.get("2. Symbol")) if isinstance(meta, Pairs) else None
    series = obj.get("Time Series (Daily)")
    if not isinstance(series, Pairs):
        return symbol, []
    return symbol, [(i + 1, k, v) for i, (k, v) in enumerate(series)]


def bar_values(v):
    if not isinstance(v, Pairs):
        return (None,) * 5
    return (price(as_text(v.get("1. open"))), price(as_text(v.get("2. high"))), price(as_text(v.get("3. low"))),
            price(as_text(v.get("4. close"))), volume(as_text(v.get("5. volume"))))


def parse_bars(rows):
    out = []
    for r in distinct_by_id(rows):
        parsed = entries(r["body"])
        if parsed is None:
            continue
        symbol, items = parsed
        for pos, key, v in items:
            out.append((r["response_id"], symbol, key, iso_date(key), pos) + bar_values(v))
    return out


def first_deliveries(rows):
    """content key -> (fetched_at, response_id, body)."""
    best = {}
    for r in rows:
        if r["body"] is None:
            continue
        key = canonical(r["body"])
        key = ("json", key) if key is not None else ("raw", r["body"])
        cand = (r["fetched_at"], r["response_id"], r["body"])
        if key not in best or cand[:2] < best[key][:2]:
            best[key] = cand
    return best


def latest_bars(rows):
    """(symbol, date) -> (open, high, low, close, volume, source_response_id)."""
    best = {}
    for fetched_at, rid, body in first_deliveries(rows).values():
        parsed = entries(body)
        if parsed is None:
            continue
        symbol, items = parsed
        if symbol is None:
            continue
        for pos, key, v in items:
            d = iso_date(key)
            if d is None:
                continue
            rank = (fetched_at, rid, pos)
            if (symbol, d) not in best or rank > best[(symbol, d)][0]:
                best[(symbol, d)] = (rank, bar_values(v) + (rid,))
    return {k: v[1] for k, v in best.items()}


def windows(latest, window=7):
    """(symbol, date) -> (moving_avg, prev_close, daily_return)."""
    by_symbol = {}
    for (s, d), v in latest.items():
        by_symbol.setdefault(s, []).append((d, v[3]))
    out = {}
    for s, series in by_symbol.items():
        series.sort()
        for i, (d, close) in enumerate(series):
            frame = [c for _, c in series[max(0, i - window + 1): i + 1] if c is not None]
            avg = sum(frame) / len(frame) if frame else None
            prev = series[i - 1][1] if i > 0 else None
            ret = None if close is None or prev is None or prev == 0 else (close - prev) / prev * 100
            out[(s, d)] = (avg, prev, ret)
    return out


def close_enough(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return a == b or abs(a - b) <= rel * max(abs(a), abs(b))
    return a == b


def utc_day(ts):
    return ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()


def profile_blend(overview_rows, profile_rows):
    """overview_response_id -> blended tuple, for valid pairs."""
    latest = {}
    for p in profile_rows:
        k = (p["request_symbol"], utc_day(p["fetched_at"]))
        cand = (p["fetched_at"], p["response_id"])
        if k not in latest or cand > latest[k][0]:
            latest[k] = (cand, p)
    out = {}
    for o in overview_rows:
        if o["http_status"] != 200:
            continue
        try:
            ov = json.loads(o["body"]) if o["body"] is not None else None
        except ValueError:
            ov = None
        if not isinstance(ov, dict) or not isinstance(ov.get("Symbol"), str) or ov["Symbol"] == "":
            continue
        pair = latest.get((o["request_symbol"], utc_day(o["fetched_at"])))
        if pair is None or pair[1]["http_status"] != 200:
            continue
        try:
            pv = json.loads(pair[1]["body"]) if pair[1]["body"] is not None else None
        except ValueError:
            pv = None
        if not isinstance(pv, list) or not pv or not isinstance(pv[0], dict):
            continue
        first = pv[0]

        def text(v):
            return v if v is None or isinstance(v, str) else json.dumps(v)

        active = first.get("isActivelyTrading")
        out[o["response_id"]] = (ov["Symbol"], text(ov.get("Name")), text(ov.get("Sector")),
                                 text(ov.get("Industry")), text(ov.get("Exchange")), text(first.get("ipoDate")),
                                 active if isinstance(active, bool) else None)
    return out


def payload_version_rows(rows):
    """(symbol, date) -> list of (payload_time, payload_id, version) from first-delivery bodies."""
    out = {}
    for fetched_at, rid, body in first_deliveries(rows).values():
        parsed = entries(body)
        if parsed is None or parsed[0] is None:
            continue
        symbol, items = parsed
        last = {}
        for pos, key, v in items:
            d = iso_date(key)
            if d is not None:
                last[d] = bar_values(v)
        for d, version in last.items():
            out.setdefault((symbol, d), []).append((fetched_at, rid, version))
    return out
