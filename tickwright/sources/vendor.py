"""The vendor fetch job: one request per tracked symbol and endpoint, fetched on executors.

Requests fan out from the watchlist without a join (each symbol explodes into its three
endpoints). The calls run inside ``mapInPandas``, so concurrency is bounded by the number
of partitions the requests are spread over, and a retried task simply calls again. The
transport is pluggable: ``HttpTransport`` calls the vendor; anything with the same
``get(symbol, endpoint) -> (status, body)`` method can stand in for it.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.audits import tracked_symbols
from tickwright.schemas import ENDPOINTS

CALL_SCHEMA = "symbol string, endpoint string, http_status int, fetched_at timestamp, body string"


def fetch_requests(watchlist: DataFrame) -> DataFrame:
    """One row per tracked symbol and endpoint."""
    endpoints = F.array(*[F.lit(e) for e in ENDPOINTS])
    return tracked_symbols(watchlist).select("symbol", F.explode(endpoints).alias("endpoint"))


class HttpTransport:
    """Calls the vendor over HTTPS. The API key is passed in, never stored in a column."""

    def __init__(self, urls: dict[str, str], api_key: str, timeout: float = 30.0):
        self.urls, self.api_key, self.timeout = urls, api_key, timeout

    def get(self, symbol: str, endpoint: str) -> tuple[int | None, str | None]:
        url = self.urls[endpoint].format(symbol=urllib.parse.quote(symbol), key=urllib.parse.quote(self.api_key))
        try:
            try:
                reply = urllib.request.urlopen(url, timeout=self.timeout)
            except urllib.error.HTTPError as refusal:
                reply = refusal
            with reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):
            # Unreachable, timed out, or broken off while the answer was read.
            return None, None


def fetch_responses(requests: DataFrame, transport, partitions: int = 8) -> DataFrame:
    """Call every request: symbol, endpoint, status, fetch time and body per call, NULL status for a dropped one.

    The calls are made whenever the result is computed, so write it before using it twice
    (``plans.fetch.land_calls`` does).
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for symbol, endpoint in zip(batch["symbol"], batch["endpoint"]):
                status, body = transport.get(symbol, endpoint)
                rows.append((symbol, endpoint, status, dt.datetime.now(dt.timezone.utc), body))
            yield pd.DataFrame(rows, columns=["symbol", "endpoint", "http_status", "fetched_at", "body"])

    return requests.repartition(partitions, "symbol").mapInPandas(call, CALL_SCHEMA)


# DuckDB statement fanning the watchlist out into requests, for checking ``fetch_requests``.
FETCH_REQUESTS_SQL = """
WITH w AS (SELECT upper(trim(symbol, ' ' || chr(9))) AS symbol, active FROM watchlist),
tracked AS (SELECT symbol FROM w WHERE symbol <> '' GROUP BY symbol HAVING bool_or(coalesce(active, true)))
SELECT symbol, endpoint FROM tracked
CROSS JOIN (VALUES ('overview'), ('profile'), ('daily_prices')) AS e(endpoint)
"""
