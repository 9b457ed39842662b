"""Queries that SQL states directly over the landed tables, compared with DuckDB."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from tickwright import jobs
from tickwright.operators.calendar import CALENDAR_SQL
from tickwright.operators.quality import ORPHAN_FACTS_SQL, REJECT_RESPONSES_SQL
from tickwright.sources.tables import TABLES, table_path
from tickwright.sources.vendor import FETCH_REQUESTS_SQL

CASES = {
    "calendar": (jobs.calendar, CALENDAR_SQL, 1),
    "reject_responses": (jobs.reject_responses, REJECT_RESPONSES_SQL, 2),
    "orphan_facts": (jobs.orphan_facts, ORPHAN_FACTS_SQL, 4),
    "fetch_requests": (jobs.fetch_requests, FETCH_REQUESTS_SQL, 2),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, any_dir, name):
    run, sql, key = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(any_dir, t)}')")
    want = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    got = run(spark, any_dir)
    assert names == got.columns
    assert_same_rows([tuple(r) for r in got.collect()], want, key)
