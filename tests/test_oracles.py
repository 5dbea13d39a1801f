"""Each job that has a SQL statement of its result, compared with DuckDB running it."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from postflow import oracles, queries
from tests.brute import micros
from tests.compare import multiset, rows

VIEWS = ["landed_files", "posts", "post_requests", "serving_posts", "stream_posts", "stream_writes", "stream_commits", "topic_messages"]


def _duck_rows(tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{tables}/{v}.parquet')")
    out = []
    for r in con.execute(sql).fetchall():
        out.append(tuple(_plain(v) for v in r))
    return out


def _plain(v):
    if isinstance(v, dt.datetime):
        return micros(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.mark.parametrize("name", sorted(oracles.BY_QUERY))
def test_job_matches_sql(spark, tables, name):
    got = multiset(rows(getattr(queries, name)(spark, tables)))
    want = multiset(_duck_rows(tables, oracles.BY_QUERY[name]))
    assert got == want, f"{name}: {sum((want - got).values())} missing, {sum((got - want).values())} extra; e.g. {list(want - got)[:1]} vs {list(got - want)[:1]}"
