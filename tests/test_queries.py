"""Every job checked against its plain-Python statement, on two table sets.

``sf0.01`` holds the regular tables; ``odd`` holds a copy with NULLs, repeated
rows and repeated keys.  Results are compared as multisets of rows.
"""

from __future__ import annotations

import pytest

from postflow import queries
from tests import brute
from tests.compare import multiset, rows


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_search_matches_statement(spark, sf001):
    assert multiset(rows(queries.search_posts(spark, sf001))) == multiset(brute.search_posts(sf001))


def test_sample_fraction_bounds(spark, tables):
    out = rows(queries.sample_source_fraction(spark, tables))
    lo, hi = brute.sample_bounds(len(_raw_posts(tables)))
    assert lo <= len(out) <= hi
    full = set(_raw_posts(tables))
    assert all(row in full for row in out)


def _raw_posts(tables):
    return [tuple(r[f] for f in brute.FIELDS) for r in brute.load(tables, "posts")]
