"""Upsert by key against a plain-dict statement, on random small tables built by the test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.operators.upsert import upsert_by_key

SCHEMA = "k long, v string, t long"
keys = st.integers(0, 12)
values = st.one_of(st.none(), st.sampled_from(["a", "b", "é", ""]))
times = st.one_of(st.none(), st.integers(0, 3))


def _expected(current, updates, ordered):
    table = {k: (k, v, t) for k, v, t in current}
    best = {}
    for k, v, t in updates:
        rank = (t is not None, t if t is not None else 0, v is not None, v or "")
        if ordered:
            if k not in best or rank > best[k][0]:
                best[k] = (rank, (k, v, t))
        else:
            if k not in best or (v is not None, v or "", t is not None, t or 0) > best[k][0]:
                best[k] = ((v is not None, v or "", t is not None, t or 0), (k, v, t))
    for k, (_, row) in best.items():
        if not ordered or k not in table:
            table[k] = row
        else:
            old = table[k]
            old_rank = (old[2] is not None, old[2] if old[2] is not None else 0, old[1] is not None, old[1] or "")
            if best[k][0] >= old_rank:
                table[k] = row
    return sorted(table.values(), key=repr)


@settings(max_examples=12, deadline=None)
@given(
    st.dictionaries(keys, st.tuples(values, times), max_size=8),
    st.lists(st.tuples(keys, values, times), max_size=10),
    st.booleans(),
    st.sampled_from([0, 1000]),
)
def test_upsert_matches_statement(spark, current, updates, ordered, limit):
    cur_rows = [(k, v, t) for k, (v, t) in current.items()]
    cur = spark.createDataFrame(cur_rows, SCHEMA)
    upd = spark.createDataFrame(updates, SCHEMA)
    order = ["t", "v"] if ordered else None
    got = upsert_by_key(cur, upd, "k", ["k", "v", "t"], order, broadcast_limit=limit).collect()
    got = sorted((tuple(r) for r in got), key=repr)
    assert got == _expected(cur_rows, updates, ordered)
