"""The permissive reader and the API validator against plain Python, on random texts.

Every text here is made up by the test: random post-like objects with mistyped
fields, nested values, NULLs and missing names, arrays of them, and garbage.
"""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from postflow.operators.records import landed_records
from tests import brute

FIELDS = brute.FIELDS
# Floats appear only where integers are expected: a float read into a text
# field is written in Java's shortest form (1.0E7), which plain Python spells
# differently (10000000.0).
floats = st.floats(allow_nan=False, allow_infinity=False, width=32)
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**33), 2**33),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=6),
)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3), max_leaves=4)
names = st.sampled_from(FIELDS + ["Index", "extra", "z"])
objects = st.dictionaries(names, values, max_size=12)
digit_text = st.from_regex(r"-?[0-9]{1,11}", fullmatch=True)
post_objects = st.fixed_dictionaries(
    {f: (st.one_of(st.integers(-(2**32), 2**32), digit_text, floats, scalars) if f in brute.INTS else values)
     for f in FIELDS}
)
json_texts = st.one_of(
    objects.map(json.dumps),
    post_objects.map(json.dumps),
    post_objects.map(lambda o: json.dumps(o, ensure_ascii=False)),
    st.lists(st.one_of(objects, scalars), max_size=3).map(json.dumps),
    st.sampled_from(["", "{}", "null", "[]", "ping", '{"index": 1', "[{", "7", '"x"']),
)
contents = st.lists(json_texts, min_size=1, max_size=3).map("\n".join)


def _spark_records(spark, contents_list):
    files = spark.createDataFrame([(str(i), c) for i, c in enumerate(contents_list)], "path string, content string")
    out = {}
    for r in landed_records(files, keep=()).collect():
        out.setdefault(int(r.path), []).append((r.pos, tuple(r[f] for f in FIELDS), r.corrupt))
    return {k: [x[1:] for x in sorted(v)] for k, v in out.items()}


@settings(max_examples=15, deadline=None)
@given(st.lists(contents, min_size=1, max_size=8))
def test_landed_reading_matches_python(spark, contents_list):
    got = _spark_records(spark, contents_list)
    for i, content in enumerate(contents_list):
        want = [(tuple(rec[f] for f in FIELDS), corrupt)
                for rec, corrupt in brute.records_of_content(content)]
        assert got.get(i, []) == want, content
