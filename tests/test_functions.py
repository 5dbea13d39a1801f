"""Column expressions on small rows built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import json
from hypothesis import strategies as st
from pyspark.sql import functions as F
from postflow.functions.text import decode_utf8, landing_id, media_type, split_tags, strip_braces, tags_to_set, utc_date
from postflow.operators.records import landed_records, message_records


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def _post(**over):
    body = {
        "category": "art", "index": 1, "unique_id": "u", "title": "t", "description": "d",
        "follower_count": "1k", "tag_list": "a,b", "is_image_or_video": "image", "image_src": "s",
        "downloaded": 0, "save_location": "/x",
    }
    body.update(over)
    return body


def test_tags_split_and_set(spark):
    cases = ["a,b", "b,a,b, a,", "", ",", "é,z,Z", None]
    out = _one_col(spark, cases).select(
        "v", split_tags(F.col("v")).alias("s"), tags_to_set(split_tags(F.col("v"))).alias("t")
    ).collect()
    got = {r.v: (r.s, r.t) for r in out}
    assert got["a,b"] == (["a", "b"], ["a", "b"])
    assert got["b,a,b, a,"] == (["b", "a", "b", " a", ""], ["", " a", "a", "b"])
    assert got[""] == ([""], [""])
    assert got[","] == (["", ""], [""])
    assert got["é,z,Z"] == (["é", "z", "Z"], ["Z", "z", "é"])
    assert got[None] == (None, None)


def test_strip_braces(spark):
    cases = {"a {x} b {y}": "a  b ", "a {x {y} z} b": "a {x  z} b", "a { b": "a { b", "{}": "", None: None}
    out = _one_col(spark, list(cases)).select("v", strip_braces(F.col("v")).alias("o")).collect()
    assert {r.v: r.o for r in out} == cases


def test_media_type_is_case_sensitive(spark):
    cases = {"video": "video", "multi-video story": "video", "Video": "image", "image": "image", "": "image", None: None}
    out = _one_col(spark, list(cases)).select("v", media_type(F.col("v")).alias("o")).collect()
    assert {r.v: r.o for r in out} == cases


def test_decode_replaces_each_bad_subpart(spark):
    # Byte strings made up for the test, most of them ill-formed UTF-8.
    cases = [b"\xff\xfe\xc3A", b"ok\xc3\xa9", b"", None, b"\xe2\x82A"]
    df = spark.createDataFrame([(bytearray(v) if v is not None else None,) for v in cases], "v binary")
    out = [r.o for r in df.select(decode_utf8(F.col("v")).alias("o")).collect()]
    assert out == ["���A", "oké", "", None, "�A"]


def test_utc_date_ignores_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 14, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),),
             (dt.datetime(2025, 3, 15, 0, 0, 0, tzinfo=dt.timezone.utc),)],
            "ts timestamp",
        )
        days = [r.d.isoformat() for r in df.select(utc_date(F.col("ts")).alias("d")).collect()]
        assert days == ["2025-03-14", "2025-03-15"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_landing_id_is_sha256_of_position(spark):
    import hashlib

    df = spark.createDataFrame([("posts.raw", 3, 1200)], "t string, p int, o long")
    got = df.select(landing_id(F.col("t"), F.col("p"), F.col("o"))).first()[0]
    assert got == hashlib.sha256(b"posts.raw:3:1200").hexdigest()


# Landed file texts, made up for the test, covering each permissive-reading rule.
LANDED_CASES = {
    "ok": (json.dumps(_post()), [(1, False)]),
    "extra field": (json.dumps(_post(z=0)), [(1, False)]),
    "missing index": (json.dumps({k: v for k, v in _post().items() if k != "index"}), [(None, False)]),
    "null index": (json.dumps(_post(index=None)), [(None, False)]),
    "wrong case": (json.dumps({("Index" if k == "index" else k): v for k, v in _post().items()}), [(None, False)]),
    "index text": (json.dumps(_post(index="7")), [(None, True)]),
    "index fraction": (json.dumps(_post(index=1.5)), [(None, True)]),
    "index too big": (json.dumps(_post(index=3000000000)), [(None, True)]),
    "truncated": ('{"index": 1, "title": ', [(None, True)]),
    "array": (json.dumps([_post(index=1), _post(index=2)]), [(1, False), (2, False)]),
    "array with scalar": (json.dumps([_post(index=4), 5]), [(4, False), (None, True)]),
    "not json": ("<html>502 Bad Gateway</html>", [(None, True)]),
    "bare null": ("null", [(None, True)]),
    "empty object": ("{}", [(None, False)]),
    "empty": ("", []),
    "two lines": (json.dumps(_post(index=8)) + "\n\n" + json.dumps(_post(index=9)), [(8, False), (9, False)]),
}


def test_landed_records_follow_reading_rules(spark):
    files = spark.createDataFrame([(k, v[0]) for k, v in LANDED_CASES.items()], "path string, content string")
    got = {}
    for r in landed_records(files, keep=()).orderBy("path", "pos").collect():
        got.setdefault(r.path, []).append((r["index"], r.corrupt))
    for name, (_, want) in LANDED_CASES.items():
        assert got.get(name, []) == want, name


def test_text_fields_take_json_text_of_other_values(spark):
    content = json.dumps(_post(title=25, tag_list=["a", {"b": 1.5}]))
    files = spark.createDataFrame([("p", content)], "path string, content string")
    r = landed_records(files, keep=()).first()
    assert (r.title, r.tag_list, r.corrupt) == ("25", '["a",{"b":1.5}]', False)


def test_mistyped_integer_keeps_neighbours(spark):
    files = spark.createDataFrame([("p", json.dumps(_post(downloaded="yes")))], "path string, content string")
    r = landed_records(files, keep=()).first()
    assert r.corrupt and r.downloaded is None and r["index"] == 1 and r.title == "t"


def test_message_records_only_take_one_object(spark):
    # Payloads made up for the test, including invalid UTF-8 bytes.
    values = [json.dumps(_post()).encode(), json.dumps([_post()]).encode(), b"", None, b"\xff{", b"7"]
    df = spark.createDataFrame(
        [(bytearray(v) if v is not None else None, "t", 0, i, dt.datetime(2025, 3, 1)) for i, v in enumerate(values)],
        "value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    got = [(r["index"], r.corrupt) for r in message_records(df).orderBy("offset").collect()]
    assert got == [(1, False)] + [(None, True)] * 5


# Request bodies made up for the test, one per validation rule.
BODIES = {
    "accepted": (json.dumps(_post()), None),
    "digits": (json.dumps(_post(index="-7")), None),
    "number title": (json.dumps(_post(title=25)), None),
    "extra": (json.dumps(_post(extra=1)), None),
    "null body": (None, "malformed"),
    "empty": ("", "malformed"),
    "array": (json.dumps([_post()]), "malformed"),
    "truncated": (json.dumps(_post())[:-3], "malformed"),
    "text": ("hello", "malformed"),
    "missing": (json.dumps({k: v for k, v in _post().items() if k != "title"}), "missing"),
    "wrong case": (json.dumps({("Index" if k == "index" else k): v for k, v in _post().items()}), "missing"),
    "null field": (json.dumps(_post(image_src=None)), "null"),
    "fraction": (json.dumps(_post(index=1.5)), "type"),
    "too big": (json.dumps(_post(index=2**31)), "type"),
    "yes": (json.dumps(_post(downloaded="yes")), "type"),
    "missing beats null": (json.dumps({k: (None if k == "title" else v) for k, v in _post().items() if k != "index"}), "missing"),
}


texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=20))
