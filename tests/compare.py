"""Turning Spark results into plain tuples comparable with the brute-force answers."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS = [
    "category", "index", "unique_id", "title", "description", "follower_count",
    "tag_list", "is_image_or_video", "image_src", "downloaded", "save_location",
]


def plain(df: DataFrame) -> DataFrame:
    """Timestamps as microseconds, dates as ISO text; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.DateType):
            c = F.transform(c, lambda x: F.date_format(x, "yyyy-MM-dd"))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _value(v):
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 12)
    return v


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(_value(v) for v in r) for r in plain(df).collect()]


def parsed_post(text) -> tuple:
    """The eleven fields of a JSON object text, in schema order."""
    if isinstance(text, (bytes, bytearray)):
        text = bytes(text).decode("utf-8")
    obj = json.loads(text)
    assert list(obj) == FIELDS, list(obj)
    return tuple(obj[f] for f in FIELDS)


def multiset(values) -> Counter:
    return Counter(tuple(_value(v) for v in row) for row in values)
