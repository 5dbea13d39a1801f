"""Turning landed files and topic messages into typed post records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.json import is_json_object, json_records, parse_post, plain_texts, post_fields, post_is_corrupt
from postflow.functions.text import decode_utf8


def landed_records(
    files: DataFrame, keep: tuple[str, ...] = ("ingest_date", "landed_at"), outer: bool = False
) -> DataFrame:
    """One row per record of each landed file, read permissively.

    ``files`` has ``path`` and ``content``.  Each line of the content is one
    JSON text; an object is a record, a top-level array a record per element,
    anything else one corrupt record with all fields NULL.  Empty content and
    empty lines give no record.  ``pos`` numbers a file's records from 0.
    Columns: ``path, pos``, the ``keep`` columns, the eleven fields, ``corrupt``.
    With ``outer``, a file without records still gives one row, with NULL ``pos``.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    # Each record is parsed inside the generator, so filters on its fields stay
    # above it and never repeat the parse.
    records = F.transform(
        json_records(F.col("content")),
        lambda text: F.struct(text.alias("record_text"), parse_post(text).alias("parsed"), is_json_object(text).alias("is_object")),
    )
    exploded = files.select("path", *keep, explode(records).alias("pos", "_rec"))
    parsed = exploded.select("*", "_rec.record_text", "_rec.parsed", "_rec.is_object").drop("_rec")
    parsed = parsed.withColumn("_plain", plain_texts(F.col("parsed"), F.col("record_text")))
    is_object = F.coalesce("is_object", F.lit(False))
    return parsed.select(
        "path",
        F.col("pos").cast("int").alias("pos"),
        *keep,
        *post_fields(F.col("parsed"), is_object, F.col("_plain")),
        post_is_corrupt(is_object, F.col("parsed")).alias("corrupt"),
    )


def message_records(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each message's payload read as one post record, beside its position.

    The value is decoded as UTF-8 (bad bytes become U+FFFD).  Only a payload
    that is one JSON object gives fields; NULL, empty, truncated, non-JSON,
    array or scalar payloads give all eleven fields NULL and ``corrupt``.
    Columns: ``topic, partition, offset, timestamp``, the ``keep`` columns,
    ``payload``, the eleven fields, ``corrupt``.
    """
    decoded = messages.select(
        "topic", "partition", "offset", "timestamp", *keep, decode_utf8(F.col("value")).alias("payload")
    )
    # A one-row generator holds the parse, so filters on the fields never repeat it.
    parsed = decoded.select(
        "topic", "partition", "offset", "timestamp", *keep,
        F.inline(
            F.array(
                F.struct(
                    F.col("payload").alias("payload"),
                    parse_post(F.col("payload")).alias("parsed"),
                    is_json_object(F.col("payload")).alias("is_object"),
                )
            )
        ),
    ).withColumn("_plain", plain_texts(F.col("parsed"), F.col("payload")))
    is_object = F.col("is_object")
    return parsed.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        *keep,
        "payload",
        *post_fields(F.col("parsed"), is_object, F.col("_plain")),
        post_is_corrupt(is_object, F.col("parsed")).alias("corrupt"),
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Adds ``reason``: 'corrupt', 'null_key' (clean but no index) or NULL for good records."""
    return records.withColumn(
        "reason",
        F.when(F.col("corrupt"), F.lit("corrupt")).when(F.col("index").isNull(), F.lit("null_key")),
    )


def split_good_bad(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): records that can be cleaned, and the rest with a reason."""
    judged = quarantine(records)
    good = judged.where(F.col("reason").isNull()).drop("reason", "corrupt")
    bad = judged.where(F.col("reason").isNotNull())
    return good, bad


__all__ = ["landed_records", "message_records", "quarantine", "split_good_bad"]
