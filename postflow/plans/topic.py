"""Jobs and reports over the post topic.

A message is identified by ``(topic, partition, offset)``.  Its value is read as
UTF-8 with bad bytes replaced, then parsed as one post record; only one JSON
object with cleanly typed integer fields and an index is a good message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.json import is_json_object
from postflow.functions.text import decode_utf8
from postflow.functions.validation import reasons
from postflow.operators.cleaning import clean_posts
from postflow.operators.latest import latest_per_key
from postflow.operators.records import message_records, quarantine
from postflow.schemas import CLEANED_COLUMNS, POST_FIELDS

MESSAGE_ORDER = ["timestamp", "partition", "offset"]
POSITION = ["topic", "partition", "offset"]

# Offsets per block when a partition's running maximum is computed in parallel.
DEFAULT_OFFSET_BLOCK = 1 << 20


def decode_messages(messages: DataFrame) -> DataFrame:
    """``topic, partition, offset, text``: each value as UTF-8, bad bytes as U+FFFD."""
    return messages.select(*POSITION, decode_utf8(F.col("value")).alias("text"))


def flatten_with_time(messages: DataFrame) -> DataFrame:
    """Each message's eleven post fields beside its position and ``time_stamp``."""
    records = message_records(messages)
    return records.select(*POSITION, F.col("timestamp").alias("time_stamp"), *POST_FIELDS)


def validate_payloads(messages: DataFrame) -> DataFrame:
    """Each message judged by the API's rules: ``accepted`` and the first ``reason``."""
    payloads = messages.select(*POSITION, decode_utf8(F.col("value")).alias("payload"))
    judged = reasons(payloads, "payload", POSITION)
    return judged.select(*POSITION, F.col("reason").isNull().alias("accepted"), "reason")


def read_from_time(messages: DataFrame, start: str) -> DataFrame:
    """Per partition, every message from the first offset stamped at or after ``start``.

    The resume offsets are one row per partition (a partial aggregate),
    broadcast to the scan so a partition holding most of the topic is not
    gathered into one task.
    """
    at = F.lit(start).cast("timestamp")
    resume = (
        messages.where(F.col("timestamp") >= at)
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_resume"))
    )
    # One row per topic partition, a count fixed by the topic's configuration.
    picked = messages.join(F.broadcast(resume), ["topic", "partition"]).where(F.col("offset") >= F.col("_resume"))
    return picked.select(*messages.columns)


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per partition: first and last offset, message count, gaps and time range."""
    agg = messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    gaps = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return agg.select(
        "topic", "partition", "first_offset", "last_offset", "messages", gaps.alias("gaps"),
        "first_time", "last_time",
    )


def late_messages(messages: DataFrame, block: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """Messages stamped earlier than some message at a smaller offset of their partition.

    ``lag_us`` is that greatest earlier timestamp minus the message's own, in
    microseconds.  The running maximum is a parallel prefix scan: offsets are
    cut into blocks of ``block``, each block scans its own rows in one task,
    and the maximum of all earlier blocks comes from one row per block.  A
    partition holding most of the topic is therefore spread over many tasks.
    """
    ts_us = F.unix_micros(F.col("timestamp"))
    rows = messages.select(*POSITION, "timestamp", ts_us.alias("_us"), F.floor(F.col("offset") / block).alias("_blk"))
    per_block = rows.groupBy("topic", "partition", "_blk").agg(F.max("_us").alias("_blk_max"))
    earlier = Window.partitionBy("topic", "partition").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("topic", "partition", "_blk", F.max("_blk_max").over(earlier).alias("_carry"))
    inside = Window.partitionBy("topic", "partition", "_blk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = rows.withColumn("_in", F.max("_us").over(inside)).join(carried, ["topic", "partition", "_blk"])
    prior = F.greatest(F.col("_in"), F.col("_carry"))
    late = scanned.where(prior > F.col("_us"))
    return late.select(*POSITION, "timestamp", (prior - F.col("_us")).cast("long").alias("lag_us"))


def repeated_payloads(messages: DataFrame) -> DataFrame:
    """Values published two or more times: hash, copies, partitions, first and last time.

    Grouped by the SHA-256 of the value bytes, so a fixed-size key crosses the
    shuffle whatever the payload size; every aggregate combines map-side, so a
    payload repeated across a large share of the topic is reduced per task.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    hashed = messages.where(F.col("value").isNotNull()).withColumn("payload_sha256", F.sha2(F.col("value"), 256))
    grouped = hashed.groupBy("payload_sha256").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        first.alias("_first"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "payload_sha256",
        "copies",
        "partitions",
        "first_time",
        "last_time",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


def unknown_fields(messages: DataFrame) -> DataFrame:
    """Top-level field names beyond the eleven, with message counts and time span."""
    known = F.array(*[F.lit(n) for n in POST_FIELDS])
    payloads = messages.select("timestamp", decode_utf8(F.col("value")).alias("payload"))
    objects = payloads.where(is_json_object(F.col("payload")))
    extra = F.array_except(F.array_distinct(F.json_object_keys(F.col("payload"))), known)
    named = objects.select("timestamp", F.explode(extra).alias("field"))
    return named.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def good_messages(messages: DataFrame) -> DataFrame:
    """Messages holding one JSON object with typed integers and an index."""
    judged = quarantine(message_records(messages))
    return judged.where(F.col("reason").isNull())


def rebuild_serving(messages: DataFrame) -> DataFrame:
    """The latest cleaned record per index over the whole topic, with ``written_at``."""
    good = good_messages(messages)
    latest = latest_per_key(good, ["index"], MESSAGE_ORDER, [*POST_FIELDS, "timestamp"])
    cleaned = clean_posts(latest.withColumnRenamed("timestamp", "written_at"), keep=("written_at",))
    return cleaned.select(*CLEANED_COLUMNS, "written_at")


def clean_for_stream(messages: DataFrame) -> DataFrame:
    """The append-only table's columns: eight post columns and the message time.

    Drops three fields, renames index and keeps ``tag_list`` unsplit.
    """
    records = message_records(messages)
    return records.select(
        "category",
        F.col("index").alias("site_index"),
        "title",
        "description",
        "follower_count",
        "tag_list",
        "is_image_or_video",
        "image_src",
        F.col("timestamp").alias("time_stamp"),
    )


def dead_letters(records: DataFrame) -> DataFrame:
    """Message records that cannot be cleaned, with reason and payload text."""
    judged = quarantine(records)
    return judged.where(F.col("reason").isNotNull()).select(*POSITION, "timestamp", "reason", "payload")


# What the topic reports return, as DuckDB SQL over a ``topic_messages`` view.
READ_FROM_TIME_SQL = """
WITH resume AS (
  SELECT topic, partition, min("offset") AS first_offset FROM topic_messages
  WHERE "timestamp" >= TIMESTAMPTZ '2025-03-15 00:00:00+00' GROUP BY topic, partition)
SELECT m.key, m.value, m.topic, m.partition, m."offset", m."timestamp", m.timestampType
FROM topic_messages m JOIN resume r ON m.topic = r.topic AND m.partition = r.partition
WHERE m."offset" >= r.first_offset
"""

OFFSET_RANGES_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM topic_messages GROUP BY topic, partition
"""

LATE_MESSAGES_SQL = """
WITH scanned AS (
  SELECT topic, partition, "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM topic_messages)
SELECT topic, partition, "offset", "timestamp", epoch_us(prior) - epoch_us("timestamp") AS lag_us
FROM scanned WHERE prior > "timestamp"
"""

REPEATED_PAYLOADS_SQL = """
SELECT sha256(value) AS payload_sha256, count(*) AS copies, count(DISTINCT partition) AS partitions,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       (list(partition ORDER BY "timestamp", partition, "offset"))[1] AS first_partition,
       (list("offset" ORDER BY "timestamp", partition, "offset"))[1] AS first_offset
FROM topic_messages WHERE value IS NOT NULL
GROUP BY value HAVING count(*) > 1
"""
