"""Schemas of the post record, the topic message and the tables built from them.

Each schema is declared once here and shared by batch and stream code.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a post, in the order the API and every copy of the record use.
POST_FIELDS = [
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
]

# Fields that hold integers; every other post field is text.
INTEGER_FIELDS = ("index", "downloaded")
TEXT_FIELDS = tuple(f for f in POST_FIELDS if f not in INTEGER_FIELDS)

# Fields the cleaning drops, and the renames it applies.
DROPPED_FIELDS = ("unique_id", "downloaded", "save_location")
KEY_RENAME = {"index": "site_index"}

RAW_POST = T.StructType(
    [
        T.StructField(name, T.IntegerType() if name in INTEGER_FIELDS else T.StringType(), True)
        for name in POST_FIELDS
    ]
)

# All eleven fields as text: used to see each value's JSON text before typing it.
POST_AS_TEXT = T.StructType([T.StructField(name, T.StringType(), True) for name in POST_FIELDS])

CORRUPT_COLUMN = "_corrupt_record"

RAW_POST_WITH_CORRUPT = T.StructType(
    RAW_POST.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

# Columns of a message-source read (as a Kafka source gives them).
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Columns of a message as written to a topic: keyless, value bytes, topic name.
OUTGOING_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
    ]
)

# The eight cleaned columns of the keyed serving table, in batch-output order.
CLEANED_COLUMNS = [
    "category",
    "site_index",
    "title",
    "description",
    "follower_count",
    "is_image_or_video",
    "image_src",
    "tags",
]

# The serving table's columns as stored, key first, with the write time.
SERVING_COLUMNS = [
    "site_index",
    "category",
    "title",
    "description",
    "follower_count",
    "is_image_or_video",
    "image_src",
    "tags",
    "written_at",
]

# Compared columns of a serving row, in report order.
SERVING_VALUE_COLUMNS = [
    "category",
    "title",
    "description",
    "follower_count",
    "is_image_or_video",
    "image_src",
    "tags",
]

# The append-only stream table, as the stream job writes it.
STREAM_COLUMNS = [
    "category",
    "site_index",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "time_stamp",
]

# The topic name posts are published under.
POST_TOPIC = "posts.raw"

# Columns of a landed file as the landing index records it.
LANDED_FILE = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("ingest_date", T.DateType(), True),
        T.StructField("content", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)
