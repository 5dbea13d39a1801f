"""Column expressions shared by the batch and stream jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so the expressions run inside the JVM and stay in the generated code
of the stage that uses them.
"""

from postflow.functions.json import (
    JSON_READ_OPTIONS,
    json_records,
    parse_post,
    post_is_corrupt,
    starts_object,
)
from postflow.functions.text import (
    decode_utf8,
    landing_id,
    media_type,
    split_tags,
    strip_braces,
    tags_to_set,
    utc_date,
)

__all__ = [
    "JSON_READ_OPTIONS",
    "json_records",
    "parse_post",
    "post_is_corrupt",
    "starts_object",
    "decode_utf8",
    "landing_id",
    "media_type",
    "split_tags",
    "strip_braces",
    "tags_to_set",
    "utc_date",
]
