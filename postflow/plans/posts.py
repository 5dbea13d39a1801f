"""Jobs over the source table of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.encode import encode_post_json
from postflow.functions.text import media_type, strip_braces
from postflow.operators.cleaning import clean_posts
from postflow.operators.compare import diff_keyed
from postflow.operators.dedup import dedup_keep_null_keys
from postflow.operators.selection import default_slices
from postflow.schemas import POST_FIELDS, SERVING_VALUE_COLUMNS
from postflow.sinks.topic import TopicSink, publish

# Columns compared between copies of a post that share a unique_id.
COPY_COLUMNS = [
    "category",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
]


def read_by_index_ranges(posts: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """The source rows in the raw schema's order, ``index`` as a 32-bit integer,
    split into ``num_ranges`` partitions by ranges of ``index`` (by default the
    session's shuffle partition count)."""
    typed = posts.select(*[F.col(c).cast("int").alias(c) if c == "index" else F.col(c) for c in POST_FIELDS])
    return typed.repartitionByRange(num_ranges or default_slices(posts), "index")


def dedup_by_unique_id(posts: DataFrame) -> DataFrame:
    """One row per non-null unique_id, the smallest index; NULL unique_ids all kept."""
    return dedup_keep_null_keys(posts.select(*POST_FIELDS), "unique_id", ["index"])


def duplicate_unique_ids(posts: DataFrame) -> DataFrame:
    """unique_ids on two or more rows: copies, first index, all indexes, differing columns.

    A column differs within a group unless all its values are equal, NULL
    equal to NULL: that is, when it mixes NULL and non-NULL or its minimum and
    maximum differ.  Every aggregate but the index list combines map-side.
    """
    aggs = [
        F.count(F.lit(1)).alias("copies"),
        F.min("index").alias("first_index"),
        F.array_sort(F.collect_list("index")).alias("indexes"),
    ]
    for c in COPY_COLUMNS:
        aggs += [
            F.count(c).alias(f"_n_{c}"),
            F.min(c).alias(f"_lo_{c}"),
            F.max(c).alias(f"_hi_{c}"),
        ]
    grouped = posts.where(F.col("unique_id").isNotNull()).groupBy("unique_id").agg(*aggs)
    differs = [
        F.when(
            ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("copies")))
            | (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")),
            F.lit(c),
        )
        for c in COPY_COLUMNS
    ]
    differing = F.filter(F.array(*differs), lambda x: x.isNotNull())
    return grouped.where(F.col("copies") > 1).select(
        "unique_id",
        "copies",
        F.col("first_index").cast("long").alias("first_index"),
        F.col("indexes").cast("array<bigint>").alias("indexes"),
        differing.alias("differing"),
    )


def strip_braces_text(posts: DataFrame) -> DataFrame:
    """``index, title, description`` with every innermost ``{...}`` span removed."""
    return posts.select(
        "index",
        strip_braces(F.col("title")).alias("title"),
        strip_braces(F.col("description")).alias("description"),
    )


def classify_media(posts: DataFrame) -> DataFrame:
    """``index, is_image_or_video, media_type`` ('video' or 'image', NULL for NULL)."""
    return posts.select("index", "is_image_or_video", media_type(F.col("is_image_or_video")).alias("media_type"))


def encode_rows(posts: DataFrame) -> DataFrame:
    """``index, json``: each row as the ASCII-only JSON object the API publishes."""
    return posts.select("index", encode_post_json().alias("json"))


def publish_rows(posts: DataFrame, sink: TopicSink) -> None:
    """Publish every source row as one keyless ASCII JSON message; returns when written."""
    publish(posts.select(encode_post_json().cast("binary").alias("value")), sink)


def load_to_serving(posts: DataFrame) -> DataFrame:
    """The source rows cleaned as the batch job cleans them, one row per source row."""
    cleaned = clean_posts(posts)
    return cleaned.select(
        F.col("site_index").cast("long").alias("site_index"),
        *[c for c in SERVING_VALUE_COLUMNS],
    )


def diff_source_serving(posts: DataFrame, serving: DataFrame) -> DataFrame:
    """Keys missing from the serving table, orphaned in it, or changed."""
    return diff_keyed(load_to_serving(posts), serving, "site_index", SERVING_VALUE_COLUMNS,
                      left_only="missing", right_only="orphan", changed="changed")


# What the source-table jobs return, as DuckDB SQL over a ``posts`` view.
READ_SOURCE_TABLE_SQL = """
SELECT category, CAST(index AS INTEGER) AS index, unique_id, title, description, follower_count,
       tag_list, is_image_or_video, image_src, downloaded, save_location
FROM posts
"""

PAGE_SOURCE_ROWS_SQL = """
SELECT category, index, unique_id, title, description, follower_count, tag_list, is_image_or_video,
       image_src, downloaded, save_location
FROM posts ORDER BY index LIMIT 10 OFFSET 20
"""

SAMPLE_WITH_REPLACEMENT_SQL = """
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY index) - 1 AS ordinal FROM posts),
     draws AS (
       SELECT CAST(d AS INTEGER) AS draw_id,
              CAST('0x' || substr(md5('100:' || CAST(d AS VARCHAR)), 1, 12) AS BIGINT) AS m
       FROM range(1000) t(d))
SELECT draw_id, category, index, unique_id, title, description, follower_count, tag_list,
       is_image_or_video, image_src, downloaded, save_location
FROM draws JOIN numbered ON numbered.ordinal = draws.m % (SELECT count(*) FROM posts)
"""

DEDUP_BY_UNIQUE_ID_SQL = """
SELECT category, index, unique_id, title, description, follower_count, tag_list, is_image_or_video,
       image_src, downloaded, save_location
FROM posts
QUALIFY unique_id IS NULL OR row_number() OVER (PARTITION BY unique_id ORDER BY index) = 1
"""

DUPLICATE_UNIQUE_IDS_SQL = """
SELECT unique_id, count(*) AS copies, min(index) AS first_index, list_sort(list(index)) AS indexes,
       list_filter([
         CASE WHEN count(DISTINCT category) > 1 OR (count(category) > 0 AND count(category) < count(*)) THEN 'category' END,
         CASE WHEN count(DISTINCT title) > 1 OR (count(title) > 0 AND count(title) < count(*)) THEN 'title' END,
         CASE WHEN count(DISTINCT description) > 1 OR (count(description) > 0 AND count(description) < count(*)) THEN 'description' END,
         CASE WHEN count(DISTINCT follower_count) > 1 OR (count(follower_count) > 0 AND count(follower_count) < count(*)) THEN 'follower_count' END,
         CASE WHEN count(DISTINCT tag_list) > 1 OR (count(tag_list) > 0 AND count(tag_list) < count(*)) THEN 'tag_list' END,
         CASE WHEN count(DISTINCT is_image_or_video) > 1 OR (count(is_image_or_video) > 0 AND count(is_image_or_video) < count(*)) THEN 'is_image_or_video' END,
         CASE WHEN count(DISTINCT image_src) > 1 OR (count(image_src) > 0 AND count(image_src) < count(*)) THEN 'image_src' END,
         CASE WHEN count(DISTINCT downloaded) > 1 OR (count(downloaded) > 0 AND count(downloaded) < count(*)) THEN 'downloaded' END,
         CASE WHEN count(DISTINCT save_location) > 1 OR (count(save_location) > 0 AND count(save_location) < count(*)) THEN 'save_location' END
       ], lambda x: x IS NOT NULL) AS differing
FROM posts WHERE unique_id IS NOT NULL
GROUP BY unique_id HAVING count(*) > 1
"""

STRIP_BRACES_SQL = r"""
SELECT index, regexp_replace(title, '\{[^{}]*\}', '', 'g') AS title,
       regexp_replace(description, '\{[^{}]*\}', '', 'g') AS description
FROM posts
"""

CLASSIFY_MEDIA_SQL = """
SELECT index, is_image_or_video,
       CASE WHEN is_image_or_video IS NULL THEN NULL
            WHEN contains(is_image_or_video, 'video') THEN 'video' ELSE 'image' END AS media_type
FROM posts
"""

LOAD_TO_SERVING_SQL = """
SELECT index AS site_index, category, title, description, follower_count, is_image_or_video, image_src,
       list_sort(list_distinct(string_split(tag_list, ','))) AS tags
FROM posts
"""

SOURCE_SERVING_DIFF_SQL = """
WITH src AS (""" + LOAD_TO_SERVING_SQL + """),
     j AS (SELECT coalesce(s.site_index, v.site_index) AS site_index,
                  s.site_index IS NOT NULL AS in_src, v.site_index IS NOT NULL AS in_srv,
                  list_filter([
                    CASE WHEN s.category IS DISTINCT FROM v.category THEN 'category' END,
                    CASE WHEN s.title IS DISTINCT FROM v.title THEN 'title' END,
                    CASE WHEN s.description IS DISTINCT FROM v.description THEN 'description' END,
                    CASE WHEN s.follower_count IS DISTINCT FROM v.follower_count THEN 'follower_count' END,
                    CASE WHEN s.is_image_or_video IS DISTINCT FROM v.is_image_or_video THEN 'is_image_or_video' END,
                    CASE WHEN s.image_src IS DISTINCT FROM v.image_src THEN 'image_src' END,
                    CASE WHEN s.tags IS DISTINCT FROM v.tags THEN 'tags' END], lambda x: x IS NOT NULL) AS diffs
           FROM src s FULL OUTER JOIN serving_posts v ON s.site_index = v.site_index)
SELECT site_index,
       CASE WHEN NOT in_srv THEN 'missing' WHEN NOT in_src THEN 'orphan' ELSE 'changed' END AS status,
       CASE WHEN in_src AND in_srv THEN diffs ELSE []::VARCHAR[] END AS changed
FROM j WHERE NOT in_src OR NOT in_srv OR len(diffs) > 0
"""
