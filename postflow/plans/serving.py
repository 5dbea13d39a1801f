"""Read queries over the keyed serving table: previews, pages, projections, sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.text import media_type
from postflow.operators.selection import page, preview, ranked_top
from postflow.schemas import SERVING_COLUMNS

SHOWN_COLUMNS = [c for c in SERVING_COLUMNS if c != "written_at"]
NARROW_COLUMNS = ["site_index", "category", "title"]


def read_all(serving: DataFrame) -> DataFrame:
    """Every row and column of the serving table, as stored."""
    return serving.select(*SERVING_COLUMNS)


def preview_rows(serving: DataFrame, n: int = 10, narrow: bool = False) -> DataFrame:
    """The ``n`` rows with the smallest key: the cleaned columns, or the narrow three."""
    cols = NARROW_COLUMNS if narrow else SHOWN_COLUMNS
    return preview(serving.select(*cols), n, order_by=["site_index"])


def select_narrow(serving: DataFrame) -> DataFrame:
    """Every row with ``site_index, category, title`` only; the scan reads those columns."""
    return serving.select(*NARROW_COLUMNS)


def page_rows(serving: DataFrame, offset: int, n: int) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + n`` in key order."""
    return page(serving.select(*SHOWN_COLUMNS), offset, n, order_by=["site_index"])


def sort_by_category(serving: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows by category (code point, NULLs last), then key, ranked from 1."""
    rows = serving.select("site_index", "category", "title")
    top = ranked_top(rows, n, ["category", "site_index"])
    return top.select("rank", "site_index", "category", "title")


def sort_by_media_type(serving: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows by media class ('image' before 'video', NULLs last), then key."""
    rows = serving.select("site_index", "is_image_or_video", media_type(F.col("is_image_or_video")).alias("media_type"))
    top = ranked_top(rows, n, ["media_type", "site_index"])
    return top.select("rank", "site_index", "is_image_or_video", "media_type")


# What the serving read queries return, as DuckDB SQL over a ``serving_posts`` view.
READ_SERVING_TABLE_SQL = """
SELECT site_index, category, title, description, follower_count, is_image_or_video, image_src, tags, written_at
FROM serving_posts
"""

PREVIEW_SERVING_SQL = """
SELECT site_index, category, title, description, follower_count, is_image_or_video, image_src, tags
FROM serving_posts ORDER BY site_index LIMIT 10
"""

PREVIEW_SERVING_NARROW_SQL = """
SELECT site_index, category, title FROM serving_posts ORDER BY site_index LIMIT 10
"""

SELECT_SERVING_NARROW_SQL = """
SELECT site_index, category, title FROM serving_posts
"""

PAGE_SERVING_ROWS_SQL = """
SELECT site_index, category, title, description, follower_count, is_image_or_video, image_src, tags
FROM serving_posts ORDER BY site_index LIMIT 10 OFFSET 20
"""

SORT_BY_CATEGORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY category ASC NULLS LAST, site_index) AS INTEGER) AS rank,
       site_index, category, title
FROM serving_posts ORDER BY rank LIMIT 100
"""

SORT_BY_MEDIA_TYPE_SQL = """
WITH classed AS (
  SELECT site_index, is_image_or_video,
         CASE WHEN is_image_or_video IS NULL THEN NULL
              WHEN contains(is_image_or_video, 'video') THEN 'video' ELSE 'image' END AS media_type
  FROM serving_posts)
SELECT CAST(row_number() OVER (ORDER BY media_type ASC NULLS LAST, site_index) AS INTEGER) AS rank,
       site_index, is_image_or_video, media_type
FROM classed ORDER BY rank LIMIT 100
"""


def related_tags(serving: DataFrame, n: int = 10) -> DataFrame:
    """For each tag, the ``n`` tags that most often share a post with it, ranked from 1.

    ``posts`` counts the posts that hold both; ties go to the tag that comes first.
    Each pair is counted once, in one direction, and read in both afterwards.
    """
    tags = F.array_sort(F.array_distinct(F.filter("tags", lambda t: t != "")))
    firsts = serving.select(tags.alias("tags")).select("tags", F.posexplode("tags").alias("at", "a"))
    later = F.slice("tags", F.col("at") + 2, F.size("tags"))
    pairs = firsts.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("posts"))
    both = F.array(F.struct(F.col("a").alias("tag"), F.col("b").alias("related")), F.struct(F.col("b").alias("tag"), F.col("a").alias("related")))
    ranked = pairs.select("posts", F.inline(both)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("tag").orderBy(F.desc("posts"), "related"))
    )
    return ranked.where(F.col("rank") <= n).select("tag", "rank", "related", "posts")


RELATED_TAGS_SQL = """
WITH held AS (SELECT DISTINCT p.id, t.tag FROM (SELECT row_number() OVER () AS id, tags FROM serving_posts) p, unnest(p.tags) AS t(tag) WHERE t.tag <> ''),
counted AS (SELECT x.tag, y.tag AS related, count(*) AS posts FROM held x JOIN held y ON x.id = y.id AND x.tag <> y.tag GROUP BY ALL)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY posts DESC, related) AS rank, related, posts
FROM counted QUALIFY rank <= 10
"""
