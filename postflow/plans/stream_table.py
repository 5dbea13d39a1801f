"""Jobs over the append-only stream table and the two serving layers.

The latest stream row of a key is the one with the greatest ``time_stamp``;
ties go to the greatest title, then description, follower_count, tag_list,
category, is_image_or_video and image_src (code point order, NULL lowest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import split_tags, tags_to_set, utc_date
from postflow.operators.compare import diff_keyed
from postflow.operators.latest import latest_per_key
from postflow.schemas import SERVING_COLUMNS, SERVING_VALUE_COLUMNS, STREAM_COLUMNS
from postflow.sinks.tables import VersionedTable

STREAM_TIEBREAK = [
    "time_stamp",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "category",
    "is_image_or_video",
    "image_src",
]


def latest_stream_rows(stream: DataFrame) -> DataFrame:
    """One row per non-null ``site_index``: the latest by message time, ties broken by content."""
    keyed = stream.where(F.col("site_index").isNotNull()).select(*STREAM_COLUMNS)
    return latest_per_key(keyed, ["site_index"], STREAM_TIEBREAK, STREAM_COLUMNS).select(*STREAM_COLUMNS)


def stream_as_serving(stream: DataFrame) -> DataFrame:
    """Latest stream rows shaped as serving rows: tags a code-point-sorted set, ``time_stamp`` kept."""
    latest = latest_stream_rows(stream)
    return latest.select(
        "site_index",
        "category",
        "title",
        "description",
        "follower_count",
        "is_image_or_video",
        "image_src",
        tags_to_set(split_tags(F.col("tag_list"))).alias("tags"),
        "time_stamp",
    )


def reconcile(serving: DataFrame, stream: DataFrame) -> DataFrame:
    """Keys where the batch table and the latest stream rows disagree, and which columns."""
    return diff_keyed(
        serving, stream_as_serving(stream), "site_index", SERVING_VALUE_COLUMNS,
        left_only="batch_only", right_only="stream_only", changed="differ",
    )


def combined_view(serving: DataFrame, stream: DataFrame) -> DataFrame:
    """Per key, the newer of the batch row and the latest stream row (ties to the stream).

    One aggregation over the union of both layers ranked by ``(updated_at,
    from_stream)``: no join, and the map side keeps one row per key per task.
    """
    batch = serving.select(
        *[c for c in SERVING_COLUMNS if c != "written_at"],
        F.col("written_at").alias("updated_at"),
        F.lit("batch").alias("source"),
        F.lit(0).alias("_stream"),
    )
    live = stream_as_serving(stream).select(
        *[c for c in SERVING_COLUMNS if c != "written_at"],
        F.col("time_stamp").alias("updated_at"),
        F.lit("stream").alias("source"),
        F.lit(1).alias("_stream"),
    )
    cols = [c for c in SERVING_COLUMNS if c != "written_at"] + ["updated_at", "source"]
    both = batch.unionByName(live)
    return latest_per_key(both, ["site_index"], ["updated_at", "_stream"], cols).select(*cols)


def committed_rows(writes: DataFrame, commits: DataFrame) -> DataFrame:
    """The rows of ``writes`` whose ``epoch`` and ``attempt`` are committed, repeats included."""
    return writes.join(commits, ["epoch", "attempt"], "left_semi")


def serving_with_pending(serving: DataFrame, writes: DataFrame, commits: DataFrame) -> DataFrame:
    """The keyed table as it stands while a stream upserts into it.

    ``serving`` is the last compacted version; the newest committed change of a key
    replaces its row unless that row is newer.  Uncommitted attempts never show, so
    each micro-batch is seen whole or not at all.
    """
    view = combined_view(serving, committed_rows(writes, commits))
    return view.withColumnRenamed("updated_at", "written_at").select(*SERVING_COLUMNS)


def compact_stream_table(writes: DataFrame, commits: DataFrame, root: str) -> DataFrame:
    """Rewrite the committed micro-batches as a few large files, as a new version of the table under ``root``.

    The version also holds one marker row per epoch it covers, empty epochs included,
    so rows and covered epochs are published together.  A later run adds only epochs
    that were committed since, and writes nothing if there are none.
    """
    table = VersionedTable(writes.sparkSession, root)
    current, pending = table.read(), commits.select("epoch", "attempt")
    if current is not None:
        pending = pending.join(current.where("covers"), "epoch", "left_anti")
    if current is None or not pending.isEmpty():
        rows = committed_rows(writes, pending).select("epoch", *STREAM_COLUMNS, F.lit(False).alias("covers"))
        marks = pending.select("epoch", F.lit(True).alias("covers")).distinct()
        added = rows.unionByName(marks, allowMissingColumns=True)
        current = table.write((added if current is None else current.unionByName(added)).hint("rebalance"))
    return current.where("not covers").drop("covers")


def repeats_by_day(stream: DataFrame) -> DataFrame:
    """Per UTC day of message time: rows, distinct rows, repeats, keyless rows, keys.

    Distinct rows are counted by first collapsing whole-row repeats in one
    aggregation (map-side first), then summing per day.  Rows are keyed by the
    SHA-256 of their JSON text (NULLs written out, time in microseconds), so
    only a fixed-size key crosses the shuffle, not the rows' long texts.
    """
    exact = [F.unix_micros(F.col(c)).alias(c) if c == "time_stamp" else F.col(c) for c in STREAM_COLUMNS]
    row_text = F.to_json(F.struct(*exact), {"ignoreNullFields": "false"})
    days = stream.select(
        utc_date(F.col("time_stamp")).alias("day"), "site_index", F.sha2(row_text, 256).alias("_row")
    )
    per_row = days.groupBy("day", "site_index", "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_day = per_row.groupBy("day").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("site_index").isNull(), F.col("_copies")).otherwise(0)).cast("long").alias("null_key"),
        F.countDistinct("site_index").alias("keys"),
    )
    return per_day.select(
        "day", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated"), "null_key", "keys"
    )


# What the stream-table jobs return, as DuckDB SQL over ``stream_posts`` and ``serving_posts`` views.
DEDUP_STREAM_TABLE_SQL = """
SELECT DISTINCT category, site_index, title, description, follower_count, tag_list, is_image_or_video,
       image_src, time_stamp
FROM stream_posts
"""

LATEST_STREAM_ROWS_SQL = """
SELECT * FROM (""" + DEDUP_STREAM_TABLE_SQL + """) d
WHERE site_index IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY site_index
  ORDER BY time_stamp DESC, title DESC NULLS LAST, description DESC NULLS LAST, follower_count DESC NULLS LAST,
           tag_list DESC NULLS LAST, category DESC NULLS LAST, is_image_or_video DESC NULLS LAST,
           image_src DESC NULLS LAST) = 1
"""

_STREAM_AS_SERVING = """
SELECT site_index, category, title, description, follower_count, is_image_or_video, image_src,
       list_sort(list_distinct(string_split(tag_list, ','))) AS tags, time_stamp
FROM (""" + LATEST_STREAM_ROWS_SQL + """) l
"""

RECONCILE_SQL = """
WITH live AS (""" + _STREAM_AS_SERVING + """),
     j AS (SELECT coalesce(b.site_index, s.site_index) AS site_index,
                  b.site_index IS NOT NULL AS in_b, s.site_index IS NOT NULL AS in_s,
                  list_filter([
                    CASE WHEN b.category IS DISTINCT FROM s.category THEN 'category' END,
                    CASE WHEN b.title IS DISTINCT FROM s.title THEN 'title' END,
                    CASE WHEN b.description IS DISTINCT FROM s.description THEN 'description' END,
                    CASE WHEN b.follower_count IS DISTINCT FROM s.follower_count THEN 'follower_count' END,
                    CASE WHEN b.is_image_or_video IS DISTINCT FROM s.is_image_or_video THEN 'is_image_or_video' END,
                    CASE WHEN b.image_src IS DISTINCT FROM s.image_src THEN 'image_src' END,
                    CASE WHEN b.tags IS DISTINCT FROM s.tags THEN 'tags' END], lambda x: x IS NOT NULL) AS diffs
           FROM serving_posts b FULL OUTER JOIN live s ON b.site_index = s.site_index)
SELECT site_index,
       CASE WHEN NOT in_s THEN 'batch_only' WHEN NOT in_b THEN 'stream_only' ELSE 'differ' END AS status,
       CASE WHEN in_b AND in_s THEN diffs ELSE []::VARCHAR[] END AS changed
FROM j WHERE NOT in_b OR NOT in_s OR len(diffs) > 0
"""

COMBINED_VIEW_SQL = """
WITH live AS (""" + _STREAM_AS_SERVING + """),
     j AS (SELECT b.site_index AS b_key, s.site_index AS s_key,
                  (s.site_index IS NULL OR b.written_at > s.time_stamp) AS pick_batch,
                  b.category AS b_category, s.category AS s_category,
                  b.title AS b_title, s.title AS s_title,
                  b.description AS b_description, s.description AS s_description,
                  b.follower_count AS b_follower_count, s.follower_count AS s_follower_count,
                  b.is_image_or_video AS b_is_image_or_video, s.is_image_or_video AS s_is_image_or_video,
                  b.image_src AS b_image_src, s.image_src AS s_image_src,
                  b.tags AS b_tags, s.tags AS s_tags,
                  b.written_at, s.time_stamp
           FROM serving_posts b FULL OUTER JOIN live s ON b.site_index = s.site_index)
SELECT coalesce(b_key, s_key) AS site_index,
       CASE WHEN pick_batch THEN b_category ELSE s_category END AS category,
       CASE WHEN pick_batch THEN b_title ELSE s_title END AS title,
       CASE WHEN pick_batch THEN b_description ELSE s_description END AS description,
       CASE WHEN pick_batch THEN b_follower_count ELSE s_follower_count END AS follower_count,
       CASE WHEN pick_batch THEN b_is_image_or_video ELSE s_is_image_or_video END AS is_image_or_video,
       CASE WHEN pick_batch THEN b_image_src ELSE s_image_src END AS image_src,
       CASE WHEN pick_batch THEN b_tags ELSE s_tags END AS tags,
       CASE WHEN pick_batch THEN written_at ELSE time_stamp END AS updated_at,
       CASE WHEN pick_batch THEN 'batch' ELSE 'stream' END AS source
FROM j
"""

REPEATS_BY_DAY_SQL = """
WITH s AS (SELECT *, CAST(timezone('UTC', time_stamp) AS DATE) AS day FROM stream_posts),
     d AS (SELECT day, count(*) AS distinct_rows
           FROM (SELECT DISTINCT category, site_index, title, description, follower_count, tag_list,
                                 is_image_or_video, image_src, time_stamp, day FROM s) u GROUP BY day),
     a AS (SELECT day, count(*) AS rows, count(*) FILTER (WHERE site_index IS NULL) AS null_key,
                  count(DISTINCT site_index) AS keys FROM s GROUP BY day)
SELECT a.day, a.rows, d.distinct_rows, a.rows - d.distinct_rows AS repeated, a.null_key, a.keys
FROM a JOIN d USING (day)
"""

COMMITTED_ROWS_SQL = """
SELECT epoch, category, site_index, title, description, follower_count, tag_list, is_image_or_video, image_src, time_stamp
FROM stream_writes w
WHERE EXISTS (SELECT 1 FROM stream_commits c WHERE c.epoch = w.epoch AND c.attempt = w.attempt)
"""

SERVING_WITH_PENDING_SQL = f"""
WITH stream_posts AS (SELECT * EXCLUDE (epoch) FROM ({COMMITTED_ROWS_SQL}))
SELECT * EXCLUDE (source) FROM ({COMBINED_VIEW_SQL})
"""
