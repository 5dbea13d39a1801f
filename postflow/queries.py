"""Every job of the library bound to stored tables, as ``fn(spark, tables_dir)``.

``tables_dir`` holds the tables as ``<name>.parquet``: ``posts`` (the source
table), ``post_requests`` (the API's request log), ``topic_messages`` (the post
topic as a message-source read gives it), ``landed_files`` (the landing
archive's index, one row per landed file), ``serving_posts`` (the keyed
serving table) and ``stream_posts`` (the append-only stream table).

Jobs that write do so under a fresh run folder in the session's shared work
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
Keyword arguments are the job parameters; their defaults are the values the
daily runs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.operators.dedup import distinct_rows
from postflow.operators.selection import page, sample_fraction, sample_with_replacement
from postflow.plans import changes, erasure, landing, posts, reach, search, serving, topic
from postflow.plans.history import version_history
from postflow.plans.pages import PagedTable
from postflow.plans import stream_table as layers
from postflow.plans.trace import trace_posts
from postflow.schemas import CLEANED_COLUMNS, POST_FIELDS, POST_TOPIC, RAW_POST, STREAM_COLUMNS
from postflow.sinks.buckets import BucketedTable
from postflow.sinks.landing import LANDED_JSON_OPTIONS, read_landed_messages
from postflow.sinks.tables import VersionedTable, read_epochs, read_parquet_or_empty
from postflow.sources.tables import read_table, stream_path, stream_table, table_path
from postflow.sources.topic import TopicSource, read_topic, stream_topic
from postflow.streaming.counts import count_posts_by_hour, read_post_counts
from postflow.workspace import new_run_dir


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, TopicSource(path=table_path(tables_dir, "topic_messages")))


def _message_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_topic(spark, TopicSource(path=stream_path(tables_dir, "topic_messages")))


# ---------------------------------------------------------------- landing archive


def parse_landed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record under the fixed schema, permissively, with ``corrupt``."""
    return landing.parse_landed(_files(spark, tables_dir))


def quarantine_landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean all landed files and return the quarantine table: records that cannot be cleaned."""
    run_dir = new_run_dir(spark, "quarantine_landed_records")
    landing.clean_and_store(_files(spark, tables_dir), run_dir)
    return VersionedTable(spark, f"{run_dir}/quarantine").read()


def split_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed record's tags split at commas, in order, untrimmed."""
    return landing.split_landed_tags(_files(spark, tables_dir), as_set=False)


def tags_to_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed record's tags as a code-point-sorted set."""
    return landing.split_landed_tags(_files(spark, tables_dir), as_set=True)


def dedup_landed_by_unique_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One good landed record per unique_id, the earliest landed."""
    return landing.dedup_landed_by_unique_id(_files(spark, tables_dir))


def dedup_landed_by_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One good landed record per index, the earliest landed."""
    return landing.dedup_landed_by_index(_files(spark, tables_dir))


def clean_landed_day(spark: SparkSession, tables_dir: str, day: str = "2025-03-14") -> DataFrame:
    """One day's landed files cleaned into the keyed table (latest row per key)."""
    run_dir = new_run_dir(spark, "clean_landed_day")
    out = landing.clean_landed_day(_files(spark, tables_dir), day, run_dir)
    return out.select(*CLEANED_COLUMNS)


def clean_landed_prefix(spark: SparkSession, tables_dir: str, prefix: str = "2025-03-1") -> DataFrame:
    """Every landing day whose date text starts with ``prefix``, cleaned into the keyed table."""
    run_dir = new_run_dir(spark, "clean_landed_prefix")
    out = landing.clean_landed_prefix(_files(spark, tables_dir), prefix, run_dir)
    return out.select(*CLEANED_COLUMNS)


def write_daily_tables(spark: SparkSession, tables_dir: str, base: str = "posts") -> DataFrame:
    """One keyed table per landing day, ``<base>_YYYY_MM_DD``, read back with the day."""
    run_dir = new_run_dir(spark, "write_daily_tables")
    return landing.write_daily_tables(_files(spark, tables_dir), f"{run_dir}/daily", base)


def merge_day_into_serving(spark: SparkSession, tables_dir: str, day: str = "2025-03-14") -> DataFrame:
    """The serving table after upserting one landed day, as a new version."""
    run_dir = new_run_dir(spark, "merge_day_into_serving")
    current = read_table(spark, tables_dir, "serving_posts")
    return landing.merge_day_into_serving(current, _files(spark, tables_dir), day, run_dir)


def backfill_serving_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table rebuilt from its contents plus every landed day."""
    run_dir = new_run_dir(spark, "backfill_serving_all_days")
    current = read_table(spark, tables_dir, "serving_posts")
    return landing.backfill_serving(current, _files(spark, tables_dir), run_dir)


def catch_up_missed_days(spark: SparkSession, tables_dir: str, from_day: str = "2025-03-20") -> DataFrame:
    """The serving table after applying every landed day from ``from_day`` on."""
    run_dir = new_run_dir(spark, "catch_up_missed_days")
    current = read_table(spark, tables_dir, "serving_posts")
    return landing.catch_up_days(current, _files(spark, tables_dir), from_day, run_dir)


def landed_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and record counts per landing day."""
    return landing.landed_quality_by_day(_files(spark, tables_dir))


def relanded_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File contents landed more than once."""
    return landing.relanded_files_report(_files(spark, tables_dir))


def planned_landed_cleaning(spark: SparkSession, tables_dir: str, day: str = "2025-03-14") -> DataFrame:
    """The five planned cleaning steps on one day, ranked by category and media class."""
    return landing.planned_cleaning(_files(spark, tables_dir), day)


def compact_landing_day(spark: SparkSession, tables_dir: str, day: str = "2025-03-14") -> DataFrame:
    """One day's landed files rewritten as a few large files, read back."""
    run_dir = new_run_dir(spark, "compact_landing_day")
    return landing.compact_landing_day(_files(spark, tables_dir), day, f"{run_dir}/landing_{day}")


def _cleaned_schema() -> T.StructType:
    types = {"site_index": T.IntegerType(), "tags": T.ArrayType(T.StringType())}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in CLEANED_COLUMNS])


def _serving_buckets(spark: SparkSession, tables_dir: str, root: str) -> BucketedTable:
    """The serving table as a new table in buckets of keys."""
    table = BucketedTable(spark, root, key="site_index", buckets=32)
    table.create(read_table(spark, tables_dir, "serving_posts"))
    return table


def merge_into_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each landed day into the serving table, rewriting only the buckets it touches; the history of the merges."""
    run_dir = new_run_dir(spark, "merge_into_buckets")
    table = _serving_buckets(spark, tables_dir, f"{run_dir}/serving")
    landing.merge_days_into_buckets(table, _files(spark, tables_dir), run_dir)
    day = F.col("label").cast("date").alias("ingest_date")
    return table.history().select("version", day, "inserted", "replaced", "rows", "buckets_written")


def push_serving_changes(
    spark: SparkSession, tables_dir: str, connector: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Send the posts that all landed days add or change to a keyed table; the rows sent.

    ``connector`` and ``options`` name the table as Spark's writers do.  Without them it is
    a table in buckets, made from the serving table.
    """
    run_dir = new_run_dir(spark, "push_serving_changes")
    found = changes.serving_changes(read_table(spark, tables_dir, "serving_posts"), _files(spark, tables_dir))
    found.write.parquet(f"{run_dir}/sent")
    sent = spark.read.parquet(f"{run_dir}/sent")
    if connector is None:
        _serving_buckets(spark, tables_dir, f"{run_dir}/external").merge(sent.drop("op"))
    else:
        changes.send_rows(sent.drop("op"), connector, options or {})
    return sent


# ---------------------------------------------------------------- request log


# ---------------------------------------------------------------- source table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "posts")


def read_source_table(spark: SparkSession, tables_dir: str, num_ranges: int | None = None) -> DataFrame:
    """The whole source table under the raw schema, split by ranges of index."""
    return posts.read_by_index_ranges(_posts(spark, tables_dir), num_ranges)


def page_source_rows(spark: SparkSession, tables_dir: str, offset: int = 20, n: int = 10) -> DataFrame:
    """One page of the source table in index order."""
    return page(_posts(spark, tables_dir).select(*POST_FIELDS), offset, n, ["index"])


def sample_source_with_replacement(
    spark: SparkSession, tables_dir: str, seed: int = 100, draws: int = 1000
) -> DataFrame:
    """Seeded uniform draws of source rows with repeats."""
    return sample_with_replacement(_posts(spark, tables_dir).select(*POST_FIELDS), seed, draws, "index")


def sample_source_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A Poisson sample of about ``fraction`` of the source rows, repeats allowed."""
    return sample_fraction(_posts(spark, tables_dir).select(*POST_FIELDS), fraction, seed)


def dedup_posts_by_unique_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One source row per unique_id, the smallest index."""
    return posts.dedup_by_unique_id(_posts(spark, tables_dir))


def duplicate_unique_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """unique_ids on more than one source row, and what differs between the rows."""
    return posts.duplicate_unique_ids(_posts(spark, tables_dir))


def strip_braces_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and descriptions without curly-bracketed fragments."""
    return posts.strip_braces_text(_posts(spark, tables_dir))


def classify_media_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source post classed as video or image."""
    return posts.classify_media(_posts(spark, tables_dir))


def encode_source_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source row as the ASCII-only JSON the API publishes."""
    return posts.encode_rows(_posts(spark, tables_dir))


def load_source_to_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table loaded straight from the source table, written and read back."""
    run_dir = new_run_dir(spark, "load_source_to_serving")
    return VersionedTable(spark, f"{run_dir}/serving").write(posts.load_to_serving(_posts(spark, tables_dir)))


def source_serving_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys missing, orphaned or changed between the source and the serving table."""
    return posts.diff_source_serving(_posts(spark, tables_dir), read_table(spark, tables_dir, "serving_posts"))


# ---------------------------------------------------------------- topic


def decode_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's value as UTF-8 text, bad bytes replaced."""
    return topic.decode_messages(_messages(spark, tables_dir))


def flatten_messages_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's eleven fields beside its position and time."""
    return topic.flatten_with_time(_messages(spark, tables_dir))


def validate_topic_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message payload judged by the API's validation rules."""
    return topic.validate_payloads(_messages(spark, tables_dir))


def read_topic_from_time(spark: SparkSession, tables_dir: str, start: str = "2025-03-15T00:00:00Z") -> DataFrame:
    """Per partition, the messages from the first one stamped at or after ``start``."""
    return topic.read_from_time(_messages(spark, tables_dir), start)


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets, counts, gaps and time span per topic partition."""
    return topic.offset_ranges(_messages(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped earlier than an earlier offset of their partition."""
    return topic.late_messages(_messages(spark, tables_dir))


def repeated_payloads_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads published more than once."""
    return topic.repeated_payloads(_messages(spark, tables_dir))


def unknown_fields_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field names beyond the eleven that payloads carry."""
    return topic.unknown_fields(_messages(spark, tables_dir))


def rebuild_serving_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table rebuilt from the whole topic."""
    return topic.rebuild_serving(_messages(spark, tables_dir))


def _stream_schema() -> T.StructType:
    types = {"site_index": T.IntegerType(), "time_stamp": T.TimestampType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in STREAM_COLUMNS])


def post_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every post in the topic, with the time it was valid."""
    return version_history(_messages(spark, tables_dir))


def tag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many posts carried each tag in the last 1, 7 and 28 days, estimated from daily summaries."""
    run_dir = new_run_dir(spark, "tag_reach")
    reach.add_summaries(_messages(spark, tables_dir), f"{run_dir}/summaries", 0)
    return reach.tag_reach(reach.read_summaries(spark, f"{run_dir}/summaries"))


# ---------------------------------------------------------------- serving and stream tables


def _serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "serving_posts")


def _stream_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stream_posts")


def read_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the keyed serving table."""
    return serving.read_all(_serving(spark, tables_dir))


def preview_serving(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` serving rows in key order, all cleaned columns."""
    return serving.preview_rows(_serving(spark, tables_dir), n)


def preview_serving_narrow(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` serving rows in key order, key, category and title."""
    return serving.preview_rows(_serving(spark, tables_dir), n, narrow=True)


def select_serving_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole serving table projected to key, category and title."""
    return serving.select_narrow(_serving(spark, tables_dir))


def page_serving_rows(spark: SparkSession, tables_dir: str, offset: int = 20, n: int = 10) -> DataFrame:
    """One page of the serving table in key order."""
    return serving.page_rows(_serving(spark, tables_dir), offset, n)


def page_serving_deep(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The serving table stored by key with an index of its pages; the index."""
    run_dir = new_run_dir(spark, "page_serving_deep")
    return PagedTable(spark, run_dir, "site_index", n).store(_serving(spark, tables_dir))


def search_posts(spark: SparkSession, tables_dir: str, searches: DataFrame | None = None, n: int = 10) -> DataFrame:
    """The best posts for each text in the column ``search``; without ``searches``, for every tag of the table."""
    run_dir = new_run_dir(spark, "search_posts")
    index = search.index_posts(_serving(spark, tables_dir), VersionedTable(spark, f"{run_dir}/words"))
    if searches is None:
        searches = _serving(spark, tables_dir).select(F.explode("tags").alias("search")).distinct()
    return search.search_posts(index, searches, n)


def sort_by_category(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` serving rows by category, ranked."""
    return serving.sort_by_category(_serving(spark, tables_dir), n)


def sort_by_media_type(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` serving rows by media class, ranked."""
    return serving.sort_by_media_type(_serving(spark, tables_dir), n)


def dedup_stream_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream table without whole-row repeats, written as a new version."""
    run_dir = new_run_dir(spark, "dedup_stream_table")
    deduped = distinct_rows(_stream_posts(spark, tables_dir).select(*STREAM_COLUMNS))
    return VersionedTable(spark, f"{run_dir}/stream_posts").write(deduped)


def latest_per_key_stream_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stream row per key."""
    return layers.latest_stream_rows(_stream_posts(spark, tables_dir))


def reconcile_batch_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the batch and stream layers disagree."""
    return layers.reconcile(_serving(spark, tables_dir), _stream_posts(spark, tables_dir))


def combined_serving_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the newer of the batch row and the latest stream row."""
    return layers.combined_view(_serving(spark, tables_dir), _stream_posts(spark, tables_dir))


def stream_table_repeats_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row repeats and keyless rows of the stream table per day."""
    return layers.repeats_by_day(_stream_posts(spark, tables_dir))


def _writes_and_commits(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "stream_writes"), read_table(spark, tables_dir, "stream_commits")


def compact_stream_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The committed micro-batches of the stream table, rewritten as a few large files."""
    return layers.compact_stream_table(*_writes_and_commits(spark, tables_dir), new_run_dir(spark, "compact_stream_table"))


def serving_table_with_pending_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed serving table merged with the changes committed since its last version."""
    return layers.serving_with_pending(_serving(spark, tables_dir), *_writes_and_commits(spark, tables_dir))


def erase_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landing archive, the serving table and the stream table without the posts to erase; what was taken out."""
    run_dir = new_run_dir(spark, "erase_posts")
    keys = erasure.erased_keys(read_table(spark, tables_dir, "erasure_requests"))
    found = erasure.erase_records(_files(spark, tables_dir), keys, VersionedTable(spark, f"{run_dir}/landed_files")).withColumnRenamed("path", "place")
    for place, rows in {"serving_posts": _serving(spark, tables_dir), "stream_posts": _stream_posts(spark, tables_dir)}.items():
        removed = erasure.erase_rows(rows, keys, VersionedTable(spark, f"{run_dir}/{place}"))
        found = found.unionByName(removed.withColumn("place", F.lit(place)))
    return found.select("place", "site_index", "removed")


def related_tags(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each tag, the tags that most often share a post with it."""
    return serving.related_tags(_serving(spark, tables_dir), n)


def trace_posts_across_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each layer, from the source to the stream table, holds each post."""
    return trace_posts(
        _posts(spark, tables_dir), read_table(spark, tables_dir, "post_requests"), _messages(spark, tables_dir),
        _files(spark, tables_dir), _serving(spark, tables_dir), _stream_posts(spark, tables_dir),
    )
