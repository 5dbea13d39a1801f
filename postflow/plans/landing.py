"""Jobs over the landing archive: parse, quarantine, clean, dedup, merge, report.

The winner of a key among landed records is the one from the file with the
greatest ``landed_at``, then ``path``, then ``pos`` (the latest landed); the
earliest-landed record reverses that order.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.encode import encode_post_json
from postflow.functions.text import media_type, split_tags, strip_braces
from postflow.operators.cleaning import clean_posts
from postflow.operators.dedup import dedup_keep_null_keys
from postflow.operators.latest import earliest_per_key, latest_per_key
from postflow.operators.records import landed_records, quarantine, split_good_bad
from postflow.operators.selection import number_rows
from postflow.operators.upsert import upsert_by_key
from postflow.schemas import CLEANED_COLUMNS, POST_FIELDS, SERVING_COLUMNS
from postflow.sinks.buckets import BucketedTable
from postflow.sinks.commits import StaleWrite
from postflow.sinks.tables import AppliedLog, PartitionedVersions, VersionedTable, read_parquet_or_empty
from postflow.sinks.topic import TopicSink, publish
from postflow.sources.landing import select_landing_day, select_landing_prefix

LANDED_ORDER = ["landed_at", "path", "pos"]

QUARANTINE_COLUMNS = ["path", "pos", "ingest_date", "reason", "content"]


def parse_landed(files: DataFrame) -> DataFrame:
    """Every record of every landed file: ``path, pos``, the eleven fields, ``corrupt``."""
    return landed_records(files, keep=())


def quarantined_records(files: DataFrame) -> DataFrame:
    """Records that cannot be cleaned, with reason 'corrupt' or 'null_key' and the file text."""
    records = landed_records(files, keep=("ingest_date", "content"))
    return quarantine(records).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def good_records(files: DataFrame, keep: tuple[str, ...] = ("ingest_date", "landed_at")) -> DataFrame:
    """Records neither corrupt nor without an index."""
    good, _ = split_good_bad(landed_records(files, keep=keep))
    return good


def latest_cleaned(good: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """One cleaned row per index (per ``group``): the latest landed record, with ``written_at``."""
    latest = latest_per_key(good, [*group, "index"], LANDED_ORDER, [*POST_FIELDS, "landed_at"])
    cleaned = clean_posts(latest.withColumnRenamed("landed_at", "written_at"), keep=(*group, "written_at"))
    return cleaned.select(*group, *CLEANED_COLUMNS, "written_at")


def clean_landed(files: DataFrame) -> DataFrame:
    """The batch cleaning of a set of landed files into the latest row per ``site_index``.

    Columns: the eight cleaned columns and ``written_at`` (the winning file's ``landed_at``).
    """
    return latest_cleaned(good_records(files))


def clean_and_store(files: DataFrame, run_dir: str) -> DataFrame:
    """Clean ``files``: quarantine the bad records, upsert the rest into the keyed table.

    Both outputs are tables under ``run_dir`` (``quarantine`` and ``serving``);
    the records are parsed once and kept for the two writes.  Bad records of
    files cleaned earlier stay in the quarantine.  Returns the keyed
    table as written.
    """
    spark = files.sparkSession
    records = quarantine(landed_records(files, keep=("ingest_date", "landed_at", "content")))
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = records.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        VersionedTable(spark, f"{run_dir}/quarantine").write_beside(bad, files, "path")
        good = records.where(F.col("reason").isNull()).drop("reason", "corrupt", "content")
        serving = VersionedTable(spark, f"{run_dir}/serving")
        cleaned = latest_cleaned(good).select(*SERVING_COLUMNS)
        while True:
            version, current = serving.current_version() or 0, serving.read()
            try:
                return serving.write(cleaned if current is None else upsert(current, cleaned), after=version)
            except StaleWrite:  # merge into the version that another job wrote meanwhile
                continue
    finally:
        records.unpersist()


def clean_landed_day(files: DataFrame, day: str, run_dir: str) -> DataFrame:
    """Clean one landing day into the keyed table; a missing day gives no rows."""
    return clean_and_store(select_landing_day(files, day), run_dir)


def clean_landed_prefix(files: DataFrame, prefix: str, run_dir: str) -> DataFrame:
    """Clean every landing day whose date text starts with ``prefix``."""
    return clean_and_store(select_landing_prefix(files, prefix), run_dir)


def split_landed_tags(files: DataFrame, as_set: bool) -> DataFrame:
    """``path, pos, tags`` for every record, good or not; a set when ``as_set``."""
    records = parse_landed(files)
    tags = split_tags(F.col("tag_list"))
    if as_set:
        tags = F.array_sort(F.array_distinct(tags))
    return records.select("path", "pos", tags.alias("tags"))


def dedup_landed_by_unique_id(files: DataFrame) -> DataFrame:
    """One good record per unique_id, the earliest landed; NULL unique_ids all kept."""
    good = good_records(files, keep=("landed_at",))
    deduped = dedup_keep_null_keys(good, "unique_id", LANDED_ORDER)
    return deduped.select("path", "pos", *POST_FIELDS)


def dedup_landed_by_index(files: DataFrame) -> DataFrame:
    """One good record per index, the earliest landed."""
    good = good_records(files, keep=("landed_at",))
    earliest = earliest_per_key(good, ["index"], LANDED_ORDER, ["path", "pos", *POST_FIELDS])
    return earliest.select("index", "path", "pos", *[c for c in POST_FIELDS if c != "index"])


def upsert(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Per ``site_index``, the update row when there is one, else the current row.

    ``updates`` holds one row per key, as the cleaning gives them.  Current rows
    without an update are never shuffled (see ``operators.upsert``).
    """
    return upsert_by_key(current, updates, "site_index", SERVING_COLUMNS, unique=True)


def as_serving(cleaned: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows with the columns and types of the serving table, after the ``group`` columns."""
    return cleaned.withColumn("site_index", F.col("site_index").cast("long")).select(*group, *SERVING_COLUMNS)


def merge_day_into_serving(serving: DataFrame, files: DataFrame, day: str, run_dir: str) -> DataFrame:
    """The serving table after upserting one day's cleaned rows, as a new version."""
    day_rows = as_serving(clean_landed(select_landing_day(files, day)))
    merged = upsert(serving, day_rows)
    return VersionedTable(serving.sparkSession, f"{run_dir}/serving").write(merged)


def backfill_serving(serving: DataFrame, files: DataFrame, run_dir: str) -> DataFrame:
    """The serving table rebuilt from its contents plus every landed day, as a new version."""
    merged = upsert(serving, as_serving(clean_landed(files)))
    return VersionedTable(serving.sparkSession, f"{run_dir}/serving").write(merged)


def catch_up_days(serving: DataFrame, files: DataFrame, from_day: str, run_dir: str) -> DataFrame:
    """Apply every landing day from ``from_day`` on, in date order, to the serving table.

    The table and a log of applied days live under ``run_dir``; a restart
    resumes after the last applied day, so an applied day is never applied
    twice.  Applying days one by one in date order gives, per key, the winner
    of the latest day that has the key, so the pending days are applied in
    one job ranked by ``(ingest_date, landed_at, path, pos)``.
    """
    spark = serving.sparkSession
    table = VersionedTable(spark, f"{run_dir}/serving")
    log = AppliedLog(spark, f"{run_dir}/applied_days")
    last = log.last()
    version, current = table.current_version() or 0, table.read()
    if current is None:
        current = serving.select(*SERVING_COLUMNS)
    pending = files.where(F.col("ingest_date") >= F.lit(from_day).cast("date"))
    if last is not None:
        pending = pending.where(F.col("ingest_date") > F.lit(last).cast("date"))
    # One row per calendar day: the list of pending days is small whatever the data size.
    days = sorted(r[0] for r in pending.select(F.date_format("ingest_date", "yyyy-MM-dd")).distinct().collect())
    if not days:
        return current
    latest = latest_per_key(
        good_records(pending), ["index"], ["ingest_date", *LANDED_ORDER], [*POST_FIELDS, "landed_at"]
    ).withColumnRenamed("landed_at", "written_at")
    rows = as_serving(clean_posts(latest, keep=("written_at",)).select(*CLEANED_COLUMNS, "written_at"))
    result = table.write(upsert(current, rows), after=version)
    log.record(days)
    return result


def merge_days_into_buckets(table: BucketedTable, files: DataFrame, run_dir: str) -> None:
    """Merge each landed day into the serving table, in date order, as a version labelled with the day.

    Days that the table's history names are left out, so a restart goes on where it stopped.
    The files are parsed once; each merge then reads its own day's rows.
    """
    spark = files.sparkSession
    merged = table.history().select(F.col("label").cast("date").alias("ingest_date"))
    pending = files.where("ingest_date is not null").join(F.broadcast(merged), "ingest_date", "left_anti")
    days = sorted(r[0] for r in pending.select("ingest_date").distinct().collect())
    rows = as_serving(latest_cleaned(good_records(pending), group=("ingest_date",)), group=("ingest_date",))
    rows.hint("rebalance", "ingest_date").write.partitionBy("ingest_date").parquet(f"{run_dir}/days")
    stored = read_parquet_or_empty(spark, f"{run_dir}/days", rows.schema)
    for day in days:
        table.merge(select_landing_day(stored, day.isoformat()).drop("ingest_date"), label=day.isoformat())


def write_daily_tables(files: DataFrame, root: str, base: str = "posts") -> DataFrame:
    """One keyed table per landing day, ``<base>_YYYY_MM_DD``, kept under ``root``.

    Each day's rows are that day's latest cleaned row per ``site_index``.  A
    day's table is created when absent and upserted otherwise, as a new
    version of that table only; tables of other days keep their version.
    Returns every day table under ``root`` with its ``ingest_date``.
    """
    spark = files.sparkSession
    day_rows = latest_cleaned(good_records(files), group=("ingest_date",))
    table_name = F.concat(F.lit(f"{base}_"), F.date_format("ingest_date", "yyyy_MM_dd"))
    new = day_rows.withColumn("table", table_name).drop("written_at")
    store = PartitionedVersions(spark, root)
    schema = T.StructType(new.schema.fields)
    # One name per landing day: a short list whatever the data size, read without the file texts.
    days = files.where("ingest_date is not null").select(table_name.alias("table")).distinct()
    tables = sorted(r[0] for r in days.collect())
    if tables:
        existing = store.read(schema).where(F.col("table").isin(tables))
        both = existing.withColumn("_update", F.lit(0)).unionByName(new.withColumn("_update", F.lit(1)))
        merged = latest_per_key(both, ["table", "site_index"], ["_update"], new.columns)
        store.write(merged.select(*new.columns).hint("rebalance", "table"), tables)  # a few files per day
    return store.read(schema).select("ingest_date", *CLEANED_COLUMNS)


def _count_where(cond: F.Column) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def landed_quality_by_day(files: DataFrame) -> DataFrame:
    """Per landing day: files, bytes, empty files and good, corrupt and keyless records.

    One pass: files without records are kept by an outer explode, each file is
    counted on its first row, and one aggregation on the day combines map-side.
    """
    records = landed_records(
        files, keep=("ingest_date", "size_bytes", "content"), outer=True
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    has = F.col("pos").isNotNull()
    return records.groupBy("ingest_date").agg(
        _count_where(first).alias("files"),
        F.sum(F.when(first, F.col("size_bytes")).otherwise(0)).cast("long").alias("bytes"),
        _count_where(first & (F.col("content") == "")).alias("empty_files"),
        _count_where(has).alias("records"),
        _count_where(has & ~F.col("corrupt") & F.col("index").isNotNull()).alias("good"),
        _count_where(has & F.col("corrupt")).alias("corrupt"),
        _count_where(has & ~F.col("corrupt") & F.col("index").isNull()).alias("null_key"),
    )


def relanded_files_report(files: DataFrame) -> DataFrame:
    """Contents landed in two or more files: first path, copies, landing span, days.

    Files are grouped by the SHA-256 of their text, so only a 64-character key
    and a few small columns cross the shuffle, whatever the file size.
    """
    keyed = files.where(F.col("content") != "").withColumn("_h", F.sha2(F.col("content"), 256))
    grouped = keyed.groupBy("_h").agg(
        F.min_by("path", F.struct("landed_at", "path")).alias("first_path"),
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.array_sort(F.collect_set("ingest_date")).alias("days"),
    )
    return grouped.where(F.col("copies") > 1).drop("_h")


def planned_cleaning(files: DataFrame, day: str, num_slices: int | None = None) -> DataFrame:
    """The five planned steps on one day's good records, ranked by category then media.

    Dedup by unique_id (earliest landed, NULLs kept), strip braces from title
    and description, split tags in order, class media, drop three fields,
    rename index, and number the order from 1.  The numbering runs per
    range of the order, in parallel, never as one window over every row.
    """
    good = good_records(select_landing_day(files, day), keep=("landed_at",))
    deduped = dedup_keep_null_keys(good, "unique_id", LANDED_ORDER)
    shaped = deduped.select(
        "path",
        "pos",
        "category",
        F.col("index").alias("site_index"),
        strip_braces(F.col("title")).alias("title"),
        strip_braces(F.col("description")).alias("description"),
        "follower_count",
        "is_image_or_video",
        media_type(F.col("is_image_or_video")).alias("media_type"),
        "image_src",
        split_tags(F.col("tag_list")).alias("tags"),
    )
    order = [
        F.col("category").asc_nulls_last(),
        F.col("media_type").asc_nulls_last(),
        F.col("site_index").asc_nulls_last(),
        F.col("path").asc_nulls_last(),
        F.col("pos").asc_nulls_last(),
    ]
    ranked = number_rows(shaped, order, num_slices).withColumn("rank", (F.col("ordinal") + 1).cast("int"))
    return ranked.select(
        "path", "pos", "rank", "category", "site_index", "title", "description",
        "follower_count", "is_image_or_video", "media_type", "image_src", "tags",
    )


def compact_landing_day(files: DataFrame, day: str, table_root: str) -> DataFrame:
    """Rewrite one day's one-record files as a few large files, as a new table version.

    Each row keeps its original ``path``; the ``rebalance`` hint lets adaptive
    execution cut the day into partitions of the advisory size.  The new
    version is published only when complete, and a rerun writes the same rows.
    """
    rows = select_landing_day(files, day).select("path", "ingest_date", "landed_at", "content")
    compacted = rows.hint("rebalance").sortWithinPartitions("path")
    return VersionedTable(files.sparkSession, table_root).write(compacted)


def replay_landing_to_topic(files: DataFrame, sink: TopicSink) -> None:
    """Republish every good landed record, repeats included, as one keyless message.

    The record's landing ``path`` and ``pos`` travel as message headers.
    """
    good = good_records(files, keep=())
    messages = good.select(
        F.lit(None).cast("binary").alias("key"),
        encode_post_json().cast("binary").alias("value"),
        F.array(
            F.struct(F.lit("landing_path").alias("key"), F.col("path").cast("binary").alias("value")),
            F.struct(F.lit("landing_pos").alias("key"), F.col("pos").cast("string").cast("binary").alias("value")),
        ).alias("headers"),
    )
    publish(messages, sink)


__all__ = [
    "PartitionedVersions",
    "AppliedLog",
    "LANDED_ORDER",
    "parse_landed",
    "quarantined_records",
    "good_records",
    "clean_landed",
    "clean_landed_day",
    "clean_landed_prefix",
    "split_landed_tags",
    "dedup_landed_by_unique_id",
    "dedup_landed_by_index",
    "upsert",
    "merge_day_into_serving",
    "backfill_serving",
    "catch_up_days",
    "write_daily_tables",
    "landed_quality_by_day",
    "relanded_files_report",
    "planned_cleaning",
    "compact_landing_day",
    "replay_landing_to_topic",
]
