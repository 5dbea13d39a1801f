"""Batch jobs on small rows built by the tests, and plan properties on the stored tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from postflow import queries
from postflow.operators.selection import number_rows, page
from postflow.plans import landing
from postflow.schemas import LANDED_FILE
from postflow.sinks.tables import VersionedTable
from tests.compare import multiset, rows

T0 = dt.datetime(2025, 3, 14, 8, 0, tzinfo=dt.timezone.utc)


def _post(index, **over):
    body = {
        "category": "art", "index": index, "unique_id": f"u{index}", "title": f"t{index}", "description": "d",
        "follower_count": "1", "tag_list": "b,a,b", "is_image_or_video": "video", "image_src": "s",
        "downloaded": 0, "save_location": "/x",
    }
    body.update(over)
    return json.dumps(body)


def _files(spark, items):
    """Landed files from (path, day, content, minutes after T0)."""
    data = [
        (p, dt.date.fromisoformat(day), c, len(c.encode()), T0 + dt.timedelta(minutes=m))
        for p, day, c, m in items
    ]
    return spark.createDataFrame(data, LANDED_FILE)


def _run_dir():
    return tempfile.mkdtemp(prefix="run-")


def test_latest_landed_wins_and_replaces_whole_row(spark):
    # Landed files made up for the test, one of them deliberately not JSON.
    files = _files(spark, [
        ("a", "2025-03-14", _post(1, title="old"), 0),
        ("b", "2025-03-14", _post(1, title=None), 5),
        ("c", "2025-03-14", _post(2), 1),
        ("d", "2025-03-14", _post(None), 2),
        ("e", "2025-03-14", "not json", 3),
    ])
    run = _run_dir()
    out = {r.site_index: r for r in landing.clean_landed_day(files, "2025-03-14", run).collect()}
    assert set(out) == {1, 2}
    assert out[1].title is None
    assert out[1].tags == ["a", "b"]
    bad = VersionedTable(spark, f"{run}/quarantine").read().collect()
    assert sorted((r.path, r.reason) for r in bad) == [("d", "null_key"), ("e", "corrupt")]


def test_missing_day_gives_empty_result_with_schema(spark):
    files = _files(spark, [("a", "2025-03-14", _post(1), 0)])
    out = landing.clean_landed_day(files, "2025-01-01", _run_dir())
    assert out.count() == 0
    assert out.columns[:8] == ["site_index", "category", "title", "description", "follower_count",
                               "is_image_or_video", "image_src", "tags"]


def test_prefix_selects_folder_dates(spark):
    files = _files(spark, [
        ("a", "2025-03-09", _post(1), 0), ("b", "2025-03-10", _post(2), 0),
        ("c", "2025-03-19", _post(3), 0), ("d", "2025-03-20", _post(4), 0),
    ])
    out = landing.clean_landed_prefix(files, "2025-03-1", _run_dir())
    assert sorted(r.site_index for r in out.collect()) == [2, 3]
    month = landing.clean_landed_prefix(files, "2025-03", _run_dir())
    assert month.count() == 4


def test_upsert_twice_equals_once(spark, sf001):
    serving = spark.read.parquet(f"{sf001}/serving_posts.parquet")
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    once = landing.merge_day_into_serving(serving, files, "2025-03-14", _run_dir())
    twice = landing.merge_day_into_serving(once, files, "2025-03-14", _run_dir())
    assert multiset(rows(once)) == multiset(rows(twice))


def test_result_does_not_depend_on_partition_count(spark, sf001):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    one = landing.clean_landed(files.repartition(1))
    many = landing.clean_landed(files.repartition(13))
    assert multiset(rows(one)) == multiset(rows(many))


def test_catch_up_resumes_after_last_day(spark, sf001):
    serving = spark.read.parquet(f"{sf001}/serving_posts.parquet")
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    run = _run_dir()
    first = multiset(rows(landing.catch_up_days(serving, files, "2025-03-20", run)))
    assert landing.AppliedLog(spark, f"{run}/applied_days").last() == "2025-03-29"
    version = VersionedTable(spark, f"{run}/serving").current_version()
    again = multiset(rows(landing.catch_up_days(serving, files, "2025-03-20", run)))
    assert again == first
    assert VersionedTable(spark, f"{run}/serving").current_version() == version


def test_daily_tables_rerun_touches_only_its_day(spark):
    root = f"{_run_dir()}/daily"
    day1 = _files(spark, [("a", "2025-03-14", _post(1), 0), ("b", "2025-03-15", _post(2), 0)])
    first = multiset(rows(landing.write_daily_tables(day1, root)))
    rerun = multiset(rows(landing.write_daily_tables(day1.where("ingest_date = '2025-03-14'"), root)))
    assert rerun == first
    stored = landing.PartitionedVersions(spark, root).log.current()
    assert set(stored) == {"posts_2025_03_14", "posts_2025_03_15"}
    newer = _files(spark, [("c", "2025-03-14", _post(1, title="new"), 9)])
    after = {(r.ingest_date.isoformat(), r.site_index): r.title for r in landing.write_daily_tables(newer, root).collect()}
    assert after == {("2025-03-14", 1): "new", ("2025-03-15", 2): "t2"}


def test_compaction_rerun_changes_nothing(spark, sf001):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    root = f"{_run_dir()}/landing_day"
    first = multiset(rows(landing.compact_landing_day(files, "2025-03-14", root)))
    second = multiset(rows(landing.compact_landing_day(files, "2025-03-14", root)))
    assert first == second and sum(first.values()) == files.where("ingest_date = '2025-03-14'").count()
    assert VersionedTable(spark, root).current_version() == 2


def test_page_past_the_end_is_empty(spark, sf001):
    serving = spark.read.parquet(f"{sf001}/serving_posts.parquet")
    assert page(serving, 10_000, 10, ["site_index"]).count() == 0


def test_number_rows_matches_sorted_positions(spark):
    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("k"))
    got = {r.k: r.ordinal for r in number_rows(df, ["k"], 5).collect()}
    assert got == {k: k for k in range(997)}


# ---------------------------------------------------------------- plans


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_filter_reaches_the_scan(spark, sf001):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    plan = _plan(landing.clean_landed(landing.select_landing_day(files, "2025-03-14")))
    assert "PushedFilters: [IsNotNull(ingest_date), EqualTo(ingest_date," in plan


def test_narrow_projection_reads_three_columns(spark, sf001):
    plan = _plan(queries.select_serving_narrow(spark, sf001))
    assert "ReadSchema: struct<site_index:bigint,category:string,title:string>" in plan


def test_prefix_prunes_date_partitions(spark):
    root = f"{_run_dir()}/landing"
    df = spark.createDataFrame([("x", dt.date(2025, 3, d)) for d in (9, 10, 19, 20)], "content string, ingest_date date")
    df.write.partitionBy("ingest_date").parquet(root)
    pruned = landing.select_landing_prefix(spark.read.parquet(root), "2025-03-1")
    assert "PartitionFilters: [isnotnull(ingest_date" in _plan(pruned)
    assert pruned.count() == 2


BATCH = [
    "parse_landed_json", "clean_landed_prefix", "rebuild_serving_from_topic", "validate_topic_payloads",
    "late_message_report", "repeated_payloads_report", "duplicate_unique_id_report", "combined_serving_view",
    "reconcile_batch_stream", "source_serving_diff", "stream_table_repeats_by_day", "landed_quality_by_day",
]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_evaluation_in_plans(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_latest_per_key_combines_before_the_shuffle(spark, sf001):
    plan = _plan(queries.rebuild_serving_from_topic(spark, sf001))
    assert "partial_max_by" in plan


SPREAD = [
    "clean_landed_prefix", "rebuild_serving_from_topic", "combined_serving_view", "reconcile_batch_stream",
    "late_message_report", "landed_quality_by_day", "repeated_payloads_report", "duplicate_unique_id_report",
    "relanded_files_report", "dedup_landed_by_unique_id", "source_serving_diff", "stream_table_repeats_by_day",
]


@pytest.mark.parametrize("name", SPREAD)
def test_no_single_partition_exchange(spark, sf001, name):
    assert "SinglePartition" not in _plan(getattr(queries, name)(spark, sf001))


def test_scan_json_reads_permissively(spark):
    from postflow.sources.landing import scan_json

    root = _run_dir()
    # A file made up for the test: a good line, a mistyped index, a broken line.
    with open(f"{root}/a.json", "w") as fh:
        fh.write(_post(1) + "\n" + _post("7") + "\n" + "{broken\n")
    got = sorted(((r["index"], r.title, r._corrupt_record is not None) for r in scan_json(spark, root).collect()),
                 key=repr)
    assert got == sorted([(1, "t1", False), (None, "t7", True), (None, None, True)], key=repr)


def test_uncommitted_writes_are_never_read(spark):
    from postflow.sinks.tables import read_epochs, write_epoch

    root = f"{_run_dir()}/t"
    table = VersionedTable(spark, root)
    spark.range(3).write.parquet(f"{root}/version-000001-leftover")
    assert table.current_version() is None
    assert table.write(spark.range(5)).count() == 5
    assert table.current_version() == 1 and table.read().count() == 5
    epochs = f"{_run_dir()}/e"
    spark.range(4).write.parquet(f"{epochs}/epoch=0/attempt=leftover")
    write_epoch(spark.range(2), epochs, 0)
    write_epoch(spark.range(9), epochs, 0)
    assert read_epochs(spark, epochs, spark.range(0).schema).count() == 2


def test_real_landing_folder_feeds_the_same_cleaning(spark):
    from postflow.sources.landing import read_landing_folder

    root = _run_dir()
    # One-record files made up for the test, in per-day folders; one is truncated.
    for day, name, text in [
        ("2025-03-14", "a.json", _post(1, title="first")),
        ("2025-03-14", "b.json", '{"index": '),
        ("2025-03-15", "c.json", _post(2)),
    ]:
        os.makedirs(f"{root}/ingest_date={day}", exist_ok=True)
        with open(f"{root}/ingest_date={day}/{name}", "w") as fh:
            fh.write(text)
    files = read_landing_folder(spark, root)
    got = sorted((r.path.rsplit("/", 1)[-1], r.ingest_date.isoformat(), r.size_bytes) for r in files.collect())
    assert [g[:2] for g in got] == [("a.json", "2025-03-14"), ("b.json", "2025-03-14"), ("c.json", "2025-03-15")]
    assert got[1][2] == len('{"index": ')
    cleaned = landing.clean_landed_day(files, "2025-03-14", _run_dir()).collect()
    assert [(r.site_index, r.title) for r in cleaned] == [(1, "first")]


def test_day_merge_does_not_shuffle_the_serving_table(spark, sf001):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    serving = spark.read.parquet(f"{sf001}/serving_posts.parquet")
    updates = landing.as_serving(landing.clean_landed(landing.select_landing_day(files, "2025-03-14")))
    plan = _plan(landing.upsert(serving, updates))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    # The updates are checkpointed and broadcast, so no exchange reads the serving scan.
    assert "Exchange hashpartitioning(site_index" not in plan


def test_repeats_by_day_tells_microseconds_apart(spark):
    from postflow.plans.stream_table import repeats_by_day

    base = dt.datetime(2025, 3, 14, 8, 0, 0, 1000, tzinfo=dt.timezone.utc)
    rows_in = [("art", 1, "t", None, None, None, None, None, base),
               ("art", 1, "t", None, None, None, None, None, base),
               ("art", 1, "t", None, None, None, None, None, base + dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(rows_in, "category string, site_index long, title string, description string, "
                               "follower_count string, tag_list string, is_image_or_video string, image_src string, "
                               "time_stamp timestamp")
    r = repeats_by_day(df).first()
    assert (r.rows, r.distinct_rows, r.repeated, r.keys) == (3, 2, 1, 1)


def test_catch_up_applies_only_days_after_the_last(spark):
    serving = spark.createDataFrame(
        [(1, "art", "base", None, None, None, None, None, T0)],
        "site_index long, category string, title string, description string, follower_count string, "
        "is_image_or_video string, image_src string, tags array<string>, written_at timestamp",
    )
    run = _run_dir()
    first_files = _files(spark, [("a", "2025-03-20", _post(1, title="d20"), 0), ("b", "2025-03-19", _post(2), 0)])
    out = {r.site_index: r.title for r in landing.catch_up_days(serving, first_files, "2025-03-20", run).collect()}
    assert out == {1: "d20"}
    later = first_files.unionByName(_files(spark, [
        ("c", "2025-03-21", _post(3, title="d21"), 0),
        ("d", "2025-03-20", _post(1, title="late copy of a day already applied"), 9),
    ]))
    out = {r.site_index: r.title for r in landing.catch_up_days(serving, later, "2025-03-20", run).collect()}
    assert out == {1: "d20", 3: "d21"}
    assert landing.AppliedLog(spark, f"{run}/applied_days").last() == "2025-03-21"


def test_compaction_adds_only_new_epochs(spark):
    from postflow.plans.stream_table import compact_stream_table
    from postflow.schemas import STREAM_COLUMNS

    rows_in = [(0, 1, 10), (0, 1, 10), (0, 2, 11), (1, 1, 12), (3, 1, 13)]
    writes = spark.createDataFrame(rows_in, "epoch long, attempt int, site_index long")
    for c in STREAM_COLUMNS:
        if c != "site_index":
            writes = writes.withColumn(c, F.lit(None).cast("timestamp" if c == "time_stamp" else "string"))
    commits = lambda *pairs: spark.createDataFrame(list(pairs), "epoch long, attempt int")
    keys = lambda df: sorted((r.epoch, r.site_index) for r in df.collect())
    run = _run_dir()
    assert keys(compact_stream_table(writes, commits((0, 1), (2, 5)), run)) == [(0, 10), (0, 10)]
    versions = sorted(p for p, _, _ in os.walk(run))
    assert keys(compact_stream_table(writes, commits((0, 1), (2, 5)), run)) == [(0, 10), (0, 10)]
    assert sorted(p for p, _, _ in os.walk(run)) == versions
    assert keys(compact_stream_table(writes, commits((0, 1), (1, 1), (2, 5)), run)) == [(0, 10), (0, 10), (1, 12)]


def test_dedup_reads_its_input_once(spark, sf001):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    plan = _plan(landing.dedup_landed_by_unique_id(files))
    assert len({line for line in plan.splitlines() if "Scan parquet" in line and line.startswith("(")}) == 1
