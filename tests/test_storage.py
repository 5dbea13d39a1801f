"""Tables stored as folders of files, landing folders by day, and outputs that later runs add to."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from postflow import queries
from postflow.plans.landing import clean_and_store
from postflow.sinks.tables import PartitionedVersions, VersionedTable
from postflow.sources.landing import landing_file_stream, read_landing_folder, select_landing_day, select_landing_prefix
from tests.compare import multiset, rows
from tests.conftest import tables_root


@pytest.fixture(scope="module")
def folders(spark):
    """The stored tables again, each as a folder of three files."""
    root = tempfile.mkdtemp(prefix="postflow-folders-")
    for name in ("topic_messages", "landed_files", "post_requests", "serving_posts"):
        spark.read.parquet(f"{tables_root()}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("day_folder", ["2025-03-14", "ingest_date=2025-03-14"])
def test_landing_folder_by_day(spark, day_folder):
    root = tempfile.mkdtemp(prefix="postflow-landing-")
    spark.createDataFrame([("{}",)], "value string").coalesce(1).write.text(f"{root}/{day_folder}")
    stream = landing_file_stream(spark, root)
    assert stream.isStreaming and "ingest_date" in stream.columns
    files = read_landing_folder(spark, root)
    assert [(str(r["ingest_date"]), r["content"].strip()) for r in files.collect()] == [("2025-03-14", "{}")]
    assert select_landing_day(files, "2025-03-15").isEmpty()


@pytest.mark.parametrize("prefix", ["", "20", "2025", "2025-0", "2025-03-1", "2025-03-14", "2025-13", "x"])
def test_date_prefix(spark, prefix):
    days = spark.sql("select explode(sequence(date'2024-12-01', date'2026-01-31')) ingest_date")
    wanted = [r[0] for r in days.collect() if r[0].isoformat().startswith(prefix)]
    assert sorted(r[0] for r in select_landing_prefix(days, prefix).collect()) == wanted


def test_quarantine_keeps_earlier_days(spark, sf001):
    files = spark.read.parquet(f"{sf001}/landed_files.parquet")
    root = tempfile.mkdtemp(prefix="postflow-store-")
    days = ["2025-03-14", "2025-03-15", "2025-03-14"]
    seen = [clean_and_store(select_landing_day(files, day), root).count() for day in days]
    assert seen[1] >= seen[0] and seen[2] == seen[1]
    kept = VersionedTable(spark, f"{root}/quarantine").read()
    both = tempfile.mkdtemp(prefix="postflow-store-")
    clean_and_store(files.where(F.col("ingest_date").isin(*map(F.lit, days))), both)
    assert multiset(rows(kept)) == multiset(rows(VersionedTable(spark, f"{both}/quarantine").read()))


def test_thousands_of_day_tables(spark):
    root = tempfile.mkdtemp(prefix="postflow-days-")
    tables = PartitionedVersions(spark, root)
    row = lambda n: spark.createDataFrame([("day-0", n)], "table string, n int")
    tables.write(row(1), [f"day-{k}" for k in range(5000)])
    tables.write(row(2), ["day-0"])
    assert [tuple(r) for r in tables.read(row(0).schema).collect()] == [("day-0", 2)]
