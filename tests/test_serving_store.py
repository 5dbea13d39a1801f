"""Tables in buckets, changes sent to keyed tables, imported archives, version histories and live counts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from postflow.plans.changes import send_rows, serving_changes
from postflow.plans.history import version_history
from postflow.plans.landing import merge_days_into_buckets
from postflow.sinks.buckets import BucketedTable
from postflow.sinks.commits import StaleWrite
from postflow.sinks.tables import VersionedTable
from postflow.sources.archive import import_day_folders, read_landing_store
from tests import brute
from tests.compare import multiset, rows


def _folder() -> str:
    return tempfile.mkdtemp(prefix="postflow-store-")


def _pairs(table) -> dict:
    return {r["k"]: r["v"] for r in table.read().collect()}


def test_merge_rewrites_only_its_buckets(spark):
    table = BucketedTable(spark, _folder(), "k", buckets=8)
    assert table.create(spark.range(100).selectExpr("id k", "id v"))
    before = {b["bucket"]: b["path"] for b in table._latest()["buckets"]}
    table.merge(spark.range(7, 8).selectExpr("id k", "-1L v"), label="one key")
    after = {b["bucket"]: b["path"] for b in table._latest()["buckets"]}
    assert sum(before[b] != after[b] for b in before) == 1
    table.merge(spark.range(200, 201).selectExpr("cast(id as int) k", "0L v"))  # an int finds the bucket of its long
    table.merge(spark.range(0).selectExpr("id k", "id v"))
    assert _pairs(table) == {**{k: k for k in range(100)}, 7: -1, 200: 0}
    assert [tuple(r)[1:] for r in table.history().orderBy("version").collect()] == [("one key", 0, 1, 100, 1), (None, 1, 0, 101, 1), (None, 0, 0, 101, 0)]


def test_two_merges_at_once_both_count(spark, monkeypatch):
    root = _folder()
    slow, fast = BucketedTable(spark, root, "k", buckets=4), BucketedTable(spark, root, "k", buckets=4)
    slow.create(spark.range(3).selectExpr("id k", "0L v"))
    write, raced = slow._write, []

    def write_late(changed):
        written = write(changed)
        if not raced:
            raced.append(fast.merge(spark.range(1, 9).selectExpr("id k", "1L v")))
        return written

    monkeypatch.setattr(slow, "_write", write_late)
    slow.merge(spark.range(2, 4).selectExpr("id k", "2L v"))
    assert _pairs(slow) == {0: 0, 1: 1, 2: 2, 3: 2, **{k: 1 for k in range(4, 9)}}


def test_stale_version_is_refused(spark):
    table = VersionedTable(spark, _folder())
    table.write(spark.range(1), after=0)
    with pytest.raises(StaleWrite):
        table.write(spark.range(2), after=0)
    assert table.read().count() == 1 and table.write(spark.range(3)).count() == 3 and table.current_version() == 2


def test_each_landed_day_is_merged_once(spark, odd):
    want = brute.merge_into_buckets(odd)[:4]
    files = spark.read.parquet(f"{odd}/landed_files.parquet")
    table = BucketedTable(spark, _folder(), "site_index", buckets=8)
    table.create(spark.read.parquet(f"{odd}/serving_posts.parquet").dropDuplicates(["site_index"]))
    for days in (2, 4):
        merge_days_into_buckets(table, files.where(F.col("ingest_date") <= want[days - 1][1]), _folder())
        got = sorted(rows(table.history()))
        assert [r[:5] for r in got] == want[:days]
    assert all(r[5] <= r[2] + r[3] and (r[5] > 0) == (r[2] + r[3] > 0) for r in got)


class _Written(WriterCommitMessage):
    pass


class _KeyedFolder(DataSource):
    """A keyed store made up for the test: one file per key, so writing a row again replaces it."""

    @classmethod
    def name(cls) -> str:
        return "keyed_folder"

    def writer(self, schema, overwrite):
        folder, fails = self.options["folder"], self.options.get("fails")

        class Writer(DataSourceWriter):
            def write(self, rows):
                for row in rows:
                    if fails:
                        raise RuntimeError("store unavailable")
                    with open(f"{folder}/{row['site_index']}.json", "w", encoding="utf-8") as file:
                        json.dump({c: str(v) for c, v in row.asDict().items()}, file)
                return _Written()

            def commit(self, messages):
                open(f"{folder}/committed", "w").close()

            def abort(self, messages):
                open(f"{folder}/aborted", "w").close()

        return Writer()


def test_sending_twice_leaves_the_table_as_once(spark, odd):
    spark.dataSource.register(_KeyedFolder)
    serving, files = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("serving_posts", "landed_files"))
    changes = serving_changes(serving, files).drop("op").persist()
    folder = _folder()
    for _ in range(2):
        send_rows(changes, "keyed_folder", {"folder": folder})
        assert len(os.listdir(folder)) == changes.count() + 1 and os.path.exists(f"{folder}/committed")
    with pytest.raises(Exception, match="store unavailable"):
        send_rows(changes, "keyed_folder", {"folder": folder, "fails": "yes"})
    assert os.path.exists(f"{folder}/aborted")
    external = BucketedTable(spark, _folder(), "site_index", buckets=4)
    external.create(serving.dropDuplicates(["site_index"]))
    external.merge(changes)
    external.merge(changes)
    values = lambda table: multiset(r[:-1] for r in rows(table))
    assert values(external.read()) == multiset(r[:-1] for r in brute.backfill_serving_all_days(odd))


def test_importing_again_adds_nothing(spark):
    root, store = _folder(), f"{_folder()}/store"
    lines = {"2025-03-14/a.json": ['{"index": 1}', "", '[{"index": 2}, {"index": "x"}]'], "2025-03-15/b.json": ['{"index": 3}', "{"], "2025-03-15/empty.json": [], "notes/c.json": ['{"index": 9}']}
    for name, own in lines.items():  # made up for the test, with a broken line
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8") as file:
            file.write("\n".join(own))
    stored = lambda: sorted((str(r["ingest_date"]), r["index"] or 0, r["corrupt"]) for r in read_landing_store(spark, store).collect())
    first, second = dt.date(2025, 3, 14), dt.date(2025, 3, 15)
    assert import_day_folders(spark, root, store, [dt.date(2025, 3, 1)]) == 0 and stored() == []
    assert import_day_folders(spark, root, store, [first]) == 1
    day = [("2025-03-14", 0, True), ("2025-03-14", 1, False), ("2025-03-14", 2, False)]
    assert stored() == day
    assert import_day_folders(spark, root, store) == 1 and import_day_folders(spark, root, store, [first, second]) == 0
    assert stored() == [*day, ("2025-03-15", 0, True), ("2025-03-15", 3, False)]
    with open(f"{root}/2025-03-14/late.json", "w", encoding="utf-8") as file:
        file.write('{"index": 1}')
    assert import_day_folders(spark, root, store) == 1 and len(stored()) == 6


@pytest.mark.parametrize("hours", [1, 10_000])
def test_history_does_not_depend_on_blocks(spark, odd, hours):
    messages = spark.read.parquet(f"{odd}/topic_messages.parquet")
    assert multiset(rows(version_history(messages, block_hours=hours))) == multiset(brute.post_version_history(odd))
