"""Searching posts, deep pages, the reach of tags, lost requests and erasure: parts, restarts and what is read."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from postflow.plans import erasure, reach
from postflow.plans.pages import PagedTable
from postflow.plans.search import index_posts, search_posts
from postflow.sinks.tables import VersionedTable
from tests.compare import rows


def _folder() -> str:
    return tempfile.mkdtemp(prefix="postflow-search-")


def test_search_reads_only_its_own_words(spark):
    posts = [(1, "Süße Äpfel, 3 apples", None), (2, None, "apples APPLES"), (3, None, None), (4, "pears", "apples and {pears}"), (5, "apples apples", None)]
    index = index_posts(spark.createDataFrame(posts, "site_index long, title string, description string"), VersionedTable(spark, _folder()))
    assert {r["word"] for r in index.where("site_index = 1").collect()} == {"süße", "äpfel", "3", "apples"}
    found = search_posts(index, spark.createDataFrame([("Apples!",), ("pears pears",), ("none",), ("",), (None,), ("Apples!",)], "search string"))
    assert [(r["search"], r["rank"], r["site_index"]) for r in found.orderBy("search", "rank").collect()] == [
        ("Apples!", 1, 2), ("Apples!", 2, 5), ("Apples!", 3, 1), ("Apples!", 4, 4), ("pears pears", 1, 4),
    ]
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "In(word, [" in scan and "shard#" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert search_posts(index, spark.createDataFrame([], "search string")).isEmpty()


def test_any_page_is_read_by_its_number(spark):
    table = PagedTable(spark, _folder(), "k", per_page=7)
    assert table.store(spark.range(0).selectExpr("id k", "id v")).isEmpty() and table.page(1).isEmpty()
    for shift in (0, 5):  # the second store replaces the first
        assert table.store(spark.range(0, 300, 3).selectExpr(f"id + {shift} k", "-id v").repartition(5)).count() == 15
        keys = [k + shift for k in range(0, 300, 3)]
        for number in (1, 9, 15, 16, 0):
            assert [r["k"] for r in table.page(number).collect()] == (keys[(number - 1) * 7 : number * 7] if number else [])
    assert "GreaterThanOrEqual(k," in table.page(9)._jdf.queryExecution().executedPlan().toString()


def test_reach_of_a_frequent_tag_over_batches(spark):
    # Made-up messages: each of 30,000 posts is sent on two days of a fortnight, a week apart for every third one.
    ids = spark.range(60_000).select((F.col("id") % 30_000).alias("post"), (F.col("id") >= 30_000).alias("again"))
    day = F.col("post") % 7 + F.when(F.col("again") & (F.col("post") % 3 == 0), 7).otherwise(0)
    value = F.to_json(F.struct(F.col("post").alias("index"), F.lit("a,b,a").alias("tag_list"))).cast("binary")
    sent = ids.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("post").alias("offset"), F.timestamp_seconds(day * 86_400).alias("timestamp"), value.alias("value"), "again")
    root = _folder()
    for batch in (0, 1, 1):  # the repeated batch adds nothing
        reach.add_summaries(sent.where(F.col("again") == bool(batch)), root, batch)
    got = {(r["tag"], r["day"].day): r for r in reach.tag_reach(reach.read_summaries(spark, root)).collect()}
    assert len(got) == 28
    last = got["b", 14]
    for name, exact in {"reach_1": 30_000 / 21, "reach_7": 10_000, "reach_28": 30_000, "both_weeks": 10_000}.items():
        assert abs(last[name] - exact) <= (3_000 if name == "both_weeks" else 0.1 * exact), name


def test_erasing_leaves_everything_else(spark):
    # Made-up files: a text index, an array of two posts, broken lines, an empty file.
    contents = {
        "a": '{"index": 53, "title": "x"}', "b": '[{"index":"53"},{"index":7,"title":"é 1"}]\n\n{"index": 53', "c": '{"index": 7}\n{"index": 53.0}\n', "d": "",
        "e": '{"index": 8}\n[{"index": 53}]', "f": '{"index": 8}\n{"index": 9}', "g": None,
    }
    files = spark.createDataFrame([(p, c, len((c or "").encode())) for p, c in contents.items()], "path string, content string, size_bytes long")
    keys = erasure.erased_keys(spark.createDataFrame([(53,), (53,), (9,), (None,), (1000,)], "site_index long"))
    store = VersionedTable(spark, _folder())
    found = erasure.erase_records(files, keys, store)
    assert sorted(tuple(r) for r in found.collect()) == [("a", 53, 1), ("b", 53, 1), ("e", 53, 1), ("f", 9, 1)]
    left = {r["path"]: r["content"] for r in store.read().collect()}
    assert left == {"b": '[{"index":7,"title":"é 1"}]\n\n{"index": 53', "c": contents["c"], "d": "", "e": '{"index": 8}', "f": '{"index": 8}', "g": None}
    assert all(r["size_bytes"] == len((r["content"] or "").encode()) for r in store.read().collect())
    assert erasure.erase_records(store.read(), keys, store).isEmpty() and store.current_version() == 1

    rows = spark.createDataFrame([(53, "a"), (53, "a"), (None, "b"), (7, "c")], "site_index int, title string")
    table = VersionedTable(spark, _folder())
    assert [tuple(r) for r in erasure.erase_rows(rows, keys, table).collect()] == [(53, 2)]
    assert {tuple(r) for r in table.read().collect()} == {(None, "b"), (7, "c")}
    assert erasure.erase_rows(table.read(), keys, table).isEmpty() and table.current_version() == 1
