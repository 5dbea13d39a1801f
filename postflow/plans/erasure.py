"""Erasing posts from the landing archive and from tables of posts.

Each function takes a table as it is, writes the table without the erased posts as the next
version of a store, and returns what it took out.  Where nothing is found, nothing is written.
Earlier versions still hold the posts until their folders are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.json import is_json_object, json_records
from postflow.functions.validation import int_of_text
from postflow.operators.upsert import BROADCAST_KEY_LIMIT
from postflow.sinks.tables import VersionedTable
from postflow.workspace import work_root


def erased_keys(requests: DataFrame) -> DataFrame:
    """The distinct keys in ``site_index`` of the requests; sent to every task if they are few enough."""
    work_root(requests.sparkSession)
    keys = requests.select(F.col("site_index").cast("long").alias("erased")).where("erased is not null").distinct().checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEY_LIMIT else keys


def erase_rows(rows: DataFrame, keys: DataFrame, store: VersionedTable, key: str = "site_index") -> DataFrame:
    """Erase the rows of the posts ``keys`` from a table; ``site_index, removed`` per post found.

    Rows without a key stay.
    """
    found = rows.join(keys, F.col(key) == F.col("erased")).groupBy("erased").agg(F.count("*").alias("removed")).checkpoint()
    if not found.isEmpty():
        store.write(rows.join(keys, F.col(key) == F.col("erased"), "left_anti"))
    return found.withColumnRenamed("erased", "site_index")


def _post_of(record: Column) -> Column:
    """The key of the post that a record's JSON text belongs to: its index, also if written as text."""
    return F.when(is_json_object(record), int_of_text(F.from_json(record, "index STRING")["index"]).cast("long"))


def erase_records(files: DataFrame, keys: DataFrame, store: VersionedTable) -> DataFrame:
    """Erase the records of the posts ``keys`` from landed files; ``path, site_index, removed`` per file and post.

    A file keeps its other records, and goes if none is left.  Files without an erased post stay
    as they are.  Records that name no post stay too.
    """
    lines = F.transform(
        F.split("content", "\n"),
        lambda line: F.struct(line.alias("line"), F.transform(json_records(line), lambda text: F.struct(text.alias("text"), _post_of(text).alias("post"))).alias("records")),
    )
    posts = files.select("path", F.explode(F.flatten(F.transform(lines, lambda line: line["records"]["post"]))).alias("post"))
    found = posts.join(keys, F.col("post") == F.col("erased")).groupBy("path", "erased").agg(F.count("*").alias("removed")).checkpoint()
    if found.isEmpty():
        return found.withColumnRenamed("erased", "site_index")
    # Only files with an erased post are taken apart again; each one's posts are as few as its records.
    touched = found.groupBy("path").agg(F.collect_set("erased").alias("gone"))
    opened = files.join(touched, "path").select(*[files[c] for c in files.columns if c != "path"], "path", "gone", F.explode(F.array(lines)).alias("lines"))
    kept = lambda line: F.filter(line["records"], lambda r: r["post"].isNull() | ~F.array_contains("gone", r["post"]))
    rest = F.transform("lines", lambda line: F.struct(line["line"].alias("line"), F.size(line["records"]).alias("before"), kept(line)["text"].alias("texts")))
    left = F.filter(rest, lambda line: (F.size(line["texts"]) > 0) | (line["before"] == 0))
    text = lambda line: F.when(F.size(line["texts"]) == line["before"], line["line"]).otherwise(F.concat(F.lit("["), F.array_join(line["texts"], ","), F.lit("]")))
    changed = opened.withColumn("left", left).where(F.exists("left", lambda line: line["before"] > 0))
    changed = changed.withColumn("content", F.array_join(F.transform("left", text), "\n"))
    if "size_bytes" in files.columns:
        changed = changed.withColumn("size_bytes", F.octet_length("content").cast("long"))
    store.write(files.join(touched, "path", "left_anti").unionByName(changed.select(*files.columns)))
    return found.withColumnRenamed("erased", "site_index")
