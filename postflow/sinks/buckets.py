"""A keyed table kept in buckets of keys, of which a merge rewrites only those it touches.

Each key belongs to one bucket.  A version of the table is a list of its buckets' folders,
published as one small file, so readers see a version whole.  A merge writes new folders for
the buckets that hold its keys and takes all others over from the version before.  If another
merge was published meanwhile, it merges again into that one, so neither is lost.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.operators.upsert import BROADCAST_KEY_LIMIT
from postflow.sinks.commits import publish_once

_VERSIONS = (
    "version long, label string, inserted long, replaced long, rows long, buckets_written long, "
    "committed_at timestamp, buckets array<struct<bucket: int, path: string, rows: long>>"
)


class BucketedTable:
    """The table under ``root``, with one row per ``key`` in ``buckets`` buckets.

    A bucket is rewritten by one task, so choose as many buckets as keep one within a few
    hundred megabytes.  The number is fixed when the table is created.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64) -> None:
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets
        self._columns: T.StructType | None = None

    def bucket(self) -> Column:
        """The bucket of a row's key."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def history(self) -> DataFrame:
        """One row per merge: ``version`` from 1, ``label``, ``inserted``, ``replaced``, ``rows``, ``buckets_written``."""
        return self._versions().where("version > 0").drop("buckets", "committed_at")

    def _versions(self) -> DataFrame:
        return self.spark.read.schema(_VERSIONS).json(f"{self.root}/versions")

    def _latest(self) -> dict | None:
        try:
            row = self._versions().orderBy(F.desc("version")).first()
        except AnalysisException:  # not created yet
            return None
        return row.asDict(recursive=True)

    def create(self, rows: DataFrame) -> bool:
        """Write ``rows``, one per key, as version 0; False, and no change, if the table exists."""
        if self._latest():
            return False
        rows.limit(0).write.mode("ignore").parquet(f"{self.root}/layout")  # the columns, also of an empty table
        written = self._write(rows)
        return self._publish(0, None, list(written.values()), inserted=sum(b["rows"] for b in written.values()), replaced=0, written=len(written))

    def read(self) -> DataFrame:
        """The latest version."""
        return self._read(self._latest()["buckets"])

    def _read(self, buckets: list[dict]) -> DataFrame:
        return self.spark.read.schema(self.schema()).parquet(f"{self.root}/layout", *[b["path"] for b in buckets])

    def schema(self) -> T.StructType:
        """The table's columns, which never change."""
        if self._columns is None:
            self._columns = self.spark.read.parquet(f"{self.root}/layout").schema
        return self._columns

    def _write(self, rows: DataFrame) -> dict[int, dict]:
        """Write ``rows`` to a new folder per bucket; the buckets written, by number."""
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        placed = rows.withColumn("bucket", self.bucket())
        placed.repartition("bucket").write.partitionBy("bucket").parquet(folder)
        counts = self.spark.read.schema("bucket int").parquet(folder).groupBy("bucket").count().collect()
        return {r["bucket"]: {"bucket": r["bucket"], "path": f"{folder}/bucket={r['bucket']}", "rows": r["count"]} for r in counts}

    def _publish(self, version: int, label: str | None, buckets: list[dict], inserted: int, replaced: int, written: int) -> bool:
        row = {
            "version": version, "label": label, "inserted": inserted, "replaced": replaced, "rows": sum(b["rows"] for b in buckets),
            "buckets_written": written, "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat(), "buckets": buckets,
        }
        return publish_once(self.spark, f"{self.root}/versions/{version:09d}.json", [row])

    def merge(self, updates: DataFrame, label: str | None = None) -> None:
        """Put ``updates``, one row per key with the table's columns, in place of the rows of their keys.

        Every merge gives a version, also one without updates.  ``updates`` is read three
        times.  Its keys are broadcast only if they are few enough; rows that stay are then not shuffled
        before they are written.
        """
        updates = updates.select(*[F.col(c.name).cast(c.dataType).alias(c.name) for c in self.schema()])
        touched = {r[0]: r[1] for r in updates.groupBy(self.bucket()).count().collect()}
        while True:
            latest = self._latest()
            old = {b["bucket"]: b for b in latest["buckets"]}
            written: dict[int, dict] = {}
            if touched:
                keys = updates.select(self.key)
                keys = F.broadcast(keys) if sum(touched.values()) <= BROADCAST_KEY_LIMIT else keys
                current = self._read([old[b] for b in touched if b in old])
                written = self._write(current.join(keys, self.key, "left_anti").unionByName(updates))
            inserted = sum(b["rows"] - old.get(number, {"rows": 0})["rows"] for number, b in written.items())
            done = self._publish(latest["version"] + 1, label, list({**old, **written}.values()), inserted, sum(touched.values()) - inserted, len(written))
            if done:
                return
