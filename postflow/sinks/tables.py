"""Table writes on plain Parquet folders that never delete or overwrite data.

Every write goes to a fresh attempt folder, and a small append-only commit log
names the attempts that completed.  Readers join the data with the log, so they
see only committed attempts: a write that died midway leaves a folder nobody
reads, and a rerun simply writes a new attempt.

* ``VersionedTable`` - every write is a new, immutable version of a table; a
  reader resolves the latest committed version, so it sees the old or the new
  table, never a mix, and a write never replaces the folder it reads from.
* ``write_epoch`` / ``read_epochs`` - an append-only table written one
  micro-batch at a time.  Readers take the first committed attempt of each
  epoch, so a retried or replayed micro-batch adds nothing.
* ``PartitionedVersions`` - many small tables (one per day, say) written
  together in one job; each write commits a new version of the tables it
  holds and leaves every other table as it was.
* ``AppliedLog`` - an append-only record of applied units (days) that lets a
  restarted job resume after the last one.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.sinks.commits import StaleWrite, publish_once


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet data at ``path``, or no rows of ``schema`` when nothing was written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def _attempt() -> str:
    return uuid.uuid4().hex


def batch_unit() -> str:
    """A unique epoch id for a batch write into an epoch-committed table."""
    return f"batch-{_now().strftime('%Y%m%dT%H%M%S')}-{_attempt()[:12]}"


class CommitLog:
    """Append-only rows ``(unit, attempt, committed_at)`` naming completed writes."""

    SCHEMA = T.StructType(
        [
            T.StructField("unit", T.StringType(), False),
            T.StructField("attempt", T.StringType(), False),
            T.StructField("committed_at", T.TimestampType(), False),
        ]
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def rows(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.path, self.SCHEMA)

    def commit(self, units: list[str], attempt: str) -> None:
        at = _now()
        rows = self.spark.createDataFrame([(u, attempt, at) for u in units], self.SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.path)

    def has(self, unit: str) -> bool:
        return not self.rows().where(F.col("unit") == unit).isEmpty()

    def current(self, first: bool = False) -> dict[str, str]:
        """One committed attempt per unit: the latest, or with ``first`` the earliest.

        The log holds one small row per write, read on the driver like a file
        sink's metadata log.
        """
        picked: dict[str, tuple] = {}
        for row in self.rows().collect():
            rank = (row["committed_at"], row["attempt"])
            held = picked.get(row["unit"])
            if held is None or (rank < held if first else rank > held):
                picked[row["unit"]] = rank
        return {unit: rank[1] for unit, rank in picked.items()}


class VersionedTable:
    """A Parquet table kept as numbered, immutable versions."""

    _LOG_SCHEMA = T.StructType(
        [
            T.StructField("version", T.LongType(), True),
            T.StructField("path", T.StringType(), True),
            T.StructField("covers", T.LongType(), True),
            T.StructField("committed_at", T.TimestampType(), True),
        ]
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/commits"

    def _latest(self, version: int | None = None):
        try:
            log = self.spark.read.schema(self._LOG_SCHEMA).json(self.log_path)
        except AnalysisException:  # nothing committed yet
            return None
        log = log if version is None else log.where(F.col("version") == version)
        return log.orderBy(F.col("version").desc()).first()

    def current_version(self) -> int | None:
        latest = self._latest()
        return None if latest is None else latest["version"]

    def read(self, schema: T.StructType | None = None, version: int | None = None) -> DataFrame | None:
        """The latest committed version, or the one numbered ``version``; ``None`` (or no rows of ``schema``) if there is none."""
        latest = self._latest(version)
        if latest is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(latest["path"])

    def covers(self) -> int | None:
        """What the latest version was said to cover when it was written."""
        latest = self._latest()
        return None if latest is None else latest["covers"]

    def write(
        self, df: DataFrame, partition_by: list[str] | None = None, after: int | None = None, covers: int | None = None
    ) -> DataFrame:
        """Write ``df`` as the next version and return that version read back.

        A writer that made ``df`` from the table names the version it read as ``after`` (0: none
        yet).  If another one was committed since, nothing changes and ``StaleWrite`` is raised.
        ``covers`` is kept with the version, such as the last micro-batch it holds.
        """
        path = f"{self.root}/version-{_attempt()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        while True:
            version = 1 + ((self.current_version() or 0) if after is None else after)
            row = {"version": version, "path": path, "covers": covers, "committed_at": _now().isoformat()}
            if publish_once(self.spark, f"{self.log_path}/{version:09d}.json", [row]):
                return self.spark.read.schema(df.schema).parquet(path)
            if after is not None:
                raise StaleWrite(f"version {version} of {self.root} was written by another job")

    def write_beside(self, df: DataFrame, processed: DataFrame, key: str) -> DataFrame:
        """Write the next version: ``df`` and the current rows whose ``key`` is not in ``processed``.

        Processing the same input again thus replaces its rows and adds none twice.
        """
        while True:
            version, current = self.current_version() or 0, self.read(df.schema)
            kept = current.join(processed.select(key), key, "left_anti").select(*df.columns)
            try:
                return self.write(kept.unionByName(df), after=version)
            except StaleWrite:
                continue


def write_epoch(df: DataFrame, root: str, epoch_id: int | str, fmt: str = "parquet",
                partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> None:
    """Append ``df`` as micro-batch ``epoch_id`` of the table at ``root``, once.

    The rows go to ``<root>/epoch=<id>/attempt=<new id>`` and are committed in
    ``<root>/_commits``.  Readers use the first committed attempt of an epoch,
    so writing an epoch again (a replayed micro-batch) changes nothing they
    see.  Batch writers pass a unique text id as their epoch.
    """
    log = CommitLog(df.sparkSession, f"{root}/_commits")
    unit = str(epoch_id)
    attempt = _attempt()
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(f"{root}/epoch={unit}/attempt={attempt}")
    log.commit([unit], attempt)


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, fmt: str = "parquet",
                options: dict[str, str] | None = None, after: int | None = None, through: int | None = None) -> DataFrame:
    """All committed micro-batch rows under ``root``, with the columns of ``schema``.

    ``after`` and ``through`` limit them to micro-batches with a greater number than the one and
    at most the other.  The log stays a table: however
    many micro-batches there are, the session does not collect them.
    """
    stored = T.StructType(
        [f for f in schema.fields]
        + [T.StructField("epoch", T.StringType(), True), T.StructField("attempt", T.StringType(), True)]
    )
    log = CommitLog(spark, f"{root}/_commits").rows()
    if log.isEmpty():
        return spark.createDataFrame([], schema)
    data = spark.read.schema(stored).options(**(options or {})).format(fmt).load(root)
    if after is not None:  # prunes the scan to later folders
        data, log = (part.where(F.col(unit).cast("long") > after) for part, unit in ((data, "epoch"), (log, "unit")))
    if through is not None:
        data, log = (part.where(F.col(unit).cast("long") <= through) for part, unit in ((data, "epoch"), (log, "unit")))
    first = log.groupBy("unit").agg(F.min_by("attempt", F.struct("committed_at", "attempt")).alias("attempt"))
    return data.join(first.select("attempt"), "attempt", "left_semi").select(*schema.fieldNames())


class PartitionedVersions:
    """Many small tables under one root, written together, versioned per table.

    A write stores its rows partitioned by ``table_col`` under a fresh attempt
    folder and commits, for each table it holds, that attempt as the table's
    new version.  Tables absent from a write keep their version.
    """

    def __init__(self, spark: SparkSession, root: str, table_col: str = "table"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table_col = table_col
        self.log = CommitLog(spark, f"{self.root}/_commits")

    def read(self, schema: T.StructType) -> DataFrame:
        """The current version of every table: rows of ``schema`` (which holds ``table_col``)."""
        stored = T.StructType(
            [f for f in schema.fields if f.name != self.table_col]
            + [T.StructField("attempt", T.StringType(), True), T.StructField(self.table_col, T.StringType(), True)]
        )
        current = self.log.current()
        if not current:
            return self.spark.createDataFrame([], schema)
        data = self.spark.read.schema(stored).parquet(f"{self.root}/data")
        # The filter on a partition column limits the scan to attempts that are still
        # current; the join, one small row per table, picks each table's own.
        data = data.where(F.col("attempt").isin(sorted(set(current.values()))))
        versions = self.spark.createDataFrame(sorted(current.items()), f"`{self.table_col}` string, attempt string")
        return data.join(F.broadcast(versions), [self.table_col, "attempt"], "left_semi").select(*schema.fieldNames())

    def write(self, df: DataFrame, tables: list[str]) -> None:
        """Write ``df`` (rows of the named ``tables``) as their new versions."""
        attempt = _attempt()
        (
            df.withColumn("attempt", F.lit(attempt))
            .write.mode("append")
            .partitionBy("attempt", self.table_col)
            .parquet(f"{self.root}/data")
        )
        self.log.commit(tables, attempt)


class AppliedLog:
    """Append-only log of the units a job has applied, e.g. landing days."""

    _SCHEMA = T.StructType(
        [
            T.StructField("unit", T.StringType(), False),
            T.StructField("applied_at", T.TimestampType(), False),
        ]
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def last(self) -> str | None:
        return read_parquet_or_empty(self.spark, self.path, self._SCHEMA).agg(F.max("unit")).first()[0]

    def record(self, units: list[str]) -> None:
        """Append the applied units in one write."""
        at = _now()
        rows = self.spark.createDataFrame([(u, at) for u in units], self._SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.path)
