"""The landing archive: one JSON file per consumed message, one folder per day.

A landed file is described by ``path, ingest_date, content, size_bytes,
landed_at``.  A landing index table holds those columns directly; a real
landing folder is read with one row per file, so both feed the same cleaning jobs.
Its days are folders named ``ingest_date=YYYY-MM-DD`` or just ``YYYY-MM-DD``.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.functions.json import JSON_READ_OPTIONS
from postflow.schemas import CORRUPT_COLUMN, RAW_POST


def _file_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("ingest_date"),
        F.col("value").alias("content"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def _has_date_partitions(spark: SparkSession, root: str) -> bool:
    return "ingest_date" in spark.read.text(root).columns


def _with_path_date(files: DataFrame) -> DataFrame:
    """``ingest_date`` from the day folder in each file's path; null outside such a folder."""
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:ingest_date=)?(\d{4}-\d{2}-\d{2})/[^/]*$", 1)
    return files.withColumn("ingest_date", day.try_cast("date"))


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file of a landing folder as one row, its whole text as ``content``."""
    reader = spark.read.option("wholetext", "true")
    if _has_date_partitions(spark, root):
        return _file_columns(reader.text(root))
    return _file_columns(_with_path_date(reader.option("recursiveFileLookup", "true").text(root)))


def landing_file_stream(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landing folder as a file stream: each newly landed file is read once."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _has_date_partitions(spark, root):
        return _file_columns(reader.schema("value STRING, ingest_date DATE").load(root))
    return _file_columns(_with_path_date(reader.schema("value STRING").option("recursiveFileLookup", "true").load(root)))


def _days_with_prefix(prefix: str) -> list[dt.date]:
    """The days of the prefix's year whose date text starts with it."""
    first = dt.date(int(prefix[:4]), 1, 1)
    days = [first + dt.timedelta(n) for n in range(366)]
    return [day for day in days if day.isoformat().startswith(prefix)]


def select_landing_day(files: DataFrame, day: str) -> DataFrame:
    """Files landed on one day (``YYYY-MM-DD``); the filter prunes to that day."""
    return files.where(F.col("ingest_date") == F.lit(day).cast("date"))


def select_landing_prefix(files: DataFrame, prefix: str) -> DataFrame:
    """Files whose folder date text starts with ``prefix``: '2025-03' selects a month.

    From a whole year on, the prefix becomes a range of dates, which reaches the scan.
    """
    if not re.match(r"[0-9]{4}", prefix) or prefix.startswith(("0000", "9999")):
        return files.where(F.date_format("ingest_date", "yyyy-MM-dd").startswith(prefix))
    days = _days_with_prefix(prefix)
    if not days:
        return files.where(F.lit(False))
    return files.where(F.col("ingest_date").between(F.lit(days[0]), F.lit(days[-1])))


def scan_json(spark: SparkSession, path: str, schema: T.StructType = RAW_POST) -> DataFrame:
    """JSON Lines files read under a fixed schema, permissively.

    Missing or mistyped fields become NULL; a line that is not valid JSON gives
    a row of NULLs.  ``_corrupt_record`` holds the text of any line that did
    not parse cleanly, and ``path`` the file each row came from.
    """
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    df = spark.read.schema(with_corrupt).options(**JSON_READ_OPTIONS).json(path)
    return df.withColumn("path", F.col("_metadata.file_path"))
