"""Taking over an archive of plain day folders into a landing store."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postflow.operators.records import landed_records
from postflow.schemas import POST_FIELDS, RAW_POST
from postflow.sinks.tables import batch_unit, read_epochs, write_epoch

#: A record in the store, or, with ``imported`` set, the mark of a file whose records it holds.
STORED = T.StructType([*RAW_POST.fields, T.StructField("corrupt", T.BooleanType()), T.StructField("imported", T.StringType()), T.StructField("ingest_date", T.DateType())])


def _day_of(path: Column) -> Column:
    """The day that names a file's folder, or null."""
    return F.regexp_extract(path, r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1).try_cast("date")


def import_day_folders(spark: SparkSession, root: str, store: str, days: Sequence[dt.date] | None = None) -> int:
    """Add the records of the ``.json`` files in ``root``'s day folders to the landing store; the number of new files.

    Folders are named by the bare date, which dates their records.  Each line of a file is one
    JSON text.  The store keeps the path of every file it holds, in the same write as the
    file's records, so a file is never added twice, whether an import is repeated or was
    cut short.  ``days`` limits the import; one without a folder gives nothing.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(root)
    found = listed.select("path", _day_of(F.col("path")).alias("ingest_date")).where("ingest_date is not null")
    if days is not None:
        found = found.where(F.col("ingest_date").isin(*days) if days else F.lit(False))
    known = _stored(spark, store).where("imported is not null").select(F.col("imported").alias("path"))
    new = found.join(known, "path", "left_anti").checkpoint()
    # One folder per calendar day: a short list, however many files there are.
    folders = [r[0] for r in new.select(F.regexp_extract("path", r"^(.*)/[^/]*$", 1)).distinct().collect()]
    if not folders:
        return 0
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.json")
    lines = reader.text(folders).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    lines = lines.join(new, "path")
    records = landed_records(lines, keep=("ingest_date",)).select("ingest_date", *POST_FIELDS, "corrupt")
    marks = new.select("ingest_date", F.col("path").alias("imported"))
    both = records.unionByName(marks, allowMissingColumns=True).select(*STORED.names)
    write_epoch(both, store, batch_unit(), partition_by=["ingest_date"])
    return new.count()


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return read_epochs(spark, store, STORED)


def read_landing_store(spark: SparkSession, store: str) -> DataFrame:
    """Every imported record: ``ingest_date``, the eleven fields and ``corrupt``."""
    return _stored(spark, store).where("imported is null").select("ingest_date", *POST_FIELDS, "corrupt")
