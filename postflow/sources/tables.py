"""Reading the project's Parquet tables, in batch and as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """The table's path as a pattern: a file stream then takes a single file as well as a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The same table read as a file stream: each new Parquet file is picked up once.

    The table may be a single file or a folder of files; files added to the
    folder are read by later micro-batches.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(tables_dir, name))
