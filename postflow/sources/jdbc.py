"""Relational source tables read in parallel over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table; with ``partition_column``, in parallel by ranges of that column.

    The range bounds come from a ``MIN``/``MAX`` query the database answers, so
    each of the ``num_partitions`` tasks reads one slice of the key range.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds_query = (
        f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
    )
    # Positional access: some databases return the aliases upper-cased.
    row = spark.read.jdbc(url, bounds_query, properties=props).first()
    if row is None or row[0] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(row[0]),
        upperBound=int(row[1]) + 1,
        numPartitions=num_partitions,
        properties=props,
    )
