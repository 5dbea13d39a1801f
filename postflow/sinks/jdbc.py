"""Appending rows to a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
) -> None:
    """Append ``df`` to ``table`` without deduplication; errors fail the write.

    A JDBC append is at-least-once under task retries; stream jobs that need
    exactly-once output write per-epoch Parquet partitions instead.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)
