"""Deduplication: one row per key, and whole-row distinct."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.latest import earliest_per_key


def dedup_keep_null_keys(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``, the one with the smallest ``order``; NULL keys all kept.

    One grouping reads the input once: each row without a key is a group of its own,
    so these rows also spread over all tasks.
    """
    own = F.when(F.col(key).isNull(), F.monotonically_increasing_id())
    return earliest_per_key(df.withColumn("_own", own), [key, "_own"], order, df.columns).select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; NULL equals NULL, text compares exactly."""
    return df.distinct()
