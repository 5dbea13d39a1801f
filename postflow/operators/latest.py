"""One row per key: the row with the greatest (or smallest) ordering tuple.

Expressed as a single ``groupBy(key).agg(max_by(row, order))``.  The aggregate
is computed partially in each task before the shuffle, so a hot key sends at
most one row per task across the network, and no task holds a whole group.
Ties are broken by the later columns of ``order``, which callers make unique.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: Sequence[str], order: Sequence[str], values, greatest: bool) -> DataFrame:
    key = list(key)
    values = [c for c in (values or df.columns) if c not in key]
    pick = F.max_by if greatest else F.min_by
    row = F.struct(*[F.col(c) for c in values])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*key).agg(pick(row, rank).alias("_row"))
    return picked.select(*key, *[F.col("_row")[c].alias(c) for c in values])


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str] | None = None
) -> DataFrame:
    """Per key, the ``values`` of the row with the greatest ``order`` tuple (NULL lowest)."""
    return _pick(df, key, order, values, greatest=True)


def earliest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str] | None = None
) -> DataFrame:
    """Per key, the ``values`` of the row with the smallest ``order`` tuple."""
    return _pick(df, key, order, values, greatest=False)
