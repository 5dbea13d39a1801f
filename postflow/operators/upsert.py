"""Upserting rows into a keyed table without shuffling the rows they leave alone.

The updates are materialised once (a reliable checkpoint in the session's
checkpoint folder) and counted.  Current rows whose key has no update pass
through a left anti join; when the updates hold at most ``broadcast_limit``
keys, only their key column is broadcast, so the current table is scanned and
filtered in place and never shuffled.  Past the limit the join is a regular
shuffle join.  Rows of keys present on both sides are resolved per key, by
``order`` when given and otherwise in favour of the update.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.latest import latest_per_key
from postflow.workspace import work_root

# Keys broadcast for the anti join at most: 8-byte keys, well under 100 MB hashed.
BROADCAST_KEY_LIMIT = 2_000_000


def upsert_by_key(
    current: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    order: Sequence[str] | None = None,
    broadcast_limit: int = BROADCAST_KEY_LIMIT,
    unique: bool = False,
) -> DataFrame:
    """``current`` with every key of ``updates`` replaced; one row per key.

    Without ``order`` an update replaces the current row whole.  With
    ``order`` the row with the greatest ``order`` tuple wins, the update on
    ties.  ``updates`` may hold several rows per key; without ``order`` the
    greatest row (by its columns, NULL lowest) of a key is taken, so the
    result is the same on every run.  Callers whose updates already hold one row
    per key say so with ``unique``, which saves grouping them again.
    """
    columns = list(columns)
    work_root(updates.sparkSession)
    ranked = updates.select(*columns)
    if not unique:
        rank = list(order) if order else [c for c in columns if c != key]
        ranked = latest_per_key(ranked, [key], rank, columns).select(*columns)
    ranked = ranked.checkpoint(eager=True)
    keys = ranked.select(key)
    if ranked.count() <= broadcast_limit:
        keys = F.broadcast(keys)
    untouched = current.select(*columns).join(keys, key, "left_anti")
    if not order:
        return untouched.unionByName(ranked)
    touched = current.select(*columns).join(keys, key, "left_semi")
    both = touched.withColumn("_update", F.lit(0)).unionByName(ranked.withColumn("_update", F.lit(1)))
    merged = latest_per_key(both, [key], [*order, "_update"], columns).select(*columns)
    return untouched.unionByName(merged)
