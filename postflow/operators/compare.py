"""Comparing two keyed tables column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_keyed(
    left: DataFrame,
    right: DataFrame,
    key: str,
    columns: Sequence[str],
    left_only: str,
    right_only: str,
    changed: str,
) -> DataFrame:
    """Keys whose rows differ: ``key, status, changed``.

    ``status`` is ``left_only`` or ``right_only`` for a key on one side, or
    ``changed`` when any of ``columns`` differ (NULL equals NULL, exact text);
    ``changed`` lists those columns in the given order, empty otherwise.  Keys
    equal in every column are left out.  One full outer join on the key.
    """
    lhs = left.select(F.col(key).alias("_k"), *[F.col(c).alias(f"l_{c}") for c in columns], F.lit(True).alias("_l"))
    rhs = right.select(F.col(key).alias("_k"), *[F.col(c).alias(f"r_{c}") for c in columns], F.lit(True).alias("_r"))
    joined = lhs.join(rhs, "_k", "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_r").isNull(), F.lit(left_only))
        .when(F.col("_l").isNull(), F.lit(right_only))
        .when(F.size(diffs) > 0, F.lit(changed))
    )
    out = joined.select(
        F.col("_k").alias(key),
        status.alias("status"),
        F.when(F.col("_l").isNotNull() & F.col("_r").isNotNull(), diffs)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed"),
    )
    return out.where(F.col("status").isNotNull())
