"""Previews, pages, ranked top rows and sampling.

Ordered previews and pages plan as a top-k (``TakeOrderedAndProject``): each
task keeps its best ``offset + n`` rows and only those reach the final merge,
so they suit shallow pages.  Sampling with replacement is exact and seeded:
rows are numbered by key order without a global sort on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.workspace import work_root


def _order(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable answer."""
    return df.orderBy(*_order(order_by)).limit(n) if order_by else df.limit(n)


def page(df: DataFrame, offset: int, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + n`` of the order; fewer or none past the end."""
    return df.orderBy(*_order(order_by)).offset(offset).limit(n)


def ranked_top(df: DataFrame, n: int, order_by: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the order, numbered from 1 in ``rank_col``.

    The numbering window runs over the ``n`` rows the top-k returns, never over
    the whole input.
    """
    order = _order(order_by)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def sample_fraction(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Poisson sample: each row appears k times, k drawn independently with mean ``fraction``."""
    return df.sample(withReplacement=True, fraction=fraction, seed=seed)


def default_slices(df: DataFrame) -> int:
    """The session's shuffle partition count: the parallelism its shuffles use."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], num_slices: int | None = None, ordinal_col: str = "ordinal"
) -> DataFrame:
    """Add ``ordinal``, the 0-based position of each row in the order ``order_by``.

    Rows are split into ``num_slices`` ranges of the order, each range sorted
    and numbered inside its own task; a range's offset is the number of rows in
    all earlier ranges, from one count per range.  The order must be total
    (unique).  The ranged rows are checkpointed to the session's checkpoint
    folder so the counts and the numbering read the same rows.
    """
    work_root(df.sparkSession)
    order = _order(order_by)
    ranged = (
        df.repartitionByRange(num_slices or default_slices(df), *order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_slice").cast("long"), 33))
    )
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    # One row per slice: the broadcast side is bounded by num_slices.
    numbered = ranged.join(F.broadcast(offsets), "_slice")
    return numbered.withColumn(ordinal_col, F.col("_start") + F.col("_local")).drop("_slice", "_local", "_start")


def draw_ordinals(spark: SparkSession, seed: int, draws: int) -> DataFrame:
    """``draw_id`` 0..draws-1 with ``m``: the first 12 hex digits of md5('seed:draw_id') as a number."""
    ids = spark.range(draws).select(F.col("id").cast("int").alias("draw_id"))
    text = F.concat(F.lit(f"{seed}:"), F.col("draw_id").cast("string"))
    m = F.conv(F.substring(F.md5(text), 1, 12), 16, 10).cast("long")
    return ids.withColumn("m", m)


def sample_with_replacement(
    df: DataFrame,
    seed: int,
    draws: int,
    order_col: str,
    num_slices: int | None = None,
) -> DataFrame:
    """Seeded uniform draws of rows, with repeats: draw d takes row ``m(d) mod N``.

    Rows are numbered 0..N-1 by ``order_col``; ``m(d)`` is the integer of the
    first 12 hex digits of the MD5 of ``'<seed>:<d>'``.  One output row per draw,
    ``draw_id`` first.
    """
    spark = df.sparkSession
    numbered = number_rows(df, [order_col], num_slices)
    total = numbered.count()
    if total == 0:
        return numbered.select(F.lit(0).alias("draw_id"), *df.columns).limit(0)
    picks = draw_ordinals(spark, seed, draws).select(
        "draw_id", F.pmod(F.col("m"), F.lit(total)).alias("ordinal")
    )
    out = picks.join(numbered, "ordinal")
    return out.select("draw_id", *df.columns)
