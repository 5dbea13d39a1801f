"""Labelled rows for the classifiers: a fixed held-out quarter and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """True for the quarter of rows no classifier learns from: crc32 of the key's text is 2 modulo 4."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``, with a ``weight`` column.

    A rarer label keeps all its rows.  ``weight`` is the number of rows each chosen
    row stands for.  Rows without a label are left out; the result is empty if no row has one.
    The session reads one number per label.
    """
    sizes = rows.where(F.col(label).isNotNull()).groupBy(label).count()
    weights = {r[0]: max(1.0, r[1] / per_label) for r in sizes.collect()}
    if not weights:
        return rows.withColumn("weight", F.lit(1.0)).limit(0)
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])[F.col(label)]
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.withColumn("weight", weight).where(draw * F.col("weight") < 1)
