"""Comparing the rows that share a key, for joins of a table with itself.

Rows are dealt to tasks by key and sorted, and each task compares every row with the
ones after it under the same key, for all keys at once: first all neighbours, then all
rows two apart, and so on.  A key with more rows than one task should hold is dealt as
pairs of blocks, so that each pair of its rows still meets in exactly one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.workspace import work_root

#: Rows of one key that a single task compares; a larger key is split into blocks of this size.
BLOCK_ROWS = 20_000
#: Tasks over which the links of one id are spread.
SPREAD = 16


def deal_by_key(rows: DataFrame, key: str = "key", row_id: str = "id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Partition and sort ``rows`` so that all rows to be compared with each other are neighbours.

    Adds ``own``, ``low`` and ``high``: a row's block within its key, and the pair of
    blocks it is dealt for (all 0 for a key of at most ``block_rows`` rows).
    """
    large = rows.groupBy(key).count().where(F.col("count") > block_rows)
    if large.isEmpty():
        dealt = rows.withColumns({c: F.lit(0) for c in ("own", "low", "high")})
    else:
        blocks = large.select(key, F.ceil(F.col("count") / block_rows).cast("int").alias("_n"))
        n = F.coalesce("_n", F.lit(1))
        dealt = rows.join(blocks, key, "left").withColumn("own", F.pmod(F.xxhash64(row_id), n).cast("int"))
        dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), n - 1)))
        dealt = dealt.withColumns({"low": F.least("own", "_other"), "high": F.greatest("own", "_other")}).drop("_n", "_other")
    return dealt.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")


def whole_runs(batches: Iterable[pa.RecordBatch], key: str = "key") -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no key is cut in two; with each table goes its rows' run number."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.concat_tables([*held, pa.Table.from_batches([batch])])
        if len(table):
            runs = _run_numbers(table, key)
            cut = int(np.searchsorted(runs, runs[-1]))
            if cut:
                yield table.slice(0, cut), runs[:cut]
            held = [table.slice(cut)]
    if held:
        yield held[0], _run_numbers(held[0], key)


def _run_numbers(table: pa.Table, key: str) -> np.ndarray:
    changes = np.zeros(len(table), np.int64)
    for name in (key, "low", "high"):
        values = table[name].to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    return np.cumsum(changes)


def partners(table: pa.Table, runs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (distance, first rows) for all pairs of rows to compare: each first row with the one ``distance`` after it."""
    own = table["own"].to_numpy()
    one_block = table["low"].to_numpy() == table["high"].to_numpy()
    first = np.arange(len(runs))
    for distance in count(1):
        first = first[: np.searchsorted(first, len(runs) - distance)]
        first = first[runs[first] == runs[first + distance]]
        if not len(first):
            return
        yield distance, first[one_block[first] | (own[first] != own[first + distance])]


class Forest:
    """Groups of linked rows within one task; a group's root is its first row."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            low, high = np.minimum(self.root[a], self.root[b]), np.maximum(self.root[a], self.root[b])
            apart = low != high
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, high[apart], low[apart])
            while len(a) and not np.array_equal(up := self.root[self.root], self.root):
                self.root = up


def components(links: DataFrame) -> DataFrame:
    """The groups that ``links`` (``a``, ``b``) connect, as ``id`` and ``component``, the smallest id in reach.

    Only ids that occur in a link are returned.  Each round points every id at the
    smallest id among its neighbours, then those at theirs, until nothing changes; the
    links are aggregated before each shuffle and written to the checkpoint folder after
    each round, so neither a large group nor a lost executor is held in one place.
    """
    work_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return edges.select(F.explode(F.array("high", "low")).alias("id"), F.col("low").alias("component")).distinct()
        before = state
        as_low, as_high = (F.struct(F.col(end).alias("at"), "low", F.lit(end == "low").alias("is_low")) for end in ("low", "high"))
        ends = edges.select(F.explode(F.array(as_low, as_high)).alias("e")).select("e.*")
        least = ends.groupBy(F.col("at").alias("low")).agg(F.min("low").alias("least"), F.max("is_low").alias("is_low"))
        wide = _with_least(edges, "low", least.where("is_low and least < low")).select("high", F.coalesce("least", "low").alias("low"))
        least = wide.groupBy("high").agg(F.min("low").alias("least"), F.max("low").alias("most"))
        near = _with_least(wide, "high", least.where("least < most")).select(F.explode(F.array("high", "low")).alias("high"), F.coalesce("least", "low").alias("low"))
        edges = near.where("high > low").distinct().checkpoint()


def _with_least(edges: DataFrame, end: str, least: DataFrame) -> DataFrame:
    """``edges`` with the column ``least`` of their ``end``, null where it has none.

    All edges of a large group can meet at one id, so each id's edges are spread over
    ``SPREAD`` tasks.  ``least`` is repeated for them; it holds only ids whose edges change.
    """
    part = F.pmod(F.xxhash64("high", "low"), F.lit(SPREAD)).cast("int")
    repeated = least.select(end, "least", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    return edges.withColumn("part", part).join(repeated, [end, "part"], "left")
