"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two vectors with a cosine of at least ``min_cosine`` lie close on most random lines.
Every vector is projected on many lines.  Coarse cells of a few lines each (which side
of the origin a vector falls on) deal vectors to tasks, in enough tables that a pair at
the smallest cosine shares a cell with probability ``recall``.  A task sorts its vectors
along every line and finds the window around each vector by binary search.  Each vector
in the window collides with the one at its centre.  Pairs are candidates if they collide on
at least as many lines as all but a few in a thousand true pairs do, and candidates are
kept if their exact cosine, in double precision, is high enough.  Equal vectors are
merged first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import acos, ceil, comb, erf, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.pairs import Forest, components, deal_by_key, whole_runs
from postflow.workspace import work_root

MIN_COSINE = 0.9
#: Chance that a pair at exactly the smallest cosine shares a cell; closer pairs have a higher one.
RECALL = 0.995
#: Lines on which collisions are counted, and the share of true pairs that may miss the count.
LINES = 32
MISSED = 0.001
#: Vectors a cell should hold, from which the number of cells follows.
CELL_ROWS = 16
#: Vectors of one cell that a single task compares; a larger cell is split into blocks of this size.
BLOCK_ROWS = 4000
#: Pairs whose collisions a task counts at once.
_PAIRS_AT_ONCE = 1 << 21


def table_sizes(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Lines per cell, so that cells stay small at any number of rows, and tables of cells for the wanted recall."""
    lines = min(48, max(1, round(log2(max(2, rows) / CELL_ROWS))))
    together = (1 - acos(min_cosine) / pi) ** lines
    return lines, ceil(log(1 - recall) / log(1 - together))


def needed_collisions(min_cosine: float, lines: int = LINES, missed: float = MISSED) -> tuple[float, int]:
    """Half the window's width, and the collisions that all but ``missed`` of the pairs at ``min_cosine`` reach."""
    spread = sqrt(2 - 2 * min_cosine)
    inside, below = erf(2 / sqrt(2)), 0.0
    for least in range(lines + 1):
        below += comb(lines, least) * inside**least * (1 - inside) ** (lines - least)
        if below > missed:
            return 2 * spread, least
    return 2 * spread, lines


def colliding(places: np.ndarray, runs: np.ndarray, window: float, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one run that lie within ``window`` of each other on at least ``least`` lines.

    ``places`` has a row per vector and a column per line; ``runs`` numbers the cells, in
    order.  Each pair comes once, its earlier row first.
    """
    low = places.min(axis=0)
    shift = runs[:, None] * (places.max(axis=0) - low + 2 * window + 1) + (places - low)  # cells lie apart on every line
    order = np.argsort(shift, axis=0, kind="stable")
    lines = [(shift[own, line], own) for line, own in enumerate(order.T)]
    after = np.searchsorted(runs, runs, "right") - np.arange(len(runs)) - 1  # later rows of the same cell
    first = 0
    while first < len(runs):
        slots = np.cumsum(after[first:])
        last = first + max(1, int(np.searchsorted(slots, _PAIRS_AT_ONCE, "right")))
        slots = slots[: last - first] - after[first:last]
        counts = np.zeros(int(slots[-1] + after[last - 1]), np.uint8)
        for line, (ordered, own) in enumerate(lines):
            centre = shift[first:last, line]
            start, end = np.searchsorted(ordered, centre - window), np.searchsorted(ordered, centre + window, "right")
            inside = end - start
            row = np.repeat(np.arange(last - first), inside)
            other = own[np.repeat(start - np.cumsum(inside) + inside, inside) + np.arange(len(row))] - first
            later = other > row
            counts[slots[row[later]] + other[later] - row[later] - 1] += 1  # a pair occurs once on a line
        found = np.flatnonzero(counts >= least)
        row = np.searchsorted(slots, found, "right") - 1
        yield first + row, first + row + 1 + found - slots[row]
        first = last


def _projections(dimension: int, n: int) -> np.ndarray:
    return np.random.default_rng([dimension, n]).standard_normal((dimension, n))


def _unit(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def near_duplicates(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", min_cosine: float = MIN_COSINE, recall: float = RECALL
) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors with a cosine of at least ``min_cosine``, copies
    included; ``component_id`` is the smallest key in reach over links and ``kept`` marks
    the row that has it.  Vectors that are null, empty, zero or hold a null or a non-finite
    number link with nothing, nor do vectors of different length.  Rows with a null key
    have no links and a null component.
    """
    work_root(vectors.sparkSession)
    x = F.col(vector)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(key).alias("id"), F.when(sound & F.col(key).isNotNull(), x).alias("vector"))
    classes = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    lines, tables = table_sizes(classes.count(), min_cosine, recall)
    window, least = needed_collisions(min_cosine)

    @F.arrow_udf("array<long>")
    def cells(batch: pa.Array) -> pa.Array:
        out: list = [None] * len(batch)
        sizes = np.array(batch.value_lengths())
        for dimension in np.unique(sizes):
            own = np.flatnonzero(sizes == dimension)
            sides = _unit(batch.take(pa.array(own)), dimension) @ _projections(dimension, lines * tables) > 0
            codes = sides.reshape(-1, tables, lines) @ (1 << np.arange(lines)) * tables + np.arange(tables)
            for row, code in zip(own, codes * 4096 + dimension % 4096):
                out[row] = code
        return pa.array(out, pa.list_(pa.int64()))

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, runs in whole_runs(batches):
            lengths = np.array(cell["vector"].combine_chunks().value_lengths())
            for dimension in np.unique(lengths):
                own = np.flatnonzero(lengths == dimension)
                table = cell.take(pa.array(own))
                yield _linked(table, runs[own], int(dimension))

    def _linked(table: pa.Table, runs: np.ndarray, dimension: int) -> pa.RecordBatch:
        ids, copies, at = table["id"].to_numpy(), table["copies"].to_numpy(), table["table"].to_numpy()
        unit, forest, found = _unit(table["vector"], dimension), Forest(len(runs)), np.zeros(len(runs), np.int64)
        cuts = _projections(dimension, lines * tables)
        places = (unit @ cuts[:, :LINES] if lines * tables >= LINES else unit @ _projections(dimension, LINES)).astype(np.float32)
        codes = np.full((len(runs), tables), -1)

        def first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            """The first table in which each pair shares a cell: only there is its link counted."""
            both = np.concatenate((a, b))
            if len(new := np.unique(both[codes[both, 0] < 0])):
                codes[new] = (unit[new] @ cuts > 0).reshape(-1, tables, lines) @ (1 << np.arange(lines))
            return np.argmax(codes[a] == codes[b], axis=1)

        block, one_block = table["own"].to_numpy(), table["low"].to_numpy() == table["high"].to_numpy()
        for a, b in colliding(places, runs, window, least):
            here = one_block[a] | (block[a] != block[b])  # other pairs of a large cell meet in another task
            a, b = a[here], b[here]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
            a, b = a[near], b[near]
            if len(a):
                forest.link(a, b)
                counted = first_shared(a, b) == at[a]
                a, b = a[counted], b[counted]
                np.add.at(found, a, copies[b])
                np.add.at(found, b, copies[a])
        linked = np.flatnonzero((found > 0) | (forest.root != np.arange(len(runs))))
        return pa.record_batch({"id": ids[linked], "peer": ids[forest.root[linked]], "links": found[linked]})

    dealt = deal_by_key(classes.select("id", "copies", "vector", F.posexplode(cells("vector")).alias("table", "key")), block_rows=BLOCK_ROWS)
    found = dealt.mapInArrow(links, "id long, peer long, links long").checkpoint()
    groups = components(found.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(totals, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")
    )
    out = rows.join(known, "vector", "left").select(
        F.col("id").alias(key),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return out.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
