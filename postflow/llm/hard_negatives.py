"""Hard negatives for contrastive training: near vectors with another label.

For each anchor, the nearest vectors of its own label are its positives, and the highest
scoring vectors of other labels within a band below a positive's score are that positive's
hard negatives.  Components are rounded down to whole numbers, so scores are exact.

Scores come from packed products: the components of several candidates are shifted to
be non-negative and laid side by side as fields of one wide integer.  One multiplication
by an anchor's component then serves all of them, and the sums are taken apart again.
A field is wide enough for its sum, so no field runs into the next.

Anchors are a chosen set of queries.  They go to the tasks in blocks of bounded size, and
every task reads its share of the table once for a block's positives and once for its
negatives, keeping only the few best rows of each anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postflow.workspace import new_run_dir

#: Components of all anchors that are sent to the tasks at once (32 MB).
BLOCK_VALUES = 1 << 22
#: Scores that a task computes at once.
_SCORES_AT_ONCE = 1 << 21
#: Stands for "no row" among scores; real ones are smaller than 2**57.
_NONE = np.iinfo(np.int64).min


def packed_scores(anchors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``anchors`` with each row of ``others``, exactly.

    Both hold 64-bit integers.  The wide integer is a double's 53 bits if at least two
    fields fit there, since those multiply fastest, else 63 bits.
    """
    low_anchor, low_other = int(anchors.min(initial=0)), int(others.min(initial=0))
    raised, fields = anchors - low_anchor, others - low_other
    width = max(1, (int(raised.max(initial=0)) * int(fields.max(initial=0)) * anchors.shape[1]).bit_length())
    bits, kind = (53, np.float64) if 2 * width <= 53 else (63, np.int64)
    count = bits // width
    packed = np.zeros((-(-len(others) // count), anchors.shape[1]), np.int64)
    for i in range(count):
        part = fields[i::count]
        packed[: len(part)] |= part << (i * width)
    product = (raised.astype(kind) @ packed.astype(kind).T).astype(np.int64)
    scores = np.empty((len(anchors), len(packed) * count), np.int64)
    for i in range(count):
        scores[:, i::count] = product >> (i * width) & ((1 << width) - 1)
    return scores[:, : len(others)] + low_other * raised.sum(axis=1)[:, None] + low_anchor * others.sum(axis=1)


def whole_vectors(rows: pa.Table, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, whole-number vectors) for each length of vector, in order of id.

    Left out are vectors with null or non-finite components or without any, and those so
    long that a score could pass 57 bits.
    """
    vectors, ids, labels = rows["vector"].combine_chunks(), rows["id"].to_numpy(), np.array(rows["label"].to_pylist(), object)
    lengths = np.array(vectors.value_lengths())
    for dimension in np.unique(lengths[lengths > 0]):
        own = np.flatnonzero(lengths == dimension)
        own = own[np.argsort(ids[own], kind="stable")]
        values = np.floor(vectors.take(pa.array(own)).flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
        values = values.reshape(-1, dimension)
        sound = (np.abs(values) <= 2**27 / dimension**0.5).all(axis=1)  # false for NaN too
        yield ids[own][sound], labels[own][sound], values[sound].astype(np.int64)


class _Best:
    """The ``k`` best (score, id) of each row, higher scores first, then smaller ids."""

    def __init__(self, rows: int, k: int) -> None:
        self.scores = np.full((rows, k), _NONE)
        self.ids = np.zeros((rows, k), np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a column of ``scores`` for each of ``ids``, which ascend; ``scores`` is used up."""
        k, row = self.scores.shape[1], np.arange(len(scores))
        new_scores, new_ids = [self.scores], [self.ids]
        for _ in range(min(k, len(ids))):
            at = scores.argmax(axis=1)  # the first, so the smallest id
            new_scores.append(scores[row, at][:, None])
            new_ids.append(ids[at][:, None])
            scores[row, at] = _NONE
        both, ids = np.hstack(new_scores), np.hstack(new_ids)
        order = np.lexsort((ids, -np.maximum(both, _NONE + 1)), axis=-1)[:, :k]
        self.scores, self.ids = np.take_along_axis(both, order, 1), np.take_along_axis(ids, order, 1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, score and id of all that were found."""
        row, at = np.nonzero(self.scores != _NONE)
        return row, self.scores[row, at], self.ids[row, at]


def _scored(batches: Iterable[pa.RecordBatch], blocks: dict, codes: dict, scale: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of the rows: its length of vector, ids, whether labels are the anchors' own, and scores."""
    for batch in batches:
        for ids, labels, vectors in whole_vectors(pa.Table.from_batches([batch]), scale):
            if (dimension := vectors.shape[1]) not in blocks:
                continue
            labels = np.array([codes.get(label, -1) for label in labels], np.int64)
            _, own, anchors = blocks[dimension]
            step = max(1, _SCORES_AT_ONCE // len(anchors))
            for at in range(0, len(ids), step):
                part = slice(at, at + step)
                yield dimension, ids[part], own[:, None] == labels[part], packed_scores(anchors, vectors[part])


def mine(
    vectors: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` holds.

    A component ``x`` counts as ``floor(scale * x)``.  Positives are the ``positives``
    other rows of the anchor's label with the highest scores; a positive's negatives are the
    ``negatives`` highest scoring rows of other labels from ``band[0]`` to ``band[1]`` percent
    of its score.  Ties go to the smaller key.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``key`` is an integer column.  Rows with a null key, label or vector, or a null or
    non-finite component, take no part, nor do vectors with a component beyond
    ``2**27 / scale`` divided by the root of their length.  Vectors are compared with those
    of equal length only.  A row stored several times can be found several times; as an
    anchor it counts once, and of different rows under one key the smallest does.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), anchor.alias("anchor"))
    rows = rows.where("id is not null and label is not null and vector is not null")
    asked = rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    folder = new_run_dir(spark, "hard_negatives")
    asked.write.parquet(f"{folder}/anchors")
    asked = spark.read.parquet(f"{folder}/anchors")
    rows = rows.drop("anchor")
    blocks = ceil((asked.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0) / block_values)
    for number in range(max(1, blocks)):
        block = asked.where(F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))) == number).toArrow()
        found = _mine_block(rows, block, scale, positives, negatives, band)
        found.write.parquet(f"{folder}/found/block={number}")
    return spark.read.schema(found.schema).parquet(f"{folder}/found").select(*found.columns)


def _mine_block(rows: DataFrame, asked: pa.Table, scale: int, positives: int, negatives: int, band: tuple[int, int]) -> DataFrame:
    """The negatives of the anchors in ``asked``, by two readings of ``rows``."""
    context = rows.sparkSession.sparkContext
    codes = {label: code for code, label in enumerate(set(asked["label"].to_pylist()))}
    blocks = {}  # by length of vector: ids, codes of labels, vectors
    for ids, labels, vectors in whole_vectors(asked, scale):
        if len(ids):
            blocks[vectors.shape[1]] = ids, np.array([codes[label] for label in labels]), vectors
    sent = context.broadcast(blocks)

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {d: _Best(len(ids), positives) for d, (ids, _, _) in sent.value.items()}
        for dimension, ids, same, scores in _scored(batches, sent.value, codes, scale):
            anchors = sent.value[dimension][0]
            best[dimension].offer(np.where(same & (anchors[:, None] != ids), scores, _NONE), ids)
        for dimension, (anchors, _, _) in sent.value.items():
            row, score, other = best[dimension].found()
            yield pa.record_batch({"anchor_id": anchors[row], "score": score, "positive_id": other})

    near = rows.mapInArrow(nearest, "anchor_id long, score long, positive_id long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id"))
    near = near.withColumn("place", place - 1).where(F.col("place") < positives).toPandas()
    chosen = {}
    for dimension, (anchors, _, _) in blocks.items():
        score, other = np.full((positives, len(anchors)), _NONE), np.zeros((positives, len(anchors)), np.int64)
        own = near[np.isin(near["anchor_id"], anchors)]
        at = np.searchsorted(anchors, own["anchor_id"])
        score[own["place"], at], other[own["place"], at] = own["score"], own["positive_id"]
        chosen[dimension] = score, other
    positive = context.broadcast(chosen)

    def below(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {d: [_Best(len(ids), negatives) for _ in range(positives)] for d, (ids, _, _) in sent.value.items()}
        for dimension, ids, same, scores in _scored(batches, sent.value, codes, scale):
            scores[same] = _NONE
            for score, own in zip(positive.value[dimension][0], best[dimension]):
                known = np.where(score == _NONE, 0, score)
                least, most = -(-band[0] * known // 100), np.where(score == _NONE, _NONE, band[1] * known // 100)
                own.offer(np.where((scores >= least[:, None]) & (scores <= most[:, None]), scores, _NONE), ids)
        for dimension, (anchors, _, _) in sent.value.items():
            for place, (score, other, own) in enumerate(zip(*positive.value[dimension], best[dimension])):
                row, found, ids = own.found()
                columns = anchors[row], np.full(len(row), place), other[row], ids, score[row], found
                yield pa.record_batch([pa.array(c) for c in columns], names)

    names = ["anchor_id", "place", "positive_id", "negative_id", "positive_score", "negative_score"]
    found = rows.mapInArrow(below, ", ".join(f"{name} long" for name in names))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
