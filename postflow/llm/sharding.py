"""Shards of nearly equal size that keep copies of a text together.

Groups of equal texts are packed by best fit decreasing: taken by size, each enters the
fullest shard that still has room for it, found in a balanced tree of the shards' free
space.  The capacity is the smallest at which the wanted number of shards suffices.
Only large groups are packed one by one.  Small ones are first combined into bundles by
the hash of their text, so that what is packed in one place stays small at any number
of documents.  A group larger than a shard is cut into as few pieces as fit.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.workspace import work_root

#: Bundles of small groups per shard; groups larger than a bundle are packed by themselves.
BUNDLES_PER_SHARD = 128
#: Rows of a shard that are numbered in one task.
SLOT_ROWS = 50_000
#: Bytes a row takes beside its text.
ROW_BYTES = 8


class _Node:
    __slots__ = ("key", "left", "right", "height")

    def __init__(self, key: tuple[int, int], left: _Node | None = None, right: _Node | None = None) -> None:
        self.key, self.left, self.right = key, left, right
        self.height = 1 + max(_height(left), _height(right))


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _balanced(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    """A node over two trees whose heights differ by 2 at most, rotated to differ by 1."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) < _height(left.right):
            left = _Node(left.right.key, _Node(left.key, left.left, left.right.left), left.right.right)
        return _Node(left.key, left.left, _Node(key, left.right, right))
    if _height(right) > _height(left) + 1:
        if _height(right.right) < _height(right.left):
            right = _Node(right.left.key, right.left.left, _Node(right.key, right.left.right, right.right))
        return _Node(right.key, _Node(key, left, right.left), right.right)
    return _Node(key, left, right)


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _Node(key)
    if key < node.key:
        return _balanced(node.key, _insert(node.left, key), node.right)
    return _balanced(node.key, node.left, _insert(node.right, key))


def _remove(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key < node.key:
        return _balanced(node.key, _remove(node.left, key), node.right)
    if key > node.key:
        return _balanced(node.key, node.left, _remove(node.right, key))
    if node.left is None or node.right is None:
        return node.left or node.right
    least = node.right
    while least.left:
        least = least.left
    return _balanced(least.key, node.left, _remove(node.right, least.key))


def _tightest(node: _Node | None, size: int) -> tuple[int, int] | None:
    """The smallest (free space, bin) with room for ``size``."""
    best = None
    while node:
        if node.key[0] >= size:
            best, node = node.key, node.left
        else:
            node = node.right
    return best


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[int]:
    """The bin of each size, from 0; a size above the capacity gets a bin of its own."""
    sizes = list(sizes)
    free, n, bins = None, 0, [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = _tightest(free, sizes[item])
        if found:
            free = _remove(free, found)
        else:
            found, n = (max(capacity, sizes[item]), n), n + 1
        bins[item] = found[1]
        free = _insert(free, (found[0] - sizes[item], found[1]))
    return bins


def pack(sizes: Iterable[int], n_bins: int) -> list[int]:
    """Best fit decreasing into ``n_bins`` bins of the smallest capacity for which the method needs no more."""
    sizes = list(sizes)
    low = max([1, ceil(sum(sizes) / n_bins), *sizes])
    high = 2 * low
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle), default=0) < n_bins:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, high)


def shard(documents: DataFrame, n_shards: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes and ``ROW_BYTES``; a null text has none and is a
    copy of the empty text.  Shards run from 0 to ``n_shards`` - 1 and ``slot`` numbers
    a shard's rows from 0 without gaps, in an order that the keys decide.
    """
    spark = documents.sparkSession
    work_root(spark)
    value = F.coalesce(text, F.lit(""))
    rows = documents.select(
        F.col(key).alias("id"), (F.octet_length(value) + ROW_BYTES).cast("long").alias("size"), F.crc32(value.cast("binary")).alias("crc"), F.xxhash64(value).alias("hash")
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    same = ["hash", "crc", "size"]
    bundles = n_shards * BUNDLES_PER_SHARD
    # Each of these groups holds more than 1 / bundles of all bytes, so there are fewer than bundles.
    large = rows.groupBy(*same).count().where(F.col("size") * F.col("count") * bundles > total)
    pieces = F.ceil(F.col("size") * F.col("count") * n_shards / max(1, total)).cast("int")
    large = large.select(*same, pieces.alias("pieces"))
    piece = F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int")
    bundle = F.pmod(F.col("hash"), F.lit(bundles))
    unit = F.when(F.col("pieces").isNull(), F.struct(F.lit(-1).alias("piece"), bundle.alias("group")))
    unit = unit.otherwise(F.struct(piece.alias("piece"), F.xxhash64(*same).alias("group")))
    units = rows.join(F.broadcast(large), same, "left").select("id", "size", "crc", unit.alias("unit"))
    sizes = sorted(units.groupBy("unit").agg(F.sum("size").alias("n")).select("unit.piece", "unit.group", "n").collect())
    bins = pack([n for _, _, n in sizes], n_shards)
    chosen = spark.createDataFrame([((p, g), b) for (p, g, _), b in zip(sizes, bins)], "unit struct<piece int, group long>, shard int")
    placed = units.join(F.broadcast(chosen), "unit").select("id", "size", "crc", "shard")
    strips = 8 + rows.count() // (n_shards * SLOT_ROWS)
    placed = placed.withColumn("strip", F.pmod(F.xxhash64("id", F.lit("strip")), F.lit(strips)).cast("int")).checkpoint()
    earlier = Window.partitionBy("shard").orderBy("strip").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "strip").count().withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    inside = F.row_number().over(Window.partitionBy("shard", "strip").orderBy("id"))
    numbered = placed.withColumn("inside", inside).join(starts, ["shard", "strip"])
    return numbered.select(F.col("id").alias(key), "size", F.col("crc").alias("text_crc32"), "shard", (F.col("start") + F.col("inside") - 1).cast("long").alias("slot"))
