"""Near-duplicate texts by SimHash fingerprints a few bits apart.

A text's fingerprint has a 64-bit majority vote over the hashes of its word shingles.
Texts link if their fingerprints differ in at most ``max_distance`` bits.  Equal
fingerprints are merged first.  The rest meet by blocks of bits: with two blocks more
than bits may differ, two near fingerprints agree in at least two blocks, so they share
the key of one pair of blocks, and every link is found.  Within a key, the distances of
many pairs are counted at once over vertical bit planes (see ``near_pairs``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postflow.llm.pairs import Forest, components, deal_by_key, partners, whole_runs
from postflow.workspace import work_root

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Hashes counted at once, so that a very long text needs no more memory than a short one.
_CHUNK = 1 << 16
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()  # ASCII letters and ASCII white space only
    if not words:
        return 0
    ends = max(1, len(words) - shingle_words + 1)
    ones = np.zeros((8, 8), np.int64)
    for at in range(0, ends, _CHUNK):
        last = min(ends, at + _CHUNK)
        shingles = zip(*(words[at + k : last + k] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.fromiter((xxh64_intdigest(s, 42) for s in map(b" ".join, shingles)), np.uint64, last - at)
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            ones[k] += np.bincount(column, minlength=256) @ _BITS_OF_BYTE
    return int(np.packbits(ones.ravel() * 2 > ends, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a whole text as a signed 64-bit number; 0 for a null text or one without words.

    Words are split at ASCII white space with A-Z in lower case.  A shingle is
    ``shingle_words`` words joined by blanks (all words of a shorter text), repeats
    included, hashed by XXH64 with seed 42.  A bit is set if it is in over half the hashes.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t.as_py() or b"", shingle_words) for t in pc.cast(texts, pa.binary())], pa.int64())

    return fingerprints(text)


def near_pairs(values: np.ndarray, distance: int, first: np.ndarray, max_distance: int, planes: list[int]) -> np.ndarray:
    """Those of the rows ``first`` whose value differs in at most ``max_distance`` bits from the one ``distance`` after it.

    ``planes`` holds bit k of all values as one long integer.  A plane and its shifted
    self give bit k's difference for all pairs in one operation; carry-save counters add
    them up, starting so that a pair overflows when it passes ``max_distance``.  The
    planes that are left are skipped as soon as every pair has overflowed.
    """
    open_pairs = np.zeros(len(values), bool)
    open_pairs[first] = True
    near = _as_integer(open_pairs)
    start = (1 << max_distance.bit_length()) - 1 - max_distance
    counters = [near if start >> k & 1 else 0 for k in range(max_distance.bit_length())]
    for plane in planes:
        carry = (plane ^ (plane >> distance)) & near
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        near &= ~carry
        if not near:
            return first[:0]
    return np.flatnonzero(np.unpackbits(np.frombuffer(near.to_bytes(len(values) // 8 + 1, "little"), np.uint8), bitorder="little"))


def _as_integer(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def bit_planes(values: np.ndarray) -> list[int]:
    """Bit k of all values as one integer, for each k."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return [_as_integer(row) for row in bits.T]


def link_fingerprints(marked: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Connect ``id`` and ``value`` (unique fingerprints) into groups: ``id``, ``component``, for ids with a link."""
    n = max_distance + 2
    edges = [64 * k // n for k in range(n + 1)]
    block = [F.shiftrightunsigned("value", a).bitwiseAND(F.lit((1 << b - a) - 1)) for a, b in zip(edges, edges[1:])]
    keys = F.array(*[F.xxhash64(F.lit(k), block[a], block[b]) for k, (a, b) in enumerate(combinations(range(n), 2))])

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, runs in whole_runs(batches):
            values, ids, forest, planes = table["value"].to_numpy(), table["id"].to_numpy(), Forest(len(runs)), None
            for distance, first in partners(table, runs):
                planes = planes or bit_planes(values)
                near = near_pairs(values, distance, first, max_distance, planes)
                forest.link(near, near + distance)
            linked = np.flatnonzero(forest.root != np.arange(len(runs)))
            yield pa.record_batch({"a": ids[linked], "b": ids[forest.root[linked]]})

    dealt = deal_by_key(marked.select("id", "value", F.explode(keys).alias("key")))
    return components(dealt.mapInArrow(links, "a long, b long"))


def near_duplicates(
    documents: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per row of ``documents``: ``key``, its ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest key reachable over links, the row's own included.
    Rows with a null text or no words have fingerprint 0, which links like any other.
    Rows with a null key come back as their own group, with a null ``component_id``.
    """
    work_root(documents.sparkSession)
    marked = documents.select(F.col(key).alias("id"), fingerprint(text, shingle_words).alias("value")).checkpoint()
    classes = marked.where("id is not null").groupBy("value").agg(F.min("id").alias("id"))
    groups = classes.join(link_fingerprints(classes, max_distance), "id", "left")
    groups = groups.select("value", F.coalesce("component", "id").alias("component_id"))
    joined = marked.join(groups, "value", "left")
    return joined.select(
        F.col("id").alias(key), F.col("value").alias("fingerprint"), F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")
    )
