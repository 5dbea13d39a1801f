"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Near words are found from the edits of each word.  A Bloom filter of the vocabulary tells
which edits may be words, and only those are joined with the vocabulary, which removes
the filter's false positives.  The filter has a shard of blocks for each length of word;
it is sent to the tasks in parts of bounded size.

A word's hash is the exclusive or of one number per letter and place, so the hash of an edit
follows from that of the word, and all edits of a batch are hashed and looked up at once.
Only edits that delete a letter or replace it by a later one are tried: every other edit is
one of these seen from the other word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.workspace import work_root

#: What counts as a word: letters of the Latin alphabet, with accents.
WORD = r"[A-Za-zÀ-ÿ]+"
#: Bits of the filter for each word; one edit in a few hundred is then taken for a word.
BITS_PER_WORD = 24
#: Blocks of 64 bits that are sent to the tasks at once (32 MB).
BLOCKS_AT_ONCE = 1 << 22
#: Different words a task counts before it passes the counts on, and edits it looks up at once.
_COUNTED = 1 << 17
_EDITS_AT_ONCE = 1 << 20
_LOWER = {upper: upper + 32 for upper in range(65, 91)}


def count_words(texts: DataFrame, text: str = "text", pattern: str = WORD, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Each ``word`` of at least ``least_letters`` letters and its count ``n``, from ``least_count`` on.

    A-Z count as a-z; other letters stay as they are.  Null texts have no words.
    """
    find = re.compile(pattern).findall

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch[0]:
                seen.update(find(value.as_py() or ""))
                if len(seen) > _COUNTED:
                    yield from counts(seen)
                    seen.clear()
        yield from counts(seen)

    def counts(seen: Counter[str]) -> Iterator[pa.RecordBatch]:
        lower: Counter[str] = Counter()
        for word, n in seen.items():
            if len(word) >= least_letters:
                lower[word.translate(_LOWER)] += n
        yield pa.record_batch({"word": pa.array(lower.keys(), pa.string()), "n": pa.array(lower.values(), pa.int64())})

    words = texts.select(F.col(text)).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit numbers for unsigned 64-bit ``values``."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _letter_hashes(letters: np.ndarray, places: np.ndarray | int) -> np.ndarray:
    return _mixed(letters.astype(np.uint64) | (np.asarray(places, np.uint64) + np.uint64(1)) << np.uint64(21))


def by_length(words: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places in ``words``, their letters as one row of code points each) for each length of word."""
    words = words.to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]):
        own = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join([words[i] for i in own]).encode("utf-32-le"), np.uint32)
        yield own, letters.reshape(-1, length)


def _places(hashes: np.ndarray, first: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter's block of each hash, and its four bits there."""
    block = first + ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
    bits = np.zeros(hashes.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return block, bits


def edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """All edits of words of one length that delete a letter or replace it by a later one.

    Yields the place, the new letter (0: none), the length, which words have the edit, and the edits' hashes.
    """
    length = letters.shape[1]
    own = _letter_hashes(letters, np.arange(length))
    before = np.bitwise_xor.accumulate(np.hstack([np.zeros((len(letters), 1), np.uint64), own]), axis=1)
    moved = _letter_hashes(letters[:, 1:], np.arange(length - 1))
    after = np.bitwise_xor.accumulate(np.hstack([np.zeros((len(letters), 1), np.uint64), moved[:, ::-1]]), axis=1)[:, ::-1]
    for place in range(length):
        new = letters[:, place] != letters[:, place - 1] if place else np.ones(len(letters), bool)  # "aab" loses either a
        if length > 1:
            yield place, 0, length - 1, new, before[:, place] ^ after[:, place]
        rest = before[:, -1] ^ own[:, place]
        for letter, hashed in zip(alphabet, _letter_hashes(alphabet, place)):
            yield place, int(letter), length, letters[:, place] < letter, rest ^ hashed


def near_words(vocabulary: DataFrame, blocks_at_once: int = BLOCKS_AT_ONCE) -> DataFrame:
    """Each pair of words one inserted, deleted or replaced letter apart, once: ``word``, ``n``, ``near``, ``near_n``.

    ``vocabulary`` has distinct non-null words, ``word``, and ``n``.  It is read several times.
    """
    context = vocabulary.sparkSession.sparkContext
    sizes = {r[0]: r[1] for r in vocabulary.groupBy(F.length("word")).count().collect()}
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c != ''").distinct()
    alphabet = np.array(sorted(ord(r[0]) for r in letters.collect()), np.uint32)
    shards, total = {}, 0  # by length: first block, blocks
    for length, words in sorted(sizes.items()):
        shards[length] = total, ceil(words * BITS_PER_WORD / 64)
        total += shards[length][1]

    @F.arrow_udf("block long, bits long")
    def entry(words: pa.Array) -> pa.Array:
        block, bits = np.zeros(len(words), np.int64), np.zeros(len(words), np.uint64)
        for own, letters in by_length(words):
            hashes = np.bitwise_xor.reduce(_letter_hashes(letters, np.arange(letters.shape[1])), axis=1)
            block[own], bits[own] = _places(hashes, *shards[letters.shape[1]])
        return pa.StructArray.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    entries = vocabulary.select(entry("word").alias("e")).groupBy("e.block").agg(F.bit_or("e.bits").alias("bits"))

    def passing(first: int) -> DataFrame:
        """The edits that one part of the filter takes for words."""
        part = entries.where(F.col("block").between(first, first + blocks_at_once - 1)).toPandas()
        held = np.zeros(min(blocks_at_once, total - first), np.uint64)
        held[part["block"].to_numpy() - first] = part["bits"].to_numpy().view(np.uint64)
        sent = context.broadcast(held)

        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for own, letters in by_length(batch["word"]):
                    step = max(1, _EDITS_AT_ONCE // letters.shape[1])
                    for at in range(0, len(own), step):
                        yield from found_of(batch, own[at : at + step], letters[at : at + step])

        def found_of(batch: pa.RecordBatch, own: np.ndarray, letters: np.ndarray) -> Iterator[pa.RecordBatch]:
            rows, near = [], []
            for place, letter, length, has, hashes in edits(letters, alphabet):
                if length not in shards:
                    continue
                block, bits = _places(hashes, *shards[length])
                inside = has & (block >= first) & (block < first + len(sent.value))
                at = np.flatnonzero(inside)
                at = at[sent.value[block[at] - first] & bits[at] == bits[at]]
                for row in at:
                    word = batch["word"][int(own[row])].as_py()
                    near.append(word[:place] + (chr(letter) if letter else "") + word[place + 1 :])
                rows.append(own[at])
            chosen = batch.take(pa.array(np.concatenate([np.empty(0, np.int64), *rows])))
            yield pa.record_batch({"word": chosen["word"], "n": chosen["n"], "near": pa.array(near, pa.string())})

        return vocabulary.select("word", "n").mapInArrow(found, "word string, n long, near string")

    parts = [passing(first) for first in range(0, max(1, total), blocks_at_once)]
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return reduce(DataFrame.unionByName, parts).join(known, "near").select("word", "n", "near", "near_n")


def group_variants(vocabulary: DataFrame, times: float = 2, blocks_at_once: int = BLOCKS_AT_ONCE) -> DataFrame:
    """The form under which each word of ``vocabulary`` (``word``, ``n``) belongs.

    A word's ``form`` is its most frequent near word, the first in code-point order among
    equals, if it is at least ``times`` as frequent as the word; else null.  ``root`` is the
    last form reached by following forms.  Also returns ``n``, the number of near words
    ``n_near``, and ``form_n``.  Null words are left out, and of repeated rows of a word the
    one with the largest ``n`` counts.  ``times`` must be above 1, so that following forms ends.
    """
    if times <= 1:
        raise ValueError("times must be above 1")
    work_root(vocabulary.sparkSession)
    words = vocabulary.where("word is not null").groupBy("word").agg(F.max("n").cast("long").alias("n")).checkpoint()
    pairs = near_words(words, blocks_at_once)
    ends = F.array(F.struct("word", F.col("near").alias("other"), F.col("near_n").alias("m")), F.struct(F.col("near").alias("word"), F.col("word").alias("other"), F.col("n").alias("m")))
    sides = pairs.select(F.explode(ends).alias("e")).select("e.*")
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "other")).alias("best"))
    fits = -F.col("best.m") >= times * F.col("n")
    known = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.other")).alias("form"), F.when(fits, -F.col("best.m")).alias("form_n")
    ).checkpoint()
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps behind a root; counts at least double with each step, so rounds are few
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return known.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
