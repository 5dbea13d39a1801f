"""Token ids of a corpus in packed files, with an index for random access.

Documents are written in order of their key, each followed by an end id.  A file holds
segments of whole documents: a packed run of ids, and the keys and lengths of the
documents in it.  Within a segment, ids are stored in blocks of ``BLOCK`` ids.  A block keeps its
smallest id, and the distances from it at a width that most of them fit (patched frame of
reference); the others are listed with their places.  The starts of all blocks stand at the
front of the segment, so that a range of ids is read without unpacking the rest.

Files are Parquet with one row per segment: Spark commits them whole, any store that Spark
reaches will do, and readers fetch only the segments that hold the ids they ask for.

A packed run is little-endian: ``count`` and ``blocks`` (32 bits each), the start of each block
and the end of the last one in bytes (64 bits each), then the blocks.  A block has ``low``
(32 bits), ``width`` and ``outliers`` (16 bits each), the places (16 bits each) and distances
(32 bits each) of the outliers, and the packed distances, lowest bit first.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from postflow.llm.worker_state import kept

#: Ids in a block, and the share of a block's distances that its width must fit.
BLOCK = 1024
FITTING = 0.9
#: Ids after which a segment ends with the document at hand.
SEGMENT = 1 << 18
#: Different words whose ids a worker remembers, new words it encodes together, and bytes of text it looks up together.
_REMEMBERED = 1 << 19
_ENCODED_AT_ONCE = 1 << 14
_BYTES_AT_ONCE = 1 << 22
#: A blank at the end of a text or before white space.
_BLANK_BEFORE_SPACE = r" ([\t-\r\x1c-\x1f\x{85}\p{Z}]|\z)"


def pack(ids: np.ndarray, fitting: float = FITTING) -> bytes:
    """``ids`` (below 2**32) as one packed run."""
    count, blocks = len(ids), -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if count else 0, np.int64)
    padded[:count] = ids
    rows = padded.reshape(blocks, BLOCK)
    low = rows.min(axis=1, initial=1 << 32)
    distances = (rows - low[:, None]).astype(np.uint32)
    wanted = np.partition(distances, int((BLOCK - 1) * fitting), axis=1)[:, int((BLOCK - 1) * fitting)]
    widths = np.ceil(np.log2(wanted + 1.0)).astype(np.int64)
    outside = distances >> np.minimum(widths, 31).astype(np.uint32)[:, None] > 0
    outside[widths == 32] = False
    parts: list[bytes] = [b""] * blocks
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        inside = np.where(outside[own], 0, distances[own])
        bits = np.unpackbits(inside.view(np.uint8).reshape(len(own), BLOCK, 4), axis=2, count=int(width), bitorder="little") if width else np.empty((len(own), 0), np.uint8)
        packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        for block, body in zip(own, packed):
            at = np.flatnonzero(outside[block])
            head = struct.pack("<IHH", int(low[block]), int(width), len(at))
            parts[block] = b"".join([head, at.astype("<u2").tobytes(), distances[block, at].astype("<u4").tobytes(), body.tobytes()])
    first = 8 + 8 * (blocks + 1)
    starts = first + np.concatenate(([0], np.cumsum([len(part) for part in parts]))).astype("<u8")
    return b"".join([struct.pack("<II", count, blocks), starts.tobytes(), *parts])


def unpack(run: bytes | memoryview, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from ``first`` to before ``last`` (default: all) of a packed run; reads only their blocks."""
    count, blocks = struct.unpack_from("<II", run)
    last = count if last is None else min(last, count)
    if first >= last:
        return np.empty(0, np.int64)
    starts = np.frombuffer(run, "<u8", blocks + 1, 8).astype(np.int64)
    windows = np.ndarray(len(run), "<u8", bytes(run) + bytes(8), strides=(1,))  # eight bytes from each byte on
    out = []
    for block in range(first // BLOCK, -(-last // BLOCK)):
        at = int(starts[block])
        low, width, outliers = struct.unpack_from("<IHH", run, at)
        places = np.frombuffer(run, "<u2", outliers, at + 8)
        far = np.frombuffer(run, "<u4", outliers, at + 8 + 2 * outliers)
        distances = np.zeros(BLOCK, np.int64)
        if width:
            bit = np.arange(0, BLOCK * width, width)
            distances[:] = windows[at + 8 + 6 * outliers + (bit >> 3)] >> (bit & 7).astype(np.uint64) & np.uint64((1 << width) - 1)
        distances[places] = far
        out.append(distances + low)
    return np.concatenate(out)[first - first // BLOCK * BLOCK :][: last - first]


class _Encoder:
    """Encodes texts as the tokenizer does, remembering the ids of words.

    For byte-level tokenizers a lone blank between two other characters always starts a
    new piece, so a text may be cut there, and a word's ids hold wherever it occurs.
    New words are encoded together as one text; the ids that begin with a blank part them again.
    The first word of a text has no blank before it, and is remembered with one as its mark.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        cut = parts.get("pre_tokenizer") or {}
        self.by_words = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"] and not parts.get("normalizer")
        self.added = [token["content"] for token in parts.get("added_tokens", [])]
        vocabulary = self.tokenizer.get_vocab()
        self.blank = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.blank[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))
        self.uses = np.empty(0, np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str] | pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        texts = pa.array(texts, pa.string())
        cut = self._can_be_cut(texts)
        whole = iter(self._whole(texts.filter(pc.invert(cut)).to_pylist()))
        joined = iter(self._by_words(texts.filter(cut)))
        return [next(joined if by_words else whole) for by_words in cut.to_pylist()]

    def _can_be_cut(self, texts: pa.Array) -> pa.Array:
        """Whether a text can be cut at its blanks: white space after a blank can belong together with it."""
        if not self.by_words:
            return pa.repeat(False, len(texts))
        whole = pc.match_substring_regex(texts, _BLANK_BEFORE_SPACE)
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        return pc.invert(whole)

    def _by_words(self, texts: pa.Array) -> list[np.ndarray]:
        if not len(texts):
            return []
        if len(self.words) > _REMEMBERED:
            self._keep_frequent()
        cut = pc.split_pattern(texts, " ")
        starts, words = cut.offsets.to_numpy(), cut.values
        first = pc.binary_join_element_wise(" ", words.take(cut.offsets[:-1]), "")
        named = pa.concat_arrays([words, first]).dictionary_encode()
        places = self._places(named.dictionary)[named.indices.to_numpy()]
        places[starts[:-1]] = places[len(words) :]
        places = places[: len(words)]
        self.uses += np.bincount(places, minlength=len(self.uses))
        ids = self.ids.take(pa.array(places))
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[starts[1:-1]])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the different ``words`` stand among those remembered; new ones are encoded and added."""
        places = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().astype(np.int64)
        new, first = places < 0, pc.starts_with(words, " ").to_numpy(zero_copy_only=False)
        new = np.concatenate([np.flatnonzero(new & first), np.flatnonzero(new & ~first)])
        places[new] = len(self.words) + np.arange(len(new))
        names = words.take(pa.array(new))
        found = [self._new_ids(names.slice(at, _ENCODED_AT_ONCE).to_pylist()) for at in range(0, len(new), _ENCODED_AT_ONCE)]
        self.words, self.ids = pa.concat_arrays([self.words, names]), pa.concat_arrays([self.ids, *found])
        self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        return places

    def _new_ids(self, names: list[str]) -> pa.ListArray:
        """The ids of each of some words, those that begin a text standing before the others."""
        ids = self._whole([name[1:] for name in names if name[:1] == " "])
        lengths = [0, *map(len, ids)]
        if len(ids) < len(names):
            together = self._whole([" " + " ".join(names[len(ids) :])])[0]
            at = np.flatnonzero(self.blank[together])
            ids.append(together)
            lengths += np.diff(at, append=len(together)).tolist()
        return pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), pa.array(np.concatenate(ids)))

    def _keep_frequent(self) -> None:
        """Forget words that occurred once only; all, if most occurred several times."""
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > _REMEMBERED // 2:
            return self.forget()
        self.words, self.ids = self.words.take(pa.array(kept)), self.ids.take(pa.array(kept))
        self.uses = np.zeros(len(kept), np.int64)


def write(documents: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode each text, append ``end_id``, and write the ids as packed files in ascending order of ``key``.

    ``tokenizer`` is the JSON definition of a tokenizer; no special tokens are added.  A null
    text counts as empty; null keys come first, and rows with one key are ordered by a hash of
    their texts.  The folder gets ``segments``, one row per packed run, and ``parts``, the number
    of ids in each part of the corpus; both are written as a whole or not at all.
    """
    spread = F.xxhash64("text")
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key", spread).sortWithinPartitions("key", spread)
    schema = rows.select(F.lit(0).alias("part"), F.lit(0).cast("long").alias("first"), F.array("key").alias("keys"), F.array(F.lit(0).cast("long")).alias("ends"), F.lit(b"").alias("ids")).schema

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept("token_files", hash(tokenizer), lambda: _Encoder(tokenizer))
        first, keys, held, size = 0, [], [], 0
        for batch in batches:
            names = iter(batch["key"].to_pylist())
            for texts in _groups(batch["text"]):
                for ids in encoder.encode(texts):
                    keys.append(next(names))
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(held[-1])
                    if size >= SEGMENT:
                        yield segment(batch["key"].type, first, keys, held)
                        first, keys, held, size = first + size, [], [], 0
        if held:
            yield segment(batch["key"].type, first, keys, held)

    def segment(kind: pa.DataType, first: int, keys: list, held: list[np.ndarray]) -> pa.RecordBatch:
        row = {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "first": pa.array([first], pa.int64()),
            "keys": pa.array([keys], pa.list_(kind)),
            "ends": pa.array([np.cumsum([len(ids) for ids in held])], pa.list_(pa.int64())),
            "ids": pa.array([pack(np.concatenate(held))], pa.binary()),
        }
        return pa.record_batch(row)

    ordered.mapInArrow(packed, schema).write.parquet(f"{folder}/segments")
    segments = documents.sparkSession.read.parquet(f"{folder}/segments")
    sizes = segments.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n_ids"))
    sizes.coalesce(1).write.parquet(f"{folder}/parts")


def _groups(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in groups of about ``_BYTES_AT_ONCE`` bytes, or of one longer text."""
    before = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // _BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(texts)]
    for first, last in zip(cuts, cuts[1:]):
        yield texts.slice(first, last - first)


def segments(spark: SparkSession, folder: str) -> DataFrame:
    """The packed runs under ``folder``, ``start`` being the number of ids in the corpus before each."""
    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")  # one row per part of the corpus
    parts = spark.read.parquet(f"{folder}/parts").select("part", before.alias("before"))
    runs = spark.read.parquet(f"{folder}/segments").join(F.broadcast(parts), "part")
    return runs.select((F.col("before") + F.col("first")).alias("start"), "keys", "ends", "ids")


def read(spark: SparkSession, folder: str, key: str = "doc_id", as_bytes: bool = False) -> DataFrame:
    """Every document in the files under ``folder``: ``key``, ``start`` and its ``ids``, the end id included.

    ``start`` is the number of ids of all documents before it.  The ids are an array, or with
    ``as_bytes`` one binary value of little-endian 32-bit integers, which Spark handles faster.
    """
    runs = segments(spark, folder)
    kind = runs.schema["keys"].dataType.elementType

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ends = batch["ends"][row].values.to_numpy()
                before = np.concatenate(([0], ends))
                values = unpack(batch["ids"][row].as_buffer()).astype("<u4")
                if as_bytes:
                    ids = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer((4 * before).astype(np.int32)), pa.py_buffer(values)])
                else:
                    ids = pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(values.view(np.int32)))
                starts = batch["start"][row].as_py() + before[:-1]
                yield pa.record_batch([batch["keys"][row].values, pa.array(starts), ids], ["key", "start", "ids"])

    schema = T.StructType().add("key", kind).add("start", "long").add("ids", T.BinaryType() if as_bytes else T.ArrayType(T.IntegerType()))
    return runs.mapInArrow(documents, schema).withColumnRenamed("key", key)


def read_span(spark: SparkSession, folder: str, first: int, last: int) -> np.ndarray:
    """The ids of the corpus from place ``first`` to before ``last``, as a training loader asks for them.

    Unpacks only the blocks that hold them.
    """
    inside = (F.col("start") < last) & (F.col("start") + F.element_at("ends", -1) > first)
    found = segments(spark, folder).where(inside).select("start", "ids").orderBy("start").collect()
    spans = [unpack(r["ids"], max(0, first - r["start"]), last - r["start"]) for r in found]
    return np.concatenate([np.empty(0, np.int64), *spans])
