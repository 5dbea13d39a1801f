"""Byte-level BPE with the ranks of a published vocabulary.

The vocabulary file gives every token's bytes and rank.  It is serialised as a
SentencePiece BPE model: each byte is one character of its own, a token's piece is the
string of its bytes' characters, and its score is the negative rank, so that SentencePiece
merges in order of rank.  The normaliser is the identity.  Texts are cut into pre-tokens
by the vocabulary's split pattern and each pre-token is encoded by itself; decoding maps
ids back to bytes.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The pattern that cuts texts into pre-tokens, as published with the vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: New words after which a worker forgets those it has not met since the last time, and texts it handles together.
_REMEMBERED = 1 << 17
_TEXTS_AT_ONCE = 128
#: Bytes as characters that neither normalisation nor white-space handling touches.
_CHARACTERS = {b: chr(0x100 + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` file (base64 token, blank, rank) in order of rank, from 0 without gaps.

    The session reads the file; tokens and model then travel with the job.
    """
    with open(path, "rb") as lines:
        tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [tokens[rank] for rank in range(len(tokens))]


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol-buffer message: an integer, a 32-bit float or a block of bytes."""
    kind = {int: 0, float: 5, bytes: 2}[type(value)]
    body = struct.pack("<f", value) if kind == 5 else _varint(value) if kind == 0 else _varint(len(value)) + value
    return _varint(number << 3 | kind) + body


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out) + bytes([n])


def serialise(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the tokens' ranks; the unknown piece comes last."""
    pieces = [(token.decode("latin-1").translate(_CHARACTERS), -float(rank), 1) for rank, token in enumerate(tokens)]
    pieces.append(("<unk>", 0.0, 2))
    body = b"".join(_field(1, _field(1, piece.encode()) + _field(2, score) + _field(3, kind)) for piece, score, kind in pieces)
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))  # model type BPE, size, id of <unk>
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)  # no prefix, no changes to white space
    return body + _field(2, trainer) + _field(3, normaliser)


class _Encoder:
    """Encodes texts, remembering the ids of their words as the bytes of 32-bit integers.

    A lone blank between two other characters always starts a pre-token, so texts may be
    cut at such blanks into words, and a word's ids hold wherever it occurs.
    """

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str) -> None:
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cut = regex.compile(pattern)
        self.words: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _unknown(self, cut: list[list[str]]) -> set[str]:
        """The words that have no ids yet; those met before the last clearing are taken over."""
        new = set().union(*cut).difference(self.words)
        known = {word: self.earlier[word] for word in new if word in self.earlier}
        self.words.update(known)
        return new.difference(known)

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = []
        for text in texts:
            words = text.split(" ")
            words[0] = " " + words[0]  # known apart from the same word after a blank
            cut.append(words)
        if len(self.words) > _REMEMBERED:
            self.words, self.earlier = {}, self.words
        new = self._unknown(cut)
        uneven = {w for w in new if not (bare := w.removeprefix(" ")) or bare[0].isspace() or bare[-1].isspace()}
        if uneven:  # other white space beside a blank: such a text is one word
            cut = [words if uneven.isdisjoint(words) else ["  " + text] for text, words in zip(texts, cut)]
            new = self._unknown(cut)
        pieces = {w: self.cut.findall(w[2:] if w[:2] == "  " else w[1:] if w[:1] == " " else " " + w) for w in new}
        ids = self._encode_pieces(list(set().union(*pieces.values())))
        self.words.update((w, b"".join(map(ids.__getitem__, own))) for w, own in pieces.items() if w[:2] != "  ")
        known = self.words.__getitem__
        return [b"".join(map(ids.__getitem__, pieces[w[0]]) if w[0][:2] == "  " else map(known, w)) for w in cut]

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        raw = [piece.encode() for piece in pieces]
        ids = self.processor.encode([r.decode("latin-1").translate(_CHARACTERS) for r in raw], num_threads=1)
        whole = map(self.ranks.get, raw)  # a piece that is a token is that token, whatever the merges give
        return {p: array("i", i if rank is None else [rank]).tobytes() for p, i, rank in zip(pieces, ids, whole)}


def encoder(tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> Callable[[Column | str], Column]:
    """A column function: whole text to ``array<int>`` of token ids, without special tokens.

    A null text counts as empty and gives an empty array.  Another ``pattern`` must also
    start a pre-token at each lone blank.
    """
    model = serialise(tokens)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Encoder(tokens, model, pattern)
        for texts in batches:
            for at in range(0, len(texts), _TEXTS_AT_ONCE):  # each part leaves the worker at once
                rows = known.encode([text or "" for text in texts[at : at + _TEXTS_AT_ONCE].to_pylist()])
                starts = np.concatenate(([0], np.cumsum([len(r) // 4 for r in rows]))).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return encoded


def decoder(tokens: list[bytes]) -> Callable[[Column | str], Column]:
    """A column function: ``array<int>`` of token ids to the bytes they stand for; null counts as no ids."""
    table = np.frombuffer(b"".join(tokens), np.uint8)
    sizes = np.array([len(token) for token in tokens], np.int64)
    places = np.cumsum(sizes) - sizes

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        data = []
        for at in range(0, len(flat), 1 << 20):
            part = flat[at : at + (1 << 20)]
            long = sizes[part]
            data.append(table[np.repeat(places[part] - np.cumsum(long) + long, long) + np.arange(long.sum())])
        ends = np.concatenate(([0], np.cumsum(sizes[flat])))
        rows = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))))
        buffers = [None, pa.py_buffer(ends[rows].astype(np.int32)), pa.py_buffer(np.concatenate([np.empty(0, np.uint8), *data]))]
        return pa.Array.from_buffers(pa.binary(), len(ids), buffers)

    return decoded
