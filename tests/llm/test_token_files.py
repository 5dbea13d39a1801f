"""Packed token files: exact round trips, and the ids that the tokenizer itself gives."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postflow.llm import token_files
from postflow.workspace import new_run_dir

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_packed_runs_round_trip():
    draw = np.random.default_rng(6)
    for n in (0, 1, 1023, 1024, 1025, 5000):
        for high in (1, 2, 300, 50_000, 1 << 32):
            ids = draw.integers(0, high, n)
            ids[draw.random(n) < 0.05] = (1 << 32) - 1  # far from the others
            run = token_files.pack(ids)
            assert (token_files.unpack(run) == ids).all() and len(token_files.unpack(run)) == n
            for first, last in ((0, 1), (n // 2, n // 2 + 1030), (1000, 1100), (n, n + 5)):
                assert (token_files.unpack(run, first, last) == ids[first:last]).all()
    steady = 40_000 + draw.integers(0, 16, 102_400)
    assert len(token_files.pack(steady)) < 0.6 * len(steady)  # 4 bits an id


def _odd_texts() -> list[str | None]:
    draw = random.Random(9)
    parts = [" ", " ", "  ", "   ", "\n", "\t", " ", "　", "a", "the", "don't", "'s", "12", "!?", "é", "日本", "😀", "\x1c", "\x85", "<|endoftext|>", "​", "Ġ"]
    return [None, "", " ", "x" * 50_000, "word " * 30_000] + ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(3000)]


def test_words_give_the_same_ids_as_whole_texts():
    with open(PATH, encoding="utf-8") as file:
        encoder = token_files._Encoder(file.read())
    whole = Tokenizer.from_file(PATH)
    texts = [text or "" for text in _odd_texts()]
    for at in range(0, len(texts), 100):
        got = encoder.encode(texts[at : at + 100])
        assert [ids.tolist() for ids in got] == [e.ids for e in whole.encode_batch(texts[at : at + 100], add_special_tokens=False)]
        if at % 500 == 0:
            encoder._keep_frequent()


def test_files_hold_all_documents_in_order(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT", 3000)
    texts = _odd_texts()
    rows = [(i * 7 % len(texts), text, "clash") for i, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, (3, "again", ""), (3, "again", "")], "doc_id long, text string, ids string").repartition(6)
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    folder = new_run_dir(spark, "token_files")
    token_files.write(table, folder, definition, 2)
    got = token_files.read(spark, folder).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted([r[0] for r in rows] + [3, 3])
    whole, start = Tokenizer.from_file(PATH), 0
    own = {key: text or "" for key, text, _ in rows}
    for r in got:
        assert r["start"] == start
        start += len(r["ids"])
        if r["doc_id"] != 3:
            assert r["ids"] == [*whole.encode(own[r["doc_id"]], add_special_tokens=False).ids, 2]
    packed = token_files.read(spark, folder, as_bytes=True).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in packed] == [(r["doc_id"], r["start"], r["ids"]) for r in got]
    everything = [i for r in got for i in r["ids"]]
    for first, last in ((0, 10), (2990, 7001), (start - 5, start + 5), (start, start + 5)):
        assert token_files.read_span(spark, folder, first, last).tolist() == everything[first:last]
    empty = new_run_dir(spark, "token_files")
    token_files.write(table.limit(0), empty, definition, 2)
    assert token_files.read(spark, empty).isEmpty()
    nulls = new_run_dir(spark, "token_files")
    token_files.write(table.select(F.lit(None).cast("string").alias("doc_id"), F.lit("a b").alias("text")).limit(3), nulls, definition, 2)
    assert [r["doc_id"] for r in token_files.read(spark, nulls).collect()] == [None] * 3
