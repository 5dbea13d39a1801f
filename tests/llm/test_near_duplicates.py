"""Near-duplicate texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postflow.llm import pairs, simhash, vector_dedup


def smallest_in_reach(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def plain_fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(" " if c in " \t\n\v\f\r" else c for c in lower).split(" ")
    words = [w for w in words if w]
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_texts_match_all_pairs(spark):
    draw = random.Random(1)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [None, "", " \t", "One", "one two", "ÄÖ É x y\x1fz", "a b c " * 40]
    for _ in range(60):
        words = draw.choices(vocabulary, k=400)
        texts.append(" ".join(words))
        for _ in range(2):
            words[draw.randrange(400)] = "new"
            texts.append(" ".join(words).title())
    ids = list(range(100, 100 + len(texts)))
    rows = spark.createDataFrame([*zip(ids, texts), (ids[0], None)], "doc_id long, text string")
    got = simhash.near_duplicates(rows.withColumn("value", F.lit(1)).withColumn("id", F.lit("x"))).collect()
    assert len(got) == len(ids) + 1
    prints = {i: plain_fingerprint(t) for i, t in zip(ids, texts)}
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    group = smallest_in_reach(ids, links)
    assert len(links) > 30
    for r in got:
        assert (r["fingerprint"] % 2**64, r["component_id"]) == (prints[r["doc_id"]], group[r["doc_id"]])


@pytest.mark.parametrize("block_rows", [20_000, 50])
def test_fingerprints_within_distance(spark, monkeypatch, block_rows):
    """Also where many values share a key, so that it is compared in blocks."""
    monkeypatch.setattr(pairs.deal_by_key, "__defaults__", ("key", "id", block_rows))
    draw = random.Random(2)
    values = set()
    for _ in range(40):
        value = draw.getrandbits(64)
        for _ in range(10):
            values.add(value)
            for _ in range(draw.randint(1, 5)):
                value ^= 1 << draw.randrange(64)
    values |= {1 << k for k in range(64)}
    rows = {i: v for i, v in enumerate(sorted(values))}
    table = spark.createDataFrame([(i, v - 2**64 if v >> 63 else v) for i, v in rows.items()], "id long, value long")
    links = [(a, b) for a in rows for b in rows if a < b and (rows[a] ^ rows[b]).bit_count() <= 3]
    linked = {i for link in links for i in link}
    wanted = {i: c for i, c in smallest_in_reach(rows, links).items() if i in linked}
    assert {r["id"]: r["component"] for r in simhash.link_fingerprints(table).collect()} == wanted


def test_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((60, 32))
    x = np.repeat(centres, 6, axis=0) + draw.standard_normal((360, 32)) * np.repeat(draw.uniform(0.05, 0.4, 60), 6)[:, None]
    x = np.vstack([x, x[:5], x[:5] * 3])
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*map(list, x.tolist()), *odd])]
    got = {r["vec_id"]: r for r in vector_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.argwhere(near)
    found = sum(got[i]["n_links"] for i in range(len(x)))
    assert len(got) == len(rows) and 0.98 * len(links) <= found <= len(links)
    assert all(got[i]["n_links"] <= near[i].sum() for i in range(len(x)))
    group = smallest_in_reach(range(len(x)), links.tolist())
    assert np.mean([got[i]["component_id"] == group[i] for i in range(len(x))]) >= 0.98
    for i in range(len(x), len(rows)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)


def test_groups_of_links(spark):
    """A star around one id, a long chain, random links, repeats and links to oneself."""
    draw = random.Random(4)
    links = [(1000, k) for k in range(1001, 1400)] + [(5, 1200)] + [(k, k + 1) for k in range(2000, 2050)]
    links += [(draw.randrange(3000, 3200), draw.randrange(3000, 3200)) for _ in range(120)] + [(7, 7), (5, 1200)]
    ids = {i for link in links if link[0] != link[1] for i in link}
    got = {r["id"]: r["component"] for r in pairs.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == smallest_in_reach(ids, [link for link in links if link[0] != link[1]])


def test_empty_tables(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    assert vector_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()


def test_collisions_are_counted_within_cells(monkeypatch):
    draw = np.random.default_rng(1)
    places, runs = draw.normal(size=(500, 32)).astype(np.float32), np.sort(np.arange(500) % 23)
    counts = (np.abs(places[:, None] - places[None]) <= 0.9).sum(axis=2)
    want = {(a, b) for a in range(500) for b in range(a + 1, 500) if runs[a] == runs[b] and counts[a, b] >= 17}
    for at_once in (1 << 21, 300):
        monkeypatch.setattr(vector_dedup, "_PAIRS_AT_ONCE", at_once)
        got = [pair for a, b in vector_dedup.colliding(places, runs, 0.9, 17) for pair in zip(a.tolist(), b.tolist())]
        assert len(got) == len(want) and set(got) == want
