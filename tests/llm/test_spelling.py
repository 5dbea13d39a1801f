"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from postflow.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _plain(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_matches_all_pairs(spark):
    draw = random.Random(4)
    counts = {}
    for _ in range(60):
        word = "".join(draw.choices("abcÿ", k=draw.randint(1, 7)))
        for _ in range(12):
            counts[word] = draw.choice([3, 3, 5, 10, 40, 300])
            at = draw.randrange(len(word) + 1)
            word = word[:at] + draw.choice(["", "a", "b", "ÿ", "𝒳"]) + word[at + draw.randint(0, 1) :] or "a"
    rows = [*counts.items(), (None, 7), (next(iter(counts)), 1)]
    table = spark.createDataFrame(rows, "word string, n long").repartition(3)
    want = _plain(counts)
    assert sum(r[1] is not None for r in want) > 100 and any(r[1] not in (None, r[2]) for r in want)
    assert {tuple(r) for r in spelling.group_variants(table).collect()} == want
    assert {tuple(r) for r in spelling.group_variants(table, blocks_at_once=40).collect()} == want
    assert spelling.group_variants(table.limit(0)).isEmpty()


def test_counted_words(spark):
    texts = [None, "", "Straße STRASSE strasse ÉTÉ été", "x" * 200_000 + " 12straße3 Straße", "étéété ÉTÉété " * 3, "tiny tiny tiny"] * 2
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    want = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts if t for w in re.findall(spelling.WORD, t))
    assert {tuple(r) for r in spelling.count_words(table).collect()} == {(w, n) for w, n in want.items() if n >= 3 and len(w) >= 5}
    assert spelling.count_words(table.limit(0)).isEmpty()
