"""Hard negatives against a search over all pairs."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from postflow.llm import hard_negatives


def _plain(rows, is_anchor, scale=256):
    known = [(k, l, [floor(scale * x) for x in v]) for k, v, l in rows
             if k is not None and l is not None and v and all(x is not None and isfinite(x) for x in v)]
    out = set()
    for anchor, label, vector in known:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, l) for k, l, v in known if k != anchor and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, k) for s, k, l in scored if l != label and 50 * -score <= 100 * -s <= 95 * -score]
            out |= {(anchor, positive, rank, k, -score, -s) for rank, (s, k) in enumerate(near[:3], 1)}
    return out


def test_packed_scores_are_exact():
    draw = np.random.default_rng(3)
    for high, dimension in ((3, 1), (200, 64), (1 << 20, 64), (1 << 26, 3)):
        a, b = (draw.integers(-high, high, (n, dimension)) for n in (7, 11))
        assert (hard_negatives.packed_scores(a, b) == a @ b.T).all()
        assert (hard_negatives.packed_scores(abs(a), -abs(b)) == abs(a) @ -abs(b).T).all()


def test_matches_a_search_over_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + draw.normal(size=8) * 0.8).astype(np.float32).tolist(), i % 4) for i in range(700)]
    rows += [(1000 + i, rows[3][1], i % 4) for i in range(40)]  # many equal scores
    rows += [(2000, None, 1), (2010, [0.0] * 8, 2), (2020, [float("nan")] * 8, 1), (2030, [None] * 8, 1), (2040, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    rows += [(2050, [], 1), (2060, [1.0, 2.0], 1), (2061, [1.0, 2.0], 1), (2062, [1.0, 1.5], 2), (2070, [float("inf")] * 8, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("vector", F.lit("clash")).repartition(5)
    want = _plain(rows, lambda k: k % 10 == 0)
    for block_values in (hard_negatives.BLOCK_VALUES, 200):
        got = [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") % 10 == 0, block_values=block_values).collect()]
        assert len(got) == len(set(got)) and set(got) == want
    assert len(want) > 300
    assert hard_negatives.mine(table.limit(0), F.lit(True)).isEmpty()
