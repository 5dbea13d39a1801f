"""Mixing sources towards even weights by temperature, without losing a document.

Each source's share of the tokens is raised to an exponent between 1 (as it is) and 0
(all sources alike), and the results are normalised to weights.  The exponent is bisected
to the first that reaches a target entropy, or the last whose repetition stays within a
limit.  The token budget is the smallest at which every document appears at least once.
Each source's documents are dealt to blocks; a source is read in passes, each a new
permutation of its blocks, and its last pass stops where its budget is used up.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.workspace import work_root

#: Passes over a source's documents, at most.
MAX_REPEATS = 2.0
#: Share of the entropy of equal weights at which the mix is even enough.
TARGET_ENTROPY = 0.98
BLOCKS = 64
#: Rows of the plan (a row per source and block) up to which it is broadcast.
BROADCAST_ROWS = 200_000


def temperature_weights(tokens: Sequence[float], target_entropy: float = TARGET_ENTROPY, max_repeats: float = MAX_REPEATS) -> tuple[float, list[float]]:
    """The exponent and the weights of sources with these (positive) token counts."""
    shares = [t / sum(tokens) for t in tokens]

    def weights(exponent: float) -> list[float]:
        logs = [exponent * log(s) for s in shares]
        raw = [exp(x - max(logs)) for x in logs]
        return [r / sum(raw) for r in raw]

    def done(exponent: float) -> bool:
        w = weights(exponent)
        even = len(w) < 2 or -sum(x * log(x) for x in w if x) >= target_entropy * log(len(w))
        gains = [x / s for x, s in zip(w, shares)]
        return even or max(gains) >= max_repeats * min(gains)

    high, low = 1.0, 0.0
    if done(high):
        return high, weights(high)
    for _ in range(50):
        middle = (high + low) / 2
        high, low = (high, middle) if done(middle) else (middle, low)
    return high, weights(high)


def mix(
    documents: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    tokens: Column | None = None,
    target_entropy: float = TARGET_ENTROPY,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with one row per appearance in the mix, and two columns more.

    ``mix_pass`` counts a document's appearances from 0, and ``mix_place``, from 0 to
    below 1, is its place in the stream: read in that order, every stretch has the mix's
    weights.  Columns of these names in the input are replaced.  ``tokens`` gives a row's
    size, by default the UTF-8 bytes of ``text`` and one more, so that empty texts count.
    Rows without a source are a source of their own.
    """
    spark = documents.sparkSession
    work_root(spark)
    size = tokens if tokens is not None else F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    block = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    sums = documents.select(F.col(source).cast("string").alias("s"), block.alias("b"), size.cast("double").alias("n")).groupBy("s", "b").agg(F.sum("n"))
    blocks: dict[str | None, dict[int, float]] = {}
    for s, b, n in sums.collect():
        blocks.setdefault(s, {})[b] = n
    names = sorted(blocks, key=lambda s: (s is not None, s))
    totals = [sum(blocks[s].values()) for s in names]
    plan = []
    weights = temperature_weights(totals, target_entropy, max_repeats)[1] if names else []
    budget = max((t / w for t, w in zip(totals, weights)), default=0.0)
    for s, total, weight in zip(names, totals, weights):
        own, used, places = sorted(blocks[s].items()), 0.0, {}
        limit = max(total, budget * weight)
        order = random.Random(f"{seed}:{s}")
        while used < limit * (1 - 1e-9):
            for b, n in order.sample(own, len(own)):
                if used + n / 2 <= limit or used < total * (1 - 1e-9):
                    places.setdefault(b, []).append((used / limit, n / limit))
                used += n
        plan += [(s, b, [{"at": min(at, 1 - 1e-9), "width": width} for at, width in p]) for b, p in places.items()]
    table = spark.createDataFrame(plan, "s string, b int, p array<struct<at double, width double>>")
    table = F.broadcast(table) if len(plan) <= BROADCAST_ROWS else table
    kept = [c for c in documents.columns if c not in ("mix_pass", "mix_place")]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(source).cast("string").alias("rs"), block.alias("rb"), F.xxhash64(F.lit(seed), F.col(key)).alias("h"))
    dealt = rows.join(table, F.col("rs").eqNullSafe(F.col("s")) & (F.col("rb") == F.col("b"))).select("row", "h", F.posexplode("p").alias("n", "p"))
    inside = F.pmod(F.xxhash64("h", "n"), F.lit(1 << 20)) / float(1 << 20)
    place = F.least(F.col("p.at") + inside * F.col("p.width"), F.lit(1 - 1e-9))
    return dealt.select(*[F.col("row")[c].alias(c) for c in kept], F.col("n").alias("mix_pass"), place.alias("mix_place"))
