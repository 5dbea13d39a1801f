"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated.

The features of a text are the densities of toxic words from a lexicon that is learned
from labelled texts, how often such words stand near a second-person pronoun, the
shares of capitals and of emphatic punctuation, and the rate of words disguised by digits
or signs.  Isotonic regression on labelled rows that the trees have not seen turns
the trees' output into a probability.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.training import bounded_sample
from postflow.workspace import work_root

#: Labelled rows of each label that the model learns from.
PER_LABEL = 4000
#: Entries the lexicon holds unless ``fit`` is told otherwise, and the labelled toxic texts that must contain one.
LEXICON_SIZE = 5000
LEAST_TEXTS = 5
#: Scores from which a text counts as toxic.
THRESHOLD = 0.3
#: Words between a toxic word and a pronoun that addresses the reader.
REACH = 5
#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer eure tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split()
)
#: Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

FEATURES = ["hits", "density", "severity", "distinct", "addressed", "capitals", "emphasis", "disguised"]
_STEMS = (4, 5, 6, 7, 8)
#: Words whose weights a worker remembers.
_REMEMBERED = 1 << 16
_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$!*]+[^\W\d_]+)+")


class _Weights(dict):
    """Toxic weight by word: that of the word itself or of its heaviest stem."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        found = max([self.lexicon.get(word + "$", 0.0), *(self.lexicon.get(word[:k], 0.0) for k in _STEMS if len(word) >= k)])
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = found
        return found


def _measure(text: str, weights: _Weights) -> list[float]:
    words = _WORD.findall(lower := text.lower())
    disguised = _DISGUISED.findall(lower)
    found = np.fromiter(map(weights.__getitem__, words), np.float32, len(words))
    plain = sum(weights["".join(_WORD.findall(w.translate(DISGUISES)))] > 0 for w in disguised)
    at, n = np.flatnonzero(found), max(1, len(words))
    addressed = 0
    if len(at):
        called = np.array([i for i, w in enumerate(words) if w in SECOND_PERSON], np.int64)
        addressed = int(((np.searchsorted(called, at + REACH, "right") - np.searchsorted(called, at - REACH)) > 0).sum())
    capitals = sum(map(len, re.findall(r"[A-ZÀ-ÖØ-Þ]{2,}", text)))
    marks = text.count("!") + text.count("?")
    hits = len(at) + plain
    distinct = len({words[i] for i in at})
    return [hits, hits / n, float(found.sum()), distinct, addressed / n, capitals / max(1, len(text)), marks / n, len(disguised) / n]


def measure(lexicon: dict[str, float], text: Column | str) -> Column:
    """The dense features of a whole text as a struct; a null text counts as empty."""

    @F.arrow_udf(", ".join(f"{f} double" for f in FEATURES))
    def measured(texts: pa.Array) -> pa.Array:
        rows = np.array([_measure(t.as_py() or "", weights) for t in texts], np.float64).reshape(-1, len(FEATURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], FEATURES)

    weights = _Weights(lexicon)
    return measured(text)


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Words (ending in ``$``) and stems that are far more frequent in toxic texts, with their log odds.

    ``sample`` has ``text``, ``label`` and ``weight``.  Each text counts once for a word.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    forms = lambda w: F.array(F.concat(w, F.lit("$")), *[F.when(F.length(w) >= k, F.substring(w, 1, k)) for k in _STEMS])
    seen = sample.select("label", "weight", F.explode(F.array_distinct(F.flatten(F.transform(words, forms)))).alias("form")).where("length(form) > 3")
    toxic = F.col("label") == 1
    sums = [F.count(F.when(toxic, 1)).alias("n"), F.sum(F.when(toxic, F.col("weight")).otherwise(0.0)).alias("bad"), F.sum(F.when(toxic, 0.0).otherwise(F.col("weight"))).alias("good")]
    totals = sample.agg(*sums).first()
    if not totals["n"] or not totals["good"]:
        return {}
    odds = F.log(F.col("bad") / F.lit(totals["bad"]) / ((F.col("good") + 1) / F.lit(totals["good"])))
    top = seen.groupBy("form").agg(*sums).where(F.col("n") >= LEAST_TEXTS).withColumn("odds", odds).where(F.col("odds") > log(8))
    return {r["form"]: r["odds"] for r in top.orderBy(F.desc(F.col("n") * F.col("odds")), "form").limit(size).collect()}


@dataclass
class ToxicityModel:
    """Without trees, every text gets ``share``, the share of toxic texts among the labelled ones."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, documents: DataFrame, text: str = "text", into: str = "score") -> DataFrame:
        """Add ``into``, the probability from 0 to 1 that a text is toxic; an existing column of that name is replaced."""
        if self.trees is None:
            return documents.withColumn(into, F.lit(self.share))
        held = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), measure(self.lexicon, text).alias("f"))
        margins = self.trees.transform(_vector(held.select("row", "f.*"))).select("row", _margin())
        scored = self.calibration.transform(margins)
        kept = [F.col("row")[c].alias(c) for c in documents.columns if c != into]
        return scored.select(*kept, F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias(into))


def _vector(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _margin() -> Column:
    return vector_to_array("rawPrediction")[1].alias("features")


def fit(
    documents: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    per_label: int = PER_LABEL,
    lexicon_size: int = LEXICON_SIZE,
) -> ToxicityModel:
    """Learn from the texts of about ``per_label`` rows of ``labels`` with each label, 0 and 1.

    ``labels`` has ``key`` and ``label`` and is sampled first, so only the chosen keys travel
    to the scan of ``documents``.  The lexicon keeps the ``lexicon_size`` entries that tell
    most.  Rows without text or label teach nothing.
    """
    work_root(documents.sparkSession)
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    chosen = F.broadcast(bounded_sample(known, "label", "key", per_label))
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    sample = texts.join(chosen, "key").checkpoint()
    sizes = {r["label"]: r["s"] for r in sample.groupBy("label").agg(F.sum("weight").alias("s")).collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, None, None, float(1 in sizes))
    part = F.pmod(F.xxhash64("key", F.lit("part")), F.lit(5))
    lexicon = learn_lexicon(sample.where(part > 0), lexicon_size)
    rows = sample.select("label", "weight", part.alias("part"), measure(lexicon, "text").alias("f")).select("label", "weight", "part", "f.*")
    rows = _vector(rows).select("label", "weight", "part", "features").checkpoint().coalesce(1)
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=20, maxDepth=3, minInstancesPerNode=5, seed=7).fit(rows.where("part > 0"))
    unseen = trees.transform(rows.where("part = 0")).select("label", "weight", _margin())
    if unseen.select("label").distinct().count() < 2:
        unseen = trees.transform(rows).select("label", "weight", _margin())
    calibration = IsotonicRegression(labelCol="label", weightCol="weight").fit(unseen)
    return ToxicityModel(lexicon, trees, calibration, sizes[1] / (sizes[0] + sizes[1]))
