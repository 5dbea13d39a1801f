"""Language identification in two steps: the language family, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed byte
trigrams of the letters of a text.  Families are told apart first, so that each
machine of the second step only has to separate close relatives.  The machines learn
from a bounded sample of labelled rows; predictions read every byte of every text and
need one pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.text_arrays import pieces, row_sums
from postflow.llm.training import bounded_sample

#: Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be bg mk sr hr bs sl cs sk pl",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tk tt",
    "semitic": "ar he mt am",
    "indic": "hi bn ur pa gu mr ne si",
    "malayic": "id ms jv su",
}
UNKNOWN = "und"
#: Hashed trigrams; labelled rows per language that the machines learn from.
N_FEATURES = 4096
PER_LANGUAGE = 500

#: Letters in lower case; bytes of other scripts as they are; all else a blank.
_BYTES = np.array([ord(chr(b).lower()) if b >= 128 or chr(b).isalpha() else 32 for b in range(128)] + list(range(128, 256)), np.uint8)


def _trigrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigram ending at each kept byte, and the rows' new starts; runs of blanks count once."""
    text = _BYTES[data]
    keep = np.ones(len(text), bool)
    keep[1:] = (text[1:] != 32) | (text[:-1] != 32)
    kept = np.concatenate(([0], np.cumsum(keep)))[starts]
    text = text[keep].astype(np.uint32)
    code = text.copy()
    code[1:] |= text[:-1] << 8
    code[2:] |= text[:-2] << 16
    for back in (0, 1):  # the first trigrams of a text hold nothing of the text before it
        at = kept[:-1][kept[1:] - kept[:-1] > back] + back
        code[at] = text[at] | (text[at - 1] << 8 if back else 0) | 32 << 16
    return (code * np.uint32(2654435761)) >> np.uint32(20), kept


@dataclass
class LanguageModel:
    """``families`` holds lists of languages; each machine of ``duels`` separates two lists."""

    families: list[list[str]]
    duels: list[tuple[int, int, int]]  # step (-1: between families, else the family), and its two sides
    weights: np.ndarray
    offsets: np.ndarray

    def _winner(self, margins: np.ndarray, step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The side that wins most duels of a step, and how surely it won its closest one."""
        wins, closest = np.zeros((len(margins), n)), np.full((len(margins), n), 10.0)
        for k, (at, a, b) in enumerate(self.duels):
            if at == step:
                for side, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                    wins[:, side] += margin > 0
                    closest[:, side] = np.minimum(closest[:, side], margin)
        best = np.argmax(wins + np.tanh(closest) / 4, axis=1)
        return best, 1 / (1 + np.exp(-2 * closest[np.arange(len(best)), best]))

    def predict(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        grams, starts = _trigrams(data, starts)
        length = np.maximum(1, np.diff(starts))
        margins = np.empty((len(length), len(self.duels)))
        for k, weights in enumerate(self.weights):
            margins[:, k] = row_sums(weights[grams], starts) / length + self.offsets[k]
        family, sure = self._winner(margins, -1, len(self.families))
        names = np.empty(len(family), object)
        for f, languages in enumerate(self.families):
            own = family == f
            best, within = self._winner(margins[own], f, len(languages))
            names[own] = np.array(languages, object)[best]
            sure[own] *= within
        return names, sure


def _linear_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with hinge loss, by dual coordinate descent."""
    w, dual, norms = np.zeros(x.shape[1]), np.zeros(len(x)), np.maximum(1e-12, (x * x).sum(1))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            step = np.clip(dual[i] - (y[i] * (x[i] @ w) - 1) / norms[i], 0, cost) - dual[i]
            if step:
                dual[i] += step
                w += step * y[i] * x[i]
    return w


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` rows of each language; rows without text or language teach nothing.

    Every language is learned, however rare.  There is a machine for each two families and each
    two languages of a family, so the model grows with the square of their number.
    """

    @F.arrow_udf("array<float>")
    def trigram_shares(texts: pa.Array) -> pa.Array:
        rows = []
        for data, starts in pieces(texts):
            grams, starts = _trigrams(data, starts)
            for a, b in zip(starts[:-1], starts[1:]):
                rows.append((np.bincount(grams[a:b], minlength=N_FEATURES) / max(1, b - a)).astype(np.float32))
        return pa.array(rows, pa.list_(pa.float32()))

    known = labelled.select(F.col(text).alias("text"), F.col(language).alias("language"), F.col(key).alias("key")).where("text is not null")
    sample = bounded_sample(known, "language", "key", per_language).select("language", trigram_shares("text").alias("x")).toArrow()
    names = np.array(sample["language"].to_pylist(), object)
    x = sample["x"].combine_chunks().flatten().to_numpy().reshape(len(names), N_FEATURES).astype(np.float64)
    codes = {code: family for family, members in FAMILIES.items() for code in members.split()}
    groups: dict[str, list[str]] = {}
    for name in sorted(set(names)):
        groups.setdefault(codes.get(name, name), []).append(name)
    families = list(groups.values())
    scale = 1 / np.sqrt(x.mean(0) + 1e-5) if len(names) else np.ones(N_FEATURES)
    x = np.hstack([x * scale, np.ones((len(names), 1))]) if len(names) else x
    duels = [(-1, a, b) for a, b in combinations(range(len(families)), 2)]
    duels += [(f, a, b) for f, members in enumerate(families) for a, b in combinations(range(len(members)), 2)]
    weights = []
    for step, a, b in duels:
        sides = (families[a], families[b]) if step < 0 else ([families[step][a]], [families[step][b]])
        first, second = (np.isin(names, side) for side in sides)
        rows = first | second
        weights.append(_linear_svm(x[rows], np.where(first[rows], 1.0, -1.0)))
    w = np.array(weights).reshape(len(duels), N_FEATURES + 1)
    return LanguageModel(families, duels, (w[:, :-1] * scale).astype(np.float32), w[:, -1])


def identify(model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function: text to ``struct<language, confidence>``.

    The language is one the model has learned, with a confidence of 0 to 1.  A null
    text, one without a letter, and any text if nothing was learned, is ``und`` with
    confidence 0.
    """

    @F.arrow_udf("language string, confidence double")
    def identified(texts: pa.Array) -> pa.Array:
        names, sure = [np.empty(0, object)], [np.empty(0)]
        for data, starts in pieces(texts) if model.families else []:
            piece = model.predict(data, starts)
            names.append(piece[0])
            sure.append(piece[1])
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        if not model.families:
            lettered = pa.array(np.zeros(len(texts), bool))
            names, sure = [np.full(len(texts), UNKNOWN, object)], [np.zeros(len(texts))]
        language = pc.if_else(lettered, pa.array(np.concatenate(names), pa.string()), UNKNOWN)
        return pa.StructArray.from_arrays([language, pc.if_else(lettered, pa.array(np.concatenate(sure)), 0.0)], ["language", "confidence"])

    return identified
