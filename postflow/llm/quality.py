"""Quality rules: counts of a text, and its distance to the language it could be.

A text is measured once: words, symbols, repeated lines, words inside repeated windows,
and two histograms, of character classes and of the most common words of several
languages.  The histograms of all texts, summed by language, are the references.  A text
is rejected if it is far, by the Jensen-Shannon distance, from every reference.  Short texts
have no stable histogram and are not judged by it.  Every step is a Spark SQL expression.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postflow.workspace import work_root

#: The most common words of English, German, French and Spanish.
COMMON_WORDS = {
    "en": "the of and to in is that for it as was with be by on are this from at an or have not",
    "de": "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es wird",
    "fr": "le la les et des du un une que est dans qui par pour au sur pas plus ce il avec ne",
    "es": "el los las y en que del se por con una su para es al lo como más pero sus o",
}
WINDOW_WORDS = 8
LEAST_WORDS = 20
#: Percentage of words in repeated windows from which a text fails.
MOST_REPEATED = 30
#: Words from which the histograms are judged, and the distance that rejects a text.
JUDGED_WORDS = 50
MOST_DISTANCE = 0.2

_SPACE = r"[\x20\x09-\x0D]+"


def _word_hashes(words: str) -> list[int]:
    """Hashes of words as they stand in texts: alone or before a comma or full stop, in lower case or capitalised."""
    forms = {form + sign for word in words.split() for form in (word, word.capitalize()) for sign in ("", ",", ".")}
    return sorted(int(np.uint64(xxh64_intdigest(form.encode(), 42)).astype(np.int64)) for form in forms)


def measure(documents: DataFrame, text: str = "text", key: str = "doc_id", language: str = "lang") -> DataFrame:
    """One row per document with its counts and its histograms ``characters`` and ``common``; null texts are empty.

    Words and windows are compared by their 64-bit hashes.
    """
    once = lambda column: F.explode(F.array(column))  # a generator's result is computed once, however often it is used
    rows = documents.select(F.col(key).alias("id"), F.col(language).cast("string").alias("language"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.select("*", once(F.filter(F.split("text", _SPACE), lambda w: w != "")).alias("words"))
    rows = rows.select("id", "language", "text", F.length(F.array_join("words", "")).alias("word_chars"), once(F.transform("words", lambda w: F.xxhash64(w))).alias("words"))

    n = F.size("words")
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)])
    windows = F.when(n >= WINDOW_WORDS, F.transform(F.sequence(F.lit(0), n - WINDOW_WORDS), window)).otherwise(F.array().cast("array<long>"))
    rows = rows.select("*", once(windows).alias("windows"))
    places = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.select("*", once(F.when(repeats, places)).alias("places")).drop("windows")
    following = lambda column: F.slice(column, F.lit(2), F.greatest(F.size(column), F.lit(0)))
    twins = F.zip_with("places", following("places"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))
    starts = F.when(F.col("places").isNotNull(), F.array_sort(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull())))))
    rows = rows.select("*", once(starts).alias("starts")).drop("places")
    steps = F.zip_with("starts", following("starts"), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))

    common = {name: _word_hashes(words) for name, words in COMMON_WORDS.items()}
    rows = rows.select("*", once(F.filter("words", lambda w: w.isin(sorted(set().union(*common.values()))))).alias("hits"))
    hits_of = lambda hashes: F.size(F.filter("hits", lambda w: w.isin(hashes)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    without = lambda signs: F.length("text") - F.length(F.regexp_replace("text", signs, ""))
    counts = rows.select("*", once(lines).alias("lines")).select(
        "id",
        "language",
        n.cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        without("[#*$%&|<>]+").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(steps, F.lit(0), lambda total, step: total + step), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.length("text").alias("length"),
        without(r"\p{Lu}+").alias("capitals"),
        without("[0-9]+").alias("digits"),
        without(r"""[.,;:!?'"()\[\]-]+""").alias("marks"),
        F.array(*map(hits_of, common.values()), n - F.size("hits")).cast("array<long>").alias("common"),
    )
    named = [F.col("length") - F.col("word_chars"), F.col("n_symbols"), F.col("capitals"), F.col("digits"), F.col("marks")]
    rest = F.col("word_chars") - F.col("n_symbols") - F.col("capitals") - F.col("digits") - F.col("marks")
    return counts.withColumn("characters", F.array(*named, rest).cast("array<long>")).drop("length", "capitals", "digits", "marks")


def _shares(counts: Column) -> Column:
    total = F.greatest(F.aggregate(counts, F.lit(0).cast("long"), lambda s, x: s + x), F.lit(1))
    return F.transform(counts, lambda x: x / total)


def _divergence(shares: Column, reference: Column, bins: int) -> Column:
    """Jensen-Shannon distance (0 to 1) between two histograms of ``bins`` shares."""
    part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    terms = []
    for k in range(bins):
        p, q = shares[k], reference[k]
        terms.append(part(p, (p + q) / 2) + part(q, (p + q) / 2))
    return F.sqrt(F.greatest(sum(terms[1:], terms[0]) / 2, F.lit(0.0)))


def judge(documents: DataFrame, text: str = "text", key: str = "doc_id", language: str = "lang", most_distance: float = MOST_DISTANCE) -> DataFrame:
    """One row per document: ``key``, its counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``LEAST_WORDS`` words or with more than
    ``MOST_REPEATED`` % of them in repeated windows.  ``distance`` is the mean of both
    histograms' distances to the nearest language; it is null for texts of fewer than
    ``JUDGED_WORDS`` words, which it does not reject, and if no row names its language.
    Every language in the table is a reference; each is eleven numbers that all tasks get.
    """
    work_root(documents.sparkSession)
    rows = measure(documents, text, key, language).checkpoint()
    bins = {"characters": 6, "common": len(COMMON_WORDS) + 1}
    sums = [F.sum(F.col(name)[k]).alias(f"{name}{k}") for name, n in bins.items() for k in range(n)]
    known = rows.where("language is not null and n_words > 0").groupBy("language").agg(*sums)
    references = []
    for r in known.collect():
        references.append({name: [r[f"{name}{k}"] / max(1, sum(r[f"{name}{j}"] for j in range(n))) for k in range(n)] for name, n in bins.items()})
    # One constant, however many languages there are.
    table = F.from_json(F.lit(json.dumps(references)), "array<struct<characters: array<double>, common: array<double>>>")
    nearest = F.array_min(F.transform(table, lambda r: sum(_divergence(F.col(f"{name}_shares"), r[name], n) for name, n in bins.items()) / 2))
    rows = rows.withColumns({f"{name}_shares": _shares(F.col(name)) for name in bins})
    rows = rows.withColumn("distance", F.when(F.col("n_words") >= JUDGED_WORDS, nearest))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= most_distance)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.withColumn("base_failed", failed).select(F.col("id").alias(key), *counts, "base_failed", "distance", kept.alias("kept"))
