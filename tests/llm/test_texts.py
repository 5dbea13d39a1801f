"""Byte-level BPE, personal data and quality counts against plain statements of their rules.

All addresses, numbers and odd texts are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import tiktoken
from pyspark.sql import functions as F

from postflow.llm import byte_bpe, pii, quality
from postflow.llm.queries import VOCABULARY

ODD = [
    None, "", " ", "  \n\n x", "a  b", "it's I'LL 'll", "  a b ", "naïve Größe 東京 🙂👍🏽", "x y 　 z", "0" * 3000,
    "tab\tand \r\n line ", " lead", "trail ", "a\x00b \x1f c", "ab " * 5000, "é" * 500,
]


def texts_table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en"))


def test_bpe_matches_the_reference_encoder(spark):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: k for k, t in enumerate(tokens)}, special_tokens={})
    draw = random.Random(4)
    signs = "abcdeéßñ東🙂 0123'\n\t .,-_ "
    texts = ODD + ["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(500)]
    rows = texts_table(spark, texts).select("doc_id", byte_bpe.encoder(tokens)("text").alias("ids"))
    for r in rows.withColumn("back", byte_bpe.decoder(tokens)("ids")).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == known.encode_ordinary(text)
        assert bytes(r["back"]).decode() == text


def plain_spans(text):
    def luhn(digits):
        doubled = [int(d) * (2 if k % 2 else 1) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    count = lambda s: len(re.sub("[^0-9]", "", s))
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= count(s) <= 19 and luhn(re.sub("[^0-9]", "", s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= count(s) <= 15),
    ]
    found = [(m.start(), k, m.end()) for k, (rule, ok) in enumerate(rules) for m in re.finditer(rule, text) if ok(m[0])]
    return [(a, b, k) for a, k, b in sorted(found)]


def test_exact_spans():
    draw = random.Random(5)
    parts = ["ab", "@", ".", "x.org", "1.2.3.4", "4111 1111 1111 1111", "+49 (30) 123-4567", " ", "-", "255", "999", "0", "é", "a@b.c", "%", "+", "12"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 9)))
        assert pii.exact_spans(text) == plain_spans(text), text


def test_repeated_number_is_found_without_its_usual_marks(spark):
    texts = ODD + [f"call +49 30 {k}1234567 now, or mail me{k}@mail.example soon. Again: 0{k}1234567 at noon" for k in range(10, 90)]
    texts += [f"{k} apples and 12{k} pears in {1900 + k}" for k in range(100)]
    rows = texts_table(spark, texts)
    model = pii.fit(rows)
    got = {r["doc_id"]: r for r in rows.select("doc_id", pii.find(model)("text").alias("s"), pii.redact(model)("text").alias("clean")).collect()}
    for i, text in enumerate(texts):
        exact = [(s["start"], s["end"], pii.KINDS.index(s["kind"])) for s in got[i]["s"] if s["exact"]]
        assert exact == plain_spans(text or "")
        if text is None:
            assert got[i]["clean"] is None
        elif "apples" in text:
            assert got[i]["clean"] == text
        elif "call" in text:
            assert got[i]["clean"] == "call [PHONE] now, or mail [EMAIL] soon. Again: [PHONE] at noon"
            again = text.index("0", text.index("Again"))
            assert (again, again + 10, "phone", False) in [(s["start"], s["end"], s["kind"], s["exact"]) for s in got[i]["s"]]


def test_unmarked_repeats_are_found_though_none_were_learned_from(spark):
    marked = [f"call +49 30 {k}1234567 or pay with 4111 1111 1111 1111, order {k}00{k}00{k}" for k in range(10, 90)] * 4
    model = pii.fit(texts_table(spark, marked))
    texts = ["+49 (30) 765 43 21 it is. Again: 0307654321 or 7654321", "order 5500550055 or 0307654321"]
    clean = [r[0] for r in texts_table(spark, texts).orderBy("doc_id").select(pii.redact(model)("text")).collect()]
    assert clean == ["[PHONE] it is. Again: [PHONE] or [PHONE]", texts[1]]


def test_quality_counts(spark):
    draw = random.Random(6)
    texts = ODD + [" ".join(draw.choices("a b c d. #x\n |y the der".split(" "), k=draw.randint(1, 60))) for _ in range(150)]
    texts += [("one two three four five six seven eight\n" * 4), "p q r s t u v w " * 2 + "end", "x " * 9]
    for r in quality.judge(texts_table(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts, text
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert r["base_failed"] == failed and not (failed and r["kept"])


def _distance(counts, reference):
    p, q = ([x / max(1, sum(row)) for x in row] for row in (counts, reference))
    return math.sqrt(max(0, sum(x * math.log2(2 * x / (x + y)) for a, b in ((p, q), (q, p)) for x, y in zip(a, b) if x) / 2))


def test_each_text_is_measured_against_every_language(spark):
    draw = random.Random(9)
    words = ["the", "und", "les", "Los", "x1", "7", "word", "A,", "#"]
    rows = [(k, " ".join(draw.choices(words[k % 7 :] if k % 3 else words, k=60)), f"lang{k}") for k in range(450)]
    rows.append((450, "7%7 " + " ".join("#" * (k + 1) for k in range(80)), None))  # only signs: far from every language
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    measured = {r["id"]: r for r in quality.measure(documents).collect()}
    got = {r["doc_id"]: r for r in quality.judge(documents).collect()}
    for k in (0, 1, 210, 449, 450):
        distances = [(_distance(measured[k]["characters"], measured[j]["characters"]) + _distance(measured[k]["common"], measured[j]["common"])) / 2 for j in range(450)]
        assert abs(got[k]["distance"] - min(distances)) < 1e-9
    assert got[449]["kept"] and not got[450]["kept"] and not got[450]["base_failed"]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality.judge(none).isEmpty()
    assert none.select(pii.find(pii.fit(none))("text")).isEmpty()
