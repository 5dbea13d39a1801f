"""Personal data in texts: exact patterns, and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment-card and phone numbers.  The random
field then labels what they leave open.  Its nodes are the words that hold a digit or an
``@``; all other words can be no such data and cut the chain.  Neighbouring nodes share a
potential, and so do nodes that repeat each other (the same address, or the same last
digits), however far apart they stand.  Loopy message passing over each text thereby
labels a number that is written without its usual marks like its other mentions.
Repeats of a number that the patterns found have a potential of their own: that a number
which they never found occurs twice does not make it personal data.
Nodes inside a span that the patterns found keep that span's kind.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: Texts that the random field learns from.
SAMPLE_TEXTS = 5000
#: Belief from which a node outside the patterns' spans counts as personal data.
LEAST_BELIEF = 0.9
ROUNDS = 8

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NODE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_DIGITS = re.compile(r"[^0-9]+")
_EDGE = "\"'.,;:!?#$%&*|<>[]{}"


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find, as (start, end, kind), sorted; each kind without overlaps, leftmost first."""
    found, end = [], 0
    for m in _DOMAIN.finditer(text):  # from the @ outwards, so that a long word is read once
        from_ = max(end, text.rfind("@", end, m.start()) + 1)
        start = from_ + len(text[from_ : m.start()].rstrip(_LOCAL))
        if start < m.start():
            found.append((start, end := m.end(), 0))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    for m in _PHONE.finditer(text):
        if 10 <= len(_DIGITS.sub("", m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


#: Properties of a node, each with the number of values it can take.
_PROPERTIES = (2, 8, 5, 2, 2, 2, 2)


def _properties(word: str, digits: str) -> tuple[int, ...]:
    size = np.searchsorted((0, 3, 6, 9, 13, 15, 19), len(digits))
    return ("@" in word, int(size), min(4, word.count(".")), "+" in word, "(" in word, "-" in word, any(map(str.isalpha, word)))


#: Neighbours, repeats of a node that the patterns found, and repeats that they all missed.
EDGES = ("neighbours", "found", "missed")


class _Graph:
    """The nodes of a batch of texts, their properties, known labels (-1: open) and edges."""

    def __init__(self) -> None:
        self.at: list[tuple[int, int, int]] = []
        self.properties: list[tuple[int, ...]] = []
        self.label: list[int] = []
        self.edges: list[tuple[int, int, int]] = []  # (node, later node, its place in EDGES)

    def add(self, row: int, text: str, spans: list[tuple[int, int, int]], outside: int = -1) -> None:
        """``outside``: the label of nodes that no span covers; spans are sorted.

        With 0, such a node still gets the kind of a covered one that it repeats.
        """
        last_end, mentions, covering, k = -9, {}, [], 0
        for m in _NODE.finditer(text):
            word = m[0].strip(_EDGE)
            if not word:
                continue
            start = m.start() + m[0].index(word)
            end, digits = start + len(word), _DIGITS.sub("", word)
            while k < len(spans) and spans[k][0] < end:
                covering.append(spans[k])
                k += 1
            covering = [s for s in covering if s[1] > start]
            node = len(self.at)
            self.at.append((row, start, end))
            self.properties.append(_properties(word, digits))
            self.label.append(covering[0][2] + 1 if covering else outside)
            if start - last_end <= 3:
                self.edges.append((node - 1, node, 0))
            if covering and end >= covering[0][1]:  # the last node of a span stands for its whole number
                digits = _DIGITS.sub("", text[covering[0][0] : covering[0][1]])
            same = word.lower() if "@" in word else digits[-7:] if len(digits) >= 7 else None
            if same is not None:
                mentions.setdefault(same, []).append(node)
            last_end = end
        for nodes in mentions.values():
            # Open mentions are joined to a covered one, if there is any, not to each other.
            last = next((n for n in nodes if self.label[n] > 0), None)
            if last is None:
                self.edges += [(a, b, 2) for a, b in zip(nodes, nodes[1:])]
                continue
            for node in nodes:
                if node != last:
                    self.edges.append((min(node, last), max(node, last), 1))
                if self.label[node] > 0:
                    last = node
                elif outside == 0:
                    self.label[node] = self.label[last]

    def add_unmarked(self, text: str, spans: list[tuple[int, int, int]]) -> None:
        """Add card and phone numbers as if missed by the patterns: of their kind beside the marked mention, none alone."""
        for start, end, kind in spans:
            if KINDS[kind] not in ("card", "phone"):
                continue
            marked, parts = text[start:end], _DIGITS.sub(" ", text[start:end]).split()
            number = "".join(parts)
            for bare in {" ".join(parts), number, number[-7:]}:
                self.add(0, bare, [], outside=0)
                for first, second in ((marked, bare), (bare, marked)):
                    at = len(first) + 4  # too far apart to be neighbours
                    self.add(0, first.ljust(at) + second, [(0, len(first), kind), (at, at + len(second), kind)])


class SkipChain:
    """Potentials of labels (0: none, then the kinds): ``own`` by property value, ``pair`` by type of edge."""

    def __init__(self, own: np.ndarray, pair: np.ndarray) -> None:
        self.own, self.pair = own, pair

    def beliefs(self, graph: _Graph) -> np.ndarray:
        """Each node's probabilities of the labels after ``ROUNDS`` of loopy message passing."""
        columns = np.array(graph.properties) + np.concatenate(([0], np.cumsum(_PROPERTIES)[:-1]))
        score = self.own[columns].sum(axis=1)
        label = np.array(graph.label)
        known = np.flatnonzero(label >= 0)
        score[known] = -50.0
        score[known, label[known]] = 0.0
        edges = np.array(graph.edges, np.int64).reshape(-1, 3)
        source, target = np.concatenate((edges[:, 0], edges[:, 1])), np.concatenate((edges[:, 1], edges[:, 0]))
        pair = np.concatenate((self.pair[edges[:, 2]], self.pair[edges[:, 2]].transpose(0, 2, 1)))
        back = np.roll(np.arange(len(source)), len(edges))
        message = np.zeros((len(source), len(KINDS) + 1))
        for _ in range(ROUNDS):
            total = score.copy()
            np.add.at(total, target, message)
            sent = (total[source] - message[back])[:, :, None] + pair
            top = sent.max(axis=1)
            new = top + np.log(np.exp(sent - top[:, None]).sum(axis=1))
            message = new - new.max(axis=1, keepdims=True)
        total = score.copy()
        np.add.at(total, target, message)
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def drawn(key: Column, total: int, wanted: int) -> Column:
    """True for about ``wanted`` of ``total`` rows, chosen by a hash of ``key``; all of them if there are no more."""
    return F.pmod(F.xxhash64(key, F.lit("field")), F.lit(1 << 30)) / F.lit(float(1 << 30)) * F.lit(float(total)) < F.lit(float(wanted))


def fit(documents: DataFrame, text: str = "text", key: str = "doc_id", sample_texts: int = SAMPLE_TEXTS) -> SkipChain:
    """Learn the potentials from about ``sample_texts`` texts, with the patterns' spans as labels.

    A number that the patterns miss counts as none, unless it repeats one that they find;
    found card and phone numbers are also learned from as if they were repeated and missed.
    The potentials maximise the pseudo-likelihood: each node's label given its properties
    and its neighbours' labels.  Nodes that agree in all of these are counted in Spark, so
    only the counts of distinct cases reach the session.
    """

    @F.arrow_udf("array<string>")
    def cases(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            graph, spans = _Graph(), exact_spans(value or "")
            graph.add(0, value or "", spans, outside=0)
            graph.add_unmarked(value or "", spans)
            around: list[list[str]] = [[] for _ in graph.at]
            for a, b, kind in graph.edges:
                around[a].append(f"{kind}>{graph.label[b]}")
                around[b].append(f"{kind}<{graph.label[a]}")
            out.append([" ".join([str(y), *map(str, map(int, p)), *sorted(set(n))]) for y, p, n in zip(graph.label, graph.properties, around)])
        return pa.array(out, pa.list_(pa.string()))

    counted = documents.where(drawn(F.col(key), documents.count(), sample_texts)).select(F.explode(cases(text)).alias("case")).groupBy("case").count().toPandas()
    labels, width = len(KINDS) + 1, sum(_PROPERTIES)
    x = np.zeros((len(counted), width + 2 * len(EDGES) * labels))
    y = np.zeros(len(counted), np.int64)
    first = np.concatenate(([0], np.cumsum(_PROPERTIES)[:-1]))
    for row, case in enumerate(counted["case"]):
        parts = case.split()
        y[row] = int(parts[0])
        x[row, first + np.array(parts[1 : 1 + len(_PROPERTIES)], np.int64)] = 1
        for kind, side, label in parts[1 + len(_PROPERTIES) :]:
            x[row, width + (2 * int(kind) + (side == "<")) * labels + int(label)] += 1
    w = np.zeros((x.shape[1], labels))
    weight = np.sqrt(counted["count"].to_numpy(np.float64))[:, None]
    for _ in range(400 if len(counted) else 0):
        score = x @ w
        p = np.exp(score - score.max(axis=1, keepdims=True))
        slope = x.T @ (weight * (np.eye(labels)[y] - p / p.sum(axis=1, keepdims=True))) - 0.1 * w
        w += slope / (1 + (x.sum(axis=1, keepdims=True) * weight * x).sum(axis=0)[:, None]) * 4
    ahead, behind = (w[width:].reshape(len(EDGES), 2, labels, labels)[:, side] for side in (0, 1))
    return SkipChain(w[:width], (ahead.transpose(0, 2, 1) + behind) / 2)


def find(model: SkipChain) -> Callable[[Column | str], Column]:
    """A column function: whole text to its spans of personal data, sorted by start, then kind.

    The result is ``array<struct<kind, start, end, exact>>`` in code points with an
    exclusive end; ``exact`` marks what the patterns found.  A null text has no spans.
    """

    @F.arrow_udf("array<struct<kind string, start int, end int, exact boolean>>")
    def found(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        spans = [exact_spans(v) if v else [] for v in values]
        graph = _Graph()
        for row, value in enumerate(values):
            if value:
                graph.add(row, value, spans[row])
        added: dict[int, list[tuple[int, int, int]]] = {}
        if -1 in graph.label:
            beliefs = model.beliefs(graph)
            best = beliefs.argmax(axis=1)
            for node in np.flatnonzero((np.array(graph.label) < 0) & (best > 0) & (beliefs.max(axis=1) >= LEAST_BELIEF)):
                row, start, end = graph.at[node]
                own = added.setdefault(row, [])
                if own and own[-1][2] == best[node] - 1 and start - own[-1][1] <= 1:
                    start = own.pop()[0]
                own.append((start, end, int(best[node]) - 1))
        out = []
        for row, exact in enumerate(spans):
            both = [(*s, True) for s in exact] + [(*s, False) for s in added.get(row, ())]
            out.append([{"kind": KINDS[k], "start": a, "end": b, "exact": e} for a, b, k, e in sorted(both, key=lambda s: (s[0], s[2]))])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])))

    return found


def redact(model: SkipChain) -> Callable[[Column | str], Column]:
    """A column function: text with each span of personal data replaced by its kind, as in ``[EMAIL]``; null stays null."""
    spans_of = find(model)

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, at = [], 0
            for span in found or ():
                if span["start"] >= at:
                    parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
                at = max(at, span["end"])
            out.append(text if text is None else "".join([*parts, text[at:]]))
        return pa.array(out, pa.string())

    return lambda text: replaced(text, spans_of(text))
