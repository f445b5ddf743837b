"""Credentials in texts: fixed rules, plus formats learned from the credentials the rules found.

The rules know names such as `password=` and two well-known shapes. What they find in a bounded
sample is labelled data for grammar inference: the values of each rule form a prefix tree, and
states whose next characters are statistically alike are merged (the ALERGIA method) into a
probabilistic automaton of that format. Every other run of credential characters in the corpus
is then scored by how likely each automaton is to write it, against plain random characters, and
runs as likely as the known credentials are reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnguard.llm.words import row_groups, text_buffer, word_places

#: The rules by kind, in the order in which ties are listed: pattern, group of the value, fewest characters.
RULES = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
#: A text without any of these has no match of a rule (a quick test in linear time).
_MAY_MATCH = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"""
#: The kind given to spans that only a learned format finds.
LEARNED = "format"

#: Characters of credentials; runs as long as the shortest labelled value that hold a digit and another character are candidates.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
MIN_RUN = min(fewest for _, _, fewest in RULES.values())
_SYMBOL = np.full(256, -1, dtype=np.int64)
_SYMBOL[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def rule_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every rule match in one text, by start, then in the order of the rules."""
    found = []
    for order, (kind, (pattern, group, fewest)) in enumerate(RULES.items()):
        for m in pattern.finditer(text):
            if len(m[group]) >= fewest:
                found.append((m.start(), order, kind, m.end(), m[group]))
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(found)]


class Automaton:
    """A probabilistic automaton over ALPHABET, inferred from three quarters of the examples.

    The others set `threshold`, the score that all but the unlikeliest credentials of this format reach.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._through: list[dict[int, int]] = [{}]
        self._count, self._ends = [0], [0]
        for example in (x for i, x in enumerate(examples) if i % 4):
            self._add([int(_SYMBOL[b]) for b in example.encode() if _SYMBOL[b] >= 0])
        self._bound = sqrt(0.5 * log(2 / alpha))
        self._merge_all()
        self._tabulate()
        scores = self.score(examples[::4])
        self.threshold = float(np.quantile(scores, 0.01)) if len(scores) else float("inf")

    def _add(self, symbols: list[int]) -> None:
        state = 0
        for s in symbols:
            self._count[state] += 1
            self._through[state][s] = self._through[state].get(s, 0) + 1
            if s not in self._next[state]:
                self._next[state][s] = len(self._next)
                self._next.append({})
                self._through.append({})
                self._count.append(0)
                self._ends.append(0)
            state = self._next[state][s]
        self._count[state] += 1
        self._ends[state] += 1

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        """Hoeffding's test: are a of n and b of m too far apart to be one probability?"""
        return bool(n and m) and abs(a / n - b / m) > self._bound * (1 / sqrt(n) + 1 / sqrt(m))

    def _compatible(self, p: int, q: int) -> bool:
        pairs = [(p, q)]
        while pairs:
            p, q = pairs.pop()
            n, m = self._count[p], self._count[q]
            if self._differ(self._ends[p], n, self._ends[q], m):
                return False
            for s in self._through[p].keys() | self._through[q].keys():
                if self._differ(self._through[p].get(s, 0), n, self._through[q].get(s, 0), m):
                    return False
                if s in self._next[p] and s in self._next[q]:
                    pairs.append((self._next[p][s], self._next[q][s]))
        return True

    def _fold(self, p: int, q: int) -> None:
        """Add the tree below q to state p."""
        pairs = [(p, q)]
        while pairs:
            p, q = pairs.pop()
            self._count[p] += self._count[q]
            self._ends[p] += self._ends[q]
            for s, n in self._through[q].items():
                self._through[p][s] = self._through[p].get(s, 0) + n
            for s, child in self._next[q].items():
                if s in self._next[p]:
                    pairs.append((self._next[p][s], child))
                else:
                    self._next[p][s] = child

    def _merge_all(self) -> None:
        self.states = [0]
        while True:
            edge = next(((p, s, q) for p in self.states for s, q in sorted(self._next[p].items()) if q not in self._known()), None)
            if edge is None:
                return
            p, s, q = edge
            for known in self.states:
                if self._compatible(known, q):
                    self._next[p][s] = known
                    self._fold(known, q)
                    break
            else:
                self.states.append(q)

    def _known(self) -> set[int]:
        return set(self.states)

    def _tabulate(self) -> None:
        """Transitions and log-odds per character against uniform characters; unseen ones get a small share."""
        size, number = len(ALPHABET), {q: i for i, q in enumerate(self.states)}
        self.move = np.zeros((len(self.states), size), dtype=np.int64)
        self.gain = np.zeros((len(self.states), size))
        for q, i in number.items():
            total = sum(self._through[q].values())
            for s in range(size):
                self.gain[i, s] = log((self._through[q].get(s, 0) + 0.01) / (total + 0.01 * size) * size)
                self.move[i, s] = number.get(self._next[q].get(s, 0), 0)
        del self._next, self._through, self._count, self._ends

    def score(self, values: list[str]) -> np.ndarray:
        """Mean log-odds per character of each value."""
        sizes = np.array([len(v) for v in values], dtype=np.int64)
        symbols = np.maximum(_SYMBOL[np.frombuffer("".join(values).encode("ascii", "replace"), dtype=np.uint8)], 0)
        first = np.cumsum(sizes) - sizes
        state, total = np.zeros(len(values), dtype=np.int64), np.zeros(len(values))
        active = np.flatnonzero(sizes > 0)
        at = 0
        while len(active):
            s = symbols[first[active] + at]
            total[active] += self.gain[state[active], s]
            state[active] = self.move[state[active], s]
            at += 1
            active = active[sizes[active] > at]
        return total / np.maximum(sizes, 1)


def _may_match(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.match_substring_regex(texts, _MAY_MATCH), False).to_numpy(zero_copy_only=False)


def labelled_credentials(docs: DataFrame, most: int = 400, text_column: str = "text") -> dict[str, list[str]]:
    """Up to `most` distinct values of each rule over the whole corpus: those with the smallest hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = rows.column(0).filter(pa.array(_may_match(rows.column(0))))
            found = {(kind, value) for text in texts for kind, _, _, value in rule_spans(text.as_py()) if len(value) <= 128}
            kinds, values = zip(*sorted(found), strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(values, pa.string())], names=["kind", "value"])

    found = docs.select(F.col(text_column).alias("text")).mapInArrow(collect, "kind string, value string").distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    chosen = found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= most).orderBy("kind", "n").collect()
    return {kind: [r["value"] for r in chosen if r["kind"] == kind] for kind in RULES}


def learn_formats(examples: dict[str, list[str]], fewest: int = 20) -> dict[str, Automaton]:
    """An automaton for each kind with enough examples to learn from."""
    return {kind: Automaton(values) for kind, values in examples.items() if len(values) >= fewest}


def _candidate_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end (bytes in the joined buffer) of runs that could be credentials."""
    raw, bounds = text_buffer(texts)
    start, end = word_places(raw, bounds, _SYMBOL >= 0)
    long = end - start >= MIN_RUN
    start, end = start[long], end[long]
    row = np.searchsorted(bounds, start, side="right") - 1
    digits = np.concatenate([[0], np.cumsum((raw >= 48) & (raw <= 57))])
    n = digits[end] - digits[start]
    keep = (n > 0) & (n < end - start)
    return row[keep], start[keep], end[keep]


def _all_spans(texts: pa.Array, formats: dict[str, Automaton]) -> list[list[tuple[str, int, int]]]:
    """Spans of every text: those of the rules, and runs that a learned format accepts apart from them."""
    spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    for i in np.flatnonzero(_may_match(texts)).tolist():
        spans[i] = [(kind, start, end) for kind, start, end, _ in rule_spans(texts[i].as_py())]
    row, start, end = _candidate_runs(texts)
    if not len(row) or not formats:
        return spans
    raw, bounds = text_buffer(texts)
    values = [raw[a:b].tobytes().decode() for a, b in zip(start.tolist(), end.tolist(), strict=True)]
    accepted = np.zeros(len(row), dtype=bool)
    for automaton in formats.values():
        accepted |= automaton.score(values) >= max(automaton.threshold, 0.0)
    for k in np.flatnonzero(accepted).tolist():
        own, begin = int(row[k]), int(bounds[row[k]])
        at = len(raw[begin : start[k]].tobytes().decode())
        to = at + int(end[k] - start[k])
        if all(b <= at or a >= to for _, a, b in spans[own]):
            spans[own].append((LEARNED, at, to))
    order = {kind: i for i, kind in enumerate([*RULES, LEARNED])}
    return [sorted(s, key=lambda x: (x[1], order[x[0]])) for s in spans]


def find_secrets(docs: DataFrame, formats: dict[str, Automaton], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id and spans, an array of (kind, start, end) in characters, end exclusive.

    A null or empty text has no spans. Every row is scanned by itself: repeated rows and null ids
    give a row each. Other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, "text"):
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in _all_spans(rows["text"], shared.value)]
            yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "spans": pa.array(found, span)})

    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(scan, f"doc_id {id_type}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def _without(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, formats: dict[str, Automaton], mark: str = "[secret]", text_column: str = "text") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by `mark`; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(formats)
    place = docs.columns.index(text_column)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, text_column):
            texts = rows.column(place)
            spans = _all_spans(texts, shared.value)
            if any(spans):
                new = [_without(t, s, mark) if s else t for t, s in zip(texts.to_pylist(), spans, strict=True)]
                rows = rows.set_column(place, text_column, pa.array(new, texts.type))
            yield rows

    return docs.mapInArrow(redact, docs.schema)
