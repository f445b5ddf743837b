"""Test passages inside training documents, found with a positional inverted index.

The training texts are cut into segments of some megabytes. Each segment stores, for every word,
the sorted list of places where it stands (its postings). A test phrase is then looked up without
reading the texts: the postings of its rarest word give the candidates, each shifted by the word's
place in the phrase, and the lists of the other words, rarest first, are intersected with them.
The same lists answer whether all words of a phrase stand close together in any order.

A segment holds whole documents, so lists are intersected where they lie and nothing is shuffled.
Test phrases are sent to all segments in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnguard.llm.words import ALNUM, find_words, row_groups
from churnguard.workspace import materialize

#: Text bytes of one index segment (a longer document has a segment of its own).
SEGMENT_BYTES = 8 << 20
#: Words of test text sent to the segments at once.
BLOCK_WORDS = 2_000_000
#: Candidate places intersected at once in a task.
CANDIDATES = 2_000_000


class Phrases(NamedTuple):
    """Test phrases: word fingerprints (0 beyond a shorter phrase's end), lengths, and the item each belongs to."""

    codes: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str]


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per segment: its documents and their word counts, its distinct words, and all postings."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, rows in enumerate(row_groups(batches, "text", SEGMENT_BYTES)):
            words = find_words(rows["text"], ALNUM)
            order = np.argsort(words.code, kind="stable")
            terms, first = np.unique(words.code[order], return_index=True)
            yield pa.RecordBatch.from_pydict(
                {
                    "segment": pa.array([(task << 32) + number], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows["doc_id"]),
                    "n_words": [words.counts.tolist()],
                    "terms": [terms.tobytes()],
                    "term_counts": [np.diff(np.append(first, len(order))).astype(np.uint32).tobytes()],
                    "postings": [order.astype(np.uint32).tobytes()],
                }
            )

    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(
        index, f"segment bigint, doc_ids array<{id_type}>, n_words array<bigint>, terms binary, term_counts binary, postings binary"
    )


def phrase_blocks(items: DataFrame, size: int, id_column: str = "item_id", text_column: str = "text") -> Iterator[Phrases]:
    """All runs of `size` words of each item (a shorter item is one phrase), in blocks of at most about BLOCK_WORDS words."""
    names: list[str] = []
    texts: list[str] = []
    held = 0
    for row in items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")), text_column).toLocalIterator():
        if row[1]:
            names.append(row[0])
            texts.append(row[1])
            held += len(row[1]) // 4
        if held >= BLOCK_WORDS:
            yield _phrases(names, texts, size)
            names, texts, held = [], [], 0
    yield _phrases(names, texts, size)


def _phrases(names: list[str], texts: list[str], size: int) -> Phrases:
    words = find_words(pa.array(texts, pa.string()), ALNUM)
    counts = words.counts
    number = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), number)
    start = np.arange(len(item)) - np.repeat(np.cumsum(number) - number, number) + words.first[item]
    length = np.minimum(counts[item], size)
    padded = np.append(words.code, np.zeros(size, dtype=np.uint64))
    codes = np.where(np.arange(size) < length[:, None], padded[start[:, None] + np.arange(size)], np.uint64(0))
    return Phrases(codes, length, item, names)


class _Segment:
    """The postings of one segment, as one sorted list of (word, place) keys."""

    def __init__(self, row: dict, reach: int) -> None:
        self.counts = np.array(row["n_words"], dtype=np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.terms = np.frombuffer(row["terms"], dtype=np.uint64)
        self.n = np.append(np.frombuffer(row["term_counts"], dtype=np.uint32).astype(np.int64), 0)
        self.places = np.frombuffer(row["postings"], dtype=np.uint32).astype(np.int64)
        self.begin = np.cumsum(self.n) - self.n
        self.width = len(self.places) + reach + 1
        self.keys = np.repeat(np.arange(len(self.terms)), self.n[:-1]) * self.width + self.places
        self.row = np.repeat(np.arange(len(self.counts)), self.counts)

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        """Number of each word in this segment; words that don't occur get the number after the last."""
        if not len(self.terms):
            return np.zeros(codes.shape, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.terms, codes), len(self.terms) - 1)
        return np.where(self.terms[at] == codes, at, len(self.terms))

    def holds(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        key = term * self.width + place
        return self.keys[np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)] == key

    def near(self, term: np.ndarray, place: np.ndarray, reach: int) -> np.ndarray:
        """Does the word stand within `reach` words of the place, in the same document?"""
        key = term * self.width + place
        after = np.searchsorted(self.keys, key)
        found = np.zeros(len(key), dtype=bool)
        for at in (after - 1, np.minimum(after, len(self.keys) - 1)):
            gap = self.keys[at] - key
            other = np.clip(place + gap, 0, len(self.row) - 1)
            found |= (at >= 0) & (np.abs(gap) <= reach) & (self.row[other] == self.row[place])
        return found


def _search(segment: _Segment, phrases: Phrases, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact matches as (phrase, first place), and (phrase, document) pairs whose words stand close together."""
    size = phrases.codes.shape[1]
    beyond = np.arange(size) >= phrases.length[:, None]
    term = segment.look_up(phrases.codes)
    n = np.where(beyond, np.iinfo(np.int64).max, segment.n[term])
    possible = np.flatnonzero(n.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
    order = np.argsort(n[possible], axis=1, kind="stable")
    rarest = order[:, 0] if len(order) else order.reshape(-1)
    lists = n[possible, rarest]
    exact, close = [], []
    at = 0
    ends = np.cumsum(lists)
    while at < len(possible):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CANDIDATES, side="right")))
        own, sizes = np.arange(at, to), lists[at:to]
        which = np.repeat(own, sizes)
        own_term = term[possible[which], rarest[which]]
        place = segment.places[segment.begin[own_term] + np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
        start = place - rarest[which]
        length = phrases.length[possible[which]]
        fits = (start >= 0) & (start + length <= len(segment.row))
        fits[fits] = segment.row[start[fits]] == segment.row[start[fits] + length[fits] - 1]
        whole, near = (which[fits], start[fits]), (which, place)
        for k in range(1, size):
            used = phrases.length[possible] > k
            for kind in (0, 1):
                w, p = near if kind else whole
                offset = order[w, k]
                other = term[possible[w], offset]
                keep = ~used[w]
                test = np.flatnonzero(~keep)
                keep[test] = segment.near(other[test], p[test], reach) if kind else segment.holds(other[test], p[test] + offset[test])
                if kind:
                    near = (w[keep], p[keep])
                else:
                    whole = (w[keep], p[keep])
        exact.append(np.stack([possible[whole[0]], whole[1]]))
        close.append(np.unique(np.stack([possible[near[0]], segment.row[near[1]]]), axis=1))
        at = to
    none = np.zeros((2, 0), dtype=np.int64)
    found = np.concatenate([none, *exact], axis=1)
    return found[0], found[1], np.concatenate([none, *close], axis=1)


def _by_document(pairs: np.ndarray, names: list[str], n: int) -> list[list[str]]:
    out: list[list[str]] = [[] for _ in range(n)]
    for row, item in np.unique(pairs, axis=1).T.tolist():
        out[row].append(names[item])
    return out


def find_phrases(index: DataFrame, phrases: Phrases, reach: int = 20) -> DataFrame:
    """Per document of the index: n_words, the items with a phrase in it, the items with all words of a phrase within
    `reach` words of its rarest one, and the word spans (start, end exclusive) that phrases cover."""
    shared = index.sparkSession.sparkContext.broadcast(phrases)
    id_type = index.schema["doc_ids"].dataType.elementType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("segment", "n_words", "terms", "term_counts", "postings")}
                segment = _Segment(row, reach)
                n = len(segment.counts)
                phrase, start, close = _search(segment, wanted, reach)
                change = np.zeros(len(segment.row) + 1, dtype=np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + wanted.length[phrase], -1)
                covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
                switches = covered[1:] != covered[:-1]
                places = np.flatnonzero(switches)
                spans: list[list[dict]] = [[] for _ in range(n)]
                for a, b in zip(places[0::2].tolist(), places[1::2].tolist(), strict=True):
                    while a < b:
                        own = int(segment.row[a])
                        end, base = min(b, int(segment.first[own + 1])), int(segment.first[own])
                        spans[own].append({"start": a - base, "end": end - base})
                        a = end
                yield pa.RecordBatch.from_pydict(
                    {
                        "segment": pa.array(np.full(n, row["segment"]), pa.int64()),
                        "place": pa.array(np.arange(n), pa.int64()),
                        "doc_id": batch.column("doc_ids")[i].values,
                        "n_words": segment.counts,
                        "items": pa.array(_by_document(np.stack([segment.row[start], wanted.item[phrase]]), wanted.names, n), pa.list_(pa.string())),
                        "near_items": pa.array(_by_document(np.stack([close[1], wanted.item[close[0]]]), wanted.names, n), pa.list_(pa.string())),
                        "spans": pa.array(spans, span),
                    }
                )

    return index.mapInArrow(
        search,
        f"segment bigint, place bigint, doc_id {id_type}, n_words bigint, items array<string>, near_items array<string>,"
        " spans array<struct<start: bigint, end: bigint>>",
    )


def find_contamination(
    docs: DataFrame, tests: DataFrame, size: int = 13, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id"
) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside a test phrase), items, near_items, spans and contaminated.

    A phrase is `size` consecutive words of a test item; a shorter item is one phrase. A document
    is contaminated if at least one word in twenty is hit. Words are compared in lower case (A-Z).

    Null and empty texts have no words, on either side, and match nothing. Every document row is
    judged by itself, repeated rows and null ids too; items that share an id count once. An empty
    test table hits nothing. Other columns are ignored.
    """
    index = materialize(build_index(docs, id_column, text_column))
    parts = [find_phrases(index, phrases) for phrases in phrase_blocks(tests, size, item_column, text_column)]
    found = parts[0]
    if len(parts) > 1:
        lists = [F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in ("items", "near_items", "spans")]
        found = reduce(DataFrame.union, parts).groupBy("segment", "place").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *lists)
    covered = F.expr(
        "aggregate(spans, named_struct('n', 0L, 'end', 0L), (a, s) -> named_struct('n', a.n + greatest(s.end - greatest(s.start, a.end), 0L),"
        " 'end', greatest(a.end, s.end)), a -> a.n)"
    )
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"),
        F.array_sort(F.array_distinct("near_items")).alias("near_items"),
        "spans",
    ).withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))
