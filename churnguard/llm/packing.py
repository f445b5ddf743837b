"""Packing tokenized documents into training sequences of a fixed length.

The number of sequences depends only on how many pieces there are of each length, and
there are at most `capacity` lengths. So the packing is planned on that histogram, and every
piece then finds its own place from its rank among the pieces of its length:

1. Each text becomes token ids; texts longer than a sequence are cut into pieces.
2. Large pieces (over a third of a sequence) can share a sequence with one other large
   piece at most. The largest is matched with the largest partner that fits.
3. Smaller pieces, longest first, go into the tightest gap that holds them, and open a new
   sequence only when no gap does.

Equal steps of the plan are stored once with a count, so the plan stays small for any number
of documents. No task sees more than its own share of the pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache
from threading import Timer
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnguard.llm.words import SPACED, find_words, return_memory, row_groups, text_buffer
from churnguard.workspace import materialize

#: Words whose ids a worker remembers; beyond it the memory starts anew.
WORDS_REMEMBERED = 1_500_000
#: Seconds without a task after which a worker drops its encoder.
IDLE_SECONDS = 3.0
#: Words encoded in one call.
WORDS_AT_ONCE = 4096


class Run(NamedTuple):
    """`count` pieces of one length, from rank `first` on: `per_bin` in each sequence from
    `bin` on, the first of them at `offset`."""

    length: int
    first: int
    count: int
    bin: int
    per_bin: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[Run], int]:
    """Place `counts[n]` pieces of each length n; returns the runs and the number of sequences."""
    left = {n: c for n, c in counts.items() if c > 0}
    if left and not 0 < min(left) <= max(left) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    used, runs, bins = Counter(), [], 0
    gaps: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
    open_gaps: list[int] = []

    def put(length: int, count: int, at: int, per_bin: int, offset: int) -> None:
        runs.append(Run(length, used[length], count, at, per_bin, offset))
        used[length] += count
        left[length] -= count

    def leave(gap: int, at: int, n: int) -> None:
        if gap and n:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append((at, n))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        one = large[-1]
        k = bisect_left(large, capacity - one + 1) - 1
        if k >= 0 and large[k] == one and left[one] == 1:
            k -= 1
        other = large[k] if k >= 0 else 0
        n = left[one] // 2 if other == one else min(left[one], left[other]) if other else left[one]
        put(one, n, bins, 1, 0)
        if other:
            put(other, n, bins, 1, one)
        leave(capacity - one - other, bins, n)
        bins += n
        large = [x for x in large if left[x]] if not (left[one] and (not other or left[other])) else large

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(open_gaps, length)
            if k == len(open_gaps):
                n = -(-left[length] // (capacity // length))
                leave(capacity, bins, n)
                bins += n
                continue
            gap = open_gaps[k]
            at, n = gaps[gap].popleft()
            if not gaps[gap]:
                open_gaps.pop(k)
            each = min(gap // length, left[length])
            filled = min(n, left[length] // each)
            put(length, filled * each, at, each, capacity - gap)
            leave(gap - each * length, at, filled)
            leave(gap, at + filled, n - filled)
    return runs, bins


#: Bytes between which the tokenizer is known to cut: ASCII letters (1), and other ASCII characters but the apostrophe (2).
_PARTS = np.zeros(256, dtype=np.uint8)
_PARTS[[*range(65, 91), *range(97, 123)]] = 1
_PARTS[[i for i in range(33, 127) if not chr(i).isalpha() and i != 39]] = 2
_PROBE = "Don't stop: (words), 'quoted' a1b2 x-y... É.é 12,5 <b>it's</b>"


class WordIds:
    """Token ids of texts for a tokenizer that cuts at white space and between letters and punctuation:
    each distinct word is encoded once and then looked up."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        special = sorted((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items())
        self._special = [text.encode() for _, text in special]
        self._mark_id, self._mark = special[0] if special else (None, None)
        self._forget()
        if not np.array_equal(self._encode(_PROBE), self(pa.array([_PROBE]))[0]):
            raise ValueError("this tokenizer joins text across white space or punctuation; it can't be applied word by word")

    def _forget(self) -> None:
        self._codes = np.zeros(0, dtype=np.uint64)
        self._start = np.zeros(0, dtype=np.int64)
        self._size = np.zeros(0, dtype=np.int32)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and how many each has. They are encoded together, parted by a special token."""
        if self._mark is not None:
            ids = self._encode(self._mark.join(words))
            marks = np.flatnonzero(ids == self._mark_id)
            if len(marks) == len(words) - 1:
                return np.delete(ids, marks), np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
        each = [self._encode(w) for w in words]
        return np.concatenate(each), np.array([len(x) for x in each])

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        """Remember the ids of new words; `codes` are sorted."""
        parts = [self._encode_words(words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        size = np.concatenate([p[1] for p in parts])
        at = np.searchsorted(self._codes, codes)
        self._codes = np.insert(self._codes, at, codes)
        self._start = np.insert(self._start, at, len(self._ids) + np.cumsum(size) - size)
        self._size = np.insert(self._size, at, size)
        self._ids = np.concatenate([self._ids, *(p[0] for p in parts)])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin (one more entry than texts)."""
        raw, _ = text_buffer(texts)
        data = raw.tobytes()
        words = find_words(texts, SPACED, None if any(s in data for s in self._special) else _PARTS)
        which, distinct = pd.factorize(words.code)
        if len(self._codes) > WORDS_REMEMBERED:
            self._forget()
        known = self._codes[np.minimum(np.searchsorted(self._codes, distinct), len(self._codes) - 1)] == distinct if len(self._codes) else np.zeros(len(distinct), bool)
        if not known.all():
            seen = np.empty(len(distinct), dtype=np.int64)
            seen[which[::-1]] = np.arange(len(which))[::-1]
            new = np.flatnonzero(~known)
            new = new[np.argsort(distinct[new])]
            self._learn(distinct[new], [data[a:b].decode() for a, b in zip(words.start[seen[new]].tolist(), words.end[seen[new]].tolist(), strict=True)])
        rows = np.searchsorted(self._codes, distinct)[which]
        size = self._size[rows].astype(np.int64)
        after = np.concatenate([[0], np.cumsum(size)])
        ids = self._ids[np.repeat(self._start[rows] - after[:-1], size) + np.arange(after[-1])]
        return ids, after[words.first]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordIds:
    """One encoder for all tasks that a worker process runs."""
    return WordIds(tokenizer_json)


def _drop_encoder() -> None:
    worker_encoder.cache_clear()
    return_memory()


class EncoderLease:
    """Use of the worker's encoder by one task. Some time after the last task the encoder goes, since the worker may live on for other work."""

    _end: Timer | None = None

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer_json = tokenizer_json

    def __enter__(self) -> WordIds:
        if EncoderLease._end:
            EncoderLease._end.cancel()
        return worker_encoder(self._tokenizer_json)

    def __exit__(self, *_: object) -> None:
        EncoderLease._end = Timer(IDLE_SECONDS, _drop_encoder)
        EncoderLease._end.daemon = True
        EncoderLease._end.start()


def _cut(ids: np.ndarray, first: np.ndarray, capacity: int, end_id: int) -> tuple[np.ndarray, ...]:
    """Append the end id to every text and cut it: all ids, and per piece its text, number, start and length."""
    n = len(first) - 1
    sizes = np.diff(first) + 1
    ids = np.insert(ids, first[1:], np.uint32(end_id))
    pieces = -(-sizes // capacity)
    text = np.repeat(np.arange(n), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = number * capacity
    return ids, text, number, start, np.minimum(sizes[text] - start, capacity)


def _ranks(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Rank of each piece among all pieces of its length so far; `seen` keeps the counts."""
    order = np.argsort(lengths, kind="stable")
    sorted_lengths = lengths[order]
    begins = np.searchsorted(sorted_lengths, sorted_lengths)
    rank = np.empty(len(lengths), dtype=np.int64)
    rank[order] = np.arange(len(lengths)) - begins + seen[sorted_lengths]
    seen += np.bincount(lengths, minlength=len(seen))
    return rank


def tokenized_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, keep_ids: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 (and ids), with its task and its rank in that task."""
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        with EncoderLease(shared.value) as encode:
            for rows in row_groups(batches, "text"):
                ids, text, number, start, length = _cut(*encode(rows["text"]), capacity, end_id)
                ends = np.cumsum(length)
                data = memoryview(ids.astype("<u4").tobytes())
                crc = [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), length.tolist(), strict=True)]
                columns = {
                    "doc_id": rows["doc_id"].take(pa.array(text)),
                    "piece": pa.array(number, pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids_crc32": pa.array(crc, pa.int64()),
                    "task": pa.array(np.full(len(text), task), pa.int32()),
                    "rank": pa.array(_ranks(length, seen), pa.int64()),
                }
                if keep_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, rank bigint"
    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 4096,
    end_id: int = 1,
    keep_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all documents into as few sequences of at most `capacity` tokens as best fit finds.

    Returns one row per piece: doc_id, piece (from 0), start (ids of its document before it),
    length, ids_crc32, sequence_id, offset (its place in the sequence, gapless from 0) and, with
    `keep_ids`, the token ids themselves. `tokenizer_json` is the text of a tokenizer file whose
    pieces never span white space.

    A null or empty text has only the end id. Repeated rows, null ids and equal texts are packed
    like any others, one by one. An empty table gives an empty result. Other columns are ignored.
    """
    pieces = materialize(tokenized_pieces(docs, tokenizer_json, capacity, end_id, keep_ids, id_column, text_column))
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, _ = plan_sequences(counts, capacity)
    plan = np.array(sorted(runs), dtype=np.int64).reshape(-1, len(Run._fields))
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, begin, per_bin, offset = shared.value.T
        keys = (length << 48) + first
        for rows in batches:
            own, rank = rows["length"].to_numpy(), rows["rank"].to_numpy()
            run = np.searchsorted(keys, (own << 48) + rank, side="right") - 1
            turn, slot = np.divmod(rank - first[run], per_bin[run])
            kept = [(n, c) for n, c in zip(rows.schema.names, rows.columns, strict=True) if n != "rank"]
            yield pa.RecordBatch.from_pydict(dict(kept) | {"sequence_id": begin[run] + turn, "offset": offset[run] + slot * own})

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    ranked = pieces.join(before, ["task", "length"]).select(*columns, (F.col("before") + F.col("rank")).alias("rank"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, f"{kept}, sequence_id bigint, offset bigint")
