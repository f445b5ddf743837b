"""Packing tokenized documents in their order, with the cuts placed where they cost least.

The documents of a task form one stream of tokens, and the stream is cut into sequences. Cuts between
documents are free, cuts between sentences cost a little, and cuts inside a sentence more; only stretches
without any sentence end can be cut there. A sequence is padded to full length unless its length is a power
of two. Dynamic programming finds the cuts with the least padding and cutting together: the cheapest start
for each end is kept in a monotone queue, as the padding of a sequence falls evenly with its length, and
starts that give a power of two are looked up.

A task reads its documents in bounded groups and carries the last few sequences over to the next group.
"""

from __future__ import annotations

import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnguard.llm.packing import worker_encoder
from churnguard.llm.words import row_groups

#: What a cut between two sentences and one inside a sentence cost, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 4.0, 24.0
#: What each sequence costs, so that none is opened to save a few tokens of padding.
SEQUENCE = 8.0
#: Longest stretch of tokens without a place to cut.
STRETCH = 128
#: Sequences at the end of a group that the next group can still change.
SEQUENCES_OPEN = 4

_SENTENCE_END = re.compile(r"[.!?][\"')\]]*$")


def choose_cuts(places: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The cheapest way to cut a stream at some of the given places.

    `places` rise from 0 to the stream's length by steps of `capacity` at most; `prices` says what a cut
    there costs, and every sequence costs SEQUENCE more. Returns the places chosen, first and last included.
    """
    exact = []
    for size in (1 << k for k in range(capacity.bit_length())):
        start = np.searchsorted(places, places - size)
        exact.append(np.vstack([np.arange(len(places)), start])[:, places[start] == places - size])
    ends, starts = np.hstack(exact)
    order = np.argsort(ends, kind="stable")
    ends, starts = [*ends[order].tolist(), len(places)], starts[order].tolist()

    at, price = places.tolist(), prices.tolist()
    cost, back = [0.0] * len(at), [0] * len(at)
    queue, e = deque([(0.0, 0)]), 0
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[0][1]] < here - capacity:
            queue.popleft()
        key, j = queue[0]
        best = key - here + capacity
        while ends[e] == i:
            if cost[starts[e]] <= best:
                best, j = cost[starts[e]], starts[e]
            e += 1
        cost[i], back[i] = best + price[i] + SEQUENCE, j
        key = cost[i] + here
        while queue and queue[-1][0] > key:
            queue.pop()
        queue.append((key, i))
    chosen = [len(at) - 1]
    while chosen[-1]:
        chosen.append(back[chosen[-1]])
    return places[chosen[::-1]]


def _power_cuts(start: int, end: int) -> list[int]:
    """Cuts that leave only powers of two between two places, the largest first."""
    cuts, left = [], end - start
    while left & (left - 1):
        start += 1 << (left.bit_length() - 1)
        left = end - start
        cuts.append(start)
    return cuts


@lru_cache(maxsize=1)
def _token_kinds(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray]:
    """Which token ids can end a sentence, and which begin with a digit."""
    vocabulary = worker_encoder(tokenizer_json).tokenizer.get_vocab()
    ends, digits = np.zeros((2, max(vocabulary.values()) + 1), dtype=bool)
    for token, i in vocabulary.items():
        ends[i] = _SENTENCE_END.search(token.removesuffix("</w>")) is not None
        digits[i] = token[:1].isdigit()
    return ends, digits


class TokenStream:
    """The tokens of documents in order, from the first one not yet placed."""

    def __init__(self, capacity: int, ends: np.ndarray, digits: np.ndarray, first_sequence: int) -> None:
        self.capacity, self.sentence_end, self.digit, self.next_sequence = capacity, ends, digits, first_sequence
        self.ids = np.zeros(0, dtype=np.uint32)
        self.begin = self.end = np.zeros(0, dtype=np.int64)
        self.names: pa.Array | None = None

    def add(self, names: pa.Array, ids: np.ndarray, first: np.ndarray) -> None:
        """Append documents; document i owns ids[first[i]:first[i + 1]]."""
        self.begin = np.concatenate([self.begin, first[:-1] + len(self.ids)])
        self.end = np.concatenate([self.end, first[1:] + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])
        self.names = names if self.names is None else pa.concat_arrays([self.names, names])

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        price = np.full(len(self.ids) + 1, np.inf)
        ended = self.sentence_end[self.ids[:-1]] & ~self.digit[self.ids[1:]]
        price[1:-1][ended] = SENTENCE_CUT
        price[self.end - 1] = np.inf
        price[self.end] = price[0] = 0.0
        known = np.flatnonzero(np.isfinite(price))
        for low in np.flatnonzero(np.diff(known) > STRETCH):
            price[known[low] + STRETCH : known[low + 1] : STRETCH] = INNER_CUT
        places = np.flatnonzero(np.isfinite(price))
        return places, price[places]

    def place(self, last: bool, keep_ids: bool) -> pa.RecordBatch | None:
        """Cut the stream and take out the finished sequences, all of them if it is at its end: one row per piece."""
        if not len(self.ids):
            return None
        cuts = choose_cuts(*self._places(), self.capacity)
        if last:
            inner = _power_cuts(*cuts[-2:].tolist())
            if len(inner) * (INNER_CUT + SEQUENCE) < self.capacity - (cuts[-1] - cuts[-2]):
                cuts = np.concatenate([cuts[:-1], inner, cuts[-1:]]).astype(np.int64)
        else:
            cuts = cuts[cuts <= max(0, len(self.ids) - SEQUENCES_OPEN * self.capacity)]
        if len(cuts) < 2:
            return None
        bounds = np.union1d(cuts, self.end[self.end < cuts[-1]])
        start, length = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(self.end, start, side="right")
        sequence = np.searchsorted(cuts, start, side="right") - 1
        data = memoryview(self.ids.astype("<u4").tobytes())
        columns = {
            "doc_id": self.names.take(pa.array(doc)),
            "start": start - self.begin[doc],
            "length": length,
            "ids_crc32": pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(start.tolist(), bounds[1:].tolist(), strict=True)], pa.int64()),
            "doc_tokens": self.end[doc] - self.begin[doc],
            "sequence_id": self.next_sequence + sequence,
            "offset": start - cuts[sequence],
        }
        if keep_ids:
            columns["ids"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(self.ids.astype(np.int32)))
        self.next_sequence += len(cuts) - 1
        open_docs = self.end > cuts[-1]
        self.ids, self.names = self.ids[cuts[-1] :], self.names.filter(pa.array(open_docs))
        self.begin, self.end = self.begin[open_docs] - cuts[-1], self.end[open_docs] - cuts[-1]
        return pa.RecordBatch.from_pydict(columns)


def pack_in_order(
    docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1, keep_ids: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack all documents, in the order of the table's parts, into sequences of at most `capacity` tokens (a power of two).

    Returns one row per piece: doc_id, start (ids of its document before it), length, ids_crc32, doc_tokens
    (all ids of the document), sequence_id, offset (its place in the sequence, gapless from 0) and, with
    `keep_ids`, the token ids. The last tokens of a task, too few for a sequence, go into sequences whose
    lengths are powers of two.

    A null or empty text has only the end id. Repeated rows, null ids and equal texts are packed like any
    others, one by one. An empty table gives an empty result. Other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(shared.value)
        stream = TokenStream(capacity, *_token_kinds(shared.value), TaskContext.get().partitionId() << 40)
        for rows in row_groups(batches, "text"):
            ids, first = encode(rows["text"])
            stream.add(rows["doc_id"], np.insert(ids, first[1:], np.uint32(end_id)), first + np.arange(len(first)))
            placed = stream.place(False, keep_ids)
            if placed is not None:
                yield placed
        placed = stream.place(True, keep_ids)
        if placed is not None:
            yield placed

    schema = f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(run, schema + ", ids array<int>" * keep_ids)
