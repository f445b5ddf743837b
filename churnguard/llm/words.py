"""Word fingerprints of whole texts, computed on Arrow string buffers with numpy.

A text is cut into words by a byte class and every word gets a 64-bit fingerprint.
Work runs over slices of the text, so a batch of long texts needs memory in
proportion to its number of words, not to its bytes times the width of the arithmetic.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at once.
SLICE_BYTES = 1 << 17

#: Text bytes in one group of rows handed to an operator (a longer text forms its own group).
GROUP_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class WordClass:
    """Which bytes belong to words, and whether A-Z count as a-z."""

    is_word: np.ndarray
    fold_case: bool

    @property
    def codes(self) -> np.ndarray:
        codes = np.where(self.is_word, _BYTE_CODE, np.uint64(0))
        if self.fold_case:
            codes[65:91] = codes[97:123]
        return codes


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    for first, last in ranges:
        out[first : last + 1] = True
    return out


#: Runs of digits, letters and non-ASCII characters; A-Z are read as a-z.
ALNUM = WordClass(_byte_set((48, 57), (65, 90), (97, 122), (128, 255)), True)
#: Runs of anything but white space, case kept.
SPACED = WordClass(~_byte_set((9, 13), (32, 32)), False)
#: The same with A-Z read as a-z.
SPACED_FOLDED = WordClass(SPACED.is_word, True)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, dtype=np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, SLICE_BYTES), _powers(_INVERSE, SLICE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its rows; a null row is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + texts.offset + 1)[texts.offset :]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Words of several texts in order: row i owns words first[i] to first[i + 1]."""

    code: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def word_places(raw: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes; a run ends where its text ends."""
    n = len(raw)
    if not n:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    inside = is_word[raw]
    edge = np.empty(n + 1, dtype=bool)
    edge[0], edge[n] = inside[0], inside[-1]
    edge[1:n] = inside[1:] != inside[:-1]
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < n)])
    joined = cuts[inside[cuts] & inside[cuts - 1]]
    places = np.flatnonzero(edge)
    if len(joined):
        places = np.sort(np.concatenate([places, joined, joined]), kind="stable")
    return places[0::2], places[1::2]


def find_words(texts: pa.Array, kind: WordClass, parts: np.ndarray | None = None) -> Words:
    """Fingerprints and byte places (in the joined buffer) of all words of the texts.

    `parts` gives bytes a class; words are also cut between a byte of class 1 and one of class 2.
    """
    raw, bounds = text_buffer(texts)
    start, end = word_places(raw, bounds, kind.is_word)
    if parts is not None and len(start):
        own = parts[raw]
        cuts = np.setdiff1d(np.flatnonzero(own[1:] * own[:-1] == 2) + 1, start, assume_unique=True)
        start, end = (np.sort(np.concatenate([x, cuts]), kind="stable") for x in (start, end))
    return Words(_word_codes(raw, start, end, kind.codes), np.searchsorted(start, bounds), start, end)


def prefix_codes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, kind: WordClass, longest: int) -> list[np.ndarray]:
    """Fingerprints of the first 1, 2, ... `longest` bytes of each word (0 for shorter words)."""
    total, out = np.zeros(len(start), dtype=np.uint64), []
    for k in range(longest):
        at = np.minimum(start + k, len(raw) - 1)
        total = total + kind.codes[raw[at]] * _UP[k]
        out.append(np.where(start + k < end, mix(total), np.uint64(0)))
    return out


def _word_codes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = int(np.searchsorted(end, low + SLICE_BYTES, side="right"))
        if to == at:
            out[at] = _long_code(raw[low : end[at]], codes)
            at += 1
            continue
        high = end[to - 1]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(codes[raw[low:high]] * _UP[: high - low], out=sums[1:])
        s = start[at:to] - low
        out[at:to] = (sums[end[at:to] - low] - sums[s]) * _DOWN[s]
        at = to
    return mix(out)


def _long_code(word: np.ndarray, codes: np.ndarray) -> np.uint64:
    """The same polynomial for one word longer than a slice."""
    total, scale = 0, 1
    for at in range(0, len(word), SLICE_BYTES):
        part = codes[word[at : at + SLICE_BYTES]]
        total += scale * int((part * _UP[: len(part)]).sum(dtype=np.uint64))
        scale = scale * pow(_BASE, SLICE_BYTES, 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def windows(words: Words, size: int, seed: int = 1) -> np.ndarray:
    """Fingerprint of the `size` words from each word on; windows may run past a text's end."""
    base = (0xD6E8FEB86659FD93 * (2 * seed + 1) | 1) % (1 << 64)
    n = len(words.code)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        out *= np.uint64(base)
        out[: n - k] += words.code[k:]
    return mix(out)


def return_memory() -> None:
    """Give memory that this process has freed back to the machine: Spark keeps its Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim:
        trim(0)


def row_groups(batches: Iterator[pa.RecordBatch], column: str, most: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into groups of rows holding about `most` bytes of text each.

    Once all are read, memory freed since is returned.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
        del batch
    return_memory()
