"""Passages that repeat across documents, found by their windows of words.

Every window of `size` words is looked up in all text that comes before it (smaller ids, or earlier
in the same document), and refers to its earliest place there. Neighbouring windows that continue one
earlier passage are joined into a factor. So no repeat is lost, but a long copy has several factors
where a part of it also stands in a still earlier document.

The reference text is indexed in two steps, to keep the index small:

1. Every window is stood for by the smallest fingerprint of the short word groups in it. Neighbours
   mostly share that anchor, so a text has few; equal windows have equal anchors. An
   anchor that occurs once in the corpus rules all its windows out.
2. The remaining windows are indexed by their full fingerprint, with the earliest place of each.

What one task sees repeated is reduced there, so a passage found in very many documents reaches
the shuffle about once for each megabyte of text, not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from churnguard.llm.words import SPACED, Words, find_words, mix, row_groups, windows

#: Words in the short groups that anchor windows.
ANCHOR_WORDS = 6

_FACTORS = "array<struct<start: int, length: int, ref_doc: bigint, ref_start: int>>"


def _starts(words: Words, size: int) -> np.ndarray:
    """Words from which a whole window fits into the text."""
    return np.flatnonzero(np.arange(len(words.code)) + size <= np.repeat(words.first[1:], words.counts))


def _anchors(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest (on ties, the first) of each value and the width - 1 after it stands."""
    place, low = np.arange(len(values), dtype=np.uint64), np.uint64((1 << 24) - 1)
    out, have = (values & ~low) | (place & low), 1
    while have < width:
        step = min(have, width - have)
        out[:-step] = np.minimum(out[:-step], out[step:])
        have += step
    return (place + ((out - place) & low)).astype(np.int64)


def _scattered(n: int, salt: int) -> np.ndarray:
    """Keys that meet nothing, for rows that only pass through."""
    return mix(np.arange(n, dtype=np.uint64) + mix(np.array([salt % (1 << 64)], dtype=np.uint64)))


def _repeated_anchors(docs: DataFrame, size: int) -> DataFrame:
    """Per document with any: the runs of windows whose anchor occurs elsewhere too.

    A run is one number: start * 2 * size + 2 * (windows in the run) + (1 if known to repeat nearby).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, "text"):
            words = find_words(rows["text"], SPACED)
            at = _starts(words, size)
            if not len(at):
                continue
            groups = windows(words, ANCHOR_WORDS, 3)
            anchor = _anchors(groups, size - ANCHOR_WORDS + 1)[at]
            row = words.row()[at]
            begins = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
            key, own = groups[anchor[begins]], row[begins]
            n = np.diff(np.append(begins, len(at)))
            _, first, which, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            here = count[which] > 1
            told = first[count > 1]
            ids = np.asarray(rows["doc_id"])
            start = at[begins] - words.first[own]
            passing = _scattered(int(here.sum()), int(ids[0]))
            out = key.copy()
            out[here] = passing
            yield pa.RecordBatch.from_pydict(
                {
                    "key": np.concatenate([out, key[told]]).astype(np.int64),
                    "doc_id": np.concatenate([ids[own], ids[own[told]]]),
                    "run": np.concatenate([start * 2 * size + n * 2 + here, np.zeros(len(told), dtype=np.int64)]),
                }
            )

    found = docs.mapInArrow(run, "key bigint, doc_id bigint, run bigint")
    counted = found.withColumn("met", F.count(F.lit(1)).over(Window.partitionBy("key")))
    return counted.filter("run > 0 AND (run % 2 = 1 OR met > 1)").groupBy("doc_id").agg(F.collect_list("run").alias("runs"))


def _earlier_copies(docs: DataFrame) -> DataFrame:
    """Documents whose whole text is also that of a smaller id, with the smallest one."""
    same = Window.partitionBy("a", "b")
    hashed = docs.select("doc_id", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    return hashed.select("doc_id", F.min("doc_id").over(same).alias("copy_of")).filter("copy_of < doc_id").distinct()


def _repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Windows that also start earlier: doc_id, start, n (windows in a row) and the earlier place of the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, "text"):
            words = find_words(rows["text"], SPACED)
            own = np.repeat(np.arange(rows.num_rows), np.asarray(rows["runs"].value_lengths()))
            begin, n = np.divmod(rows["runs"].flatten().to_numpy() // 2, size)
            at = np.unique(np.repeat(words.first[own] + begin - (np.cumsum(n) - n), n) + np.arange(n.sum()))
            row = np.searchsorted(words.first, at, side="right") - 1
            if not len(at):
                continue
            ids = np.asarray(rows["doc_id"])
            full, start = windows(words, size, 5)[at], at - words.first[row]
            check = (windows(words, size, 7)[at] >> np.uint64(33)).astype(np.int64)
            order = np.lexsort((start, ids[row], full))
            first = np.concatenate([[True], full[order][1:] != full[order][:-1]])
            leader = np.empty(len(at), dtype=np.int64)
            leader[order] = order[np.flatnonzero(first)[np.cumsum(first) - 1]]
            alone = np.flatnonzero(leader == np.arange(len(at)))
            yield _window_batch(full[alone], ids[row[alone]], (start[alone] << 31) | check[alone], None)
            back = np.flatnonzero((ids[row] != ids[row[leader]]) | (start != start[leader]))
            if len(back):
                r, s, ref_row, ref = row[back], start[back], row[leader[back]], start[leader[back]]
                new = (r[1:] != r[:-1]) | (s[1:] != s[:-1] + 1) | (ref_row[1:] != ref_row[:-1]) | (ref[1:] != ref[:-1] + 1)
                begins = np.flatnonzero(np.concatenate([[True], new]))
                known = [np.diff(np.append(begins, len(back))), ids[ref_row[begins]], ref[begins]]
                yield _window_batch(_scattered(len(begins), int(ids[0]) + 1), ids[r[begins]], s[begins] << 31, known)

    found = docs.mapInArrow(run, "key bigint, doc_id bigint, place bigint, known struct<n: int, ref_doc: bigint, ref_start: int>")
    placed = found.withColumn("first", F.min(F.struct("doc_id", "place")).over(Window.partitionBy("key")))
    same_text = F.expr("first.place & 2147483647 = place & 2147483647")
    later = F.col("known").isNotNull() | ((F.col("first") < F.struct("doc_id", "place")) & same_text)
    return placed.filter(later).select(
        "doc_id",
        F.expr("CAST(shiftright(place, 31) AS INT) AS start"),
        F.coalesce("known.n", F.lit(1)).alias("n"),
        F.coalesce("known.ref_doc", "first.doc_id").alias("ref_doc"),
        F.coalesce("known.ref_start", F.expr("CAST(shiftright(first.place, 31) AS INT)")).alias("ref_start"),
    )


_KNOWN = pa.struct([("n", pa.int32()), ("ref_doc", pa.int64()), ("ref_start", pa.int32())])


def _window_batch(key: np.ndarray, doc_id: np.ndarray, place: np.ndarray, known: list[np.ndarray] | None) -> pa.RecordBatch:
    """Rows of the window index; `place` holds the start and 31 more bits of fingerprint."""
    columns = [pa.array(x).cast(f.type) for x, f in zip(known or [], _KNOWN, strict=bool(known))]
    held = pa.StructArray.from_arrays(columns, fields=list(_KNOWN)) if known else pa.nulls(len(key), _KNOWN)
    return pa.RecordBatch.from_pydict({"key": key.astype(np.int64), "doc_id": doc_id, "place": place, "known": held})


def parse_factors(found: list[dict], size: int) -> list[dict]:
    """Join windows that continue one earlier passage into the factors of one document."""
    factors: list[dict] = []
    for w in sorted(found, key=lambda w: (w["start"], -w["n"])):
        last = factors[-1] if factors else None
        shift = w["start"] - last["start"] if last else 0
        if last and w["ref_doc"] == last["ref_doc"] and w["ref_start"] - last["ref_start"] == shift and shift <= last["length"] - size + 1:
            last["length"] = max(last["length"], shift + w["n"] + size - 1)
        else:
            factors.append({"start": w["start"], "length": w["n"] + size - 1, "ref_doc": w["ref_doc"], "ref_start": w["ref_start"]})
    return factors


def _without_factors(text: str | None, factors: list[dict]) -> tuple[str, int, int]:
    """The words outside all factors joined by single spaces, the number of words, and how many were left out."""
    words = (text or "").encode().split()
    kept, at = [], 0
    for f in factors:
        kept += words[at : f["start"]]
        at = max(at, f["start"] + f["length"])
    kept += words[at:]
    return b" ".join(kept).decode(), len(words), len(words) - len(kept)


def remove_repeated_passages(docs: DataFrame, size: int = 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, n_removed, kept_text and factors (start, length, ref_doc, ref_start, in words).

    Removed is every word inside a run of `size` words that also starts earlier: in a document with a
    smaller id, or further up in the same one. So the first occurrence of a passage stays. What
    counts as repeated is judged on the whole texts, not on what is left of them.

    A null or empty text has no words. A document without an id keeps all its words and serves no other
    as reference. Rows that repeat an id with the same text are one document to the comparison and get
    equal results. An empty table gives an empty result. Ids are integers; other columns are ignored.
    """
    docs = docs.select(*(F.col(c) if c == name else F.col(c).alias(name) for c, name in ((id_column, "doc_id"), (text_column, "text"))))
    if docs.schema["doc_id"].dataType != LongType():
        docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    named = docs.filter("doc_id IS NOT NULL")  # always joined by id, so its one shuffle serves all three passes
    copies = _earlier_copies(named.filter("text IS NOT NULL"))
    first_texts = named.join(copies, "doc_id", "left").filter("copy_of IS NULL").select("doc_id", "text")
    anchored = named.join(_repeated_anchors(first_texts, size), "doc_id").select("doc_id", "text", "runs")
    found = F.collect_list(F.struct("start", "n", "ref_doc", "ref_start")).alias("found")
    repeats = _repeated_windows(anchored, size).groupBy("doc_id").agg(found).join(copies, "doc_id", "full")
    result = named.join(repeats, "doc_id", "left").unionByName(docs.filter("doc_id IS NULL"), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, "text"):
            factors, kept = [], []
            for text, found, copy_of in zip(*(rows[c].to_pylist() for c in ("text", "found", "copy_of")), strict=True):
                if copy_of is not None:
                    n = len(text.encode().split())
                    found = [{"start": 0, "n": n - size + 1, "ref_doc": copy_of, "ref_start": 0}] if n >= size else []
                factors.append(parse_factors(found or [], size))
                kept.append(_without_factors(text, factors[-1]))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows["doc_id"],
                    "n_words": pa.array([k[1] for k in kept], pa.int64()),
                    "n_removed": pa.array([k[2] for k in kept], pa.int64()),
                    "kept_text": pa.array([k[0] for k in kept], pa.string()),
                    "factors": pa.array(factors, _FACTOR_TYPE),
                }
            )

    return result.select("doc_id", "text", "found", "copy_of").mapInArrow(
        run, f"doc_id bigint, n_words bigint, n_removed bigint, kept_text string, factors {_FACTORS}"
    )


_FACTOR_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("ref_doc", pa.int64()), ("ref_start", pa.int32())]))
