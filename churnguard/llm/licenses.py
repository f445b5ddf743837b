"""License notices in documents, found by an exact set-similarity join.

Each text block is compared with each template as a set of words; it matches if it contains at least
`threshold` of the template's words. A block is a paragraph for full notices. For short ones it is a
line, or neighbouring lines over which one may be wrapped: as many as it has words, at most, and
those between the first and the last hold no more words than the notice. Words are ordered by how many documents hold them, rarest first, and three
filters keep the join small without losing a match:

- prefix: a block that matches shares one of the template's few rarest words;
- length: it has enough template words at all;
- position: enough words are left behind the shared one on both sides.

Beside the join, places where a license's short name stands word for word are counted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnguard.llm.words import ALNUM, Words, find_words, row_groups, text_buffer


class Template(NamedTuple):
    label: str
    text: str
    paragraph: bool = False


#: Short names: the words, standing one after another, and the license they name.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices of widespread licenses.
TEMPLATES = (
    Template("mit", "Released under the MIT License"),
    Template("mit", "Licensed under the MIT License"),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template("gpl", "This work is licensed under the GNU General Public License, version 3"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction, including without limitation the rights to"
        " use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        True,
    ),
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed"
        " on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
        True,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or any later version",
        True,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met",
        True,
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        True,
    ),
)


def _codes(text: str) -> np.ndarray:
    return find_words(pa.array([text]), ALNUM).code


class Matcher:
    """Templates as sets of word numbers, numbered from the rarest word on."""

    def __init__(self, templates: Sequence[Template], frequency: dict[int, int], threshold: float) -> None:
        vocabulary = np.unique(np.concatenate([_codes(t.text) for t in templates]))
        by_rarity = sorted(vocabulary.tolist(), key=lambda c: (frequency.get(c, 0), c))
        rank = {c: i for i, c in enumerate(by_rarity)}
        self.codes = vocabulary
        self.rank = np.array([rank[c] for c in vocabulary.tolist()])
        self.templates = templates
        self.sets = [np.unique([rank[c] for c in _codes(t.text).tolist()]) for t in templates]
        self.lines = [1 if t.paragraph else len(_codes(t.text)) for t in templates]
        self.needed = [int(np.ceil(round(threshold * len(s), 9))) for s in self.sets]

    def template_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that templates use, and their numbers."""
        at = np.minimum(np.searchsorted(self.codes, words.code), len(self.codes) - 1)
        known = np.flatnonzero(self.codes[at] == words.code)
        return known, self.rank[at[known]]

    def matches(self, rank: np.ndarray, block: np.ndarray, paragraph: bool, width: int = 1) -> list[tuple[int, int, int]]:
        """(block, template, shared words) of all pairs that reach the threshold; `block` numbers the block of each template word.

        Only templates that may be wrapped over `width` lines take part.
        """
        pairs = np.unique(block * len(self.codes) + rank)
        blocks, tokens = np.divmod(pairs, len(self.codes))
        first = np.searchsorted(blocks, blocks)
        size = np.searchsorted(blocks, blocks, side="right") - first
        found = []
        for i, (template, members, needed) in enumerate(zip(self.templates, self.sets, self.needed, strict=True)):
            if template.paragraph != paragraph or self.lines[i] < width:
                continue
            prefix = members[: len(members) - needed + 1]
            place = np.searchsorted(prefix, tokens)
            hit = np.flatnonzero((size >= needed) & (prefix[np.minimum(place, len(prefix) - 1)] == tokens))
            behind = np.minimum(len(members) - place[hit], size[hit] - (hit - first[hit]))
            _, earliest = np.unique(blocks[hit], return_index=True)
            for k in hit[earliest[behind[earliest] >= needed]].tolist():
                shared = int(np.isin(tokens[first[k] : first[k] + size[k]], members, assume_unique=True).sum())
                if shared >= needed:
                    found.append((int(blocks[k]), i, shared))
        return found


def _blocks(raw: np.ndarray, words: Words, paragraph: bool) -> np.ndarray:
    """Number of the line or paragraph of each word; texts never share a block."""
    ends = np.flatnonzero(raw == 10)
    if paragraph:
        gap = np.diff(ends)
        ends = ends[1:][(gap == 1) | ((gap == 2) & (raw[ends[1:] - 1] == 13))] if len(ends) > 1 else ends[:0]
    return np.searchsorted(ends, words.start) + words.row()


def _notices(matcher: Matcher, raw: np.ndarray, words: Words) -> Iterator[tuple[int, int, int, int]]:
    """(first word, end, template, shared words) of all blocks that match a template.

    Wider blocks of lines are tried after narrower ones, and give only labels that their lines don't have yet.
    """
    known, rank = matcher.template_words(words)
    most = max(matcher.lines, default=1)
    paragraph, line = _blocks(raw, words, True), _blocks(raw, words, False)
    line = np.cumsum(np.diff(line, prepend=-1) > 0) + most * paragraph  # without empty lines; those of two paragraphs are never neighbours
    for whole, own, widest in ((False, line, most), (True, paragraph, 1)):
        at, numbers = own[known], rank
        if widest > 1:  # every block of lines lies in one of these, and few of them hold a notice
            near = np.zeros(len(at), dtype=bool)
            for shift in (0, widest):
                wide = (at + shift) // (2 * widest)
                near |= np.isin(wide, [b for b, _, _ in matcher.matches(rank, wide, whole)])
            at, numbers = at[near], rank[near]
        labelled: set[tuple[str, int]] = set()
        for width in range(1, widest + 1 if len(at) else 1):
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for shift in range(width):
                for b, template, shared in matcher.matches(numbers, (at + shift) // width, whole, width):
                    low, high = np.searchsorted(own, [b * width - shift, (b + 1) * width - shift]).tolist()
                    inner = np.searchsorted(own, own[high - 1]) - np.searchsorted(own, own[low], side="right")
                    if inner > matcher.lines[template]:
                        continue
                    if not labelled.intersection((matcher.templates[template].label, k) for k in range(own[low], own[high - 1] + 1)):
                        best[low, high] = max(best.get((low, high), (0, 0)), (shared, -template))
            for (low, high), (shared, template) in sorted(best.items(), key=lambda x: (-x[1][0], x[0])):
                lines = {(matcher.templates[-template].label, k) for k in range(own[low], own[high - 1] + 1)}
                if not labelled & lines:
                    labelled |= lines
                    yield low, high, -template, shared


def template_word_frequency(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, text_column: str = "text") -> dict[int, int]:
    """In how many documents each template word occurs (one number per template word, over all documents)."""
    vocabulary = np.unique(np.concatenate([_codes(t.text) for t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for rows in row_groups(batches, "text"):
            words = find_words(rows["text"], ALNUM)
            at = np.minimum(np.searchsorted(vocabulary, words.code), len(vocabulary) - 1)
            known = vocabulary[at] == words.code
            pairs = np.unique(words.row()[known] * len(vocabulary) + at[known])
            total += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_pydict({"word": vocabulary.astype(np.int64), "n": total})

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word bigint, n bigint")
    rows = counted.groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r["word"] % (1 << 64): r["n"] for r in rows}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    names: dict[str, str] = NAMES,
    threshold: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per document: n_words, places of license names, and the text blocks that match a template.

    Columns: doc_id, n_words, n_base (places of names), first_word and last_word (smallest and
    largest of their starts, in words from 0; null without one), base_labels, labels (of names
    and blocks; distinct, sorted, comma-joined), score (1 for a name, else the largest share of a
    template found in a block, 0 for none), blocks (label, first_word, last_word, share). A block is
    given to the template that shares most words with it.

    A null or empty text has no words and an empty result, an empty table gives an empty one. Every row is scanned by itself, so
    repeated rows and null ids give a row each. Other columns are ignored.
    """
    matcher = Matcher(templates, template_word_frequency(docs, templates, text_column), threshold)
    phrases = [(_codes(name), label) for name, label in names.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, "text"):
            raw, _ = text_buffer(rows["text"])
            words = find_words(rows["text"], ALNUM)
            row = words.row()
            n = rows.num_rows
            found = [{"places": [], "base": set(), "blocks": []} for _ in range(n)]
            for codes, label in phrases:
                last = len(words.code) - len(codes) + 1
                if last <= 0:
                    continue
                at = np.flatnonzero(words.code[:last] == codes[0])
                for k in range(1, len(codes)):
                    at = at[words.code[at + k] == codes[k]]
                for i in at[row[at] == row[at + len(codes) - 1]].tolist():
                    found[row[i]]["places"].append(i - int(words.first[row[i]]))
                    found[row[i]]["base"].add(label)
            for low, high, template, shared in _notices(matcher, raw, words):
                begin = int(words.first[row[low]])
                found[row[low]]["blocks"].append(
                    {
                        "label": templates[template].label,
                        "first_word": low - begin,
                        "last_word": high - 1 - begin,
                        "share": shared / len(matcher.sets[template]),
                    }
                )
            labels = [x["base"] | {b["label"] for b in x["blocks"]} for x in found]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows["doc_id"],
                    "n_words": words.counts.astype(np.int64),
                    "n_base": pa.array([len(x["places"]) for x in found], pa.int64()),
                    "first_word": pa.array([min(x["places"], default=None) for x in found], pa.int64()),
                    "last_word": pa.array([max(x["places"], default=None) for x in found], pa.int64()),
                    "base_labels": pa.array([",".join(sorted(x["base"])) for x in found], pa.string()),
                    "labels": pa.array([",".join(sorted(x)) for x in labels], pa.string()),
                    "score": pa.array([1.0 if x["base"] else max((b["share"] for b in x["blocks"]), default=0.0) for x in found], pa.float64()),
                    "blocks": pa.array([x["blocks"] for x in found], _BLOCKS),
                }
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(
        scan,
        f"doc_id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string,"
        " score double, blocks array<struct<label: string, first_word: bigint, last_word: bigint, share: double>>",
    )


_BLOCKS = pa.list_(
    pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())])
)
