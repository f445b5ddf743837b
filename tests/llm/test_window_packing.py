"""Ordered packing: the cuts against an exhaustive search, and the tokens against the tokenizer."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnguard.llm import queries, window_packing
from churnguard.llm.packing import WordIds

DOCS = "doc_id bigint, text string, length string"


def padding(length: int, capacity: int) -> int:
    return 0 if length & (length - 1) == 0 else capacity - length


@settings(max_examples=200, deadline=None)
@given(st.integers(2, 6), st.lists(st.tuples(st.integers(1, 64), st.integers(0, 9)), min_size=1, max_size=40))
def test_cuts_cost_as_little_as_any(bits, steps):
    capacity = 1 << bits
    places = np.concatenate([[0], np.cumsum([min(s, capacity) for s, _ in steps])])
    prices = np.array([0.0, *(p for _, p in steps)])
    least = [0.0]
    for i in range(1, len(places)):
        starts = [j for j in range(i) if places[i] - places[j] <= capacity]
        least.append(prices[i] + window_packing.SEQUENCE + min(least[j] + padding(int(places[i] - places[j]), capacity) for j in starts))
    cuts = window_packing.choose_cuts(places, prices, capacity)
    lengths = np.diff(cuts).tolist()
    assert cuts[0] == 0 and cuts[-1] == places[-1] and max(lengths) <= capacity
    cost = sum(padding(n, capacity) + window_packing.SEQUENCE for n in lengths) + prices[np.searchsorted(places, cuts[1:])].sum()
    assert cost == pytest.approx(least[-1])


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up prose: short and very long texts, one without sentence ends, null and empty ones, a repeated row."""
    rng = np.random.default_rng(2)
    words = np.array(["one", "Two", "three.", "four?", "3.14", "(five)", "sixty-six", "é!"])
    out = [(i, " ".join(rng.choice(words, int(rng.integers(0, 400)))), "x") for i in range(200)]
    return [*out, out[7], (None, None, "x"), (None, "no id", "x"), (300, "", "x"), (301, "word " * 9000, "x"), (302, " ".join(rng.choice(words, 30_000)), "x")]


def test_every_token_has_one_place(spark, texts):
    packed = window_packing.pack_in_order(spark.createDataFrame(texts, DOCS).repartition(3), queries.tokenizer_text(), 512, keep_ids=True).collect()
    encode = WordIds(queries.tokenizer_text()).tokenizer
    sequences, total = defaultdict(list), defaultdict(int)
    for r in packed:
        assert r.length == len(r.ids) > 0 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id].append(r)
        total[r.doc_id, r.doc_tokens] += r.length
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0, *(r.length for r in pieces[:-1])]).tolist()
        assert sum(r.length for r in pieces) <= 512
    want = defaultdict(int)
    by_id = defaultdict(list)
    for doc_id, text, _ in texts:
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 1]
        want[doc_id, len(ids)] += len(ids)
        by_id[doc_id].append(ids)
    assert total == want
    for r in packed:
        assert any(r.ids == ids[r.start : r.start + r.length] for ids in by_id[r.doc_id])
    lengths = [sum(r.length for r in pieces) for pieces in sequences.values()]
    assert sum(padding(n, 512) for n in lengths) < 0.02 * sum(lengths)


def test_sentences_stay_whole(spark, texts):
    """A cut inside a text with sentences falls behind a sentence end."""
    rows = [(i, "this is a sentence of ten words in a text. " * 40, "x") for i in range(50)]
    packed = window_packing.pack_in_order(spark.createDataFrame(rows, DOCS).coalesce(1), queries.tokenizer_text(), 512, keep_ids=True).collect()
    full_stop = WordIds(queries.tokenizer_text()).tokenizer.token_to_id(".</w>")
    last = max(r.sequence_id for r in packed if r.length > 256)
    assert {r.ids[-1] for r in packed if r.sequence_id < last} <= {full_stop, 1}


def test_no_rows(spark):
    assert window_packing.pack_in_order(spark.createDataFrame([], DOCS), queries.tokenizer_text()).collect() == []
