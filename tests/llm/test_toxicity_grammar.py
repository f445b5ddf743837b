"""The clause grammar of the toxicity score: composed transducers and the clauses they match."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from churnguard.llm import toxicity
from churnguard.llm.toxicity import CLAUSE, CLAUSES, Grammar, read_clauses
from churnguard.llm.words import ALNUM, find_words

PARTS = [toxicity.REPORTING, toxicity.NEGATING, toxicity.TARGETING, toxicity.THREATENING, toxicity.INSULTING]


def test_composed_transducer_equals_its_parts_in_turn():
    rng = np.random.default_rng(5)
    clauses = [rng.integers(0, toxicity.INSULT + 1, n) for n in [1, 40, 7, 7, 300, 2, *rng.integers(1, 12, 200)]]
    first = np.concatenate([[0], np.cumsum([len(c) for c in clauses])])
    last, written = read_clauses(np.concatenate(clauses), first)
    for i, symbols in enumerate(clauses):
        number = 0
        for part in PARTS:
            state, out = 0, []
            for symbol in symbols:
                out.append(part.out[state, symbol])
                state = part.next[state, symbol]
            symbols, number = out, number * len(part.next) + state
        assert last[i] == number and list(written[first[i] : first[i + 1]]) == symbols
    assert len(CLAUSE.next) == np.prod([len(part.next) for part in PARTS])


# Made-up sentences with one invented insult, "blorp".
@pytest.mark.parametrize(
    ("text", "matched"),
    [
        ("you are a blorp", {"aimed": 1}),
        ("Blorp that you are", {"aimed": 1}),
        ("what a blorp", {"bare": 1}),
        ("what a blorp blorp, blorp", {"bare": 3}),
        ("you are not a blorp", {"denied": 1}),
        ("not that it matters to you blorp", {"aimed": 1}),
        ("she said blorp to him", {"quoted": 1}),
        ("she said it, you blorp", {"aimed": 1}),
        ("not a blorp but you long time blorp", {"aimed": 1}),
        ("I will hurt you", {"threat": 1}),
        ("I will not hurt you", {}),
        ("they burn, said nobody", {"threat": 1}),
        ("burn the wood", {}),
        ("you said nothing", {}),
        ("", {}),
        (None, {}),
    ],
)
def test_clauses_match_by_what_surrounds_the_insult(text, matched):
    code = find_words(pa.array(["blorp"]), ALNUM).code
    grammar = Grammar(np.array([0]), code, np.array([1.0]))
    found = np.expm1(toxicity.clause_features(pa.array(["clean words", text]), grammar))
    assert not found[0].any()
    assert {k: pytest.approx(v) for k, v in zip(CLAUSES, found[1], strict=True) if v} == matched
