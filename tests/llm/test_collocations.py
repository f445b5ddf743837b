"""Phrase collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from churnguard.llm import collocations

DOCS = "doc_id bigint, text string, lang string, phrase string, n int"


def every_phrase(rows: list[tuple[str | None, str | None]], fewest: int, longest: int, top: int) -> list[tuple]:
    counts = defaultdict(Counter)
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n = sum(v for p, v in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= fewest}
        covered = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        covered[p[i:j]] = max(covered[p[i:j]], a)
        scored = []
        for p, a in frequent.items():
            if covered[p] < a:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: a small vocabulary with set phrases, repeated rows, odd white space, and rows without text or language."""
    rng = random.Random(3)
    lexicon = ["".join(rng.choices("abéß", k=rng.randint(1, 3))) for _ in range(30)]
    phrases = ["by and large", "New York City hall", "al\tfresco", "a a a a a a a"]
    out = []
    for i in range(300):
        words = rng.choices([*lexicon, *phrases], k=rng.randint(0, 60))
        text = "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "! ", "-"]) for w in words)
        out.append((i % 250, text, rng.choice(["en", "en", "de", None]), "other", 7))
    return [*out, *out[:20], (None, None, "en", "", 0), (1, "", None, "", 0), (2, "one", "rare", "", 0), (3, "x" * 200_000 + " by and large", "en", "", 0)]


@pytest.mark.parametrize(("fewest", "longest", "top"), [(5, 5, 2000), (12, 3, 7)])
def test_phrases_equal_a_full_count(spark, rows, monkeypatch, fewest, longest, top):
    found = collocations.find_collocations(spark.createDataFrame(rows, DOCS).repartition(4), fewest, longest, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == every_phrase([(r[1], r[2]) for r in rows], fewest, longest, top)


def test_a_full_filter_loses_nothing(spark, rows):
    texts = spark.createDataFrame(rows, DOCS).selectExpr("text", "coalesce(lang, 'und') AS lang")
    words = collocations.count_words(texts, 1).selectExpr("array(code) AS phrase", "n").where("n >= 5")
    bits = 1 << 15
    own, hot = collocations.frequent_filter(words, bits), collocations.hot_prefixes(words, 10_000)
    full = own | 255
    exact, loose = (collocations.extend_phrases(texts, 2, field, hot, 5, 1, bits) for field in (own, full))
    assert len(hot) and sorted(map(tuple, exact.collect())) == sorted(map(tuple, loose.collect()))


def test_no_rows(spark):
    assert collocations.find_collocations(spark.createDataFrame([], DOCS)).collect() == []
