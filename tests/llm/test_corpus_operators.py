"""Corpus operators against plain Python versions on small made-up tables with odd rows."""

from __future__ import annotations

import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from churnguard.llm import (
    chat,
    components,
    decontamination,
    licenses,
    near_duplicates,
    packing,
    queries,
    secrets,
    sharding,
    similar_vectors,
    substrings,
    toxicity,
)
from churnguard.llm.words import ALNUM, SPACED, find_words

DOCS = "doc_id bigint, text string, items string, n int"
ALNUM_WORD, SPACED_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), re.compile(r"[^\x20\x09-\x0D]+")


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts() -> dict[int, str | None]:
    """Invented prose with copies, near copies, shared passages, a periodic text, and empty and null texts."""
    rng = random.Random(5)
    lexicon = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 6))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return rng.choices(lexicon, k=n)

    shared, base = prose(45), prose(120)
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "One", 5: "one", 6: "a b a b " * 30, 7: "x" * 300_000}
    for i in range(10, 50):
        texts[i] = " ".join(prose(rng.randint(1, 200)))
    for i in range(50, 60):
        at = rng.randint(0, 100)
        changed = [*base]
        changed[at] = f"Changed{i}"
        texts[i] = " ".join(changed)
    texts[60] = texts[59]
    for i in range(61, 66):
        texts[i] = " ".join(prose(30)) + ".\n" + " ".join(shared) + "\n" + " ".join(prose(20))
    texts[70] = " ".join(prose(60_000))
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns, one of them named like an output column."""
    return spark.createDataFrame([(i, t, "other", 1) for i, t in texts.items()], DOCS).repartition(5, "doc_id")


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df, key: str = "doc_id") -> dict:
    return {r[key]: r for r in df.collect()}


def roots(links: list[tuple[int, int]], nodes) -> dict[int, int]:
    up = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(up[a], up[b])
            changed |= up[a] != low or up[b] != low
            up[a] = up[b] = low
    return up


def test_words_match_the_regular_expressions(texts):
    column = pa.array(list(texts.values()))
    for kind, pattern in ((SPACED, SPACED_WORD), (ALNUM, ALNUM_WORD)):
        expected = [pattern.findall(fold(t) if kind.fold_case else t or "") for t in texts.values()]
        words = find_words(column, kind)
        assert words.counts.tolist() == [len(e) for e in expected]
        codes: dict[str, int] = {}
        assert all(codes.setdefault(w, c) == c for w, c in zip((w for e in expected for w in e), words.code.tolist(), strict=True))
        assert len(set(codes.values())) == len(codes)


def test_contamination_equals_a_full_search(spark, docs, no_docs, texts):
    items = [(1, texts[61]), (2, "one"), (3, None), (4, ""), (5, " ".join((texts[70] or "").split()[500:540])), (5, texts[20])]
    tests = spark.createDataFrame(items, "item_id int, text string")
    phrases = defaultdict(set)
    for item, text in items:
        words = ALNUM_WORD.findall(fold(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            phrases[tuple(words[i : i + 13])].add(str(item))
    found = by_id(decontamination.find_contamination(docs, tests))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words, hit, own = ALNUM_WORD.findall(fold(text)), set(), set()
        for phrase, names in phrases.items():
            for at in range(len(words) - len(phrase) + 1):
                if words[at] == phrase[0] and tuple(words[at : at + len(phrase)]) == phrase:
                    hit |= set(range(at, at + len(phrase)))
                    own |= names
        row = found[i]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(own))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        assert own <= set(row.near_items)
    assert decontamination.find_contamination(no_docs, tests).count() == 0
    assert not any(r.n_hit for r in decontamination.find_contamination(docs, tests.limit(0)).collect())


def test_small_phrase_blocks_give_the_same_result(spark, docs, texts, monkeypatch):
    tests = spark.createDataFrame([(i, texts[i]) for i in (20, 61, 62)], "item_id int, text string")
    whole = {i: (r.n_hit, r["items"]) for i, r in by_id(decontamination.find_contamination(docs, tests)).items()}
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 1)
    assert {i: (r.n_hit, r["items"]) for i, r in by_id(decontamination.find_contamination(docs, tests)).items()} == whole


def test_repeated_passages_equal_a_full_search(docs, no_docs, texts):
    found, seen = by_id(substrings.remove_repeated_passages(docs)), set()
    for i, text in sorted(texts.items()):
        words, gone = SPACED_WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert found[i].kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)
        for f in found[i].factors:
            source = SPACED_WORD.findall(texts[f.ref_doc] or "")
            assert words[f.start : f.start + f.length] == source[f.ref_start : f.ref_start + f.length]
    assert substrings.remove_repeated_passages(no_docs).count() == 0


def test_near_duplicates_equal_all_pairs(docs, no_docs, texts):
    sets = {}
    for i, text in texts.items():
        words = SPACED_WORD.findall(fold(text))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    up, found = roots(links, sets), by_id(near_duplicates.group_near_duplicates(docs, size=4))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()} == {i: (len(s), up[i], up[i] == i) for i, s in sets.items()}
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = {i: r.component_id for i, r in by_id(near_duplicates.group_near_duplicates(docs)).items()}
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 3)
    monkeypatch.setattr(near_duplicates, "SKETCH_ROWS", 3)
    assert {i: r.component_id for i, r in by_id(near_duplicates.group_near_duplicates(docs)).items()} == whole


def test_pages_with_a_common_template_are_not_grouped(spark):
    """Made-up pages of which a third is one template meet in many bands; only the two edited copies among them are compared in full."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(5000)]
    template = rng.choices(words, k=100)
    pages = {i: template + rng.choices(words, k=200) for i in range(1000)}
    for copy, page in ((1000, 17), (1001, 400)):
        pages[copy] = [*pages[page][:-3], "edited", "by", "hand"]
    docs = spark.createDataFrame([(i, " ".join(p)) for i, p in pages.items()], "doc_id bigint, text string")
    classes = near_duplicates.sketch_documents(docs, 5).withColumnRenamed("doc_id", "same_id")
    shared = classes.selectExpr("explode(bands) AS band").groupBy("band").count().filter("count > 1").count()
    assert shared > 32 and {frozenset(r) for r in near_duplicates._candidates(classes, 80).collect()} == {frozenset({17, 1000}), frozenset({400, 1001})}
    groups = by_id(near_duplicates.group_near_duplicates(docs))
    assert {i: r.component_id for i, r in groups.items() if not r.kept} == {1000: 17, 1001: 400}


def test_unlike_documents_of_a_band_still_find_their_match():
    """The first document of a band is unlike the others, which are like each other."""
    places = np.zeros((5, 128), dtype=np.uint8)
    places[1:] += 1
    places[3:, :50] = 7
    found = list(near_duplicates._alike_in_task(np.array([4, 9, 8, 6, 5]), places, np.array([1, 2, 3, 4]), 70))
    assert dict(zip(*(np.concatenate(x).tolist() for x in zip(*found, strict=True)), strict=True)) == {4: 4, 9: 5, 8: 5, 6: 5, 5: 5}


def test_sketches_estimate_similarity():
    shared, own = np.arange(800, dtype=np.uint64), np.arange(1000, 1200, dtype=np.uint64)
    values = near_duplicates.mix(np.concatenate([shared, shared, own]))
    sketch = near_duplicates.similarity_sketch(values, np.array([0, 800, 1800]), 1024)
    assert (sketch != np.iinfo(np.uint64).max).all()
    assert abs((sketch[0] == sketch[1]).mean() - 0.8) < 0.06


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (200, 150), (150, 199)]
    up = roots(edges, {n for e in edges for n in e})
    found = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == {n: r for n, r in up.items() if n != 3}


def test_similar_vectors_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 16))
    vectors = [*base, *(base[:20] + 0.05 * rng.standard_normal((20, 16))), *(base[0] + 0.05 * rng.standard_normal((30, 16)))]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [None] * 16), (1004, [float("nan")] * 16), (1005, [1.0, 2.0]), (1006, [2.0, 4.0])]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(i, j) for i, j in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.95, 1)), strict=True)] + [(1005, 1006)]
    degree, up = Counter(n for e in links for n in e), roots(links, [i for i, _ in rows])
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for block in (1024, 4):
        monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", block)
        found = by_id(similar_vectors.link_similar_vectors(table), "vec_id")
        assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (degree[i], up[i]) for i, _ in rows}


def test_packing_round_trip(docs, no_docs, texts):
    from tokenizers import Tokenizer

    tokenizer_json = queries.tokenizer_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rows = packing.pack_documents(docs, tokenizer_json, capacity=512, keep_ids=True).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == len(own[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        own[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert own == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 512
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 512 + 1
    assert packing.pack_documents(no_docs, tokenizer_json).count() == 0


def test_idle_workers_drop_their_encoder(monkeypatch):
    monkeypatch.setattr(packing, "IDLE_SECONDS", 0.2)
    text = queries.tokenizer_text()
    with packing.EncoderLease(text) as first:
        pass
    with packing.EncoderLease(text) as second:
        time.sleep(0.4)
        assert first is second and packing.worker_encoder.cache_info().currsize == 1
    time.sleep(0.6)
    assert packing.worker_encoder.cache_info().currsize == 0


def test_secret_rules_and_learned_formats(spark):
    # Made-up credentials; none was ever in use.
    rng = random.Random(3)
    keys = ["AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=16)) for _ in range(500)]
    automaton = secrets.Automaton(keys[:400])
    assert np.mean(automaton.score(keys[400:]) >= automaton.threshold) >= 0.9
    assert (automaton.score(["thisisaplainlongword", "2025-01-01-10-20-30x"]) < automaton.threshold).all()
    text = f'é password="abcdefghij12" secret=token: abcdefghijklmnop {keys[0]} {"0123456789abcdef"}'
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")
    found = by_id(secrets.find_secrets(table, {}))
    assert [text[s.start : s.end] for s in found[1].spans] == ['password="abcdefghij12', keys[0], "0123456789abcdef"]
    assert found[2].spans == found[3].spans == []
    clean = by_id(secrets.redact_secrets(table, {}))
    assert clean[1].text == 'é [secret]" secret=token: abcdefghijklmnop [secret] [secret]' and clean[2].text is None


def test_learned_format_finds_credentials_that_no_rule_knows(spark):
    """Made-up 12-character keys: labelled by `token=` in some texts, standing alone in others."""
    rng = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["zq7-" + "".join(rng.choices(letters, k=8)) for _ in range(500)]
    plain = ["".join(rng.choices(letters, k=12)) for _ in range(100)] + ["covid19vaccines", "item-2024-report", "internationally"]
    texts = [f"token={k}" for k in keys[:300]] + [f"see {k} there" for k in keys[300:]] + [f"see {p} there" for p in plain]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    formats = secrets.learn_formats(secrets.labelled_credentials(docs))
    assert len(formats["assign"].states) > 1
    found = {i: [(s.kind, s.start, s.end) for s in r.spans] for i, r in by_id(secrets.find_secrets(docs, formats)).items()}
    assert sum(found[i] == [(secrets.LEARNED, 4, 16)] for i in range(300, 500)) >= 180
    assert not any(found[i] for i in range(500, len(texts)))


def test_license_blocks_equal_a_plain_comparison(spark):
    lines = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0", "the mit of license", "General Public License", None, ""]
    lines.append("\n\n".join(["Intro", licenses.TEMPLATES[9].text, "end"]))
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")))
    assert [found[i].labels for i in range(7)] == ["mit", "cc-by-nc", "", "gpl", "", "", "bsd"]
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[4].first_word) == (1, 3, 3, None)


def test_short_license_notices_may_be_wrapped(spark):
    texts = ["Intro\nLicensed under\nCC BY-NC 4.0\nend", "Licensed\r\nunder CC\r\nBY-SA 4.0", "Licensed under\n\nCC BY-NC 4.0", "Licensed under"]
    texts += ["CC BY-NC 4.0", "Released under the MIT License or\nlicensed under CC BY-NC 4.0\nend"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    found = by_id(licenses.scan_licenses(table))
    assert [found[i].labels for i in range(6)] == ["cc-by-nc", "cc-by-sa", "", "", "", "cc-by-nc,mit"]
    assert [(b.first_word, b.last_word, b.share) for b in found[0].blocks] == [(1, 7, 1.0)] and len(found[5].blocks) == 2


def test_short_license_notices_may_have_a_word_on_each_line(spark):
    notice = licenses.TEMPLATES[4].text.replace("-", " ").replace(".", " ").split()
    texts = ["Licensed\nunder\nCC BY-NC\n4.0", "\n".join(notice), " # intro\n # " + "\n #\n # ".join(notice), "\n".join([*notice[:3], "x", *notice[3:]])]
    texts += ["\n\n".join(notice), "word " * 200_000 + "\n" + "\n".join(notice)]
    texts += ["Komm mit.\nEiner von den sieben Zwergen war da.\nLicensed under the Apache License, Version 2.0"]
    table = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)] * 2, "doc_id bigint, text string, n_words string").coalesce(1)
    found = licenses.scan_licenses(table).collect()
    assert [r.labels for r in sorted(found, key=lambda r: r.doc_id)[::2]] == ["cc-by-nc", "cc-by-nc", "cc-by-nc", "", "", "cc-by-nc", "apache"]
    assert len(found) == 2 * len(texts) and licenses.scan_licenses(table.limit(0)).count() == 0


def test_toxicity_is_learned_from_labels(spark):
    # Made-up texts: an invented insult with changing endings marks the toxic ones.
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdef", k=5)) for _ in range(200)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=40)
        if i % 4 == 0:
            text[3], text[20] = ("zzurk" + rng.choice(["a", "o", "ix", "um"]) for _ in range(2))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (9000, None, None), (9001, "", None)], "doc_id bigint, text string, toxic int")
    grammar = toxicity.learn_grammar(table, table.filter("doc_id % 5 > 0").select("doc_id", "toxic"))
    scored = by_id(toxicity.score_toxicity(table, grammar))
    assert np.mean([(scored[i].toxicity >= 0.5) == bool(t) for i, _, t in rows if i % 5 == 0]) >= 0.95
    assert scored[9000].toxicity == scored[9001].toxicity < 0.5


def test_snapshots_of_longer_chats_go(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello")]
    turns += [(4, 0, None, "hi"), (4, None, "user", None), (None, 0, "user", "<|im_end|>x")]
    found = by_id(chat.render_conversations(spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")), "conv_id")
    assert found.keys() == {2, 4, None} and (found[2].n_turns, found[2].n_copies) == (2, 2)
    assert found[2].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert found[None].text == "<|im_start|>user\n<im_end>x<|im_end|>\n"


def test_long_chats_come_in_pieces_and_turns_without_id_stay_apart(spark, monkeypatch):
    # Made-up chat turns.
    turns = [(c, t, "user", f"turn {t}") for c, n in ((1, 300), (2, 299), (3, 300)) for t in range(n)]
    turns += [(None, 0, "user", "lone"), (None, 1, "user", "other"), (None, 2, "user", "other"), (9, 0, "user", "other")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string").repartition(4)
    monkeypatch.setattr(chat, "CHUNK_TURNS", 7)
    monkeypatch.setattr(chat, "PIECE_CHARS", 1000)
    rows = sorted(chat.render_conversations(table).collect(), key=lambda r: r.piece)
    long = [r for r in rows if r.conv_id == 1]
    assert len(long) > 5 and max(len(r.text) for r in long) < 1100 and {(r.n_turns, r.n_copies) for r in long} == {(300, 2)}
    assert "".join(r.text for r in long) == "".join(f"<|im_start|>user\nturn {t}<|im_end|>\n" for t in range(300))
    others = {(r.conv_id, r.n_turns, r.n_copies, r.text[17:-11]) for r in rows if r.conv_id != 1}
    assert others == {(None, 1, 1, "lone"), (9, 1, 3, "other")}


def test_shards_hold_every_row_once(docs, no_docs):
    for n in (1, 2, 5, 1000):
        assert sorted(sharding.permute(np.arange(n), n, 3).tolist()) == list(range(n))
    sizes = sharding.document_sizes(docs)
    first, again = (by_id(sharding.shuffle_into_shards(d, 7, ["doc_id"])) for d in (sizes, sizes.repartition(3)))
    assert first == again
    slots = defaultdict(list)
    for r in first.values():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(sharding.document_sizes(no_docs), 7, ["doc_id"]).count() == 0
