"""Phrases whose words stand together more often than their parts would by chance.

Counting follows the stripes pattern: a prefix of words keys a counter of the words that follow it.
Tasks build stripes from whole texts and the stripes of one prefix are merged element by element. The
stripe of the empty prefix is the word count, and a phrase of k words is an entry in the stripe of its
first k - 1 words. So one structure answers everything: how often a phrase and any part of it occur,
which phrases extend it, and the most frequent of these.

Stripes grow by one word per pass. A phrase can only be frequent if its first and its last k - 1 words
are, so each pass counts only phrases whose parts the pass before found. The parts are known to tasks
through a bit field of fixed size: when it fills up, more phrases are counted, and none is missed.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnguard.llm.words import mix, row_groups, text_buffer, word_places
from churnguard.workspace import materialize

#: Language of documents that name none.
NO_LANGUAGE = "und"
#: Entries a task holds before it passes its stripes on.
ENTRIES_HELD = 1_000_000
#: Bits that tell tasks which phrases are frequent (16 MB).
FILTER_BITS = 1 << 27
#: Stripes of prefixes that make up this share of the text or more are cut in parts by their next words,
#: so that no prefix lands in one task. There can't be more such prefixes than 1 / HOT_SHARE.
HOT_SHARE = 0.001
#: Bits of the next word that number the part.
PART_BITS = 6
#: Stripes are dealt to this many buckets for each shuffle partition.
BUCKETS_PER_PARTITION = 4

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_WORD = ~_BREAK
_WORD[[ord(" "), ord("\t")]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _hashes(values: pa.Array, seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(v, seed) for v in values.cast(pa.large_binary()).to_pylist()), np.uint64, len(values))


class PhraseText:
    """The words of several texts: which word, its code (one per language and word), and the piece of text it stands in."""

    def __init__(self, rows: pa.RecordBatch, seed: int) -> None:
        raw, bounds = text_buffer(rows["text"])
        start, end = word_places(raw, bounds, _WORD)
        letters = _LOWER[raw[_WORD[raw]]]
        offsets = np.concatenate([[0], np.cumsum(end - start)])
        words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        row = np.searchsorted(bounds, start, side="right") - 1
        self.lang = rows["lang"].dictionary_encode()
        self.dictionary, self.word = words.dictionary, words.indices.to_numpy()
        self.lang_of = self.lang.indices.to_numpy()[row]
        own, shared = _hashes(self.dictionary, seed), _hashes(self.lang.dictionary, ~seed % (1 << 64))
        self.code = mix(own[self.word] ^ shared[self.lang_of]) if len(start) else np.zeros(0, np.uint64)
        self.piece = np.searchsorted(np.flatnonzero(_BREAK[raw]), start) + row


def _combine(phrases: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort phrases (one column each) and add up the counts of equal ones."""
    if not len(n):
        return phrases, n
    order = np.lexsort(phrases[::-1])
    phrases, n = phrases[:, order], n[order]
    first = np.flatnonzero(np.concatenate([[True], (phrases[:, 1:] != phrases[:, :-1]).any(axis=0)]))
    return phrases[:, first], np.add.reduceat(n, first)


def _stripes(phrases: np.ndarray, n: np.ndarray, hot: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row per bucket of prefixes, with their stripes laid end to end: entries with equal first words are one stripe."""
    prefix = _turned(phrases[:-1])
    part = np.where(np.isin(prefix, hot), phrases[-1] >> np.uint64(64 - PART_BITS), np.uint64(0))
    bucket = (mix(prefix ^ part) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    first = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    offsets = pa.array(np.append(first, len(n)), pa.int32())
    columns = {f"w{k}": code[order].view(np.int64) for k, code in enumerate(phrases)} | {"n": n[order].astype(np.int32)}
    laid = {name: pa.ListArray.from_arrays(offsets, pa.array(values)) for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(bucket[order][first]), "n": laid.pop("n")} | laid)


def count_words(docs: DataFrame, seed: int) -> DataFrame:
    """The stripe of the empty prefix, one row per word: lang, word, code, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, "text"):
            text = PhraseText(rows, seed)
            if not len(text.code):
                continue
            both, first, n = np.unique(text.lang_of * np.int64(len(text.dictionary)) + text.word, return_index=True, return_counts=True)
            lang, word = np.divmod(both, len(text.dictionary))
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": text.lang.dictionary.take(pa.array(lang)),
                    "word": text.dictionary.take(pa.array(word)).cast(pa.string()),
                    "code": text.code[first].view(np.int64),
                    "n": n.astype(np.int64),
                }
            )

    counted = docs.mapInArrow(count, "lang string, word string, code bigint, n bigint")
    return counted.groupBy("lang", "word", "code").agg(F.sum("n").alias("n"))


def _turned(phrases: Sequence[np.ndarray]) -> np.ndarray:
    """One number per phrase from the codes of its words; _TURNED_SQL gives the same for an array of codes."""
    out = np.zeros(len(phrases[0]), dtype=np.uint64)
    for code in phrases:
        out = ((out << np.uint64(7)) | (out >> np.uint64(57))) ^ code
    return out


_TURNED_SQL = "aggregate(phrase, 0L, (h, c) -> (shiftleft(h, 7) | shiftrightunsigned(h, 57)) ^ c)"


def frequent_filter(phrases: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A field of `bits` bits (a power of two) with the bits of all given phrases set."""
    placed = phrases.selectExpr(f"({_TURNED_SQL} & {bits - 1}L) + 1L AS place").withColumn("page", F.bitmap_bucket_number("place"))
    pages = placed.repartition("page").groupBy("page").agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    field = np.zeros(max(bits // 8, 4096), dtype=np.uint8)
    for page in pages.collect():
        at = (page["page"] - 1) * 4096
        field[at : at + 4096] = np.frombuffer(page["bits"], dtype=np.uint8)
    return field


def hot_prefixes(phrases: DataFrame, total: int) -> np.ndarray:
    """The numbers of the phrases that make up HOT_SHARE of `total` words or more."""
    found = phrases.where(F.col("n") >= total * HOT_SHARE).selectExpr(f"{_TURNED_SQL} AS number").collect()
    return np.array([r["number"] for r in found], dtype=np.int64).view(np.uint64)


def extend_phrases(
    docs: DataFrame, size: int, frequent: np.ndarray, hot: np.ndarray, fewest: int, seed: int, bits: int = FILTER_BITS
) -> DataFrame:
    """Phrases of `size` words that occur `fewest` times or more: phrase (codes of its words), n.

    `frequent` and `hot` tell which phrases of one word less are frequent, and which of them very much so.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(frequent)
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, counts = shared.value, [], []
        for rows in row_groups(batches, "text"):
            text = PhraseText(rows, seed)
            parts = max(0, len(text.code) - size + 2)
            place = _turned([text.code[k : k + parts] for k in range(size - 1)]) & np.uint64(bits - 1)
            part_known = (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
            last = text.piece[size - 1 :]
            at = np.flatnonzero(part_known[:-1] & part_known[1:] & (last == text.piece[: len(last)]))
            held.append(np.vstack([text.code[at + k] for k in range(size)]))
            counts.append(np.ones(len(at), dtype=np.int64))
            if sum(map(len, counts)) > ENTRIES_HELD:
                phrases, n = _combine(np.hstack(held), np.concatenate(counts))
                held, counts = [phrases], [n]
                if len(n) > ENTRIES_HELD // 2:
                    yield _stripes(phrases, n, hot, buckets)
                    held, counts = [], []
        if held:
            phrases, n = _combine(np.hstack(held), np.concatenate(counts))
            if len(n):
                yield _stripes(phrases, n, hot, buckets)

    codes = [f"w{k}" for k in range(size)]
    found = docs.mapInArrow(stripes, "bucket int, n array<int>" + "".join(f", {c} array<bigint>" for c in codes))
    entries = found.repartition("bucket").selectExpr("bucket", f"inline(arrays_zip({', '.join(codes)}, n))")
    merged = entries.groupBy("bucket", *codes).agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)
    return merged.select(F.array(*codes).alias("phrase"), "n")


def _least_cut(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Score all phrases of two words and more at the cut that gives the lowest: lang, phrase, a, l, r, n, score."""
    longer = phrases.where("size(phrase) > 1")
    home = words.select(F.col("code").alias("_first"), "lang", F.col("total").alias("n"))
    named = longer.selectExpr("phrase", "n AS a", "phrase[0] AS _first").join(home, "_first").drop("_first")
    cuts = named.selectExpr("*", "explode(sequence(1, size(phrase) - 1)) AS k").selectExpr(
        "*", "slice(phrase, 1, k) AS _head", "slice(phrase, k + 1, size(phrase)) AS _tail"
    )
    heads, tails = (phrases.select(F.col("phrase").alias(key), F.col("n").alias(name)) for key, name in (("_head", "l"), ("_tail", "r")))
    whole = "CAST({} AS DECIMAL(19, 0))"
    score = f"(1000 * ({whole.format('a')} * {whole.format('n')})) div ({whole.format('l')} * {whole.format('r')})"
    scored = cuts.join(heads, "_head").join(tails, "_tail").selectExpr("lang", "phrase", "a", "n", f"struct({score} AS score, k, l, r) AS cut")
    least = scored.groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut"))
    return least.selectExpr("lang", "phrase", "a", "cut.l AS l", "cut.r AS r", "n", "cut.score AS score")


def _spell(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the codes in `phrase` by the words, joined by spaces."""
    others = [c for c in phrases.columns if c != "phrase"]
    each = phrases.selectExpr("phrase AS _codes", *others, "posexplode(phrase) AS (_at, code)").join(words.select("code", "word"), "code")
    spelled = each.groupBy("_codes", *others).agg(F.array_sort(F.collect_list(F.struct("_at", "word"))).alias("_words"))
    return spelled.select(*others, F.array_join(F.col("_words.word"), " ").alias("phrase"))


def find_collocations(
    docs: DataFrame, fewest: int = 100, longest: int = 5, covered_percent: int = 100, top: int = 2000, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """The `top` phrases of every language by how much more often they occur than chance would have it.

    Texts are lower-cased (A-Z) and cut at punctuation and line ends; a phrase is 2 to `longest` words in
    a row within a piece and must occur `fewest` times. Cut in two, a phrase that occurs a times and whose
    parts occur l and r times among n words scores 1000 * a * n / (l * r), rounded down; its lowest-scoring
    cut counts. Phrases are left out when a longer one covers `covered_percent` of their occurrences.

    Returns lang, rank (from 1), phrase, a, l, r, n, score. A null text has no words, a null language is
    `und`, and repeated rows count each time. Ties are ordered by count, then by the phrase's bytes. Other
    columns are ignored, and an empty table gives an empty result.
    """
    seed = secrets.randbits(64)
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(lang_column), F.lit(NO_LANGUAGE)).alias("lang"))
    counted = materialize(count_words(texts, seed))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = materialize(counted.where(F.col("n") >= fewest).join(totals, "lang"))

    n_words = counted.agg(F.sum("n")).first()[0] or 0
    found = words.select(F.array("code").alias("phrase"), "n")
    phrases = found
    for size in range(2, longest + 1):
        found = materialize(extend_phrases(texts, size, frequent_filter(found), hot_prefixes(found, n_words), fewest, seed))
        phrases = phrases.unionByName(found)
        if found.isEmpty():
            break

    extended = phrases.where("size(phrase) > 2").selectExpr("n", "explode(array(slice(phrase, 1, size(phrase) - 1), slice(phrase, 2, size(phrase)))) AS phrase")
    covering = extended.groupBy("phrase").agg(F.max("n").alias("most"))
    scored = _least_cut(phrases, words).join(covering, "phrase", "left")
    scored = scored.where(f"most IS NULL OR 100 * most < {covered_percent} * a").drop("most")

    best = [F.col("score").desc(), F.col("a").desc()]
    near_top = scored.withColumn("_rank", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("_rank") <= top).drop("_rank")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase"))
    ranked = _spell(materialize(near_top), words).withColumn("rank", place.cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
