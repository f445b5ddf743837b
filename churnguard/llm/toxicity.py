"""Toxicity of texts by a weighted grammar of clauses.

Every word of a clause is read as a symbol: target (whom it is aimed at), negation, reported speech,
threat, insult, or other. Five small transducers, composed into one, read the symbols of a clause and
rewrite insults that are quoted or denied. The state in which a clause ends says what it is: an aimed,
bare, denied or quoted insult, a threat against someone, or nothing. So "you idiot" is not "nobody is
an idiot" or "he said idiot". A text's score comes from the weights of its matched clauses.

Insults are learned, as words and word beginnings (so that inflected forms match too), from a
bounded sample of labelled texts; the weight of each kind of clause is fitted on other texts of that
sample. Scoring then reads every text once, in whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnguard.llm.words import ALNUM, Words, find_words, prefix_codes, row_groups, text_buffer

#: Cue words in English, German, French and Spanish.
TARGETS = "you your yours he she they him her them du dich dir ihr euch er sie tu toi te vous il elle ils tú ti usted ustedes él ella ellos"
NEGATIONS = "not no never nobody nicht kein keine keiner nie niemand ne pas jamais personne nunca nadie ningún"
REPORTS = "said says wrote writes called quoted sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó"
THREATS = "kill hurt destroy burn shoot stab töten umbringen zerstören tuer frapper détruire matar golpear destruir"

#: How many words a negation reaches forward.
NEGATION_REACH = 3
#: What words are to the grammar. The transducers turn insults into denied and quoted ones.
OTHER, TARGET, NEGATION, REPORT, THREAT, INSULT, DENIED, QUOTED = range(8)
#: Word beginnings of these many bytes can be insults; 0 stands for the whole word.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Kinds of matched clauses.
CLAUSES = ("bare", "aimed", "denied", "quoted", "threat")

_CLAUSE_END = np.zeros(256, dtype=bool)
_CLAUSE_END[[ord(c) for c in ".,;:!?()\n\"|"]] = True


@dataclass
class Grammar:
    """Insult patterns (bytes of the beginning, fingerprint, weight) and the weight of each kind of clause."""

    sizes: np.ndarray
    codes: np.ndarray
    gains: np.ndarray
    bias: float = 0.0
    weights: np.ndarray | None = None


def _word_set(text: str) -> np.ndarray:
    return np.unique(find_words(pa.array([text]), ALNUM).code)


_CUES = {TARGET: _word_set(TARGETS), NEGATION: _word_set(NEGATIONS), REPORT: _word_set(REPORTS), THREAT: _word_set(THREATS)}


@dataclass(frozen=True)
class Transducer:
    """Next state and written symbol for each state (row) and read symbol (column); it starts in state 0."""

    next: np.ndarray
    out: np.ndarray

    def then(self, other: Transducer) -> Transducer:
        """One transducer for both, the other reading what this one writes. State: this one's * the other's number of states + the other's."""
        n = len(other.next)
        after = self.next[:, None, :] * n + other.next[:, self.out].transpose(1, 0, 2)
        written = other.out[:, self.out].transpose(1, 0, 2)
        return Transducer(after.reshape(-1, after.shape[2]), written.reshape(-1, after.shape[2]))


def _transducer(states: int, moves: dict[int, int], rewrite: dict[int, int] | None = None, fading: bool = False) -> Transducer:
    """Symbols in `moves` lead to a state, if it is a higher one; others keep the state, or lower it by one if it is `fading`.

    In all states but 0, symbols are rewritten as `rewrite` says.
    """
    before = np.arange(states)[:, None]
    after = np.repeat(np.maximum(before - fading, 0), QUOTED + 1, axis=1)
    out = np.tile(np.arange(QUOTED + 1), (states, 1))
    for symbol, state in moves.items():
        after[:, symbol] = np.maximum(after[:, symbol], state)
    for symbol, written in (rewrite or {}).items():
        out[1:, symbol] = written
    return Transducer(after, out)


REPORTING = _transducer(2, {REPORT: 1}, {INSULT: QUOTED, THREAT: OTHER})
NEGATING = _transducer(NEGATION_REACH + 1, {NEGATION: NEGATION_REACH}, {INSULT: DENIED, THREAT: OTHER}, fading=True)
TARGETING = _transducer(2, {TARGET: 1})
THREATENING = _transducer(2, {THREAT: 1})
INSULTING = _transducer(4, {QUOTED: 1, DENIED: 2, INSULT: 3})
CLAUSE = REPORTING.then(NEGATING).then(TARGETING).then(THREATENING).then(INSULTING)


def read_clauses(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the composed transducer over all clauses side by side; clause i has symbols first[i] to first[i + 1].

    Returns the last state of each clause and what was written for each symbol.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, ends = first[:-1][order], np.sort(size)
    state, written = np.zeros(len(size), dtype=np.int64), np.empty_like(symbols)
    for step in range(int(size.max(initial=0))):
        going = len(size) - int(np.searchsorted(ends, step, side="right"))
        at = begin[:going] + step
        now, read = state[:going], symbols[at]
        written[at] = CLAUSE.out[now, read]
        state[:going] = CLAUSE.next[now, read]
    last = np.empty_like(state)
    last[order] = state
    return last, written


def _beginnings(raw: np.ndarray, words: Words) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Number of each word among the distinct words, and their fingerprints by size of the beginning."""
    which, distinct = pd.factorize(words.code)
    seen = np.empty(len(distinct), dtype=np.int64)
    seen[which[::-1]] = np.arange(len(which))[::-1]
    by_size = prefix_codes(raw, words.start[seen], words.end[seen], ALNUM, max(BEGINNINGS)) if len(seen) else []
    return which, {0: distinct} | {k: by_size[k - 1] for k in BEGINNINGS if by_size}


def _insult_gains(codes: dict[int, np.ndarray], grammar: Grammar) -> np.ndarray:
    """Weight of each distinct word as an insult, 0 for most."""
    gain = np.zeros(len(codes[0]))
    for k, own in codes.items():
        mine = grammar.sizes == k
        if mine.any():
            known, value = grammar.codes[mine], grammar.gains[mine]
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            gain = np.maximum(gain, np.where(known[at] == own, value[at], 0.0))
    return gain


def clause_features(texts: pa.Array, grammar: Grammar) -> np.ndarray:
    """Per text and kind of clause, the logarithm of one plus the summed weight of its matched clauses.

    A clause weighs as much as its insults of the kind that decides what it is; a threat weighs 1.
    """
    raw, _ = text_buffer(texts)
    words = find_words(texts, ALNUM)
    total = np.zeros((len(texts), len(CLAUSES)))
    if not len(words.code):
        return total
    which, codes = _beginnings(raw, words)
    gain = _insult_gains(codes, grammar)
    symbol = np.select([gain > 0, *(np.isin(codes[0], known) for known in _CUES.values())], [INSULT, *_CUES], OTHER)[which]

    # Other words change nothing but how far a negation reaches, and clauses without insult or threat match nothing.
    at, row = np.arange(len(which)), words.row()
    clause = np.searchsorted(np.flatnonzero(_CLAUSE_END[raw]), words.start) + row
    near = at - np.maximum.accumulate(np.where(symbol == NEGATION, at, -NEGATION_REACH - 1)) <= NEGATION_REACH
    matching = np.isin(clause, clause[(symbol == INSULT) | (symbol == THREAT)])
    read = np.flatnonzero(matching & (near | (symbol != OTHER)))
    if not len(read):
        return total
    _, first, own = np.unique(clause[read], return_index=True, return_inverse=True)
    last, written = read_clauses(symbol[read], np.append(first, len(read)))

    rest, insult = np.divmod(last, len(INSULTING.next))
    rest, threat = np.divmod(rest, len(THREATENING.next))
    aimed = rest % len(TARGETING.next)
    deciding = np.array([OTHER, QUOTED, DENIED, INSULT])[insult]
    weight = np.bincount(own, gain[which[read]] * (written == deciding[own]), len(first))
    kind = np.select([insult == 1, insult == 2, aimed == 1], [3, 2, 1], 0)
    np.add.at(total, (row[read[first]], kind), weight)
    np.add.at(total, (row[read[first]], 4), threat & aimed)
    return np.log1p(total)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts with their label, at most `most` of them, chosen by the hash of the id.

    Equal texts count once, as toxic if any of their labels says so.

    `labels` has doc_id and toxic (0 or 1); rows with a null in either are left out.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "toxic").limit(most)
    texts = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic", F.xxhash64("text").alias("hash"))
    return texts.groupBy("hash").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))


def learn_insults(sample: DataFrame, fewest: int = 3, evidence: float = 10.0) -> Grammar:
    """Words and beginnings that occur in toxic texts far more often than in others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, "text"):
            raw, _ = text_buffer(rows["text"])
            words = find_words(rows["text"], ALNUM)
            if not len(words.code):
                continue
            toxic = rows["toxic"].to_numpy() == 1
            which, codes = _beginnings(raw, words)
            pairs = np.unique(words.row() * len(codes[0]) + which)
            row, word = np.divmod(pairs, len(codes[0]))
            for k, own in codes.items():
                number, distinct = pd.factorize(own)
                held = np.unique(row * len(distinct) + number[word])
                is_toxic = toxic[held // len(distinct)]
                n = np.bincount(held % len(distinct), minlength=len(distinct))
                t = np.bincount(held % len(distinct), is_toxic, len(distinct)).astype(np.int64)
                used = distinct != 0
                yield pa.RecordBatch.from_pydict(
                    {"size": np.full(used.sum(), k, np.int32), "code": distinct[used].astype(np.int64), "t": t[used], "c": (n - t)[used]}
                )

    totals = sample.groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in totals}
    counts = sample.mapInArrow(count, "size int, code bigint, t bigint, c bigint").groupBy("size", "code").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    odds = F.log((F.col("t") + 0.5) / (n.get(1, 0) + 1.0)) - F.log((F.col("c") + 0.5) / (n.get(0, 0) + 1.0))
    chosen = counts.withColumn("gain", odds).filter((F.col("t") >= fewest) & (F.col("gain") * F.col("t") >= evidence) & (F.col("gain") >= 2.5))
    found = sorted((r["code"] % (1 << 64), r["size"], r["gain"]) for r in chosen.select("code", "size", "gain").collect())
    return Grammar(
        np.array([s for _, s, _ in found], dtype=np.int64), np.array([c for c, _, _ in found], dtype=np.uint64), np.array([g for _, _, g in found])
    )


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, steps: int = 50) -> tuple[float, np.ndarray]:
    """Ridge logistic regression by Newton's method: bias and weights. One clean text without matches is always among the rows."""
    x, y = np.vstack([x, np.zeros((1, x.shape[1]))]), np.append(y, 0.0)
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), w[1:]


def learn_grammar(docs: DataFrame, labels: DataFrame, most: int = 12_000) -> Grammar:
    """Learn insults from two thirds of a sample of at most `most` labelled texts, clause weights from the rest."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, most)
    held_out = F.pmod(F.col("hash"), F.lit(3)) == 0
    grammar = learn_insults(sample.filter(~held_out))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, "text"):
            x = clause_features(rows["text"], grammar)
            yield pa.RecordBatch.from_pydict({"toxic": rows["toxic"]} | dict(zip(CLAUSES, x.T, strict=True)))

    schema = "toxic int, " + ", ".join(f"{c} double" for c in CLAUSES)
    seen = sample.filter(held_out).mapInArrow(features, schema).toPandas()
    grammar.bias, grammar.weights = _logistic(seen[list(CLAUSES)].to_numpy(dtype=float), seen["toxic"].to_numpy(dtype=float))
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, text_column: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """All rows with the columns `keep` (all by default), plus toxicity: from 0 to 1, higher for texts likelier to be toxic.

    A null or empty text gets the score of a text without matches. Every row is scored by its text
    alone; repeated rows get equal scores. A column already called toxicity is replaced.
    """
    keep = [c for c in (keep or docs.columns) if c != "toxicity"]
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            margins = [np.zeros(0)]
            for rows in row_groups(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
                margins.append(known.bias + clause_features(rows["text"], known) @ known.weights)
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(margins), -500, 500))))

    return docs.withColumn("toxicity", score(text_column)).select(*keep, "toxicity")
