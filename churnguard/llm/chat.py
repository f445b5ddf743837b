"""Chat logs to training text, without the snapshots that longer logs contain.

A chat service that logs the whole conversation after every turn stores each conversation many
times, each time a little longer. Only the longest version is worth training on. Every
conversation gets a rolling hash after each turn; a conversation whose last hash occurs inside
a longer one is a snapshot of it and goes. Of equal conversations the one with the smallest id stays.

No task handles a whole conversation: turns are dealt by their order, hashed in chunks whose totals
are carried on, and rendered in pieces of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnguard.workspace import materialize

#: Turns hashed one after another.
CHUNK_TURNS = 4096
#: Characters in a rendered piece, beside its last turn.
PIECE_CHARS = 1 << 23

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _marked(c: str) -> list[Column]:
    """A value and whether it is null, so that nulls count in a hash."""
    return [F.col(c).isNull(), F.col(c)]


def order_turns(turns: DataFrame) -> DataFrame:
    """The turns, written in order, with their number `at` and their conversation `chat`; a turn without conv_id has one of its own."""
    order = ["conv_id", "turn", "role", "text"]
    ranged = turns.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = materialize(ranged.withColumn("at", F.monotonically_increasing_id()))
    unnamed = F.col("conv_id").isNull()
    return ordered.withColumn("chat", F.struct(unnamed.alias("unnamed"), "conv_id", F.when(unnamed, F.col("at")).alias("own")))


def _carried(rows: DataFrame, part: str, totals: dict[str, Column]) -> DataFrame:
    """Add to each row what the earlier parts of its conversation come to."""
    sums = rows.groupBy("chat", part).agg(F.min("at").alias("first"), *[c.alias(f"_{name}") for name, c in totals.items()])
    before = Window.partitionBy("chat").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    carried = [(F.bit_xor if name in ("a", "b") else F.sum)(f"_{name}").over(before) for name in totals]
    offsets = [F.coalesce(c, F.lit(0)).alias(f"{name}_before") for c, name in zip(carried, totals, strict=True)]
    return rows.join(sums.select("chat", part, "first", *offsets), ["chat", part])


def turn_prefixes(ordered: DataFrame) -> DataFrame:
    """Per turn: its place k in the conversation (from 1), whether it is the last, a 128-bit hash of turns 1 to k, and its piece."""
    rows = ordered.select(
        "chat",
        "at",
        F.shiftright("at", 33).alias("part"),
        F.xxhash64(F.lit(1), *_marked("role"), *_marked("text")).alias("a"),
        F.xxhash64(F.lit(2), *_marked("text"), *_marked("role")).alias("b"),
        (F.coalesce(F.length("role"), F.lit(4)) + F.coalesce(F.length("text"), F.lit(0)) + 24).cast("bigint").alias("chars"),
    )
    k = (F.col("at") - F.col("first") + 1 + F.col("n_before")).alias("k")
    placed = _carried(rows, "part", {"n": F.count(F.lit(1))}).select("chat", "at", k, "a", "b", "chars")
    placed = placed.withColumns({"a": F.xxhash64("k", "a"), "b": F.xxhash64("b", "k"), "chunk": F.floor((F.col("k") - 1) / CHUNK_TURNS)})
    placed = materialize(placed)
    so_far = Window.partitionBy("chat", "chunk").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = _carried(placed, "chunk", {"a": F.bit_xor("a"), "b": F.bit_xor("b"), "chars": F.sum("chars")}).select(
        "chat",
        "at",
        "k",
        F.bit_xor("a").over(so_far).bitwiseXOR(F.col("a_before")).alias("a"),
        F.bit_xor("b").over(so_far).bitwiseXOR(F.col("b_before")).alias("b"),
        F.floor((F.sum("chars").over(so_far) - F.col("chars") + F.col("chars_before")) / PIECE_CHARS).alias("piece"),
    )
    last = placed.groupBy("chat").agg(F.max("at").alias("at")).select("at", F.lit(True).alias("last"))
    return materialize(running.join(last, "at", "left").withColumn("last", F.coalesce("last", F.lit(False))))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """The conversations that no longer one begins with: chat, n_turns, n_copies (equal conversations)."""
    key = ["k", "a", "b"]
    inner = prefixes.filter("NOT last").groupBy(*key).agg(F.lit(True).alias("continued"))
    whole = prefixes.filter("last").groupBy(*key).agg(F.min("chat").alias("chat"), F.count(F.lit(1)).alias("n_copies"))
    return whole.join(inner, key, "left_anti").select("chat", F.col("k").alias("n_turns"), "n_copies")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Collapse snapshots and render each remaining conversation: conv_id, n_turns, n_copies, text, piece.

    Turns are ordered by turn number (nulls first), then role and text. A null role is written as
    `user`, a null text as empty; turn markers inside a text lose their bars, so a text can't
    fake a turn. A conversation of more than PIECE_CHARS characters has several rows: its text is
    that of its pieces in the order of `piece` (from 0; numbers can be left out after a very long turn).
    A turn without a conversation id is a conversation of its own. Repeated rows are turns of
    their own. An empty table gives an empty result; other columns are ignored.
    """
    ordered = order_turns(turns)
    prefixes = turn_prefixes(ordered)
    kept = prefixes.select("chat", "at", "k", "piece").join(maximal_conversations(prefixes), "chat").drop("chat")
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    line = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("user")), F.lit("\n"), safe, F.lit(TURN_END + "\n"))
    rendered = (
        ordered.select("chat", "at", line.alias("line"))
        .join(kept, "at")
        .groupBy("chat", "piece", "n_turns", "n_copies")
        .agg(F.array_sort(F.collect_list(F.struct("k", "line"))).alias("t"))
    )
    return rendered.select(F.col("chat.conv_id").alias("conv_id"), "n_turns", "n_copies", F.array_join("t.line", "").alias("text"), "piece")
