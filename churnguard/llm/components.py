"""Connected components of a large graph, and comparing all members of large groups in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnguard.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the edges (a, b); a component is named by its smallest node.

    Every round hangs each node's larger neighbours on its smallest one, then does the same with its
    smaller neighbours, until each component is a star. Rounds grow with the logarithm of a
    component's width. A hub's edges are spread over tasks: its minimum is found by partial
    aggregation and joined back.
    """

    def hang(pairs: DataFrame, larger_only: bool) -> DataFrame:
        lowest = pairs.groupBy("u").agg(F.min("v").alias("m"))
        lowest = lowest.select("u", F.least("u", "m").alias("m"))
        moved = pairs.join(lowest, "u")
        if larger_only:
            return moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", "m")).filter("u <> v").distinct()

    pairs = materialize(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v").distinct())
    state = None
    while True:
        seen = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(seen) == state or not seen[0]:
            break
        state = tuple(seen)
        both = pairs.union(pairs.select("v", "u"))
        pairs = materialize(hang(hang(both, True), False))
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def pair_blocks(members: DataFrame, member: str, group: str, blocks: str) -> DataFrame:
    """Deal the members of each group into `blocks` blocks by the hash of their id, and bring every two blocks of a group together.

    Adds `task` (rows with the same task are to be compared), and `side`: 0 or 1 for the two
    blocks, 2 where a block meets itself. Rows of a task lie together and in order; a task
    holds two blocks at most, however large its group is.
    """
    dealt = members.withColumn("_own", F.pmod(F.xxhash64(member), F.col(blocks)).cast("int"))
    met = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    side = F.when(F.col("_own") == F.col("_other"), 2).when(F.col("_own") < F.col("_other"), 0).otherwise(1)
    tasks = met.withColumn("task", F.xxhash64(group, low, high)).withColumn("side", side).drop("_own", "_other", blocks)
    return tasks.repartition("task").sortWithinPartitions("task")


def whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with the same `task`, one table for each, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        task = batch.column("task").to_numpy()
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and held[0].column("task")[0].as_py() != task[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def runs_of_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of one or more whole tasks, from batches sorted by `task`: for work that handles many small tasks at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        task = batch.column("task").to_numpy()
        if held and held[0].column("task")[0].as_py() != task[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.searchsorted(task, task[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def two_sides(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two blocks of a task; a block that meets itself is on both sides."""
    return np.flatnonzero(side != 1), np.flatnonzero(side != 0)


def linked_labels(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and column reaches through the links of one comparison."""
    while True:
        new_left = np.minimum(left, np.where(links, right, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
        new_right = np.minimum(right, np.where(links, new_left[:, None], np.iinfo(np.int64).max).min(axis=0, initial=np.iinfo(np.int64).max))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right
