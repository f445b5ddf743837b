"""Merkle manifest of a dataset: one hash that any change to any row changes, and a proof for every row.

Rows are the leaves. In each group (a source, say) runs of 16 consecutive nodes are hashed together until
one node is left, the group's subroot; the subroots are joined to the root in the same way. A row's proof
is the list of its siblings on every level: with the row's own hash they give the root again.

Proofs are built by pointer jumping. Every run knows its siblings up to some ancestor, at first its parent.
A self-join appends what that ancestor knows, which doubles the distance, so a tree of any height takes a
few joins. Rows look up their run's proof only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnguard.operators.ordered import global_order
from churnguard.workspace import materialize

#: Tree number of the tree over the subroots.
_TOP = -1
_ADDRESS = "struct<tree: bigint, level: int, run: bigint>"


def hash_fields(fields: Sequence[str | Column]) -> Column:
    """Hex SHA-256 of a row: each field as its byte count, a colon and its text; a null as a dash."""
    written = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        written.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.sha2(F.concat(*written), 256)


def siblings_hash(path: str) -> Column:
    """Hex SHA-256 of all hashes in a proof, level by level."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold_proof(path: str, leaf: str) -> Column:
    """The root that follows from a leaf's hash and its proof."""
    return F.aggregate(path, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _siblings(at: str) -> str:
    """SQL for the hashes before and after the place `at` in the array `children`."""
    return (
        f"struct(array_join(slice(children, 1, CAST({at} AS INT)), '') AS before, "
        f"array_join(slice(children, CAST({at} AS INT) + 2, size(children)), '') AS after)"
    )


def _grow(nodes: DataFrame, most: int, width: int) -> tuple[DataFrame | None, DataFrame]:
    """Hash the nodes (tree, at, n, hash) of many trees together, level by level.

    `n` is the number of nodes a tree has on the level, `most` the largest of them. Returns all runs
    (address, children, hash, parents: nodes of the next level) and the last node of every tree.
    """
    runs, tops, level = [], [nodes.where("n = 1")], 0
    while most > 1:
        grouped = nodes.where("n > 1").groupBy("tree", "n", F.expr(f"at div {width}").alias("run"))
        children = grouped.agg(F.array_sort(F.collect_list(F.struct("at", "hash"))).alias("nodes")).selectExpr("*", "nodes.hash AS children")
        run = materialize(
            children.selectExpr(
                f"CAST(struct(tree, {level} AS level, run) AS {_ADDRESS}) AS address", "children", "sha2(array_join(children, ''), 256) AS hash",
                f"CAST(ceil(n / {width}) AS BIGINT) AS parents",
            )
        )
        runs.append(run)
        nodes = run.selectExpr("address.tree", "address.run AS at", "parents AS n", "hash")
        tops.append(nodes.where("n = 1"))
        most, level = -(-most // width), level + 1
    return reduce(DataFrame.unionByName, runs) if runs else None, reduce(DataFrame.unionByName, tops)


def _joined_proofs(runs: DataFrame, tops: DataFrame, top_level: int, width: int) -> DataFrame:
    """The proof of every run: address, path (steps to the root), subroot of its group (null in the top tree)."""
    inner = runs.where("parents > 1").selectExpr(
        "*", f"CAST(struct(address.tree, address.level + 1 AS level, address.run div {width} AS run) AS {_ADDRESS}) AS up",
        f"address.run % {width} AS at", "CAST(NULL AS STRING) AS subroot",
    )
    last = runs.where(f"parents = 1 AND address.tree != {_TOP}").withColumn("tree", F.col("address.tree")).join(tops.select("tree", "place"), "tree")
    to_top = f"CAST(struct({_TOP}L AS tree, 0 AS level, place div {width} AS run) AS {_ADDRESS})" if top_level else f"CAST(NULL AS {_ADDRESS})"
    last = last.selectExpr("address", "children", "hash", "parents", f"{to_top} AS up", f"place % {width} AS at", "hash AS subroot")
    root = runs.where(f"parents = 1 AND address.tree = {_TOP}").selectExpr("*", f"CAST(NULL AS {_ADDRESS}) AS up", "0L AS at", "CAST(NULL AS STRING) AS subroot")
    linked = inner.unionByName(last).unionByName(root).select("address", "up", "at", "subroot")
    parent = runs.select(F.col("address").alias("up"), "children")
    step = f"CASE WHEN up IS NULL THEN array() ELSE array({_siblings('at')}) END AS path"
    return materialize(linked.join(parent, "up", "left").selectExpr("address", "up", "subroot", step))


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf", width: int = 16) -> DataFrame:
    """Add to every row its group's `subroot`, the dataset's `root`, and `path`: its siblings on every level.

    `leaf` names the column with the rows' hashes. Leaves stand in the order of the columns `order`, nulls
    first, then of their hashes, so repeated rows may change places without changing anything. Rows without
    a group form one of their own, which comes first. A group of one row has the row's hash as its subroot.
    Keep `rows` narrow: they are sorted and joined. An empty table stays empty. Columns already called
    subroot, root or path are replaced.
    """
    rows = rows.drop("subroot", "root", "path")
    ranked = materialize(global_order(rows, [group, *order, leaf], rank_name="_rank"))
    groups = materialize(ranked.groupBy(group).agg(F.min("_rank").alias("_tree"), F.count(F.lit(1)).alias("_n")))
    placed = ranked.withColumnRenamed(group, "_group").join(groups, F.col("_group").eqNullSafe(F.col(group)))
    placed = materialize(placed.withColumn("_at", F.col("_rank") - F.col("_tree")).select(*rows.columns, "_tree", "_n", "_at"))
    most = groups.agg(F.max("_n")).first()[0] or 0

    runs, tops = _grow(placed.selectExpr("_tree AS tree", "_at AS at", "_n AS n", f"{leaf} AS hash"), most, width)
    tops = materialize(global_order(tops.select("tree", "hash"), ["tree"], rank_name="place").withColumn("place", F.col("place") - 1))
    n_groups = tops.count()
    top_runs, root = _grow(tops.selectExpr(f"{_TOP}L AS tree", "place AS at", f"{n_groups}L AS n", "hash"), n_groups, width)
    root_hash = root.select("hash").first()
    runs = reduce(DataFrame.unionByName, [r for r in (runs, top_runs) if r is not None], placed.sparkSession.createDataFrame([], _RUN_SCHEMA))

    proofs = _joined_proofs(runs, tops, int(n_groups > 1), width)
    while not proofs.where("up IS NOT NULL").isEmpty():
        above = proofs.select(F.col("address").alias("up"), F.col("up").alias("_up"), F.col("path").alias("_path"), F.col("subroot").alias("_subroot"))
        proofs = materialize(
            proofs.join(above, "up", "left").selectExpr(
                "address", "_up AS up", "coalesce(subroot, _subroot) AS subroot", "concat(path, coalesce(_path, array())) AS path"
            )
        )

    own = f"CAST(struct(_tree AS tree, 0 AS level, _at div {width} AS run) AS {_ADDRESS})"
    alone = f"CAST(struct({_TOP}L AS tree, 0 AS level, place div {width} AS run) AS {_ADDRESS})"
    single = placed.where("_n = 1").join(tops.selectExpr("tree AS _tree", "place"), "_tree").selectExpr("*", f"{alone} AS address", f"place % {width} AS _slot").drop("place")
    leaves = placed.where("_n > 1").selectExpr("*", f"{own} AS address", f"_at % {width} AS _slot").unionByName(single)
    known = runs.select("address", "children").join(proofs.select("address", "path", "subroot"), "address")
    found = leaves.join(known, "address", "left")
    steps = f"CASE WHEN path IS NULL THEN array() ELSE concat(array({_siblings('_slot')}), path) END AS path"
    return found.selectExpr(*[f"`{c}`" for c in rows.columns], f"coalesce(subroot, {leaf}) AS subroot", steps).withColumn(
        "root", F.lit(root_hash[0] if root_hash else None)
    )


_RUN_SCHEMA = f"address {_ADDRESS}, children array<string>, hash string, parents bigint"
