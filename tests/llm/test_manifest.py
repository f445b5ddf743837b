"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from churnguard.llm import manifest

ROWS = "doc_id bigint, source string, text string, path string, level int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str], width: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and per leaf the hashes before and after its branch on every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), width)
        for at in runs:
            run = nodes[at : at + width]
            for j in range(len(run)):
                for i in below[at + j]:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
        nodes, below = [digest(*nodes[at : at + width]) for at in runs], [sum(below[at : at + width], []) for at in runs]
    return nodes[0], paths


def expected(rows: list[tuple], width: int) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = [sorted(((r[0] is not None, r[0] or 0, leaf(*r[:3])), r[0]) for r in groups[name]) for name in names]
    built = [tree([key[2] for key, _ in own], width) for own in leaves]
    root, upper = tree([subroot for subroot, _ in built], width)
    return [
        (doc_id, key[2], subroot, root, [*path, *above])
        for own, (subroot, paths), above in zip(leaves, built, upper, strict=True)
        for (key, doc_id), path in zip(own, paths, strict=True)
    ]


def made_up_rows(sizes: dict[str | None, int]) -> list[tuple]:
    return [(i, source, f"Text {i} é" if i % 7 else None, "x", 1) for source, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("width", [2, 16])
@pytest.mark.parametrize(
    "sizes",
    [{"only": 1}, {"only": 40}, {"a": 1, "b": 1}, {None: 3, "": 1, "big": 300, "é": 17, "z": 16}, {f"s{i}": 1 + i % 3 for i in range(40)}],
    ids=["one row", "one group", "single rows", "uneven", "many groups"],
)
def test_proofs_equal_a_plain_tree(spark, sizes, width):
    rows = made_up_rows(sizes)
    rows += [(None, "big", "no id", "x", 1), *rows[:2]] if len(rows) > 300 else []
    df = spark.createDataFrame(rows, ROWS).repartition(3).withColumn("leaf", manifest.hash_fields(["doc_id", "source", "text"]))
    found = manifest.build_manifest(df, "source", ["doc_id"], width=width).withColumn("folded", manifest.fold_proof("path", "leaf"))
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected(rows, width), key=str)
    assert found.where("folded != root").isEmpty()


def test_a_changed_row_does_not_give_the_root(spark):
    df = spark.createDataFrame(made_up_rows({"a": 20, "b": 5}), ROWS).withColumn("leaf", manifest.hash_fields(["doc_id", "source", "text"]))
    changed = manifest.hash_fields(["doc_id", "source", F.lower("text")])
    found = manifest.build_manifest(df.withColumn("changed", changed), "source", ["doc_id"]).withColumn("folded", manifest.fold_proof("path", "changed"))
    assert {(r.text is None, r.folded == r.root) for r in found.collect()} == {(True, True), (False, False)}


def test_no_rows(spark):
    df = spark.createDataFrame([], ROWS).withColumn("leaf", F.lit("x"))
    assert manifest.build_manifest(df, "source", ["doc_id"]).collect() == []
