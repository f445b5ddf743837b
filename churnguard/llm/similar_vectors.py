"""Vectors that point almost the same way, found by hashing their signs.

A random hyperplane gives each vector a bit: the side it lies on. Vectors with a small angle
agree in most bits, so those that share all bits of one of several tables are compared exactly.
The bits of a table grow with the logarithm of the number of vectors, which keeps buckets
about as large for any input, and the number of tables follows from the chance of a miss.
A large bucket is compared block against block in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnguard.llm.components import connected_components, linked_labels, pair_blocks, two_sides, whole_tasks
from churnguard.llm.words import mix
from churnguard.workspace import materialize

#: Vectors expected in a bucket, and most in a block.
BUCKET, BLOCK_ROWS = 128, 1024


def table_shape(n: int, cosine: float, miss: float) -> tuple[int, int]:
    """Bits of a table, and tables needed so that a pair at the threshold is missed with probability `miss` at most."""
    bits = min(62, max(4, round(log2(max(n, 2) / BUCKET))) if n > BUCKET else 4)
    together = (1 - acos(cosine) / pi) ** bits
    return bits, ceil(log(miss) / log(1 - together))


def _unit_vectors(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors by dimension; vectors that can't be compared are left out."""
    column = column.cast(pa.large_list(pa.float64()))
    size = np.asarray(column.value_lengths().fill_null(0))
    flat = column.flatten()
    flat = flat.fill_null(np.nan).to_numpy(zero_copy_only=False)
    first = np.cumsum(size) - size
    out = {}
    for dim in np.unique(size[size > 0]).tolist():
        rows = np.flatnonzero(size == dim)
        x = flat[first[rows][:, None] + np.arange(dim)]
        largest = np.abs(x).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        x = x[good] / largest[good, None]
        out[dim] = (rows[good], x / np.linalg.norm(x, axis=1)[:, None])
    return out


def hash_vectors(vectors: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """Per comparable vector: vec_id, unit (its unit vector as doubles) and its key in each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim, (rows, units) in _unit_vectors(batch.column("embedding")).items():
                planes = np.random.default_rng([seed, dim]).standard_normal((dim, bits * tables))
                sides = (units @ planes > 0).reshape(len(rows), tables, bits)
                code = (sides * (np.uint64(1) << np.arange(bits, dtype=np.uint64))).sum(axis=2, dtype=np.uint64)
                keys = mix(code + mix(np.arange(tables, dtype=np.uint64) + np.uint64(dim << 20)))
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch.column("vec_id").take(pa.array(rows)),
                        "unit": pa.array([u.tobytes() for u in units], pa.binary()),
                        "keys": pa.array(list(keys.astype(np.int64)), pa.list_(pa.int64())),
                    }
                )

    return vectors.mapInArrow(run, "vec_id bigint, unit binary, keys array<bigint>")


def _compare(tasks: DataFrame, cosine: float) -> DataFrame:
    """Exact links within each task: per vector the number of links first met there, and the smallest id it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_tasks(batches):
            left, right = two_sides(rows["side"].to_numpy())
            if not len(left) or not len(right):
                continue
            ids = rows["vec_id"].to_numpy()
            units = np.stack([np.frombuffer(x.as_py()) for x in rows["unit"]])
            table = rows["place"][0].as_py()
            links = units[left] @ units[right].T >= cosine
            labels = linked_labels(links, ids[left], ids[right])
            links &= ids[left][:, None] != ids[right]
            i, j = np.nonzero(links)
            keys = np.stack(rows["keys"].combine_chunks().to_numpy(zero_copy_only=False))[:, :table]
            new = np.ones(len(i), dtype=bool)
            for t in range(table):
                new &= keys[left[i], t] != keys[right[j], t]
            n = np.bincount(left[i[new]], minlength=len(ids))
            if rows["side"][0].as_py() != 2:
                n += np.bincount(right[j[new]], minlength=len(ids))
            label = ids.copy()
            np.minimum.at(label, left, labels[0])
            np.minimum.at(label, right, labels[1])
            found = (n > 0) | (label != ids)
            if found.any():
                yield pa.RecordBatch.from_pydict({"vec_id": ids[found], "n": n[found], "label": label[found]})

    return tasks.mapInArrow(run, "vec_id bigint, n bigint, label bigint")


def link_similar_vectors(
    vectors: DataFrame, cosine: float = 0.95, miss: float = 1e-5, seed: int = 0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Per vector: vec_id, n_links (others with at least this cosine), component_id (smallest id reachable) and kept.

    Every reported link is checked in double precision. A link right at the threshold is missed
    with probability `miss`, a closer one more rarely.

    Vectors that are null, empty or zero, or hold a null or non-finite number, link with nothing, as do
    vectors of different lengths. A vector without an id is not compared: its component is null and it
    is kept. Rows that repeat an id are one vector to the comparison. An empty table gives an
    empty result. Ids are integers; other columns are ignored.
    """
    vectors = vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).alias("embedding"))
    bits, tables = table_shape(vectors.count(), cosine, miss)
    hashed = materialize(hash_vectors(vectors.filter("vec_id IS NOT NULL"), bits, tables, seed).dropDuplicates(["vec_id"]))
    buckets = hashed.select(F.explode("keys").alias("key")).groupBy("key").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"), F.count(F.lit(1)).alias("n"))
    members = hashed.select("*", F.posexplode("keys").alias("place", "key")).join(buckets.filter("n > 1").drop("n"), "key")
    found = materialize(_compare(pair_blocks(members, "vec_id", "key", "blocks"), cosine))
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("label").alias("b")))
    out = vectors.select("vec_id").join(links, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
