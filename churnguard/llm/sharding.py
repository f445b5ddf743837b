"""Reproducible shuffling of rows into shards of equal row count.

Rows get global numbers 0 to n - 1 in a fixed order. A keyed Feistel network permutes the
numbers; where it leaves the range it is applied again until it is back (cycle walking), which
keeps it a permutation of 0 to n - 1. The permuted number gives shard and slot, so the place of
any row can be computed from its number alone, without a global shuffle of the data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnguard.llm.words import mix
from churnguard.operators.ordered import global_order

FEISTEL_ROUNDS = 6


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where a keyed permutation of 0 to n - 1 sends each of the numbers."""
    half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, shards: int, order: Sequence[str], seed: int = 0) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 in each shard) to all rows.

    Shard sizes differ by one row at most. `order` names columns that fix the row numbers; rows
    that tie on all of them share their set of places in any order. Nulls sort first, repeated
    rows each get a place, and an empty table stays empty. Columns already called shard or slot
    are replaced.
    """
    rows = rows.drop("shard", "slot")
    number = "_row_number"
    numbered = global_order(rows, list(order), rank_name=number)
    n = rows.count()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            to = permute(batch.column(batch.num_columns - 1).to_numpy() - 1, n, seed)
            slot, shard = np.divmod(to, shards)
            columns = [*batch.columns[:-1], pa.array(shard, pa.int32()), pa.array(slot, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "shard", "slot"])

    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema)
    return numbered.select(*rows.columns, number).mapInArrow(place, f"{kept}shard int, slot bigint")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new folder with one sub-folder per shard, rows in slot order."""
    parts = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = sharded.repartitionByRange(parts, "shard", "slot").sortWithinPartitions("shard", "slot")
    ranged.write.partitionBy("shard").parquet(path)


def document_sizes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: size in UTF-8 bytes plus one, and the CRC-32 of the text (null counts as empty)."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).alias("doc_id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
