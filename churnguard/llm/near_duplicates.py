"""Groups of documents that share most of their word shingles.

1. Each document's set of shingles gets a similarity sketch. In a round every shingle is hashed
   to one place of the sketch, which keeps its smallest value; later rounds fill what is still
   empty, and the last ones aim at each place in turn, so no place stays empty. Two sketches
   agree in a place with the probability that their sets' similarity gives.
2. Documents with equal sets become one. Bands of places are compared: at the default settings
   two sets with a similarity of 0.8 share no band in 1 of 20 million cases.
3. Documents with a common band are compared by one byte of every place. Those that agree in far
   fewer places than linked ones would are let go: pages that only share a site's template meet in
   many bands, but go no further.
4. What is left forms groups; inside them, full sets are compared and only true links count. Large
   groups are compared block against block in many tasks.
5. Links are joined to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnguard.llm.components import connected_components, linked_labels, pair_blocks, runs_of_tasks, two_sides, whole_tasks
from churnguard.llm.words import SPACED_FOLDED, find_words, mix, row_groups, windows
from churnguard.workspace import materialize

#: Places of a sketch and places in a band.
PLACES, BAND = 128, 4
#: Places in which two linked documents may agree less than their similarity says, as a share: beyond it lies 1 pair of 9 million.
SLACK = 0.25
#: Most documents in a block whose sketches are compared, and of them, those compared with the others at once.
SKETCH_ROWS, AT_ONCE = 4096, 256
#: Most documents and (about) most shingles in a block.
BLOCK_ROWS, BLOCK_SHINGLES = 512, 2_000_000
#: Columns of the table of shingles by document that are multiplied at once.
COLUMNS = 8192


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, one text after another, and where each text's begin."""
    words = find_words(texts, SPACED_FOLDED)
    codes = windows(words, size)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if 0 < b - a < size:
            sets.append(short_text_code(words.code[a:b]))
        else:
            sets.append(np.unique(codes[a : max(a, b - size + 1)]))
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), first


def short_text_code(codes: np.ndarray) -> np.ndarray:
    """One fingerprint for all words of a text too short for a shingle."""
    total = np.array([len(codes)], dtype=np.uint64)
    for code in codes:
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + code)
    return total


def similarity_sketch(shingles: np.ndarray, first: np.ndarray, places: int = PLACES) -> np.ndarray:
    """A row of `places` values for each set; every place is filled if the set has a member."""
    n = len(first) - 1
    empty = np.iinfo(np.uint64).max
    sketch = np.full((n, places), empty, dtype=np.uint64)
    row = np.repeat(np.arange(n), np.diff(first))
    for turn in range(2 * places):
        if not len(row):
            break
        value = mix(shingles ^ mix(np.array([turn + 1], dtype=np.uint64)))
        place = (value % np.uint64(places)).astype(np.int64) if turn < places else turn - places
        ranked = (np.uint64(turn) << np.uint64(55)) | (value >> np.uint64(9))
        np.minimum.at(sketch.reshape(-1), row * places + place, ranked)
        open_rows = (sketch == empty).any(axis=1)
        left = open_rows[row]
        row, shingles = row[left], shingles[left]
    return sketch


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit fingerprint (a, b) of its set, its band keys, and a byte of each place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches, "text"):
            shingles, first = shingle_sets(rows["text"], size)
            sketch = similarity_sketch(shingles, first)
            keys = np.zeros((rows.num_rows, PLACES // BAND), dtype=np.uint64)
            for k in range(BAND):
                keys = mix(keys + sketch[:, k::BAND])
            keys = mix(keys + np.arange(keys.shape[1], dtype=np.uint64))
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(s)), dtype=np.uint64)]) for s in (1, 2)]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows["doc_id"],
                    "n_shingles": np.diff(first),
                    "a": (sums[0][first[1:]] - sums[0][first[:-1]]).astype(np.int64),
                    "b": (sums[1][first[1:]] - sums[1][first[:-1]]).astype(np.int64),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).astype(np.int64)), keys.shape[1]).cast(pa.list_(pa.int64())),
                    "places": pa.array([row.tobytes() for row in sketch.astype(np.uint8)], pa.binary()),
                }
            )

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, a bigint, b bigint, bands array<bigint>, places binary")


def _alike_in_task(ids: np.ndarray, places: np.ndarray, apart: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that join the documents of a task numbered in `apart` with all that agree with them in `least` places."""
    for begin in range(0, len(apart), AT_ONCE):
        some = apart[begin : begin + AT_ONCE]
        agree = np.zeros((len(some), len(ids)), dtype=np.int16)
        for k in range(places.shape[1]):
            agree += places[some, k][:, None] == places[:, k]
        labels = np.concatenate(linked_labels(agree >= least, ids[some], ids))
        yield np.concatenate([ids[some], ids]), labels


def _alike_by_sketch(tasks: DataFrame, least: int) -> DataFrame:
    """Edges (a, b) that join the documents of a task whose sketches agree in `least` places.

    All are compared with the first one of their task; only those unlike it are compared with the rest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs_of_tasks(batches):
            task, ids = rows["task"].to_numpy(), rows["same_id"].to_numpy()
            places = np.frombuffer(b"".join(rows["places"].to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
            start = np.flatnonzero(np.concatenate([[True], task[1:] != task[:-1]]))
            end = np.append(start[1:], len(task))
            first = np.repeat(start, end - start)
            near = (places == places[first]).sum(axis=1) >= least
            found = [(ids[near], ids[first[near]])]
            sizes = end - start
            for k in np.flatnonzero((np.add.reduceat(~near, start, dtype=np.int64) > 0) & (sizes > 2)).tolist():
                own = slice(start[k], end[k])
                found += _alike_in_task(ids[own], places[own], np.flatnonzero(~near[own]), least)
            a, b = (np.concatenate(side) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_pydict({"a": a[a != b], "b": b[a != b]})

    return tasks.select("task", "same_id", "places").mapInArrow(run, "a bigint, b bigint")


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Edges that join all documents which share a band and may be similar enough. Bands with the same documents count once."""
    bands = classes.select("same_id", F.explode("bands").alias("band"))
    members = F.bit_xor(F.xxhash64("same_id")).alias("members")
    met = bands.groupBy("band").agg(F.min("same_id").alias("lowest"), F.count(F.lit(1)).alias("n"), members).filter("n > 1")
    once = met.groupBy("lowest", "n", "members").agg(F.min("band").alias("band"))
    blocks = once.select("band", F.ceil(F.col("n") / SKETCH_ROWS).cast("int").alias("blocks"))
    rows = bands.join(blocks, "band").join(classes.select("same_id", "places"), "same_id")
    return _alike_by_sketch(pair_blocks(rows, "same_id", "band", "blocks"), int(PLACES * (percent / 100 - SLACK))).distinct()


def _similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets on the left and right share at least `percent` % of their union; exact counts by matrix products."""
    sizes = [np.array([len(s) for s in side], dtype=np.int64) for side in (left, right)]
    flat = [np.concatenate(side) for side in (left, right)]
    row = [np.repeat(np.arange(len(n)), n) for n in sizes]
    shared = np.intersect1d(np.unique(flat[0]), np.unique(flat[1]), assume_unique=True)
    common = np.zeros((len(left), len(right)))
    at = []
    for codes in flat:
        place = np.minimum(np.searchsorted(shared, codes), max(len(shared) - 1, 0))
        at.append(np.where(shared[place] == codes, place, -1) if len(shared) else np.full(len(codes), -1))
    order = [np.argsort(a, kind="stable") for a in at]
    ranked = [a[o] for a, o in zip(at, order, strict=True)]
    for begin in range(0, len(shared), COLUMNS):
        width = min(COLUMNS, len(shared) - begin)
        tables = []
        for side in (0, 1):
            a, b = np.searchsorted(ranked[side], [begin, begin + width])
            table = np.zeros((len(sizes[side]), width), dtype=np.float32)
            table[row[side][order[side][a:b]], ranked[side][a:b] - begin] = 1
            tables.append(table)
        common += tables[0] @ tables[1].T
    return 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)


def _true_links(tasks: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare full sets within each task: edges (a, b) that join what is linked there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_tasks(batches):
            ids = rows["doc_id"].to_numpy()
            shingles, first = shingle_sets(rows["text"].combine_chunks(), size)
            sets = [shingles[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            left, right = two_sides(rows["side"].to_numpy())
            if not len(left) or not len(right):
                continue
            links = _similar([sets[i] for i in left], [sets[i] for i in right], percent)
            labels = linked_labels(links, ids[left], ids[right])
            node, label = np.concatenate([ids[left], ids[right]]), np.concatenate(labels)
            joined = node != label
            if joined.any():
                yield pa.RecordBatch.from_pydict({"a": node[joined], "b": label[joined]})

    return tasks.mapInArrow(run, "a bigint, b bigint")


def group_near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest id it is linked to, over any number of links) and kept.

    Documents are linked if their sets of `size`-word shingles share at least `percent` % of their
    union; a text of fewer words is one shingle. Words are compared in lower case (A-Z). `kept` marks
    the document that stands for its group.

    A null or empty text has no shingles and stands for itself. A document without an id is not
    compared: its component is null and it is kept. Rows that repeat an id are one document to
    the comparison and get equal groups. An empty table gives an empty result. Ids are integers;
    other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    sketched = materialize(sketch_documents(docs, size))
    key = ["n_shingles", "a", "b"]
    own = sketched.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialize(own.groupBy(*key).agg(F.min("doc_id").alias("same_id"), F.first("bands").alias("bands"), F.first("places").alias("places")))
    groups = connected_components(_candidates(classes, percent))

    sizes = groups.join(classes.select(F.col("same_id").alias("node"), "n_shingles"), "node")
    blocks = sizes.groupBy("component").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = docs.join(groups.join(blocks, "component"), F.col("doc_id") == F.col("node")).select("doc_id", "text", "component", "blocks")
    components = connected_components(_true_links(pair_blocks(members, "doc_id", "component", "blocks"), size, percent))

    named = classes.select(*key, "same_id").join(components, F.col("same_id") == F.col("node"), "left")
    named = named.select(*key, F.coalesce("component", "same_id").alias("component"))
    out = sketched.drop("bands", "places").join(named, key, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
