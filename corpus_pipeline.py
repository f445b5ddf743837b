"""From raw documents to training sequences, in five stages.

Each stage takes what the one before kept. `run` writes every stage's result to the cluster's shared
folder and reads it back, so a lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnguard.llm import decontamination, near_duplicates, packing, secrets, toxicity
from churnguard.llm.queries import held_out, tokenizer_text
from churnguard.sources.tables import read_table
from churnguard.workspace import materialize

#: Documents with this toxicity or more are rejected.
TOXIC = 0.5
#: Column with a number of its own for every row: document ids can be null or repeat.
ROW = "pipeline_row"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity grammar, learned from the labels table, doesn't reject, and number them."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.learn_grammar(docs, labels))
    return scored.filter(F.col("toxicity") < TOXIC).select(*docs.columns).withColumn(ROW, F.monotonically_increasing_id())


def number_rows(docs: DataFrame) -> DataFrame:
    """The documents with their row numbers; documents without are written once with new ones, so that these stay the same."""
    return docs if ROW in docs.columns else materialize(docs.withColumn(ROW, F.monotonically_increasing_id()))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 % of its five-word shingles: the one with the smallest id."""
    rows = number_rows(docs)
    groups = near_duplicates.group_near_duplicates(rows, id_column=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    by_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = rows.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(by_id).alias("first"))
    return rows.join(first.select(F.col("first")[ROW].alias(ROW)), ROW, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that don't hold passages of the benchmark table."""
    rows = number_rows(docs)
    found = decontamination.find_contamination(rows, read_table(spark, sf_dir, "benchmark"), id_column=ROW)
    return rows.join(found.filter("contaminated").select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with every credential in them replaced; a column n_chars, if there is one, follows the new text."""
    formats = secrets.learn_formats(secrets.labelled_credentials(docs))
    clean = secrets.redact_secrets(docs, formats)
    return clean.withColumns({c: F.length("text").cast(docs.schema[c].dataType) for c in docs.columns if c == "n_chars"})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, placed in sequences of 4,096."""
    return packing.pack_documents(docs, tokenizer_text(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
