"""The corpus jobs over a folder of tables: each applies one operator to a whole table and digests its result.

Tables: documents (doc_id, text, ...), benchmark (item_id, text), labels (doc_id, toxic),
conversations (conv_id, turn, role, text), embeddings (vec_id, embedding).
"""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnguard.llm import (
    chat,
    collocations,
    decontamination,
    licenses,
    manifest,
    near_duplicates,
    packing,
    secrets,
    sharding,
    similar_vectors,
    substrings,
    toxicity,
    window_packing,
)
from churnguard.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_text(folder: str | None = None) -> str:
    """The tokenizer file of a folder, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text(encoding="utf-8")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never used for learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of each."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged chats as training texts, one per conversation that no longer one contains."""
    return chat.render_conversations(read_table(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and what is left of it."""
    parsed = substrings.remove_repeated_passages(read_table(spark, folder, "documents"))
    digest = F.sha2(F.col("kept_text"), 256).alias("kept_sha256")
    return parsed.select("doc_id", "n_words", "n_removed", digest, F.size("factors").cast("bigint").alias("n_factors"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.learn_grammar(docs, labels), keep=["doc_id"])
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def similar_vectors_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.95 or more, and their components."""
    return similar_vectors.link_similar_vectors(read_table(spark, folder, "embeddings"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each rule, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.learn_formats(secrets.labelled_credentials(docs)))
    written = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    ruled = F.filter(written, lambda s: ~s.startswith(secrets.LEARNED + ":"))
    count = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}") for kind in secrets.RULES]
    return found.select("doc_id", *count, F.sha2(F.array_join(ruled, ","), 256).alias("base_sha256"), F.array_join(written, ",").alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_text())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"), size=4)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 16 shards whose row counts differ by one at most."""
    sizes = sharding.document_sizes(read_table(spark, folder, "documents"))
    placed = sharding.shuffle_into_shards(sizes, 16, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language that most exceed chance."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' Merkle manifest, and whether every row's proof still gives the root after a fifth of the texts were lower-cased."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = read_table(spark, folder, "documents").select(
        "doc_id", "source", manifest.hash_fields([*fields, "text"]).alias("leaf"), F.when(held_out(F.col("doc_id")), manifest.hash_fields([*fields, lowered])).alias("changed")
    )
    proven = manifest.build_manifest(leaves, "source", ["doc_id"]).withColumn("found", F.coalesce("changed", "leaf"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.siblings_hash("path").alias("proof_sha256"), manifest.fold_proof("path", "found").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def ordered_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every tokenized document lies in training sequences of 2,048 tokens that keep the documents' order."""
    return window_packing.pack_in_order(read_table(spark, folder, "documents"), tokenizer_text())
