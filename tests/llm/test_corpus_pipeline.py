"""Stages of the corpus pipeline on small made-up tables whose document ids are null or repeat."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id bigint, text string"


def passage(name: str, n: int = 40) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def kept(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    a, b, c, d = (passage(x) for x in "abcd")
    rows = [(7, a), (7, a), (3, a), (None, a), (None, b), (None, b), (5, c), (5, d), (4, c + " end")]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS).repartition(3), "")
    assert kept(found) == sorted([(3, a), (None, b), (4, c + " end"), (5, d)], key=str)


def test_contaminated_rows_go_whatever_their_id(spark, tmp_path):
    test, clean, other = passage("test"), passage("clean"), passage("other")
    spark.createDataFrame([(1, test)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, test), (None, clean), (2, test), (2, other)]
    found = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, DOCS), str(tmp_path))
    assert kept(found) == sorted([(None, clean), (2, other)], key=str)


def test_all_stages_run_on_the_documents_table(spark, small):
    """Every document kept by the filtering stages is packed, with gapless places in its sequences."""
    packed = corpus_pipeline.run(spark, small).collect()
    n_docs = spark.read.parquet(f"{small}/documents.parquet").count()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "decontamination", "secrets", "packing"]
    assert 0 < len({r.doc_id for r in packed}) < n_docs
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and len(r.ids) == r.length
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 4096


def test_secrets_are_redacted_with_or_without_a_length_column(spark):
    # A made-up credential.
    docs = spark.createDataFrame([(1, "a token=abcdefghij12 b"), (None, None)], DOCS)
    assert kept(corpus_pipeline.redact_secrets(spark, docs, "")) == kept(spark.createDataFrame([(1, "a [secret] b"), (None, None)], DOCS))
    counted = corpus_pipeline.redact_secrets(spark, docs.selectExpr("*", "CAST(22 AS INT) AS n_chars"), "")
    assert {r.n_chars for r in counted.collect()} == {12, None} and dict(counted.dtypes)["n_chars"] == "int"
