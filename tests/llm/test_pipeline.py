"""End-to-end tests for the corpus preparation pipeline. The email address is synthetic test data."""

import random

import corpus_pipeline
from tests.llm.support import (
    DOC_SCHEMA,
    apply_random_edits,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
    split_words,
)

SCHEMA = f"{DOC_SCHEMA}, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(9)
    clean_text = random_text(rng, 300)
    pii_text = f"{random_text(rng, 99)} me@example.org"
    other_text = random_text(rng, 100)
    texts = [
        (3, clean_text),
        (4, clean_text),
        (5, apply_random_edits(rng, clean_text, 1)),
        (6, pii_text),
        (6, pii_text),
        (None, other_text),
    ]
    texts += enumerate(edge_case_texts(), start=100)
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    docs = input_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs.collect()
        assert name == "packing" or docs.dtypes == input_df.dtypes

    long_id, long_text = texts[-1]
    assert sorted(row.doc_id or 0 for row in stage_outputs["quality_rules"]) == [
        0,
        3,
        4,
        5,
        6,
        6,
        long_id,
    ]
    assert sorted(row.doc_id or 0 for row in stage_outputs["near_duplicates"]) == [
        0,
        3,
        6,
        long_id,
    ]
    redacted_text = pii_text.replace("me@example.org", "[EMAIL]")
    assert {row.text for row in stage_outputs["personal_data"]} == {
        clean_text,
        redacted_text,
        other_text,
        long_text,
    }
    assert (
        sum(len(split_words(row.text)) for row in stage_outputs["source_mix"])
        == 1.5 * 60_500
    )
    assert sum(piece.start == 0 for piece in stage_outputs["packing"]) == len(
        stage_outputs["source_mix"]
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
