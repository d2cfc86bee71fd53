"""Report queries that run the corpus operators with production settings on a directory of tables.

Each query takes ``(spark, data_dir)`` and reads all of ``documents.parquet``. When an operator returns
texts or spans, the report contains their counts and digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeledger.llm import (
    jaccard,
    language,
    mixing,
    packing,
    pii,
    quality,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from plumeledger.llm.documents import is_held_out, read_table

MIX_CONFIG = {
    "weighting": mixing.cyclic_weights([5, 2, 1]),
    "share": 1.5,
    "max_epochs": 2,
}
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_LENGTH = 4096
TOXICITY_THRESHOLD = 0.3


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    docs = read_table(spark, data_dir)
    model = language.fit_language_model(docs.filter(~is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", _held_out_column(), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a data mix 1.5 times the corpus size."""
    plan = mixing.plan_mix(read_table(spark, data_dir), **MIX_CONFIG)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard.find_jaccard_components(
        read_table(spark, data_dir), width=4, threshold=0.85
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_with_checksums(read_table(spark, data_dir)).drop("ids")


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and checksum each chunk's token IDs. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack_documents(
        docs, tokenizer_file, END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 20-word sequences that occur earlier in the corpus."""
    return substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir), window=20
    ).select(
        "doc_id",
        "n_words",
        _n_removed_column(),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 200-byte substring that occurs more than once in the corpus."""
    return suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir), window=200
    ).select(
        "doc_id",
        "n_bytes",
        _n_removed_column(),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the four base kinds, and the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return pii.find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics, whether it passes, and which rules it fails."""
    base_failed = F.arrays_overlap(
        "broken_rules", F.lit([rule.name for rule in quality.BASE_RULES])
    )
    return quality.evaluate_quality(read_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        "kept",
        F.concat_ws(",", "broken_rules").alias("broken_rules"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _held_out_column(), "score", predicted
    )


def _held_out_column() -> Column:
    return is_held_out().alias("held_out")


def _n_removed_column() -> Column:
    total = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return total.alias("n_removed")
