"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

    spark-submit corpus_pipeline.py INPUT OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage
except the last preserves its input columns, including extra ones. All stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from plumeledger import build_session
from plumeledger.llm import jaccard, mixing, pii, quality, queries
from plumeledger.llm.documents import read_table
from plumeledger.llm.steps import passing_steps, checkpoint_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders. No rows are dropped."""
    return pii.redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target. A document sampled twice yields two rows with the same id."""
    return mixing.mix_sources(docs, **queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk, with its ids, a position in a training sequence."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with passing_steps(spark) as checkpoint_stage:
        for _, stage in intermediate_stages:
            docs = checkpoint_stage(stage(spark, docs, sf_dir))
        return checkpoint_to_parquet(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
