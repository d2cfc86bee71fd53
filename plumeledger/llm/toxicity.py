"""Toxicity scoring using gradient-boosted trees (GBT) on dense features, with isotonic calibration.

Abusive vocabulary varies by corpus, so the main lexicon is learned from the labels. To prevent target
leakage, the features of each training text are computed with an out-of-fold lexicon. A quarter of the
sample is held out from GBT training and used to calibrate the predicted probabilities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from plumeledger.llm import arrays
from plumeledger.llm.documents import document_key, select_id_and_text
from plumeledger.llm.shingles import Incidence
from plumeledger.llm.steps import passing_steps
from plumeledger.llm.terms import TokenizedTerms
from plumeledger.llm.texts import to_list_array, split_batches
from plumeledger.llm.toxicity_features import (
    AbuseLexicon,
    extract_dense_features,
    hash_lexicon_entries,
)

NUM_FOLDS = 5
# Lexicon priors: the fraction of words that are abusive, and the odds ratio of toxicity given an abusive word.
ABUSIVE_PRIOR = 0.0005
ABUSIVE_ODDS_RATIO = 150
MIN_LEXICON_WEIGHT = 0.05
# Weight of the uncalibrated GBT probability in the score. Preserves ranking where the calibration curve is flat.
VOTE_SHARE = 0.02

_GBT_PARAMS = {
    "stepSize": 0.2,
    "maxBins": 128,
    "minInstancesPerNode": 8,
    "featureSubsetStrategy": "0.5",
    "checkpointInterval": -1,
    "seed": 0,
}
_SKETCHES, _SHARED_BY_A_COPY = 8, 3
_COUNTS_SCHEMA = "entry bigint, fold int, label double, words bigint"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Unless both classes were seen, ``trees`` is None and every text scores ``base_rate``."""

    base_rate: float
    lexicon: AbuseLexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    n_trees: int = 24,
    max_depth: int = 3,
) -> ToxicityModel:
    """Fit a model on the full texts of a deterministic sample of at most ``max_documents`` labelled IDs.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are ignored, and an ID with
    conflicting labels is toxic. Exact and near duplicates are dropped so their ordinary words do not look abusive.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max(F.col("toxic").cast("int") > 0).cast("double").alias("label")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    with passing_steps(docs.sparkSession) as save:
        sample = save(
            select_id_and_text(docs, document_key().alias("document")).join(
                F.broadcast(sampled_labels), "doc_id"
            )
        )
        sample = save(
            _drop_near_duplicates(sample).withColumn(
                "fold", F.pmod(F.hash("document"), F.lit(NUM_FOLDS))
            )
        )
        base_rate = sample.agg(F.avg("label")).first()[0] or 0.0
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)

        lexicon = _fit_lexicon(
            save(
                sample.select("text", "label", "fold").mapInArrow(
                    _count_entries, _COUNTS_SCHEMA
                )
            )
        )
        train_df, calibration_df = _train_validation_split(
            save(_with_features(sample, lexicon).hint("rebalance"))
        )
        gbt_model = GBTClassifier(
            maxIter=n_trees, maxDepth=max_depth, **_GBT_PARAMS
        ).fit(train_df)
        by_probability = _with_tree_probability(calibration_df, gbt_model).groupBy(
            "vote"
        )
        positive_rates = by_probability.agg(
            F.avg("label").alias("label"), F.count("*").alias("texts")
        )
        calibration = IsotonicRegression(featuresCol="vote", weightCol="texts").fit(
            positive_rates
        )
        return ToxicityModel(base_rate, lexicon, gbt_model, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the full text is toxic, for each row.

    Rows are scored independently on text alone, so duplicates get the same score. Null text is treated as empty.
    Null IDs are preserved, other columns are ignored regardless of name, and empty input returns no rows.
    """
    texts_df = select_id_and_text(docs)
    if model.trees is None:
        return texts_df.select("doc_id", F.lit(model.base_rate).alias("score"))
    calibrated = model.calibration.transform(
        _with_tree_probability(_with_features(texts_df, model.lexicon), model.trees)
    )
    score = (1 - VOTE_SHARE) * F.col("prediction") + VOTE_SHARE * F.col("vote")
    return calibrated.select("doc_id", score.alias("score"))


def _train_validation_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split 75/25 by document hash. If either split would lack a class, use the full dataset for both."""
    is_validation = F.pmod(F.xxhash64("document"), F.lit(4)) == 0
    if df.select(is_validation, "label").distinct().count() < 4:
        return df, df
    return df.where(~is_validation), df.where(is_validation)


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate, dropping documents that share at least ``_SHARED_BY_A_COPY`` MinHash values with earlier ones."""

    @F.arrow_udf("array<bigint>")
    def compute_minhashes(texts: pa.Array) -> pa.Array:
        signatures = []
        for batch in split_batches([pa.record_batch({"text": texts})]):
            shingle_sets = Incidence.of_texts(batch["text"], width=4)
            minhashes = np.zeros((batch.num_rows, _SKETCHES), dtype=np.uint64) - 1
            hashes = shingle_sets.shingles.view(np.uint64)
            for hash_index in range(_SKETCHES):
                hashes = arrays.mix64(hashes)
                np.minimum.at(
                    minhashes[:, hash_index],
                    arrays.segment_ids(shingle_sets.sizes()),
                    hashes,
                )
            signatures.append(minhashes.view(np.int64).ravel())
        return to_list_array(
            np.arange(len(texts) + 1) * _SKETCHES, np.concatenate(signatures)
        )

    minhash_df = sample.select(
        "document", F.explode(compute_minhashes("text")).alias("least")
    )
    first_doc = F.min("document").over(Window.partitionBy("least"))
    match_counts = (
        minhash_df.distinct()
        .withColumn("first", first_doc)
        .where("document <> first")
        .groupBy("document")
        .count()
    )
    duplicates = match_counts.where(F.col("count") >= _SHARED_BY_A_COPY)
    return sample.join(duplicates, "document", "left_anti").dropDuplicates(["document"])


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count entries by fold and label. Per text, a word counts once and a stem once per distinct word with that stem."""
    for batch in split_batches(batches):
        terms = TokenizedTerms(batch["text"])
        text_indices = arrays.segment_ids(terms.counts())
        entry_hashes = hash_lexicon_entries(terms)
        is_first = (
            ~pd.DataFrame({"text": text_indices, "word": entry_hashes[0]})
            .duplicated()
            .to_numpy()
        )
        fold_labels = pa.table(
            batch.select(["fold", "label"]).take(text_indices[is_first])
        )
        for hashes in entry_hashes:
            entries = fold_labels.add_column(0, "entry", [hashes[is_first]])
            counts = entries.group_by(
                entries.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "words"}).to_batches()


def _fit_lexicon(counts: DataFrame) -> AbuseLexicon:
    """Fit a lexicon that weights each word and stem by its posterior probability of being abusive."""
    toxic_count, total_count = counts.agg(
        F.sum(F.col("words") * F.col("label")), F.sum("words")
    ).first()
    base_rate = ((toxic_count or 0) + 1) / ((total_count or 0) + 2)
    abusive_rate = 1 / (1 + (1 - base_rate) / (base_rate * ABUSIVE_ODDS_RATIO))
    toxic_llr = math.log(abusive_rate / base_rate)
    clean_llr = math.log((1 - abusive_rate) / (1 - base_rate))
    log_likelihood_ratio = F.when(F.col("label") == 1, toxic_llr).otherwise(clean_llr)

    def compute_posterior(holdout_fold: int) -> Column:
        total_llr = F.sum(
            F.when(
                F.col("fold") != holdout_fold, F.col("words") * log_likelihood_ratio
            ).otherwise(0)
        )
        return F.round(1 / (1 + F.exp(-total_llr) / ABUSIVE_PRIOR), 6)

    weights_df = counts.groupBy("entry").agg(
        F.array(*map(compute_posterior, range(NUM_FOLDS + 1))).alias("weights")
    )
    table = weights_df.where(F.array_max("weights") >= MIN_LEXICON_WEIGHT).toArrow()
    weights = (
        table["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return AbuseLexicon(
        table["entry"].to_numpy(), weights * (weights >= MIN_LEXICON_WEIGHT)
    )


def _with_features(df: DataFrame, lexicon: AbuseLexicon) -> DataFrame:
    """Replace the ``text`` column with a ``features`` vector."""
    has_folds = "fold" in df.columns

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = extract_dense_features(
                batch["text"], lexicon, batch["fold"].to_numpy() if has_folds else None
            )
            vectors = to_list_array(
                np.arange(batch.num_rows + 1) * features.shape[1], features.ravel()
            )
            yield batch.drop_columns("text").append_column("features", vectors)

    schema = StructType(
        [*df.drop("text").schema, StructField("features", ArrayType(DoubleType()))]
    )
    return df.mapInArrow(featurize, schema).withColumn(
        "features", array_to_vector("features")
    )


def _with_tree_probability(
    df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("vote")
    )
