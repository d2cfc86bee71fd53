"""Impute the sector of facilities that do not report one."""

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.config import LARGE_EMITTER_TONNES
from plumeledger.functions.names import name_key
from plumeledger.models.features import (
    SHARE_COLUMNS,
    fit_logistic,
    compute_gas_shares,
    held_out,
)
from plumeledger.operators.lookup import lookup_join
from plumeledger.sources.scratch import checkpoint, materialize

# Smoothing pseudo-count per word, distributed over sectors in proportion to the class priors. Common words
# such as "landfill" outweigh the prior; rare words, mostly place or owner names, have little effect.
_PRIOR_STRENGTH = 50
_TRACE_SHARE = 1e-5


def impute_sectors(facilities: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each facility's ``predicted_sector``, based on the words in its name, its size and its gas mix.

    A multinomial logistic regression scores size and gas shares, and each word adds its naive Bayes
    log-likelihood. The word scores are stored in a DataFrame, so the vocabulary size is not capped. Both
    models are trained on the facilities with a known sector, excluding the ``held_out`` ones.
    """
    numeric_features = _numeric_features()
    features_df = checkpoint(
        facilities.join(compute_gas_shares(reports), "ghgrp_id", "left").select(
            "ghgrp_id",
            F.col("naics_description").alias("known_sector"),
            held_out("naics_description").alias("held_out"),
            F.array_distinct(F.split(name_key("facility_name"), " ")).alias("words"),
            *[value.alias(name) for name, value in numeric_features.items()],
        )
    )
    output_columns = ["ghgrp_id", "known_sector", "held_out"]
    train_df = features_df.filter("known_sector IS NOT NULL AND NOT held_out")
    sector_indexer = StringIndexer(inputCol="known_sector", outputCol="label").fit(
        train_df
    )
    if len(sector_indexer.labels) < 2:
        only_sector = F.lit(
            sector_indexer.labels[0] if sector_indexer.labels else None
        ).cast("string")
        return features_df.select(
            *output_columns, only_sector.alias("predicted_sector")
        )

    assembler = VectorAssembler(inputCols=list(numeric_features), outputCol="features")
    labeled_df = sector_indexer.transform(train_df)
    model = fit_logistic(
        assembler.transform(labeled_df), family="multinomial", regParam=1e-5
    )
    word_log_likelihoods = _compute_word_log_likelihoods(features_df, labeled_df)
    scored_df = model.transform(assembler.transform(features_df)).join(
        word_log_likelihoods, "ghgrp_id", "left"
    )

    def add_word_scores(score: Column, label: Column) -> Column:
        total = F.aggregate(
            "evidence",
            score,
            lambda acc, word_scores: acc + F.coalesce(word_scores[label], F.lit(0)),
        )
        return F.coalesce(total, score)

    scores = F.transform(vector_to_array("rawPrediction"), add_word_scores)
    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    prediction = F.element_at(F.lit(sector_indexer.labels), best_position).alias(
        "predicted_sector"
    )
    return scored_df.withColumn("scores", scores).select(*output_columns, prediction)


def _compute_word_log_likelihoods(
    facilities: DataFrame, labeled_df: DataFrame
) -> DataFrame:
    """Return, per facility, a map of label to log-likelihood contribution for each in-vocabulary word of its name."""
    label_counts = dict(labeled_df.groupBy("label").count().collect())
    pseudo_counts = F.lit(
        [
            _PRIOR_STRENGTH * label_counts[label] / sum(label_counts.values())
            for label in sorted(label_counts)
        ]
    )
    label_score = F.struct(
        "label", F.log1p(F.col("count") / pseudo_counts[F.col("label")])
    )
    word_scores = (
        labeled_df.select(F.col("label").cast("int"), F.explode("words").alias("word"))
        .groupBy("word", "label")
        .count()
        .groupBy("word")
        .agg(F.map_from_entries(F.collect_list(label_score)).alias("gains"))
    )
    words = facilities.select("ghgrp_id", F.explode("words").alias("word"))
    scored_words = lookup_join(words, materialize(word_scores), "word", "inner")
    return scored_words.groupBy("ghgrp_id").agg(
        F.collect_list("gains").alias("evidence")
    )


def _numeric_features() -> dict[str, Column]:
    """Build log-scaled size and gas share features. The log scale separates sectors that differ only in trace gases."""
    log_size = F.coalesce(
        F.ln(F.col("co2e_per_report") / LARGE_EMITTER_TONNES), F.lit(0.0)
    )
    return {
        "size": log_size,
        **{
            share: F.ln(F.greatest(share, F.lit(_TRACE_SHARE)))
            for share in SHARE_COLUMNS
        },
    }
