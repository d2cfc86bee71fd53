"""Propensity model for whether a facility has a prevention plan."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.config import LARGE_EMITTER_TONNES
from plumeledger.models.features import held_out, with_probability
from plumeledger.sources.scratch import checkpoint

_NUM_HASH_FEATURES = 2**12
_L2_PENALTY = 4.0


def estimate_plan_propensity(enriched: DataFrame) -> DataFrame:
    """Estimate each facility's probability of having a plan from its sector, province and size.

    Registry fields are never used as features. The model is trained on facilities with a registry record,
    excluding the ``held_out`` set. Sector descriptions are tokenized so that related sectors share features.
    """
    sector_tokens = F.regexp_extract_all(
        F.lower(F.coalesce("naics_description", F.lit(""))), F.lit(r"(\p{L}+)")
    )
    province_token = F.concat_ws(":", F.lit("province"), F.lower(F.trim("province")))
    log_size = F.coalesce(
        F.ln(F.col("peak_co2e_tonnes").cast("double") / LARGE_EMITTER_TONNES),
        F.lit(0.0),
    )
    facilities = checkpoint(
        enriched.select(
            "ghgrp_id",
            F.when(F.col("has_p2_record"), F.col("has_p2_plan")).alias("label"),
            F.array_append(sector_tokens, province_token).alias("terms"),
            # asinh preserves ordering but stops a value that is off by orders of magnitude from dominating the fit.
            F.asinh(log_size).alias("size"),
        ).withColumn("held_out", held_out("label"))
    )
    hashed_df = HashingTF(
        inputCol="terms", outputCol="hashed", numFeatures=_NUM_HASH_FEATURES
    ).transform(facilities)
    features_df = VectorAssembler(
        inputCols=["hashed", "size"], outputCol="features"
    ).transform(hashed_df)
    train_df = features_df.filter("label IS NOT NULL AND NOT held_out")
    return with_probability(
        features_df, train_df, "plan_probability", _L2_PENALTY
    ).selectExpr("ghgrp_id", "label AS known_plan", "held_out", "plan_probability")
