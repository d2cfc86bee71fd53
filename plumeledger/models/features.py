"""Features and training utilities shared across models."""

import logging
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.reports import extract_report_emissions
from plumeledger.config import GASES
from plumeledger.functions.numbers import ratio

log = logging.getLogger(__name__)

SHARE_COLUMNS = tuple(f"{gas.name.lower()}_share" for gas in GASES)
HOLDOUT_FRACTION = 0.2
# Fits normally converge well before this limit; ``fit_logistic`` logs a warning if it is reached.
MAX_ITERATIONS = 10_000


def compute_gas_shares(reports: DataFrame) -> DataFrame:
    """Compute each gas's share of positive CO2e, and the mean positive CO2e per report, for each emitting facility."""
    facility_totals = (
        extract_report_emissions(reports)
        .groupBy("ghgrp_id")
        .agg(
            *[F.sum(F.greatest(gas.co2e, F.lit(0))).alias(gas.name) for gas in GASES],
            F.count("*").alias("reports"),
        )
        .withColumn("co2e", reduce(add, [F.col(gas.name) for gas in GASES]))
    )
    return facility_totals.filter(F.col("co2e") > 0).select(
        "ghgrp_id",
        *[
            ratio(gas.name, "co2e").alias(share_col)
            for gas, share_col in zip(GASES, SHARE_COLUMNS)
        ],
        ratio("co2e", "reports").alias("co2e_per_report"),
    )


def held_out(label_col: str) -> Column:
    """Return whether a labelled facility is in the holdout set. Assignment depends only on a hash of its ID."""
    uniform = F.xxhash64("ghgrp_id") / 2.0**64 + 0.5
    return F.isnotnull(label_col) & (uniform < HOLDOUT_FRACTION)


def fit_logistic(train_df: DataFrame, **params: object) -> LogisticRegressionModel:
    """Fit a logistic regression of ``label`` on ``features`` and return a model that can be serialized to executors."""
    model = LogisticRegression(tol=1e-4, maxIter=MAX_ITERATIONS, **params).fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "A logistic regression had not converged after %d iterations.",
            MAX_ITERATIONS,
        )
    # Clear the training summary: it references the session, which Spark 4.1 cannot serialize after an observed write.
    model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model


def with_probability(
    df: DataFrame, train_df: DataFrame, output_col: str, l2_penalty: float
) -> DataFrame:
    """Add ``output_col``, the positive-class probability from a logistic regression fitted on ``train_df``.

    ``l2_penalty`` is divided by the training row count, so regularization weakens as the data grows. If
    ``train_df`` has fewer than two classes, every row gets the Laplace-smoothed positive rate.
    """
    n_examples, n_positives = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positives in (0, n_examples):
        return df.withColumn(output_col, F.lit((n_positives + 1) / (n_examples + 2)))
    model = fit_logistic(
        train_df, regParam=l2_penalty / n_examples, standardization=False
    )
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
