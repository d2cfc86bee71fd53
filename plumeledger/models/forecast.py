"""One-year-ahead forecasts of each facility's total emissions."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.models.features import MAX_ITERATIONS
from plumeledger.sources.scratch import checkpoint

RECENT_YEARS = 5
# Log-scale deviation from the level at which a year's influence peaks. Much larger deviations indicate a
# shutdown, a double-counted report or a year before a level shift, and are damped to nearly zero.
_DEVIATION_SCALE = 0.5


def forecast_emissions(totals: DataFrame, target_year: int) -> DataFrame:
    """Return forecast and actual ``target_year`` emissions for facilities with a positive total in the prior year.

    Each annual total is treated as a noisy observation of a drifting level. The level is the median of the last
    three totals, so it is robust to a single outlier and tracks a shift of any size after two years. A Huber
    regression, pooled over all facilities and earlier years, predicts the next year's deviation from the level
    using lagged deviations. Data from the target year onwards does not affect the forecast.
    """
    facility_window = Window.partitionBy("ghgrp_id").orderBy("year")
    tonnes = F.col("total_co2e_tonnes")
    deviation_cols = [f"deviation_{lag}" for lag in range(RECENT_YEARS)]
    lagged_logs = F.array(
        *[
            F.max("log_total").over(facility_window.rangeBetween(-lag, -lag))
            for lag in range(RECENT_YEARS)
        ]
    )
    features_df = checkpoint(
        totals.filter(F.col("year") <= target_year)
        .withColumn("log_total", F.when(tonnes > 0, F.ln(tonnes)))
        .withColumns(
            {
                "logs": lagged_logs,
                "next_total": F.max(tonnes).over(facility_window.rangeBetween(1, 1)),
            }
        )
        .filter((F.col("year") < target_year) & (tonnes > 0))
        .withColumn("known", F.slice(F.array_compact("logs"), 1, 3))
        .withColumn(
            "level", F.expr("IF(size(known) = 3, get(sort_array(known), 1), known[0])")
        )
        .withColumns(
            {
                name: _dampen_deviation(F.col("logs")[lag] - F.col("level"))
                for lag, name in enumerate(deviation_cols)
            }
        )
        .select("ghgrp_id", "year", tonnes, "next_total", "level", *deviation_cols)
    )
    train_df = features_df.filter(
        (F.col("year") < target_year - 1) & (F.col("next_total") > 0)
    )
    predicted_deviation = _fit_deviation_expr(
        train_df.withColumn("label", F.ln("next_total") - F.col("level")),
        deviation_cols,
    )
    return features_df.filter(F.col("year") == target_year - 1).select(
        "ghgrp_id",
        tonnes.alias("previous_co2e_tonnes"),
        F.col("next_total").alias("actual_co2e_tonnes"),
        F.exp(F.col("level") + predicted_deviation).alias("forecast_co2e_tonnes"),
    )


def _fit_deviation_expr(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Regress ``label`` on ``feature_cols`` and return the prediction expression, or a literal if the label is constant."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    model = LinearRegression(
        loss="huber", regParam=1e-4, maxIter=MAX_ITERATIONS, tol=1e-5
    ).fit(assembled_df)
    return model.intercept + sum(
        F.col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )


def _dampen_deviation(deviation: Column) -> Column:
    return F.coalesce(
        deviation * F.exp(-((deviation / _DEVIATION_SCALE) ** 2) / 2), F.lit(0.0)
    )
