"""Matched difference-in-differences estimate of the effect of plan adoption on emissions.

Facilities are matched by stratum and compared using stratum means, which avoids building
facility pairs.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.functions.labels import emitter_tier
from plumeledger.functions.numbers import clip
from plumeledger.operators.lookup import lookup_join
from plumeledger.sources.scratch import materialize

_STRATUM_COLUMNS = ("year", "naics_description", "tier")
_Z_SCORE_95 = 1.96
# Clip log changes to within this distance of their arm's median so that outliers such as shutdown years do not
# dominate. Clipping per arm leaves the difference between treatment and control unbounded.
_MAX_RESIDUAL = math.log(2)


def estimate_adoption_effect(
    totals: DataFrame, plans: DataFrame, facilities: DataFrame, horizon: int = 3
) -> DataFrame:
    """Estimate the effect of a first plan on emissions for each of the ``horizon`` years before and after adoption.

    An adopter must have a record without a plan before its first year with one. Changes are measured
    from the year before adoption. Controls are facilities in the same sector and tier in that year that
    are recorded without a plan and have not yet adopted one. The 95% confidence interval for
    ``effect_pct`` assumes independent changes. Pre-adoption years serve as a placebo test: an effect
    there indicates that the parallel trends assumption does not hold.
    """
    plan_status = plans.groupBy("ghgrp_id").agg(
        F.min("year").alias("known_from"),
        F.min(F.when(F.col("has_p2_plan"), F.col("year"))).alias("adopted_in"),
    )
    is_adopter = F.col("adopted_in").eqNullSafe(F.col("year") + 1)
    is_control = F.expr(
        "adopted_in IS NULL OR adopted_in > year + 1 + greatest(years_since_adoption, 0)"
    )
    observations = materialize(
        _compute_log_changes(totals, horizon)
        .join(plan_status, "ghgrp_id")
        .join(facilities, "ghgrp_id")
        .filter((F.col("known_from") <= F.col("year")) & (is_adopter | is_control))
        .select(
            "years_since_adoption",
            *_STRATUM_COLUMNS,
            is_adopter.alias("adopter"),
            "change",
        )
    )
    # Rounding reduces cardinality, so the exact median needs little memory.
    arm_keys = ["years_since_adoption", "adopter"]
    medians = materialize(
        observations.groupBy(*arm_keys).agg(
            F.median(F.round("change", 2)).alias("centre")
        )
    )
    clipped_change = F.col("centre") + clip(
        F.col("change") - F.col("centre"), _MAX_RESIDUAL
    )
    changes_by_arm = {
        "adopters": F.when(F.col("adopter"), clipped_change),
        "controls": F.when(~F.col("adopter"), clipped_change),
    }
    stratum_stats = (
        lookup_join(observations, medians, arm_keys)
        .groupBy("years_since_adoption", *_STRATUM_COLUMNS)
        .agg(
            *[F.count(change).alias(arm) for arm, change in changes_by_arm.items()],
            *[
                F.avg(change).alias(f"{arm}_mean")
                for arm, change in changes_by_arm.items()
            ],
            sum(
                F.var_pop(change) * F.count(change)
                for change in changes_by_arm.values()
            ).alias("squares"),
        )
        .filter("adopters > 0 AND controls > 0")
    )
    pooled_stats = stratum_stats.groupBy("years_since_adoption").agg(
        F.sum("adopters").alias("adopter_count"),
        F.sum("controls").alias("control_count"),
        F.expr("sum(adopters * adopters_mean) / sum(adopters) AS adopters_mean"),
        F.expr("sum(adopters * controls_mean) / sum(adopters) AS controls_mean"),
        F.expr(
            """sqrt(try_divide(sum(squares), sum(adopters + controls - 2)) * sum(adopters * (1 + adopters / controls)))
               / sum(adopters) AS error"""
        ),
    )
    return pooled_stats.selectExpr(
        "years_since_adoption",
        "adopter_count",
        "control_count",
        "100 * expm1(adopters_mean) AS adopter_change_pct",
        "100 * expm1(controls_mean) AS control_change_pct",
        "100 * expm1(adopters_mean - controls_mean) AS effect_pct",
        f"100 * expm1(adopters_mean - controls_mean - {_Z_SCORE_95} * error) AS effect_low_pct",
        f"100 * expm1(adopters_mean - controls_mean + {_Z_SCORE_95} * error) AS effect_high_pct",
    )


def _compute_log_changes(totals: DataFrame, horizon: int) -> DataFrame:
    """Compute log changes to surrounding years, treating each facility-year as the baseline year before adoption."""
    facility_window = Window.partitionBy("ghgrp_id").orderBy("year")
    changes = [
        F.struct(
            F.lit(offset).alias("years_since_adoption"),
            (
                F.max("log_total").over(
                    facility_window.rangeBetween(offset + 1, offset + 1)
                )
                - F.col("log_total")
            ).alias("change"),
        )
        for offset in range(-horizon, horizon + 1)
        if offset != -1
    ]
    return (
        totals.filter("total_co2e_tonnes > 0")
        .withColumns(
            {
                "log_total": F.ln("total_co2e_tonnes"),
                "tier": emitter_tier("total_co2e_tonnes"),
            }
        )
        .withColumn("changes", F.array(*changes))
        .select("ghgrp_id", "year", "tier", F.inline("changes"))
        .filter("change IS NOT NULL")
    )
