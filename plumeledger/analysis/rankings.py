"""Facility rankings by emissions trend and size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.functions.numbers import ratio
from plumeledger.operators.ordering import exact_quantiles, running_sum
from plumeledger.reconcile.trend import has_reliable_trend
from plumeledger.reporting.headline import lacks_plan

_TREND_COLUMN = "three_year_emissions_trend_pct"
_TONNES_COLUMN = "latest_year_co2e_tonnes"


def rank_trend_movers(facilities: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank each sector's fastest ``rising`` and ``falling`` facilities, excluding trends from a low base.

    Spark applies the top-N limit within each task before the shuffle, so large sectors do not cause skew.
    """
    rank_window = Window.partitionBy("naics_description", "direction").orderBy(
        F.abs(_TREND_COLUMN).desc(), "ghgrp_id"
    )
    return (
        facilities.filter(has_reliable_trend() & (F.col(_TREND_COLUMN) != 0))
        .withColumn(
            "direction", F.when(F.col(_TREND_COLUMN) > 0, "rising").otherwise("falling")
        )
        .withColumn("mover_rank", F.row_number().over(rank_window))
        .filter(F.col("mover_rank") <= top_n)
        .select(
            "naics_description",
            "direction",
            "mover_rank",
            "ghgrp_id",
            "facility_name",
            _TONNES_COLUMN,
            _TREND_COLUMN,
        )
    )


def trend_by_plan_status(plan_gap: DataFrame) -> DataFrame:
    """Compute exact quartiles of reliable trends, and the share that are falling, by tier and plan status."""
    group_columns = ["emitter_tier", "has_p2_plan"]
    quartiles = {"p25_trend_pct": 0.25, "median_trend_pct": 0.5, "p75_trend_pct": 0.75}
    return exact_quantiles(
        plan_gap.filter(has_reliable_trend()).select(
            *group_columns, _TREND_COLUMN, "ghgrp_id"
        ),
        group_columns,
        _TREND_COLUMN,
        ["ghgrp_id"],
        quartiles,
        F.count("*").alias("facility_count"),
        F.avg((F.col(_TREND_COLUMN) < 0).cast("int")).alias("falling_share"),
    ).select(*group_columns, "facility_count", *quartiles, "falling_share")


def uncovered_emissions_curve(enriched: DataFrame) -> DataFrame:
    """Rank all emitting facilities without a plan, largest first, with their cumulative share of uncovered CO2e."""
    uncovered = enriched.filter(lacks_plan() & (F.col(_TONNES_COLUMN) > 0)).select(
        "ghgrp_id", _TONNES_COLUMN
    )
    return running_sum(
        uncovered, [F.desc(_TONNES_COLUMN), "ghgrp_id"], _TONNES_COLUMN
    ).select(
        "ghgrp_id",
        F.col("position").alias("size_rank"),
        _TONNES_COLUMN,
        F.col("running_sum").alias("cumulative_co2e_tonnes"),
        ratio("running_sum", "grand_total").alias("cumulative_share"),
    )
