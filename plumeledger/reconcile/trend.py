"""Multi-year emission trends.

The window functions run over yearly totals, so each facility's partition has one row per year regardless
of how many reports it filed.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.config import LOW_BASE_FLAG, LOW_BASE_RATIO, TREND_YEARS
from plumeledger.functions.numbers import percent

TREND_PERCENT_TYPE = "decimal(10,2)"


def compute_rolling_trend(
    totals: DataFrame,
    key: str = "ghgrp_id",
    years: int = TREND_YEARS,
    low_base_share: Decimal = LOW_BASE_RATIO,
) -> DataFrame:
    """Return each yearly total with its trend as of that year.

    The baseline is the latest total at least ``years`` years earlier, with no lookback limit. A baseline
    below ``low_base_share`` of the running peak, such as a shutdown year, makes the percent change
    meaningless and is flagged.
    """
    history_window = Window.partitionBy(key).orderBy("year")
    baseline_window = history_window.rangeBetween(Window.unboundedPreceding, -years)
    total_col = "total_co2e_tonnes"
    base_col = "base_co2e_tonnes"
    peak_col = "peak_co2e_tonnes"
    is_low_base = F.expr(
        f"{base_col} <> 0 AND {peak_col} <> 0 AND {base_col} < {peak_col} * {low_base_share:f}"
    )
    return totals.select(
        key,
        "year",
        total_col,
        F.last("year").over(baseline_window).alias("base_year"),
        F.last(total_col).over(baseline_window).alias(base_col),
        F.max(total_col).over(history_window).alias(peak_col),
        F.lead("year").over(history_window).alias("next_year"),
    ).withColumns(
        {
            "trend_pct": percent(
                f"{total_col} - {base_col}", base_col, digits=2
            ).try_cast(TREND_PERCENT_TYPE),
            "trend_baseline_flag": F.when(is_low_base, LOW_BASE_FLAG),
        }
    )


def compute_latest_trend(
    totals: DataFrame,
    key: str = "ghgrp_id",
    years: int = TREND_YEARS,
    low_base_share: Decimal = LOW_BASE_RATIO,
) -> DataFrame:
    """Return the :func:`compute_rolling_trend` row for each facility's latest year."""
    return (
        compute_rolling_trend(totals, key, years, low_base_share)
        .filter("next_year IS NULL")
        .selectExpr(
            key,
            "year AS latest_year",
            "total_co2e_tonnes AS latest_year_co2e_tonnes",
            "base_year",
            "base_co2e_tonnes",
            "peak_co2e_tonnes",
            "trend_pct AS three_year_emissions_trend_pct",
            "trend_baseline_flag",
        )
    )


def has_reliable_trend() -> Column:
    """Return whether a facility has a non-null trend that is not flagged for a near-zero baseline."""
    return F.isnotnull("three_year_emissions_trend_pct") & F.isnull(
        "trend_baseline_flag"
    )


def has_low_base() -> Column:
    """Return whether a facility's trend is flagged for a near-zero baseline."""
    return F.col("trend_baseline_flag") == LOW_BASE_FLAG
