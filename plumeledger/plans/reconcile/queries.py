"""Queries for per-facility totals, trends and flags."""

from pyspark.sql import DataFrame, SparkSession

from plumeledger.ledger import Ledger
from plumeledger.reconcile.flags import compute_facility_flags_with_counts
from plumeledger.reconcile.trend import has_low_base, compute_rolling_trend


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total CO2e across all gases per facility and year."""
    return Ledger.open(spark, data_dir).totals


def three_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's latest total with its total three years earlier, flagging low baselines."""
    return Ledger.open(spark, data_dir).trend.drop("peak_co2e_tonnes")


def rolling_three_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-year trend and baseline flag as of each facility-year."""
    return compute_rolling_trend(Ledger.open(spark, data_dir).totals).select(
        "ghgrp_id",
        "year",
        "total_co2e_tonnes",
        "base_year",
        "trend_pct",
        "trend_baseline_flag",
    )


def low_base_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities whose trend is an artefact of near-zero emissions in the base year."""
    ledger = Ledger.open(spark, data_dir)
    return (
        ledger.trend.filter(has_low_base())
        .join(ledger.facilities, "ghgrp_id")
        .select(
            "ghgrp_id",
            "facility_name",
            "base_year",
            "base_co2e_tonnes",
            "peak_co2e_tonnes",
            "latest_year_co2e_tonnes",
            "three_year_emissions_trend_pct",
        )
    )


def latest_p2_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's plan and activity flags from its latest linked registry record."""
    ledger = Ledger.open(spark, data_dir)
    return compute_facility_flags_with_counts(ledger.p2_records, ledger.facilities)
