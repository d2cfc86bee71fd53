"""The four reporting views.

They are defined in SQL so that a single definition backs a DataFrame function, a temporary view
and a persistent catalog view.
"""

from pyspark.sql import DataFrame

from plumeledger.functions.labels import emitter_tier_sql

GAP_VIEW = "vw_p2_gap_analysis"
SECTOR_VIEW = "vw_sector_summary"
PROVINCE_VIEW = "vw_province_summary"
GAS_VIEW = "vw_emissions_trend_by_gas"

_COUNT_AND_TOTAL_SQL = "count(*) AS facility_count, CAST(sum(latest_year_co2e_tonnes) AS DECIMAL(38, 2)) AS total_co2e_tonnes"
_PLAN_RATE_SQL = "avg(has_p2_plan) AS pct_with_p2_plan"


def _deterministic_mean_sql(column: str) -> str:
    """Return SQL for an unrounded mean that is independent of row order; ``avg`` of a decimal keeps only six places."""
    return f"try_divide(double(sum({column})), count({column}))"


# Placeholders: {enriched} and {gas_facts} are the input tables, {facility} is the fact table's facility key, and
# {keys} are the key columns exposed by the gap view.
VIEW_DEFINITIONS = {
    GAP_VIEW: f"""
        SELECT {{keys}}, facility_name, province, naics_description, latest_year, latest_year_co2e_tonnes,
               three_year_emissions_trend_pct, trend_baseline_flag, has_p2_plan, has_p2_activity,
               {emitter_tier_sql("latest_year_co2e_tonnes")} AS emitter_tier
        FROM {{enriched}}""",
    SECTOR_VIEW: f"""
        SELECT naics_description, {_COUNT_AND_TOTAL_SQL}, {_deterministic_mean_sql("latest_year_co2e_tonnes")} AS avg_co2e_tonnes,
               {_PLAN_RATE_SQL}, {_deterministic_mean_sql("three_year_emissions_trend_pct")} AS avg_3yr_trend_pct
        FROM {{enriched}} GROUP BY ALL""",
    PROVINCE_VIEW: f"SELECT province, {_COUNT_AND_TOTAL_SQL}, {_PLAN_RATE_SQL} FROM {{enriched}} GROUP BY ALL",
    GAS_VIEW: """
        SELECT year, gas_type, CAST(sum(quantity_co2e_tonnes) AS DECIMAL(38, 2)) AS total_co2e_tonnes,
               count(DISTINCT {facility}) AS reporting_facility_count
        FROM {gas_facts} WHERE year IS NOT NULL GROUP BY ALL""",
}


def build_gap_analysis(enriched: DataFrame) -> DataFrame:
    """Return every facility with its emissions, trend, flags and ``emitter_tier``."""
    return enriched.sparkSession.sql(
        VIEW_DEFINITIONS[GAP_VIEW], enriched=enriched, keys=enriched["ghgrp_id"]
    )


def sector_summary(enriched: DataFrame) -> DataFrame:
    """Aggregate facility count, emissions, plan rate (a fraction) and mean trend by sector. Nulls form their own group."""
    return enriched.sparkSession.sql(VIEW_DEFINITIONS[SECTOR_VIEW], enriched=enriched)


def province_summary(enriched: DataFrame) -> DataFrame:
    """Aggregate facility count, emissions and plan rate (a fraction) by province. Nulls form their own group."""
    return enriched.sparkSession.sql(VIEW_DEFINITIONS[PROVINCE_VIEW], enriched=enriched)


def build_trend_by_gas(gas_facts: DataFrame, key: str = "ghgrp_id") -> DataFrame:
    """Aggregate total CO2e and the exact distinct count of reporting facilities by year and gas."""
    return gas_facts.sparkSession.sql(
        VIEW_DEFINITIONS[GAS_VIEW], gas_facts=gas_facts, facility=gas_facts[key]
    )
