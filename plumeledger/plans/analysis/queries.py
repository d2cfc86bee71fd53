"""Follow-up analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from plumeledger.analysis import (
    composition,
    histories,
    identity,
    owners,
    rankings,
    sketches,
)
from plumeledger.cleaning.facts import get_categorised_sources, unpivot_gases
from plumeledger.cleaning.reports import extract_report_emissions
from plumeledger.ledger import Ledger
from plumeledger.reconcile.flags import compute_yearly_plans
from plumeledger.reconcile.totals import pivot_yearly_gas_totals
from plumeledger.reporting.views import build_gap_analysis
from plumeledger.sources.extracts import read_table
from plumeledger.sources.stored import Store


def headline_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plan gap for each year, using the registry flags known for that year."""
    ledger = Ledger.open(spark, data_dir)
    return histories.headline_by_year(
        ledger.totals, compute_yearly_plans(ledger.p2_records, ledger.facilities)
    )


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the facilities that adopted, dropped or kept a prevention plan in each year."""
    ledger = Ledger.open(spark, data_dir)
    return histories.compute_plan_transitions(
        compute_yearly_plans(ledger.p2_records, ledger.facilities)
    )


def reporting_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps and near-zero years that can produce a spurious trend."""
    return histories.find_reporting_gaps_and_dips(Ledger.open(spark, data_dir).totals)


def facility_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each facility's name, registry id, province and sector code, with its validity period."""
    return histories.build_attribute_history(read_table(spark, data_dir, "gas_reports"))


def gas_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gas's year-over-year change, split by continuing, entering and leaving facilities."""
    return composition.compute_gas_yoy_change(
        pivot_yearly_gas_totals(read_table(spark, data_dir, "gas_reports"))
    )


def source_mix_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sector's yearly CO2e by emission source."""
    ledger = Ledger.open(spark, data_dir)
    return composition.source_mix_by_sector(
        get_categorised_sources(ledger.source_reports), ledger.facilities
    )


def trend_movers_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's five fastest-rising and five fastest-falling facilities."""
    ledger = Ledger.open(spark, data_dir)
    return rankings.rank_trend_movers(ledger.facilities.join(ledger.trend, "ghgrp_id"))


def trend_by_plan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend quartiles per tier for facilities with and without a plan."""
    return rankings.trend_by_plan_status(
        build_gap_analysis(Ledger.open(spark, data_dir).enriched)
    )


def uncovered_emissions_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all facilities without a plan by size to show how concentrated uncovered emissions are."""
    return rankings.uncovered_emissions_curve(Ledger.open(spark, data_dir).enriched)


def owner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each owner's facilities, top emitters and emissions not covered by a plan."""
    ledger = Ledger.open(spark, data_dir)
    return owners.summarize_owner_portfolios(
        ledger.p2_records, ledger.facilities, ledger.trend
    )


def relink_by_former_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unlinked registry records to facilities by their historical ids and names."""
    ledger = Ledger.open(spark, data_dir)
    return identity.relink_by_historical_identity(
        ledger.gas_reports, ledger.p2_records, ledger.facilities
    )


def near_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate registry records for unmatched facilities whose names differ only by a typo."""
    ledger = Ledger.open(spark, data_dir)
    return identity.near_name_candidates(ledger.p2_records, ledger.facilities)


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of facilities linked by shared or transferred registry ids."""
    ledger = Ledger.open(spark, data_dir)
    return identity.find_identity_components(ledger.gas_reports, ledger.p2_records)


def approx_reporting_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct facility counts by year and gas, with rollups, from stored sketches."""
    gas_facts = unpivot_gases(
        extract_report_emissions(read_table(spark, data_dir, "gas_reports"))
    )
    table = Store.temporary(spark)[sketches.FACILITY_SKETCHES]
    table.replace(sketches.build_facility_sketches(gas_facts))
    return sketches.estimate_distinct_facilities(table.read())


def approx_emission_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate facility size quantiles per sector and year, for peer benchmarking."""
    ledger = Ledger.open(spark, data_dir)
    return sketches.estimate_size_quantiles(ledger.totals, ledger.facilities)
