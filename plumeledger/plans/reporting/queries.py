"""Queries for the reporting views, the headline metrics, and the dashboard and report datasets."""

from pyspark.sql import DataFrame, SparkSession

from plumeledger.config import LARGE_TIER, TOP_TIER
from plumeledger.ledger import Ledger
from plumeledger.reconcile.totals import compute_yearly_gas_totals
from plumeledger.reporting import headline as gap
from plumeledger.reporting import slicers, top_emitters, views, visuals
from plumeledger.sources.extracts import read_table
from plumeledger.sources.scratch import checkpoint

# The dashboard's default and bookmarked slicer selections.
SAVED_SELECTIONS = {
    "all": {},
    "provinces": {"province": ["Averond", "Côte-Vélune"]},
    "sectors": {"naics_description": [None, "Bulk kiln firing"]},
    "large": {"emitter_tier": [LARGE_TIER]},
    "with_plan": {"has_p2_plan": [1]},
    "combined": {"province": ["Brelmark"], "has_p2_plan": [0]},
}
FOLLOW_UP_SELECTION = {
    "province": ["Averond", "Dunvarrek"],
    "emitter_tier": [TOP_TIER],
    "has_p2_plan": [0],
}

_FACILITY = ("ghgrp_id", "facility_name", "province", "naics_description")


def p2_gap_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap view: every facility with its latest total, trend, plan flags and emitter tier."""
    return views.build_gap_analysis(Ledger.open(spark, data_dir).enriched)


def sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector view: emissions, plan rate and mean trend by sector."""
    return views.sector_summary(Ledger.open(spark, data_dir).enriched)


def province_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province view: emissions and plan rate by province."""
    return views.province_summary(Ledger.open(spark, data_dir).enriched)


def trend_by_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gas view: total CO2e and reporting facility count by year and gas."""
    return views.build_trend_by_gas(
        compute_yearly_gas_totals(read_table(spark, data_dir, "gas_reports"))
    )


def headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the top emitters that have no documented prevention plan."""
    return gap.compute_headline(Ledger.open(spark, data_dir).emitters)


def headline_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics excluding top emitters with no registry record, and the size of that data gap."""
    return gap.compute_adjusted_headline(Ledger.open(spark, data_dir).emitters)


def gap_by_sector_and_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate top emitters without a plan by sector and province, with subtotals."""
    return gap.gap_by_sector_and_province(Ledger.open(spark, data_dir).enriched)


def top_emitters_no_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top emitters that have no documented prevention plan."""
    no_plan_df = Ledger.open(spark, data_dir).enriched.filter(
        gap.is_top_emitter() & gap.lacks_plan()
    )
    return no_plan_df.select(
        *_FACILITY, "latest_year", "latest_year_co2e_tonnes", "has_p2_activity"
    )


def top_emitters_no_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top emitters that have no linked registry record."""
    no_record_df = Ledger.open(spark, data_dir).enriched.filter(
        gap.is_top_emitter() & gap.lacks_record()
    )
    return no_record_df.select(
        "ghgrp_id",
        "facility_name",
        "npri_id",
        "province",
        "naics_description",
        "latest_year_co2e_tonnes",
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's four KPIs for each saved selection."""
    return slicers.compute_kpis(p2_gap_analysis(spark, data_dir), SAVED_SELECTIONS)


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the text of the overview page's three KPI cards for each saved selection."""
    return slicers.format_kpi_cards(dashboard_kpis(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's KPIs for every combination of single slicer values."""
    return slicers.kpi_cube(p2_gap_analysis(spark, data_dir))


def slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values available in each slicer when the follow-up selection is applied."""
    return slicers.slicer_values(p2_gap_analysis(spark, data_dir), FOLLOW_UP_SELECTION)


def facility_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facility drill-down table, ranked by trend."""
    return visuals.build_drilldown(Ledger.open(spark, data_dir).enriched)


def summary_cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-filter facilities by the top three provinces on the map and the top five sectors in the chart."""
    facilities_df = checkpoint(p2_gap_analysis(spark, data_dir))
    filtered_df = slicers.filter_facilities(
        facilities_df,
        visuals.build_top_n_selection(facilities_df, provinces=3, sectors=5),
    )
    return filtered_df.select(
        *_FACILITY, "latest_year_co2e_tonnes", "has_p2_plan", "emitter_tier"
    )


def province_map_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province map data: each province's plan rate and its share of the sum of all rates."""
    return visuals.build_province_map(Ledger.open(spark, data_dir).enriched)


def sector_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector chart data: sectors ranked by total emissions, with their plan rates."""
    return visuals.sector_ranking(Ledger.open(spark, data_dir).enriched)


def gas_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line chart data: one yearly CO2e series per gas."""
    return visuals.gas_series(trend_by_gas(spark, data_dir))


def report_province_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the provinces that have a top emitter, used to populate the report parameter."""
    ledger = Ledger.open(spark, data_dir)
    return top_emitters.list_provinces(ledger.facilities.join(ledger.trend, "ghgrp_id"))
