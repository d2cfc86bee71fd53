"""Queries that run data-quality checks and return their findings."""

from pyspark.sql import DataFrame, SparkSession

from plumeledger.cleaning.facts import (
    get_categorised_sources,
    classify_source_rows,
    unpivot_gases,
)
from plumeledger.cleaning.reports import extract_report_emissions, parse_reports
from plumeledger.config import DATASET_TABLES
from plumeledger.ledger import Ledger
from plumeledger.quality import (
    constraints,
    deliveries,
    links,
    profile,
    sensitivity,
    totals,
)
from plumeledger.sources import pages
from plumeledger.sources.extracts import read_table


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities whose rows would violate a warehouse constraint, before loading them."""
    ledger = Ledger.open(spark, data_dir)
    gas_facts_df = unpivot_gases(extract_report_emissions(ledger.gas_reports))
    source_rows_df = get_categorised_sources(ledger.source_reports)
    return constraints.find_constraint_violations(
        ledger.dimension, gas_facts_df, source_rows_df, ledger.trend
    )


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets from which to resume incomplete downloads."""
    return pages.find_missing_pages(
        pages.summarize_page_offsets(
            pages.parse_pages(read_table(spark, data_dir, "p2_pages"))
        )
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were delivered more than once and are therefore double-counted."""
    return deliveries.duplicate_deliveries(read_table(spark, data_dir, "landed_files"))


def reworded_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the headers that rejected files use in place of missing required headers."""
    return deliveries.find_renamed_headers(read_table(spark, data_dir, "landed_files"))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three raw extracts."""
    return profile.profile_columns(
        {name: read_table(spark, data_dir, name) for name in DATASET_TABLES.values()}
    )


def dropped_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the source rows dropped during cleaning, and their CO2e, by facility id and reason."""
    ledger = Ledger.open(spark, data_dir)
    return classify_source_rows(ledger.source_reports, ledger.facilities).filter(
        "outcome <> 'output'"
    )


def link_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registry records that are matched by id, matched by name or unmatched."""
    ledger = Ledger.open(spark, data_dir)
    return links.link_statistics(ledger.p2_records, ledger.facilities)


def ambiguous_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry ids and names shared by multiple facilities, where a tie-break determines the link."""
    ledger = Ledger.open(spark, data_dir)
    return links.find_ambiguous_keys(ledger.p2_records, ledger.facilities)


def crosswalk_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that conflict with the facility id declared in the registry record."""
    ledger = Ledger.open(spark, data_dir)
    return links.find_crosswalk_disagreements(ledger.p2_records, ledger.facilities)


def identity_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the name variants consolidated by facility id and the facilities that keying by name would split."""
    return sensitivity.identity_fragmentation(
        read_table(spark, data_dir, "gas_reports")
    )


def headline_keyed_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the headline counts when facilities are keyed by name instead of by id."""
    return sensitivity.headline_by_identity(Ledger.open(spark, data_dir))


def headline_flag_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the headline counts under different interpretations of blank and conflicting plan flags."""
    return sensitivity.headline_by_flag_interpretation(Ledger.open(spark, data_dir))


def repeated_facility_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility-years reported more than once, with the excess CO2e from exact duplicates."""
    return totals.find_duplicate_facility_years(
        parse_reports(read_table(spark, data_dir, "gas_reports"))
    )


def declared_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose declared total does not match the sum of their gases."""
    return totals.find_declared_total_mismatches(
        parse_reports(read_table(spark, data_dir, "gas_reports"))
    )


def conversion_factor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gas facts whose CO2e-to-tonnes ratio deviates from the typical conversion factor for that gas and year."""
    return totals.find_conversion_factor_outliers(
        read_table(spark, data_dir, "gas_reports")
    )


def source_gas_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile emissions by source with emissions by gas for every facility-year that both extracts should cover."""
    ledger = Ledger.open(spark, data_dir)
    source_rows_df = get_categorised_sources(ledger.source_reports)
    return totals.source_gas_reconciliation(
        ledger.totals, source_rows_df, ledger.facilities
    )
