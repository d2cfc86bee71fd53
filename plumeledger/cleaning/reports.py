"""Typed views of the wide gas extract, one row per report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.config import GASES
from plumeledger.functions import cells

CO2E_COLUMNS = tuple(gas.co2e for gas in GASES)
MASS_COLUMNS = tuple(gas.tonnes for gas in GASES if gas.tonnes not in (None, gas.co2e))


def is_quantity_column(column: str) -> bool:
    """Return whether a raw column holds a quantity in tonnes."""
    return column.endswith(("_tonnes", "_co2e"))


def facility_year_columns() -> list[Column]:
    """Return the typed ``ghgrp_id`` and ``year`` columns of a raw report."""
    return [*cells.text_columns("ghgrp_id"), cells.year("report_year").alias("year")]


def parse_reports(reports: DataFrame) -> DataFrame:
    """Parse raw reports into typed columns. No rows are dropped."""
    quantities = [
        cells.quantity(name).alias(name)
        for name in reports.columns
        if is_quantity_column(name)
    ]
    return reports.select(*_identity_columns(), *quantities)


def extract_report_identities(reports: DataFrame) -> DataFrame:
    """Select each report's facility id, year and attributes. Reports without a facility id are dropped."""
    return reports.select(*_identity_columns()).filter("ghgrp_id IS NOT NULL")


def extract_report_emissions(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each report's emissions, plus ``extra_columns``. Reports without a facility id are dropped.

    A gas's CO2e is null unless the gas was actually emitted, so each non-null CO2e corresponds to a fact row.
    """
    return reports.select(
        *facility_year_columns(),
        *extra_columns,
        *[cells.emitted_quantity(name).alias(name) for name in CO2E_COLUMNS],
        *[cells.quantity(name).alias(name) for name in MASS_COLUMNS],
    ).filter("ghgrp_id IS NOT NULL")


def sum_report_co2e() -> Column:
    """Sum a parsed report's CO2e across all gases, treating nulls as zero."""
    return F.expr(" + ".join(f"coalesce({name}, 0)" for name in CO2E_COLUMNS))


def count_reported_gases() -> Column:
    """Count the gases with a non-null CO2e in a parsed report."""
    return F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in CO2E_COLUMNS))


def _identity_columns() -> list[Column]:
    return [
        *facility_year_columns(),
        *cells.text_columns("facility_name", "province"),
        cells.registry_id("npri_id").alias("npri_id"),
        *cells.text_columns("naics_code", "naics_description"),
    ]
