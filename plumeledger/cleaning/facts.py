"""The two fact tables: emissions by gas and emissions by source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.reports import (
    CO2E_COLUMNS,
    MASS_COLUMNS,
    facility_year_columns,
    extract_report_emissions,
)
from plumeledger.config import GASES, SOURCE_LABELS
from plumeledger.functions import cells
from plumeledger.functions.labels import decode
from plumeledger.functions.numbers import total
from plumeledger.operators.lookup import lookup_join


def unpivot_gases(emissions: DataFrame) -> DataFrame:
    """Unpivot ``extract_report_emissions`` output to one row per report and emitted gas, preserving other columns."""
    passthrough_columns = [
        name for name in emissions.columns if name not in (*CO2E_COLUMNS, *MASS_COLUMNS)
    ]
    stack_args = ", ".join(
        f"'{gas.name}', {gas.tonnes or 'NULL'}, {gas.co2e}" for gas in GASES
    )
    return emissions.selectExpr(
        *passthrough_columns,
        f"stack({len(GASES)}, {stack_args}) AS (gas_type, quantity_tonnes, quantity_co2e_tonnes)",
    ).filter("quantity_co2e_tonnes IS NOT NULL")


def gas_facts(reports: DataFrame, facility_dim: DataFrame) -> DataFrame:
    """Build the gas facts keyed by ``facility_id``. The join runs before the unpivot, on one row per report."""
    emissions = extract_report_emissions(reports)
    keyed_emissions = lookup_join(
        emissions, facility_dim.select("ghgrp_id", "facility_id"), "ghgrp_id"
    )
    return unpivot_gases(keyed_emissions.select("facility_id", *emissions.columns))


def parse_source_reports(
    source_reports: DataFrame, labels: Mapping[str, str] = SOURCE_LABELS
) -> DataFrame:
    """Parse every row of the source extract into typed columns and decode its category."""
    return source_reports.select(
        *facility_year_columns(),
        decode(cells.text("source_code"), labels).alias("source_category"),
        cells.quantity("source_co2e").alias("quantity_co2e_tonnes"),
    )


def get_categorised_sources(source_reports: DataFrame) -> DataFrame:
    """Return the parsed source rows, excluding placeholder rows, which have no category."""
    return parse_source_reports(
        source_reports.filter(cells.text("source_code").isNotNull())
    )


def build_source_facts(source_reports: DataFrame, facility_dim: DataFrame) -> DataFrame:
    """Build the categorised source facts of known facilities, keyed by ``facility_id``. Joins on id, never on name."""
    sources = get_categorised_sources(source_reports)
    keyed_sources = lookup_join(
        sources, facility_dim.select("ghgrp_id", "facility_id"), "ghgrp_id", "inner"
    )
    return keyed_sources.select("facility_id", *sources.columns)


def classify_source_rows(source_reports: DataFrame, facilities: DataFrame) -> DataFrame:
    """Aggregate source rows by id and cleaning outcome: ``output``, ``orphans`` or ``blank_category``."""
    totals_by_id = (
        parse_source_reports(source_reports)
        .groupBy("ghgrp_id", F.isnull("source_category").alias("blank"))
        .agg(
            F.count("*").alias("row_count"),
            total("quantity_co2e_tonnes").alias("co2e_tonnes"),
        )
    )
    outcome = (
        F.when(F.isnull("known"), "orphans")
        .when(F.col("blank"), "blank_category")
        .otherwise("output")
    )
    return (
        totals_by_id.join(
            facilities.select("ghgrp_id", F.lit(True).alias("known")),
            "ghgrp_id",
            "left",
        )
        .groupBy("ghgrp_id", outcome.alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            total("co2e_tonnes").alias("co2e_tonnes"),
        )
    )
