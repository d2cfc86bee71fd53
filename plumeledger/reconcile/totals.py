"""Aggregate CO2e by facility and year. All reports for a year are summed, including exact duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.reports import (
    count_reported_gases,
    sum_report_co2e,
    extract_report_emissions,
)
from plumeledger.config import GASES
from plumeledger.functions.numbers import QUANTITY_TYPE


def yearly_totals(reports: DataFrame) -> DataFrame:
    """Compute ``total_co2e_tonnes`` and ``fact_count`` from raw reports for each facility-year with a gas fact.

    Gas columns are summed row-wise, which avoids unpivoting the reports into facts.
    """
    return (
        _get_emissions_with_year(reports)
        .groupBy("ghgrp_id", "year")
        .agg(
            F.sum(sum_report_co2e()).try_cast(QUANTITY_TYPE).alias("total_co2e_tonnes"),
            F.sum(count_reported_gases()).alias("fact_count"),
        )
        .filter(F.col("fact_count") > 0)
    )


def compute_totals_from_facts(facts: DataFrame, key: str) -> DataFrame:
    """Compute the same totals as :func:`yearly_totals` from stored gas facts keyed by ``key``."""
    return (
        facts.filter("year IS NOT NULL")
        .groupBy(key, "year")
        .agg(
            F.sum("quantity_co2e_tonnes")
            .try_cast(QUANTITY_TYPE)
            .alias("total_co2e_tonnes"),
            F.count("*").alias("fact_count"),
        )
    )


def pivot_yearly_gas_totals(reports: DataFrame) -> DataFrame:
    """Return CO2e per facility-year with one column named after each gas, null where the gas has no fact."""
    gas_sums = [F.sum(gas.co2e).alias(gas.name) for gas in GASES]
    return _get_emissions_with_year(reports).groupBy("ghgrp_id", "year").agg(*gas_sums)


def compute_yearly_gas_totals(reports: DataFrame) -> DataFrame:
    """``quantity_co2e_tonnes`` for each facility, year and ``gas_type`` with a fact, from raw reports.

    The gases travel through the shuffle side by side. Unlike ``unpivot``, ``stack`` then keeps the
    partitioning, so counting distinct facilities needs no further shuffle.
    """
    stack_args = ", ".join(f"'{gas.name}', {gas.name}" for gas in GASES)
    return (
        pivot_yearly_gas_totals(reports)
        .selectExpr(
            "ghgrp_id",
            "year",
            f"stack({len(GASES)}, {stack_args}) AS (gas_type, quantity_co2e_tonnes)",
        )
        .filter("quantity_co2e_tonnes IS NOT NULL")
    )


def _get_emissions_with_year(reports: DataFrame) -> DataFrame:
    return extract_report_emissions(reports).filter("year IS NOT NULL")
