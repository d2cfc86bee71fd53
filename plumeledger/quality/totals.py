"""Quality checks on reported quantities: duplicates, declared totals, conversion factors and extract reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.cleaning.reports import facility_year_columns, sum_report_co2e
from plumeledger.config import (
    BIOMASS_CATEGORY,
    FIRST_SOURCE_YEAR,
    GASES,
    TOLERANCE_TONNES,
)
from plumeledger.functions import cells
from plumeledger.functions.numbers import TOTAL_TYPE, total
from plumeledger.operators.lookup import lookup_join
from plumeledger.operators.projection import with_pushdown_barrier
from plumeledger.sources.scratch import materialize

# Maximum relative deviation from the median conversion factor.
_FACTOR_TOLERANCE = 0.05


def find_duplicate_facility_years(typed_reports: DataFrame) -> DataFrame:
    """Return facility-years with multiple reports, and the CO2e that exact duplicates add to their totals."""
    report_counts = (
        typed_reports.dropna(subset=["ghgrp_id", "year"])
        .groupBy(*typed_reports.columns)
        .agg(F.count("*").alias("copies"))
    )
    copies = F.col("copies").cast("decimal(14,0)")
    return (
        report_counts.groupBy("ghgrp_id", "year")
        .agg(
            F.sum("copies").alias("report_count"),
            F.count("*").alias("distinct_reports"),
            total(sum_report_co2e() * copies).alias("total_co2e_tonnes"),
            total(sum_report_co2e() * (copies - 1)).alias("copied_co2e_tonnes"),
        )
        .filter("report_count > 1")
    )


def find_declared_total_mismatches(
    typed_reports: DataFrame, tolerance: int = TOLERANCE_TONNES
) -> DataFrame:
    """Return reports whose declared total differs from the sum of their gases by more than ``tolerance`` tonnes."""
    declared = F.col("declared_co2e_tonnes")
    summed = F.col("summed")
    return (
        with_pushdown_barrier(
            with_pushdown_barrier(
                typed_reports, "declared_co2e_tonnes", F.col("total_co2e")
            ),
            "summed",
            sum_report_co2e(),
        )
        .filter(F.abs(declared - summed) > tolerance)
        .select(
            "ghgrp_id",
            "year",
            declared,
            summed.cast(TOTAL_TYPE).alias("summed_co2e_tonnes"),
            (declared - summed).cast(TOTAL_TYPE).alias("difference_tonnes"),
        )
    )


def find_conversion_factor_outliers(
    reports: DataFrame, tolerance: int = TOLERANCE_TONNES
) -> DataFrame:
    """Return gas facts from raw reports whose CO2e is inconsistent with their tonnes, e.g. from a wrong unit or a typo.

    Conversion factors are revised over time, so ``usual_factor`` is the median implied factor per gas and year,
    to three significant digits. Facts with non-zero tonnes contribute equally to the median, using unrounded
    values, and every fact with non-null tonnes is checked. Facts with a null year form their own group.
    """
    gases_with_tonnes = [gas for gas in GASES if gas.tonnes not in (None, gas.co2e)]
    stack_args = ", ".join(
        f"'{gas.name}', {gas.tonnes}, {gas.co2e}" for gas in gases_with_tonnes
    )
    facts = materialize(
        reports.select(
            *facility_year_columns(),
            F.expr(
                f"stack({len(gases_with_tonnes)}, {stack_args}) AS (gas_type, tonnes, co2e)"
            ),
        )
        .select(
            "ghgrp_id",
            F.struct("year", "gas_type").alias("peers"),
            cells.quantity("tonnes").alias("quantity_tonnes"),
            cells.emitted_quantity("co2e").alias("quantity_co2e_tonnes"),
            *[
                cells.unrounded_quantity(name).alias(name)
                for name in ("tonnes", "co2e")
            ],
        )
        .dropna()
    )
    factor_counts = (
        facts.filter("tonnes <> 0")
        .withColumn("ratio", F.try_divide("co2e", "tonnes"))
        .withColumn(
            "step", F.expr("power(10, greatest(floor(log10(abs(ratio))) - 2, 0))")
        )
        .groupBy("peers", F.expr("floor(ratio / step + 0.5) * step AS factor"))
        .count()
    )
    peer_window = Window.partitionBy("peers")
    median_factors = materialize(
        factor_counts.withColumn(
            "upper_half",
            2 * F.sum("count").over(peer_window.orderBy("factor"))
            > F.sum("count").over(peer_window),
        )
        .filter("upper_half")
        .groupBy("peers")
        .agg(F.min("factor").alias("usual_factor"))
    )
    # Tonnes may be reported to only two decimal places, and the factor amplifies that rounding error.
    factor_sql = "coalesce(usual_factor, 0)"
    max_error_sql = f"{tolerance} + abs({factor_sql}) * (0.005D + {_FACTOR_TOLERANCE}D * abs(tonnes))"
    return (
        lookup_join(facts, median_factors, "peers")
        .filter(f"abs(co2e - tonnes * {factor_sql}) > {max_error_sql}")
        .select(
            "ghgrp_id",
            "peers.*",
            "quantity_tonnes",
            "quantity_co2e_tonnes",
            "usual_factor",
        )
    )


def source_gas_reconciliation(
    totals: DataFrame,
    source_rows: DataFrame,
    facilities: DataFrame,
    first_year: int = FIRST_SOURCE_YEAR,
    tolerance: int = TOLERANCE_TONNES,
) -> DataFrame:
    """Compare CO2e by gas with CO2e by source per facility-year. Biomass is excluded because gas totals omit it."""
    fossil_co2e = F.when(
        F.col("source_category") != BIOMASS_CATEGORY, F.col("quantity_co2e_tonnes")
    )
    in_year_range = F.col("year") >= first_year
    source_totals = (
        source_rows.filter(in_year_range)
        .groupBy("ghgrp_id", "year")
        .agg(F.sum(fossil_co2e).alias("source"))
        .join(facilities, "ghgrp_id", "left_semi")
    )
    gas_co2e = F.col("total_co2e_tonnes")
    source_co2e = F.col("source")
    outcome = (
        F.when(gas_co2e.isNull(), "no_gas")
        .when(source_co2e.isNull(), "no_source")
        .when(F.abs(source_co2e - gas_co2e) <= tolerance, "agree")
        .otherwise("differ")
    )
    return (
        totals.filter(in_year_range)
        .join(source_totals, ["ghgrp_id", "year"], "full")
        .select(
            "ghgrp_id",
            "year",
            gas_co2e.alias("gas_co2e_tonnes"),
            source_co2e.cast(TOTAL_TYPE).alias("source_co2e_tonnes"),
            (source_co2e - gas_co2e).cast(TOTAL_TYPE).alias("difference_tonnes"),
            outcome.alias("outcome"),
        )
    )
