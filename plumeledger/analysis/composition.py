"""Breakdowns of emissions and their year-over-year changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.config import GASES
from plumeledger.functions.numbers import TOTAL_TYPE, ratio, total, total_or_zero

# Precision is low enough that subtracting two values preserves both decimal places.
_SUM_INPUT_TYPE = "decimal(36,2)"


def compute_gas_yoy_change(yearly_gas_totals: DataFrame) -> DataFrame:
    """Compute each gas's year-over-year change, split into continuing, entering and leaving facilities.

    Takes the output of ``pivot_yearly_gas_totals``. Only continuing facilities are matched across
    consecutive years; the entering and leaving amounts are the remainder of each year's total.
    """
    facility_window = Window.partitionBy("ghgrp_id").orderBy("year")
    previous_values = F.lag(F.struct(*[gas.name for gas in GASES])).over(
        facility_window
    )
    stack_args = ", ".join(
        f"'{gas.name}', {gas.name}, before.{gas.name}" for gas in GASES
    )
    sum_exprs = {
        "total": "tonnes",
        "continuing_now": "IF(last_year IS NULL, 0, tonnes)",
        "continuing_then": "last_year",
    }
    totals_by_gas = (
        yearly_gas_totals.withColumn(
            "before",
            F.when(
                F.lag("year").over(facility_window) == F.col("year") - 1,
                previous_values,
            ),
        )
        .selectExpr(
            "year",
            f"stack({len(GASES)}, {stack_args}) AS (gas_type, tonnes, last_year)",
        )
        .filter("tonnes IS NOT NULL")
        .groupBy("year", "gas_type")
        .agg(
            *[
                total_or_zero(F.expr(expr)).cast(_SUM_INPUT_TYPE).alias(name)
                for name, expr in sum_exprs.items()
            ]
        )
    )
    current = F.col("total")
    previous = F.col("previous")
    change_columns = {
        "continuing_change_tonnes": F.col("continuing_now") - F.col("continuing_then"),
        "entering_tonnes": current - F.col("continuing_now"),
        "leaving_tonnes": previous - F.col("continuing_then"),
    }
    previous_year_window = (
        Window.partitionBy("gas_type").orderBy("year").rangeBetween(-1, -1)
    )
    return totals_by_gas.withColumn(
        "previous", F.max(current).over(previous_year_window)
    ).select(
        "year",
        "gas_type",
        current.cast(TOTAL_TYPE).alias("total_co2e_tonnes"),
        previous.cast(TOTAL_TYPE).alias("previous_co2e_tonnes"),
        (ratio(current - previous, previous) * 100).alias("change_pct"),
        *[
            F.when(previous.isNotNull(), column).cast(TOTAL_TYPE).alias(name)
            for name, column in change_columns.items()
        ],
    )


def source_mix_by_sector(source_rows: DataFrame, facilities: DataFrame) -> DataFrame:
    """Compute each source category's CO2e, facility count and share of the sector total, by year and sector."""
    facility_totals = (
        source_rows.filter("year IS NOT NULL")
        .groupBy("ghgrp_id", "year", "source_category")
        .agg(F.sum("quantity_co2e_tonnes").alias("tonnes"))
    )
    sector_total = F.sum("total_co2e_tonnes").over(
        Window.partitionBy("year", "naics_description")
    )
    return (
        facility_totals.join(facilities, "ghgrp_id")
        .groupBy("year", "naics_description", "source_category")
        .agg(
            total("tonnes").alias("total_co2e_tonnes"),
            F.count("*").alias("facility_count"),
        )
        .withColumn("sector_share", ratio("total_co2e_tonnes", sector_total))
    )
