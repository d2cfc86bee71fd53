"""Approximate aggregates from mergeable, bounded-size sketches, for groups too large to sort or deduplicate."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.functions.numbers import QUANTITY_TYPE
from plumeledger.sources.stored import TableSpec

# 2**14 registers: about 16 KB and a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# Gives a rank error of about 0.15%.
KLL_SIZE = 2000
SIZE_QUANTILES = {
    "p50_co2e_tonnes": 0.5,
    "p90_co2e_tonnes": 0.9,
    "p99_co2e_tonnes": 0.99,
}

FACILITY_SKETCHES = TableSpec(
    "summaries/reporting_facilities",
    "year int, gas_type string, fact_count bigint, facilities binary",
    "approx_reporting_facilities",
)


def build_facility_sketches(gas_facts: DataFrame) -> DataFrame:
    """Compute the fact count and a HyperLogLog sketch of facility ids for each year and gas."""
    return (
        gas_facts.filter("year IS NOT NULL")
        .groupBy("year", "gas_type")
        .agg(
            F.count("*").alias("fact_count"),
            F.hll_sketch_agg("ghgrp_id", HLL_LOG_REGISTERS).alias("facilities"),
        )
    )


def estimate_distinct_facilities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct facilities over a cube of year and gas. Filter the sketches first for any other rollup."""
    return sketches.cube("year", "gas_type").agg(
        F.sum("fact_count").alias("fact_count"),
        F.hll_sketch_estimate(F.hll_union_agg("facilities")).alias("facility_estimate"),
    )


def estimate_size_quantiles(
    totals: DataFrame,
    facilities: DataFrame,
    quantiles: Mapping[str, float] = SIZE_QUANTILES,
) -> DataFrame:
    """Estimate quantiles of the yearly totals for each sector and year.

    The KLL sketch stores integer hundredths of a tonne, so every estimate exactly equals one of the input totals.
    """
    scaled_total = (F.col("total_co2e_tonnes") * 100).cast("bigint")
    return (
        totals.filter("total_co2e_tonnes IS NOT NULL")
        .join(facilities, "ghgrp_id")
        .groupBy("year", "naics_description")
        .agg(
            F.count("*").alias("facility_count"),
            F.kll_sketch_agg_bigint(scaled_total, KLL_SIZE).alias("sketch"),
        )
        .withColumns(
            {
                name: (
                    F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast(
                        "decimal(20,0)"
                    )
                    / 100
                ).cast(QUANTITY_TYPE)
                for name, p in quantiles.items()
            }
        )
        .drop("sketch")
    )
