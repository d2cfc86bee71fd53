"""Datasets for the dashboard's map, charts and drill-down table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.config import GASES
from plumeledger.functions.numbers import ratio, total
from plumeledger.operators.ordering import number_rows, rank_descending
from plumeledger.reporting.slicers import Selection
from plumeledger.reporting.views import province_summary, sector_summary
from plumeledger.sources.scratch import checkpoint

_DRILLDOWN_COLUMNS = ("facility_name", "province", "naics_description", "has_p2_plan")


def build_province_map(enriched: DataFrame) -> DataFrame:
    """Return each province's plan rate and its share of the sum of all rates, not weighted by province size."""
    provinces = checkpoint(province_summary(enriched).drop("facility_count"))
    rate_sum = provinces.select(F.sum("pct_with_p2_plan")).scalar()
    return provinces.withColumn("share_of_rates", ratio("pct_with_p2_plan", rate_sum))


def sector_ranking(enriched: DataFrame) -> DataFrame:
    """Rank all sectors by total CO2e in descending order, with their plan rates."""
    sectors = sector_summary(enriched).select(
        "naics_description", "total_co2e_tonnes", "pct_with_p2_plan"
    )
    return number_rows(
        sectors, _order_by_total_desc("naics_description"), "sector_rank"
    ).select(
        "naics_description", "sector_rank", "total_co2e_tonnes", "pct_with_p2_plan"
    )


def gas_series(trend_by_gas: DataFrame) -> DataFrame:
    """Pivot total CO2e to one column per gas and one row per year, ordered by year."""
    gas_columns = [
        F.expr(f"max(total_co2e_tonnes) FILTER (WHERE gas_type = '{gas.name}')")
        for gas in GASES
    ]
    return (
        trend_by_gas.groupBy("year")
        .agg(*gas_columns)
        .toDF("year", *[gas.name.lower() for gas in GASES])
        .orderBy("year")
    )


def build_drilldown(enriched: DataFrame) -> DataFrame:
    """Build the drill-down table, ranked by trend. Facilities with the same grouping values have their trends summed."""
    aggregated = enriched.groupBy(*_DRILLDOWN_COLUMNS).agg(
        total("latest_year_co2e_tonnes").alias("total_co2e_tonnes"),
        total("three_year_emissions_trend_pct").alias("trend_pct_sum"),
    )
    return rank_descending(
        aggregated, "trend_pct_sum", _DRILLDOWN_COLUMNS, "trend_rank"
    )


def build_top_n_selection(
    enriched: DataFrame, provinces: int, sectors: int
) -> Selection:
    """Build a slicer selection of the top ``provinces`` provinces and top ``sectors`` sectors by total CO2e."""

    def get_top_values(summary: DataFrame, column: str, limit: int) -> list[str | None]:
        return [
            row[column]
            for row in summary.orderBy(*_order_by_total_desc(column))
            .select(column)
            .take(limit)
        ]

    return {
        "province": get_top_values(province_summary(enriched), "province", provinces),
        "naics_description": get_top_values(
            sector_summary(enriched), "naics_description", sectors
        ),
    }


def _order_by_total_desc(tiebreaker: str) -> list[Column]:
    return [F.desc_nulls_last("total_co2e_tonnes"), F.asc_nulls_last(tiebreaker)]
