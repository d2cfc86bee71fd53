"""The dashboard's four slicers and the measures they filter.

A selection maps slicer columns to their selected values, where ``None`` matches null. A facility
matches if it has one of the selected values in every column of the selection.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.config import TOP_TIER
from plumeledger.functions.labels import format_percent, format_whole_tonnes
from plumeledger.functions.numbers import ratio, total
from plumeledger.operators.grouping import aggregate_by_label
from plumeledger.reporting.headline import lacks_plan

Selection = Mapping[str, Collection[str | int | None]]

# Maps each slicer column to the letter that marks it as filtered in the cube.
SLICERS = {
    "province": "P",
    "naics_description": "S",
    "emitter_tier": "T",
    "has_p2_plan": "L",
}


def matches_selection(selection: Selection, ignoring: Collection[str] = ()) -> Column:
    """Return whether a gap view row matches the selection on all columns except those in ``ignoring``."""
    if unknown_columns := sorted(set(selection) - set(SLICERS)):
        raise ValueError(
            f"{unknown_columns} are not slicers; choose from {list(SLICERS)}."
        )
    predicates = [
        _null_safe_isin(column, values)
        for column, values in selection.items()
        if column not in ignoring
    ]
    return reduce(and_, predicates, F.lit(True))


def filter_facilities(gap_df: DataFrame, selection: Selection) -> DataFrame:
    """Filter the gap view to the rows that match the selection."""
    return gap_df.filter(matches_selection(selection))


def compute_kpis(gap_df: DataFrame, selections: Mapping[str, Selection]) -> DataFrame:
    """Compute the four KPIs for each named selection in a single pass over the gap view."""
    return aggregate_by_label(
        gap_df,
        "selection",
        {name: _kpi_measures(selection) for name, selection in selections.items()},
    )


def format_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Format the output of :func:`compute_kpis` as display text for the overview's three cards."""
    return kpis.select(
        "selection",
        F.format_number("facility_count", 0).alias("facilities_text"),
        format_whole_tonnes("total_co2e_tonnes").alias("co2e_text"),
        format_percent(F.col("top_without_plan_ratio")).alias("top_without_plan_text"),
    )


def kpi_cube(gap_df: DataFrame) -> DataFrame:
    """Compute the KPIs for every single-value slicer combination that matches at least one facility.

    ``selected`` encodes which slicers are filtered, from ``----`` to ``PSTL``. Facilities are pre-aggregated
    at the finest grain, so the cube's 16 grouping sets expand aggregate rows instead of facility rows.
    """
    pre_aggregated = gap_df.groupBy(*SLICERS).agg(
        F.count("*").alias("facilities"),
        F.sum("latest_year_co2e_tonnes").alias("tonnes"),
        F.sum("three_year_emissions_trend_pct").alias("trend_sum"),
        F.count("three_year_emissions_trend_pct").alias("trends"),
        F.count_if(_is_top_tier()).alias("top"),
        F.count_if(_is_top_tier() & lacks_plan()).alias("top_without_plan"),
    )
    grouping_label = F.concat(
        *[
            F.when(F.grouping(column) == 0, letter).otherwise("-")
            for column, letter in SLICERS.items()
        ]
    )
    cube = pre_aggregated.cube(*SLICERS).agg(
        grouping_label.alias("selected"),
        F.sum("facilities").alias("facility_count"),
        total("tonnes").alias("total_co2e_tonnes"),
        ratio(F.sum("trend_sum"), F.sum("trends")).alias("avg_trend_pct"),
        F.sum("top").alias("top"),
        F.sum("top_without_plan").alias("top_without_plan"),
    )
    all_tiers_and_plans_window = Window.partitionBy(
        "selected", "province", "naics_description"
    )
    all_tiers_window = Window.partitionBy(
        "selected", "province", "naics_description", "has_p2_plan"
    )
    no_plan_ratio = _top_without_plan_ratio(
        F.sum("top_without_plan").over(all_tiers_and_plans_window),
        F.sum("top").over(all_tiers_window),
    )
    return cube.withColumn("top_without_plan_ratio", no_plan_ratio).select(
        "selected",
        *SLICERS,
        "facility_count",
        "total_co2e_tonnes",
        "avg_trend_pct",
        "top_without_plan_ratio",
    )


def slicer_values(gap_df: DataFrame, selection: Selection) -> DataFrame:
    """Return each slicer's available values, cross-filtered by the other three slicers, with facility counts."""
    slicer_options = [
        F.struct(
            F.lit(column).alias("slicer"),
            F.col(column).cast("string").alias("slicer_value"),
            matches_selection(selection, ignoring=[column]).alias("offered"),
        )
        for column in SLICERS
    ]
    return (
        gap_df.select(F.inline(F.array(*slicer_options)))
        .filter("offered")
        .groupBy("slicer", "slicer_value")
        .agg(F.count("*").alias("facility_count"))
    )


def _kpi_measures(selection: Selection) -> dict[str, Column]:
    """Build the KPI aggregates for a selection. The ratio's own filters override slicers on the same columns.

    Its numerator and denominator both ignore the tier slicer, but only the numerator ignores the plan
    slicer, so the ratio can exceed 1.
    """
    is_selected = matches_selection(selection)
    trend = F.when(is_selected, F.col("three_year_emissions_trend_pct"))
    is_top = _is_top_tier() & matches_selection(selection, ignoring=["emitter_tier"])
    is_top_without_plan = (
        _is_top_tier()
        & lacks_plan()
        & matches_selection(selection, ignoring=["emitter_tier", "has_p2_plan"])
    )
    return {
        "facility_count": F.count_if(is_selected),
        "total_co2e_tonnes": total(
            F.when(is_selected, F.col("latest_year_co2e_tonnes"))
        ),
        "avg_trend_pct": ratio(F.sum(trend), F.count(trend)),
        "top_without_plan_ratio": _top_without_plan_ratio(
            F.count_if(is_top_without_plan), F.count_if(is_top)
        ),
    }


def _top_without_plan_ratio(without_plan_count: Column, top_count: Column) -> Column:
    """Return the ratio, or null if either count is zero, because the dashboard treats a zero count as blank."""
    return ratio(F.when(without_plan_count > 0, without_plan_count), top_count)


def _is_top_tier() -> Column:
    return F.col("emitter_tier") == TOP_TIER


def _null_safe_isin(column: str, values: Collection[str | int | None]) -> Column:
    in_values = F.col(column).isin([value for value in values if value is not None])
    return F.when(F.isnull(column), None in values).otherwise(in_values)
