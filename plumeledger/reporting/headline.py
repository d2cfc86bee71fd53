"""Headline metrics: top emitters with no documented prevention plan, overall and by sector and province."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.config import TOP_EMITTER_TONNES
from plumeledger.functions.numbers import percent, ratio, total_or_zero


def is_top_emitter(threshold: int = TOP_EMITTER_TONNES) -> Column:
    """Return whether a facility emitted at least ``threshold`` tonnes in its latest reported year, however old."""
    return F.col("latest_year_co2e_tonnes") >= threshold


def lacks_plan() -> Column:
    """Return whether a facility has no documented plan: it either reported none or has no registry record."""
    return F.col("has_p2_plan") == 0


def lacks_record() -> Column:
    """Return whether a facility has no registry record. This is a data gap, not confirmation that it has no plan."""
    return ~F.col("has_p2_record")


def gap_measures() -> list[Column]:
    """Return top-emitter aggregates: total count, counts without a record or a plan, and CO2e without a plan."""
    return [
        F.count("*").alias("top_emitters"),
        F.count_if(lacks_record()).alias("no_record"),
        F.count_if(lacks_plan()).alias("no_plan"),
        total_or_zero(F.when(lacks_plan(), F.col("latest_year_co2e_tonnes"))).alias(
            "no_plan_co2e_tonnes"
        ),
    ]


def compute_headline(
    enriched: DataFrame, threshold: int = TOP_EMITTER_TONNES
) -> DataFrame:
    """Compute the count and percentage of top emitters without a plan. Empty if there are no top emitters."""
    return _compute_overall_gap(enriched, threshold).select(
        "top_emitters",
        "no_plan",
        _percent("no_plan", "top_emitters").alias("no_plan_pct"),
    )


def compute_adjusted_headline(
    enriched: DataFrame, threshold: int = TOP_EMITTER_TONNES
) -> DataFrame:
    """Compute the headline for top emitters with a registry record, plus the percentage that have no record."""
    return (
        _compute_overall_gap(enriched, threshold)
        .selectExpr(
            "top_emitters",
            "no_record",
            "top_emitters - no_record AS with_record",
            "no_plan - no_record AS no_plan",
        )
        .withColumns(
            {
                "no_plan_pct": _percent("no_plan", "with_record"),
                "no_record_pct": _percent("no_record", "top_emitters"),
            }
        )
    )


def gap_by_sector_and_province(
    enriched: DataFrame, threshold: int = TOP_EMITTER_TONNES
) -> DataFrame:
    """Cube the gap measures by sector and province. ``grain`` distinguishes subtotals from null dimension values."""
    grains = F.lit(["sector_province", "sector", "province", "all"])
    return (
        enriched.filter(is_top_emitter(threshold))
        .cube("naics_description", "province")
        .agg(grains[F.grouping_id().cast("int")].alias("grain"), *gap_measures())
        .select(
            "grain",
            "naics_description",
            "province",
            "top_emitters",
            "no_plan",
            "no_record",
            "no_plan_co2e_tonnes",
        )
        .withColumn("no_plan_share", ratio("no_plan", "top_emitters"))
    )


def _compute_overall_gap(enriched: DataFrame, threshold: int) -> DataFrame:
    return (
        enriched.filter(is_top_emitter(threshold))
        .agg(*gap_measures())
        .filter(F.col("top_emitters") > 0)
    )


def _percent(numerator: str, denominator: str) -> Column:
    return percent(numerator, denominator, digits=1).cast("double")
