"""Yearly history of each facility. Every window partition holds at most two rows per year."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plumeledger.cleaning.facilities import ATTRIBUTES
from plumeledger.cleaning.reports import extract_report_identities
from plumeledger.config import LOW_BASE_RATIO, TOP_EMITTER_TONNES
from plumeledger.functions.numbers import ratio
from plumeledger.operators.grouping import first_row

VERSIONED_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name != "naics_description")


def build_attribute_history(reports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of facility attributes, one row per version. ``valid_to_year`` is exclusive."""
    yearly_attributes = (
        extract_report_identities(reports)
        .filter("year IS NOT NULL")
        .groupBy("ghgrp_id", "year")
        .agg(first_row(*VERSIONED_ATTRIBUTES).alias("attributes"))
    )
    changes = yearly_attributes.withColumn(
        "previous", F.lag("attributes").over(_facility_year_window())
    ).filter("NOT previous <=> attributes")
    return changes.select(
        "ghgrp_id",
        F.row_number().over(_facility_year_window()).alias("version_number"),
        *[f"attributes.{name}" for name in VERSIONED_ATTRIBUTES],
        F.col("year").alias("valid_from_year"),
        F.lead("year").over(_facility_year_window()).alias("valid_to_year"),
    )


def find_reporting_gaps_and_dips(totals: DataFrame) -> DataFrame:
    """Find runs of missing years (``gap``) and totals below 1% of both the previous and next total (``dip``)."""
    adjacent_totals = totals.select(
        "ghgrp_id",
        "year",
        F.col("total_co2e_tonnes").alias("total"),
        F.lag("year").over(_facility_year_window()).alias("previous_year"),
        F.lag("total_co2e_tonnes").over(_facility_year_window()).alias("previous"),
        F.lead("total_co2e_tonnes").over(_facility_year_window()).alias("next"),
    )
    is_dip = f"previous > 0 AND next > 0 AND total < least(previous, next) * {LOW_BASE_RATIO}"
    return (
        adjacent_totals.selectExpr(
            "ghgrp_id",
            f"""stack(2,
                      year - previous_year > 1, 'gap', previous_year + 1, year - 1, previous, NULL, total,
                      {is_dip}, 'dip', year, year, previous, total, next
                ) AS (found, kind, from_year, to_year, before_co2e_tonnes, dip_co2e_tonnes, after_co2e_tonnes)""",
        )
        .filter("found")
        .drop("found")
    )


def compute_plan_transitions(plans: DataFrame) -> DataFrame:
    """Count plan status transitions per year, relative to each facility's previous row in ``compute_yearly_plans``."""
    had_plan = F.col("had_p2_plan")
    has_plan = F.col("has_p2_plan")
    return (
        plans.withColumn("had_p2_plan", F.lag(has_plan).over(_facility_year_window()))
        .groupBy("year")
        .agg(
            F.count_if(had_plan.isNull()).alias("first_seen"),
            F.count_if(~had_plan & has_plan).alias("adopted"),
            F.count_if(had_plan & ~has_plan).alias("dropped"),
            F.count_if(had_plan & has_plan).alias("kept"),
            F.count_if(~had_plan & ~has_plan).alias("still_without"),
        )
    )


def join_plan_status_as_of(totals: DataFrame, plans: DataFrame) -> DataFrame:
    """Add the latest ``has_p2_plan`` recorded in or before each total's year, or null if there is none.

    This as-of join unions both inputs and forward-fills the flag, which avoids the row explosion of a range join.
    """
    events = plans.withColumn("is_total", F.lit(False)).unionByName(
        totals.withColumn("is_total", F.lit(True)), allowMissingColumns=True
    )
    latest_status = F.last("has_p2_plan", ignorenulls=True).over(
        Window.partitionBy("ghgrp_id").orderBy("year", "is_total")
    )
    return (
        events.withColumn("has_p2_plan", latest_status)
        .filter("is_total")
        .select(*totals.columns, "has_p2_plan")
    )


def headline_by_year(
    totals: DataFrame, plans: DataFrame, threshold: int = TOP_EMITTER_TONNES
) -> DataFrame:
    """Compute the plan gap among each year's top emitters, using their plan status as of that year."""
    return (
        join_plan_status_as_of(
            totals.filter(F.col("total_co2e_tonnes") >= threshold), plans
        )
        .groupBy("year")
        .agg(
            F.count("*").alias("top_emitters"),
            F.count_if(F.isnull("has_p2_plan")).alias("no_record"),
            (F.count("*") - F.count_if("has_p2_plan")).alias("no_plan"),
        )
        .withColumn("no_plan_share", ratio("no_plan", "top_emitters"))
    )


def _facility_year_window() -> WindowSpec:
    return Window.partitionBy("ghgrp_id").orderBy("year")
