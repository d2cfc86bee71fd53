"""The top-emitters-by-province report and the available values for its province parameter."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.functions.labels import format_whole_tonnes, format_yes_no
from plumeledger.operators.ordering import number_rows, number_rows_within_group
from plumeledger.reporting.headline import is_top_emitter


def list_provinces(facilities: DataFrame) -> DataFrame:
    """Return the provinces that have a top emitter, numbered in ascending order with nulls first."""
    provinces = facilities.filter(is_top_emitter()).select("province").distinct()
    return number_rows(provinces, [F.asc_nulls_first("province")], "list_position")


def build_report_lines(
    enriched: DataFrame,
    provinces: str | Collection[str] | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build formatted report lines for the top emitters in one, several or all provinces, largest first within each.

    Rows are returned in report order and include facilities with a plan. Facilities with a null province are
    always excluded, even when all provinces are requested.
    """
    if provinces is None:
        province_filter = F.isnotnull("province")
    else:
        province_filter = F.col("province").isin(
            [provinces] if isinstance(provinces, str) else list(provinces)
        )
    detail_columns = [
        "ghgrp_id",
        "facility_name",
        "naics_description",
        "latest_year_co2e_tonnes",
    ]
    top_emitters = enriched.filter(is_top_emitter() & province_filter).select(
        "province", *detail_columns, "has_p2_plan", "has_p2_activity"
    )
    return number_rows_within_group(
        top_emitters,
        ["province"],
        [F.desc("latest_year_co2e_tonnes"), "ghgrp_id"],
        "line_number",
    ).select(
        "province",
        "line_number",
        *detail_columns,
        format_whole_tonnes("latest_year_co2e_tonnes").alias("co2e_text"),
        format_yes_no("has_p2_plan").alias("plan_text"),
        format_yes_no("has_p2_activity").alias("activity_text"),
        F.lit((run_date or datetime.now(UTC).date()).isoformat()).alias("run_date"),
    )
