"""Change detection between two snapshots of a table with one row per facility."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns included in the change report, mapped to their output aliases.
_REPORTED_COLUMNS = {
    "latest_year_co2e_tonnes": "co2e_tonnes",
    "three_year_emissions_trend_pct": "trend_pct",
    "has_p2_plan": "has_p2_plan",
}


def diff_facilities(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return facilities whose ``columns`` differ, with ``old`` and ``new`` structs (null for a missing side)."""
    return (
        old_df.select("ghgrp_id", F.struct(*columns).alias("old"))
        .join(
            new_df.select("ghgrp_id", F.struct(*columns).alias("new")),
            "ghgrp_id",
            "full",
        )
        .filter("NOT old <=> new")
    )


def select_reportable_changes(diff_df: DataFrame) -> DataFrame:
    """Filter the enriched table's :func:`diff_facilities` output to reportable changes.

    These are added or removed facilities, and changes to the latest total, trend or plan status.
    """
    change_condition = " OR ".join(
        f"NOT old.{name} <=> new.{name}" for name in _REPORTED_COLUMNS
    )
    return diff_df.filter(
        f"old IS NULL OR new IS NULL OR {change_condition}"
    ).selectExpr(
        "ghgrp_id",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *[
            f"{side}.{name} AS {side}_{alias}"
            for side in ("old", "new")
            for name, alias in _REPORTED_COLUMNS.items()
        ],
    )
