"""Build the enriched table, which combines each facility's emissions with its pollution prevention flags."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_facilities(
    facilities: DataFrame, trend: DataFrame, flags: DataFrame, key: str = "ghgrp_id"
) -> DataFrame:
    """Left-join each facility to its latest total, trend and flags.

    All three inputs are grouped by ``key``, so the joins reuse their partitioning.
    """
    return with_flags(facilities.join(trend, key, "left"), flags, key)


def with_flags(
    facilities: DataFrame, flags: DataFrame, key: str = "ghgrp_id"
) -> DataFrame:
    """Add the plan and activity flags as 1 or 0.

    Both default to 0 for a facility with no registry record; ``has_p2_record`` distinguishes it from one
    that reported having no plan.
    """
    return facilities.join(
        flags.select(key, "has_p2_plan", "has_p2_activity"), key, "left"
    ).withColumns(
        {
            "has_p2_record": F.isnotnull("has_p2_plan"),
            "has_p2_plan": F.expr("coalesce(int(has_p2_plan), 0)"),
            "has_p2_activity": F.expr("coalesce(int(has_p2_activity), 0)"),
        }
    )


def with_load_timestamp(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add a constant ``load_timestamp`` column, defaulting to the current time."""
    return df.withColumn("load_timestamp", F.lit(loaded_at or datetime.now(UTC)))
