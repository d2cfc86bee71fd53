"""The facility dimension. The natural key is ``ghgrp_id``, so a name change never creates a new facility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.reports import extract_report_identities
from plumeledger.operators.grouping import first_row
from plumeledger.operators.ordering import number_rows

# Listed in tie-break order for reports from the same year.
ATTRIBUTES = ("facility_name", "npri_id", "province", "naics_code", "naics_description")


def get_current_facilities(reports: DataFrame) -> DataFrame:
    """Return one row per facility in the raw reports, with the attributes and ``last_year`` of its latest report.

    Attributes rarely change, so a hash aggregation deduplicates them first and only the few remaining rows are sorted.
    """
    versions = (
        extract_report_identities(reports)
        .groupBy("ghgrp_id", *ATTRIBUTES)
        .agg(F.max("year").alias("year"))
    )
    return get_latest_attributes(versions)


def get_latest_attributes(identities: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each facility's latest ``extract_report_identities`` row, plus ``aggregates``. Supports streaming."""
    return (
        identities.withColumn("age", -F.col("year"))
        .groupBy("ghgrp_id")
        .agg(
            first_row("age", *ATTRIBUTES).alias("newest"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .selectExpr(
            "ghgrp_id",
            *[f"newest.{name}" for name in ATTRIBUTES],
            "-newest.age AS last_year",
            *aggregates,
        )
    )


def assign_surrogate_keys(facilities: DataFrame, first: int = 1) -> DataFrame:
    """Assign consecutive surrogate keys starting at ``first``, with the most recently reporting facilities first."""
    numbered = number_rows(
        facilities, [F.desc_nulls_last("last_year"), "ghgrp_id"], "facility_id", first
    )
    return numbered.select("facility_id", *facilities.columns)
