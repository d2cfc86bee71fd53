"""A dense facility-year panel, for analyses that need a time series without gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeledger.reconcile.flags import unpack_status

_ATTRIBUTES = ("facility_name", "province", "naics_code")


def build_facility_year_panel(
    totals: DataFrame, versions: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Build one row per facility and year, from its first yearly total to its last, with values as of that year.

    ``filled_co2e_tonnes`` is the reported total or, if missing, a linear interpolation between the nearest totals
    on either side. Attributes and flags are forward-filled from ``versions`` and ``statuses``; flags are null
    before a facility's first registry record.

    The three inputs are unioned with a year spine, so a single sort serves all the as-of lookups.
    """
    year_spine = F.explode(F.sequence(F.min("year"), F.max("year"))).alias("year")
    events = (
        totals.groupBy("ghgrp_id").agg(year_spine).withColumn("in_panel", F.lit(True))
    )
    for history in (
        totals.dropna().selectExpr(
            "ghgrp_id", "year", "(year, total_co2e_tonnes AS tonnes) AS known"
        ),
        versions.select(
            "ghgrp_id",
            F.col("valid_from_year").alias("year"),
            F.struct(*_ATTRIBUTES).alias("version"),
        ),
        statuses,
    ):
        events = events.unionByName(history, allowMissingColumns=True)

    def last_non_null(name: str, year_order: Column) -> Column:
        window = (
            Window.partitionBy("ghgrp_id")
            .orderBy(year_order, "in_panel")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.last(name, ignorenulls=True).over(window)

    filled_events = events.select(
        *("ghgrp_id", "year", "in_panel"),
        *[
            last_non_null(name, F.asc("year")).alias(name)
            for name in ("known", "version", "standing")
        ],
        last_non_null("known", F.desc("year")).alias("next"),
    )
    return filled_events.filter("in_panel").select(
        *("ghgrp_id", "year", "version.*"),
        F.expr("IF(known.year = year, known.tonnes, NULL) AS reported_co2e_tonnes"),
        F.expr(
            """double(known.tonnes) + double(next.tonnes - known.tonnes) * (year - known.year)
               / greatest(next.year - known.year, 1) AS filled_co2e_tonnes"""
        ),
        *unpack_status(),
    )
