"""Derive each facility's plan and activity flags from its latest linked registry record.

Records are ranked by year descending, nulls last; ties prefer a record with a plan, then one with an
activity. The ``standing`` column bit-packs these fields into one order-preserving integer, so the latest
record is selected by a ``max`` hash aggregate with no sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.registry import (
    FLAGS,
    link_to_facilities,
    link_and_aggregate_sites,
    parse_records,
)

# Sorts below any 16-bit year.
_NULL_YEAR_SENTINEL = -(2**15) - 1


def pack_status(*conditions: str) -> Column:
    """Pack a record's year, followed by one bit per SQL condition, into a single integer."""
    packed = f"coalesce(year, {_NULL_YEAR_SENTINEL})"
    for condition in conditions:
        packed = f"({packed}) * 2 + int({condition})"
    return F.expr(packed)


def unpack_status() -> list[Column]:
    """Unpack ``p2_year``, ``has_p2_plan`` and ``has_p2_activity`` from a ``standing`` packed with both flags."""
    return [
        F.expr(f"nullif(shiftright(standing, 2), {_NULL_YEAR_SENTINEL}) AS p2_year"),
        F.expr("(standing & 2) <> 0 AS has_p2_plan"),
        F.expr("(standing & 1) <> 0 AS has_p2_activity"),
    ]


def compute_document_flags(documents: DataFrame) -> DataFrame:
    """Return the latest flags for each ``facility_id`` referenced by the stored documents."""
    return (
        documents.filter("facility_id IS NOT NULL")
        .groupBy("facility_id")
        .agg(F.max(pack_status(*FLAGS)).alias("standing"))
        .select("facility_id", *unpack_status())
    )


def compute_facility_flags(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return the latest flags per facility from raw records. Duplicates do not affect the result and are not removed."""
    return aggregate_max_by_facility(
        records, facilities, standing=pack_status(*FLAGS)
    ).select("ghgrp_id", *unpack_status())


def compute_facility_flags_with_counts(
    records: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return :func:`compute_facility_flags` plus ``record_count``, the number of distinct records per facility."""
    return (
        link_and_aggregate_sites(
            records, facilities, standing=F.max(pack_status(*FLAGS))
        )
        .filter("ghgrp_id IS NOT NULL")
        .groupBy("ghgrp_id")
        .agg(
            F.max("standing").alias("standing"),
            F.sum("record_count").alias("record_count"),
        )
        .select("ghgrp_id", *unpack_status(), "record_count")
    )


def aggregate_max_by_facility(
    records: DataFrame, facilities: DataFrame, **expressions: Column
) -> DataFrame:
    """Parse raw records and return the maximum of each of ``expressions`` per linked facility.

    Linking depends only on a record's ID and name, so all years and duplicates of a site are
    pre-aggregated to one row before any join.
    """
    typed_records = parse_records(records)
    sites = typed_records.groupBy("npri_id", "facility_name").agg(
        *[F.max(expr).alias(name) for name, expr in expressions.items()]
    )
    return (
        link_to_facilities(sites, facilities, sample_from=typed_records)
        .filter("ghgrp_id IS NOT NULL")
        .groupBy("ghgrp_id")
        .agg(*[F.max(name).alias(name) for name in expressions])
    )


def compute_yearly_plans(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return whether any linked raw record has a plan, for each facility-year with records."""
    return compute_yearly_statuses(records, facilities).select(
        "ghgrp_id", "year", unpack_status()[1]
    )


def compute_yearly_statuses(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return the maximum ``standing``, packed with both flags, for each facility-year with linked raw records.

    Each site is pre-aggregated to one row before the joins, holding at most four values per year.
    """
    typed_records = parse_records(records).filter("year IS NOT NULL")
    sites = typed_records.groupBy("npri_id", "facility_name").agg(
        F.collect_set(pack_status(*FLAGS)).alias("standings")
    )
    return (
        link_to_facilities(sites, facilities, sample_from=typed_records)
        .filter("ghgrp_id IS NOT NULL")
        .select("ghgrp_id", F.explode("standings").alias("standing"))
        .groupBy("ghgrp_id", F.shiftright("standing", len(FLAGS)).alias("year"))
        .agg(F.max("standing").alias("standing"))
    )
