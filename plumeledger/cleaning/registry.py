"""Deduplicate pollution-prevention (P2) registry records and link them to facilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.config import P2_HEADERS
from plumeledger.functions import cells
from plumeledger.functions.names import name_key
from plumeledger.operators.lookup import HotKeySample, lookup_join
from plumeledger.operators.projection import with_pushdown_barrier

MATCH_METHODS = ("id", "name", "none")
FLAGS = ("has_p2_plan", "has_p2_activity")
LINK_COLUMNS = ("ghgrp_id", "match_method", "npri_id", "year", "facility_name", *FLAGS)


def select_required_columns(records: DataFrame) -> DataFrame:
    """Select the eight columns used by the analysis as strings, with missing values as null."""
    return records.select(*cells.text_columns(*P2_HEADERS))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Select the required columns and drop the duplicates caused by overlapping pages."""
    return select_required_columns(records).distinct()


def fill_blank_flags_true(records: DataFrame) -> DataFrame:
    """Fill missing flags in raw records with true, overriding the default of treating unknown as false."""
    return records.withColumns(
        {name: F.coalesce(cells.text(name), F.lit("true")) for name in FLAGS}
    )


def parse_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse registry records into typed columns, with ``extra_columns`` as strings.

    Blank flags become false, and ``plan_is_blank`` marks the rows whose plan flag was blank.
    A record's self-reported facility id is unverified and is never used as a join key for linking.
    """
    return records.select(
        cells.registry_id("npri_id").alias("npri_id"),
        cells.text("ghgrp_id").alias("claimed_ghgrp_id"),
        cells.year("report_year").alias("year"),
        *cells.text_columns("facility_name", "province", "naics_code", *extra_columns),
        *[cells.flag(name).alias(name) for name in FLAGS],
        cells.text("has_p2_plan").isNull().alias("plan_is_blank"),
    )


def build_npri_id_lookup(facilities: DataFrame) -> DataFrame:
    """Return the facility count and the first-ranked facility (``winner``) for each ``npri_id``."""
    return (
        facilities.filter("npri_id IS NOT NULL")
        .groupBy("npri_id")
        .agg(
            F.min(_facility_sort_key(facilities)).alias("winner"),
            F.count("*").alias("facility_count"),
        )
    )


def build_name_key_lookup(facilities: DataFrame) -> DataFrame:
    """Return the facility count and the last-ranked facility (``winner``) for each non-empty ``name_key``."""
    return (
        with_pushdown_barrier(facilities, "name_key", name_key("facility_name"))
        .groupBy("name_key")
        .agg(
            F.max(_facility_sort_key(facilities)).alias("winner"),
            F.count("*").alias("facility_count"),
        )
        .filter("name_key <> ''")
    )


def link_records(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Deduplicate and parse raw records, then link them with :func:`link_to_facilities`."""
    return link_to_facilities(
        parse_records(deduplicate_records(records)), facilities, parse_records(records)
    )


def link_and_aggregate_sites(
    records: DataFrame, facilities: DataFrame, *group_columns: str, **aggregates: Column
) -> DataFrame:
    """Return the rows of :func:`link_records` aggregated by site, with a ``record_count`` and extra ``aggregates``.

    A site is a group of records with the same id, name and parsed ``group_columns``. They all link to the
    same facility, so they are pre-aggregated across years and only one row per site is joined.
    """
    sites = (
        parse_records(deduplicate_records(records))
        .groupBy("npri_id", "facility_name", *group_columns)
        .agg(
            F.count("*").alias("record_count"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
    )
    return link_to_facilities(sites, facilities, parse_records(records))


def link_to_facilities(
    df: DataFrame, facilities: DataFrame, sample_from: DataFrame
) -> DataFrame:
    """Link rows to facilities by ``npri_id``, falling back to the normalized ``facility_name``.

    Adds ``match_method``, the facility's ``ghgrp_id`` (and ``facility_id``, if the facilities have surrogate
    keys), and the ``name_key`` for rows whose id did not match. The facility keys are null for unmatched
    rows. No rows are dropped or duplicated.

    ``sample_from`` holds the parsed records that ``df`` was derived from, which are cheap to sample for hot keys.
    """
    id_lookup = build_npri_id_lookup(facilities).select(
        "npri_id", F.col("winner").alias("by_id")
    )
    name_lookup = build_name_key_lookup(facilities).select(
        "name_key", F.col("winner").alias("by_name")
    )
    sample = HotKeySample(with_name_key(sample_from), ["npri_id"], ["name_key"])
    linked = lookup_join(
        df, id_lookup, "npri_id", sample_from=sample, spread_by=["facility_name"]
    )
    linked = linked.withColumn(
        "name_key", F.when(F.isnull("by_id"), name_key("facility_name"))
    )
    linked = lookup_join(
        linked, name_lookup, "name_key", sample_from=sample, spread_by=["npri_id"]
    )
    return linked.selectExpr(
        *[
            f"coalesce(by_id.{key}, by_name.{key}) AS {key}"
            for key in _get_facility_key_columns(facilities)
        ],
        "CASE WHEN by_id IS NOT NULL THEN 'id' WHEN by_name IS NOT NULL THEN 'name' ELSE 'none' END AS match_method",
        *df.columns,
        "name_key",
    )


def with_name_key(df: DataFrame) -> DataFrame:
    """Add a ``name_key`` column with the normalized ``facility_name``."""
    return df.withColumn("name_key", name_key("facility_name"))


def _get_facility_key_columns(facilities: DataFrame) -> list[str]:
    return [key for key in ("ghgrp_id", "facility_id") if key in facilities.columns]


def _facility_sort_key(facilities: DataFrame) -> Column:
    """Return a struct of the facility keys that sorts by ``last_year`` descending (nulls last), then ``ghgrp_id``."""
    return F.expr(
        f"struct(last_year IS NULL, -last_year, {', '.join(_get_facility_key_columns(facilities))})"
    )
