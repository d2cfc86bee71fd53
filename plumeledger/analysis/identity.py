"""Entity resolution between the two registries, for matches that linking by current id and name misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.registry import link_and_aggregate_sites, with_name_key
from plumeledger.cleaning.reports import extract_report_identities
from plumeledger.functions import cells
from plumeledger.operators.components import connected_components
from plumeledger.operators.edit_distance import edit_distance_join
from plumeledger.operators.lookup import lookup_join
from plumeledger.sources.scratch import checkpoint, materialize


def relink_by_historical_identity(
    reports: DataFrame, records: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Link unmatched records by historical id, then name key, using only keys that map to exactly one facility."""
    identities = with_name_key(
        extract_report_identities(reports)
        .select("ghgrp_id", "npri_id", "facility_name")
        .distinct()
    )

    def build_unique_lookup(key: str, alias: str) -> DataFrame:
        id_bounds = identities.groupBy(key).agg(
            F.min("ghgrp_id").alias(alias), F.max("ghgrp_id").alias("last")
        )
        return id_bounds.filter(F.col(alias) == F.col("last")).drop("last")

    unmatched_sites = checkpoint(
        link_and_aggregate_sites(records, facilities)
        .filter("match_method = 'none'")
        .groupBy("npri_id", "name_key")
        .agg(F.sum("record_count").alias("record_count"))
    )
    joined_by_id = lookup_join(
        unmatched_sites, build_unique_lookup("npri_id", "by_id"), "npri_id"
    )
    name_lookup = build_unique_lookup("name_key", "by_name").filter("name_key <> ''")
    return (
        lookup_join(joined_by_id, name_lookup, "name_key", sample_from=unmatched_sites)
        .selectExpr(
            "npri_id",
            "name_key",
            "coalesce(by_id, by_name) AS ghgrp_id",
            "IF(by_id IS NULL, 'former_name', 'former_id') AS match_method",
            "record_count",
        )
        .filter("ghgrp_id IS NOT NULL")
    )


def near_name_candidates(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Pair facilities that have no records with unmatched name keys within edit distance 2, blocking on province."""
    facilities = checkpoint(facilities)
    sites = materialize(
        link_and_aggregate_sites(records, facilities, "province").drop("facility_name")
    )
    match_columns = ["province AS block", "name_key AS text"]
    unmatched_names = (
        sites.filter("ghgrp_id IS NULL AND name_key <> ''")
        .selectExpr(*match_columns, "record_count")
        .groupBy("block", "text")
        .agg(F.sum("record_count").alias("record_count"))
    )
    unmatched_facilities = checkpoint(
        with_name_key(
            facilities.join(
                sites.select("ghgrp_id").distinct(), "ghgrp_id", "left_anti"
            )
        )
        .filter("name_key <> ''")
        .selectExpr("ghgrp_id", *match_columns)
    )
    pairs = edit_distance_join(
        unmatched_facilities.select("block", "text").distinct(), unmatched_names
    )
    candidates = pairs.withColumnRenamed("left_text", "text").join(
        unmatched_names.withColumnRenamed("text", "right_text"), ["block", "right_text"]
    )
    return lookup_join(
        unmatched_facilities, candidates, ["block", "text"], "inner"
    ).selectExpr(
        "ghgrp_id",
        "text AS facility_key",
        "right_text AS record_key",
        "edit_distance",
        "record_count",
    )


def find_identity_components(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Find connected components of facilities with shared or reassigned registry ids, in any year of either extract.

    Each registry id is replaced by the smallest facility id associated with it. Most registry ids map to
    a single facility, so only a small subgraph is left to traverse.
    """
    id_pairs = materialize(_extract_id_pairs(reports, records))
    non_null_pairs = id_pairs.filter("npri_id IS NOT NULL")
    min_facility_ids = non_null_pairs.groupBy("npri_id").agg(
        F.min("ghgrp_id").alias("first_bearer")
    )
    edges = lookup_join(
        non_null_pairs, min_facility_ids, "npri_id", "inner"
    ).selectExpr("ghgrp_id AS a", "first_bearer AS b")

    # Count each registry id once, under its smallest facility id.
    nodes = (
        id_pairs.selectExpr(
            "ghgrp_id AS node", "is_facility", "false AS is_registry_id"
        )
        .union(min_facility_ids.selectExpr("first_bearer", "false", "true"))
        .groupBy("node")
        .agg(
            F.max("is_facility").alias("is_facility"),
            F.count_if("is_registry_id").alias("registry_ids"),
        )
    )
    members = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    component_stats = members.groupBy("component").agg(
        F.min(F.when(F.col("is_facility"), F.col("node"))).alias("component_id"),
        F.count_if("is_facility").alias("facility_count"),
        F.sum("registry_ids").alias("npri_id_count"),
    )
    return lookup_join(
        members.filter("is_facility"), component_stats, "component", "inner"
    ).selectExpr("node AS ghgrp_id", "component_id", "facility_count", "npri_id_count")


def _extract_id_pairs(reports: DataFrame, records: DataFrame) -> DataFrame:
    """Return distinct pairs of ``ghgrp_id`` and nullable ``npri_id``, flagging those that appear in a gas report."""
    id_columns = [
        *cells.text_columns("ghgrp_id"),
        cells.registry_id("npri_id").alias("npri_id"),
    ]
    return (
        reports.select(*id_columns, F.lit(True).alias("is_facility"))
        .unionByName(records.select(*id_columns, F.lit(False).alias("is_facility")))
        .filter("ghgrp_id IS NOT NULL")
        .groupBy("ghgrp_id", "npri_id")
        .agg(F.max("is_facility").alias("is_facility"))
    )
