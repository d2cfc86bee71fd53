"""Data-quality checks for the linkage of raw registry records to facilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.registry import (
    MATCH_METHODS,
    build_npri_id_lookup,
    link_and_aggregate_sites,
    build_name_key_lookup,
)
from plumeledger.functions.numbers import ratio
from plumeledger.operators.grouping import aggregate_by_label
from plumeledger.operators.lookup import lookup_join
from plumeledger.sources.scratch import checkpoint


def link_statistics(records_df: DataFrame, facilities_df: DataFrame) -> DataFrame:
    """Return the record count, distinct facility count and share of all records for each match method."""
    sites_df = link_and_aggregate_sites(records_df, facilities_df)
    per_facility_df = sites_df.groupBy("match_method", "ghgrp_id").agg(
        F.sum("record_count").alias("records")
    )
    aggs_by_method = {}
    for method in MATCH_METHODS:
        is_method = F.col("match_method") == method
        record_count = F.coalesce(F.sum(F.when(is_method, F.col("records"))), F.lit(0))
        aggs_by_method[method] = {
            "record_count": record_count,
            "facility_count": F.count(F.when(is_method, F.col("ghgrp_id"))),
            "record_share": ratio(record_count, F.sum("records")),
        }
    return aggregate_by_label(per_facility_df, "match_method", aggs_by_method)


def find_ambiguous_keys(records_df: DataFrame, facilities_df: DataFrame) -> DataFrame:
    """Find registry ids and name keys shared by multiple facilities, with the tie-break winner and record count."""
    facility_cols = ["facility_count", "winner.ghgrp_id AS winner_ghgrp_id"]
    ambiguous_keys_df = (
        build_npri_id_lookup(facilities_df)
        .selectExpr("'id' AS key_type", "string(npri_id) AS key_value", *facility_cols)
        .unionByName(
            build_name_key_lookup(facilities_df).selectExpr(
                "'name' AS key_type", "name_key AS key_value", *facility_cols
            )
        )
        .filter("facility_count > 1")
    )
    record_counts_df = (
        link_and_aggregate_sites(records_df, facilities_df)
        .filter("match_method <> 'none'")
        .groupBy(
            F.expr("match_method AS key_type"),
            F.expr("coalesce(name_key, string(npri_id)) AS key_value"),
        )
        .agg(F.sum("record_count").alias("record_count"))
    )
    return ambiguous_keys_df.join(
        record_counts_df, ["key_type", "key_value"], "left"
    ).fillna({"record_count": 0})


def find_crosswalk_disagreements(
    records_df: DataFrame, facilities_df: DataFrame
) -> DataFrame:
    """Count records that declare a facility id but are linked to a different facility or are unmatched."""
    mismatches_df = checkpoint(
        link_and_aggregate_sites(records_df, facilities_df, "claimed_ghgrp_id")
        .filter("claimed_ghgrp_id IS NOT NULL AND NOT claimed_ghgrp_id <=> ghgrp_id")
        .groupBy(
            "claimed_ghgrp_id",
            F.col("ghgrp_id").alias("linked_ghgrp_id"),
            "match_method",
        )
        .agg(F.sum("record_count").alias("record_count"))
    )
    known_ids_df = facilities_df.selectExpr(
        "ghgrp_id AS claimed_ghgrp_id", "true AS claimed_is_facility"
    )
    return lookup_join(mismatches_df, known_ids_df, "claimed_ghgrp_id").fillna(
        {"claimed_is_facility": False}
    )
