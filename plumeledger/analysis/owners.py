"""Facility ownership, based on the company name in the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.registry import FLAGS, link_to_facilities, parse_records
from plumeledger.functions.names import name_key
from plumeledger.functions.numbers import total_or_zero
from plumeledger.reconcile.enriched import enrich_facilities
from plumeledger.reconcile.flags import unpack_status, pack_status
from plumeledger.reporting.headline import is_top_emitter, lacks_plan
from plumeledger.sources.scratch import materialize


def get_facility_owners_and_flags(
    records: DataFrame, facilities: DataFrame
) -> DataFrame:
    """Return the flags and the latest non-null ``owner_key`` of each facility with linked raw records.

    Company names are normalized like facility names. Null years sort last, and ties go to the smallest key.
    """
    parsed_records = parse_records(records, "company")
    site_owners = (
        parsed_records.groupBy("npri_id", "facility_name", "company")
        .agg(F.max("year").alias("year"), F.max(pack_status(*FLAGS)).alias("standing"))
        .withColumn("owner_key", F.nullif(name_key("company"), F.lit("")))
    )
    latest_owner = F.expr(
        "min(struct(owner_key IS NULL, year IS NULL, -year, owner_key)).owner_key AS owner_key"
    )
    return (
        link_to_facilities(site_owners, facilities, sample_from=parsed_records)
        .filter("ghgrp_id IS NOT NULL")
        .groupBy("ghgrp_id")
        .agg(latest_owner, F.max("standing").alias("standing"))
        .select("ghgrp_id", "owner_key", *unpack_status())
    )


def summarize_owner_portfolios(
    records: DataFrame, facilities: DataFrame, trend: DataFrame
) -> DataFrame:
    """Aggregate facilities, top emitters and latest-year CO2e not covered by a plan per owner, including null."""
    owners = materialize(get_facility_owners_and_flags(records, facilities))
    tonnes = F.col("latest_year_co2e_tonnes")
    return (
        enrich_facilities(
            facilities.join(owners.select("ghgrp_id", "owner_key"), "ghgrp_id", "left"),
            trend,
            owners,
        )
        .groupBy("owner_key")
        .agg(
            F.count("*").alias("facility_count"),
            F.count_if(is_top_emitter()).alias("top_emitters"),
            F.count_if(is_top_emitter() & lacks_plan()).alias("top_without_plan"),
            total_or_zero(tonnes).alias("total_co2e_tonnes"),
            total_or_zero(F.when(lacks_plan(), tonnes)).alias("uncovered_co2e_tonnes"),
        )
    )
