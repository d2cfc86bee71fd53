"""Sensitivity of the headline metrics to the choice of facility key and the interpretation of plan flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.registry import with_name_key
from plumeledger.cleaning.reports import extract_report_identities
from plumeledger.functions import cells
from plumeledger.functions.names import name_key
from plumeledger.functions.numbers import ratio
from plumeledger.ledger import Ledger
from plumeledger.operators.grouping import aggregate_by_label
from plumeledger.operators.projection import with_pushdown_barrier
from plumeledger.reconcile.flags import aggregate_max_by_facility, pack_status
from plumeledger.reporting.headline import is_top_emitter, lacks_plan, lacks_record


def identity_fragmentation(reports_df: DataFrame) -> DataFrame:
    """Return one row counting the name variants consolidated by facility id and the facilities split by name key."""
    identities_df = (
        extract_report_identities(reports_df)
        .select("ghgrp_id", "facility_name")
        .distinct()
    )
    facilities_df = (
        with_name_key(identities_df)
        .groupBy("ghgrp_id")
        .agg((F.min("name_key") != F.max("name_key")).alias("is_split"))
    )
    names_df = (
        identities_df.select("facility_name")
        .distinct()
        .withColumn("is_name", F.lit(True))
    )
    return (
        facilities_df.unionByName(names_df, allowMissingColumns=True)
        .agg(
            F.count("ghgrp_id").alias("facility_count"),
            F.count("is_name").alias("distinct_names"),
            F.greatest(F.count("is_name") - F.count("ghgrp_id"), F.lit(0)).alias(
                "name_variants"
            ),
            F.count_if("is_split").alias("split_facilities"),
        )
        .withColumn("split_share", ratio("split_facilities", "facility_count"))
    )


def rekey_by_name(reports_df: DataFrame) -> DataFrame:
    """Replace the facility id in raw reports with the name key. An empty key is treated as a missing id."""
    cleaned_df = reports_df.withColumn("facility_name", cells.text("facility_name"))
    keyed_df = with_pushdown_barrier(cleaned_df, "name_key", name_key("facility_name"))
    # The prefix prevents a facility named "Null" from being parsed as a missing value.
    return keyed_df.withColumn(
        "ghgrp_id", F.expr("'name:' || nullif(name_key, '')")
    ).drop("name_key")


def headline_by_identity(ledger: Ledger) -> DataFrame:
    """Compute the headline counts twice: with facilities keyed by id and keyed by name."""
    name_keyed_ledger = Ledger.of(
        gas_reports=rekey_by_name(ledger.gas_reports), p2_records=ledger.p2_records
    )

    def compute_counts(enriched_df: DataFrame, keyed_by: str) -> DataFrame:
        return enriched_df.agg(
            F.lit(keyed_by).alias("keyed_by"),
            F.count("*").alias("facility_count"),
            F.count_if(is_top_emitter()).alias("top_emitters"),
            F.count_if(is_top_emitter() & lacks_plan()).alias("no_plan"),
            F.count_if(is_top_emitter() & lacks_record()).alias("no_record"),
        )

    return compute_counts(ledger.enriched, "ghgrp_id").unionByName(
        compute_counts(name_keyed_ledger.enriched, "name")
    )


def headline_by_flag_interpretation(ledger: Ledger) -> DataFrame:
    """Count top emitters without a plan under three interpretations of the flags in their latest registry year.

    ``standard`` requires at least one true flag, ``blank_is_plan`` also accepts a blank flag, and ``unanimous``
    requires all flags to be true.
    """
    latest_flags_df = aggregate_max_by_facility(
        ledger.p2_records,
        ledger.facilities,
        affirmed=pack_status("has_p2_plan"),
        not_denied=pack_status("has_p2_plan OR plan_is_blank"),
        not_affirmed=pack_status("NOT has_p2_plan"),
    )

    def any_in_latest_year(column_name: str) -> Column:
        return F.col(column_name).bitwiseAND(1) == 1

    plan_conditions = {
        "standard": any_in_latest_year("affirmed"),
        "blank_is_plan": any_in_latest_year("not_denied"),
        "unanimous": ~any_in_latest_year("not_affirmed"),
    }
    count_aggs = {
        interpretation: {
            "top_emitters": F.count("*"),
            "no_plan": F.count("*") - F.count_if(has_plan),
        }
        for interpretation, has_plan in plan_conditions.items()
    }
    return aggregate_by_label(
        ledger.trend.filter(is_top_emitter()).join(latest_flags_df, "ghgrp_id", "left"),
        "reading",
        count_aggs,
    )
