"""Incrementally apply revisions to the facility dimension and the enriched table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.facilities import (
    ATTRIBUTES,
    get_current_facilities,
    assign_surrogate_keys,
)
from plumeledger.corrections.changes import diff_facilities, select_reportable_changes
from plumeledger.corrections.revisions import (
    get_latest_revisions,
    is_valid_revision,
    filter_published_after,
    build_revised_reports,
)
from plumeledger.jobs import tables
from plumeledger.ledger import Ledger
from plumeledger.reconcile.enriched import enrich_facilities, with_load_timestamp
from plumeledger.reconcile.flags import compute_facility_flags
from plumeledger.reconcile.totals import yearly_totals
from plumeledger.reconcile.trend import compute_latest_trend
from plumeledger.sources.scratch import checkpoint, materialize
from plumeledger.sources.stored import Store, TableSpec

# Retired facilities are soft-deleted so their surrogate keys are never reused.
REVISED_FACILITIES = TableSpec(
    "revised/dim_facility",
    f"{tables.DIM_FACILITY.schema}, change_type string",
    "store_original_dimension",
    key=("ghgrp_id",),
)
REVISED_ENRICHED = TableSpec(
    "revised/fact_facility_enriched",
    tables.ENRICHED.schema,
    "store_original_enriched",
    key=("ghgrp_id",),
)

_DIMENSION_COLUMNS = (*ATTRIBUTES, "last_year")
_TREND_COLUMNS = (
    "latest_year",
    "latest_year_co2e_tonnes",
    "three_year_emissions_trend_pct",
    "trend_baseline_flag",
)


class RevisedReports:
    """The facilities affected by revisions, and all their raw reports with the revisions applied.

    ``revisions_df`` must contain every revision published so far. If ``published_after`` is set, only
    facilities in later releases are processed.
    """

    def __init__(
        self,
        reports_df: DataFrame,
        revisions_df: DataFrame,
        published_after: datetime | None = None,
    ):
        self.touched = (
            filter_published_after(revisions_df, published_after)
            .filter(is_valid_revision())
            .select("ghgrp_id")
            .distinct()
        )
        latest_df = get_latest_revisions(revisions_df)
        if published_after is not None:
            latest_df = latest_df.join(self.touched, "ghgrp_id", "left_semi")
        self.reports = build_revised_reports(reports_df, materialize(latest_df))


def store_original_dimension(store: Store, ledger: Ledger) -> None:
    """Initialize the revised dimension from the raw reports."""
    store[REVISED_FACILITIES].replace(
        ledger.dimension.withColumn("change_type", F.lit("unchanged"))
    )


def store_original_enriched(store: Store, ledger: Ledger) -> None:
    """Initialize the enriched table from the raw reports and records, using the original surrogate keys."""
    store[REVISED_ENRICHED].replace(with_load_timestamp(ledger.keyed_enriched))


def upsert_dimension(store: Store, revised_reports: RevisedReports) -> DataFrame:
    """Upsert ``inserted``, ``updated`` and ``retired`` facilities, and return the full dimension.

    Existing facilities keep their surrogate keys. New keys start after the current maximum.
    """
    table = store[REVISED_FACILITIES]
    existing_df = table.read()
    affected_df = existing_df.filter("change_type <> 'retired'").join(
        revised_reports.touched, "ghgrp_id", "left_semi"
    )
    changes_df = checkpoint(
        diff_facilities(
            affected_df,
            get_current_facilities(revised_reports.reports),
            _DIMENSION_COLUMNS,
        )
        .join(existing_df.select("ghgrp_id", "facility_id"), "ghgrp_id", "left")
        .selectExpr(
            "facility_id",
            "ghgrp_id",
            *[f"coalesce(new, old).{name} AS {name}" for name in _DIMENSION_COLUMNS],
            """CASE WHEN facility_id IS NULL THEN 'inserted' WHEN new IS NULL THEN 'retired' ELSE 'updated'
               END AS change_type""",
        )
    )
    max_key = existing_df.agg(F.max("facility_id")).first()[0] or 0
    inserts_df = assign_surrogate_keys(
        changes_df.filter("facility_id IS NULL").drop("facility_id"), first=max_key + 1
    )
    table.upsert(changes_df.filter("facility_id IS NOT NULL").unionByName(inserts_df))
    return table.read()


def reconcile_incrementally(
    store: Store,
    revised_reports: RevisedReports,
    records_df: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Merge inserts, updates and deletes into the enriched table, and return the reportable changes.

    Trends are recomputed only for affected facilities. Record linkage is rerun for all facilities,
    because a revised id or name can reassign a record away from a facility that was not revised.
    """
    table = store[REVISED_ENRICHED]
    old_df = table.read()
    facilities_df = materialize(
        upsert_dimension(store, revised_reports).filter("change_type <> 'retired'")
    )
    trend_df = (
        old_df.join(revised_reports.touched, "ghgrp_id", "left_anti")
        .select("ghgrp_id", *_TREND_COLUMNS)
        .unionByName(
            compute_latest_trend(yearly_totals(revised_reports.reports)).select(
                "ghgrp_id", *_TREND_COLUMNS
            )
        )
    )
    new_df = enrich_facilities(
        facilities_df, trend_df, compute_facility_flags(records_df, facilities_df)
    )
    compare_columns = [
        name for name in old_df.columns if name not in ("ghgrp_id", "load_timestamp")
    ]
    diff_df = checkpoint(diff_facilities(old_df, new_df, compare_columns))
    table.upsert(
        with_load_timestamp(diff_df.select("ghgrp_id", "new.*"), loaded_at),
        deleted=F.isnull("facility_id"),
    )
    return select_reportable_changes(diff_df)
