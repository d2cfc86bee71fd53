"""Incremental jobs that apply revision releases and new registry downloads."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.corrections import merge_documents, merge_facilities, merge_facts
from plumeledger.corrections.revisions import filter_published_after
from plumeledger.jobs import tables
from plumeledger.jobs.concurrency import run_concurrently
from plumeledger.jobs.fetch import fetch_p2_extract, read_p2_extract
from plumeledger.jobs.names import refresh_table_locations
from plumeledger.jobs.reconcile import reconcile_facilities
from plumeledger.ledger import Ledger
from plumeledger.sources.scratch import materialize
from plumeledger.sources.stored import Store, TableSpec

APPLIED_RELEASES = TableSpec(
    "revised/applied_releases",
    "published_at timestamp, row_count bigint",
    "apply_revisions",
)


def apply_revisions(
    store: Store, ledger: Ledger, published_after: datetime | None = None
) -> DataFrame:
    """Update the revised fact, dimension and enriched tables, and return the facilities that changed.

    The first run initializes the tables from the original reports. ``published_after`` is a watermark
    that skips releases up to that timestamp. Releases not yet fully applied to this store are never
    skipped, so it is only an optimization.
    """
    initializers = {
        merge_facts.REVISED_GAS_FACTS: lambda target, source: merge_facts.store_original_facts(
            target, source.gas_reports
        ),
        merge_facilities.REVISED_FACILITIES: merge_facilities.store_original_dimension,
        merge_facilities.REVISED_ENRICHED: merge_facilities.store_original_enriched,
    }
    revisions_df = ledger.table("gas_revisions")
    releases_df = revisions_df.groupBy("published_at").agg(
        F.count("*").alias("row_count")
    )
    published_after = _get_safe_watermark(store, releases_df, published_after)
    with store.together() as staged_store:
        for spec, initialize in initializers.items():
            if not staged_store[spec].exists():
                initialize(staged_store, ledger)
        merge_facts.merge_revisions(
            staged_store, filter_published_after(revisions_df, published_after)
        )
        revised_reports = merge_facilities.RevisedReports(
            ledger.gas_reports, revisions_df, published_after
        )
        changes_df = merge_facilities.reconcile_incrementally(
            staged_store, revised_reports, ledger.p2_records
        )
        staged_store[APPLIED_RELEASES].replace(releases_df)
    return changes_df


def _get_safe_watermark(
    store: Store, releases_df: DataFrame, watermark: datetime | None
) -> datetime | None:
    """Cap ``watermark`` just before the earliest release that is new or has gained rows since the last run.

    Returns None if all releases must be processed.
    """
    if watermark is None or not store[APPLIED_RELEASES].exists():
        return None
    pending_df = releases_df.subtract(store[APPLIED_RELEASES].read())
    has_null_timestamp, earliest_micros = pending_df.agg(
        F.bool_or(F.isnull("published_at")), F.min(F.unix_micros("published_at"))
    ).first()
    if has_null_timestamp:
        return None
    if earliest_micros is None:
        return watermark
    return min(
        watermark.astimezone(UTC),
        datetime.fromtimestamp(0, UTC) + timedelta(microseconds=earliest_micros - 1),
    )


def apply_download(store: Store, ledger: Ledger) -> DataFrame:
    """Merge complete downloads from the landed pages into the revised documents, and return the collection.

    The first run initializes the collection from the flat extract.
    """
    facilities_df = materialize(ledger.facilities)
    steps = [lambda: fetch_p2_extract(store, ledger.table("p2_pages"))]
    if not store[merge_documents.REVISED_DOCUMENTS].exists():
        steps.append(
            lambda: merge_documents.store_original_documents(
                store, ledger.p2_records, facilities_df
            )
        )
    run_concurrently(store.spark, *steps)
    return merge_documents.merge_download(store, read_p2_extract(store), facilities_df)


def update_registry(store: Store, pages_df: DataFrame) -> dict[str, int]:
    """Merge complete downloads from ``pages_df`` into a refreshed store's documents and rerun reconciliation.

    The dimension and fact tables are unchanged. The documents and enriched table are committed together
    once the enriched table passes validation, and published views are then refreshed. Returns the
    reconciliation counts.
    """
    fetch_p2_extract(store, pages_df)
    # Include rejected facilities in record linkage so their records are not matched to another facility.
    facilities_df = (
        store[tables.DIM_FACILITY]
        .read()
        .unionByName(store[tables.REJECTED_FACILITIES].read().drop("reason"))
    )
    with store.together() as staged_store:
        merge_documents.merge_download(
            staged_store, read_p2_extract(store), facilities_df, tables.P2_DOCUMENTS
        )
        counts = reconcile_facilities(staged_store)
    refresh_table_locations(store)
    return counts
