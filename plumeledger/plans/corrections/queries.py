"""Queries that apply corrections to stored tables. Each query writes the baseline table first."""

from pyspark.sql import DataFrame, SparkSession

from plumeledger.corrections import merge_facilities, merge_facts, revisions
from plumeledger.corrections.jobs import apply_download, update_registry
from plumeledger.jobs.concurrency import run_concurrently
from plumeledger.jobs.inputs import Inputs
from plumeledger.jobs.refresh import run_scheduled_refresh
from plumeledger.ledger import Ledger
from plumeledger.reporting.views import GAP_VIEW
from plumeledger.sources.extracts import read_table
from plumeledger.sources.stored import Store


def apply_gas_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all published revisions into the stored gas facts and return the result."""
    store = Store.temporary(spark)
    ledger = Ledger.open(spark, data_dir)
    merge_facts.store_original_facts(store, ledger.gas_reports)
    merge_facts.merge_revisions(store, ledger.table("gas_revisions"))
    return merge_facts.read_revised_facts(store)


def upsert_facility_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions into the dimension and return each facility with its stable surrogate key and change type."""
    store = Store.temporary(spark)
    ledger = Ledger.open(spark, data_dir)
    revised_reports, _ = run_concurrently(
        spark,
        lambda: merge_facilities.RevisedReports(
            ledger.gas_reports, ledger.table("gas_revisions")
        ),
        lambda: merge_facilities.store_original_dimension(store, ledger),
    )
    return merge_facilities.upsert_dimension(store, revised_reports)


def upsert_p2_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed downloads into the stored P2 documents by site-year and return the result."""
    return apply_download(Store.temporary(spark), Ledger.open(spark, data_dir))


def registry_download_to_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's flags in the published gap view before and after merging the landed downloads."""
    store = Store.temporary(spark)
    run_scheduled_refresh(store, Inputs(data_dir))
    before_df = spark.sql(
        f"""SELECT facility_id, ghgrp_id, latest_year_co2e_tonnes, emitter_tier,
                   has_p2_plan AS old_has_p2_plan, has_p2_activity AS old_has_p2_activity
            FROM {GAP_VIEW}"""
    )
    update_registry(store, read_table(spark, data_dir, "p2_pages"))
    return before_df.join(
        spark.sql(f"SELECT facility_id, has_p2_plan, has_p2_activity FROM {GAP_VIEW}"),
        "facility_id",
    )


def incremental_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge revisions into the stored enriched table and return facilities whose metrics or plan status changed."""
    store = Store.temporary(spark)
    ledger = Ledger.open(spark, data_dir)
    merge_facilities.store_original_dimension(store, ledger)
    revised_reports, _ = run_concurrently(
        spark,
        lambda: merge_facilities.RevisedReports(
            ledger.gas_reports, ledger.table("gas_revisions")
        ),
        lambda: merge_facilities.store_original_enriched(store, ledger),
    )
    return merge_facilities.reconcile_incrementally(
        store, revised_reports, ledger.p2_records
    )


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's overall total as of every release of corrections."""
    ledger = Ledger.open(spark, data_dir)
    return revisions.restatement_history(
        ledger.gas_reports, ledger.table("gas_revisions")
    )
