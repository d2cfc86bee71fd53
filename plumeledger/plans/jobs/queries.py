"""Batch job queries. Each runs the required stages from the raw tables and returns the stored output."""

from pyspark.sql import DataFrame, SparkSession

from plumeledger.cleaning.facts import gas_facts
from plumeledger.cleaning.registry import link_records
from plumeledger.jobs import (
    clean,
    documents,
    fetch,
    panel,
    publish,
    reconcile,
    refresh,
    tables,
    warehouse,
)
from plumeledger.jobs.concurrency import run_concurrently
from plumeledger.jobs.inputs import Inputs
from plumeledger.ledger import Ledger
from plumeledger.operators.lookup import lookup_join
from plumeledger.reconcile.enriched import with_load_timestamp
from plumeledger.sources.extracts import read_table
from plumeledger.sources.stored import Store


def fetch_p2_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the pages of complete downloads into the registry CSV extract and read it back."""
    store = Store.temporary(spark)
    fetch.fetch_p2_extract(store, read_table(spark, data_dir, "p2_pages"))
    return fetch.read_p2_extract(store)


def prepare_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four clean tables and return the input, dropped and output row counts."""
    store = Store.temporary(spark)
    return clean.prepare_clean_layer(store, Inputs(data_dir).open(store))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the emissions data, load the star schema and summarize the loaded and rejected rows per table."""
    store = Store.temporary(spark)
    ledger = Ledger.open(spark, data_dir)
    clean.write_dimension(store, ledger)
    run_concurrently(
        spark,
        lambda: clean.write_gas_facts(store, ledger),
        lambda: clean.write_source_facts(store, ledger),
    )
    warehouse.load_warehouse(store)
    return warehouse.summarize_load(store)


def load_p2_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the registry, store it as JSON documents and return them with their facilities' natural keys."""
    store = Store.temporary(spark)
    ledger = Ledger.open(spark, data_dir)
    clean.write_p2_rows(store, ledger)
    documents.load_p2_documents(store)
    documents_df = lookup_join(
        store[tables.P2_DOCUMENTS].read(),
        ledger.dimension.select("facility_id", "ghgrp_id"),
        "facility_id",
    )
    return documents_df.select(
        "facility_id", "ghgrp_id", "npri_id", "year", "has_p2_plan", "has_p2_activity"
    )


def reconcile_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the enriched table with each facility's latest total, three-year trend and plan flags.

    The inputs are stored without validation, so the result includes facilities the warehouse load would reject.
    """
    store = Store.temporary(spark)
    ledger = Ledger.open(spark, data_dir)
    dimension_df = ledger.dimension
    run_concurrently(
        spark,
        lambda: store[tables.DIM_FACILITY].replace(dimension_df),
        lambda: store[tables.GAS_FACTS].replace(
            warehouse.prepare_facts_for_write(
                gas_facts(ledger.gas_reports, dimension_df)
            )
        ),
        lambda: store[tables.P2_DOCUMENTS].replace(
            link_records(ledger.p2_records, dimension_df)
        ),
    )
    reconcile.reconcile_facilities(store)
    return store[tables.ENRICHED].read()


def publish_reporting_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four reporting views and query each by name for its row count and total CO2e."""
    _publish_from_raw_tables(spark, data_dir)
    return publish.compute_view_totals(spark)


def dashboard_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard's copies of the views and return its gap view copy with the original column names."""
    store = _publish_from_raw_tables(spark, data_dir)
    original_names = {
        display_name: name for name, display_name in publish.DISPLAY_NAMES.items()
    }
    return publish.import_dashboard(store).withColumnsRenamed(original_names)


def top_emitters_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the top emitters report for all provinces, sorted by descending emissions within each."""
    return publish.export_top_emitters(
        Store.temporary(spark), Ledger.open(spark, data_dir).enriched
    )


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full restartable refresh and return the published gap view for facilities the warehouse accepts."""
    return refresh.run_scheduled_refresh(Store.temporary(spark), Inputs(data_dir)).drop(
        "facility_id"
    )


def publish_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh, then drill down from the gap view to each facility's gas and source facts by SQL table name."""
    refresh.run_scheduled_refresh(Store.temporary(spark), Inputs(data_dir))
    return publish.get_facility_breakdowns(spark)


def facility_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the panel: one row per facility and year of history, with point-in-time attributes and flags."""
    return panel.write_panel(Store.temporary(spark), Ledger.open(spark, data_dir))


def refresh_from_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap table in a single job from delivered CSV files with varying schemas."""
    return refresh.refresh_from_files(
        Store.temporary(spark), read_table(spark, data_dir, "landed_files")
    )


def _publish_from_raw_tables(spark: SparkSession, data_dir: str) -> Store:
    """Write only the two tables the views depend on, including all facilities, and publish the views."""
    store = Store.temporary(spark)
    ledger = Ledger.open(spark, data_dir)
    facts_df = warehouse.prepare_facts_for_write(
        gas_facts(ledger.gas_reports, ledger.dimension)
    )
    run_concurrently(
        spark,
        lambda: store[tables.GAS_FACTS].replace(facts_df),
        lambda: store[tables.ENRICHED].replace(
            with_load_timestamp(ledger.keyed_enriched)
        ),
    )
    publish.publish_views(store)
    return store
