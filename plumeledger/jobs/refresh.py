"""End-to-end refresh jobs, used as scheduler entry points."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.config import DATASET_HEADERS, DATASET_TABLES, HeaderMap
from plumeledger.jobs import tables
from plumeledger.jobs.clean import prepare_clean_layer
from plumeledger.jobs.concurrency import run_concurrently
from plumeledger.jobs.documents import load_p2_documents
from plumeledger.jobs.fetch import fetch_p2_extract
from plumeledger.jobs.inputs import Inputs
from plumeledger.jobs.names import refresh_table_locations, get_qualified_name
from plumeledger.jobs.publish import publish_views, compute_view_totals
from plumeledger.jobs.reconcile import reconcile_facilities
from plumeledger.jobs.run_log import RunLog
from plumeledger.jobs.warehouse import load_warehouse
from plumeledger.ledger import Ledger
from plumeledger.reporting.views import GAP_VIEW, build_gap_analysis
from plumeledger.sources.csv_files import (
    list_csv_files,
    read_csv_files,
    find_rejected_files,
)
from plumeledger.sources.delivered_files import check_headers, scan_files
from plumeledger.sources.extracts import read_table
from plumeledger.sources.scratch import materialize
from plumeledger.sources.stored import Store

log = logging.getLogger(__name__)


def run_scheduled_refresh(
    store: Store, inputs: Inputs, database: str | None = None, resume: bool = True
) -> DataFrame:
    """Run the pipeline from the three raw extracts to the published views, and return the gap view.

    An interrupted run resumes after its last completed stage. Pass ``resume=False`` to start a new run,
    for example when the extracts have changed. Both loads and the reconciliation write to staging, and
    their output is promoted to the live tables atomically once the enriched table passes validation.
    """
    spark = store.spark
    run_log = RunLog(store, last_stage="publish_views", resume=resume)
    staging = store.staging(f"run-{run_log.run}")

    def run_clean_stage() -> dict[str, int]:
        audit_df = prepare_clean_layer(store, inputs.open(store))
        return {
            f"{stage}.{metric}": count for stage, metric, count in audit_df.collect()
        }

    def run_reconcile_stage() -> dict[str, int]:
        counts = reconcile_facilities(staging)
        staging.finish()
        refresh_table_locations(store)
        return counts

    def run_publish_stage() -> dict[str, int]:
        publish_views(store, database)
        return dict(
            compute_view_totals(spark, database)
            .select("view_name", "row_count")
            .collect()
        )

    if inputs.from_pages:
        run_log.stage(
            "fetch_p2_extract",
            partial(
                fetch_p2_extract, store, read_table(spark, inputs.folder, "p2_pages")
            ),
        )
    run_log.stage("prepare_clean_layer", run_clean_stage)
    run_concurrently(
        spark,
        lambda: run_log.stage("load_warehouse", partial(load_warehouse, staging)),
        lambda: run_log.stage("load_p2_documents", partial(load_p2_documents, staging)),
    )
    run_log.stage("reconcile_facilities", run_reconcile_stage)
    run_log.stage("publish_views", run_publish_stage)
    return spark.table(get_qualified_name(GAP_VIEW, database))


def refresh_from_files(
    store: Store,
    files_df: DataFrame,
    headers: Mapping[str, HeaderMap] = DATASET_HEADERS,
) -> DataFrame:
    """Rebuild the clean layer and the enriched table from a DataFrame of delivered CSV files.

    Files missing a required header are quarantined in ``REFUSED_FILES``. Returns the gap analysis with each
    facility's ``source_fact_count``.
    """
    rejected_df = (
        check_headers(files_df, headers)
        .filter("NOT accepted")
        .withColumn("path", F.lit(None))
    )
    return _refresh_from_deliveries(
        store,
        rejected_df,
        lambda dataset: materialize(scan_files(files_df, dataset, headers)),
    )


def refresh_from_folder(
    store: Store, folder: str, headers: Mapping[str, HeaderMap] = DATASET_HEADERS
) -> DataFrame:
    """Like ``refresh_from_files``, but for CSV files of any size under ``folder``.

    Each file's dataset is inferred from its header.
    """
    files = list_csv_files(store.spark, folder)

    def read_dataset(dataset: str) -> DataFrame:
        valid_files = [
            file
            for file in files
            if file.dataset(headers) == dataset and not file.lacks(headers[dataset])
        ]
        return read_csv_files(store.spark, valid_files, headers[dataset])

    return _refresh_from_deliveries(
        store, find_rejected_files(store.spark, files, headers), read_dataset
    )


def _refresh_from_deliveries(
    store: Store, rejected_df: DataFrame, read_dataset: Callable[[str], DataFrame]
) -> DataFrame:
    rejected_count, *extracts = run_concurrently(
        store.spark,
        lambda: store[tables.REFUSED_FILES].replace(rejected_df),
        *[partial(read_dataset, dataset) for dataset in DATASET_TABLES],
    )
    if rejected_count:
        log.warning(
            "Refused %d files for their headers; see %s.",
            rejected_count,
            tables.REFUSED_FILES.name,
        )
    prepare_clean_layer(
        store, Ledger.of(**dict(zip(DATASET_TABLES.values(), extracts)))
    )
    reconcile_facilities(
        store, tables.CLEAN_FACILITIES, tables.CLEAN_GAS_FACTS, tables.CLEAN_P2_ROWS
    )

    source_counts_df = (
        store[tables.CLEAN_SOURCE_FACTS]
        .read()
        .groupBy("ghgrp_id")
        .agg(F.count("*").alias("source_fact_count"))
    )
    gap_df = build_gap_analysis(store[tables.ENRICHED].read())
    return gap_df.join(source_counts_df, "ghgrp_id", "left").fillna(
        {"source_fact_count": 0}
    )
