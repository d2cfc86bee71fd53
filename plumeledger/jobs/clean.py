"""Build the clean layer from the raw extracts: four CSV tables and an audit of dropped row counts."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from plumeledger.cleaning.facts import (
    gas_facts,
    build_source_facts,
    classify_source_rows,
)
from plumeledger.cleaning.registry import LINK_COLUMNS, link_records
from plumeledger.functions import cells
from plumeledger.jobs import tables
from plumeledger.jobs.concurrency import run_concurrently
from plumeledger.ledger import Ledger
from plumeledger.sources.stored import Store

log = logging.getLogger(__name__)


def prepare_clean_layer(store: Store, ledger: Ledger) -> DataFrame:
    """Overwrite the four clean tables, and return the audit table of ``stage``, ``metric`` and ``row_count``.

    Surrogate keys are reassigned on every run, so the tables are committed atomically.
    """
    with store.together() as staged_store:
        facility_count = write_dimension(staged_store, ledger)
        (
            gas_fact_count,
            source_fact_count,
            p2_counts,
            gas_input_counts,
            source_input_counts,
            p2_input_count,
        ) = run_concurrently(
            store.spark,
            lambda: write_gas_facts(staged_store, ledger),
            lambda: write_source_facts(staged_store, ledger),
            lambda: write_p2_rows(staged_store, ledger),
            lambda: count_gas_rows(ledger),
            lambda: count_source_rows(ledger),
            lambda: ledger.p2_records.count(),
        )
        counts_by_stage = {
            "gas": {
                **gas_input_counts,
                "facilities": facility_count,
                "output": gas_fact_count,
            },
            "source": {**source_input_counts, "output": source_fact_count},
            "p2": {
                "input": p2_input_count,
                "duplicates": p2_input_count - p2_counts["output"],
                **p2_counts,
            },
        }
        audit_rows = [
            {"stage": stage, "metric": metric, "row_count": count}
            for stage, counts in counts_by_stage.items()
            for metric, count in counts.items()
        ]
        staged_store[tables.CLEANING_AUDIT].replace(
            store.spark.createDataFrame(pa.Table.from_pylist(audit_rows)).coalesce(1)
        )
    return store[tables.CLEANING_AUDIT].read()


def write_dimension(store: Store, ledger: Ledger) -> int:
    """Overwrite the clean facility dimension. The other clean tables use the same surrogate keys."""
    return store[tables.CLEAN_FACILITIES].replace(ledger.dimension)


def write_gas_facts(store: Store, ledger: Ledger) -> int:
    """Overwrite the clean gas fact table."""
    return store[tables.CLEAN_GAS_FACTS].replace(
        gas_facts(ledger.gas_reports, ledger.dimension)
    )


def write_source_facts(store: Store, ledger: Ledger) -> int:
    """Overwrite the clean source fact table."""
    return store[tables.CLEAN_SOURCE_FACTS].replace(
        build_source_facts(ledger.source_reports, ledger.dimension)
    )


def write_p2_rows(store: Store, ledger: Ledger) -> dict[str, int]:
    """Overwrite the clean registry rows, including unlinked ones. Returns the output and unlinked row counts."""
    observation = Observation()
    p2_df = link_records(ledger.p2_records, ledger.dimension).select(
        "facility_id", *LINK_COLUMNS
    )
    unlinked_count = F.count_if(F.isnull("facility_id")).alias("unlinked")
    return {
        "output": store[tables.CLEAN_P2_ROWS].replace(
            p2_df.observe(observation, unlinked_count)
        ),
        **observation.get,
    }


def count_gas_rows(ledger: Ledger) -> dict[str, int]:
    """Count the input gas reports and those dropped for a missing facility id."""
    missing_id_count = F.count_if(cells.text("ghgrp_id").isNull())
    return (
        ledger.gas_reports.agg(
            F.count("*").alias("input"), missing_id_count.alias("missing_id")
        )
        .first()
        .asDict()
    )


def count_source_rows(ledger: Ledger) -> dict[str, int]:
    """Count the input source rows, and count and log those dropped as orphans or for a blank category."""
    outcomes_df = classify_source_rows(ledger.source_reports, ledger.dimension)
    counts = dict(outcomes_df.groupBy("outcome").sum("row_count").collect())
    dropped_counts = {
        outcome: counts.get(outcome, 0) for outcome in ("orphans", "blank_category")
    }
    log.info(
        "Dropped source rows: %(orphans)d orphans and %(blank_category)d with a blank category.",
        dropped_counts,
    )
    return {"input": sum(counts.values()), **dropped_counts}
