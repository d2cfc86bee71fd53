"""Merge revision releases into the gas fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.facts import unpivot_gases
from plumeledger.cleaning.reports import extract_report_emissions
from plumeledger.corrections.revisions import (
    get_latest_revisions,
    is_valid_revision,
    revision_sort_key,
)
from plumeledger.sources.extracts import SCHEMAS
from plumeledger.sources.scratch import checkpoint
from plumeledger.sources.stored import Store, TableSpec

# Each applied revision also gets a marker row with a null gas_type. It is written together with the
# revision's facts and acts as a tombstone for a withdrawal, which has no fact rows.
REVISED_GAS_FACTS = TableSpec(
    "revised/fact_emissions_by_gas",
    """ghgrp_id string, year int, gas_type string, quantity_tonnes decimal(18,2),
       quantity_co2e_tonnes decimal(18,2), revision_id bigint, filed_at timestamp""",
    "store_original_facts",
    key=("ghgrp_id", "year"),
)
INVALID_REVISIONS = TableSpec(
    "quarantine/gas_revisions",
    SCHEMAS["gas_revisions"],
    "merge_revisions",
    key=("revision_id",),
)


def store_original_facts(store: Store, reports_df: DataFrame) -> None:
    """Initialize the revised gas fact table from the raw reports."""
    facts_df = unpivot_gases(extract_report_emissions(reports_df))
    store[REVISED_GAS_FACTS].replace(
        facts_df.withColumns({"revision_id": F.lit(None), "filed_at": F.lit(None)})
    )


def merge_revisions(store: Store, batch_df: DataFrame) -> None:
    """Upsert a batch of raw revisions, writing only the facility-years that change.

    A revision is applied only if it is newer than the stored one, so the merge is idempotent and
    handles out-of-order batches. Revisions without an id or year are quarantined in ``INVALID_REVISIONS``.
    """
    table = store[REVISED_GAS_FACTS]
    key_columns = list(REVISED_GAS_FACTS.key)
    markers_df = table.read("gas_type IS NULL").select(
        *key_columns, revision_sort_key().alias("applied")
    )
    updates_df = checkpoint(
        get_latest_revisions(batch_df)
        .join(markers_df, key_columns, "left")
        .filter(F.isnull("applied") | (revision_sort_key() > F.col("applied")))
    )
    facts_df = unpivot_gases(
        extract_report_emissions(
            updates_df.filter("NOT withdrawn"), "revision_id", "filed_at"
        )
    )
    store[INVALID_REVISIONS].upsert(batch_df.filter(~is_valid_revision()).distinct())
    table.upsert(
        facts_df.unionByName(
            updates_df.select(*key_columns, "revision_id", "filed_at"),
            allowMissingColumns=True,
        )
    )


def read_revised_facts(store: Store) -> DataFrame:
    """Read the current gas facts, each with its source ``revision_id`` (null for an original report)."""
    return store[REVISED_GAS_FACTS].read("gas_type IS NOT NULL").drop("filed_at")
