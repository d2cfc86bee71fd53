"""Merge a newer registry download into the stored P2 documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.cleaning.registry import link_records
from plumeledger.sources.scratch import checkpoint
from plumeledger.sources.stored import Store, TableSpec

_SCHEMA = "ghgrp_id string, npri_id bigint, year int, has_p2_plan boolean, has_p2_activity boolean, origin string"
REVISED_DOCUMENTS = TableSpec(
    "revised/facility_p2_activities",
    _SCHEMA,
    "store_original_documents",
    "json",
    key=("npri_id", "year"),
)
UNKEYED_DOCUMENTS = TableSpec(
    "quarantine/p2_documents",
    f"{_SCHEMA}, facility_name string",
    "merge_download",
    "json",
)


def store_original_documents(
    store: Store, records_df: DataFrame, facilities_df: DataFrame
) -> None:
    """Initialize the revised document collection from the extract's raw records."""
    store[REVISED_DOCUMENTS].replace(
        link_records(records_df, facilities_df).withColumn("origin", F.lit("extract"))
    )


def merge_download(
    store: Store,
    download_df: DataFrame,
    facilities_df: DataFrame,
    target_spec: TableSpec = REVISED_DOCUMENTS,
) -> DataFrame:
    """Upsert a download's raw records by ``(npri_id, year)`` and return the updated collection.

    All existing documents with a matching key are replaced. Records with a null id or year are
    quarantined in ``UNKEYED_DOCUMENTS``, which is overwritten on each merge.
    """
    documents_df = checkpoint(
        link_records(download_df, facilities_df).withColumn("origin", F.lit("download"))
    )
    has_key = F.isnotnull("npri_id") & F.isnotnull("year")
    store[UNKEYED_DOCUMENTS].replace(documents_df.filter(~has_key))
    store[target_spec].upsert(documents_df.filter(has_key))
    return store[target_spec].read()
