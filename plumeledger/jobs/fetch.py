"""Build the flat P2 extract from landed search result pages."""

import logging

from pyspark.sql import DataFrame

from plumeledger.config import P2_HEADERS
from plumeledger.jobs import tables
from plumeledger.jobs.concurrency import run_concurrently
from plumeledger.sources.pages import (
    filter_complete_downloads,
    fetch_completeness,
    land_records,
)
from plumeledger.sources.stored import Store

log = logging.getLogger(__name__)


def fetch_p2_extract(store: Store, pages: DataFrame) -> dict[str, int]:
    """Overwrite the CSV extract with the records from all complete downloads. Returns row counts by table.

    A download with a missing page would silently truncate the registry, so its records are excluded
    and it is listed in ``INCOMPLETE_FETCHES`` for retry.
    """
    landed_df, offsets_df = land_records(pages)
    fetches_df = fetch_completeness(offsets_df)
    extract_df = filter_complete_downloads(
        landed_df, offsets_df, fetches_df
    ).withColumnsRenamed(P2_HEADERS)
    record_count, incomplete_count = run_concurrently(
        store.spark,
        lambda: store[tables.P2_EXTRACT].replace(extract_df),
        lambda: store[tables.INCOMPLETE_FETCHES].replace(
            fetches_df.filter("NOT complete")
        ),
    )
    log.info(
        "Extracted %d registry records and withheld %d incomplete downloads.",
        record_count,
        incomplete_count,
    )
    return {
        tables.P2_EXTRACT.name: record_count,
        tables.INCOMPLETE_FETCHES.name: incomplete_count,
    }


def read_p2_extract(store: Store) -> DataFrame:
    """Read the stored extract as raw registry records. Its files use the same headers as a delivered extract."""
    return (
        store[tables.P2_EXTRACT]
        .read()
        .withColumnsRenamed({header: name for name, header in P2_HEADERS.items()})
    )
