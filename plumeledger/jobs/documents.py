"""Load the clean registry rows into a JSON document collection."""

import logging

from plumeledger.jobs import tables
from plumeledger.sources.stored import Store

log = logging.getLogger(__name__)


def load_p2_documents(store: Store) -> dict[str, int]:
    """Overwrite the collection with one five-field document per clean row, linked or not. Returns the count."""
    document_count = store[tables.P2_DOCUMENTS].replace(
        store[tables.CLEAN_P2_ROWS].read()
    )
    log.info("Stored %d P2 documents.", document_count)
    return {tables.P2_DOCUMENTS.name: document_count}
