"""Input configuration for the three extracts that a refresh reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from plumeledger.cleaning.registry import fill_blank_flags_true
from plumeledger.config import DATASET_HEADERS, DATASET_TABLES, HeaderMap
from plumeledger.jobs.fetch import read_p2_extract
from plumeledger.ledger import Ledger
from plumeledger.sources.csv_files import read_csv_extracts
from plumeledger.sources.extracts import require_columns, table_path
from plumeledger.sources.stored import Store


@dataclass(frozen=True)
class Inputs:
    """Location and read options for the ``gas_reports``, ``source_reports`` and ``p2_records`` extracts.

    Each is read from ``<table>.parquet`` or, if ``csv`` is set, from the published ``<table>.csv`` using ``headers``.
    If ``from_pages`` is set, registry records come from the extract fetched from the folder's ``p2_pages``.
    If ``blank_is_true`` is set, blank plan and activity flags default to true instead of false.
    """

    folder: str
    csv: bool = False
    headers: Mapping[str, HeaderMap] = field(default_factory=lambda: DATASET_HEADERS)
    from_pages: bool = False
    blank_is_true: bool = False

    def open(self, store: Store) -> Ledger:
        """Load the extracts into a ``Ledger``. Fails fast if required columns are missing, listing all of them."""
        extracts = {"p2_records": read_p2_extract(store)} if self.from_pages else {}
        headers_by_table = {
            table: self.headers[dataset]
            for dataset, table in DATASET_TABLES.items()
            if table not in extracts
        }
        if self.csv:
            headers_by_path = {
                f"{self.folder}/{table}.csv": headers
                for table, headers in headers_by_table.items()
            }
            extracts.update(
                zip(headers_by_table, read_csv_extracts(store.spark, headers_by_path))
            )
        else:
            extracts.update(
                {
                    table: store.spark.read.parquet(table_path(self.folder, table))
                    for table in headers_by_table
                }
            )
            require_columns(
                {
                    table: (extracts[table], columns)
                    for table, columns in headers_by_table.items()
                }
            )
        if self.blank_is_true:
            extracts["p2_records"] = fill_blank_flags_true(extracts["p2_records"])
        return Ledger.of(**extracts)
