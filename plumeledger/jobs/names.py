"""Register the warehouse tables as views in the Spark SQL catalog.

Each view points to a table's current directories. Jobs that write those tables also refresh the views,
so dependent objects, such as the reporting views, stay up to date without being republished.
"""

import logging
from functools import partial

from plumeledger.functions.quoting import identifier, literal
from plumeledger.jobs import tables
from plumeledger.jobs.concurrency import run_concurrently
from plumeledger.sources.filesystem import Location
from plumeledger.sources.stored import Store

log = logging.getLogger(__name__)

CATALOG_TABLES = {
    "dim_facility": tables.DIM_FACILITY,
    "fact_emissions_by_gas": tables.GAS_FACTS,
    "fact_emissions_by_source": tables.SOURCE_FACTS,
    "fact_facility_enriched": tables.ENRICHED,
}
# Spark config key that records which store the session's temporary views belong to.
_SESSION_STORE_KEY = "plumeledger.namedStore"


def get_qualified_name(name: str, database: str | None = None) -> str:
    """Return the SQL name of a published table or view, qualified with ``database`` if given."""
    return f"{identifier(database)}.{name}" if database else name


def register_tables(store: Store, database: str | None = None) -> None:
    """Register the store's warehouse tables as views in ``database``, or as temporary views if it is None."""
    _register_table_locations(store, database)
    if database is None:
        store.spark.conf.set(_SESSION_STORE_KEY, store.root)
    elif not (marker_file := _get_databases_location(store) / database).exists():
        marker_file.create_file()


def refresh_table_locations(store: Store) -> None:
    """Point all of the store's registered views at the current table directories. No-op for a staged store."""
    if store.group:
        return
    if store.spark.conf.get(_SESSION_STORE_KEY, None) == store.root:
        _register_table_locations(store, None)
    for database in _get_databases_location(store).names():
        view_name = get_qualified_name("fact_facility_enriched", database)
        catalog = store.spark.catalog
        if (
            catalog.tableExists(view_name)
            and catalog.getTable(view_name).description
            == _get_databases_location(store).qualified()
        ):
            _register_table_locations(store, database)
        else:
            log.warning(
                "This session's catalog has no tables of %s in the database %s.",
                store.root,
                database,
            )


def _register_table_locations(store: Store, database: str | None) -> None:
    def register_view(name: str) -> None:
        if (table := store[CATALOG_TABLES[name]]).exists():
            store.spark.sql(
                f"CREATE OR REPLACE {view_type} {get_qualified_name(name, database)} COMMENT {owner_comment} AS {table.as_sql()}"
            )

    view_type = "VIEW" if database else "TEMPORARY VIEW"
    owner_comment = literal(_get_databases_location(store).qualified())
    run_concurrently(
        store.spark, *[partial(register_view, name) for name in CATALOG_TABLES]
    )


def _get_databases_location(store: Store) -> Location:
    return Location(store.spark, f"{store.root}/_databases")
