"""Specs for the tables written by the batch jobs."""

from plumeledger.config import P2_HEADERS
from plumeledger.sources.extracts import P2_COLUMNS, SCHEMAS, text_schema
from plumeledger.sources.stored import TableSpec

FACILITY_COLUMNS = """ghgrp_id string, facility_name string, npri_id bigint, province string, naics_code string,
                      naics_description string, last_year int"""
_GAS_MEASURES = (
    "gas_type string, quantity_tonnes decimal(18,2), quantity_co2e_tonnes decimal(18,2)"
)
_SOURCE_MEASURES = "source_category string, quantity_co2e_tonnes decimal(18,2)"
_FLAGS = "has_p2_plan boolean, has_p2_activity boolean"

P2_EXTRACT = TableSpec(
    "extract/p2_records",
    f"fetch_id bigint, {text_schema(P2_HEADERS.get(name, name) for name in P2_COLUMNS)}",
    "fetch_p2_extract",
    "csv",
)
INCOMPLETE_FETCHES = TableSpec(
    "quarantine/incomplete_fetches",
    "fetch_id bigint, landed_pages bigint, bad_pages bigint, counted_pages bigint, record_count bigint",
    "fetch_p2_extract",
)
REFUSED_FILES = TableSpec(
    "quarantine/refused_files",
    f"{SCHEMAS['landed_files']}, path string, missing_columns string",
    "refresh_from_files",
)

CLEAN_FACILITIES = TableSpec(
    "clean/dim_facility",
    f"facility_id bigint, {FACILITY_COLUMNS}",
    "prepare_clean_layer",
    "csv",
)
CLEAN_GAS_FACTS = TableSpec(
    "clean/fact_emissions_by_gas",
    f"facility_id bigint, ghgrp_id string, year int, {_GAS_MEASURES}",
    "prepare_clean_layer",
    "csv",
)
CLEAN_SOURCE_FACTS = TableSpec(
    "clean/fact_emissions_by_source",
    f"facility_id bigint, ghgrp_id string, year int, {_SOURCE_MEASURES}",
    "prepare_clean_layer",
    "csv",
)
CLEAN_P2_ROWS = TableSpec(
    "clean/p2_activities",
    f"""facility_id bigint, ghgrp_id string, match_method string, npri_id bigint, year int,
        facility_name string, {_FLAGS}""",
    "prepare_clean_layer",
    "csv",
)
CLEANING_AUDIT = TableSpec(
    "audit/cleaning",
    "stage string, metric string, row_count bigint",
    "prepare_clean_layer",
)

DIM_FACILITY = TableSpec(
    "warehouse/dim_facility", CLEAN_FACILITIES.schema, "load_warehouse"
)
GAS_FACTS = TableSpec(
    "warehouse/fact_emissions_by_gas",
    f"row_id bigint, facility_id bigint, year int, {_GAS_MEASURES}",
    "load_warehouse",
    partition_by=("year",),
)
SOURCE_FACTS = TableSpec(
    "warehouse/fact_emissions_by_source",
    f"row_id bigint, facility_id bigint, year int, {_SOURCE_MEASURES}",
    "load_warehouse",
    partition_by=("year",),
)
ENRICHED = TableSpec(
    "warehouse/fact_facility_enriched",
    """facility_id bigint, ghgrp_id string, facility_name string, province string, naics_description string,
       latest_year int, latest_year_co2e_tonnes decimal(18,2), three_year_emissions_trend_pct decimal(10,2),
       trend_baseline_flag string, has_p2_plan int, has_p2_activity int, load_timestamp timestamp""",
    "reconcile_facilities",
)
REJECTED_FACILITIES = TableSpec(
    "quarantine/dim_facility",
    f"{CLEAN_FACILITIES.schema}, reason string",
    "load_warehouse",
)
REJECTED_GAS_FACTS = TableSpec(
    "quarantine/fact_emissions_by_gas",
    f"{CLEAN_GAS_FACTS.schema}, reason string",
    "load_warehouse",
)
REJECTED_SOURCE_FACTS = TableSpec(
    "quarantine/fact_emissions_by_source",
    f"{CLEAN_SOURCE_FACTS.schema}, reason string",
    "load_warehouse",
)

P2_DOCUMENTS = TableSpec(
    "documents/facility_p2_activities",
    f"facility_id bigint, npri_id bigint, year int, {_FLAGS}",
    "load_p2_documents",
    "json",
    key=("npri_id", "year"),
)
