"""Build the enriched table from the stored emissions facts and P2 documents."""

import logging
from datetime import datetime

from pyspark.sql import functions as F

from plumeledger.jobs import tables
from plumeledger.jobs.names import refresh_table_locations
from plumeledger.quality.constraints import require_one_row_each
from plumeledger.reconcile.enriched import enrich_facilities, with_load_timestamp
from plumeledger.reconcile.flags import compute_document_flags
from plumeledger.reconcile.totals import compute_totals_from_facts
from plumeledger.reconcile.trend import has_low_base, compute_latest_trend
from plumeledger.reporting.headline import is_top_emitter, lacks_plan
from plumeledger.sources.stored import Store, TableSpec

log = logging.getLogger(__name__)

LOW_BASE_REPORT = TableSpec(
    "reports/low_base_facilities",
    "facility_id bigint, ghgrp_id string, facility_name string, three_year_emissions_trend_pct decimal(10,2)",
    "reconcile_facilities",
    "csv",
)


def reconcile_facilities(
    store: Store,
    dimension: TableSpec = tables.DIM_FACILITY,
    gas_facts: TableSpec = tables.GAS_FACTS,
    documents: TableSpec = tables.P2_DOCUMENTS,
    loaded_at: datetime | None = None,
) -> dict[str, int]:
    """Rebuild the enriched table from the dimension, gas facts and P2 documents, and return summary counts.

    The table is overwritten only if the new data has exactly one row per facility. Facilities whose
    trend is computed from a low baseline are written to ``LOW_BASE_REPORT``.
    """
    join_key = "facility_id"
    target = store[tables.ENRICHED]
    dim_df = store[dimension].read()
    trend_df = compute_latest_trend(
        compute_totals_from_facts(store[gas_facts].read(), join_key), join_key
    )
    enriched_df = enrich_facilities(
        dim_df, trend_df, compute_document_flags(store[documents].read()), join_key
    )
    facility_count = target.replace(
        with_load_timestamp(enriched_df, loaded_at),
        validate=lambda df: require_one_row_each(
            df, dim_df, join_key, tables.ENRICHED.name
        ),
    )
    refresh_table_locations(store)

    stored_df = target.read()
    low_base_count = store[LOW_BASE_REPORT].replace(stored_df.filter(has_low_base()))
    top_count, no_plan_count = (
        stored_df.filter(is_top_emitter())
        .agg(F.count("*"), F.count_if(lacks_plan()))
        .first()
    )
    log.info(
        "Reconciled %d facilities; %d have a trend from a low base.",
        facility_count,
        low_base_count,
    )
    if top_count:
        log.info(
            "%d of %d top emitters (%.1f%%) have no documented plan.",
            no_plan_count,
            top_count,
            100 * no_plan_count / top_count,
        )
    return {
        "facilities": facility_count,
        "low_base": low_base_count,
        "top_emitters": top_count,
        "no_plan": no_plan_count,
    }
