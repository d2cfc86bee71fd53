"""Build the facility-year panel table for analysts from the raw extracts."""

from pyspark.sql import DataFrame

from plumeledger.analysis.histories import build_attribute_history
from plumeledger.analysis.panel import build_facility_year_panel
from plumeledger.ledger import Ledger
from plumeledger.reconcile.flags import compute_yearly_statuses
from plumeledger.sources.scratch import materialize
from plumeledger.sources.stored import Store, TableSpec

PANEL = TableSpec(
    "analysis/facility_year_panel",
    """ghgrp_id string, year int, facility_name string, province string, naics_code string,
       reported_co2e_tonnes decimal(18,2), filled_co2e_tonnes double, p2_year int, has_p2_plan boolean,
       has_p2_activity boolean""",
    "write_panel",
)


def write_panel(store: Store, ledger: Ledger) -> DataFrame:
    """Overwrite the facility-year panel table and return it."""
    statuses_df = compute_yearly_statuses(ledger.p2_records, ledger.facilities)
    attribute_history_df = build_attribute_history(ledger.gas_reports)
    store[PANEL].replace(
        build_facility_year_panel(
            materialize(ledger.totals), attribute_history_df, statuses_df
        )
    )
    return store[PANEL].read()
