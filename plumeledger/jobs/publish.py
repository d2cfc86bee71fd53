"""Publish results as SQL views, dashboard snapshots of those views, and a CSV report."""

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from plumeledger.jobs import tables
from plumeledger.jobs.concurrency import run_concurrently
from plumeledger.jobs.names import register_tables, get_qualified_name
from plumeledger.reporting import views
from plumeledger.reporting.top_emitters import build_report_lines
from plumeledger.sources.stored import Store, TableSpec

# Dashboard display names for the gap view's columns.
DISPLAY_NAMES = {
    "facility_name": "Facility Name",
    "province": "Province",
    "naics_description": "NAICS Description",
    "latest_year_co2e_tonnes": "Latest Year CO2e tonnes",
    "has_p2_plan": "Has P2 Plan",
    "three_year_emissions_trend_pct": "3 Year Emissions Trend PCT",
}

# Snapshot table for each view. The dashboard's data model supports only string, bigint, double and boolean.
DASHBOARD_COPIES = {
    view: TableSpec(f"dashboard/{view}", schema, "import_dashboard")
    for view, schema in {
        views.GAP_VIEW: """ghgrp_id string, `Facility Name` string, `Province` string, `NAICS Description` string,
            latest_year bigint, `Latest Year CO2e tonnes` double, `3 Year Emissions Trend PCT` double,
            trend_baseline_flag string, `Has P2 Plan` bigint, has_p2_activity boolean, emitter_tier string""",
        views.SECTOR_VIEW: """naics_description string, facility_count bigint, total_co2e_tonnes double,
            avg_co2e_tonnes double, pct_with_p2_plan double, avg_3yr_trend_pct double""",
        views.PROVINCE_VIEW: """province string, facility_count bigint, total_co2e_tonnes double,
            pct_with_p2_plan double""",
        views.GAS_VIEW: "year bigint, gas_type string, total_co2e_tonnes double, reporting_facility_count bigint",
    }.items()
}

TOP_EMITTERS_REPORT = TableSpec(
    "reports/top_emitters",
    """province string, line_number bigint, ghgrp_id string, facility_name string, naics_description string,
       latest_year_co2e_tonnes decimal(18,2), co2e_text string, plan_text string, activity_text string,
       run_date string""",
    "export_top_emitters",
    "csv",
)


def publish_views(store: Store, database: str | None = None) -> None:
    """Register the warehouse tables and create or replace the four views over the enriched table and gas facts.

    With a ``database``, the views persist in the catalog for other sessions and SQL clients; otherwise
    they are session-scoped temporary views. They keep serving the previous data while a refresh is
    running, and switch to the new data once it succeeds.
    """
    for spec in (tables.ENRICHED, tables.GAS_FACTS):
        store[spec].require()
    register_tables(store, database)
    template_params = {
        "enriched": get_qualified_name("fact_facility_enriched", database),
        "gas_facts": get_qualified_name("fact_emissions_by_gas", database),
        "facility": "facility_id",
        "keys": "facility_id, ghgrp_id",
    }
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    statements = [
        f"CREATE OR REPLACE {view_type} {get_qualified_name(view, database)} AS {definition.format(**template_params)}"
        for view, definition in views.VIEW_DEFINITIONS.items()
    ]
    run_concurrently(
        store.spark, *[partial(store.spark.sql, statement) for statement in statements]
    )


def get_facility_breakdowns(
    spark: SparkSession, database: str | None = None
) -> DataFrame:
    """Drill down from the gap view to each facility's emissions by gas and by source, using the registered tables."""
    return spark.sql(f"""WITH facts AS (
                SELECT facility_id, 'gas' AS breakdown, gas_type AS category, year, quantity_co2e_tonnes
                FROM {get_qualified_name("fact_emissions_by_gas", database)}
                UNION ALL
                SELECT facility_id, 'source', source_category, year, quantity_co2e_tonnes
                FROM {get_qualified_name("fact_emissions_by_source", database)}
            ), yearly AS (
                SELECT facility_id, breakdown, category, year, count(*) AS facts, sum(quantity_co2e_tonnes) AS tonnes
                FROM facts GROUP BY ALL
            )
            SELECT facility_id, dimension.ghgrp_id, naics_code, emitter_tier, has_p2_plan, latest_year, breakdown,
                   category, sum(facts) AS fact_count, sum(tonnes) AS total_co2e_tonnes,
                   sum(tonnes) FILTER (WHERE year = latest_year) AS latest_co2e_tonnes
            FROM {get_qualified_name(views.GAP_VIEW, database)}
            JOIN {get_qualified_name("dim_facility", database)} AS dimension USING (facility_id)
            JOIN yearly USING (facility_id)
            GROUP BY ALL""")


def compute_view_totals(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Return the row count and total CO2e of each published view. The three facility views' totals must match."""

    def summarize_view(view: str) -> DataFrame:
        co2e_column = (
            "latest_year_co2e_tonnes" if view == views.GAP_VIEW else "total_co2e_tonnes"
        )
        return spark.sql(f"""SELECT '{view}' AS view_name, count(*) AS row_count,
                       CAST(sum({co2e_column}) AS DECIMAL(38, 2)) AS total_co2e_tonnes
                FROM {get_qualified_name(view, database)}""")

    return reduce(DataFrame.unionByName, map(summarize_view, views.VIEW_DEFINITIONS))


def import_dashboard(store: Store, database: str | None = None) -> DataFrame:
    """Atomically overwrite the dashboard snapshots of the four published views and return the gap view snapshot."""

    def snapshot_view(view: str, staging: Store) -> None:
        df = store.spark.table(get_qualified_name(view, database))
        staging[DASHBOARD_COPIES[view]].replace(
            df.withColumnsRenamed(DISPLAY_NAMES if view == views.GAP_VIEW else {})
        )

    with store.together() as staging:
        run_concurrently(
            store.spark,
            *[partial(snapshot_view, view, staging) for view in DASHBOARD_COPIES],
        )
    return store[DASHBOARD_COPIES[views.GAP_VIEW]].read()


def export_top_emitters(
    store: Store,
    enriched_df: DataFrame,
    provinces: str | Collection[str] | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Export the report for one, several or all provinces as CSV. Sorting the files by name gives report order."""
    report_table = store[TOP_EMITTERS_REPORT]
    report_table.replace(build_report_lines(enriched_df, provinces, run_date))
    return report_table.read()
