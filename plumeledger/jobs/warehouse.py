"""Load the clean layer into the typed star schema."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeledger.functions.numbers import QUANTITY_TYPE, total
from plumeledger.jobs import tables
from plumeledger.jobs.concurrency import run_concurrently
from plumeledger.jobs.names import refresh_table_locations
from plumeledger.operators.lookup import lookup_join
from plumeledger.quality import constraints
from plumeledger.sources.scratch import materialize
from plumeledger.sources.stored import Store, TableSpec

log = logging.getLogger(__name__)

# Maps each loaded warehouse table to the quarantine table for its rejected rows.
QUARANTINE_TABLES = {
    tables.DIM_FACILITY: tables.REJECTED_FACILITIES,
    tables.GAS_FACTS: tables.REJECTED_GAS_FACTS,
    tables.SOURCE_FACTS: tables.REJECTED_SOURCE_FACTS,
}


def recreate_star_schema(store: Store) -> None:
    """Recreate the four warehouse tables as empty tables."""
    for spec in (*QUARANTINE_TABLES, tables.ENRICHED):
        store[spec].recreate()


def load_warehouse(store: Store) -> dict[str, int]:
    """Reload the dimension and then the facts from the clean layer, and return the row count written per table.

    Rows that violate a constraint are quarantined with a rejection reason rather than truncated or dropped.
    All four tables are replaced atomically, and the enriched table is left empty.
    """
    facilities_df, gas_facts_df, source_facts_df = (
        store[spec].read()
        for spec in (
            tables.CLEAN_FACILITIES,
            tables.CLEAN_GAS_FACTS,
            tables.CLEAN_SOURCE_FACTS,
        )
    )
    constraints.require_primary_key(
        facilities_df, "facility_id", tables.CLEAN_FACILITIES.name
    )

    with store.together() as staging:
        recreate_star_schema(staging)
        row_counts = _load_table(
            staging, tables.DIM_FACILITY, facilities_df, constraints.DIMENSION_RULES
        )
        dim_keys_df = (
            staging[tables.DIM_FACILITY]
            .read()
            .selectExpr("facility_id", "true AS facility_accepted")
        )

        def load_facts(
            spec: TableSpec, facts_df: DataFrame, rules: tuple[constraints.Rule, ...]
        ) -> dict[str, int]:
            return _load_table(
                staging,
                spec,
                materialize(lookup_join(facts_df, dim_keys_df, "facility_id")),
                rules,
            )

        for fact_counts in run_concurrently(
            store.spark,
            lambda: load_facts(tables.GAS_FACTS, gas_facts_df, constraints.GAS_RULES),
            lambda: load_facts(
                tables.SOURCE_FACTS, source_facts_df, constraints.SOURCE_RULES
            ),
        ):
            row_counts |= fact_counts
    refresh_table_locations(store)
    log.info("Loaded the warehouse: %s", row_counts)
    return row_counts


def summarize_load(store: Store) -> DataFrame:
    """Return the loaded and rejected row counts, distinct facility count and total CO2e of each table as stored."""

    def summarize_table(spec: TableSpec, quarantine_spec: TableSpec) -> DataFrame:
        df = store[spec].read()
        co2e_col = (
            F.lit(None).cast(QUANTITY_TYPE)
            if spec == tables.DIM_FACILITY
            else "quantity_co2e_tonnes"
        )
        return df.agg(
            F.lit(spec.name.rpartition("/")[2]).alias("table_name"),
            F.count("*").alias("loaded_rows"),
            store[quarantine_spec]
            .read()
            .select(F.count("*"))
            .scalar()
            .alias("rejected_rows"),
            F.count_distinct("facility_id").alias("facility_count"),
            total(co2e_col).alias("total_co2e_tonnes"),
        )

    return reduce(
        DataFrame.unionByName,
        [
            summarize_table(spec, quarantine_spec)
            for spec, quarantine_spec in QUARANTINE_TABLES.items()
        ],
    )


def prepare_facts_for_write(facts_df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and sort within partitions so single-facility queries skip most of each year's data."""
    return facts_df.withColumn(
        "row_id", F.monotonically_increasing_id() + 1
    ).sortWithinPartitions("year", "facility_id")


def _load_table(
    store: Store, spec: TableSpec, df: DataFrame, rules: tuple[constraints.Rule, ...]
) -> dict[str, int]:
    checked_df = df.withColumn("reason", constraints.rejection_reason_expr(rules))
    valid_df = checked_df.filter("reason = ''")
    loaded_count, rejected_count = run_concurrently(
        store.spark,
        lambda: store[spec].append(
            valid_df
            if spec == tables.DIM_FACILITY
            else prepare_facts_for_write(valid_df)
        ),
        lambda: store[QUARANTINE_TABLES[spec]].replace(
            checked_df.filter("reason <> ''")
        ),
    )
    return {spec.name: loaded_count, QUARANTINE_TABLES[spec].name: rejected_count}
