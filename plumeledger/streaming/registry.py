"""Streaming jobs that ingest registry pages and update the plan gap from registry records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeledger.cleaning.registry import FLAGS, link_to_facilities, parse_records
from plumeledger.config import P2_HEADERS
from plumeledger.functions import cells
from plumeledger.ledger import Ledger
from plumeledger.reconcile.flags import unpack_status, pack_status
from plumeledger.reporting.headline import gap_measures, is_top_emitter
from plumeledger.sources.extracts import SCHEMAS, text_schema
from plumeledger.sources.pages import flatten_pages, parse_pages
from plumeledger.sources.scratch import materialize
from plumeledger.sources.stored import Store, TableSpec
from plumeledger.streaming.runner import (
    pre_aggregate,
    computing_once,
    deduplicate_stream,
    start_stream,
)

LIVE_RECORDS = TableSpec(
    "live/p2_records", text_schema(P2_HEADERS), "start_page_ingest"
)
BAD_PAGES = TableSpec(
    "quarantine/p2_pages", f"{SCHEMAS['p2_pages']}, problem string", "start_page_ingest"
)
LIVE_FLAGS = TableSpec(
    "live/p2_flags",
    "ghgrp_id string, p2_year int, has_p2_plan boolean, has_p2_activity boolean",
    "start_plan_gap",
    key=("ghgrp_id",),
)
LIVE_PLAN_GAP = TableSpec(
    "live/plan_gap",
    "province string, top_emitters bigint, no_record bigint, no_plan bigint, no_plan_co2e_tonnes decimal(38,2)",
    "start_plan_gap",
)


def start_page_ingest(
    store: Store, pages: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Parse each page once, append new records to ``LIVE_RECORDS`` and quarantine invalid pages in ``BAD_PAGES``."""
    records_table = store[LIVE_RECORDS].create_if_absent()
    quarantine_table = store[BAD_PAGES].create_if_absent()
    bad_page = F.when(
        F.isnotnull("problem"), F.struct(*pages.columns, "problem")
    ).alias("bad_page")
    flattened = flatten_pages(parse_pages(pages), bad_page).filter(
        "index IS NOT NULL OR bad_page IS NOT NULL"
    )

    @computing_once
    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_table.append(batch_df.filter("bad_page IS NULL"), batch_id)
        quarantine_table.append(
            batch_df.filter("bad_page IS NOT NULL").select("bad_page.*"), batch_id
        )

    deduplicated = deduplicate_stream(
        flattened.select(*cells.text_columns(*P2_HEADERS), "bad_page")
    )
    return [start_stream(store, "p2_pages", deduplicated, route_batch, every)]


def start_plan_gap(
    store: Store, records: DataFrame, ledger: Ledger, every: str | None = None
) -> list[StreamingQuery]:
    """Incrementally update ``LIVE_FLAGS`` and the per-province ``LIVE_PLAN_GAP`` against the ledger's static reports.

    State holds each facility's years and flags. Each batch upserts the changed flags and applies the
    resulting deltas to the summary.
    """
    facilities = materialize(ledger.facilities)
    top_emitters = facilities.join(ledger.trend, "ghgrp_id").filter(is_top_emitter())
    top_emitters = materialize(
        top_emitters.select("ghgrp_id", "province", "latest_year_co2e_tonnes")
    )
    flags_table = store[LIVE_FLAGS].create_if_absent()
    summary_table = store[LIVE_PLAN_GAP]
    if not summary_table.exists():
        summary_table.replace(
            _summarize_gap_by_province(
                top_emitters.withColumn("standing", F.lit(None).cast("int"))
            )
        )

    @computing_once
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        flags_table.upsert(batch_df.select("ghgrp_id", *unpack_status()))
        current_summary = summary_table.read()
        changed_emitters = batch_df.join(top_emitters, "ghgrp_id")
        measures = current_summary.columns[1:]
        signed = changed_emitters.selectExpr(
            *top_emitters.columns,
            "stack(2, 1, standing, -1, earlier) AS (sign, standing)",
        )
        deltas = _summarize_gap_by_province(signed, "sign").selectExpr(
            "province", *[f"sign * {m}" for m in measures]
        )
        combined = current_summary.union(deltas)
        summary_table.replace(
            combined.groupBy("province").agg(*[F.sum(m).alias(m) for m in measures]),
            batch_id=batch_id,
        )

    return [
        start_stream(
            store,
            "plan_gap",
            _stream_status_updates(records, facilities),
            merge_batch,
            every,
        )
    ]


def _stream_status_updates(records: DataFrame, facilities: DataFrame) -> DataFrame:
    """Emit facilities with a newer record, with their current (``standing``) and previous (``earlier``) status.

    ``earlier`` is null for a facility's first status. Each distinct status is stored once, with the
    timestamp of the batch that first contained it, so state holds at most four per facility and year
    regardless of duplicate records.
    """
    parsed = parse_records(records)
    site_statuses = pre_aggregate(
        parsed.select(
            "npri_id", "facility_name", pack_status(*FLAGS).alias("standing")
        ),
        "standing",
        "max",
    )
    linked = (
        link_to_facilities(site_statuses, facilities, parsed)
        .select("ghgrp_id", "standing")
        .dropna()
    )
    return (
        pre_aggregate(linked, "standing", "max")
        .dropDuplicates()
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("ghgrp_id")
        .agg(F.collect_list(F.struct("standing", "batch_time")).alias("seen"))
        .selectExpr(
            "ghgrp_id",
            "array_max(seen.standing) AS standing",
            "array_max(filter(seen, one -> one.batch_time <> current_timestamp()).standing) AS earlier",
        )
        .filter("earlier IS NULL OR standing > earlier")
    )


def _summarize_gap_by_province(top_emitters: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate gap measures by province and ``group_cols``. A null ``standing`` means the emitter has no record."""
    flagged = top_emitters.select("*", *unpack_status()).withColumns(
        {
            "has_p2_record": F.isnotnull("standing"),
            "has_p2_plan": F.expr("coalesce(int(has_p2_plan), 0)"),
        }
    )
    return flagged.groupBy("province", *group_cols).agg(*gap_measures())
