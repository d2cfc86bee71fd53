"""Streaming jobs that derive threshold alerts and weekly activity from gas revisions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeledger.corrections.revisions import (
    get_latest_revision_totals,
    detect_threshold_crossings,
)
from plumeledger.functions import cells
from plumeledger.ledger import Ledger
from plumeledger.sources.scratch import materialize
from plumeledger.sources.stored import Store, TableSpec
from plumeledger.streaming.runner import deduplicate_stream, start_stream

LATENESS_THRESHOLD = timedelta(days=31)

OPEN_ALERTS = TableSpec(
    "live/threshold_alerts",
    """ghgrp_id string, year int, revision_id bigint, original_co2e_tonnes decimal(18,2),
       revised_co2e_tonnes decimal(18,2), direction string""",
    "start_threshold_alerts",
    key=("ghgrp_id", "year"),
)
# Each batch appends partial counts, which are summed on read.
_REVISION_ACTIVITY = TableSpec(
    "live/revision_activity",
    "week_start date, province string, revision_count bigint, withdrawal_count bigint, late_count bigint",
    "start_revision_activity",
)


def start_threshold_alerts(
    store: Store, revisions: DataFrame, ledger: Ledger, every: str | None = None
) -> list[StreamingQuery]:
    """Maintain ``OPEN_ALERTS``, the facility-years whose latest revision crosses the top-emitter threshold.

    Original totals come from the ledger's gas reports. An alert is deleted when a newer revision reverses it.
    """
    alerts_table = store[OPEN_ALERTS].create_if_absent()
    original_totals = materialize(ledger.totals)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        alerts_table.upsert(
            detect_threshold_crossings(batch_df, original_totals),
            deleted=F.isnull("direction"),
        )

    return [
        start_stream(
            store,
            "threshold_alerts",
            get_latest_revision_totals(revisions),
            upsert_batch,
            every,
        )
    ]


def start_revision_activity(
    store: Store, revisions: DataFrame, every: str | None = None
) -> list[StreamingQuery]:
    """Count revisions, withdrawals and late publications by filing week and province, deduplicating redeliveries."""
    filed_revisions = revisions.filter("filed_at IS NOT NULL").select(
        "revision_id",
        "filed_at",
        "published_at",
        "withdrawn",
        *cells.text_columns("province")
    )
    delay_micros = F.unix_micros("published_at") - F.unix_micros("filed_at")
    table = store[_REVISION_ACTIVITY].create_if_absent()

    def append_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = batch_df.groupBy(
            _week_start_utc("filed_at").alias("week_start"), "province"
        ).agg(
            F.count("*").alias("revision_count"),
            F.count_if("withdrawn").alias("withdrawal_count"),
            F.count_if(
                delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
            ).alias("late_count"),
        )
        table.append(counts, batch_id)

    return [
        start_stream(
            store,
            "revision_activity",
            deduplicate_stream(filed_revisions),
            append_counts,
            every,
        )
    ]


def read_revision_activity(store: Store) -> DataFrame:
    """Sum the partial counts written by :func:`start_revision_activity` into one row per week and province."""
    partial_counts = store[_REVISION_ACTIVITY].read()
    return partial_counts.groupBy("week_start", "province").agg(
        *[F.sum(name).alias(name) for name in partial_counts.columns[2:]]
    )


def _week_start_utc(timestamp_col: str) -> Column:
    """Return the UTC week start date. Uses epoch days because ``date_trunc`` depends on the session time zone."""
    epoch_day = F.floor(
        F.unix_seconds(timestamp_col) / timedelta(days=1).total_seconds()
    ).cast("int")
    return F.trunc(F.date_from_unix_date(epoch_day), "week")
