"""Streaming queries. Each processes all available data in a raw table and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from plumeledger.ledger import Ledger
from plumeledger.sources.extracts import stream_table
from plumeledger.sources.stored import Store
from plumeledger.streaming import facilities, registry, revisions
from plumeledger.streaming.runner import await_all


def stream_p2_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from the landed registry pages, deduplicated across overlapping pages and retries."""
    store = Store.temporary(spark)
    await_all(
        registry.start_page_ingest(store, stream_table(spark, data_dir, "p2_pages"))
    )
    return store[registry.LIVE_RECORDS].read()


def stream_facility_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's latest attributes from gas reports that may arrive out of order."""
    store = Store.temporary(spark)
    await_all(
        facilities.start_facility_dimension(
            store, stream_table(spark, data_dir, "gas_reports")
        )
    )
    return store[facilities.LIVE_FACILITIES].read()


def stream_three_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's latest total, trend and baseline flag from gas reports that may arrive out of order."""
    store = Store.temporary(spark)
    await_all(
        facilities.start_three_year_trend(
            store, stream_table(spark, data_dir, "gas_reports")
        )
    )
    return store[facilities.LIVE_TREND].read()


def stream_plan_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top emitters without a plan by province, updated as registry records arrive."""
    store = Store.temporary(spark)
    records_stream = stream_table(spark, data_dir, "p2_records")
    await_all(
        registry.start_plan_gap(store, records_stream, Ledger.open(spark, data_dir))
    )
    return store[registry.LIVE_PLAN_GAP].read()


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open alerts for facility-years that crossed the top-emitter threshold due to a correction."""
    store = Store.temporary(spark)
    revisions_stream = stream_table(spark, data_dir, "gas_revisions")
    await_all(
        revisions.start_threshold_alerts(
            store, revisions_stream, Ledger.open(spark, data_dir)
        )
    )
    return store[revisions.OPEN_ALERTS].read()


def stream_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate corrections by filing week and province, deduplicating redeliveries."""
    store = Store.temporary(spark)
    await_all(
        revisions.start_revision_activity(
            store, stream_table(spark, data_dir, "gas_revisions")
        )
    )
    return revisions.read_revision_activity(store)
