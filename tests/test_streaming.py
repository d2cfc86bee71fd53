"""Check that each stream matches its batch SQL on edge-case data, across micro-batches, a crash and a restart."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from plumeledger import Ledger, cli
from plumeledger.sources.extracts import stream_table
from plumeledger.sources.stored import Store, StoredTable
from plumeledger.streaming import facilities, registry, revisions
from plumeledger.streaming.runner import await_all
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    append_raw_file,
    create_ledger,
    make_record,
    make_report,
    revision,
    run_duckdb_query,
    collect_sorted_tuples,
)


def make_table_reader(spec):
    return lambda store: store[spec].read()


# Reference SQL query name -> (raw source table, function that starts the stream, output reader).
STREAMS = {
    "stream_p2_pages": (
        "p2_pages",
        registry.start_page_ingest,
        make_table_reader(registry.LIVE_RECORDS),
    ),
    "stream_facility_dimension": (
        "gas_reports",
        facilities.start_facility_dimension,
        make_table_reader(facilities.LIVE_FACILITIES),
    ),
    "stream_three_year_trend": (
        "gas_reports",
        facilities.start_three_year_trend,
        make_table_reader(facilities.LIVE_TREND),
    ),
    "stream_plan_gap": (
        "p2_records",
        registry.start_plan_gap,
        make_table_reader(registry.LIVE_PLAN_GAP),
    ),
    "stream_threshold_alerts": (
        "gas_revisions",
        revisions.start_threshold_alerts,
        make_table_reader(revisions.OPEN_ALERTS),
    ),
    "stream_revision_activity": (
        "gas_revisions",
        revisions.start_revision_activity,
        revisions.read_revision_activity,
    ),
}
STREAMS_WITH_LEDGER = ("stream_plan_gap", "stream_threshold_alerts")


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def store(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.session.timeZone", "America/Vancouver")
    return Store(session, str(tmp_path / "store"))


def copy_to_landing(source_dir, table, file_slice, landing_dir):
    target_dir = landing_dir / f"{table}.parquet"
    target_dir.mkdir(exist_ok=True)
    for file in sorted(Path(source_dir, f"{table}.parquet").iterdir())[file_slice]:
        shutil.copy(file, target_dir)


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_after_crash_is_exactly_once(
    odd, store, tmp_path, monkeypatch, name
):
    table, start_stream, read_output = STREAMS[name]
    static_inputs = (
        [Ledger.open(store.spark, odd)] if name in STREAMS_WITH_LEDGER else []
    )

    def run_stream():
        await_all(
            start_stream(
                store,
                stream_table(store.spark, str(tmp_path), table, files_per_batch=1),
                *static_inputs,
            )
        )

    def inject_crash_after(write):
        def write_and_crash(*args, **kwargs):
            write(*args, **kwargs)
            raise RuntimeError("crashed before the batch was committed")

        return write_and_crash

    copy_to_landing(odd, table, slice(2, 3), tmp_path)
    run_stream()
    copy_to_landing(odd, table, slice(0, 2), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        for method_name in (
            "append",
            "replace" if name == "stream_plan_gap" else "upsert",
        ):
            patch.setattr(
                StoredTable,
                method_name,
                inject_crash_after(getattr(StoredTable, method_name)),
            )
        run_stream()
    run_stream()
    assert_same_rows(read_output(store).toArrow(), run_duckdb_query(name, odd))


def test_bad_pages_are_quarantined_once_across_restarts(odd, store, tmp_path):
    for file_slice in (slice(0, 1), slice(1, 3), slice(0, 0)):
        copy_to_landing(odd, "p2_pages", file_slice, tmp_path)
        cli.main(["stream", "pages", str(tmp_path), store.root])
    bad_page_count = sum(
        run_duckdb_query("fetch_completeness", odd)["bad_pages"].to_pylist()
    )
    assert (
        store[registry.BAD_PAGES].read("problem IS NOT NULL").count()
        == bad_page_count
        > 0
    )


def test_stream_with_trigger_interval_keeps_running_and_preserves_session_conf(
    store, tmp_path
):
    original_conf = store.spark.conf.getAll
    append_raw_file(
        tmp_path, "gas_reports", [make_report("A", 2024, facility_name="New")]
    )
    reports_stream = stream_table(store.spark, str(tmp_path), "gas_reports")
    (query,) = facilities.start_facility_dimension(
        store, reports_stream, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_raw_file(
            tmp_path, "gas_reports", [make_report("A", 2010, facility_name="Old")]
        )
        # Wait twice: the first call may return after a trigger that listed the directory just before the file landed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        store[facilities.LIVE_FACILITIES].read(), "facility_name", "report_count"
    ) == [("New", 2)]
    assert store.spark.conf.getAll == original_conf


def test_retracted_alert_is_not_reopened_by_redelivery(store, tmp_path):
    ledger = create_ledger(
        store.spark, [make_report("A", 2024, 90_000), make_report("B", 2024, 100_000)]
    )

    def ingest_and_get_alerts(*new_revisions):
        append_raw_file(tmp_path, "gas_revisions", new_revisions)
        revisions_stream = stream_table(store.spark, str(tmp_path), "gas_revisions")
        await_all(revisions.start_threshold_alerts(store, revisions_stream, ledger))
        return collect_sorted_tuples(
            store[revisions.OPEN_ALERTS].read(), "ghgrp_id", "direction"
        )

    alerting_revision = revision(1, 1, "A", 2024, "99999.995")
    assert ingest_and_get_alerts(
        alerting_revision, revision(2, 1, "B", 2024, 200_000, withdrawn=True)
    ) == [("A", "entered"), ("B", "left")]
    assert (
        ingest_and_get_alerts(revision(3, 2, "A", 2024, 95_000))
        == ingest_and_get_alerts(alerting_revision)
        == [("B", "left")]
    )


def test_micro_batch_does_not_read_or_write_unchanged_facilities(
    store, tmp_path, monkeypatch
):
    reports = [
        make_report(f"F{npri_id}", 2021, 100_000, npri_id=npri_id)
        for npri_id in range(1, 41)
    ]
    ledger = create_ledger(store.spark, reports)
    original_read = StoredTable.read

    def ingest_batch(new_reports, new_records):
        append_raw_file(tmp_path, "gas_reports", new_reports)
        append_raw_file(tmp_path, "p2_records", new_records)
        await_all(
            facilities.start_three_year_trend(
                store, stream_table(store.spark, str(tmp_path), "gas_reports")
            )
        )
        await_all(
            registry.start_plan_gap(
                store, stream_table(store.spark, str(tmp_path), "p2_records"), ledger
            )
        )

    def read_summary_only(table):
        assert table.spec == registry.LIVE_PLAN_GAP
        return original_read(table)

    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "read", read_summary_only)
        ingest_batch(reports, [make_record(npri_id, 2021) for npri_id in range(1, 31)])
        ingest_batch(
            [make_report("F7", 2024, 150_000)],
            [make_record(7, 2024, "true"), make_record(8, 2020, "true")],
        )
    for spec in (facilities.LIVE_TREND, registry.LIVE_FLAGS):
        assert collect_sorted_tuples(
            store.spark.read.parquet(store[spec].folders()[-1]), "ghgrp_id"
        ) == [("F7",)]
    assert (
        collect_as_dict(
            store[facilities.LIVE_TREND].read(),
            "ghgrp_id",
            "three_year_emissions_trend_pct",
        )["F7"]
        == 50
    )
    assert collect_sorted_tuples(store[registry.LIVE_PLAN_GAP].read()) == [
        (None, 40, 10, 39, 3_900_000)
    ]


def test_plan_gap_uses_no_pandas_state_operator_and_duplicates_add_no_state(
    store, tmp_path
):
    # Synthetic data with duplicates, null keys and years, a late-arriving record and one that matches only by name.
    reports = [
        make_report(name, 2024, 100_000, npri_id=npri_id)
        for npri_id, name in enumerate(["A", "B", "C", None], 1)
    ]
    first_batch = [
        make_record(1, 2022, "true"),
        make_record(1, 2022, "true"),
        make_record(2, None, None),
        make_record(None, 2024, "true"),
    ]
    second_batch = [
        make_record(1, 2023),
        make_record(1, 2021, "true"),
        make_record(None, 2020, "true", facility_name="plant b"),
    ]
    ledger = create_ledger(store.spark, reports)

    def ingest_batch(records):
        append_raw_file(tmp_path, "p2_records", records)
        (query,) = registry.start_plan_gap(
            store, stream_table(store.spark, str(tmp_path), "p2_records"), ledger
        )
        await_all([query])
        return query.lastProgress["stateOperators"]

    def read_outputs():
        return [
            collect_sorted_tuples(store[spec].read())
            for spec in (registry.LIVE_FLAGS, registry.LIVE_PLAN_GAP)
        ]

    ingest_batch([])
    assert read_outputs() == [[], [(None, 3, 3, 3, 300_000)]]
    ingest_batch(first_batch)
    assert read_outputs() == [
        [("A", 2022, True, False), ("B", None, False, False)],
        [(None, 3, 1, 2, 200_000)],
    ]
    ingest_batch(
        [*second_batch, make_record(3, 2024, "true"), make_record(4, 2024, "true")]
    )
    state_operators = ingest_batch(second_batch)
    assert read_outputs() == [
        [("A", 2023, False, False), ("B", 2020, True, False), ("C", 2024, True, False)],
        [(None, 3, 0, 1, 100_000)],
    ]
    assert state_operators and not any(
        operator["numRowsUpdated"] for operator in state_operators
    )
    assert not any("Pandas" in operator["operatorName"] for operator in state_operators)
