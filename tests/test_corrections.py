from datetime import UTC, datetime

import pytest

from plumeledger import Ledger, cli
from plumeledger.corrections import merge_documents, merge_facilities, merge_facts
from plumeledger.corrections.merge_facilities import RevisedReports
from plumeledger.corrections.revisions import restatement_history
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    append_raw_file,
    create_ledger,
    create_raw_df,
    make_record,
    make_report,
    revision,
    run_duckdb_query,
    collect_sorted_tuples,
)

REPORTS = [
    make_report("A", 2021, 100, npri_id=1),
    make_report("A", 2024, 150, npri_id=1),
    make_report("A", 2024, 150, npri_id=1),
    make_report("A", None, 1),
    make_report("B", 2024, 20, npri_id=2),
    make_report("C", 2023, 30, npri_id=3),
    make_report("D", 2020, 40),
]
RELEASES = [
    [
        revision(1, 1, "A", 2024, 200, npri_id=1),
        revision(2, 1, "B", 2024, 5, withdrawn=True),
        revision(3, 1, None, 2024),
    ],
    [
        revision(4, 2, "A", "2024.0", 250, npri_id=1),
        revision(5, 2, "N", 2025, 60, npri_id=3),
    ]
    * 2,
    # Late-arriving revisions: published last, but ordered before the others by filing.
    [
        revision(6, 3, "A", 2024, 999, filed=None),
        revision(0, 3, "B", 2024, 999, filed=1),
    ],
]
REVISIONS = [row for release in RELEASES for row in release]


@pytest.mark.parametrize("order", [[0, 1, 2, 1], [2, 1, 0, 0]])
def test_merge_revisions_is_order_independent_and_idempotent(spark, store, order):
    merge_facts.store_original_facts(
        store, create_raw_df(spark, "gas_reports", REPORTS)
    )
    for release_index in order:
        merge_facts.merge_revisions(
            store, create_raw_df(spark, "gas_revisions", RELEASES[release_index])
        )
    assert collect_sorted_tuples(
        merge_facts.read_revised_facts(store),
        "ghgrp_id",
        "year",
        "quantity_co2e_tonnes",
        "revision_id",
    ) == [
        ("A", 2021, 100, None),
        ("A", 2024, 250, 4),
        ("A", None, 1, None),
        ("C", 2023, 30, None),
        ("D", 2020, 40, None),
        ("N", 2025, 60, 5),
    ]
    assert collect_sorted_tuples(
        store[merge_facts.INVALID_REVISIONS].read(), "revision_id"
    ) == [(3,)]


def test_superseded_release_is_counted_but_does_not_change_totals(spark):
    history_df = restatement_history(
        create_raw_df(spark, "gas_reports", REPORTS),
        create_raw_df(spark, "gas_revisions", REVISIONS),
    )
    assert [row[1:] for row in collect_sorted_tuples(history_df)] == [
        (2024, 2, 200, -120),
        (2024, 1, 250, 50),
        (2025, 1, 60, 60),
        (2024, 2, 250, 0),
    ]


def test_surrogate_keys_are_stable_across_upserts_replays_and_retirement(spark, store):
    ledger = create_ledger(spark, REPORTS)

    def upsert_and_collect(revisions, published_after=None):
        revised_reports = RevisedReports(
            ledger.gas_reports,
            create_raw_df(spark, "gas_revisions", revisions),
            published_after,
        )
        return collect_sorted_tuples(
            merge_facilities.upsert_dimension(store, revised_reports),
            "facility_id",
            "ghgrp_id",
            "change_type",
        )

    merge_facilities.store_original_dimension(store, ledger)
    unchanged_rows = [
        (1, "A", "unchanged"),
        (3, "C", "unchanged"),
        (4, "D", "unchanged"),
    ]
    assert (
        upsert_and_collect(REVISIONS)
        == upsert_and_collect(REVISIONS)
        == sorted([*unchanged_rows, (2, "B", "retired"), (5, "N", "inserted")])
    )
    later_revisions = [revision(7, 4, "B", 2025, 1), revision(8, 4, "M", 2026, 1)]
    assert upsert_and_collect(
        REVISIONS + later_revisions, published_after=datetime(2026, 3, 28, tzinfo=UTC)
    ) == sorted(
        [
            *unchanged_rows,
            (2, "B", "updated"),
            (5, "N", "inserted"),
            (6, "M", "inserted"),
        ]
    )


def test_incremental_reconcile_matches_full_recompute(spark, store):
    ledger = create_ledger(spark, REPORTS, [make_record(3, 2024, "true")])
    merge_facilities.store_original_dimension(store, ledger)
    merge_facilities.store_original_enriched(store, ledger)
    revised_reports = RevisedReports(
        ledger.gas_reports, create_raw_df(spark, "gas_revisions", REVISIONS)
    )

    changes_df = merge_facilities.reconcile_incrementally(
        store, revised_reports, ledger.p2_records
    )
    assert collect_sorted_tuples(changes_df) == [
        ("A", "changed", 300, 200, 0, 250, 150, 0),
        ("B", "removed", 20, None, 0, None, None, None),
        ("C", "changed", 30, None, 1, 30, None, 0),
        ("N", "added", None, None, None, 60, None, 1),
    ]
    assert merge_facilities.reconcile_incrementally(
        store, revised_reports, ledger.p2_records
    ).isEmpty()

    manually_revised_reports = [
        row for row in REPORTS if row["report_year"] != "2024"
    ] + RELEASES[1][:2]
    expected_df = Ledger.of(
        gas_reports=create_raw_df(spark, "gas_reports", manually_revised_reports),
        p2_records=ledger.p2_records,
    ).enriched
    stored_df = (
        store[merge_facilities.REVISED_ENRICHED]
        .read()
        .drop("facility_id", "load_timestamp")
    )
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        expected_df, *stored_df.columns
    )


def test_revise_job_applies_new_releases_incrementally(spark, store, tmp_path):
    append_raw_file(tmp_path, "gas_reports", REPORTS)
    append_raw_file(tmp_path, "p2_records", [])
    append_raw_file(tmp_path, "gas_revisions", RELEASES[0])
    cli.main(["revise", str(tmp_path), store.root])
    append_raw_file(tmp_path, "gas_revisions", RELEASES[1] + RELEASES[2])
    cli.main(["revise", str(tmp_path), store.root, "--after", "2026-01-28T00:00:00Z"])
    totals = collect_as_dict(
        store[merge_facilities.REVISED_ENRICHED].read(),
        "ghgrp_id",
        "latest_year_co2e_tonnes",
    )
    assert totals == {"A": 250, "C": 30, "D": 40, "N": 60}
    assert merge_facts.read_revised_facts(store).count() == 6


def test_after_cutoff_does_not_skip_unapplied_releases(store, tmp_path):
    def revise_and_collect_totals(*new_revisions):
        append_raw_file(tmp_path, "gas_revisions", new_revisions)
        cli.main(
            ["revise", str(tmp_path), store.root, "--after", "2026-12-31T00:00:00Z"]
        )
        totals = collect_as_dict(
            store[merge_facilities.REVISED_ENRICHED].read(),
            "ghgrp_id",
            "latest_year_co2e_tonnes",
        )
        assert (
            collect_as_dict(
                merge_facts.read_revised_facts(store),
                "ghgrp_id",
                "quantity_co2e_tonnes",
            )
            == totals
        )
        return totals

    append_raw_file(
        tmp_path, "gas_reports", [make_report(ghgrp_id, 2024, 10) for ghgrp_id in "ABC"]
    )
    append_raw_file(tmp_path, "p2_records", [])
    assert revise_and_collect_totals(
        revision(1, 1, "A", 2024, 500), revision(2, 2, "B", 2024, 1)
    ) == {"A": 500, "B": 1, "C": 10}
    assert revise_and_collect_totals(
        revision(3, 3, "B", 2024, 600), revision(4, 2, "C", 2024, 7)
    ) == {"A": 500, "B": 600, "C": 7}


def test_merge_download_replaces_all_rows_per_site_year_idempotently(spark, store):
    existing_records = [
        make_record(1, 2023),
        make_record(1, 2024),
        make_record(1, 2024, facility_name="Annex"),
        make_record(None, 2024),
    ]
    download_df = create_raw_df(
        spark,
        "p2_records",
        [
            make_record(1, 2024, "true"),
            make_record(1, 2024),
            make_record(None, 2024, "true"),
        ]
        * 2,
    )
    ledger = create_ledger(spark, REPORTS, existing_records)
    merge_documents.store_original_documents(
        store, ledger.p2_records, ledger.facilities
    )
    for _ in range(2):
        merged_df = merge_documents.merge_download(
            store, download_df, ledger.facilities
        )
        assert collect_sorted_tuples(
            merged_df, "ghgrp_id", "year", "has_p2_plan", "origin"
        ) == [
            ("A", 2023, False, "extract"),
            ("A", 2024, False, "download"),
            ("A", 2024, True, "download"),
            (None, 2024, False, "extract"),
        ]
    assert collect_as_dict(
        store[merge_documents.UNKEYED_DOCUMENTS].read(), "npri_id", "has_p2_plan"
    ) == {None: True}


def test_merge_download_command_is_idempotent(small_data, store):
    for _ in range(2):
        cli.main(["merge-download", small_data, store.root])
    stored_df = store[merge_documents.REVISED_DOCUMENTS].read()
    assert_same_rows(
        stored_df.toArrow(), run_duckdb_query("upsert_p2_documents", small_data)
    )
