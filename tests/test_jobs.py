import csv
import json
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plumeledger import Ledger, cli
from plumeledger.config import DATASET_HEADERS, DATASET_TABLES
from plumeledger.jobs import (
    clean,
    documents,
    panel,
    publish,
    reconcile,
    refresh,
    tables,
    warehouse,
)
from plumeledger.jobs.inputs import Inputs
from plumeledger.jobs.names import CATALOG_TABLES
from plumeledger.jobs.run_log import read_run_log
from plumeledger.quality.constraints import ConstraintError
from plumeledger.reporting.views import GAP_VIEW
from plumeledger.sources.extracts import MissingColumnsError
from plumeledger.sources.stored import MissingTableError, Store
from tests.support import (
    collect_as_dict,
    csv_text,
    append_raw_file,
    create_raw_df,
    make_record,
    make_report,
    collect_sorted_tuples,
)

EXTRACTS = {
    "gas_reports": [
        make_report("A", 2021, 10, npri_id=1, province="North"),
        make_report(
            "A", 2024, 200_000, npri_id=1, province="North", ch4_tonnes=1, ch4_co2e=28
        ),
        make_report("A", None, 7),
        make_report(
            "B", 2024, 150_000, facility_name='Mill, "B"\nEast', province="North"
        ),
        make_report("C", 2024, 120_000, province="East"),
        make_report(
            "nameless",
            2024,
            500_000,
            facility_name=None,
            npri_id=2,
            naics_code="9" * 21,
        ),
        make_report(None, 2024, 1),
    ],
    "source_reports": [
        make_report("A", 2024, source_code="EC_WasteEmissions", source_co2e=5),
        make_report("A", 2024, source_code="X" * 101),
        make_report("A", 2024),
        make_report("stranger", 2024, source_code="EC_WasteEmissions"),
    ],
    "p2_records": [
        make_record(1, 2024, "true"),
        make_record(1, 2024, "true"),
        make_record(2, 2024, "true"),
        make_record(None, None, ""),
    ],
}
EXPECTED_PLAN_FLAGS = {"A": 1, "B": 0, "C": 0}


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("extracts")
    for table, rows in EXTRACTS.items():
        append_raw_file(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def staged(spark, extracts, tmp_path_factory):
    """Return a store populated by running each pipeline stage in order through the CLI."""
    output_dir = str(tmp_path_factory.mktemp("staged"))
    cli.main(["clean", extracts, output_dir])
    for command in (
        "load-warehouse",
        "load-documents",
        "reconcile",
        "publish",
        "report",
    ):
        cli.main([command, output_dir])
    return Store(spark, output_dir)


def read_table_files(table, pattern):
    return [
        file.read_text("utf-8")
        for folder in table.folders()
        for file in sorted(Path(folder).glob(pattern))
    ]


def write_published_csv(csv_dir, headers=DATASET_HEADERS):
    csv_dir.mkdir()
    for dataset, table in DATASET_TABLES.items():
        rows = [[row.get(name) for name in headers[dataset]] for row in EXTRACTS[table]]
        (csv_dir / f"{table}.csv").write_text(
            "\ufeff" + csv_text(headers[dataset].values(), rows), "utf-8"
        )
    return str(csv_dir)


def test_cleaning_audit_accounts_for_every_row(staged):
    assert {
        (stage, metric): count
        for stage, metric, count in staged[tables.CLEANING_AUDIT].read().collect()
    } == {
        ("gas", "input"): 7,
        ("gas", "missing_id"): 1,
        ("gas", "facilities"): 4,
        ("gas", "output"): 7,
        ("source", "input"): 4,
        ("source", "orphans"): 1,
        ("source", "blank_category"): 1,
        ("source", "output"): 2,
        ("p2", "input"): 4,
        ("p2", "duplicates"): 1,
        ("p2", "output"): 3,
        ("p2", "unlinked"): 1,
    }


def test_rejected_rows_are_quarantined_with_all_violated_constraints(staged):
    assert collect_sorted_tuples(
        staged[tables.REJECTED_FACILITIES].read(), "ghgrp_id", "reason"
    ) == [("nameless", "not_null(facility_name), length(naics_code)")]
    assert collect_sorted_tuples(
        staged[tables.REJECTED_GAS_FACTS].read(), "ghgrp_id", "reason"
    ) == [
        ("A", "not_null(year)"),
        ("nameless", "foreign_key(facility_id)"),
    ]
    assert collect_sorted_tuples(
        staged[tables.REJECTED_SOURCE_FACTS].read(), "reason"
    ) == [("length(source_category)",)]
    assert (
        len(set(collect_sorted_tuples(staged[tables.GAS_FACTS].read(), "row_id"))) == 5
    )


def test_fact_files_are_partitioned_by_year_and_sorted_by_facility(spark, store):
    facts_df = spark.range(300, numPartitions=1).selectExpr(
        "id * 7919 % 100 AS facility_id",
        "2022 + id % 3 AS year",
        "'Waste' AS source_category",
        "1 AS quantity_co2e_tonnes",
    )
    store[tables.SOURCE_FACTS].replace(warehouse.prepare_facts_for_write(facts_df))
    (file,) = Path(*store[tables.SOURCE_FACTS].folders()).glob("year=2023/*.parquet")
    assert pq.read_table(file)["facility_id"].to_pylist() == list(range(100))


def test_json_documents_include_null_fields(staged):
    lines = "".join(
        read_table_files(staged[tables.P2_DOCUMENTS], "*.json")
    ).splitlines()
    unlinked_document = {
        "facility_id": None,
        "npri_id": None,
        "year": None,
        "has_p2_plan": False,
        "has_p2_activity": False,
    }
    assert len(lines) == 3
    assert unlinked_document in map(json.loads, lines)


def test_reconcile_uses_one_load_timestamp_and_reports_counts_and_low_base(staged):
    loaded_at = datetime(2026, 5, 4, 3, 2, 1, tzinfo=UTC)
    counts = reconcile.reconcile_facilities(staged, loaded_at=loaded_at)
    assert counts == {"facilities": 3, "low_base": 1, "top_emitters": 3, "no_plan": 2}
    assert (
        collect_sorted_tuples(
            staged[tables.ENRICHED].read(), F.unix_seconds("load_timestamp")
        )
        == [(loaded_at.timestamp(),)] * 3
    )
    assert collect_sorted_tuples(
        staged[reconcile.LOW_BASE_REPORT].read(), "facility_name"
    ) == [("Plant A",)]


def test_dashboard_copy_uses_display_column_names(staged):
    assert (
        collect_as_dict(
            staged[publish.DASHBOARD_COPIES[GAP_VIEW]].read(), "ghgrp_id", "Has P2 Plan"
        )
        == EXPECTED_PLAN_FLAGS
    )
    assert all(
        staged[spec].read().count() for spec in publish.DASHBOARD_COPIES.values()
    )


def test_report_files_are_sorted_by_province_and_line_number(staged):
    csv_texts = read_table_files(staged[publish.TOP_EMITTERS_REPORT], "*.csv")
    rows = [
        row
        for text in csv_texts
        for row in csv.DictReader(text.splitlines(keepends=True))
    ]
    assert [(row["province"], row["line_number"], row["ghgrp_id"]) for row in rows] == [
        ("East", "1", "C"),
        ("North", "1", "A"),
        ("North", "2", "B"),
    ]


def test_database_views_are_queryable_from_other_sessions(spark, staged):
    spark.sql("CREATE DATABASE IF NOT EXISTS reporting")
    for _ in range(2):
        publish.publish_views(staged, "reporting")
    assert collect_sorted_tuples(
        publish.compute_view_totals(spark.newSession(), "reporting")
    ) == [
        ("vw_emissions_trend_by_gas", 3, 470_038),
        ("vw_p2_gap_analysis", 3, 470_028),
        ("vw_province_summary", 2, 470_028),
        ("vw_sector_summary", 1, 470_028),
    ]


@pytest.mark.parametrize(
    ("job", "earlier_stage"),
    [
        (warehouse.load_warehouse, "prepare_clean_layer"),
        (documents.load_p2_documents, "prepare_clean_layer"),
        (reconcile.reconcile_facilities, "load_warehouse"),
        (publish.publish_views, "reconcile_facilities"),
    ],
)
def test_missing_table_error_names_required_upstream_stage(store, job, earlier_stage):
    with pytest.raises(MissingTableError, match=earlier_stage):
        job(store)


def test_missing_columns_error_covers_all_extracts(spark, extracts, store, tmp_path):
    for table in DATASET_TABLES.values():
        incomplete_df = spark.read.parquet(f"{extracts}/{table}.parquet").drop(
            "naics_code", "co2_tonnes", "city"
        )
        incomplete_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    with pytest.raises(MissingColumnsError) as exc_info:
        Inputs(str(tmp_path)).open(store)
    assert exc_info.value.missing == {
        "gas_reports": ["naics_code", "co2_tonnes"],
        "p2_records": ["naics_code"],
    }


def test_failed_rerun_leaves_clean_layer_unchanged(spark, store, extracts):
    ledger = Inputs(extracts).open(store)
    clean.prepare_clean_layer(store, ledger)
    failing_records_df = ledger.p2_records.withColumn(
        "npri_id", F.raise_error("lost block").cast("string")
    )
    new_reports_df = create_raw_df(spark, "gas_reports", [make_report("new", 2025, 1)])
    with pytest.raises(Exception, match="lost block"):
        clean.prepare_clean_layer(
            store,
            Ledger.of(
                gas_reports=new_reports_df,
                source_reports=ledger.source_reports,
                p2_records=failing_records_df,
            ),
        )
    assert (
        store[tables.CLEAN_FACILITIES].read().count(),
        store[tables.CLEAN_GAS_FACTS].read().count(),
    ) == (4, 7)


def test_duplicate_key_fails_load_and_reconcile_before_overwriting_tables(
    staged, store
):
    for spec in (
        tables.CLEAN_GAS_FACTS,
        tables.CLEAN_SOURCE_FACTS,
        tables.CLEAN_P2_ROWS,
        tables.ENRICHED,
    ):
        store[spec].replace(staged[spec].read())
    store[tables.CLEAN_FACILITIES].replace(
        staged[tables.CLEAN_FACILITIES].read().withColumn("facility_id", F.lit(1))
    )
    with pytest.raises(ConstraintError, match="facility_id"):
        warehouse.load_warehouse(store)
    with pytest.raises(ConstraintError, match="facility_id"):
        reconcile.reconcile_facilities(
            store, tables.CLEAN_FACILITIES, tables.CLEAN_GAS_FACTS, tables.CLEAN_P2_ROWS
        )
    assert (
        collect_as_dict(store[tables.ENRICHED].read(), "ghgrp_id", "has_p2_plan")
        == EXPECTED_PLAN_FLAGS
    )


def test_refresh_resumes_after_each_interrupted_stage_and_is_idempotent(
    extracts, store, monkeypatch
):
    def interrupt_after(job):
        def run_and_interrupt(*args):
            job(*args)
            raise InterruptedError

        return run_and_interrupt

    stages = [
        "prepare_clean_layer",
        "load_warehouse",
        "reconcile_facilities",
        "publish_views",
    ]
    for stage in stages:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(refresh, stage, interrupt_after(getattr(refresh, stage)))
            refresh.run_scheduled_refresh(store, Inputs(extracts))
    resumed_rows = collect_sorted_tuples(
        refresh.run_scheduled_refresh(store, Inputs(extracts))
    )
    expected_attempts = [
        (1, stage, outcome) for stage in stages for outcome in ("failed", "succeeded")
    ]
    expected_attempts.append((1, "load_p2_documents", "succeeded"))
    assert collect_sorted_tuples(
        read_run_log(store), "run", "stage", "outcome"
    ) == sorted(expected_attempts)

    assert (
        collect_sorted_tuples(refresh.run_scheduled_refresh(store, Inputs(extracts)))
        == resumed_rows
    )
    row_counts_by_stage = collect_as_dict(
        read_run_log(store).filter("run = 2"), "stage", "row_counts"
    )
    assert len(row_counts_by_stage) == 5
    assert (
        row_counts_by_stage["load_warehouse"][tables.GAS_FACTS.name]
        == store[tables.GAS_FACTS].read().count()
        == 5
    )
    assert [row[1] for row in resumed_rows] == list(EXPECTED_PLAN_FLAGS)


def refuse(*_arguments):
    raise ConstraintError("unsound")


def test_refresh_that_fails_validation_leaves_live_tables_unchanged(
    spark, extracts, store, tmp_path, monkeypatch
):
    def snapshot_live_tables():
        table_rows = [
            collect_sorted_tuples(store[spec].read())
            for spec in (*CATALOG_TABLES.values(), tables.P2_DOCUMENTS)
        ]
        return table_rows, collect_sorted_tuples(spark.table(GAP_VIEW))

    refresh.run_scheduled_refresh(store, Inputs(extracts))
    snapshot_before = snapshot_live_tables()
    for table, rows in EXTRACTS.items():
        append_raw_file(
            tmp_path,
            table,
            [*rows, make_report("newest", 2025, 1)] if table == "gas_reports" else rows,
        )
    with monkeypatch.context() as patch, pytest.raises(ConstraintError):
        patch.setattr(reconcile, "require_one_row_each", refuse)
        refresh.run_scheduled_refresh(store, Inputs(str(tmp_path)))
    assert snapshot_live_tables() == snapshot_before
    resumed_df = refresh.run_scheduled_refresh(store, Inputs(str(tmp_path)))
    assert collect_as_dict(resumed_df, "ghgrp_id", "has_p2_plan") == {
        **EXPECTED_PLAN_FLAGS,
        "newest": 0,
    }


def test_catalog_tables_and_views_track_updates_and_survive_old_version_cleanup(
    spark, extracts, store, tmp_path, monkeypatch
):
    def query_plan_flags():
        query = """SELECT DISTINCT ghgrp_id, has_p2_plan
                   FROM {0}vw_p2_gap_analysis JOIN {0}fact_emissions_by_gas USING (facility_id)"""
        session_df = spark.sql(query.format(""))
        persistent_df = spark.newSession().sql(query.format("following."))
        assert collect_sorted_tuples(session_df) == collect_sorted_tuples(persistent_df)
        return dict(session_df.collect())

    spark.sql("CREATE DATABASE following")
    refresh.run_scheduled_refresh(store, Inputs(extracts), "following")
    publish.publish_views(store)
    downloaded_records = [
        {"npriID": 1, "year": 2024},
        {"npriID": 3, "year": 2025, "facility": "Plant C", "hasP2Plan": True},
    ]
    downloaded_records.append(
        {"npriID": 2, "year": 2025, "facility": "Plant A", "hasP2Plan": True}
    )
    append_raw_file(
        tmp_path,
        "p2_pages",
        [
            (
                1,
                1,
                0,
                10,
                200,
                None,
                json.dumps({"recordsTotal": 3, "data": downloaded_records}),
            )
        ],
    )

    with monkeypatch.context() as patch, pytest.raises(ConstraintError):
        patch.setattr(reconcile, "require_one_row_each", refuse)
        cli.main(["update-registry", str(tmp_path), store.root])
    assert (
        query_plan_flags() == EXPECTED_PLAN_FLAGS
        and store[tables.P2_DOCUMENTS].read().count() == 3
    )
    for _ in range(2):
        cli.main(["update-registry", str(tmp_path), store.root])
    for folder in store[tables.ENRICHED].superseded_folders():
        shutil.rmtree(folder)
    assert (
        query_plan_flags() == {"A": 0, "B": 0, "C": 1}
        and store[tables.P2_DOCUMENTS].read().count() == 5
    )
    warehouse.load_warehouse(store)
    assert (
        query_plan_flags() == {} and spark.table("following.dim_facility").count() == 3
    )


def test_panel_adds_missing_years_and_forward_fills_attributes(store, tmp_path):
    reports = [
        make_report("A", 2020, 10, npri_id=1, facility_name="Old"),
        make_report("A", 2022, npri_id=1, facility_name="New"),
    ]
    reports += [
        make_report("A", 2023, -20, npri_id=1, facility_name="New"),
        make_report("silent", 2020),
    ]
    append_raw_file(tmp_path, "gas_reports", reports)
    append_raw_file(
        tmp_path,
        "p2_records",
        [
            make_record(1, 2021),
            make_record(1, 2021, "true"),
            make_record(1, None, "true"),
            make_record(1, 2024),
        ],
    )
    for _ in range(2):
        cli.main(["panel", str(tmp_path), store.root])
    assert collect_sorted_tuples(
        store[panel.PANEL].read().drop("province", "naics_code", "has_p2_activity")
    ) == [
        ("A", 2020, "Old", 10, 10.0, None, None),
        ("A", 2021, "Old", None, 0.0, 2021, True),
        ("A", 2022, "New", None, -10.0, 2021, True),
        ("A", 2023, "New", -20, -20.0, 2021, True),
    ]


def test_refresh_from_published_csv_matches_parquet(staged, store, tmp_path):
    cli.main(["refresh", write_published_csv(tmp_path / "raw"), store.root, "--csv"])
    csv_rows, parquet_rows = (
        collect_sorted_tuples(s[tables.ENRICHED].read().drop("load_timestamp"))
        for s in (store, staged)
    )
    assert csv_rows == parquet_rows


def test_refresh_reads_registry_from_api_pages(store, tmp_path):
    body = json.dumps(
        {
            "recordsTotal": 1,
            "data": [{"facility": "PLANT C", "year": 2025, "hasP2Plan": True}],
        }
    )
    append_raw_file(tmp_path, "p2_pages", [(1, 1, 0, 10, 200, None, body)])
    for table in ("gas_reports", "source_reports"):
        append_raw_file(tmp_path, table, EXTRACTS[table])
    gap_df = refresh.run_scheduled_refresh(
        store, Inputs(str(tmp_path), from_pages=True)
    )
    assert collect_as_dict(gap_df, "ghgrp_id", "has_p2_plan") == {
        "A": 0,
        "B": 0,
        "C": 1,
    }
    header = (
        read_table_files(store[tables.P2_EXTRACT], "*.csv")[0]
        .splitlines()[0]
        .split(",")
    )
    assert set(DATASET_HEADERS["p2"].values()) <= set(header)


def test_refresh_files_rejects_renamed_header_unless_overridden(store, tmp_path):
    header_overrides = {"gas": {"report_year": "Year"}}
    csv_dir = write_published_csv(
        tmp_path / "raw",
        {**DATASET_HEADERS, "gas": DATASET_HEADERS["gas"] | header_overrides["gas"]},
    )
    cli.main(["refresh-files", csv_dir, store.root])
    rejected_files = collect_as_dict(
        store[tables.REFUSED_FILES].read(), "file_name", "missing_columns"
    )
    assert rejected_files == {"gas_reports.csv": "report_year"}
    assert store[tables.ENRICHED].read().isEmpty()

    (tmp_path / "headers.json").write_text(json.dumps(header_overrides))
    cli.main(
        [
            "refresh-files",
            csv_dir,
            store.root,
            "--headers",
            str(tmp_path / "headers.json"),
        ]
    )
    assert store[tables.REFUSED_FILES].read().isEmpty()
    assert collect_as_dict(
        store[tables.ENRICHED].read(), "ghgrp_id", "has_p2_plan"
    ) == {**EXPECTED_PLAN_FLAGS, "nameless": 1}


def test_fetch_records_incomplete_downloads_and_excludes_them_from_extract(
    spark, small_data, store, tmp_path
):
    cli.main(["fetch", small_data, store.root])
    cli.main(
        ["query", "fetch_completeness", small_data, "--save", str(tmp_path / "fetches")]
    )
    fetches_df = spark.read.parquet(str(tmp_path / "fetches"))
    assert collect_sorted_tuples(
        store[tables.INCOMPLETE_FETCHES].read()
    ) == collect_sorted_tuples(fetches_df.filter("NOT complete").drop("complete"))
    assert (
        store[tables.P2_EXTRACT].read().count()
        == fetches_df.filter("complete").agg(F.sum("record_count")).first()[0]
    )
