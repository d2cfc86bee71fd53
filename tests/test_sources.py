"""Tests for table storage and ingestion. All pages and files, including the corrupted ones, are synthetic."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plumeledger.config import DATASET_HEADERS, P2_HEADERS
from plumeledger.sources import pages, scratch, stored
from plumeledger.sources.csv_files import list_csv_files, read_csv_extracts
from plumeledger.sources.delivered_files import check_headers, scan_files
from plumeledger.sources.extracts import MissingColumnsError
from plumeledger.sources.stored import MissingTableError, StaleGroupError, TableSpec
from tests.support import (
    collect_as_dict,
    csv_text,
    create_df,
    create_raw_df,
    collect_sorted_tuples,
)

SPECIAL_CHAR_TEXTS = ["a,b", '"', '""x', "a\\", '\\"', "a\nb", "a\r\nb", "a\rb", "x\r"]
SPECIAL_CHAR_TEXTS += [" padded ", "#", "NA", "\ufeffé", None]
HEADERS = {"p2": {"id": "No. d'id", "name": 'Name, "full"'}}


def table(store, **spec_options):
    return store[
        TableSpec(
            "things",
            "key int, text string",
            "make_things",
            key=("key",),
            **spec_options,
        )
    ]


def create_key_text_df(store, *rows):
    return create_df(store.spark, "key int, text string", rows)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_stored_text_round_trips(store, file_format):
    rows = list(enumerate([*SPECIAL_CHAR_TEXTS, "long " * 20_000]))
    assert table(store, format=file_format).replace(
        create_key_text_df(store, *rows)
    ) == len(rows)
    assert collect_sorted_tuples(table(store, format=file_format).read()) == rows


def test_stored_csv_is_readable_by_standard_csv_parser(store):
    table(store, format="csv").replace(
        create_key_text_df(store, *enumerate(SPECIAL_CHAR_TEXTS)).coalesce(1)
    )
    (file,) = Path(*table(store, format="csv").folders()).glob("*.csv")
    with file.open(newline="", encoding="utf-8") as csv_file:
        assert [
            row["text"] or None for row in csv.DictReader(csv_file)
        ] == SPECIAL_CHAR_TEXTS


def test_missing_table_error_names_upstream_stage(store):
    with pytest.raises(MissingTableError, match="run make_things first"):
        table(store).read()


def test_failed_or_invalid_write_leaves_table_unchanged(store):
    def fail_validation(_df):
        raise ValueError("unsound")

    table(store).replace(create_key_text_df(store, (1, "old")))
    failing_df = store.spark.range(9).selectExpr(
        "id AS key", "IF(id = 8, raise_error('boom'), '') AS text"
    )
    with pytest.raises(Exception, match="boom"):
        table(store).replace(failing_df)
    with pytest.raises(ValueError, match="unsound"):
        table(store).replace(
            create_key_text_df(store, (2, "bad")), validate=fail_validation
        )
    snapshot_df = table(store).read()
    table(store).replace(create_key_text_df(store, (3, "new")))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table(store).read()),
    ) == ([(1, "old")], [(3, "new")])
    assert len(table(store).superseded_folders()) == 3


@pytest.mark.parametrize("partition_by", [(), ("key",)])
def test_recreate_and_append(store, partition_by):
    stored_table = table(store, partition_by=partition_by)

    def read_via_sql():
        return collect_sorted_tuples(store.spark.sql(stored_table.as_sql()))

    stored_table.replace(create_key_text_df(store, (1, "old")))
    stored_table.recreate()
    assert collect_sorted_tuples(stored_table.read()) == read_via_sql() == []
    for rows in ([(1, "a")], [], [(1, "a"), (None, "b")]):
        stored_table.append(create_key_text_df(store, *rows))
    assert (
        collect_sorted_tuples(stored_table.read())
        == read_via_sql()
        == [(1, "a"), (1, "a"), (None, "b")]
    )


def test_upserts_replace_and_delete_by_key_and_are_compacted(store, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_BEFORE_COMPACTION", 3)
    table(store).upsert(
        create_key_text_df(store, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e"))
    )
    table(store).upsert(
        create_key_text_df(store, (1, "f"), (2, None), (None, "g")),
        deleted=F.isnull("text"),
    )
    table(store).upsert(create_key_text_df(store, (1, "h"), (1, "h")))
    assert collect_sorted_tuples(table(store).read()) == [
        (1, "h"),
        (1, "h"),
        (3, "d"),
        (None, "g"),
    ]
    assert collect_sorted_tuples(table(store).read("text IN ('a', 'd', 'f')")) == [
        (3, "d")
    ]
    table(store).upsert(create_key_text_df(store, (2, "i")))
    assert collect_sorted_tuples(table(store).read()) == [
        (1, "h"),
        (1, "h"),
        (2, "i"),
        (3, "d"),
        (None, "g"),
    ]
    assert len(table(store).folders()) == 1


def test_staging_group_commits_with_single_marker_and_is_resumable(store):
    specs = [
        TableSpec(name, "key int, text string", "this test")
        for name in ("dimension", "facts")
    ]

    def read_texts(source_store):
        return [source_store[spec].read().first().text for spec in specs]

    for spec in specs:
        store[spec].replace(create_key_text_df(store, (1, "old")))
        store.staging("rerun")[spec].replace(create_key_text_df(store, (1, "new")))
    assert (read_texts(store), read_texts(store.staging("rerun"))) == (
        ["old", "old"],
        ["new", "new"],
    )
    paths_before_commit = set(Path(store.root).rglob("[!.]*"))
    store.staging("rerun").finish()
    assert [
        file.name
        for file in set(Path(store.root).rglob("[!.]*")) - paths_before_commit
        if file.is_file()
    ] == ["rerun"]
    assert read_texts(store) == ["new", "new"]


def test_staging_group_is_stale_after_concurrent_write(store):
    table(store.staging("slow")).replace(create_key_text_df(store, (1, "staged")))
    table(store).replace(create_key_text_df(store, (1, "newer")))
    with pytest.raises(StaleGroupError):
        table(store.staging("slow")).read()


def test_small_writes_avoid_full_rewrite_and_are_read_in_few_scans(store, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_BEFORE_COMPACTION", 2)
    table(store).replace(
        create_key_text_df(store, *[(key, "first") for key in range(100)])
    )
    for key in range(5):
        table(store).append(create_key_text_df(store, (100 + key, "appended")))
        table(store).upsert(create_key_text_df(store, (key, "upserted")))
    assert not table(store).superseded_folders()
    assert collect_sorted_tuples(table(store).read().groupBy("text").count()) == [
        ("appended", 5),
        ("first", 95),
        ("upserted", 5),
    ]
    assert (
        table(store)
        .read()
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("FileScan")
        == 3
    )


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        checkpoint_dirs = []
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_cluster_session({}))


def create_landed_files_df(spark, *texts):
    return create_raw_df(
        spark,
        "landed_files",
        [(index, "p2", "p2.csv", None, text) for index, text in enumerate(texts)],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_scan_files_preserves_special_characters(spark, line_end):
    names = [*SPECIAL_CHAR_TEXTS, 'quote " and, comma\n' * 20_000]
    rows = [(name, "", index) for index, name in enumerate(names)]
    text = "\ufeff" + csv_text(['Name, "full"', "extra", "No. d'id"], rows, line_end)
    names_by_id = collect_as_dict(
        scan_files(create_landed_files_df(spark, text), "p2", HEADERS), "id", "name"
    )
    assert names_by_id == {
        str(index): None if name == "NA" else name for index, name in enumerate(names)
    }


def test_scan_files_handles_ragged_rows_and_duplicate_headers(spark):
    text = '\nNo. d\'id,"Name, ""full""",No. d\'id\n1\r\n\r\n\n2,"NA",9,surplus\n,\n3,5" pipe'
    parsed_df = scan_files(
        create_landed_files_df(spark, text, "No. d'id\n4\n"), "p2", HEADERS
    )
    assert collect_sorted_tuples(parsed_df, "id", "name") == [
        ("1", None),
        ("2", None),
        ("3", '5" pipe'),
        (None, None),
    ]


def test_header_check_reports_all_missing_columns(spark):
    files_df = create_landed_files_df(
        spark,
        None,
        "",
        "no. d'id,x",
        "No. d'id ,x",
        "x,No. d'id",
        '"Name, ""full""",No. d\'id',
    )
    assert collect_sorted_tuples(
        check_headers(files_df, HEADERS), "file_id", "accepted", "missing_columns"
    ) == [
        *[(index, False, "id,name") for index in range(4)],
        (4, False, "name"),
        (5, True, ""),
    ]


def test_dataset_is_detected_from_header_not_file_name(spark, tmp_path):
    datasets = {
        "GAS_2024.CSV": "gas",
        "natural_resources_gas.csv": "gas",
        "EmissionsGES-2004-Present.csv": "gas",
    }
    datasets |= {"gas.csv": "source", "export.Csv": "p2", "other.csv": None}
    for name, dataset in {**datasets, "notes.txt": "gas"}.items():
        (tmp_path / name).write_text(
            csv_text(DATASET_HEADERS.get(dataset, {}).values(), []), "utf-8"
        )
    files = list_csv_files(spark, str(tmp_path))
    assert {
        Path(file.path).name: file.dataset(DATASET_HEADERS) for file in files
    } == datasets


def test_csv_files_on_disk_parse_same_as_landed_files(spark, tmp_path):
    names = [name for name in SPECIAL_CHAR_TEXTS if name != "NA"]
    names_without_crlf = [name for name in names if name != "a\r\nb"]
    texts = {
        "repeated header.csv": '\nNo. d\'id,"Name, ""full""",No. d\'id\n1\r\n\r\n\n2,"x",9,surplus\n3,5" pipe',
        "[odd] {name} 100%20.csv": "\ufeff"
        + csv_text(
            ['Name, "full"', "No. d'id"], zip(names_without_crlf, range(10, 99)), "\r\n"
        ),
        "quoted start.csv": "\ufeff"
        + csv_text(['Name, "full"', "extra", "No. d'id"], [("a,b", "", 4)]),
        "line feeds.csv": csv_text(
            ["No. d'id", 'Name, "full"'], enumerate(names, start=100)
        ),
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    (extract_df,) = read_csv_extracts(spark, {str(tmp_path): HEADERS["p2"]})
    assert collect_sorted_tuples(extract_df) == collect_sorted_tuples(
        scan_files(create_landed_files_df(spark, *texts.values()), "p2", HEADERS),
        "id",
        "name",
    )


def test_large_file_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    for file_name, name, is_split in (
        ("plain.csv", 'a, "b"', True),
        ("broken.csv", "a\nb", False),
    ):
        (tmp_path / file_name).write_text(
            csv_text(HEADERS["p2"].values(), [(row_id, name) for row_id in range(9000)])
        )
        (extract_df,) = read_csv_extracts(
            session, {str(tmp_path / file_name): HEADERS["p2"]}
        )
        assert collect_sorted_tuples(extract_df.groupBy("name").count()) == [
            (name, 9000)
        ]
        assert (len(extract_df.inputFiles()) > 1) == is_split


def test_read_csv_extracts_maps_columns_and_reports_all_missing_headers(
    spark, tmp_path
):
    path = tmp_path / "extract.csv"
    path.write_text(
        "\ufeff"
        + csv_text(["No. d'id", "year", 'Name, "full"'], [(1, 2020, 'a,"b"\nc\\')]),
        "utf-8",
    )
    (extract_df,) = read_csv_extracts(spark, {str(path): HEADERS["p2"]})
    assert collect_sorted_tuples(extract_df, "id", "name") == [("1", 'a,"b"\nc\\')]
    with pytest.raises(MissingColumnsError) as exc_info:
        read_csv_extracts(spark, {str(path): P2_HEADERS})
    assert exc_info.value.missing == {
        str(path): [header for header in P2_HEADERS.values() if header != "year"]
    }


def make_page(page_id, body, start=0, fetch_id=1, status=200):
    text = json.dumps(body) if isinstance(body, dict) else body
    return (page_id, fetch_id, start, 2, status, None, text)


def test_parse_pages_classifies_invalid_pages(spark):
    valid_body = '{"recordsTotal": 0, "data": []}'
    expected_problems = {
        f" {valid_body}\n": None,
        None: "no_body",
        "": "not_a_json_object",
        valid_body[:-1]: "not_a_json_object",
        valid_body + " trailing": "not_a_json_object",
        f"{valid_body},{valid_body}]": "not_a_json_object",
        valid_body.replace('"', "'"): "not_a_json_object",
        '{"message": "timed out"}': "not_a_result_page",
        '{"recordsTotal": 1.5, "data": []}': "not_a_result_page",
        '{"recordsTotal": 0, "data": {}}': "not_a_result_page",
    }
    pages_df = create_raw_df(
        spark,
        "p2_pages",
        [
            *[make_page(1, body) for body in expected_problems],
            make_page(2, valid_body, status=500),
        ],
    )
    assert collect_as_dict(pages.parse_pages(pages_df), "body_json", "problem") == {
        **expected_problems,
        valid_body: "error_status",
    }


def test_download_with_missing_page_yields_no_records(spark):
    def make_body(name, total=4):
        return {
            "recordsTotal": total,
            "data": [{"facility": name, "npriID": 7, "hasP2Plan": True, "city": ""}],
        }

    retried_pages = [
        make_page(1, make_body("stale")),
        make_page(2, make_body("first")),
        make_page(3, None),
        make_page(4, make_body("second"), start=2),
    ]
    incomplete_pages = [
        make_page(5, make_body("lost", 6), fetch_id=2),
        make_page(6, make_body("lost", 6), 4, 2),
        make_page(7, make_body("lost"), 2, 3),
    ]
    pages_df = create_raw_df(spark, "p2_pages", retried_pages + incomplete_pages)
    flattened_df, offsets_df = pages.land_records(pages_df)
    fetches_df = pages.fetch_completeness(offsets_df)
    assert collect_sorted_tuples(fetches_df) == [
        (1, 4, 1, 2, 2, True),
        (2, 2, 0, 2, 2, False),
        (3, 1, 0, 1, 1, False),
    ]
    records_df = pages.filter_complete_downloads(flattened_df, offsets_df, fetches_df)
    assert collect_sorted_tuples(
        records_df, "facility_name", "npri_id", "has_p2_plan", "city", "province"
    ) == [(name, "7", "true", None, None) for name in ("first", "second")]
