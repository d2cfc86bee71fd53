from decimal import Decimal

from plumeledger import Ledger
from plumeledger.cleaning import facts
from plumeledger.cleaning.registry import deduplicate_records
from plumeledger.jobs.inputs import Inputs
from tests.support import (
    large_input_session,
    collect_as_dict,
    append_raw_file,
    create_ledger,
    create_raw_df,
    make_record,
    make_report,
    collect_sorted_tuples,
)


def test_facility_takes_all_attributes_from_latest_report(spark):
    reports = [
        make_report("A", 2010, facility_name="Old", npri_id=7, province="Averond"),
        make_report("A", 2024, facility_name="New", npri_id=0),
        make_report("A", None, facility_name="Undated", npri_id=8),
        make_report("NA", 2024),
    ]
    facilities_df = create_ledger(spark, reports).facilities
    assert collect_sorted_tuples(
        facilities_df, "ghgrp_id", "facility_name", "npri_id", "province"
    ) == [("A", "New", None, None)]


def test_ties_break_by_name_then_npri_id_ascending_with_nulls_last(spark):
    candidates = [(None, 1), ("b", 2), ("a", None), ("a", 100), ("a", 20)]
    reports = [
        make_report("A", 2024, facility_name=name, npri_id=npri_id)
        for name, npri_id in candidates
    ]
    assert collect_sorted_tuples(
        create_ledger(spark, reports).facilities, "facility_name", "npri_id"
    ) == [("a", 20)]


def test_surrogate_keys_are_ordered_by_latest_report_year(spark):
    reports = [
        make_report("A", None),
        make_report("C", 2024),
        make_report("B", 2024),
        make_report("D", -3),
        make_report("b", 2020),
    ]
    surrogate_keys = collect_as_dict(
        create_ledger(spark, reports).dimension, "ghgrp_id", "facility_id"
    )
    assert surrogate_keys == {"B": 1, "C": 2, "b": 3, "D": 4, "A": 5}


def test_surrogate_keys_do_not_depend_on_partitioning_or_duplicates(spark, small_data):
    repartitioned_df = Ledger.open(
        large_input_session(spark), small_data
    ).gas_reports.repartition(7)
    duplicated_ledger = Ledger.of(gas_reports=repartitioned_df.union(repartitioned_df))
    assert collect_sorted_tuples(duplicated_ledger.dimension) == collect_sorted_tuples(
        Ledger.open(spark, small_data).dimension
    )


def test_gas_facts_require_nonzero_co2e_before_rounding(spark):
    gases = {
        "ch4_tonnes": 2,
        "ch4_co2e": -56,
        "n2o_co2e": 0,
        "hfc_co2e": 5,
        "pfc_co2e": "0.004",
        "sf6_tonnes": 1,
    }
    ledger = create_ledger(
        spark, [make_report("A", None, 100, **gases), make_report(None, 2024, 1)]
    )
    assert collect_sorted_tuples(
        facts.gas_facts(ledger.gas_reports, ledger.dimension)
    ) == [
        (1, "A", None, "CH4", 2, -56),
        (1, "A", None, "CO2", 100, 100),
        (1, "A", None, "HFC", None, 5),
        (1, "A", None, "PFC", None, Decimal("0.00")),
    ]


def test_source_rows_are_decoded_or_counted_by_drop_reason(spark):
    rows = [("A", "EC_VentingEmissions", None), ("A", "EC_Other", 0), ("A", "", 3)]
    rows += [("X", "EC_Other", 4), ("X", None, 5)]
    sources_df = create_raw_df(
        spark,
        "source_reports",
        [
            make_report(ghgrp_id, 2023, source_code=code, source_co2e=tonnes)
            for ghgrp_id, code, tonnes in rows
        ],
    )
    dimension_df = create_ledger(
        spark, [make_report("A", 2024, facility_name="Plant X")]
    ).dimension
    source_facts_df = facts.build_source_facts(sources_df, dimension_df)
    assert collect_sorted_tuples(
        source_facts_df, "source_category", "quantity_co2e_tonnes"
    ) == [("EC_Other", 0), ("Fugitives (Venting)", None)]
    outcomes_df = facts.classify_source_rows(sources_df, dimension_df)
    assert collect_sorted_tuples(outcomes_df) == [
        ("A", "blank_category", 1, 3),
        ("A", "output", 2, 0),
        ("X", "orphans", 2, 9),
    ]


def test_deduplication_compares_required_columns_as_strings(spark):
    records = [
        make_record(1, 2019, city="Here", province="NA"),
        make_record(1, 2019, city="There"),
        make_record(1, "2019.0"),
    ]
    assert collect_sorted_tuples(
        deduplicate_records(create_raw_df(spark, "p2_records", records)), "report_year"
    ) == [("2019",), ("2019.0",)]


def test_id_matches_link_to_first_ranked_facility_and_name_matches_to_last(spark):
    reports = [
        make_report("B", 2024, npri_id=1),
        make_report("A", 2020, npri_id=1),
        make_report("C", 2024, facility_name="Mill Inc.", npri_id=2),
        make_report("D", None, facility_name="MILL", npri_id=3),
        make_report("E", 2024, facility_name="Ltd."),
    ]
    records = [
        make_record(1, 2001, facility_name="Mill"),
        make_record(9, 2002, facility_name="Mill, Ltd."),
        make_record(0, 2003, facility_name="Inc.", ghgrp_id="E"),
        make_record(None, 2004),
    ]
    assert collect_sorted_tuples(
        create_ledger(spark, reports, records).links, "year", "ghgrp_id", "match_method"
    ) == [
        (2001, "B", "id"),
        (2002, "D", "name"),
        (2003, None, "none"),
        (2004, None, "none"),
    ]


def test_blank_flag_is_false_unless_blank_is_true_is_set(store, tmp_path):
    append_raw_file(
        tmp_path,
        "p2_records",
        [
            make_record(1, year, plan)
            for year, plan in enumerate(["", "NA", None, "false"])
        ],
    )
    for table in ("gas_reports", "source_reports"):
        append_raw_file(tmp_path, table, [])
    for blank_is_true in (False, True):
        links_df = Inputs(str(tmp_path), blank_is_true=blank_is_true).open(store).links
        assert collect_as_dict(links_df, "year", "has_p2_plan") == {
            0: blank_is_true,
            1: blank_is_true,
            2: blank_is_true,
            3: False,
        }
