from decimal import Decimal

from plumeledger.cleaning.facts import get_categorised_sources, unpivot_gases
from plumeledger.cleaning.reports import extract_report_emissions, parse_reports
from plumeledger.quality import constraints, deliveries, links, sensitivity, totals
from tests.support import (
    collect_as_dict,
    create_ledger,
    create_raw_df,
    make_record,
    make_report,
    collect_sorted_tuples,
)


def test_each_constraint_violation_is_reported_under_its_rule(spark):
    reports = [
        make_report("sound", 2024, 1, facility_name="\U0001f3ed" * 300),
        make_report("long", 2024, 1, facility_name="x" * 301),
        *[make_report("undated", None, 1)] * 2,
        make_report("surge", 2021, 0.01),
        make_report("surge", 2024, 10**6),
    ]
    ledger = create_ledger(spark, reports)
    sources_df = create_raw_df(
        spark,
        "source_reports",
        [
            make_report(ghgrp_id, None, source_code="x" * 101)
            for ghgrp_id in ("sound", "orphan")
        ],
    )
    gas_facts_df = unpivot_gases(extract_report_emissions(ledger.gas_reports))
    violations_df = constraints.find_constraint_violations(
        ledger.dimension,
        gas_facts_df,
        get_categorised_sources(sources_df),
        ledger.trend,
    )
    assert collect_sorted_tuples(violations_df) == [
        ("dim_facility", "length", "facility_name", "long", 1),
        ("fact_emissions_by_gas", "foreign_key", "facility_id", "long", 1),
        ("fact_emissions_by_gas", "not_null", "year", "undated", 2),
        ("fact_emissions_by_source", "length", "source_category", "sound", 1),
        ("fact_emissions_by_source", "not_null", "year", "sound", 1),
        ("fact_facility_enriched", "foreign_key", "facility_id", "long", 1),
        (
            "fact_facility_enriched",
            "range",
            "three_year_emissions_trend_pct",
            "surge",
            1,
        ),
    ]


def test_duplicate_reports_are_detected_after_type_casting(spark):
    reports = [
        make_report("A", 2024, 10),
        make_report("A", "2024.0", "1e1"),
        make_report("A", 2024, 5),
        make_report("A", 2023, 7),
    ]
    duplicates_df = totals.find_duplicate_facility_years(
        parse_reports(create_raw_df(spark, "gas_reports", reports))
    )
    assert collect_sorted_tuples(duplicates_df) == [("A", 2024, 3, 2, 25, 10)]


def test_declared_total_tolerance_is_one_tonne_inclusive(spark):
    reports = [
        make_report(declared, 2024, 10, total_co2e=declared)
        for declared in ("11", "11.01", "8.99", "withheld")
    ]
    mismatches_df = totals.find_declared_total_mismatches(
        parse_reports(create_raw_df(spark, "gas_reports", reports))
    )
    assert collect_as_dict(mismatches_df, "ghgrp_id", "difference_tonnes") == {
        "11.01": Decimal("1.01"),
        "8.99": Decimal("-1.01"),
    }


def test_conversion_factor_outliers_are_detected_per_year(spark):
    facts = [("usual", 2015, 10, 250), ("usual", 2024, 10, 280)] * 2
    facts += [
        ("stale", 2024, 100, 2500),
        ("kilograms", 2024, 10_000, 280),
        ("trace", 2024, "0.014", "0.39"),
    ]
    reports = [
        make_report(ghgrp_id, year, ch4_tonnes=tonnes, ch4_co2e=co2e)
        for ghgrp_id, year, tonnes, co2e in facts
    ]
    outliers_df = totals.find_conversion_factor_outliers(
        create_raw_df(spark, "gas_reports", reports)
    )
    assert collect_as_dict(outliers_df, "ghgrp_id", "usual_factor") == {
        "stale": 28,
        "kilograms": 28,
    }


def test_sub_tonne_facts_count_toward_baseline_factor_and_only_outliers_are_flagged(
    spark,
):
    facts = [("sound", year, "0.5", 11_750) for year in (2023, 2024, None)] * 20 + [
        ("trace", 2024, "0.004", 94)
    ]
    facts += [
        ("slipped", 2023, "0.5", 11_750_000),
        ("kilograms", 2024, 500, 11_750),
        ("undated", None, "0.5", 11),
    ]
    reports = [
        make_report(ghgrp_id, year, sf6_tonnes=tonnes, sf6_co2e=co2e)
        for ghgrp_id, year, tonnes, co2e in facts
    ]
    reports.append(make_report("weightless", 2020, sf6_tonnes=0, sf6_co2e=9000))
    outliers_df = totals.find_conversion_factor_outliers(
        create_raw_df(spark, "gas_reports", reports)
    )
    assert collect_as_dict(outliers_df, "ghgrp_id", "usual_factor") == {
        **dict.fromkeys(["slipped", "kilograms", "undated"], 23_500),
        "weightless": None,
    }


def test_distinguishes_renamed_headers_from_dropped_headers(spark):
    header_lines = [
        "Report Year,site,note",
        "site,Report Year",
        "year,remarks",
        "year,site",
    ]
    files_df = create_raw_df(
        spark,
        "landed_files",
        [
            (index, "p2", "p2.csv", None, line)
            for index, line in enumerate(header_lines)
        ],
    )
    header_changes_df = deliveries.find_renamed_headers(
        files_df, {"p2": {"report_year": "year", "npri_id": "site"}}
    )
    assert collect_sorted_tuples(header_changes_df) == [
        ("p2", "npri_id", None, 1),
        ("p2", "report_year", "Report Year", 2),
    ]


def test_ambiguous_join_key_is_reported_even_if_unused(spark):
    reports = [
        make_report(ghgrp_id, 2024, facility_name="Mill", npri_id=7)
        for ghgrp_id in "AB"
    ]
    ledger = create_ledger(
        spark,
        reports,
        [make_record(7, 2023, ghgrp_id="B"), make_record(7, 2024, ghgrp_id="Z")],
    )
    assert collect_sorted_tuples(
        links.find_ambiguous_keys(ledger.p2_records, ledger.facilities)
    ) == [
        ("id", "7", 2, "A", 2),
        ("name", "mill", 2, "B", 0),
    ]
    assert collect_sorted_tuples(
        links.find_crosswalk_disagreements(ledger.p2_records, ledger.facilities)
    ) == [
        ("B", "A", "id", 1, True),
        ("Z", "A", "id", 1, False),
    ]


def test_keying_by_name_splits_renamed_facilities_and_keeps_facility_named_null(spark):
    reports = [
        make_report("A", 2020, 200_000, facility_name="Old Works"),
        make_report("A", 2024, 200_000, facility_name="New Works", npri_id=1),
        make_report(None, 2024, 1, facility_name="Null Inc."),
        make_report("B", 2024, 1, facility_name="NA"),
    ]
    comparison_df = sensitivity.headline_by_identity(
        create_ledger(spark, reports, [make_record(1, 2024, "true")])
    )
    assert collect_sorted_tuples(comparison_df) == [
        ("ghgrp_id", 2, 1, 0, 0),
        ("name", 3, 2, 1, 1),
    ]


def test_interpretations_of_blank_and_conflicting_flags(spark):
    reports = [
        make_report(f"F{npri_id}", 2024, 100_000, npri_id=npri_id)
        for npri_id in range(1, 5)
    ]
    latest_flags = [(1, "true"), (2, "true"), (2, "false"), (3, "")]
    records = [
        *[make_record(npri_id, 2024, flag) for npri_id, flag in latest_flags],
        make_record(1, 2020),
        make_record(3, 2020, "true"),
    ]
    interpretations_df = sensitivity.headline_by_flag_interpretation(
        create_ledger(spark, reports, records)
    )
    assert collect_as_dict(interpretations_df, "reading", "no_plan") == {
        "blank_is_plan": 1,
        "standard": 2,
        "unanimous": 3,
    }
