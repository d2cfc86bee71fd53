from plumeledger.analysis import composition, histories, identity
from plumeledger.analysis.owners import summarize_owner_portfolios
from plumeledger.reconcile.flags import compute_yearly_plans
from plumeledger.reconcile.totals import pivot_yearly_gas_totals
from tests.support import (
    create_ledger,
    create_raw_df,
    make_record,
    make_report,
    collect_sorted_tuples,
)


def test_attribute_history_adds_version_on_revert_but_not_on_year_gap(spark):
    names_by_year = {2010: "Mill", 2015: "Mill", 2016: None, 2017: None, 2020: "Mill"}
    reports_df = create_raw_df(
        spark,
        "gas_reports",
        [
            make_report("A", year, facility_name=name)
            for year, name in names_by_year.items()
        ],
    )
    history_df = histories.build_attribute_history(reports_df)
    assert collect_sorted_tuples(
        history_df,
        "version_number",
        "facility_name",
        "valid_from_year",
        "valid_to_year",
    ) == [
        (1, "Mill", 2010, 2016),
        (2, None, 2016, 2020),
        (3, "Mill", 2020, None),
    ]


def test_finds_reporting_gaps_and_dips(spark):
    tonnes_by_year = {2010: 1, 2011: 1000, 2015: 9, 2016: 2000, 2017: 20, 2018: 2000}
    totals_df = create_ledger(
        spark, [make_report("A", *year_total) for year_total in tonnes_by_year.items()]
    ).totals
    assert collect_sorted_tuples(histories.find_reporting_gaps_and_dips(totals_df)) == [
        ("A", "dip", 2015, 2015, 1000, 9, 2000),
        ("A", "gap", 2012, 2014, 1000, None, 9),
    ]


def test_plan_gap_and_transitions_use_plan_status_as_of_each_year(spark):
    reports = [
        make_report("A", year, 100_000, npri_id=1) for year in (2010, 2012, 2016, 2020)
    ]
    ledger = create_ledger(
        spark,
        reports,
        [
            make_record(1, 2012, "true"),
            make_record(1, 2012),
            make_record(1, 2018),
            make_record(1, None),
        ],
    )
    plans_df = compute_yearly_plans(ledger.p2_records, ledger.facilities)
    assert collect_sorted_tuples(
        histories.headline_by_year(ledger.totals, plans_df),
        "year",
        "no_record",
        "no_plan",
    ) == [
        (2010, 1, 1),
        (2012, 0, 0),
        (2016, 0, 0),
        (2020, 0, 1),
    ]
    assert collect_sorted_tuples(histories.compute_plan_transitions(plans_df)) == [
        (2012, 1, 0, 0, 0, 0),
        (2018, 0, 0, 1, 0, 0),
    ]


def test_yoy_change_splits_into_continuing_entering_and_leaving_facilities(spark):
    facts = [
        ("stays", 2023, 60),
        ("stays", 2024, 70),
        ("leaves", 2023, 40),
        ("back", 2020, 1),
        ("back", 2024, 5),
    ]
    gas_totals_df = pivot_yearly_gas_totals(
        create_raw_df(spark, "gas_reports", [make_report(*fact) for fact in facts])
    )
    assert collect_sorted_tuples(composition.compute_gas_yoy_change(gas_totals_df))[
        1:
    ] == [
        (2023, "CO2", 100, None, None, None, None, None),
        (2024, "CO2", 75, 100, -25.0, 10, 5, 40),
    ]


def test_relinks_record_only_on_unambiguous_historical_id_or_name(spark):
    former_identities = [
        ("A", "Old A", 1),
        ("A", "Shared", 3),
        ("B", "Old B", 3),
        ("B", "Shared", 0),
    ]
    reports = [
        make_report(ghgrp_id, 2010, facility_name=name, npri_id=npri_id)
        for ghgrp_id, name, npri_id in former_identities
    ]
    records = [
        make_record(npri_id, 2010, facility_name=name)
        for npri_id, name in [(1, "Old B"), (3, "Old B"), (3, "Shared")]
    ]
    ledger = create_ledger(
        spark, [*reports, make_report("A", 2024), make_report("B", 2024)], records
    )
    assert collect_sorted_tuples(
        identity.relink_by_historical_identity(
            ledger.gas_reports, ledger.p2_records, ledger.facilities
        )
    ) == [
        (1, "old b", "A", "former_id", 1),
        (3, "old b", "B", "former_name", 1),
    ]


def test_identity_components_link_transitively_without_ghgrp_and_npri_id_collisions(
    spark,
):
    reports = [
        make_report("B", 2024, npri_id=1),
        make_report("C", 2024, npri_id=2),
        make_report("1", 2024),
    ]
    ledger = create_ledger(
        spark,
        reports,
        [make_record(npri_id, 2024, ghgrp_id="A") for npri_id in (1, 2, 3)],
    )
    components_df = identity.find_identity_components(
        ledger.gas_reports, ledger.p2_records
    )
    assert collect_sorted_tuples(components_df) == [
        ("1", "1", 1, 0),
        ("B", "B", 2, 3),
        ("C", "B", 2, 3),
    ]


def test_facility_owner_comes_from_latest_record_with_company_name(spark):
    reports = [
        make_report(ghgrp_id, 2024, tonnes, npri_id=npri_id)
        for npri_id, (ghgrp_id, tonnes) in enumerate(zip("ABC", (100_000, 5, 7)), 1)
    ]
    records = [
        make_record(1, year, company=name)
        for year, name in ((2020, "Former"), (2022, "Kiln Corp."), (2024, "Inc."))
    ]
    records += [
        make_record(2, 2024, "true", company="Zinc"),
        make_record(2, 2024, company="KILN"),
        make_record(2, None, company="Aa"),
    ]
    ledger = create_ledger(spark, reports, records * 2)
    assert collect_sorted_tuples(
        summarize_owner_portfolios(ledger.p2_records, ledger.facilities, ledger.trend)
    ) == [
        ("kiln", 2, 1, 1, 100_005, 100_000),
        (None, 1, 0, 0, 7, 7),
    ]
