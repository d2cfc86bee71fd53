from decimal import Decimal

from plumeledger.cleaning.facts import gas_facts
from plumeledger.reconcile.flags import compute_facility_flags_with_counts
from plumeledger.reconcile.totals import compute_totals_from_facts
from plumeledger.reconcile.trend import compute_latest_trend
from tests.support import (
    collect_as_dict,
    create_ledger,
    make_record,
    make_report,
    collect_sorted_tuples,
)

MAX_QUANTITY = "9999999999999999.99"

# Case name -> (yearly totals, expected trend percentage, expected baseline flag).
TREND_CASES = {
    "plain": ({2021: 100, 2024: 150}, "50.00", None),
    "gap years": ({2015: 10, 2019: 200, 2022: 999, 2024: 100}, "-50.00", None),
    "short history": ({2022: 100, 2024: 150}, None, None),
    "zero base": ({2020: 50, 2021: 0.004, 2024: 100}, None, None),
    "no fact in the base year": ({2020: 50, 2021: 0, 2024: 100}, "100.00", None),
    "shutdown year": ({2020: 30000, 2021: 60, 2024: 18000}, "29900.00", "low_base"),
    "exactly 1% of the peak": ({2021: 100, 2024: 10000}, "9900.00", None),
    "negative base": ({2021: -100, 2024: 100}, "-200.00", "low_base"),
    "half to even": ({2021: 800, 2024: 801}, "0.12", None),
    "too large": ({2021: 0.01, 2024: MAX_QUANTITY}, None, "low_base"),
}


def test_trend_percentage_and_baseline_flag(spark):
    reports = [
        make_report(case, *year_total)
        for case, (totals, *_) in TREND_CASES.items()
        for year_total in totals.items()
    ]
    trend_df = create_ledger(spark, reports).trend
    assert collect_sorted_tuples(
        trend_df, "ghgrp_id", "three_year_emissions_trend_pct", "trend_baseline_flag"
    ) == sorted(
        (case, percent and Decimal(percent), flag)
        for case, (_, percent, flag) in TREND_CASES.items()
    )


def test_lookback_years_and_low_base_share_are_configurable(spark):
    totals_df = create_ledger(
        spark,
        [
            make_report("A", 2021, 1),
            make_report("A", 2023, 40),
            make_report("A", 2024, 100),
        ],
    ).totals
    trend_df = compute_latest_trend(totals_df, years=1, low_base_share=Decimal("0.5"))
    assert collect_sorted_tuples(trend_df, "base_year", "trend_baseline_flag") == [
        (2023, "low_base")
    ]


def test_totals_from_reports_and_stored_facts_sum_rounded_values_including_duplicates(
    spark,
):
    reports = [
        make_report("A", 2024, "0.005", ch4_co2e="0.005"),
        make_report("B", 2024, MAX_QUANTITY),
        make_report("C", 2024),
    ] * 2
    ledger = create_ledger(spark, [*reports, make_report("A", None, 5)])
    fact_totals_df = compute_totals_from_facts(
        gas_facts(ledger.gas_reports, ledger.dimension), "ghgrp_id"
    )
    assert (
        collect_sorted_tuples(ledger.totals)
        == collect_sorted_tuples(fact_totals_df)
        == [("A", 2024, Decimal("0.04"), 4), ("B", 2024, None, 2)]
    )


def test_both_flags_come_from_same_latest_record(spark):
    records = [
        make_record(1, 2020, "true", has_p2_activity="true"),
        make_record(1, 2024),
        make_record(2, 2024, "false", has_p2_activity="true"),
        make_record(2, 2024, "true"),
        make_record(3, None, "true"),
        make_record(3, -32768, has_p2_activity="true"),
        make_record(4, None, "true"),
    ]
    ledger = create_ledger(
        spark,
        [make_report(f"F{npri_id}", 2010, npri_id=npri_id) for npri_id in range(1, 6)],
        records,
    )
    expected = [
        ("F1", 2024, False, False),
        ("F2", 2024, True, False),
        ("F3", -32768, False, True),
        ("F4", None, True, False),
    ]
    flags_with_counts_df = compute_facility_flags_with_counts(
        ledger.p2_records.union(ledger.p2_records), ledger.facilities
    )
    assert (
        collect_sorted_tuples(ledger.flags)
        == collect_sorted_tuples(flags_with_counts_df.drop("record_count"))
        == expected
    )
    assert collect_as_dict(flags_with_counts_df, "ghgrp_id", "record_count") == {
        "F1": 2,
        "F2": 2,
        "F3": 2,
        "F4": 1,
    }


def test_enrichment_keeps_facility_without_facts_or_records(spark):
    enriched_df = create_ledger(spark, [make_report("A", 2024)]).enriched
    assert collect_sorted_tuples(
        enriched_df, "latest_year", "latest_year_co2e_tonnes", "has_p2_plan"
    ) == [(None, None, 0)]
    assert collect_as_dict(enriched_df, "ghgrp_id", "has_p2_record") == {"A": False}
