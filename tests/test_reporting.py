from datetime import date

import pytest

from plumeledger.config import LARGE_TIER
from plumeledger.reporting import headline, slicers, top_emitters, views, visuals
from plumeledger.sources.scratch import checkpoint
from tests.support import (
    collect_as_dict,
    create_ledger,
    make_record,
    make_report,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def enriched(spark):
    """Return four top emitters (one with a plan, two without, one with no P2 record) and a smaller emitter with a plan."""
    facilities = [
        ("planned", 1, "North", 300_000, "Works"),
        ("twin-a", 2, "North", 110_000, "Twin"),
        ("twin-b", 3, "North", "120000.50", "Twin"),
        ("unknown", 4, None, 100_000, "Pipeline"),
        ("small", 5, "South", 50_000, "Kiln"),
    ]
    reports = [
        make_report(
            ghgrp_id,
            year,
            tonnes,
            npri_id=npri_id,
            province=province,
            facility_name=name,
        )
        for ghgrp_id, npri_id, province, latest_tonnes, name in facilities
        for year, tonnes in ((2021, 100_000), (2024, latest_tonnes))
    ]
    records = [
        make_record(1, 2024, "true"),
        make_record(2, 2024),
        make_record(3, 2024),
        make_record(5, 2024, "true"),
    ]
    return checkpoint(create_ledger(spark, reports, records).enriched)


def test_headline_with_and_without_missing_record_adjustment(enriched):
    assert collect_sorted_tuples(headline.compute_headline(enriched)) == [(4, 3, 75.0)]
    assert collect_sorted_tuples(headline.compute_adjusted_headline(enriched)) == [
        (4, 1, 3, 2, 66.7, 25.0)
    ]
    assert (
        collect_sorted_tuples(headline.compute_headline(enriched, threshold=10**6))
        == []
    )


def test_ratio_overrides_slicer_filters_on_its_own_columns(enriched):
    selections = {
        "all": {},
        "large": {"emitter_tier": [LARGE_TIER]},
        "no plan": {"has_p2_plan": [0]},
        "plan": {"has_p2_plan": [1]},
        "blank or south": {"province": [None, "South"]},
        "nothing": {"province": []},
    }
    kpis_df = slicers.compute_kpis(views.build_gap_analysis(enriched), selections)
    assert collect_sorted_tuples(
        kpis_df, "selection", "facility_count", "top_without_plan_ratio"
    ) == [
        ("all", 5, 0.75),
        ("blank or south", 2, 1.0),
        ("large", 1, 0.75),
        ("no plan", 3, 1.0),
        ("nothing", 0, None),
        ("plan", 2, 3.0),
    ]
    assert ("all", "5", "680,001", "75.0%") in collect_sorted_tuples(
        slicers.format_kpi_cards(kpis_df)
    )


def test_selection_rejects_non_slicer_columns(spark):
    with pytest.raises(ValueError, match="city"):
        slicers.matches_selection({"city": ["Here"]})


def test_province_shares_are_based_on_rates_not_facility_counts(enriched):
    shares = collect_as_dict(
        visuals.build_province_map(enriched), "province", "share_of_rates"
    )
    assert shares == pytest.approx({"North": 0.25, "South": 0.75, None: 0})


def test_drilldown_aggregates_facilities_with_identical_attributes(enriched):
    assert collect_sorted_tuples(
        visuals.build_drilldown(enriched),
        "trend_rank",
        "facility_name",
        "trend_pct_sum",
    ) == [
        (1, "Works", 200),
        (2, "Twin", 30),
        (3, "Pipeline", 0),
        (4, "Kiln", -50),
    ]


def test_selection_filter_is_null_safe(enriched):
    selection = visuals.build_top_n_selection(enriched, provinces=2, sectors=1)
    assert selection == {"province": ["North", None], "naics_description": [None]}
    assert slicers.filter_facilities(enriched, selection).count() == 4


@pytest.mark.parametrize("provinces", [None, "North", ["North", "South"]])
def test_report_lists_top_emitters_with_non_null_province_in_descending_order(
    enriched, provinces
):
    lines_df = top_emitters.build_report_lines(enriched, provinces, date(2026, 3, 1))
    assert collect_sorted_tuples(
        lines_df, "line_number", "ghgrp_id", "co2e_text", "plan_text", "run_date"
    ) == [
        (1, "planned", "300,000", "Yes", "2026-03-01"),
        (2, "twin-b", "120,001", "No", "2026-03-01"),
        (3, "twin-a", "110,000", "No", "2026-03-01"),
    ]


def test_province_list_sorts_null_first(enriched):
    assert collect_as_dict(
        top_emitters.list_provinces(enriched), "list_position", "province"
    ) == {1: None, 2: "North"}
