"""Check catalog queries against hand-calculated results for six synthetic facilities.

id  province  sector  2021      2024      trend  registry
A   Averond   Kilns   100,000   200,000   +100   plan, matched by id
B   Averond   Kilns    50,000   100,000   +100   activity but no plan, matched by name
C   Averond   (null)  600,000   300,000    -50   unmatched
D   (null)    Mills             120,000          no plan, matched by id
E   Averond   Mills    30,000    30,000      0   unmatched
F   (null)    Quays                              unmatched
"""

import json

import pytest

from plumeledger.config import LARGE_TIER, P2_HEADERS, TOP_TIER
from plumeledger.plans.catalog import QUERIES
from tests.support import (
    csv_text,
    append_raw_file,
    make_record,
    make_report,
    collect_sorted_tuples,
)


def facility(name, province, sector, npri_id=None):
    attributes = {"province": province, "naics_description": sector, "npri_id": npri_id}
    return lambda year, *co2, **overrides: make_report(
        name, year, *co2, **attributes, **overrides
    )


def source(name, year, code, tonnes):
    return make_report(name, year, source_code=f"EC_{code}", source_co2e=tonnes)


def make_page(page_id, fetch_id, start, status=200):
    return (
        page_id,
        fetch_id,
        start,
        10,
        status,
        None,
        json.dumps({"recordsTotal": 20, "data": []}),
    )


A = facility("A", "Averond", "Kilns", 1)
B = facility("B", "Averond", "Kilns", 0)
C = facility("C", "Averond", None, 3)
D = facility("D", None, "Mills", 4)
E = facility("E", "Averond", "Mills")
F = facility("F", "NA", "Quays", "x")
P2_FILE = csv_text(P2_HEADERS.values(), [])
TABLES = {
    "gas_reports": [
        *(A(2021, 100_000, facility_name="Old Works"), A(2024, 199_000, ch4_co2e=1000)),
        *(B(2021, 50_000, facility_name="PLANT B Inc."), B(2024, 100_000)),
        *(
            C(2021, 600_000),
            C(2024, 300_000),
            D(2024, 120_000),
            E(2021, 30_000),
            E(2024, 30_000),
            F(2024),
        ),
    ],
    "source_reports": [
        *(
            source("A", 2024, "WasteEmissions", 200_001),
            source("A", 2024, "CO2BiomassCombustion", 100_000),
        ),
        *(
            source("B", 2024, "WasteEmissions", 49_999),
            source("B", 2024, "WasteEmissions", 49_999),
        ),
        *(
            source("C", 2024, "WasteEmissions", None),
            source("E", 2023, "WasteEmissions", 0),
        ),
        source("stranger", 2024, "WasteEmissions", 5),
    ],
    "p2_records": [
        *(
            make_record(1, 2023),
            make_record(1, 2024, "true"),
            make_record(1, 2024, "true"),
            make_record(4, 2024),
            make_record(9, 2024),
        ),
        make_record(None, 2024, facility_name="Plant B Ltd.", has_p2_activity="true"),
    ],
    "p2_pages": [
        *(make_page(1, 1, 0), make_page(2, 1, 10)),
        *(make_page(3, 2, 0), make_page(4, 2, 10, 500), make_page(5, 2, 10, 503)),
        make_page(6, 3, 10),
    ],
    "landed_files": [
        (file_id, "p2", f"{file_id}.csv", None, text)
        for file_id, text in enumerate(
            [P2_FILE, "refused", P2_FILE + "1\n", P2_FILE, "refused", P2_FILE]
        )
    ],
}

EXPECTED = {
    "sector_summary": [
        ("Kilns", 2, 300_000, 150_000.0, 0.5, 100.0),
        ("Mills", 2, 150_000, 75_000.0, 0.0, 0.0),
        ("Quays", 1, None, None, 0.0, None),
        (None, 1, 300_000, 300_000.0, 0.0, -50.0),
    ],
    "province_summary": [("Averond", 4, 630_000, 0.25), (None, 2, 120_000, 0.0)],
    "sector_ranking": [
        ("Kilns", 1, 300_000, 0.5),
        (None, 2, 300_000, 0.0),
        ("Mills", 3, 150_000, 0.0),
        ("Quays", 4, None, 0.0),
    ],
    "gas_series": [
        (2021, 780_000, None, None, None, None, None),
        (2024, 749_000, 1000, None, None, None, None),
    ],
    "slicer_values": [
        *[("province", "Averond", 2), ("province", None, 1)],
        *[("naics_description", "Kilns", 1), ("naics_description", None, 1)],
        *[("emitter_tier", TOP_TIER, 2), ("emitter_tier", LARGE_TIER, 1)],
        *[("has_p2_plan", "0", 2), ("has_p2_plan", "1", 1)],
    ],
    "gap_by_sector_and_province": [
        ("sector_province", "Kilns", "Averond", 2, 1, 0, 100_000, 0.5),
        ("sector_province", None, "Averond", 1, 1, 1, 300_000, 1.0),
        ("sector_province", "Mills", None, 1, 1, 0, 120_000, 1.0),
        ("sector", "Kilns", None, 2, 1, 0, 100_000, 0.5),
        ("sector", None, None, 1, 1, 1, 300_000, 1.0),
        ("sector", "Mills", None, 1, 1, 0, 120_000, 1.0),
        ("province", None, "Averond", 3, 2, 1, 400_000, 2 / 3),
        ("province", None, None, 1, 1, 0, 120_000, 1.0),
        ("all", None, None, 4, 3, 1, 520_000, 0.75),
    ],
    "top_emitters_no_plan": [
        ("B", "Plant B", "Averond", "Kilns", 2024, 100_000, 1),
        ("C", "Plant C", "Averond", None, 2024, 300_000, 0),
        ("D", "Plant D", None, "Mills", 2024, 120_000, 0),
    ],
    "top_emitters_no_record": [("C", "Plant C", 3, "Averond", None, 300_000)],
    "link_statistics": [("id", 3, 2, 0.6), ("name", 1, 1, 0.2), ("none", 1, 0, 0.2)],
    "identity_fragmentation": [(6, 8, 2, 1, 1 / 6)],
    "source_gas_reconciliation": [
        ("A", 2024, 200_000, 200_001, 1, "agree"),
        ("B", 2024, 100_000, 99_998, -2, "differ"),
        ("C", 2024, 300_000, None, None, "no_source"),
        ("D", 2024, 120_000, None, None, "no_source"),
        ("E", 2024, 30_000, None, None, "no_source"),
        ("E", 2023, None, 0, None, "no_gas"),
    ],
    "source_mix_by_sector": [
        (2024, "Kilns", "Waste", 299_999, 2, 299_999 / 399_999),
        (2024, "Kilns", "CO2 from Biomass Combustion", 100_000, 1, 100_000 / 399_999),
        (2024, None, "Waste", None, 1, None),
        (2023, "Mills", "Waste", 0, 1, None),
    ],
    "trend_movers_by_sector": [
        ("Kilns", "rising", 1, "A", "Plant A", 200_000, 100),
        ("Kilns", "rising", 2, "B", "Plant B", 100_000, 100),
        (None, "falling", 1, "C", "Plant C", 300_000, -50),
    ],
    "pages_to_refetch": [(2, 10, 2), (3, 0, 0)],
}


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for table, rows in TABLES.items():
        append_raw_file(data_dir, table, rows)
    return lambda name: QUERIES[name](spark, str(data_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(query, name):
    rows = collect_sorted_tuples(query(name))
    assert len(rows) == len(EXPECTED[name]) and set(rows) == set(EXPECTED[name])


def test_kpi_cube_ratio_ignores_tier_filter_and_numerator_ignores_plan_filter(query):
    cube = {row[:5]: row[5:] for row in collect_sorted_tuples(query("kpi_cube"))}
    assert cube["----", None, None, None, None] == (6, 750_000, 37.5, 0.75)
    assert cube["P---", None, None, None, None] == (2, 120_000, None, 1.0)
    assert cube["--T-", None, None, LARGE_TIER, None] == (1, 30_000, 0.0, 0.75)
    assert cube["---L", None, None, None, 1] == (1, 200_000, 100.0, 3.0)
    assert cube["-S--", None, "Quays", None, None] == (1, None, None, None)
    assert sum(grouping_set == "PSTL" for grouping_set, *_ in cube) == 6


def test_column_profile_distinguishes_missing_from_unparseable_values(query):
    profile = {
        row[:2]: row[2:] for row in collect_sorted_tuples(query("raw_column_profile"))
    }
    assert len(profile) == 17 + 7 + 12
    assert profile["gas_reports", "npri_id"] == (10, 2, 3, 5, 1)
    assert profile["gas_reports", "province"] == (10, 2, 0, 1, 7)
    assert profile["p2_records", "city"] == (6, 6, 0, 0, None)


def test_duplicate_deliveries_counts_only_accepted_files(query):
    assert collect_sorted_tuples(query("duplicate_deliveries").drop("sha256")) == [
        ("p2", 3, 0, 5)
    ]
