"""Estimates are checked against exact answers, simulated effects or held-out facilities."""

import math
import random
from bisect import insort
from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from plumeledger import Ledger
from plumeledger.analysis.sketches import estimate_size_quantiles
from plumeledger.cleaning.reports import CO2E_COLUMNS
from plumeledger.models.adoption_effect import estimate_adoption_effect
from plumeledger.models.forecast import forecast_emissions
from plumeledger.models.like_for_like import compute_like_for_like_index
from plumeledger.models.peer_groups import assign_peer_groups
from plumeledger.models.plan_propensity import estimate_plan_propensity
from plumeledger.models.record_linkage import _generate_candidates, propose_links
from plumeledger.models.sector_imputation import impute_sectors
from plumeledger.plans.analysis import queries as analysis
from plumeledger.plans.models import queries as models
from plumeledger.sources.stored import TableSpec
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    large_input_session,
    collect_as_dict,
    create_df,
    create_ledger,
    make_record,
    make_report,
    run_duckdb_query,
    collect_sorted_tuples,
)

EDGE_CASE_REPORTS = [
    make_report("blank", None, facility_name=None),
    make_report("negative", 2023, -5),
    make_report("huge", 2023, "9999999999999999.99"),
    make_report(None, 2023, 1),
]


@pytest.fixture(scope="module")
def large_data(test_data):
    return f"{test_data}/sf0.1"


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=2)


def create_totals_df(spark, rows):
    totals_df = create_df(spark, "ghgrp_id string, year int, tonnes double", rows)
    return totals_df.selectExpr(
        "ghgrp_id", "year", "CAST(tonnes AS DECIMAL(18, 2)) AS total_co2e_tonnes"
    )


@pytest.mark.parametrize("tables", ["odd_data", "large_data"])
def test_approx_facility_counts_are_within_tolerance_in_every_rollup(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    facts_pdf = (
        run_duckdb_query("gas_facts", data_dir).to_pandas().dropna(subset="year")
    )
    estimates = analysis.approx_reporting_facilities(spark, data_dir).collect()
    assert len(estimates) == 1 + sum(
        facts_pdf.groupby(keys).ngroups
        for keys in (["year", "gas_type"], "year", "gas_type")
    )
    facts_by_gas = {None: facts_pdf, **dict(list(facts_pdf.groupby("gas_type")))}
    for year, gas, fact_count, estimate in estimates:
        group_pdf = (
            facts_by_gas[gas]
            if year is None
            else facts_by_gas[gas][facts_by_gas[gas].year == year]
        )
        assert fact_count == len(group_pdf)
        assert estimate == pytest.approx(group_pdf.ghgrp_id.nunique(), rel=0.05, abs=2)


def test_quantiles_of_small_groups_are_exact(spark, odd_data):
    totals, facilities = (
        run_duckdb_query(name, odd_data).to_pylist()
        for name in ("yearly_totals", "facility_dimension")
    )
    sector_by_id = {row["ghgrp_id"]: row["naics_description"] for row in facilities}
    totals_by_group = defaultdict(list)
    for row in totals:
        if row["total_co2e_tonnes"] is not None:
            insort(
                totals_by_group[row["year"], sector_by_id[row["ghgrp_id"]]],
                row["total_co2e_tonnes"],
            )
    assert {
        row[:2]: row[2:]
        for row in analysis.approx_emission_quantiles(spark, odd_data).collect()
    } == {
        group: (
            len(values),
            *[
                values[math.ceil(percentile * len(values) / 100) - 1]
                for percentile in (50, 90, 99)
            ],
        )
        for group, values in totals_by_group.items()
    }


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark):
    row_count = 60_000
    min_total = 9_000_000_000_000_001
    totals_df = spark.range(row_count, numPartitions=6).selectExpr(
        "string(id) AS ghgrp_id",
        "2024 AS year",
        f"CAST({min_total}.37 + id AS DECIMAL(18, 2)) AS total_co2e_tonnes",
    )
    facilities_df = totals_df.selectExpr(
        "ghgrp_id", "string(NULL) AS naics_description"
    )
    ((_, _, facility_count, *estimates),) = estimate_size_quantiles(
        totals_df, facilities_df
    ).collect()
    assert facility_count == row_count
    assert all(str(estimate).endswith(".37") for estimate in estimates)
    assert [
        int(estimate - min_total) / row_count for estimate in estimates
    ] == pytest.approx([0.5, 0.9, 0.99], abs=0.01)


def test_like_for_like_index_matches_full_least_squares_fit(spark):
    rng = random.Random(5)
    panel = [
        (f"F{n}", year, rng.randint(1, 9999))
        for n in range(40)
        for year in rng.sample(range(2015, 2023), 3)
    ]
    disconnected_rows = [
        ("island", 1990, 5),
        ("island", 1991, 9),
        ("F0", 1990, 0),
        ("F1", 1991, -4),
        ("F2", 1991, None),
    ]
    index_df = compute_like_for_like_index(
        create_totals_df(large_input_session(spark), panel + disconnected_rows)
    )

    panel_pdf = pd.DataFrame(panel, columns=["facility", "year", "tonnes"])
    counts = panel_pdf.year.value_counts().to_dict()
    base_year = max(counts, key=lambda year: (counts[year], year))
    design_matrix = (
        pd.get_dummies(panel_pdf.year)
        .drop(columns=base_year)
        .join(pd.get_dummies(panel_pdf.facility))
        .astype(float)
    )
    effects = dict(
        zip(design_matrix, np.linalg.lstsq(design_matrix, np.log(panel_pdf.tonnes))[0])
    )
    expected = {year: 100 * math.exp(effects.get(year, 0)) for year in counts}
    actual = collect_as_dict(index_df, "year", "index_value")
    assert actual.pop(1990) is None and actual.pop(1991) is None
    assert actual == pytest.approx(expected, rel=1e-9)
    assert collect_as_dict(index_df, "year", "facility_count") == {
        **counts,
        1990: 1,
        1991: 1,
    }


def test_peer_groups_have_low_variance_and_are_independent_of_partitioning(
    spark, large_data
):
    groups_pdf = (
        models.gas_mix_peer_groups(spark, large_data).toPandas().set_index("ghgrp_id")
    )
    shares_pdf = groups_pdf.drop(columns="peer_group")
    inertia = (
        (
            (shares_pdf - shares_pdf.groupby(groups_pdf.peer_group).transform("mean"))
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.06 * ((shares_pdf - shares_pdf.mean()) ** 2).to_numpy().sum()
    assert set(groups_pdf.peer_group) == set(range(8))
    repartitioned_df = Ledger.open(
        large_input_session(spark), large_data
    ).gas_reports.repartition(5)
    assert (
        collect_as_dict(assign_peer_groups(repartitioned_df), "ghgrp_id", "peer_group")
        == groups_pdf.peer_group.to_dict()
    )


def test_peer_groups_recover_simulated_gas_mixes(spark):
    rng = random.Random(7)
    mixes = [{gas: 100} for gas in CO2E_COLUMNS] + [
        {"co2_tonnes": 50, "ch4_co2e": 50},
        {"n2o_co2e": 1, "sf6_co2e": 1},
    ]
    reports = [
        make_report(
            f"{mix_index}-{n}",
            2024,
            **{gas: weight * rng.uniform(90, 110) for gas, weight in mix.items()},
        )
        for mix_index, mix in enumerate(mixes)
        for n in range(3 + 20 * mix_index)
    ]
    groups = collect_as_dict(
        assign_peer_groups(create_ledger(spark, reports).gas_reports),
        "ghgrp_id",
        "peer_group",
    )
    assert (
        len({(ghgrp_id[0], group) for ghgrp_id, group in groups.items()})
        == len(set(groups.values()))
        == 8
    )


def test_shares_count_only_positive_facts_and_equal_shares_group_together(spark):
    reports = [
        make_report("A", None, 3, ch4_co2e=1),
        make_report("A", 2024, -9),
        make_report("B", 2024, 6, ch4_co2e=2),
    ]
    groups_df = assign_peer_groups(
        create_ledger(spark, [*reports, make_report("C", 2024)]).gas_reports
    )
    assert collect_sorted_tuples(groups_df) == [
        (ghgrp_id, 0.75, 0.25, 0, 0, 0, 0, 0) for ghgrp_id in "AB"
    ]


def test_plan_propensity_generalizes_to_unlabeled_facilities(spark):
    sectors = {n: ["Keen works", "Idle works"][n % 2] for n in range(1, 201)}
    reports = [
        make_report(f"F{n}", 2024, 30_000, npri_id=n, naics_description=sector)
        for n, sector in sectors.items()
    ]
    reports += [
        make_report("unknown", 2024, 30_000, naics_description="Keen works"),
        *EDGE_CASE_REPORTS,
    ]
    records = [
        make_record(n, 2024, sector == "Keen works") for n, sector in sectors.items()
    ]
    scored_pdf = (
        estimate_plan_propensity(create_ledger(spark, reports, records).enriched)
        .toPandas()
        .set_index("ghgrp_id")
    )
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    assert (
        len(holdout_pdf) > 20
        and (holdout_pdf.plan_probability.round() == holdout_pdf.known_plan).all()
    )
    assert (
        scored_pdf.plan_probability["unknown"] > 0.8
        and scored_pdf.plan_probability.between(0, 1).all()
    )


def test_plan_propensity_meets_holdout_auc_and_is_calibrated(spark, large_data):
    scored_pdf = models.plan_propensity(spark, large_data).toPandas()
    holdout_pdf = scored_pdf[scored_pdf.held_out]
    has_plan = holdout_pdf.known_plan == 1
    area_under_curve = (
        holdout_pdf.plan_probability.rank()[has_plan].mean() - (has_plan.sum() + 1) / 2
    ) / (~has_plan).sum()
    assert scored_pdf.plan_probability.between(0, 1).all()
    assert 0.15 <= len(holdout_pdf) / scored_pdf.known_plan.count() <= 0.25
    assert area_under_curve >= 0.72
    assert holdout_pdf.plan_probability.mean() == pytest.approx(
        has_plan.mean(), abs=0.05
    )


def test_sector_imputation_meets_holdout_accuracy(spark, large_data):
    predictions_pdf = models.impute_missing_sector(spark, large_data).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]
    assert set(predictions_pdf.predicted_sector) <= set(
        predictions_pdf[~predictions_pdf.held_out].known_sector.dropna()
    )
    assert 0.15 <= len(holdout_pdf) / predictions_pdf.known_sector.count() <= 0.25
    assert (holdout_pdf.predicted_sector == holdout_pdf.known_sector).mean() >= 0.7


@pytest.mark.parametrize("sectors", [["Landfills"], ["Landfills", "Kilns"]])
def test_sector_imputation_handles_few_classes_after_table_write(spark, store, sectors):
    store[TableSpec("numbers", "id bigint", "this test")].replace(spark.range(1))
    labeled_reports = [
        make_report(
            f"{sector}{n}",
            2024,
            facility_name=f"{sector} {n}",
            naics_description=sector,
        )
        for sector in sectors
        for n in range(20)
    ]
    ledger = create_ledger(
        spark,
        [
            *labeled_reports,
            *EDGE_CASE_REPORTS,
            make_report("new", 2024, facility_name=f"Eastern {sectors[-1]}"),
        ],
    )
    predictions = collect_as_dict(
        impute_sectors(ledger.facilities, ledger.gas_reports),
        "ghgrp_id",
        "predicted_sector",
    )
    assert predictions["new"] == sectors[-1]


def test_sector_imputation_uses_all_predictive_tokens_in_large_vocabulary(spark):
    reports = [
        make_report(
            f"F{n}",
            2024,
            1000,
            facility_name=f"word{n % 800} works",
            naics_description=f"Sector {n % 8}",
        )
        for n in range(4800)
    ]
    ledger = create_ledger(spark, reports)
    holdout_pdf = (
        impute_sectors(ledger.facilities, ledger.gas_reports)
        .where("held_out")
        .toPandas()
    )
    assert (holdout_pdf.predicted_sector == holdout_pdf.known_sector).mean() >= 0.95


def test_forecast_outperforms_previous_year_baseline(spark, large_data):
    forecast_df = (
        models.forecast_facility_emissions(spark, large_data)
        .where("actual_co2e_tonnes > 0")
        .drop("ghgrp_id")
    )
    previous, actual, forecast = forecast_df.toPandas().astype(float).to_numpy().T
    assert np.median(abs(forecast - actual) / actual) < 0.9 * np.median(
        abs(previous - actual) / actual
    )


def test_forecast_handles_steady_growth_shutdown_outlier_and_level_shift(spark):
    def compute_tonnes(n, year):
        return 1000 * n * 1.1 ** (year - 2010)

    reports = [
        make_report(n, year, compute_tonnes(n, year))
        for n in range(1, 40)
        for year in range(2010, 2025)
    ]
    reports += [
        make_report("shut", year, 5 if year == 2023 else 9000)
        for year in range(2019, 2024)
    ]
    reports += [
        make_report("grown", year, 200_000 if year >= 2022 else 20_000)
        for year in range(2015, 2024)
    ]
    forecast_df = forecast_emissions(
        create_ledger(spark, reports + EDGE_CASE_REPORTS).totals, 2024
    )
    forecasts = collect_as_dict(forecast_df, "ghgrp_id", "forecast_co2e_tonnes")
    assert 4500 < forecasts.pop("shut") < 18_000 and math.isfinite(
        forecasts.pop("huge")
    )
    assert forecasts.pop("grown") == pytest.approx(200_000, rel=0.25)
    assert forecasts == pytest.approx(
        {str(n): compute_tonnes(n, 2024) for n in range(1, 40)}, rel=0.02
    )


def test_forecast_has_no_target_year_leakage(spark, small_data):
    totals_df = Ledger.open(spark, small_data).totals
    full_forecast_df, past_only_forecast_df = (
        forecast_emissions(df, 2020)
        for df in (totals_df, totals_df.where("year < 2020"))
    )
    expected = collect_as_dict(
        past_only_forecast_df, "ghgrp_id", "forecast_co2e_tonnes"
    )
    assert expected and collect_as_dict(
        full_forecast_df, "ghgrp_id", "forecast_co2e_tonnes"
    ) == pytest.approx(expected, rel=1e-9)


def test_proposed_links_meet_precision_and_recall_against_claimed_ids(
    spark, large_data
):
    ledger = Ledger.open(spark, large_data)
    site_keys = ["npri_id", "name_key", "province", "naics_code"]
    unlinked_df = (
        ledger.links.where("ghgrp_id IS NULL AND name_key <> ''")
        .select(*site_keys, "claimed_ghgrp_id")
        .distinct()
    )
    claims_df = unlinked_df.join(
        ledger.facilities.select(F.col("ghgrp_id").alias("claimed_ghgrp_id")),
        "claimed_ghgrp_id",
    )
    proposals_pdf = models.learned_record_linkage(spark, large_data).toPandas()
    comparison_pdf = claims_df.toPandas().merge(
        proposals_pdf[proposals_pdf.recommended], on=site_keys, how="left"
    )
    correct_count = (comparison_pdf.ghgrp_id == comparison_pdf.claimed_ghgrp_id).sum()
    assert correct_count >= 0.9 * comparison_pdf.ghgrp_id.count()
    assert correct_count >= 0.7 * len(comparison_pdf)
    assert not proposals_pdf.duplicated(site_keys).any()


def test_linkage_matches_typos_despite_duplicate_names_and_keeps_unmatched_sites(spark):
    word_pairs = product(
        ["north", "south", "upper", "lower", "inner"],
        ["river", "valley", "harbour", "meadow", "forest"],
    )
    names = {
        n: f"{first} {second} mill" for n, (first, second) in enumerate(word_pairs, 1)
    }
    site_attrs = {"province": "North", "naics_code": 1}
    reports = [
        make_report(f"F{n}", 2024, npri_id=n, facility_name=name, **site_attrs)
        for n, name in names.items()
    ]
    training_records = [
        make_record(n, 2024, facility_name=name.replace("mill", "mil"), **site_attrs)
        for n, name in names.items()
    ]
    training_records += [
        make_record(
            n, 2023, facility_name=f"{names[26 - n]} road depot", province="East"
        )
        for n in range(1, 11)
    ]
    unlinked_records = [
        make_record(101, 2024, facility_name="North Rivver Mill", **site_attrs),
        make_record(
            102, 2024, facility_name="North River Mill Road Bakery", province="East"
        ),
        make_record(103, 2024, facility_name="North Valey Mill", **site_attrs),
        make_record(104, 2024, facility_name="Bakery", **site_attrs),
        make_record(None, None),
    ]
    reports += [make_report("twin", 2024, facility_name=names[2], **site_attrs)]
    reports += [
        make_report(
            "other trade", 2024, facility_name=names[2], province="North", naics_code=2
        )
    ]
    ledger = create_ledger(
        spark, reports + EDGE_CASE_REPORTS, training_records + unlinked_records
    )
    proposals_df = propose_links(
        ledger.gas_reports, ledger.p2_records, ledger.facilities
    )
    assert collect_sorted_tuples(
        proposals_df, "npri_id", "ghgrp_id", "namesakes", "recommended"
    ) == [
        (101, "F1", 1, True),
        (102, "F1", 1, False),
        (103, "F2", 2, True),
        (104, None, None, False),
        (None, None, None, False),
    ]


def test_former_name_is_candidate_even_if_shared_by_multiple_facilities(spark):
    # The facilities and their typos are synthetic.
    word_pairs = product(
        ["north", "south", "upper", "lower", "inner"],
        ["river", "valley", "harbour", "meadow", "forest"],
    )
    names = {
        n: f"{first} {second} mill" for n, (first, second) in enumerate(word_pairs, 1)
    }
    site_attrs = {"province": "North", "naics_code": 1}
    reports = [
        make_report(f"F{n}", 2024, npri_id=n, facility_name=name, **site_attrs)
        for n, name in names.items()
    ]
    training_records = [
        make_record(n, 2024, facility_name=name.replace("mill", "mil"), **site_attrs)
        for n, name in names.items()
    ]
    training_records += [
        make_record(
            n, 2023, facility_name=f"{names[26 - n]} road depot", province="East"
        )
        for n in range(1, 11)
    ]
    for ghgrp_id, former_name in {
        "A": "Stonecroft",
        "B": "Stonecroft",
        "C": "Ashgrove",
    }.items():
        reports += [
            make_report(ghgrp_id, 2020, facility_name=former_name, **site_attrs)
        ]
        reports += [
            make_report(
                ghgrp_id, 2024, facility_name=f"Renamed {ghgrp_id}", **site_attrs
            )
        ]
    reports += [
        make_report(
            "shares the word", 2024, facility_name="Stonecroft Quarry", **site_attrs
        )
    ]
    unlinked_records = [
        make_record(n, 2024, facility_name=name, **site_attrs)
        for n, name in [(101, "Stonecroft"), (102, "Ashgrove")]
    ]
    ledger = create_ledger(spark, reports, training_records + unlinked_records)
    proposals_df = propose_links(
        ledger.gas_reports, ledger.p2_records, ledger.facilities
    )
    assert collect_sorted_tuples(
        proposals_df, "npri_id", "ghgrp_id", "namesakes", "clues_per_word"
    ) == [
        (101, "A", 2, 0),
        (102, "C", 1, 2),
    ]


def test_exact_name_match_does_not_exclude_fuzzy_candidates(spark):
    shared_schema = "name_key string, province string, naics_code string"
    sites_df = create_df(
        spark,
        f"site long, linked_ghgrp_id string, {shared_schema}",
        [(0, None, "stonecroft", "North", "1")],
    )
    names = ["stonecroft", "stonecraft", "stonycraft", "ashgrove"]
    description_rows = [
        (n, f"F{n}", name, "North", "1") for n, name in enumerate(names)
    ]
    descriptions_df = create_df(
        spark, f"description long, ghgrp_id string, {shared_schema}", description_rows
    )
    assert collect_sorted_tuples(
        _generate_candidates(sites_df, descriptions_df), "description"
    ) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("cut", [10, 80])
def test_recovers_simulated_adoption_effect_despite_sector_trends(spark, cut):
    rng = random.Random(6)
    totals = [
        ("odd", 2014, 0),
        ("odd", 2015, None),
        ("odd", 2016, -3),
        ("odd", 2017, 8),
    ]
    plans = [("odd", 2014, False), ("odd", 2015, True)]
    facilities = [("odd", None)]
    for n in range(600):
        sector, growth_factor, adoption_rate = (
            ("booming", 1.06, 0.7) if n % 2 else ("fading", 0.94, 0.1)
        )
        adoption_year = (
            rng.randint(2014, 2017) if rng.random() < adoption_rate else 9999
        )
        facilities.append((f"F{n}", sector))
        for year in range(2010, 2022):
            tonnes = (
                10**6 * growth_factor ** (year - 2010) * rng.lognormvariate(0, 0.03)
            )
            tonnes *= 1 - cut / 100 if year >= adoption_year else 1
            totals.append((f"F{n}", year, tonnes))
            plans.append((f"F{n}", year, year >= adoption_year))
    effects = estimate_adoption_effect(
        create_totals_df(spark, totals),
        create_df(spark, "ghgrp_id string, year int, has_p2_plan boolean", plans),
        create_df(spark, "ghgrp_id string, naics_description string", facilities),
    ).collect()
    estimates = {row.years_since_adoption: row.effect_pct for row in effects}
    assert estimates == pytest.approx(
        {-3: 0, -2: 0, 0: -cut, 1: -cut, 2: -cut, 3: -cut}, abs=1
    )
    assert all(
        0.5
        < (row.effect_high_pct - row.effect_low_pct) / (1 + row.effect_pct / 100)
        < 2
        for row in effects
    )
