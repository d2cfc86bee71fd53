"""Check the physical plans that queries produce for large inputs."""

import re
import uuid

import pytest

from plumeledger import Ledger
from plumeledger.corrections.merge_facilities import RevisedReports
from plumeledger.plans.catalog import QUERIES
from plumeledger.reconcile.totals import yearly_totals
from tests.support import large_input_session

# Together, these queries cover every kind of join, window and ranking in the library.
RANK_AND_JOIN_QUERIES = (
    "gas_facts",
    "link_p2_records",
    "kpi_cube",
    "facility_drilldown",
    "province_map_shares",
    "sector_ranking",
    "top_emitters_report",
    "trend_by_plan_status",
    "uncovered_emissions_curve",
    "headline_by_year",
    "near_name_candidates",
    "restatement_history",
    "load_warehouse",
    "fetch_p2_extract",
)
JIT_LIMIT_BYTES = 8000
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BroadcastExchange|EvalPython"
)
UNPARTITIONED_WINDOW_PATTERN = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) NULLS)"
)


def get_executed_plans(spark, query_name, data_dir):
    """Run a query and return all of its physical plans, including intermediate steps, as a single string."""
    session = large_input_session(spark)
    job_description = f"plans of {query_name} {uuid.uuid4()}"
    session.sparkContext.setJobDescription(job_description)
    try:
        QUERIES[query_name](session, data_dir).write.format("noop").mode(
            "overwrite"
        ).save()
    finally:
        session.sparkContext.setJobDescription(None)
    session._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        session._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(50)
    )
    recent_executions = [executions.apply(index) for index in range(executions.size())]
    return "\n".join(
        execution.physicalPlanDescription()
        for execution in recent_executions
        if execution.description() == job_description
    )


def test_patterns_detect_cross_join_and_unpartitioned_window(spark):
    for window_expr in ("row_number() OVER (ORDER BY id)", "sum(id) OVER ()"):
        plan = (
            spark.range(3)
            .selectExpr(window_expr)
            .crossJoin(spark.range(3))
            ._jdf.queryExecution()
            .toString()
        )
        assert UNSCALABLE_OPERATOR_PATTERN.search(
            plan
        ) and UNPARTITIONED_WINDOW_PATTERN.search(plan)


@pytest.mark.parametrize("name", RANK_AND_JOIN_QUERIES)
def test_no_forced_broadcast_cross_join_python_udf_or_unpartitioned_window(
    spark, small_data, name
):
    plans = get_executed_plans(spark, name, small_data)
    assert "Scan parquet" in plans
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plans)
    assert not UNPARTITIONED_WINDOW_PATTERN.search(plans)


@pytest.mark.parametrize(
    "name",
    ["typed_gas_reports", "declared_total_check", "header_check", "scan_gas_files"],
)
def test_row_level_queries_do_not_shuffle(spark, small_data, name):
    plans = get_executed_plans(spark, name, small_data)
    assert "Scan parquet" in plans and "Exchange" not in plans


def test_yearly_totals_prune_unused_columns(spark, small_data):
    (read_schema,) = set(
        re.findall(
            r"ReadSchema: struct<(.*)>",
            get_executed_plans(spark, "yearly_totals", small_data),
        )
    )
    assert (
        read_schema.replace(":string", "")
        == "ghgrp_id,report_year,co2_tonnes,ch4_co2e,n2o_co2e,hfc_co2e,pfc_co2e,sf6_co2e"
    )


def test_salted_lookup_scans_same_columns_as_broadcast_lookup(spark, small_data):
    def get_scanned_columns(session):
        ledger = Ledger.open(session, small_data)
        totals_df = yearly_totals(
            RevisedReports(ledger.gas_reports, ledger.table("gas_revisions")).reports
        )
        scans = totals_df._jdf.queryExecution().sparkPlan().collectLeaves()
        return [
            list(scans.apply(index).schema().fieldNames())
            for index in range(scans.size())
        ]

    salted_columns = get_scanned_columns(large_input_session(spark))
    assert salted_columns == get_scanned_columns(spark) and len(salted_columns[0]) == 8


def test_page_bodies_are_read_once_and_never_shuffled(spark, small_data):
    nodes = get_executed_plans(spark, "fetch_p2_extract", small_data).split("\n\n")
    body_json_nodes = [
        node.strip().splitlines()[0] for node in nodes if "body_json" in node
    ]
    assert sum("Scan" in node for node in body_json_nodes) == 1 and not any(
        "Exchange" in node for node in body_json_nodes
    )


def test_trend_movers_apply_top_n_limit_before_shuffle(spark, small_data):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_executed_plans(spark, "trend_movers_by_sector", small_data),
    )


@pytest.mark.parametrize(
    "name", ["typed_gas_reports", "scan_gas_files", "gas_facts", "p2_gap_analysis"]
)
def test_codegen_methods_stay_under_jit_size_limit(spark, small_data, capsys, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    QUERIES[name](session, small_data).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT_BYTES
    )
