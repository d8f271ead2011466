"""Check query results against reference SQL and query plans for scalability problems."""

import importlib
import re

import pytest

from spendlens.queries.index import all_queries
from tests.comparison import assert_matches_sql
from tests.factories import records

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
WRITE_QUERY_PATTERN = re.compile(r".*_job|stream_.*|security_retention_purge")

# Sort columns for each report; a "-" prefix means descending. Nulls sort lowest.
SORT_ORDERS = {
    "urgent_anomalies": ["-detected_at"],
    "anomaly_summary": ["severity", "-anomaly_count"],
    "anomaly_details": ["-detected_at", "-severity_score"],
    "upcoming_forecasts": ["project_id", "forecast_date"],
    "forecast_accuracy": ["-forecast_date"],
    "forecast_summary": ["-total_predicted_cost"],
    "compute_breakdown": ["-total_cost"],
    "project_summary": ["-total_cost_7d"],
    "regional_analysis": ["-total_cost_7d"],
    "pending_recommendations": ["-priority_score", "-potential_savings"],
    "project_filter_list": ["-last_activity"],
    "region_filter_list": ["-project_count"],
    "recent_access_log": ["-accessed_at"],
    "access_patterns": ["-access_count"],
    "suspicious_activity": ["-hourly_requests"],
    "monthly_security_report": ["-report_month"],
    "permission_trail": ["-granted_at"],
}


def test_all_queries_except_request_replay_have_reference_sql():
    assert QUERIES.keys() - SQL_STATEMENTS.keys() == {"access_request_replay"}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_results_and_plan_on_edge_case_data(spark, awkward_dir, name, capsys):
    result = QUERIES[name](spark, awkward_dir)
    rows = records(result)
    assert rows
    assert_matches_sql(rows, SQL_STATEMENTS[name], awkward_dir)
    assert rows == _sort_rows(rows, SORT_ORDERS.get(name, []))

    result.explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\S+ (ASC|DESC))", plan
    ), "a global window"


@pytest.mark.parametrize(
    "name", [name for name in SQL_STATEMENTS if not WRITE_QUERY_PATTERN.fullmatch(name)]
)
def test_report_matches_sql_on_sample_data(spark, sample_dir, name):
    rows = records(QUERIES[name](spark, sample_dir))
    assert rows
    assert_matches_sql(rows, SQL_STATEMENTS[name], sample_dir)


def _sort_rows(rows: list[dict], sort_keys: list[str]) -> list[dict]:
    for sort_key in reversed(sort_keys):
        column = sort_key.removeprefix("-")
        rows = sorted(
            rows,
            key=lambda row: (row[column] is not None, row[column]),
            reverse=sort_key != column,
        )
    return rows
