"""Test run health, data freshness and cost checks at their threshold boundaries."""

import json

from spendlens.operators import monitoring, runs
from spendlens.operators.monitoring import AlertThresholds
from spendlens.plans.monitoring import check_health, monitor_health
from spendlens.queries.defaults import NOW, TODAY
from spendlens.sources.schemas import (
    ANOMALIES,
    FORECASTS,
    HEALTH_REPORTS,
    MONITORING_ALERTS,
    PROJECT_COSTS,
    RUN_LOGS,
)
from tests.factories import InMemoryTables, ago, day, make_df, records, values


def make_run_logs(
    pipeline_name: str, seconds: float = 1, **status_counts: int
) -> list[dict]:
    run = {"pipeline_name": pipeline_name, "execution_time_seconds": seconds}
    return [
        run | {"status": status}
        for status, count in status_counts.items()
        for _ in range(count)
    ]


UNHEALTHY_TABLES = InMemoryTables(
    run_logs=make_run_logs("broken", 999, failed=1)
    + make_run_logs("slow", 300.01, success=1)
    + make_run_logs("fine", 300, success=1),
    project_costs=[
        {"project_id": name, "usage_date": day(-1), "total_cost": 2000}
        for name in ("q", "p")
    ],
    anomalies=[{"detected_at": ago(hours=3)}],
    forecasts=[{"created_at": ago(hours=4)}],
)


def test_health_and_grade_thresholds_are_inclusive():
    logs = make_df(
        RUN_LOGS,
        *make_run_logs("a", success=19, failed=1),
        *make_run_logs("b", success=9, SUCCESS=1),
        *make_run_logs("c", success=3, partial=2),
        *make_run_logs("d", success=1, partial=1),
    )
    assert values(
        runs.run_health(logs, TODAY), "pipeline_name", "health_status", "grade"
    ) == [
        ("a", "healthy", "excellent"),
        ("b", "warning", "good"),
        ("c", "warning", "fair"),
        ("d", "critical", "poor"),
    ]


def test_freshness_threshold_is_inclusive_and_configurable_per_table():
    tables = {
        "project_costs": make_df(PROJECT_COSTS, {"updated_at": ago(hours=2)}),
        "anomalies": make_df(ANOMALIES),
        "forecasts": make_df(FORECASTS, {"created_at": ago(hours=2, microseconds=1)}),
    }
    strict = monitoring.data_freshness(tables, NOW)
    lenient = monitoring.data_freshness(
        tables, NOW, AlertThresholds(table_hours={"forecasts": 4.5})
    )
    assert values(strict, "table_name", "is_fresh") == [
        ("forecasts", False),
        ("project_costs", True),
    ]
    assert values(lenient, "is_fresh") == [True, True]


def test_breach_requires_previous_day_spend_above_threshold():
    spend = [
        ("exact", -1, 1000),
        ("over", -1, 1000),
        ("over", -1, 0.01),
        ("today", 0, 5000),
    ]
    costs = make_df(
        PROJECT_COSTS,
        *[
            {"project_id": p, "usage_date": day(d), "total_cost": c}
            for p, d, c in spend
        ],
    )
    assert values(monitoring.find_threshold_breaches(costs, TODAY), "project_id") == [
        "over"
    ]


def test_recommendations_prioritize_failures_over_slowness_and_aggregate_tables_and_projects():
    recommendations = monitoring.health_recommendations(
        check_health(UNHEALTHY_TABLES, NOW)
    )
    assert values(recommendations, "recommendation_type", "subject") == [
        ("cost_optimization", None),
        ("data_freshness", None),
        ("performance_optimization", "slow"),
        ("pipeline_optimization", "broken"),
    ]
    for row in records(recommendations):
        assert (
            (row["subject"] or "") in row["title"]
            and row["description"]
            and row["action"]
        )


def test_health_report_is_generated_for_empty_tables():
    (report,) = records(
        monitoring.health_report(check_health(InMemoryTables(), NOW), NOW)
    )
    assert list(report.values()) == [NOW, None, [], "fresh", [], False, [], 0]


def test_monitoring_job_stores_alerts_and_report_once_per_timestamp(
    warehouse, tmp_path
):
    first_run, rerun = (
        monitor_health(UNHEALTHY_TABLES, warehouse, NOW) for _ in range(2)
    )
    assert (first_run.stored, rerun.stored) == (5, 0)
    alerts = {
        alert["subject"]: alert for alert in records(warehouse.read(MONITORING_ALERTS))
    }
    assert all(subject in alert["message"] for subject, alert in alerts.items())
    assert (
        alerts["p"]["details"]["daily_cost"],
        alerts["p"]["details"]["threshold"],
    ) == (2000, 1000)

    (stored,) = records(warehouse.read(HEALTH_REPORTS))
    rerun.write_json(str(tmp_path / "report"))
    report = json.loads(next((tmp_path / "report").glob("part-*")).read_text())
    assert [
        (run["avg_execution_time"], run["last_execution"]) for run in stored["runs"]
    ][0] == (999, NOW)
    assert (report["report_id"], report["run_status"]) == (
        stored["report_id"],
        "critical",
    )
    assert (len(stored["alerts"]), len(stored["recommendations"])) == (5, 4)
    assert [entry["project_id"] for entry in report["high_cost_projects"]] == ["p", "q"]

    monitor_health(UNHEALTHY_TABLES, warehouse, ago(minutes=-30))
    assert warehouse.read(HEALTH_REPORTS).count() == 2


def test_health_report_lists_many_breaches_without_subquery(spark, capsys):
    costs = spark.range(100_000).selectExpr(
        "string(id) AS project_id",
        f"DATE'{day(-1)}' AS usage_date",
        *[f"2000BD AS {column}" for column in ("total_cost", "dbu_cost", "infra_cost")],
        "timestamp(NULL) AS updated_at",
    )
    checks = monitoring.health_checks(make_df(RUN_LOGS), {"project_costs": costs}, NOW)
    report = monitoring.full_health_report(checks, NOW)
    report.explain()
    assert "subquery" not in capsys.readouterr().out.lower()
    assert values(report.selectExpr("size(alerts)", "size(high_cost_projects)")) == [
        (100_000, 100_000)
    ]
