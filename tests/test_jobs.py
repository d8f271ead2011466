"""Test the persisted output of batch jobs, including idempotent reruns and recovery from interruptions."""

import json

import pytest
from pyspark.errors import AnalysisException

from spendlens.operators import forecasting
from spendlens.operators.cost_reports import daily_summary, weekly_summary
from spendlens.operators.savings import realized_savings
from spendlens.plans import admin, dashboards, security, statuses, summaries
from spendlens.plans.anomalies import detect_anomalies, store_anomalies
from spendlens.plans.costs import (
    quarantine_history,
    refresh_costs,
    run_cost_etl,
    run_extraction,
    run_savings_advice,
)
from spendlens.plans.exports import export_for_bi
from spendlens.plans.forecasts import forecast_costs
from spendlens.plans.schedule import JOBS, OPTIONAL_JOBS, ScheduledRun, UpstreamNotReady
from spendlens.plans.setup import set_up_tables
from spendlens.queries.defaults import NOW, TODAY, VENDOR
from spendlens.sources import Snapshot, Warehouse, schemas
from tests.factories import (
    InMemoryTables,
    ago,
    make_daily_cost_rows,
    day,
    make_df,
    records,
    values,
)
from tests.faults import stopping_at, stopping_mid_overwrite

SOURCE_TABLES = InMemoryTables(
    workspace_config=[{}],
    billing_usage=[
        *[
            {
                "usage_date": day(n),
                "usage_quantity": 1500,
                "last_activity_time": ago(days=2),
            }
            for n in (-3, -2, -1)
        ],
        *[{"usage_quantity": -1, "cluster_id": None}] * 2,
    ],
    infra_charges=[{"cost": 10, "usage_time": str(day(-1))}, {"cost": -3}],
)
ADMIN_PERMISSION = {"user_id": "root", "permission_level": "admin"}


def test_setup_rerun_preserves_changes_made_by_jobs(spark, warehouse):
    initial = InMemoryTables(
        project_costs=make_daily_cost_rows("p", [1, 2]), user_permissions=[{}, {}]
    )
    with stopping_at(schemas.USER_PERMISSIONS, "replace"):
        set_up_tables(warehouse, initial)
    warehouse.table(schemas.PROJECT_COSTS).expire(before=TODAY)
    set_up_tables(warehouse, initial)
    assert len(spark.catalog.listTables(warehouse.database)) == 12
    assert values(warehouse.read(schemas.PROJECT_COSTS), "total_cost") == [2]
    assert warehouse.read(schemas.USER_PERMISSIONS).count() == 2


def test_initial_load_resumes_without_overwriting_job_output(warehouse):
    initial = InMemoryTables(project_costs=[{"total_cost": 1}], anomalies=[{}, {}])
    warehouse.table(schemas.PROJECT_COSTS).append(
        make_df(schemas.PROJECT_COSTS, {"total_cost": 2})
    )
    with stopping_at(schemas.ANOMALIES, "drop_days"):
        warehouse.load(initial, schemas.ANOMALIES)
    warehouse.load(initial, schemas.PROJECT_COSTS, schemas.ANOMALIES)
    assert values(warehouse.read(schemas.PROJECT_COSTS), "total_cost") == [2]
    assert warehouse.read(schemas.ANOMALIES).count() == 2


def test_empty_feeds_produce_empty_tables_with_expected_columns(warehouse):
    assert run_cost_etl(InMemoryTables(), warehouse, TODAY, VENDOR) == 0
    for spec in (schemas.COST_ROLLUP, schemas.REJECTED_ROWS, schemas.RECOMMENDATIONS):
        assert warehouse.read(spec).isEmpty() and warehouse.read(spec).columns == list(
            spec.columns
        )


def test_stages_log_row_counts_and_log_failures_before_raising(
    spark, warehouse, tmp_path
):
    run_extraction(SOURCE_TABLES, warehouse, TODAY, VENDOR)
    with pytest.raises(AnalysisException):
        run_extraction(
            Snapshot(spark, str(tmp_path / "absent")), warehouse, TODAY, VENDOR
        )
    log = sorted(
        records(warehouse.read(schemas.RUN_LOGS)), key=lambda row: row["start_time"]
    )
    assert [
        (row["pipeline_name"], row["status"], row["rows_processed"]) for row in log
    ] == [
        ("usage_extract", "success", 5),
        ("infra_extract", "success", 2),
        ("infra_validate", "success", 1),
        ("usage_extract", "failed", 0),
    ]
    assert [row["error_message"] is None for row in log] == [True, True, True, False]
    for row in log:
        elapsed = (row["end_time"] - row["start_time"]).total_seconds()
        assert float(row["execution_time_seconds"]) == pytest.approx(
            elapsed, abs=0.0051
        )


def test_cost_job_is_idempotent(warehouse):
    with stopping_at(schemas.COST_ROLLUP, "replace"):
        run_cost_etl(SOURCE_TABLES, warehouse, TODAY, VENDOR, now=NOW)
    assert warehouse.read(schemas.RECOMMENDATIONS).isEmpty()
    for now in (NOW, ago(hours=-2)):
        run_cost_etl(SOURCE_TABLES, warehouse, TODAY, VENDOR, now=now)
    assert values(warehouse.read(schemas.COST_ROLLUP), "total_cost") == [
        1500,
        1500,
        1510,
    ]
    assert values(warehouse.read(schemas.REJECTED_ROWS), "source") == [
        "infra",
        "usage",
        "usage",
    ]
    recommendations = warehouse.read(schemas.RECOMMENDATIONS)
    assert values(recommendations, "recommendation_type", "potential_savings") == [
        ("cluster_termination", 50),
        ("cost_review", 451),
    ]
    assert values(
        warehouse.read(schemas.RUN_LOGS).filter("status = 'failed'"), "pipeline_name"
    ) == ["cost_rollup"]


def test_each_cost_stage_logs_output_row_count(warehouse):
    run_cost_etl(SOURCE_TABLES, warehouse, TODAY, VENDOR, now=NOW)
    row_counts = dict(
        values(warehouse.read(schemas.RUN_LOGS), "pipeline_name", "rows_processed")
    )
    assert row_counts == {
        "feed_validation": 4,
        "feed_quarantine": 3,
        "cost_rollup": 3,
        "savings_advice": 2,
    }


def test_cost_job_recommends_terminating_cluster_idle_since_before_window(warehouse):
    feeds = InMemoryTables(
        billing_usage=[{"usage_date": day(-30), "last_activity_time": ago(days=30)}]
    )
    run_cost_etl(feeds, warehouse, TODAY, VENDOR, now=NOW)
    assert values(warehouse.read(schemas.RECOMMENDATIONS), "recommendation_type") == [
        "cluster_termination"
    ]


def test_rejected_record_preserves_microseconds_and_nulls(warehouse):
    feeds = InMemoryTables(
        billing_usage=[{"usage_quantity": None, "ingested_at": ago(microseconds=1)}]
    )
    quarantine_history(feeds, warehouse, VENDOR)
    (record,) = map(json.loads, values(warehouse.read(schemas.REJECTED_ROWS), "record"))
    assert (record["ingested_at"], record["usage_quantity"]) == (
        "2025-09-30T22:59:59.999999Z",
        None,
    )


def apply_decisions(spark, warehouse, findings, *decisions: tuple) -> int:
    return statuses.update_statuses(
        warehouse, findings, spark.createDataFrame(decisions, statuses.DECISIONS_SCHEMA)
    )


def test_pending_dismissed_and_implemented_recommendations_are_not_duplicated(
    spark, warehouse
):
    idle = [
        {"tags": {"ProjectID": name}, "last_activity_time": ago(days=9)}
        for name in ("dismissed", "done", "left")
    ]
    billing = make_df(schemas.BILLING_USAGE, *idle)
    costs = make_df(schemas.PROJECT_COSTS, *make_daily_cost_rows("done", [9, 5, 2]))
    recommendations = run_savings_advice(
        billing, costs, warehouse, day(-2), ago(days=2)
    )
    ids = dict(values(recommendations, "project_id", "recommendation_id"))
    decisions = [
        (ids["dismissed"], "dismissed", ago(days=1)),
        (ids["done"], "implemented", ago(days=1)),
    ]
    assert apply_decisions(spark, warehouse, statuses.ADVICE, *decisions) == 2
    for offset in (0, 30):
        run_savings_advice(billing, costs, warehouse, day(offset), ago(days=-offset))
    stored = warehouse.read(schemas.RECOMMENDATIONS)
    assert values(stored, "status") == ["dismissed", "implemented", "pending"]
    assert values(
        realized_savings(stored, costs), "project_id", "realized_daily_savings"
    ) == [("done", 7)]


def test_status_update_keeps_latest_decision_after_restart_and_rejects_unknown_status(
    spark, warehouse
):
    warehouse.load(
        InMemoryTables(
            anomalies=[
                {"anomaly_id": anomaly_id, "status": "open"} for anomaly_id in "abc"
            ]
        ),
        schemas.ANOMALIES,
    )
    decisions = [
        *[("a", "resolved", ago(hours=1)), ("a", "acknowledged", NOW)],
        *[("b", "resolved", NOW), ("b", "open", NOW), ("unknown", "resolved", NOW)],
    ]
    with pytest.raises(ValueError, match="must be one of"):
        apply_decisions(
            spark,
            warehouse,
            statuses.ANOMALIES,
            ("c", "resolved", NOW),
            ("a", "Resolved", NOW),
        )
    with stopping_mid_overwrite(schemas.ANOMALIES):
        apply_decisions(spark, warehouse, statuses.ANOMALIES, *decisions)
    assert apply_decisions(spark, warehouse, statuses.ANOMALIES, *decisions) == 0
    stored = dict(values(warehouse.read(schemas.ANOMALIES), "anomaly_id", "status"))
    assert stored == {"a": "acknowledged", "b": "resolved", "c": "open"}


def test_weekly_summary_refresh_matches_full_rebuild_after_window_shift(warehouse):
    costs = make_df(schemas.PROJECT_COSTS, *make_daily_cost_rows("p", [10] * 30))
    summaries.rebuild_summaries(costs, warehouse, TODAY, weekly_days=13)
    for as_of in (day(2), day(-9)):
        summaries.refresh_summaries(costs, warehouse, as_of, set(), weekly_days=13)
        assert values(warehouse.read(schemas.WEEKLY_SUMMARY)) == values(
            weekly_summary(costs, as_of, 13)
        )


def test_cost_refresh_overwrites_window_and_preserves_older_partitions(warehouse):
    warehouse.load(
        InMemoryTables(
            project_costs=make_daily_cost_rows("old", [1, 2, 3, 4, 5], last_day=1)
        ),
        schemas.PROJECT_COSTS,
    )
    with stopping_mid_overwrite(schemas.PROJECT_COSTS):
        refresh_costs(SOURCE_TABLES, warehouse, TODAY, VENDOR, days=2)
    refresh_costs(SOURCE_TABLES, warehouse, TODAY, VENDOR, days=2)
    stored = warehouse.read(schemas.PROJECT_COSTS)
    assert values(stored, "usage_date", "total_cost") == [
        (day(-3), 1),
        (day(-2), 1500),
        (day(-1), 1510),
    ]


def test_summary_refresh_rewrites_only_affected_partitions(warehouse):
    initial_rows = [
        row | {"updated_at": ago(days=1)}
        for row in make_daily_cost_rows("p", range(1, 16))
    ]
    summaries.rebuild_summaries(
        make_df(schemas.PROJECT_COSTS, *initial_rows), warehouse, TODAY
    )
    specs = (schemas.DAILY_SUMMARY, schemas.WEEKLY_SUMMARY)
    files_before = [set(warehouse.read(spec).inputFiles()) for spec in specs]

    late_row = {"usage_date": day(-3), "total_cost": 100}
    costs = warehouse.load(
        InMemoryTables(project_costs=[*initial_rows[:-1], late_row]),
        schemas.PROJECT_COSTS,
    ).read(schemas.PROJECT_COSTS)
    days = summaries.get_changed_days(
        costs, ago(hours=1)
    ) | summaries.get_out_of_sync_days(warehouse)
    summaries.refresh_summaries(costs, warehouse, TODAY, days)

    assert days == {day(-3), day(0)}
    assert values(warehouse.read(schemas.DAILY_SUMMARY)) == values(daily_summary(costs))
    assert values(warehouse.read(schemas.WEEKLY_SUMMARY)) == values(
        weekly_summary(costs, TODAY)
    )
    removed_file_counts = [
        len(before - set(warehouse.read(spec).inputFiles()))
        for spec, before in zip(specs, files_before)
    ]
    assert removed_file_counts == [2, 2]


def test_detection_inserts_new_keeps_resolved_and_expires_old_anomalies(warehouse):
    stored = [
        {"project_id": "known", "status": "resolved"},
        {"usage_date": day(-31), "status": "open"},
    ]
    warehouse.load(InMemoryTables(anomalies=stored), schemas.ANOMALIES)
    spikes = [
        row
        for project in ("known", "new")
        for row in make_daily_cost_rows(project, [100] * 8 + [500])
    ]
    first_run, rerun = (
        detect_anomalies(make_df(schemas.PROJECT_COSTS, *spikes), warehouse, TODAY)
        for _ in range(2)
    )
    assert (first_run.stored, rerun.stored) == (1, 0)
    assert values(rerun.urgent, "project_id") == ["known", "new"]
    assert values(warehouse.read(schemas.ANOMALIES), "project_id", "status") == [
        ("known", "resolved"),
        ("new", "open"),
    ]


def test_same_day_anomalies_are_deduplicated_keeping_earliest(warehouse):
    findings = [("a", NOW), ("c", ago(hours=1)), ("b", ago(hours=1))]
    batch = make_df(
        schemas.ANOMALIES,
        *[
            {"anomaly_id": anomaly_id, "detected_at": time}
            for anomaly_id, time in findings
        ],
    )
    store_anomalies(batch, warehouse, TODAY)
    assert values(warehouse.read(schemas.ANOMALIES), "anomaly_id") == ["b"]


def test_forecasts_are_upserted_by_project_and_date(warehouse):
    stored = [("p", 1), ("other", 1), ("p", -7), ("p", -8)]
    forecasts = [
        {"project_id": project, "forecast_date": day(n), "model_version": "old"}
        for project, n in stored
    ]
    warehouse.load(InMemoryTables(forecasts=forecasts), schemas.FORECASTS)
    costs = make_df(schemas.PROJECT_COSTS, *make_daily_cost_rows("p", [40] * 35))
    with stopping_mid_overwrite(schemas.FORECASTS):
        forecast_costs(costs, warehouse, TODAY)
    run = forecast_costs(costs, warehouse, TODAY)

    table = warehouse.read(schemas.FORECASTS)
    retained_forecasts = table.filter("model_version = 'old'")
    assert values(retained_forecasts, "project_id", "forecast_date") == [
        ("other", day(1)),
        ("p", day(-7)),
    ]
    assert values(table.filter("model_version != 'old'"), "predicted_cost") == [40] * 7
    assert values(run.backtest, "model", "mae") == [
        ("arima", 0),
        ("ensemble", 0),
        ("seasonal", 0),
    ]
    assert (run.unforecast, run.untested) == (0, 0)


def test_forecast_run_counts_projects_with_no_fitted_model(warehouse, monkeypatch):
    for name in ("ensemble_forecast", "backtest"):
        model = getattr(forecasting, name)
        monkeypatch.setattr(
            forecasting,
            name,
            lambda *inputs, model=model: model(*inputs).filter("project_id = 'fine'"),
        )
    spend = [
        *make_daily_cost_rows("fine", [1] * 35),
        *make_daily_cost_rows("long", [1] * 35),
        *make_daily_cost_rows("short", [1] * 14),
    ]
    run = forecast_costs(
        make_df(schemas.PROJECT_COSTS, *spend, *make_daily_cost_rows("new", [1])),
        warehouse,
        TODAY,
    )
    assert (run.unforecast, run.untested) == (2, 1)


def test_scheduled_run_supports_optional_advice_and_summary_jobs(warehouse):
    run = ScheduledRun(SOURCE_TABLES, warehouse, VENDOR, NOW)
    with pytest.raises(UpstreamNotReady):
        run.run(OPTIONAL_JOBS)
    assert run.run(["cost_refresh", *OPTIONAL_JOBS]) == [
        "cost_refresh",
        "advice",
        "summaries",
    ]
    assert warehouse.read(schemas.RECOMMENDATIONS).count() == 2
    assert values(warehouse.read(schemas.DAILY_SUMMARY), "total_cost") == [
        1500,
        1500,
        1510,
    ]


def test_scheduled_run_stops_on_failure_and_resumes_from_failed_job(warehouse):
    warehouse.load(
        InMemoryTables(
            project_costs=make_daily_cost_rows("p", [100] * 20, last_day=-8)
        ),
        schemas.PROJECT_COSTS,
    )
    run = ScheduledRun(SOURCE_TABLES, warehouse, VENDOR, NOW)
    with stopping_at(schemas.LATEST_FORECAST_RUN, "replace"):
        run.run()
    with pytest.raises(UpstreamNotReady):
        run.run(["health_monitoring"])
    assert run.run() == ["cost_forecast", "health_monitoring"]
    assert run.run() == []
    assert values(run.outcome_per_project()) == [("p", 4510, 0, 7, True)]
    outcomes = values(
        warehouse.read(schemas.RUN_LOGS).filter(f"pipeline_name IN {JOBS}"),
        "pipeline_name",
        "status",
    )
    assert outcomes == sorted(
        [("cost_forecast", "failed"), *[(job, "success") for job in JOBS]]
    )

    next_run = ScheduledRun(SOURCE_TABLES, warehouse, VENDOR, ago(hours=-1))
    assert next_run.run(["anomaly_detection"]) == ["anomaly_detection"]


@pytest.mark.parametrize(
    "stop",
    [
        lambda: stopping_mid_overwrite(schemas.USER_PERMISSIONS),
        lambda: stopping_at(schemas.APPLIED_REQUESTS, "append"),
    ],
    ids=["while applying", "after applying"],
)
def test_retried_batch_is_authorized_against_original_permissions(warehouse, stop):
    warehouse.load(
        InMemoryTables(user_permissions=[ADMIN_PERMISSION]), schemas.USER_PERMISSIONS
    )
    batch = make_df(
        schemas.ACCESS_REQUESTS,
        {"requested_by": "root", "target_user": "ann", "permission_level": "admin"},
        {"requested_by": "ann", "target_user": "eve"},
        {"requested_by": "root", "target_user": None},
    )
    with stop():
        security.process_access_requests(batch, warehouse)
    outcomes = security.process_access_requests(batch, warehouse)
    assert values(outcomes, "request_id", "outcome") == [
        (0, "success"),
        (1, "denied"),
        (2, "invalid"),
    ]
    assert values(warehouse.read(schemas.USER_PERMISSIONS), "user_id") == [
        "ann",
        "root",
    ]


def test_replayed_batch_does_not_revert_newer_batch(warehouse):
    warehouse.load(
        InMemoryTables(user_permissions=[ADMIN_PERMISSION]), schemas.USER_PERMISSIONS
    )
    grant = {"requested_by": "root", "target_user": "ann", "request_id": 1}
    for request in (grant, grant | {"request_type": "revoke", "request_id": 2}, grant):
        security.process_access_requests(
            make_df(schemas.ACCESS_REQUESTS, request), warehouse
        )
    assert values(warehouse.read(schemas.USER_PERMISSIONS), "user_id", "is_active") == [
        ("ann", False),
        ("root", True),
    ]


def test_admin_helpers_grant_revoke_log_and_alert(warehouse):
    warehouse.load(
        InMemoryTables(user_permissions=[ADMIN_PERMISSION]), schemas.USER_PERMISSIONS
    )
    assert admin.grant_access(warehouse, "ann", "q", caller="root") == "success"
    assert admin.revoke_access(warehouse, "root", "p", caller="ann") == "denied"
    admin.log_access(warehouse, "data_export", "table", user="ann")
    admin.raise_alert(warehouse, "manual_report", "It's made up.")
    assert values(
        warehouse.read(schemas.USER_PERMISSIONS).filter("is_active"), "project_id"
    ) == ["p", "q"]
    assert values(warehouse.read(schemas.AUDIT_LOGS), "user_id", "ip_address") == [
        ("ann", None)
    ]
    assert values(warehouse.read(schemas.SECURITY_ALERTS), "severity", "status") == [
        ("medium", "open")
    ]


def test_maintenance_deactivates_permissions_before_purging_audit_logs(warehouse):
    initial = InMemoryTables(
        user_permissions=[{"user_id": "away"}, {}],
        audit_logs=[
            {"user_id": "away", "accessed_at": ago(days=91)},
            {"accessed_at": ago(days=90)},
        ],
        security_alerts=[
            {"status": status, "created_at": ago(days=31)}
            for status in ("resolved", "Resolved", None)
        ],
    )
    warehouse.load(
        initial, schemas.USER_PERMISSIONS, schemas.AUDIT_LOGS, schemas.SECURITY_ALERTS
    )
    with stopping_mid_overwrite(schemas.SECURITY_ALERTS):
        security.maintain_security(warehouse, TODAY)
    security.maintain_security(warehouse, TODAY)
    assert values(warehouse.read(schemas.USER_PERMISSIONS), "user_id", "is_active") == [
        ("ann", True),
        ("away", False),
    ]
    assert values(warehouse.read(schemas.AUDIT_LOGS), "user_id") == ["ann"]
    assert values(warehouse.read(schemas.SECURITY_ALERTS), "status") == [
        None,
        "Resolved",
    ]


def test_security_alerts_are_deduplicated_per_day_and_preserve_existing_alerts(
    warehouse,
):
    tables = InMemoryTables(
        user_permissions=[ADMIN_PERMISSION],
        security_alerts=[{"alert_type": "manual", "alert_message": "root"}],
    )
    warehouse.load(tables, schemas.SECURITY_ALERTS)
    for now in (ago(hours=1), NOW):
        security.raise_security_alerts(tables, warehouse, now)
    stored = warehouse.read(schemas.SECURITY_ALERTS).filter(
        "contains(alert_message, 'root')"
    )
    assert values(stored, "alert_type") == [
        "excessive_permissions",
        "manual",
        "orphaned_permission",
    ]


def test_redelivered_events_are_skipped_without_rewriting_stored_files(warehouse):
    warehouse.load(
        InMemoryTables(audit_logs=[{"audit_id": "a"}] * 2), schemas.AUDIT_LOGS
    )
    stored_files = set(warehouse.read(schemas.AUDIT_LOGS).inputFiles())
    batch = make_df(schemas.AUDIT_LOGS, *[{"audit_id": audit_id} for audit_id in "abb"])
    assert [security.record_access(batch, warehouse) for _ in range(2)] == [1, 0]
    assert values(warehouse.read(schemas.AUDIT_LOGS), "audit_id") == ["a", "a", "b"]
    assert stored_files < set(warehouse.read(schemas.AUDIT_LOGS).inputFiles())


def test_audited_read_logs_each_read_and_deduplicates_retries(warehouse):
    tables = {
        "project_costs": make_df(
            schemas.PROJECT_COSTS, {}, {}, {"project_id": "hidden"}
        )
    }
    for read_id in ("first", "first", None):
        visible_tables = security.audited_read(
            tables,
            make_df(schemas.USER_PERMISSIONS, {}),
            warehouse,
            "ann",
            NOW,
            read_id,
        )
    assert values(visible_tables["project_costs"], "project_id") == ["p", "p"]
    assert (
        values(warehouse.read(schemas.AUDIT_LOGS), "user_id", "resource_id")
        == [("ann", "p")] * 4
    )


def test_bi_export_overwrites_previous_export(warehouse):
    for project in ("first", "second"):
        export = export_for_bi(
            InMemoryTables(project_costs=[{"project_id": project}]), warehouse, TODAY
        )
    assert values(
        warehouse.spark.read.parquet(export.path), "project_id", "anomaly_count"
    ) == [("second", None)]


def test_views_are_queryable_and_republishing_updates_as_of_date(spark):
    tables = InMemoryTables(project_costs=make_daily_cost_rows("p", [1] * 20))
    dashboards.publish_views(tables, TODAY)
    assert all(spark.catalog.tableExists(name) for name in dashboards.VIEWS)
    assert values(spark.sql("SELECT total_cost FROM dashboard_compute_breakdown")) == [
        (8,)
    ]
    dashboards.publish_views(tables, day(3), ["dashboard_compute_breakdown"])
    assert values(spark.sql("SELECT total_cost FROM dashboard_compute_breakdown")) == [
        (5,)
    ]


def test_stored_views_are_queryable_from_new_session_and_reopened_warehouse(
    spark, warehouse
):
    warehouse.load(
        InMemoryTables(project_costs=make_daily_cost_rows("p", [1] * 10)),
        schemas.PROJECT_COSTS,
    )
    dashboards.store_views(warehouse, TODAY)
    dashboards.store_views(warehouse, day(3), ["dashboard_compute_breakdown"])
    new_session = spark.newSession()
    assert new_session.table(f"{warehouse.database}.dashboard_bi_costs").count() == 10
    reopened = Warehouse(
        new_session, warehouse.root.path, f"{warehouse.database}_reopened"
    )
    dashboards.register_stored_views(reopened)
    assert values(
        new_session.table(f"{reopened.database}.dashboard_compute_breakdown"),
        "total_cost",
    ) == [5]


def test_refreshed_view_reflects_revoked_permission(spark, warehouse):
    warehouse.load(
        InMemoryTables(project_costs=[{}], user_permissions=[{}]),
        schemas.PROJECT_COSTS,
        schemas.USER_PERMISSIONS,
    )
    dashboards.publish_visible_tables(warehouse, "ann")
    assert spark.table("visible_project_costs").count() == 1
    warehouse.table(schemas.USER_PERMISSIONS).replace(
        make_df(schemas.USER_PERMISSIONS, {"is_active": False})
    )
    dashboards.refresh_views(spark)
    assert spark.table("visible_project_costs").count() == 0
