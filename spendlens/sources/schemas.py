"""Table definitions for raw feeds, job-maintained state and job outputs."""

from dataclasses import replace
from functools import partial

from spendlens.functions.dates import utc_day
from spendlens.functions.money import COSTS, MONEY, UNROUNDED_MONEY
from spendlens.sources.spec import TableSpec

AMOUNT = "DECIMAL(10,2)"
QUANTITY = "DECIMAL(18,4)"
RATE = "DECIMAL(5,2)"
TAGS = "MAP<STRING, STRING>"
NOW = "current_timestamp()"

# Raw feeds

BILLING_USAGE = TableSpec(
    "billing_usage",
    {
        "usage_date": "DATE",
        "workspace_id": "STRING",
        "cluster_id": "STRING",
        "sku_name": "STRING",
        "usage_quantity": QUANTITY,
        "tags": TAGS,
        "last_activity_time": "TIMESTAMP",
        "ingested_at": "TIMESTAMP",
    },
    day_column="usage_date",
)

INFRA_CHARGES = TableSpec(
    "infra_charges",
    {"usage_time": "STRING", "resource_id": "STRING", "cost": AMOUNT, "tags": TAGS},
)

ACCESS_REQUESTS = TableSpec(
    "access_requests",
    {
        "request_id": "BIGINT",
        "request_type": "STRING",
        "target_user": "STRING",
        "project_id": "STRING",
        "permission_level": "STRING",
        "requested_by": "STRING",
        "requested_at": "TIMESTAMP",
    },
    day_column="request_day",
    day_of=partial(utc_day, "requested_at"),
)

STATUS_CHANGES = TableSpec(
    "status_changes",
    {
        "change_id": "STRING",
        "table_name": "STRING",
        "finding_id": "STRING",
        "status": "STRING",
        "changed_at": "TIMESTAMP",
    },
)

# Maintained state

WORKSPACE_CONFIG = TableSpec(
    "workspace_config",
    {
        "workspace_id": "STRING",
        "workspace_name": "STRING",
        "region": "STRING",
        "dbu_rate_all_purpose": RATE,
        "dbu_rate_jobs": RATE,
        "dbu_rate_sql_warehouse": RATE,
        "is_active": "BOOLEAN",
        "created_at": "TIMESTAMP",
        "updated_at": "TIMESTAMP",
    },
    defaults={"is_active": "true", "created_at": NOW, "updated_at": NOW},
)

PROJECT_COSTS = TableSpec(
    "project_costs",
    {
        "project_id": "STRING",
        "usage_date": "DATE",
        "workspace_id": "STRING",
        "region": "STRING",
        "dbu_cost": AMOUNT,
        "infra_cost": AMOUNT,
        "total_cost": AMOUNT,
        "compute_type": "STRING",
        "cluster_id": "STRING",
        "environment": "STRING",
        "team": "STRING",
        "created_at": "TIMESTAMP",
        "updated_at": "TIMESTAMP",
    },
    defaults={"created_at": NOW, "updated_at": NOW},
    day_column="usage_date",
    order_by=("project_id",),
)

ANOMALIES = TableSpec(
    "anomalies",
    {
        "anomaly_id": "STRING",
        "project_id": "STRING",
        "usage_date": "DATE",
        "actual_cost": AMOUNT,
        "expected_cost": AMOUNT,
        "anomaly_score": "DECIMAL(5,4)",
        "anomaly_type": "STRING",
        "severity": "STRING",
        "description": "STRING",
        "detected_at": "TIMESTAMP",
        "status": "STRING",
    },
    defaults={"detected_at": NOW, "status": "'open'"},
    day_column="usage_date",
    order_by=("project_id",),
)

FORECASTS = TableSpec(
    "forecasts",
    {
        "forecast_id": "STRING",
        "project_id": "STRING",
        "forecast_date": "DATE",
        "predicted_cost": AMOUNT,
        "confidence_lower": AMOUNT,
        "confidence_upper": AMOUNT,
        "model_version": "STRING",
        "created_at": "TIMESTAMP",
    },
    defaults={"created_at": NOW},
    day_column="forecast_date",
    order_by=("project_id",),
)

RECOMMENDATIONS = TableSpec(
    "optimization_recommendations",
    {
        "recommendation_id": "STRING",
        "project_id": "STRING",
        "recommendation_type": "STRING",
        "title": "STRING",
        "description": "STRING",
        "potential_savings": AMOUNT,
        "priority": "STRING",
        "status": "STRING",
        "created_at": "TIMESTAMP",
        "implemented_at": "TIMESTAMP",
    },
    defaults={"status": "'pending'", "created_at": NOW, "implemented_at": "NULL"},
    day_column="created_day",
    day_of=partial(utc_day, "created_at"),
    order_by=("project_id",),
)

RUN_LOGS = TableSpec(
    "run_logs",
    {
        "log_id": "STRING",
        "pipeline_name": "STRING",
        "execution_id": "STRING",
        "start_time": "TIMESTAMP",
        "end_time": "TIMESTAMP",
        "status": "STRING",
        "rows_processed": "BIGINT",
        "error_message": "STRING",
        "execution_time_seconds": "DECIMAL(10,2)",
        "created_at": "TIMESTAMP",
    },
    defaults={"created_at": NOW},
    day_column="start_day",
    day_of=partial(utc_day, "start_time"),
)

USER_PERMISSIONS = TableSpec(
    "user_permissions",
    {
        "user_id": "STRING",
        "project_id": "STRING",
        "permission_level": "STRING",
        "granted_at": "TIMESTAMP",
        "granted_by": "STRING",
        "is_active": "BOOLEAN",
    },
    defaults={"granted_at": NOW, "is_active": "true"},
    order_by=("user_id",),
)

AUDIT_LOGS = TableSpec(
    "audit_logs",
    {
        "audit_id": "STRING",
        "user_id": "STRING",
        "action": "STRING",
        "resource_type": "STRING",
        "resource_id": "STRING",
        "ip_address": "STRING",
        "user_agent": "STRING",
        "accessed_at": "TIMESTAMP",
    },
    defaults={
        "resource_id": "NULL",
        "ip_address": "NULL",
        "user_agent": "NULL",
        "accessed_at": NOW,
    },
    day_column="access_day",
    day_of=partial(utc_day, "accessed_at"),
)

SECURITY_ALERTS = TableSpec(
    "security_alerts",
    {
        "alert_id": "STRING",
        "alert_type": "STRING",
        "alert_message": "STRING",
        "severity": "STRING",
        "created_at": "TIMESTAMP",
        "status": "STRING",
    },
    defaults={"severity": "'medium'", "created_at": NOW, "status": "'open'"},
    order_by=("created_at",),
)

# Written by jobs only

REJECTED_ROWS = TableSpec(
    "rejected_rows",
    {
        "source": "STRING",
        "usage_date": "DATE",
        "project_id": "STRING",
        "origin": "STRING",
        "usage_quantity": QUANTITY,
        "cost": UNROUNDED_MONEY,
        "reasons": "STRING",
        "record": "STRING",
    },
    day_column="usage_date",
)

COST_ROLLUP = TableSpec(
    "project_cost_rollup",
    {
        "project_id": "STRING",
        "usage_date": "DATE",
        "region": "STRING",
        "compute_type": "STRING",
        "dbu_cost": UNROUNDED_MONEY,
        "infra_cost": MONEY,
        "total_cost": UNROUNDED_MONEY,
        "active_clusters": "BIGINT",
        "environment": "STRING",
        "team": "STRING",
        "created_at": "TIMESTAMP",
        "updated_at": "TIMESTAMP",
    },
    day_column="usage_date",
    order_by=("project_id",),
)

COST_CHANGES = TableSpec(
    "project_cost_changes",
    {
        "project_id": "STRING",
        "usage_date": "DATE",
        "workspace_id": "STRING",
        "region": "STRING",
        "compute_type": "STRING",
        "cluster_id": "STRING",
        "change_type": "STRING",
        **{f"{state}_{cost}": MONEY for state in ("old", "new") for cost in COSTS},
        "changed_at": "TIMESTAMP",
    },
    day_column="change_day",
    day_of=partial(utc_day, "changed_at"),
    order_by=("project_id",),
)

COST_BACKFILLS = TableSpec(
    "project_cost_backfills",
    {
        "project_id": "STRING",
        "usage_date": "DATE",
        "old_total_cost": MONEY,
        "new_total_cost": MONEY,
        "late_records": "BIGINT",
        "late_cost": UNROUNDED_MONEY,
        "booked_at": "TIMESTAMP",
    },
    day_column="usage_date",
    order_by=("project_id",),
)

COST_ARCHIVE = TableSpec(
    "project_cost_archive",
    {
        "project_id": "STRING",
        "cost_month": "DATE",
        "team": "STRING",
        "environment": "STRING",
        "archived_rows": "BIGINT",
        **{f"archived_{cost}": MONEY for cost in COSTS},
        "last_usage_date": "DATE",
    },
    day_column="cost_month",
    order_by=("project_id",),
)

STATUS_CHANGE_OUTCOMES = TableSpec(
    "status_change_outcomes",
    {**STATUS_CHANGES.columns, "outcome": "STRING"},
    day_column="change_day",
    day_of=partial(utc_day, "changed_at"),
)

DAILY_SUMMARY = TableSpec(
    "daily_cost_summary",
    {
        "project_id": "STRING",
        "usage_date": "DATE",
        "region": "STRING",
        "total_dbu_cost": MONEY,
        "total_infra_cost": MONEY,
        "total_cost": MONEY,
        "active_clusters": "BIGINT",
    },
    day_column="usage_date",
    order_by=("project_id",),
)

WEEKLY_SUMMARY = TableSpec(
    "weekly_cost_summary",
    {
        "project_id": "STRING",
        "region": "STRING",
        "compute_type": "STRING",
        "week_start": "DATE",
        "weekly_total_cost": MONEY,
        "weekly_dbu_cost": MONEY,
        "weekly_infra_cost": MONEY,
        "avg_daily_cost": "DOUBLE",
        "days_with_data": "BIGINT",
        "unique_clusters": "BIGINT",
    },
    day_column="week_start",
    order_by=("project_id",),
)

WEEKLY_SUMMARY_START = TableSpec("weekly_summary_start", {"first_day": "DATE"})
SUMMARY_PROGRESS = TableSpec("summary_progress", {"summarised_at": "TIMESTAMP"})

LATEST_ANOMALY_RUN = TableSpec(
    "latest_anomaly_run",
    {
        "project_id": "STRING",
        "usage_date": "DATE",
        "actual_cost": MONEY,
        "expected_cost": MONEY,
        "anomaly_score": "DOUBLE",
        "anomaly_type": "STRING",
        "severity": "STRING",
        "description": "STRING",
    },
)

LATEST_FORECAST_RUN = TableSpec("latest_forecast_run", FORECASTS.columns)

LATEST_BACKTEST = TableSpec(
    "latest_backtest",
    {
        "project_id": "STRING",
        "model": "STRING",
        "train_points": "INT",
        "test_points": "INT",
        "mae": "DOUBLE",
        "rmse": "DOUBLE",
        "mape": "DOUBLE",
    },
)

MONITORING_ALERTS = TableSpec(
    "monitoring_alerts",
    {
        "alert_id": "STRING",
        "alert_type": "STRING",
        "subject": "STRING",
        "severity": "STRING",
        "measure": "DOUBLE",
        "message": "STRING",
        "created_at": "TIMESTAMP",
        "details": "STRUCT<success_rate: DOUBLE, error_count: BIGINT, last_execution: TIMESTAMP, "
        f"last_update: TIMESTAMP, hours_since_update: DOUBLE, daily_cost: {MONEY}, threshold: {MONEY}>",
    },
    day_column="created_day",
    day_of=partial(utc_day, "created_at"),
)

HEALTH_REPORTS = TableSpec(
    "health_reports",
    {
        "report_id": "STRING",
        "generated_at": "TIMESTAMP",
        "run_status": "STRING",
        "runs": "ARRAY<STRUCT<name: STRING, status: STRING, success_rate: DOUBLE, total_executions: BIGINT, "
        "error_count: BIGINT, avg_execution_time: DOUBLE, last_execution: TIMESTAMP>>",
        "freshness_status": "STRING",
        "freshness": "ARRAY<STRUCT<table_name: STRING, last_update: TIMESTAMP, is_fresh: BOOLEAN>>",
        "threshold_exceeded": "BOOLEAN",
        "high_cost_projects": f"ARRAY<STRUCT<project_id: STRING, daily_cost: {MONEY}>>",
        "alert_count": "BIGINT",
        "alerts": "ARRAY<STRUCT<alert_type: STRING, severity: STRING, message: STRING>>",
        "recommendations": "ARRAY<STRUCT<recommendation_type: STRING, subject: STRING, priority: STRING, "
        "title: STRING, description: STRING, action: STRING>>",
        "report_json": "STRING",
    },
    day_column="report_day",
    day_of=partial(utc_day, "generated_at"),
)

REQUEST_OUTCOMES = TableSpec(
    "access_request_outcomes",
    {**ACCESS_REQUESTS.columns, "outcome": "STRING"},
    day_column=ACCESS_REQUESTS.day_column,
    day_of=ACCESS_REQUESTS.day_of,
)

APPLIED_REQUESTS = TableSpec(
    "applied_access_requests",
    {"request_id": "BIGINT", "requested_at": "TIMESTAMP"},
    day_column=ACCESS_REQUESTS.day_column,
    day_of=ACCESS_REQUESTS.day_of,
)

PERMISSION_HISTORY = TableSpec(
    "permission_history",
    {
        "user_id": "STRING",
        "project_id": "STRING",
        "version": "INT",
        "permission_level": "STRING",
        "is_active": "BOOLEAN",
        "valid_from": "TIMESTAMP",
        "valid_to": "TIMESTAMP",
        "request_id": "BIGINT",
        "changed_by": "STRING",
    },
    day_column="closing_day",
    day_of=partial(utc_day, "valid_to"),
    order_by=("user_id",),
)

HISTORY_REQUESTS = replace(REQUEST_OUTCOMES, name="permission_history_requests")

USAGE_EXTRACT = TableSpec(
    "usage_extract",
    {
        "usage_date": "DATE",
        "workspace_id": "STRING",
        "cluster_id": "STRING",
        "project_id": "STRING",
        "sku_name": "STRING",
        "usage_quantity": QUANTITY,
        "environment": "STRING",
        "team": "STRING",
        "extracted_at": "TIMESTAMP",
    },
)

_CHARGE_SUMS = {
    "usage_date": "DATE",
    "resource_id": "STRING",
    "project_id": "STRING",
    "environment": "STRING",
    "infra_cost": MONEY,
}
INFRA_EXTRACT = TableSpec("infra_extract", _CHARGE_SUMS)
VALID_INFRA = TableSpec("valid_infra", _CHARGE_SUMS)

# Tables subject to row-level security.
PROTECTED_TABLES = (PROJECT_COSTS, ANOMALIES, FORECASTS, RECOMMENDATIONS)

SNAPSHOT_TABLES = (
    BILLING_USAGE,
    INFRA_CHARGES,
    ACCESS_REQUESTS,
    WORKSPACE_CONFIG,
    PROJECT_COSTS,
    ANOMALIES,
    FORECASTS,
    RECOMMENDATIONS,
    RUN_LOGS,
    USER_PERMISSIONS,
    AUDIT_LOGS,
    SECURITY_ALERTS,
)
