"""Row counts and control totals of the catalog views, to reconcile what a SQL reader gets with the reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.frames import union_by_name

# Each view with the expression whose sum shows that a reader got its figures.
DASHBOARD_CONTROLS = {
    "cost_trends_with_forecast": "total_cost",
    "compute_breakdown": "total_cost",
    "anomaly_details": "actual_cost",
    "project_summary": "total_cost_7d",
    "regional_analysis": "total_cost_7d",
    "pending_recommendations": "potential_savings",
    "run_health": "total_executions",
    "recent_access_log": "access_hour",
    "project_filter_list": "active_days",
    "region_filter_list": "project_count",
    "bi_export_job": "total_forecasted_cost",
}
REPORT_CONTROLS = {
    "masked_audit_logs": "length(masked_ip_address)",
    "access_patterns": "unique_days",
    "suspicious_activity": "hourly_requests",
    "permission_trail": "length(status)",
    "orphaned_permissions": "length(project_id)",
    "excessive_permissions": "project_count",
    "row_policy_status": "visible_rows",
    "monthly_security_report": "total_access_events",
    "open_anomalies": "actual_cost",
    "cost_trends": "prev_day_cost",
}


def compute_control_totals(
    reader: SparkSession, database: str, controls: Mapping[str, str]
) -> DataFrame:
    """Per ``view_name``, its ``row_count`` and ``control_total`` as that session reads them."""
    return union_by_name(
        reader.sql(
            f"""SELECT '{view}' AS view_name, count(*) AS row_count,
                       CAST(sum({control}) AS DECIMAL(28,2)) AS control_total FROM {database}.{view}"""
        )
        for view, control in controls.items()
    )
