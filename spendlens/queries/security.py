"""Access control and audit queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import audit, estimates, permissions, visibility
from spendlens.operators.access_requests import authorize_requests
from spendlens.operators.delegation import resolve_delegation_chains
from spendlens.operators.request_replay import replay_requests
from spendlens.plans import security as jobs
from spendlens.plans.permission_history import extend_permission_history
from spendlens.queries.defaults import NOW, TODAY, USER
from spendlens.sources import Snapshot, Warehouse
from spendlens.sources.schemas import (
    ACCESS_REQUESTS,
    ANOMALIES,
    AUDIT_LOGS,
    PERMISSION_HISTORY,
    PROJECT_COSTS,
    PROTECTED_TABLES,
    SECURITY_ALERTS,
    USER_PERMISSIONS,
)


def access_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the admins' grant and revoke requests as one batch, and return the resulting permissions."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark).load(snapshot, USER_PERMISSIONS)
    jobs.process_access_requests(snapshot.read(ACCESS_REQUESTS), warehouse)
    return warehouse.read(USER_PERMISSIONS)


def permission_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 permission history per user and project from two consecutive request batches."""
    read = Snapshot(spark, data_dir).read
    warehouse = Warehouse.scratch(spark)
    requests_df = read(ACCESS_REQUESTS)
    request_micros = F.unix_micros("requested_at")
    median_micros = (
        requests_df.agg(F.percentile_approx(request_micros, 0.5)).first()[0] or 0
    )
    for batch_filter in (
        request_micros <= median_micros,
        request_micros > median_micros,
    ):
        extend_permission_history(
            requests_df.filter(batch_filter), read(USER_PERMISSIONS), warehouse
        )
    return warehouse.read(PERMISSION_HISTORY)


def security_maintenance_job(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Deactivate inactive users' grants, purge expired records and return all grants with a ``deactivated`` flag."""
    warehouse = Warehouse.scratch(spark).load(
        Snapshot(spark, data_dir), USER_PERMISSIONS, AUDIT_LOGS, SECURITY_ALERTS
    )
    return jobs.maintain_security(warehouse, as_of)


def security_alert_job(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Write and return alerts for access spikes, orphaned grants and excessive permissions."""
    snapshot = Snapshot(spark, data_dir)
    return jobs.raise_security_alerts(
        snapshot, Warehouse.scratch(spark).load(snapshot, SECURITY_ALERTS), now
    )


def security_retention_purge(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Purge audit events and resolved alerts past retention, and return retained and deleted row counts per day."""
    warehouse = Warehouse.scratch(spark).load(
        Snapshot(spark, data_dir), AUDIT_LOGS, SECURITY_ALERTS
    )
    return jobs.purge_with_report(warehouse, as_of)


def audited_read(
    spark: SparkSession, data_dir: str, now: datetime = NOW, user: str = USER
) -> DataFrame:
    """Read the costs and anomalies visible to a user and return the resulting audit events."""
    read = Snapshot(spark, data_dir).read
    warehouse = Warehouse.scratch(spark)
    tables = {spec.name: read(spec) for spec in (PROJECT_COSTS, ANOMALIES)}
    jobs.audited_read(tables, read(USER_PERMISSIONS), warehouse, user, now)
    return warehouse.read(AUDIT_LOGS)


def visible_cost_rows(
    spark: SparkSession, data_dir: str, user: str = USER
) -> DataFrame:
    """Return the cost rows visible to a user under row-level security."""
    read = Snapshot(spark, data_dir).read
    grants = visibility.snapshot_grants(read(USER_PERMISSIONS), user)
    return visibility.visible_rows(read(PROJECT_COSTS), grants, user)


def row_policy_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cost, anomaly, forecast and recommendation rows visible to each user."""
    read = Snapshot(spark, data_dir).read
    return visibility.count_visible_rows(
        {spec.name: read(spec) for spec in PROTECTED_TABLES}, read(USER_PERMISSIONS)
    )


def urgent_anomaly_digest(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Summarize the open urgent anomalies visible to each user and identify the one with the highest excess cost."""
    read = Snapshot(spark, data_dir).read
    return visibility.urgent_digest(read(ANOMALIES), read(USER_PERMISSIONS), as_of)


def access_without_grant(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Find project access in the last 30 days that the user's current permissions do not authorize."""
    read = Snapshot(spark, data_dir).read
    return visibility.find_unauthorized_access(
        read(AUDIT_LOGS), read(USER_PERMISSIONS), as_of
    )


def masked_audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log with email addresses, IP addresses and user agents masked."""
    return audit.mask_pii(Snapshot(spark, data_dir).read(AUDIT_LOGS))


def recent_access_log(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the last 7 days of access events with their date and hour, newest first."""
    return audit.access_log(Snapshot(spark, data_dir).read(AUDIT_LOGS), as_of)


def access_patterns(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Aggregate the last 30 days of access events by user, action and resource type."""
    return audit.access_patterns(Snapshot(spark, data_dir).read(AUDIT_LOGS), as_of)


def suspicious_activity(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Find the hours in the last 7 days in which a user's request count was unusually high."""
    return audit.suspicious_activity(Snapshot(spark, data_dir).read(AUDIT_LOGS), as_of)


def monthly_security_report(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Count users, events and key actions per month for the last 12 months."""
    return audit.monthly_report(Snapshot(spark, data_dir).read(AUDIT_LOGS), as_of)


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and trailing 30-day active user counts for each day."""
    return estimates.rolling_active_users(Snapshot(spark, data_dir).read(AUDIT_LOGS))


def permission_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every grant with its current status, newest first."""
    return permissions.permission_trail(
        Snapshot(spark, data_dir).read(USER_PERMISSIONS)
    )


def orphaned_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active grants on projects that have no cost history."""
    read = Snapshot(spark, data_dir).read
    return permissions.orphaned_permissions(read(USER_PERMISSIONS), read(PROJECT_COSTS))


def excessive_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with access to more than 10 projects or with any admin grant."""
    return permissions.excessive_permissions(
        Snapshot(spark, data_dir).read(USER_PERMISSIONS)
    )


def access_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the request batch and return each request with its outcome. Nothing is written."""
    read = Snapshot(spark, data_dir).read
    return authorize_requests(read(ACCESS_REQUESTS), read(USER_PERMISSIONS))


def access_request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay requests sequentially and return their outcomes. Changes to admin status affect later requests."""
    read = Snapshot(spark, data_dir).read
    return replay_requests(read(ACCESS_REQUESTS), read(USER_PERMISSIONS))


def admin_delegation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each admin's delegation chain through its grantors back to a system grant."""
    return resolve_delegation_chains(Snapshot(spark, data_dir).read(USER_PERMISSIONS))
