"""Jobs that maintain permissions, the audit log and security alerts."""

import uuid
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import (
    as_utc,
    days_before,
    timestamp_in_last_days,
    utc_day,
)
from spendlens.operators.access_requests import apply_requests, authorize_requests
from spendlens.operators.audit import build_read_events
from spendlens.operators.frames import union_by_name
from spendlens.operators.permissions import deactivate_dormant_grants
from spendlens.operators.security_findings import security_findings, to_alerts
from spendlens.operators.visibility import snapshot_grants, visible_rows
from spendlens.session import checkpoint_dataframe
from spendlens.sources import TableSource, Warehouse, schemas


def process_access_requests(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Authorize and apply new requests; return all outcomes in the batch's date partitions.

    Outcomes are stored first, then applied, then marked as applied. A restart therefore never evaluates a
    request against permissions changed by its own batch, and a rerun never reverts a later batch.
    """
    permissions = warehouse.table(schemas.USER_PERMISSIONS)
    outcomes = warehouse.table(schemas.REQUEST_OUTCOMES)
    applied = warehouse.table(schemas.APPLIED_REQUESTS)
    days = outcomes.days_of(requests)
    outcomes.append_new(
        authorize_requests(requests, permissions.read()), ["request_id"], days
    )
    pending = (
        outcomes.read(days)
        .filter("outcome = 'success'")
        .join(applied.read(days), "request_id", "left_anti")
    )
    if not pending.isEmpty():
        permissions.rewrite(apply_requests(permissions.read(), pending))
        applied.append(pending)
    return outcomes.read(days)


def record_access(events: DataFrame, warehouse: Warehouse) -> int:
    """Deduplicate events by ``audit_id``, append those not yet stored, and return the number appended.

    A redelivered event keeps its original timestamp, so only the batch's date partitions are checked for duplicates.
    """
    audit_log = warehouse.table(schemas.AUDIT_LOGS)
    return audit_log.append_new(
        events.dropDuplicates(["audit_id"]), ["audit_id"], audit_log.days_of(events)
    )


def audited_read(
    tables: Mapping[str, DataFrame],
    permissions: DataFrame,
    warehouse: Warehouse,
    user: str | None = None,
    now: datetime | None = None,
    read_id: str | None = None,
    retry_days: int = 7,
) -> dict[str, DataFrame]:
    """Return the rows of ``tables`` visible to ``user``, after logging one audit event for each.

    Each call is logged as a new read, but a retry with the same ``read_id`` within ``retry_days`` logs only the
    missing events.
    """
    now, grants = as_utc(now), snapshot_grants(permissions, user)
    filtered_tables = {
        name: visible_rows(df, grants, user) for name, df in tables.items()
    }
    events = build_read_events(filtered_tables, user, now, read_id or uuid.uuid4().hex)
    dedup_days = (
        [days_before(now.date(), offset) for offset in range(retry_days + 1)]
        if read_id
        else []
    )
    warehouse.table(schemas.AUDIT_LOGS).append_new(events, ["audit_id"], dedup_days)
    return filtered_tables


def raise_security_alerts(
    source: TableSource, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Run the security checks, append one alert per user and finding type, and return those alerts."""
    as_of = as_utc(now).date()
    audit_events = source.read(schemas.AUDIT_LOGS, since=days_before(as_of, 7))
    permissions = source.read(schemas.USER_PERMISSIONS)
    costs = source.read(schemas.PROJECT_COSTS)
    alerts = checkpoint_dataframe(
        to_alerts(security_findings(audit_events, permissions, costs, as_of), now)
    )
    warehouse.table(schemas.SECURITY_ALERTS).append_new(alerts, ["alert_id"])
    return alerts


def maintain_security(
    warehouse: Warehouse, as_of: date, dormant_days: int = 90
) -> DataFrame:
    """Deactivate dormant users' grants, then purge expired records; return all grants with a ``deactivated`` flag.

    The order matters: the purge deletes the audit events needed to identify dormant users.
    """
    permissions = warehouse.table(schemas.USER_PERMISSIONS)
    audit_events = warehouse.read(schemas.AUDIT_LOGS)
    grants = checkpoint_dataframe(
        deactivate_dormant_grants(permissions.read(), audit_events, as_of, dormant_days)
    )
    permissions.rewrite(grants)
    purge_expired(warehouse, as_of, audit_days=dormant_days)
    return grants


def purge_expired(
    warehouse: Warehouse, as_of: date, audit_days: int = 90, alert_days: int = 30
) -> None:
    """Delete audit events older than ``audit_days`` and resolved alerts older than ``alert_days``."""
    warehouse.table(schemas.AUDIT_LOGS).expire(before=days_before(as_of, audit_days))
    is_expired = (F.col("status") == "resolved") & ~timestamp_in_last_days(
        "created_at", as_of, alert_days
    )
    warehouse.table(schemas.SECURITY_ALERTS).delete_where(is_expired)


def purge_with_report(
    warehouse: Warehouse, as_of: date, audit_days: int = 90, alert_days: int = 30
) -> DataFrame:
    """Run ``purge_expired`` and return retained and deleted row counts per table and day, measured from storage."""
    counts_before = checkpoint_dataframe(
        _count_rows_per_event_date(warehouse, "rows_before")
    )
    purge_expired(warehouse, as_of, audit_days, alert_days)
    return (
        counts_before.join(
            _count_rows_per_event_date(warehouse, "kept_rows"),
            ["table_name", "event_date"],
            "left",
        )
        .fillna(0, ["kept_rows"])
        .selectExpr(
            "table_name",
            "event_date",
            "kept_rows",
            "rows_before - kept_rows AS deleted_rows",
        )
    )


def _count_rows_per_event_date(warehouse: Warehouse, count_col: str) -> DataFrame:
    events = union_by_name(
        warehouse.read(spec).select(
            F.lit(spec.name).alias("table_name"),
            utc_day(timestamp_col).alias("event_date"),
        )
        for spec, timestamp_col in [
            (schemas.AUDIT_LOGS, "accessed_at"),
            (schemas.SECURITY_ALERTS, "created_at"),
        ]
    )
    return events.groupBy("table_name", "event_date").agg(F.count("*").alias(count_col))
