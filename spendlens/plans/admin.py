"""Single-record helpers for interactive use and dashboards. Each passes one row to the equivalent batch operation."""

import secrets
import uuid

from pyspark.sql import functions as F

from spendlens.functions.dates import as_utc
from spendlens.operators.frames import create_single_row_df
from spendlens.operators.visibility import resolve_principal
from spendlens.plans.security import process_access_requests
from spendlens.sources import Warehouse
from spendlens.sources.schemas import ACCESS_REQUESTS, AUDIT_LOGS, SECURITY_ALERTS


def grant_access(
    warehouse: Warehouse,
    user: str,
    project_id: str,
    level: str = "read",
    caller: str | None = None,
) -> str:
    """Grant a user access to a project. Returns 'success', or 'denied' if the caller is not an admin."""
    return _submit_request(warehouse, "grant", user, project_id, level, caller)


def revoke_access(
    warehouse: Warehouse, user: str, project_id: str, caller: str | None = None
) -> str:
    """Revoke a user's access to a project. Returns 'success', or 'denied' if the caller is not an admin."""
    return _submit_request(warehouse, "revoke", user, project_id, None, caller)


def log_access(
    warehouse: Warehouse,
    action: str,
    resource_type: str,
    resource_id: str | None = None,
    ip_address: str | None = None,
    user_agent: str | None = None,
    user: str | None = None,
) -> None:
    """Append one event to the audit log. ``user`` defaults to the current session user."""
    event = create_single_row_df(
        warehouse.spark,
        audit_id=str(uuid.uuid4()),
        user_id=resolve_principal(user),
        action=action,
        resource_type=resource_type,
        resource_id=resource_id,
        ip_address=ip_address,
        user_agent=user_agent,
    )
    warehouse.table(AUDIT_LOGS).append(event)


def raise_alert(
    warehouse: Warehouse, alert_type: str, message: str, severity: str = "medium"
) -> None:
    """Store one open security alert."""
    alert = create_single_row_df(
        warehouse.spark,
        alert_id=str(uuid.uuid4()),
        alert_type=alert_type,
        alert_message=message,
        severity=severity,
    )
    warehouse.table(SECURITY_ALERTS).append(alert)


def _submit_request(
    warehouse: Warehouse,
    request_type: str,
    user: str,
    project_id: str,
    level: str | None,
    caller: str | None,
) -> str:
    request_id = secrets.randbits(63)
    request = create_single_row_df(
        warehouse.spark,
        request_id=request_id,
        request_type=request_type,
        target_user=user,
        project_id=project_id,
        permission_level=level,
        requested_by=resolve_principal(caller),
        requested_at=as_utc(),
    )
    outcomes = process_access_requests(ACCESS_REQUESTS.conform(request), warehouse)
    return outcomes.filter(F.col("request_id") == request_id).first().outcome
