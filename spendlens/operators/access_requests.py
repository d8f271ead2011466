"""Authorize and apply grant and revoke requests as one batch.

``requested_by`` is trusted as given: the system that records the requests is responsible for authenticating callers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.permissions import GRANT_KEY, get_active_admins
from spendlens.operators.skew import join_summary

IS_WELL_FORMED = "request_type IN ('grant', 'revoke') AND target_user IS NOT NULL AND project_id IS NOT NULL"
REQUEST_KEY = ["target_user", "project_id"]
_GRANTED_LEVEL = "IF(request_type = 'grant', coalesce(permission_level, 'read'), NULL)"


def authorize_requests(requests: DataFrame, permissions: DataFrame) -> DataFrame:
    """Add ``outcome``: 'invalid' if malformed, 'denied' unless the caller is an admin, else 'success'.

    Admin status is read from the given ``permissions`` snapshot. Also supports a streaming ``requests`` DataFrame.
    """
    admins = get_active_admins(permissions).selectExpr(
        "user_id AS requested_by", "true AS is_admin"
    )
    outcome_expr = (
        f"IF({IS_WELL_FORMED}, IF(is_admin, 'success', 'denied'), 'invalid') AS outcome"
    )
    return join_summary(requests, admins, ["requested_by"]).selectExpr(
        *requests.columns, outcome_expr
    )


def latest_decisions(accepted: DataFrame) -> DataFrame:
    """Return the latest accepted request per user and project, with the permission level it grants."""
    request_struct = f"struct(requested_at, request_id, request_type, {_GRANTED_LEVEL} AS permission_level, requested_by)"
    return (
        accepted.groupBy(*REQUEST_KEY)
        .agg(F.expr(f"max({request_struct}) AS latest"))
        .select(*REQUEST_KEY, "latest.*")
        .select(
            *REQUEST_KEY,
            "request_id",
            "request_type",
            "permission_level",
            "requested_by",
            "requested_at",
        )
    )


def apply_requests(permissions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return ``permissions`` with the successful requests applied in order of timestamp and id.

    A grant is an upsert: it activates all rows for its user and project and updates their level and grantor, or
    inserts a row if there are none. A revoke soft-deletes those rows. The operation is idempotent.
    """
    net_changes = _collapse_requests(decisions.filter("outcome = 'success'"))
    updated = join_summary(permissions, net_changes, GRANT_KEY).selectExpr(
        *GRANT_KEY,
        "coalesce(last_grant.level, permission_level) AS permission_level",
        "granted_at",
        "coalesce(last_grant.requested_by, granted_by) AS granted_by",
        "coalesce(ends_active, is_active) AS is_active",
    )
    existing_keys = permissions.select(*GRANT_KEY).distinct()
    inserted = (
        net_changes.filter("last_grant IS NOT NULL")
        .join(existing_keys, GRANT_KEY, "left_anti")
        .selectExpr(
            *GRANT_KEY,
            "last_grant.level AS permission_level",
            "first_granted_at AS granted_at",
            "last_grant.requested_by AS granted_by",
            "ends_active AS is_active",
        )
    )
    return updated.unionByName(inserted)


def _collapse_requests(accepted: DataFrame) -> DataFrame:
    """Aggregate requests per user and project into the first grant time, the latest grant and the final active state."""
    grant_struct = (
        f"struct(requested_at, request_id, {_GRANTED_LEVEL} AS level, requested_by)"
    )
    return accepted.groupBy(F.col("target_user").alias("user_id"), "project_id").agg(
        F.expr(
            "min(requested_at) FILTER (WHERE request_type = 'grant') AS first_granted_at"
        ),
        F.expr(
            f"max({grant_struct}) FILTER (WHERE request_type = 'grant') AS last_grant"
        ),
        F.expr(
            "max_by(request_type = 'grant', struct(requested_at, request_id)) AS ends_active"
        ),
    )
