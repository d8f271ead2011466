"""Audit the permissions table and deactivate unused grants."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import timestamp_in_last_days
from spendlens.operators.skew import join_summary

GRANT_KEY = ["user_id", "project_id"]
IS_ADMIN_GRANT = "is_active AND permission_level = 'admin' AND user_id IS NOT NULL"


def get_active_admins(permissions: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every user with an active admin grant on any project."""
    return permissions.filter(IS_ADMIN_GRANT).select("user_id").distinct()


def permission_trail(permissions: DataFrame) -> DataFrame:
    """Return every grant with its current status, newest first. A null ``is_active`` is treated as revoked."""
    with_status = permissions.selectExpr(
        "*", "IF(is_active, 'ACTIVE', 'REVOKED') AS status"
    )
    return with_status.orderBy(F.desc("granted_at"), *GRANT_KEY)


def orphaned_permissions(permissions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return active grants on projects that have no cost rows."""
    active_grants = permissions.filter("is_active").select(
        *GRANT_KEY, "permission_level", "granted_at"
    )
    return join_summary(
        active_grants,
        costs.select("project_id").dropna().distinct(),
        ["project_id"],
        "left_anti",
    )


def excessive_permissions(permissions: DataFrame, max_projects: int = 10) -> DataFrame:
    """Return users whose active grants cover more than ``max_projects`` projects or include an admin grant."""
    return (
        permissions.filter("is_active")
        .groupBy("user_id")
        .agg(
            F.expr("count(DISTINCT project_id) AS project_count"),
            F.expr("count_if(permission_level = 'admin') AS admin_permissions"),
            F.expr("max(granted_at) AS last_permission_granted"),
        )
        .filter(f"project_count > {max_projects} OR admin_permissions > 0")
    )


def deactivate_dormant_grants(
    permissions: DataFrame, audit: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Deactivate the non-admin grants of users last seen over ``days`` days ago, and add a ``deactivated`` flag.

    Users with no audit events keep their grants.
    """
    dormant_users = (
        audit.groupBy("user_id")
        .agg(F.max("accessed_at").alias("last_seen"))
        .filter(~timestamp_in_last_days("last_seen", as_of, days))
        .filter("user_id IS NOT NULL")
    )
    should_deactivate = "last_seen IS NOT NULL AND permission_level != 'admin'"
    column_updates = {
        "is_active": F.expr(f"IF({should_deactivate}, false, is_active)"),
        "deactivated": F.expr(f"({should_deactivate} AND is_active) IS TRUE"),
    }
    return (
        join_summary(permissions, dormant_users, ["user_id"])
        .withColumns(column_updates)
        .drop("last_seen")
    )
