"""Row-level security filters, and reports that evaluate them for all users at once.

A user may see a project's rows if they hold an active grant on it, at any level, or an active admin grant
on any project. The rule only filters DataFrames; it does not prevent direct access to the underlying files.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_last_days, timestamp_in_last_days
from spendlens.functions.money import money_sum
from spendlens.operators.anomaly_reports import is_urgent
from spendlens.operators.frames import union_by_name
from spendlens.operators.permissions import GRANT_KEY, IS_ADMIN_GRANT, get_active_admins
from spendlens.operators.skew import join_summary
from spendlens.session import written


def resolve_principal(user: str | None) -> Column:
    """Return ``user`` as a column, defaulting to the current session user."""
    return F.current_user() if user is None else F.lit(user)


def get_active_grants(permissions: DataFrame, user: str | None = None) -> DataFrame:
    return permissions.filter(F.col("user_id") == resolve_principal(user)).filter(
        "is_active"
    )


def snapshot_grants(permissions: DataFrame, user: str | None = None) -> DataFrame:
    """Materialize the user's active grants, to pass to ``visible_rows`` in place of the full table.

    The snapshot is isolated from later changes. Its size is known, so a small one joins without shuffling the data.
    """
    return written(get_active_grants(permissions, user))


def visible_rows(
    df: DataFrame, permissions: DataFrame, user: str | None = None
) -> DataFrame:
    """Filter any table with a ``project_id`` to the rows that ``user`` may see, in a single scan."""
    user_grants = get_active_grants(permissions, user)
    is_admin = user_grants.selectExpr(f"count_if({IS_ADMIN_GRANT}) > 0").scalar()
    granted_projects = (
        user_grants.filter("project_id IS NOT NULL")
        .selectExpr("project_id", "true AS is_granted")
        .distinct()
    )
    return (
        join_summary(df, granted_projects, ["project_id"])
        .filter(F.col("is_granted") | is_admin)
        .drop("is_granted")
    )


def build_access_scopes(permissions: DataFrame) -> DataFrame:
    """Return one row per user and granted project or, for an admin, one row with a null project.

    The null project matches the grand total row of ``rollup("project_id")``. Joining the two gives per-user
    aggregates without cross joining admins and projects.
    """
    admins = get_active_admins(permissions)
    grants = permissions.filter("is_active").select(*GRANT_KEY).dropna().distinct()
    return union_by_name(
        [join_summary(grants, admins, ["user_id"], "left_anti"), admins]
    )


def count_visible_rows(
    tables: Mapping[str, DataFrame], permissions: DataFrame
) -> DataFrame:
    """Count the visible rows per user and table. Assumes ``project_id`` is never null in ``tables``."""
    tagged_rows = union_by_name(
        df.selectExpr("project_id", f"true AS {name}") for name, df in tables.items()
    )
    project_counts = tagged_rows.groupBy("project_id").agg(
        *[F.count(name).alias(name) for name in tables]
    )
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in tables]
    scope_counts = join_summary(
        build_access_scopes(permissions),
        project_counts.rollup("project_id").agg(*sum_exprs),
        ["project_id"],
        "inner",
    )
    return (
        union_by_name([scope_counts, permissions.select("user_id").dropna()])
        .groupBy("user_id")
        .agg(*sum_exprs)
        .unpivot("user_id", list(tables), "table_name", "visible_rows")
        .selectExpr("*", "IF(visible_rows > 0, 'ACTIVE', 'NOT_APPLIED') AS status")
    )


def urgent_digest(
    anomalies: DataFrame, permissions: DataFrame, as_of: date, days: int = 7
) -> DataFrame:
    """Summarize the open urgent anomalies visible to each user, and identify the one with the highest excess cost."""
    project_stats = (
        anomalies.filter(is_urgent() & date_in_last_days("usage_date", as_of, days))
        .filter("status = 'open'")
        .selectExpr("*", "actual_cost - expected_cost AS excess_cost")
        .groupBy("project_id")
        .agg(
            F.expr("count(*) AS anomaly_count"),
            F.expr("count_if(severity = 'critical') AS critical_count"),
            F.expr("1 AS project_count"),
            money_sum("excess_cost"),
            F.expr("max(struct(excess_cost, anomaly_id)) AS top"),
        )
    )
    agg_exprs = [
        *[
            F.sum(name).alias(name)
            for name in ("anomaly_count", "critical_count", "project_count")
        ],
        money_sum("excess_cost"),
        F.max("top").alias("top"),
    ]
    return (
        join_summary(
            build_access_scopes(permissions),
            project_stats.rollup("project_id").agg(*agg_exprs),
            ["project_id"],
            "inner",
        )
        .groupBy("user_id")
        .agg(*agg_exprs)
        .selectExpr("* EXCEPT (top)", "top.anomaly_id AS top_anomaly_id")
    )


def find_unauthorized_access(
    audit_logs: DataFrame, permissions: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Summarize recent accesses, per user and project, that the current permissions would not allow."""
    accesses = (
        audit_logs.filter(timestamp_in_last_days("accessed_at", as_of, days))
        .filter("resource_id IS NOT NULL")
        .groupBy("user_id", F.col("resource_id").alias("project_id"))
        .agg(
            F.expr("count(*) AS access_count"),
            F.expr("count_if(action = 'data_export') AS export_count"),
            F.expr("max(accessed_at) AS last_access"),
        )
    )
    grants = permissions.groupBy(*GRANT_KEY).agg(
        F.expr("count_if(is_active) > 0 AS is_granted")
    )
    ungranted_accesses = accesses.join(grants, GRANT_KEY, "left").filter(
        "is_granted IS NOT TRUE"
    )
    return join_summary(
        ungranted_accesses, get_active_admins(permissions), ["user_id"], "left_anti"
    ).selectExpr("* EXCEPT (is_granted)", "is_granted IS NOT NULL AS had_grant")
