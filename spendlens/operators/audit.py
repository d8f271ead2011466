"""Audit log event generation and reporting."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import (
    timestamp_lit,
    start_of_day,
    subtract_months,
    timestamp_in_last_days,
    utc_day,
    utc_hour,
)
from spendlens.functions.ids import stable_id
from spendlens.functions.masking import mask_ip_address, mask_user, mask_user_agent
from spendlens.functions.statistics import Moments
from spendlens.operators.frames import union_by_name, replicate_rows
from spendlens.operators.visibility import resolve_principal


def build_read_events(
    served_tables: Mapping[str, DataFrame],
    user: str | None,
    now: datetime,
    read_id: str,
) -> DataFrame:
    """Build a 'dashboard_view' event per row served from each table, with deterministic IDs based on ``read_id``.

    Only per-project counts are shuffled. Exploding them assigns each event an ordinal, so duplicates get distinct IDs.
    """
    row_counts = (
        union_by_name(
            df.select(F.lit(name).alias("resource_type"), "project_id")
            for name, df in served_tables.items()
        )
        .groupBy("resource_type", F.col("project_id").alias("resource_id"))
        .agg(F.count("*").alias("copies"))
    )
    return replicate_rows(row_counts).select(
        stable_id(
            F.lit(read_id),
            resolve_principal(user),
            "resource_type",
            "resource_id",
            "ordinal",
        ).alias("audit_id"),
        resolve_principal(user).alias("user_id"),
        F.lit("dashboard_view").alias("action"),
        "resource_type",
        "resource_id",
        timestamp_lit(now).alias("accessed_at"),
    )


def mask_pii(audit_log: DataFrame) -> DataFrame:
    """Return the audit log with user IDs, IP addresses and user agents masked."""
    return audit_log.select(
        "audit_id",
        mask_user("user_id").alias("masked_user_id"),
        "action",
        "resource_type",
        "resource_id",
        mask_ip_address("ip_address").alias("masked_ip_address"),
        mask_user_agent("user_agent").alias("masked_user_agent"),
        "accessed_at",
    )


def access_log(audit_log: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return recent events with their UTC date and hour, newest first."""
    return _filter_recent_events(audit_log, as_of, days).orderBy(
        F.desc("accessed_at"), "audit_id"
    )


def access_patterns(audit_log: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Aggregate access counts, first and last access, and active days per user, action and resource type."""
    return (
        _filter_recent_events(audit_log, as_of, days)
        .groupBy("user_id", "action", "resource_type")
        .agg(
            F.expr("count(*) AS access_count"),
            F.expr("min(accessed_at) AS first_access"),
            F.expr("max(accessed_at) AS last_access"),
            F.expr("count(DISTINCT access_date) AS unique_days"),
        )
        .orderBy(F.desc("access_count"), "user_id", "action", "resource_type")
    )


def suspicious_activity(audit_log: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return hours with request counts over one (MEDIUM) or two (HIGH) standard deviations above the user's mean.

    The baseline only includes hours in which the user made at least one request.
    """
    by_user_hour = _filter_recent_events(audit_log, as_of, days).groupBy(
        "user_id", "access_date", "access_hour"
    )
    baseline = Moments.of(
        "CAST(hourly_requests AS DECIMAL(14,0))", Window.partitionBy("user_id")
    )
    requests = F.col("hourly_requests")
    activity_level = F.when(baseline.is_beyond(requests, 2), "HIGH").when(
        baseline.is_beyond(requests, 1), "MEDIUM"
    )
    return (
        by_user_hour.agg(F.count("*").alias("hourly_requests"))
        .select(
            "*",
            (baseline.total.cast("double") / baseline.size).alias(
                "avg_hourly_requests"
            ),
            baseline.sample_deviation().alias("stddev_hourly_requests"),
            F.when(baseline.is_above_mean(requests), activity_level).alias(
                "activity_level"
            ),
        )
        .filter("activity_level IS NOT NULL")
        .orderBy(F.desc("hourly_requests"), "user_id", "access_date", "access_hour")
    )


def monthly_report(audit_log: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Count users, events and key actions per calendar month, newest first. The oldest month is partial."""
    return (
        audit_log.filter(
            F.col("accessed_at")
            >= timestamp_lit(start_of_day(subtract_months(as_of, months)))
        )
        .groupBy(
            F.trunc(utc_day("accessed_at"), "month").alias("report_month"),
            "user_id",
            "resource_type",
            "action",
        )
        .agg(F.count("*").alias("events"))
        .groupBy("report_month")
        .agg(
            F.expr("count(DISTINCT user_id) AS active_users"),
            F.expr("sum(events) AS total_access_events"),
            F.expr("count(DISTINCT resource_type) AS resource_types_accessed"),
            F.expr("sum(IF(action = 'dashboard_view', events, 0)) AS dashboard_views"),
            F.expr("sum(IF(action = 'data_export', events, 0)) AS data_exports"),
            F.expr(
                "sum(IF(action = 'anomaly_acknowledge', events, 0)) AS anomaly_acknowledgments"
            ),
        )
        .orderBy(F.desc("report_month"))
    )


def _filter_recent_events(audit_log: DataFrame, as_of: date, days: int) -> DataFrame:
    recent_events = audit_log.filter(timestamp_in_last_days("accessed_at", as_of, days))
    return recent_events.withColumns(
        {"access_date": utc_day("accessed_at"), "access_hour": utc_hour("accessed_at")}
    )
