"""Aggregate security check results and convert them to alerts."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import as_utc, timestamp_lit
from spendlens.functions.ids import stable_id
from spendlens.operators.audit import suspicious_activity
from spendlens.operators.frames import union_by_name
from spendlens.operators.permissions import excessive_permissions, orphaned_permissions

# Message template for each alert type, formatted with the user ID and the number of findings.
ALERT_MESSAGES = {
    "suspicious_activity": "%s made unusually many requests in %d recent hour(s).",
    "orphaned_permission": "%s holds %d active grant(s) on projects without any costs.",
    "excessive_permissions": "%s holds admin rights or access to unusually many projects.",
}


def security_findings(
    audit: DataFrame, permissions: DataFrame, costs: DataFrame, as_of: date
) -> DataFrame:
    """Count ``findings`` per ``alert_type`` and user, and add an ``alert_message``."""
    check_results = {
        "suspicious_activity": suspicious_activity(audit, as_of),
        "orphaned_permission": orphaned_permissions(permissions, costs),
        "excessive_permissions": excessive_permissions(permissions),
    }
    return union_by_name(
        findings.filter("user_id IS NOT NULL")
        .groupBy(F.lit(alert_type).alias("alert_type"), "user_id")
        .agg(F.count("*").alias("findings"))
        .withColumn(
            "alert_message",
            F.format_string(ALERT_MESSAGES[alert_type], "user_id", "findings"),
        )
        for alert_type, findings in check_results.items()
    )


def to_alerts(
    findings: DataFrame, now: datetime, severity: str = "medium"
) -> DataFrame:
    """Convert findings to open alerts, with a deterministic ID per alert type, user and UTC date."""
    return findings.select(
        stable_id("alert_type", "user_id", F.lit(as_utc(now).date())).alias("alert_id"),
        "*",
        F.lit(severity).alias("severity"),
        F.lit("open").alias("status"),
        timestamp_lit(now).alias("created_at"),
    )
