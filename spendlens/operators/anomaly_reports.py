"""Reporting views over the stored anomalies."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_last_days
from spendlens.functions.labels import label_rank
from spendlens.functions.money import exact_mean, percent_change
from spendlens.operators.costs import PROJECT_DAY
from spendlens.operators.series import daily_costs
from spendlens.operators.skew import join_summary

SEVERITIES = ("low", "medium", "high", "critical")
URGENT_SEVERITIES = ("high", "critical")


def is_urgent() -> Column:
    return F.col("severity").isin(*URGENT_SEVERITIES)


def find_anomalies(
    anomalies: DataFrame,
    as_of: date,
    days: int = 7,
    project_id: str | None = None,
    severity: str | Sequence[str] | None = None,
) -> DataFrame:
    """Return recent anomalies, newest first, optionally filtered by project and by one or more severities."""
    filtered = anomalies.filter(date_in_last_days("usage_date", as_of, days))
    if project_id is not None:
        filtered = filtered.filter(F.col("project_id") == project_id)
    if severity is not None:
        filtered = filtered.filter(
            F.col("severity").isin(
                [severity] if isinstance(severity, str) else list(severity)
            )
        )
    return filtered.orderBy(F.desc("detected_at"), "anomaly_id")


def get_earliest_per_day(anomalies: DataFrame) -> DataFrame:
    """Deduplicate to the earliest detected anomaly per project and day, breaking ties by smallest id."""
    earliest = F.expr("min_by(struct(*), struct(detected_at, anomaly_id)) AS earliest")
    return anomalies.groupBy(*PROJECT_DAY).agg(earliest).select("earliest.*")


def derive_acknowledgements(anomalies: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Return a decision for each open anomaly detected at or before its project's latest acknowledgement event."""
    latest_acks = (
        audit_log.filter("action = 'anomaly_acknowledge'")
        .groupBy(F.col("resource_id").alias("project_id"))
        .agg(F.max("accessed_at").alias("decided_at"))
    )
    open_df = anomalies.filter("status = 'open'")
    acknowledged = join_summary(open_df, latest_acks, ["project_id"], "inner").filter(
        "decided_at >= detected_at"
    )
    return acknowledged.selectExpr(
        "anomaly_id AS id", "'acknowledged' AS status", "decided_at"
    )


def anomaly_summary(anomalies: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return the count, mean costs and mean score of recent anomalies per severity and type."""
    return (
        anomalies.filter(date_in_last_days("usage_date", as_of, days))
        .groupBy("severity", "anomaly_type")
        .agg(
            F.count("*").alias("anomaly_count"),
            exact_mean("actual_cost", "avg_actual_cost"),
            exact_mean("expected_cost", "avg_expected_cost"),
            exact_mean("anomaly_score", "avg_anomaly_score"),
        )
        .orderBy("severity", F.desc("anomaly_count"), "anomaly_type")
    )


def count_recent_anomalies(
    anomalies: DataFrame, as_of: date, days: int = 7
) -> DataFrame:
    """Return the total and urgent counts of recent anomalies per project, with the latest detection time."""
    return (
        anomalies.filter(date_in_last_days("usage_date", as_of, days))
        .groupBy("project_id")
        .agg(
            F.count("*").alias("anomaly_count"),
            F.count_if(is_urgent()).alias("high_severity_anomalies"),
            F.max("detected_at").alias("last_anomaly_date"),
        )
    )


def open_anomalies(
    anomalies: DataFrame, costs: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Return recent open anomalies on days with cost records, enriched with the day's top region and compute type."""
    return _join_cost_context(
        anomalies.filter("status = 'open'"),
        costs,
        date_in_last_days("usage_date", as_of, days),
        "inner",
    )


def anomaly_details(
    anomalies: DataFrame, costs: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Return all recent anomalies with their cost context, percentage deviation and severity rank, newest first."""
    return (
        _join_cost_context(
            anomalies, costs, date_in_last_days("usage_date", as_of, days), "left"
        )
        .withColumn(
            "cost_deviation_pct", percent_change("actual_cost", "expected_cost")
        )
        .withColumn("severity_score", label_rank("severity", SEVERITIES))
        .orderBy(F.desc("detected_at"), F.desc("severity_score"), "anomaly_id")
    )


def _join_cost_context(
    anomalies: DataFrame, costs: DataFrame, date_filter: Column, how: str
) -> DataFrame:
    recent_anomalies = anomalies.filter(date_filter)
    cost_context = daily_costs(costs.filter(date_filter), only=recent_anomalies).select(
        *PROJECT_DAY, "region", "compute_type"
    )
    return join_summary(recent_anomalies, cost_context, PROJECT_DAY, how)
