"""Queries for detecting and reviewing cost anomalies."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendlens.functions.dates import date_in_last_days
from spendlens.operators import (
    anomaly_reports,
    anomaly_rules,
    anomaly_signals,
    spend_patterns,
)
from spendlens.operators.cost_drivers import compute_cost_drivers
from spendlens.operators.series import daily_cost_series
from spendlens.plans import statuses
from spendlens.plans.anomalies import detect_anomalies
from spendlens.queries.defaults import NOW, TODAY
from spendlens.sources import Snapshot, Warehouse
from spendlens.sources.schemas import ANOMALIES, AUDIT_LOGS, PROJECT_COSTS


def anomaly_detection_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    now: datetime = NOW,
    seed: int = 42,
) -> DataFrame:
    """Run the full anomaly job and return every evaluated day, with null type and severity for normal days."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark).load(snapshot, ANOMALIES)
    return detect_anomalies(
        snapshot.read(PROJECT_COSTS), warehouse, as_of, seed, now=now
    ).judged.drop("description")


def anomaly_acknowledgement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply acknowledgements from the audit log to open anomalies and return every anomaly's status."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark).load(snapshot, ANOMALIES)
    decisions = anomaly_reports.derive_acknowledgements(
        warehouse.read(ANOMALIES), snapshot.read(AUDIT_LOGS)
    )
    statuses.update_statuses(warehouse, statuses.ANOMALIES, decisions)
    return warehouse.read(ANOMALIES).select(
        "anomaly_id", "project_id", "usage_date", "status"
    )


def anomaly_features_scaled(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the six daily features, standardised using each project's training window."""
    scaled = anomaly_signals.scale_features(
        _load_points_with_phase(spark, data_dir, as_of)
    )
    return scaled.select(
        "project_id", "usage_date", "phase", *anomaly_signals.SCALED_FEATURES
    )


def anomaly_isolation_scores(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the isolation forest score for every training and detection day."""
    scored = anomaly_signals.score_isolation(
        _load_points_with_phase(spark, data_dir, as_of)
    )
    return scored.select(
        "project_id", "usage_date", "phase", "anomaly_score", "anomaly_prediction"
    )


def anomaly_zscores(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, days: int = 7
) -> DataFrame:
    """Return per-project z-scores of daily costs over the last ``days`` days."""
    return anomaly_signals.compute_zscores(
        _load_cost_points(spark, data_dir).filter(
            date_in_last_days("usage_date", as_of, days)
        )
    )


def expected_cost_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 7- and 30-point moving average cost and recent trend for each project and day."""
    return anomaly_signals.compute_baselines(_load_cost_points(spark, data_dir))


def anomaly_rule_findings(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Detect the past week's spikes, drops and trend changes with fast, explainable rules and no model."""
    rules = anomaly_rules.DetectionRules(label_drops=True)
    classified = anomaly_rules.classify_recent_days(
        _load_cost_points(spark, data_dir), as_of, rules, forest=None
    )
    return classified.filter("anomaly_type IS NOT NULL").drop(
        "anomaly_score", "description"
    )


def anomaly_rule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the spike and trend rules on each day of the cost history."""
    return anomaly_rules.replay_rules(_load_cost_points(spark, data_dir)).drop(
        "description"
    )


def anomaly_iqr_outliers(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the past week's daily costs outside the IQR fences of each project's training window."""
    return anomaly_signals.find_iqr_outliers(
        _load_points_with_phase(spark, data_dir, as_of)
    )


def spend_pattern_groups(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Cluster projects into four peer groups by their day-of-week spend profile."""
    return spend_patterns.cluster_profiles(
        spend_patterns.weekday_profiles(_load_cost_points(spark, data_dir), as_of)
    )


def urgent_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    days: int = 7,
    project_id: str | None = None,
    severity: str | Sequence[str] | None = anomaly_reports.URGENT_SEVERITIES,
) -> DataFrame:
    """Return anomalies newest first, defaulting to high and critical ones from the past week."""
    return anomaly_reports.find_anomalies(
        Snapshot(spark, data_dir).read(ANOMALIES), as_of, days, project_id, severity
    )


def anomaly_summary(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Aggregate the last 30 days' anomalies by severity and type."""
    return anomaly_reports.anomaly_summary(
        Snapshot(spark, data_dir).read(ANOMALIES), as_of
    )


def open_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the last 30 days' open anomalies with the region and compute type that drove each day's cost."""
    read = Snapshot(spark, data_dir).read
    return anomaly_reports.open_anomalies(read(ANOMALIES), read(PROJECT_COSTS), as_of)


def anomaly_details(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the last 30 days' anomalies with context, deviation and severity rank for the dashboard."""
    read = Snapshot(spark, data_dir).read
    return anomaly_reports.anomaly_details(read(ANOMALIES), read(PROJECT_COSTS), as_of)


def anomaly_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each anomalous day's workspaces and compute types by absolute cost change from the prior week's average."""
    read = Snapshot(spark, data_dir).read
    return compute_cost_drivers(read(ANOMALIES), read(PROJECT_COSTS))


def _load_cost_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_cost_series(Snapshot(spark, data_dir).read(PROJECT_COSTS))


def _load_points_with_phase(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return anomaly_signals.split_phases(_load_cost_points(spark, data_dir), as_of)
