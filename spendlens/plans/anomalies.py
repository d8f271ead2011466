"""Anomaly detection job: score each project's recent days and store the findings."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from spendlens.functions.dates import as_utc, date_in_last_days, days_before
from spendlens.operators.anomaly_reports import get_earliest_per_day, is_urgent
from spendlens.operators.anomaly_rules import (
    DetectionRules,
    classify_recent_days,
    to_findings,
)
from spendlens.operators.anomaly_signals import IsolationForestConfig
from spendlens.operators.costs import PROJECT_DAY
from spendlens.operators.series import daily_cost_series
from spendlens.sources import Warehouse
from spendlens.sources.schemas import ANOMALIES, LATEST_ANOMALY_RUN

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnomalyRun:
    """Run result: all classified days (``judged``), findings to alert on (``urgent``) and insert count (``stored``)."""

    judged: DataFrame
    urgent: DataFrame
    stored: int


def detect_anomalies(
    costs: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    seed: int = 42,
    rules: DetectionRules = DetectionRules(),
    now: datetime | None = None,
) -> AnomalyRun:
    """Fit, score and classify all projects, overwrite the latest-run table, and store the findings."""
    latest_run_table = warehouse.table(LATEST_ANOMALY_RUN)
    latest_run_table.replace(
        classify_recent_days(
            daily_cost_series(costs), as_of, rules, IsolationForestConfig(seed=seed)
        )
    )
    classified_days = latest_run_table.read()
    findings = to_findings(classified_days, as_utc(now))
    run = AnomalyRun(
        classified_days,
        findings.filter(is_urgent()),
        store_anomalies(findings, warehouse, as_of),
    )
    if urgent_count := run.urgent.count():
        logger.warning(
            "%d high or critical anomalies need attention; see %s.",
            urgent_count,
            latest_run_table.name,
        )
    return run


def store_anomalies(
    findings: DataFrame, warehouse: Warehouse, as_of: date, retention_days: int = 30
) -> int:
    """Insert one finding per project-day that has none yet, drop expired partitions, and return the number inserted.

    Existing findings are never updated, so an acknowledged finding is not reopened.
    """
    table = warehouse.table(ANOMALIES)
    recent_findings = findings.filter(
        date_in_last_days("usage_date", as_of, retention_days)
    )
    inserted_count = table.append_new(
        get_earliest_per_day(recent_findings),
        PROJECT_DAY,
        table.days_of(recent_findings),
    )
    table.expire(before=days_before(as_of, retention_days))
    return inserted_count
