"""Health, performance and SLA metrics for job stages, computed from the run log."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import timestamp_in_last_days, utc_day
from spendlens.functions.labels import grade
from spendlens.functions.money import exact_mean

# Minimum success rate for each dashboard grade; anything lower is 'poor'.
GRADE_THRESHOLDS = ((0.95, "excellent"), (0.9, "good"), (0.8, "fair"))
_SUCCESS_SCORE_SQL = (
    "CASE status WHEN 'success' THEN 1D WHEN 'partial' THEN 0.5D ELSE 0D END"
)


@dataclass(frozen=True)
class SlaTargets:
    """SLA thresholds for a job stage. A success rate below ``warning_rate`` is critical."""

    success_rate: float = 0.95
    warning_rate: float = 0.8
    error_rate: float = 0.05
    mean_seconds: float = 300
    max_seconds: float = 900


def health_status(targets: SlaTargets = SlaTargets()) -> Column:
    """Classify the ``success_rate`` column as 'healthy', 'warning' or 'critical'."""
    return grade(
        "success_rate",
        [(targets.success_rate, "healthy"), (targets.warning_rate, "warning")],
        "critical",
    )


def compute_run_metrics(
    logs: DataFrame, *keys: Column | str, targets: SlaTargets = SlaTargets()
) -> DataFrame:
    """Aggregate volumes, durations, rates and health by ``keys``. A partial run counts as half a success."""
    return (
        logs.groupBy(*keys)
        .agg(
            F.expr("count(*) AS total_executions"),
            F.expr(f"sum({_SUCCESS_SCORE_SQL}) AS successful_executions"),
            exact_mean("execution_time_seconds", "avg_execution_time"),
            F.expr("max(execution_time_seconds) AS max_execution_time"),
            F.expr("sum(rows_processed) AS total_rows_processed"),
            F.expr("max(start_time) AS last_execution"),
            F.expr("count(error_message) AS error_count"),
        )
        .selectExpr(
            "*",
            "successful_executions / total_executions AS success_rate",
            "error_count / total_executions AS error_rate",
            "100 * success_rate AS success_rate_pct",
        )
        .withColumn("health_status", health_status(targets))
    )


def run_health(
    logs: DataFrame, as_of: date, days: int = 7, targets: SlaTargets = SlaTargets()
) -> DataFrame:
    """Return recent run metrics per stage, with the alerting health status and the finer-grained dashboard grade."""
    metrics = compute_run_metrics(
        logs.filter(timestamp_in_last_days("start_time", as_of, days)),
        "pipeline_name",
        targets=targets,
    )
    return metrics.withColumn("grade", grade("success_rate", GRADE_THRESHOLDS, "poor"))


def daily_health(logs: DataFrame, targets: SlaTargets = SlaTargets()) -> DataFrame:
    """Apply ``compute_run_metrics`` per stage and start date."""
    return compute_run_metrics(
        logs, "pipeline_name", _execution_date(), targets=targets
    )


def daily_performance(logs: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return run counts by status, durations and row volumes per stage and start date."""
    return (
        logs.filter(timestamp_in_last_days("start_time", as_of, days))
        .groupBy("pipeline_name", _execution_date())
        .agg(
            F.expr("count(*) AS execution_count"),
            exact_mean("execution_time_seconds", "avg_execution_time"),
            F.expr("max(execution_time_seconds) AS max_execution_time"),
            F.expr("min(execution_time_seconds) AS min_execution_time"),
            F.expr("sum(rows_processed) AS total_rows_processed"),
            F.expr("count_if(status = 'success') AS successful_executions"),
            F.expr("count_if(status = 'failed') AS failed_executions"),
            F.expr("count_if(status = 'partial') AS partial_executions"),
        )
    )


def sla_compliance(
    logs: DataFrame, as_of: date, days: int = 30, targets: SlaTargets = SlaTargets()
) -> DataFrame:
    """Count the days each stage breached each SLA target. Days without durations meet the duration targets."""
    breach_conditions = {
        "low_success_days": f"success_rate < {targets.success_rate}",
        "high_error_days": f"error_rate > {targets.error_rate}",
        "slow_mean_days": f"avg_execution_time > {targets.mean_seconds}",
        "slow_max_days": f"max_execution_time > {targets.max_seconds}",
    }
    return (
        daily_health(logs.filter(timestamp_in_last_days("start_time", as_of, days)))
        .groupBy("pipeline_name")
        .agg(
            F.expr("count(*) AS days_with_runs"),
            *[
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in breach_conditions.items()
            ],
            F.expr(
                f"count_if(({' OR '.join(breach_conditions.values())}) IS NOT TRUE) AS compliant_days"
            ),
        )
        .selectExpr("*", "100 * compliant_days / days_with_runs AS compliance_pct")
    )


def _execution_date() -> Column:
    return utc_day("start_time").alias("execution_date")
