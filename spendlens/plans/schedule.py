"""Run the scheduled jobs: cost refresh, anomaly detection, forecasting and monitoring, in that order.

Savings recommendations and the summary refresh are optional jobs.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import (
    as_utc,
    date_in_last_days,
    days_before,
    timestamp_lit,
)
from spendlens.functions.money import sum_as_cents, money_sum
from spendlens.operators.frames import union_by_name
from spendlens.plans.anomalies import detect_anomalies
from spendlens.plans.costs import (
    refresh_costs,
    refresh_costs_with_changes,
    run_savings_advice,
)
from spendlens.plans.forecasts import forecast_costs
from spendlens.plans.monitoring import monitor_health
from spendlens.plans.run_log import logged_stage
from spendlens.plans.summaries import refresh_summaries_incrementally
from spendlens.sources import TableSource, Warehouse, schemas

JOBS = ("cost_refresh", "anomaly_detection", "cost_forecast", "health_monitoring")
OPTIONAL_JOBS = ("advice", "summaries")
ALL_JOBS = (*JOBS, *OPTIONAL_JOBS)
_UPSTREAM_JOBS = {
    **dict(zip(JOBS[1:], JOBS)),
    **dict.fromkeys(OPTIONAL_JOBS, "cost_refresh"),
}
_LOG_DAYS = 7


class UpstreamNotReady(RuntimeError):
    """Raised when the upstream job has not run recently or its latest run failed."""


@dataclass(frozen=True)
class ScheduledRun:
    """A pipeline run scheduled for ``now``. Rerunning with the same timestamp resumes it.

    With ``record_changes``, the cost refresh also writes to the change table.
    """

    feeds: TableSource
    warehouse: Warehouse
    vendor: str
    now: datetime
    refresh_days: int = 7
    record_changes: bool = False

    def run(self, jobs: Iterable[str] = JOBS) -> list[str]:
        """Run the requested jobs in order, skipping any already completed in this run; return those that ran.

        A failure is logged and re-raised, so the remaining jobs do not start.
        """
        requested_jobs = set(jobs)
        if unknown_jobs := requested_jobs - set(ALL_JOBS):
            raise ValueError(
                f"Unknown jobs {sorted(unknown_jobs)}; choose from {ALL_JOBS}."
            )
        completed_jobs, successful_jobs = self._progress()
        pending_jobs = [
            job for job in ALL_JOBS if job in requested_jobs - completed_jobs
        ]
        for job in pending_jobs:
            if job in _UPSTREAM_JOBS and _UPSTREAM_JOBS[job] not in successful_jobs:
                raise UpstreamNotReady(
                    f"{job} needs a successful run of {_UPSTREAM_JOBS[job]} first."
                )
            with logged_stage(self.warehouse, job, job + self._run_suffix) as stage:
                stage.rows = self._start(job)
            successful_jobs.add(job)
        return pending_jobs

    def outcome_per_project(self) -> DataFrame:
        """Summarise the completed run per project: refreshed cost, spikes, forecasts and alerts."""
        read = self.warehouse.read
        as_of = as_utc(self.now).date()
        refreshed_cost = F.when(
            date_in_last_days("usage_date", as_of, self.refresh_days),
            F.col("total_cost"),
        )
        alerts = read(schemas.MONITORING_ALERTS, since=as_of).filter(
            F.col("created_at") == timestamp_lit(self.now)
        )
        job_outputs = [
            read(schemas.PROJECT_COSTS).select(
                "project_id", refreshed_cost.alias("cost")
            ),
            read(schemas.LATEST_ANOMALY_RUN).select("project_id", "anomaly_type"),
            read(schemas.LATEST_FORECAST_RUN).select("project_id", "forecast_date"),
            alerts.filter("alert_type = 'cost_threshold_exceeded'").selectExpr(
                "subject AS project_id", "alert_type"
            ),
        ]
        return (
            union_by_name(job_outputs)
            .groupBy("project_id")
            .agg(
                money_sum("coalesce(cost, 0)", "refreshed_cost"),
                F.expr("count_if(anomaly_type = 'spike') AS spike_days"),
                F.expr("count(forecast_date) AS forecast_rows"),
                F.expr("count(alert_type) > 0 AS threshold_alert"),
            )
        )

    @property
    def _run_suffix(self) -> str:
        return f"@{as_utc(self.now).isoformat()}"

    def _start(self, job: str) -> int:
        """Run one job on the stored upstream output and return its output row count."""
        warehouse, now = self.warehouse, as_utc(self.now)
        if job == "cost_refresh":
            refresh_fn = (
                refresh_costs_with_changes if self.record_changes else refresh_costs
            )
            return refresh_fn(
                self.feeds, warehouse, now.date(), self.vendor, self.refresh_days, now
            )
        if job == "anomaly_detection":
            return detect_anomalies(
                warehouse.read(schemas.PROJECT_COSTS), warehouse, now.date(), now=now
            ).stored
        if job == "cost_forecast":
            return forecast_costs(
                warehouse.read(schemas.PROJECT_COSTS), warehouse, now.date(), now=now
            ).size
        if job == "advice":
            billing = self.feeds.read(schemas.BILLING_USAGE)
            costs = warehouse.read(schemas.PROJECT_COSTS)
            return run_savings_advice(
                billing, costs, warehouse, now.date(), now
            ).count()
        if job == "summaries":
            return refresh_summaries_incrementally(warehouse, now)
        return monitor_health(warehouse, warehouse, now).stored

    def _progress(self) -> tuple[set[str], set[str]]:
        """Read the run log and return the jobs completed in this run and those that satisfy a dependency."""
        since = days_before(min(as_utc(self.now), as_utc()).date(), _LOG_DAYS)
        is_success = F.col("status") == "success"
        job_states = (
            self.warehouse.read(schemas.RUN_LOGS, since)
            .filter(F.col("pipeline_name").isin(*ALL_JOBS))
            .groupBy("pipeline_name")
            .agg(
                F.bool_or(
                    is_success & F.col("execution_id").endswith(self._run_suffix)
                ).alias("completed"),
                F.max_by(is_success, "start_time").alias("succeeding"),
            )
            .collect()
        )
        completed_jobs = {
            state.pipeline_name for state in job_states if state.completed
        }
        return completed_jobs, completed_jobs | {
            state.pipeline_name for state in job_states if state.succeeding
        }


def recommendation_and_summary_totals(warehouse: Warehouse) -> DataFrame:
    """Return each project's summary costs, recommendation counts by type and savings. Missing values default to 0."""
    daily = warehouse.read(schemas.DAILY_SUMMARY)
    weekly = warehouse.read(schemas.WEEKLY_SUMMARY)
    recommendations = warehouse.read(schemas.RECOMMENDATIONS)
    subtotals = [
        warehouse.read(schemas.PROJECT_COSTS).select("project_id").distinct(),
        daily.groupBy("project_id").agg(
            sum_as_cents(daily, "total_cost").alias("daily_cost")
        ),
        weekly.groupBy("project_id").agg(
            sum_as_cents(weekly, "weekly_total_cost").alias("weekly_cost")
        ),
        recommendations.groupBy("project_id").agg(
            F.expr(
                "count_if(recommendation_type = 'cluster_termination') AS terminations"
            ),
            F.expr("count_if(recommendation_type = 'cost_review') AS reviews"),
            sum_as_cents(recommendations, "potential_savings").alias("savings"),
        ),
    ]
    return (
        union_by_name(subtotals)
        .groupBy("project_id")
        .agg(
            money_sum("coalesce(daily_cost, 0)", "daily_summary_cost"),
            money_sum("coalesce(weekly_cost, 0)", "weekly_summary_cost"),
            F.expr("coalesce(sum(terminations), 0) AS cluster_terminations"),
            F.expr("coalesce(sum(reviews), 0) AS cost_reviews"),
            money_sum("coalesce(savings, 0)", "potential_savings"),
        )
    )
