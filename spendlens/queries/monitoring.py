"""Health monitoring queries for the jobs and their output tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import estimates, incidents, monitoring, runs
from spendlens.plans.monitoring import MONITORED_TABLES, check_health, monitor_health
from spendlens.queries.defaults import NOW, TODAY
from spendlens.sources import Snapshot, Warehouse
from spendlens.sources.schemas import ANOMALIES, FORECASTS, PROJECT_COSTS, RUN_LOGS


def health_monitoring_job(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run the monitoring job and return its alerts."""
    return monitor_health(
        Snapshot(spark, data_dir), Warehouse.scratch(spark), now
    ).alerts.drop("details")


def run_health(spark: SparkSession, data_dir: str, as_of: date = TODAY) -> DataFrame:
    """Return each stage's run metrics, health status and grade for the last week."""
    return runs.run_health(Snapshot(spark, data_dir).read(RUN_LOGS), as_of)


def run_performance_daily(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return each stage's daily run counts, durations and rows processed over the last 30 days."""
    return runs.daily_performance(Snapshot(spark, data_dir).read(RUN_LOGS), as_of)


def run_sla_compliance(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Count the days each stage missed its success rate, error rate and run time SLAs over the last 30 days."""
    return runs.sla_compliance(Snapshot(spark, data_dir).read(RUN_LOGS), as_of)


def run_failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's failure incidents, including unresolved ones, with start time and time to recovery."""
    return incidents.find_failure_incidents(Snapshot(spark, data_dir).read(RUN_LOGS))


def approx_run_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 run times for each stage."""
    return estimates.run_time_percentiles(Snapshot(spark, data_dir).read(RUN_LOGS))


def data_freshness(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Check whether the cost, anomaly and forecast tables were updated within the last two hours."""
    read = Snapshot(spark, data_dir).read
    return monitoring.data_freshness(
        {spec.name: read(spec) for spec in MONITORED_TABLES}, now
    )


def cost_threshold_breaches(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the projects that exceeded the daily cost threshold on the day before ``as_of``."""
    return monitoring.find_threshold_breaches(
        Snapshot(spark, data_dir).read(PROJECT_COSTS), as_of
    )


def health_report(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Return a single-row nested report on job runs, table freshness and cost thresholds."""
    return monitoring.health_report(check_health(Snapshot(spark, data_dir), now), now)


def health_recommendations(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return recommended actions for failing or slow stages, stale tables and cost threshold breaches."""
    return monitoring.health_recommendations(
        check_health(Snapshot(spark, data_dir), now)
    )


def status_checks(spark: SparkSession, data_dir: str, as_of: date = TODAY) -> DataFrame:
    """Return the latest cost update time and counts of recent runs, recent anomalies and upcoming forecasts."""
    read = Snapshot(spark, data_dir).read
    return monitoring.status_checks(
        read(PROJECT_COSTS), read(RUN_LOGS), read(ANOMALIES), read(FORECASTS), as_of
    )
