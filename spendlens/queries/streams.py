"""Streaming jobs, backfilled from a snapshot.

Each source table is replayed in several batches, with the job stopped and resumed in between. Each query
returns the state of the live table after the last batch.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendlens.queries.defaults import NOW
from spendlens.sources import Snapshot, Warehouse
from spendlens.streaming import monitoring, security, usage
from spendlens.streaming.jobs import STREAM_JOBS


def stream_usage_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily compute costs, updated incrementally from usage that arrives up to 7 days late."""
    return _run_backfill(spark, data_dir, "usage-costs").read(usage.LIVE_USAGE_COSTS)


def stream_idle_clusters(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Return each cluster's last activity time and whether it has been idle for more than 24 hours."""
    return usage.get_cluster_states(
        _run_backfill(spark, data_dir, "cluster-activity"), now
    )


def stream_cost_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each project and day above the daily cost threshold, updated as cost rows arrive."""
    return _run_backfill(spark, data_dir, "cost-alerts").read(
        monitoring.LIVE_COST_ALERTS
    )


def stream_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily health metrics for each pipeline stage, updated as run logs arrive."""
    return _run_backfill(spark, data_dir, "run-health").read(monitoring.LIVE_RUN_HEALTH)


def stream_hourly_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request and export counts per user, deduplicating redelivered events."""
    return _run_backfill(spark, data_dir, "hourly-access").read(
        security.LIVE_HOURLY_ACCESS
    )


def stream_access_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest accepted grant or revoke request per user and project."""
    return security.get_current_decisions(
        _run_backfill(spark, data_dir, "access-decisions")
    )


def _run_backfill(spark: SparkSession, data_dir: str, job: str) -> Warehouse:
    return STREAM_JOBS[job].backfill(
        Snapshot(spark, data_dir), Warehouse.scratch(spark)
    )
