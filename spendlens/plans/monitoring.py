"""Monitoring job: run the health checks and store alerts and a report."""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import as_utc, days_before, timestamp_lit
from spendlens.operators import monitoring
from spendlens.operators.frames import create_single_row_df, union_by_name
from spendlens.operators.monitoring import AlertThresholds
from spendlens.sources import TableSource, TableSpec, Warehouse, schemas
from spendlens.sources.staging import resume_interrupted_publish, publish_staged

MONITORED_TABLES = (schemas.PROJECT_COSTS, schemas.ANOMALIES, schemas.FORECASTS)


@dataclass(frozen=True)
class MonitoringRun:
    """Run result: the ``alerts``, the number newly inserted (``stored``), and the single-row ``report``."""

    alerts: DataFrame
    stored: int
    report: DataFrame

    def write_json(self, path: str) -> None:
        """Write the report as one line of JSON to a new directory."""
        self.report.select("report_json").write.text(path)


def check_health(
    tables: TableSource, now: datetime, thresholds: AlertThresholds = AlertThresholds()
) -> DataFrame:
    """Run ``health_checks`` on the run log and the monitored tables of a snapshot or a warehouse."""
    logs = tables.read(
        schemas.RUN_LOGS, since=days_before(as_utc(now).date(), thresholds.run_days)
    )
    return monitoring.health_checks(
        logs,
        {spec.name: tables.read(spec) for spec in MONITORED_TABLES},
        now,
        thresholds,
    )


def monitor_health(
    tables: TableSource,
    warehouse: Warehouse,
    now: datetime,
    thresholds: AlertThresholds = AlertThresholds(),
) -> MonitoringRun:
    """Run the health checks once, and store exactly one report and one set of alerts per run timestamp.

    Check results are staged before either table is modified, so a restart completes the interrupted run from its
    staged results, even if the tables have changed since. A timestamp that already has a report is not checked again.
    """
    now, staging_dir, commit_batch = (
        as_utc(now),
        warehouse.job_staging("monitoring"),
        partial(_store_checks, warehouse),
    )
    checks = check_health(tables, now, thresholds)
    # Add a sentinel row so that the run timestamp is staged even when there are no check results.
    stamped = union_by_name(
        [checks, create_single_row_df(warehouse.spark, run_time=now.isoformat())]
    )
    resume_interrupted_publish(staging_dir, stamped.schema.toDDL(), commit_batch)

    def read_run_output(spec: TableSpec, timestamp_column: str) -> DataFrame:
        table = warehouse.table(spec)
        return table.read(table.stored_among([now.date()])).filter(
            F.col(timestamp_column) == timestamp_lit(now)
        )

    inserted_count = (
        publish_staged(staging_dir, stamped, commit_batch)
        if read_run_output(schemas.HEALTH_REPORTS, "generated_at").isEmpty()
        else 0
    )
    alerts = read_run_output(schemas.MONITORING_ALERTS, "created_at")
    return MonitoringRun(
        alerts, inserted_count, read_run_output(schemas.HEALTH_REPORTS, "generated_at")
    )


def _store_checks(warehouse: Warehouse, stamped: DataFrame) -> int:
    run_time = datetime.fromisoformat(stamped.agg(F.max("run_time")).first()[0])
    checks = stamped.filter("run_time IS NULL").drop("run_time")
    partition_dates = [run_time.date()]
    alerts = monitoring.health_alerts(checks, run_time)
    report = monitoring.full_health_report(checks, run_time)
    inserted_count = warehouse.table(schemas.MONITORING_ALERTS).append_new(
        alerts, ["alert_id"], partition_dates
    )
    warehouse.table(schemas.HEALTH_REPORTS).append_new(
        report, ["report_id"], partition_dates
    )
    return inserted_count
