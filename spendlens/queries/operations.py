"""Operational jobs: table setup, CSV export and reload, and the scheduled pipeline run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import profiling
from spendlens.plans.exports import EXPORTED_TABLES, export_csv, load_csv
from spendlens.plans.schedule import JOBS, ScheduledRun
from spendlens.plans.setup import SEEDED_TABLES, set_up_tables
from spendlens.queries.defaults import NOW, VENDOR
from spendlens.sources import Snapshot, Warehouse
from spendlens.sources.schemas import ANOMALIES, FORECASTS, PROJECT_COSTS, RUN_LOGS


def table_setup_job(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Run the idempotent setup ``runs`` times on a new warehouse and return row counts per table and day."""
    warehouse = Warehouse.scratch(spark)
    for _ in range(runs):
        set_up_tables(warehouse, Snapshot(spark, data_dir))
    return profiling.count_rows_per_day(
        {spec: warehouse.read(spec) for spec in SEEDED_TABLES}
    )


def csv_export_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export six tables to CSV, reload them into the warehouse, and profile the reloaded columns."""
    warehouse = Warehouse.scratch(spark)
    load_csv(export_csv(Snapshot(spark, data_dir), warehouse), warehouse)
    return profiling.profile_columns(
        {spec.name: warehouse.read(spec) for spec in EXPORTED_TABLES}
    )


def scheduled_run_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    vendor: str = VENDOR,
    pause_after: int = 2,
) -> DataFrame:
    """Run the scheduled pipeline and return a summary of the results per project.

    The run stops after ``pause_after`` jobs, then a new instance resumes it, restoring progress from the run log alone.
    """
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark).load(
        snapshot, PROJECT_COSTS, ANOMALIES, FORECASTS, RUN_LOGS
    )
    ScheduledRun(snapshot, warehouse, vendor, now).run(JOBS[:pause_after])
    resumed_run = ScheduledRun(snapshot, warehouse, vendor, now)
    resumed_run.run()
    return resumed_run.outcome_per_project()
