"""Archive job: roll up old cost rows by month, so that chargeback totals remain after the detail rows expire."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import days_before
from spendlens.operators.cost_archive import merge_into_archive
from spendlens.operators.frames import union_by_name
from spendlens.plans.run_log import logged_stage
from spendlens.sources import Warehouse
from spendlens.sources.schemas import COST_ARCHIVE, PROJECT_COSTS
from spendlens.sources.staging import (
    resume_interrupted_publish,
    publish_staged,
    read_staged_copy,
    unsettled_copies,
)

# Jobs that stage cost rows and, if interrupted, publish them on their next run.
BACKFILL_JOB = "late_usage_backfill"
CHANGE_FEED_JOB = "cost_change_feed"

_JOB_NAME = "cost_archive"
_DAY_SCHEMA = "usage_date DATE"
# A staged batch holds the expiring cost rows (non-null usage date) and the updated archive rows for their months.
_STAGED_MOVE_SCHEMA = ", ".join(
    map(" ".join, (PROJECT_COSTS.stored_columns | COST_ARCHIVE.stored_columns).items())
)


def archive_costs(warehouse: Warehouse, as_of: date, keep_days: int = 90) -> int:
    """Archive and delete cost rows dated more than ``keep_days`` before ``as_of``, and return their count.

    The batch is staged before either table is modified. It holds the archive's new totals rather than deltas, so
    resuming after an interruption does not double count. Only the expiring days and their months are read.

    Days with pending writes from an interrupted backfill or refresh are skipped until that job has been rerun.
    """
    with logged_stage(warehouse, _JOB_NAME) as stage:
        resume_archiving(warehouse)
        costs_table = warehouse.table(PROJECT_COSTS)
        archive_table = warehouse.table(COST_ARCHIVE)
        expired_days = {
            day
            for day in costs_table.days()
            if day and day < days_before(as_of, keep_days)
        }
        if days := expired_days - _get_staged_days(warehouse):

            def commit_batch(batch: DataFrame) -> int:
                archived_count = _write_archive_totals(warehouse, batch).count()
                costs_table.drop_days(days)
                return archived_count

            expiring_costs = costs_table.read(days)
            months = archive_table.stored_among(day.replace(day=1) for day in days)
            batch = union_by_name(
                [
                    expiring_costs,
                    merge_into_archive(archive_table.read(months), expiring_costs),
                ]
            )
            stage.rows = publish_staged(
                warehouse.job_staging(_JOB_NAME), batch, commit_batch
            )
    return stage.rows


def resume_archiving(warehouse: Warehouse) -> None:
    """Resume an interrupted archive run. Only staged rows are deleted, as their partitions may have gained new rows."""

    def commit_batch(batch: DataFrame) -> None:
        archived_costs = _write_archive_totals(warehouse, batch)
        costs_table = warehouse.table(PROJECT_COSTS)
        days = costs_table.days_of(archived_costs)
        costs_table.rewrite(costs_table.read(days).exceptAll(archived_costs), days)

    resume_interrupted_publish(
        warehouse.job_staging(_JOB_NAME), _STAGED_MOVE_SCHEMA, commit_batch
    )


def last_archived_day(warehouse: Warehouse) -> date | None:
    """Costs up to this day are in the archive. Rebuilding them from the feeds would count them twice."""
    if not (warehouse.root / COST_ARCHIVE.name).exists():
        return None
    resume_archiving(warehouse)
    archive_table = warehouse.table(COST_ARCHIVE)
    months = archive_table.days()
    return (
        archive_table.read([max(months)]).agg(F.max("last_usage_date")).first()[0]
        if months
        else None
    )


def _get_staged_days(warehouse: Warehouse) -> set[date]:
    """Return the dates of staged cost rows. If archived now, they would be written again and double counted."""
    costs_table = warehouse.table(PROJECT_COSTS)
    staging_dirs = map(warehouse.job_staging, (BACKFILL_JOB, CHANGE_FEED_JOB))
    pending_copies = [
        copy
        for staging_dir in staging_dirs
        for copy in unsettled_copies(staging_dir, _DAY_SCHEMA)
    ]
    return {
        day
        for copy in pending_copies
        for day in costs_table.days_of(read_staged_copy(copy, _DAY_SCHEMA))
    }


def _write_archive_totals(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Write a staged batch's totals to the archive, and return its detail cost rows."""
    archive_table = warehouse.table(COST_ARCHIVE)
    totals = batch.filter("usage_date IS NULL")
    archive_table.publish(totals, archive_table.days_of(totals))
    return batch.filter("usage_date IS NOT NULL").select(*PROJECT_COSTS.columns)
