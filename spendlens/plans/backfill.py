"""Backfill job: process late-arriving usage that the scheduled refresh missed."""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import as_utc, timestamp_lit, date_isin
from spendlens.functions.money import UNROUNDED_MONEY, money_sum
from spendlens.operators.cost_changes import compare_costs, extract_new_costs
from spendlens.operators.costs import PROJECT_DAY, allocate_costs, preaggregate_usage
from spendlens.operators.extraction import extract_charges
from spendlens.operators.missed_usage import summarize_late_usage
from spendlens.operators.pricing import price_usage
from spendlens.operators.skew import broadcast_if_small, join_summary
from spendlens.operators.validation import valid_charges, valid_usage
from spendlens.plans.archive import BACKFILL_JOB, last_archived_day
from spendlens.plans.costs import COMPARISON_SCHEMA
from spendlens.plans.run_log import logged_stage
from spendlens.session import written
from spendlens.sources import TableSource, Warehouse, schemas
from spendlens.sources.staging import resume_interrupted_publish, publish_staged

logger = logging.getLogger(__name__)

# A project-day needs another backfill whenever it has more late records than when it was last rebuilt.
_BACKFILL_KEY = [*PROJECT_DAY, "late_records"]
_REBUILD_SCHEMA = (
    f"{COMPARISON_SCHEMA}, late_records BIGINT, late_cost {UNROUNDED_MONEY}"
)


def backfill_late_usage(
    feeds: TableSource,
    warehouse: Warehouse,
    as_of: date,
    vendor: str,
    days: int = 7,
    now: datetime | None = None,
    record_changes: bool = False,
) -> int:
    """Rebuild the project-days that received usage after leaving the refresh's lookback window of ``days`` days.

    Returns their count. Each is recorded with its old and new total, and with ``record_changes`` also row by row in
    the change table. Both states are staged before any table is modified, so the old state survives a restart.
    """
    staging_dir = warehouse.job_staging(BACKFILL_JOB)
    commit_batch = partial(_store_rebuild, warehouse, record_changes)
    with logged_stage(warehouse, BACKFILL_JOB) as stage:
        resume_interrupted_publish(staging_dir, _REBUILD_SCHEMA, commit_batch)
        priced_usage = price_usage(
            feeds.read(schemas.BILLING_USAGE), feeds.read(schemas.WORKSPACE_CONFIG)
        )
        pending = _find_pending_backfills(
            summarize_late_usage(priced_usage, as_of, days), warehouse
        )
        costs_table = warehouse.table(schemas.PROJECT_COSTS)
        if dates := costs_table.days_of(pending):
            pending = broadcast_if_small(pending)

            def filter_affected(df: DataFrame) -> DataFrame:
                return join_summary(
                    df.filter(date_isin("usage_date", dates)),
                    pending,
                    PROJECT_DAY,
                    "left_semi",
                )

            start_date, end_date = min(dates), max(dates)
            charge_totals = extract_charges(
                feeds.read(schemas.INFRA_CHARGES),
                vendor,
                end_date,
                (end_date - start_date).days,
            )
            new_costs = allocate_costs(
                preaggregate_usage(filter_affected(valid_usage(priced_usage))),
                filter_affected(valid_charges(charge_totals)),
            )
            rebuild = join_summary(
                compare_costs(filter_affected(costs_table.read()), new_costs),
                pending,
                PROJECT_DAY,
                "inner",
            )
            stage.rows = publish_staged(
                staging_dir,
                rebuild.withColumn("changed_at", timestamp_lit(as_utc(now))),
                commit_batch,
            )
    return stage.rows


def _find_pending_backfills(late_usage: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the project-days whose late usage has not been backfilled yet, excluding archived days."""
    completed = warehouse.table(schemas.COST_BACKFILLS).read()
    pending = written(late_usage.join(completed, _BACKFILL_KEY, "left_anti"))
    if (archive_cutoff := last_archived_day(warehouse)) is None:
        return pending
    is_archived = F.col("usage_date") <= F.lit(archive_cutoff)
    if archived_count := pending.filter(is_archived).count():
        logger.warning(
            "%d project-days have late usage, but were archived and cannot be rebuilt.",
            archived_count,
        )
    return pending.filter(~is_archived)


def _store_rebuild(
    warehouse: Warehouse, record_changes: bool, rebuild: DataFrame
) -> int:
    """Idempotently upsert the rebuilt costs and record the backfills and, optionally, the row-level changes."""
    costs_table = warehouse.table(schemas.PROJECT_COSTS)
    dates = costs_table.days_of(rebuild)
    new_costs = extract_new_costs(rebuild).selectExpr(
        "*", "changed_at AS created_at", "changed_at AS updated_at"
    )
    costs_table.upsert(new_costs, PROJECT_DAY, days=dates)
    if record_changes:
        changes_table = warehouse.table(schemas.COST_CHANGES)
        changes_table.append_new(
            rebuild.filter("change_type IS NOT NULL"), list(changes_table.spec.columns)
        )
    by_backfill = rebuild.groupBy(
        *_BACKFILL_KEY, "late_cost", F.col("changed_at").alias("booked_at")
    )
    totals = by_backfill.agg(money_sum("old_total_cost"), money_sum("new_total_cost"))
    return warehouse.table(schemas.COST_BACKFILLS).append_new(
        totals, _BACKFILL_KEY, dates
    )
