"""Rebuild and incrementally refresh the daily and weekly cost summary tables."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import (
    as_utc,
    days_before,
    timestamp_lit,
    date_isin,
    get_week_dates,
)
from spendlens.operators.cost_reports import daily_summary, weekly_summary
from spendlens.operators.frames import create_single_row_df
from spendlens.sources import Warehouse
from spendlens.sources.schemas import (
    DAILY_SUMMARY,
    PROJECT_COSTS,
    SUMMARY_PROGRESS,
    WEEKLY_SUMMARY,
    WEEKLY_SUMMARY_START,
)


def rebuild_summaries(
    costs: DataFrame, warehouse: Warehouse, as_of: date, weekly_days: int = 90
) -> None:
    """Rebuild both summaries from scratch. The weekly summary uses a lookback of ``weekly_days`` days."""
    warehouse.table(DAILY_SUMMARY).publish(daily_summary(costs))
    warehouse.table(WEEKLY_SUMMARY).publish(weekly_summary(costs, as_of, weekly_days))
    _save_weekly_summary_start(warehouse, days_before(as_of, weekly_days))


def get_changed_days(costs: DataFrame, since: datetime) -> set[date]:
    """Return the usage dates of cost rows updated at or after ``since``."""
    changed_costs = costs.filter(F.col("updated_at") >= timestamp_lit(since))
    return {
        row.usage_date
        for row in changed_costs.select("usage_date").distinct().collect()
    }


def get_out_of_sync_days(warehouse: Warehouse) -> set[date]:
    """Return days that were never summarised or whose costs were deleted, which an ``updated_at`` filter can miss."""
    return warehouse.table(DAILY_SUMMARY).days() ^ warehouse.table(PROJECT_COSTS).days()


def refresh_summaries(
    costs: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    days: set[date],
    weekly_days: int = 90,
) -> int:
    """Recompute only the given ``days`` and their weeks, and drop weeks older than the lookback window.

    Any of ``days`` with no remaining cost rows is removed from the summaries. If the window start has changed, its
    week is also recomputed, and any newly covered earlier weeks are backfilled. Returns the number of daily rows
    written.
    """
    weekly_table = warehouse.table(WEEKLY_SUMMARY)
    window_start = days_before(as_of, weekly_days)
    previous_window = warehouse.read(WEEKLY_SUMMARY_START).first()
    window_moved = not previous_window or previous_window.first_day != window_start
    num_backfill_days = (
        max((previous_window.first_day - window_start).days, 0)
        if previous_window
        else 0
    )
    boundary_days = (
        {window_start + timedelta(days=i) for i in range(num_backfill_days + 1)}
        if window_moved
        else set()
    )
    if weeks := [get_week_dates(day) for day in days | boundary_days]:
        affected_costs = costs.filter(
            date_isin("usage_date", {day for week in weeks for day in week})
        )
        weekly_table.publish(
            weekly_summary(affected_costs, as_of, weekly_days),
            {week[0] for week in weeks},
        )
    weekly_table.expire(before=get_week_dates(window_start)[0])
    if window_moved:
        _save_weekly_summary_start(warehouse, window_start)
    # Write the daily summary last, because a restarted run uses its partitions to find unprocessed days.
    daily = daily_summary(costs.filter(date_isin("usage_date", days)))
    return warehouse.table(DAILY_SUMMARY).publish(daily, days) if days else 0


def refresh_stored_summaries(
    warehouse: Warehouse, as_of: date, changed_since: datetime
) -> int:
    """Sync the summaries with the stored costs and return the number of daily rows written."""
    costs = warehouse.read(PROJECT_COSTS)
    return refresh_summaries(
        costs,
        warehouse,
        as_of,
        get_changed_days(costs, changed_since) | get_out_of_sync_days(warehouse),
    )


def refresh_summaries_incrementally(warehouse: Warehouse, now: datetime) -> int:
    """Refresh from the last successful run's watermark, picking up costs missed by skipped or failed runs."""
    now = as_utc(now)
    watermark = (
        warehouse.read(SUMMARY_PROGRESS)
        .selectExpr("unix_seconds(summarised_at) AS seconds")
        .first()
    )
    if watermark:
        row_count = refresh_stored_summaries(
            warehouse,
            now.date(),
            min(now, datetime.fromtimestamp(watermark.seconds, UTC)),
        )
    else:
        costs = warehouse.table(PROJECT_COSTS)
        row_count = refresh_summaries(
            costs.read(),
            warehouse,
            now.date(),
            costs.days() | get_out_of_sync_days(warehouse),
        )
    warehouse.table(SUMMARY_PROGRESS).replace(
        create_single_row_df(warehouse.spark, summarised_at=now)
    )
    return row_count


def _save_weekly_summary_start(warehouse: Warehouse, window_start: date) -> None:
    warehouse.table(WEEKLY_SUMMARY_START).replace(
        create_single_row_df(warehouse.spark, first_day=window_start)
    )
