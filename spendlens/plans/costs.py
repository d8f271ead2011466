"""ETL jobs that transform the raw feeds into cost tables and savings recommendations."""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from spendlens.functions.dates import as_utc, days_before, timestamp_lit
from spendlens.operators import extraction, savings, validation
from spendlens.operators.cost_changes import compare_costs, extract_new_costs
from spendlens.operators.costs import allocate_costs, combine_costs
from spendlens.operators.pricing import price_usage
from spendlens.plans.archive import CHANGE_FEED_JOB, last_archived_day
from spendlens.plans.run_log import logged_stage
from spendlens.session import checkpoint_dataframe
from spendlens.sources import TableSource, TableSpec, Warehouse, schemas
from spendlens.sources.staging import resume_interrupted_publish, publish_staged
from spendlens.sources.table import FileLayout

logger = logging.getLogger(__name__)

# Write full-sized files that each hold one range of projects, so the published partitions need no later compaction.
_PROJECT_RANGE_LAYOUT = FileLayout(
    lambda df: df.repartitionByRange("usage_date", "project_id", "region")
)
# A run's recommendations all share one date, so repartitioning by date alone would limit write and read parallelism.
_PROJECT_REBALANCE_LAYOUT = FileLayout(lambda df: df.hint("rebalance", "project_id"))
COMPARISON_SCHEMA = f"{schemas.COST_CHANGES.schema}, environment STRING, team STRING"


def run_extraction(
    feeds: TableSource,
    warehouse: Warehouse,
    as_of: date,
    vendor: str,
    days: int = 7,
    now: datetime | None = None,
) -> None:
    """Store the recent usage, the recent charge totals and the valid subset of those totals, for inspection."""
    with logged_stage(warehouse, "usage_extract") as stage:
        billing = feeds.read(schemas.BILLING_USAGE)
        config = feeds.read(schemas.WORKSPACE_CONFIG)
        usage = extraction.extract_usage(billing, config, as_of, as_utc(now), days)
        stage.rows = warehouse.table(schemas.USAGE_EXTRACT).replace(usage)
    with logged_stage(warehouse, "infra_extract") as stage:
        charge_totals = extraction.extract_charges(
            feeds.read(schemas.INFRA_CHARGES), vendor, as_of, days
        )
        stage.rows = warehouse.table(schemas.INFRA_EXTRACT).replace(charge_totals)
    with logged_stage(warehouse, "infra_validate") as stage:
        valid_charges = validation.valid_charges(warehouse.read(schemas.INFRA_EXTRACT))
        stage.rows = warehouse.table(schemas.VALID_INFRA).replace(valid_charges)


def run_cost_etl(
    feeds: TableSource,
    warehouse: Warehouse,
    as_of: date,
    vendor: str,
    days: int = 7,
    now: datetime | None = None,
) -> int:
    """Publish the recent costs per project, day, region and compute type, and derive recommendations from them.

    Returns the number of cost rows published. Older partitions are not changed, but idle cluster detection
    scans the full feed, since the longest-idle clusters have no recent records.
    """
    now = as_utc(now)
    start_date = days_before(as_of, days)
    usage, charges = _validate_feeds(feeds, warehouse, as_of, vendor, days)
    with logged_stage(warehouse, "cost_rollup") as stage:
        costs = _add_audit_timestamps(combine_costs(usage, charges), now)
        stage.rows = _overwrite_partitions_since(
            warehouse, schemas.COST_ROLLUP, costs, start_date, _PROJECT_RANGE_LAYOUT
        )
    run_savings_advice(
        feeds.read(schemas.BILLING_USAGE),
        warehouse.read(schemas.COST_ROLLUP),
        warehouse,
        as_of,
        now,
    )
    return stage.rows


def refresh_costs(
    feeds: TableSource,
    warehouse: Warehouse,
    as_of: date,
    vendor: str,
    days: int = 7,
    now: datetime | None = None,
) -> int:
    """Recompute the trailing days of the cluster-level cost history to pick up late and restated charges.

    Returns the number of cost rows written. A refreshed partition with no new rows ends up empty. Archived days
    are skipped, even if they fall within the ``days`` lookback window.
    """
    days = _clamp_lookback_days(warehouse, as_of, days)
    usage, charges = _validate_feeds(feeds, warehouse, as_of, vendor, days)
    with logged_stage(warehouse, "cost_allocation") as stage:
        costs = _add_audit_timestamps(allocate_costs(usage, charges), as_utc(now))
        stage.rows = _overwrite_partitions_since(
            warehouse, schemas.PROJECT_COSTS, costs, days_before(as_of, days)
        )
    return stage.rows


def refresh_costs_with_changes(
    feeds: TableSource,
    warehouse: Warehouse,
    as_of: date,
    vendor: str,
    days: int = 7,
    now: datetime | None = None,
) -> int:
    """Refresh costs like ``refresh_costs``, and append the added, restated and removed rows to the change table.

    Returns the number of changes recorded. The comparison is staged before either table is modified, and each run
    first resumes any interrupted publish, so the change feed always reconciles the old costs with the new.
    """
    staging_dir = warehouse.job_staging(CHANGE_FEED_JOB)
    commit_batch = partial(_store_comparison, warehouse)
    days = _clamp_lookback_days(warehouse, as_of, days)
    usage, charges = _validate_feeds(feeds, warehouse, as_of, vendor, days)
    with logged_stage(warehouse, CHANGE_FEED_JOB) as stage:
        resume_interrupted_publish(staging_dir, COMPARISON_SCHEMA, commit_batch)
        existing_costs = warehouse.table(schemas.PROJECT_COSTS).read(
            since=days_before(as_of, days)
        )
        comparison = compare_costs(existing_costs, allocate_costs(usage, charges))
        stage.rows = publish_staged(
            staging_dir,
            comparison.withColumn("changed_at", timestamp_lit(as_utc(now))),
            commit_batch,
        )
    return stage.rows


def quarantine_history(feeds: TableSource, warehouse: Warehouse, vendor: str) -> int:
    """Rebuild the quarantine table from the full history of both feeds, and return its row count."""
    priced_usage = price_usage(
        feeds.read(schemas.BILLING_USAGE), feeds.read(schemas.WORKSPACE_CONFIG)
    )
    charge_totals = extraction.sum_charges(feeds.read(schemas.INFRA_CHARGES), vendor)
    rejected_rows = validation.rejected_usage(priced_usage).unionByName(
        validation.rejected_charges(charge_totals)
    )
    return warehouse.table(schemas.REJECTED_ROWS).publish(rejected_rows)


def run_savings_advice(
    billing: DataFrame,
    costs: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    now: datetime | None = None,
    rules: savings.SavingsRules = savings.SavingsRules(),
) -> DataFrame:
    """Return the day's savings recommendations and append the new ones. Existing ones keep their status."""
    now = as_utc(now)
    with logged_stage(warehouse, "savings_advice") as stage:
        recommendations = checkpoint_dataframe(
            savings.recommendations(billing, costs, as_of, now, rules)
        )
        table = warehouse.table(schemas.RECOMMENDATIONS)
        new_recommendations = savings.filter_new_recommendations(
            recommendations,
            table.read(table.stored_among({now.date(), *table.days()})),
            as_of,
            rules,
        )
        stage.rows = table.append(new_recommendations, _PROJECT_REBALANCE_LAYOUT)
    return recommendations


def _clamp_lookback_days(warehouse: Warehouse, as_of: date, days: int) -> int:
    """Return ``days``, reduced if necessary so that the lookback window starts after the last archived day."""
    archive_cutoff = last_archived_day(warehouse)
    if archive_cutoff is None or archive_cutoff < days_before(as_of, days):
        return days
    logger.warning("Costs up to %s are archived and are not refreshed.", archive_cutoff)
    return (as_of - archive_cutoff).days - 1


def _validate_feeds(
    feeds: TableSource, warehouse: Warehouse, as_of: date, vendor: str, days: int
) -> tuple[DataFrame, DataFrame]:
    """Read the recent usage and charges once, quarantine the invalid rows and return the valid ones."""
    start_date = days_before(as_of, days)
    with logged_stage(warehouse, "feed_validation") as stage:
        priced_usage = price_usage(
            feeds.read(schemas.BILLING_USAGE, start_date),
            feeds.read(schemas.WORKSPACE_CONFIG),
        )
        charge_totals = checkpoint_dataframe(
            extraction.extract_charges(
                feeds.read(schemas.INFRA_CHARGES), vendor, as_of, days
            )
        )
        usage, rejected_usage = validation.split_valid_and_rejected_usage(priced_usage)
        charges = validation.valid_charges(charge_totals)
        record_counts = usage.select("copies").union(charges.selectExpr("1L"))
        stage.rows = record_counts.selectExpr("coalesce(sum(copies), 0)").first()[0]
    with logged_stage(warehouse, "feed_quarantine") as stage:
        rejected_rows = rejected_usage.unionByName(
            validation.rejected_charges(charge_totals)
        )
        stage.rows = _overwrite_partitions_since(
            warehouse, schemas.REJECTED_ROWS, rejected_rows, start_date
        )
    return usage, charges


def _store_comparison(warehouse: Warehouse, comparison: DataFrame) -> int:
    """Idempotently record the changes and write the new costs."""
    changes_table = warehouse.table(schemas.COST_CHANGES)
    costs_table = warehouse.table(schemas.PROJECT_COSTS)
    change_count = changes_table.append_new(
        comparison.filter("change_type IS NOT NULL"), list(changes_table.spec.columns)
    )
    new_costs = extract_new_costs(comparison).selectExpr(
        "*", "changed_at AS created_at", "changed_at AS updated_at"
    )
    costs_table.publish(new_costs, costs_table.days_of(comparison))
    return change_count


def _overwrite_partitions_since(
    warehouse: Warehouse,
    spec: TableSpec,
    df: DataFrame,
    start_date: date,
    layout: FileLayout | None = None,
) -> int:
    table = warehouse.table(spec)
    return table.publish(df, table.days(since=start_date), layout)


def _add_audit_timestamps(costs: DataFrame, now: datetime) -> DataFrame:
    return costs.withColumns(
        {"created_at": timestamp_lit(now), "updated_at": timestamp_lit(now)}
    )
