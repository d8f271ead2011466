"""Cost ETL queries over the raw billing feeds, and the savings recommendations derived from them."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import days_before
from spendlens.functions.money import COSTS, money_sum
from spendlens.operators import (
    costs,
    extraction,
    missed_usage,
    savings,
    series,
    validation,
)
from spendlens.operators.cost_archive import compare_archived_and_live
from spendlens.operators.pricing import price_usage
from spendlens.plans import costs as jobs
from spendlens.plans import statuses
from spendlens.plans.archive import archive_costs
from spendlens.plans.backfill import backfill_late_usage
from spendlens.queries.defaults import NOW, TODAY, VENDOR
from spendlens.sources import Snapshot, Warehouse
from spendlens.sources.schemas import (
    BILLING_USAGE,
    COST_ARCHIVE,
    COST_BACKFILLS,
    COST_CHANGES,
    COST_ROLLUP,
    INFRA_CHARGES,
    PROJECT_COSTS,
    RECOMMENDATIONS,
    REJECTED_ROWS,
    USAGE_EXTRACT,
    WORKSPACE_CONFIG,
)


def cost_etl_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    now: datetime = NOW,
    vendor: str = VENDOR,
) -> DataFrame:
    """Run the cost ETL job for the last week and return the published cost rollup."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_cost_etl(Snapshot(spark, data_dir), warehouse, as_of, vendor, now=now)
    return warehouse.read(COST_ROLLUP).drop("created_at", "updated_at")


def cost_window_refresh_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    now: datetime = NOW,
    vendor: str = VENDOR,
    days: int = 7,
) -> DataFrame:
    """Refresh costs in the lookback window and return the full table's row counts and costs per project and day."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark).load(snapshot, PROJECT_COSTS)
    jobs.refresh_costs(snapshot, warehouse, as_of, vendor, days, now)
    costs_df = warehouse.read(PROJECT_COSTS)
    return costs_df.groupBy(*costs.PROJECT_DAY).agg(
        F.count("*").alias("row_count"), *map(money_sum, COSTS)
    )


def cost_change_feed_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    now: datetime = NOW,
    vendor: str = VENDOR,
    days: int = 7,
) -> DataFrame:
    """Refresh costs in the lookback window and return the change feed of inserts, updates and deletes."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark).load(snapshot, PROJECT_COSTS)
    jobs.refresh_costs_with_changes(snapshot, warehouse, as_of, vendor, days, now)
    return warehouse.read(COST_CHANGES).drop("changed_at")


def late_usage_backfill_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    now: datetime = NOW,
    vendor: str = VENDOR,
    days: int = 7,
) -> DataFrame:
    """Backfill late-arriving usage and return all costs per project and day with backfill details."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark).load(snapshot, PROJECT_COSTS)
    backfill_late_usage(snapshot, warehouse, as_of, vendor, days, now)
    return missed_usage.costs_with_backfills(
        warehouse.read(PROJECT_COSTS), warehouse.read(COST_BACKFILLS)
    )


def cost_archive_job(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, keep_days: int = 90
) -> DataFrame:
    """Archive costs past the retention period and return monthly archived and retained totals.

    Runs once for two days before ``as_of``, then twice for ``as_of``, to exercise incremental and repeated runs.
    """
    warehouse = Warehouse.scratch(spark).load(Snapshot(spark, data_dir), PROJECT_COSTS)
    for run_date in (days_before(as_of, 2), as_of, as_of):
        archive_costs(warehouse, run_date, keep_days)
    return compare_archived_and_live(
        warehouse.read(COST_ARCHIVE), warehouse.read(PROJECT_COSTS)
    )


def untagged_usage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute untagged usage costs to the project inferred from tagged usage on the same cluster."""
    read = Snapshot(spark, data_dir).read
    return missed_usage.recover_untagged(read(BILLING_USAGE), read(WORKSPACE_CONFIG))


def savings_recommendation_job(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, now: datetime = NOW
) -> DataFrame:
    """Write and return a recommendation for each idle cluster and each project with sustained high costs."""
    read = Snapshot(spark, data_dir).read
    return jobs.run_savings_advice(
        read(BILLING_USAGE), read(PROJECT_COSTS), Warehouse.scratch(spark), as_of, now
    )


def advice_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dismiss pending recommendations superseded by newer duplicates and return every recommendation's status."""
    warehouse = Warehouse.scratch(spark).load(
        Snapshot(spark, data_dir), RECOMMENDATIONS
    )
    statuses.update_statuses(
        warehouse,
        statuses.ADVICE,
        savings.dismiss_superseded_recommendations(warehouse.read(RECOMMENDATIONS)),
    )
    return warehouse.read(RECOMMENDATIONS).select(
        "recommendation_id", "project_id", "created_at", "status"
    )


def usage_extract(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, now: datetime = NOW
) -> DataFrame:
    """Write and return the last week's project-tagged usage for active workspaces."""
    read = Snapshot(spark, data_dir).read
    table = Warehouse.scratch(spark).table(USAGE_EXTRACT)
    table.replace(
        extraction.extract_usage(
            read(BILLING_USAGE), read(WORKSPACE_CONFIG), as_of, now
        )
    )
    return table.read()


def usage_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid usage records for all dates, enriched with region, compute type, rate and cost."""
    read = Snapshot(spark, data_dir).read
    return validation.valid_usage(
        price_usage(read(BILLING_USAGE), read(WORKSPACE_CONFIG))
    )


def usage_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid usage for all dates by project, day, region and compute type."""
    return costs.usage_rollup(costs.preaggregate_usage(usage_pricing(spark, data_dir)))


def validation_quarantine(
    spark: SparkSession, data_dir: str, vendor: str = VENDOR
) -> DataFrame:
    """Quarantine all invalid usage records and aggregated charges, and return them with rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    jobs.quarantine_history(Snapshot(spark, data_dir), warehouse, vendor)
    return warehouse.read(REJECTED_ROWS).drop("record")


def usage_attribution_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage by attribution outcome: valid, untagged, inactive workspace or rejected."""
    read = Snapshot(spark, data_dir).read
    return validation.attribution_gaps(read(BILLING_USAGE), read(WORKSPACE_CONFIG))


def infra_attribution_gaps(
    spark: SparkSession, data_dir: str, vendor: str = VENDOR
) -> DataFrame:
    """Summarize vendor charges by attribution outcome: valid, unparseable date, untagged, or negative or null cost."""
    return validation.charge_gaps(_load_charge_sums(spark, data_dir, vendor))


def infra_daily_rollup(
    spark: SparkSession, data_dir: str, vendor: str = VENDOR
) -> DataFrame:
    """Aggregate valid infrastructure charges by project and day."""
    return costs.infra_rollup(_load_valid_charges(spark, data_dir, vendor))


def infra_cost_allocation(
    spark: SparkSession, data_dir: str, vendor: str = VENDOR
) -> DataFrame:
    """Return cluster-level costs for all dates, with infrastructure charges allocated to the cent."""
    usage_df = costs.preaggregate_usage(usage_pricing(spark, data_dir))
    return costs.allocate_costs(
        usage_df, _load_valid_charges(spark, data_dir, vendor)
    ).drop("environment", "team")


def project_daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cost table to one row per project and day."""
    return series.daily_costs(Snapshot(spark, data_dir).read(PROJECT_COSTS))


def pending_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the last week's pending recommendations, ordered by priority and potential savings."""
    return savings.pending_recommendations(
        Snapshot(spark, data_dir).read(RECOMMENDATIONS), as_of
    )


def realized_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each implemented recommendation's estimated savings with the change in its project's daily cost."""
    read = Snapshot(spark, data_dir).read
    return savings.realized_savings(read(RECOMMENDATIONS), read(PROJECT_COSTS))


def _load_charge_sums(spark: SparkSession, data_dir: str, vendor: str) -> DataFrame:
    return extraction.sum_charges(Snapshot(spark, data_dir).read(INFRA_CHARGES), vendor)


def _load_valid_charges(spark: SparkSession, data_dir: str, vendor: str) -> DataFrame:
    return validation.valid_charges(_load_charge_sums(spark, data_dir, vendor))
