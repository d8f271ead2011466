"""Usage missed by the regular refresh: late-arriving records and records without a project tag."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_last_days, utc_day
from spendlens.functions.money import COSTS, UNROUNDED_MONEY, money_sum
from spendlens.operators.costs import PROJECT_DAY
from spendlens.operators.extraction import extract_tags
from spendlens.operators.pricing import price_usage
from spendlens.operators.skew import join_summary
from spendlens.operators.validation import USAGE_REJECT_RULES, filter_valid_rows

_CLUSTER_KEY = ["workspace_id", "cluster_id"]
_PRICING_REJECT_RULES = {
    reason: condition
    for reason, condition in USAGE_REJECT_RULES.items()
    if reason != "null_project"
}


def summarize_late_usage(
    priced_usage: DataFrame, as_of: date, days: int = 7
) -> DataFrame:
    """Aggregate valid records ingested over ``days`` days late, per project-day before the lookback window."""
    is_late = ~date_in_last_days("usage_date", as_of, days) & (
        utc_day("ingested_at") > F.date_add("usage_date", days)
    )
    late_usage = filter_valid_rows(priced_usage.filter(is_late), USAGE_REJECT_RULES)
    return late_usage.groupBy(*PROJECT_DAY).agg(
        F.count("*").alias("late_records"),
        F.sum("dbu_cost").cast(UNROUNDED_MONEY).alias("late_cost"),
    )


def costs_with_backfills(costs: DataFrame, backfills: DataFrame) -> DataFrame:
    """Return each project-day's row count, costs, total before any backfill, and late usage already backfilled."""
    applied_backfills = backfills.groupBy(*PROJECT_DAY).agg(
        F.min_by("old_total_cost", "late_records").alias("original_cost"),
        F.max("late_records").alias("late_records"),
        F.max_by("late_cost", "late_records").alias("late_cost"),
    )
    daily_costs = costs.groupBy(*PROJECT_DAY).agg(
        F.count("*").alias("row_count"), *map(money_sum, COSTS)
    )
    return daily_costs.join(applied_backfills, PROJECT_DAY, "left").selectExpr(
        *daily_costs.columns,
        "IF(late_records IS NULL, total_cost, original_cost) AS previous_total_cost",
        "coalesce(late_records, 0) AS late_records",
        "coalesce(late_cost, 0) AS late_cost",
    )


def infer_cluster_owners(billing: DataFrame) -> DataFrame:
    """Return the most frequent ``project_id`` in each cluster's tagged records, breaking ties by the smallest id."""
    project_counts = (
        extract_tags(billing)
        .select(*_CLUSTER_KEY, "project_id")
        .dropna()
        .groupBy(*_CLUSTER_KEY, "project_id")
        .count()
    )
    return project_counts.groupBy(*_CLUSTER_KEY).agg(
        F.expr("min(struct(-count, project_id)).project_id AS project_id")
    )


def recover_untagged(billing: DataFrame, config: DataFrame) -> DataFrame:
    """Attribute valid untagged usage to its cluster's owner (null if unknown), aggregated per day and workspace.

    Both sides are pre-aggregated per cluster to avoid join skew, so a busy cluster contributes only one row per day.
    """
    untagged = filter_valid_rows(
        price_usage(billing, config).filter("project_id IS NULL"), _PRICING_REJECT_RULES
    )
    by_cluster = untagged.groupBy("usage_date", *_CLUSTER_KEY).agg(
        F.count("*").alias("record_count"), F.sum("dbu_cost").alias("dbu_cost")
    )
    attributed_usage = join_summary(
        by_cluster, infer_cluster_owners(billing), _CLUSTER_KEY
    )
    return attributed_usage.groupBy(*PROJECT_DAY, "workspace_id").agg(
        F.sum("record_count").alias("record_count"),
        F.sum("dbu_cost").cast(UNROUNDED_MONEY).alias("dbu_cost"),
    )
