"""Monthly rollups that replace cost rows past their retention period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import COSTS, money_sum
from spendlens.operators.frames import union_by_name

ARCHIVE_KEY = ["project_id", "cost_month", "team", "environment"]

_ARCHIVED_COSTS = [f"archived_{cost}" for cost in COSTS]


def merge_into_archive(archive: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the archive with the row counts and amounts from ``costs`` added to its monthly totals."""
    new_entries = _add_cost_month(costs).selectExpr(
        *ARCHIVE_KEY,
        "1L AS archived_rows",
        *(f"{cost} AS archived_{cost}" for cost in COSTS),
        "usage_date AS last_usage_date",
    )
    return (
        union_by_name([archive, new_entries])
        .groupBy(*ARCHIVE_KEY)
        .agg(
            F.sum("archived_rows").alias("archived_rows"),
            *map(money_sum, _ARCHIVED_COSTS),
            F.max("last_usage_date").alias("last_usage_date"),
        )
    )


def compare_archived_and_live(archive: DataFrame, costs: DataFrame) -> DataFrame:
    """Return archived and live monthly totals per archive key. The two add up to the total spend."""
    live_costs = _add_cost_month(costs).selectExpr(
        *ARCHIVE_KEY, "true AS is_kept", "total_cost"
    )
    return (
        union_by_name([archive, live_costs])
        .groupBy(*ARCHIVE_KEY)
        .agg(
            F.expr("coalesce(sum(archived_rows), 0) AS archived_rows"),
            *map(money_sum, _ARCHIVED_COSTS),
            F.count("is_kept").alias("kept_rows"),
            money_sum("total_cost", "kept_total_cost"),
        )
    )


def _add_cost_month(costs: DataFrame) -> DataFrame:
    return costs.withColumn("cost_month", F.trunc("usage_date", "month"))
