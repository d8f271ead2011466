"""Cost driver analysis: the workspaces and compute types with the largest cost changes for each anomaly."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import MONEY, money_sum
from spendlens.operators.costs import PROJECT_DAY
from spendlens.operators.skew import (
    SMALL_GROUP_ROWS,
    GroupStrategy,
    join_summary,
    apply_per_group,
)

_DRIVER_KEY = ["workspace_id", "compute_type"]
_MAX_BASELINE_DAYS = 63


def compute_cost_drivers(
    anomalies: DataFrame,
    costs: DataFrame,
    baseline_days: int = 7,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compare each anomalous project-day's cost per workspace and compute type with its prior ``baseline_days`` mean.

    The mean covers only days on which the project has a non-null cost, and is rounded to cents. Rank 1 is the
    largest absolute change, and ties share a rank. Anomalies are deduplicated by project-day.
    """
    if not 1 <= baseline_days <= _MAX_BASELINE_DAYS:
        raise ValueError(f"The baseline must span 1 to {_MAX_BASELINE_DAYS} days.")
    sums = (
        _sum_lookback_costs(
            anomalies.select(*PROJECT_DAY).distinct(), costs, baseline_days
        )
        .groupBy(*PROJECT_DAY, *_DRIVER_KEY)
        .agg(
            money_sum("IF(age = 0, total_cost, 0)", "day_cost"),
            money_sum("IF(age > 0, total_cost, 0)", "earlier_cost"),
            # Encode days as a 64-bit mask so they can be merged across a project's groups without a distinct count.
            F.expr("bit_or(IF(age > 0, shiftleft(1L, age), 0L)) AS earlier_days"),
        )
    )
    return apply_per_group(sums, PROJECT_DAY, _rank_changes, small_group_rows)


def _sum_lookback_costs(
    project_days: DataFrame, costs: DataFrame, baseline_days: int
) -> DataFrame:
    """Return daily totals and their ``age`` in days for each lookback window, reading only the required date range."""
    lookback_dates = project_days.selectExpr(
        "*", f"explode(sequence(0, {baseline_days})) AS age"
    ).selectExpr("*", "usage_date - age AS cost_date")
    start_date, end_date = project_days.selectExpr(
        f"min(usage_date) - {baseline_days}", "max(usage_date)"
    ).first()
    daily_totals = (
        costs.filter(
            F.col("usage_date").between(F.lit(start_date), F.lit(end_date))
            & F.isnotnull("total_cost")
        )
        .groupBy("project_id", F.col("usage_date").alias("cost_date"), *_DRIVER_KEY)
        .agg(money_sum("total_cost"))
    )
    return join_summary(
        daily_totals, lookback_dates, ["project_id", "cost_date"], "inner"
    )


def _rank_changes(sums: DataFrame, project_days: GroupStrategy) -> DataFrame:
    baseline_sql = (
        "coalesce(round(try_divide(earlier_cost, bit_count(priced_days)), 2), 0)"
    )
    changes = (
        project_days.with_totals(sums, priced_days=F.bit_or("earlier_days"))
        .selectExpr(
            *PROJECT_DAY,
            *_DRIVER_KEY,
            "day_cost",
            f"CAST({baseline_sql} AS {MONEY}) AS baseline_cost",
        )
        .selectExpr("*", f"CAST(day_cost - baseline_cost AS {MONEY}) AS cost_change")
    )
    numbered = project_days.with_position(
        changes.withColumn("magnitude", F.abs("cost_change")), [F.desc("magnitude")]
    )
    tie_groups = replace(project_days, keys=[*PROJECT_DAY, "magnitude"])
    ranked = tie_groups.with_totals(numbered, ahead=F.min("position"))
    return ranked.selectExpr(*changes.columns, "int(ahead + 1) AS driver_rank")
