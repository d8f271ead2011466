"""Aggregate the cost table into one daily time series per project.

Both functions partially aggregate before the shuffle. Even the largest project ends up with just one row per
calendar day, which makes per-project windows and models safe at any data volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import COSTS, money_sum
from spendlens.operators.costs import PROJECT_DAY


def daily_costs(costs: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Sum the three cost columns per project and day, with the region and compute type of the highest-cost row.

    If ``only`` is given, restrict the result to its project-days. Selecting the highest-cost row requires a sort
    aggregate, so a hash aggregate reduces the rows first.
    """
    subtotals = costs.groupBy(*PROJECT_DAY, "region", "compute_type").agg(
        *map(money_sum, COSTS), F.max("total_cost").alias("largest")
    )
    if only is not None:
        # Spark pushes this semi-join down to the scan if the project-day list is small enough to broadcast.
        subtotals = subtotals.join(
            only.select(*PROJECT_DAY).distinct(), PROJECT_DAY, "left_semi"
        )
    return (
        subtotals.groupBy(*PROJECT_DAY)
        .agg(
            *map(money_sum, COSTS),
            F.expr("max(struct(largest, region, compute_type)) AS costliest"),
        )
        .selectExpr(*PROJECT_DAY, *COSTS, "costliest.region", "costliest.compute_type")
    )


def daily_cost_series(costs: DataFrame) -> DataFrame:
    """Build the daily series for model training from rows with a non-null total. Missing days are not filled."""
    cost_sums = [money_sum(f"coalesce({cost_col}, 0)", cost_col) for cost_col in COSTS]
    return costs.filter("total_cost IS NOT NULL").groupBy(*PROJECT_DAY).agg(*cost_sums)
