"""Compute project costs from validated usage and infrastructure charges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import MONEY, UNROUNDED_MONEY, money_sum
from spendlens.operators.frames import union_by_name
from spendlens.operators.pricing import UNKNOWN_TYPE
from spendlens.operators.skew import SMALL_GROUP_ROWS, GroupStrategy, apply_per_group

PROJECT_DAY = ["project_id", "usage_date"]
ROLLUP_KEY = [*PROJECT_DAY, "region", "compute_type"]
_RESOURCE_KEY = ["workspace_id", "region", "compute_type", "cluster_id"]
COST_KEY = [*PROJECT_DAY, *_RESOURCE_KEY]


def preaggregate_usage(usage: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate usage by cluster, day, tags and ``extra_keys``, with the record count in ``copies``.

    The functions below return the same results faster on pre-aggregated input: selecting tags forces a
    sort-based aggregation, while this step only needs a hash aggregation.
    """
    return usage.groupBy(
        *PROJECT_DAY, *_RESOURCE_KEY, "environment", "team", *extra_keys
    ).agg(F.sum("dbu_cost").alias("dbu_cost"), F.count("*").alias("copies"))


def usage_rollup(usage: DataFrame) -> DataFrame:
    """Aggregate unrounded compute cost and distinct cluster counts per project, day, region and compute type."""
    totals = usage.groupBy(*ROLLUP_KEY).agg(
        *usage_aggregates(), _pick_representative_tags()
    )
    return totals.select("*", "tags.*").drop("tags")


def usage_aggregates() -> list[Column]:
    return [
        F.expr(f"CAST(sum(dbu_cost) AS {UNROUNDED_MONEY}) AS dbu_cost"),
        F.expr("count(DISTINCT cluster_id) AS active_clusters"),
    ]


def infra_rollup(charges: DataFrame) -> DataFrame:
    """Sum infrastructure cost per project and day, keeping one representative environment."""
    return charges.groupBy(*PROJECT_DAY).agg(
        money_sum("infra_cost"), F.min("environment").alias("environment")
    )


def combine_costs(usage: DataFrame, charges: DataFrame) -> DataFrame:
    """Join each ``usage_rollup`` row with the full infrastructure cost of its project-day.

    ``infra_cost`` is repeated and must not be summed across rows; use ``allocate_costs`` for additive costs.
    """
    infra_costs = infra_rollup(charges).drop("environment")
    return (
        usage_rollup(usage)
        .join(infra_costs, PROJECT_DAY, "left")
        .withColumn("infra_cost", F.expr("coalesce(infra_cost, 0)"))
        .withColumn(
            "total_cost", F.expr(f"CAST(dbu_cost + infra_cost AS {UNROUNDED_MONEY})")
        )
    )


def allocate_costs(
    usage: DataFrame, charges: DataFrame, small_group_rows: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Return cluster-level costs, allocating each project-day's infrastructure charge exactly to the cent.

    Allocation is proportional to compute cost, or even if all compute costs are zero. A charge on a day without usage
    gets its own row. Project-days with more than ``small_group_rows`` rows are ranked across multiple tasks.
    """
    cluster_costs = (
        usage.groupBy(*PROJECT_DAY, *_RESOURCE_KEY)
        .agg(money_sum("dbu_cost"), _pick_representative_tags())
        .select(*PROJECT_DAY, *_RESOURCE_KEY, "dbu_cost", "tags.*")
    )
    daily_charges = infra_rollup(charges).selectExpr(
        *PROJECT_DAY,
        f"'{UNKNOWN_TYPE}' AS compute_type",
        "CAST(100 * infra_cost AS BIGINT) AS charge",
    )
    return apply_per_group(
        union_by_name([cluster_costs, daily_charges]),
        PROJECT_DAY,
        _apportion_charges,
        small_group_rows,
    )


def _apportion_charges(rows: DataFrame, days: GroupStrategy) -> DataFrame:
    """Apply the largest remainder method: round each share down to whole cents, then distribute the remaining cents."""
    with_totals = days.with_totals(
        rows,
        day_charge=F.sum("charge"),
        day_cost=F.sum("dbu_cost"),
        clusters=F.count("dbu_cost"),
    )
    shares = (
        with_totals.filter("charge IS NULL OR clusters = 0")
        .selectExpr(
            "*",
            "CAST(IF(day_cost > 0, 100 * dbu_cost, 1) AS DECIMAL(18,0)) * coalesce(day_charge, 0) AS claim",
            "CAST(IF(day_cost > 0, 100 * day_cost, greatest(clusters, 1)) AS DECIMAL(20,0)) AS weights",
        )
        .selectExpr("*", "claim DIV weights AS cents", "claim % weights AS remainder")
    )
    ranked = days.with_position(
        days.with_totals(shares, shared=F.sum("cents")),
        [F.desc("remainder"), *_RESOURCE_KEY],
    )
    return ranked.selectExpr(
        *PROJECT_DAY,
        *_RESOURCE_KEY,
        "coalesce(dbu_cost, 0) AS dbu_cost",
        f"CAST(0.01 * (cents + IF(position < day_charge - shared, 1, 0)) AS {MONEY}) AS infra_cost",
        "environment",
        "team",
    ).withColumn("total_cost", F.expr(f"CAST(dbu_cost + infra_cost AS {MONEY})"))


def _pick_representative_tags() -> Column:
    """Deterministically select the environment and team from a single row, preferring non-null tags."""
    return F.expr("max(struct(environment, team)) AS tags")
