"""Approximate metrics for fast dashboards. They shuffle bounded-size sketches instead of raw values.

Distinct counts use theta sketches. They are exact up to ``2 ** precision`` values, have a standard error of
``2 ** (-precision / 2)`` above that, and are unaffected by input order or duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import utc_day, week_start
from spendlens.functions.money import money_sum


def regional_footprint(costs: DataFrame, precision: int = 14) -> DataFrame:
    """Aggregate cost and approximate project and cluster counts per region and week; a null week means all time."""
    weekly = costs.groupBy("region", week_start("usage_date").alias("week")).agg(
        money_sum("total_cost"),
        _build_sketch("project_id", precision),
        _build_sketch("cluster_id", precision),
    )
    return (
        weekly.selectExpr("*", "explode(array(week, NULL)) AS week_start")
        .groupBy("region", "week_start")
        .agg(
            money_sum("total_cost"),
            _estimate_distinct_count("project_id", precision).alias("approx_projects"),
            _estimate_distinct_count("cluster_id", precision).alias("approx_clusters"),
        )
    )


def rolling_active_users(
    audit: DataFrame, days: int = 30, precision: int = 14
) -> DataFrame:
    """Return the event count and approximate daily and trailing ``days``-day active users for each day with events."""
    daily = audit.groupBy(utc_day("accessed_at").alias("day")).agg(
        F.count("*").alias("events"), _build_sketch("user_id", precision)
    )
    return (
        daily.selectExpr("*", "theta_sketch_estimate(user_id) AS users")
        .selectExpr("*", f"explode(sequence(day, day + {days - 1})) AS access_date")
        .groupBy("access_date")
        .agg(
            F.expr("max(events) FILTER (WHERE day = access_date) AS event_count"),
            F.expr("max(users) FILTER (WHERE day = access_date) AS approx_daily_users"),
            _estimate_distinct_count("user_id", precision).alias(
                f"approx_{days}d_users"
            ),
        )
        .filter("event_count IS NOT NULL")
    )


def run_time_percentiles(logs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p95 and p99 duration per stage, with a relative rank error of at most 1 / ``accuracy``."""
    return (
        logs.filter("execution_time_seconds IS NOT NULL")
        .groupBy("pipeline_name")
        .agg(
            F.count("*").alias("run_count"),
            F.percentile_approx(
                "execution_time_seconds", [0.5, 0.95, 0.99], accuracy
            ).alias("seconds"),
        )
        .selectExpr(
            "pipeline_name",
            "run_count",
            "seconds[0] AS p50_seconds",
            "seconds[1] AS p95_seconds",
            "seconds[2] AS p99_seconds",
        )
    )


def _build_sketch(column: str, precision: int) -> Column:
    """Build a theta sketch of the non-null values. They are hashed first because the sketch ignores empty strings."""
    return F.expr(
        f"theta_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {precision}) AS {column}"
    )


def _estimate_distinct_count(sketch_column: str, precision: int) -> Column:
    return F.expr(
        f"theta_sketch_estimate(theta_union_agg({sketch_column}, {precision}))"
    )
