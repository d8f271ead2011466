"""Summaries and dashboard views of the cost table.

Daily statistics first aggregate cost rows per project and day, so they are not biased by the number
of clusters a project runs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_last_days, date_in_next_days, week_start
from spendlens.functions.money import (
    COSTS,
    sum_as_cents,
    exact_mean,
    money_sum,
    percent_change,
)
from spendlens.functions.statistics import Moments, rolling_mean
from spendlens.operators.anomaly_reports import count_recent_anomalies
from spendlens.operators.costs import PROJECT_DAY
from spendlens.operators.forecast_reports import prediction_totals
from spendlens.operators.frames import union_by_name
from spendlens.operators.series import daily_costs
from spendlens.operators.skew import join_materialized_summary

_REPORT_COST_COLUMNS = ("total_cost", "dbu_cost", "infra_cost")


def daily_summary(costs: DataFrame) -> DataFrame:
    """Aggregate costs and distinct cluster counts per project, day and region."""
    return costs.groupBy(*PROJECT_DAY, "region").agg(
        sum_as_cents(costs, "dbu_cost").alias("total_dbu_cost"),
        sum_as_cents(costs, "infra_cost").alias("total_infra_cost"),
        sum_as_cents(costs, "total_cost").alias("total_cost"),
        F.expr("count(DISTINCT cluster_id) AS active_clusters"),
    )


def weekly_summary(costs: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    """Aggregate recent costs per project, region, compute type and week (starting on Monday)."""
    # Track weekdays in a 7-bit mask to avoid the extra shuffle of a distinct count.
    weekday_bit = "shiftleft(1, weekday(usage_date))"
    priced_day_count = f"bit_count(bit_or(IF(total_cost IS NULL, 0, {weekday_bit})))"
    return (
        _filter_recent_costs(costs, as_of, days)
        .groupBy(
            "project_id",
            "region",
            "compute_type",
            week_start("usage_date").alias("week_start"),
        )
        .agg(
            *[
                sum_as_cents(costs, cost).alias(f"weekly_{cost}")
                for cost in _REPORT_COST_COLUMNS
            ],
            F.try_divide(
                sum_as_cents(costs, "total_cost").cast("double"),
                F.expr(priced_day_count),
            ).alias("avg_daily_cost"),
            F.expr(f"bigint(bit_count(bit_or({weekday_bit}))) AS days_with_data"),
            F.expr("count(DISTINCT cluster_id) AS unique_clusters"),
        )
    )


def cost_trends(costs: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return daily cost per project and region with lags and a rolling mean. Windows count rows, not calendar days."""
    daily_totals = (
        _filter_recent_costs(costs, as_of, days)
        .groupBy("project_id", "region", "usage_date")
        .agg(money_sum("total_cost"))
    )
    return daily_totals.withColumns(_trend_columns("project_id", "region")).drop(
        "rolling_30day_avg"
    )


def trends_with_forecast(
    costs: DataFrame,
    forecasts: DataFrame,
    as_of: date,
    days: int = 30,
    days_ahead: int = 7,
) -> DataFrame:
    """Union each project's recent daily costs, including percent changes and rolling means, with its forecasts."""
    actuals = (
        daily_costs(_filter_recent_costs(costs, as_of, days))
        .selectExpr(
            *PROJECT_DAY,
            "'actual' AS data_type",
            "region",
            "compute_type",
            *_REPORT_COST_COLUMNS,
        )
        .withColumns(_trend_columns("project_id"))
        .withColumn(
            "day_over_day_change_pct", percent_change("total_cost", "prev_day_cost")
        )
        .withColumn(
            "week_over_week_change_pct", percent_change("total_cost", "week_ago_cost")
        )
    )
    predictions = forecasts.filter(
        date_in_next_days("forecast_date", as_of, days_ahead)
    ).selectExpr(
        "project_id",
        "forecast_date AS usage_date",
        "'forecast' AS data_type",
        "predicted_cost AS total_cost",
        "confidence_lower",
        "confidence_upper",
    )
    return union_by_name([actuals, predictions])


def compute_breakdown(costs: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Aggregate recent spend per compute type and region, highest spend first."""
    return (
        _aggregate_spend_and_counts(
            _filter_recent_costs(costs, as_of, days),
            ["compute_type", "region"],
            ["cluster_id"],
        )
        .selectExpr(
            "compute_type",
            "region",
            "total_cost",
            "dbu_cost AS total_dbu_cost",
            "infra_cost AS total_infra_cost",
            "project_count",
            "cluster_id_count AS cluster_count",
            "avg_daily_cost",
        )
        .orderBy(F.desc("total_cost"), "compute_type", "region")
    )


def regional_analysis(costs: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Aggregate recent spend and project, cluster and compute type counts per region, highest spend first."""
    return (
        _aggregate_spend_and_counts(
            _filter_recent_costs(costs, as_of, days),
            ["region"],
            ["cluster_id", "compute_type"],
        )
        .selectExpr(
            "region",
            "project_count",
            "total_cost AS total_cost_7d",
            "dbu_cost AS total_dbu_cost_7d",
            "infra_cost AS total_infra_cost_7d",
            "avg_daily_cost AS avg_daily_cost_per_project",
            "cluster_id_count AS total_clusters",
            "compute_type_count AS compute_types_used",
            "last_day AS last_activity_date",
        )
        .orderBy(F.desc("total_cost_7d"), "region")
    )


def project_summary(
    costs: DataFrame,
    anomalies: DataFrame,
    forecasts: DataFrame,
    as_of: date,
    days: int = 7,
) -> DataFrame:
    """Return recent spend and volatility per project and region, with the project's open anomalies and forecast."""
    anomaly_counts = count_recent_anomalies(
        anomalies.filter("status = 'open'"), as_of, days
    )
    forecast_stats = prediction_totals(
        forecasts.filter(date_in_next_days("forecast_date", as_of, days)), "forecasted"
    ).selectExpr(
        "project_id",
        *[
            f"{statistic}_forecasted_cost"
            for statistic in ("avg", "total", "min", "max")
        ],
    )
    change_pct = percent_change("avg_forecasted_cost", "avg_daily_cost")
    volatility_sql = "IF(cost_stddev > 0 AND avg_daily_cost > 0, 100 * cost_stddev / avg_daily_cost, 0)"
    return (
        _spend_per_project_region(_filter_recent_costs(costs, as_of, days))
        .join(anomaly_counts, "project_id", "left")
        .join(forecast_stats, "project_id", "left")
        .fillna(0, ["anomaly_count", "high_severity_anomalies"])
        .withColumn(
            "forecasted_change_pct",
            F.when(F.col("avg_forecasted_cost") > 0, change_pct),
        )
        .withColumn("cost_volatility_pct", F.expr(volatility_sql))
        .orderBy(F.desc("total_cost_7d"), "project_id", "region")
    )


def project_list(costs: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """List recently active project-region pairs for dashboard filters."""
    return (
        _filter_recent_costs(costs, as_of, days)
        .groupBy("project_id", "region")
        .agg(
            F.expr("max(usage_date) AS last_activity"),
            F.expr("count(DISTINCT usage_date) AS active_days"),
        )
        .orderBy(F.desc("last_activity"), "project_id", "region")
    )


def region_list(costs: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """List recently active regions and their project counts for dashboard filters."""
    return (
        _filter_recent_costs(costs, as_of, days)
        .groupBy("region")
        .agg(
            F.expr("count(DISTINCT project_id) AS project_count"),
            F.expr("max(usage_date) AS last_activity"),
        )
        .orderBy(F.desc("project_count"), "region")
    )


def monthly_chargeback(costs: DataFrame) -> DataFrame:
    """Aggregate monthly spend per team and environment, with its share of the month. Includes untagged spend."""
    with_month = costs.selectExpr("*", "trunc(usage_date, 'month') AS cost_month")
    team_totals = with_month.groupBy("cost_month", "team", "environment").agg(
        *map(money_sum, COSTS), F.expr("count(DISTINCT project_id) AS project_count")
    )
    month_total = "sum(total_cost) OVER (PARTITION BY cost_month)"
    share_pct = F.expr(
        f"IF({month_total} > 0, 100 * double(total_cost) / double({month_total}), NULL)"
    )
    return team_totals.withColumn("share_pct", share_pct)


def build_bi_dataset(
    costs: DataFrame,
    anomalies: DataFrame,
    forecasts: DataFrame,
    recommendations: DataFrame,
    as_of: date,
    days: int = 30,
) -> DataFrame:
    """Enrich recent cost rows with project-level anomaly, forecast and savings metrics (null where missing)."""
    anomaly_counts = count_recent_anomalies(anomalies, as_of).drop("last_anomaly_date")
    forecast_stats = prediction_totals(
        forecasts.filter(date_in_last_days("forecast_date", as_of, 0)), "forecasted"
    ).select("project_id", "avg_forecasted_cost", "total_forecasted_cost")
    savings = (
        recommendations.filter("status = 'pending'")
        .groupBy("project_id")
        .agg(money_sum("potential_savings"), F.expr("count(*) AS recommendation_count"))
    )
    project_metrics = anomaly_counts.join(forecast_stats, "project_id", "full").join(
        savings, "project_id", "full"
    )
    return join_materialized_summary(
        _filter_recent_costs(costs, as_of, days), project_metrics, ["project_id"]
    )


def _filter_recent_costs(costs: DataFrame, as_of: date, days: int) -> DataFrame:
    return costs.filter(date_in_last_days("usage_date", as_of, days))


def _weekly_cost_aggregates() -> list[Column]:
    return [
        money_sum("total_cost", "total_cost_7d"),
        money_sum("dbu_cost", "total_dbu_cost_7d"),
        money_sum("infra_cost", "total_infra_cost_7d"),
    ]


def _aggregate_spend_and_counts(
    costs: DataFrame, group_keys: list[str], distinct_cols: list[str]
) -> DataFrame:
    """Aggregate costs, the mean per priced project-day, and distinct counts of projects and ``distinct_cols``.

    Distinct counts expand their input, so rows are first pre-aggregated across days, which are tracked in 64-bit masks.
    """
    day_bit = "IF(total_cost IS NULL, 0, shiftleft(1L, unix_date(usage_date) & 63))"
    partial_aggs = [
        *map(money_sum, COSTS),
        F.expr("bit_or(priced_days) AS priced_days"),
        F.max("last_day").alias("last_day"),
    ]
    project_keys = [*group_keys, "project_id", "period"]
    return (
        costs.selectExpr(
            "*",
            "shiftright(unix_date(usage_date), 6) AS period",
            f"{day_bit} AS priced_days",
        )
        .withColumnRenamed("usage_date", "last_day")
        .groupBy(*project_keys, *distinct_cols)
        .agg(*partial_aggs)
        .groupingSets(
            [project_keys, *([*group_keys, name] for name in distinct_cols)],
            *project_keys,
            *distinct_cols,
        )
        .agg(*partial_aggs)
        .groupBy(*group_keys)
        .agg(
            *[money_sum(f"IF(period IS NULL, NULL, {cost})", cost) for cost in COSTS],
            F.expr(
                "sum(IF(period IS NULL, 0, bit_count(priced_days))) AS project_days"
            ),
            F.expr("count(DISTINCT project_id) AS project_count"),
            *[F.count(name).alias(f"{name}_count") for name in distinct_cols],
            F.max("last_day").alias("last_day"),
        )
        .selectExpr(
            "*", "try_divide(double(total_cost), project_days) AS avg_daily_cost"
        )
    )


def _trend_columns(*partition_keys: str) -> dict[str, Column]:
    window = Window.partitionBy(*partition_keys).orderBy("usage_date")
    return {
        "prev_day_cost": F.lag("total_cost", 1).over(window),
        "week_ago_cost": F.lag("total_cost", 7).over(window),
        "rolling_7day_avg": rolling_mean("total_cost", window.rowsBetween(-6, 0)),
        "rolling_30day_avg": rolling_mean("total_cost", window.rowsBetween(-29, 0)),
    }


def _spend_per_project_region(costs: DataFrame) -> DataFrame:
    """Compute daily cost statistics and cluster counts in a single scan, without a join."""
    group_keys = ["project_id", "region"]
    day_and_cluster_totals = costs.groupingSets(
        [[*group_keys, "usage_date"], [*group_keys, "cluster_id"]],
        *group_keys,
        "usage_date",
        "cluster_id",
    ).agg(*map(money_sum, COSTS))
    daily_cost_cols = {
        cost: F.expr(f"IF(usage_date IS NULL, NULL, {cost})") for cost in COSTS
    }
    return (
        day_and_cluster_totals.withColumns(daily_cost_cols)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(usage_date) AS days_with_data"),
            *_weekly_cost_aggregates(),
            exact_mean("total_cost", "avg_daily_cost"),
            F.expr("max(total_cost) AS max_daily_cost"),
            F.expr("min(total_cost) AS min_daily_cost"),
            Moments.of("total_cost").sample_deviation().alias("cost_stddev"),
            F.expr("count(cluster_id) AS active_clusters"),
            F.expr("max(usage_date) AS last_usage_date"),
        )
    )
