"""Cost dashboard queries and export jobs."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import views
from spendlens.operators import cost_reports, estimates
from spendlens.plans import dashboards
from spendlens.plans.exports import export_for_bi
from spendlens.queries.defaults import PROJECT, TODAY
from spendlens.session import IterationResults
from spendlens.sources import Snapshot, Warehouse
from spendlens.sources.exports import BI_EXPORT
from spendlens.sources.schemas import ANOMALIES, FORECASTS, PROJECT_COSTS
from spendlens.views.controls import DASHBOARD_CONTROLS, compute_control_totals


def dashboard_publish_job(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, project_id: str = PROJECT
) -> DataFrame:
    """Publish the views for the five standard charts and return the chart data points."""
    dashboards.publish_views(Snapshot(spark, data_dir), as_of, dashboards.CHART_VIEWS)
    return dashboards.chart_points(spark, project_id)


def rolling_views_job(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    days_ahead: Sequence[int] = (0, 1, 8),
) -> DataFrame:
    """Publish the rolling dashboard views once and return their control totals from a new session per day offset."""
    warehouse = Warehouse.scratch(spark).load(
        Snapshot(spark, data_dir), *views.DASHBOARD_TABLES
    )
    views.create_dashboard_views(warehouse)
    results = IterationResults(
        spark,
        "view_name STRING, as_of_date DATE, row_count BIGINT, control_total DECIMAL(28,2)",
    )
    for today in (as_of + timedelta(days=days) for days in days_ahead):
        views.override_today(warehouse, today)
        totals_df = compute_control_totals(
            spark.newSession(), warehouse.database, DASHBOARD_CONTROLS
        )
        results.add(totals_df.withColumn("as_of_date", F.lit(today)))
    return results.read()


def bi_export_job(spark: SparkSession, data_dir: str, as_of: date = TODAY) -> DataFrame:
    """Export and return the last 30 days of cost rows, enriched with project-level metrics."""
    return BI_EXPORT.conform(
        export_for_bi(Snapshot(spark, data_dir), Warehouse.scratch(spark), as_of).read()
    )


def daily_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return costs and distinct cluster counts by project, day and region over the full history."""
    return cost_reports.daily_summary(_costs(spark, data_dir))


def weekly_cost_summary(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Aggregate the last 90 days of costs by week, project, region and compute type."""
    return cost_reports.weekly_summary(_costs(spark, data_dir), as_of)


def cost_trends(spark: SparkSession, data_dir: str, as_of: date = TODAY) -> DataFrame:
    """Return daily costs by project and region, with previous-day and week-ago costs and a rolling average."""
    return cost_reports.cost_trends(_costs(spark, data_dir), as_of)


def cost_trends_with_forecast(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return each project's last 30 days of costs with percent changes and rolling averages, plus its forecasts."""
    read = Snapshot(spark, data_dir).read
    return cost_reports.trends_with_forecast(
        read(PROJECT_COSTS), read(FORECASTS), as_of
    )


def compute_breakdown(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Aggregate the last 7 days of spend by compute type and region."""
    return cost_reports.compute_breakdown(_costs(spark, data_dir), as_of)


def project_summary(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Summarize the last 7 days of spend and volatility by project and region, with open anomalies and forecasts."""
    read = Snapshot(spark, data_dir).read
    return cost_reports.project_summary(
        read(PROJECT_COSTS), read(ANOMALIES), read(FORECASTS), as_of
    )


def regional_analysis(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return each region's spend and its project, cluster and compute type counts for the last 7 days."""
    return cost_reports.regional_analysis(_costs(spark, data_dir), as_of)


def project_filter_list(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the projects and regions that were active in the last 30 days."""
    return cost_reports.project_list(_costs(spark, data_dir), as_of)


def region_filter_list(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the regions that were active in the last 30 days, with their project counts."""
    return cost_reports.region_list(_costs(spark, data_dir), as_of)


def team_monthly_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend by team and environment, with its share of the monthly total."""
    return cost_reports.monthly_chargeback(_costs(spark, data_dir))


def approx_regional_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct project and cluster counts per region, by week and over the full history."""
    return estimates.regional_footprint(_costs(spark, data_dir))


def _costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).read(PROJECT_COSTS)
