"""Expose the reports as named SQL views, and provide the data for the standard charts.

``publish_views`` creates session-scoped temp views; ``store_views`` materializes warehouse tables for all sessions.
Publishing again, for example with a new date, replaces them.
"""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.functions.dates import days_before, subtract_months
from spendlens.operators import (
    anomaly_reports,
    audit,
    cost_reports,
    permissions,
    runs,
    savings,
)
from spendlens.operators.frames import union_by_name
from spendlens.operators.visibility import visible_rows
from spendlens.session import side_by_side
from spendlens.sources import TableSource, TableSpec, Warehouse
from spendlens.sources.schemas import (
    ANOMALIES,
    AUDIT_LOGS,
    FORECASTS,
    PROJECT_COSTS,
    PROTECTED_TABLES,
    RECOMMENDATIONS,
    RUN_LOGS,
    USER_PERMISSIONS,
)

VIEWS: dict[str, Callable[[Callable[..., DataFrame], date], DataFrame]] = {
    "dashboard_cost_trends": lambda read, as_of: cost_reports.trends_with_forecast(
        read(PROJECT_COSTS), read(FORECASTS), as_of
    ),
    "dashboard_compute_breakdown": lambda read, as_of: cost_reports.compute_breakdown(
        read(PROJECT_COSTS), as_of
    ),
    "dashboard_project_summary": lambda read, as_of: cost_reports.project_summary(
        read(PROJECT_COSTS), read(ANOMALIES), read(FORECASTS), as_of
    ),
    "dashboard_anomalies": lambda read, as_of: anomaly_reports.anomaly_details(
        read(ANOMALIES), read(PROJECT_COSTS), as_of
    ),
    "dashboard_run_health": lambda read, as_of: runs.run_health(
        read(RUN_LOGS, days_before(as_of, 7)), as_of
    ).orderBy(F.desc("success_rate")),
    "dashboard_regional_analysis": lambda read, as_of: cost_reports.regional_analysis(
        read(PROJECT_COSTS), as_of
    ),
    "dashboard_recommendations": lambda read, as_of: savings.pending_recommendations(
        read(RECOMMENDATIONS, days_before(as_of, 7)), as_of
    ),
    "dashboard_access_log": lambda read, as_of: audit.access_log(
        read(AUDIT_LOGS, days_before(as_of, 7)), as_of
    ),
    "dashboard_projects": lambda read, as_of: cost_reports.project_list(
        read(PROJECT_COSTS), as_of
    ),
    "dashboard_regions": lambda read, as_of: cost_reports.region_list(
        read(PROJECT_COSTS), as_of
    ),
    "dashboard_bi_costs": lambda read, as_of: cost_reports.build_bi_dataset(
        read(PROJECT_COSTS),
        read(ANOMALIES),
        read(FORECASTS),
        read(RECOMMENDATIONS),
        as_of,
    ),
    "cost_trends": lambda read, as_of: cost_reports.cost_trends(
        read(PROJECT_COSTS), as_of
    ),
    "open_anomalies": lambda read, as_of: anomaly_reports.open_anomalies(
        read(ANOMALIES), read(PROJECT_COSTS), as_of
    ),
    "masked_audit_logs": lambda read, as_of: audit.mask_pii(read(AUDIT_LOGS)),
    "access_patterns": lambda read, as_of: audit.access_patterns(
        read(AUDIT_LOGS, days_before(as_of, 30)), as_of
    ),
    "suspicious_activity": lambda read, as_of: audit.suspicious_activity(
        read(AUDIT_LOGS, days_before(as_of, 7)), as_of
    ),
    "monthly_security_report": lambda read, as_of: audit.monthly_report(
        read(AUDIT_LOGS, subtract_months(as_of, 12)), as_of
    ),
    "permission_trail": lambda read, as_of: permissions.permission_trail(
        read(USER_PERMISSIONS)
    ),
    "orphaned_permissions": lambda read, as_of: permissions.orphaned_permissions(
        read(USER_PERMISSIONS), read(PROJECT_COSTS)
    ),
    "excessive_permissions": lambda read, as_of: permissions.excessive_permissions(
        read(USER_PERMISSIONS)
    ),
}

# Maps each standard chart to its source view and the SQL expressions for its label, detail and value columns.
CHARTS = {
    "trend": ("dashboard_cost_trends", "string(usage_date)", "data_type", "total_cost"),
    "breakdown": (
        "dashboard_compute_breakdown",
        "compute_type",
        "region",
        "total_cost",
    ),
    "projects": ("dashboard_project_summary", "project_id", "region", "total_cost_7d"),
    "anomalies": ("dashboard_anomalies", "anomaly_id", "severity", "actual_cost"),
    "health": (
        "dashboard_run_health",
        "pipeline_name",
        "string(NULL)",
        "success_rate_pct",
    ),
}
CHART_VIEWS = tuple(view for view, *_ in CHARTS.values())


def publish_views(
    tables: TableSource, as_of: date, names: Iterable[str] = tuple(VIEWS)
) -> None:
    """Register the named views (default: all) as temp views for ``spark.sql``, as of the given date."""
    for name in names:
        VIEWS[name](tables.read, as_of).createOrReplaceTempView(name)


def store_views(
    warehouse: Warehouse, as_of: date, names: Iterable[str] = tuple(VIEWS)
) -> None:
    """Materialize the named views (default: all) as warehouse tables that any session can query by ``stored_name``."""

    def materialize_view(name: str) -> None:
        df = VIEWS[name](warehouse.read, as_of)
        warehouse.table(TableSpec(stored_name(name), dict(df.dtypes))).publish(df)

    side_by_side(warehouse.spark, materialize_view, names)


def stored_name(view: str) -> str:
    """Return a materialized view's table name. Reports get a prefix to avoid colliding with their catalog views."""
    return view if view.startswith("dashboard_") else f"stored_{view}"


def register_stored_views(warehouse: Warehouse) -> None:
    """Register views materialized by another application, so they can be queried without a metastore."""
    for name in set(map(stored_name, VIEWS)).intersection(warehouse.root.names()):
        df = warehouse.spark.read.parquet((warehouse.root / name).path)
        warehouse.read(TableSpec(name, dict(df.dtypes)))


def publish_visible_tables(tables: TableSource, user: str | None = None) -> None:
    """Create a ``visible_<table>`` temp view of each protected table, filtered to the rows that ``user`` may see."""
    for spec in PROTECTED_TABLES:
        visible_df = visible_rows(
            tables.read(spec), tables.read(USER_PERMISSIONS), user
        )
        visible_df.createOrReplaceTempView(_visible_view_name(spec))


def refresh_views(spark: SparkSession) -> None:
    """Refresh the published views to pick up new writes. Spark caches a table's file listing until it is refreshed."""
    for name in (*VIEWS, *map(_visible_view_name, PROTECTED_TABLES)):
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)


def chart_points(spark: SparkSession, project_id: str) -> DataFrame:
    """Return the data points of all standard charts from the published views. The trend covers only ``project_id``."""
    chart_filters = {
        "trend": F.col("project_id") == project_id,
        "anomalies": anomaly_reports.is_urgent(),
    }
    return union_by_name(
        spark.table(view)
        .filter(chart_filters.get(chart, "true"))
        .selectExpr(
            f"'{chart}' AS chart",
            f"{label} AS label",
            f"{detail} AS detail",
            f"double({value}) AS value",
        )
        for chart, (view, label, detail, value) in CHARTS.items()
    )


def _visible_view_name(spec: TableSpec) -> str:
    return f"visible_{spec.name}"
