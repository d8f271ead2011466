"""Catalog views for reports and row-level security, queryable by name from any session that shares the catalog.

The catalog stores views as SQL text, so each is defined in a ``.sql`` file named after the equivalent query.
``$<table>`` is a placeholder for a stored table and ``$as_of`` for the reporting date. Views are not materialized:
tables, grants and the date are evaluated at query time, and republishing does not modify any table.

Long-lived sessions see current data only if file listing caching is disabled. Publishing disables it for this program's
sessions; others must apply ``session.NO_FILE_CACHE_SETTINGS`` in their defaults or with ``SET`` before their first query.
"""

from datetime import date
from importlib.resources import files
from string import Template

from spendlens.session import disable_file_listing_cache
from spendlens.sources import TableSpec, Warehouse, catalog, schemas
from spendlens.sources.schemas import PROTECTED_TABLES

DASHBOARD_TABLES = (*PROTECTED_TABLES, schemas.RUN_LOGS, schemas.AUDIT_LOGS)
REPORT_TABLES = (*PROTECTED_TABLES, schemas.AUDIT_LOGS, schemas.USER_PERMISSIONS)

_SPECS = {spec.name: spec for spec in (*DASHBOARD_TABLES, *REPORT_TABLES)}
_UTC_TODAY = "date_from_unix_date(int(unix_seconds(current_timestamp()) DIV 86400))"


def create_dashboard_views(
    warehouse: Warehouse, as_of: date | None = None
) -> list[str]:
    """Create or replace the dashboard and BI views and return their names. ``as_of`` defaults to the query-time date."""
    return _create_views_from_folder(warehouse, "dashboards", as_of)


def create_report_views(warehouse: Warehouse, as_of: date | None = None) -> list[str]:
    """Create or replace the security, open-anomaly and cost-trend report views. See ``create_dashboard_views``."""
    return _create_views_from_folder(warehouse, "reports", as_of)


def create_secured_views(warehouse: Warehouse) -> list[str]:
    """Create or replace a row-level security view for each protected table.

    Rows are filtered by the session's ``current_user()``. The host platform is responsible for authenticating users
    and blocking direct access to the underlying tables.
    """
    template = Template(
        (files(__name__) / "secured_rows.sql").read_text(encoding="utf-8")
    )
    for spec in PROTECTED_TABLES:
        _create_view(
            warehouse,
            secured_name(spec),
            template,
            rows=_live_table_name(warehouse, spec),
            columns=", ".join(spec.columns),
        )
    return list(map(secured_name, PROTECTED_TABLES))


def secured_name(spec: TableSpec) -> str:
    return f"secured_{spec.name}"


def override_today(warehouse: Warehouse, today: date | None) -> None:
    """Override the reporting date in all sessions for views without a fixed ``as_of``. ``None`` clears the override."""
    date_expr = _UTC_TODAY if today is None else _date_literal(today)
    warehouse.spark.sql(
        f"ALTER VIEW {_create_clock_view(warehouse)} AS SELECT {date_expr} AS today"
    )


def _create_clock_view(warehouse: Warehouse) -> str:
    """Create the single-row current date view if missing. Spark constant-folds it, so partition pruning still applies."""
    name = f"{catalog.internal_database(warehouse.database)}.clock"
    warehouse.spark.sql(
        f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {_UTC_TODAY} AS today"
    )
    return name


def _create_views_from_folder(
    warehouse: Warehouse, folder: str, as_of: date | None
) -> list[str]:
    date_expr = (
        f"(SELECT today FROM {_create_clock_view(warehouse)})"
        if as_of is None
        else _date_literal(as_of)
    )
    sql_files = {
        file.name.removesuffix(".sql"): file
        for file in (files(__name__) / folder).iterdir()
    }
    for name, file in sql_files.items():
        _create_view(
            warehouse, name, Template(file.read_text(encoding="utf-8")), as_of=date_expr
        )
    return sorted(sql_files)


def _create_view(
    warehouse: Warehouse, name: str, template: Template, **params: str
) -> None:
    disable_file_listing_cache(warehouse.spark)
    tables = {
        table: _live_table_name(warehouse, _SPECS[table])
        for table in template.get_identifiers() - params.keys()
    }
    query = template.substitute(tables | params)
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.database}.{name} AS\n{query}"
    )


def _live_table_name(warehouse: Warehouse, spec: TableSpec) -> str:
    table = warehouse.table(spec)
    return catalog.resolve_live_name(warehouse.spark, table.name, spec, table.path)


def _date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"
