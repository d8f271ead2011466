"""Create and seed the warehouse tables."""

from spendlens.sources import TableSource, Warehouse, schemas

SEEDED_TABLES = (
    schemas.PROJECT_COSTS,
    schemas.ANOMALIES,
    schemas.FORECASTS,
    schemas.RUN_LOGS,
    schemas.WORKSPACE_CONFIG,
    schemas.USER_PERMISSIONS,
    schemas.AUDIT_LOGS,
    schemas.RECOMMENDATIONS,
)
EMPTY_TABLES = (
    schemas.REJECTED_ROWS,
    schemas.MONITORING_ALERTS,
    schemas.HEALTH_REPORTS,
    schemas.SECURITY_ALERTS,
)


def set_up_tables(warehouse: Warehouse, seed_source: TableSource | None = None) -> None:
    """Create missing tables and seed them from ``seed_source`` only once, so later changes are preserved."""
    for spec in (*SEEDED_TABLES, *EMPTY_TABLES):
        warehouse.table(spec)
    if seed_source is not None:
        warehouse.load(seed_source, *SEEDED_TABLES)
