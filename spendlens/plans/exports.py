"""Export tables for other tools, and load them back. A rerun replaces the previous export only if it succeeds."""

from collections.abc import Iterable, Mapping
from datetime import date

from spendlens.operators.cost_reports import build_bi_dataset
from spendlens.session import side_by_side
from spendlens.sources import Table, TableSource, TableSpec, Warehouse, schemas
from spendlens.sources.exports import BI_EXPORT, csv_export_spec, read_csv

EXPORTED_TABLES = (
    schemas.PROJECT_COSTS,
    schemas.ANOMALIES,
    schemas.FORECASTS,
    schemas.RUN_LOGS,
    schemas.RECOMMENDATIONS,
    schemas.AUDIT_LOGS,
)


def export_csv(
    tables: TableSource,
    destination: Warehouse,
    specs: Iterable[TableSpec] = EXPORTED_TABLES,
) -> dict[TableSpec, str]:
    """Export each full table to ``destination`` as a directory of CSV files with headers, and return the paths."""

    def export_table(spec: TableSpec) -> tuple[TableSpec, str]:
        target_table = destination.table(csv_export_spec(spec))
        target_table.publish(tables.read(spec))
        return spec, target_table.path

    return dict(side_by_side(destination.spark, export_table, specs))


def load_csv(paths: Mapping[TableSpec, str], warehouse: Warehouse) -> None:
    """Overwrite warehouse tables from exported CSV directories. A malformed file leaves its table unchanged."""

    def load_table(spec: TableSpec) -> None:
        warehouse.table(spec).publish(read_csv(warehouse.spark, paths[spec], spec))

    side_by_side(warehouse.spark, load_table, paths)


def export_for_bi(
    tables: TableSource, destination: Warehouse, as_of: date, days: int = 30
) -> Table:
    """Export the recent cost rows, enriched with project-level metrics, to ``destination`` as Parquet."""
    input_specs = (
        schemas.PROJECT_COSTS,
        schemas.ANOMALIES,
        schemas.FORECASTS,
        schemas.RECOMMENDATIONS,
    )
    target_table = destination.table(BI_EXPORT)
    target_table.publish(build_bi_dataset(*map(tables.read, input_specs), as_of, days))
    return target_table
