"""Factories for small test tables. All names, addresses and amounts in the tests are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.queries.defaults import NOW, TODAY, VENDOR
from spendlens.sources import TableSpec, schemas

_TYPES = {
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "BIGINT": pa.int64(),
    "BOOLEAN": pa.bool_(),
    schemas.TAGS: pa.map_(pa.string(), pa.string()),
    schemas.AMOUNT: pa.decimal128(10, 2),
    schemas.QUANTITY: pa.decimal128(18, 4),
    schemas.RATE: pa.decimal128(5, 2),
    "DECIMAL(5,4)": pa.decimal128(5, 4),
}

# Default column values for test rows. Unlisted columns default to today for dates, now for timestamps, or null.
_DEFAULTS = {
    "project_id": "p",
    "workspace_id": "w",
    "cluster_id": "c",
    "region": "north",
    "sku_name": "Jobs Compute",
    "usage_quantity": 1,
    "tags": {"ProjectID": "p", "vendor": VENDOR},
    "usage_time": f"{TODAY}T00:00:00",
    "dbu_rate_all_purpose": 3,
    "dbu_rate_jobs": 1,
    "dbu_rate_sql_warehouse": 2,
    "is_active": True,
    "user_id": "ann",
    "permission_level": "read",
    "request_type": "grant",
    "pipeline_name": "load",
    "execution_id": "e",
}
_DEFAULTS_BY_TYPE = {"DATE": TODAY, "TIMESTAMP": NOW}
_ID_COLUMNS = {
    "anomaly_id",
    "forecast_id",
    "recommendation_id",
    "log_id",
    "audit_id",
    "alert_id",
}


def day(offset: int) -> date:
    return TODAY + timedelta(days=offset)


def ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``spec``, filling omitted columns with defaults and sequential IDs."""

    def resolve_value(index: int, row: Mapping, name: str):
        dtype = spec.columns[name]
        generated_ids = {
            **dict.fromkeys(_ID_COLUMNS, f"id-{index:05d}"),
            "request_id": index,
        }
        value = {**_DEFAULTS, **generated_ids, **row}.get(
            name, _DEFAULTS_BY_TYPE.get(dtype)
        )
        return (
            Decimal(str(value))
            if value is not None and dtype.startswith("DECIMAL")
            else value
        )

    rows = list(rows)
    assert all(
        row.keys() <= spec.columns.keys() for row in rows
    ), "a row names a column that the table lacks"
    filled_rows = [
        {name: resolve_value(index, row, name) for name in spec.columns}
        for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        filled_rows,
        pa.schema({name: _TYPES[dtype] for name, dtype in spec.columns.items()}),
    )


def make_df(spec: TableSpec, *rows: Mapping) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(spec, rows))


def make_daily_cost_rows(
    project_id: str, totals: Sequence[float | None], last_day: int = 0
) -> list[dict]:
    """Build cost rows for consecutive days ending ``last_day`` days from today. A ``None`` total skips that day."""
    first_day = last_day - len(totals) + 1
    return [
        {
            "project_id": project_id,
            "usage_date": day(first_day + index),
            "total_cost": round(total, 2),
            "dbu_cost": round(0.75 * total, 2),
            "infra_cost": round(0.25 * total, 2),
        }
        for index, total in enumerate(totals)
        if total is not None
    ]


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list:
    """Collect one column as values or several as tuples, sorted nulls first, with decimals converted to floats."""
    collected = [
        tuple(
            float(value) if isinstance(value, Decimal) else value
            for value in row.values()
        )
        for row in records(rows.select(*(columns or rows.columns)))
    ]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in collected] if len(columns) == 1 else collected


class InMemoryTables:
    """A table source backed by in-memory rows, keyed by table name. Unspecified tables are empty."""

    def __init__(self, **rows: Sequence[Mapping]):
        self._rows = rows

    def read(self, spec: TableSpec, since: date | None = None) -> DataFrame:
        df = make_df(spec, *self._rows.get(spec.name, []))
        return df if since is None else df.filter(spec.day() >= F.lit(since))
