"""DDL helpers that register table and partition locations in the Spark catalog.

Besides the database that SQL users query, a warehouse has an internal one with alias tables over the same files.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession

from spendlens.folder import Folder
from spendlens.sources.spec import TableSpec

Day = date | None

_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
_SINGLE_PARTITION_SPEC = "PARTITION (whole = true)"


def sql_string_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def internal_database(database: str) -> str:
    return f"{database}_internal"


def internal_name(qualified_name: str, suffix: str) -> str:
    database, name = qualified_name.split(".")
    return f"{internal_database(database)}.{name}_{suffix}"


def partition(spec: TableSpec, day: Day) -> str:
    return f"PARTITION ({spec.day_column} = {'NULL' if day is None else sql_string_literal(day.isoformat())})"


def partition_folder(root: Folder, spec: TableSpec, day: Day) -> Folder:
    return root / f"{spec.day_column}={day or _NULL_DAY}"


def parse_partition_days(names: Iterable[str]) -> set[Day]:
    """Parse the dates from partition names or partition folder names."""
    values = (name.partition("=")[2] for name in names)
    return {
        None if value == _NULL_DAY else date.fromisoformat(value)
        for value in values
        if value
    }


def create_managed_table(
    spark: SparkSession, name: str, spec: TableSpec, path: str
) -> None:
    """Create the table, then set its location, so it stays managed and dropping a partition deletes its files."""
    columns_sql = ", ".join(
        f"{column} {data_type}"
        + (f" DEFAULT {spec.defaults[column]}" if column in spec.defaults else "")
        for column, data_type in spec.stored_columns.items()
    )
    options = {"partitionOverwriteMode": "dynamic", **spec.options}
    options_sql = ", ".join(
        f"{option} {sql_string_literal(value)}" for option, value in options.items()
    )
    partition_sql = f" PARTITIONED BY ({spec.day_column})" if spec.day_column else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_sql}) USING {spec.file_format} OPTIONS ({options_sql}){partition_sql}"
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string_literal(path)}")


def set_partition_locations(
    name: str, spec: TableSpec, root: Folder, days: set[Day], listed: set[Day]
) -> None:
    """Point the partitions for ``days`` at their folders in ``root``. Each partition switches atomically."""
    for day in days:
        location_sql = (
            f"LOCATION {sql_string_literal(partition_folder(root, spec, day).path)}"
        )
        alter_sql = (
            f"{partition(spec, day)} SET {location_sql}"
            if day in listed
            else f"ADD {partition(spec, day)} {location_sql}"
        )
        root.spark.sql(f"ALTER TABLE {name} {alter_sql}")


def set_table_location(name: str, folder: Folder) -> None:
    """Point an unpartitioned table, and its live alias if one exists, at ``folder``."""
    location_sql = f"SET LOCATION {sql_string_literal(folder.path)}"
    live_name = internal_name(name, "live")
    folder.spark.sql(f"ALTER TABLE {name} {location_sql}")
    if folder.spark.catalog.tableExists(live_name):
        folder.spark.sql(
            f"ALTER TABLE {live_name} {_SINGLE_PARTITION_SPEC} {location_sql}"
        )


def resolve_live_name(
    spark: SparkSession, name: str, spec: TableSpec, path: str
) -> str:
    """Return a table name through which long-lived sessions see the table's latest data.

    Spark fetches a table's partitions from the catalog on every query, but lists an unpartitioned table's files only
    once per session. An unpartitioned table therefore gets an alias table with its folder as the only partition.
    """
    if spec.day_column:
        return name
    live_name = internal_name(name, "live")
    location_sql = f"LOCATION {sql_string_literal(path)}"
    columns_sql = f"{spec.stored_schema}, whole BOOLEAN"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {live_name} ({columns_sql}) USING parquet PARTITIONED BY (whole) {location_sql}"
    )
    spark.sql(
        f"ALTER TABLE {live_name} ADD IF NOT EXISTS {_SINGLE_PARTITION_SPEC} {location_sql}"
    )
    return live_name
