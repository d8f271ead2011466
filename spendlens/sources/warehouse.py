"""The warehouse: a Spark database whose tables are stored under one root directory."""

import hashlib
import threading
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendlens.folder import Folder
from spendlens.session import scratch_path, side_by_side
from spendlens.sources import catalog
from spendlens.sources.catalog import sql_string_literal
from spendlens.sources.spec import TableSource, TableSpec
from spendlens.sources.table import Table

_INTERNAL_FOLDER = "_spendlens"


class Warehouse:
    """Tables stored under ``root``, one directory each, and queryable in SQL as ``<database>.<table>``.

    ``root`` must be new, empty or an existing warehouse, so jobs never modify unrelated files.
    No metastore is required: a new session registers each table on first access.
    An ``is_private`` warehouse is read only by its own jobs, so its staged copies have no grace period.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        is_private: bool = False,
    ):
        self.spark = spark
        self.is_private = is_private
        self.root = Folder(spark, root).absolute()
        self.database = (
            database
            or f"spendlens_{hashlib.sha256(self.root.path.encode()).hexdigest()[:16]}"
        )
        self._home = self.root / _INTERNAL_FOLDER
        self._loaded = self._home / "loaded"
        self._tables: dict[str, Table] = {}
        self._opening = threading.Lock()
        if not self.database.isidentifier():
            raise ValueError(f"{self.database!r} is not a valid database name.")
        if not self._home.exists() and self.root.names():
            raise ValueError(
                f"{root} holds other files; a warehouse needs a folder of its own."
            )
        self._declare_database()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, private warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"), is_private=True)

    def read(self, spec: TableSpec, since: date | None = None) -> DataFrame:
        return self._open(spec).read(since=since)

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it if needed and recovering any interrupted rewrite."""
        table = self._open(spec)
        table.finish_interrupted_rewrite()
        return table

    def load(self, source: TableSource, *specs: TableSpec) -> "Warehouse":
        """Run a one-time initial load from ``source``. Tables populated by other means keep their data."""

        def load_table(spec: TableSpec) -> None:
            table = self.table(spec)
            loading_marker = self._home / "loading" / spec.name
            if loading_marker.exists() or not (self.root / spec.name).names():
                loading_marker.create()
                table.replace(source.read(spec))
            (self._loaded / spec.name).create()

        side_by_side(
            self.spark, load_table, [spec for spec in specs if not self.is_loaded(spec)]
        )
        return self

    def is_loaded(self, spec: TableSpec) -> bool:
        return (self._loaded / spec.name).exists()

    def stream_checkpoint(self, spec: TableSpec) -> str:
        """Return the checkpoint location for the streaming query that maintains a table."""
        return (self._home / "streams" / spec.name).path

    def job_staging(self, job_name: str) -> Folder:
        """Return the directory where a multi-table job stages its output until every table is updated."""
        return self._home / "jobs" / job_name

    def _declare_database(self) -> None:
        location = (self._home / "catalog").path
        for name in (self.database, catalog.internal_database(self.database)):
            if not self.spark.catalog.databaseExists(name):
                self.spark.sql(
                    f"CREATE DATABASE {name} COMMENT {sql_string_literal(location)} LOCATION {sql_string_literal(location)}"
                )
            elif self.spark.catalog.getDatabase(name).description != location:
                raise ValueError(
                    f"Database {name} does not belong to the warehouse in {self.root.path}."
                )

    def _open(self, spec: TableSpec) -> Table:
        with self._opening:
            if spec.name not in self._tables:
                self._tables[spec.name] = self._declare_table(spec)
            return self._tables[spec.name]

    def _declare_table(self, spec: TableSpec) -> Table:
        name = f"{self.database}.{spec.name}"
        table_dir = self.root / spec.name
        has_existing_data = bool(table_dir.names())
        table_dir.create()
        staging, incoming = (
            self._home / subdir / spec.name for subdir in ("staged", "incoming")
        )
        table = Table(
            self.spark, spec, name, table_dir.path, staging, incoming, self.is_private
        )
        staged_copies = table.unsettled_copies()
        # A shared catalog already points at the staged copy, and the job that owns it may still be running.
        if staged_copies and self.spark.catalog.tableExists(name):
            return table
        catalog.create_managed_table(self.spark, name, spec, table_dir.path)
        if has_existing_data:
            table.find_partitions()
        for staged_copy in staged_copies:
            table.show_copy(staged_copy)
        return table


@dataclass(frozen=True)
class StoredFirst:
    """A source that reads loaded tables from the warehouse and falls back to ``feeds`` for the rest."""

    warehouse: Warehouse
    feeds: TableSource

    def read(self, spec: TableSpec, since: date | None = None) -> DataFrame:
        return (self.warehouse if self.warehouse.is_loaded(spec) else self.feeds).read(
            spec, since
        )
