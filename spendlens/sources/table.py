"""Write operations on a warehouse table. All but a plain ``append`` are safe to retry after an interruption.

* An append registers each partition in the catalog before moving files into it, so a rerun sees partial output.
* A rewrite points the catalog at a complete staged copy while the table's own files are being overwritten.
"""

import secrets
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from spendlens.folder import Folder, JobOwnedFolder
from spendlens.functions.dates import date_isin
from spendlens.session import using_settings
from spendlens.sources import catalog
from spendlens.sources.catalog import Day
from spendlens.sources.spec import TableSpec
from spendlens.sources.staging import (
    read_staged_copy,
    get_reader_grace_seconds,
    safety_copy,
    recover_staged_copies,
    unsettled_copies,
)

_WRITE_SETTINGS = {
    # The default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Opening a file has a fixed cost; without this, AQE would coalesce all small date partitions into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Hadoop commits all finished tasks under this attempt ID, which Spark leaves at 0. A per-process ID
    # prevents a write from committing orphaned files from a killed job.
    "mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30)),
}


@dataclass(frozen=True)
class FileLayout:
    """The repartitioning strategy for a write, with an optional limit on rows per file."""

    spread: Callable[[DataFrame], DataFrame]
    rows_per_file: int | None = None

    def settings(self) -> dict[str, str]:
        return (
            {"spark.sql.files.maxRecordsPerFile": str(self.rows_per_file)}
            if self.rows_per_file
            else {}
        )


_NO_REPARTITION = FileLayout(lambda df: df)


@dataclass(frozen=True)
class Table:
    """A warehouse table. Appends may run concurrently; other changes require exclusive access.

    Appends and overwrites return the number of rows written. Cost scales with the affected partitions,
    and only partition dates are collected to the driver.
    """

    spark: SparkSession
    spec: TableSpec
    name: str
    path: str
    staging: Folder
    incoming: Folder
    is_private: bool = False
    _shown: dict[str, set[Day]] = field(default_factory=dict, init=False, compare=False)

    def read(
        self, days: Iterable[Day] | None = None, since: date | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the partitions in ``days`` or on or after ``since``.

        Partitions whose rewrite was interrupted are read from the staged copy, so no rows are missed.
        """
        redirected_paths = set(self._shown)
        staged_copies = self.unsettled_copies()
        self._leave_copies(
            redirected_paths - {staged_copy.path for staged_copy in staged_copies}
        )
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        for staged_copy in staged_copies:
            df = self._overlaid(df, staged_copy)
        if days is not None and self.spec.day_column:
            df = df.filter(date_isin(self.spec.day_column, set(days)))
        if since is not None:
            df = df.filter(F.col(self.spec.day_column) >= F.lit(since))
        return df.selectExpr(*self.spec.columns)

    def days(self, since: date | None = None) -> set[Day]:
        """Return the partition dates in the catalog. ``None`` represents the null partition."""
        if not self.spec.day_column:
            return set()
        days = catalog.parse_partition_days(
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )
        return days if since is None else {day for day in days if day and day >= since}

    def stored_among(self, days: Iterable[Day]) -> set[Day]:
        """Return the ``days`` that exist in storage, registering any partitions written by another process."""
        if not self.spec.day_column:
            return set()
        days, registered, table_dir = (
            set(days),
            self.days(),
            Folder(self.spark, self.path),
        )
        discovered = {
            day
            for day in days - registered
            if catalog.partition_folder(table_dir, self.spec, day).exists()
        }
        if discovered:
            self._alter_days("ADD IF NOT EXISTS", discovered, " ")
        return days & registered | discovered

    def days_of(self, df: DataFrame) -> set[Day]:
        """Return the distinct partition dates in ``df``."""
        if not self.spec.day_column:
            return set()
        return {row[0] for row in df.select(self.spec.day()).distinct().collect()}

    def append(self, df: DataFrame, layout: FileLayout | None = None) -> int:
        """Each append writes to a folder of its own and then moves its files in, so several can run at once.

        One that fails stores nothing. One whose program is killed may store a part, which ``append_new`` completes.
        """
        self._come_home()
        temp_dir = JobOwnedFolder(self.incoming / uuid.uuid4().hex)

        def save(writer: DataFrameWriter) -> None:
            configured_writer = writer.format(self.spec.file_format).options(
                **self.spec.options
            )
            configured_writer.save(
                (temp_dir / "rows").path, partitionBy=self.spec.day_column
            )

        try:
            row_count, days = self._write(df, save, layout)
            self._alter_days("ADD IF NOT EXISTS", days, " ")
            temp_dir.hand_over("rows", Folder(self.spark, self.path))
        finally:
            temp_dir.remove()
        self.spark.catalog.refreshTable(self.name)
        return row_count

    def append_new(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        days: Iterable[Day] | None = None,
    ) -> int:
        """Append rows whose key is absent from the ``days`` partitions (default: those in ``df``).

        Existing rows are never modified.
        """
        existing_df = self.read(
            self.stored_among(self.days_of(df) if days is None else days)
        )
        return self.append(
            _null_safe_filter_join(df, existing_df, key_columns, "left_anti")
        )

    def replace(
        self,
        df: DataFrame,
        days: Iterable[Day] | None = None,
        layout: FileLayout | None = None,
    ) -> int:
        """Overwrite the partitions present in ``df`` and drop the rest of ``days`` (default: all).

        An interrupted commit leaves partitions missing until a rerun recomputes them; ``publish`` avoids this.
        """
        self._come_home()
        target_days = self.days() if days is None else set(days)
        row_count, written_days = self._write(
            df, lambda writer: writer.insertInto(self.name, overwrite=True), layout
        )
        self.drop_days(target_days - written_days)
        return row_count

    def rewrite(
        self,
        df: DataFrame,
        days: Iterable[Day] | None = None,
        layout: FileLayout | None = None,
    ) -> int:
        """Run ``replace`` via a staged copy, so ``df`` may read from this table. Data is shuffled only once."""
        self._come_home()
        target_days = self.days() if days is None else set(days)

        def write_staged_copy(staged_copy: Folder) -> int:
            save = partial(
                DataFrameWriter.parquet,
                path=staged_copy.path,
                partitionBy=self.spec.day_column,
            )
            row_count, written_days = self._write(
                df, save, _NO_REPARTITION if layout else None
            )
            for empty_day in target_days - written_days if self.spec.day_column else ():
                catalog.partition_folder(staged_copy, self.spec, empty_day).create()
            return row_count

        with safety_copy(
            self.staging,
            write_staged_copy,
            0 if self.is_private else get_reader_grace_seconds(self.spark),
        ) as staged_copy:
            return self._overwrite_from(staged_copy, layout or _NO_REPARTITION)

    def publish(
        self,
        df: DataFrame,
        days: Iterable[Day] | None = None,
        layout: FileLayout | None = None,
    ) -> int:
        """Overwrite a table that has readers, using ``rewrite`` if existing data is affected, else ``replace``."""
        days = self.days() if days is None else self.stored_among(days)
        has_existing_data = (
            days if self.spec.day_column else Folder(self.spark, self.path).names()
        )
        return (self.rewrite if has_existing_data else self.replace)(df, days, layout)

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        keep: Column | None = None,
        days: set[Day] | None = None,
    ) -> set[Day]:
        """Upsert ``df`` on ``key_columns`` and return the affected partition dates.

        The key must determine the partition. A row that does not satisfy ``keep`` acts as a delete for its key.
        """
        days = self.days_of(df) if days is None else days
        upserts_df = (df if keep is None else df.filter(keep)).selectExpr(
            *self.spec.columns
        )
        if self.spec.day_column and not self.stored_among(days):
            self.replace(upserts_df, days=())
            return days
        self.rewrite(
            _null_safe_filter_join(
                self.read(days), df, key_columns, "left_anti"
            ).unionByName(upserts_df),
            days,
        )
        return days

    def fold(
        self, key_columns: Sequence[str], deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``deduplicate`` to keep one row per key, rewriting only the partitions that contain duplicates."""
        duplicate_keys_df = (
            self.read().groupBy(*key_columns).count().filter("count > 1")
        )
        if days := self.days_of(
            _null_safe_filter_join(
                self.read(), duplicate_keys_df, key_columns, "left_semi"
            )
        ):
            self.rewrite(deduplicate(self.read(days)), days)

    def delete_where(
        self, condition: Column, days: Iterable[Day] | None = None
    ) -> None:
        """Delete rows matching ``condition`` from ``days`` (default: all). Rows where it is null are kept."""
        matched_df = self.read(days).filter(condition)
        if not matched_df.isEmpty():
            days = self.days_of(matched_df)
            self.rewrite(self.read(days).filter(~condition.eqNullSafe(True)), days)

    def expire(self, before: date) -> None:
        """Drop partitions older than ``before`` without reading them."""
        self.drop_days(day for day in self.days() if day and day < before)

    def drop_days(self, days: Iterable[Day]) -> None:
        self._come_home()
        self._alter_days("DROP IF EXISTS", days, ", ")

    def find_partitions(self) -> None:
        """Sync the catalog's partition metadata with the directories in storage."""
        if self.spec.day_column:
            self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")

    def unsettled_copies(self) -> list[Folder]:
        return unsettled_copies(self.staging, self.spec.stored_schema)

    def show_copy(self, staged_copy: Folder) -> set[Day]:
        """Redirect SQL readers to the partitions in ``staged_copy`` and return their dates."""
        days = self._shown[staged_copy.path] = catalog.parse_partition_days(
            staged_copy.names()
        )
        self._point_at(staged_copy, days)
        return days

    def finish_interrupted_rewrite(self) -> None:
        recover_staged_copies(
            self.staging, self.spec.stored_schema, self._overwrite_from
        )
        self._leave_copies(set(self._shown))

    def _come_home(self) -> None:
        """Finish the pending rewrite if the catalog still points at a staged copy.

        Otherwise a new write would be invisible to readers and then reverted when that copy is published.
        """
        if self._shown:
            self.finish_interrupted_rewrite()

    def _overwrite_from(
        self, staged_copy: Folder, layout: FileLayout | None = None
    ) -> int:
        days = self.show_copy(staged_copy)
        backing_table = self._own_files
        backing_table._alter_days("ADD IF NOT EXISTS", days, " ")
        row_count = backing_table.replace(
            read_staged_copy(staged_copy, self.spec.stored_schema), days, layout
        )
        self._leave_copies({staged_copy.path})
        self._alter_days("DROP IF EXISTS", days - backing_table.days(), ", ")
        return row_count

    @cached_property
    def _own_files(self) -> "Table":
        """An internal alias that keeps the original location while the public table points at a staged copy."""
        name = catalog.internal_name(self.name, "files")
        catalog.create_managed_table(self.spark, name, self.spec, self.path)
        return replace(self, name=name)

    def _leave_copies(self, paths: set[str]) -> None:
        """Restore the original locations of the partitions that ``show_copy`` redirected to ``paths``."""
        for path in paths:
            self._point_at(Folder(self.spark, self.path), self._shown.get(path, set()))
            self._shown.pop(path, None)

    def _point_at(self, folder: Folder, days: set[Day]) -> None:
        if self.spec.day_column:
            catalog.set_partition_locations(
                self.name, self.spec, folder, days, listed=self.days()
            )
        elif self.spec.file_format == "parquet":
            catalog.set_table_location(self.name, folder)

    def _alter_days(self, action: str, days: Iterable[Day], separator: str) -> None:
        if self.spec.day_column and (
            partitions := separator.join(
                catalog.partition(self.spec, day) for day in days
            )
        ):
            self.spark.sql(f"ALTER TABLE {self.name} {action} {partitions}")

    def _overlaid(self, df: DataFrame, staged_copy: Folder) -> DataFrame:
        staged_df = read_staged_copy(staged_copy, self.spec.stored_schema)
        days = catalog.parse_partition_days(staged_copy.names())
        if not self.spec.day_column:
            return staged_df
        return df.filter(
            ~date_isin(self.spec.day_column, days).eqNullSafe(True)
        ).unionByName(staged_df)

    def _stored(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the storage schema, filling missing columns with their defaults."""
        input_cols = set(df.columns)
        if defaults := [
            f"{expr} AS {name}"
            for name, expr in self.spec.defaults.items()
            if name not in input_cols
        ]:
            df = df.selectExpr("*", *defaults)
        if self.spec.day_of:
            df = df.withColumn(self.spec.day_column, self.spec.day())
        return df.selectExpr(
            *[
                f"CAST({name} AS {data_type})"
                for name, data_type in self.spec.stored_columns.items()
            ]
        )

    def _rebalance(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition date to avoid small files while still splitting large partitions across tasks."""
        if self.spec.day_column:
            return df.hint("rebalance", self.spec.day_column)
        return df

    def _write(
        self,
        df: DataFrame,
        save: Callable[[DataFrameWriter], None],
        layout: FileLayout | None = None,
    ) -> tuple[int, set[Day]]:
        """Write ``df`` and return its row count and partition dates, observed in the same pass."""
        layout = layout or FileLayout(self._rebalance)
        day = self.spec.day_column or "CAST(NULL AS DATE)"
        observation = Observation()
        metric_exprs = map(
            F.expr,
            [
                "count(*) AS size",
                f"count({day}) AS dated",
                f"collect_set({day}) AS days",
            ],
        )
        output_df = layout.spread(self._stored(df)).observe(observation, *metric_exprs)
        if self.spec.order_by:
            output_df = output_df.sortWithinPartitions(
                *filter(None, [self.spec.day_column, *self.spec.order_by])
            )
        try:
            with using_settings(df.sparkSession, _WRITE_SETTINGS | layout.settings()):
                save(output_df.write)
        except Exception:
            # A failed commit can leave files in new partitions; register them so a rerun sees them.
            with suppress(Exception):
                self.find_partitions()
            raise
        metrics = observation.get
        return metrics["size"], set(metrics["days"]) | (
            {None} if metrics["dated"] < metrics["size"] else set()
        )


def _null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Apply a semi or anti join using null-safe equality.

    The right side is reduced to distinct keys first, since Spark splits skewed keys only on the left side.
    """
    join_condition = F.expr(
        " AND ".join(f"own.{name} <=> other.{name}" for name in join_keys)
    )
    return left_df.alias("own").join(
        right_df.select(*join_keys).distinct().alias("other"), join_condition, how
    )
