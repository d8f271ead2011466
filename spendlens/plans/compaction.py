"""Compact tables that have accumulated many small files."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import date_isin
from spendlens.operators.frames import union_by_name
from spendlens.operators.skew import LargeGroups
from spendlens.sources.spec import TableSpec
from spendlens.sources.table import Day, FileLayout, Table


def compact(
    table: Table, rows_per_file: int = 2_000_000, days: Iterable[Day] | None = None
) -> int:
    """Rewrite the ``days`` partitions (default: all) into the fewest files of at most ``rows_per_file`` rows.

    A partition's files hold consecutive ranges of the table's sort order, so reading one project opens only the
    files that it needs. Writes are distributed across all tasks, regardless of date or project skew.
    """
    if not (table.spec.day_column and table.spec.order_by):
        raise ValueError(
            f"{table.spec.name} needs a partition date and a sort order to be compacted."
        )
    days = table.days() if days is None else set(days)
    layout = FileLayout(
        partial(
            _repartition_for_compaction, spec=table.spec, rows_per_file=rows_per_file
        ),
        rows_per_file,
    )
    return table.rewrite(table.read(days), days, layout)


def _repartition_for_compaction(
    rows: DataFrame, spec: TableSpec, rows_per_file: int
) -> DataFrame:
    """Split oversized date partitions into one range per file. Ranges that share a task still get separate files."""
    partition_column = spec.day_column
    oversized_counts = (
        rows.groupBy(partition_column).count().filter(F.col("count") > rows_per_file)
    )
    oversized_days = {row[partition_column] for row in oversized_counts.collect()}
    if not oversized_days:
        return rows.repartition(partition_column)
    is_oversized = date_isin(partition_column, oversized_days).eqNullSafe(True)
    # Hash the staged file name and row index as a tiebreaker, so even duplicate rows can be split into ranges.
    with_tiebreaker = rows.filter(is_oversized).withColumn(
        "place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    numbered_rows = LargeGroups([partition_column]).with_position(
        with_tiebreaker, [*spec.order_by, "place"]
    )
    return (
        union_by_name([numbered_rows, rows.filter(~is_oversized)])
        .repartition(partition_column, F.expr(f"position DIV {rows_per_file}"))
        .select(*rows.columns)
    )
