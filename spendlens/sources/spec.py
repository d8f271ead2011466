"""Table specifications and the protocol that jobs use to read tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, partitioning and storage options.

    Attributes:
        columns: Ordered mapping of column name to SQL type.
        defaults: Default SQL expression for each column that an insert may omit.
        day_column: Date partition column, if any.
        day_of: Derives the partition date when it is not one of ``columns``.
        order_by: Sort order within each file, which enables data skipping via Parquet statistics.
    """

    name: str
    columns: Mapping[str, str]
    defaults: Mapping[str, str] = field(default_factory=dict)
    day_column: str | None = None
    day_of: Callable[[], Column] | None = None
    order_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def stored_columns(self) -> dict[str, str]:
        """The physical columns, with amounts widened to hold sums and the partition column last."""
        data_columns = {
            name: data_type.replace("DECIMAL(10,2)", "DECIMAL(18,2)")
            for name, data_type in self.columns.items()
            if name != self.day_column
        }
        return data_columns | ({self.day_column: "DATE"} if self.day_column else {})

    @property
    def stored_schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.stored_columns.items()
        )

    def day(self) -> Column:
        """Return the column expression for the partition date."""
        return self.day_of() if self.day_of else F.col(self.day_column)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            ]
        )


class TableSource(Protocol):
    """Interface for reading tables from a snapshot directory or a warehouse."""

    def read(self, spec: TableSpec, since: date | None = None) -> DataFrame:
        """Read a table, optionally filtered to partition dates on or after ``since``."""
