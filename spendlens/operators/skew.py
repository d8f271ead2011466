"""Joins and per-group calculations that handle heavily skewed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spendlens.operators.frames import union_by_name
from spendlens.session import checkpoint_dataframe, written

MAX_BROADCAST_BYTES = 64 * 2**20
SMALL_GROUP_ROWS = 100_000


def fits_size_limit(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``df`` is at most ``max_bytes`` when serialized as JSON."""
    return (
        df.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[0]
        <= max_bytes
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` fits within ``max_bytes``; otherwise leave it to be shuffled."""
    return F.broadcast(df) if fits_size_limit(df, max_bytes) else df


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the detail rows in ``df`` to a ``summary`` with one row per key, using null-safe equality.

    Spark broadcasts the summary if it is small at runtime, and otherwise splits skewed partitions. Splitting
    requires both sides to come directly from a shuffle, which is not true of a summary just aggregated by the
    same keys. The null-safe condition uses a different partitioning, which forces that shuffle.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_materialized_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply ``join_summary`` to a very large ``df``, materializing the summary first so its actual size is known.

    With only a size estimate, Spark would shuffle all of ``df`` before finding the summary small enough to broadcast.
    """
    return join_summary(df, broadcast_if_small(written(summary)), keys, how)


@dataclass(frozen=True)
class SmallGroups:
    """Per-group calculations using window functions: a single shuffle, but each group is processed by one task."""

    keys: Sequence[str]

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def with_position(
        self, df: DataFrame, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Add ``position``, the zero-based row number within each group."""
        return df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*self.keys).orderBy(*order_by)) - 1,
        )

    def filled_forward(
        self, df: DataFrame, order_by: Sequence[Column | str], column: str
    ) -> DataFrame:
        """Forward-fill nulls in ``column`` with the group's previous non-null value, if any."""
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(column, F.last(column, ignorenulls=True).over(window))

    def with_neighbour(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        column: str,
        offset: int,
        output_col: str,
    ) -> DataFrame:
        """Add ``output_col`` with the value of ``column`` from ``offset`` rows later in the group, or null."""
        return df.withColumn(
            output_col,
            F.lead(column, offset).over(
                Window.partitionBy(*self.keys).orderBy(*order_by)
            ),
        )


@dataclass(frozen=True)
class LargeGroups:
    """The same calculations as ``SmallGroups``, with each group distributed across many tasks."""

    keys: Sequence[str]

    def with_totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        totals = df.groupBy(*self.keys).agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        return join_materialized_summary(df, totals, self.keys, "inner")

    def with_position(
        self, df: DataFrame, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Number the rows in each range partition, offset by the group's row count in earlier partitions."""
        partitioned = self._in_ranges(df, order_by)
        rows_before = F.coalesce(F.sum("size").over(self._earlier_ranges()), F.lit(0))
        offsets = (
            partitioned.groupBy(*self.keys, "range_id")
            .agg(F.count("*").alias("size"), F.min("serial").alias("first_serial"))
            .select(
                *self.keys,
                "range_id",
                (rows_before - F.col("first_serial")).alias("shift"),
            )
        )
        with_offsets = join_materialized_summary(
            partitioned, offsets, [*self.keys, "range_id"], "inner"
        )
        return with_offsets.selectExpr(*df.columns, "serial + shift AS position")

    def filled_forward(
        self, df: DataFrame, order_by: Sequence[Column | str], column: str
    ) -> DataFrame:
        """Forward-fill within each range partition, then fill leading nulls from the group's earlier partitions."""
        partitioned = self._in_ranges(df, order_by)
        range_keys = [*self.keys, "range_id"]
        carryover = (
            partitioned.groupBy(*range_keys)
            .agg(
                F.max_by(column, F.when(F.isnotnull(column), F.col("serial"))).alias(
                    "closing"
                )
            )
            .select(
                *range_keys,
                F.last("closing", ignorenulls=True)
                .over(self._earlier_ranges())
                .alias("opening"),
            )
        )
        filled = SmallGroups(range_keys).filled_forward(partitioned, ["serial"], column)
        with_carryover = join_materialized_summary(
            filled, carryover, range_keys, "inner"
        )
        return with_carryover.withColumn(column, F.coalesce(column, "opening")).select(
            *df.columns
        )

    def with_neighbour(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        column: str,
        offset: int,
        output_col: str,
    ) -> DataFrame:
        """Compute ``lead`` with a self-join on row position. Including the position in the join key avoids skew."""
        numbered = self.with_position(df, order_by)
        neighbours = numbered.selectExpr(
            *self.keys,
            f"position - ({offset}) AS position",
            f"{column} AS {output_col}",
        )
        return join_summary(numbered, neighbours, [*self.keys, "position"]).drop(
            "position"
        )

    def _in_ranges(self, df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        # Range boundaries are sampled. Checkpoint the result so that a task retry cannot change them.
        return checkpoint_dataframe(
            df.orderBy(*self.keys, *order_by).selectExpr(
                "*",
                "spark_partition_id() AS range_id",
                "monotonically_increasing_id() AS serial",
            )
        )

    def _earlier_ranges(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy("range_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )


GroupStrategy = SmallGroups | LargeGroups


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
    small_group_rows: int,
) -> DataFrame:
    """Apply ``transform`` per group, using ``SmallGroups`` up to ``small_group_rows`` rows and ``LargeGroups`` above."""
    df = checkpoint_dataframe(df)
    hot_keys = (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > small_group_rows)
        .drop("count")
    )
    if hot_keys.isEmpty():
        return transform(df, SmallGroups(keys))
    hot_keys = broadcast_if_small(written(hot_keys))
    small_groups = join_summary(df, hot_keys, keys, "left_anti")
    large_groups = written(join_summary(df, hot_keys, keys, "left_semi"))
    return transform(small_groups, SmallGroups(keys)).unionByName(
        transform(large_groups, LargeGroups(keys))
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Add the latest ``value_col`` from ``history`` for each row's keys at or before its ``time_col``, or null.

    Ties on time resolve to the greatest value. Null keys and times never match. Both sides are unioned and
    forward-filled, which avoids joining each row to the full history of its key.
    """
    history_entries = (
        history.select(*keys, time_col, value_col)
        .dropna()
        .withColumn("is_entry", F.lit(True))
    )

    def forward_fill(combined: DataFrame, strategy: GroupStrategy) -> DataFrame:
        return strategy.filled_forward(
            combined, [time_col, F.asc_nulls_last(value_col)], value_col
        )

    return (
        apply_per_group(
            union_by_name([df, history_entries]), keys, forward_fill, small_group_rows
        )
        .filter("is_entry IS NULL")
        .drop("is_entry")
    )
