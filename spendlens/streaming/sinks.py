"""Streaming sinks that write to warehouse tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendlens.session import checkpoint_dataframe
from spendlens.sources import Table, TableSpec, Warehouse
from spendlens.sources.table import Day

Trigger = Mapping[str, bool | str]

AVAILABLE_NOW: Trigger = {"availableNow": True}


def every(interval: str = "15 minutes") -> Trigger:
    """Return a processing-time trigger. Unlike ``AVAILABLE_NOW``, it keeps running after the backlog is processed."""
    return {"processingTime": interval}


@dataclass(frozen=True)
class RunningTotals:
    """Incremental aggregation that handles arbitrarily late rows without streaming state.

    Each batch appends its partial aggregates to ``ledger``, from which the affected days' totals are recomputed.
    The totals need no backup, since a replayed batch rebuilds them. Totals that fail the ``keep`` filter are removed.

    A daily ledger partition holds at most ``max_batches`` batches and is compacted into a single batch when full.
    ``measures`` maps each measure column to its aggregate function; the other columns are the grouping keys.
    """

    ledger: Table
    totals: Table
    measures: Mapping[str, Callable[[str], Column]]
    total: Callable[[DataFrame], DataFrame]
    keep: Column | None = None
    max_batches: int = 8

    def add(self, partial_aggs_df: DataFrame, batch_id: int) -> None:
        if days := self.ledger.days_of(partial_aggs_df):
            if existing_days := self.ledger.stored_among(days):
                self._make_room(existing_days, batch_id)
            self.ledger.append(partial_aggs_df.withColumn("batch_id", F.lit(batch_id)))
            totals_df = self.total(self.ledger.read(days))
            self.totals.replace(
                totals_df if self.keep is None else totals_df.filter(self.keep), days
            )

    def _make_room(self, days: set[Day], batch_id: int) -> None:
        """Compact partitions that are full or contain a previous attempt at this batch, dropping that attempt's rows.

        Only the latest batch can be replayed, so earlier batches are safe to merge.
        """
        ledger_df = self.ledger.read(days)
        measures = {**self.measures, "batch_id": F.max}
        batch_ids_df = ledger_df.groupBy(self.ledger.spec.day_column).agg(
            F.collect_set("batch_id").alias("ids")
        )
        to_compact_df = batch_ids_df.filter(
            F.array_contains("ids", batch_id) | (F.size("ids") >= self.max_batches)
        )
        if days_to_compact := self.ledger.days_of(to_compact_df):
            prior_batches_df = self.ledger.read(days_to_compact).filter(
                F.col("batch_id") != batch_id
            )
            grouped = prior_batches_df.groupBy(
                [name for name in prior_batches_df.columns if name not in measures]
            )
            self.ledger.rewrite(
                grouped.agg(
                    *[agg_fn(name).alias(name) for name, agg_fn in measures.items()]
                ),
                days_to_compact,
            )


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> set[Day]:
    """Append ``rows`` tagged with ``batch_id``, replacing any previous attempt's rows, and return the affected days."""
    days = table.days_of(rows)
    if table.stored_among(days):
        table.delete_where(F.col("batch_id") == batch_id, days)
    if days:
        table.append(rows.withColumn("batch_id", F.lit(batch_id)))
    return days


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. A restart may replay the last batch with the same ID."""
    return (
        _build_stream_writer(stream, warehouse, spec, trigger)
        .foreachBatch(process_batch)
        .start()
    )


def reduce_and_store_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    write_batch: Callable[[DataFrame], object],
    trigger: Trigger,
    reduce_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Evaluate ``reduce_batch`` once per micro-batch and pass non-empty results to ``write_batch``.

    A restart may replay the last batch, so ``write_batch`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        reduced_df = checkpoint_dataframe(reduce_batch(batch_df))
        if not reduced_df.isEmpty():
            write_batch(reduced_df)

    return start_foreach_batch(stream, warehouse, spec, process_batch, trigger)


def upsert_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    key_columns: Sequence[str],
    select_latest: Callable[[DataFrame], DataFrame],
    trigger: Trigger,
    fold_every: int = 16,
) -> StreamingQuery:
    """Upsert using merge-on-read: readers apply ``select_latest`` to get one row per key, regardless of arrival order.

    Batches are appended without reading the table, so replays are safe. Every ``fold_every`` batches, the table is
    compacted to remove superseded rows.
    """
    table = warehouse.table(spec)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(select_latest(batch_df))
        if (batch_id + 1) % fold_every == 0:
            table.fold(key_columns, select_latest)

    return start_foreach_batch(stream, warehouse, spec, write_batch, trigger)


def append_stream(
    rows: DataFrame, warehouse: Warehouse, spec: TableSpec, trigger: Trigger
) -> StreamingQuery:
    """Append to an unpartitioned table through Spark's file sink, which commits each batch exactly once."""
    return (
        _build_stream_writer(spec.conform(rows), warehouse, spec, trigger)
        .format("parquet")
        .start(warehouse.table(spec).path)
    )


def _build_stream_writer(
    rows: DataFrame, warehouse: Warehouse, spec: TableSpec, trigger: Trigger
) -> DataStreamWriter:
    writer = rows.writeStream.queryName(f"{warehouse.database}.{spec.name}")
    return writer.option(
        "checkpointLocation", warehouse.stream_checkpoint(spec)
    ).trigger(**trigger)
