"""File stream sources and helpers for replaying a stored table as a stream."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.session import scratch_path
from spendlens.sources import TableSpec


def read_file_stream(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, oldest first."""
    reader = spark.readStream.schema(spec.schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def replay(
    history_df: DataFrame,
    spec: TableSpec,
    arrival_col: str,
    start_job: Callable[[DataFrame], Sequence[StreamingQuery]],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from a stored table, ordered by the non-null timestamp column ``arrival_col``.

    Rows are split into batches of roughly equal size. For each batch, the job resumes from its checkpoint,
    processes the new data and stops, as it would in a scheduled run.
    """
    spark = history_df.sparkSession
    landing_path = scratch_path(spark, "inbox")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = history_df.select(
        F.unix_seconds(arrival_col).alias("second")
    ).approxQuantile("second", quantiles, 0.01)
    for lower_bound, upper_bound in pairwise([None, *sorted(set(bounds)), None]):
        batch_df = history_df
        if lower_bound is not None:
            batch_df = batch_df.filter(
                f"{arrival_col} >= timestamp_seconds({int(lower_bound)})"
            )
        if upper_bound is not None:
            batch_df = batch_df.filter(
                f"{arrival_col} < timestamp_seconds({int(upper_bound)})"
            )
        batch_df.write.mode("append").parquet(landing_path)
        await_all(start_job(read_file_stream(spark, landing_path, spec)))
