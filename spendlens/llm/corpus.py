"""Document keys and shared helpers for joining per-document results back to the source rows.

A document is keyed by its ``doc_id`` and a hash of its text. A null or reused id therefore never joins the result
for one text to another, and rows that match on both columns are duplicates of the same document.
"""

import math
from contextlib import ExitStack
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.skew import broadcast_if_small, join_summary
from spendlens.session import release, using_settings, written

DOC_KEY = ("doc_id", "text_hash")

_TASKS_PER_CORE = 4
_SMALL_TASK_BYTES = 4 * 2**20
_LARGE_TASK_BYTES = 32 * 2**20
_COPIES_PER_ARRAY = 2**16
_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and Python retain several buffers sized to the largest Arrow batch they have exchanged.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, snapshot_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table from a snapshot directory."""
    return spark.read.parquet(f"{snapshot_dir}/{table_name}.parquet")


def key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def coalesce_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which gives the same result and is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_into_words(text: Column | str, separators: str) -> Column:
    """Split text into non-empty words on ``separators``, given as the contents of a regex character class."""
    return F.regexp_extract_all(text, F.lit(f"[^{separators}]+"), 0)


def remove_positions(items: Column, positions: Column) -> Column:
    """Remove the elements at the zero-based ``positions`` from the array ``items``, in linear time."""
    remaining_positions = F.array_except(
        F.transform(items, lambda _, position: position), positions
    )
    return F.transform(remaining_positions, lambda position: items[position])


def spans_to_positions(spans: Column) -> Column:
    """Expand an array of half-open ``[start, end)`` spans into the distinct positions they cover."""
    return F.array_distinct(
        F.flatten(F.transform(spans, lambda span: F.sequence(span.start, span.end - 1)))
    )


def staged(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and clean up its shuffle files immediately."""
    with using_settings(df.sparkSession, _STAGING_SETTINGS):
        return written(df)


class StagingTables(ExitStack):
    """Context manager for temporary staging tables that frees their disk space on exit."""

    def stage(self, df: DataFrame) -> DataFrame:
        return self.adopt(staged(df))

    def adopt(self, staged_df: DataFrame) -> DataFrame:
        self.callback(release, staged_df)
        return staged_df


def partitioned(df: DataFrame, total_bytes: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, with a partition count suited to compute-heavy work.

    Each core gets several tasks to balance the load, unless they would be too small to justify the startup overhead.
    Beyond that, the partition count grows with the data so that failed tasks are cheap to retry.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    balanced_partitions = min(
        _TASKS_PER_CORE * num_cores, math.ceil(total_bytes / _SMALL_TASK_BYTES)
    )
    return df.repartition(
        max(num_cores, balanced_partitions, math.ceil(total_bytes / _LARGE_TASK_BYTES)),
        *keys,
    )


def explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Explodes in two steps so that large counts do not create huge arrays."""
    chunk_size = _COPIES_PER_ARRAY
    return (
        counts_df.withColumn(
            "copies", F.expr(f"explode(sequence(copies, 1L, -{chunk_size}L))")
        )
        .withColumn(
            "copies", F.expr(f"explode(sequence(1L, least(copies, {chunk_size})))")
        )
        .drop("copies")
    )


def join_doc_results(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results_df`` (one row per ``DOC_KEY``) to the documents, nesting their columns in the ``row`` struct.

    Small results are broadcast to avoid shuffling the document text. Larger results use a shuffle join.
    """
    keyed_df = docs_df.select(F.struct("*").alias("row"), *key_columns())
    return join_summary(keyed_df, broadcast_if_small(staged(results_df)), DOC_KEY, how)


def replace_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Unnest the documents from ``join_doc_results`` and replace their text, updating ``n_chars`` if present."""
    row = F.col("row").withField("text", F.col("new_text"))
    doc_schema = df.schema["row"].dataType
    if "n_chars" in doc_schema.names:
        row = row.withField(
            "n_chars", F.length("new_text").cast(doc_schema["n_chars"].dataType)
        )
    return (
        df.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_words(df: DataFrame, positions: Column, separators: str) -> DataFrame:
    """Remove any words at ``positions`` along with their trailing separators, then unnest via ``replace_text``."""
    text = F.col("row.text")
    has_positions = F.isnotnull("positions")
    tokens = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    df = df.withColumn("positions", positions).withColumn(
        "pieces", F.when(has_positions, tokens)
    )
    remaining_text = F.array_join(
        remove_positions(F.col("pieces"), F.col("positions")), ""
    )
    leading_separators = F.regexp_extract(text, f"^[{separators}]*", 0)
    return replace_text(
        df,
        F.when(has_positions, F.concat(leading_separators, remaining_text)).otherwise(
            text
        ),
    )
