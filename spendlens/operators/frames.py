"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals or columns. Unlike ``createDataFrame``, it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        [F.lit(value).alias(name) for name, value in values.items()]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all cores, for CPU-intensive work on small data.

    Otherwise, Spark coalesces small partitions and would fit thousands of models in a single task.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(num_partitions, *keys)


def replicate_rows(df: DataFrame, chunk_size: int = 10_000) -> DataFrame:
    """Replicate each row ``copies`` times, adding a 1-based ``ordinal``.

    Large counts are first split into chunks to limit array size and spread the work across tasks.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence(1L, copies, {chunk_size}L)) AS first_copy"
    )
    first_chunks = chunks.filter("first_copy = 1")
    remaining_chunks = repartition_across_cores(
        chunks.filter("first_copy > 1"), "first_copy", "copies"
    )
    ordinal_sql = f"explode(sequence(first_copy, least(first_copy + {chunk_size - 1}, copies))) AS ordinal"
    return first_chunks.unionByName(remaining_chunks).selectExpr(
        "* EXCEPT (first_copy, copies)", ordinal_sql
    )
