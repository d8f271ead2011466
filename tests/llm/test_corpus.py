"""Tests for the helpers that bound task and array sizes regardless of corpus size."""

import pytest

from spendlens.llm import corpus
from tests.factories import values


@pytest.mark.parametrize(
    ("megabytes_per_core", "tasks_per_core"),
    [(0, 1), (8, 2), (64, 4), (128, 4), (320, 10)],
)
def test_partition_count_scales_with_data_size(
    spark, megabytes_per_core, tasks_per_core
):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = corpus.partitioned(
        spark.range(5000), cores * megabytes_per_core * 2**20, "id"
    )
    assert (
        len(
            set(
                values(
                    partitioned_df.selectExpr("spark_partition_id() AS task"), "task"
                )
            )
        )
        == cores * tasks_per_core
    )


def test_explode_copies_restores_row_counts_around_array_size_limit(spark):
    counts = [1, 2, 2**16 - 1, 2**16, 2**16 + 1, 2**17]
    counts_df = spark.createDataFrame(
        [(count, count) for count in counts], "name long, copies long"
    )
    assert values(corpus.explode_copies(counts_df).groupBy("name").count()) == [
        (count, count) for count in counts
    ]
