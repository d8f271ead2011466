"""Tests that sharding round-trips exactly and that its shuffle matches sequential Fisher-Yates."""

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlens.llm.sharding import (
    ShardConfig,
    find_corrupt_shards,
    fisher_yates,
    build_shard_manifest,
    shuffle_into_shards,
    write_shards,
)
from tests.factories import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)

ROWS = [(doc_id, generate_text(5, doc_id % 200)) for doc_id in range(500)]


def compute_shuffle_orders(spark, bucket_sizes, seed):
    buckets_df = spark.createDataFrame(
        list(enumerate(bucket_sizes)), "bucket int, size int"
    )
    orders = defaultdict(list)
    for bucket, _, item in values(
        fisher_yates(buckets_df, seed), "bucket", "place", "item"
    ):
        orders[bucket].append(item)
    return buckets_df, orders


def test_shuffle_matches_sequential_fisher_yates(spark):
    buckets_df, actual = compute_shuffle_orders(spark, [*range(1, 40), 20_000], seed=7)
    steps_df = buckets_df.selectExpr("bucket", "explode(sequence(0, size - 1)) AS step")
    expected = defaultdict(list)
    for bucket, step, swap_index in values(
        steps_df.selectExpr("*", "pmod(xxhash64(7L, bucket, step), step + 1) AS drawn")
    ):
        items = expected[bucket]
        items.append(step)
        items[step], items[swap_index] = items[swap_index], items[step]
    assert actual == expected


def test_bucket_permutations_are_uniformly_distributed(spark):
    counts = Counter(
        map(tuple, compute_shuffle_orders(spark, [4] * 4800, seed=1)[1].values())
    )
    chi_square = sum((count - 200) ** 2 / 200 for count in counts.values())
    assert len(counts) == 24 and chi_square < 49.7


def test_writes_each_row_once_to_balanced_shards_with_contiguous_slots(tmp_path):
    extra_cols = {
        "record": F.create_map(F.lit("k"), "doc_id"),
        "slot": F.array("doc_id"),
        "bucket": F.lit(b"\xff"),
    }
    docs = documents(
        [*ROWS, *EDGE_CASE_ROWS, (907, generate_text(100_000, "long"))]
    ).withColumns(extra_cols)
    stored_df = write_shards(
        docs, str(tmp_path / "shards"), ShardConfig(shards=7, bucket_rows=40)
    )
    assert_columns_preserved(stored_df.select("record.*"), docs)
    assert values(
        stored_df.select("record.*"), "doc_id", "text", *extra_cols
    ) == values(docs, "doc_id", "text", *extra_cols)
    for shard in range(7):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(73))


def test_manifest_detects_shards_with_missing_modified_or_reordered_rows(tmp_path):
    stored_df = write_shards(
        documents([*ROWS, *EDGE_CASE_ROWS]),
        str(tmp_path / "shards"),
        ShardConfig(shards=5),
    )
    manifest = build_shard_manifest(stored_df)
    assert (
        values(manifest, "n_rows") == [102] * 5
        and find_corrupt_shards(stored_df, manifest).isEmpty()
    )
    # Simulate corruption: shard 0 is missing, 1 is truncated, 2 has an altered text and 3 is reversed.
    altered_text = F.when(F.expr("shard = 2 AND slot = 7"), "altered").otherwise(
        F.col("record.text")
    )
    corrupt_df = stored_df.where(
        "shard > 0 AND NOT (shard = 1 AND slot = 101)"
    ).withColumns(
        {
            "record": F.col("record").withField("text", altered_text),
            "slot": F.expr("IF(shard = 3, 101 - slot, slot)"),
        }
    )
    assert values(find_corrupt_shards(corrupt_df, manifest), "shard") == [0, 1, 2, 3]
    assert build_shard_manifest(stored_df.limit(0)).isEmpty()


def test_order_depends_on_seed_not_partitioning():
    def get_assignments(docs, seed):
        return values(
            shuffle_into_shards(docs, ShardConfig(seed=seed)),
            "shard",
            "slot",
            "record.doc_id",
        )

    baseline = get_assignments(documents(ROWS), 1)
    assert baseline == get_assignments(documents(ROWS[::-1]).repartition(5), 1)
    assert len(set(baseline) & set(get_assignments(documents(ROWS), 2))) < 10
    assert set(Counter(shard for shard, *_ in baseline).values()) == {31, 32}


def test_heavily_duplicated_row_does_not_cause_skew():
    docs = documents(
        [*((doc_id, "own") for doc_id in range(4000)), *[(None, "again")] * 2000]
    )
    sharded_df = shuffle_into_shards(docs, ShardConfig(shards=10))
    assignments = values(
        sharded_df.selectExpr("spark_partition_id() AS task", "shard", "record.text")
    )
    assert (
        len(assignments) == 6000
        and max(Counter(task for task, *_ in assignments).values()) < 700
    )
    assert all(
        150 < count < 250
        for count in Counter(
            shard for _, shard, text in assignments if text == "again"
        ).values()
    )


def test_records_are_shuffled_once_without_python_udfs(capsys):
    shuffle_into_shards(documents(ROWS)).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"Exchange\nInput \[\d+\]: \[record#", plan)) == 1
    assert not re.search("Python|InArrow|Pandas", plan)


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_rows_than_shards_leave_shards_empty(tmp_path, size):
    assignments = values(
        write_shards(documents(ROWS[:size]), str(tmp_path / "shards")), "shard", "slot"
    )
    assert len(set(assignments)) == size and all(
        0 <= shard < 16 and slot == 0 for shard, slot in assignments
    )
