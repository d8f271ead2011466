"""Randomly shuffle a table and split it into shards, using only DataFrame operations.

This is a two-pass external shuffle. Seeded hashes partition the records into buckets that fit in memory, then each
bucket is permuted with Fisher-Yates and written. Only the partitioning step moves records between tasks. Concatenating
the buckets gives the global order, which is split into shards whose row counts differ by at most one.

The order depends only on the rows and the config, not on the input partitioning or the cluster, so reruns and task
retries produce the same shards. The input is read twice and must not change between reads.

Every row is preserved, with its columns nested in the ``record`` struct to avoid name collisions. Null, empty and very
long texts get no special treatment. Duplicate rows and rows with colliding hashes each get their own random position.
With fewer rows than shards, some shards are empty; an empty table produces no rows.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spendlens.llm import corpus
from spendlens.operators.frames import (
    repartition_across_cores,
    union_by_name,
    replicate_rows,
)
from spendlens.operators.skew import LargeGroups, broadcast_if_small
from spendlens.session import release

# Bucket sizes are summed over this many ranges. Only the range totals are collected to the driver.
_NUM_RANGES = 256


@dataclass(frozen=True)
class ShardConfig:
    """Shard count, shuffle seed, and upper bounds on the average bucket size in bytes and rows."""

    shards: int = 16
    seed: int = 42
    bucket_bytes: int = 32 * 2**20
    bucket_rows: int = 100_000

    def __post_init__(self) -> None:
        if min(self.shards, self.bucket_bytes, self.bucket_rows) < 1:
            raise ValueError(
                "The number of shards and the size of a bucket must be positive."
            )


def shuffle_into_shards(
    df: DataFrame, config: ShardConfig = ShardConfig()
) -> DataFrame:
    """Return each row as a ``record`` with a zero-based ``shard`` and ``slot``. Each partition is one sorted bucket."""
    fields = _serialize_fields(df.schema)
    lengths = [F.coalesce(F.octet_length(field) + 1, F.lit(0)) for field in fields]
    hashed = df.select(F.struct("*").alias("record"))
    hashed = hashed.withColumn(
        "hash", F.xxhash64(F.lit(config.seed), *fields, *lengths)
    )
    row_size = sum(lengths, F.expr("0L"))
    hash_stats = corpus.staged(
        hashed.groupBy("hash").agg(
            F.count("*").alias("copies"), F.sum(row_size).alias("size")
        )
    )
    n_rows, n_bytes, n_hashes = hash_stats.selectExpr(
        "nvl(sum(copies), 0)", "nvl(sum(size), 0)", "count(*)"
    ).first()
    n_buckets = max(
        config.shards,
        math.ceil(n_bytes / config.bucket_bytes),
        math.ceil(n_rows / config.bucket_rows),
    )

    bucket = (
        F.pmod(F.xxhash64("hash", "ordinal"), F.lit(n_buckets))
        .cast("int")
        .alias("bucket")
    )
    sizes = corpus.staged(
        replicate_rows(hash_stats.drop("size"))
        .groupBy(bucket)
        .agg(F.expr("int(count(*)) AS size"))
    )
    numbered = (
        _with_ordinals(hashed, hash_stats)
        if n_hashes < n_rows
        else hashed.withColumn("ordinal", F.expr("1L"))
    )
    release(hash_stats)
    shuffled = fisher_yates(
        repartition_across_cores(_with_offsets(sizes, n_buckets), "bucket"), config.seed
    )
    positions = shuffled.selectExpr("bucket", "item", "offset + place AS at")
    indexed = _assign_positions(
        union_by_name([numbered.select("*", bucket), positions]).repartitionById(
            n_buckets, "bucket"
        )
    )

    shard_expr = f"int(at * {config.shards} DIV {max(n_rows, 1)})"
    shard_start_expr = f"(shard * {n_rows}L + {config.shards - 1}) DIV {config.shards}"
    sharded = indexed.selectExpr(
        f"{shard_expr} AS shard", f"at - {shard_start_expr} AS slot", "record"
    )
    return sharded.sortWithinPartitions("shard", "slot")


def write_shards(
    df: DataFrame, path: str, config: ShardConfig = ShardConfig()
) -> DataFrame:
    """Write the shards as Parquet to ``shard=<n>`` under the new directory ``path``, then read them back.

    Reading a shard's files in part-number order yields its rows in slot order.
    """
    sharded = shuffle_into_shards(df, config)
    sharded.write.partitionBy("shard").parquet(path)
    return (
        df.sparkSession.read.schema(sharded.schema)
        .parquet(path)
        .select(*sharded.columns)
    )


def build_shard_manifest(sharded: DataFrame) -> DataFrame:
    """Return ``n_rows`` and a ``checksum`` over the records and their slots for each non-empty ``shard``."""
    fields = _serialize_fields(sharded.schema["record"].dataType)
    row_hash = F.xxhash64("slot", *fields, *map(F.isnull, fields))
    return sharded.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.bit_xor(row_hash).alias("checksum")
    )


def find_corrupt_shards(sharded: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each ``shard`` with missing, extra, modified or reordered rows compared to ``manifest``."""
    entries = (
        union_by_name([build_shard_manifest(sharded), manifest])
        .groupBy("shard", "n_rows", "checksum")
        .count()
    )
    return entries.filter("count = 1").select("shard").distinct()


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Expand each ``bucket`` into ``size`` rows, mapping each zero-based ``item`` to its shuffled position ``place``.

    Step ``i`` draws a position up to ``i``, moves the item there to position ``i``, and replaces it with item ``i``.
    SQL cannot swap array elements, so the swaps are traced instead: an item stays at its drawn position until another
    step draws it, then at that step's position until a later step draws that, and so on. Sorting the draws gives each
    successor, and pointer jumping finds the end of each chain (Shun et al., "Sequential Random Permutation, List
    Contraction and Tree Contraction are Highly Parallel", 2015). The result matches the sequential algorithm.
    """
    # An arrival records a step writing an item to a position: its own item if ``drawn``, otherwise the displaced one.
    arrivals = f"""sort_array(flatten(transform(sequence(0, size - 1), step -> array(
        struct(step AS place, step AS step, false AS drawn),
        struct(int(pmod(xxhash64({seed}L, bucket, step), step + 1)) AS place, step AS step, true AS drawn)))))"""
    departures = """sort_array(transform(arrivals, (own, at) -> struct(
        own.drawn AS drawn, own.step AS step, own.place AS place,
        IF(get(arrivals, at + 1).place = own.place, get(arrivals, at + 1).step, NULL) AS moved_to)))"""
    chain_ends = """aggregate(
        sequence(0, int(log2(size))),
        transform(slice(departures, 1, size), aside -> coalesce(aside.moved_to, aside.place)),
        (reached, _) -> transform(reached, place -> reached[place]))"""
    positions = "transform(slice(departures, size + 1, size), own -> coalesce(chain_ends[own.moved_to], own.place))"
    for name, array_expr in {
        "arrivals": arrivals,
        "departures": departures,
        "chain_ends": chain_ends,
    }.items():
        # A generator evaluates the array once. A plain column could be inlined and recomputed for every element.
        buckets = buckets.selectExpr("*", f"explode(array({array_expr})) AS {name}")
    return buckets.selectExpr(
        "* EXCEPT (arrivals, departures, chain_ends)",
        f"posexplode({positions}) AS (item, place)",
    )


def _serialize_fields(schema: StructType) -> list[Column]:
    """Serialize the fields of ``record`` to string or binary for hashing and sizing, regardless of name or type."""
    indexed_schema = StructType(
        [StructField(str(i), field.dataType) for i, field in enumerate(schema)]
    )
    fields = [
        (F.col("record").cast(indexed_schema)[field.name], field.dataType.typeName())
        for field in indexed_schema
    ]
    return [
        (
            value
            if type_name in ("string", "binary")
            else F.to_json(F.array(value), {"timeZone": "UTC"})
        )
        for value, type_name in fields
    ]


def _with_ordinals(hashed: DataFrame, hash_stats: DataFrame) -> DataFrame:
    """Add a one-based ``ordinal`` within each hash, used as a salt to spread duplicates across buckets.

    The numbering is distributed across tasks, even for a very large group.
    """
    duplicate_hashes = broadcast_if_small(
        corpus.staged(hash_stats.filter("copies > 1").select("hash"))
    )
    duplicates = corpus.staged(hashed.join(duplicate_hashes, "hash", "left_semi"))
    with_metadata = duplicates.select("*", "_metadata.file_name", "_metadata.row_index")
    numbered = LargeGroups(["hash"]).with_position(
        with_metadata, ["file_name", "row_index"]
    )
    release(duplicates)
    unique_rows = hashed.join(duplicate_hashes, "hash", "left_anti").withColumn(
        "ordinal", F.expr("1L")
    )
    return unique_rows.unionByName(
        numbered.selectExpr("record", "hash", "position + 1 AS ordinal")
    )


def _with_offsets(sizes: DataFrame, n_buckets: int) -> DataFrame:
    """Add each bucket's ``offset``: the total row count of all preceding buckets."""
    sizes = sizes.selectExpr(
        "*", f"int(bucket * {_NUM_RANGES}L DIV {n_buckets}) AS stretch"
    )
    totals = dict(sizes.groupBy("stretch").sum("size").collect())
    range_starts = ", ".join(
        map(
            "{}L".format,
            accumulate((totals.get(i, 0) for i in range(_NUM_RANGES)), initial=0),
        )
    )
    offset_in_range = "sum(size) OVER (PARTITION BY stretch ORDER BY bucket) - size"
    return sizes.selectExpr(
        "bucket",
        "size",
        f"array({range_starts})[stretch] + {offset_in_range} AS offset",
    )


def _assign_positions(records_and_positions: DataFrame) -> DataFrame:
    """Assign shuffled positions to each bucket's records in hash order, avoiding the extra shuffle of a join."""
    bucket_window = Window.partitionBy("bucket")
    item_index = (
        F.row_number().over(bucket_window.orderBy(F.asc_nulls_last("hash"), "ordinal"))
        - 1
    )
    position = F.lag("at").over(
        bucket_window.orderBy("item", F.asc_nulls_first("hash"))
    )
    return (
        records_and_positions.withColumn("item", F.coalesce("item", item_index))
        .withColumn("at", position)
        .filter("hash IS NOT NULL")
        .withColumn(
            "at",
            F.coalesce(
                "at", F.raise_error("The rows changed while they were being sharded.")
            ),
        )
    )
