"""Detect the blocks that are repeated across a host's pages, regardless of how the pages are partitioned.

Pages stay in the *shard* they were read into. Within a shard, the token streams of each host's pages are concatenated,
and a suffix array finds the distinct shingles (token n-grams) and their page counts. Spark sums these counts by
shingle hash, one hash range at a time, and only the totals of repeated shingles are joined back to the shards.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import corpus
from spendlens.llm.batches import coverage_mask
from spendlens.llm.compact_windows import hash_shingles
from spendlens.llm.html_blocks import Page
from spendlens.llm.packed_records import (
    PACKED_SCHEMA,
    hash_to_bucket,
    pack,
    coalesce_arrays,
    unpack,
)
from spendlens.llm.suffix_array import find_shared_ngrams
from spendlens.operators.frames import union_by_name

_RUN = np.dtype([("hash", "i8"), ("shard", "i8"), ("position", "u4"), ("pages", "u4")])
_TOTAL = np.dtype([("position", "u4"), ("pages", "i8")])
_BUCKET_RUNS = 500_000
# 48 hash bits are enough to distinguish the shingles within a bucket.
_HASH_BITS = 2**48 - 1
_HASH_RANGES = 4
_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for detecting repeated content.

    A repeat is a sequence of ``min_tokens`` tokens that occurs on at least ``min_pages`` pages. A token is a word or a
    block start marker. Shorter blocks are padded to that length, so they are repeats if the whole block recurs.
    ``most`` is the minimum fraction of a block's tokens covered by repeats, and of a slot's text in such blocks.
    A block is common or sitewide if it occurs on ``common_share`` or ``sitewide_share`` of the host's pages,
    respectively, and on at least ``min_sitewide_pages``.
    ``shard_bytes`` is the amount of HTML processed at once and does not affect the output.
    """

    min_tokens: int = 8
    min_pages: int = 2
    most: float = 0.8
    common_share: float = 0.4
    sitewide_share: float = 0.9
    min_sitewide_pages: int = 10
    shard_bytes: int = 2 * 2**20


def indexed(
    pages: Sequence[Page],
    hosts: Sequence[int],
    counts: Sequence[bool],
    shingle_size: int,
) -> dict:
    """Build the ``stream``, ``index`` and ``n_runs`` columns for a shard whose pages are sorted by host.

    The stream has one line of tokens per block. Each page starts with a header line shared by all pages, which is used
    to count them, and ends with a unique sentinel token. Duplicate pages (``counts`` is false) are not counted.
    """
    lines, line_pages = [], []
    for page_idx, page in enumerate(pages):
        # Words are non-empty and contain no whitespace, so padding and marker tokens cannot collide with them.
        blocks = (f"\t{block.element.tag} {block.text}" for block in page.blocks)
        lines += [
            line + " " * (shingle_size - 1 - line.count(" "))
            for line in ("\t", *blocks)
        ] + [f"\t{page_idx}"]
        line_pages += [page_idx] * (len(page.blocks) + 2)
    stream = "\n".join(lines).encode()
    tokens = pc.split_pattern(pa.array(stream.split(b"\n")), " ")
    token_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
    sizes = tokens.value_lengths().to_numpy()
    pad_lengths = [len(line) - len(line.rstrip(" ")) for line in lines]
    token_pages = np.repeat(line_pages, sizes)
    weights = np.array(counts)
    host_results, start = [], 0
    for _, page_indices in groupby(range(len(pages)), key=hosts.__getitem__):
        end = np.searchsorted(token_pages, max(page_indices), side="right")
        first_positions, n_pages = find_shared_ngrams(
            token_ids[start:end], token_pages[start:end], shingle_size, weights
        )
        back_offsets = np.arange(end - start) - first_positions
        host_results.append([back_offsets, n_pages * (back_offsets == 0)])
        start = end
    index = _Index(
        np.array(line_pages), sizes, np.array(pad_lengths), *np.hstack(host_results)
    )
    return {
        "stream": zstandard.compress(stream),
        "index": index.to_bytes(),
        "n_runs": int(np.sum(index.back == 0)),
    }


def decode_block_texts(stream: bytes) -> Iterator[list[str]]:
    """Yield the block texts of each page in a shard."""
    for line in zstandard.decompress(stream).decode().split("\n"):
        marker, _, text = line.partition(" ")
        if marker == "\t":
            texts = []
        elif text:
            texts.append(text.rstrip(" "))
        else:
            yield texts


def count_shingles_by_host(
    shards: DataFrame, repetition: RepeatConfig, staging: corpus.StagingTables
) -> DataFrame:
    """Return, per ``shard``, the host-wide page counts (``totals``) of its shingles that occur on multiple pages.

    Hash ranges are processed one at a time, and each range's shuffle data is released before the next begins.
    """
    n_shingles = shards.selectExpr("coalesce(sum(n_runs), 0)").first()[0]
    n_buckets = max(1, math.ceil(n_shingles / _BUCKET_RUNS))
    n_ranges = min(_HASH_RANGES, math.ceil(n_buckets / _HASH_RANGES))

    def pack_shingles(
        batches: Iterator[pa.RecordBatch], hash_range: int
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shingles in coalesce_arrays(
            _get_distinct_shingles(row, repetition.min_tokens, hash_range, n_ranges)
            for row in rows
        ):
            bucket_ids = hash_to_bucket(
                shingles["hash"], math.ceil(n_buckets / n_ranges)
            )
            shingles["hash"] &= _HASH_BITS
            yield pack(shingles, bucket_ids)

    def sum_page_counts(bucket: pa.Table) -> pa.Table:
        shingles = unpack(bucket["records"], _RUN)
        _, group_ids = np.unique(shingles["hash"], return_inverse=True)
        totals = np.rec.fromarrays(
            [
                shingles["position"],
                np.bincount(group_ids, shingles["pages"])[group_ids],
            ],
            _TOTAL,
        )
        is_repeated = totals["pages"] > 1
        return pa.table(pack(totals[is_repeated], shingles["shard"][is_repeated]))

    def aggregate_hash_range(hash_range: int) -> DataFrame:
        streams = shards.select(
            "shard", "stream", "index", F.col("pages.host").alias("hosts")
        )
        shingles = streams.mapInArrow(
            partial(pack_shingles, hash_range=hash_range), PACKED_SCHEMA
        )
        partitioned = corpus.partitioned(
            shingles, n_shingles * _RUN.itemsize // n_ranges, "bucket"
        )
        return staging.stage(
            partitioned.groupBy("bucket").applyInArrow(sum_page_counts, PACKED_SCHEMA)
        )

    totals = union_by_name(
        [aggregate_hash_range(hash_range) for hash_range in range(n_ranges)]
    )
    return totals.groupBy(F.col("bucket").alias("shard")).agg(
        F.collect_list("records").alias("totals")
    )


def find_covered_blocks(
    index: bytes, totals: list[bytes], repetition: RepeatConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the blocks of a shard that are covered by repeats at the repeated, common and sitewide thresholds.

    Also return the host's page count for each page.
    """
    shard_index = _Index.from_bytes(index)
    repeats = unpack(pa.array(totals, pa.binary()), _TOTAL)
    n_pages = np.ones(len(shard_index.back), np.int64)
    n_pages[repeats["position"]] = repeats["pages"]
    n_pages = n_pages[np.arange(len(n_pages)) - shard_index.back]
    starts, is_header = (
        np.cumsum(shard_index.sizes) - shard_index.sizes,
        np.diff(shard_index.owners, prepend=-1) > 0,
    )
    is_block = ~is_header & ~np.roll(is_header, -1)
    host_pages = n_pages[starts[is_header]]
    n_pages[np.repeat(~is_block, shard_index.sizes)] = 0
    starts, sizes = (
        starts[is_block],
        (shard_index.sizes - shard_index.fillers)[is_block],
    )

    def is_covered(min_pages: np.ndarray | int) -> np.ndarray:
        in_repeat = coverage_mask(
            np.flatnonzero(n_pages >= min_pages), repetition.min_tokens, len(n_pages)
        )
        prefix_sum = np.append(0, np.cumsum(in_repeat))
        return (
            prefix_sum[starts + sizes] - prefix_sum[starts] >= repetition.most * sizes
        )

    thresholds = [
        np.repeat(
            np.maximum(repetition.min_sitewide_pages, share * host_pages)[
                shard_index.owners
            ],
            shard_index.sizes,
        )
        for share in (repetition.common_share, repetition.sitewide_share)
    ]
    return (
        np.array(
            [is_covered(threshold) for threshold in (repetition.min_pages, *thresholds)]
        ),
        host_pages,
    )


@dataclass(frozen=True)
class _Index:
    """Shingle index of a shard's token stream.

    Per line: its page index (``owners``), token count (``sizes``) and padding token count (``fillers``).
    Per token, from the suffix array: the offset ``back`` to the first occurrence of its shingle within the host and
    shard and, at that first occurrence, the number of ``pages`` that contain the shingle.
    """

    owners: np.ndarray
    sizes: np.ndarray
    fillers: np.ndarray
    back: np.ndarray
    pages: np.ndarray

    def to_bytes(self) -> bytes:
        return zstandard.compress(
            np.concatenate([[len(self.owners)], *vars(self).values()])
            .astype(np.int32)
            .data
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "_Index":
        values = np.frombuffer(zstandard.decompress(data), np.int32)
        by_line, by_token = np.split(values[1:], [3 * values[0]])
        return cls(*by_line.reshape(3, -1), *by_token.reshape(2, -1))


def _hash_tokens(stream: bytes) -> np.ndarray:
    """Compute a polynomial hash of each token's bytes. Vectorised in NumPy because it runs once per hash range."""
    data = np.frombuffer(b" " + stream.replace(b"\n", b" "), np.uint8)
    starts = np.flatnonzero(data == ord(" "))
    steps = np.diff(starts, prepend=0)
    terms = _powers(_BASE, len(data))
    terms *= data + np.uint8(1)
    hashes = np.add.reduceat(terms, starts) * np.cumprod(
        _powers(pow(_BASE, -1, 2**64), steps.max() + 1)[steps]
    )
    return hashes ^ hashes >> np.uint64(32)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def _get_distinct_shingles(
    shard: dict, shingle_size: int, hash_range: int, n_ranges: int
) -> np.ndarray:
    """Return the shard's distinct shingles in a hash range. Each hash depends only on the tokens and the host."""
    index = _Index.from_bytes(shard["index"])
    hosts = np.repeat(np.array(shard["hosts"], np.int64)[index.owners], index.sizes)
    hashes = hash_shingles(
        _hash_tokens(zstandard.decompress(shard["stream"])), shingle_size
    ).view(np.int64)
    hashes = hashes ^ hosts[: len(hashes)]
    is_in_range = (hashes >> 56).astype(np.uint8) % n_ranges == hash_range
    starts = np.flatnonzero(is_in_range & (index.back[: len(hashes)] == 0))
    shingles = np.empty(len(starts), _RUN)
    shingles["hash"], shingles["shard"], shingles["position"] = (
        hashes[starts],
        shard["shard"],
        starts,
    )
    shingles["pages"] = index.pages[starts]
    return shingles
