"""Join compact windows, first by signature and then by interval.

There are several windows for every ten words, and each is only a few numbers. They are therefore packed into arrays
for shuffling, one row per bucket, and each task joins one bucket of bounded size at a time.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import corpus
from spendlens.llm.packed_records import (
    PACKED_SCHEMA,
    hash_to_bucket,
    pack,
    coalesce_arrays,
    unpack,
)
from spendlens.session import release

# All subsequences of a document that start at positions ``first`` through ``last`` share the signature.
WINDOW = np.dtype(
    [("signature", "i8"), ("doc_id", "i8"), ("first", "i4"), ("last", "i4")]
)
_SPAN_COLUMNS = ["doc_id", "first", "last"]
_LINK_DTYPE = np.dtype([(side, WINDOW.descr[1:]) for side in ("copy", "source")])
_WINDOW_SCHEMA = "signature long, doc_id long, first int, last int"

_WINDOWS_PER_BUCKET = 200_000
_SAMPLE_ONE_IN = 64
_HOT_KEY_SAMPLE_THRESHOLD = 16
_MAX_HUBS = 1_000_000

WindowSource = Callable[[pa.RecordBatch], Iterator[np.ndarray]]


def link_duplicate_windows(
    docs: DataFrame, extract_windows: WindowSource, staging: corpus.StagingTables
) -> DataFrame:
    """Link each window in ``docs`` to the first window with the same signature, excluding self-links.

    The first window of a hot signature (one found in many documents) is its *hub*. Hubs are broadcast, so windows
    with a hot signature need not be co-located and are salted across all buckets to avoid skew.
    """
    hot_signatures, n_windows = _estimate_load(docs, extract_windows)
    min_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = hub_bucket = max(
        min_buckets, math.ceil(n_windows / _WINDOWS_PER_BUCKET)
    )
    hot_signatures_bc = docs.sparkSession.sparkContext.broadcast(hot_signatures)

    def bucket_by_signature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in coalesce_arrays(
            chunk for batch in batches for chunk in extract_windows(batch)
        ):
            is_hot = pc.is_in(
                pa.array(windows["signature"]), pa.array(hot_signatures_bc.value)
            ).to_numpy(False)
            yield pack(
                windows,
                hash_to_bucket(
                    windows["signature"] + is_hot * windows["doc_id"], n_buckets
                ),
            )
            hot_windows = _sort_windows(windows[is_hot])
            hub_candidates = hot_windows.take(
                np.unique(hot_windows["signature"], return_index=True)[1]
            )
            yield pack(hub_candidates, np.full(len(hub_candidates), hub_bucket))

    bucketed_windows = staging.stage(
        docs.mapInArrow(bucket_by_signature, PACKED_SCHEMA)
    )
    hubs = (
        _first_window_per_signature(
            bucketed_windows.filter(F.col("bucket") == hub_bucket)
        )
        if len(hot_signatures)
        else np.empty(0, WINDOW)
    )
    hubs_bc = docs.sparkSession.sparkContext.broadcast(hubs)

    def link_to_sources(bucket: pa.Table) -> pa.Table:
        windows = _sort_windows(unpack(bucket["records"], WINDOW))
        signatures = np.ascontiguousarray(windows["signature"])
        sources = windows.take(np.searchsorted(signatures, signatures))
        has_hub, matched_hubs = _lookup_hubs(windows, hubs_bc.value)
        sources[has_hub] = matched_hubs
        pairs = np.empty(len(windows), _LINK_DTYPE)
        pairs["copy"], pairs["source"] = windows[_SPAN_COLUMNS], sources[_SPAN_COLUMNS]
        pairs = pairs.compress(pairs["copy"] != pairs["source"])
        return pa.table(pack(pairs, hash_to_bucket(pairs["copy"]["doc_id"], n_buckets)))

    def partition_by_bucket(packed_df: DataFrame) -> DataFrame:
        return corpus.partitioned(packed_df, n_windows * WINDOW.itemsize, "bucket")

    partitioned_windows = partition_by_bucket(
        bucketed_windows.filter(F.col("bucket") != hub_bucket)
    )
    return partition_by_bucket(
        partitioned_windows.groupBy("bucket").applyInArrow(
            link_to_sources, PACKED_SCHEMA
        )
    )


def find_overlapping_spans(
    links: DataFrame, min_depth: int, max_gap: int, in_step: bool = False
) -> DataFrame:
    """Merge links into document spans, keeping those where at least ``min_depth`` links overlap at some position.

    ``links`` is the output of ``link_duplicate_windows``. Links to the same source document are merged if they are at
    most ``max_gap`` apart; with ``in_step``, they must also have the same offset from the source.
    The output columns are ``doc_id``, ``first`` and ``last``, and the same with the prefix ``source_``.
    """

    def merge_intervals(bucket: pa.Table) -> pa.Table:
        pairs = unpack(bucket["records"], _LINK_DTYPE)
        copy, source = pairs["copy"], pairs["source"]
        sort_keys = np.array(
            [
                copy["first"],
                in_step * (source["first"] - copy["first"]),
                source["doc_id"],
                copy["doc_id"],
            ]
        )
        order = np.lexsort(sort_keys)
        copy, source = copy.take(order), source.take(order)
        # Shift each document pair into a disjoint position range, so a single sweep covers them all.
        group_offsets = (
            np.cumsum(np.diff(sort_keys[1:, order], prepend=0).any(axis=0)) << 32
        )
        starts = group_offsets + copy["first"]
        ends = group_offsets + copy["last"]
        depths = np.arange(1, len(starts) + 1) - np.searchsorted(np.sort(ends), starts)
        span_boundaries = np.flatnonzero(
            np.append(True, starts[1:] - np.maximum.accumulate(ends)[:-1] > max_gap + 1)
        )
        columns = {
            prefix + name: reducer.reduceat(side[name], span_boundaries)
            for prefix, side in (("", copy), ("source_", source))
            for name, reducer in zip(
                _SPAN_COLUMNS, (np.minimum, np.minimum, np.maximum)
            )
        }
        return pa.table(columns).filter(
            np.maximum.reduceat(depths, span_boundaries) >= min_depth
        )

    schema = "doc_id long, first int, last int, source_doc_id long, source_first int, source_last int"
    return links.groupBy("bucket").applyInArrow(merge_intervals, schema)


def _estimate_load(
    docs: DataFrame, extract_windows: WindowSource
) -> tuple[np.ndarray, int]:
    """Estimate the hot signatures and total window count from a document sample. Both affect only load balancing."""

    def extract_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(windows)
            for batch in batches
            for windows in extract_windows(batch)
        )

    sample = docs.filter(F.xxhash64("doc_id") % _SAMPLE_ONE_IN == 0)
    windows = corpus.staged(sample.mapInArrow(extract_window_batches, _WINDOW_SCHEMA))
    signature_counts = windows.groupBy("signature").agg(F.count("*").alias("n"))
    top_signatures = (
        signature_counts.filter(F.col("n") >= _HOT_KEY_SAMPLE_THRESHOLD)
        .orderBy(F.desc("n"), "signature")
        .limit(_MAX_HUBS)
    )
    hot_signatures = np.array(
        [row.signature for row in top_signatures.collect()], np.int64
    )
    n_windows = windows.count() * _SAMPLE_ONE_IN
    release(windows)
    return hot_signatures, n_windows


def _first_window_per_signature(packed_df: DataFrame) -> np.ndarray:
    """Collect the first window for each signature to the driver, sorted by signature."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(unpack(batch["records"], WINDOW)) for batch in batches)

    first_windows = (
        packed_df.mapInArrow(unpack_batches, _WINDOW_SCHEMA)
        .groupBy("signature")
        .agg(F.min(F.struct(*_SPAN_COLUMNS)).alias("hub"))
    )
    return np.array(
        sorted((row.signature, *row.hub) for row in first_windows.collect()), WINDOW
    )


def _to_record_batch(windows: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: windows[name] for name in windows.dtype.names})


def _sort_windows(windows: np.ndarray) -> np.ndarray:
    return windows.take(
        np.lexsort([windows["first"], windows["doc_id"], windows["signature"]])
    )


def _lookup_hubs(
    windows: np.ndarray, hubs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the windows whose signature has a hub, and the matching hubs."""
    if not len(hubs):
        return np.zeros(len(windows), bool), hubs
    candidates = hubs.take(
        np.searchsorted(hubs["signature"], windows["signature"]), mode="clip"
    )
    has_hub = candidates["signature"] == windows["signature"]
    return has_hub, candidates[has_hub]
