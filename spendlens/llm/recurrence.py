"""Prefilter for the window joins that finds which tokens of a document also occur in another document.

Most tokens of a copied passage, and of its source, recur in another document. Text where they do not needs no
windows. That includes the text around a common line, whose windows would otherwise all share that line's signature.

Each task resolves tokens repeated across its own documents locally and emits a probe of a few bytes for each remaining
token, so a very common token costs one probe per task. Hash collisions can only cause false positives.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlens.llm import corpus
from spendlens.llm.batches import iter_chunk_slices
from spendlens.llm.packed_records import (
    PACKED_SCHEMA,
    hash_to_bucket,
    pack,
    coalesce_arrays,
    unpack,
)

_TOKEN_DTYPE = np.dtype([("hash", "i8"), ("doc_id", "i8"), ("position", "i4")])
# The two low bits of ``news`` hold the annotation type. The rest hold a probe's truncated hash or a match's run length.
_ANNOTATION_DTYPE = np.dtype([("news", "u4"), ("doc_id", "i8"), ("position", "i4")])
_PROBE, _RECURS, _IS_OLD = range(3)
_BUCKET_TEXT_BYTES = 3 * 2**20


def find_recurring_tokens(
    texts: DataFrame, tokenize: Callable[[str], np.ndarray], min_count: int, within: int
) -> DataFrame:
    """Return ``doc_id`` and ``marks`` for documents with at least ``min_count`` recurring tokens close together.

    The recurring tokens must fall inside one window of ``within`` tokens.
    """
    n_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_buckets = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / _BUCKET_TEXT_BYTES),
    )

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in coalesce_arrays(
            _build_token_records(batch[chunk], tokenize)
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        ):
            recurs, in_earlier_doc = _flag_recurring_tokens(
                tokens["hash"], tokens["doc_id"]
            )
            matches = np.append(
                _encode_runs(tokens, recurs, _RECURS),
                _encode_runs(tokens, in_earlier_doc, _IS_OLD),
            )
            unresolved = tokens[~in_earlier_doc]
            annotations = np.append(
                matches, _build_annotations(unresolved, unresolved["hash"], _PROBE)
            )
            yield pack(
                annotations,
                hash_to_bucket(
                    np.append(matches["doc_id"], unresolved["hash"]), n_buckets
                ),
            )

    def resolve_probes(bucket: pa.Table) -> pa.Table:
        annotations = unpack(bucket["records"], _ANNOTATION_DTYPE)
        is_probe = annotations["news"] & 3 == _PROBE
        probes = annotations.compress(is_probe)
        recurs, in_earlier_doc = _flag_recurring_tokens(
            probes["news"], probes["doc_id"]
        )
        resolved = _build_annotations(
            probes.compress(recurs),
            1,
            np.where(in_earlier_doc[recurs], _IS_OLD, _RECURS),
        )
        matches = np.append(annotations.compress(~is_probe), resolved)
        return pa.table(pack(matches, hash_to_bucket(matches["doc_id"], n_buckets)))

    def build_bitmaps(bucket: pa.Table) -> pa.Table:
        bitmaps = dict(
            _build_doc_bitmaps(
                unpack(bucket["records"], _ANNOTATION_DTYPE), min_count, within
            )
        )
        return pa.table(
            [pa.array(bitmaps, pa.int64()), pa.array(bitmaps.values(), pa.binary())],
            ["doc_id", "marks"],
        )

    probes = corpus.partitioned(
        texts.mapInArrow(emit_probes, PACKED_SCHEMA), 2 * n_bytes, "bucket"
    ).groupBy("bucket")
    resolved = corpus.partitioned(
        probes.applyInArrow(resolve_probes, PACKED_SCHEMA), n_bytes // 4, "bucket"
    ).groupBy("bucket")
    return resolved.applyInArrow(build_bitmaps, "doc_id long, marks binary")


def decode_token_flags(bitmap: bytes, n_tokens: int) -> np.ndarray:
    """Decode two flags per token: whether it occurs in another document, and whether in one with a smaller id."""
    return np.unpackbits(
        np.frombuffer(bitmap, np.uint8).reshape(2, -1), axis=1, count=n_tokens
    ).view(bool)


def _build_token_records(
    batch: pa.RecordBatch, tokenize: Callable[[str], np.ndarray]
) -> np.ndarray:
    doc_ids, texts = zip(
        *dict.fromkeys(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()))
    )
    hashes = [tokenize(text) for text in texts]
    sizes = np.array([len(doc_hashes) for doc_hashes in hashes])
    tokens = np.empty(sizes.sum(), _TOKEN_DTYPE)
    tokens["hash"], tokens["doc_id"] = np.concatenate(hashes).view(np.int64), np.repeat(
        doc_ids, sizes
    )
    tokens["position"] = _concat_ranges(sizes)
    return tokens


def _flag_recurring_tokens(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag the tokens that, within this input, occur in another document, and those in one with a smaller id."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    equals_previous = np.diff(sorted_hashes, prepend=~sorted_hashes[:1]) == 0
    is_duplicate = equals_previous | np.roll(equals_previous, -1)
    dup_indices = order[is_duplicate]
    starts = np.flatnonzero(~equals_previous[is_duplicate])
    dup_doc_ids = doc_ids[dup_indices]
    sizes = np.diff(starts, append=len(dup_indices))
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(dup_doc_ids, starts), sizes)
        for ufunc in (np.minimum, np.maximum)
    )
    flags = np.zeros((2, len(hashes)), bool)
    flags[0, dup_indices], flags[1, dup_indices] = (
        max_ids > min_ids,
        dup_doc_ids > min_ids,
    )
    return flags


def _build_annotations(
    tokens: np.ndarray, values: np.ndarray | int, kinds: np.ndarray | int
) -> np.ndarray:
    records = np.empty(len(tokens), _ANNOTATION_DTYPE)
    records["news"], records["doc_id"], records["position"] = (
        values << 2 | kinds,
        tokens["doc_id"],
        tokens["position"],
    )
    return records


def _encode_runs(tokens: np.ndarray, mask: np.ndarray, kind: int) -> np.ndarray:
    """Run-length encode the tokens selected by ``mask``, with one annotation per run within a text."""
    continues_run = mask & np.roll(mask, 1) & (tokens["position"] > 0)
    run_starts = np.flatnonzero(mask & ~continues_run)
    run_ends = np.flatnonzero(mask & ~np.roll(continues_run, -1))
    return _build_annotations(tokens.take(run_starts), run_ends - run_starts + 1, kind)


def _build_doc_bitmaps(
    matches: np.ndarray, min_count: int, within: int
) -> Iterator[tuple[int, bytes]]:
    doc_ids, doc_indices = np.unique(matches["doc_id"], return_inverse=True)
    lengths = (matches["news"] >> 2).astype(np.int64)
    in_earlier_doc = matches["news"] & 3 == _IS_OLD
    # Lay the documents out in one flat array, padded so that no window spans two documents.
    sizes = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(sizes, doc_indices, matches["position"] + lengths)
    offsets = np.cumsum([0, *(sizes + within)])
    starts = offsets[doc_indices] + matches["position"]
    flags = np.empty((2, offsets[-1]), bool)
    for row, mask in enumerate((slice(None), in_earlier_doc)):
        opened, closed = (
            np.bincount(bounds[mask], minlength=offsets[-1])
            for bounds in (starts, starts + lengths)
        )
        flags[row] = np.cumsum(opened - closed) > 0
    positions = np.flatnonzero(flags[0])
    window_ends = positions[min_count - 1 :]
    dense_window_ends = window_ends[
        window_ends - positions[: len(window_ends)] < within
    ]
    for doc_idx in np.unique(
        np.searchsorted(offsets, dense_window_ends, side="right") - 1
    ):
        yield int(doc_ids[doc_idx]), np.packbits(
            flags[:, offsets[doc_idx] :][:, : sizes[doc_idx]], axis=1
        ).tobytes()


def _concat_ranges(sizes: np.ndarray) -> np.ndarray:
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
