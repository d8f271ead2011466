"""Shuffle large numbers of small records efficiently by packing them into one binary row per bucket."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "bucket long, records binary"

_RECORDS_PER_BATCH = 500_000


def coalesce_arrays(
    arrays: Iterator[np.ndarray], size: int = _RECORDS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Concatenate arrays until they reach ``size`` records, so packed rows stay large when there are many buckets."""
    buffered, n_records = [], 0
    for array in arrays:
        buffered.append(array)
        n_records += len(array)
        if n_records >= size:
            yield np.concatenate(buffered)
            buffered, n_records = [], 0
    if buffered:
        yield np.concatenate(buffered)


def hash_to_bucket(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (keys * 0x2545F4914F6CDD1D >> 24) % n_buckets


def pack(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack ``records`` into one row per distinct value of ``bucket_ids``.

    Rows are stored as byte planes (all first bytes, then all second bytes and so on), so small integers compress well
    in the shuffle.
    """
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    payloads = [
        np.ascontiguousarray(chunk.T).tobytes()
        for chunk in np.split(record_bytes, starts)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]],
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack(payloads: pa.Array, dtype: np.dtype) -> np.ndarray:
    planes = [
        np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1)
        for data in [b"", *payloads.to_pylist()]
    ]
    return (
        np.ascontiguousarray(np.concatenate([plane.T for plane in planes]))
        .view(dtype)
        .ravel()
    )
