"""Tests for batching and packing records before a shuffle."""

import numpy as np

from spendlens.llm.packed_records import pack, coalesce_arrays, unpack


def test_coalesce_arrays_preserves_all_records_in_order():
    batches = coalesce_arrays(iter(np.split(np.arange(12), [2, 2, 5, 11])), size=4)
    assert [batch.tolist() for batch in batches] == [
        [0, 1, 2, 3, 4],
        [5, 6, 7, 8, 9, 10],
        [11],
    ]
    assert not list(coalesce_arrays(iter([])))


def test_pack_unpack_round_trip_preserves_record_order_per_bucket():
    records = np.array(
        [(i - 5, 2**40 * i) for i in range(11)], [("small", "i2"), ("large", "i8")]
    )
    packed = pack(records, np.arange(11) % 3 * 2**33)
    assert packed["bucket"].to_pylist() == [0, 2**33, 2**34]
    for i in range(3):
        assert (
            unpack(packed["records"][i : i + 1], records.dtype).tolist()
            == records[i::3].tolist()
        )
    assert not len(unpack(pack(records[:0], np.arange(0))["records"], records.dtype))
