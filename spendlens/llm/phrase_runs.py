"""Serialize sorted runs of n-gram counts for a shuffle, and merge them afterwards.

Each run is sorted by the byte order of its words and front-coded: an n-gram stores only the words after the prefix it
shares with the previous one. Words are stored verbatim, so tasks need no shared dictionary and words cannot collide.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per n-gram: the length of the prefix shared with the previous n-gram and the total length, both in words.
_SHAPE_DTYPE = np.dtype([("shared", "u1"), ("length", "u1")])


class PhraseCounts(NamedTuple):
    """N-gram counts. Each row of ``keys`` holds indices into the sorted ``words``; 0 is the empty padding word."""

    words: pa.Array
    keys: np.ndarray
    counts: np.ndarray


def sort_vocabulary(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Sort an array of distinct ``words`` and return it with a mapping from old to new indices."""
    order = pc.sort_indices(words).to_numpy()
    positions = np.empty(len(order), np.uint32)
    positions[order] = np.arange(len(order))
    return words.take(order), positions


def pack(phrases: PhraseCounts, run_ids: np.ndarray) -> dict[str, pa.Array]:
    """Serialize ``phrases`` into columns with one row per run. ``run_ids`` must cover a contiguous range from 0."""
    order = _argsort_rows([run_ids, *phrases.keys.T], "quicksort")
    keys = phrases.keys.take(order, axis=0)
    offsets = np.cumsum([0, *np.bincount(run_ids)])
    is_suffix = _prefix_change_mask(keys)
    is_suffix[offsets[:-1]] = True
    shapes = np.rec.fromarrays(
        [is_suffix.argmax(axis=1), np.count_nonzero(keys, axis=1)], _SHAPE_DTYPE
    )
    word_offsets = np.append(
        0, np.cumsum(shapes["length"] - shapes["shared"], dtype=np.int64)
    )[offsets]
    suffix_words = pa.ListArray.from_arrays(
        word_offsets, phrases.words.take(keys[is_suffix & (keys > 0)])
    )
    return {
        "words": pc.binary_join(suffix_words, pa.scalar(b" ")),
        "shapes": _to_binary_array(shapes, offsets),
        "counts": _to_binary_array(phrases.counts[order], offsets),
    }


def merge(runs: pa.Table) -> PhraseCounts:
    """Merge ``runs`` into sorted, distinct n-grams with summed counts."""
    shapes = _from_binary_array(runs["shapes"], _SHAPE_DTYPE)
    counts = _from_binary_array(runs["counts"], np.int64)
    suffix_words = (
        pc.split_pattern(pa.array([b"", *runs["words"].to_pylist()]), " ")
        .flatten()
        .dictionary_encode()
    )
    words, positions = sort_vocabulary(suffix_words.dictionary)
    columns = np.arange(shapes["length"].max())
    keys = np.zeros((len(shapes), len(columns)), np.uint32)
    is_suffix = columns >= shapes["shared"][:, None]
    keys[is_suffix & (columns < shapes["length"][:, None])] = positions[
        suffix_words.indices.to_numpy()[1:]
    ]
    for column in columns:
        keys[:, column] = keys[is_suffix[:, column], column][
            np.cumsum(is_suffix[:, column]) - 1
        ]
    # The stable sort detects the already sorted runs, so it only has to merge them.
    order = _argsort_rows(list(keys.T), "stable")
    keys = keys.take(order, axis=0)
    group_starts = np.flatnonzero(_prefix_change_mask(keys)[:, -1])
    return PhraseCounts(
        words,
        keys.take(group_starts, axis=0),
        np.add.reduceat(counts[order], group_starts),
    )


def iter_prefix_totals(
    merged: PhraseCounts,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each prefix length with the first row index and total count of every prefix of that length."""
    for column, is_new_prefix in enumerate(_prefix_change_mask(merged.keys).T):
        group_starts = np.flatnonzero(is_new_prefix)
        is_long_enough = merged.keys[group_starts, column] > 0
        yield column + 1, group_starts[is_long_enough], np.add.reduceat(
            merged.counts, group_starts
        )[is_long_enough]


def _prefix_change_mask(keys: np.ndarray) -> np.ndarray:
    """Flag the cells where a row differs from the previous row in that column or an earlier one."""
    differs = np.ones(keys.shape, bool)
    differs[1:] = keys[1:] != keys[:-1]
    for column in range(1, keys.shape[1]):
        differs[:, column] |= differs[:, column - 1]
    return differs


def _argsort_rows(columns: list[np.ndarray], kind: str) -> np.ndarray:
    """Return the indices that sort by ``columns``, packing as many columns as fit into one integer sort key."""
    sort_key = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    for column in columns:
        radix = int(column.max()) + 1
        if key_range * radix >= 2**63:
            order = np.argsort(sort_key, kind=kind)
            sort_key[order], key_range = (
                np.cumsum(np.diff(sort_key[order], prepend=0) != 0),
                len(sort_key) + 1,
            )
        sort_key = sort_key * radix + column
        key_range = key_range * radix
    return np.argsort(sort_key, kind=kind)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def _from_binary_array(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
