"""A HAT-trie that counts sequences of word ids (Askitis and Sinha, "HAT-trie", 2007).

Each leaf is a hash container covering a range of next-word ids. A container that exceeds its capacity is split at
the median id, or bursts into a trie node if all its keys share that id. The trie is therefore only as deep as the
frequent prefixes require, and every hash table stays small enough to fit in the CPU cache.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

ID_DTYPE = np.dtype(np.uint32)


class HatTrie:
    """Counter for keys of ``width`` ids, passed as the rows of a matrix. ``len`` is the number of distinct keys.

    Each node range-partitions its keys by the id at ``depth``. ``bounds`` holds each child's inclusive lower bound.
    """

    def __init__(self, width: int, container_keys: int, depth: int = 0):
        self.width = width
        self.container_keys = container_keys
        self.depth = depth
        self.bounds: list[int] = [0]
        self.children: list[HatTrie | Counter[bytes]] = [Counter()]

    def __len__(self) -> int:
        return sum(map(len, self.children))

    def add(self, keys: np.ndarray) -> None:
        child_indices = (
            np.searchsorted(self.bounds, keys[:, self.depth], side="right") - 1
        )
        sort_order = np.argsort(
            child_indices.astype(np.min_scalar_type(len(self.bounds))), kind="stable"
        )
        keys_by_child = np.split(
            keys.take(sort_order, axis=0), np.cumsum(np.bincount(child_indices))[:-1]
        )
        # Iterate in reverse so that a split never shifts the index of an unprocessed child.
        for i, child_keys in reversed(list(enumerate(keys_by_child))):
            child = self.children[i]
            if isinstance(child, HatTrie):
                child.add(child_keys)
                continue
            child.update(self._hashable(child_keys))
            if len(child) > self.container_keys:
                splits = self._split(self.bounds[i], *self._entries(child))
                self.bounds[i : i + 1], self.children[i : i + 1] = zip(*splits)

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys and counts of each container in depth-first order, emptying the trie."""
        for child in self.children:
            if isinstance(child, HatTrie):
                yield from child.drain()
            else:
                yield self._entries(child)
                child.clear()

    def _split(
        self, lower_bound: int, keys: np.ndarray, counts: np.ndarray
    ) -> list[tuple[int, "HatTrie | Counter"]]:
        """Split the range starting at ``lower_bound`` into (lower bound, child) pairs within the container capacity."""
        if len(keys) <= self.container_keys:
            return [
                (lower_bound, Counter(dict(zip(self._hashable(keys), counts.tolist()))))
            ]
        ids = keys[:, self.depth]
        min_id = int(ids.min())
        if min_id == ids.max():
            node = HatTrie(self.width, self.container_keys, self.depth + 1)
            node.bounds[:], node.children[:] = zip(*node._split(0, keys, counts))
            return [(lower_bound, Counter()), (min_id, node), (min_id + 1, Counter())]
        pivot = max(int(np.median(ids)), min_id + 1)
        is_left = ids < pivot
        return self._split(lower_bound, keys[is_left], counts[is_left]) + self._split(
            pivot, keys[~is_left], counts[~is_left]
        )

    def _hashable(self, keys: np.ndarray) -> list[bytes]:
        return (
            np.ascontiguousarray(keys, ID_DTYPE)
            .view(f"V{self.width * ID_DTYPE.itemsize}")
            .ravel()
            .tolist()
        )

    def _entries(self, container: Counter) -> tuple[np.ndarray, np.ndarray]:
        keys = np.frombuffer(b"".join(container), ID_DTYPE).reshape(-1, self.width)
        return keys, np.fromiter(container.values(), np.int64, len(container))
