"""Compact windows: all subsequences of a text, grouped by their min-hash.

In the Cartesian tree over the token hashes, a node at ``centre`` whose subtree spans ``left`` to ``right`` is the
minimum of exactly the subsequences that start in ``left..centre`` and end in ``centre..right``. One triple represents
all of them, and only about ``2n / width`` nodes span at least ``width`` tokens (Peng, Wang and Deng, "Near-Duplicate
Sequence Search at Scale for Large Language Model Memorization Evaluation", 2023).
"""

import numpy as np
import xxhash

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str, shingle_words: int) -> np.ndarray:
    """Tokenize text into hashed shingles of ``shingle_words`` words. Split on ASCII whitespace and lowercase A-Z."""
    return hash_shingles(hash_words(text), shingle_words)


def hash_words(text: str) -> np.ndarray:
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * _HASH_MULTIPLIER
        return (mixed ^ mixed >> 29) + right

    return _rolling_reduce(hashes, width, combine_hashes)


def permute_hashes(tokens: np.ndarray, seed: int) -> np.ndarray:
    """Rehash the tokens with the hash function selected by ``seed``."""
    return tokens * np.uint64(xxhash.xxh64_intdigest(b"", seed) | 1)


def find_compact_windows(
    hashes: np.ndarray, separators: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return ``left``, ``centre`` and ``right`` for nodes spanning at least ``width`` tokens. Ties go to the left.

    Handles several texts at once: no window includes a position in ``separators``, which must contain the first and
    last positions.
    """
    keys = (hashes | np.uint64(2**32)) & ~_LOW_32_BITS_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    keys[separators] = separators
    # Nodes spanning at least ``width`` tokens are the sliding-window minima. Only this top part of the tree is built.
    is_node = np.zeros(len(keys), bool)
    is_node[_rolling_reduce(keys, width, np.minimum) & _LOW_32_BITS_MASK] = is_node[
        separators
    ] = True
    centres = np.flatnonzero(is_node)
    left_ancestors, right_ancestors = _find_nearest_ancestors(keys[centres].tolist())
    is_token = keys[centres] > _LOW_32_BITS_MASK
    return (
        centres[left_ancestors[is_token]] + 1,
        centres[is_token],
        centres[right_ancestors[is_token]] - 1,
    )


def _find_nearest_ancestors(keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's nearest left and right ancestors, which bound its subtree.

    Builds the Cartesian tree using a monotonic stack that holds its right spine.
    """
    left_ancestors = [0] * len(keys)
    right_ancestors = [len(keys) - 1] * len(keys)
    stack = [0]
    for node in range(1, len(keys)):
        while keys[stack[-1]] > keys[node]:
            right_ancestors[stack.pop()] = node
        left_ancestors[node] = stack[-1]
        stack.append(node)
    return np.array(left_ancestors), np.array(right_ancestors)


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The halves in the last step may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
