"""Find long repeated sequences across token streams using a suffix array."""

import numpy as np


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first ``depth`` tokens, and a mask of where that prefix changes.

    Ties are broken by position. Uses prefix doubling, with larger steps when more ranks can be packed into an integer.
    Sorting deeper is unnecessary because any longer repeat is a chain of repeats of ``depth`` tokens. Tokens must be
    integers in [0, 2**31).
    """
    ranks = tokens.astype(np.int64) + 1
    sorted_depth = 1
    while True:
        bits_per_rank = int(ranks.max()).bit_length()
        sort_keys = ranks
        key_depth = sorted_depth
        for _ in range(63 // bits_per_rank - 1):
            key_depth = min(key_depth + sorted_depth, depth)
            next_ranks = ranks[key_depth - sorted_depth :]
            sort_keys = sort_keys << bits_per_rank
            sort_keys[: len(next_ranks)] |= next_ranks
        order = np.argsort(sort_keys, kind="stable" if key_depth == depth else None)
        is_boundary = np.diff(sort_keys[order], prepend=-1) != 0
        if (sorted_depth := key_depth) == depth:
            return order, is_boundary
        ranks[order] = np.cumsum(is_boundary)


def find_shared_ngrams(
    tokens: np.ndarray, stream_ids: np.ndarray, ngram_size: int, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For the n-gram at each position, return its first occurrence and the total weight of the streams containing it.

    ``stream_ids`` maps each token to its stream and must be ascending. Each stream must end with a unique sentinel.
    """
    order, is_boundary = build_suffix_array(tokens, ngram_size)
    ngram_ids = np.cumsum(is_boundary) - 1
    sorted_stream_ids = stream_ids[order]
    is_first_in_stream = is_boundary | (np.diff(sorted_stream_ids, prepend=-1) != 0)
    first_positions, total_weights = np.empty((2, len(tokens)), np.int64)
    first_positions[order] = order[is_boundary][ngram_ids]
    total_weights[order] = np.bincount(
        ngram_ids, weights[sorted_stream_ids] * is_first_in_stream
    )[ngram_ids]
    return first_positions, total_weights
