"""Candidate verification: align two excerpts to find their near-duplicate passages."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spendlens.llm.batches import coverage_mask
from spendlens.llm.compact_windows import hash_shingles


class Passage(NamedTuple):
    """A pair of aligned token spans (end-exclusive) and the exact Jaccard similarity of their token sets."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float


def align(
    tokens: np.ndarray, source: np.ndarray, width: int, min_similarity: float
) -> tuple[list[Passage], np.ndarray]:
    """Find passages that meet ``min_similarity``, start and end on shared tokens and span ``width``+ tokens per side.

    Also returns a mask of the length-``width`` subsequences that lie in a passage and would qualify on their own.
    """
    is_aligned = np.zeros(max(len(tokens) - width + 1, 0), bool)
    if min(len(tokens), len(source)) < width:
        return [], is_aligned
    if np.array_equal(tokens, source):
        return [Passage(0, len(tokens), 0, len(tokens), 1.0)], ~is_aligned
    positions = _find_source_positions(tokens, source, width)
    overlap_cumsum = np.concatenate([[0], np.cumsum(positions >= 0)])
    overlap = overlap_cumsum[width:] - overlap_cumsum[:-width]
    is_dense = coverage_mask(
        np.flatnonzero(overlap / (2 * width - overlap) >= min_similarity),
        width,
        len(tokens),
    )
    passages = list(
        _extract_passages(tokens, source, positions, is_dense, width, min_similarity)
    )
    for passage in passages:
        is_aligned[passage.start : passage.end - width + 1] = True
    start = positions[: len(is_aligned)]
    span = positions[width - 1 :] - positions[: len(is_aligned)] + 1
    return passages, is_aligned & (start >= 0) & (span >= width) & (
        overlap >= min_similarity * (width + span - overlap)
    )


def find_exact_matches(
    tokens: np.ndarray, source: np.ndarray, width: int
) -> list[Passage]:
    """Return every subsequence of ``width`` tokens that also occurs in the source, regardless of context."""
    match_positions = _find_first_positions(
        hash_shingles(tokens, width), hash_shingles(source, width)
    ).tolist()
    return [
        Passage(i, i + width, pos, pos + width, 1.0)
        for i, pos in enumerate(match_positions)
        if pos >= 0
    ]


def _extract_passages(
    tokens: np.ndarray,
    source: np.ndarray,
    positions: np.ndarray,
    mask: np.ndarray,
    width: int,
    min_similarity: float,
) -> Iterator[Passage]:
    """Yield the passages within the high-overlap spans marked by ``mask``.

    A span below ``min_similarity`` matches several source regions, so it is split at the largest position gap.
    """
    spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    pending = [
        start + np.flatnonzero(positions[start:end] >= 0) for start, end in spans
    ]
    while pending:
        matched_indices = pending.pop()
        start, end = int(matched_indices[0]), int(matched_indices[-1]) + 1
        source_start = int(positions[matched_indices].min())
        source_end = int(positions[matched_indices].max()) + 1
        if min(end - start, source_end - source_start) < width:
            continue
        similarity = _jaccard(tokens[start:end], source[source_start:source_end])
        if similarity >= min_similarity:
            yield Passage(start, end, source_start, source_end, similarity)
        else:
            gaps = abs(np.diff(positions[matched_indices]))
            max_gap_indices = np.flatnonzero(gaps == gaps.max())
            pending += np.split(
                matched_indices, [max_gap_indices[len(max_gap_indices) // 2] + 1]
            )


def _find_source_positions(
    tokens: np.ndarray, source: np.ndarray, width: int
) -> np.ndarray:
    """Return each token's source position, or -1. Prefer an exact subsequence match over the first occurrence."""
    positions = _find_first_positions(tokens, source)
    match_positions = _find_first_positions(
        hash_shingles(tokens, width), hash_shingles(source, width)
    )
    starts = np.flatnonzero(match_positions >= 0)
    covered_indices = np.flatnonzero(coverage_mask(starts, width, len(tokens)))
    latest_starts = starts[np.searchsorted(starts, covered_indices, side="right") - 1]
    positions[covered_indices] = (
        match_positions[latest_starts] + covered_indices - latest_starts
    )
    return positions


def _find_first_positions(values: np.ndarray, source: np.ndarray) -> np.ndarray:
    order = np.argsort(source, kind="stable")
    candidates = order[
        np.minimum(np.searchsorted(source[order], values), len(source) - 1)
    ]
    return np.where(source[candidates] == values, candidates, -1)


def _jaccard(left: np.ndarray, right: np.ndarray) -> float:
    combined = np.concatenate([left, right])
    n_left, n_right, n_union = (
        np.count_nonzero(np.diff(np.sort(tokens))) + 1
        for tokens in (left, right, combined)
    )
    return (n_left + n_right - n_union) / n_union
