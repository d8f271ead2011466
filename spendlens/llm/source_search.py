"""Search for a window's source among all earlier windows with the same signature.

A common passage gives thousands of windows the same signature, too many to align pairwise. Instead, the windows that
contain each token are stored as an integer bitset, so the necessary conditions for a match are checked on all of them
at once. The remaining candidates are aligned, earliest first, until none of them could cover another word.
"""

from collections.abc import Iterator, Sequence
from functools import cache, reduce
from itertools import accumulate, compress
from operator import and_, or_
from typing import NamedTuple

import numpy as np

from spendlens.llm.alignment import Passage, align, find_exact_matches
from spendlens.llm.batches import coverage_mask
from spendlens.llm.compact_windows import hash_shingles

_MANY_SOURCES_THRESHOLD = 64


class Excerpt(NamedTuple):
    """The ``tokens`` of a compact window's minimum-length subsequences, and a mask of words no passage covers yet."""

    doc_id: int
    tokens: np.ndarray
    is_open: np.ndarray


def max_misses(width: int, min_similarity: float) -> int:
    """Return how many tokens of a minimum-length passage may be missing from its source."""
    return sum(
        shared / (2 * width - shared) >= min_similarity for shared in range(width)
    )


def search(
    excerpts: Sequence[Excerpt], width: int, min_similarity: float
) -> Iterator[tuple[int, int, Passage]]:
    """Yield (excerpt index, source index, passage) for passages that contain uncovered words.

    ``excerpts`` must be sorted by document id. Identical excerpts are deduplicated: the first occurrence is the source
    of its duplicates in later documents, and the only one considered as a source for other excerpts.
    """
    first_idx_by_tokens: dict[bytes, int] = {}
    first_indices = [
        first_idx_by_tokens.setdefault(excerpt.tokens.tobytes(), idx)
        for idx, excerpt in enumerate(excerpts)
    ]
    distinct_indices = list(first_idx_by_tokens.values())
    allowed_misses = max_misses(width, min_similarity)
    index = _Index([excerpts[idx] for idx in distinct_indices])
    n_seen = np.add.reduceat(index.is_old, index.starts, dtype=np.int64)
    candidate_ranks = {
        distinct_indices[rank]: rank
        for rank in np.flatnonzero(n_seen >= width - allowed_misses).tolist()
    }
    passage_cache: dict[tuple[int, bytes], list[tuple[int, Passage]]] = {}

    @cache
    def get_outline(idx: int) -> _Outline:
        tokens = excerpts[idx].tokens
        first_positions = dict(
            zip(tokens[::-1].tolist(), range(len(tokens) - 1, -1, -1))
        )
        return _Outline(first_positions, set(hash_shingles(tokens, width).tolist()))

    def find_passages(
        rank: int, is_uncovered: np.ndarray
    ) -> Iterator[tuple[int, Passage]]:
        tokens = excerpts[distinct_indices[rank]].tokens
        span = slice(index.starts[rank], index.starts[rank] + len(tokens))
        extra_words = len(is_uncovered) - len(tokens)
        if not _may_extend_coverage(
            index.is_old[span], is_uncovered, width, allowed_misses
        ):
            return
        remaining = (1 << int(index.n_earlier[rank])) - 1
        postings = [
            index.holders(token_id) if seen else 0
            for token_id, seen in zip(index.kinds[span], index.is_old[span])
        ]
        sources_by_word = _find_candidate_sources(
            postings, width, allowed_misses, extra_words
        )
        remaining &= reduce(or_, compress(sources_by_word, is_uncovered.tolist()), 0)
        while remaining:
            source_idx = distinct_indices[(remaining & -remaining).bit_length() - 1]
            remaining &= remaining - 1
            if not get_outline(source_idx).may_be_source_of(
                get_outline(distinct_indices[rank]), width
            ):
                continue
            source_tokens = excerpts[source_idx].tokens
            for passage in align(tokens, source_tokens, width, min_similarity)[
                0
            ] + find_exact_matches(tokens, source_tokens, width):
                if is_uncovered[passage.start : passage.end + extra_words].any():
                    is_uncovered[passage.start : passage.end + extra_words] = False
                    yield source_idx, passage
            remaining &= reduce(
                or_, compress(sources_by_word, is_uncovered.tolist()), 0
            )

    for idx, (first_idx, (doc_id, tokens, is_uncovered)) in enumerate(
        zip(first_indices, excerpts)
    ):
        if excerpts[first_idx].doc_id < doc_id:
            if is_uncovered.any():
                yield idx, first_idx, Passage(0, len(tokens), 0, len(tokens), 1.0)
        elif first_idx in candidate_ranks and is_uncovered.any():
            if (key := (first_idx, is_uncovered.tobytes())) not in passage_cache:
                passage_cache[key] = list(
                    find_passages(candidate_ranks[first_idx], is_uncovered.copy())
                )
            yield from (
                (idx, source_idx, passage) for source_idx, passage in passage_cache[key]
            )


class _Outline(NamedTuple):
    """Summary of an excerpt: the first position of each token, and the hashes of its minimum-length subsequences."""

    first_places: dict[int, int]
    runs: set[int]

    def may_be_source_of(self, target: "_Outline", width: int) -> bool:
        """Prefilter a pair before the much slower alignment. Rejects most periodic texts, which share every token."""
        positions = [
            self.first_places[token]
            for token in self.first_places.keys() & target.first_places.keys()
        ]
        return max(positions) - min(positions) >= width - 1 or not self.runs.isdisjoint(
            target.runs
        )


class _Index:
    """Inverted index over the concatenated tokens of all excerpts.

    ``kinds`` holds a dense id for each token, and ``is_old`` marks tokens already seen in an earlier document.
    """

    def __init__(self, excerpts: Sequence[Excerpt]):
        lengths, doc_ids = np.array(
            [(len(excerpt.tokens), excerpt.doc_id) for excerpt in excerpts]
        ).T
        self.starts = np.cumsum(lengths) - lengths
        self.n_earlier = np.searchsorted(doc_ids, doc_ids)
        tokens = np.concatenate([excerpt.tokens for excerpt in excerpts])
        excerpt_indices = np.repeat(np.arange(len(excerpts), dtype=np.int32), lengths)
        order = np.argsort(tokens)
        tokens = tokens[order]
        is_boundary = np.concatenate([[True], tokens[1:] != tokens[:-1], [True]])
        self._owners = excerpt_indices[order]
        self._bounds = np.flatnonzero(is_boundary)
        self.kinds = np.empty(len(tokens), np.int64)
        self.kinds[order] = np.cumsum(is_boundary[:-1]) - 1
        self.is_old = (
            np.minimum.reduceat(self._owners, self._bounds[:-1])[self.kinds]
            < self.n_earlier[excerpt_indices]
        )
        self._common: dict[int, int] = {}

    def holders(self, token_id: int) -> int:
        """Return a bitset of the excerpts that contain ``token_id``."""
        excerpt_indices = self._owners[
            self._bounds[token_id] : self._bounds[token_id + 1]
        ]
        if len(excerpt_indices) < _MANY_SOURCES_THRESHOLD:
            return sum(1 << idx for idx in set(excerpt_indices.tolist()))
        if token_id not in self._common:
            self._common[token_id] = int.from_bytes(
                np.packbits(np.bincount(excerpt_indices) > 0, bitorder="little"),
                "little",
            )
        return self._common[token_id]


def _may_extend_coverage(
    is_seen: np.ndarray, is_uncovered: np.ndarray, width: int, allowed_misses: int
) -> bool:
    """Check whether a source containing every previously seen token could produce a passage with an uncovered word."""
    positions = np.flatnonzero(is_seen)
    extra_words = len(is_uncovered) - len(is_seen)
    if (
        positions[-1] - positions[0] < width - 1
        or not is_uncovered[positions[0] : positions[-1] + extra_words + 1].any()
    ):
        return False
    prefix_sums = np.concatenate([[0], np.cumsum(is_seen)])
    dense_starts = np.flatnonzero(
        prefix_sums[width:] - prefix_sums[:-width] >= width - allowed_misses
    )
    positions = positions[coverage_mask(dense_starts, width, len(is_seen))[positions]]
    return (
        len(positions) > 0
        and positions[-1] - positions[0] >= width - 1
        and is_uncovered[positions[0] : positions[-1] + extra_words + 1].any()
    )


def _find_candidate_sources(
    postings: list[int], width: int, allowed_misses: int, extra_words: int
) -> list[int]:
    """Return a bitset per word of the sources whose shared tokens in dense subsequences enclose it and span ``width``.

    A subsequence is dense if at most ``allowed_misses`` of its tokens are missing from the source. Every subsequence of
    a compact window contains the token at ``width - 1``, so misses are counted outwards from that position.
    """

    def update_miss_counts(acc: list[int], bitset: int) -> list[int]:
        return [
            same_misses & bitset | fewer_misses
            for same_misses, fewer_misses in zip(acc, [0, *acc])
        ]

    left, right = (
        list(accumulate(side, update_miss_counts, initial=[-1] * (allowed_misses + 1)))
        for side in (postings[width - 1 :: -1], postings[width:])
    )
    dense = [
        reduce(or_, map(and_, left[width - start], reversed(right[start])))
        for start in range(len(right))
    ]
    dense_prefix, dense_suffix = _prefix_suffix_unions(dense)
    shared = [
        bitset
        & (
            dense_prefix[min(pos, len(dense) - 1)]
            if pos < width
            else dense_suffix[pos - width + 1]
        )
        for pos, bitset in enumerate(postings)
    ]
    shared_prefix, shared_suffix = _prefix_suffix_unions(shared)
    spanning_sources = reduce(or_, map(and_, shared_prefix, shared_suffix[width - 1 :]))
    return [
        spanning_sources & before & after
        for before, after in zip(
            shared_prefix + shared_prefix[-1:] * extra_words,
            shared_suffix[:1] * extra_words + shared_suffix,
        )
    ]


def _prefix_suffix_unions(bitsets: list[int]) -> tuple[list[int], list[int]]:
    """Return the inclusive prefix and suffix unions of ``bitsets`` at each position."""
    return (
        list(accumulate(bitsets, or_)),
        list(accumulate(reversed(bitsets), or_))[::-1],
    )
