"""Tests for compact windows against all subsequences, and passage detection against injected duplicates and brute force."""

from collections import Counter, defaultdict
from functools import partial
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest

from spendlens.llm.alignment import align
from spendlens.llm.compact_windows import (
    find_compact_windows,
    permute_hashes,
    shingle_hashes,
)
from spendlens.llm.open_windows import assign_blocks
from spendlens.llm.passage_suspects import SimilarityConfig, find_candidate_docs
from spendlens.llm.recurrence import decode_token_flags, find_recurring_tokens
from spendlens.llm.source_search import Excerpt, search
from spendlens.llm.substring_dedup import remove_passages, find_duplicate_passages
from spendlens.session import scratch_path, written
from tests.factories import values
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_preserved, documents, words

SPAN_COLUMNS = ("doc_id", "start", "end", "source_doc_id", "source_start", "source_end")


def shingles(tokens):
    return {tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)}


def replace_tokens(tokens, *positions):
    return [
        f"edit{pos}" if pos in positions else token for pos, token in enumerate(tokens)
    ]


def corpus_texts():
    exact, short, near, decoy, common = (
        words(size, size) for size in (50, 49, 200, 56, 70)
    )
    texts = {
        1: [*words(30, "a"), *exact, *words(10, "b"), *short],
        2: [*short, *words(7, "c"), *map(str.upper, exact), *words(5, "d")],
        3: near,
        4: [*words(20, "e"), *replace_tokens(near, 45, 92, 139, 186)],
        # Most shingles shared by documents 6 and 7 first occur in 5, which is below the similarity threshold.
        5: replace_tokens(decoy, 20, 36),
        6: decoy,
        7: [*words(3, "f"), *decoy],
        8: words(20_000, "long") + exact * 2,
        9: ["again"] * 3000,
        10: ["again"] * 60,
    }
    texts |= {doc_id: [*words(doc_id, -doc_id), *common] for doc_id in range(20, 50)}
    rng, pool = Random(0), words(400, "pool")
    for doc_id in range(50, 70):
        starts = rng.sample(range(320), 3)
        texts[doc_id] = [
            word
            for start in starts
            for word in pool[start : start + rng.randint(20, 80)]
        ]
    return texts


TEXTS = corpus_texts()


@pytest.fixture(scope="module")
def docs():
    rows = [(doc_id, " ".join(tokens)) for doc_id, tokens in TEXTS.items()]
    return documents([*rows, rows[1], (None, rows[2][1]), *EDGE_CASE_ROWS])


@pytest.fixture(scope="module")
def passages(docs):
    return written(find_duplicate_passages(docs))


@pytest.mark.parametrize("distinct", [4, 1000], ids=["ties", "no ties"])
def test_each_wide_subsequence_maps_only_to_its_min_hash_window(distinct):
    hashes = np.random.default_rng(0).integers(1, distinct, 90).astype(
        np.uint64
    ) << np.uint64(40)
    barriers, width = np.array([0, 3, 4, 60, 89]), 6
    windows = list(zip(*find_compact_windows(hashes, barriers, width)))
    assert all(right - left + 1 >= width for left, _, right in windows)
    for first in range(90):
        for last in range(first + width - 1, 90):
            centres = [
                centre
                for left, centre, right in windows
                if left <= first <= centre <= last <= right
            ]
            crosses_barrier = any(first <= barrier <= last for barrier in barriers)
            assert centres == (
                [] if crosses_barrier else [first + hashes[first : last + 1].argmin()]
            )


def test_alignment_splits_span_matching_two_source_regions():
    first, gap, second = (words(80, name) for name in ("first", "gap", "second"))
    copy, source = (
        shingle_hashes(" ".join(tokens), 5)
        for tokens in (second + first, first + gap + second)
    )
    assert sorted(align(copy, source, 46, 0.8)[0]) == [
        (0, 76, 160, 236, 1),
        (80, 156, 0, 76, 1),
    ]


def test_finds_injected_passages_at_exact_offsets(passages):
    assert values(passages.filter("doc_id <= 7"), *SPAN_COLUMNS, "similarity") == [
        (2, 56, 106, 1, 30, 80, 1),
        (4, 20, 220, 3, 0, 200, pytest.approx(176 / 216)),
        (7, 3, 59, 6, 0, 56, 1),
    ]


def test_duplicates_link_only_to_first_occurrence(passages):
    assert values(passages.filter("doc_id BETWEEN 20 AND 49"), *SPAN_COLUMNS) == [
        (doc_id, doc_id, doc_id + 70, 20, 20, 90) for doc_id in range(21, 50)
    ]


def test_all_copies_of_frequent_passage_link_to_one_source():
    passage = " ".join(words(60, "hot"))
    actual = values(
        find_duplicate_passages(
            documents((n, f"own{n} {passage}") for n in range(3000))
        ),
        *SPAN_COLUMNS,
    )
    assert [row[:3] for row in actual] == [(doc_id, 1, 61) for doc_id in range(1, 3000)]
    assert {row[3] for row in actual} == {0}


@pytest.mark.parametrize("copies", [500, 3000])
def test_edited_copies_link_to_original_regardless_of_count(copies):
    # Synthetic edits: each copy has one word replaced with a unique token.
    original = words(60, "original")
    texts = [
        original,
        *(
            [*original[: 10 + n % 40], f"own{n}", *original[11 + n % 40 :]]
            for n in range(copies)
        ),
    ]
    duplicates_df = find_duplicate_passages(documents(enumerate(map(" ".join, texts))))
    assert (
        len(set(values(duplicates_df.filter("source_doc_id = 0"), "doc_id"))) == copies
    )


def test_near_duplicates_preceded_by_variants_match_brute_force():
    # Each synthetic group has four variants with two words changed, the passage, and a copy with one word changed.
    texts = []
    for group_id in range(40):
        passage = words(50, ("family", group_id))
        texts += [
            *(replace_tokens(passage, 8 + n, 40 - n) for n in range(0, 12, 3)),
            passage,
            replace_tokens(passage, 24),
        ]
    shingle_sets = [shingles(tokens) for tokens in texts]
    expected = {
        (doc_id, source_id)
        for doc_id, doc_shingles in enumerate(shingle_sets)
        for source_id, source_shingles in enumerate(shingle_sets[:doc_id])
        if len(doc_shingles & source_shingles)
        >= 0.8 * len(doc_shingles | source_shingles)
    }
    duplicates_df = find_duplicate_passages(documents(enumerate(map(" ".join, texts))))
    assert len(expected) == 40 and values(
        duplicates_df, "doc_id", "source_doc_id"
    ) == sorted(expected)


def test_search_coverage_matches_all_pairs_alignment():
    rng = np.random.default_rng(0)
    excerpts = []
    for i in range(120):
        tokens = np.arange(rng.integers(0, 20), rng.integers(66, 92), dtype=np.uint64)
        for pos in rng.integers(0, len(tokens), rng.integers(1, 5)):
            tokens[pos : pos + 5] += np.uint64(100 * rng.integers(1, 4))
        excerpts.append(Excerpt(i // 2, tokens, rng.random(len(tokens) + 4) < 0.5))

    def get_covered_open_words(matches):
        return {
            (n, pos)
            for n, _, span in matches
            for pos in range(span.start, span.end + 4)
            if excerpts[n].is_open[pos]
        }

    pairs = [
        (n, m)
        for n in range(120)
        for m in range(120)
        if excerpts[m].doc_id < excerpts[n].doc_id
    ]
    expected = [
        (n, m, span)
        for n, m in pairs
        for span in align(excerpts[n].tokens, excerpts[m].tokens, 46, 0.8)[0]
    ]
    actual = list(search(excerpts, 46, 0.8))
    assert (
        actual
        and set(actual) <= set(expected)
        and get_covered_open_words(actual) == get_covered_open_words(expected)
    )


def test_finds_exact_duplicate_when_each_min_hash_first_occurs_in_another_document():
    def get_min_hash_shingle(tokens, permutation):
        pos = permute_hashes(shingle_hashes(" ".join(tokens), 5), permutation).argmin()
        return tokens[pos : pos + 5]

    passage = words(50, "verbatim")
    min_shingles = [get_min_hash_shingle(passage, i) for i in range(5)]
    assert len(set(map(tuple, min_shingles))) == 5
    earlier_texts = [
        next(
            tokens
            for n in range(999)
            if get_min_hash_shingle(tokens := shingle + words(45, (i, n)), i) == shingle
        )
        for i, shingle in enumerate(min_shingles)
    ]
    duplicates_df = find_duplicate_passages(
        documents(enumerate(map(" ".join, [*earlier_texts, passage, passage])))
    )
    assert values(duplicates_df, *SPAN_COLUMNS) == [(6, 0, 50, 5, 0, 50)]


def test_passages_cover_all_exact_duplicates_and_meet_similarity_threshold(passages):
    lowercased = {
        doc_id: [token.lower() for token in tokens] for doc_id, tokens in TEXTS.items()
    }
    covered = set()
    for doc_id, start, end, source_id, source_start, source_end, similarity in values(
        passages, *SPAN_COLUMNS, "similarity"
    ):
        copy = shingles(lowercased[doc_id][start:end])
        source = shingles(lowercased[source_id][source_start:source_end])
        assert source_id < doc_id and min(end - start, source_end - source_start) >= 50
        assert (
            similarity == pytest.approx(len(copy & source) / len(copy | source))
            and similarity >= 0.8
        )
        covered |= {(doc_id, pos) for pos in range(start, end)}
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(lowercased.items()):
        for pos in range(len(tokens) - 49):
            if (
                first_doc_by_ngram.setdefault(tuple(tokens[pos : pos + 50]), doc_id)
                < doc_id
            ):
                assert {(doc_id, pos + offset) for offset in range(50)} <= covered


def test_remove_passages_preserves_first_occurrence_and_unaffected_rows(docs, passages):
    deduped_df = remove_passages(docs, passages)
    texts = dict(values(deduped_df.filter("doc_id <= 2"), "doc_id", "text"))
    assert texts == {1: " ".join(TEXTS[1]), 2: " ".join(TEXTS[2][:56] + TEXTS[2][106:])}
    is_edge_case = "doc_id IS NULL OR doc_id > 900"
    assert values(deduped_df.filter(is_edge_case), "doc_id", "text") == values(
        docs.filter(is_edge_case), "doc_id", "text"
    )
    assert_columns_preserved(deduped_df, docs)


def test_flags_exactly_the_recurring_and_previously_seen_shingles():
    shingles_by_doc = {
        doc_id: list(zip(*(map(str.lower, tokens[pos:]) for pos in range(5))))
        for doc_id, tokens in TEXTS.items()
    }
    postings = defaultdict(list)
    for doc_id, doc_shingles in sorted(shingles_by_doc.items()):
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    docs_df = documents(
        (doc_id, " ".join(tokens)) for doc_id, tokens in TEXTS.items()
    ).select("doc_id", "text")
    flags_by_doc = dict(
        values(
            find_recurring_tokens(
                docs_df.repartition(5), partial(shingle_hashes, shingle_words=5), 1, 1
            )
        )
    )
    for doc_id, doc_shingles in shingles_by_doc.items():
        expected = [
            [len(postings[shingle]) > 1, postings[shingle][0] < doc_id]
            for shingle in doc_shingles
        ]
        assert (
            decode_token_flags(flags_by_doc[doc_id], len(doc_shingles)).T.tolist()
            == expected
        )


def test_common_line_below_min_passage_length_yields_no_candidates():
    line = words(30, "line")
    docs_df = documents(
        (n, " ".join([*words(40, ("before", n)), *line, *words(40, ("after", n))]))
        for n in range(3000)
    )
    assert find_candidate_docs(
        docs_df.select("doc_id", "text"), SimilarityConfig()
    ).isEmpty()


def test_hot_signature_blocks_are_bounded_and_pair_each_open_window_with_every_source(
    spark,
):
    spans_df = spark.range(3000).selectExpr(
        "7L AS signature", "id AS doc_id", "0 AS start", "50 AS end"
    )
    windows_df = spans_df.selectExpr(
        "*", "doc_id % 1000 AS digest", "IF(doc_id < 2700, NULL, X'01') AS open"
    )
    rows = values(assign_blocks(windows_df, 100), "open", "block", "doc_id")
    block_sources = defaultdict(set)
    doc_sources = defaultdict(set)
    for is_open, block, doc_id in rows:
        if is_open:
            doc_sources[doc_id] |= block_sources[block]
        else:
            block_sources[block].add(doc_id)
    assert doc_sources == dict.fromkeys(range(2700, 3000), set(range(1000)))
    assert max(Counter(block for _, block, _ in rows).values()) <= 250


def test_cleans_up_intermediate_files(spark):
    scratch_dir = Path(urlparse(scratch_path(spark, "any")).path).parent
    existing_paths = set(scratch_dir.iterdir())
    assert (
        find_duplicate_passages(
            documents((doc_id, " ".join(TEXTS[3])) for doc_id in range(2))
        ).count()
        == 1
    )
    assert len(set(scratch_dir.iterdir()) - existing_paths) == 1


def test_long_single_word_runs_are_covered_by_few_passages():
    runs = [["ha"] * size for size in (60, 5000, 777)]
    docs_df = documents(
        (n, " ".join([*words(7, ("before", n)), *run, *words(7, n)]))
        for n, run in enumerate(runs)
    )
    spans = values(find_duplicate_passages(docs_df), "doc_id", "start", "end")
    covered = {
        (doc_id, pos) for doc_id, start, end in spans for pos in range(start, end)
    }
    assert (
        covered
        == {(doc_id, 7 + pos) for doc_id in (1, 2) for pos in range(len(runs[doc_id]))}
        and len(spans) < 300
    )


def brute_force_duplicate_words(
    texts: dict[int, str], target_ids: set[int]
) -> set[tuple[int, int]]:
    """Return the (doc_id, position) of each duplicated word in the ``target_ids`` documents, by brute force.

    A word is duplicated if it lies in a 50-word span that also occurs in an earlier document,
    allowing one interior word to differ.
    """

    def get_shingles(doc_id):
        tokens = texts[doc_id].encode().lower().split()
        return list(zip(*(tokens[pos:] for pos in range(5))))

    postings = defaultdict(list)
    matches = defaultdict(set)
    duplicates = set()
    for doc_id in target_ids:
        for pos, shingle in enumerate(get_shingles(doc_id)):
            postings[shingle].append((doc_id, pos))
    for source_id in texts:
        for source_pos, shingle in enumerate(get_shingles(source_id)):
            for doc_id, pos in postings.get(shingle, ()):
                if source_id < doc_id:
                    matches[doc_id, source_id, source_pos - pos].add(pos)
    for (doc_id, _, _), positions in matches.items():
        for pos in positions:
            if (
                pos + 45 in positions
                and len(positions.intersection(range(pos, pos + 46))) >= 41
            ):
                duplicates.update((doc_id, pos + offset) for offset in range(50))
    return duplicates


def test_recall_on_sample_against_brute_force(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").dropna(subset="text")
    texts = dict(values(docs, "doc_id", "text"))
    expected = brute_force_duplicate_words(texts, set(texts))
    actual = {
        (doc_id, pos)
        for doc_id, *span in values(find_duplicate_passages(docs), *SPAN_COLUMNS[:3])
        for pos in range(*span)
    }
    assert len(expected) > 10_000 and len(actual & expected) >= 0.99 * len(expected)
