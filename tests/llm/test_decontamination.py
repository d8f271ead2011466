"""Tests for decontamination against a brute-force match of each benchmark window at every document position."""

import re
from random import Random

import pyarrow as pa
import pytest

from spendlens.llm import corpus, decontamination
from spendlens.llm.decontamination import (
    OverlapConfig,
    remove_overlap,
    drop_contaminated,
    find_overlap,
)
from spendlens.session import using_settings
from tests.factories import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    table,
)


def benchmark(items):
    return table(
        item_id=(pa.int64(), (item[0] for item in items)),
        text=(pa.string(), (item[1] for item in items)),
    )


def brute_force_overlap(rows, items, size):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    tokenized_items = [
        (item_id, tokens) for item_id, text in items if (tokens := tokenize(text))
    ]
    windows = [
        (item_id, tokens[start : start + size])
        for item_id, tokens in tokenized_items
        for start in range(max(len(tokens) - size + 1, 1))
    ]
    for doc_id, text in rows:
        tokens = tokenize(text)
        matches = [
            (item_id, start, len(window))
            for item_id, window in windows
            for start in range(len(tokens))
            if tokens[start : start + len(window)] == window
        ]
        hit_positions = sorted(
            {start + offset for _, start, length in matches for offset in range(length)}
        )
        item_ids = sorted(
            {str(item_id) for item_id, *_ in matches if item_id is not None}
        )
        yield doc_id, len(tokens), hit_positions, item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(tokens)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_overlap_matches_brute_force_for_short_and_edge_case_items(
    spark, broadcast_bytes
):
    rng = Random(0)

    def generate_random_text(length):
        return "".join(
            rng.choice("aAbcéÉ7") + rng.choice(" ,\n_") for _ in range(length)
        )

    items = [
        (item_id, generate_random_text(length))
        for item_id, length in enumerate([2, 3, 4, 5, 9, 9], 8)
    ]
    items += [
        (1, "TWICE"),
        (1, "twice"),
        (None, "nameless one"),
        (2, None),
        (3, " ... "),
    ]
    rows = [
        *((doc_id, generate_random_text(rng.randint(0, 80))) for doc_id in range(40)),
        (40, generate_random_text(5000)),
        *EDGE_CASE_ROWS,
    ]
    config = OverlapConfig(window_words=4, broadcast_bytes=broadcast_bytes)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        overlap_df = find_overlap(documents(rows), benchmark(items), config)
        actual = values(
            overlap_df, "doc_id", "n_words", "hit_words", "item_ids", "contaminated"
        )
    assert actual == sort_rows(brute_force_overlap(rows, items, 4))


def test_bitmap_filter_prunes_candidates_before_shuffle_with_single_word_item():
    items = [
        (0, "lonely"),
        *((item_id, f"the {generate_text(12, item_id)}") for item_id in range(1, 50)),
    ]
    docs_df = documents(
        [
            (1, " the ".join(generate_text(1000, "clean").split())),
            (2, f"as {items[7][1]}"),
        ]
    )
    windows_df = corpus.staged(
        decontamination._build_benchmark_windows(benchmark(items), 13)
    )
    candidates_df = decontamination._find_candidate_windows(docs_df, windows_df, 13)
    assert candidates_df.count() >= 1000
    assert values(
        decontamination._apply_bitmap_filter(candidates_df, windows_df),
        "doc_id",
        "start",
    ) == [(1, 0), (2, 0), (2, 1)]


def test_contamination_requires_at_least_five_percent_overlap_and_a_full_window():
    item_text = generate_text(13, "item")
    rows = [
        (1, f"{generate_text(247, 1)} {item_text.upper()}"),
        (2, f"{item_text} {generate_text(248, 2)}"),
        (3, item_text[:-9]),
    ]
    rows += [(1, "clean"), (4, None)]
    docs_df = documents(rows)
    cleaned_df = drop_contaminated(docs_df, benchmark([(0, item_text)]))
    assert values(cleaned_df, "doc_id", "text") == sort_rows(rows[1:])
    assert_columns_preserved(cleaned_df, docs_df)


def test_remove_overlap_removes_only_matched_words():
    docs_df = documents(
        [(1, "  Keep: The, quick fox! This.\n"), (2, "the quick"), (3, None)]
    )
    cleaned_df = remove_overlap(docs_df, benchmark([(0, "the quick fox")]))
    assert values(cleaned_df, "text", "n_chars") == [
        (None, None),
        ("  Keep: This.\n", 14),
        ("the quick", 9),
    ]
    assert_columns_preserved(cleaned_df, docs_df)


def test_empty_benchmark_flags_no_documents():
    assert values(
        find_overlap(documents([(1, "a b")]), benchmark([])), "n_words", "contaminated"
    ) == [(2, False)]
