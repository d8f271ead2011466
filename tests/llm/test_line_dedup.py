"""Tests for line deduplication against a brute-force count of normalised lines."""

from collections import Counter
from random import Random

from spendlens.llm.line_dedup import (
    LineDedupConfig,
    drop_common_lines,
    build_keep_bitmaps,
    build_line_report,
)
from tests.factories import values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
)


def brute_force_line_dedup(rows, min_docs):
    def normalise_line(line):
        return line.encode().strip().lower()

    doc_counts = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalise_line, (text or "").split("\n")))
        if key
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if doc_counts[normalise_line(line)] < min_docs
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_line_report_matches_brute_force_on_edge_case_and_long_documents():
    rng = Random(0)
    lines = [
        "",
        " ",
        "Menu",
        " menu\r",
        "\x0bMENU\t",
        "Ä",
        "ä",
        "\xa0menu",
        *(f"line {n}" for n in range(60)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 9))))
        for doc_id in range(40)
    ]
    rows += [
        (40, "\n".join(rng.choices(lines, k=20_000))),
        *EDGE_CASE_ROWS,
        *[(905, "delivered twice")] * 4,
    ]
    docs_df = documents(rows)
    report_df = build_line_report(
        docs_df, build_keep_bitmaps(docs_df, LineDedupConfig(min_docs=4))
    )
    assert values(
        report_df, "doc_id", "n_lines", "n_dropped", "kept_text"
    ) == sort_rows(brute_force_line_dedup(rows, 4))


def test_drops_lines_at_ten_documents_and_stores_only_bitmap_words_with_dropped_lines():
    unique_lines = [f"own {i}" for i in range(191)]
    rows = [
        (0, "\n".join([*unique_lines, "ten"])),
        *[(doc_id, "ten\nnine\nnine") for doc_id in range(1, 10)],
    ]
    bitmaps = {
        row.doc_id: list(map(tuple, row.keep_bitmap))
        for row in build_keep_bitmaps(documents(rows)).collect()
    }
    assert bitmaps == {
        0: [(2, 2**63 - 1)],
        **{doc_id: [(0, ~1)] for doc_id in range(1, 10)},
    }


def test_keep_first_retains_first_occurrence_and_preserves_other_columns():
    docs_df = documents(
        [(2, "Shared\nb"), (1, "a\nshared\nshared"), (3, "shared"), (4, None)]
    )
    cleaned_df = drop_common_lines(
        docs_df, LineDedupConfig(min_docs=2, keep_first=True)
    )
    expected = [(1, "a\nshared", 8), (2, "b", 1), (3, "", 0), (4, None, None)]
    assert values(cleaned_df, "doc_id", "text", "n_chars") == expected
    assert_columns_preserved(cleaned_df, docs_df)
