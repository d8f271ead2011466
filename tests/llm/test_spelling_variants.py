"""Tests for spelling variant groups against brute-force pairwise comparison. All misspellings are synthetic."""

from collections import Counter
from os.path import commonprefix
from random import Random

import pyarrow as pa
import pytest

from spendlens.llm.spelling_variants import (
    VariantConfig,
    find_variant_groups,
    extract_word_occurrences,
)
from spendlens.session import using_settings
from tests.factories import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, table, with_conflicting_columns


def is_one_edit_apart(word, other):
    prefix_len = len(commonprefix([word, other]))
    return word != other and any(
        word[prefix_len + a :] == other[prefix_len + b :]
        for a, b in [(1, 1), (1, 0), (0, 1)]
    )


def reference_variant_groups(counts, config):
    counts = {
        word: n
        for word, n in counts.items()
        if n >= config.min_count and len(word) >= config.min_chars
    }
    neighbours = {
        word: sorted(
            (-counts[other], other)
            for other in counts
            if is_one_edit_apart(word, other)
        )
        for word in counts
    }
    parents = {
        word: ranked[0][1]
        for word, ranked in neighbours.items()
        if ranked and -ranked[0][0] >= config.dominance * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def run_variant_groups(counts, config):
    return values(
        find_variant_groups(
            with_conflicting_columns(
                table(word=(pa.string(), [*counts.elements(), None, ""]))
            ),
            config,
        )
    )


def test_groups_match_brute_force_with_ties_repeated_letters_and_cross_batch_ranges(
    spark,
):
    rng = Random(0)
    config = VariantConfig(min_chars=2, min_count=2, dominance=2)
    spellings = (
        "".join(rng.choices("aab$～\U0001f600", k=rng.randint(1, 6)))
        for _ in range(900)
    )
    counts = Counter(
        {word: rng.choice([1, 2, 2, 3, 4, 8, 16, 40]) for word in spellings}
    )
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = run_variant_groups(counts, config)
    assert actual == reference_variant_groups(counts, config) and any(
        parent not in (None, root) for _, parent, root, *_ in actual
    )


def test_finds_neighbours_across_long_word_length_threshold():
    rng = Random(1)
    config = VariantConfig(min_count=1, dominance=2)
    counts = Counter()
    for length in (63, 64, 65, 66, 30_000):
        word = "".join(rng.choices("abé", k=length))
        counts[word] += 4
        for pos in (0, 31, length - 1)[: 1 if length > 100 else 3]:
            counts.update(
                word[:pos] + replacement + word[pos + 1 :]
                for replacement in ("", "x", 2 * word[pos])
            )
    assert run_variant_groups(counts, config) == reference_variant_groups(
        counts, config
    )


def test_long_variant_chain_resolves_to_root():
    counts = Counter({"b" * step + "a" * (10 - step): 2**step for step in range(11)})
    assert {
        root
        for _, _, root, *_ in run_variant_groups(
            counts, VariantConfig(min_count=1, dominance=2)
        )
    } == {"b" * 10}


def test_extracts_alphabetic_tokens_and_counts_duplicate_rows():
    rows = [
        *[(1, "Colour, COLOUR;colour9colour\ncolour colours ÉCOLES color")] * 5,
        *EDGE_CASE_ROWS,
    ]
    assert values(find_variant_groups(extract_word_occurrences(documents(rows)))) == [
        ("colour", None, "colour", 25, 1, None),
        ("colours", "colour", "colour", 5, 1, 25),
        ("Écoles", None, "Écoles", 5, 0, None),
    ]


def test_empty_input_returns_no_rows():
    assert find_variant_groups(extract_word_occurrences(documents([]))).collect() == []


def test_rejects_config_that_allows_variant_cycles():
    with pytest.raises(ValueError, match="commoner"):
        VariantConfig(dominance=1)
