"""Tests for the HAT-trie, phrase counts and collocations against brute-force reference implementations."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens.llm import phrase_counts, phrase_runs
from spendlens.llm.collocations import (
    CollocationConfig,
    _find_weakest_splits,
    find_collocations,
    get_top_collocations,
)
from spendlens.llm.hat_trie import HatTrie
from spendlens.llm.phrase_counts import (
    MemoryLimits,
    count_frequent_phrases,
    spill_sorted_runs,
)
from tests.factories import values
from tests.llm.corpora import EDGE_CASE_ROWS, table, with_conflicting_columns, words

# Limits low enough to force container bursts, mid-document trie spills, and splits of skewed subtrees at every depth.
LOW_MEMORY = MemoryLimits(
    container_keys=8, trie_keys=300, partition_words=150, sample_share=0.5
)


def make_labelled_table(rows):
    langs, texts = ([row[i] for row in rows] for i in range(2))
    return with_conflicting_columns(
        table(lang=(pa.string(), langs), text=(pa.string(), texts))
    )


def corpus_rows():
    rng = Random(0)
    fragments = [
        "of the",
        "Of",
        "the",
        "new york city",
        "É",
        "é",
        "a\0",
        "\xa0",
        "\U0001f600",
        "～",
        "ha ha ha",
    ]
    separators = [*"      \t.,;:!?\n\r\x0b\x0c", "  "]
    rows = [
        (
            lang,
            "".join(
                rng.choice(fragments) + rng.choice(separators)
                for _ in range(rng.randint(0, 60))
            ),
        )
        for lang in rng.choices(["en", "en", "en", None, "und", "", "a b.", "É"], k=120)
    ]
    return [
        *rows,
        *rows[:3],
        ("long", "to be or not " * 20_000),
        *(("odd", text) for _, text in EDGE_CASE_ROWS * 3),
    ]


def reference_counts(rows):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            tokens = re.findall("[^ \t]+", segment)
            counts[lang, ()] += len(tokens)
            counts.update(
                (lang, tuple(tokens[i : i + n]))
                for n in (1, 2, 3, 4)
                for i in range(len(tokens) - n + 1)
            )
    return counts


def reference_collocations(rows, min_count):
    counts = reference_counts(rows)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) >= 2 and count >= min_count
    }
    subsumed = {
        (lang, subphrase)
        for (lang, phrase), count in candidates.items()
        for subphrase in (
            phrase[start:end]
            for start in range(4)
            for end in range(start + 2, len(phrase) + 1)
        )
        if subphrase != phrase and 100 * count >= 80 * counts[lang, subphrase]
    }
    assert subsumed
    for lang, phrase in candidates.keys() - subsumed:
        count = counts[lang, phrase]
        split_counts = [
            (counts[lang, phrase[:i]], counts[lang, phrase[i:]])
            for i in range(1, len(phrase))
        ]
        score, split_index = min(
            (2_000_000 * count // sum(pair), i) for i, pair in enumerate(split_counts)
        )
        yield lang, " ".join(phrase), count, *split_counts[split_index], counts[
            lang, ()
        ], score


def test_trie_counts_all_keys_and_bursts_only_under_frequent_prefixes():
    keys = (
        np.random.default_rng(0).zipf(1.4, (20_000, 3)).clip(max=5000).astype(np.uint32)
    )
    trie = HatTrie(3, 64)
    for batch in np.array_split(keys, 9):
        trie.add(batch)
    assert {
        bound
        for bound, child in zip(trie.bounds, trie.children)
        if isinstance(child, HatTrie)
    } == {
        prefix
        for prefix, size in Counter(np.unique(keys, axis=0)[:, 0].tolist()).items()
        if size > 64
    }
    containers = list(trie.drain())
    actual = [
        (tuple(key), count)
        for batch, counts in containers
        for key, count in zip(batch.tolist(), counts)
    ]
    assert sorted(actual) == sorted(Counter(map(tuple, keys.tolist())).items())
    assert max(len(counts) for _, counts in containers) <= 64 and len(trie) == 0


def test_argsort_rows_uses_all_columns_when_sort_key_exceeds_integer_width():
    columns = list(
        np.random.default_rng(0).choice([0, 7, 2**32 - 1], (6, 500)).astype(np.uint32)
    )
    assert (
        phrase_runs._argsort_rows(columns, "stable").tolist()
        == np.lexsort(columns[::-1]).tolist()
    )


def test_incremental_run_merging_preserves_totals():
    vocabulary = pa.array([b"", b"a", b"b", b"c"])
    rng = np.random.default_rng(0)
    spills = [
        np.unique(rng.integers(1, 4, (12, 3), np.uint32), axis=0) for _ in range(20)
    ]
    packed = [
        phrase_runs.pack(
            phrase_runs.PhraseCounts(vocabulary, keys, np.full(len(keys), 2**40)),
            np.zeros(len(keys), int),
        )
        for keys in spills
    ]
    runs = [
        pa.record_batch({"partition": [0], "split_words": [0]} | columns)
        for columns in packed
    ]
    incremental, single_pass = (
        pa.Table.from_batches(
            phrase_counts._aggregate_runs(iter(runs), 1, buffer_limit)
        )
        for buffer_limit in (1, 2**30)
    )
    assert incremental == single_pass and sum(
        single_pass["count"].to_pylist()
    ) == 3 * 2**40 * sum(map(len, spills))


@pytest.mark.parametrize(
    "memory", [MemoryLimits(), LOW_MEMORY], ids=["roomy", "cramped"]
)
def test_phrase_counts_match_reference_across_memory_limits(memory):
    rows = corpus_rows()
    expected = sorted(
        (lang, list(phrase), count)
        for (lang, phrase), count in reference_counts(rows).items()
        if count >= 3
    )
    assert (
        values(count_frequent_phrases(make_labelled_table(rows), 4, 3, memory))
        == expected
    )


def test_collocations_and_ranks_match_reference():
    rows = corpus_rows()
    sorted_collocations = sorted(
        reference_collocations(rows, 3),
        key=lambda row: (row[0], -row[6], -row[2], row[1].encode()),
    )
    ranks, expected = Counter(), []
    for lang, *fields in sorted_collocations:
        ranks[lang] += 1
        expected += [(lang, ranks[lang], *fields)] * (ranks[lang] <= 50)
    result_df = get_top_collocations(
        find_collocations(make_labelled_table(rows), CollocationConfig(min_count=3)),
        per_language=50,
    )
    columns = (
        "lang",
        "rank",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "lang_words",
        "score",
    )
    assert max(ranks.values()) > 50 and values(result_df, *columns) == expected


def test_skewed_prefix_is_distributed_across_partitions():
    rows = [
        ("en", ". ".join(f"once upon a {word}" for word in words(50, seed)))
        for seed in range(400)
    ]
    texts_df = make_labelled_table(rows).selectExpr(
        "binary('.en') AS mark", "binary(text) AS text"
    )
    runs_df = spill_sorted_runs(
        texts_df, 4, MemoryLimits(partition_words=2000, sample_share=0.2)
    )
    partition_sizes = values(
        runs_df.groupBy("partition").agg(
            F.expr("sum(length(counts) DIV 8) AS phrases")
        ),
        "phrases",
    )
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) <= 4000


def test_phrases_from_few_large_documents_are_distributed_across_partitions():
    rows = [
        ("en", ". ".join(f"once upon a w{doc_index}x{i}" for i in range(40_000)))
        for doc_index in range(3)
    ]
    texts_df = make_labelled_table(rows).selectExpr(
        "binary('.en') AS mark", "binary(text) AS text"
    )
    runs_df = spill_sorted_runs(texts_df, 4, MemoryLimits(partition_words=20_000))
    partition_sizes = values(
        runs_df.groupBy("partition").agg(
            F.expr("sum(length(counts) DIV 8) AS phrases")
        ),
        "phrases",
    )
    assert sum(partition_sizes) == 480_000 and max(partition_sizes) <= 60_000


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [
        ("en", ["a"], 2**63 - 1),
        ("en", ["b"], 2**63 - 2),
        ("en", ["a", "b"], 2**63 - 2),
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, words array<string>, count long"
    )
    assert values(
        _find_weakest_splits(
            counts_df.filter("size(words) = 2").selectExpr("*", "'a b' phrase"),
            counts_df,
        ),
        "score",
    ) == [999_999]


def test_texts_without_words_return_no_rows():
    assert (
        get_top_collocations(
            find_collocations(
                make_labelled_table([("en", None), ("en", ""), (None, " .\n")])
            ),
            10,
        ).collect()
        == []
    )
