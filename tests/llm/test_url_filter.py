"""Tests for listed rules on hand-labelled URLs, and mined rules against brute-force counts and held-out URLs.

All URLs are synthetic.
"""

import random
from collections import Counter
from itertools import combinations, product

import pyarrow as pa
import pytest

from spendlens.llm.queries import LISTED_RULES
from spendlens.llm.url_filter import (
    MiningConfig,
    classify_urls,
    mine_rules,
    tokenize_url,
)
from tests.factories import records, values
from tests.llm.corpora import sort_rows, table, with_conflicting_columns, words

MINING_CONFIG = MiningConfig(min_examples=4, tree_tokens=6)


def make_examples_table(rows):
    urls, labels = zip(*rows)
    return with_conflicting_columns(
        table(url=(pa.string(), urls), blocked=(pa.bool_(), labels))
    )


def generate_labelled_urls(first_page: int):
    """Generate (url, blocked) rows in which "free" with "bets" is the only blocked host and topic pair.

    One additional blocked URL with many tokens makes up a third of the rows.
    """
    url_parts = product(["free", "news", "shop"], ["bets", "maps", "jobs"], range(6))
    rows = [
        (f"https://{host}.test/{topic}/{page}", (host, topic) == ("free", "bets"))
        for page, (host, topic, _) in enumerate(url_parts, first_page)
    ]
    return rows + [("http://long.test/" + "/".join(words(60, "path")), True)] * 27


@pytest.fixture(scope="module")
def mined():
    return mine_rules(
        make_examples_table(
            [
                *generate_labelled_urls(0),
                (None, True),
                ("https://free.test/bets/", None),
            ]
        ),
        MINING_CONFIG,
    )


def test_mines_token_combination_and_classifies_held_out_urls(mined):
    assert (["host:free", "path:bets"], "block") in values(
        mined, "rule_tokens", "verdict"
    )
    classified_df = classify_urls(
        make_examples_table(generate_labelled_urls(1000)), [], mined
    )
    assert values(classified_df, "url", "verdict") == sort_rows(
        (url, "block" if blocked else "allow")
        for url, blocked in generate_labelled_urls(1000)
    )


def test_support_confidence_and_best_rule_match_brute_force(mined):
    rules = records(mined)
    rows = records(
        classify_urls(
            make_examples_table(generate_labelled_urls(0)), [], mined
        ).withColumn("own", tokenize_url("url"))
    )
    for rule in rules:
        labels = [
            row["blocked"]
            for row in rows
            if set(rule["rule_tokens"]) <= set(row["own"])
        ]
        assert (
            rule["support"]
            == labels.count(rule["verdict"] == "block")
            >= MINING_CONFIG.min_examples
        )
        assert (
            rule["confidence"]
            == rule["support"] / len(labels)
            >= MINING_CONFIG.min_confidence
        )
    for row in rows:
        matching_confidences = [
            rule["confidence"]
            for rule in rules
            if set(rule["rule_tokens"]) <= set(row["own"])
        ]
        assert row["confidence"] == max(matching_confidences, default=None)


def brute_force_rules(baskets, config: MiningConfig):
    counts = Counter(
        (itemset, blocked)
        for tokens, blocked in baskets
        for size in range(1, len(tokens) + 1)
        for itemset in combinations(sorted(f"path:{token}" for token in tokens), size)
    )
    confidences = {
        (tokens, label): n / (n + counts[tokens, not label])
        for (tokens, label), n in counts.items()
    }
    candidate_rules = {
        rule: confidence
        for rule, confidence in confidences.items()
        if counts[rule] >= config.min_examples and confidence >= config.min_confidence
    }
    for (tokens, blocked), confidence in candidate_rules.items():
        parent_confidence = max(
            candidate_rules.get((parent, blocked), 0)
            for parent in combinations(tokens, len(tokens) - 1)
        )
        if confidence - parent_confidence >= config.min_gain:
            yield list(tokens), "block" if blocked else "allow", counts[
                tokens, blocked
            ], confidence


@pytest.mark.parametrize("tree_tokens", [0, 5, 12])
def test_finds_all_rules_regardless_of_tree_token_limit(tree_tokens):
    rng = random.Random(3)
    config = MiningConfig(min_examples=6, tree_tokens=tree_tokens)
    token_samples = [
        [token for token in "abcdefgh" if rng.random() < 0.5] for _ in range(200)
    ]
    baskets = [
        (
            [*tokens, "always", *["twin"] * ("h" in tokens)],
            ({"a", "b"} <= set(tokens)) != (rng.random() < 0.15),
        )
        for tokens in token_samples
    ]
    rules_df = mine_rules(
        make_examples_table(
            [("x:///" + "/".join(tokens), blocked) for tokens, blocked in baskets]
        ),
        config,
    )
    expected = sort_rows(brute_force_rules(baskets, config))
    assert max(len(rule[0]) for rule in expected) >= 4
    assert (
        values(rules_df, "rule_tokens", "verdict", "support", "confidence") == expected
    )


def test_finds_jointly_predictive_tokens_among_irrelevant_ones():
    padding = "/".join(words(40, "path"))
    pairs = product(["free", "news"], ["bets", "maps"], range(5))
    rows = [
        (f"http://{host}/{topic}/{padding}", (host == "free") == (topic == "bets"))
        for host, topic, _ in pairs
    ]
    rules_df = mine_rules(
        make_examples_table(
            rows + [("http://other/", False), ("http://other/", True)] * 5
        ),
        MiningConfig(min_examples=5),
    )
    assert values(rules_df, "rule_tokens", "verdict") == [
        (["host:free", "path:bets"], "block"),
        (["host:free", "path:maps"], "allow"),
        (["host:news", "path:bets"], "allow"),
        (["host:news", "path:maps"], "block"),
    ]


def test_longest_listed_rule_takes_precedence_over_mined_rules(mined):
    cases = [
        (
            "http://A.Example.NET/en/free/bets",
            "a.example.net",
            "/en/free/bets",
            "example.net/en/",
            "allow",
        ),
        ("http://free.org/fr/bets", "free.org", "/fr/bets", "org/fr/", "allow"),
        ("http://free.org/FR/bets", "free.org", "/FR/bets", None, "block"),
        ("http://myexample.net/en/?a=/b#c", "myexample.net", "/en/", "net/", "block"),
        *[("x://net/://org/fr/", "net", "/://org/fr/", "net/", "block")] * 2,
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://É.example.com:80/de/\n", "É.example.com:80", "/de/\n", None, "allow"),
        (
            "http://example.com/de/" + "x" * 100_000,
            "example.com",
            "/de/" + "x" * 100_000,
            "example.com/de/",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in (None, "", "example.net/")],
    ]
    pages_df = make_examples_table([(case[0], None) for case in cases])
    classified_df = classify_urls(pages_df, LISTED_RULES, mined)
    assert values(classified_df, "url", "host", "path", "rule", "verdict") == sort_rows(
        cases
    )
    assert classified_df.columns == [
        *pages_df.columns,
        "rule",
        "mined_rule",
        "confidence",
    ]
