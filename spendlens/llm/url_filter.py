"""Classify URLs as allowed or blocked using explicit rules, falling back to association rules mined from labelled URLs.

FP-growth finds the sets of URL tokens that frequently co-occur with a verdict. Those with enough support and confidence
become rules. Each rule is stored in an inverted index under its rarest token, so a URL is checked against only a few
candidate rules. Every token of every example is counted, so no rule that meets the thresholds is missed.

A URL that is null or has no ``://`` has an empty host and path and no tokens, and is allowed. Unlabelled examples are
ignored, and duplicate examples count each time. Without examples there are no mined rules. Duplicate pages each get the
same verdict. Ties between rules are broken in favour of ``block``. An empty table gives an empty result.
URLs are never truncated, and extra input columns never collide with intermediate ones.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import corpus
from spendlens.operators.frames import union_by_name
from spendlens.operators.skew import broadcast_if_small, join_summary

ALLOW, BLOCK = "allow", "block"

_HOST, _PATH, _QUERY = 1, 2, 3
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_RULES_SCHEMA = "index_token string, rule_tokens array<string>, verdict string, support long, confidence double"
_ITEMSET_COUNTS_SCHEMA = "rule_tokens array<string>, n long, n_blocked long"


@dataclass(frozen=True)
class HostPathRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must correctly classify at least the fraction ``min_support`` of the examples, and no fewer than
    ``min_examples``. Its confidence must reach ``min_confidence`` and exceed that of each parent rule (the same rule
    with one token removed) by at least ``min_gain``.

    ``tree_tokens`` affects only performance. FP-growth enumerates every subset of a frequent itemset, so it runs only
    on examples with up to that many frequent tokens, and yields at most ``2 ** (tree_tokens + 1) / min_support``
    itemsets. Longer examples are mined level-wise, extending itemsets only while they can still produce a rule.
    """

    min_support: float = 0.002
    min_examples: int = 10
    min_confidence: float = 0.8
    min_gain: float = 0.01
    tree_tokens: int = 12

    def __post_init__(self):
        if self.min_gain <= 0:
            raise ValueError(
                "min_gain must be positive, or every frequent superset of a rule would be a rule too."
            )


def extract_host(url: Column | str) -> Column:
    return corpus.ascii_lower(_part(url, _HOST))


def tokenize_url(url: Column | str) -> Column:
    """Return the distinct lower-cased words and numbers of a URL, each prefixed with its part: host, path or query."""

    def tokenize_part(prefix: str, part: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_part(url, part)), F.lit(r"\p{L}+|\p{N}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_distinct(
        F.concat(
            tokenize_part("host:", _HOST),
            tokenize_part("path:", _PATH),
            tokenize_part("query:", _QUERY),
        )
    )


def mine_rules(examples: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine association rules from examples with a ``url`` column and a boolean ``blocked`` label.

    A rule has ``rule_tokens``, the ``index_token`` among them, a ``verdict``, its ``support`` and its ``confidence``.
    """
    labelled = examples.filter(F.isnotnull("blocked")).select(
        tokenize_url("url").alias("tokens"), "blocked"
    )
    labelled = corpus.staged(
        labelled.withColumn("example", F.monotonically_increasing_id())
    )
    min_count = max(
        config.min_examples, math.ceil(config.min_support * labelled.count())
    )
    occurrences = labelled.select(
        "example", "blocked", F.explode("tokens").alias("token")
    )
    frequent_tokens = corpus.staged(
        occurrences.groupBy("token")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") >= min_count)
    )
    if frequent_tokens.isEmpty():
        return examples.sparkSession.createDataFrame([], _RULES_SCHEMA)
    frequent_tokens = broadcast_if_small(frequent_tokens)
    baskets = corpus.staged(
        occurrences.join(frequent_tokens, "token")
        .groupBy("example", "blocked")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .select(
            "tokens",
            "blocked",
            (F.size("tokens") > config.tree_tokens).alias("is_long"),
        )
    )
    itemset_counts = corpus.staged(
        _run_fp_growth(baskets.filter("NOT is_long"), min_count)
    )
    if not baskets.filter("is_long").isEmpty():
        itemset_counts = corpus.staged(
            _add_long_basket_counts(itemset_counts, baskets, frequent_tokens, min_count)
        )
    rules = _prune_redundant_rules(
        _build_confident_rules(itemset_counts, min_count, config.min_confidence),
        config.min_gain,
    )
    return corpus.staged(_add_index_token(rules, frequent_tokens))


def classify_urls(
    pages: DataFrame, explicit_rules: Sequence[HostPathRule], mined_rules: DataFrame
) -> DataFrame:
    """Add the columns ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to ``pages``.

    Existing columns with those names are overwritten. ``rule`` is the longest matching explicit rule. ``mined_rule``
    is the matching mined rule with the highest confidence, then support, and sets the verdict if ``rule`` is null.
    A URL that matches no rule is allowed.
    """
    urls = pages.select("url").distinct().withColumn("tokens", tokenize_url("url"))
    rank_key = F.struct("confidence", "support", "verdict", "rule_tokens")
    best_matches = (
        _match_rules(urls, mined_rules)
        .groupBy("url")
        .agg(F.max(rank_key).alias("mined"))
    )
    url_parts = [extract_host("url").alias("host"), _part("url", _PATH).alias("path")]
    parsed_pages = pages.select(
        F.struct("*").alias("row"), "url", *url_parts
    ).withColumn("listed", _longest_matching_rule(explicit_rules))
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("listed.rule"),
        "verdict": F.coalesce("listed.verdict", "mined.verdict", F.lit(ALLOW)),
        "mined_rule": F.concat(
            F.array_join("mined.rule_tokens", " & "), F.lit(" => "), "mined.verdict"
        ),
        "confidence": F.col("mined.confidence"),
    }
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return (
        join_summary(parsed_pages, best_matches, ["url"])
        .select(row.alias("row"))
        .select("row.*")
    )


def _part(url: Column | str, part: int) -> Column:
    return F.regexp_extract(corpus.coalesce_empty(url), _URL_PARTS_PATTERN, part)


def _longest_matching_rule(explicit_rules: Sequence[HostPathRule]) -> Column:
    host = F.col("host")
    path = F.col("path")
    candidates = []
    for rule in sorted(
        explicit_rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict),
        reverse=True,
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        candidates.append(F.when(is_match, rule_struct))
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _run_fp_growth(baskets: DataFrame, min_count: int) -> DataFrame:
    """Find the itemsets (``rule_tokens``) that frequently co-occur with a verdict.

    ``n`` counts the baskets that contain the itemset, and ``n_blocked`` the blocked ones among them.
    The verdict is appended to each basket as an item. It cannot collide with a token, as all tokens are prefixed.
    """
    n_baskets = baskets.count()
    if n_baskets < min_count:
        return baskets.sparkSession.createDataFrame([], _ITEMSET_COUNTS_SCHEMA)
    items = F.array_append("tokens", F.when(F.col("blocked"), BLOCK).otherwise(ALLOW))
    # Subtract 0.5 so that rounding cannot drop an itemset that occurs exactly min_count times.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets)
        .fit(baskets.select(items.alias("items")))
        .freqItemsets
    )
    n_allowed, n_blocked = (
        F.max(F.when(F.array_contains("items", verdict), F.col("freq")))
        for verdict in (ALLOW, BLOCK)
    )
    return (
        itemsets.groupBy(
            F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK]))).alias(
                "rule_tokens"
            )
        )
        .agg(
            F.max("freq").alias("n"),
            F.coalesce(n_blocked, F.max("freq") - n_allowed).alias("n_blocked"),
        )
        .filter("size(rule_tokens) > 0 AND n_blocked IS NOT NULL")
    )


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n", "n_blocked")]


def _add_long_basket_counts(
    itemset_counts: DataFrame,
    baskets: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
) -> DataFrame:
    """Include long baskets in the existing itemset counts, and add the itemsets that are frequent only with them."""
    basket_counts = corpus.staged(
        baskets.groupBy("tokens", "is_long").agg(
            F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked")
        )
    )
    itemset_index = corpus.staged(
        _add_index_token(itemset_counts.select("rule_tokens"), frequent_tokens)
    )
    long_basket_matches = _match_rules(
        basket_counts.filter("is_long"), itemset_index
    ).select(itemset_counts.columns)
    updated_counts = (
        itemset_counts.union(long_basket_matches)
        .groupBy("rule_tokens")
        .agg(*_count_aggregates())
    )
    return union_by_name(
        [
            updated_counts,
            *_mine_itemsets_by_size(basket_counts, frequent_tokens, min_count),
        ]
    ).distinct()


def _mine_itemsets_by_size(
    basket_counts: DataFrame, frequent_tokens: DataFrame, min_count: int
) -> Iterator[DataFrame]:
    """Yield, by increasing size, the frequent itemsets that occur in a long basket and can be part of a rule.

    Counts cover all baskets. A token adds no confidence if it excludes no basket, or if the other tokens already
    determine the verdict. The same then holds in every superset, so such itemsets are not extended.
    """

    def count_frequent_itemsets(occurrences: DataFrame) -> DataFrame:
        itemsets = occurrences.groupBy("rule_tokens").agg(
            *_count_aggregates(), F.bool_or("is_long").alias("in_long")
        )
        return itemsets.filter(
            f"in_long AND greatest(n_blocked, n - n_blocked) >= {min_count}"
        ).drop("in_long")

    singletons = basket_counts.withColumn("token", F.explode("tokens")).withColumn(
        "rule_tokens", F.array("token")
    )
    extension_tokens = F.filter(
        "tokens", lambda token: token > F.element_at("rule_tokens", -1)
    )
    current_itemsets = corpus.staged(count_frequent_itemsets(singletons))
    while not current_itemsets.isEmpty():
        yield current_itemsets
        mixed_label_itemsets = current_itemsets.filter("n_blocked NOT IN (0, n)")
        candidates = (
            _match_rules(
                basket_counts,
                corpus.staged(
                    _add_index_token(
                        mixed_label_itemsets.select("rule_tokens"), frequent_tokens
                    )
                ),
            )
            .withColumn("token", F.explode(extension_tokens))
            .withColumn("rule_tokens", F.array_append("rule_tokens", F.col("token")))
        )
        current_itemsets = corpus.staged(
            _explode_subsets(count_frequent_itemsets(candidates))
            .join(
                mixed_label_itemsets.selectExpr(
                    "rule_tokens AS shorter", "n AS n_shorter"
                ),
                "shorter",
            )
            .groupBy(current_itemsets.columns)
            .agg(F.expr("count_if(n < n_shorter) AS narrowing"))
            .filter("narrowing = size(rule_tokens)")
            .drop("narrowing")
        )


def _build_confident_rules(
    itemset_counts: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    unpivot_expr = f"stack(2, '{BLOCK}', n_blocked, '{ALLOW}', n - n_blocked) AS (verdict, support)"
    rules = itemset_counts.selectExpr("*", unpivot_expr).selectExpr(
        "rule_tokens", "verdict", "support", "support / n AS confidence"
    )
    return rules.filter(
        (F.col("support") >= min_count) & (F.col("confidence") >= min_confidence)
    )


def _explode_subsets(itemsets: DataFrame) -> DataFrame:
    subsets = F.transform(
        "rule_tokens", lambda token: F.array_remove("rule_tokens", token)
    )
    return itemsets.withColumn("shorter", F.explode(subsets))


def _prune_redundant_rules(rules: DataFrame, min_gain: float) -> DataFrame:
    parent_rules = rules.selectExpr(
        "rule_tokens AS shorter", "verdict", "confidence AS to_beat"
    )
    return (
        _explode_subsets(rules)
        .join(parent_rules, ["shorter", "verdict"], "left")
        .groupBy(rules.columns)
        .agg(F.coalesce(F.max("to_beat"), F.lit(0.0)).alias("to_beat"))
        .filter(F.col("confidence") - F.col("to_beat") >= min_gain)
        .drop("to_beat")
    )


def _add_index_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Add each rule's least frequent token as ``index_token``."""
    rule_token_counts = rules.withColumn("token", F.explode("rule_tokens")).join(
        frequent_tokens, "token"
    )
    rarest_token = F.min(F.struct("uses", "token"))["token"].alias("index_token")
    return (
        rule_token_counts.groupBy(rules.columns)
        .agg(rarest_token)
        .select("index_token", *rules.columns)
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to rules on ``index_token``, keeping pairs where ``tokens`` contains all of ``rule_tokens``."""
    candidates = df.withColumn("index_token", F.explode_outer("tokens")).join(
        broadcast_if_small(rules), "index_token"
    )
    return candidates.filter(F.size(F.array_except("rule_tokens", "tokens")) == 0)
