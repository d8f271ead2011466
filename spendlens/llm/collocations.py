"""Per-language collocation extraction: find phrases whose words occur together much more often than separately.

Each two-way split of a phrase is scored with the Dice coefficient, scaled by 1,000,000. The phrase takes the minimum
score, so every word must be associated with the rest. Phrases that mostly occur inside one longer phrase are dropped.
Counts come from ``phrase_counts``, and all arithmetic on them is exact.

Null and empty texts have no words, and a null ``lang`` is treated as "und". Texts are never truncated, and duplicate
rows are all counted. Ties between splits go to the first one; phrases with equal scores are ranked by count and then
by the bytes of the phrase. Columns other than ``text`` and ``lang`` are ignored, regardless of name. The result is
empty if the input is empty or has no frequent phrases.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import corpus
from spendlens.llm.phrase_counts import MemoryLimits, count_frequent_phrases
from spendlens.operators.skew import LargeGroups, join_summary
from spendlens.session import release


@dataclass(frozen=True)
class CollocationConfig:
    """Candidate thresholds: a phrase needs two to ``max_words`` words and at least ``min_count`` occurrences.

    A candidate is dropped if a longer candidate contains it and occurs at least ``nested_percent`` percent as often.
    """

    max_words: int = 4
    min_count: int = 30
    nested_percent: int = 80

    def __post_init__(self) -> None:
        if not 2 <= self.max_words < 255:
            raise ValueError("A phrase has from 2 to 254 words.")


def find_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Return all collocations with ``lang``, ``phrase``, ``count``, ``score`` and ``lang_words`` (words per language).

    The lowest-scoring split is after ``cut`` words; its two parts occur ``left_count`` and ``right_count`` times.
    """
    counts_df = corpus.staged(
        count_frequent_phrases(docs, config.max_words, config.min_count, limits)
    )
    candidates_df = counts_df.filter("size(words) >= 2").selectExpr(
        "*", "array_join(words, ' ') AS phrase"
    )
    lang_totals_df = counts_df.filter("size(words) = 0").selectExpr(
        "lang", "count AS lang_words"
    )
    scored_df = _find_weakest_splits(
        _drop_nested_phrases(candidates_df, config), counts_df
    )
    collocations_df = corpus.staged(
        join_summary(scored_df, lang_totals_df, ["lang"], "inner")
    )
    release(counts_df)
    return collocations_df


def get_top_collocations(collocations_df: DataFrame, per_language: int) -> DataFrame:
    """Return the top collocations per language with a 1-based ``rank``, without sorting a language in a single task."""
    ranked_df = LargeGroups(["lang"]).with_position(
        collocations_df, [F.desc("score"), F.desc("count"), "phrase"]
    )
    return ranked_df.filter(F.col("position") < per_language).selectExpr(
        "position + 1 AS rank", "* EXCEPT (position)"
    )


def _drop_nested_phrases(
    candidates_df: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase.

    Only phrases one word longer are compared, since any longer phrase contains one and cannot be more frequent.
    """
    subphrase_expr = "explode(transform(array(1, 2), first -> array_join(slice(words, first, size(words) - 1), ' ')))"
    nested_df = candidates_df.filter("size(words) > 2").selectExpr(
        "lang", f"{subphrase_expr} AS phrase", "count"
    )
    max_counts_df = nested_df.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer_count")
    )
    return candidates_df.join(max_counts_df, ["lang", "phrase"], "left").filter(
        f"100BD * coalesce(longer_count, -1) < {config.nested_percent}BD * count"
    )


def _find_weakest_splits(candidates_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    splits_df = candidates_df.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    ).selectExpr(
        *("lang", "phrase", "count", "cut"),
        "array_join(slice(words, 1, cut), ' ') AS left_part",
        "array_join(slice(words, cut + 1, size(words)), ' ') AS right_part",
    )
    for side in ("left", "right"):
        parts_df = counts_df.selectExpr(
            "lang", f"array_join(words, ' ') AS {side}_part", f"count AS {side}_count"
        )
        splits_df = join_summary(splits_df, parts_df, ["lang", f"{side}_part"], "inner")
    dice_expr = (
        "(2000000BD * count) DIV (CAST(left_count AS DECIMAL(20, 0)) + right_count)"
    )
    min_split = F.expr(
        f"min(struct({dice_expr} AS score, cut, left_count, right_count)) AS weakest"
    )
    return (
        splits_df.groupBy("lang", "phrase", "count")
        .agg(min_split)
        .select("lang", "phrase", "count", "weakest.*")
    )
