"""Detect and remove benchmark text in training documents using only DataFrame operations.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A window is a word n-gram
of a benchmark item; an item with fewer than n words is a single window. A hit is a word covered by a matching window.

Null or empty text has no words, so such documents are clean and such items produce no windows. Duplicate rows each
get the same result, and a null doc_id has no effect. Items that share an id are listed once; an item with a null id
produces hits but is not listed. An empty benchmark leaves all documents clean, and an empty corpus returns no rows.
Documents and items are never truncated. Extra input columns never cause name collisions.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import corpus
from spendlens.llm.corpus import DOC_KEY
from spendlens.operators.frames import union_by_name
from spendlens.operators.skew import MAX_BROADCAST_BYTES, fits_size_limit

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Row limits for the hash set and the bitmap filter. They hold for any benchmark size, so both can be broadcast.
_HASH_SLOTS = 2**20
_BITMAP_WORDS = 2**22


@dataclass(frozen=True)
class OverlapConfig:
    """Windows have ``window_words`` words. A document is contaminated if at least ``min_share`` of its words are hits.

    The windows are broadcast if they fit in ``broadcast_bytes``. This affects performance only, never the result.
    """

    window_words: int = 13
    min_share: Fraction = Fraction(1, 20)
    broadcast_bytes: int = MAX_BROADCAST_BYTES


def find_overlap(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the benchmark overlap for each input row.

    The columns are ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``hit_words``, ``item_ids`` and ``contaminated``.
    ``hit_words`` holds the zero-based positions of the matched words. ``item_ids`` are sorted as strings.
    """
    return corpus.explode_copies(_compute_doc_overlap(docs_df, benchmark_df, config))


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the uncontaminated rows of ``docs_df``, unchanged."""
    contaminated_df = (
        _compute_doc_overlap(docs_df, benchmark_df, config)
        .filter("contaminated")
        .select(*DOC_KEY)
    )
    return corpus.join_doc_results(docs_df, contaminated_df, "left_anti").select(
        "row.*"
    )


def remove_overlap(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove matched words and their trailing separators from the text, preserving all rows and columns."""
    hits_df = (
        _compute_doc_overlap(docs_df, benchmark_df, config)
        .filter("n_hit > 0")
        .select(*DOC_KEY, "hit_words")
    )
    return corpus.remove_words(
        corpus.join_doc_results(docs_df, hits_df), F.col("hit_words"), _SEPARATORS
    )


def _words(text_col: str) -> Column:
    return corpus.split_into_words(
        corpus.ascii_lower(corpus.coalesce_empty(text_col)), _SEPARATORS
    )


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` with the ``item_ids`` of the items that contain it."""
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        benchmark_df.select(
            F.col("item_id").cast("string"), _words("text").alias("words")
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(start_positions))
        .groupBy(F.slice("words", "start", window_words).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _hash_slot(words_col: str, start: Column, num_words: int) -> Column:
    return F.pmod(
        F.xxhash64(*[F.get(words_col, start + i) for i in range(num_words)]),
        _HASH_SLOTS,
    ).alias("slot")


def _find_candidate_windows(
    docs_df: DataFrame, windows_df: DataFrame, window_words: int
) -> DataFrame:
    """Return each document ``window`` that may be in the hash set, with one row flagged ``opens`` per input row.

    The hash set is keyed on a prefix as long as the shortest window, so one probe per position covers all lengths.
    """
    prefix_length = windows_df.agg(F.min(F.size("window"))).first()[0] or window_words
    hash_set_df = windows_df.groupBy(_hash_slot("window", F.lit(0), prefix_length)).agg(
        F.collect_set(F.size("window")).alias("lengths")
    )
    start = F.col("start")
    is_first_word = F.coalesce(start, F.lit(0)) == 0
    return (
        docs_df.select(*corpus.key_columns(), _words("text").alias("words"))
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .select(
            *DOC_KEY,
            start,
            F.size("words").alias("n_words"),
            _hash_slot("words", start, prefix_length),
            F.slice("words", start + 1, window_words).alias("ahead"),
        )
        .join(F.broadcast(hash_set_df), "slot", "left")
        .filter(F.isnotnull("lengths") | is_first_word)
        .select("*", F.posexplode_outer("lengths").alias("attempt", "length"))
        .withColumn("window", F.slice("ahead", 1, "length"))
        .withColumn("opens", is_first_word & (F.coalesce("attempt", F.lit(0)) == 0))
    )


def _apply_bitmap_filter(candidates_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Drop most false positives using a bitmap with one bit set for the hash of each full benchmark window."""
    word_index = F.pmod(F.shiftright(F.xxhash64("window"), 6), _BITMAP_WORDS)
    bit_mask = "shiftleft(1L, int(xxhash64(window) & 63))"
    bitmap_df = windows_df.groupBy(word_index.alias("sieve_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    joined_df = candidates_df.withColumn("sieve_word", word_index).join(
        F.broadcast(bitmap_df), "sieve_word", "left"
    )
    return joined_df.filter(f"(bits & {bit_mask}) != 0 OR opens")


def _match_windows(
    docs_df: DataFrame, windows_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return candidates that exactly match a benchmark window, with its ``item_ids``, plus rows flagged ``opens``.

    A small windows table is broadcast, so non-matches are dropped within the task. A larger one is shuffle-joined to
    the candidates that pass the bitmap filter. Rows with a null window bypass that join to avoid skew on the null key.
    """
    candidates_df = _find_candidate_windows(docs_df, windows_df, config.window_words)
    if fits_size_limit(windows_df, config.broadcast_bytes):
        joined_df = candidates_df.join(F.broadcast(windows_df), "window", "left")
    else:
        filtered_df = corpus.staged(
            _apply_bitmap_filter(candidates_df, windows_df).select(
                *DOC_KEY, "start", "n_words", "window", "opens"
            )
        )
        has_window = F.isnotnull("window")
        joined_df = union_by_name(
            [
                filtered_df.filter(has_window).join(windows_df, "window", "left"),
                filtered_df.filter(~has_window),
            ]
        )
    return joined_df.filter(F.isnotnull("item_ids") | F.col("opens"))


def _compute_doc_overlap(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Compute the ``find_overlap`` result for each distinct document, with its input row count in ``copies``."""
    windows_df = corpus.staged(
        _build_benchmark_windows(benchmark_df, config.window_words)
    )
    span = F.when(
        F.isnotnull("item_ids"),
        F.struct("start", (F.col("start") + F.size("window")).alias("end")),
    )
    n_hit = F.col("n_hit")
    threshold = config.min_share
    return (
        _match_windows(docs_df, windows_df, config)
        .groupBy(*DOC_KEY)
        .agg(
            F.count_if("opens").alias("copies"),
            F.max("n_words").cast("long").alias("n_words"),
            F.sort_array(corpus.spans_to_positions(F.collect_set(span))).alias(
                "hit_words"
            ),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("n_hit", F.size("hit_words").cast("long"))
        .withColumn(
            "contaminated",
            (n_hit > 0)
            & (n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator),
        )
    )
