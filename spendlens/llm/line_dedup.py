"""Remove lines that occur in many documents, using only DataFrame operations.

Only hashes and positions are shuffled to find the lines to drop. The result is a compressed bitmap per document, which
can be stored and applied to the texts later.

Texts are split on ``\\n``; a null or empty text is one empty line. A line's deduplication key is the line with ASCII
whitespace trimmed and A to Z lower-cased. Each key is counted once per document, and duplicate rows count as one
document. Documents with a null id are treated like any other. An empty input produces an empty result.
Texts and lines are never truncated, and extra input columns never collide with internal ones.
"""

from dataclasses import dataclass
from string import whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm import corpus
from spendlens.llm.corpus import DOC_KEY
from spendlens.operators.skew import broadcast_if_small

_LINE_HASH_COLUMNS = ("hash_high", "hash_low")
_WORD_BITS = 64


@dataclass(frozen=True)
class LineDedupConfig:
    """A line is dropped if its key has at least ``min_chars`` code points and is in at least ``min_docs`` documents.

    ``keep_first`` keeps the first occurrence of each key, ordered by doc_id (nulls first), text hash and position.
    """

    min_docs: int = 10
    min_chars: int = 1
    keep_first: bool = False


def build_keep_bitmaps(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``keep_bitmap`` for each document that has lines to drop.

    Bit ``b`` of word ``w`` is set if line ``64 * w + b`` is kept. Words with no dropped lines are omitted.
    """
    occurrences = corpus.staged(_get_line_occurrences(docs, config.min_chars))
    common_lines = broadcast_if_small(
        corpus.staged(_find_common_lines(occurrences, config.min_docs))
    )
    dropped = occurrences.join(common_lines, list(_LINE_HASH_COLUMNS))
    if config.keep_first:
        dropped = dropped.filter(F.struct(*DOC_KEY, "position") != F.col("first"))
    return (
        dropped.groupBy(
            *DOC_KEY, F.expr(f"int(position div {_WORD_BITS})").alias("word")
        )
        .agg(F.expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS}))").alias("bits"))
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep_bitmap")
        )
    )


def build_line_report(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, ``kept_text`` (never null) and ``keep_bitmap`` for each row."""
    return _apply_bitmaps(docs, bitmaps).select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        corpus.coalesce_empty("kept_text").alias("kept_text"),
        "keep_bitmap",
    )


def drop_common_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove common lines, preserving all rows and columns. Null texts stay null; other texts may become empty."""
    return corpus.replace_text(
        _apply_bitmaps(docs, build_keep_bitmaps(docs, config)), F.col("kept_text")
    )


def _split_lines(text_col: str) -> Column:
    return F.split(corpus.coalesce_empty(text_col), "\n")


def _get_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the location and 128-bit hash of each candidate line. A 64-bit hash would collide in a large corpus."""
    return (
        docs.select(*corpus.key_columns(), "text")
        .select(*DOC_KEY, F.posexplode(_split_lines("text")).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(whitespace)))
        .filter(F.length("line") >= min_chars)
        .withColumn("line", corpus.ascii_lower("line"))
        .select(
            F.xxhash64("line").alias("hash_high"),
            F.xxhash64(F.lit(1), "line").alias("hash_low"),
            *DOC_KEY,
            "position",
        )
    )


def _find_common_lines(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """Return the line hashes found in at least ``min_docs`` documents, with the location of their ``first`` occurrence.

    Range partitioning by hash and document spreads very common lines over many tasks to avoid skew. Each task streams
    through its sorted partition, keeps each document's first occurrence, and emits one partial count per hash.
    """
    line_doc_window = Window.partitionBy(*_LINE_HASH_COLUMNS, *DOC_KEY).orderBy(
        "position"
    )
    return (
        occurrences.repartitionByRange(*_LINE_HASH_COLUMNS, *DOC_KEY)
        .sortWithinPartitions(*_LINE_HASH_COLUMNS, *DOC_KEY, "position")
        .withColumn("previous", F.lag("position").over(line_doc_window))
        .filter(F.isnull("previous"))
        .groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            F.count("*").alias("n_docs"),
            F.min(F.struct(*DOC_KEY, "position")).alias("first"),
        )
        .filter(F.col("n_docs") >= min_docs)
        .drop("n_docs")
    )


def _dropped_positions(word: Column) -> Column:
    start = word["word"] * _WORD_BITS
    positions = F.sequence(start, start + _WORD_BITS - 1)
    return F.filter(
        positions, lambda position: F.getbit(word["bits"], position % _WORD_BITS) == 0
    )


def _apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    filtered_text = F.array_join(
        corpus.remove_positions(F.col("lines"), F.col("dropped")), "\n"
    )
    return (
        corpus.join_doc_results(docs, bitmaps)
        .withColumn("lines", _split_lines("row.text"))
        .withColumn(
            "dropped", F.flatten(F.transform("keep_bitmap", _dropped_positions))
        )
        .withColumn(
            "kept_text",
            F.when(F.isnull("dropped"), F.col("row.text")).otherwise(filtered_text),
        )
    )
