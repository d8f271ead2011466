"""Group rare spelling variants under their canonical form using sorted permuterm rotations.

Append a terminator to a word and rotate it until the edited character comes last: "colour" gives "r$colou". Words
with a substitution at that position have same-length rotations starting with "r$colo", and the word with that character
deleted has the rotation "r$colo" itself. Words at edit distance 1 (neighbours) therefore share a prefix range in the
sorted rotations. A range has at most one word per alphabet character and is scanned once, without generating pairs.

Words are compared by code point. Null and empty texts or words are ignored, and duplicate rows are each counted.
Texts are never truncated, and very long words are processed in linear time. Ties between equally frequent neighbours
go to the first in code-point order. Extra columns are ignored regardless of name. Empty input produces no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.llm import corpus
from spendlens.operators.skew import join_summary
from spendlens.session import release

LATIN_LETTERS = r"A-Za-z\u00C0-\u00FF"

_TERMINATOR = "$"
# Rotations of longer words are hashed, since materialising them takes space quadratic in the word length.
_MAX_UNHASHED_CHARS = 64
_ROTATIONS_PER_BATCH = 50_000
# A rotation either equals the prefix or has one extra character, which may repeat the preceding character in the word.
_WHOLE, _EDITED, _EDITED_REPEAT = range(3)
_ROTATIONS_SCHEMA = pa.schema(
    {"prefix": pa.string(), "place": pa.int32(), "role": pa.int32(), "rank": pa.int64()}
)


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for grouping spelling variants.

    A word needs at least ``min_chars`` code points and ``min_count`` occurrences. A canonical form must be at least
    ``dominance`` times as frequent as its variant.
    """

    min_chars: int = 6
    min_count: int = 5
    dominance: int = 5

    def __post_init__(self) -> None:
        if self.min_chars < 1 or self.dominance <= 1:
            raise ValueError(
                "A word needs a character, and a form must be commoner than its variants."
            )


def extract_word_occurrences(
    docs: DataFrame,
    min_chars: int = VariantConfig.min_chars,
    letters: str = LATIN_LETTERS,
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of at least ``min_chars`` letters, with A to Z lower-cased.

    ``letters`` is the body of a regex character class.
    """
    matches = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{min_chars},}}"), 0)
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", corpus.ascii_lower("run").alias("word")
    )


def find_variant_groups(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Return one row per distinct ``word`` in ``occurrences`` that meets the ``config`` thresholds.

    ``n`` is the word's count and ``n_near`` is its number of neighbours at edit distance 1. ``form`` and ``form_n`` are
    the most frequent neighbour and its count, if it meets the dominance ratio. ``root`` is the word reached by
    following ``form`` links transitively.
    """
    words = corpus.staged(_rank_words(occurrences, config))
    neighbours = _find_neighbours(_generate_rotations(words))
    forms = words.selectExpr("rank AS nearest", "word AS form", "n AS form_n")
    is_dominant = f"form_n >= {config.dominance}BD * n"
    with_forms = corpus.staged(
        words.join(
            join_summary(neighbours, forms, ["nearest"], "inner"), "rank", "left"
        ).selectExpr(
            *("word", "n", "coalesce(n_near, 0) AS n_near"),
            *(
                f"IF({is_dominant}, {name}, NULL) AS {name}"
                for name in ("form", "form_n")
            ),
        )
    )
    release(words)
    with_roots = with_forms.join(
        _resolve_roots(
            with_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
        ),
        "word",
        "left",
    )
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _rank_words(occurrences: DataFrame, config: VariantConfig) -> DataFrame:
    """Rank eligible words by descending count. ``rank`` is not consecutive and serves as a surrogate key downstream."""
    counts = (
        occurrences.where(F.length("word") >= config.min_chars)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    sorted_counts = counts.where(F.col("n") >= config.min_count).orderBy(
        F.desc("n"), "word"
    )
    return sorted_counts.withColumn("rank", F.monotonically_increasing_id())


def _generate_rotations(words: DataFrame) -> DataFrame:
    """Emit each rotation under two prefix keys: the full rotation, and the rotation without its last character.

    The edit position ``place`` distinguishes the terminator from the same character occurring within a word.
    """
    is_repeated_char = (
        "place > 0 AND substr(word, place, 1) = substr(word, place + 1, 1)"
    )
    unhashed_rotations = (
        words.where(F.length("word") <= _MAX_UNHASHED_CHARS)
        .selectExpr("*", "explode(sequence(0, length(word))) AS place")
        .selectExpr(
            "*", "explode(IF(place < length(word), array(0, 1), array(0))) AS skipped"
        )
        .selectExpr(
            f"substr(word, place + skipped + 1) || '{_TERMINATOR}' || left(word, place) AS prefix",
            "place",
            f"CASE WHEN skipped = 0 THEN {_WHOLE} WHEN {is_repeated_char} THEN {_EDITED_REPEAT} ELSE {_EDITED} END AS role",
            "rank",
        )
    )
    long_words = words.where(F.length("word") > _MAX_UNHASHED_CHARS)
    return unhashed_rotations.unionByName(
        long_words.mapInArrow(
            _generate_hashed_rotations, from_arrow_schema(_ROTATIONS_SCHEMA)
        )
    )


def _generate_hashed_rotations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit rows like ``_generate_rotations``, with a 128-bit digest of the text on each side of the terminator."""

    def hash_prefixes(text: str) -> list[str]:
        hasher = blake2b(digest_size=16)
        digests = [hasher.hexdigest()]
        for character in text:
            hasher.update(character.encode())
            digests.append(hasher.hexdigest())
        return digests

    def iter_rotations(word: str, rank: int) -> Iterator[tuple]:
        head_hashes = hash_prefixes(word)
        tail_hashes = hash_prefixes(word[::-1])[::-1]
        for pos, (head, tail) in enumerate(zip(head_hashes, tail_hashes)):
            yield tail + head, pos, _WHOLE, rank
        for pos, (head, tail) in enumerate(zip(head_hashes, tail_hashes[1:])):
            may_match_unhashed = len(word) - 1 <= _MAX_UNHASHED_CHARS
            prefix = (
                word[pos + 1 :] + _TERMINATOR + word[:pos]
                if may_match_unhashed
                else tail + head
            )
            yield prefix, pos, (
                _EDITED_REPEAT if pos and word[pos - 1] == word[pos] else _EDITED
            ), rank

    rotations = (
        rotation
        for batch in batches
        for row in batch.to_pylist()
        for rotation in iter_rotations(row["word"], row["rank"])
    )
    for chunk in batched(rotations, _ROTATIONS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), _ROTATIONS_SCHEMA)


def _find_neighbours(rotations: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and lowest neighbour rank ``nearest`` for each ``rank`` with neighbours."""
    sorted_rotations = rotations.repartitionByRange("prefix").sortWithinPartitions(
        "prefix", "place", "rank"
    )
    range_matches = sorted_rotations.mapInArrow(
        _scan_prefix_ranges, "rank long, n_near long, nearest long"
    )
    return range_matches.groupBy("rank").agg(
        F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest")
    )


def _scan_prefix_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted rotations by prefix range. A batch's last range is buffered, as it may continue in the next batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_boundary = pc.or_(
            *(
                pc.not_equal(rows[name][1:], rows[name][:-1])
                for name in ("prefix", "place")
            )
        )
        starts = np.flatnonzero(
            np.append(True, is_boundary.to_numpy(zero_copy_only=False))
        )
        yield _find_neighbours_in_ranges(rows[: starts[-1]], starts[:-1])
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield _find_neighbours_in_ranges(rows, np.array([0]))


def _find_neighbours_in_ranges(
    rows: pa.RecordBatch, starts: np.ndarray
) -> pa.RecordBatch:
    """Count each word's neighbours within its prefix range and find the lowest rank among them.

    Edited rotations differ from each other by a substitution, and from the ``_WHOLE`` rotation by an insertion.
    Deleting any character in a run of identical ones gives the same word, so only the first counts as an insertion.
    """
    ranks = rows["rank"].to_numpy()
    roles = rows["role"].to_numpy()
    sentinel = np.iinfo(np.int64).max

    def agg_over_range(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            ufunc.reduceat(values, starts, dtype=np.int64),
            np.diff(starts, append=len(rows)),
        )

    is_whole = roles == _WHOLE
    is_insertion = roles == _EDITED
    n_neighbours_if_edited = (
        agg_over_range(np.add, ~is_whole)
        - 1
        + is_insertion * agg_over_range(np.add, is_whole)
    )
    n_neighbours = np.where(
        is_whole, agg_over_range(np.add, is_insertion), n_neighbours_if_edited
    )
    min_rank = agg_over_range(np.minimum, ranks)
    nearest = np.where(
        ranks == min_rank,
        agg_over_range(np.minimum, np.where(ranks == min_rank, sentinel, ranks)),
        min_rank,
    )
    return pa.record_batch(
        {"rank": ranks, "n_near": n_neighbours, "nearest": nearest}
    ).filter(nearest != sentinel)


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``word`` to its final ``root`` by pointer jumping, doubling the path length on every iteration.

    Word counts grow geometrically along a chain, so even the largest corpus needs only a few iterations.
    """
    to_release: list[DataFrame] = []
    while True:
        next_hops = join_summary(
            edges, edges.selectExpr("word AS root", "root AS further"), ["root"]
        )
        edges = corpus.staged(
            next_hops.selectExpr(
                "word", "nvl(further, root) AS root", "further IS NOT NULL AS moved"
            )
        )
        release(*to_release)
        if edges.where("moved").isEmpty():
            return edges.drop("moved")
        to_release = [edges]
