"""Find exact and near-duplicate passages across documents using compact windows.

1. A prefilter skips text with too few recurring shingles to contain a duplicate passage (``recurrence``).
2. For each of several hash functions, the remaining subsequences are grouped into compact windows by min-hash.
3. Each window is linked to the first window with the same min-hash, so a group of ``n`` produces ``n - 1`` links.
4. An interval join finds where a document's subsequences collide with one source under enough hash functions.
5. Only those excerpts are fetched, as word hashes, and aligned. Every reported passage is verified on its shingles.
6. Subsequences that fail verification against their source may still match each other, so they are grouped by hash.
7. Windows that could still cover more words are compared with every distinct earlier window with the same min-hash
   (``open_windows``). This guarantees that no exact duplicate is missed.

Words are split on ASCII whitespace, with A to Z lower-cased. Null, empty and short texts have no passages. Texts are
never truncated. A source always has a smaller id than its duplicate, and repeats within one document are not reported.
Rows with a null id cannot be referenced, so they are excluded from matching and never modified. Duplicate rows count as
one document; if different texts share an id, only one is used. Other columns are ignored. Empty input produces no rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.llm import corpus, window_joins
from spendlens.llm.alignment import Passage, align
from spendlens.llm.batches import iter_chunk_slices
from spendlens.llm.compact_windows import hash_shingles
from spendlens.llm.corpus import DOC_KEY
from spendlens.llm.open_windows import find_additional_passages
from spendlens.llm.passage_suspects import (
    SPAN_KEY,
    SimilarityConfig,
    extract_excerpts,
    find_candidate_docs,
    windows_of,
)
from spendlens.llm.window_joins import WINDOW

_WHITE_SPACE = r"\x20\x09-\x0D"
_PASSAGE_TYPE = pa.struct(
    [
        (name, pa.float64() if name == "similarity" else pa.int32())
        for name in Passage._fields
    ]
)
_VERIFIED_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*DOC_KEY, "source_doc_id")]
    + [
        ("start", pa.int32()),
        ("source_start", pa.int32()),
        ("passages", pa.list_(_PASSAGE_TYPE)),
    ]
    + [("failed_starts", pa.list_(pa.int32())), ("failed_hashes", pa.list_(pa.int64()))]
)


def find_duplicate_passages(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per passage that duplicates text from an earlier document.

    The columns are ``doc_id``, ``text_hash``, ``start`` and ``end`` (zero-based word offsets, end exclusive), the
    corresponding ``source_doc_id``, ``source_start`` and ``source_end``, and the ``similarity`` of the two spans.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    with corpus.StagingTables() as staging:
        candidate_docs = staging.adopt(find_candidate_docs(texts, resemblance))
        initial_passages = staging.adopt(
            _find_first_source_passages(candidate_docs, resemblance)
        )
        fragments = staging.adopt(
            find_additional_passages(candidate_docs, initial_passages, resemblance)
        )
        verified = staging.adopt(
            _verify_candidates(
                staging.stage(_merge_adjacent_spans(fragments)),
                candidate_docs,
                resemblance,
            )
        )
        merged_passages = _explode_passages(verified, resemblance)
        extra_passages = merged_passages.unionByName(
            _filter_uncovered_spans(
                _prune_redundant_passages(fragments, resemblance), merged_passages
            )
        ).distinct()
        return corpus.staged(
            _filter_uncovered_spans(initial_passages, extra_passages).unionByName(
                extra_passages
            )
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove each word in ``passages`` along with its trailing whitespace, keeping all rows and columns of ``docs``."""
    spans = F.collect_set(F.struct("start", "end"))
    spans_by_doc = passages.groupBy(*DOC_KEY).agg(spans.alias("spans"))
    return corpus.remove_words(
        corpus.join_doc_results(docs, spans_by_doc),
        corpus.spans_to_positions(F.col("spans")),
        _WHITE_SPACE,
    )


def _find_first_source_passages(
    candidate_docs: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Find and stage passages by matching each window against the first window with the same min-hash."""
    with corpus.StagingTables() as staging:
        verified = staging.adopt(
            _verify_candidates(
                staging.adopt(_find_candidate_spans(candidate_docs, resemblance)),
                candidate_docs,
                resemblance,
            )
        )
        near_duplicates = _explode_passages(verified, resemblance)
        return corpus.staged(
            near_duplicates.unionByName(
                _filter_uncovered_spans(
                    _find_exact_matches_in_failed(verified, resemblance, staging),
                    near_duplicates,
                )
            )
        )


def _find_candidate_spans(
    candidate_docs: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    with corpus.StagingTables() as staging:
        links = window_joins.link_duplicate_windows(
            candidate_docs.select("doc_id", "windows"), windows_of, staging
        )
        overlaps = window_joins.find_overlapping_spans(
            links, resemblance.min_collisions, max_gap=resemblance.min_words
        )
        return corpus.staged(
            _pad_candidates(_to_word_spans(overlaps, resemblance), resemblance)
        )


def _to_word_spans(overlaps: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Convert the first and last start offsets of minimum-length subsequences to word spans."""
    templates = ("{0}doc_id", "{0}first AS {0}start", "{0}last + {1} AS {0}end")
    return overlaps.selectExpr(
        [
            template.format(prefix, resemblance.min_words)
            for prefix in ("", "source_")
            for template in templates
        ]
    )


def _pad_candidates(candidates: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Pad candidates by one shingle on each side, since a candidate may stop at an edited word within a duplicate."""
    padding = resemblance.shingle_words
    starts = {
        name: F.greatest(F.col(name) - padding, F.lit(0))
        for name in ("start", "source_start")
    }
    return candidates.withColumns(
        starts | {name: F.col(name) + padding for name in ("end", "source_end")}
    )


def _verify_candidates(
    candidates: DataFrame, candidate_docs: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    source_span_key = [f"source_{name}" for name in SPAN_KEY]
    spans = candidates.select(SPAN_KEY).union(candidates.select(source_span_key))
    with corpus.StagingTables() as staging:
        excerpts = staging.stage(extract_excerpts(candidate_docs, spans, staging))
        source_excerpts = excerpts.select(*SPAN_KEY, "words").toDF(
            *source_span_key, "source_words"
        )
        pairs = candidates.join(source_excerpts, source_span_key).join(
            excerpts, SPAN_KEY
        )
        return corpus.staged(
            pairs.mapInArrow(
                partial(_verify_batches, resemblance=resemblance),
                from_arrow_schema(_VERIFIED_SCHEMA),
            )
        )


def _explode_passages(verified: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    return verified.withColumn("found", F.explode("passages")).selectExpr(
        *DOC_KEY,
        "start + found.start AS start",
        f"start + found.end + {resemblance.shingle_words - 1} AS end",
        "source_doc_id",
        "source_start + found.source_start AS source_start",
        f"source_start + found.source_end + {resemblance.shingle_words - 1} AS source_end",
        "found.similarity",
    )


def _prune_redundant_passages(
    passages: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Keep the earliest-starting and latest-ending passage in each bucket of start offsets.

    Periodic text produces a passage at every word, and these two cover all the others in their bucket.
    """
    bucket_window = Window.partitionBy(
        "doc_id", "source_doc_id", F.expr(f"start DIV {resemblance.min_words}")
    )
    sort_orders = [
        ("start", F.desc("end"), "source_start"),
        (F.desc("end"), "start", "source_start"),
    ]
    rank = F.least(
        *(F.row_number().over(bucket_window.orderBy(*order)) for order in sort_orders)
    )
    return passages.withColumn("rank", rank).where("rank = 1").drop("rank")


def _filter_uncovered_spans(spans: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the ``spans`` that are not fully contained in any one of the ``passages``."""
    is_contained = F.expr(
        "doc_id = outer_doc_id AND start >= outer_start AND end <= outer_end"
    )
    outer_spans = passages.select("doc_id", "start", "end").toDF(
        "outer_doc_id", "outer_start", "outer_end"
    )
    return spans.join(outer_spans, is_contained, "left_anti")


def _verify_batches(
    batches: Iterator[pa.RecordBatch], resemblance: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Align each candidate, emitting ``passages`` and the starts and hashes of unmatched minimum-length subsequences.

    A repeat within one document is not a passage, but a later document may duplicate only that occurrence, so all of
    its subsequences are marked as failed.
    """
    for rows in (
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in iter_chunk_slices(batch["words"])
    ):
        for row in rows:
            source_words = (
                b"" if row["source_doc_id"] == row["doc_id"] else row["source_words"]
            )
            tokens = resemblance.tokens(row["words"])
            source_tokens = resemblance.tokens(source_words)
            passages, is_resolved = align(
                tokens, source_tokens, resemblance.width, resemblance.min_similarity
            )
            failed = np.flatnonzero(~is_resolved).astype(np.int32)
            hashes = (
                hash_shingles(tokens, resemblance.width).view(np.int64)[failed]
                if len(failed)
                else []
            )
            row.update(passages=passages, failed_starts=failed, failed_hashes=hashes)
        yield pa.RecordBatch.from_pylist(rows, _VERIFIED_SCHEMA)


def _extract_failed_windows(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Emit one window per failed subsequence, using its hash as the signature."""
    row_indices = batch["failed_starts"].value_parent_indices()
    starts = (
        batch["start"].take(row_indices).to_numpy()
        + batch["failed_starts"].flatten().to_numpy()
    )
    fields = [
        batch["failed_hashes"].flatten(),
        batch["doc_id"].take(row_indices),
        starts,
        starts,
    ]
    yield np.rec.fromarrays(fields, WINDOW).view(np.ndarray)


def _find_exact_matches_in_failed(
    verified: DataFrame, resemblance: SimilarityConfig, staging: corpus.StagingTables
) -> DataFrame:
    """Find exact duplicates among failed subsequences: consecutive starts matching consecutive starts in one source."""
    links = window_joins.link_duplicate_windows(
        verified.drop("passages"), _extract_failed_windows, staging
    )
    exact_matches = _to_word_spans(
        window_joins.find_overlapping_spans(
            links, min_depth=1, max_gap=0, in_step=True
        ),
        resemblance,
    )
    cross_doc_matches = _prune_redundant_passages(
        exact_matches.where("doc_id != source_doc_id"), resemblance
    ).withColumn("similarity", F.lit(1.0))
    return cross_doc_matches.join(verified.select(*DOC_KEY).distinct(), "doc_id")


def _merge_adjacent_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``spans`` with the same document and source into one candidate."""
    doc_pair_window = Window.partitionBy("doc_id", "source_doc_id").orderBy(
        "start", "end"
    )
    prev_max_end = F.max("end").over(
        doc_pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregations = {
        "start": F.min,
        "end": F.max,
        "source_start": F.min,
        "source_end": F.max,
    }
    return (
        spans.withColumn("is_apart", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("is_apart").over(doc_pair_window))
        .groupBy("doc_id", "source_doc_id", "stretch")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
        .drop("stretch")
    )
