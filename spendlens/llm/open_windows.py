"""Second pass: compare windows that still have uncovered words against all earlier windows with the same signature.

The first window with a given MinHash is not necessarily the source of a copy. A window is *open* if its previously
seen tokens could form a passage containing a word that no passage covers yet. Each open window is compared with all
distinct windows that share its signature, in blocks of bounded size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.llm import corpus
from spendlens.llm.batches import iter_chunk_slices
from spendlens.llm.corpus import DOC_KEY
from spendlens.llm.passage_suspects import (
    SPAN_KEY,
    WORD_DTYPE,
    SimilarityConfig,
    extract_excerpts,
    group_spans_by_document,
)
from spendlens.llm.recurrence import decode_token_flags
from spendlens.llm.source_search import Excerpt, max_misses, search
from spendlens.llm.window_joins import WINDOW
from spendlens.operators.skew import broadcast_if_small, join_summary

BLOCK_WINDOWS = 2000

_WINDOW_BYTES = 400
_ANNOTATED_WINDOWS_SCHEMA = pa.schema(
    dict.fromkeys(("signature", "doc_id"), pa.int64())
    | {
        "start": pa.int32(),
        "end": pa.int32(),
        "digest": pa.int64(),
        "open": pa.binary(),
    }
)
_PASSAGES_SCHEMA = pa.schema(
    dict.fromkeys(DOC_KEY, pa.int64())
    | {"start": pa.int32(), "end": pa.int32(), "source_doc_id": pa.int64()}
    | {"source_start": pa.int32(), "source_end": pa.int32(), "similarity": pa.float64()}
)


def find_additional_passages(
    candidates: DataFrame, known_passages: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Find and stage passages that cover words outside ``known_passages``. Each lies within a single window."""

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_find_bucket_passages(bucket, resemblance)), _PASSAGES_SCHEMA
        )

    with corpus.StagingTables() as staging:
        docs = candidates.join(
            group_spans_by_document(known_passages, staging), "doc_id", "left"
        )
        windows = docs.mapInArrow(
            partial(_annotate_windows, resemblance=resemblance),
            from_arrow_schema(_ANNOTATED_WINDOWS_SCHEMA),
        )
        blocks = staging.adopt(assign_blocks(staging.stage(windows), BLOCK_WINDOWS))
        n_windows = blocks.count()
        bucket = F.pmod("block", F.lit(n_windows // BLOCK_WINDOWS + 1))
        rows = blocks.join(
            extract_excerpts(candidates, blocks, staging), SPAN_KEY
        ).withColumn("bucket", bucket)
        buckets = corpus.partitioned(rows, n_windows * _WINDOW_BYTES, "bucket").groupBy(
            "bucket"
        )
        matches_by_span = buckets.applyInArrow(
            search_bucket, from_arrow_schema(_PASSAGES_SCHEMA)
        ).groupBy(_PASSAGES_SCHEMA.names[:4])
        earliest = matches_by_span.agg(
            F.min(F.struct(_PASSAGES_SCHEMA.names[4:])).alias("source")
        )
        return corpus.staged(earliest.select(*_PASSAGES_SCHEMA.names[:4], "source.*"))


def assign_blocks(windows: DataFrame, block_size: int) -> DataFrame:
    """Assign ``windows`` to blocks so each open window shares a ``block`` with every distinct window of its signature.

    Both sides are salted, so a block has at most about ``block_size`` open windows and as many source windows, even
    for skewed signatures. The result is staged.
    """
    open_windows = windows.where("open IS NOT NULL")
    n_salts = F.ceil(F.count("*") / block_size)
    with corpus.StagingTables() as staging:
        open_signatures = staging.stage(
            open_windows.groupBy("signature").agg(n_salts.alias("seeker_parts"))
        )
        sources = staging.stage(
            windows.join(broadcast_if_small(open_signatures), "signature")
            .groupBy("signature", "seeker_parts", "digest")
            .agg(F.min(F.struct(SPAN_KEY)).alias("first"))
            .selectExpr("signature", "seeker_parts", "first.*")
        )
        salt_counts = sources.groupBy("signature", "seeker_parts").agg(
            n_salts.alias("source_parts")
        )

        def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
            salted = join_summary(df, salt_counts, ["signature"], "inner").selectExpr(
                "*",
                f"pmod(xxhash64(doc_id, start), {side}_parts) AS {side}",
                f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}",
            )
            return salted.select(
                F.xxhash64("signature", "seeker", "source").alias("block"),
                *SPAN_KEY,
                "open",
            )

        source_windows = sources.selectExpr(
            "signature", *SPAN_KEY, "binary(NULL) AS open"
        )
        combined = salt_and_replicate(open_windows, "seeker", "source").union(
            salt_and_replicate(source_windows, "source", "seeker")
        )
        return corpus.staged(
            combined.groupBy("block", *SPAN_KEY).agg(F.max("open").alias("open"))
        )


def _annotate_windows(
    batches: Iterator[pa.RecordBatch], resemblance: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Annotate each window with a ``digest`` of its words and, if it is ``open``, a mask of its uncovered words."""
    for rows in (
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in iter_chunk_slices(batch["words"])
    ):
        windows = [np.frombuffer(row["windows"], WINDOW) for row in rows]
        digests = []
        masks = []
        for row, doc_windows in zip(rows, windows):
            words = np.frombuffer(row["words"], WORD_DTYPE)
            is_uncovered = np.ones(len(words), bool)
            for start, end in row["spans"] or ():
                is_uncovered[start:end] = False
            may_extend = _may_extend_coverage(
                doc_windows,
                decode_token_flags(row["marks"], len(words))[1],
                is_uncovered,
                resemblance,
            )
            spans = list(
                map(
                    slice,
                    doc_windows["first"].tolist(),
                    (doc_windows["last"] + resemblance.min_words).tolist(),
                )
            )
            digests += [
                xxhash.xxh3_64_intdigest(words.data[span]) >> 1 for span in spans
            ]
            masks += [
                is_uncovered[span].tobytes() if is_open else None
                for span, is_open in zip(spans, may_extend.tolist())
            ]
        all_windows = np.concatenate(windows)
        columns = [
            all_windows["signature"],
            all_windows["doc_id"],
            all_windows["first"],
            all_windows["last"] + resemblance.min_words,
        ]
        yield _deduplicate_source_windows(
            pa.record_batch([*columns, digests, masks], _ANNOTATED_WINDOWS_SCHEMA)
        )


def _deduplicate_source_windows(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Keep all open windows. The rest only serve as sources, so keep just the first occurrence of each."""
    windows = windows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    keep_mask = np.array(windows["open"].is_valid())
    keep_mask[
        np.unique(
            windows["signature"].to_numpy() ^ windows["digest"].to_numpy(),
            return_index=True,
        )[1]
    ] = True
    return windows.filter(keep_mask)


def _may_extend_coverage(
    windows: np.ndarray,
    is_seen: np.ndarray,
    is_uncovered: np.ndarray,
    resemblance: SimilarityConfig,
) -> np.ndarray:
    """Flag windows that could yield a passage with an uncovered word if one source had all their seen tokens."""
    width = resemblance.width
    seen_prefix_sum = np.append(0, np.cumsum(is_seen))
    min_matches = width - max_misses(width, resemblance.min_similarity)
    dense_starts = np.flatnonzero(
        seen_prefix_sum[width:] - seen_prefix_sum[:-width] >= min_matches
    )
    seen_positions = np.flatnonzero(is_seen)
    if not len(dense_starts):
        return np.zeros(len(windows), bool)
    low, high = np.searchsorted(dense_starts, [windows["first"], windows["last"] + 1])
    first = seen_positions[seen_prefix_sum[dense_starts.take(low, mode="clip")]]
    last = seen_positions[seen_prefix_sum[dense_starts[high - 1] + width] - 1]
    uncovered_prefix_sum = np.append(0, np.cumsum(is_uncovered))
    has_uncovered = (
        uncovered_prefix_sum.take(last + resemblance.shingle_words, mode="clip")
        > uncovered_prefix_sum[first]
    )
    return (low < high) & (last - first >= width - 1) & has_uncovered


def _find_bucket_passages(
    bucket: pa.Table, resemblance: SimilarityConfig
) -> Iterator[dict]:
    bucket = bucket.sort_by(
        [(name, "ascending") for name in ("block", *DOC_KEY, "start")]
    )
    _, block_starts = np.unique(bucket["block"].to_numpy(), return_index=True)
    doc_ids, text_hashes, window_starts, words, masks = (
        bucket[name].to_numpy().tolist()
        for name in (*DOC_KEY, "start", "words", "open")
    )
    masks = [
        mask or bytes(len(window_words) // WORD_DTYPE.itemsize)
        for window_words, mask in zip(words, masks)
    ]
    tokens = resemblance.tokens(b"".join(words))
    offsets = [0, *accumulate(map(len, masks))]
    overlap = resemblance.shingle_words - 1
    for start, end in pairwise([*block_starts.tolist(), len(bucket)]):
        block = [
            Excerpt(
                doc_ids[i],
                tokens[offsets[i] : offsets[i + 1] - overlap],
                np.frombuffer(masks[i], bool),
            )
            for i in range(start, end)
        ]
        for copy_idx, source_idx, match in search(
            block, resemblance.width, resemblance.min_similarity
        ):
            copy_idx = start + copy_idx
            source_idx = start + source_idx
            copy_span = (
                doc_ids[copy_idx],
                text_hashes[copy_idx],
                window_starts[copy_idx] + match.start,
                window_starts[copy_idx] + match.end + overlap,
            )
            source_span = (
                doc_ids[source_idx],
                window_starts[source_idx] + match.source_start,
                window_starts[source_idx] + match.source_end + overlap,
            )
            yield dict(
                zip(
                    _PASSAGES_SCHEMA.names, (*copy_span, *source_span, match.similarity)
                )
            )
