"""Find candidate documents that may contain a duplicate passage or its source, as word hashes and compact windows.

Only this module and the recurring-token filter read the raw text. Later stages slice these word hashes instead.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.llm import corpus
from spendlens.llm.batches import iter_chunk_slices
from spendlens.llm.compact_windows import (
    find_compact_windows,
    permute_hashes,
    hash_shingles,
    shingle_hashes,
    hash_words,
)
from spendlens.llm.corpus import DOC_KEY
from spendlens.llm.recurrence import decode_token_flags, find_recurring_tokens
from spendlens.llm.window_joins import WINDOW
from spendlens.operators.skew import broadcast_if_small

WORD_DTYPE = np.dtype(np.uint32)
SPAN_KEY = ["doc_id", "start", "end"]

_CANDIDATES_SCHEMA = pa.schema(
    dict.fromkeys(DOC_KEY, pa.int64())
    | dict.fromkeys(("words", "marks", "windows"), pa.binary())
)
_EXCERPTS_SCHEMA = pa.schema(
    dict.fromkeys(DOC_KEY, pa.int64())
    | {"start": pa.int32(), "end": pa.int32(), "words": pa.binary()}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Match thresholds: passages need ``min_words`` words and a shingle Jaccard similarity of ``min_similarity``.

    A source that collides on ``min_collisions`` of the ``hashes`` MinHash functions is tried first, falling back to
    every source with at least one collision. Exact duplicates collide on all of them. With the defaults, the shortest
    and least similar passages collide at least once with probability 0.9997.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 5
    min_collisions: int = 2

    @property
    def width(self) -> int:
        """The number of shingles in the shortest passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def min_shared(self) -> int:
        """The minimum number of recurring shingles in any duplicate passage or its source."""
        return max(1, math.floor(self.min_similarity * self.width))

    def tokens(self, word_hashes: bytes) -> np.ndarray:
        return hash_shingles(
            np.frombuffer(word_hashes, WORD_DTYPE).astype(np.uint64), self.shingle_words
        )


def find_candidate_docs(
    texts_df: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Return a staged table with one row per candidate ``doc_id``.

    Each row has ``text_hash``, ``words`` (word hashes), ``marks`` (recurring-token flags) and compact ``windows``.
    """
    tokenize = partial(shingle_hashes, shingle_words=resemblance.shingle_words)
    flags_df = find_recurring_tokens(
        texts_df, tokenize, resemblance.min_shared, within=2 * resemblance.width - 1
    )
    with corpus.StagingTables() as staging:
        return corpus.staged(
            texts_df.join(broadcast_if_small(staging.stage(flags_df)), "doc_id")
            .select(*corpus.key_columns(), "text", "marks")
            .mapInArrow(
                partial(_with_windows, resemblance=resemblance),
                from_arrow_schema(_CANDIDATES_SCHEMA),
            )
            .groupBy("doc_id")
            .agg(F.max(F.struct(*_CANDIDATES_SCHEMA.names[1:])).alias("one"))
            .select("doc_id", "one.*")
        )


def windows_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    yield np.frombuffer(b"".join(batch["windows"].to_pylist()), WINDOW)


def extract_excerpts(
    candidates_df: DataFrame, spans_df: DataFrame, staging: corpus.StagingTables
) -> DataFrame:
    """Return ``words`` and ``text_hash`` for each distinct ``SPAN_KEY``, reading each document only once."""

    def slice_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk].to_pylist()
            for batch in batches
            for chunk in iter_chunk_slices(batch["words"])
        ):
            excerpts = [
                (
                    row["doc_id"],
                    row["text_hash"],
                    start,
                    end,
                    row["words"][
                        start * WORD_DTYPE.itemsize : end * WORD_DTYPE.itemsize
                    ],
                )
                for row in rows
                for start, end in row["spans"]
            ]
            yield pa.record_batch(list(zip(*excerpts)), _EXCERPTS_SCHEMA)

    joined_df = candidates_df.select(*DOC_KEY, "words").join(
        group_spans_by_document(spans_df, staging), "doc_id"
    )
    return joined_df.mapInArrow(slice_spans, from_arrow_schema(_EXCERPTS_SCHEMA))


def group_spans_by_document(
    spans_df: DataFrame, staging: corpus.StagingTables
) -> DataFrame:
    """Collect the distinct ``spans`` per ``doc_id``. A small result is broadcast to avoid shuffling the documents."""
    spans = F.collect_set(F.array("start", "end")).alias("spans")
    return broadcast_if_small(staging.stage(spans_df.groupBy("doc_id").agg(spans)))


def _with_windows(
    batches: Iterator[pa.RecordBatch], resemblance: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"])
    ):
        word_hashes = [hash_words(row["text"]) for row in rows]
        tokens = [
            hash_shingles(doc_words, resemblance.shingle_words)
            for doc_words in word_hashes
        ]
        recurring_masks = [
            decode_token_flags(row["marks"], len(doc_tokens))[0]
            for row, doc_tokens in zip(rows, tokens)
        ]
        for row, doc_words, windows in zip(
            rows,
            word_hashes,
            _compute_minhash_windows(tokens, recurring_masks, resemblance),
        ):
            windows["doc_id"] = row["doc_id"]
            row.update(
                words=doc_words.astype(WORD_DTYPE).tobytes(), windows=windows.tobytes()
            )
        yield pa.RecordBatch.from_pylist(
            [row for row in rows if row["windows"]], _CANDIDATES_SCHEMA
        )


def _compute_minhash_windows(
    tokens_by_doc: list[np.ndarray],
    recurring_masks: list[np.ndarray],
    resemblance: SimilarityConfig,
) -> list[np.ndarray]:
    """Return each document's compact windows, each as its MinHash and the start range of its shortest subsequences.

    Longer passages are chains of these subsequences. A window is dropped unless its recurring tokens, including those
    in the verification margin, could form a passage. Within a run of one repeated token, every start position yields
    the same window as the previous one, so only enough to cover the run are kept.
    """
    width = resemblance.width
    margin = resemblance.shingle_words
    doc_offsets = np.cumsum([0, *map(len, tokens_by_doc)])
    tokens = np.insert(np.concatenate(tokens_by_doc), doc_offsets, 0)
    boundaries = doc_offsets + np.arange(len(doc_offsets))
    recurring_idx = np.append(
        np.flatnonzero(np.insert(np.concatenate(recurring_masks), doc_offsets, False)),
        len(tokens),
    )
    run_ids = np.cumsum(np.diff(tokens, prepend=tokens[:1]) != 0)
    windows_by_hash = []
    for hash_idx in range(resemblance.hashes):
        hashes = permute_hashes(tokens, hash_idx)
        left, centre, right = find_compact_windows(hashes, boundaries, width)
        doc_idx = np.searchsorted(boundaries, centre) - 1
        starts = np.array(
            [
                np.maximum(left, centre - width + 1),
                np.minimum(centre, right - width + 1),
            ]
        )
        low, high = np.searchsorted(
            recurring_idx, starts + [[-margin], [width + margin]]
        )
        is_candidate = (high - low >= resemblance.min_shared) & (
            recurring_idx[high - 1] - recurring_idx[low] >= width - 1
        )
        fields = [
            hashes[centre].view(np.int64),
            doc_idx,
            *(starts - boundaries[doc_idx] - 1),
        ]
        is_redundant = (run_ids[starts[0] - 1] == run_ids[starts[1] + width]) & (
            fields[2] % width > 0
        )
        windows_by_hash.append(
            np.rec.fromarrays(fields, WINDOW)[is_candidate & ~is_redundant]
        )
    windows = np.concatenate(windows_by_hash)
    windows = windows.take(np.argsort(windows["doc_id"], kind="stable"))
    return np.split(
        windows, np.searchsorted(windows["doc_id"], range(1, len(tokens_by_doc)))
    )
