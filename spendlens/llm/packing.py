"""Pack tokenised documents into training sequences with online best-fit bin packing in bounded memory.

Each partition streams through its documents with a fixed number of open windows (bins). A piece goes into the window
that it fits best; when it fits none, the fullest window is emitted to make room. Only the windows still open at the end
of each partition are shuffled: they are merged into full sequences.

Rows are not deduplicated, and a null doc_id is passed through. A null or empty text yields only the end token. Long
texts are split into as many pieces as needed. Ties between windows go to the oldest. Columns other than ``doc_id`` and
``text`` are ignored, and an empty input yields no pieces.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.llm import corpus, tokenizer

_ID_BYTES = 4
_WINDOWS_PER_BATCH = 1024
_WINDOWS_PER_MERGE = 16_384
_PLACEMENT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "doc_tokens", "start")]
    + [("ids", pa.binary())]
    + [(name, pa.int64()) for name in ("length", "sequence_id", "offset")]
    + [("left_open", pa.bool_())]
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold up to ``capacity`` tokens, and each document ends with ``end_id``.

    A window that would be emitted with more than ``max_padding`` padding tokens is first filled with the start of the
    piece that did not fit. Set ``max_padding`` to ``capacity`` to split only documents longer than a sequence.
    """

    capacity: int = 1024
    end_id: int = 0
    open_windows: int = 64
    max_padding: int = 8


class Piece(NamedTuple):
    """Consecutive token ids of one document from token offset ``start``, encoded as little-endian uint32."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        return self._replace(
            start=self.start + start, ids=self.ids[start * _ID_BYTES : end * _ID_BYTES]
        )


@dataclass(eq=False)
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    left_open: bool = False

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


def pack(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise documents and assign their pieces to sequences.

    Returns one row per piece: ``doc_id``, ``doc_tokens``, ``start``, ``ids``, ``length``, ``sequence_id`` and
    ``offset``. Placement depends on row order, so it is materialised before use: a retried task replaces all of its
    sequences at once. Sequence ids are unique but not consecutive.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        tokenizer.read_tokenizer_definition(spark, tokenizer_path)
    )

    def pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _tokenise_into_pieces(
            batches, tokenizer.build_encoder(tokenizer_broadcast.value), config
        )
        return _to_placement_batches(pack_best_fit(pieces, config), phase=0)

    def merge_open_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pieces = (Piece(**row) for batch in batches for row in batch.to_pylist())
        return _to_placement_batches(
            pack_best_fit(pieces, replace(config, open_windows=1)), phase=1
        )

    schema = from_arrow_schema(_PLACEMENT_SCHEMA)
    packed_df = corpus.staged(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            pack_documents, schema
        )
    )
    open_pieces_df = packed_df.where("left_open")
    num_partitions = max(
        1, math.ceil(open_pieces_df.where("offset = 0").count() / _WINDOWS_PER_MERGE)
    )
    sorted_df = open_pieces_df.repartition(num_partitions).sortWithinPartitions(
        F.desc("length"), "doc_id", "start"
    )
    merged_df = corpus.staged(
        sorted_df.select(*Piece._fields).mapInArrow(merge_open_windows, schema)
    )
    return packed_df.where("NOT left_open").unionByName(merged_df).drop("left_open")


def assemble_sequences(
    pieces_df: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the start ``offsets`` of the pieces, and the padded ``ids``. A sequence is
    padded to the capacity unless its length is a power of two.
    """
    n_tokens = F.col("n_tokens")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(
        config.capacity
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(
        ids,
        (padded_length * _ID_BYTES).cast("int"),
        F.lit(pad_id.to_bytes(_ID_BYTES, "little")),
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            n_tokens,
            F.col("pieces.offset").alias("offsets"),
            padded_ids.alias("ids"),
        )
    )


def pack_best_fit(pieces: Iterable[Piece], config: PackingConfig) -> Iterator[Window]:
    """Pack pieces of at most ``capacity`` tokens. Yield windows as they close, followed by those still open."""
    windows: list[Window] = []
    free_space = attrgetter("room")
    for piece in pieces:
        if piece.length == config.capacity:
            yield Window(0, [piece])
            continue
        if (
            len(windows) == config.open_windows
            and max(map(free_space, windows)) < piece.length
        ):
            fullest = min(windows, key=free_space)
            if (remaining := fullest.room) > config.max_padding:
                fullest.add(piece.part(0, remaining))
                piece = piece.part(remaining, piece.length)
            windows.remove(fullest)
            yield fullest
        length = piece.length
        best_fit = min(
            (window for window in windows if window.room >= length),
            key=free_space,
            default=None,
        )
        if best_fit is None:
            windows.append(best_fit := Window(config.capacity))
        best_fit.add(piece)
        if not best_fit.room:
            windows.remove(best_fit)
            yield best_fit
    for window in windows:
        yield replace(window, left_open=True)


def _tokenise_into_pieces(
    batches: Iterator[pa.RecordBatch], encode: tokenizer.Encoder, config: PackingConfig
) -> Iterator[Piece]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = np.array([*encode(text.as_py() or ""), config.end_id], "<u4")
            full_doc = Piece(doc_id, len(ids), 0, ids.tobytes())
            for start in range(0, len(ids), config.capacity):
                yield full_doc.part(start, start + config.capacity)


def _to_placement_batches(
    windows: Iterator[Window], phase: int
) -> Iterator[pa.RecordBatch]:
    first_id = (2 * TaskContext.get().partitionId() + phase) << 32
    for window_batch in batched(enumerate(windows, first_id), _WINDOWS_PER_BATCH):
        rows = []
        for sequence_id, window in window_batch:
            offset = 0
            for piece in window.pieces:
                rows.append(
                    (*piece, piece.length, sequence_id, offset, window.left_open)
                )
                offset += piece.length
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_PLACEMENT_SCHEMA
        )
