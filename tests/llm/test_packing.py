"""Tests for sequence packing, checking that the tokenizer's token IDs round-trip exactly."""

import os
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlens.llm.packing import (
    PackingConfig,
    Piece,
    pack_best_fit,
    pack,
    assemble_sequences,
)
from spendlens.llm.queries import default_tokenizer_path
from spendlens.llm.tokenizer import build_encoder, read_tokenizer_definition
from tests.factories import records, values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, generate_text


def ids_of(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def pack_lengths(lengths, **config_kwargs):
    pieces = [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]
    windows = pack_best_fit(pieces, PackingConfig(**config_kwargs))
    return [
        ([piece.length for piece in window.pieces], window.left_open)
        for window in windows
    ]


def test_selects_best_fit_window_and_evicts_fullest():
    assert pack_lengths(
        [5, 7, 2, 10, 6, 4], capacity=10, open_windows=2, max_padding=10
    ) == [
        ([10], False),
        ([7, 2], False),
        ([6, 4], False),
        ([5], True),
    ]


def test_fills_window_exceeding_max_padding_before_eviction_and_evicts_oldest_on_ties():
    assert pack_lengths([6, 6, 7], capacity=10, open_windows=2, max_padding=3) == [
        ([6, 4], False),
        ([6, 3], True),
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, file):
    path = Path(os.environ["TOKENIZER_DIR"], file)
    rng = Random(0)
    encode = build_encoder(read_tokenizer_definition(spark, path.as_uri()))
    tokenizer = Tokenizer.from_file(str(path))
    fragments = [*"  \n\n\t\r\x0b\x1c\x00\x85\xa0 '!é字\U0001f600́\U00016d43"]
    fragments += ["'s", "'LL", "the", "aaaa", "1234", "<|endoftext|>"]
    for _ in range(2000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_packs_each_token_exactly_once_into_contiguous_nearly_full_sequences():
    rng = Random(0)
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    rows = [
        *(
            (doc_id, generate_text(int(rng.expovariate(1 / 120)), doc_id))
            for doc_id in range(600)
        ),
        *EDGE_CASE_ROWS,
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        ]
    actual, sequence_lengths = [], defaultdict(int)
    for piece in records(
        pack(
            documents(rows), default_tokenizer_path(), PackingConfig(open_windows=8)
        ).orderBy("offset")
    ):
        ids = ids_of(piece["ids"])
        actual += [
            (piece["doc_id"], piece["doc_tokens"], position, token)
            for position, token in enumerate(ids, piece["start"])
        ]
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] == len(ids) > 0
        )
        sequence_lengths[piece["sequence_id"]] += len(ids)
    assert sort_rows(actual) == sort_rows(expected)
    assert (
        max(sequence_lengths.values()) == 1024
        and sorted(sequence_lengths.values())[1] >= 1024 - PackingConfig.max_padding
    )


@pytest.mark.parametrize(
    ("text", "padded"),
    [("a b", [64, 275, 0, 0]), ("a b c", [64, 275, 269, 0, 0, 9, 9, 9])],
)
def test_pads_sequence_unless_length_is_power_of_two(text, padded):
    config = PackingConfig(capacity=8)
    pieces_df = pack(
        documents([(1, text), (2, None)]), default_tokenizer_path(), config
    )
    assert list(
        map(ids_of, values(assemble_sequences(pieces_df, config, pad_id=9), "ids"))
    ) == [padded]


@pytest.mark.parametrize("open_windows", [1, 3, 8])
def test_best_fit_packing_matches_reference(open_windows):
    lengths = Random(open_windows).choices(range(1, 20), k=500)
    closed_windows = []
    active_windows = []
    for length in lengths:
        if len(active_windows) == open_windows and all(
            sum(window) + length > 20 for window in active_windows
        ):
            evicted_window = active_windows.pop(
                np.argmax([sum(window) for window in active_windows])
            )
            head_length = 20 - sum(evicted_window) if sum(evicted_window) < 18 else 0
            closed_windows.append(evicted_window + [head_length] * bool(head_length))
            length -= head_length
        fill_levels = [
            sum(window) if sum(window) + length <= 20 else -1
            for window in active_windows
        ]
        best_index = np.argmax([*fill_levels, 0])
        active_windows[best_index : best_index + 1] = [
            [*[*active_windows, []][best_index], length]
        ]
        if sum(active_windows[best_index]) == 20:
            closed_windows.append(active_windows.pop(best_index))
    expected = [(window, False) for window in closed_windows] + [
        (window, True) for window in active_windows
    ]
    assert (
        pack_lengths(lengths, capacity=20, open_windows=open_windows, max_padding=2)
        == expected
    )


def test_long_whitespace_runs_match_reference_tokenizer():
    texts = [f"a{whitespace * 1_100_000}b" for whitespace in " \t\n"]
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    actual = [[] for _ in texts]
    for doc_id, _, ids in values(
        pack(documents(enumerate(texts)), default_tokenizer_path()),
        "doc_id",
        "start",
        "ids",
    ):
        actual[doc_id] += ids_of(ids)
    assert actual == [
        [*encoded.ids, 0]
        for encoded in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
