"""Encode text as token ids using a ``tokenizers`` definition file.

Plain byte-level BPE vocabularies use ``tiktoken``, which produces the same ids in a tenth of the time. Encoding falls
back to ``tokenizers`` for other tokenizer types, for text that the two libraries might split differently, and for text
with a character run that is too long for ``tiktoken``.
"""

import json
import re
import unicodedata
from collections.abc import Callable

import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Byte-level BPE pre-tokenization regex. The outer group lets the part without lookahead run as a finite automaton.
_PRETOKENIZE_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Very long whitespace runs overflow the stack in tiktoken's pre-tokenizer, and very long words stall its BPE merges.
_MAX_RUN_LENGTH = 100_000
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\s)\s{{{_MAX_RUN_LENGTH}}}|(?<!\S)\S{{{_MAX_RUN_LENGTH}}}"
)

Encoder = Callable[[str], list[int]]


def read_tokenizer_definition(spark: SparkSession, path: str) -> str:
    """Read a tokenizer file, using Spark for a URI and the local filesystem for a plain path."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def build_encoder(definition: str) -> Encoder:
    """Build a function that encodes text as token ids without adding special tokens, truncating or padding."""
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if not _is_plain_byte_level_bpe(config):
        return encode
    added_tokens = [token["content"] for token in config["added_tokens"]]
    fast_encoding = tiktoken.Encoding(
        "bpe",
        pat_str=_PRETOKENIZE_PATTERN,
        mergeable_ranks=_build_merge_ranks(config, added_tokens),
        special_tokens={},
    )

    def encode_with_fallback(text: str) -> list[int]:
        may_split_differently = any(
            token in text for token in added_tokens
        ) or _has_unknown_characters(text)
        has_long_run = len(text) >= _MAX_RUN_LENGTH and _LONG_RUN_PATTERN.search(text)
        return (
            encode(text)
            if may_split_differently or has_long_run
            else fast_encoding.encode_ordinary(text)
        )

    return encode_with_fallback


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check whether the tokenizer is plain byte-level BPE with ids that increase in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or any(model.get(name) for name in unsupported_options)
    ):
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _build_merge_ranks(config: dict, added_tokens: list[str]) -> dict[bytes, int]:
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    code_point_to_byte = {
        0x100 + offset: byte for offset, byte in enumerate(non_printable_bytes)
    }
    vocabulary = config["model"]["vocab"]
    base_tokens = vocabulary.keys() - set(added_tokens)
    return {
        token.translate(code_point_to_byte).encode("latin-1"): vocabulary[token]
        for token in base_tokens
    }


def _has_unknown_characters(text: str) -> bool:
    """Check for characters that are unassigned in Python's Unicode tables.

    One library may treat these newer characters as letters while the other treats them as symbols.
    """
    return not text.isascii() and "Cn" in map(unicodedata.category, set(text))
