"""Compute exact counts of all frequent phrases (n-grams) in a corpus, per language, in one shuffle.

1. Each task counts, in a HAT-trie, the longest phrase that starts at each word. A shorter phrase's count is the sum of
   its subtree, so every word is inserted once (Berberich and Bedathur, "Computing n-Gram Statistics in MapReduce",
   2013).
2. A full trie is spilled: whole subtrees are partitioned by prefix, with one sorted run per partition.
3. Each partition merges its runs and emits only the phrases that meet the minimum count.

A skewed subtree that is too large for one partition, such as that of a language or of "of the", is partitioned by its
next word, and Spark sums its partial counts. These subtrees are detected by sampling, which only balances the load and
does not affect the counts. The sample is drawn from short chunks of text, so it works as well for a few very large
documents as for many small ones.

ASCII letters are lower-cased. Phrases never cross ``.,;:!?`` or a line break, and words are split on spaces and tabs.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm import corpus, phrase_runs
from spendlens.llm.batches import iter_chunk_slices
from spendlens.llm.hat_trie import ID_DTYPE, HatTrie
from spendlens.llm.phrase_runs import PhraseCounts

UNKNOWN_LANGUAGE = "und"

_STOP = b"."
_TO_STOPS_AND_SPACES = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", _STOP * 9 + b" ")
_RUNS_SCHEMA = (
    "partition long, split_words int, words binary, shapes binary, counts binary"
)
_TOTALS_SCHEMA = "words array<binary>, count long"
_RUN_BYTES_PER_WORD = 16
_MAX_SPLIT_SUBTREES = 1_000_000
_CHUNK_BYTES = 2048


@dataclass(frozen=True)
class MemoryLimits:
    """Per-task memory limits. These do not affect the counts.

    A HAT-trie container bursts above ``container_keys`` phrases, and a trie spills at ``trie_keys``. Each prefix
    partition receives the phrases from about ``partition_words`` start positions, estimated from a ``sample_share``
    fraction of the text.
    """

    container_keys: int = 16_384
    trie_keys: int = 600_000
    partition_words: int = 400_000
    sample_share: float = 1 / 128


def count_frequent_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``lang``, ``words`` and ``count``. Overlapping occurrences are counted. The empty phrase holds the total
    word count of its language.
    """
    # Prefix every key with a language tag. Hex encoding avoids whitespace, and no real word contains "!".
    lang_tag = F.concat(
        F.lit("!"),
        F.hex(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))),
    )
    texts_df = docs.select(
        lang_tag.cast("binary").alias("mark"), F.col("text").cast("binary")
    ).dropna()

    def merge_runs(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _aggregate_runs(
            runs, min_count, 4 * limits.partition_words * _RUN_BYTES_PER_WORD
        )

    totals_df = (
        spill_sorted_runs(texts_df, max_words, limits)
        .groupBy("partition", "split_words")
        .applyInArrow(merge_runs, _TOTALS_SCHEMA)
    )
    return (
        totals_df.groupBy(F.col("words").cast("array<string>").alias("key"))
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
        .selectExpr(
            "string(unhex(substr(key[0], 2))) AS lang",
            f"slice(key, 2, {max_words}) AS words",
            "count",
        )
    )


def spill_sorted_runs(
    texts_df: DataFrame, max_words: int, limits: MemoryLimits
) -> DataFrame:
    """Build sorted runs from the binary ``mark`` (language tag) and ``text`` columns, shuffled by ``partition``."""
    skewed_prefixes, n_words = _find_skewed_prefixes(texts_df, max_words, limits)
    skew_broadcast = texts_df.sparkSession.sparkContext.broadcast(skewed_prefixes)

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrase_counts in _iter_trie_spills(batches, max_words, limits):
            partitions, split_words = _assign_partitions(
                phrase_counts, skew_broadcast.value
            )
            partition_ids, first_indices, run_indices = np.unique(
                partitions, return_index=True, return_inverse=True
            )
            partition_columns = {
                "partition": partition_ids,
                "split_words": split_words[first_indices],
            }
            yield pa.record_batch(
                partition_columns | phrase_runs.pack(phrase_counts, run_indices)
            )

    return corpus.partitioned(
        texts_df.mapInArrow(spill, _RUNS_SCHEMA),
        n_words * _RUN_BYTES_PER_WORD,
        "partition",
    )


def _find_skewed_prefixes(
    texts_df: DataFrame, max_words: int, limits: MemoryLimits
) -> tuple[pa.Table, int]:
    """Return the hash and ``fan_out`` of each ``prefix`` needing multiple partitions, and their estimated word total."""
    sampled_partition_words = limits.partition_words * limits.sample_share

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrase_counts in _iter_trie_spills(
            batches, max_words - 1, replace(limits, trie_keys=MemoryLimits.trie_keys)
        ):
            for depth, prefixes in enumerate(_hash_prefixes(phrase_counts)):
                unique_prefixes, prefix_indices = np.unique(
                    prefixes, return_inverse=True
                )
                weights = np.bincount(
                    prefix_indices,
                    phrase_counts.counts * (phrase_counts.keys[:, depth] > 0),
                )
                columns = {
                    "prefix": unique_prefixes,
                    "depth": np.full(len(unique_prefixes), depth),
                    "weight": weights,
                }
                yield pa.record_batch(columns).filter(weights > 1)

    chunks_expr = f"transform(sequence(0, length(text), {_CHUNK_BYTES}), at -> substr(text, at + 1, {_CHUNK_BYTES}))"
    skewed_prefixes = (
        texts_df.selectExpr("mark", f"explode({chunks_expr}) AS text")
        .sample(limits.sample_share, seed=0)
        .mapInArrow(count_prefixes, "prefix long, depth long, weight double")
        .groupBy("prefix", "depth")
        .agg(F.ceil(F.sum("weight") / sampled_partition_words).alias("fan_out"))
        .filter("fan_out > 1")
        .orderBy(F.desc("fan_out"), "depth", "prefix")
        .limit(_MAX_SPLIT_SUBTREES)
        .toArrow()
    )
    lang_prefixes = skewed_prefixes.filter(pc.equal(skewed_prefixes["depth"], 0))
    return (
        skewed_prefixes,
        sum(lang_prefixes["fan_out"].to_pylist()) * limits.partition_words,
    )


def _iter_trie_spills(
    batches: Iterator[pa.RecordBatch], max_words: int, limits: MemoryLimits
) -> Iterator[PhraseCounts]:
    """Yield the phrase counts in a task's trie whenever it fills up, and at the end of the input."""
    counter = _PhraseCounter(max_words, limits)
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        lang_tags, words = _tokenise_with_language(rows, max_words)
        # Process very long texts in slices that overlap, so that phrases at the end of a slice are complete.
        for start in range(0, len(lang_tags), limits.trie_keys):
            counter.add(
                lang_tags.slice(start, limits.trie_keys),
                words.slice(start, limits.trie_keys + max_words),
            )
            if len(counter.trie) >= limits.trie_keys:
                yield counter.drained()
                # Reuse the drained trie's structure to avoid bursting it again, until the vocabulary grows too large.
                if counter.n_words() >= limits.trie_keys // 2:
                    counter = _PhraseCounter(max_words, limits)
    if len(counter.trie):
        yield counter.drained()


def _tokenise_with_language(
    rows: pa.RecordBatch, padding: int
) -> tuple[pa.Array, pa.Array]:
    """Return each token's language tag, and the tokens (words and delimiters) with ``padding`` trailing delimiters."""
    texts = [
        text.lower().translate(_TO_STOPS_AND_SPACES) + _STOP
        for text in rows["text"].to_pylist()
    ]
    token_lists = pc.split_pattern(
        pa.array([text.replace(_STOP, b" . ") for text in texts], pa.binary()), " "
    )
    is_word = pc.not_equal(token_lists.flatten(), b"")
    words = pa.concat_arrays(
        [token_lists.flatten().filter(is_word), pa.repeat(_STOP, padding)]
    )
    return (
        rows["mark"]
        .dictionary_encode()
        .take(token_lists.value_parent_indices().filter(is_word)),
        words,
    )


class _PhraseCounter:
    """A trie and its word-to-id vocabulary. The phrase delimiter has id 0, which also pads the keys."""

    def __init__(self, max_words: int, limits: MemoryLimits):
        self.trie = HatTrie(1 + max_words, limits.container_keys)
        self._ids: dict[bytes, int] = defaultdict(count(1).__next__, {_STOP: 0})

    def add(self, lang_tags: pa.DictionaryArray, words: pa.Array) -> None:
        ids = self._numbered(words.dictionary_encode())
        starts = np.flatnonzero(ids[: len(lang_tags)])
        keys = np.column_stack(
            [
                self._numbered(lang_tags)[starts],
                sliding_window_view(ids, self.trie.width - 1)[starts],
            ]
        )
        for column in range(2, self.trie.width):
            keys[:, column] *= keys[:, column - 1] > 0
        self.trie.add(keys)

    def drained(self) -> PhraseCounts:
        keys, counts = map(np.concatenate, zip(*self.trie.drain()))
        is_used = np.zeros(len(self._ids), bool)
        is_used[0] = is_used[keys] = True
        used_words = pa.array([b"", *islice(self._ids, 1, None)], pa.binary()).filter(
            is_used
        )
        words, positions = phrase_runs.sort_vocabulary(used_words)
        return PhraseCounts(words, positions[np.cumsum(is_used) - 1][keys], counts)

    def n_words(self) -> int:
        return len(self._ids)

    def _numbered(self, words: pa.DictionaryArray) -> np.ndarray:
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(self._ids.__getitem__, unique_words), ID_DTYPE, len(unique_words)
        )[words.indices.to_numpy()]


def _hash_prefixes(phrase_counts: PhraseCounts) -> Iterator[np.ndarray]:
    """Yield the hash of every key's prefix for each prefix length. Hashes are consistent across tasks."""
    words = phrase_counts.words.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)
    prefixes = np.zeros(len(phrase_counts.keys), np.int64)
    for column in phrase_counts.keys.T:
        prefixes = prefixes * 0x2545F4914F6CDD1D + word_hashes[column]
        yield prefixes


def _assign_partitions(
    phrase_counts: PhraseCounts, skewed_prefixes: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's partition and the length of its longest prefix that is split across partitions."""
    hashes = _hash_prefixes(phrase_counts)
    fan_outs = skewed_prefixes["fan_out"].to_numpy()
    prefixes = next(hashes)
    rows = np.arange(len(phrase_counts.keys))
    partitions = prefixes.copy()
    split_words = np.zeros(len(rows), np.int32)
    for next_prefixes in hashes:
        skew_idx = (
            pc.index_in(pa.array(prefixes[rows]), skewed_prefixes["prefix"])
            .fill_null(-1)
            .to_numpy()
        )
        rows = rows[skew_idx >= 0]
        skew_idx = skew_idx[skew_idx >= 0]
        partitions[rows] = (
            prefixes[rows] + (next_prefixes[rows] >> 16) % fan_outs[skew_idx]
        )
        split_words[rows] += 1
        prefixes = next_prefixes
    return partitions, split_words


def _aggregate_runs(
    runs: Iterator[pa.RecordBatch], min_count: int, max_buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's frequent phrases and its partial counts for prefixes that are split across partitions.

    Buffered runs are compacted into one when they exceed ``max_buffer_bytes``, so a phrase emitted by every task takes
    no extra memory.
    """
    buffer, pending_bytes = [], 0
    for batch in runs:
        split_words = batch["split_words"][0].as_py()
        buffer.append(batch.drop_columns(["partition", "split_words"]))
        if (pending_bytes := pending_bytes + batch.nbytes) > max(
            max_buffer_bytes, buffer[0].nbytes
        ):
            merged = phrase_runs.merge(pa.Table.from_batches(buffer))
            compacted_run = phrase_runs.pack(
                merged, np.zeros(len(merged.keys), np.int64)
            )
            buffer = [pa.record_batch(compacted_run, buffer[0].schema)]
            pending_bytes = 0
    merged = phrase_runs.merge(pa.Table.from_batches(buffer))
    for length, rows, totals in phrase_runs.iter_prefix_totals(merged):
        should_emit = totals >= (min_count if length > split_words else 0)
        words = merged.words.take(merged.keys[rows[should_emit], :length].ravel())
        phrases = pa.ListArray.from_arrays(np.arange(0, len(words) + 1, length), words)
        yield pa.record_batch({"words": phrases, "count": totals[should_emit]})
