"""Language identification with support for multilingual documents.

Training counts hashed byte n-grams per language over all labelled texts. A document is modelled as a sequence of short
segments, each drawn from one language in the document's mixture. Expectation-maximisation (EM) estimates the
proportions, and languages are added greedily, most likely first, while the likelihood gain exceeds a penalty (based on
Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014).

Training ignores rows with a null text or language and does not deduplicate rows. Texts that are null or contain no
letters are labelled ``und`` with score 0, as is every text if the model is empty. Texts are never truncated, and each
prediction depends only on its own text. Ties are broken by language name. An empty input produces an empty result.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import corpus
from spendlens.llm.batches import apply_text_udf, iter_chunk_slices

UNDETERMINED = "und"

_ORDERS = (2, 3, 4)
_BUCKET_BITS = 18
_SEGMENT_BYTES = 32
_BLOCK_SEGMENTS = 4096
_MAX_BUFFERED_LANGUAGES = 32
# Number of n-grams that contain each byte, used to correct for overlapping n-grams counting the same evidence.
_OVERLAP = sum(_ORDERS)
# Map non-letter ASCII characters to spaces, since they carry no language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_RESULT_SCHEMA = "struct<lang: string, score: double, mixture: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model. ``weights[bucket, language]`` is the log-likelihood ratio against all languages pooled."""

    languages: list[str]
    weights: np.ndarray
    log_priors: np.ndarray


@dataclass(frozen=True)
class InferenceConfig:
    """Settings for fitting language mixtures.

    Each language after the first is penalised by ``penalty`` times the logarithm of the text's length.
    EM runs on each text until no share changes by more than ``tolerance``, with no iteration limit.
    """

    penalty: float = 1.0
    tolerance: float = 1e-4


def train(
    docs: DataFrame, smoothing: float = 0.001, max_languages: int = 512
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of all rows.

    The model takes one megabyte per language regardless of corpus size. It is broadcast to every worker, so more than
    ``max_languages`` distinct labels raise a ``ValueError``.
    """
    labelled = docs.select("lang", "text").dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket long, n long"
    )
    counts = corpus.staged(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row.lang for row in counts.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} distinct values."
        )
    if not languages:
        return LanguageModel([], np.empty((0, 0)), np.empty(0))
    counts_table = counts.toArrow()
    rates = np.zeros((2**_BUCKET_BITS, len(languages)), np.float32)
    lang_indices = pc.index_in(counts_table["lang"], pa.array(languages)).to_numpy()
    rates[counts_table["bucket"].to_numpy(), lang_indices] = counts_table[
        "n"
    ].to_numpy()
    totals = rates.sum(axis=0, dtype=np.float64)
    rates /= totals
    pooled = rates.mean(axis=1, keepdims=True)
    ratios = np.divide(rates, pooled, out=np.ones_like(rates), where=pooled > 0)
    return LanguageModel(
        languages,
        np.log((1 - smoothing) * ratios + smoothing),
        np.log(totals / totals.sum()),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, config: InferenceConfig = InferenceConfig()
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``mixture`` to ``docs``, replacing any existing columns with those names.

    ``mixture`` lists the selected languages by descending share. ``lang_pred`` and ``score`` are its first entry.
    """
    prediction = _language_prediction_column(docs, model, config)
    return docs.withColumns(
        {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "mixture": prediction["mixture"],
        }
    )


def drop_undetermined(
    docs: DataFrame,
    model: LanguageModel,
    min_share: float = 0.5,
    config: InferenceConfig = InferenceConfig(),
) -> DataFrame:
    """Return, unchanged, the rows whose top language reaches ``min_share``. An empty model keeps all rows."""
    if not model.languages:
        return docs
    score = _language_prediction_column(docs, model, config)["score"]
    rejected = (
        docs.filter((score == 0) | (score < min_share))
        .select(*corpus.key_columns())
        .distinct()
    )
    return corpus.join_doc_results(docs, rejected, "left_anti").select("row.*")


def _language_prediction_column(
    docs: DataFrame, model: LanguageModel, config: InferenceConfig
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    return apply_text_udf(
        lambda texts: _predict(texts, LanguageModel(**broadcast_model.value), config),
        "text",
        _RESULT_SCHEMA,
    )


def _normalise_and_pad(text: str) -> bytes:
    """Lower-case the words, delimit them with single spaces, and zero-pad so that no n-gram spans two texts."""
    words = b" ".join(
        [
            b"",
            *text.lower().encode().translate(_LETTERS_ONLY).split(),
            bytes(max(_ORDERS)),
        ]
    )
    return words + bytes(-len(words) % _SEGMENT_BYTES)


def _iter_ngram_buckets(data: bytes) -> Iterator[np.ndarray]:
    """Yield each block's n-gram hash buckets, indexed by ``[order, position]``. Bucket 0 means no n-gram."""
    block_bytes = _BLOCK_SEGMENTS * _SEGMENT_BYTES
    for start in range(0, len(data), block_bytes):
        size = min(block_bytes, len(data) - start)
        block = data[start : start + size + 3].ljust(size + 3, b"\0")
        byte_windows = np.ndarray(size, "<u4", block, strides=1).copy()
        is_content = np.frombuffer(block, np.uint8) != 0
        buckets = np.empty((len(_ORDERS), size), np.intp)
        for row, order in enumerate(_ORDERS):
            hashed = (byte_windows & np.uint32(256**order - 1)) * np.uint32(
                0x9E3779B1
            ) >> np.uint32(32 - _BUCKET_BITS)
            buckets[row] = hashed * (
                is_content[:size] & is_content[order - 1 : order - 1 + size]
            )
        yield buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per language, flushing whenever the buffer reaches its language limit."""
    counts = defaultdict(lambda: np.zeros(2**_BUCKET_BITS, np.int64))

    def flush() -> Iterator[pa.RecordBatch]:
        while counts:
            lang, bucket_counts = counts.popitem()
            seen = np.flatnonzero(bucket_counts[1:]) + 1
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(seen)),
                    "bucket": seen,
                    "n": bucket_counts[seen],
                }
            )

    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunk_slices(texts):
                for buckets in _iter_ngram_buckets(
                    b"".join(map(_normalise_and_pad, texts[chunk].to_pylist()))
                ):
                    np.add.at(counts[lang], buckets.ravel(), 1)
            if len(counts) >= _MAX_BUFFERED_LANGUAGES:
                yield from flush()
    yield from flush()


def _predict(
    texts: list[str], model: LanguageModel, config: InferenceConfig
) -> list[tuple]:
    results = [(UNDETERMINED, 0.0, [])] * len(texts)
    valid_indices = [i for i, text in enumerate(texts) if any(map(str.isalpha, text))]
    if valid_indices and model.languages:
        shares = _fit_mixtures(
            _Segments.of([texts[i] for i in valid_indices], model), config
        )
        for i, row in zip(valid_indices, shares.T):
            ranked = np.argsort(-row, kind="stable")[: np.count_nonzero(row)]
            mixture = [
                (model.languages[lang_idx], float(row[lang_idx])) for lang_idx in ranked
            ]
            results[i] = (*mixture[0], mixture)
    return results


@dataclass(frozen=True)
class _Segments:
    """Segments of a batch of texts: ``likelihoods[language, segment]``, bytes per segment and segments per text."""

    likelihoods: np.ndarray
    sizes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[str], model: LanguageModel) -> "_Segments":
        padded_texts = [_normalise_and_pad(text) for text in texts]
        data = b"".join(padded_texts)
        n_segments = np.array(
            [len(padded) // _SEGMENT_BYTES for padded in padded_texts]
        )
        weight_sums = []
        for buckets in _iter_ngram_buckets(data):
            by_offset = buckets.reshape(len(_ORDERS), -1, _SEGMENT_BYTES).transpose(
                0, 2, 1
            )
            weight_sums.append(
                sum(
                    model.weights.take(bucket_ids, axis=0)
                    for order in by_offset
                    for bucket_ids in order
                )
            )
        log_scores = (
            np.concatenate(weight_sums).T
            + model.log_priors[:, None] / np.repeat(n_segments, n_segments)
        ) / _OVERLAP
        sizes = np.count_nonzero(
            np.frombuffer(data, np.uint8).reshape(-1, _SEGMENT_BYTES), axis=1
        )
        return cls(
            np.ascontiguousarray(np.exp(log_scores - log_scores.max(axis=0))),
            sizes,
            n_segments,
        )

    def only(self, text_mask: np.ndarray) -> "_Segments":
        segment_mask = np.repeat(text_mask, self.per_text)
        return _Segments(
            self.likelihoods.compress(segment_mask, axis=1),
            self.sizes[segment_mask],
            self.per_text[text_mask],
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, np.cumsum(self.per_text) - self.per_text, axis=-1
        )

    def joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(shares, self.per_text, axis=1)


def _maximise_likelihood(
    segments: _Segments, allowed: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the ``allowed`` languages and return ``shares[language, text]`` and each text's log-likelihood."""
    shares = allowed / allowed.sum(axis=0)
    active_indices = np.arange(allowed.shape[1])
    active_segments = segments
    while len(active_indices):
        joint = active_segments.joint(shares[:, active_indices])
        expected_bytes = active_segments.total(
            joint * (active_segments.sizes / joint.sum(axis=0))
        )
        new_shares = expected_bytes / expected_bytes.sum(axis=0)
        unconverged = (
            abs(new_shares - shares[:, active_indices]).max(axis=0) > tolerance
        )
        shares[:, active_indices] = new_shares
        if not unconverged.all():
            active_indices = active_indices[unconverged]
            active_segments = active_segments.only(unconverged)
    return shares, segments.total(np.log(segments.joint(shares).sum(axis=0)))


def _fit_mixtures(segments: _Segments, config: InferenceConfig) -> np.ndarray:
    """Rank languages by their share of the full mixture, then add them while the penalised likelihood improves."""
    all_allowed = np.ones((len(segments.likelihoods), len(segments.per_text)), bool)
    full_shares, _ = _maximise_likelihood(segments, all_allowed, config.tolerance)
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)
    penalties = config.penalty * np.log(segments.total(segments.sizes))
    shares, log_likelihoods = _maximise_likelihood(
        segments, ranks == 0, config.tolerance
    )
    active_indices = np.arange(len(log_likelihoods))
    for n_languages in range(2, len(ranks) + 1):
        new_shares, new_log_likelihoods = _maximise_likelihood(
            segments, ranks[:, active_indices] < n_languages, config.tolerance
        )
        improved = (
            new_log_likelihoods
            > log_likelihoods[active_indices] + penalties[active_indices]
        )
        if not improved.any():
            break
        active_indices = active_indices[improved]
        segments = segments.only(improved)
        shares[:, active_indices], log_likelihoods[active_indices] = (
            new_shares[:, improved],
            new_log_likelihoods[improved],
        )
    return shares
