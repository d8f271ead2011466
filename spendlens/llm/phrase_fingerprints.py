"""Lempel-Ziv phrase fingerprints: texts that would compress well together get similar signatures.

A text is parsed into its LZ78 dictionary, the phrases are hashed, and the smallest hashes form its signature (a
bottom-k sketch). Two signatures estimate the Jaccard similarity of the dictionaries (Raff and Nicholas, "An Alternative
to NCD for Large Sequences, Lempel-Ziv Jaccard Distance", 2017).

A null or empty text has an empty signature. A signature depends only on the full text, so duplicate rows get identical
signatures. An empty input yields an empty result.
"""

from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.batches import iter_chunk_slices

SIGNATURE_SIZE = 128


def compute_fingerprints(
    df: DataFrame, text_columns: Sequence[str] = ("text",), size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Replace each text column with its signature, an ascending array of up to ``size`` hashes.

    Other columns pass through. Does not shuffle, and duplicate texts within a chunk are parsed only once.
    """
    text_indices = [df.columns.index(name) for name in text_columns]

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch[text_indices[0]])
        ):
            columns, get_signature = rows.columns, cache(
                partial(_compute_signature, size=size)
            )
            for idx in text_indices:
                signatures = [
                    get_signature(text or "") for text in rows[idx].to_pylist()
                ]
                columns[idx] = pa.array(signatures, pa.list_(pa.int32()))
            yield pa.record_batch(columns, rows.schema.names)

    # Use positional column names, since not every name can be passed to the Python worker intact.
    renamed_df = df.toDF(*[f"column_{idx}" for idx in range(len(df.columns))])
    signature_columns = {
        renamed_df.columns[idx]: F.lit(None).cast("array<int>") for idx in text_indices
    }
    return renamed_df.mapInArrow(
        fingerprint_batches, renamed_df.withColumns(signature_columns).schema
    ).toDF(*df.columns)


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate Jaccard similarity as the fraction of the union's ``size`` smallest hashes found in both signatures.

    The result ranges from 0 to 1. Two empty texts have similarity 1.
    """
    bottom_k = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    intersection = F.array_intersect(bottom_k, F.array_intersect(left, right))
    return F.coalesce(F.try_divide(F.size(intersection), F.size(bottom_k)), F.lit(1.0))


def to_hex(signature: Column | str) -> Column:
    """Encode a signature as a string with eight hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0")), ""
        )
    )


def phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary by repeatedly taking the shortest unseen prefix of the remaining text."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _compute_signature(text: str, size: int) -> np.ndarray:
    """Return the ``size`` smallest distinct phrase hashes. Hashes use 31 bits so signed and unsigned order match."""
    dictionary = phrases(text)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, dictionary)),
        np.uint32,
        len(dictionary),
    )
    sorted_hashes = np.sort(hashes >> 1).astype(np.int32)
    return sorted_hashes[np.diff(sorted_hashes, prepend=-1) != 0][:size]
