"""Near-duplicate document detection with SimHash.

Text is split on ASCII whitespace, with A to Z lower-cased. Each shingle of consecutive words is hashed with XXH64, and
a fingerprint bit is set if more than half of the hashes have it set. Fingerprints within a small Hamming distance are
linked, and groups are the connected components. Only distinct fingerprints are searched, so exact duplicates add no
search cost.

A text shorter than the shingle size is a single shingle. Null, empty and blank texts have fingerprint 0 and are linked
like any other. Texts are never truncated. Duplicate rows get the same result. Documents with a null id can join and
connect groups but cannot supply the component id, so it is null for a group with only null ids. An empty table gives
an empty result. Extra columns never cause name collisions.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import corpus
from spendlens.llm.batches import apply_text_udf
from spendlens.llm.components import connected_components
from spendlens.llm.corpus import DOC_KEY
from spendlens.llm.pigeonhole import find_near_pairs
from spendlens.operators.skew import join_summary


@dataclass(frozen=True)
class SimHashConfig:
    shingle_words: int = 3
    max_bits: int = 2
    seed: int = 42


def fingerprint(text: Column | str, config: SimHashConfig = SimHashConfig()) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text`` as a long."""
    return apply_text_udf(
        lambda texts: [_compute_fingerprint(value, config) for value in texts],
        text,
        "long",
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` for each row.

    ``component_id`` is the minimum id in the group. ``is_first`` marks the group's canonical document: the one with
    the minimum id, with ties broken by the smallest text hash.
    """
    hashed = corpus.staged(
        docs.select(
            *corpus.key_columns(), fingerprint("text", config).alias("fingerprint")
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *DOC_KEY)
    fingerprints = corpus.staged(
        hashed.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        find_near_pairs(fingerprints, config.max_bits)
    ).withColumnRenamed("node", "fingerprint")

    def with_root(df: DataFrame) -> DataFrame:
        return join_summary(df, roots, ["fingerprint"]).withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    canonical_docs = (
        with_root(fingerprints).groupBy("root").agg(F.min("first").alias("first"))
    )
    return join_summary(with_root(hashed), canonical_docs, ["root"]).select(
        *DOC_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one unmodified row per group: its canonical document, with ties broken by the smallest row as JSON."""
    doc_counts = (
        find_near_duplicate_groups(docs, config).groupBy(*DOC_KEY, "is_first").count()
    )
    duplicates = corpus.staged(doc_counts.filter("NOT is_first OR count > 1"))
    unique_rows = corpus.join_doc_results(
        docs, duplicates.select(*DOC_KEY), "left_anti"
    ).select("row.*")
    tied_keys = duplicates.filter("is_first").select(*DOC_KEY)
    if tied_keys.isEmpty():
        return unique_rows
    ties = corpus.join_doc_results(docs, tied_keys, "left_semi")
    return unique_rows.union(
        ties.groupBy(*DOC_KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def _compute_fingerprint(text: str, config: SimHashConfig) -> int:
    words = text.encode().lower().split()
    shifted = [
        islice(words, shift, None)
        for shift in range(min(config.shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(config.seed)),
        ">u8",
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )
