"""Tests for phrase fingerprints against the exact Jaccard similarity of the phrase dictionaries."""

import pytest
from pyspark.sql import functions as F

from spendlens.llm.phrase_fingerprints import (
    SIGNATURE_SIZE,
    compute_fingerprints,
    estimate_jaccard,
    phrases,
    to_hex,
)
from tests.factories import values
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def test_each_phrase_is_shortest_unseen_prefix():
    assert phrases("abababaaba") == {"a", "b", "ab", "aba"}
    assert phrases("ééééé\U0001f600") == {"é", "éé", "éé\U0001f600"}


@pytest.mark.parametrize(
    ("length", "tolerance"), [(8, 1e-12), (3000, 0.15)], ids=["exact", "estimated"]
)
def test_estimated_jaccard_matches_exact_similarity(length, tolerance):
    base = generate_text(length, "base")
    other = generate_text(length, "other")
    texts = [
        base[: len(base) * quarters // 4] + other[len(base) * quarters // 4 :]
        for quarters in range(5)
    ]
    signatures_df = compute_fingerprints(
        documents(enumerate(texts)).withColumn("base", F.lit(base)), ["text", "base"]
    )
    actual = [
        score
        for _, score in values(
            signatures_df.select(
                "doc_id", estimate_jaccard("text", "base").alias("near")
            )
        )
    ]
    expected = [
        len(phrases(text) & phrases(base)) / len(phrases(text) | phrases(base))
        for text in texts
    ]
    assert actual == pytest.approx(expected, abs=tolerance)
    assert actual == sorted(actual) and actual[-1] == 1


def test_edge_case_signatures_depend_only_on_text():
    docs = documents([*EDGE_CASE_ROWS, (1, "delivered twice")])
    signatures_df = compute_fingerprints(docs)
    assert signatures_df.columns == docs.columns
    rows = values(
        signatures_df.select(
            "doc_id",
            to_hex("text").alias("hex"),
            estimate_jaccard("text", "text").alias("near"),
        )
    )
    by_id = {doc_id: signature for doc_id, signature, _ in rows}
    assert [score for *_, score in rows] == [1] * (len(EDGE_CASE_ROWS) + 1)
    assert (
        by_id[901] == by_id[902] == ""
        and by_id[1] == by_id[905]
        and len(by_id[906]) == 8 * SIGNATURE_SIZE
    )
    assert compute_fingerprints(documents([])).isEmpty()
