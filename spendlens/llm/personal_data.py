"""Detect and redact personal data (PII) with regex patterns and a skip-chain conditional random field (CRF).

Patterns detect e-mail addresses, IP addresses, card numbers and phone numbers; these *base* spans are always kept. The
CRF adds what the patterns miss: mistyped card numbers, secrets, names, and later mentions with no context cues.
Repeated and similar tokens share potentials, so an entity gets one label throughout its document.

A null or empty text has no spans. Texts are processed in full, and spans depend only on the text and the weights, so
duplicate rows get identical spans. Spans with the same start are ordered by kind: email, ip, card, phone, secret, name.
Label ties resolve to ``outside``. Without training data, the prior weights are used. An empty input yields no rows.
"""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import skip_chain
from spendlens.llm.batches import apply_text_udf
from spendlens.llm.personal_mentions import (
    LABELS,
    Mentions,
    may_have_mentions,
    build_prior_weights,
)
from spendlens.llm.skip_chain import Graph, Weights

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, base: boolean>>"


def train(
    docs: DataFrame, sample_docs: int = 2000, max_doc_chars: int = 10_000
) -> Weights:
    """Fit the CRF on a sample of the corpus, weakly labelled by the patterns and by cue words.

    The sample is selected by hash and limited to ``sample_docs`` distinct texts of up to ``max_doc_chars`` each.
    """
    sample_modulus = max(1, docs.count() // sample_docs)
    candidates_df = docs.select("text", F.xxhash64("text").alias("draw")).filter(
        F.col("draw") % sample_modulus == 0
    )
    sample_df = (
        candidates_df.filter(F.length("text") <= max_doc_chars)
        .distinct()
        .orderBy("draw")
        .limit(sample_docs)
    )
    mentions_by_doc = _extract_mentions(sample_df.toArrow()["text"].to_pylist())
    graphs = [
        mentions.graph(for_training=True)
        for mentions in mentions_by_doc.values()
        if mentions.nodes
    ]
    return (
        skip_chain.fit(Graph.side_by_side(graphs), build_prior_weights())
        if graphs
        else build_prior_weights()
    )


def find_spans(docs: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace the ``spans`` column with the detected PII spans. Does not shuffle.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``base`` flag for pattern matches.
    """
    return docs.withColumn(
        "spans",
        apply_text_udf(
            lambda texts: _predict_spans(texts, weights), "text", _SPANS_SCHEMA
        ),
    )


def redact_spans(text_col: str = "text", spans_col: str = "spans") -> Column:
    """Replace each span with a ``[kind]`` placeholder. Overlapping spans share one placeholder; null stays null."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = F.substring(
            text_col, acc["read"] + 1, span["start"] - acc["read"]
        )
        with_placeholder = F.concat(
            acc["done"], preceding_text, F.lit("["), span["kind"], F.lit("]")
        )
        redacted = F.when(span["start"] >= acc["read"], with_placeholder).otherwise(
            acc["done"]
        )
        return F.struct(
            redacted.alias("done"), F.greatest(acc["read"], span["end"]).alias("read")
        )

    def append_remaining_text(acc: Column) -> Column:
        return F.concat(acc["done"], F.substr(text_col, acc["read"] + 1))

    return F.aggregate(
        spans_col,
        F.struct(F.lit("").alias("done"), F.lit(0).alias("read")),
        redact_span,
        append_remaining_text,
    )


def _extract_mentions(texts: Iterable[str]) -> dict[int, Mentions]:
    return {
        doc_idx: Mentions(text)
        for doc_idx, text in enumerate(texts)
        if may_have_mentions(text)
    }


def _predict_spans(texts: list[str], weights: Weights) -> list[list[tuple]]:
    spans: list[list[tuple]] = [[] for _ in texts]
    mentions_by_doc = _extract_mentions(texts)
    for doc_idx, mentions in mentions_by_doc.items():
        spans[doc_idx] += [
            (match.kind, match.start, match.end, True)
            for match in mentions.matches
            if match.valid
        ]
    if graphs := [
        mentions.graph() for mentions in mentions_by_doc.values() if mentions.nodes
    ]:
        graph = Graph.side_by_side(graphs)
        labels = skip_chain.compute_marginals(graph, weights, graph.known)[0].argmax(
            axis=1
        )
        labels_by_doc = np.split(
            labels,
            np.cumsum([len(mentions.nodes) for mentions in mentions_by_doc.values()]),
        )
        for (doc_idx, mentions), doc_labels in zip(
            mentions_by_doc.items(), labels_by_doc
        ):
            spans[doc_idx] += [
                (*span, False) for span in mentions.added_spans(doc_labels)
            ]
    return [
        sorted(doc_spans, key=lambda span: (span[1], LABELS.index(span[0])))
        for doc_spans in spans
    ]
