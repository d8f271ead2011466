"""Tests for the corpus queries and pipeline on the sample snapshot and on empty tables."""

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from spendlens.llm import queries, queries_sql
from spendlens.llm.corpus import read_table
from spendlens.session import written
from tests.comparison import assert_matches_sql
from tests.factories import records, values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.llm.test_personal_data import REFERENCE_DETECTORS

QUERY_SQL_PAIRS = [
    (queries.url_verdicts, queries_sql.URL_PARTS_AND_LISTED_RULES),
    (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    (queries.common_line_removal, queries_sql.COMMON_LINE_REMOVAL),
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory, sample_dir) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql_without_python_udfs(
    spark, sample_dir, capsys, query, sql
):
    result = query(spark, sample_dir)
    assert_matches_sql(records(result), sql, sample_dir)
    result.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        values(read_table(spark, sample_dir, "documents").fillna(""), "doc_id", "text")
    )


def test_top_collocations_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        records(queries.top_collocations(spark, sample_dir)),
        queries_sql.TOP_COLLOCATIONS,
        sample_dir,
    )


def test_shards_are_complete_and_balanced_with_contiguous_slots(
    spark, sample_dir, texts
):
    shards_df = queries.shuffled_shards(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert values(shards_df, "doc_id", "size", "text_crc32", "law") == expected
    sizes = Counter(values(shards_df, "shard"))
    assert values(shards_df, "shard", "slot") == [
        (shard, slot) for shard in range(16) for slot in range(sizes[shard])
    ]
    assert len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1


def test_personal_data_digests_match_reference_detectors(spark, sample_dir, texts):
    def reference_counts_and_digest(text: str) -> tuple:
        spans = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        ]
        serialized = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        return (
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS),
            sha256(serialized.encode()).hexdigest(),
        )

    actual = values(queries.personal_data_spans(spark, sample_dir).drop("spans"))
    assert actual == [
        (doc_id, *reference_counts_and_digest(text)) for doc_id, text in texts.items()
    ]


def test_simhash_fingerprints_match_reference(spark, sample_dir, texts):
    def reference_fingerprint(text: str) -> str:
        words = text.encode().lower().split()
        shingles = [
            b" ".join(words[pos : pos + 3])
            for pos in range(max(len(words) - 2, bool(words)))
        ]
        digests = np.frombuffer(
            b"".join(xxhash.xxh64_digest(shingle, 42) for shingle in shingles), np.uint8
        )
        return (
            np.packbits(
                2 * np.unpackbits(digests).reshape(-1, 64).sum(axis=0) > len(shingles)
            )
            .tobytes()
            .hex()
        )

    actual = values(queries.simhash_groups(spark, sample_dir), "doc_id", "fingerprint")
    assert actual == [
        (doc_id, reference_fingerprint(text)) for doc_id, text in texts.items()
    ]


def test_packed_piece_checksums_match_token_ids(spark, sample_dir, texts):
    encodings = Tokenizer.from_file(queries.default_tokenizer_path()).encode_batch(
        [*texts.values()], add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = values(
        queries.packed_pieces(spark, sample_dir),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    assert all(
        checksum == zlib.crc32(token_ids[doc_id][start:][:length])
        for doc_id, start, length, checksum in pieces
    )
    assert sum(length for _, _, length, _ in pieces) == sum(
        map(len, token_ids.values())
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    predictions_df = queries.predicted_languages(spark, sample_dir).join(docs, "doc_id")
    is_correct = values(
        predictions_df.where("held_out").selectExpr("lang = lang_pred AS right"),
        "right",
    )
    assert len(is_correct) > 100 and sum(is_correct) >= 0.98 * len(is_correct)


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = values(read_table(spark, sample_dir, "pages"), "page_id", "html")
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
    assert (
        values(queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars")
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.copied_passages,
        queries.personal_data_spans,
        queries.page_texts,
        queries.benchmark_overlap,
        queries.common_line_removal,
        queries.simhash_groups,
        queries.predicted_languages,
        queries.packed_pieces,
        queries.top_collocations,
        queries.shuffled_shards,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_pipeline_stage_takes_effect_and_preserves_columns(spark, sample_dir):
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    rows = [
        (doc_id, f"{generate_text(40, doc_id)}\nAll pages have this line.")
        for doc_id in range(10)
    ]
    rows += [
        (10, generate_text(40, 0).upper()),
        (11, f"{generate_text(40, 11)} {benchmark_text}"),
        (12, "12345"),
        *EDGE_CASE_ROWS,
    ]
    docs = input_df = documents(rows).withColumn(
        "lang", F.expr("IF(doc_id < 10, 'aa', NULL)")
    )
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = written(stage(spark, docs, sample_dir))
        assert_columns_preserved(output_df, input_df)
        dropped_ids[name] = list(
            (
                Counter(values(docs, "doc_id")) - Counter(values(output_df, "doc_id"))
            ).elements()
        )
        docs = output_df
    assert dropped_ids == {
        "language_id": [None, 12, 901, 902, 903],
        "line_dedup": [],
        "simhash_near_dedup": [10, 905],
        "benchmark_decontamination": [11],
    }
    assert values(docs.where("doc_id < 10"), "doc_id", "text") == [
        (doc_id, generate_text(40, doc_id)) for doc_id in range(10)
    ]
    pieces_df = corpus_pipeline.pack_sequences(spark, docs, sample_dir)
    assert values(pieces_df.where("start = 0"), "doc_id") == values(docs, "doc_id")
