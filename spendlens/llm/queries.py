"""Queries that run each corpus operator over the full tables of a snapshot directory, with production settings.

The tables are ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality, toxic). Large values are reported as digests; the operators return them in full.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import (
    collocations,
    decontamination,
    html_extraction,
    language_id,
    line_dedup,
    packing,
    personal_data,
    personal_patterns,
    sharding,
    simhash,
    substring_dedup,
    url_filter,
)
from spendlens.llm.corpus import read_table
from spendlens.llm.url_filter import ALLOW, BLOCK, HostPathRule
from spendlens.session import scratch_path

LISTED_RULES = (
    HostPathRule("net", "/", BLOCK),
    HostPathRule("example.net", "/en/", ALLOW),
    HostPathRule("example.com", "/de/", BLOCK),
    HostPathRule("org", "/fr/", ALLOW),
)
TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer_path() -> str:
    """Return the path of the production tokenizer vocabulary under ``TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``LISTED_RULES``, falling back to rules mined from labelled pages.

    The last number in a URL's path is the id of the page's document. A page counts as a blocked training example if
    that document is labelled toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS blocked"
    )
    url_doc_id = F.regexp_extract("url", r"^[^?#]*/([0-9]+)", 1).try_cast("long")
    examples = pages.withColumn("doc_id", url_doc_id).join(labels, "doc_id")
    return url_filter.classify_urls(
        pages, LISTED_RULES, url_filter.mine_rules(examples)
    ).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap: words covered, items matched and whether it reaches 5%."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; report line counts and a digest of the remaining text per document."""
    docs = read_table(spark, data_dir, "documents")
    report = line_dedup.build_line_report(docs, line_dedup.build_keep_bitmaps(docs))
    return report.select(
        "doc_id", "n_lines", "n_dropped", _sha256("kept_text").alias("kept_sha256")
    )


def copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50+ words with an exact or near duplicate in an earlier document, and their offsets in both."""
    return substring_dedup.find_duplicate_passages(
        read_table(spark, data_dir, "documents")
    ).drop("text_hash")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span.base)
    return personal_data.find_spans(docs, personal_data.train(docs)).select(
        "doc_id",
        *map(count_spans, personal_patterns.KINDS),
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the minimum id in its connected component.

    Documents are linked when their fingerprints are within Hamming distance 2.
    """
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with boilerplate removed."""
    texts = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and its share, holding out a quarter of the documents for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    model = language_id.train(docs.filter("NOT held_out"))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = packing.pack(
        read_table(spark, data_dir, "documents"),
        tokenizer_path or default_tokenizer_path(),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 highest-scoring collocations of two to four words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two sides of its lowest-scoring split, and ``n`` is
    the language's total word count.
    """
    candidates = collocations.find_collocations(
        read_table(spark, data_dir, "documents")
    )
    return collocations.get_top_collocations(candidates, per_language=2000).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents, write them as 16 shards with balanced row counts, and summarize each row written.

    Shard assignments are not stable when the shard count changes, so ``grown_shard`` (a row's shard after adding one
    more) is null.
    """
    shards = sharding.write_shards(
        read_table(spark, data_dir, "documents"), scratch_path(spark, "shards")
    )
    return shards.selectExpr(
        "record.doc_id",
        "octet_length(nvl(record.text, '')) + 1L AS size",
        "crc32(nvl(record.text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)
