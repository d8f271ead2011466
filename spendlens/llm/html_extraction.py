"""Extract the main text of web pages by removing content that is repeated across their host.

The token streams of a host's pages are concatenated, and a suffix array finds the long substrings shared by distinct
pages (``html_repeats``). Blocks covered by these substrings are removed as boilerplate, and the article is extracted
from the runs of unique blocks (``html_article``). Pages are parsed in the task that reads them and stored once,
compressed, in shards of bounded size. Only counts and flags are shuffled by host, so no task has to hold an entire
host, and the output does not depend on the sharding.

Null or empty HTML and pages without an article produce an empty text. Pages are never truncated, even if very long or
malformed. Pages whose URL is null or has no host are treated as one host. Duplicate pages are counted once, and each
of their rows gets the same text. Ties between runs go to the earlier one. Columns other than ``page_id``, ``url`` and
``html`` are ignored, and an empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from spendlens.llm import corpus
from spendlens.llm.html_article import ArticleExtractor, RepeatScope
from spendlens.llm.html_blocks import parse, deserialize_outlines, serialize_outlines
from spendlens.llm.html_repeats import (
    RepeatConfig,
    decode_block_texts,
    find_covered_blocks,
    count_shingles_by_host,
    indexed,
)
from spendlens.llm.url_filter import extract_host
from spendlens.operators.frames import repartition_across_cores
from spendlens.operators.skew import broadcast_if_small, join_summary

_DUPLICATE_HOST_SHARE = 0.95
_ROW_COLUMNS = ["page_id", "url", "copies"]
_ROW_BYTES = 100
_SIZE_FIELDS = ("size", "repeated", "sitewide", "either")
_SLOT_TYPE = pa.struct(dict.fromkeys(("host", "slot", *_SIZE_FIELDS), pa.int64()))
_COVERAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "flags": pa.binary(),
        "host_pages": pa.list_(pa.int64()),
        "slots": pa.list_(_SLOT_TYPE),
    }
)
_PROPOSALS_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "number", "host", "host_pages", "vote"), pa.int64())
    | {
        "blocks": pa.list_(pa.int32()),
        "others": pa.map_(pa.int64(), pa.list_(pa.int32())),
    }
)


def extract_main_text(
    pages: DataFrame, repetition: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (the article's blocks in page order, newline-joined) for each row."""
    shards = parse_into_shards(pages, repetition)
    with corpus.StagingTables() as staging:
        coverage = staging.adopt(compute_block_coverage(shards, repetition))
        outlines = shards.select(
            "shard", "pages.host", "pages.counts", "outlines", "blocks"
        )
        flagged = repartition_across_cores(
            outlines.join(_with_template_flags(coverage, repetition), "shard"), "shard"
        )
        articles = corpus.staged(
            _select_articles(
                staging.stage(
                    flagged.mapInArrow(
                        _propose_articles, from_arrow_schema(_PROPOSALS_SCHEMA)
                    )
                )
            )
        )
    schema = (
        shards.selectExpr("inline(pages)")
        .select(_ROW_COLUMNS)
        .schema.add("text", "string")
    )
    streams = shards.select("shard", "pages", "stream").join(
        broadcast_if_small(articles), "shard"
    )
    return corpus.explode_copies(streams.mapInArrow(_assemble_texts, schema))


def parse_into_shards(pages: DataFrame, repetition: RepeatConfig) -> DataFrame:
    """Stage one row per ``shard`` with its ``pages``, their ``outlines`` and the ``html_repeats.indexed`` columns.

    ``blocks`` holds the host, slot and size of each block.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, rows in enumerate(
            _split_into_shards(batches, repetition.shard_bytes), first_shard_id
        ):
            hosts = rows["host"].to_pylist()
            parsed = [
                parse(html.as_py(), root_slot=host)
                for html, host in zip(rows["html"], hosts)
            ]
            row = {
                "shard": shard_id,
                "pages": rows.drop_columns("html").to_pylist(),
                "outlines": serialize_outlines(parsed),
            }
            blocks = [
                (host, block.element.slot, block.size)
                for host, page in zip(hosts, parsed)
                for block in page.blocks
            ]
            row["blocks"] = zstandard.compress(np.array(blocks, np.int64).T.tobytes())
            index = indexed(
                parsed, hosts, rows["counts"].to_pylist(), repetition.min_tokens
            )
            yield pa.RecordBatch.from_pylist([row | index], schema)

    with corpus.StagingTables() as staging:
        deduplicated = _deduplicate_pages(pages, staging)
        schema = pa.schema(
            {
                "shard": pa.int64(),
                "pages": pa.list_(
                    pa.struct(to_arrow_schema(deduplicated.drop("html").schema))
                ),
            }
            | dict.fromkeys(("outlines", "blocks", "stream", "index"), pa.binary())
            | {"n_runs": pa.int64()}
        )
        return corpus.staged(
            deduplicated.mapInArrow(parse_partition, from_arrow_schema(schema))
        )


def compute_block_coverage(shards: DataFrame, repetition: RepeatConfig) -> DataFrame:
    """Stage one row per shard with the repeat coverage ``flags`` of its blocks and the sizes of its ``slots``."""
    with corpus.StagingTables() as staging:
        totals = count_shingles_by_host(shards, repetition, staging)
        rows = repartition_across_cores(
            shards.select("shard", "blocks", "index").join(totals, "shard", "left"),
            "shard",
        )
        return corpus.staged(
            rows.mapInArrow(
                partial(_compute_shard_coverage, repetition=repetition),
                from_arrow_schema(_COVERAGE_SCHEMA),
            )
        )


def _deduplicate_pages(pages: DataFrame, staging: corpus.StagingTables) -> DataFrame:
    """Return the distinct rows with their number of ``copies`` and hashed ``host``.

    ``counts`` is true for one representative row per distinct page. Only rows of duplicate pages are aggregated, with
    a map-side partial aggregation first.
    """
    host = F.xxhash64(extract_host("url")).alias("host")
    rows = pages.select(
        "page_id", "url", corpus.coalesce_empty("html").alias("html"), host
    )
    columns = rows.columns
    rows = rows.withColumn("page_hash", F.xxhash64("host", "html"))
    rows = rows.withColumn(
        "row_hash", F.xxhash64("page_id", "url", F.isnull("url"), "page_hash")
    )
    page_counts = rows.groupBy("page_hash").agg(
        F.count("*").alias("n"), F.min("row_hash").alias("counting_row")
    )
    duplicates = staging.stage(page_counts.where("n > 1").drop("n"))
    unique_page_exprs = ("1L AS copies", "true AS counts")
    if duplicates.isEmpty():
        return rows.selectExpr(*columns, *unique_page_exprs)
    duplicates = broadcast_if_small(duplicates)
    deduplicated = rows.join(duplicates, "page_hash").groupBy(columns)
    deduplicated = deduplicated.agg(
        F.count("*").alias("copies"),
        F.expr("bool_or(row_hash = counting_row) AS counts"),
    )
    return (
        rows.join(duplicates, "page_hash", "left_anti")
        .selectExpr(*columns, *unique_page_exprs)
        .unionByName(deduplicated)
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Split a partition into shards of about ``shard_bytes``, each sorted by host."""
    buffered, remaining_bytes = [], shard_bytes
    for batch in batches:
        start = 0
        for end, size in enumerate(pc.binary_length(batch["html"]).to_pylist(), 1):
            if (remaining_bytes := remaining_bytes - size - _ROW_BYTES) <= 0:
                yield pa.Table.from_batches([*buffered, batch[start:end]]).sort_by(
                    "host"
                )
                buffered = []
                remaining_bytes = shard_bytes
                start = end
        buffered.append(batch[start:])
    if remaining_bytes < shard_bytes:
        yield pa.Table.from_batches(buffered).sort_by("host")


def _decode_blocks(shard: dict) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(shard["blocks"]), np.int64).reshape(3, -1)


def _compute_shard_coverage(
    batches: Iterator[pa.RecordBatch], repetition: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Flag covered blocks and sum each slot's characters in all, repeated, sitewide and repeated-or-sitewide blocks."""
    for shard in (row for batch in batches for row in batch.to_pylist()):
        flags, host_pages = find_covered_blocks(
            shard["index"], shard["totals"] or [], repetition
        )
        hosts, slots, sizes = _decode_blocks(shard)
        slots, first_indices, slot_indices = np.unique(
            slots, return_index=True, return_inverse=True
        )
        repeated, _, sitewide = flags
        sums = [
            np.bincount(slot_indices, sizes * mask)
            for mask in (1, repeated, sitewide, repeated | sitewide)
        ]
        slot_stats = list(
            zip(
                hosts[first_indices].tolist(),
                slots.tolist(),
                *np.array(sums, np.int64).tolist(),
            )
        )
        yield pa.record_batch(
            [[shard["shard"]], [flags.tobytes()], [host_pages], [slot_stats]],
            _COVERAGE_SCHEMA,
        )


def _with_template_flags(coverage: DataFrame, repetition: RepeatConfig) -> DataFrame:
    """Add each shard's host-wide template slots (``templates``) and almost fully duplicated hosts (``all_copies``)."""
    slots = coverage.selectExpr("shard", "inline(slots)")
    totals = slots.groupBy("host", "slot").agg(
        *(F.sum(name).alias(name) for name in _SIZE_FIELDS)
    )
    totals = totals.withColumn(
        "is_template", F.col("repeated") >= repetition.most * F.col("size")
    )
    hosts = totals.groupBy("host").agg(
        F.expr("sum(IF(is_template, either, sitewide)) / sum(size) AS copied")
    )
    flagged = join_summary(
        join_summary(
            slots.drop(*_SIZE_FIELDS), totals.drop(*_SIZE_FIELDS), ["host", "slot"]
        ),
        hosts,
        ["host"],
    )
    by_shard = flagged.groupBy("shard").agg(
        F.expr("collect_list(slot) FILTER (WHERE is_template) AS templates"),
        F.expr(
            f"collect_set(host) FILTER (WHERE copied >= {_DUPLICATE_HOST_SHARE}) AS all_copies"
        ),
    )
    return coverage.drop("slots").join(by_shard, "shard", "left")


def _propose_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's vote for the host's article slot, its default article blocks, and alternatives by slot."""
    for shard in (row for batch in batches for row in batch.to_pylist()):
        pages = deserialize_outlines(shard["outlines"])
        duplicate_hosts = set(shard["all_copies"] or ())
        repeated, common, sitewide = np.frombuffer(shard["flags"], bool).reshape(3, -1)
        in_template = np.isin(
            _decode_blocks(shard)[1], np.array(shard["templates"] or [], np.int64)
        )
        scopes = np.select(
            [sitewide, repeated & in_template],
            [RepeatScope.SITEWIDE, RepeatScope.TEMPLATE],
            RepeatScope.OWN,
        ).tolist()
        rows, end = [], 0
        for page_idx, (page, host, is_representative) in enumerate(
            zip(pages, shard["host"], shard["counts"])
        ):
            page_slice = slice(end, end := end + len(page.blocks))
            extractor = ArticleExtractor(
                page,
                scopes[page_slice],
                common[page_slice].tolist(),
                host in duplicate_hosts,
            )
            vote = (
                best.slot
                if is_representative and (best := extractor.best_container())
                else None
            )
            alternatives = [
                (slot, extractor.article(slot)) for slot in extractor.deciding_slots()
            ]
            rows.append(
                (
                    shard["shard"],
                    page_idx,
                    host,
                    shard["host_pages"][page_idx],
                    vote,
                    extractor.article(None),
                    alternatives,
                )
            )
        yield pa.record_batch(list(zip(*rows)), _PROPOSALS_SCHEMA)


def _select_articles(proposals: DataFrame) -> DataFrame:
    """Select each shard's ``articles``, using the slot that a majority of the host's pages voted for, if any."""
    votes = (
        proposals.where("vote IS NOT NULL")
        .groupBy("host", "host_pages", "vote")
        .count()
    )
    majority_slots = votes.where("2 * count > host_pages").selectExpr(
        "host", "vote AS usual_slot"
    )
    article_expr = (
        "struct(number, coalesce(try_element_at(others, usual_slot), blocks) AS blocks)"
    )
    by_shard = join_summary(proposals, majority_slots, ["host"]).groupBy("shard")
    return by_shard.agg(
        F.expr(f"sort_array(collect_list({article_expr})).blocks AS articles")
    )


def _assemble_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pages, stream, articles in zip(
            batch["pages"], batch["stream"], batch["articles"]
        ):
            by_page = zip(decode_block_texts(stream.as_py()), articles.as_py())
            texts = pa.array(
                [
                    "\n".join(blocks[block_idx] for block_idx in article)
                    for blocks, article in by_page
                ]
            )
            yield pa.RecordBatch.from_struct_array(pages.values).select(
                _ROW_COLUMNS
            ).append_column("text", texts)
