"""Pipeline that turns raw documents into packed training sequences. Part of ``spendlens.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve their input columns, including extra ones. Every stage accepts an empty table and reads texts without
truncation. Handling of nulls, ties and duplicate rows is documented below and on each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm import (
    corpus,
    decontamination,
    language_id,
    line_dedup,
    packing,
    simhash,
)
from spendlens.llm.queries import default_tokenizer_path
from spendlens.session import release


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or where no language reaches 50%. Labels are for training only."""
    return language_id.drop_undetermined(docs, language_id.train(docs))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and update ``n_chars``. Rows left with empty text are kept."""
    return line_dedup.drop_common_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the lowest id. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text matches the snapshot's benchmark. Keep texts without words."""
    return decontamination.drop_contaminated(
        docs, corpus.read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into chunks and assign each chunk a position in a 1,024-token sequence."""
    return packing.pack(docs, default_tokenizer_path())


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materializing each result as Parquet for the next stage."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    previous_dfs: list[DataFrame] = []
    for _, stage in STAGES:
        docs = corpus.staged(stage(spark, docs, sf_dir))
        release(*previous_dfs)
        previous_dfs = [docs]
    return docs
