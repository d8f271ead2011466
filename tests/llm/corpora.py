"""Small test corpora. All texts, addresses, numbers and secrets in these tests are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *"row text_hash position line lines words hash start end count first root window fingerprint positions".split(),
    *"score spans host path verdict tokens length offset signature shard new_text summary_doc_id".split(),
)
# Null and blank texts, null IDs, an ID with two different texts, a duplicate row, and a very long word.
EDGE_CASE_ROWS: list[Row] = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (None, "nameless one"),
    (None, None),
    (904, "first of two"),
    (904, "Zweiter ÄÖÜ İ ΟΔΟΣ \U0001f600\x00\x1f\xa0end"),
    (905, "delivered twice"),
    (905, "delivered twice"),
    (906, "z" * 100_000),
]


def table(**columns: tuple[pa.DataType, Iterable]) -> DataFrame:
    arrays = {
        name: pa.array(list(values), dtype) for name, (dtype, values) in columns.items()
    }
    return SparkSession.active().createDataFrame(pa.table(arrays))


def documents(rows: Iterable[Row]) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    docs_df = table(
        doc_id=(pa.int64(), (row[0] for row in rows)),
        text=(pa.string(), (row[1] for row in rows)),
    )
    return with_conflicting_columns(
        docs_df.selectExpr(
            "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "odd.name")}
    )


def assert_columns_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    """Assert that column names and types match ``docs_df`` and that the conflicting columns keep their values."""
    assert result_df.dtypes == docs_df.dtypes
    assert {tuple(row) for row in result_df.select(*CONFLICTING_COLUMNS).collect()} <= {
        CONFLICTING_COLUMNS
    }


def words(num_words: int, seed: object) -> list[str]:
    """Generate random words that are almost certainly unique, both within the list and across seeds."""
    rng = Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
