"""Deterministic row ids that are stable across reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(*key_parts: Column | str) -> Column:
    """Hash a natural key. JSON encoding distinguishes nulls from empty strings and preserves field boundaries."""
    columns = [F.col(part) if isinstance(part, str) else part for part in key_parts]
    return F.md5(F.to_json(F.array(*[column.cast("string") for column in columns])))
