"""Mappings between numeric values and ordinal labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_rank(column: str, ordered_labels: Sequence[str]) -> Column:
    """Return a label's 1-based position in ``ordered_labels`` (lowest first), or 0 for null and unknown labels."""
    return F.coalesce(
        F.array_position(F.lit(list(ordered_labels)), F.col(column)), F.lit(0)
    ).cast("int")


def grade(
    column: str, thresholds: Sequence[tuple[float, str]], default_label: str
) -> Column:
    """Return the label of the first threshold that the value meets or exceeds, or ``default_label``."""
    cases = [
        F.when(F.col(column) >= threshold, label) for threshold, label in thresholds
    ]
    return F.coalesce(*cases, F.lit(default_label))
