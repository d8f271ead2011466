"""Monetary expressions. Arithmetic is exact except for means and ratios, so sums never depend on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = "DECIMAL(18,2)"
UNROUNDED_MONEY = "DECIMAL(28,6)"
COSTS = ("dbu_cost", "infra_cost", "total_cost")


def money_sum(column: str, name: str | None = None) -> Column:
    """Sum a monetary column, aliased to ``name`` or, by default, the column name."""
    return F.expr(f"CAST(sum({column}) AS {MONEY}) AS {name or column}")


def sum_as_cents(df: DataFrame, column: str) -> Column:
    """Compute the same value as ``money_sum``, using integer addition if the column in ``df`` holds whole cents.

    A decimal sum exceeds 64 bits, so Spark deserializes and serializes it for every row in every aggregation stage.
    """
    data_type = df.select(column).schema[0].dataType
    is_cents = (
        isinstance(data_type, DecimalType)
        and data_type.scale == 2
        and data_type.precision <= 18
    )
    sum_expr = (
        f"0.01 * sum(CAST(100 * {column} AS BIGINT))" if is_cents else f"sum({column})"
    )
    return F.expr(f"CAST({sum_expr} AS {MONEY})")


def exact_mean(column: str, name: str) -> Column:
    """Return the unrounded mean of a decimal column. Spark's built-in ``avg`` would round it to a few digits."""
    return F.expr(
        f"try_divide(CAST(sum({column}) AS DOUBLE), count({column})) AS {name}"
    )


def percent_change(value: str, base: str) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if ``base`` is not positive."""
    return F.expr(
        f"IF({base} > 0, 100 * CAST({value} - {base} AS DOUBLE) / CAST({base} AS DOUBLE), NULL)"
    )
