"""Statistics built on exact decimal sums, so that values exactly at a threshold compare correctly."""

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """The count, sum and sum of squares of the non-null values in a group or a window frame."""

    size: Column
    total: Column
    squares: Column

    @classmethod
    def of(cls, expr: str, frame: WindowSpec | None = None) -> "Moments":
        """Build moments of the decimal SQL expression ``expr`` as aggregates, or over the window ``frame`` if given."""
        aggregates = [
            F.expr(f"count({expr})"),
            F.expr(f"sum({expr})"),
            F.expr(f"sum({expr} * {expr})"),
        ]
        return cls(*[agg.over(frame) if frame else agg for agg in aggregates])

    def sample_deviation(self) -> Column:
        """Return the sample standard deviation: null for a single value and exactly 0 for identical values."""
        return F.sqrt(
            F.try_divide(self._spread().cast("double"), self.size * (self.size - 1))
        )

    def is_above_mean(self, value: Column) -> Column:
        return self.size * value > self.total

    def is_beyond(self, value: Column, z_threshold: float) -> Column:
        """Check whether ``value`` is strictly more than ``z_threshold`` sample standard deviations from the mean."""
        scaled_diff = self.size * value - self.total
        threshold_squared = F.expr(f"{z_threshold}BD * {z_threshold}BD")
        return (
            scaled_diff * scaled_diff * (self.size - 1)
            > threshold_squared * self.size * self._spread()
        )

    def _spread(self) -> Column:
        """Return the sample variance multiplied by n * (n - 1)."""
        return self.size * self.squares - self.total * self.total


def rolling_mean(money: str, frame: WindowSpec) -> Column:
    """Return the unrounded mean over a window frame. Whole cents sum exactly as doubles, and faster than decimals."""
    return F.expr(f"avg(double(100 * {money}))").over(frame) / 100


def trailing_slope(money: str, position: str, frame: WindowSpec) -> Column:
    """Return the least-squares slope over a window frame of consecutive positions ending at the current row.

    Unlike ``regr_slope``, this works in whole cents and rounds only in the final division. Returns null for one row.
    """
    cents_expr = f"double(100 * {money})"
    count = F.expr(f"count({money})").over(frame)
    twice_mean_x = 2 * F.col(position) - count + 1
    twice_sum_xy = F.expr(f"sum(2 * {position} * {cents_expr})").over(frame)
    numerator = 6 * (
        twice_sum_xy - twice_mean_x * F.expr(f"sum({cents_expr})").over(frame)
    )
    return F.try_divide(numerator, 100 * count * (count * count - 1))
