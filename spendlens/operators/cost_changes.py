"""Change detection between two snapshots of the cost table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.money import COSTS, MONEY, money_sum
from spendlens.operators.costs import COST_KEY

_OLD, _NEW = (
    ", ".join(f"{snapshot}.{cost}" for cost in COSTS) for snapshot in ("old", "new")
)
_CHANGE_TYPE = f"""CASE WHEN old.present IS NULL THEN 'insert'
                        WHEN new.present IS NULL THEN 'delete'
                        WHEN NOT struct({_OLD}) <=> struct({_NEW}) THEN 'update' END AS change_type"""


def compare_costs(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per key in either snapshot, with its ``old_`` and ``new_`` costs and the incoming row's tags.

    ``change_type`` is 'insert', 'delete', 'update', or null if all three costs are unchanged. Existing rows are
    summed per key, while ``incoming`` must have unique keys. Keys and costs are compared with null-safe equality.
    """
    old = (
        existing.groupBy(*COST_KEY)
        .agg(*map(money_sum, COSTS))
        .withColumn("present", F.lit(True))
    )
    new = incoming.withColumns(
        {cost: F.col(cost).cast(MONEY) for cost in COSTS} | {"present": F.lit(True)}
    )
    join_condition = F.expr(
        " AND ".join(f"old.{name} <=> new.{name}" for name in COST_KEY)
    )
    return (
        old.alias("old")
        .join(new.alias("new"), join_condition, "full")
        .selectExpr(
            *[f"coalesce(new.{name}, old.{name}) AS {name}" for name in COST_KEY],
            _CHANGE_TYPE,
            *[
                f"{snapshot}.{cost} AS {snapshot}_{cost}"
                for snapshot in ("old", "new")
                for cost in COSTS
            ],
            "new.environment",
            "new.team",
        )
    )


def extract_new_costs(comparison: DataFrame) -> DataFrame:
    """Recover the incoming cost rows from the output of ``compare_costs``."""
    return comparison.filter("NOT change_type <=> 'delete'").withColumnsRenamed(
        {f"new_{cost}": cost for cost in COSTS}
    )
