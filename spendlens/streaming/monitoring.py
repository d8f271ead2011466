"""Streaming monitoring: cost threshold alerts and daily health metrics for job stages.

Late rows are never dropped. Aggregates are stored in tables partitioned by day, so the streams are stateless.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.dates import utc_day
from spendlens.functions.money import MONEY, money_sum
from spendlens.operators.costs import PROJECT_DAY
from spendlens.operators.monitoring import AlertThresholds
from spendlens.operators.runs import SlaTargets, health_status, compute_run_metrics
from spendlens.session import checkpoint_dataframe
from spendlens.sources import TableSpec, Warehouse
from spendlens.streaming.sinks import (
    AVAILABLE_NOW,
    RunningTotals,
    Trigger,
    start_foreach_batch,
)

LIVE_COST_ALERTS = TableSpec(
    "live_cost_alerts",
    {
        "project_id": "STRING",
        "usage_date": "DATE",
        "daily_cost": MONEY,
        "alert_type": "STRING",
        "severity": "STRING",
    },
    day_column="usage_date",
)
LIVE_RUN_HEALTH = TableSpec(
    "live_run_health",
    {
        "pipeline_name": "STRING",
        "execution_date": "DATE",
        "total_executions": "BIGINT",
        "success_rate": "DOUBLE",
        "error_count": "BIGINT",
        "last_execution": "TIMESTAMP",
        "health_status": "STRING",
    },
    day_column="execution_date",
)
LIVE_COST_LEDGER = TableSpec(
    "live_cost_ledger",
    {
        "project_id": "STRING",
        "usage_date": "DATE",
        "total_cost": MONEY,
        "batch_id": "BIGINT",
    },
    day_column="usage_date",
)
LIVE_RUN_LEDGER = TableSpec(
    "live_run_ledger",
    {
        "pipeline_name": "STRING",
        "execution_date": "DATE",
        "total_executions": "BIGINT",
        "successful_executions": "DOUBLE",
        "error_count": "BIGINT",
        "last_execution": "TIMESTAMP",
        "batch_id": "BIGINT",
    },
    day_column="execution_date",
)


def track_cost_alerts(
    costs: DataFrame,
    warehouse: Warehouse,
    threshold: float = AlertThresholds.daily_cost,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain an alert for each project-day above ``threshold``, removing it if a credit resolves the breach."""

    def sum_daily_costs(df: DataFrame) -> DataFrame:
        return df.groupBy(*PROJECT_DAY).agg(money_sum("total_cost"))

    def build_alerts(ledger_df: DataFrame) -> DataFrame:
        return sum_daily_costs(ledger_df).selectExpr(
            *PROJECT_DAY,
            "total_cost AS daily_cost",
            "'cost_threshold_exceeded' AS alert_type",
            "'warning' AS severity",
        )

    ledger_table, alerts_table = map(
        warehouse.table, (LIVE_COST_LEDGER, LIVE_COST_ALERTS)
    )
    exceeds_threshold = F.col("daily_cost") > threshold
    running_totals = RunningTotals(
        ledger_table,
        alerts_table,
        {"total_cost": F.sum},
        build_alerts,
        exceeds_threshold,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        running_totals.add(checkpoint_dataframe(sum_daily_costs(batch_df)), batch_id)

    amounts_df = costs.filter("total_cost IS NOT NULL").select(
        *PROJECT_DAY, "total_cost"
    )
    return [
        start_foreach_batch(
            amounts_df, warehouse, LIVE_COST_ALERTS, write_batch, trigger
        )
    ]


def track_run_health(
    logs: DataFrame,
    warehouse: Warehouse,
    targets: SlaTargets = SlaTargets(),
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain the run count, success rate, error count and health status per stage and day."""
    group_keys = ["pipeline_name", "execution_date"]

    def compute_health(ledger_df: DataFrame) -> DataFrame:
        totals_df = ledger_df.groupBy(*group_keys).agg(
            F.expr(
                "sum(successful_executions) / sum(total_executions) AS success_rate"
            ),
            *[F.sum(name).alias(name) for name in ("total_executions", "error_count")],
            F.max("last_execution").alias("last_execution"),
        )
        return totals_df.withColumn("health_status", health_status(targets))

    count_measures = dict.fromkeys(
        ("total_executions", "successful_executions", "error_count"), F.sum
    )
    ledger_table, health_table = map(
        warehouse.table, (LIVE_RUN_LEDGER, LIVE_RUN_HEALTH)
    )
    running_totals = RunningTotals(
        ledger_table,
        health_table,
        count_measures | {"last_execution": F.max},
        compute_health,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        running_totals.add(
            checkpoint_dataframe(compute_run_metrics(batch_df, *group_keys)), batch_id
        )

    dated_logs_df = logs.withColumn("execution_date", utc_day("start_time"))
    return [
        start_foreach_batch(
            dated_logs_df, warehouse, LIVE_RUN_HEALTH, write_batch, trigger
        )
    ]
