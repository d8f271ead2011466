"""Streaming usage jobs: daily compute costs and idle cluster detection."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.functions.dates import utc_day
from spendlens.functions.money import UNROUNDED_MONEY
from spendlens.operators.costs import ROLLUP_KEY, usage_aggregates
from spendlens.operators.pricing import price_usage
from spendlens.operators.savings import (
    CLUSTER_KEY,
    extract_cluster_activity,
    is_idle,
    latest_activity,
)
from spendlens.operators.validation import (
    USAGE_REJECT_RULES,
    split_valid_and_rejected_usage,
)
from spendlens.session import side_by_side
from spendlens.sources import TableSpec, Warehouse
from spendlens.sources.schemas import REJECTED_ROWS
from spendlens.streaming.sinks import (
    AVAILABLE_NOW,
    RunningTotals,
    Trigger,
    append_batch,
    upsert_stream,
    start_foreach_batch,
)

_GROUP_COLUMNS = {
    "project_id": "STRING",
    "usage_date": "DATE",
    "region": "STRING",
    "compute_type": "STRING",
}

LIVE_USAGE_COSTS = TableSpec(
    "live_usage_costs",
    {**_GROUP_COLUMNS, "dbu_cost": UNROUNDED_MONEY, "active_clusters": "BIGINT"},
    day_column="usage_date",
)
LIVE_USAGE_LEDGER = TableSpec(
    "live_usage_ledger",
    {
        **_GROUP_COLUMNS,
        "cluster_id": "STRING",
        "dbu_cost": UNROUNDED_MONEY,
        "batch_id": "BIGINT",
    },
    day_column="usage_date",
)
LIVE_REJECTED_USAGE = TableSpec(
    "live_rejected_usage",
    {**REJECTED_ROWS.columns, "batch_id": "BIGINT"},
    day_column="usage_date",
)
# Partitioned by last activity date, so the growing set of terminated clusters is never rewritten.
LIVE_CLUSTER_ACTIVITY = TableSpec(
    "live_cluster_activity",
    {**dict.fromkeys(CLUSTER_KEY, "STRING"), "last_activity_time": "TIMESTAMP"},
    day_column="last_active_day",
    day_of=partial(utc_day, "last_activity_time"),
)


def track_usage_costs(
    billing: DataFrame,
    config: DataFrame,
    warehouse: Warehouse,
    late_days: int = 7,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Price incoming usage and maintain daily cost totals, regardless of arrival order.

    Invalid records and those ingested more than ``late_days`` days after their usage date are quarantined; all others
    are included. Each batch is read and priced once. Partial sums are stored per cluster, which avoids skew from
    large projects and allows exact distinct cluster counts.
    """
    reject_rules = USAGE_REJECT_RULES | {
        "too_late": f"ingest_day > usage_date + {late_days}"
    }
    ledger_table, totals_table, quarantine_table = map(
        warehouse.table, (LIVE_USAGE_LEDGER, LIVE_USAGE_COSTS, LIVE_REJECTED_USAGE)
    )
    running_totals = RunningTotals(
        ledger_table,
        totals_table,
        {"dbu_cost": F.sum},
        lambda df: df.groupBy(*ROLLUP_KEY).agg(*usage_aggregates()),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = split_valid_and_rejected_usage(batch_df, reject_rules)
        writes = [
            partial(running_totals.add, valid_df),
            partial(append_batch, quarantine_table, rejected_df),
        ]
        side_by_side(warehouse.spark, lambda write: write(batch_id), writes)

    priced_df = price_usage(billing, config).withColumn(
        "ingest_day", utc_day("ingested_at")
    )
    return [
        start_foreach_batch(
            priced_df, warehouse, LIVE_USAGE_COSTS, write_batch, trigger
        )
    ]


def track_cluster_activity(
    billing: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Upsert the latest activity for each cluster, regardless of how late its records arrive."""
    activity_df = extract_cluster_activity(billing)
    return [
        upsert_stream(
            activity_df,
            warehouse,
            LIVE_CLUSTER_ACTIVITY,
            CLUSTER_KEY,
            latest_activity,
            trigger,
        )
    ]


def get_cluster_states(
    warehouse: Warehouse, now: datetime, idle_hours: float = 24
) -> DataFrame:
    """Return tracked clusters with an ``is_idle`` flag, computed at read time because going idle emits no record."""
    return latest_activity(warehouse.read(LIVE_CLUSTER_ACTIVITY)).withColumn(
        "is_idle", is_idle(now, idle_hours)
    )
