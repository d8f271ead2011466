"""Tests for streaming jobs: late, duplicate and out-of-order data, and failure recovery."""

from datetime import UTC, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from spendlens.operators.costs import ROLLUP_KEY, usage_aggregates
from spendlens.operators.savings import (
    CLUSTER_KEY,
    extract_cluster_activity,
    latest_activity,
)
from spendlens.queries.defaults import NOW
from spendlens.sources import Table, Warehouse
from spendlens.sources.schemas import BILLING_USAGE, USER_PERMISSIONS
from spendlens.streaming import monitoring, security, usage
from spendlens.streaming.feeds import read_file_stream, await_all
from spendlens.streaming.jobs import STREAM_JOBS
from spendlens.streaming.sinks import AVAILABLE_NOW, RunningTotals, every, upsert_stream
from tests.factories import InMemoryTables, ago, day, make_df, values
from tests.faults import (
    killed_in_append,
    stopping_at,
    stopping_mid_overwrite,
    append_failure_points,
)

LOOKUP_TABLES = InMemoryTables(
    workspace_config=[{}],
    user_permissions=[{"user_id": "root", "permission_level": "admin"}],
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that writes rows to a job's input directory and processes all available data."""

    def run_job(name: str, *rows: dict, target: Warehouse = warehouse) -> list:
        job = STREAM_JOBS[name]
        input_dir = str(tmp_path / "inbox")
        if rows:
            make_df(job.feed, *rows).write.mode("append").parquet(input_dir)
        queries = job.start(
            read_file_stream(spark, input_dir, job.feed), LOOKUP_TABLES, target
        )
        await_all(queries)
        return queries

    return run_job


def test_usage_up_to_seven_days_late_is_counted_after_future_dated_record(
    deliver, warehouse
):
    deliver(
        "usage-costs",
        {"usage_date": day(-7)},
        {"usage_date": day(400)},
        {"usage_quantity": -1},
    )
    with stopping_at(usage.LIVE_USAGE_COSTS, "replace"):
        deliver(
            "usage-costs",
            {"usage_date": day(-7), "cluster_id": "other"},
            {"usage_date": day(-8)},
        )
    deliver(
        "usage-costs",
        {"usage_date": day(-7)},
        {"usage_date": day(400), "ingested_at": ago(days=-1)},
    )
    totals = warehouse.read(usage.LIVE_USAGE_COSTS)
    assert values(totals, "usage_date", "dbu_cost", "active_clusters") == [
        (day(-7), 3, 2),
        (day(400), 2, 1),
    ]
    rejected_df = warehouse.read(usage.LIVE_REJECTED_USAGE)
    assert values(rejected_df, "reasons") == [
        "negative_quantity,negative_cost",
        "too_late",
    ]


def test_usage_with_epoch_ingestion_time_is_not_dropped(deliver, warehouse):
    deliver("usage-costs", {"ingested_at": datetime.fromtimestamp(0, UTC)})
    assert values(warehouse.read(usage.LIVE_USAGE_COSTS), "dbu_cost") == [1]


def test_out_of_order_record_does_not_overwrite_latest_cluster_activity(
    deliver, warehouse
):
    deliver(
        "cluster-activity", {"workspace_id": None}, {"last_activity_time": ago(days=3)}
    )
    deliver(
        "cluster-activity",
        *[
            {"workspace_id": name, "last_activity_time": ago(days=2)}
            for name in (None, "w")
        ],
    )
    states = usage.get_cluster_states(warehouse, NOW)
    assert values(states, "workspace_id", "last_activity_time", "is_idle") == [
        (None, NOW, False),
        ("w", ago(days=2), True),
    ]


def test_alert_inserts_updates_and_deletes_are_idempotent_on_batch_replay(
    deliver, warehouse
):
    def make_cost_rows(**amounts):
        return [
            {"project_id": project, "total_cost": amount}
            for project, amount in amounts.items()
        ]

    deliver("cost-alerts", *make_cost_rows(steady=2000, credited=1500, growing=600))
    with stopping_mid_overwrite(monitoring.LIVE_COST_ALERTS):
        deliver("cost-alerts", *make_cost_rows(credited=-500, growing=600))
    deliver("cost-alerts")
    alerts = warehouse.read(monitoring.LIVE_COST_ALERTS)
    assert values(alerts, "project_id", "daily_cost") == [
        ("growing", 1200),
        ("steady", 2000),
    ]


def test_very_late_run_updates_health_for_its_execution_date(deliver, warehouse):
    deliver(
        "run-health",
        {"status": "success", "start_time": ago(days=90)},
        {"status": "success"},
    )
    deliver(
        "run-health",
        {"status": "partial", "start_time": ago(days=90), "error_message": ""},
    )
    health = warehouse.read(monitoring.LIVE_RUN_HEALTH)
    assert values(
        health, "execution_date", "success_rate", "error_count", "health_status"
    ) == [
        (day(-90), 0.75, 1, "critical"),
        (day(0), 1, 0, "healthy"),
    ]


def test_rows_in_delayed_file_are_counted_or_quarantined(deliver, warehouse):
    deliver("usage-costs", {})
    deliver("usage-costs", {})
    delayed = {"ingested_at": ago(days=2), "usage_quantity": 777}
    deliver(
        "usage-costs",
        delayed | {"usage_date": day(-9)},
        delayed | {"usage_date": day(-10)},
    )
    assert values(warehouse.read(usage.LIVE_USAGE_COSTS), "usage_date", "dbu_cost") == [
        (day(-9), 777),
        (day(0), 2),
    ]
    assert values(
        warehouse.read(usage.LIVE_REJECTED_USAGE), "usage_date", "reasons"
    ) == [(day(-10), "too_late")]


def test_ledger_stays_bounded_and_correct_after_replays_and_interrupted_compaction(
    spark, warehouse
):
    def aggregate_totals(partial_sums):
        return partial_sums.groupBy(*ROLLUP_KEY).agg(*usage_aggregates())

    def add_batch(batch_id: int) -> None:
        ledger, totals = map(
            warehouse.table, (usage.LIVE_USAGE_LEDGER, usage.LIVE_USAGE_COSTS)
        )
        running_totals = RunningTotals(
            ledger, totals, {"dbu_cost": F.sum}, aggregate_totals, max_batches=2
        )
        rows = [
            ("p", date, None, "jobs", cluster, 10**batch_id)
            for date in (None, day(0))
            for cluster in "ab"
        ]
        key_schema = "project_id string, usage_date date, region string, compute_type string, cluster_id string"
        running_totals.add(
            spark.createDataFrame(rows, f"{key_schema}, dbu_cost int"), batch_id
        )

    add_batch(0)
    add_batch(1)
    with stopping_mid_overwrite(usage.LIVE_USAGE_LEDGER):
        add_batch(2)
    for batch_id in (2, 2, 3):
        add_batch(batch_id)
    totals, ledger = map(
        warehouse.read, (usage.LIVE_USAGE_COSTS, usage.LIVE_USAGE_LEDGER)
    )
    assert values(totals, "usage_date", "dbu_cost", "active_clusters") == [
        (None, 2222, 2),
        (day(0), 2222, 2),
    ]
    assert values(ledger, "batch_id", "dbu_cost") == [(2, 111)] * 4 + [(3, 1000)] * 4


@pytest.mark.parametrize(
    ("name", "row"),
    [("usage-costs", {}), ("cost-alerts", {"total_cost": 1}), ("run-health", {})],
)
def test_aggregation_stream_reads_source_once_without_state_operators(
    deliver, name, row
):
    (query,) = deliver(name, row, row)
    assert (
        query.lastProgress["numInputRows"],
        query.lastProgress["stateOperators"],
    ) == (2, [])


def test_running_job_continues_after_lookup_table_overwrite(spark, warehouse, tmp_path):
    job = STREAM_JOBS["access-decisions"]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    warehouse.load(LOOKUP_TABLES, USER_PERMISSIONS)
    queries = job.start(
        read_file_stream(spark, str(input_dir), job.feed),
        warehouse,
        warehouse,
        every("200 milliseconds"),
    )
    try:
        warehouse.table(USER_PERMISSIONS).replace(LOOKUP_TABLES.read(USER_PERMISSIONS))
        make_df(job.feed, {"requested_by": "root", "target_user": "ann"}).write.mode(
            "append"
        ).parquet(str(input_dir))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert values(security.get_current_decisions(warehouse), "target_user") == ["ann"]


def test_events_are_deduplicated_within_and_across_batches(deliver, warehouse):
    export_event = {
        "audit_id": "a",
        "action": "data_export",
        "accessed_at": ago(days=200),
    }
    deliver("hourly-access", export_event, export_event, {"audit_id": "b"})
    with stopping_at(security.LIVE_HOURLY_ACCESS, "replace"):
        deliver(
            "hourly-access",
            export_event,
            {"audit_id": "c"},
            {"audit_id": "d", "accessed_at": ago(microseconds=1)},
        )
    deliver("hourly-access")
    assert values(warehouse.read(security.LIVE_HOURLY_ACCESS)) == [
        ("ann", ago(days=200), 1, 1),
        ("ann", ago(hours=1), 1, 0),
        ("ann", NOW, 2, 0),
    ]


def test_out_of_order_request_does_not_overwrite_newer_request(deliver, warehouse):
    request = {
        "requested_by": "root",
        "target_user": "ann",
        "permission_level": "write",
    }
    deliver("access-decisions", request | {"request_id": 1, "request_type": "revoke"})
    deliver(
        "access-decisions",
        request | {"request_id": 2, "requested_at": ago(hours=1)},
        request | {"request_id": 3, "requested_by": "ann"},
    )
    decisions = security.get_current_decisions(warehouse)
    assert values(decisions, "request_id", "request_type", "permission_level") == [
        (1, "revoke", None)
    ]
    assert values(
        warehouse.read(security.LIVE_REFUSED_REQUESTS), "request_id", "outcome"
    ) == [(3, "denied")]


# Job name -> (ledger spec, result spec, metric column, earlier row, today's row, expected metric values).
LEDGER_CASES = {
    "usage-costs": (
        *(usage.LIVE_USAGE_LEDGER, usage.LIVE_USAGE_COSTS, "dbu_cost"),
        *({"usage_date": day(-1)}, {"usage_quantity": 100}, [1, 100]),
    ),
    "cost-alerts": (
        *(monitoring.LIVE_COST_LEDGER, monitoring.LIVE_COST_ALERTS, "daily_cost"),
        *(
            {"usage_date": day(-1), "total_cost": 1001},
            {"total_cost": 2000},
            [1001, 2000],
        ),
    ),
    "run-health": (
        *(monitoring.LIVE_RUN_LEDGER, monitoring.LIVE_RUN_HEALTH, "total_executions"),
        *({"start_time": ago(days=1)}, {}, [1, 1]),
    ),
    "hourly-access": (
        *(security.LIVE_SEEN_EVENTS, security.LIVE_HOURLY_ACCESS, "hourly_requests"),
        *({"audit_id": "a", "accessed_at": ago(days=40)}, {"audit_id": "b"}, [1, 1]),
    ),
}


@pytest.mark.parametrize("name", LEDGER_CASES)
def test_batch_creating_new_partition_is_counted_once_after_append_failures_across_catalogs(
    spark, deliver, warehouse, name
):
    ledger_spec, result_spec, metric_column, earlier_row, today_row, expected = (
        LEDGER_CASES[name]
    )
    deliver(name, earlier_row)
    with killed_in_append(ledger_spec):
        deliver(
            name,
            today_row,
            target=Warehouse(
                spark, warehouse.root.path, f"{warehouse.database}_elsewhere"
            ),
        )
    assert len(warehouse.table(ledger_spec).days()) == 1
    for failure_point in append_failure_points(ledger_spec)[::2]:
        with failure_point:
            deliver(name)
    deliver(name)
    assert values(warehouse.read(result_spec), metric_column) == expected


def test_upsert_stream_does_not_read_target_table_until_compaction(
    spark, warehouse, tmp_path
):
    def ingest_activity(**days_ago: int) -> None:
        rows = [
            {"cluster_id": name, "last_activity_time": ago(days=days)}
            for name, days in days_ago.items()
        ]
        make_df(BILLING_USAGE, *rows).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        activity = extract_cluster_activity(
            read_file_stream(spark, str(tmp_path / "inbox"), BILLING_USAGE)
        )
        await_all(
            [
                upsert_stream(
                    activity,
                    warehouse,
                    spec,
                    CLUSTER_KEY,
                    latest_activity,
                    AVAILABLE_NOW,
                    fold_every=3,
                )
            ]
        )

    spec = usage.LIVE_CLUSTER_ACTIVITY
    with patch.object(Table, "read", side_effect=AssertionError):
        ingest_activity(ended=9, busy=3)
        ingest_activity(busy=1)
    original_files = (
        warehouse.table(spec).read([day(-9)]).select(F.input_file_name()).collect()
    )
    ingest_activity(busy=2)
    assert values(warehouse.read(spec), "cluster_id", "last_activity_time") == [
        ("busy", ago(days=1)),
        ("ended", ago(days=9)),
    ]
    assert (
        warehouse.table(spec).read([day(-9)]).select(F.input_file_name()).collect()
        == original_files
    )
