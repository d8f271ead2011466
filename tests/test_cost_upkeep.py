"""Tests for the jobs that backfill late-arriving usage, archive old costs and recover untagged usage."""

from functools import partial

import pytest

from spendlens.cli import main
from spendlens.operators.cost_archive import compare_archived_and_live
from spendlens.operators.missed_usage import recover_untagged
from spendlens.plans.archive import archive_costs
from spendlens.plans.backfill import backfill_late_usage
from spendlens.plans.costs import (
    quarantine_history,
    refresh_costs,
    refresh_costs_with_changes,
)
from spendlens.queries.defaults import NOW, TODAY, VENDOR
from spendlens.sources import schemas
from spendlens.sources.schemas import COST_ARCHIVE, COST_BACKFILLS, PROJECT_COSTS
from tests.factories import (
    InMemoryTables,
    ago,
    make_daily_cost_rows,
    day,
    make_df,
    values,
)
from tests.faults import killed_in_append, stopping_at, stopping_mid_overwrite

ON_TIME_USAGE = {
    "usage_date": day(-9),
    "usage_quantity": 10,
    "ingested_at": ago(days=2),
}
LATE_USAGE = {"usage_date": day(-9), "usage_quantity": 5, "cluster_id": "late"}
STORED_COSTS = [
    {"project_id": project, "usage_date": day(offset), "total_cost": 7}
    for project in "pq"
    for offset in (-10, -9)
]


def feeds(*usage_rows: dict) -> InMemoryTables:
    return InMemoryTables(
        workspace_config=[{}],
        billing_usage=usage_rows,
        infra_charges=[{"usage_time": str(day(-9)), "cost": 3}],
    )


@pytest.mark.parametrize(
    "stop",
    [
        partial(stopping_mid_overwrite, PROJECT_COSTS),
        partial(killed_in_append, COST_BACKFILLS),
    ],
    ids=["in the costs", "in the record"],
)
def test_backfill_rebuilds_only_affected_project_days_and_preserves_old_total_after_failure(
    warehouse, stop
):
    run_backfill = partial(
        backfill_late_usage,
        feeds(ON_TIME_USAGE, LATE_USAGE),
        warehouse,
        TODAY,
        VENDOR,
        record_changes=True,
    )
    warehouse.load(InMemoryTables(project_costs=STORED_COSTS), PROJECT_COSTS)
    with stop():
        run_backfill()
    assert run_backfill() == 0
    costs = values(
        warehouse.read(PROJECT_COSTS), "project_id", "usage_date", "total_cost"
    )
    assert costs == [
        ("p", day(-10), 7),
        ("p", day(-9), 6),
        ("p", day(-9), 12),
        ("q", day(-10), 7),
        ("q", day(-9), 7),
    ]
    assert values(
        warehouse.read(COST_BACKFILLS), "old_total_cost", "new_total_cost", "late_cost"
    ) == [(7, 18, 5)]
    assert values(warehouse.read(schemas.COST_CHANGES), "change_type") == [
        "delete",
        "insert",
        "insert",
    ]
    assert values(warehouse.read(schemas.RUN_LOGS), "status") == ["failed", "success"]


def test_backfill_reprocesses_project_day_for_new_late_usage_unless_archived(warehouse):
    for record_count in (1, 2):
        assert (
            backfill_late_usage(
                feeds(*[LATE_USAGE] * record_count), warehouse, TODAY, VENDOR
            )
            == 1
        )
    assert values(
        warehouse.read(COST_BACKFILLS), "old_total_cost", "new_total_cost"
    ) == [(None, 8), (8, 13)]
    archive_costs(warehouse, TODAY, keep_days=8)
    assert backfill_late_usage(feeds(*[LATE_USAGE] * 3), warehouse, TODAY, VENDOR) == 0
    assert warehouse.read(PROJECT_COSTS).isEmpty()


@pytest.mark.parametrize(
    "stop",
    [
        partial(stopping_mid_overwrite, COST_ARCHIVE),
        partial(stopping_at, PROJECT_COSTS, "drop_days"),
    ],
    ids=["in the archive", "before deleting"],
)
def test_archive_counts_each_row_once_when_rows_arrive_between_failure_and_retry(
    spark, warehouse, stop
):
    warehouse.load(
        InMemoryTables(
            project_costs=2 * make_daily_cost_rows("p", [1, 10, 100, 1000], last_day=-2)
        ),
        PROJECT_COSTS,
    )
    assert archive_costs(warehouse, TODAY, keep_days=4) == 2
    with stop():
        archive_costs(warehouse, TODAY, keep_days=2)
    warehouse.table(PROJECT_COSTS).append(
        make_df(PROJECT_COSTS, *make_daily_cost_rows("p", [0.25, 0.5], last_day=-4))
    )
    main(
        f"archive --warehouse {warehouse.root.path} --now {NOW.isoformat()} --keep-days 2".split(),
        spark,
    )
    assert archive_costs(warehouse, TODAY, keep_days=2) == 0
    report_df = compare_archived_and_live(
        warehouse.read(COST_ARCHIVE), warehouse.read(PROJECT_COSTS)
    )
    assert values(
        report_df, "archived_rows", "archived_total_cost", "kept_total_cost"
    ) == [(8, 222.75, 2000)]
    assert [
        name for name in (warehouse.root / PROJECT_COSTS.name).names() if "=" in name
    ] == [f"usage_date={day(-2)}"]


@pytest.mark.parametrize("refresh", [refresh_costs, refresh_costs_with_changes])
def test_refresh_overlapping_archived_dates_does_not_double_count(warehouse, refresh):
    source_tables = feeds(ON_TIME_USAGE, {"usage_date": day(-8), "usage_quantity": 100})
    for _ in range(2):
        refresh(source_tables, warehouse, TODAY, VENDOR, days=30)
        archive_costs(warehouse, TODAY, keep_days=8)
    report_df = compare_archived_and_live(
        warehouse.read(COST_ARCHIVE), warehouse.read(PROJECT_COSTS)
    )
    assert values(report_df, "archived_total_cost", "kept_total_cost") == [(13, 100)]


def test_partition_is_archived_only_after_interrupted_backfill_completes(warehouse):
    run_backfill = partial(
        backfill_late_usage, feeds(ON_TIME_USAGE, LATE_USAGE), warehouse, TODAY, VENDOR
    )
    warehouse.load(InMemoryTables(project_costs=STORED_COSTS), PROJECT_COSTS)
    with killed_in_append(COST_BACKFILLS):
        run_backfill()
    archive_costs(warehouse, TODAY, keep_days=8)
    run_backfill()
    archive_costs(warehouse, TODAY, keep_days=8)
    assert values(
        warehouse.read(COST_ARCHIVE), "project_id", "archived_total_cost"
    ) == [("p", 7 + 18), ("q", 7 + 7)]
    assert warehouse.read(PROJECT_COSTS).isEmpty()


def test_interrupted_quarantine_rebuild_preserves_rejected_rows(spark, warehouse):
    rebuild_quarantine = partial(
        quarantine_history, feeds({"usage_quantity": -1}), warehouse, VENDOR
    )
    assert rebuild_quarantine() == 1
    with stopping_mid_overwrite(schemas.REJECTED_ROWS):
        rebuild_quarantine()
    assert (
        spark.newSession()
        .table(f"{warehouse.database}.{schemas.REJECTED_ROWS.name}")
        .count()
        == 1
    )


def test_untagged_usage_is_attributed_to_most_frequent_project_per_cluster_or_null():
    cluster_projects = [
        ("c", "b"),
        ("c", "b"),
        ("c", "a"),
        ("tied", "z"),
        ("tied", ""),
        (None, "never"),
    ]
    billing_rows = [
        {"cluster_id": cluster, "tags": {"ProjectID": project}}
        for cluster, project in cluster_projects
    ]
    billing_rows += [
        {"cluster_id": cluster, "tags": None}
        for cluster in ("c", "c", "tied", "unknown", None)
    ]
    billing_rows += [
        {"tags": {}, "usage_quantity": -1},
        {"tags": {}, "workspace_id": "unregistered"},
    ]
    recovered_df = recover_untagged(
        make_df(schemas.BILLING_USAGE, *billing_rows),
        make_df(schemas.WORKSPACE_CONFIG, {}),
    )
    assert values(recovered_df, "project_id", "record_count", "dbu_cost") == [
        (None, 2, 2),
        ("", 1, 1),
        ("b", 2, 2),
    ]
