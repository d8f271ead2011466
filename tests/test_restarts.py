"""Test recovery from faults injected at every append and rewrite step, and at critical points in jobs that append."""

from functools import partial
from itertools import count

import pytest
from pyspark.sql import functions as F

from spendlens.plans import security
from spendlens.plans.anomalies import detect_anomalies
from spendlens.plans.compaction import compact
from spendlens.plans.costs import refresh_costs, run_savings_advice
from spendlens.plans.monitoring import monitor_health
from spendlens.queries.defaults import NOW, TODAY, VENDOR
from spendlens.sources import Warehouse, schemas
from spendlens.sources.schemas import AUDIT_LOGS, PROJECT_COSTS, RECOMMENDATIONS
from tests.factories import (
    InMemoryTables,
    ago,
    make_daily_cost_rows,
    day,
    make_df,
    values,
)
from tests.faults import (
    run_with_fault,
    killed_in_append,
    stopping_mid_overwrite,
    append_failure_points,
)

HIGH_COST_ROWS = [
    row for project in ("p", "q") for row in make_daily_cost_rows(project, [300] * 3)
]


def read_in_new_session(warehouse: Warehouse, column: str = "total_cost") -> list:
    return values(
        warehouse.spark.newSession().table(f"{warehouse.database}.project_costs"),
        column,
    )


def open_in_new_database(warehouse: Warehouse) -> Warehouse:
    return Warehouse(
        warehouse.spark, warehouse.root.path, f"{warehouse.database}_elsewhere"
    )


def test_retry_completes_append_after_crash_at_any_step(warehouse):
    table = warehouse.table(PROJECT_COSTS)
    for step in count():
        df = make_df(
            PROJECT_COSTS,
            *make_daily_cost_rows("p", [2 * step, 2 * step + 1], last_day=2 * step),
        )
        append = partial(table.append_new, df, ["usage_date"])
        was_interrupted = run_with_fault(append, step, for_good=True)
        append()
        assert read_in_new_session(warehouse) == list(range(2 * step + 2))
        if not was_interrupted:
            break
    assert step >= 8


def test_append_is_atomic_on_failure_at_any_step(warehouse):
    df = make_df(PROJECT_COSTS, *make_daily_cost_rows("p", [1, 2]))
    outcomes = []
    while not outcomes or not outcomes[-1]:
        run_with_fault(
            partial(warehouse.table(PROJECT_COSTS).append, df),
            len(outcomes),
            for_good=False,
        )
        outcomes.append(read_in_new_session(warehouse))
    assert len(outcomes) >= 8 and outcomes[-1] == [1, 2]


def test_sql_readers_see_all_rows_after_compaction_crash_at_any_step(spark, warehouse):
    warehouse.load(
        InMemoryTables(project_costs=make_daily_cost_rows("p", [1, 2])), PROJECT_COSTS
    )
    reader_session = spark.newSession()
    for step in count():
        was_interrupted = run_with_fault(
            partial(compact, warehouse.table(PROJECT_COSTS)), step, for_good=True
        )
        assert read_in_new_session(warehouse) == [1, 2]
        assert values(
            reader_session.table(f"{warehouse.database}.project_costs"), "total_cost"
        ) == [1, 2]
        if not was_interrupted:
            break
    assert step >= 10 and all(
        "/staged/" not in file for file in warehouse.read(PROJECT_COSTS).inputFiles()
    )


def test_reader_with_separate_catalog_sees_consistent_data_before_and_after_rewrite_recovery(
    warehouse,
):
    warehouse.load(
        InMemoryTables(
            project_costs=[*make_daily_cost_rows("p", [1, 2, 3]), {"total_cost": 4}]
        ),
        PROJECT_COSTS,
    )
    with stopping_mid_overwrite(PROJECT_COSTS):
        warehouse.table(PROJECT_COSTS).delete_where(F.col("total_cost").isin(2, 3))
    reader = open_in_new_database(warehouse)
    assert (
        values(reader.read(PROJECT_COSTS), "total_cost")
        == read_in_new_session(reader)
        == [1, 4]
    )
    warehouse.table(PROJECT_COSTS).append(make_df(PROJECT_COSTS, {"total_cost": 5}))
    assert (
        values(reader.read(PROJECT_COSTS), "total_cost")
        == read_in_new_session(reader)
        == [1, 4, 5]
    )
    assert warehouse.table(PROJECT_COSTS).days() == {day(-2), day(0)}


def test_writes_via_same_table_instance_are_visible_and_durable_after_failed_rewrite(
    warehouse,
):
    table = warehouse.load(
        InMemoryTables(project_costs=make_daily_cost_rows("p", [1, 2])), PROJECT_COSTS
    ).table(PROJECT_COSTS)
    operations = [
        partial(table.append, make_df(PROJECT_COSTS, {"total_cost": 3})),
        partial(table.expire, TODAY),
    ]
    for operation, expected in zip(operations, ([1, 2, 3], [2, 3])):
        with stopping_mid_overwrite(PROJECT_COSTS):
            compact(table)
        operation()
        assert (
            read_in_new_session(warehouse)
            == values(warehouse.table(PROJECT_COSTS).read(), "total_cost")
            == expected
        )


def test_interrupted_cost_refresh_commit_loses_no_partitions(warehouse):
    warehouse.load(
        InMemoryTables(project_costs=make_daily_cost_rows("p", [1, 2, 3])),
        PROJECT_COSTS,
    )
    with stopping_mid_overwrite(PROJECT_COSTS):
        refresh_costs(
            InMemoryTables(
                workspace_config=[{}], billing_usage=[{"usage_quantity": 7}]
            ),
            warehouse,
            TODAY,
            VENDOR,
            1,
        )
    assert read_in_new_session(warehouse) == [1, 7]


def test_recommendations_are_written_once_after_restart(warehouse):
    run_job = partial(
        run_savings_advice,
        make_df(schemas.BILLING_USAGE),
        make_df(PROJECT_COSTS, *HIGH_COST_ROWS),
    )
    warehouse.table(RECOMMENDATIONS)
    with killed_in_append(RECOMMENDATIONS):
        run_job(open_in_new_database(warehouse), TODAY, NOW)
    with append_failure_points(RECOMMENDATIONS)[0]:
        run_job(warehouse, TODAY, NOW)
    run_job(warehouse, TODAY, NOW)
    assert values(warehouse.read(RECOMMENDATIONS), "project_id") == ["p", "q"]


def test_dismissed_cost_review_is_not_recreated_regardless_of_id(warehouse):
    existing_rows = [
        {
            "project_id": "p",
            "recommendation_type": "cost_review",
            "status": "dismissed",
            "description": "By hand.",
        },
        {
            "project_id": "q",
            "recommendation_type": "storage_cleanup",
            "status": "dismissed",
        },
    ]
    warehouse.load(
        InMemoryTables(optimization_recommendations=existing_rows), RECOMMENDATIONS
    )
    run_savings_advice(
        make_df(schemas.BILLING_USAGE),
        make_df(PROJECT_COSTS, *HIGH_COST_ROWS),
        warehouse,
        TODAY,
        NOW,
    )
    assert values(
        warehouse.read(RECOMMENDATIONS).filter("status = 'pending'"), "project_id"
    ) == ["q"]


def test_anomalies_are_unique_per_project_and_date_after_restart(warehouse):
    spikes = make_df(
        PROJECT_COSTS,
        *make_daily_cost_rows("p", [100] * 8 + [500]),
        *make_daily_cost_rows("q", [100] * 7 + [500, 100]),
    )
    for failure_point in append_failure_points(schemas.ANOMALIES):
        with failure_point:
            detect_anomalies(spikes, warehouse, TODAY)
    assert detect_anomalies(spikes, warehouse, TODAY).stored == 0
    stored_keys = values(warehouse.read(schemas.ANOMALIES), "project_id", "usage_date")
    assert len(stored_keys) == len(set(stored_keys)) and {
        ("p", day(0)),
        ("q", day(-1)),
    } <= set(stored_keys)


def test_audit_events_are_written_once_after_restart(warehouse):
    events = make_df(
        AUDIT_LOGS,
        *[
            {"audit_id": str(days), "accessed_at": ago(days=days)}
            for days in (0, 0, 1, 2)
        ],
    )
    for failure_point in append_failure_points(AUDIT_LOGS):
        with failure_point:
            security.record_access(events, warehouse)
    security.record_access(events, warehouse)
    assert values(warehouse.read(AUDIT_LOGS), "audit_id") == ["0", "1", "2"]


def test_retried_read_is_logged_once_across_date_boundary(warehouse):
    tables = {"costs": make_df(PROJECT_COSTS, {}, {})}
    grants = make_df(schemas.USER_PERMISSIONS, {})
    for failure_point in append_failure_points(AUDIT_LOGS):
        with failure_point:
            security.audited_read(tables, grants, warehouse, "ann", NOW, "the-read")
    security.audited_read(tables, grants, warehouse, "ann", ago(hours=-3), "the-read")
    assert values(warehouse.read(AUDIT_LOGS), "accessed_at") == [NOW, NOW]


@pytest.mark.parametrize(
    "spec",
    [schemas.MONITORING_ALERTS, schemas.HEALTH_REPORTS],
    ids=lambda spec: spec.name,
)
def test_health_report_and_alerts_are_idempotent_per_run_time_when_inputs_change(
    warehouse, spec
):
    before, after = (
        InMemoryTables(project_costs=make_daily_cost_rows(project, [2000, 1]))
        for project in ("seen", "later")
    )
    for failure_point in append_failure_points(spec):
        with failure_point:
            monitor_health(before, warehouse, NOW)
    run = monitor_health(after, warehouse, NOW)
    assert (
        values(warehouse.read(schemas.MONITORING_ALERTS), "subject")
        == values(run.alerts, "subject")
        == ["seen"]
    )
    assert values(
        warehouse.read(schemas.HEALTH_REPORTS), "high_cost_projects.project_id"
    ) == [["seen"]]
