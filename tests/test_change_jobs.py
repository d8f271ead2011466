"""Tests for the change-tracking jobs: cost changes, status changes, incremental summaries and health history."""

from functools import partial

import pytest

from spendlens.cli import main
from spendlens.operators.cost_changes import compare_costs
from spendlens.operators.cost_reports import daily_summary, weekly_summary
from spendlens.operators.monitoring import health_history
from spendlens.plans.costs import refresh_costs_with_changes
from spendlens.plans.schedule import ScheduledRun
from spendlens.plans.statuses import apply_status_changes
from spendlens.plans.summaries import refresh_summaries_incrementally
from spendlens.queries.defaults import NOW, TODAY, VENDOR
from spendlens.sources import schemas
from tests.factories import InMemoryTables, ago, day, make_df, values
from tests.faults import stopping_at, stopping_mid_overwrite

ADVICE = schemas.RECOMMENDATIONS.name
ANOMALIES = schemas.ANOMALIES.name


def test_compare_costs_uses_null_safe_equality():
    def make_costs_df(*costs: tuple):
        return make_df(
            schemas.PROJECT_COSTS,
            *[{"cluster_id": cluster, "total_cost": cost} for cluster, cost in costs],
        )

    old_df = make_costs_df(
        (None, 1), (None, 1), ("unpriced", None), ("priced", None), ("gone", None)
    )
    new_df = make_costs_df((None, 2), ("unpriced", None), ("priced", 0), ("", None))
    assert dict(values(compare_costs(old_df, new_df), "cluster_id", "change_type")) == {
        None: None,
        "unpriced": None,
        "priced": "update",
        "gone": "delete",
        "": "insert",
    }


@pytest.mark.parametrize(
    "stop",
    [
        partial(stopping_at, schemas.COST_CHANGES, "append"),
        partial(stopping_mid_overwrite, schemas.PROJECT_COSTS),
    ],
    ids=["before the changes are recorded", "while the costs are overwritten"],
)
def test_cost_changes_are_recorded_exactly_once_after_recovery(warehouse, stop):
    def make_cost_row(cluster: str, amount: int, day_offset: int = 0) -> dict:
        amounts = {"dbu_cost": amount, "infra_cost": 0, "total_cost": amount}
        return {
            "cluster_id": cluster,
            "usage_date": day(day_offset),
            "compute_type": "Jobs",
            **amounts,
        }

    stored_rows = [
        make_cost_row("same", 1),
        make_cost_row("restated", 5),
        make_cost_row("removed", 3, -7),
        make_cost_row("older", 4, -8),
    ]
    feeds = InMemoryTables(
        workspace_config=[{}],
        billing_usage=[{"cluster_id": c} for c in ("same", "restated", "added")],
    )
    warehouse.load(InMemoryTables(project_costs=stored_rows), schemas.PROJECT_COSTS)
    with stop():
        refresh_costs_with_changes(feeds, warehouse, TODAY, VENDOR, now=ago(hours=1))
    ScheduledRun(feeds, warehouse, VENDOR, NOW, record_changes=True).run(
        ["cost_refresh"]
    )

    changes_df = warehouse.read(schemas.COST_CHANGES)
    assert values(
        changes_df,
        "cluster_id",
        "change_type",
        "old_total_cost",
        "new_total_cost",
        "changed_at",
    ) == [
        ("added", "insert", None, 1, ago(hours=1)),
        ("removed", "delete", 3, None, ago(hours=1)),
        ("restated", "update", 5, 1, ago(hours=1)),
    ]
    costs = values(warehouse.read(schemas.PROJECT_COSTS), "cluster_id", "total_cost")
    assert costs == [("added", 1), ("older", 4), ("restated", 1), ("same", 1)]


def test_mixed_batch_is_applied_exactly_once_and_reports_invalid_changes(
    spark, warehouse
):
    findings = InMemoryTables(
        anomalies=[
            {"anomaly_id": "a", "status": "open"},
            {"anomaly_id": "b", "status": "Odd"},
        ],
        optimization_recommendations=[
            {
                "recommendation_id": rec_id,
                "status": "implemented",
                "implemented_at": ago(days=9),
            }
            for rec_id in "xyz"
        ],
    )
    warehouse.load(findings, schemas.ANOMALIES, schemas.RECOMMENDATIONS)
    expected_outcomes = {
        ("1", ANOMALIES, "a", "resolved", ago(hours=1)): "accepted",
        ("2", ANOMALIES, "a", "acknowledged", ago(hours=1)): "accepted",
        ("3", ANOMALIES, "a", "dismissed", NOW): "unknown_status",
        ("4", ANOMALIES, "b", None, NOW): "unknown_status",
        ("5", ANOMALIES, "x", "resolved", NOW): "unknown_finding",
        ("6", None, None, "resolved", None): "unknown_finding",
        ("7", ADVICE, "x", "implemented", NOW): "accepted",
        ("8", ADVICE, "y", "dismissed", NOW): "accepted",
    }
    batch_df = spark.createDataFrame(
        [*expected_outcomes] * 2, schemas.STATUS_CHANGES.schema
    )
    with stopping_mid_overwrite(schemas.RECOMMENDATIONS):
        apply_status_changes(warehouse, batch_df)
    actual_outcomes = values(apply_status_changes(warehouse, batch_df))
    assert actual_outcomes == [
        (*change, outcome) for change, outcome in expected_outcomes.items()
    ]
    assert values(warehouse.read(schemas.STATUS_CHANGE_OUTCOMES)) == actual_outcomes
    assert values(warehouse.read(schemas.ANOMALIES), "anomaly_id", "status") == [
        ("a", "acknowledged"),
        ("b", "Odd"),
    ]
    assert values(
        warehouse.read(schemas.RECOMMENDATIONS),
        "recommendation_id",
        "status",
        "implemented_at",
    ) == [
        ("x", "implemented", NOW),
        ("y", "dismissed", None),
        ("z", "implemented", ago(days=9)),
    ]


def test_late_arriving_batch_does_not_overwrite_newer_status(
    spark, warehouse, tmp_path
):
    warehouse.load(
        InMemoryTables(anomalies=[{"anomaly_id": "a", "status": "open"}]),
        schemas.ANOMALIES,
    )
    batches = [
        [("2", ANOMALIES, "a", "resolved", NOW)],
        [("1", ANOMALIES, "a", "acknowledged", ago(days=2))],
        [],
    ]
    for batch_id, batch in enumerate(batches):
        spark.createDataFrame(batch, schemas.STATUS_CHANGES.schema).write.parquet(
            f"{tmp_path}/{batch_id}"
        )
        main(
            f"apply-changes --warehouse {warehouse.root.path} --changes {tmp_path}/{batch_id}".split(),
            spark,
        )
    assert values(warehouse.read(schemas.ANOMALIES), "status") == ["resolved"]


def test_incremental_summaries_catch_up_after_failed_refresh(warehouse):
    costs_table = warehouse.table(schemas.PROJECT_COSTS)

    def append_costs(days_ago: int, *day_offsets: int) -> None:
        rows = [
            {"usage_date": day(n), "total_cost": 1, "updated_at": ago(days=days_ago)}
            for n in day_offsets
        ]
        costs_table.append(make_df(schemas.PROJECT_COSTS, *rows))

    append_costs(5, -91, -90, -20, -8)
    refresh_summaries_incrementally(warehouse, ago(days=2))
    append_costs(1, -8)
    costs_table.drop_days([day(-20)])
    with stopping_at(schemas.WEEKLY_SUMMARY, "replace"):
        refresh_summaries_incrementally(warehouse, ago(days=1))
    append_costs(0, 0)
    assert refresh_summaries_incrementally(warehouse, NOW) == 2
    assert values(warehouse.read(schemas.DAILY_SUMMARY)) == values(
        daily_summary(costs_table.read())
    )
    assert values(warehouse.read(schemas.WEEKLY_SUMMARY)) == values(
        weekly_summary(costs_table.read(), TODAY)
    )


def test_previous_status_comes_from_latest_report_of_previous_day(spark):
    def make_report(hours_ago: int, **statuses: str) -> tuple:
        return ago(hours=hours_ago), [
            (name, status, 1.0, 1, 0, None, None) for name, status in statuses.items()
        ]

    reports = [
        make_report(96),
        make_report(72, load="critical"),
        make_report(30, load="healthy", price="healthy"),
        make_report(24, load="warning"),
        make_report(0, load="healthy", price="warning"),
    ]
    reports_df = spark.createDataFrame(
        reports,
        f"generated_at TIMESTAMP, runs {schemas.HEALTH_REPORTS.columns['runs']}",
    )
    history_df = health_history(reports_df)
    assert history_df.count() == 6
    with_previous_df = history_df.filter("previous_status IS NOT NULL")
    assert values(
        with_previous_df, "generated_at", "pipeline_name", "previous_status"
    ) == [(NOW, "load", "warning")]


def test_create_views_command_requires_persistent_metastore(spark, warehouse):
    with pytest.raises(SystemExit, match="metastore"):
        main(["create-views", "--warehouse", warehouse.root.path], spark)
