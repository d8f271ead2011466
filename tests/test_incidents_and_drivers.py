"""Test incidents, cost drivers and the as-of join, with and without splitting groups across partitions."""

import random

import pytest

from spendlens.operators.cost_drivers import compute_cost_drivers
from spendlens.operators.incidents import find_failure_incidents
from spendlens.operators.skew import SMALL_GROUP_ROWS, as_of_join
from spendlens.session import using_settings
from spendlens.sources.schemas import ANOMALIES, PROJECT_COSTS, RUN_LOGS
from tests.factories import ago, day, make_df, values


@pytest.fixture(params=[SMALL_GROUP_ROWS, 2], ids=["whole groups", "spread groups"])
def group_rows(request, spark):
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with using_settings(spark, shuffle_conf):
        yield request.param


def test_incident_spans_first_failure_to_next_success(group_rows):
    history = [
        ("a", 90, "success"),
        *[("b", 80, "failed")] * 2,
        *[("c", 70, "partial"), ("d", 60, "SUCCESS"), ("e", 55, None)],
        *[
            ("f", 50, "failed"),
            ("g", 45, "failed"),
            ("h", 39.5, "success"),
            ("i", 30, "success"),
        ],
        *[
            ("Z", 20, "failed"),
            ("j", 20, "success"),
            ("é", 20, "failed"),
            ("k", 10, "failed"),
        ],
    ]
    runs = [
        {
            "log_id": log_id,
            "start_time": ago(seconds=age),
            "status": status,
            "error_message": {"b": "disk"}.get(log_id),
        }
        for log_id, age, status in history
    ]
    logs = make_df(
        RUN_LOGS, *reversed(runs), {"pipeline_name": "other", "status": "success"}
    )
    assert values(find_failure_incidents(logs, group_rows)) == [
        ("load", "Z", ago(seconds=20), None, 1, ago(seconds=20), 0),
        ("load", "b", ago(seconds=80), "disk", 3, ago(seconds=39.5), 40.5),
        ("load", "é", ago(seconds=20), None, 2, None, None),
    ]


def test_drivers_are_ranked_by_change_from_mean_over_project_days_with_costs(
    group_rows,
):
    spend = [
        *[
            ("grown", 0, 6),
            ("grown", 0, 6),
            ("grown", -1, 4),
            ("grown", -8, 999),
            ("grown", 1, 999),
        ],
        *[("gone", -7, 20), ("unpriced", -3, None), (None, 0, 1), (None, -1, -0.01)],
    ]
    costs = make_df(
        PROJECT_COSTS,
        *[
            {"workspace_id": w, "usage_date": day(n), "total_cost": c}
            for w, n, c in spend
        ]
    )
    anomalies = make_df(
        ANOMALIES, {}, {}, {"project_id": "without costs", "usage_date": day(-5)}
    )
    drivers = compute_cost_drivers(anomalies, costs, small_group_rows=group_rows)
    assert values(
        drivers,
        "workspace_id",
        "day_cost",
        "baseline_cost",
        "cost_change",
        "driver_rank",
    ) == [
        (None, 1, -0.01, 1.01, 3),
        ("gone", 0, 10, -10, 1),
        ("grown", 12, 2, 10, 1),
    ]


def test_empty_tables_have_no_incidents_and_no_drivers():
    assert find_failure_incidents(make_df(RUN_LOGS)).isEmpty()
    assert compute_cost_drivers(
        make_df(ANOMALIES), make_df(PROJECT_COSTS, {"total_cost": 1})
    ).isEmpty()


def test_as_of_join_matches_brute_force_lookup(spark, group_rows):
    rng = random.Random(1)
    keys = ["hot", "hot", "hot", "rare", None]
    times = [None, *range(20)]
    rows = [(row_id, rng.choice(keys), rng.choice(times)) for row_id in range(150)]
    history = [
        (rng.choice(keys), rng.choice(times), rng.randrange(100)) for _ in range(25)
    ]

    def get_value_as_of(key, time):
        entries = [
            entry
            for entry in history
            if None not in (time, *entry) and entry[0] == key and entry[1] <= time
        ]
        return max(entries)[2] if entries else None

    joined = as_of_join(
        spark.createDataFrame(rows, "number INT, key STRING, time INT"),
        spark.createDataFrame(history, "key STRING, time INT, value INT"),
        ["key"],
        "time",
        "value",
        group_rows,
    )
    assert values(joined, "number", "value") == [
        (row_id, get_value_as_of(key, time)) for row_id, key, time in rows
    ]
