"""Tests that SQL queries running concurrently with a table rewrite either return complete results or fail."""

import threading
import time
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from spendlens.plans.compaction import compact
from spendlens.session import using_settings
from spendlens.sources import Table, Warehouse, catalog
from spendlens.sources.schemas import PROJECT_COSTS
from spendlens.sources.staging import GRACE_SETTING, get_reader_grace_seconds
from tests.factories import InMemoryTables, make_daily_cost_rows, values
from tests.faults import run_with_fault


@pytest.fixture
def costs(warehouse) -> Table:
    return warehouse.load(
        InMemoryTables(project_costs=make_daily_cost_rows("p", [1, 2])), PROJECT_COSTS
    ).table(PROJECT_COSTS)


@pytest.fixture
def waiting_removals(spark):
    """Enable a grace period for staged copies and capture their cleanup callbacks for the test to invoke."""
    cleanup_callbacks = []

    def capture_timer(timer: threading.Timer) -> None:
        cleanup_callbacks.append(lambda: timer.function(*timer.args))

    with using_settings(spark, {GRACE_SETTING: "3600"}), patch.object(
        threading.Timer, "start", capture_timer
    ):
        yield cleanup_callbacks


def test_staged_copy_remains_readable_after_rewrite_completes(
    spark, costs, waiting_removals
):
    partition_locations = []
    original_show_copy = Table.show_copy

    def capture_partition_locations(table: Table, staged_copy):
        days = original_show_copy(table, staged_copy)
        for day in days:
            metadata_df = spark.sql(
                f"DESCRIBE EXTENDED {table.name} {catalog.partition(table.spec, day)}"
            )
            partition_locations.append(
                metadata_df.filter("col_name = 'Location'").first().data_type
            )
        return days

    with patch.object(Table, "show_copy", capture_partition_locations):
        compact(costs)
    assert all("/staged/" in location for location in partition_locations)
    assert values(
        spark.newSession().read.parquet(*partition_locations), "total_cost"
    ) == [1, 2]
    waiting_removals.pop()()
    assert not costs.staging.names() and values(
        spark.newSession().table(costs.name), "total_cost"
    ) == [1, 2]


def test_staged_copy_in_grace_period_does_not_revert_later_writes_if_cleanup_crashes(
    spark, warehouse, costs, waiting_removals
):
    compact(costs)
    costs.delete_where(F.col("total_cost") == 1)
    for step in range(2):
        assert run_with_fault(waiting_removals[0], step, for_good=True)
        restarted_warehouse = Warehouse(
            spark, warehouse.root.path, f"{warehouse.database}_{step}"
        )
        assert values(
            restarted_warehouse.table(PROJECT_COSTS).read(), "total_cost"
        ) == [2]


def test_staged_copy_is_deleted_after_grace_period(spark, costs):
    with using_settings(spark, {GRACE_SETTING: "0.2"}):
        compact(costs)
    deadline = time.monotonic() + 30
    while costs.staging.names() and time.monotonic() < deadline:
        assert values(costs.read(), "total_cost") == [1, 2]
    assert not costs.staging.names()


def test_scratch_warehouse_deletes_staged_copies_immediately(spark, waiting_removals):
    table = (
        Warehouse.scratch(spark)
        .load(InMemoryTables(project_costs=[{}]), PROJECT_COSTS)
        .table(PROJECT_COSTS)
    )
    compact(table)
    assert not waiting_removals and not table.staging.names()


@pytest.mark.parametrize(
    ("master", "kind", "seconds"),
    [("local[2]", "in-memory", 0), ("local[2]", "hive", 60), ("yarn", "in-memory", 60)],
)
def test_grace_period_applies_when_concurrent_readers_are_possible(
    master, kind, seconds
):
    spark_context = SimpleNamespace(master=master)
    conf = {"spark.sql.catalogImplementation": kind}
    assert (
        get_reader_grace_seconds(SimpleNamespace(sparkContext=spark_context, conf=conf))
        == seconds
    )
