"""Tests that catalog views return the same rows as their report queries when read from other sessions."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import SparkSession

from spendlens import views
from spendlens.plans.admin import grant_access, revoke_access
from spendlens.plans.compaction import compact
from spendlens.plans.dashboards import VIEWS, store_views, stored_name
from spendlens.queries.defaults import TODAY
from spendlens.queries.index import all_queries
from spendlens.queries.security_sql import has_access_sql
from spendlens.session import acting_as
from spendlens.sources import Snapshot, Warehouse
from spendlens.sources.schemas import PROJECT_COSTS, PROTECTED_TABLES, USER_PERMISSIONS
from spendlens.views.controls import DASHBOARD_CONTROLS, REPORT_CONTROLS
from tests.awkward import USERS
from tests.comparison import assert_matches_sql
from tests.factories import (
    InMemoryTables,
    make_daily_cost_rows,
    day,
    make_df,
    records,
    values,
)
from tests.faults import stopping_mid_overwrite
from tests.test_queries import SQL_STATEMENTS


@pytest.fixture(scope="module")
def database(spark, awkward_dir) -> str:
    warehouse = Warehouse.scratch(spark).load(
        Snapshot(spark, awkward_dir), *views.DASHBOARD_TABLES, USER_PERMISSIONS
    )
    assert views.create_dashboard_views(warehouse, TODAY) == sorted(DASHBOARD_CONTROLS)
    assert views.create_report_views(warehouse) == sorted(REPORT_CONTROLS)
    views.override_today(warehouse, TODAY)
    views.create_secured_views(warehouse)
    return warehouse.database


@pytest.mark.parametrize("name", [*DASHBOARD_CONTROLS, *REPORT_CONTROLS])
def test_view_matches_query_rows_and_columns(spark, awkward_dir, database, name):
    view_df = spark.newSession().sql(f"SELECT * FROM {database}.{name}")
    assert view_df.columns == all_queries()[name](spark, awkward_dir).columns
    assert_matches_sql(records(view_df), SQL_STATEMENTS[name], awkward_dir)


def test_views_reflect_table_changes_and_recreating_only_updates_as_of_date(
    spark, warehouse
):
    costs_table = warehouse.table(PROJECT_COSTS)
    view_name = f"{warehouse.database}.compute_breakdown"
    costs_table.append(
        make_df(PROJECT_COSTS, *make_daily_cost_rows("p", [1, 2], last_day=-6))
    )
    views.create_dashboard_views(warehouse, TODAY)
    reader_session = spark.newSession()

    def read_totals() -> list:
        return [
            values(session.table(view_name), "total_cost")
            for session in (reader_session, spark.newSession())
        ]

    assert read_totals() == [[3], [3]]
    costs_table.append(
        make_df(PROJECT_COSTS, *make_daily_cost_rows("p", [10, 20], last_day=-5))
    )
    assert read_totals() == [[33], [33]]
    with stopping_mid_overwrite(PROJECT_COSTS):
        compact(costs_table)
    assert read_totals() == [[33], [33]]
    compact(warehouse.table(PROJECT_COSTS))
    assert read_totals() == [[33], [33]]

    views.create_dashboard_views(warehouse, day(1))
    assert read_totals() == [[32], [32]]
    assert values(costs_table.read(), "total_cost") == [1, 2, 10, 20]


def test_undated_views_use_current_date_or_override_and_prune_partitions(
    spark, warehouse, capsys
):
    today = datetime.now(UTC).date()
    view_name = f"{warehouse.database}.compute_breakdown"
    rows = [
        {"usage_date": today - timedelta(days=days), "total_cost": days}
        for days in (1, 6, 9, 40)
    ]
    views.create_dashboard_views(
        warehouse.load(InMemoryTables(project_costs=rows), PROJECT_COSTS)
    )
    reader_session = spark.newSession()
    view_ddl = spark.sql(f"SHOW CREATE TABLE {view_name}").first()
    assert values(reader_session.table(view_name), "total_cost") == [7]
    reader_session.table(view_name).explain()
    assert "InMemoryFileIndex(2 paths)" in capsys.readouterr().out

    views.override_today(warehouse, today - timedelta(days=2))
    assert spark.sql(f"SHOW CREATE TABLE {view_name}").first() == view_ddl
    views.create_dashboard_views(warehouse)
    assert values(reader_session.table(view_name), "total_cost") == [16]
    views.override_today(warehouse, None)
    assert values(reader_session.table(view_name), "total_cost") == [7]


@pytest.mark.parametrize(
    "number", range(4), ids=[spec.name for spec in PROTECTED_TABLES]
)
def test_secured_view_applies_row_level_security_and_keeps_all_columns(
    spark, awkward_dir, database, number
):
    spec = PROTECTED_TABLES[number]
    for user in [*USERS[number::4], "nobody"]:
        with acting_as(spark, user):
            view_df = spark.newSession().table(f"{database}.{views.secured_name(spec)}")
            access_predicate = has_access_sql(f"'{user}'", "t.project_id")
            assert_matches_sql(
                records(view_df),
                f"FROM {spec.name} t WHERE {access_predicate}",
                awkward_dir,
            )
    assert view_df.columns == list(spec.columns)


def test_grants_and_revokes_apply_to_open_session_despite_interrupted_write(
    spark, warehouse
):
    tables = InMemoryTables(
        project_costs=[{"project_id": project_id} for project_id in "ppqr"],
        user_permissions=[
            {"user_id": "root", "project_id": None, "permission_level": "admin"},
            {},
            {},
        ],
    )
    views.create_secured_views(warehouse.load(tables, PROJECT_COSTS, USER_PERMISSIONS))

    def get_visible_projects(
        user: str, session: SparkSession = spark.newSession()
    ) -> str:
        with acting_as(spark, user):
            return "".join(
                values(
                    session.table(f"{warehouse.database}.secured_project_costs"),
                    "project_id",
                )
            )

    assert [get_visible_projects(user) for user in ("root", "ann", "bo")] == [
        "ppqr",
        "pp",
        "",
    ]
    grant_access(warehouse, "ann", "q", caller="root")
    assert get_visible_projects("ann") == "ppq"
    with stopping_mid_overwrite(USER_PERMISSIONS):
        revoke_access(warehouse, "ann", "p", caller="root")
    assert [get_visible_projects(user) for user in ("root", "ann")] == ["ppqr", "q"]
    warehouse.table(USER_PERMISSIONS).append(
        make_df(USER_PERMISSIONS, {"project_id": "r"})
    )
    assert (
        get_visible_projects("ann") == "qr"
        and spark.sql("SELECT current_user()").first()[0] != "ann"
    )


def test_report_can_be_both_materialised_and_a_catalog_view(spark, warehouse):
    names = [*map(stored_name, VIEWS), *DASHBOARD_CONTROLS, *REPORT_CONTROLS]
    assert len(names) == len(set(names))
    warehouse.load(
        InMemoryTables(project_costs=make_daily_cost_rows("p", [1])), PROJECT_COSTS
    )
    store_views(warehouse, TODAY, ["cost_trends"])
    views.create_report_views(warehouse, TODAY)
    store_views(warehouse, TODAY, ["cost_trends"])
    warehouse.table(PROJECT_COSTS).append(
        make_df(PROJECT_COSTS, *make_daily_cost_rows("q", [2]))
    )
    reader_session = spark.newSession()
    assert values(
        reader_session.table(f"{warehouse.database}.stored_cost_trends"), "project_id"
    ) == ["p"]
    assert values(
        reader_session.table(f"{warehouse.database}.cost_trends"), "project_id"
    ) == ["p", "q"]
