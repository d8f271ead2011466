"""End-to-end tests that invoke the CLI as a deployment would."""

import pytest

from spendlens.cli import main
from spendlens.queries.defaults import NOW, VENDOR
from spendlens.sources import Warehouse, schemas
from spendlens.streaming.monitoring import LIVE_COST_ALERTS
from tests.factories import InMemoryTables, ago, make_daily_cost_rows, values


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    tables = InMemoryTables(
        workspace_config=[{}],
        billing_usage=[{"usage_quantity": 7, "last_activity_time": ago(days=2)}],
        project_costs=make_daily_cost_rows("p", [2000], last_day=-10),
        user_permissions=[{"user_id": "root", "permission_level": "admin"}],
        access_requests=[{"requested_by": "root", "target_user": "ann"}],
    )
    for spec in schemas.SNAPSHOT_TABLES:
        tables.read(spec).write.parquet(str(snapshot_dir / f"{spec.name}.parquet"))
    return snapshot_dir


def test_daily_workflow_end_to_end(spark, data, tmp_path):
    now_option = f"--now {NOW.isoformat()}"
    for command in [
        f"setup --data {data}",
        f"run --data {data} --vendor {VENDOR} {now_option} --jobs cost_refresh",
        f"summarise {now_option}",
        f"advise --data {data} {now_option}",
        "compact",
        f"publish {now_option} --views dashboard_regions",
        f"backfill --data {data} --vendor {VENDOR} {now_option}",
        f"track-permissions --data {data}",
        f"apply-requests --data {data}",
        f"security-alerts {now_option}",
        f"security-maintenance {now_option}",
        f"stream cost-alerts --inbox {data}/project_costs.parquet",
        f"export-bi --exports {tmp_path}/exports {now_option}",
        f"export-csv --exports {tmp_path}/exports",
    ]:
        main([*command.split(), "--warehouse", f"{tmp_path}/live"], spark)
    main(
        [
            "import-csv",
            "--exports",
            f"{tmp_path}/exports",
            "--warehouse",
            f"{tmp_path}/copy",
        ],
        spark,
    )

    live = Warehouse(spark, f"{tmp_path}/live")
    imported = Warehouse(spark, f"{tmp_path}/copy")
    assert values(live.read(schemas.DAILY_SUMMARY), "total_cost") == [7, 2000]
    assert values(live.read(schemas.RECOMMENDATIONS), "recommendation_type") == [
        "cluster_termination"
    ]
    assert values(live.read(schemas.USER_PERMISSIONS), "user_id") == ["ann", "root"]
    assert values(live.read(schemas.PERMISSION_HISTORY), "user_id", "changed_by") == [
        ("ann", "root"),
        ("root", None),
    ]
    assert values(live.read(schemas.SECURITY_ALERTS), "alert_type") == [
        "excessive_permissions"
    ]
    assert values(live.read(LIVE_COST_ALERTS), "daily_cost") == [2000]
    assert values(
        spark.read.parquet(f"{tmp_path}/exports/bi_project_costs"), "total_cost"
    ) == [7, 2000]
    assert values(imported.read(schemas.PROJECT_COSTS)) == values(
        live.read(schemas.PROJECT_COSTS)
    )


def test_warehouse_rate_card_takes_precedence_over_snapshot(spark, data, warehouse):
    warehouse.load(
        InMemoryTables(workspace_config=[{"dbu_rate_jobs": 10}]),
        schemas.WORKSPACE_CONFIG,
    )
    main(
        f"etl --data {data} --vendor {VENDOR} --now {NOW.date()} --warehouse {warehouse.root.path}".split(),
        spark,
    )
    assert values(warehouse.read(schemas.COST_ROLLUP), "dbu_cost") == [70]


def test_query_uses_now_option(spark, data, tmp_path):
    main(
        f"query compute_breakdown --data {data} --now 2025-09-21 --output {tmp_path}/out".split(),
        spark,
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "total_cost") == [2000]


def test_query_uses_user_option_and_rejects_unsupported_options(spark, data, tmp_path):
    main(
        f"query visible_cost_rows --data {data} --user root --output {tmp_path}/out".split(),
        spark,
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
    with pytest.raises(SystemExit, match="takes no vendor"):
        main(f"query visible_cost_rows --data {data} --vendor other".split(), spark)


def test_set_status_reads_decisions_from_parquet_directory(spark, warehouse, tmp_path):
    warehouse.load(
        InMemoryTables(security_alerts=[{"alert_id": "a", "status": "open"}]),
        schemas.SECURITY_ALERTS,
    )
    spark.sql(
        "SELECT 'a' AS id, 'resolved' AS status, now() AS decided_at"
    ).write.parquet(f"{tmp_path}/decisions")
    command = f"set-status security-alerts --decisions {tmp_path}/decisions --warehouse {warehouse.root.path}"
    main(command.split(), spark)
    assert values(warehouse.read(schemas.SECURITY_ALERTS), "status") == ["resolved"]
