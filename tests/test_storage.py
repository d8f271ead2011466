"""Tests for table storage: file layout, write operations, and crash recovery."""

import json
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from math import ceil
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendlens.plans.admin import log_access
from spendlens.plans.compaction import compact
from spendlens.plans.exports import export_csv, export_for_bi, load_csv
from spendlens.queries.defaults import TODAY
from spendlens.sources import Table, Warehouse
from spendlens.sources.exports import read_csv
from spendlens.sources.schemas import (
    ANOMALIES,
    AUDIT_LOGS,
    PROJECT_COSTS,
    REJECTED_ROWS,
    SECURITY_ALERTS,
    USER_PERMISSIONS,
)
from spendlens.sources.snapshot import read_charge_export
from tests.awkward import TEXTS
from tests.factories import (
    InMemoryTables,
    ago,
    make_arrow_table,
    make_daily_cost_rows,
    day,
    make_df,
    records,
    values,
)
from tests.faults import stopping_at, stopping_mid_overwrite


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def files(table: Table, day_offset: int) -> set[Path]:
    return set(
        local(table.path).glob(f"{table.spec.day_column}={day(day_offset)}/*.parquet")
    )


def test_warehouse_rejects_directory_with_unrelated_contents(spark, tmp_path):
    (tmp_path / "project_costs").mkdir()
    with pytest.raises(ValueError, match="folder of its own"):
        Warehouse(spark, str(tmp_path))


def test_warehouse_rejects_database_with_different_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.database)


def test_new_catalog_discovers_existing_tables_and_expires_partitions(spark, tmp_path):
    root = str(tmp_path / "it's a folder")
    Warehouse(spark, root).table(PROJECT_COSTS).append(
        make_df(PROJECT_COSTS, *make_daily_cost_rows("p", [1, 2, 3]))
    )
    table = Warehouse(spark, root, "reopened").table(PROJECT_COSTS)
    table.expire(before=day(-1))
    assert values(spark.table("reopened.project_costs"), "total_cost") == [2, 3]
    assert files(table, -1) and not files(table, -2)


def test_omitted_columns_use_defaults_in_sql_and_dataframe_writes(spark, warehouse):
    table = warehouse.table(SECURITY_ALERTS)
    spark.sql(f"INSERT INTO {table.name} (alert_id) VALUES ('by-sql')")
    table.append(make_df(SECURITY_ALERTS, {}).drop("severity", "status", "created_at"))
    assert (
        values(table.read().filter("created_at IS NOT NULL"), "severity", "status")
        == [("medium", "open")] * 2
    )


def test_replace_clears_target_partitions_without_new_rows_and_preserves_others(
    warehouse,
):
    table = warehouse.table(PROJECT_COSTS)
    assert (
        table.append(make_df(PROJECT_COSTS, *make_daily_cost_rows("p", [1, 2, 3]))) == 3
    )
    oldest_files = files(table, -2)
    assert (
        table.replace(make_df(PROJECT_COSTS, {"total_cost": 9}), [day(-1), day(0)]) == 1
    )
    assert values(table.read(), "total_cost") == [1, 9]
    assert files(table, -2) == oldest_files and not files(table, -1)


def test_null_date_partition_can_be_read_and_replaced(spark, warehouse):
    table = warehouse.table(REJECTED_ROWS)
    null_date_df = spark.range(1).selectExpr(
        *[f"NULL AS {name}" for name in REJECTED_ROWS.columns]
    )
    for _ in range(2):
        table.replace(null_date_df)
    assert table.days() == {None} and table.read([None]).count() == 1
    table.replace(null_date_df.limit(0))
    assert table.read().isEmpty()


def test_read_since_prunes_partitions_derived_from_timestamp(warehouse, capsys):
    warehouse.table(AUDIT_LOGS).append(
        make_df(AUDIT_LOGS, *[{"accessed_at": ago(hours=h)} for h in (23, 23.01)])
    )
    today_df = warehouse.read(AUDIT_LOGS, since=day(0))
    today_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(access_day" in capsys.readouterr().out
    assert values(today_df, "accessed_at") == [ago(hours=23)]


def test_upsert_matches_null_keys_and_supports_deletes(warehouse):
    table = warehouse.table(PROJECT_COSTS)
    key = ["usage_date", "cluster_id"]
    existing = [(0, None, 1), (0, "kept", 2), (-1, "withdrawn", 3)]
    changes = [(0, None, 10), (0, "added", 20), (-1, "withdrawn", 0)]
    for rows in (existing, changes, changes):
        batch = make_df(
            PROJECT_COSTS,
            *[
                {"usage_date": day(d), "cluster_id": c, "total_cost": t}
                for d, c, t in rows
            ],
        )
        table.upsert(batch, key, keep=F.col("total_cost") > 0)
    assert values(table.read(), "cluster_id", "total_cost") == [
        (None, 10),
        ("added", 20),
        ("kept", 2),
    ]
    assert table.days() == {day(0)} and not table.staging.names()


@pytest.mark.parametrize(
    "spec", [ANOMALIES, SECURITY_ALERTS], ids=["partitioned", "unpartitioned"]
)
def test_interrupted_overwrite_loses_no_rows(warehouse, spec):
    warehouse.table(spec).append(
        make_df(spec, {"status": "resolved"}, {"status": None}, {"status": "open"})
    )
    with stopping_mid_overwrite(spec):
        warehouse.table(spec).delete_where(F.col("status") == "resolved")
    warehouse.table(spec).append(make_df(spec, {"status": "later"}))
    assert values(warehouse.table(spec).read(), "status") == [None, "later", "open"]


def test_read_returns_all_rows_after_interrupted_compaction(spark, warehouse):
    warehouse.table(PROJECT_COSTS).append(
        make_df(PROJECT_COSTS, *make_daily_cost_rows("p", [1, 2, 3]))
    )
    with stopping_mid_overwrite(PROJECT_COSTS):
        compact(warehouse.table(PROJECT_COSTS), days=[day(-1), day(0)])
    reader = Warehouse(spark, warehouse.root.path, f"{warehouse.database}_reader")
    assert values(reader.read(PROJECT_COSTS), "total_cost") == [1, 2, 3]
    assert values(reader.read(PROJECT_COSTS, since=day(0)), "total_cost") == [3]


class FailingTables(InMemoryTables):
    """In-memory tables whose DataFrames fail only when an action evaluates them."""

    def read(self, spec, since=None):
        return (
            super()
            .read(spec, since)
            .repartition(2)
            .filter("assert_true(spark_partition_id() < 0) IS NULL")
        )


def test_failed_export_preserves_previous_export(spark, warehouse):
    valid = InMemoryTables(project_costs=[{"project_id": "kept"}])
    failing = FailingTables(project_costs=[{}])
    bi_export = export_for_bi(valid, warehouse, TODAY)
    csv_dirs = export_csv(valid, warehouse, [PROJECT_COSTS])
    with pytest.raises(Exception, match="is not true"):
        export_for_bi(failing, warehouse, TODAY)
    with pytest.raises(Exception, match="is not true"):
        export_csv(failing, warehouse, [PROJECT_COSTS])
    assert values(spark.read.parquet(bi_export.path), "project_id") == ["kept"]
    assert values(
        read_csv(spark, csv_dirs[PROJECT_COSTS], PROJECT_COSTS), "project_id"
    ) == ["kept"]


def test_concurrent_appends_write_all_rows(warehouse):
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda i: log_access(warehouse, "cost_review", "table", f"{i:02d}"),
                range(24),
            )
        )
    assert values(warehouse.read(AUDIT_LOGS), "resource_id") == [
        f"{i:02d}" for i in range(24)
    ]
    assert not warehouse.table(AUDIT_LOGS).incoming.names()


def test_incomplete_staging_copy_is_not_published(warehouse):
    table = warehouse.table(USER_PERMISSIONS)
    table.append(make_df(USER_PERMISSIONS, {}, {}, {}))
    with stopping_at(USER_PERMISSIONS, "replace"):
        table.rewrite(table.read().repartition(3))
    max(
        local(table.staging.path).rglob("*.parquet"),
        key=lambda file: file.stat().st_size,
    ).unlink()
    assert warehouse.table(USER_PERMISSIONS).read().count() == 3


def test_append_ignores_committed_task_output_from_killed_job(warehouse):
    table = warehouse.table(USER_PERMISSIONS)
    orphaned_task_dir = (
        local(table.path) / "_temporary" / "0" / "task_202509302300_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(USER_PERMISSIONS, [{}]),
        orphaned_task_dir / "part-00000.parquet",
    )
    table.append_new(make_df(USER_PERMISSIONS, {}), ["user_id"])
    assert table.read().count() == 1


def test_parallel_table_load_preserves_session_config(spark, warehouse):
    original_conf = spark.conf.getAll
    warehouse.load(
        InMemoryTables(audit_logs=[{}], anomalies=[{}]),
        AUDIT_LOGS,
        ANOMALIES,
        USER_PERMISSIONS,
    )
    assert spark.conf.getAll == original_conf


def test_compaction_minimizes_file_count_and_sorts_by_project_despite_skew(warehouse):
    rng = Random(0)
    table = warehouse.table(PROJECT_COSTS)
    max_rows_per_file = 25
    sizes = {0: 42, -1: 25, -2: 3}
    projects = ["m"] * 10 + list("abcdefghijnopqrstuvw")
    for _ in range(3):
        rows = [
            {"usage_date": day(d), "project_id": rng.choice(projects)}
            for d in sizes
            for _ in range(sizes[d])
        ]
        table.append(make_df(PROJECT_COSTS, *rows))
    original_rows = values(table.read())
    with stopping_mid_overwrite(PROJECT_COSTS):
        compact(table, max_rows_per_file)
    compact(warehouse.table(PROJECT_COSTS), max_rows_per_file)

    assert values(table.read()) == original_rows
    for day_offset, size in sizes.items():
        ids_per_file = sorted(
            pq.read_table(file)["project_id"].to_pylist()
            for file in files(table, day_offset)
        )
        assert len(ids_per_file) == ceil(3 * size / max_rows_per_file)
        assert all(
            len(ids) <= max_rows_per_file and ids == sorted(ids) for ids in ids_per_file
        )
        assert all(
            prev_ids[-1] <= next_ids[0] for prev_ids, next_ids in pairwise(ids_per_file)
        )


def test_csv_export_round_trips_arbitrary_text_and_overwrites_previous_export(
    warehouse,
):
    rng = Random(0)
    fragments = [
        *filter(None, TEXTS),
        "\n",
        "\0",
        "\ufeff",
        "\u2028",
        "'",
        "\U0001f600",
    ]
    texts = [
        *TEXTS,
        *fragments,
        "x" * 100_000,
        *("".join(rng.choices(fragments, k=3)) for _ in range(600)),
    ]
    rows = [
        {
            "audit_id": text,
            "action": rng.choice(texts),
            "accessed_at": ago(microseconds=i),
        }
        for i, text in enumerate(texts)
    ]
    alerts = [{"status": text} for text in texts]
    export_csv(
        InMemoryTables(audit_logs=[{"audit_id": "earlier"}]), warehouse, [AUDIT_LOGS]
    )
    source = InMemoryTables(audit_logs=rows + rows[:5], security_alerts=alerts)
    load_csv(export_csv(source, warehouse, [AUDIT_LOGS, SECURITY_ALERTS]), warehouse)
    for spec in (AUDIT_LOGS, SECURITY_ALERTS):
        assert values(warehouse.read(spec)) == values(source.read(spec))


def test_load_csv_rejects_schema_mismatch_and_preserves_existing_rows(warehouse):
    warehouse.table(SECURITY_ALERTS).append(make_df(SECURITY_ALERTS, {}))
    csv_dirs = export_csv(
        InMemoryTables(user_permissions=[{}]), warehouse, [USER_PERMISSIONS]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_csv({SECURITY_ALERTS: csv_dirs[USER_PERMISSIONS]}, warehouse)
    assert warehouse.table(SECURITY_ALERTS).read().count() == 1


def test_read_charge_export_returns_same_records_for_json_and_csv(spark, tmp_path):
    record = {
        "usage_time": "2025-09-30",
        "resource_id": "a,b",
        "cost": 1.25,
        "tags": {"vendor": "v"},
    }
    (tmp_path / "charges.json").write_text(json.dumps(record))
    (tmp_path / "charges.csv").write_text(
        ",".join(record) + '\n2025-09-30,"a,b",1.25,"{""vendor"": ""v""}"\n'
    )
    for file_format in ("json", "csv"):
        charges = read_charge_export(
            spark, str(tmp_path / f"charges.{file_format}"), file_format
        )
        assert records(charges) == [record | {"tags": [("vendor", "v")]}]
