"""Test that recurring jobs skip irrelevant historical data without missing relevant rows."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from spendlens.operators import monitoring
from spendlens.plans.statuses import apply_status_changes, locate_findings
from spendlens.queries.defaults import NOW, TODAY
from spendlens.session import using_settings
from spendlens.sources import Table
from spendlens.sources.schemas import (
    ANOMALIES,
    FORECASTS,
    PROJECT_COSTS,
    RUN_LOGS,
    SECURITY_ALERTS,
    STATUS_CHANGES,
)
from tests.factories import InMemoryTables, ago, day, make_df, values

FINDINGS_TABLES = InMemoryTables(
    anomalies=[
        {"anomaly_id": "new", "status": "open"},
        {"anomaly_id": "undated", "status": "open", "usage_date": None},
        {"anomaly_id": "old", "status": "open", "usage_date": day(-20)},
    ],
    security_alerts=[{"alert_id": "alert", "status": "open"}],
)


def corrupt_column_pages(table: Table, days: list, column: str) -> None:
    """Corrupt a column's Parquet pages in the given date partitions, leaving its statistics intact."""
    for uri in table.read().inputFiles():
        file = Path(unquote(urlparse(uri).path))
        if any(
            file.parent.name.endswith(f"={partition_date}") for partition_date in days
        ):
            footer = pq.read_metadata(file)
            column_chunk = footer.row_group(0).column(footer.schema.names.index(column))
            with file.open("r+b") as handle:
                handle.seek(
                    column_chunk.dictionary_page_offset or column_chunk.data_page_offset
                )
                handle.write(bytes(column_chunk.total_compressed_size))
            file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().select(column).collect()


def changes(*rows: tuple[str, str, str]):
    fields = ("table_name", "finding_id", "status")
    return make_df(
        STATUS_CHANGES,
        *[
            {"change_id": str(i), **dict(zip(fields, row))}
            for i, row in enumerate(rows)
        ],
    )


def test_freshness_check_skips_files_written_before_recent_window(warehouse):
    rows = [
        {"usage_date": day(-days), "updated_at": ago(days=days, hours=1)}
        for days in (0, 3, 40, 41)
    ]
    table = warehouse.load(InMemoryTables(project_costs=rows), PROJECT_COSTS).table(
        PROJECT_COSTS
    )
    corrupt_column_pages(table, [day(-40), day(-41)], "updated_at")
    assert values(
        monitoring.data_freshness({"project_costs": table.read()}, NOW), "last_update"
    ) == [ago(hours=1)]
    checks = monitoring.status_checks(
        table.read(), make_df(RUN_LOGS), make_df(ANOMALIES), make_df(FORECASTS), TODAY
    )
    assert values(checks, "last_cost_update") == [ago(hours=1)]


@pytest.mark.parametrize(
    "written",
    [
        pytest.param(
            {day(0): ago(hours=5), day(-40): NOW}, id="an old day corrected later"
        ),
        pytest.param({day(0): ago(hours=5), None: NOW}, id="an undated row"),
        pytest.param(
            {day(-40): ago(days=40), day(-41): ago(days=39)}, id="no recent day"
        ),
        pytest.param(
            {day(0): None, day(-40): ago(days=40)}, id="no time on the recent days"
        ),
        pytest.param({}, id="empty"),
    ],
)
def test_last_update_is_max_timestamp_across_all_rows(warehouse, written):
    rows = [
        {"usage_date": usage_date, "updated_at": updated_at}
        for usage_date, updated_at in written.items()
    ]
    costs = warehouse.load(InMemoryTables(project_costs=rows), PROJECT_COSTS).read(
        PROJECT_COSTS
    )
    latest = max(filter(None, written.values()), default=None)
    assert values(
        monitoring.last_update("project_costs", costs, TODAY), "last_update"
    ) == [latest]


def test_status_batch_reads_only_ids_from_partitions_without_accepted_changes(
    warehouse,
):
    table = warehouse.load(FINDINGS_TABLES, ANOMALIES, SECURITY_ALERTS).table(ANOMALIES)
    corrupt_column_pages(table, [day(-20)], "status")
    batch = changes(
        ("anomalies", "new", "resolved"),
        ("anomalies", "undated", "acknowledged"),
        ("anomalies", "old", "forgotten"),
        ("security_alerts", "alert", "resolved"),
    )
    assert values(apply_status_changes(warehouse, batch), "outcome") == [
        "accepted"
    ] * 3 + ["unknown_status"]
    assert values(table.read([TODAY, None]), "status") == ["acknowledged", "resolved"]
    assert values(warehouse.read(SECURITY_ALERTS), "status") == ["resolved"]


def test_small_batch_is_broadcast_to_avoid_shuffling_stored_ids(
    spark, warehouse, capsys
):
    warehouse.load(FINDINGS_TABLES, ANOMALIES, SECURITY_ALERTS)
    batch = changes(
        *[
            ("anomalies", finding_id, "resolved")
            for finding_id in ("old", "old", "alert", None)
        ]
    )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        findings = locate_findings(warehouse, batch)
        findings.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert values(findings) == [("anomalies", "old", day(-20))]
