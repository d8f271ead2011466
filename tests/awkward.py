"""A synthetic snapshot of edge cases: nulls, duplicates, ties, special characters and boundary values."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from spendlens.queries.defaults import PROJECT, USER, VENDOR
from spendlens.sources import schemas
from tests.factories import ago, make_arrow_table, day

PROJECTS = [PROJECT, "a", "A", " a", "", "é", "\U0001f600", "～"]
USERS = [USER, "bo@x@y", "BO@X", "svc", "", "system", "@", *(f"u{i}" for i in range(8))]
TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "x\ny",
    "x\r\ny",
    "\r",
    " pad\t",
    "#",
    "null",
    "\\N",
    "日本",
]
AMOUNTS = [None, 0, 0, 0.01, -5, 10, 100, 100, 200, 500, 1000, 1000.01]
# Hours before now: at and just past the two-hour and one-day thresholds and the midnights at which windows start.
HOURS = [
    0,
    2,
    2.001,
    23,
    24,
    24.001,
    47,
    191,
    191.001,
    743,
    743.001,
    2183,
    2183.001,
    8783,
    8783.001,
    -3,
]


def write_edge_case_snapshot(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    timestamps = [ago(hours=hours) for hours in HOURS]
    boundary_dates = [
        day(offset) for offset in (-91, -90, -31, -30, -8, -7, -1, 0, 1, 7, 8)
    ]
    cluster_keys = {
        "workspace_id": [None, "", "w1", "w2", "w3"],
        "cluster_id": [None, "", "c1", "c2"],
    }
    regions = [None, "", "north", "North", "\U0001f600", "～"]
    labels = [None, "", "x", "y"]
    rates = [None, 0, -1, 0.33, 0.5, 999.99]
    levels = [None, "read", "read", "write", "write", "Admin", "admin"]
    flags = [True, True, False, None]
    tags = [None, {}, {"projectid": "a"}] + [
        {
            "ProjectID": project,
            "vendor": vendor,
            "Environment": rng.choice(labels),
            "Team": rng.choice(labels),
        }
        for project in [None, *PROJECTS]
        for vendor in (VENDOR, VENDOR, VENDOR.title())
    ]
    malformed_dates = [
        None,
        "",
        "T",
        "30/09/2025",
        "2025-09-31",
        "2025-9-29",
        "2025-09-29 10:00",
        "2025-09-29\n",
    ]
    iso_dates = [
        f"{date}{suffix}"
        for date in boundary_dates
        for suffix in ("", "T23:30:00-07:00")
    ]

    def write_table(spec, num_rows: int, num_duplicates: int = 0, **choices) -> None:
        rows = [
            {name: rng.choice(options) for name, options in choices.items()}
            for _ in range(num_rows)
        ]
        table = make_arrow_table(spec, rows)
        pq.write_table(
            table.take([*range(num_rows), *range(num_duplicates)]),
            folder / f"{spec.name}.parquet",
        )

    write_table(
        schemas.BILLING_USAGE,
        900,
        90,
        **cluster_keys,
        usage_date=boundary_dates,
        tags=tags,
        sku_name=[None, "jobs", "Jobs SQL", "SQL All-Purpose", "SQL"],
        usage_quantity=[None, 0, -1, 0.005, 0.01, 1, 1, 3, 123456789.1234],
        last_activity_time=[None, *timestamps],
        ingested_at=timestamps,
    )
    write_table(
        schemas.INFRA_CHARGES,
        600,
        60,
        usage_time=malformed_dates + iso_dates,
        resource_id=labels,
        cost=AMOUNTS,
        tags=tags,
    )
    write_table(
        schemas.WORKSPACE_CONFIG,
        14,
        3,
        workspace_id=[None, "", "w1", "w2"],
        region=regions,
        is_active=flags,
        dbu_rate_all_purpose=rates,
        dbu_rate_jobs=rates,
        dbu_rate_sql_warehouse=rates,
    )
    write_table(
        schemas.PROJECT_COSTS,
        600,
        60,
        **cluster_keys,
        project_id=PROJECTS,
        region=regions,
        compute_type=labels,
        usage_date=boundary_dates
        + [day(offset) for offset in (-61, -60, *range(-36, 0), *range(-7, 0))],
        dbu_cost=AMOUNTS,
        infra_cost=AMOUNTS,
        total_cost=[*AMOUNTS * 9, 99999999.99],
        environment=labels,
        team=TEXTS,
        created_at=timestamps,
        updated_at=timestamps[1:-1],
    )
    write_table(
        schemas.ANOMALIES,
        300,
        project_id=[*PROJECTS, "gone"],
        usage_date=boundary_dates,
        actual_cost=AMOUNTS,
        expected_cost=AMOUNTS,
        anomaly_score=[None, -0.5, 0.1234],
        anomaly_type=labels,
        description=TEXTS,
        severity=[None, "low", "high", "critical", "HIGH"],
        detected_at=timestamps[2:-1],
        status=[None, "open", "open", "Open", "resolved"],
    )
    write_table(
        schemas.FORECASTS,
        300,
        project_id=[*PROJECTS[:-1], "gone"],
        forecast_date=boundary_dates,
        created_at=timestamps,
        predicted_cost=AMOUNTS,
        confidence_lower=AMOUNTS,
        confidence_upper=AMOUNTS,
        model_version=labels,
    )
    write_table(
        schemas.RECOMMENDATIONS,
        80,
        project_id=[*PROJECTS[1:], "gone"],
        title=TEXTS,
        description=TEXTS,
        potential_savings=AMOUNTS,
        priority=[None, "low", "high", "High"],
        created_at=timestamps,
        status=[None, "pending", "implemented", "Pending"],
        implemented_at=[None, *timestamps],
    )
    write_table(
        schemas.RUN_LOGS,
        150,
        15,
        pipeline_name=PROJECTS,
        start_time=timestamps,
        end_time=[None, *timestamps],
        status=[None, "partial", "failed", "SUCCESS", *["success"] * 20],
        rows_processed=[None, 0, 2**40],
        error_message=TEXTS + [None] * 60,
        execution_time_seconds=[None, 0, 1, 1, 300, 300, 900, 900.01],
    )
    write_table(
        schemas.USER_PERMISSIONS,
        110,
        10,
        user_id=[None, *USERS],
        project_id=[None, *PROJECTS, "gone"],
        permission_level=levels,
        granted_at=timestamps,
        granted_by=[None, *USERS, *["system"] * 4],
        is_active=flags,
    )
    write_table(
        schemas.ACCESS_REQUESTS,
        500,
        request_type=[None, "GRANT", *["grant", "revoke"] * 4],
        requested_at=timestamps,
        target_user=[None, *USERS],
        project_id=[None, *PROJECTS],
        permission_level=levels,
        requested_by=[None, *USERS],
    )
    write_table(
        schemas.AUDIT_LOGS,
        120,
        20,
        user_id=USERS[:4] * 12 + USERS[4:],
        accessed_at=timestamps + timestamps[-4:-1] * 3,
        action=[None, "dashboard_view", "data_export", "anomaly_acknowledge"],
        resource_type=labels,
        resource_id=[None, *PROJECTS],
        ip_address=[None, "", ".", "10.", "10.1.2.3", "1.2.3.4, 5.6.7.8", "::1"],
        user_agent=[*TEXTS, "Tool/1 (x)", "Tool 1"],
    )
    write_table(
        schemas.SECURITY_ALERTS,
        60,
        alert_message=TEXTS,
        created_at=timestamps,
        status=[None, "open", "resolved", "resolved", "Resolved"],
    )
    return str(folder)
