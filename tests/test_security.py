"""Test access control and audit reports, using sequential reference implementations for order-dependent logic."""

from pathlib import Path
from random import Random

import pytest

from spendlens import session
from spendlens.operators import audit, delegation, request_replay
from spendlens.operators.access_requests import apply_requests, authorize_requests
from spendlens.operators.delegation import resolve_delegation_chains
from spendlens.operators.permissions import deactivate_dormant_grants
from spendlens.operators.request_replay import replay_requests
from spendlens.operators.visibility import visible_rows
from spendlens.queries.defaults import NOW, TODAY
from spendlens.sources import Snapshot
from spendlens.sources.schemas import (
    ACCESS_REQUESTS,
    AUDIT_LOGS,
    FORECASTS,
    USER_PERMISSIONS,
)
from tests.factories import ago, make_df, records, values


def admin(user: str, grantor: str | None = "system", **fields) -> dict:
    return {
        "user_id": user,
        "permission_level": "admin",
        "granted_by": grantor,
        **fields,
    }


def call(
    requester: str, kind: str, target: str, level: str | None = None, **fields
) -> dict:
    return {
        "requested_by": requester,
        "request_type": kind,
        "target_user": target,
        "permission_level": level,
        **fields,
    }


def simulate_sequential_requests(requests, permissions) -> list[tuple[int, str]]:
    grants, outcomes = records(permissions), []
    for request in sorted(
        records(requests), key=lambda row: (row["requested_at"], row["request_id"])
    ):
        kind, user, project = (
            request["request_type"],
            request["target_user"],
            request["project_id"],
        )
        admins = {
            row["user_id"]
            for row in grants
            if row["is_active"] and row["permission_level"] == "admin"
        }
        if kind not in ("grant", "revoke") or None in (user, project):
            outcome = "invalid"
        elif request["requested_by"] not in admins - {None}:
            outcome = "denied"
        else:
            outcome = "success"
            grants = [
                row
                for row in grants
                if (row["user_id"], row["project_id"]) != (user, project)
            ]
            grants.append(request | {"user_id": user, "is_active": kind == "grant"})
        outcomes.append((request["request_id"], outcome))
    return sorted(outcomes)


@pytest.mark.parametrize(
    ("user", "projects"),
    [
        ("root", ["p", "p", "q"]),
        ("ann", ["p", "p"]),
        ("gone", []),
        ("near", []),
        ("x", []),
    ],
)
def test_visible_rows_filters_by_user_permissions(user, projects):
    permissions = make_df(
        USER_PERMISSIONS,
        admin("root", project_id=None),
        admin("gone", is_active=False),
        {"user_id": "near", "permission_level": "Admin", "project_id": None},
        *[
            {"user_id": "ann", "permission_level": None, "is_active": flag}
            for flag in (True, True, False)
        ],
    )
    forecasts = make_df(FORECASTS, {}, {}, {"project_id": "q"})
    assert values(visible_rows(forecasts, permissions, user), "project_id") == projects


def test_visible_rows_defaults_to_current_session_user(spark):
    permissions = make_df(
        USER_PERMISSIONS, {"user_id": spark.sql("SELECT current_user()").first()[0]}
    )
    assert values(
        visible_rows(make_df(FORECASTS, {}, {"project_id": "q"}), permissions),
        "project_id",
    ) == ["p"]


def test_batch_is_authorized_against_prior_permissions_and_updates_only_target_project():
    permissions = make_df(
        USER_PERMISSIONS,
        admin("root"),
        {"granted_at": ago(days=9)},
        {"project_id": "q"},
    )
    requests = make_df(
        ACCESS_REQUESTS,
        call("root", "grant", "ann", "admin"),
        call("ann", "grant", "eve"),
        call("root", "revoke", "ann"),
        call("root", "revoke", "nobody"),
        call("root", "grant", "bob", "write", requested_at=ago(hours=2)),
        call("root", "grant", "bob"),
    )
    updated = apply_requests(
        permissions, authorize_requests(requests, permissions)
    ).filter("user_id != 'root'")
    assert values(updated) == [
        ("ann", "p", "admin", ago(days=9), "root", False),
        ("ann", "q", "read", NOW, None, True),
        ("bob", "p", "read", ago(hours=2), "root", True),
    ]


@pytest.mark.parametrize("block_rows", [1000, 130])
@pytest.mark.parametrize("snapshot", ["sample_dir", "awkward_dir"])
def test_replay_matches_sequential_execution(spark, request, snapshot, block_rows):
    read = Snapshot(spark, request.getfixturevalue(snapshot)).read
    requests = read(ACCESS_REQUESTS)
    permissions = read(USER_PERMISSIONS)
    assert values(
        replay_requests(requests, permissions, block_rows)
    ) == simulate_sequential_requests(requests, permissions)


def test_replay_propagates_admin_changes_across_blocks():
    rows = []
    for i in range(40):
        grantor, grantee = f"u{i}", f"u{i + 1}"
        rows += [
            call(grantor, "grant", grantee, "admin"),
            call(grantor, "revoke", grantor),
            call(grantor, "grant", "x"),
        ]
    requests = make_df(ACCESS_REQUESTS, *rows)
    permissions = make_df(USER_PERMISSIONS, admin("u0"))
    outcomes = values(replay_requests(requests, permissions, block_rows=30))
    assert outcomes == list(enumerate(["success", "success", "denied"] * 40))


def test_delegation_finds_shortest_chain_at_any_depth_and_ignores_cycles():
    chain = [admin(f"u{i}", f"u{i - 1}" if i > 1 else "system") for i in range(1, 201)]
    extra_grants = [
        admin("u150", "u9"),
        admin("a", "b"),
        admin("b", "a"),
        admin("c", "gone"),
        admin("d", None),
    ]
    rows = [*chain, *extra_grants, admin("gone", is_active=False)]
    Random(0).shuffle(rows)
    depths = dict(
        values(
            resolve_delegation_chains(make_df(USER_PERMISSIONS, *rows)),
            "user_id",
            "chain_depth",
        )
    )
    expected = {f"u{i}": i if i < 150 else i - 140 for i in range(1, 201)}
    assert depths == expected | dict.fromkeys("abcd")


def spy_on_writes(monkeypatch, module) -> list:
    """Record the rows and file paths of every table that the module writes."""
    writes = []

    def record_write(df):
        written_df = session.written(df)
        writes.append(
            (
                records(written_df),
                [
                    Path(file.removeprefix("file://"))
                    for file in written_df.inputFiles()
                ],
            )
        )
        return written_df

    monkeypatch.setattr(module, "written", record_write)
    return writes


def test_replay_skips_converged_blocks_and_deletes_intermediate_files(monkeypatch):
    requests = [call(f"u{i}", "grant", f"u{i + 1}", "admin") for i in range(20)]
    requests += [call("u20", "grant", "reader")] * 100
    writes = spy_on_writes(monkeypatch, request_replay)
    outcomes = replay_requests(
        make_df(ACCESS_REQUESTS, *requests),
        make_df(USER_PERMISSIONS, admin("u0")),
        block_rows=5,
    )
    assert values(outcomes, "outcome") == ["success"] * 120
    passes = [(rows, files) for rows, files in writes if "is_stale" in rows[0]]
    assert [min(row["block"] for row in rows) for rows, _ in passes] == [0, 1, 2, 3]
    assert [
        {row["block"] for row in rows if row["is_stale"]} for rows, _ in passes
    ] == [{0, 1, 2, 3}, {1}, {2}, {3}]
    assert not any(file.exists() for _, files in passes for file in files)


@pytest.mark.parametrize(
    "decoy",
    [[admin("aaa", None)], [admin("aaa", "aab"), admin("aab", "aaa")]],
    ids=["dead end", "circle"],
)
def test_grants_from_untraceable_admin_do_not_slow_chain_resolution(monkeypatch, decoy):
    chain = [admin(f"u{i}", f"u{i - 1}" if i > 1 else "system") for i in range(1, 41)]
    writes = spy_on_writes(monkeypatch, delegation)
    resolved = resolve_delegation_chains(
        make_df(
            USER_PERMISSIONS,
            *chain,
            *[row | {"granted_by": "aaa"} for row in chain],
            *decoy,
        )
    )
    assert values(resolved.filter("is_traceable"), "chain_depth") == list(range(1, 41))
    assert len(writes) <= 8
    assert not any(row["user_id"] == "u1" for rows, _ in writes[1:] for row in rows)
    assert not any(file.exists() for _, files in writes for file in files)


@pytest.mark.parametrize("affordable_links", [0, 1_000_000])
def test_delegation_matches_breadth_first_search_on_random_grant_graph(
    monkeypatch, affordable_links
):
    monkeypatch.setattr(delegation, "_AFFORDABLE_LINKS", affordable_links)
    rng = Random(1)
    users = [user for user in range(80) for _ in range(rng.randint(1, 2))]
    grants = [(f"u{user}", f"u{user + rng.randint(-15, 4)}") for user in users]
    grants += [
        ("u0", "system"),
        *((f"u{user}", f"u{user - rng.randint(1, 3)}") for user in range(1, 60)),
    ]
    expected_depths, frontier = {}, {"system"}
    for depth in range(1, len(grants)):
        frontier = {
            user for user, grantor in grants if grantor in frontier
        } - expected_depths.keys()
        expected_depths |= dict.fromkeys(frontier, depth)
    resolved = resolve_delegation_chains(
        make_df(USER_PERMISSIONS, *[admin(*grant) for grant in grants])
    )
    assert (
        dict(values(resolved.filter("is_traceable"), "user_id", "chain_depth"))
        == expected_depths
    )


def test_deactivates_only_non_admin_grants_of_dormant_users():
    accesses = [("back", 100), ("back", 1), ("away", 100)]
    audit_logs = make_df(
        AUDIT_LOGS,
        *[{"user_id": user, "accessed_at": ago(days=days)} for user, days in accesses],
    )
    permissions = make_df(
        USER_PERMISSIONS,
        *[{"user_id": user} for user in ("back", "away", "new")],
        admin("away"),
    )
    updated = deactivate_dormant_grants(permissions, audit_logs, TODAY)
    assert values(
        updated.filter("deactivated OR NOT is_active"), "user_id", "permission_level"
    ) == [("away", "read")]


def test_mask_pii_keeps_only_prefixes():
    columns = ("user_id", "ip_address", "user_agent")
    events = [
        ("a@b@c", "10.1.2.3", "Tool/1 (x)"),
        ("svc", "2001:db8::1", ""),
        ("z", None, None),
    ]
    masked = audit.mask_pii(
        make_df(AUDIT_LOGS, *[dict(zip(columns, event)) for event in events])
    )
    assert values(masked, *[f"masked_{column}" for column in columns]) == [
        ("a@***", "10.1.***.***", "Tool/1 ***"),
        ("svc", None, " ***"),
        ("z", None, None),
    ]


def test_hourly_count_exactly_one_stddev_above_mean_is_not_suspicious():
    counts_by_user = {
        "tie": [1, 2, 3],
        "once": [50],
        "burst": [1, 1, 5],
        "storm": [1] * 6 + [9],
    }
    events = [
        {"user_id": user, "accessed_at": ago(hours=hour)}
        for user, hourly_counts in counts_by_user.items()
        for hour, count in enumerate(hourly_counts)
        for _ in range(count)
    ]
    flagged = audit.suspicious_activity(make_df(AUDIT_LOGS, *events), TODAY)
    assert values(flagged, "user_id", "activity_level") == [
        ("burst", "MEDIUM"),
        ("storm", "HIGH"),
    ]


def test_duplicate_rows_get_unique_audit_ids(spark):
    tables = {"project_costs": spark.range(25_001).selectExpr("'p' AS project_id")}
    events = audit.build_read_events(tables, "ann", NOW, "read-1")
    assert tuple(events.selectExpr("count(*)", "count(DISTINCT audit_id)").first()) == (
        25_001,
        25_001,
    )
