"""Test permission history against a sequential replay and under reruns, interruptions and late-arriving requests."""

from random import Random

from spendlens.operators.permission_history import (
    build_next_versions,
    build_initial_versions,
)
from spendlens.plans.permission_history import extend_permission_history
from spendlens.sources.schemas import (
    ACCESS_REQUESTS,
    HISTORY_REQUESTS,
    PERMISSION_HISTORY,
    USER_PERMISSIONS,
)
from tests.factories import ago, make_df, values
from tests.faults import killed_in_append, stopping_mid_overwrite


def test_versions_match_sequential_replay_with_skewed_key_split_across_tasks():
    rng = Random(0)
    requests = [
        {
            "request_id": request_id,
            "target_user": rng.choice(["ann"] * 6 + ["bo", "cy"]),
            "request_type": (
                "revoke" if request_id < 20 else rng.choice(["grant", "revoke"])
            ),
            "permission_level": rng.choice([None, "read", "write"]),
            "requested_at": ago(hours=99 - request_id // 4),
        }
        for request_id in range(200)
    ]
    histories = {"ann": [(None, True, None)]}
    for request in requests:
        versions, is_grant = (
            histories.get(request["target_user"], []),
            request["request_type"] == "grant",
        )
        if is_grant or versions:
            state = (
                request["permission_level"] or "read" if is_grant else versions[-1][0],
                is_grant,
            )
            if not versions or state != versions[-1][:2]:
                histories[request["target_user"]] = [
                    *versions,
                    (*state, request["requested_at"]),
                ]
    expected = [
        (user, version_number, *version, next_version and next_version[2])
        for user, versions in sorted(histories.items())
        for version_number, (version, next_version) in enumerate(
            zip(versions, [*versions[1:], None]), 1
        )
    ]
    initial_versions = build_initial_versions(
        make_df(USER_PERMISSIONS, {"permission_level": None}, {"is_active": None})
    )
    actual = build_next_versions(
        initial_versions, make_df(ACCESS_REQUESTS, *requests[::-1]), small_group_rows=60
    )
    assert (
        values(
            actual,
            "user_id",
            "version",
            "permission_level",
            "is_active",
            "valid_from",
            "valid_to",
        )
        == expected
    )


def test_batch_retries_are_idempotent_and_late_requests_do_not_change_closed_versions(
    warehouse,
):
    def apply_batch(*rows: tuple) -> None:
        fields = ("request_id", "request_type", "requested_at")
        common_fields = {"target_user": "ann", "requested_by": "root"}
        requests = make_df(
            ACCESS_REQUESTS, *[dict(zip(fields, row)) | common_fields for row in rows]
        )
        admin = {"user_id": "root", "project_id": None, "permission_level": "admin"}
        extend_permission_history(
            requests,
            make_df(USER_PERMISSIONS, admin, {"permission_level": "write"}),
            warehouse,
        )

    first = (1, "revoke", ago(days=2))
    second = (2, "grant", ago(hours=1))
    late = (3, "revoke", ago(days=1))
    with killed_in_append(HISTORY_REQUESTS):
        apply_batch(first)
    with stopping_mid_overwrite(PERMISSION_HISTORY):
        apply_batch(first)
    apply_batch(second)
    apply_batch(first, second, late)
    assert values(
        warehouse.read(PERMISSION_HISTORY),
        "version",
        "permission_level",
        "is_active",
        "valid_to",
    ) == [
        (1, "write", True, ago(days=2)),
        (2, "write", False, ago(hours=1)),
        (3, "read", True, None),
    ]
    assert values(warehouse.read(HISTORY_REQUESTS), "outcome") == [
        "success",
        "success",
        "too_late",
    ]
