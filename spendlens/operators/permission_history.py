"""SCD Type 2 history of each user's access to a project: its state, validity period and who changed it.

The latest version of a user-project pair is *open*: its ``valid_to`` is null. Requests only close it and append new ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.access_requests import REQUEST_KEY
from spendlens.operators.frames import union_by_name
from spendlens.operators.permissions import GRANT_KEY
from spendlens.operators.skew import (
    SMALL_GROUP_ROWS,
    GroupStrategy,
    join_summary,
    apply_per_group,
)
from spendlens.sources.schemas import PERMISSION_HISTORY

_VERSION_ORDER = ["valid_from", "request_id"]


def build_initial_versions(permissions: DataFrame) -> DataFrame:
    """Build version 1 of each user-project pair, preferring active rows, then the latest grant, then the greatest level."""
    top_grant = F.expr(
        "max(struct(is_active IS TRUE AS is_active, granted_at, permission_level)) AS top"
    )
    pairs = permissions.dropna(subset=GRANT_KEY).groupBy(*GRANT_KEY).agg(top_grant)
    null_columns = [
        f"NULL AS {name}"
        for name in ("valid_from", "valid_to", "request_id", "changed_by")
    ]
    return PERMISSION_HISTORY.conform(
        pairs.selectExpr(*GRANT_KEY, "1 AS version", "top.*", *null_columns)
    )


def flag_timely_requests(requests: DataFrame, open_versions: DataFrame) -> DataFrame:
    """Add ``is_timely``: whether a request is newer than the one that created its pair's current version."""
    version_starts = open_versions.filter("valid_from IS NOT NULL").selectExpr(
        "user_id AS target_user",
        "project_id",
        "struct(valid_from AS requested_at, request_id) AS opened",
    )
    is_timely = (
        "opened IS NULL OR struct(requested_at, request_id) > opened AS is_timely"
    )
    return join_summary(requests, version_starts, REQUEST_KEY).selectExpr(
        *requests.columns, is_timely
    )


def build_next_versions(
    open_versions: DataFrame,
    accepted_requests: DataFrame,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Apply ``accepted_requests`` and return the open versions, closed where superseded, along with the new ones.

    A grant activates a pair at the requested level. A revoke deactivates it, keeps the level, and is ignored for an
    unknown pair. No-op and stale requests add no version, so replaying requests is idempotent. A pair with more
    than ``small_group_rows`` requests is processed across multiple tasks.
    """
    versions = open_versions.selectExpr(
        "* EXCEPT (permission_level, valid_to)", "struct(permission_level) AS held"
    )
    updates = (
        flag_timely_requests(accepted_requests, open_versions)
        .filter("is_timely")
        .selectExpr(
            "target_user AS user_id",
            "project_id",
            "IF(request_type = 'grant', struct(coalesce(permission_level, 'read') AS permission_level), NULL) AS held",
            "request_type = 'grant' AS is_active",
            "requested_at AS valid_from",
            "request_id",
            "requested_by AS changed_by",
        )
    )
    return apply_per_group(
        union_by_name([versions, updates]),
        GRANT_KEY,
        _forward_fill_state,
        small_group_rows,
    )


def _forward_fill_state(sequence: DataFrame, pairs: GroupStrategy) -> DataFrame:
    """Build one version per state change. The level is wrapped in the ``held`` struct so null levels forward-fill too."""
    filled = pairs.filled_forward(sequence, _VERSION_ORDER, "held").filter(
        "held IS NOT NULL"
    )
    states = filled.selectExpr(
        "* EXCEPT (held)", "held.*", "struct(held, is_active) AS state"
    )
    changes = pairs.with_neighbour(
        states, _VERSION_ORDER, "state", -1, "before"
    ).filter("NOT state <=> before")
    indexed_changes = pairs.with_position(
        pairs.with_totals(changes, first_version=F.max("version")), _VERSION_ORDER
    )
    versions = indexed_changes.selectExpr(
        "* EXCEPT (version, position)",
        "coalesce(first_version, 1) + position AS version",
    )
    return PERMISSION_HISTORY.conform(
        pairs.with_neighbour(versions, ["version"], "valid_from", 1, "valid_to")
    )
