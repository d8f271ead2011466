"""Permission history job: maintain the versioned (SCD Type 2) history of permissions."""

from pyspark.sql import DataFrame

from spendlens.operators.access_requests import authorize_requests
from spendlens.operators.permission_history import (
    build_next_versions,
    build_initial_versions,
    flag_timely_requests,
)
from spendlens.sources import Warehouse
from spendlens.sources.schemas import HISTORY_REQUESTS, PERMISSION_HISTORY

# The history is partitioned by version end date, so the open versions are in the null partition.
_OPEN_PARTITION = None


def extend_permission_history(
    requests: DataFrame, permissions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Apply a batch of requests to the history, and return the outcomes of all requests on the batch's dates.

    An empty history is seeded from ``permissions``, which also identifies the admins. Closed versions are immutable:
    a request older than the current version for its user and project is recorded as 'too_late' and not applied. Each
    request is evaluated once, and the history is updated in a single rewrite, so reruns and restarts are idempotent.
    Only the open versions and those that ended on the batch's dates are read.
    """
    history_table = warehouse.table(PERMISSION_HISTORY)
    outcomes_table = warehouse.table(HISTORY_REQUESTS)
    if not history_table.stored_among([_OPEN_PARTITION]):
        history_table.rewrite(build_initial_versions(permissions), [_OPEN_PARTITION])
    if not (days := outcomes_table.days_of(requests)):
        return outcomes_table.read(days)
    open_versions = history_table.read([_OPEN_PARTITION])
    evaluated_requests = flag_timely_requests(
        authorize_requests(requests.dropDuplicates(["request_id"]), permissions),
        open_versions,
    )
    outcome_expr = (
        "IF(outcome = 'success' AND NOT is_timely, 'too_late', outcome) AS outcome"
    )
    outcomes_table.append_new(
        evaluated_requests.selectExpr("* EXCEPT (outcome)", outcome_expr),
        ["request_id"],
        days,
    )
    next_versions = build_next_versions(
        open_versions, outcomes_table.read(days).filter("outcome = 'success'")
    )
    history_table.rewrite(
        history_table.read(
            history_table.stored_among(days - {_OPEN_PARTITION})
        ).unionByName(next_versions),
        days | {_OPEN_PARTITION},
    )
    return outcomes_table.read(days)
