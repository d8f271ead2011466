"""Update finding statuses: acknowledge anomalies, implement or dismiss recommendations, and resolve alerts.

``apply_status_changes`` takes external batches with mixed finding types and logs their outcomes. ``update_statuses``
is for decisions derived by a job, where an invalid status is an error.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.frames import union_by_name
from spendlens.operators.skew import broadcast_if_small, join_summary
from spendlens.plans.run_log import logged_stage
from spendlens.session import release, side_by_side, written
from spendlens.sources import TableSpec, Warehouse, schemas
from spendlens.sources.catalog import Day

DECISIONS_SCHEMA = "id STRING, status STRING, decided_at TIMESTAMP"
FINDING_KEY = ["table_name", "finding_id"]


@dataclass(frozen=True)
class StatusLifecycle:
    spec: TableSpec
    id_column: str
    statuses: tuple[str, ...]


ANOMALIES = StatusLifecycle(
    schemas.ANOMALIES, "anomaly_id", ("open", "acknowledged", "resolved")
)
ADVICE = StatusLifecycle(
    schemas.RECOMMENDATIONS,
    "recommendation_id",
    ("pending", "dismissed", "implemented"),
)
SECURITY_ALERTS = StatusLifecycle(
    schemas.SECURITY_ALERTS, "alert_id", ANOMALIES.statuses
)
LIFECYCLES = {
    "anomalies": ANOMALIES,
    "advice": ADVICE,
    "security-alerts": SECURITY_ALERTS,
}


def apply_status_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply a batch with the ``STATUS_CHANGES`` schema and return each distinct change with its ``outcome``.

    The outcome is 'accepted', 'unknown_finding' or 'unknown_status'. Each finding gets the status of its latest
    accepted change, with ties broken by the highest ``change_id``; a null timestamp sorts as the oldest.
    Outcomes are logged first and statuses are derived from that log, so an interrupted run is safe to retry and a
    late or duplicate batch does not overwrite a newer one.

    Stored ids are scanned once. Full rows are read only from date partitions affected by an accepted change.
    """
    change_log = warehouse.table(schemas.STATUS_CHANGE_OUTCOMES)
    with logged_stage(warehouse, "finding_status") as stage:
        batch = written(schemas.STATUS_CHANGES.conform(changes).distinct())
        matched = written(locate_findings(warehouse, batch))
        outcomes = written(_with_outcome(batch, matched))
        days = change_log.days_of(outcomes)
        change_log.append_new(outcomes, outcomes.columns, days)
        history = change_log.read(
            since=None if None in days else min(days, default=None)
        ).filter("outcome = 'accepted'")
        latest_expr = (
            "max(struct(changed_at AS decided_at, change_id, status)) AS decision"
        )
        accepted_keys = (
            outcomes.filter("outcome = 'accepted'").select(*FINDING_KEY).distinct()
        )
        latest = written(
            history.groupBy(*FINDING_KEY)
            .agg(F.expr(latest_expr))
            .join(accepted_keys, FINDING_KEY, "left_semi")
        )
        partitions = (
            matched.join(latest, FINDING_KEY, "left_semi")
            .select("table_name", "day")
            .distinct()
            .collect()
        )

        def update_table(lifecycle: StatusLifecycle) -> int:
            decisions = latest.filter(
                F.col("table_name") == lifecycle.spec.name
            ).selectExpr("finding_id AS id", "decision")
            affected_days = {
                day
                for table_name, day in partitions
                if table_name == lifecycle.spec.name
            }
            return (
                _apply_decisions(warehouse, lifecycle, decisions, affected_days)
                if affected_days
                else 0
            )

        stage.rows = sum(
            side_by_side(warehouse.spark, update_table, LIFECYCLES.values())
        )
        release(batch, matched, latest)
    return outcomes


def locate_findings(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Return ``table_name``, ``finding_id`` and the partition ``day`` of each finding referenced in ``changes``.

    The join keys from ``changes`` are broadcast when small enough, which avoids shuffling the stored ids.
    """
    stored_findings = union_by_name(
        warehouse.read(lifecycle.spec).select(
            F.lit(lifecycle.spec.name).alias("table_name"),
            F.col(lifecycle.id_column).alias("finding_id"),
            (
                lifecycle.spec.day()
                if lifecycle.spec.day_column
                else F.lit(None).cast("date")
            ).alias("day"),
        )
        for lifecycle in LIFECYCLES.values()
    )
    return stored_findings.join(
        broadcast_if_small(changes.select(*FINDING_KEY).distinct()),
        FINDING_KEY,
        "left_semi",
    )


def update_statuses(
    warehouse: Warehouse, lifecycle: StatusLifecycle, decisions: DataFrame
) -> int:
    """Set each finding's status from its latest decision and return the number of findings updated.

    Timestamp ties resolve to the later status in the lifecycle. Unknown ids are ignored, while an unknown
    status fails the whole batch with a ``ValueError``.
    """
    with logged_stage(warehouse, f"{lifecycle.spec.name}_status") as stage:
        status_rank = F.array_position(
            F.lit(list(lifecycle.statuses)), F.col("status")
        ).alias("progress")
        if not decisions.filter(F.coalesce(status_rank, F.lit(0)) == 0).isEmpty():
            raise ValueError(f"The status must be one of {lifecycle.statuses}.")
        latest = decisions.groupBy("id").agg(
            F.max(F.struct("decided_at", status_rank, "status")).alias("decision")
        )
        stage.rows = _apply_decisions(warehouse, lifecycle, latest)
    return stage.rows


def _with_outcome(changes: DataFrame, findings: DataFrame) -> DataFrame:
    is_valid_status = F.coalesce(
        *[
            F.when(
                F.col("table_name") == lifecycle.spec.name,
                F.col("status").isin(*lifecycle.statuses),
            )
            for lifecycle in LIFECYCLES.values()
        ]
    )
    outcome = (
        F.when(F.isnull("is_stored"), "unknown_finding")
        .when(is_valid_status, "accepted")
        .otherwise("unknown_status")
    )
    joined = join_summary(
        changes,
        findings.select(*FINDING_KEY).distinct().withColumn("is_stored", F.lit(True)),
        FINDING_KEY,
    )
    return joined.select(*changes.columns, outcome.alias("outcome"))


def _apply_decisions(
    warehouse: Warehouse,
    lifecycle: StatusLifecycle,
    decisions: DataFrame,
    days: set[Day] | None = None,
) -> int:
    """Apply one ``decision`` per ``id`` and return the number of rows upserted.

    For recommendations, ``implemented_at`` is set to the decision time if implemented, and to null otherwise.
    Reads the partitions in ``days`` (default: all). Only changed partitions are rewritten, so a rerun is a no-op.
    """
    table = warehouse.table(lifecycle.spec)
    key = lifecycle.id_column
    updates = {"status": "decision.status"}
    if "implemented_at" in lifecycle.spec.columns:
        updates["implemented_at"] = (
            "IF(decision.status = 'implemented', decision.decided_at, NULL)"
        )
    has_changed = " OR ".join(
        f"NOT {name} <=> {expr}" for name, expr in updates.items()
    )
    to_update = (
        table.read(days)
        .join(decisions.withColumnRenamed("id", key), key)
        .filter(has_changed)
    )
    updated = written(
        to_update.withColumns(
            {name: F.expr(expr) for name, expr in updates.items()}
        ).drop("decision")
    )
    if row_count := updated.count():
        table.upsert(updated, [key])
    release(updated)
    return row_count
