"""Group each job stage's failed runs into incidents with start and recovery times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.skew import SMALL_GROUP_ROWS, GroupStrategy, apply_per_group


def find_failure_incidents(
    logs: DataFrame, small_group_rows: int = SMALL_GROUP_ROWS
) -> DataFrame:
    """Return one row for each sequence of consecutive failed runs of a stage.

    Runs are deduplicated and ordered by start time, then by id. Statuses other than 'failed' and 'success'
    are ignored. An incident that is still open has a null ``recovered_at``.
    """
    runs = (
        logs.filter("status IN ('failed', 'success')")
        .selectExpr(
            "pipeline_name",
            "start_time",
            "log_id",
            "status = 'failed' AS failed",
            "IF(status = 'failed', error_message, NULL) AS error_message",
        )
        .distinct()
    )
    return (
        apply_per_group(runs, ["pipeline_name"], _with_next_success, small_group_rows)
        .filter("failed")
        .groupBy("pipeline_name", "recovery")
        .agg(
            F.expr("min(struct(start_time, log_id, error_message)) AS onset"),
            F.expr("count(*) AS failed_runs"),
        )
        .selectExpr(
            "pipeline_name",
            "onset.log_id AS first_log_id",
            "onset.start_time AS started_at",
            "onset.error_message AS first_error",
            "failed_runs",
            "recovery.start_time AS recovered_at",
            "(unix_micros(recovery.start_time) - unix_micros(onset.start_time)) / 1e6 AS recovery_seconds",
        )
    )


def _with_next_success(runs: DataFrame, stages: GroupStrategy) -> DataFrame:
    """Add ``recovery``, the next successful run or null. Failures with the same value belong to one incident."""
    with_recovery = runs.selectExpr(
        "*", "IF(failed, NULL, struct(start_time, log_id)) AS recovery"
    )
    return stages.filled_forward(
        with_recovery, [F.desc("start_time"), F.desc("log_id")], "recovery"
    )
