"""Replay grant and revoke requests in order, authorizing each against the permissions left by earlier ones.

A user is an admin while they hold an active admin grant on any project; the ``seats`` column counts those
grants. Only the few requests that can add or remove an admin grant depend on each other. They are split into
blocks of consecutive requests and replayed speculatively in parallel, each from an estimated start state.
Every iteration finalizes at least one more block, and finalized blocks are never reprocessed. The admin grant
changes then form a timeline, over which window sums determine the outcome of every request.
"""

import math
from collections import Counter
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.operators.access_requests import IS_WELL_FORMED, REQUEST_KEY
from spendlens.operators.frames import union_by_name
from spendlens.operators.permissions import GRANT_KEY, IS_ADMIN_GRANT
from spendlens.operators.skew import join_summary
from spendlens.session import IterationResults, release, written

_MOMENT = ["period", "requested_at", "request_id"]
_CALL = ["block", *_MOMENT, "requested_by", *REQUEST_KEY, "appoints"]
_CHANGES = (
    "user_id STRING, period INT, requested_at BIGINT, request_id BIGINT, change INT"
)
_NOT_REPLAYED = [
    "CAST(NULL AS BIGINT) AS seats",
    "CAST(NULL AS BOOLEAN) AS held",
    "false AS accepted",
    "0 AS change",
]


def replay_requests(
    requests: DataFrame, permissions: DataFrame, block_rows: int = 200_000
) -> DataFrame:
    """Return the ``outcome`` of every request: 'invalid', 'denied' or 'success'.

    No task holds much more than ``block_rows`` requests, regardless of skew across users or time.
    """
    admin_grants = (
        permissions.where(IS_ADMIN_GRANT)
        .select(*GRANT_KEY)
        .distinct()
        .toDF(*REQUEST_KEY)
    )
    normalized, _ = _in_ranges(_normalize_requests(requests), "period", block_rows)
    timeline = union_by_name(
        [
            _resolve_admin_grant_changes(
                *_in_ranges(
                    _filter_admin_requests(normalized, admin_grants),
                    "block",
                    block_rows,
                ),
                admin_grants,
            ),
            normalized.selectExpr(
                "requested_by AS user_id", *_MOMENT, "0 AS change", "is_valid"
            ),
        ]
    )
    # A request sorts before the change it causes, so an admin can revoke their own last admin grant.
    running_change_sql = "sum(change) OVER (PARTITION BY user_id, period ORDER BY requested_at, request_id, abs(change))"
    return (
        timeline.withColumn("gained", F.expr(running_change_sql))
        .where("change = 0")
        .join(
            _admin_grants_at_run_start(timeline, admin_grants, "period"),
            ["user_id", "period"],
            "left",
        )
        .selectExpr(
            "request_id",
            "IF(is_valid, IF(seats + gained > 0, 'success', 'denied'), 'invalid') AS outcome",
        )
    )


def _normalize_requests(requests: DataFrame) -> DataFrame:
    return requests.selectExpr(
        "request_id",
        "unix_micros(requested_at) AS requested_at",
        "requested_by",
        *REQUEST_KEY,
        f"({IS_WELL_FORMED}) IS TRUE AS is_valid",
        "(request_type = 'grant' AND permission_level = 'admin') IS TRUE AS appoints",
    )


def _in_ranges(requests: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Range-partition requests by time into partitions of about ``size`` rows.

    Return the requests with their partition ID in column ``name``, and the maximum number of partitions.
    """
    num_partitions = math.ceil(requests.count() / size)
    if num_partitions <= 1:
        return requests.withColumn(name, F.lit(0)), num_partitions
    # Range boundaries are sampled; materialize the result so that a task retry cannot change them.
    partitioned = requests.repartitionByRange(
        num_partitions, "requested_at", "request_id"
    )
    return written(partitioned.withColumn(name, F.spark_partition_id())), num_partitions


def _filter_admin_requests(requests: DataFrame, admin_grants: DataFrame) -> DataFrame:
    """Keep valid requests for user-project pairs with an existing or requested admin grant."""
    valid = requests.where("is_valid AND requested_by IS NOT NULL")
    return join_summary(
        valid,
        admin_grants.union(valid.where("appoints").select(*REQUEST_KEY)).distinct(),
        REQUEST_KEY,
        "left_semi",
    )


def _resolve_admin_grant_changes(
    admin_requests: DataFrame, blocks: int, admin_grants: DataFrame
) -> DataFrame:
    """Return the requests that actually add (``change`` 1) or remove (-1) an admin grant.

    Each iteration processes ``lookahead`` blocks past the finalized ones. The lookahead shrinks while progress is
    slow, so total work stays linear in the number of blocks even if each depends on the previous one.
    """
    changes = IterationResults(admin_grants.sparkSession, _CHANGES)
    previous_results = []
    speculative = unprocessed = admin_requests.selectExpr(*_CALL, *_NOT_REPLAYED)
    start, lookahead, speculative_end = 0, blocks, 0
    while start < blocks:
        end = min(start + lookahead, blocks)
        candidates = speculative.where(f"block < {speculative_end}").unionByName(
            unprocessed.where(f"block >= {speculative_end}")
        )
        with_state = written(
            _with_block_start_state(
                candidates.where(f"block >= {start} AND block < {end}"), admin_grants
            )
        )
        stale_blocks = sorted(
            row.block
            for row in with_state.where("is_stale").select("block").distinct().collect()
        )
        speculative = written(_replay_blocks(with_state.drop("is_stale"), stale_blocks))
        speculative_end = end
        # All blocks before the first stale one were correct, so its replay is also correct.
        finalized_end = stale_blocks[0] + 1 if stale_blocks else end
        finalized_changes = speculative.where(
            f"block < {finalized_end} AND change != 0"
        )
        changes.add(
            finalized_changes.selectExpr("target_user AS user_id", *_MOMENT, "change")
        )
        current_results = [speculative]
        if finalized_end < blocks:
            current_results.append(
                admin_grants := written(
                    _apply_admin_grant_changes(finalized_changes, admin_grants)
                )
            )
        release(with_state, *previous_results)
        previous_results, start, lookahead = (
            current_results,
            finalized_end,
            max(3 * lookahead // 4, 4 * (finalized_end - start)),
        )
    release(*previous_results)
    return changes.read()


def _with_block_start_state(requests: DataFrame, admin_grants: DataFrame) -> DataFrame:
    """Attach to each request the admin state as of the start of its block.

    ``held`` is whether the target user is an admin of the project, and ``seats`` is the requester's admin grant
    count. ``is_stale`` flags requests that were never replayed or were last replayed from a different state.
    """
    grant_states = (
        requests.groupBy(*REQUEST_KEY, "block")
        .agg(
            F.expr(
                "max_by(appoints, struct(requested_at, request_id)) FILTER (WHERE accepted) AS left_held"
            )
        )
        .join(admin_grants.withColumn("is_seat", F.lit(True)), REQUEST_KEY, "left")
        .selectExpr(
            *REQUEST_KEY,
            "block",
            "left_held",
            f"coalesce(last(left_held, true) {_preceding_rows_window_sql('target_user, project_id', 'block')}, is_seat, false) AS held",
        )
    )
    deltas = grant_states.selectExpr(
        "target_user AS user_id", "block", "int(left_held) - int(held) AS change"
    )
    requesters = requests.selectExpr("requested_by AS user_id", "block")
    start_counts = _admin_grants_at_run_start(
        union_by_name([deltas, requesters]), admin_grants, "block"
    ).withColumnRenamed("user_id", "requested_by")
    return (
        requests.selectExpr("* EXCEPT (seats, held)", "struct(seats, held) AS assumed")
        .join(grant_states.drop("left_held"), [*REQUEST_KEY, "block"])
        .join(start_counts, ["requested_by", "block"])
        .selectExpr(
            "* EXCEPT (assumed)", "NOT assumed <=> struct(seats, held) AS is_stale"
        )
    )


def _admin_grants_at_run_start(
    changes: DataFrame, admin_grants: DataFrame, run: str
) -> DataFrame:
    """Count each user's admin grants (``seats``) at the start of each ``run`` (period or block) in ``changes``."""
    return (
        union_by_name(
            [
                admin_grants.selectExpr(
                    "target_user AS user_id", f"-1 AS {run}", "1 AS change"
                ),
                changes,
            ]
        )
        .groupBy("user_id", run)
        .agg(F.sum("change").alias("net"))
        .selectExpr(
            "user_id",
            run,
            f"coalesce(sum(net) {_preceding_rows_window_sql('user_id', run)}, 0) AS seats",
        )
    )


def _apply_admin_grant_changes(
    changes: DataFrame, admin_grants: DataFrame
) -> DataFrame:
    deltas = union_by_name([admin_grants.withColumn("change", F.lit(1)), changes])
    return (
        deltas.groupBy(*REQUEST_KEY)
        .agg(F.sum("change").alias("net"))
        .where("net > 0")
        .drop("net")
    )


def _preceding_rows_window_sql(keys: str, run: str) -> str:
    return f"OVER (PARTITION BY {keys} ORDER BY {run} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _replay_blocks(requests: DataFrame, blocks: list[int]) -> DataFrame:
    needs_replay = F.col("block").isin(blocks)
    replayed = (
        requests.where(needs_replay)
        .groupBy("block")
        .applyInPandas(_make_block_replayer(), requests.schema)
    )
    return replayed.unionByName(requests.where(~needs_replay))


def _make_block_replayer() -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return the function that replays one block, which must be processed sequentially.

    It is a closure so that it is serialized with the tasks.
    """

    def replay_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["requested_at", "request_id"])
        grant_deltas = Counter()
        has_admin_grant = {}
        accepted_flags = []
        changes = []
        for request in block.itertuples():
            accepted = request.seats + grant_deltas[request.requested_by] > 0
            change = 0
            if accepted:
                grant_key = (request.target_user, request.project_id)
                change = int(request.appoints) - int(
                    has_admin_grant.get(grant_key, request.held)
                )
                has_admin_grant[grant_key] = request.appoints
                grant_deltas[request.target_user] += change
            accepted_flags.append(accepted)
            changes.append(change)
        return block.assign(accepted=accepted_flags, change=changes)

    return replay_block
