"""Trace admin privileges through their delegation chains."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendlens.operators.frames import union_by_name
from spendlens.operators.permissions import IS_ADMIN_GRANT
from spendlens.operators.skew import join_summary
from spendlens.session import IterationResults, release, written

# Contracting an admin node multiplies the edges to it by its grantor count. Nodes with up to two grantors are always
# contracted; nodes with more are contracted only if the iteration cannot produce more edges than this limit.
_AFFORDABLE_LINKS = 2_000_000


def resolve_delegation_chains(
    permissions: DataFrame, root: str = "system"
) -> DataFrame:
    """Return each active admin's shortest path length to ``root`` via admin grants, and their active grants issued.

    ``chain_depth`` is null for an admin whose grantors are unknown, are no longer admins, or form a cycle.
    """
    admin_grants = permissions.filter(IS_ADMIN_GRANT).select("user_id", "granted_by")
    grant_counts = (
        permissions.filter("is_active")
        .groupBy(F.col("granted_by").alias("user_id"))
        .count()
    )
    admins = admin_grants.select("user_id").distinct()
    return (
        admins.join(
            _compute_chain_depths(admin_grants, root, admins.count()), "user_id", "left"
        )
        .join(grant_counts, "user_id", "left")
        .selectExpr(
            "user_id",
            "int(depth) AS chain_depth",
            "depth IS NOT NULL AS is_traceable",
            "coalesce(count, 0) AS grants_issued",
        )
    )


def _compute_chain_depths(
    admin_grants: DataFrame, root: str, num_admins: int
) -> DataFrame:
    """Compute each traceable admin's ``depth`` by contracting the grant graph until no edges to the root remain.

    An edge means that ``user_id`` is ``steps`` grants away from ``via``, which is null for the root. Each iteration
    removes admins whose depth is final and contracts admins with few grantors. This halves chain lengths and
    eliminates edges that lead to dead ends or cycles.
    """
    edges = admin_grants.filter("granted_by IS NOT NULL").select(
        "user_id",
        F.nullif("granted_by", F.lit(root)).alias("via"),
        F.lit(1).cast("long").alias("steps"),
    )
    depths = IterationResults(admin_grants.sparkSession, "user_id STRING, depth BIGINT")
    previous_edges = []
    while True:
        observation = Observation()
        metrics = map(
            F.expr, ["min(IF(via IS NULL, steps, NULL)) AS nearest", "count(*) AS size"]
        )
        edges = written(
            _keep_shortest_edges(edges, num_admins).observe(observation, *metrics)
        )
        release(*previous_edges)
        if (nearest := observation.get.get("nearest")) is None:
            release(edges)
            return depths.read()
        previous_edges = [edges]
        admins = _resolve_root_edges(edges, nearest)
        depths.add(admins.filter("is_settled").select("user_id", "depth"))
        edges = _contract_graph(
            edges,
            admins,
            max_grantors=max(2, _AFFORDABLE_LINKS // observation.get["size"]),
        )


def _keep_shortest_edges(edges: DataFrame, num_admins: int) -> DataFrame:
    """Keep the shortest edge per node pair. Shortest paths are acyclic, so drop self-loops and overlong edges."""
    valid_edges = edges.filter(f"NOT user_id <=> via AND steps <= {num_admins}")
    return valid_edges.groupBy("user_id", "via").agg(F.min("steps").alias("steps"))


def _resolve_root_edges(edges: DataFrame, nearest: int) -> DataFrame:
    """Mark admins as settled if their edge to the root is their only path, or no other path can be shorter."""
    return (
        edges.groupBy("user_id")
        .agg(
            F.expr("min(IF(via IS NULL, steps, NULL)) AS depth"),
            F.expr(f"{nearest} + min(IF(via IS NULL, NULL, steps)) AS best_hope"),
            F.count("via").alias("grantors"),
        )
        .selectExpr(
            "*",
            "depth IS NOT NULL AND (grantors = 0 OR depth <= best_hope) AS is_settled",
        )
    )


def _contract_graph(
    edges: DataFrame, admins: DataFrame, max_grantors: int
) -> DataFrame:
    """Redirect unsettled admins' edges from settled grantors to the root, then extend them past contracted nodes."""
    unsettled = admins.filter("NOT is_settled").select("user_id", "grantors")
    settled = admins.filter("is_settled").selectExpr("user_id AS via", "depth")
    remaining_edges = join_summary(
        join_summary(edges, unsettled, ["user_id"], "inner"), settled, ["via"]
    ).selectExpr(
        "user_id",
        "IF(depth IS NULL, via, NULL) AS via",
        "steps + coalesce(depth, 0) AS steps",
        "grantors",
    )
    identity_edges = unsettled.filter(f"grantors > {max_grantors}").selectExpr(
        "user_id", "user_id AS via", "0L AS steps"
    )
    next_hops = union_by_name(
        [remaining_edges.filter(f"grantors <= {max_grantors}"), identity_edges]
    )
    extended_edges = join_summary(
        remaining_edges.filter("via IS NOT NULL"),
        next_hops.selectExpr("user_id AS via", "via AS beyond", "steps AS further"),
        ["via"],
        "inner",
    ).selectExpr("user_id", "beyond AS via", "steps + further AS steps")
    return union_by_name([remaining_edges.filter("via IS NULL"), extended_edges])
