"""Cluster projects into peer groups by their distribution of spend across the days of the week."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_last_days
from spendlens.session import checkpoint_dataframe

_TOLERANCE = 1e-6
# Lloyd's algorithm always converges, so no iteration limit is needed.
_NO_ITERATION_LIMIT = 2**31 - 1
_MAX_ATTEMPTS = 20

_MIN_PARTITIONS = 4


def weekday_profiles(
    cost_series: DataFrame, as_of: date, days: int = 60, min_points: int = 14
) -> DataFrame:
    """Return each weekday's share of spend, Monday first, per project with enough data points and a positive total."""

    def build_share_sql(weekday: int) -> str:
        weekday_cost_sql = f"sum(IF(weekday(usage_date) = {weekday}, total_cost, 0))"
        return f"try_divide(double(100 * {weekday_cost_sql}), double(100 * sum(total_cost)))"

    return (
        cost_series.filter(date_in_last_days("usage_date", as_of, days))
        .groupBy("project_id")
        .agg(
            F.expr(f"array({', '.join(map(build_share_sql, range(7)))}) AS profile"),
            F.expr(f"count(*) >= {min_points} AND sum(total_cost) > 0 AS usable"),
        )
        .filter("usable")
        .drop("usable")
    )


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 4,
    seed: int = 42,
    rows_per_task: int = 200_000,
) -> DataFrame:
    """Cluster the profiles with k-means and add ``group_id``, its centroid (``centre``) and the ``distance`` to it.

    A large distance indicates an outlier. Seeded initialization samples by row position, and partitioning is set by
    ``rows_per_task`` rather than the environment, so the same data and seed give the same clusters anywhere.
    """
    profiles = checkpoint_dataframe(profiles)
    effective_k = profiles.select("profile").distinct().limit(num_clusters).count()
    if effective_k <= 1:
        return profiles.selectExpr(
            "*", "0 AS group_id", "profile AS centre", "0D AS distance"
        )
    num_partitions = max(_MIN_PARTITIONS, math.ceil(profiles.count() / rows_per_task))
    sorted_profiles = profiles.repartition(
        num_partitions, "project_id"
    ).sortWithinPartitions("project_id")
    distances_sql = ", ".join(
        _centroid_distance_sql(*indexed_centroid)
        for indexed_centroid in enumerate(
            _fit_centroids(sorted_profiles, effective_k, seed)
        )
    )
    return profiles.selectExpr(
        "*", f"array_min(array({distances_sql})) AS nearest"
    ).selectExpr(
        "project_id",
        "profile",
        "nearest.group_id",
        "nearest.centre",
        "nearest.distance",
    )


def _fit_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Fit k-means to convergence and return the sorted centroids. Retry with a new seed if any cluster is empty."""
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt * num_clusters,
            tol=_TOLERANCE,
            maxIter=_NO_ITERATION_LIMIT,
        ).fit(vectors)
        centroids = [
            centroid.tolist()
            for centroid, size in zip(
                model.clusterCenters(), model.summary.clusterSizes
            )
            if size
        ]
        if len(centroids) == num_clusters:
            return sorted(centroids)
    raise RuntimeError(
        f"{_MAX_ATTEMPTS} starts of k-means all left one of the {num_clusters} groups empty."
    )


def _centroid_distance_sql(group_id: int, centroid: list[float]) -> str:
    squared_distance_sql = " + ".join(
        f"pow(profile[{weekday}] - ({share!r}D), 2)"
        for weekday, share in enumerate(centroid)
    )
    centroid_sql = ", ".join(f"{share!r}D" for share in centroid)
    return f"struct(sqrt({squared_distance_sql}) AS distance, {group_id} AS group_id, array({centroid_sql}) AS centre)"
