"""Generate cost-saving recommendations and measure the savings from implemented ones."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import (
    as_utc,
    date_in_last_days,
    timestamp_lit,
    timestamp_in_last_days,
    utc_day,
)
from spendlens.functions.ids import stable_id
from spendlens.functions.labels import label_rank
from spendlens.functions.money import MONEY, exact_mean
from spendlens.operators.costs import PROJECT_DAY
from spendlens.operators.extraction import extract_tags
from spendlens.operators.frames import union_by_name
from spendlens.operators.series import daily_cost_series
from spendlens.operators.skew import join_summary

PRIORITIES = ("low", "medium", "high")
CLUSTER_KEY = ["project_id", "workspace_id", "cluster_id"]


@dataclass(frozen=True)
class SavingsRules:
    """Recommendation thresholds and estimated daily savings.

    Attributes:
        idle_hours, idle_savings: a cluster inactive for more than ``idle_hours`` is idle, and terminating it
            saves a flat ``idle_savings``.
        days, costly_day, min_days: a project is flagged for review if its daily cost exceeded ``costly_day``
            on at least ``min_days`` of the last ``days`` days.
        review_share: expected savings from a review, as a fraction of the mean cost of those high-cost days.
    """

    idle_hours: float = 24
    idle_savings: float = 50
    days: int = 7
    costly_day: float = 200
    min_days: int = 3
    review_share: float = 0.3


def extract_cluster_activity(billing: DataFrame) -> DataFrame:
    """Extract activity timestamps for project-tagged clusters from usage records. Supports streaming input."""
    required_not_null = "project_id IS NOT NULL AND cluster_id IS NOT NULL AND last_activity_time IS NOT NULL"
    return (
        extract_tags(billing)
        .filter(required_not_null)
        .select(*CLUSTER_KEY, "last_activity_time")
    )


def latest_activity(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*CLUSTER_KEY).agg(
        F.max("last_activity_time").alias("last_activity_time")
    )


def is_idle(now: datetime, hours: float = SavingsRules.idle_hours) -> Column:
    return F.col("last_activity_time") < timestamp_lit(
        as_utc(now) - timedelta(hours=hours)
    )


def recommend_idle_cluster_shutdown(
    billing: DataFrame, now: datetime, rules: SavingsRules = SavingsRules()
) -> DataFrame:
    """Recommend terminating clusters that have been inactive for more than ``rules.idle_hours``."""
    idle_clusters = latest_activity(extract_cluster_activity(billing)).filter(
        is_idle(now, rules.idle_hours)
    )
    return idle_clusters.selectExpr(
        "'cluster_termination' AS recommendation_type",
        *CLUSTER_KEY,
        "'Shut down an idle cluster' AS title",
        f"""format_string('Cluster %s in workspace %s has shown no activity for over {rules.idle_hours} hours.',
                          cluster_id, coalesce(workspace_id, 'unknown')) AS description""",
        f"CAST({rules.idle_savings}BD AS {MONEY}) AS potential_savings",
        "'high' AS priority",
        "unix_micros(last_activity_time) AS occasion",
    )


def recommend_costly_project_review(
    costs: DataFrame, as_of: date, rules: SavingsRules = SavingsRules()
) -> DataFrame:
    """Recommend a cost review for projects with at least ``rules.min_days`` recent high-cost days."""
    costly_projects = (
        costs.filter(date_in_last_days("usage_date", as_of, rules.days))
        .groupBy(*PROJECT_DAY)
        .agg(F.sum("total_cost").alias("day_cost"))
        .filter(F.col("day_cost") > rules.costly_day)
        .groupBy("project_id")
        .agg(
            F.count("*").alias("days"),
            F.expr("CAST(sum(day_cost) AS DECIMAL(24,6)) AS spend"),
        )
        .filter(F.col("days") >= rules.min_days)
    )
    return costly_projects.selectExpr(
        "'cost_review' AS recommendation_type",
        "project_id",
        "'Review a project with sustained high spend' AS title",
        f"""format_string('Spend was above {rules.costly_day} on %d recent days, which averaged %s.',
                          days, CAST(spend / days AS {MONEY})) AS description""",
        f"CAST({rules.review_share}BD * spend / days AS {MONEY}) AS potential_savings",
        "'medium' AS priority",
    )


def recommendations(
    billing: DataFrame,
    costs: DataFrame,
    as_of: date,
    now: datetime,
    rules: SavingsRules = SavingsRules(),
) -> DataFrame:
    """Return idle-cluster and cost-review recommendations with status 'pending'.

    Each ID has a prefix identifying the recommendation type and target resource, and a suffix holding the
    cluster's last activity time or, if there is none, the ``as_of`` date.
    """
    combined = union_by_name(
        [
            recommend_idle_cluster_shutdown(billing, now, rules),
            recommend_costly_project_review(costs, as_of, rules),
        ]
    )
    id_suffix = F.coalesce(F.col("occasion").cast("string"), F.lit(f"{as_of:%Y%m%d}"))
    return combined.select(
        F.concat_ws(
            "-", stable_id("recommendation_type", *CLUSTER_KEY), id_suffix
        ).alias("recommendation_id"),
        "*",
        F.lit("pending").alias("status"),
        timestamp_lit(now).alias("created_at"),
    ).drop("occasion")


def filter_new_recommendations(
    candidates: DataFrame,
    stored: DataFrame,
    as_of: date,
    rules: SavingsRules = SavingsRules(),
) -> DataFrame:
    """Drop candidates that are already stored or duplicate a pending, dismissed or recently implemented one.

    Stored recommendations may come from other sources with arbitrary IDs. Duplicates are therefore matched not only
    by ID prefix but also by project and type, plus description for types that can occur several times per project.
    """
    description_key = F.when(
        F.col("recommendation_type") != "cost_review", F.col("description")
    )
    suppresses_duplicates = F.col("status").isin(
        "pending", "dismissed"
    ) | timestamp_in_last_days("implemented_at", as_of, rules.days)
    # Anti-join on ID first: between daily runs it removes nearly all candidates, keeping the other joins small.
    unmatched = _null_safe_anti_join(candidates, stored, F.col("recommendation_id"))
    unmatched = _null_safe_anti_join(
        unmatched,
        stored.filter(suppresses_duplicates),
        F.substring_index("recommendation_id", "-", 1),
    )
    return _null_safe_anti_join(
        unmatched,
        stored.filter(suppresses_duplicates),
        description_key,
        F.col("project_id"),
        F.col("recommendation_type"),
    )


def pending_recommendations(stored: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return recent pending recommendations in descending order of priority and potential savings."""
    return (
        stored.filter("status = 'pending'")
        .filter(timestamp_in_last_days("created_at", as_of, days))
        .drop("implemented_at")
        .withColumn("priority_score", label_rank("priority", PRIORITIES))
        .orderBy(
            F.desc("priority_score"), F.desc("potential_savings"), "recommendation_id"
        )
    )


def dismiss_superseded_recommendations(stored: DataFrame) -> DataFrame:
    """Return a dismissal decision for each pending recommendation that has a newer pending duplicate."""
    pending = stored.filter("status = 'pending'")
    dedup_keys = ["project_id", "recommendation_type", "title", "description"]
    latest = pending.groupBy(*dedup_keys).agg(
        F.expr("max(struct(created_at, recommendation_id)) AS newest")
    )
    superseded = join_summary(pending, latest, dedup_keys, "inner").filter(
        "recommendation_id != newest.recommendation_id"
    )
    return superseded.selectExpr(
        "recommendation_id AS id",
        "'dismissed' AS status",
        "newest.created_at AS decided_at",
    )


def realized_savings(stored: DataFrame, costs: DataFrame, days: int = 7) -> DataFrame:
    """Compare the project's mean daily cost before and after each recommendation's implementation date."""
    implemented = stored.filter(
        "status = 'implemented' AND implemented_at IS NOT NULL"
    ).select(
        "recommendation_id",
        "project_id",
        "potential_savings",
        utc_day("implemented_at").alias("change_day"),
    )
    change_keys = ["project_id", "change_day"]
    comparison_days = (
        implemented.select(*change_keys)
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(change_day - {days}, change_day + {days})) AS usage_date",
        )
    )
    first_day, last_day = comparison_days.selectExpr(
        "min(usage_date)", "max(usage_date)"
    ).first()
    period_costs = costs.filter(
        F.col("usage_date").between(F.lit(first_day), F.lit(last_day))
    )
    # Spark pushes this semi-join below the aggregate if the project list is small enough to broadcast.
    cost_series = daily_cost_series(period_costs).join(
        implemented.select("project_id").distinct(), "project_id", "left_semi"
    )
    cost_before_sql, cost_after_sql = (
        f"IF(usage_date {op} change_day, total_cost, NULL)" for op in "<>"
    )
    savings = (
        comparison_days.join(cost_series, PROJECT_DAY, "left")
        .groupBy(*change_keys)
        .agg(
            F.expr(f"count({cost_before_sql}) AS days_before"),
            exact_mean(cost_before_sql, "avg_cost_before"),
            F.expr(f"count({cost_after_sql}) AS days_after"),
            exact_mean(cost_after_sql, "avg_cost_after"),
        )
        .selectExpr("*", "avg_cost_before - avg_cost_after AS realized_daily_savings")
    )
    return join_summary(implemented, savings, change_keys).drop("change_day")


def _null_safe_anti_join(
    candidates: DataFrame, stored: DataFrame, *join_keys: Column
) -> DataFrame:
    """Return the candidates that match no stored row on ``join_keys``, using null-safe equality."""
    stored_keys = stored.select(
        [key.alias(f"sign_{index}") for index, key in enumerate(join_keys)]
    ).distinct()
    return candidates.join(
        stored_keys,
        [
            key.eqNullSafe(F.col(name))
            for key, name in zip(join_keys, stored_keys.columns)
        ],
        "left_anti",
    )
