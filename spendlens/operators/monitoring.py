"""System health monitoring: job runs, table freshness and yesterday's spend.

``health_checks`` combines the three checks into one DataFrame. Alerts, recommendations and the report are all
derived from it, so a job scans the large tables only once.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import (
    as_utc,
    date_in_last_days,
    days_before,
    timestamp_lit,
    timestamp_in_last_days,
    utc_day,
)
from spendlens.functions.ids import stable_id
from spendlens.functions.money import MONEY
from spendlens.operators.frames import union_by_name
from spendlens.operators.runs import SlaTargets, run_health
from spendlens.operators.series import daily_cost_series

# Maps each monitored table to its date column and its last-write timestamp column.
_FRESHNESS_COLUMNS = {
    "project_costs": ("usage_date", "updated_at"),
    "anomalies": ("usage_date", "detected_at"),
    "forecasts": ("forecast_date", "created_at"),
}
_RECENT_DAYS = 7
_MIN_TIMESTAMP = "TIMESTAMP '0001-01-01 00:00:00Z'"

_SEVERITY_SQL = "IF(alert_type = 'pipeline_failure', 'critical', 'warning') AS severity"
_MESSAGE_SQL = """CASE kind
    WHEN 'run' THEN format_string('Stage %s succeeded in %.1f%% of its runs.', subject, 100 * success_rate)
    WHEN 'table' THEN format_string('Table %s was last written %.1f hours ago.', subject, hours_since_update)
    ELSE format_string('Project %s spent %s yesterday; the limit is %s.', subject, daily_cost, threshold)
    END AS message"""
_RUN_FIELDS = "subject AS name, health_status AS status, success_rate, total_executions, error_count"
_RECOMMENDATION_FIELDS = (
    "recommendation_type",
    "subject",
    "priority",
    "title",
    "description",
    "action",
)
_RECOMMENDATION_SQL = """CASE
    WHEN alert_type = 'pipeline_failure' THEN array(
        'pipeline_optimization', subject, 'high', concat('Repair stage ', subject),
        format_string('Only %.1f%% of its recent runs succeeded.', 100 * success_rate),
        'Read the error messages in the run log and remove their cause.')
    WHEN is_slow THEN array(
        'performance_optimization', subject, 'medium', concat('Speed up stage ', subject),
        format_string('Its recent runs took %.1f seconds on average.', avg_execution_time),
        'Look at its query plan, its input size and the resources it is given.')
    WHEN alert_type = 'data_staleness' THEN array(
        'data_freshness', NULL, 'high', 'Bring stale tables up to date',
        'At least one table is overdue, so dashboards may show old figures.',
        'Check that the jobs which write these tables start and finish on time.')
    WHEN alert_type = 'cost_threshold_exceeded' THEN array(
        'cost_optimization', NULL, 'medium', 'Look into projects over the daily limit',
        'At least one project spent more than the daily limit yesterday.',
        'Go through their largest clusters with the owners and agree on limits.')
    END"""


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for monitoring alerts. ``table_hours`` overrides ``fresh_hours`` for individual tables."""

    runs: SlaTargets = SlaTargets()
    run_days: int = 7
    daily_cost: float = 1000
    fresh_hours: float = 2
    table_hours: Mapping[str, float] = field(default_factory=dict)


def last_update(table_name: str, df: DataFrame, as_of: date) -> DataFrame:
    """Return one row with the latest write timestamp of a monitored table; null if the table is empty.

    Recent dates provide a lower bound that is pushed down to the full table scan. Older files can then be skipped
    using their statistics, while a later correction to an old date is still found.
    """
    date_column, timestamp_column = _FRESHNESS_COLUMNS[table_name]
    recent_rows = df.filter(date_in_last_days(date_column, as_of, _RECENT_DAYS))
    lower_bound = recent_rows.selectExpr(
        f"coalesce(max({timestamp_column}), {_MIN_TIMESTAMP})"
    ).scalar()
    return df.filter(F.col(timestamp_column) >= lower_bound).agg(
        F.max(timestamp_column).alias("last_update")
    )


def data_freshness(
    tables: Mapping[str, DataFrame],
    now: datetime,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return each monitored table's last update time and whether it is fresh. Empty tables are omitted."""
    last_updates = union_by_name(
        last_update(name, df, as_utc(now).date()).withColumns(
            {
                "table_name": F.lit(name),
                "allowed": F.lit(
                    thresholds.table_hours.get(name, thresholds.fresh_hours)
                ),
            }
        )
        for name, df in tables.items()
    )
    return (
        last_updates.filter("last_update IS NOT NULL")
        .withColumn("now", timestamp_lit(now))
        .selectExpr(
            "table_name",
            "last_update",
            "(unix_micros(now) - unix_micros(last_update)) / 3.6e9 AS hours_since_update",
            "hours_since_update <= allowed AS is_fresh",
        )
    )


def find_threshold_breaches(
    costs: DataFrame, as_of: date, threshold: float = AlertThresholds.daily_cost
) -> DataFrame:
    """Find projects whose cost exceeded ``threshold`` on the last complete day."""
    return (
        daily_cost_series(
            costs.filter(F.col("usage_date") == F.lit(days_before(as_of, 1)))
        )
        .selectExpr("project_id", "usage_date", "total_cost AS daily_cost")
        .withColumn("threshold", F.lit(threshold).cast(MONEY))
        .filter("daily_cost > threshold")
    )


def health_checks(
    logs: DataFrame,
    tables: Mapping[str, DataFrame],
    now: datetime,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Return one row per job stage, monitored table and breaching project; ``alert_type`` is null if healthy."""
    as_of = as_utc(now).date()
    runs = run_health(logs, as_of, thresholds.run_days, thresholds.runs).selectExpr(
        "'run' AS kind",
        "pipeline_name AS subject",
        """CASE health_status WHEN 'critical' THEN 'pipeline_failure'
                              WHEN 'warning' THEN 'pipeline_warning' END AS alert_type""",
        "health_status",
        "success_rate",
        "total_executions",
        "error_count",
        "last_execution",
        "avg_execution_time",
        f"avg_execution_time > {thresholds.runs.mean_seconds} AS is_slow",
    )
    freshness = data_freshness(tables, now, thresholds).selectExpr(
        "'table' AS kind",
        "table_name AS subject",
        "IF(is_fresh, NULL, 'data_staleness') AS alert_type",
        "last_update",
        "hours_since_update",
        "is_fresh",
    )
    breaches = find_threshold_breaches(
        tables["project_costs"], as_of, thresholds.daily_cost
    ).selectExpr(
        "'project' AS kind",
        "project_id AS subject",
        "'cost_threshold_exceeded' AS alert_type",
        "daily_cost",
        "threshold",
    )
    return union_by_name([runs, freshness, breaches])


def health_alerts(checks: DataFrame, now: datetime) -> DataFrame:
    """Build an alert for each failed check, with a deterministic id derived from its type, subject and ``now``."""
    return checks.filter("alert_type IS NOT NULL").select(
        stable_id("alert_type", "subject", F.lit(as_utc(now).isoformat())).alias(
            "alert_id"
        ),
        "alert_type",
        "subject",
        F.expr(_SEVERITY_SQL),
        F.expr(
            "coalesce(success_rate, hours_since_update, double(daily_cost)) AS measure"
        ),
        F.expr(_MESSAGE_SQL),
        timestamp_lit(now).alias("created_at"),
        F.expr(
            """struct(success_rate, error_count, last_execution, last_update, hours_since_update,
                      daily_cost, threshold) AS details"""
        ),
    )


def health_recommendations(checks: DataFrame) -> DataFrame:
    """Return one recommendation per failing or slow stage, one for all stale tables and one for all breaches."""
    return (
        checks.select(_recommendation_struct().alias("advice"))
        .filter("advice IS NOT NULL")
        .select("advice.*")
        .distinct()
    )


def health_report(checks: DataFrame, now: datetime) -> DataFrame:
    """Aggregate all checks into one nested row. Its arrays hold one small entry per check, never raw rows."""
    return checks.agg(*_report_columns(now, _RUN_FIELDS))


def full_health_report(checks: DataFrame, now: datetime) -> DataFrame:
    """Extend ``health_report`` with an id, run times, alerts, recommendations and a JSON copy of the whole report.

    A single aggregation builds all the arrays, so an executor writes them directly to storage.
    """
    alert_sql = f"IF(alert_type IS NULL, NULL, struct(alert_type, {_SEVERITY_SQL}, {_MESSAGE_SQL}))"
    report = checks.agg(
        stable_id(F.lit(as_utc(now).isoformat())).alias("report_id"),
        *_report_columns(now, f"{_RUN_FIELDS}, avg_execution_time, last_execution"),
        F.expr(f"sort_array(collect_list({alert_sql})) AS alerts"),
        F.sort_array(F.collect_set(_recommendation_struct())).alias("recommendations"),
    )
    return report.withColumn(
        "report_json",
        F.to_json(F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"}),
    )


def health_history(reports: DataFrame) -> DataFrame:
    """Return one row per stored report and job stage, with the stage's status in the previous day's last report.

    ``previous_status`` is null if that day has no report, or if its last report does not include the stage.
    """
    dated_reports = reports.select(
        "generated_at", "runs", utc_day("generated_at").alias("day")
    )
    stages = dated_reports.select("generated_at", "day", F.inline("runs"))
    last_report_times = dated_reports.groupBy("day").agg(
        F.max("generated_at").alias("generated_at")
    )
    previous_statuses = stages.join(
        last_report_times, ["day", "generated_at"], "left_semi"
    ).selectExpr("day + 1 AS day", "name", "status AS previous_status")
    return stages.join(previous_statuses, ["day", "name"], "left").selectExpr(
        "generated_at",
        "name AS pipeline_name",
        "total_executions",
        "success_rate",
        "status",
        "error_count",
        "avg_execution_time",
        "last_execution",
        "previous_status",
    )


def status_checks(
    costs: DataFrame,
    logs: DataFrame,
    anomalies: DataFrame,
    forecasts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row showing whether each of the four jobs has produced recent output."""
    return last_update("project_costs", costs, as_of).select(
        F.col("last_update").alias("last_cost_update"),
        _count(logs, timestamp_in_last_days("start_time", as_of, 1)).alias(
            "recent_runs"
        ),
        _count(anomalies, timestamp_in_last_days("detected_at", as_of, 7)).alias(
            "recent_anomalies"
        ),
        _count(forecasts, date_in_last_days("forecast_date", as_of, 0)).alias(
            "upcoming_forecasts"
        ),
    )


def _recommendation_struct() -> Column:
    field_values = F.expr(_RECOMMENDATION_SQL)
    return F.when(
        field_values.isNotNull(),
        F.struct(
            *[
                field_values[index].alias(name)
                for index, name in enumerate(_RECOMMENDATION_FIELDS)
            ]
        ),
    )


def _report_columns(now: datetime, run_fields: str) -> list[Column]:
    return [
        timestamp_lit(now).alias("generated_at"),
        F.expr("min_by(health_status, success_rate) AS run_status"),
        _collect_checks("run", run_fields).alias("runs"),
        F.expr("IF(count_if(NOT is_fresh) > 0, 'stale', 'fresh') AS freshness_status"),
        _collect_checks("table", "subject AS table_name, last_update, is_fresh").alias(
            "freshness"
        ),
        F.expr("count_if(kind = 'project') > 0 AS threshold_exceeded"),
        _collect_checks("project", "subject AS project_id, daily_cost").alias(
            "high_cost_projects"
        ),
        F.expr("count(alert_type) AS alert_count"),
    ]


def _count(df: DataFrame, condition: Column) -> Column:
    return df.filter(condition).selectExpr("count(*)").scalar()


def _collect_checks(kind: str, fields: str) -> Column:
    return F.expr(
        f"sort_array(collect_list(IF(kind = '{kind}', struct({fields}), NULL)))"
    )
