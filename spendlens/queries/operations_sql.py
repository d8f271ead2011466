"""Reference SQL for the operations queries."""

from spendlens.plans.exports import EXPORTED_TABLES
from spendlens.queries.common_sql import day, cast_money
from spendlens.queries.costs_sql import COST_WINDOW_REFRESH_JOB

_PARTITIONED_BY = {
    "project_costs": "usage_date",
    "anomalies": "usage_date",
    "forecasts": "forecast_date",
    "run_logs": "start_time",
    "workspace_config": "NULL",
    "user_permissions": "NULL",
    "audit_logs": "accessed_at",
    "optimization_recommendations": "created_at",
}

TABLE_SETUP_JOB = " UNION ALL ".join(
    f"""SELECT table_name, partition_day, count(*) AS row_count
        FROM (SELECT '{table}' AS table_name, CAST({column} AS DATE) AS partition_day FROM {table}) GROUP BY ALL"""
    for table, column in _PARTITIONED_BY.items()
)

CSV_EXPORT_RELOAD_JOB = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
               CAST({f"coalesce(sum(length({column})), 0)" if dtype == "STRING" else "NULL"} AS BIGINT) AS text_length
        FROM {spec.name}"""
    for spec in EXPORTED_TABLES
    for column, dtype in spec.columns.items()
)

SCHEDULED_RUN_JOB = f"""
    WITH days AS (
        SELECT *, IF(usage_date >= {day(-7)}, CAST(100 * total_cost AS HUGEINT), NULL) AS y
        FROM ({COST_WINDOW_REFRESH_JOB})),
    weeks AS (SELECT project_id, count(y) AS n, sum(y) AS s, sum(y * y) AS ss FROM days GROUP BY ALL)
    SELECT project_id, {cast_money("coalesce(sum(y), 0) * 0.01")} AS refreshed_cost,
           IF(count(total_cost) FILTER (usage_date BETWEEN {day(-30)} AND {day(-8)}) > 0,
              count(*) FILTER ((n * y - s) * (n * y - s) * (n - 1) > 4 * n * (n * ss - s * s)), 0) AS spike_days,
           CAST(IF(count(total_cost) FILTER (usage_date >= {day(-60)}) >= 14, 7, 0) AS BIGINT) AS forecast_rows,
           count(*) FILTER (usage_date = {day(-1)} AND total_cost > 1000) > 0 AS threshold_alert
    FROM days JOIN weeks USING (project_id) GROUP BY project_id"""
