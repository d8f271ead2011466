"""Reference SQL for the reporting queries. Approximate columns are omitted."""

import re

from spendlens.queries import anomalies_sql, costs_sql, security_sql
from spendlens.queries.common_sql import DAILY_COSTS, day, cast_money
from spendlens.queries.defaults import PROJECT
from spendlens.queries.forecasts_sql import FORECAST_SUMMARY, UPCOMING_FORECASTS
from spendlens.queries.monitoring_sql import RUN_HEALTH
from spendlens.views.controls import DASHBOARD_CONTROLS

_TOTAL, _DBU, _INFRA = (
    cast_money(f"sum({cost_type}_cost)") for cost_type in ("total", "dbu", "infra")
)
_WEEK_TOTALS = f"{_TOTAL} AS total_cost_7d, {_DBU} AS total_dbu_cost_7d, {_INFRA} AS total_infra_cost_7d"


def _costs_with_daily_totals_sql(group_cols: str, lookback_days: int) -> str:
    """Build SQL for recent cost rows, with the daily total in ``day_sum`` on one row per group, project and day."""
    return f"""
        SELECT *, IF(row_number() OVER same_day = 1, sum(total_cost) OVER same_day, NULL) AS day_sum
        FROM project_costs WHERE usage_date >= {day(-lookback_days)}
        WINDOW same_day AS (PARTITION BY {group_cols}, project_id, usage_date)"""


def _anomaly_counts_sql(condition: str) -> str:
    return f"""
        SELECT project_id, count(*) AS found, count(*) FILTER (severity IN ('high', 'critical')) AS urgent,
               max(detected_at) AS latest
        FROM anomalies WHERE usage_date >= {day(-7)} AND {condition} GROUP BY ALL"""


DAILY_COST_SUMMARY = f"""
    SELECT project_id, usage_date, region, {_DBU} AS total_dbu_cost, {_INFRA} AS total_infra_cost,
           {_TOTAL} AS total_cost, count(DISTINCT cluster_id) AS active_clusters
    FROM project_costs GROUP BY ALL"""

WEEKLY_COST_SUMMARY = f"""
    SELECT project_id, region, compute_type, CAST(date_trunc('week', usage_date) AS DATE) AS week_start,
           {_TOTAL} AS weekly_total_cost, {_DBU} AS weekly_dbu_cost, {_INFRA} AS weekly_infra_cost,
           avg(day_sum) AS avg_daily_cost, count(DISTINCT usage_date) AS days_with_data,
           count(DISTINCT cluster_id) AS unique_clusters
    FROM ({_costs_with_daily_totals_sql("region, compute_type", 90)}) GROUP BY ALL"""

_LAGS = """lag(total_cost) OVER series AS prev_day_cost, lag(total_cost, 7) OVER series AS week_ago_cost,
           avg(total_cost) OVER (series ROWS 6 PRECEDING) AS rolling_7day_avg"""

COST_TRENDS = f"""
    SELECT project_id, region, usage_date, total_cost, {_LAGS}
    FROM ({DAILY_COST_SUMMARY}) WHERE usage_date >= {day(-30)}
    WINDOW series AS (PARTITION BY project_id, region ORDER BY usage_date)"""

COST_TRENDS_WITH_FORECAST = f"""
    SELECT *, IF(prev_day_cost > 0, 100 * (total_cost - prev_day_cost) / prev_day_cost, NULL)
               AS day_over_day_change_pct,
           IF(week_ago_cost > 0, 100 * (total_cost - week_ago_cost) / week_ago_cost, NULL)
               AS week_over_week_change_pct
    FROM (SELECT project_id, usage_date, 'actual' AS data_type, region, compute_type, total_cost, dbu_cost,
                 infra_cost, {_LAGS}, avg(total_cost) OVER (series ROWS 29 PRECEDING) AS rolling_30day_avg
          FROM ({DAILY_COSTS}) WHERE usage_date >= {day(-30)}
          WINDOW series AS (PARTITION BY project_id ORDER BY usage_date))
    UNION ALL BY NAME
    SELECT project_id, forecast_date AS usage_date, 'forecast' AS data_type, predicted_cost AS total_cost,
           confidence_lower, confidence_upper {UPCOMING_FORECASTS}"""

COMPUTE_BREAKDOWN = f"""
    SELECT compute_type, region, {_TOTAL} AS total_cost, {_DBU} AS total_dbu_cost, {_INFRA} AS total_infra_cost,
           count(DISTINCT project_id) AS project_count, count(DISTINCT cluster_id) AS cluster_count,
           avg(day_sum) AS avg_daily_cost
    FROM ({_costs_with_daily_totals_sql("region, compute_type", 7)}) GROUP BY ALL"""

REGIONAL_ANALYSIS = f"""
    SELECT region, count(DISTINCT project_id) AS project_count, {_WEEK_TOTALS},
           avg(day_sum) AS avg_daily_cost_per_project, count(DISTINCT cluster_id) AS total_clusters,
           count(DISTINCT compute_type) AS compute_types_used, max(usage_date) AS last_activity_date
    FROM ({_costs_with_daily_totals_sql("region", 7)}) GROUP BY ALL"""

PROJECT_SUMMARY = f"""
    WITH spend AS (
        SELECT project_id, region, count(DISTINCT usage_date) AS days_with_data, {_WEEK_TOTALS},
               avg(day_sum) AS avg_daily_cost, {cast_money("max(day_sum)")} AS max_daily_cost,
               {cast_money("min(day_sum)")} AS min_daily_cost, stddev_samp(day_sum) AS cost_stddev,
               count(DISTINCT cluster_id) AS active_clusters, max(usage_date) AS last_usage_date
        FROM ({_costs_with_daily_totals_sql("region", 7)}) GROUP BY ALL)
    SELECT spend.*, coalesce(found, 0) AS anomaly_count, coalesce(urgent, 0) AS high_severity_anomalies,
           latest AS last_anomaly_date, avg_predicted_cost AS avg_forecasted_cost,
           total_predicted_cost AS total_forecasted_cost, min_predicted_cost AS min_forecasted_cost,
           max_predicted_cost AS max_forecasted_cost,
           IF(avg_predicted_cost > 0 AND avg_daily_cost > 0, 100 * (avg_predicted_cost / avg_daily_cost - 1), NULL)
               AS forecasted_change_pct,
           IF(avg_daily_cost > 0, 100 * coalesce(cost_stddev, 0) / avg_daily_cost, 0) AS cost_volatility_pct
    FROM spend LEFT JOIN ({_anomaly_counts_sql("status = 'open'")}) USING (project_id)
               LEFT JOIN ({FORECAST_SUMMARY}) USING (project_id)"""

PROJECT_FILTER_LIST = f"""
    SELECT project_id, region, max(usage_date) AS last_activity, count(*) AS active_days
    FROM ({DAILY_COST_SUMMARY}) WHERE usage_date >= {day(-30)} GROUP BY ALL"""

REGION_FILTER_LIST = f"""
    SELECT region, count(*) AS project_count, max(last_activity) AS last_activity
    FROM ({PROJECT_FILTER_LIST}) GROUP BY ALL"""

TEAM_MONTHLY_CHARGEBACK = f"""
    SELECT *, IF(sum(total_cost) OVER same_month > 0, 100 * total_cost / sum(total_cost) OVER same_month, NULL)
               AS share_pct
    FROM (SELECT CAST(date_trunc('month', usage_date) AS DATE) AS cost_month, team, environment,
                 {_DBU} AS dbu_cost, {_INFRA} AS infra_cost, {_TOTAL} AS total_cost,
                 count(DISTINCT project_id) AS project_count
          FROM project_costs GROUP BY ALL)
    WINDOW same_month AS (PARTITION BY cost_month)"""

APPROX_REGIONAL_FOOTPRINT = f"""
    SELECT region, CAST(date_trunc('week', usage_date) AS DATE) AS week_start, {_TOTAL} AS total_cost
    FROM project_costs GROUP BY region, ROLLUP (week_start)"""

BI_EXPORT_JOB = f"""
    WITH outlook AS (
        SELECT project_id, avg(predicted_cost) AS mean, {cast_money("sum(predicted_cost)")} AS total
        FROM forecasts WHERE forecast_date >= {day(0)} GROUP BY ALL),
    advice AS (
        SELECT project_id, {cast_money("sum(potential_savings)")} AS potential_savings, count(*) AS pieces
        FROM optimization_recommendations WHERE status = 'pending' GROUP BY ALL)
    SELECT project_costs.*, found AS anomaly_count, urgent AS high_severity_anomalies, mean AS avg_forecasted_cost,
           total AS total_forecasted_cost, potential_savings, pieces AS recommendation_count
    FROM project_costs LEFT JOIN ({_anomaly_counts_sql("true")}) USING (project_id)
         LEFT JOIN outlook USING (project_id) LEFT JOIN advice USING (project_id)
    WHERE usage_date >= {day(-30)}"""

DASHBOARD_PUBLISH_JOB = f"""
    SELECT 'trend' AS chart, CAST(usage_date AS VARCHAR) AS label, data_type AS detail,
           CAST(total_cost AS DOUBLE) AS value
    FROM ({COST_TRENDS_WITH_FORECAST}) WHERE project_id = '{PROJECT}'
    UNION ALL SELECT 'breakdown', compute_type, region, total_cost FROM ({COMPUTE_BREAKDOWN})
    UNION ALL SELECT 'projects', project_id, region, total_cost_7d FROM ({PROJECT_SUMMARY})
    UNION ALL SELECT 'anomalies', anomaly_id, severity, actual_cost FROM anomalies
              WHERE severity IN ('high', 'critical') AND usage_date >= {day(-30)}
    UNION ALL SELECT 'health', pipeline_name, NULL, success_rate_pct FROM ({RUN_HEALTH})"""

_DASHBOARDS = {
    "cost_trends_with_forecast": COST_TRENDS_WITH_FORECAST,
    "compute_breakdown": COMPUTE_BREAKDOWN,
    "anomaly_details": anomalies_sql.ANOMALY_DETAILS,
    "project_summary": PROJECT_SUMMARY,
    "regional_analysis": REGIONAL_ANALYSIS,
    "pending_recommendations": costs_sql.PENDING_RECOMMENDATIONS,
    "run_health": RUN_HEALTH,
    "recent_access_log": security_sql.RECENT_ACCESS_LOG,
    "project_filter_list": PROJECT_FILTER_LIST,
    "region_filter_list": REGION_FILTER_LIST,
    "bi_export_job": BI_EXPORT_JOB,
}


def _shift_date_literals(statement: str, days: int) -> str:
    return re.sub(r"DATE '[-\d]+'", rf"(\g<0> + {days})", statement)


ROLLING_VIEWS_JOB = " UNION ALL ".join(
    f"""SELECT '{view}' AS view_name, {day(days)} AS as_of_date, count(*) AS row_count,
               CAST(sum({control_expr}) AS DECIMAL(28,2)) AS control_total FROM ({_shift_date_literals(_DASHBOARDS[view], days)})"""
    for days in (0, 1, 8)
    for view, control_expr in DASHBOARD_CONTROLS.items()
)
