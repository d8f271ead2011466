"""Reference SQL for the anomaly queries, excluding output that depends on the isolation forest."""

from spendlens.queries.common_sql import (
    DAILY_COSTS,
    POINTS,
    cents_half_up,
    day,
    cast_money,
)

_PHASES = f"""
    SELECT *, IF(usage_date >= {day(-7)}, 'detect', 'train') AS phase FROM ({POINTS})
    WHERE usage_date >= {day(-30)} QUALIFY count(DISTINCT phase) OVER (PARTITION BY project_id) = 2"""
_FEATURES = ("total", "dbu", "infra", "share", "sin", "cos")
_COSTS = ("total_cost", "dbu_cost", "infra_cost")

ANOMALY_DETECTION_JOB = f"""
    SELECT project_id, usage_date, total_cost AS actual_cost,
           {cents_half_up("sum(total_cost) OVER recent", "count(*) OVER recent")} AS expected_cost
    FROM ({_PHASES}) WHERE phase = 'detect'
    WINDOW recent AS (PARTITION BY project_id ORDER BY usage_date ROWS 6 PRECEDING)"""

ANOMALY_ISOLATION_SCORES = f"SELECT project_id, usage_date, phase FROM ({_PHASES})"

_SCALED = ", ".join(
    f"(min(d.{name}) - avg(t.{name})) / IF(stddev_pop(t.{name}) < 1e-9, 1, stddev_pop(t.{name})) AS {name}_scaled"
    for name in _FEATURES
)
ANOMALY_FEATURES_SCALED = f"""
    WITH raw AS (
        SELECT project_id, usage_date, phase, CAST(total_cost AS DOUBLE) AS total,
               CAST(dbu_cost AS DOUBLE) AS dbu, CAST(infra_cost AS DOUBLE) AS infra,
               dbu / (total + 1e-8) AS share, 2 * pi() * (isodow(usage_date) - 1) / 7 AS angle,
               sin(angle) AS sin, cos(angle) AS cos
        FROM ({_PHASES}))
    SELECT d.project_id, d.usage_date, d.phase, {_SCALED}
    FROM raw d JOIN raw t ON d.project_id = t.project_id AND t.phase = 'train' GROUP BY ALL"""

_ZSCORES = ", ".join(
    f"abs({cost} - avg({cost}) OVER week) / (stddev_samp({cost}) OVER week + 1e-8)"
    f" * CAST(min({cost}) OVER week != max({cost}) OVER week AS INT) AS {cost}_zscore"
    for cost in _COSTS
)
ANOMALY_ZSCORES = f"""
    SELECT *, {", ".join(f"coalesce({cost}_zscore > 2, false) AS {cost}_anomaly" for cost in _COSTS)}
    FROM (SELECT project_id, usage_date, {_ZSCORES} FROM ({POINTS}) WHERE usage_date >= {day(-7)}
          WINDOW week AS (PARTITION BY project_id))"""

_NUMBERED = f"SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY usage_date) AS place FROM ({POINTS})"
EXPECTED_COST_BASELINES = f"""
    SELECT project_id, usage_date, total_cost, avg(total_cost) OVER (series ROWS 6 PRECEDING) AS expected_cost_7d,
           avg(total_cost) OVER (series ROWS 29 PRECEDING) AS expected_cost_30d,
           IF(place > 1, regr_slope(total_cost, place) OVER (series ROWS 6 PRECEDING), NULL) AS cost_trend
    FROM ({_NUMBERED}) WINDOW series AS (PARTITION BY project_id ORDER BY usage_date)"""


def _rule_findings_sql(self_join_sql: str, fall: str) -> str:
    """Build SQL that classifies each day ``d`` against the days ``e`` that ``self_join_sql`` flags as ``in_week``.

    ``fall`` is the anomaly type assigned to outliers below the expected cost.
    """
    return f"""
    WITH points AS (SELECT *, CAST(100 * total_cost AS HUGEINT) AS y FROM ({_NUMBERED})),
    pairs AS (
        SELECT *, in_week AND place - x BETWEEN 0 AND 6 AS is_recent
        FROM (SELECT d.project_id, d.usage_date, d.total_cost, d.place, d.y AS own, e.y, e.place AS x, {self_join_sql})),
    sums AS (
        SELECT project_id, usage_date, total_cost, own, count(*) FILTER (in_week) AS n,
               sum(y) FILTER (in_week) AS s, sum(y * y) FILTER (in_week) AS ss,
               count(*) FILTER (is_recent) AS m, sum(y) FILTER (is_recent) AS sy, sum(x) FILTER (is_recent) AS sx,
               sum(x * y) FILTER (is_recent) AS sxy, sum(x * x) FILTER (is_recent) AS sxx
        FROM pairs GROUP BY ALL HAVING NOT bool_and(in_week))
    SELECT project_id, usage_date, total_cost AS actual_cost, {cents_half_up("sy * 0.01", "m")} AS expected_cost,
           CASE WHEN (n * own - s) * (n * own - s) * (n - 1) > 4 * n * (n * ss - s * s)
                THEN IF(m * own < sy, '{fall}', 'spike')
                WHEN abs(m * sxy - sx * sy) > 1000 * (m * sxx - sx * sx) THEN 'trend_change' END AS anomaly_type,
           CASE WHEN anomaly_type = 'trend_change' THEN 'medium' WHEN sy <= 0 THEN 'low'
                WHEN m * own > 2 * sy THEN 'critical' WHEN 2 * m * own > 3 * sy THEN 'high'
                WHEN 4 * m * own > 5 * sy THEN 'medium' ELSE 'low' END AS severity
    FROM sums WHERE anomaly_type IS NOT NULL"""


ANOMALY_RULE_FINDINGS = _rule_findings_sql(
    f"""e.usage_date >= {day(-7)} AS in_week FROM points d JOIN points e USING (project_id)
        WHERE d.usage_date >= {day(-7)} AND e.usage_date >= {day(-30)}""",
    fall="drop",
)

ANOMALY_RULE_REPLAY = _rule_findings_sql(
    """d.usage_date - e.usage_date <= 7 AS in_week FROM points d JOIN points e USING (project_id)
       WHERE d.usage_date - e.usage_date BETWEEN 0 AND 30""",
    fall="spike",
)

ANOMALY_IQR_OUTLIERS = f"""
    WITH days AS (SELECT *, CAST(100 * total_cost AS DOUBLE) AS cents FROM ({_PHASES}))
    SELECT project_id, usage_date, total_cost, low / 100 AS q1, high / 100 AS q3,
           CASE WHEN cents > high + 1.5 * (high - low) THEN 'spike'
                WHEN cents < low - 1.5 * (high - low) THEN 'drop' END AS anomaly_type
    FROM days JOIN (SELECT project_id, quantile_cont(cents, 0.25) AS low, quantile_cont(cents, 0.75) AS high
                    FROM days WHERE phase = 'train' GROUP BY ALL) USING (project_id)
    WHERE phase = 'detect' AND anomaly_type IS NOT NULL"""

_SHARES = ", ".join(
    f"sum(IF(isodow(usage_date) = {n}, total_cost, 0)) / sum(total_cost)"
    for n in range(1, 8)
)
SPEND_PATTERN_GROUPS = f"""
    SELECT project_id, [{_SHARES}] AS profile FROM ({POINTS}) WHERE usage_date >= {day(-60)}
    GROUP BY project_id HAVING count(*) >= 14 AND sum(total_cost) > 0"""

URGENT_ANOMALIES = (
    f"FROM anomalies WHERE usage_date >= {day(-7)} AND severity IN ('high', 'critical')"
)

ANOMALY_SUMMARY = f"""
    SELECT severity, anomaly_type, count(*) AS anomaly_count,
           avg(COLUMNS('(actual_cost|expected_cost|anomaly_score)')) AS "avg_\\1"
    FROM anomalies WHERE usage_date >= {day(-30)} GROUP BY ALL"""

_CONTEXT = f"SELECT project_id, usage_date, region, compute_type FROM ({DAILY_COSTS})"
OPEN_ANOMALIES = f"""
    FROM anomalies JOIN ({_CONTEXT}) USING (project_id, usage_date)
    WHERE status = 'open' AND usage_date >= {day(-30)}"""

ANOMALY_DETAILS = f"""
    SELECT *, IF(expected_cost > 0, 100 * (actual_cost - expected_cost) / expected_cost, NULL) AS cost_deviation_pct,
           coalesce(list_position(['low', 'medium', 'high', 'critical'], severity), 0) AS severity_score
    FROM anomalies LEFT JOIN ({_CONTEXT}) USING (project_id, usage_date) WHERE usage_date >= {day(-30)}"""

ANOMALY_ACKNOWLEDGEMENT_JOB = """
    SELECT anomaly_id, project_id, usage_date,
           CASE WHEN status = 'open' AND EXISTS (
                    FROM audit_logs
                    WHERE action = 'anomaly_acknowledge' AND resource_id = project_id AND accessed_at >= detected_at)
                THEN 'acknowledged' ELSE status END AS status
    FROM anomalies"""

ANOMALY_COST_DRIVERS = f"""
    WITH spans AS (
        SELECT a.*, c.usage_date AS cost_date, workspace_id, compute_type, total_cost
        FROM (SELECT DISTINCT project_id, usage_date FROM anomalies) a JOIN project_costs c
          ON a.project_id = c.project_id AND c.usage_date BETWEEN a.usage_date - 7 AND a.usage_date
        WHERE total_cost IS NOT NULL),
    weeks AS (
        SELECT project_id, usage_date, greatest(count(DISTINCT cost_date) FILTER (cost_date < usage_date), 1) AS days
        FROM spans GROUP BY ALL),
    sums AS (
        SELECT project_id, usage_date, workspace_id, compute_type,
               {cast_money("sum(IF(cost_date = usage_date, total_cost, 0))")} AS day_cost,
               sum(IF(cost_date < usage_date, total_cost, 0)) AS earlier
        FROM spans GROUP BY ALL),
    changes AS (
        SELECT * EXCLUDE (earlier, days), {cents_half_up("earlier", "days")} AS baseline_cost,
               {cast_money("day_cost - baseline_cost")} AS cost_change
        FROM sums JOIN weeks USING (project_id, usage_date))
    SELECT *, CAST(rank() OVER (PARTITION BY project_id, usage_date ORDER BY abs(cost_change) DESC) AS INT)
              AS driver_rank
    FROM changes"""
