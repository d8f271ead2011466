"""Reference SQL for the cost queries. Generated IDs and free-text columns are excluded."""

from spendlens.functions.money import COSTS
from spendlens.queries.common_sql import (
    DAILY_COSTS,
    NOW_SQL,
    POINTS,
    cents_half_up,
    day,
    cast_money,
)
from spendlens.queries.defaults import VENDOR

_RATE = """CASE WHEN sku_name LIKE '%All-Purpose%' THEN dbu_rate_all_purpose
                WHEN sku_name LIKE '%Jobs%' THEN dbu_rate_jobs
                WHEN sku_name LIKE '%SQL%' THEN dbu_rate_sql_warehouse ELSE dbu_rate_all_purpose END"""

PRICED_USAGE = f"""
    SELECT tags['ProjectID'] AS project_id, usage_date, u.workspace_id, region, cluster_id,
           CASE WHEN sku_name LIKE '%All-Purpose%' THEN 'All-Purpose' WHEN sku_name LIKE '%Jobs%' THEN 'Jobs'
                WHEN sku_name LIKE '%SQL%' THEN 'SQL Warehouse' ELSE 'Unknown' END AS compute_type,
           usage_quantity, {_RATE} AS dbu_rate,
           CAST(CAST(usage_quantity AS DECIMAL(24,4)) * dbu_rate AS DECIMAL(28,6)) AS dbu_cost,
           tags['Environment'] AS environment, tags['Team'] AS team, ingested_at
    FROM billing_usage u LEFT JOIN workspace_config w ON u.workspace_id = w.workspace_id AND w.is_active"""
VALID_USAGE = f"SELECT * FROM ({PRICED_USAGE}) WHERE project_id IS NOT NULL AND usage_quantity >= 0 AND dbu_cost >= 0"

CHARGE_SUMS = f"""
    SELECT IF(CAST(TRY_CAST(written AS DATE) AS VARCHAR) = written AND length(written) = 10,
              TRY_CAST(written AS DATE), NULL) AS usage_date,
           resource_id, tags['ProjectID'] AS project_id, tags['Environment'] AS environment,
           {cast_money("sum(cost)")} AS infra_cost
    FROM (SELECT *, split_part(usage_time, 'T', 1) AS written FROM infra_charges)
    WHERE tags['vendor'] = '{VENDOR}' GROUP BY ALL"""

_TAGS = """first(environment ORDER BY environment DESC NULLS LAST) AS environment,
           first(team ORDER BY environment DESC NULLS LAST, team DESC NULLS LAST) AS team"""

USAGE_EXTRACT = f"""
    SELECT usage_date, workspace_id, cluster_id, tags['ProjectID'] AS project_id, sku_name, usage_quantity,
           tags['Environment'] AS environment, tags['Team'] AS team, {NOW_SQL} AS extracted_at
    FROM billing_usage
    WHERE usage_date >= {day(-7)} AND project_id IS NOT NULL
      AND workspace_id IN (SELECT workspace_id FROM workspace_config WHERE is_active)"""

USAGE_PRICING = f"SELECT * EXCLUDE (ingested_at) FROM ({VALID_USAGE})"

USAGE_DAILY_ROLLUP = f"""
    SELECT project_id, usage_date, region, compute_type, CAST(sum(dbu_cost) AS DECIMAL(28,6)) AS dbu_cost,
           count(DISTINCT cluster_id) AS active_clusters, {_TAGS}
    FROM ({VALID_USAGE}) GROUP BY project_id, usage_date, region, compute_type"""

INFRA_DAILY_ROLLUP = f"""
    SELECT project_id, usage_date, {cast_money("sum(infra_cost)")} AS infra_cost, min(environment) AS environment
    FROM ({CHARGE_SUMS}) WHERE usage_date IS NOT NULL AND project_id IS NOT NULL AND infra_cost >= 0
    GROUP BY ALL"""

_CHARGES_TO_DATE = f"FROM ({INFRA_DAILY_ROLLUP}) WHERE usage_date <= {day(0)}"

COST_ETL_JOB = f"""
    SELECT project_id, usage_date, region, compute_type, dbu_cost, coalesce(i.infra_cost, 0) AS infra_cost,
           CAST(dbu_cost + coalesce(i.infra_cost, 0) AS DECIMAL(28,6)) AS total_cost,
           active_clusters, u.environment, team
    FROM ({USAGE_DAILY_ROLLUP}) u LEFT JOIN ({_CHARGES_TO_DATE}) i USING (project_id, usage_date)
    WHERE usage_date >= {day(-7)}"""


def _allocation_sql(charges_sql: str) -> str:
    return f"""
    WITH clusters AS (
        SELECT project_id, usage_date, workspace_id, region, compute_type, cluster_id,
               CAST(100 * round(sum(dbu_cost), 2) AS HUGEINT) AS used
        FROM ({VALID_USAGE}) GROUP BY ALL),
    weighted AS (
        SELECT *, CAST(100 * coalesce(infra_cost, 0) AS HUGEINT) AS charge,
               IF(max(used) OVER (PARTITION BY project_id, usage_date) > 0, used, 1) AS weight
        FROM clusters FULL JOIN ({charges_sql}) USING (project_id, usage_date)),
    floors AS (
        SELECT *, charge * weight // sum(weight) OVER same_day AS share,
               charge * weight % sum(weight) OVER same_day AS remainder
        FROM weighted WINDOW same_day AS (PARTITION BY project_id, usage_date)),
    settled AS (
        SELECT *, share + CAST(row_number() OVER (
                   same_day ORDER BY remainder DESC, workspace_id NULLS FIRST, region NULLS FIRST,
                   compute_type, cluster_id NULLS FIRST) <= charge - sum(share) OVER same_day AS INT) AS paid
        FROM floors WINDOW same_day AS (PARTITION BY project_id, usage_date))
    SELECT project_id, usage_date, workspace_id, region, coalesce(compute_type, 'Unknown') AS compute_type,
           cluster_id, {cast_money("coalesce(used, 0) * 0.01")} AS dbu_cost, {cast_money("paid * 0.01")} AS infra_cost,
           {cast_money("(coalesce(used, 0) + paid) * 0.01")} AS total_cost
    FROM settled"""


INFRA_COST_ALLOCATION = _allocation_sql(INFRA_DAILY_ROLLUP)

COST_WINDOW_REFRESH_JOB = f"""
    WITH used AS (
        SELECT project_id, usage_date, count(*) AS clusters, sum(cost) AS cost
        FROM (SELECT project_id, usage_date, round(sum(dbu_cost), 2) AS cost FROM ({VALID_USAGE})
              GROUP BY project_id, usage_date, workspace_id, region, compute_type, cluster_id)
        GROUP BY ALL),
    charged AS ({_CHARGES_TO_DATE})
    SELECT project_id, usage_date, coalesce(clusters, 1) AS row_count, {cast_money("coalesce(cost, 0)")} AS dbu_cost,
           {cast_money("coalesce(infra_cost, 0)")} AS infra_cost,
           {cast_money("coalesce(cost, 0) + coalesce(infra_cost, 0)")} AS total_cost
    FROM used FULL JOIN charged USING (project_id, usage_date) WHERE usage_date >= {day(-7)}
    UNION ALL
    SELECT project_id, usage_date, count(*), {cast_money("sum(dbu_cost)")}, {cast_money("sum(infra_cost)")},
           {cast_money("sum(total_cost)")}
    FROM project_costs WHERE usage_date < {day(-7)} GROUP BY ALL"""

COST_CHANGE_FEED_JOB = f"""
    WITH states AS (
        SELECT *, false AS is_new FROM project_costs
        UNION ALL BY NAME SELECT *, true AS is_new FROM ({_allocation_sql(_CHARGES_TO_DATE)}))
    SELECT project_id, usage_date, workspace_id, region, compute_type, cluster_id,
           CASE WHEN bool_and(is_new) THEN 'insert' WHEN bool_or(is_new) THEN 'update' ELSE 'delete' END AS change_type,
           {", ".join(f"{cast_money(f'sum({cost}) FILTER (NOT is_new)')} AS old_{cost}" for cost in COSTS)},
           {", ".join(f"{cast_money(f'sum({cost}) FILTER (is_new)')} AS new_{cost}" for cost in COSTS)}
    FROM states WHERE usage_date >= {day(-7)} GROUP BY ALL
    HAVING change_type != 'update' OR {" OR ".join(f"old_{cost} IS DISTINCT FROM new_{cost}" for cost in COSTS)}"""

LATE_USAGE_BACKFILL_JOB = f"""
    WITH late AS (
        SELECT project_id, usage_date, count(*) AS records, sum(dbu_cost) AS cost FROM ({VALID_USAGE})
        WHERE usage_date < {day(-7)} AND CAST(ingested_at AS DATE) > usage_date + 7 GROUP BY ALL),
    resulting AS (
        SELECT project_id, usage_date, count(*) AS row_count,
               {", ".join(f"{cast_money(f'sum({cost})')} AS {cost}" for cost in COSTS)}
        FROM (FROM project_costs ANTI JOIN late USING (project_id, usage_date)
              UNION ALL BY NAME FROM ({INFRA_COST_ALLOCATION}) SEMI JOIN late USING (project_id, usage_date))
        GROUP BY ALL),
    given AS (
        SELECT project_id, usage_date, {cast_money("sum(total_cost)")} AS previous_total_cost
        FROM project_costs GROUP BY ALL)
    SELECT resulting.*, previous_total_cost, coalesce(records, 0) AS late_records,
           CAST(coalesce(cost, 0) AS DECIMAL(28,6)) AS late_cost
    FROM resulting LEFT JOIN given USING (project_id, usage_date) LEFT JOIN late USING (project_id, usage_date)"""

COST_ARCHIVE_JOB = f"""
    SELECT project_id, CAST(date_trunc('month', usage_date) AS DATE) AS cost_month, team, environment,
           count(*) FILTER (expired) AS archived_rows,
           {", ".join(f"{cast_money(f'sum({cost}) FILTER (expired)')} AS archived_{cost}" for cost in COSTS)},
           count(*) FILTER (NOT expired) AS kept_rows,
           {cast_money("sum(total_cost) FILTER (NOT expired)")} AS kept_total_cost
    FROM (SELECT *, usage_date < {day(-90)} AS expired FROM project_costs) GROUP BY ALL"""

UNTAGGED_USAGE_RECOVERY = f"""
    WITH owners AS (
        SELECT workspace_id, cluster_id, tags['ProjectID'] AS owner FROM billing_usage WHERE owner IS NOT NULL
        GROUP BY workspace_id, cluster_id, owner
        QUALIFY row_number() OVER (PARTITION BY workspace_id, cluster_id ORDER BY count(*) DESC, owner) = 1)
    SELECT owner AS project_id, usage_date, workspace_id, count(*) AS record_count,
           CAST(sum(dbu_cost) AS DECIMAL(28,6)) AS dbu_cost
    FROM (FROM ({PRICED_USAGE}) WHERE project_id IS NULL AND usage_quantity >= 0 AND dbu_cost >= 0)
    LEFT JOIN owners USING (workspace_id, cluster_id) GROUP BY ALL"""

VALIDATION_QUARANTINE = f"""
    SELECT *, concat_ws(',', IF(project_id IS NULL, 'null_project', NULL),
                        IF(source = 'usage' AND usage_quantity IS NULL, 'null_quantity', NULL),
                        IF(usage_quantity < 0, 'negative_quantity', NULL),
                        IF(cost IS NULL, 'null_cost', NULL), IF(cost < 0, 'negative_cost', NULL)) AS reasons
    FROM (SELECT 'usage' AS source, usage_date, project_id, workspace_id AS origin, usage_quantity,
                 dbu_cost AS cost FROM ({PRICED_USAGE})
          UNION ALL SELECT 'infra', usage_date, project_id, resource_id, NULL, infra_cost FROM ({CHARGE_SUMS}))
    WHERE reasons != ''"""

USAGE_ATTRIBUTION_GAPS = f"""
    WITH active AS (SELECT * FROM workspace_config WHERE is_active)
    SELECT usage_date, workspace_id, outcome, count(*) AS record_count,
           CAST(sum(usage_quantity) AS DECIMAL(28,4)) AS usage_quantity
    FROM (SELECT *, CASE WHEN tags['ProjectID'] IS NULL THEN 'untagged'
                         WHEN NOT EXISTS (FROM active w WHERE w.workspace_id = u.workspace_id)
                         THEN 'inactive_workspace'
                         WHEN EXISTS (FROM active w WHERE w.workspace_id = u.workspace_id
                                      AND usage_quantity >= 0 AND sign(usage_quantity) * {_RATE} >= 0)
                         THEN 'valid' ELSE 'rejected' END AS outcome
          FROM billing_usage u)
    GROUP BY ALL"""

INFRA_ATTRIBUTION_GAPS = f"""
    SELECT usage_date, CASE WHEN usage_date IS NULL THEN 'unreadable_day' WHEN project_id IS NULL THEN 'null_project'
                            WHEN infra_cost >= 0 THEN 'valid' WHEN infra_cost < 0 THEN 'negative_cost'
                            ELSE 'null_cost' END AS outcome,
           count(*) AS charge_count, {cast_money("sum(infra_cost)")} AS infra_cost
    FROM ({CHARGE_SUMS}) GROUP BY ALL"""

PROJECT_DAILY_COSTS = DAILY_COSTS

SAVINGS_RECOMMENDATION_JOB = f"""
    SELECT *, 'pending' AS status, {NOW_SQL} AS created_at FROM (
        SELECT 'cluster_termination' AS recommendation_type, tags['ProjectID'] AS project_id, workspace_id,
               cluster_id, {cast_money("50")} AS potential_savings, 'high' AS priority
        FROM billing_usage WHERE project_id IS NOT NULL AND cluster_id IS NOT NULL
        GROUP BY project_id, workspace_id, cluster_id
        HAVING max(last_activity_time) < {NOW_SQL} - INTERVAL 24 HOUR
        UNION ALL
        SELECT 'cost_review', project_id, NULL, NULL, {cents_half_up("3 * sum(total_cost)", "10 * count(*)")},
               'medium'
        FROM ({POINTS}) WHERE usage_date >= {day(-7)} AND total_cost > 200
        GROUP BY project_id HAVING count(*) >= 3)"""

PENDING_RECOMMENDATIONS = f"""
    SELECT * EXCLUDE (implemented_at),
           coalesce(list_position(['low', 'medium', 'high'], priority), 0) AS priority_score
    FROM optimization_recommendations WHERE status = 'pending' AND created_at >= {day(-7)}"""

REALIZED_SAVINGS = f"""
    SELECT recommendation_id, project_id, potential_savings,
           count(*) FILTER (gap BETWEEN -7 AND -1) AS days_before,
           avg(total_cost) FILTER (gap BETWEEN -7 AND -1) AS avg_cost_before,
           count(*) FILTER (gap BETWEEN 1 AND 7) AS days_after,
           avg(total_cost) FILTER (gap BETWEEN 1 AND 7) AS avg_cost_after,
           avg_cost_before - avg_cost_after AS realized_daily_savings
    FROM (SELECT *, usage_date - CAST(implemented_at AS DATE) AS gap
          FROM optimization_recommendations LEFT JOIN ({POINTS}) USING (project_id)
          WHERE status = 'implemented' AND implemented_at IS NOT NULL)
    GROUP BY recommendation_id, project_id, potential_savings"""

ADVICE_CLEANUP_JOB = """
    SELECT recommendation_id, project_id, created_at,
           if(status = 'pending' AND row_number() OVER newest_first > 1, 'dismissed', status) AS status
    FROM optimization_recommendations
    WINDOW newest_first AS (PARTITION BY status, project_id, recommendation_type, title, description
                            ORDER BY created_at DESC, recommendation_id DESC)"""
