"""DuckDB SQL fragments shared by the reference queries. All times are in UTC."""

from datetime import timedelta

from spendlens.queries.defaults import NOW, TODAY

NOW_SQL = f"TIMESTAMPTZ '{NOW.isoformat()}'"


def day(offset: int) -> str:
    return f"DATE '{TODAY + timedelta(days=offset)}'"


def cast_money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(18,2))"


def cents_half_up(total: str, divisor: str) -> str:
    """Build SQL for ``total / divisor``, rounded half up to the nearest cent.

    Uses integer arithmetic because DuckDB divides decimals as doubles.
    """
    return cast_money(
        f"sign({total}) * ((CAST(200 * abs({total}) AS HUGEINT) + {divisor}) // (2 * {divisor})) * 0.01"
    )


POINTS = f"""
    SELECT project_id, usage_date, {cast_money("sum(total_cost)")} AS total_cost,
           sum(coalesce(dbu_cost, 0)) AS dbu_cost, sum(coalesce(infra_cost, 0)) AS infra_cost
    FROM project_costs WHERE total_cost IS NOT NULL GROUP BY ALL"""

_ORDER_BY_COST_DESC = "ORDER BY total_cost DESC NULLS LAST, region DESC NULLS LAST, compute_type DESC NULLS LAST"
DAILY_COSTS = f"""
    SELECT project_id, usage_date, {cast_money("sum(dbu_cost)")} AS dbu_cost,
           {cast_money("sum(infra_cost)")} AS infra_cost, {cast_money("sum(total_cost)")} AS total_cost,
           first(region {_ORDER_BY_COST_DESC}) AS region, first(compute_type {_ORDER_BY_COST_DESC}) AS compute_type
    FROM project_costs GROUP BY project_id, usage_date"""

RUN_SCORE = "CAST(CASE status WHEN 'success' THEN 1 WHEN 'partial' THEN 0.5 ELSE 0 END AS DOUBLE)"
HEALTH_STATUS = """
    CASE WHEN success_rate >= 0.95 THEN 'healthy' WHEN success_rate >= 0.8 THEN 'warning' ELSE 'critical' END"""
