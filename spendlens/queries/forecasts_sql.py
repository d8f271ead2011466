"""Reference SQL for the forecast queries. For fitted models, it defines the expected rows but not model outputs."""

from spendlens.queries.common_sql import POINTS, day, cast_money

FORECAST_TRAINING_SPLIT = f"""
    SELECT *, IF(points >= 31, IF(point_number <= 4 * points // 5, 'train', 'test'), NULL) AS backtest_role
    FROM (SELECT project_id, usage_date, total_cost,
                 CAST(row_number() OVER (PARTITION BY project_id ORDER BY usage_date) AS INT) AS point_number,
                 CAST(count(*) OVER (PARTITION BY project_id) AS INT) AS points
          FROM ({POINTS}) WHERE usage_date >= {day(-60)})
    WHERE points >= 14"""

_NEXT_DAYS = f"""
    SELECT project_id, usage_date + CAST(unnest(range(1, 8)) AS INT) AS forecast_date
    FROM ({FORECAST_TRAINING_SPLIT}) WHERE point_number = points"""
SEASONAL_TREND_FORECAST = _NEXT_DAYS
ARIMA_FORECAST = _NEXT_DAYS
COST_FORECAST_JOB = f"SELECT *, 'ensemble_v1.0' AS model_version FROM ({_NEXT_DAYS})"
COST_STATIONARITY_TEST = (
    f"SELECT DISTINCT project_id, points FROM ({FORECAST_TRAINING_SPLIT})"
)

FORECAST_BACKTEST = f"""
    SELECT project_id, unnest(['seasonal', 'arima', 'ensemble']) AS model,
           count(*) FILTER (backtest_role = 'train') AS train_points,
           count(*) FILTER (backtest_role = 'test') AS test_points
    FROM ({FORECAST_TRAINING_SPLIT}) WHERE backtest_role IS NOT NULL GROUP BY project_id"""

FORECAST_MODEL_BLEND = """
    SELECT project_id, forecast_date, count(*) AS model_count, avg(COLUMNS('predicted_cost|confidence_.*'))
    FROM (FROM forecasts WHERE predicted_cost IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY project_id, forecast_date, model_version
                                     ORDER BY created_at DESC, forecast_id DESC) = 1)
    GROUP BY ALL"""

UPCOMING_FORECASTS = f"FROM forecasts WHERE forecast_date BETWEEN {day(0)} AND {day(7)}"

FORECAST_SUMMARY = f"""
    SELECT project_id, count(*) AS forecast_count, avg(cost) AS avg_predicted_cost, min(cost) AS min_predicted_cost,
           max(cost) AS max_predicted_cost, {cast_money("sum(cost)")} AS total_predicted_cost
    FROM (SELECT project_id, predicted_cost AS cost {UPCOMING_FORECASTS}) GROUP BY ALL"""

_ERRORS = f"""
    SELECT forecast_id, f.project_id, forecast_date, predicted_cost, total_cost AS actual_cost,
           {cast_money("abs(predicted_cost - total_cost)")} AS absolute_error,
           100 * absolute_error / nullif(total_cost, 0) AS percentage_error, model_version
    FROM forecasts f JOIN ({POINTS}) p ON f.project_id = p.project_id AND forecast_date = usage_date
    WHERE forecast_date BETWEEN {day(-7)} AND {day(-1)}"""
_MEANS = "count(*) AS forecast_count, avg(absolute_error) AS mae, avg(percentage_error) AS mape"
FORECAST_ACCURACY = f"SELECT * EXCLUDE (model_version) FROM ({_ERRORS})"
FORECAST_ACCURACY_OVERALL = f"SELECT {_MEANS} FROM ({_ERRORS})"
FORECAST_ACCURACY_BY_MODEL = (
    f"SELECT model_version, {_MEANS} FROM ({_ERRORS}) GROUP BY ALL"
)

FORECAST_THRESHOLD_OUTLOOK = f"""
    WITH latest AS (
        {UPCOMING_FORECASTS} AND predicted_cost IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY project_id, forecast_date
                                   ORDER BY created_at DESC, forecast_id DESC) = 1)
    SELECT project_id, count(*) AS breach_days, min(forecast_date) AS first_breach_date,
           max(predicted_cost) AS peak_predicted_cost, total_cost AS yesterday_cost,
           coalesce(total_cost > 1000, false) AS already_breached
    FROM latest LEFT JOIN (FROM ({POINTS}) WHERE usage_date = {day(-1)}) USING (project_id)
    WHERE predicted_cost > 1000 GROUP BY ALL"""
