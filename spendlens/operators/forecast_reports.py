"""Reports on stored forecasts: upcoming predictions and the accuracy of past ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_next_days, days_before
from spendlens.functions.money import MONEY, exact_mean, money_sum
from spendlens.operators.series import daily_cost_series
from spendlens.operators.skew import join_summary

FORECAST_KEY = ["project_id", "forecast_date"]
_PREDICTION_COLUMNS = ("predicted_cost", "confidence_lower", "confidence_upper")


def upcoming_forecasts(
    forecasts: DataFrame, as_of: date, days: int = 7, project_id: str | None = None
) -> DataFrame:
    """Return the forecasts from ``as_of`` to ``days`` days later, optionally filtered to one project."""
    upcoming = forecasts.filter(date_in_next_days("forecast_date", as_of, days))
    if project_id is not None:
        upcoming = upcoming.filter(F.col("project_id") == project_id)
    return upcoming.orderBy(*FORECAST_KEY, "forecast_id")


def prediction_totals(forecasts: DataFrame, label: str = "predicted") -> DataFrame:
    """Aggregate per project into ``forecast_count`` and ``avg_``, ``min_``, ``max_`` and ``total_<label>_cost``."""
    return forecasts.groupBy("project_id").agg(
        F.count("*").alias("forecast_count"),
        exact_mean("predicted_cost", f"avg_{label}_cost"),
        F.min("predicted_cost").alias(f"min_{label}_cost"),
        F.max("predicted_cost").alias(f"max_{label}_cost"),
        money_sum("predicted_cost", f"total_{label}_cost"),
    )


def forecast_summary(forecasts: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Summarize upcoming forecasts per project, highest total predicted cost first."""
    upcoming = forecasts.filter(date_in_next_days("forecast_date", as_of, days))
    return prediction_totals(upcoming).orderBy(
        F.desc("total_predicted_cost"), "project_id"
    )


def blend_stored_models(forecasts: DataFrame) -> DataFrame:
    """Average the latest prediction and bounds from each model, per project and date."""
    return (
        _get_latest_predictions(forecasts, *FORECAST_KEY, "model_version")
        .groupBy(*FORECAST_KEY)
        .agg(
            F.count("*").alias("model_count"),
            *[exact_mean(name, name) for name in _PREDICTION_COLUMNS],
        )
    )


def forecast_errors(
    forecasts: DataFrame, costs: DataFrame, as_of: date, days: int = 7
) -> DataFrame:
    """Join forecasts to actual costs for the ``days`` complete days before ``as_of`` and compute their errors."""
    in_period = F.col("forecast_date").between(
        F.lit(days_before(as_of, days)), F.lit(days_before(as_of, 1))
    )
    actuals = daily_cost_series(costs).selectExpr(
        "project_id", "usage_date AS forecast_date", "total_cost AS actual_cost"
    )
    return join_summary(
        forecasts.filter(in_period), actuals.filter(in_period), FORECAST_KEY, "inner"
    ).selectExpr(
        "*",
        f"CAST(abs(predicted_cost - actual_cost) AS {MONEY}) AS absolute_error",
        "try_divide(100 * double(absolute_error), double(actual_cost)) AS percentage_error",
    )


def forecast_accuracy(errors: DataFrame) -> DataFrame:
    """Format the output of ``forecast_errors`` as a report, latest date first."""
    return errors.selectExpr(
        "forecast_id",
        *FORECAST_KEY,
        "predicted_cost",
        "actual_cost",
        "absolute_error",
        "percentage_error",
    ).orderBy(F.desc("forecast_date"), "forecast_id")


def overall_accuracy(errors: DataFrame, *keys: str) -> DataFrame:
    """Compute MAE and MAPE from the output of ``forecast_errors``, overall or grouped by ``keys``."""
    return errors.groupBy(*keys).agg(
        F.count("*").alias("forecast_count"),
        exact_mean("absolute_error", "mae"),
        F.avg("percentage_error").alias("mape"),
    )


def find_forecast_breaches(
    forecasts: DataFrame,
    costs: DataFrame,
    as_of: date,
    days: int = 7,
    threshold: float = 1000,
) -> DataFrame:
    """Find projects whose latest forecast exceeds the daily threshold, flagging those that exceeded it yesterday."""
    breaches = (
        _get_latest_predictions(
            forecasts.filter(date_in_next_days("forecast_date", as_of, days)),
            *FORECAST_KEY,
        )
        .filter(F.col("predicted_cost") > threshold)
        .groupBy("project_id")
        .agg(
            F.count("*").alias("breach_days"),
            F.min("forecast_date").alias("first_breach_date"),
            F.max("predicted_cost").alias("peak_predicted_cost"),
        )
    )
    yesterday_costs = daily_cost_series(
        costs.filter(F.col("usage_date") == F.lit(days_before(as_of, 1)))
    )
    return breaches.join(
        yesterday_costs.selectExpr("project_id", "total_cost AS yesterday_cost"),
        "project_id",
        "left",
    ).selectExpr(
        "*", f"coalesce(yesterday_cost > {threshold}, false) AS already_breached"
    )


def _get_latest_predictions(forecasts: DataFrame, *keys: str) -> DataFrame:
    latest = F.expr(
        f"max(struct(created_at, forecast_id, {', '.join(_PREDICTION_COLUMNS)})) AS latest"
    )
    return (
        forecasts.filter("predicted_cost IS NOT NULL")
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
    )
