"""Queries that forecast costs and evaluate stored forecasts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import forecast_reports, forecasting
from spendlens.operators.series import daily_cost_series
from spendlens.plans.forecasts import forecast_costs
from spendlens.queries.defaults import NOW, TODAY
from spendlens.sources import Snapshot, Warehouse
from spendlens.sources.schemas import FORECASTS, PROJECT_COSTS


def cost_forecast_job(
    spark: SparkSession, data_dir: str, as_of: date = TODAY, now: datetime = NOW
) -> DataFrame:
    """Run the forecast job and return a seven-day forecast for each project."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse.scratch(spark).load(snapshot, FORECASTS)
    result = forecast_costs(snapshot.read(PROJECT_COSTS), warehouse, as_of, now=now)
    return result.forecasts.drop("forecast_id", "created_at")


def forecast_training_split(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return each project's 60-day history, labeled with the train/test split for backtesting."""
    return forecasting.backtest_split(_load_forecast_history(spark, data_dir, as_of))


def seasonal_trend_forecast(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Forecast seven days of costs per project from trend and weekly seasonality, with a 95% interval."""
    return forecasting.seasonal_forecast(_load_forecast_history(spark, data_dir, as_of))


def cost_stationarity_test(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Check each project's daily costs for stationarity using the augmented Dickey-Fuller test."""
    return forecasting.check_stationarity(
        _load_forecast_history(spark, data_dir, as_of)
    )


def arima_forecast(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Forecast seven days of costs per project with ARIMA, differencing non-stationary series."""
    return forecasting.arima_forecast(_load_forecast_history(spark, data_dir, as_of))


def forecast_backtest(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return each model's error metrics on a chronological 80/20 train/test split of each project's history."""
    return forecasting.backtest(forecast_training_split(spark, data_dir, as_of))


def forecast_model_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the latest stored predictions across models, per project and day."""
    return forecast_reports.blend_stored_models(
        Snapshot(spark, data_dir).read(FORECASTS)
    )


def upcoming_forecasts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TODAY,
    days: int = 7,
    project_id: str | None = None,
) -> DataFrame:
    """Return the stored forecasts for ``as_of`` and the following ``days`` days."""
    return forecast_reports.upcoming_forecasts(
        Snapshot(spark, data_dir).read(FORECASTS), as_of, days, project_id
    )


def forecast_summary(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Summarize each project's forecast spend for ``as_of`` and the following seven days."""
    return forecast_reports.forecast_summary(
        Snapshot(spark, data_dir).read(FORECASTS), as_of
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Compare the last week's stored forecasts with actual project costs."""
    return forecast_reports.forecast_accuracy(
        _load_forecast_errors(spark, data_dir, as_of)
    )


def forecast_accuracy_overall(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the overall MAE and MAPE of the last week's forecasts."""
    return forecast_reports.overall_accuracy(
        _load_forecast_errors(spark, data_dir, as_of)
    )


def forecast_accuracy_by_model(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the last week's MAE and MAPE per model version, to check whether a new model is more accurate."""
    return forecast_reports.overall_accuracy(
        _load_forecast_errors(spark, data_dir, as_of), "model_version"
    )


def forecast_threshold_outlook(
    spark: SparkSession, data_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Return the projects forecast to exceed the daily cost threshold in the coming week."""
    read = Snapshot(spark, data_dir).read
    return forecast_reports.find_forecast_breaches(
        read(FORECASTS), read(PROJECT_COSTS), as_of
    )


def _load_forecast_history(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return forecasting.select_forecast_history(
        daily_cost_series(Snapshot(spark, data_dir).read(PROJECT_COSTS)), as_of
    )


def _load_forecast_errors(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    read = Snapshot(spark, data_dir).read
    return forecast_reports.forecast_errors(read(FORECASTS), read(PROJECT_COSTS), as_of)
