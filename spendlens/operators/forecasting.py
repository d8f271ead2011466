"""Forecast each project's daily cost and backtest the forecasting models."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.dates import date_in_last_days, timestamp_lit
from spendlens.functions.ids import stable_id
from spendlens.functions.money import MONEY
from spendlens.models.arima import arima
from spendlens.models.seasonal import seasonal_trend
from spendlens.models.stationarity import dickey_fuller
from spendlens.operators.frames import repartition_across_cores

MODEL_VERSION = "ensemble_v1.0"
_OUTPUTS = ("predicted_cost", "lower_bound", "upper_bound")
_POINT = "struct(unix_date(usage_date) AS day, double(total_cost) AS cost, double(100 * total_cost) AS cents)"


def select_forecast_history(
    daily_costs: DataFrame, as_of: date, days: int = 60, min_points: int = 14
) -> DataFrame:
    """Return recent data points, numbered by date, for projects with enough history to fit a model."""
    return (
        repartition_across_cores(
            daily_costs.filter(date_in_last_days("usage_date", as_of, days)),
            "project_id",
        )
        .selectExpr(
            "project_id",
            "usage_date",
            "total_cost",
            "row_number() OVER (PARTITION BY project_id ORDER BY usage_date) AS point_number",
            "CAST(count(*) OVER (PARTITION BY project_id) AS INT) AS points",
        )
        .filter(F.col("points") >= min_points)
    )


def backtest_split(
    history: DataFrame, train_fraction: float = 0.8, min_test_points: int = 7
) -> DataFrame:
    """Add ``backtest_role``: 'train' for earlier points, 'test' for the rest, or null if the test set is too small."""
    train_size_sql = f"floor({train_fraction}BD * points)"
    role_sql = f"CASE WHEN points - {train_size_sql} >= {min_test_points} THEN IF(point_number <= {train_size_sql}, 'train', 'test') END"
    return history.withColumn("backtest_role", F.expr(role_sql))


def check_stationarity(history: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Run a Dickey-Fuller unit-root test on each project's series and derive its differencing order."""
    test_results = _collect_series(history).withColumn(
        "test", dickey_fuller("known.cents", alpha)
    )
    return test_results.selectExpr("project_id", "size(known) AS points", "test.*")


def seasonal_forecast(
    history: DataFrame, horizon: int = 7, level: float = 0.95, **model: float
) -> DataFrame:
    """Forecast the days after each project's last point, with an interval. ``model`` is passed to ``seasonal_trend``."""
    return _explode_forecasts(
        _build_series_with_targets(history, horizon).withColumn(
            "fit", _seasonal_forecast(level, **model)
        )
    )


def arima_forecast(history: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast the days after each project's last point using ARIMA(1, d, 1), with bounds of +/-20%."""
    return _explode_forecasts(
        _build_series_with_targets(history, horizon).withColumn(
            "fit", _arima_forecast()
        ),
        "fit.difference_order",
    )


def ensemble_forecast(
    history: DataFrame, horizon: int = 7, level: float = 0.95
) -> DataFrame:
    """Average the seasonal and ARIMA predictions and bounds. If one model cannot be fitted, fall back to the other."""
    fits = _fit_models(
        _build_series_with_targets(history, horizon),
        {"seasonal": _seasonal_forecast(level), "arima": _arima_forecast()},
    )
    return (
        _explode_forecasts(fits)
        .groupBy("project_id", "forecast_date")
        .agg(*[F.avg(name).alias(name) for name in _OUTPUTS])
    )


def to_stored_forecasts(forecasts: DataFrame, now: datetime) -> DataFrame:
    """Convert ensemble forecasts to the forecasts table schema, rounding amounts to the cent."""
    return forecasts.select(
        stable_id("project_id", "forecast_date", F.lit(MODEL_VERSION)).alias(
            "forecast_id"
        ),
        "project_id",
        "forecast_date",
        F.expr(f"CAST(predicted_cost AS {MONEY}) AS predicted_cost"),
        F.expr(f"CAST(lower_bound AS {MONEY}) AS confidence_lower"),
        F.expr(f"CAST(upper_bound AS {MONEY}) AS confidence_upper"),
        F.lit(MODEL_VERSION).alias("model_version"),
        timestamp_lit(now).alias("created_at"),
    )


def backtest(split_history: DataFrame) -> DataFrame:
    """Fit each model on the training set from ``backtest_split`` and evaluate it on the test set."""
    series = (
        split_history.filter("backtest_role IS NOT NULL")
        .groupBy("project_id")
        .agg(
            _collect_points("backtest_role = 'train'", "known"),
            _collect_points("backtest_role = 'test'", "held_out"),
        )
        .selectExpr("*", "held_out.day AS targets")
    )
    predictions = series.select(
        "project_id",
        F.size("known").alias("train_points"),
        F.col("held_out.cost").alias("actuals"),
        _seasonal_forecast()["predicted_cost"].alias("seasonal"),
        _arima_forecast()["predicted_cost"].alias("arima"),
    )
    per_model = predictions.selectExpr(
        "project_id",
        """stack(3, 'seasonal', seasonal, 'arima', arima,
                    'ensemble', coalesce(zip_with(seasonal, arima, (a, b) -> (a + b) / 2), seasonal, arima)
           ) AS (model, predictions)""",
        "train_points",
        "size(actuals) AS test_points",
        "actuals",
    )
    return add_error_metrics(per_model.filter("predictions IS NOT NULL")).selectExpr(
        "project_id",
        "model",
        "train_points",
        "test_points",
        "predictions",
        "mae",
        "rmse",
        "mape",
    )


def add_error_metrics(rows: DataFrame) -> DataFrame:
    """Add ``mae``, ``rmse`` and ``mape`` from the ``predictions`` and ``actuals`` arrays; MAPE skips zero actuals."""

    def build_mean_sql(error_sql: str) -> str:
        error_array_sql = f"array_compact(zip_with(predictions, actuals, (predicted, actual) -> {error_sql}))"
        return f"try_divide(aggregate({error_array_sql}, 0D, (total, term) -> total + term), size({error_array_sql}))"

    return rows.selectExpr(
        "*",
        f"{build_mean_sql('abs(predicted - actual)')} AS mae",
        f"sqrt({build_mean_sql('pow(predicted - actual, 2)')}) AS rmse",
        f"100 * {build_mean_sql('abs(try_divide(predicted - actual, actual))')} AS mape",
    )


def _seasonal_forecast(level: float = 0.95, **model: float) -> Column:
    return seasonal_trend("known.day", "known.cost", "targets", level, **model)


def _arima_forecast() -> Column:
    return arima("known.cents", "targets")


def _collect_points(condition: str, name: str) -> Column:
    return F.expr(
        f"sort_array(collect_list(IF({condition}, {_POINT}, NULL))) AS {name}"
    )


def _collect_series(history: DataFrame) -> DataFrame:
    """Collect each project's points into the array ``known``, which holds at most one per day of the window."""
    return history.groupBy("project_id").agg(_collect_points("true", "known"))


def _build_series_with_targets(history: DataFrame, horizon: int) -> DataFrame:
    last_day = "element_at(known, -1).day"
    return _collect_series(history).selectExpr(
        "*", f"sequence({last_day} + 1, {last_day} + {horizon}, 1) AS targets"
    )


def _fit_models(series: DataFrame, models: Mapping[str, Column]) -> DataFrame:
    """Fit all models in a single pass over the series, returning one row per project and model."""
    fits_sql = ", ".join(
        f"struct({', '.join(f'{model}.{name}' for name in _OUTPUTS)})"
        for model in models
    )
    return series.withColumns(dict(models)).selectExpr(
        "project_id", "targets", f"explode(array({fits_sql})) AS fit"
    )


def _explode_forecasts(fits: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the ``fit`` arrays into one row per target day. A failed fit has null arrays and produces no rows."""
    arrays_sql = ", ".join(f"fit.{name}" for name in _OUTPUTS)
    exploded = fits.selectExpr(
        "*",
        f"inline(arrays_zip(targets, {arrays_sql})) AS (day, {', '.join(_OUTPUTS)})",
    )
    return exploded.selectExpr(
        "project_id",
        "date_from_unix_date(day) AS forecast_date",
        *extra_columns,
        *_OUTPUTS,
    )
