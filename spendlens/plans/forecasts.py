"""Forecast job: predict each project's daily costs and upsert its stored forecasts."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from spendlens.functions.dates import as_utc, date_in_last_days, days_before
from spendlens.operators import forecasting
from spendlens.operators.forecast_reports import FORECAST_KEY
from spendlens.operators.frames import union_by_name
from spendlens.operators.series import daily_cost_series
from spendlens.session import checkpoint_dataframe
from spendlens.sources import Warehouse
from spendlens.sources.schemas import FORECASTS, LATEST_BACKTEST, LATEST_FORECAST_RUN

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ForecastRun:
    """Run result: the new ``forecasts``, their row count (``size``), and each model's ``backtest`` errors.

    ``unforecast`` and ``untested`` count the projects that have enough data points but for which every model failed.
    """

    forecasts: DataFrame
    size: int
    backtest: DataFrame
    unforecast: int
    untested: int


def forecast_costs(
    costs: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    horizon: int = 7,
    history_days: int = 60,
    now: datetime | None = None,
) -> ForecastRun:
    """Forecast and backtest all projects, overwrite both latest-run tables, and update the stored forecasts."""
    recent_costs = costs.filter(date_in_last_days("usage_date", as_of, history_days))
    daily_costs = checkpoint_dataframe(
        daily_cost_series(recent_costs).drop("dbu_cost", "infra_cost")
    )
    history = forecasting.select_forecast_history(daily_costs, as_of, history_days)
    latest_run_table = warehouse.table(LATEST_FORECAST_RUN)
    backtest_table = warehouse.table(LATEST_BACKTEST)
    ensemble_forecasts = forecasting.ensemble_forecast(history, horizon)
    forecast_count = latest_run_table.replace(
        forecasting.to_stored_forecasts(ensemble_forecasts, as_utc(now))
    )
    store_forecasts(latest_run_table.read(), warehouse, as_of)
    train_test_split = forecasting.backtest_split(history)
    backtest_table.replace(forecasting.backtest(train_test_split))
    failure_counts = _count_failed_fits(
        train_test_split, latest_run_table.read(), backtest_table.read()
    )
    if any(failure_counts):
        logger.warning(
            "No model could be fitted for %d forecasts and %d backtests.",
            *failure_counts
        )
    return ForecastRun(
        latest_run_table.read(), forecast_count, backtest_table.read(), *failure_counts
    )


def store_forecasts(
    forecasts: DataFrame, warehouse: Warehouse, as_of: date, retention_days: int = 7
) -> None:
    """Upsert ``forecasts`` by project and date, and drop expired partitions.

    Past forecasts are retained for ``retention_days`` days, so that their accuracy can be measured.
    """
    table = warehouse.table(FORECASTS)
    table.upsert(
        forecasts.filter(date_in_last_days("forecast_date", as_of, retention_days)),
        FORECAST_KEY,
    )
    table.expire(before=days_before(as_of, retention_days))


def _count_failed_fits(
    train_test_split: DataFrame, forecasts: DataFrame, backtest: DataFrame
) -> tuple[int, int]:
    """Return the number of eligible projects with no forecast, and the number with no backtest."""
    signed_counts = [
        train_test_split.filter("point_number = 1").selectExpr(
            "1 AS unforecast", "int(backtest_role IS NOT NULL) AS untested"
        ),
        forecasts.selectExpr("-count(DISTINCT project_id) AS unforecast"),
        backtest.selectExpr("-count(DISTINCT project_id) AS untested"),
    ]
    return tuple(
        union_by_name(signed_counts)
        .selectExpr("sum(unforecast)", "sum(untested)")
        .first()
    )
