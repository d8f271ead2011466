"""Test the forecast models against reference implementations, synthetic series and holdout data."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.models.arima import fit_arma
from spendlens.models.batches import fit_per_project
from spendlens.operators import forecasting
from spendlens.operators.series import daily_cost_series
from spendlens.queries import forecasts as queries
from spendlens.queries.defaults import TODAY
from spendlens.sources.schemas import PROJECT_COSTS
from tests.factories import make_daily_cost_rows, day, make_df, records, values

MODELS = [
    forecasting.seasonal_forecast,
    forecasting.arima_forecast,
    forecasting.ensemble_forecast,
]


def make_forecast_history(**series):
    rows = [row for item in series.items() for row in make_daily_cost_rows(*item)]
    return forecasting.select_forecast_history(
        daily_cost_series(make_df(PROJECT_COSTS, *rows)), TODAY
    )


def to_project_matrices(df, date_column: str, *columns: str) -> dict[str, np.ndarray]:
    """Return a matrix per project, with one date-ordered row for each of ``columns``."""
    series = defaultdict(list)
    for project, _, *metrics in values(df, "project_id", date_column, *columns):
        series[project].append(metrics)
    return {project: np.array(metrics).T for project, metrics in series.items()}


def weekly_seasonal_cost(offset: int) -> float:
    """Return a synthetic cost that grows by one per day, with the base cost halved on weekends."""
    return offset + (150 if day(offset).weekday() >= 5 else 300)


def test_forecast_requires_14_points_and_backtest_requires_31():
    split = forecasting.backtest_split(
        make_forecast_history(**{f"n{size}": [1] * size for size in (13, 14, 30, 31)})
    )
    assert values(split.groupBy("project_id", "backtest_role").count()) == [
        ("n14", None, 14),
        ("n30", None, 30),
        ("n31", "test", 7),
        ("n31", "train", 24),
    ]


@pytest.mark.parametrize("model", MODELS)
def test_constant_series_forecast_is_constant_and_starts_after_last_observation(model):
    weekdays_only = [
        None if day(offset).weekday() >= 5 else 80 for offset in range(-39, 1)
    ]
    series = make_forecast_history(
        zero=[0] * 20,
        credit=[-12.5] * 14,
        gappy=weekdays_only,
        retired=[7] * 15 + [None] * 30,
    )
    forecast = model(series)
    fitted = to_project_matrices(
        forecast, "forecast_date", "lower_bound", "predicted_cost", "upper_bound"
    )
    for project, level in {
        "zero": 0,
        "credit": -12.5,
        "gappy": 80,
        "retired": 7,
    }.items():
        lower, predicted, upper = fitted[project]
        assert (
            predicted == pytest.approx([level] * 7)
            and all(lower <= predicted)
            and all(predicted <= upper)
        )
    assert values(forecast.filter("project_id = 'retired'"), "forecast_date") == [
        day(n) for n in range(-29, -22)
    ]


def test_seasonal_model_handles_missing_days_and_trend_changepoint():
    offsets = range(-60, 1)
    with_gaps = [
        None if offset % 5 == 1 else weekly_seasonal_cost(offset) for offset in offsets
    ]
    with_changepoint = [
        weekly_seasonal_cost(offset) + 4 * max(offset + 30, 0) for offset in offsets
    ]
    forecast = forecasting.seasonal_forecast(
        make_forecast_history(gappy=with_gaps, bent=with_changepoint)
    )
    fitted = to_project_matrices(forecast, "forecast_date", "predicted_cost")
    assert fitted["gappy"][0] == pytest.approx(
        [weekly_seasonal_cost(n) for n in range(1, 8)], rel=0.005
    )
    assert fitted["bent"][0] == pytest.approx(
        [weekly_seasonal_cost(n) + 4 * (n + 30) for n in range(1, 8)], rel=0.005
    )


def test_seasonal_interval_covers_about_95_percent_of_holdout_days():
    actuals = np.array(
        [weekly_seasonal_cost(n) for n in range(-60, 8)]
    ) + np.random.default_rng(2).normal(0, 15, (150, 68))
    forecast = forecasting.seasonal_forecast(
        make_forecast_history(
            **{str(n): row[:61].tolist() for n, row in enumerate(actuals)}
        )
    )
    covered = [
        (lower <= actuals[int(project), 61:]) & (actuals[int(project), 61:] <= upper)
        for project, (lower, upper) in to_project_matrices(
            forecast, "forecast_date", "lower_bound", "upper_bound"
        ).items()
    ]
    assert 0.92 < np.mean(covered) < 0.98


@pytest.mark.parametrize(("phi", "theta"), [(0.7, 0.3), (-0.5, -0.2), (0.0, 0.6)])
def test_arma_coefficients_are_recovered(phi, theta):
    shocks = np.random.default_rng(3).normal(size=4000)
    series = np.zeros(len(shocks))
    for step in range(1, len(shocks)):
        series[step] = phi * series[step - 1] + shocks[step] + theta * shocks[step - 1]
    assert np.ravel(fit_arma(series[None])[:2]) == pytest.approx([phi, theta], abs=0.05)


def test_arima_predicts_mean_for_white_noise_and_last_value_for_random_walk():
    steps = np.random.default_rng(4).normal(0, 5, 60)
    noise = (500 + steps).tolist()
    walk = (500 + np.cumsum(steps + 3)).tolist()
    forecast = forecasting.arima_forecast(make_forecast_history(noise=noise, walk=walk))
    fitted = to_project_matrices(
        forecast,
        "forecast_date",
        "difference_order",
        "predicted_cost",
        "lower_bound",
        "upper_bound",
    )
    for project, order, level in [("noise", 0, np.mean(noise)), ("walk", 1, walk[-1])]:
        orders, predicted, lower, upper = fitted[project]
        assert set(orders) == {order} and predicted == pytest.approx(
            [level] * 7, rel=0.04
        )
        assert all(np.diff(np.abs(np.diff(predicted))) <= 1e-9)
        assert lower == pytest.approx(0.8 * predicted) and upper == pytest.approx(
            1.2 * predicted
        )


def reference_dickey_fuller(series: np.ndarray) -> tuple[int | None, float | None]:
    """Compute the augmented Dickey-Fuller lag order and statistic with one OLS fit per lag order."""
    diffs = np.diff(series)
    max_lags = min(math.ceil(12 * (len(series) / 100) ** 0.25), len(series) // 2 - 2)

    def fit_ols(lags: int, start: int):
        design = np.array(
            [[1, series[t], *diffs[t - lags : t]] for t in range(start, len(diffs))]
        )
        coefficients = np.linalg.lstsq(design, diffs[start:])[0]
        return (
            design,
            coefficients,
            ((diffs[start:] - design @ coefficients) ** 2).sum(),
        )

    if (
        np.linalg.matrix_rank(
            np.column_stack([fit_ols(max_lags, max_lags)[0], diffs[max_lags:]])
        )
        < max_lags + 3
    ):
        return None, None
    lags = min(
        range(max_lags + 1),
        key=lambda k: (len(diffs) - max_lags) * math.log(fit_ols(k, max_lags)[2])
        + 2 * k,
    )
    design, coefficients, rss = fit_ols(lags, lags)
    variance = rss / (len(design) - lags - 2) * (np.linalg.pinv(design)[1] ** 2).sum()
    return lags, coefficients[1] / math.sqrt(variance)


def test_stationarity_check_matches_ols_reference(spark, sample_dir):
    series = to_project_matrices(
        queries.forecast_training_split(spark, sample_dir), "usage_date", "total_cost"
    )
    results = records(queries.cost_stationarity_test(spark, sample_dir))
    assert {row["difference_order"] for row in results} == {0, 1}
    for row in results:
        lags, statistic = reference_dickey_fuller(
            np.round(100 * series[row["project_id"]][0])
        )
        assert (row["lags"], row["adf_statistic"]) == (
            lags,
            statistic and pytest.approx(statistic, rel=1e-8),
        )
        assert row["difference_order"] == int(statistic is None or statistic >= -2.86)


def test_degenerate_series_have_no_test_statistic():
    series = make_forecast_history(
        flat=[3.3] * 20,
        line=[0.1 * n for n in range(40)],
        cycle=[1, 5, 2] * 15,
        end=[1] * 19 + [9],
    )
    results = forecasting.check_stationarity(series)
    assert (
        values(results, "lags", "adf_statistic", "difference_order")
        == [(None, None, 1)] * 4
    )


def test_backtest_reports_holdout_errors_without_data_leakage():
    training = (100 + np.random.default_rng(5).normal(0, 9, 32)).tolist()
    actuals = {"mixed": [0, 90, 110, -50, 100, 100, 100, 100], "zeros": [0] * 8}
    split = forecasting.backtest_split(
        make_forecast_history(
            **{name: training + holdout for name, holdout in actuals.items()}
        )
    )
    rows = {
        (row["project_id"], row["model"]): row
        for row in records(forecasting.backtest(split))
    }
    for model in ("seasonal", "arima", "ensemble"):
        row = rows["mixed", model]
        errors = np.abs(np.array(row["predictions"]) - actuals["mixed"])
        assert (
            row["predictions"] == rows["zeros", model]["predictions"]
            and rows["zeros", model]["mape"] is None
        )
        assert (row["mae"], row["rmse"]) == pytest.approx(
            (errors.mean(), math.sqrt((errors**2).mean()))
        )
        assert row["mape"] == pytest.approx(
            100 * np.mean(errors[1:] / np.abs(actuals["mixed"][1:]))
        )
    base_predictions = [
        rows["mixed", model]["predictions"] for model in ("seasonal", "arima")
    ]
    assert rows["mixed", "ensemble"]["predictions"] == pytest.approx(
        np.mean(base_predictions, axis=0)
    )


def test_seasonal_model_beats_mean_baseline_on_most_sample_projects(spark, sample_dir):
    series = to_project_matrices(
        queries.forecast_training_split(spark, sample_dir), "usage_date", "total_cost"
    )
    beats_baseline = []
    for row in records(
        queries.forecast_backtest(spark, sample_dir).filter("model = 'seasonal'")
    ):
        training, test = np.split(series[row["project_id"]][0], [row["train_points"]])
        beats_baseline.append(
            row["mae"] <= np.abs(test - training.mean()).mean() + 1e-9
        )
    assert len(beats_baseline) >= 50 and np.mean(beats_baseline) > 0.6


def test_forecast_is_independent_of_other_projects():
    series = {
        f"p{n}": row.tolist()
        for n, row in enumerate(np.random.default_rng(6).normal(100, 9, (20, 40)))
    }
    batched_rows = [
        row
        for row in values(
            forecasting.ensemble_forecast(make_forecast_history(**series))
        )
        if row[0] == "p7"
    ]
    assert batched_rows == values(
        forecasting.ensemble_forecast(make_forecast_history(p7=series["p7"]))
    )


def test_ensemble_falls_back_to_remaining_model_when_one_fails():
    too_short_for_arima = make_df(
        PROJECT_COSTS, *make_daily_cost_rows("p", [10, 10, 10])
    )
    series = forecasting.select_forecast_history(
        daily_cost_series(too_short_for_arima), TODAY, min_points=3
    )
    assert forecasting.arima_forecast(series).isEmpty()
    assert values(
        forecasting.ensemble_forecast(series), "predicted_cost"
    ) == pytest.approx([10] * 7)


def test_fit_failure_does_not_affect_other_projects_in_batch(spark):
    df = spark.range(6, numPartitions=1).select(
        "id", F.array(F.col("id").cast("double")).alias("series")
    )
    inverse = fit_per_project(
        lambda series: [6 / series[:, 0]], ["series"], {"inverse": "DOUBLE"}
    )["inverse"]
    assert values(df.withColumn("inverse", inverse), "inverse") == [
        None,
        1.2,
        1.5,
        2,
        3,
        6,
    ]


def test_more_changepoints_improve_fit_to_trend_change():
    series = make_forecast_history(
        p=[100] * 20 + [100 + 10 * step for step in range(1, 41)]
    )
    coarse, fine = (
        values(
            forecasting.seasonal_forecast(series, 1, changepoints=n), "predicted_cost"
        )[0]
        for n in (1, 47)
    )
    assert abs(fine - 510) < 1 and abs(fine - 510) < abs(coarse - 510)
