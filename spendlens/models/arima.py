"""ARIMA(1, d, 1) fitted by conditional least squares (Box and Jenkins, 1970), with d chosen by a unit-root test."""

from functools import partial

import numpy as np
from pyspark.sql import Column

from spendlens.models.batches import fit_per_project
from spendlens.models.stationarity import CRITICAL_VALUES, unit_root_test

# Keep both coefficients within (-1, 1) so that the model is stable and invertible.
_MAX_COEFFICIENT = 0.98
_SEARCH_GRID = np.linspace(-1.0, 1.0, 21)
_GRID_REFINEMENTS = 3


def arima(
    cents: Column | str,
    target_days: Column | str,
    margin: float = 0.2,
    alpha: float = 0.05,
) -> Column:
    """Return a struct of ``difference_order`` and the arrays ``predicted_cost``, ``lower_bound``, ``upper_bound``.

    Observations and target days are treated as consecutive. The bounds are the prediction plus or minus the
    fraction ``margin`` of its magnitude; they are a tolerance band, not a confidence interval.
    """
    array_fields = dict.fromkeys(
        ["predicted_cost", "lower_bound", "upper_bound"], "ARRAY<DOUBLE>"
    )
    fit = partial(_forecast, margin=margin, critical=CRITICAL_VALUES[alpha])
    return fit_per_project(
        fit, [cents, target_days], {"difference_order": "INT", **array_fields}
    )


def _forecast(
    cents: np.ndarray, targets: np.ndarray, margin: float, critical: float
) -> list[np.ndarray]:
    is_stationary = unit_root_test(cents)[1] < critical
    stationary_series = cents[is_stationary]
    nonstationary_series = cents[~is_stationary]
    horizon = targets.shape[1]
    mean = stationary_series.mean(axis=1, keepdims=True)
    predicted = np.empty(targets.shape)
    predicted[is_stationary] = mean + _forecast_arma(stationary_series - mean, horizon)
    predicted[~is_stationary] = nonstationary_series[:, -1:] + _forecast_arma(
        np.diff(nonstationary_series), horizon
    ).cumsum(axis=1)
    predicted /= 100
    half_width = margin * np.abs(predicted)
    return [
        np.where(is_stationary, 0, 1),
        predicted,
        predicted - half_width,
        predicted + half_width,
    ]


def _forecast_arma(series: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast the next ``horizon`` values of each zero-mean ARMA(1, 1) series."""
    phi, theta, last_residual = fit_arma(series)
    return (phi * series[:, -1:] + theta * last_residual) * phi ** np.arange(horizon)


def fit_arma(series: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit ARMA(1, 1) to each row and return the AR coefficient, MA coefficient and last residual as column vectors.

    For a fixed MA coefficient the residuals are linear in the AR coefficient, so only the former needs a grid search.
    """
    theta = np.zeros((len(series), 1))
    search_radius = _MAX_COEFFICIENT
    for _ in range(_GRID_REFINEMENTS):
        thetas = np.clip(
            theta + search_radius * _SEARCH_GRID, -_MAX_COEFFICIENT, _MAX_COEFFICIENT
        )
        current = _invert_moving_average(series[:, 1:], thetas)
        lagged = _invert_moving_average(series[:, :-1], thetas)
        sum_squares = (lagged**2).sum(axis=2)
        phis = np.clip(
            (current * lagged).sum(axis=2)
            / np.where(sum_squares > 0, sum_squares, 1.0),
            -_MAX_COEFFICIENT,
            _MAX_COEFFICIENT,
        )
        residuals = current - phis[..., None] * lagged
        best_index = (residuals**2).sum(axis=2).argmin(axis=1, keepdims=True)
        phi, theta, last_residual = (
            np.take_along_axis(candidates, best_index, axis=1)
            for candidates in (phis, thetas, residuals[..., -1])
        )
        search_radius *= _SEARCH_GRID[1] - _SEARCH_GRID[0]
    return phi, theta, last_residual


def _invert_moving_average(series: np.ndarray, thetas: np.ndarray) -> np.ndarray:
    """Solve ``series[t] = e[t] + theta * e[t - 1]`` for ``e``, for every row and each of its thetas."""
    innovations = np.empty((*thetas.shape, series.shape[1]))
    innovation = np.zeros(thetas.shape)
    for step in range(series.shape[1]):
        innovations[..., step] = innovation = (
            series[:, step, None] - thetas * innovation
        )
    return innovations
