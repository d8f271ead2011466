"""A piecewise-linear trend with weekly seasonality (based on Taylor and Letham, "Forecasting at Scale", 2018)."""

from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column

from spendlens.models.batches import fit_per_project

_CHANGEPOINT_RANGE = 0.8
_SLOPE_PRIOR = 5.0
_HARMONICS = 3
_IRLS_ITERATIONS = 30
# Lower bounds that keep the normal equations solvable for noise-free series. Costs are scaled so the largest is 1.
_MIN_NOISE = 1e-6
_MIN_SLOPE_CHANGE = 1e-8


def seasonal_trend(
    days: Column | str,
    costs: Column | str,
    target_days: Column | str,
    confidence_level: float = 0.95,
    changepoint_prior: float = 0.05,
    seasonality_prior: float = 10.0,
    changepoints: int = 25,
) -> Column:
    """Forecast ``target_days`` as a struct of the arrays ``predicted_cost``, ``lower_bound`` and ``upper_bound``.

    Days are ascending day numbers, which preserves gaps and weekday alignment. The slope may change at
    ``changepoints`` evenly spaced observations in the earlier part of the history, or at all of them if there are fewer.
    """
    fit = partial(
        _forecast,
        quantile=NormalDist().inv_cdf((1 + confidence_level) / 2),
        bend_prior=changepoint_prior,
        weekly_prior=seasonality_prior,
        changepoints=changepoints,
    )
    outputs = dict.fromkeys(
        ["predicted_cost", "lower_bound", "upper_bound"], "ARRAY<DOUBLE>"
    )
    return fit_per_project(fit, [days, costs, target_days], outputs)


def _forecast(
    days: np.ndarray,
    costs: np.ndarray,
    targets: np.ndarray,
    quantile: float,
    bend_prior: float,
    weekly_prior: float,
    changepoints: int,
) -> list[np.ndarray]:
    n_obs = days.shape[1]
    mean_cost = costs.mean(axis=1, keepdims=True)
    max_abs_cost = np.abs(costs).max(axis=1, keepdims=True)
    scale = np.where(max_abs_cost > 0, max_abs_cost, 1.0)
    all_days = np.concatenate([days, targets], axis=1)
    scaled_time = (all_days - days[:, :1]) / (days[:, -1:] - days[:, :1])
    design = _build_design_matrix(all_days, scaled_time, n_obs, changepoints)

    normal_precision = np.array(
        [0.0, _SLOPE_PRIOR**-2] + [weekly_prior**-2] * 2 * _HARMONICS
    )
    weights, noise_variance, penalised_gram = _fit_posterior_mode(
        design[:, :n_obs], (costs - mean_cost) / scale, normal_precision, bend_prior
    )

    # The forecast variance combines observation noise, parameter uncertainty and future trend changes.
    future_design = design[:, n_obs:]
    slope_changes = np.abs(weights[:, len(normal_precision) :])
    leverage = (
        future_design * np.linalg.solve(penalised_gram, future_design.mT).mT
    ).sum(axis=2)
    trend_variance = (
        2
        * slope_changes.shape[1]
        * slope_changes.mean(axis=1, keepdims=True) ** 2
        * (scaled_time[:, n_obs:] - 1) ** 3
        / 3
    )
    unbiased_variance = noise_variance * n_obs / max(n_obs - len(normal_precision), 1)
    half_width = (
        quantile * scale * np.sqrt(unbiased_variance * (1 + leverage) + trend_variance)
    )
    predicted = mean_cost + scale * (future_design * weights[:, None, :]).sum(axis=2)
    return [predicted, predicted - half_width, predicted + half_width]


def _build_design_matrix(
    days: np.ndarray, scaled_time: np.ndarray, n_obs: int, changepoints: int
) -> np.ndarray:
    """Build the intercept, slope, weekly Fourier terms, and hinges at evenly spaced changepoints in earlier history."""
    last_changepoint = max(int(n_obs * _CHANGEPOINT_RANGE) - 1, 1)
    changepoint_indices = (
        np.linspace(0, last_changepoint, min(changepoints, last_changepoint) + 1)
        .round()
        .astype(int)[1:]
    )
    angles = 2 * np.pi / 7 * (days % 7)[..., None] * np.arange(1, _HARMONICS + 1)
    linear_terms = np.stack([np.ones_like(scaled_time), scaled_time], axis=2)
    hinges = np.maximum(
        scaled_time[..., None] - scaled_time[:, None, changepoint_indices], 0.0
    )
    return np.concatenate(
        [linear_terms, np.sin(angles), np.cos(angles), hinges], axis=2
    )


def _fit_posterior_mode(
    design: np.ndarray,
    values: np.ndarray,
    normal_precision: np.ndarray,
    bend_prior: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the posterior mode by iteratively reweighted ridge regression.

    The Laplace prior on the slope changes is applied as a penalty.
    Returns the weights, the noise variance and the matrix of the final normal equations.
    """
    gram = design.mT @ design
    moments = design.mT @ values[..., None]
    n_normal_priors = len(normal_precision)
    diagonal = np.arange(design.shape[2])
    precision = np.full((len(design), design.shape[2]), bend_prior**-2)
    precision[:, :n_normal_priors] = normal_precision
    noise_variance = values.var(axis=1, keepdims=True) / 100
    for _ in range(_IRLS_ITERATIONS):
        penalised_gram = gram.copy()
        penalised_gram[:, diagonal, diagonal] += (
            np.maximum(noise_variance, _MIN_NOISE) * precision
        )
        weights = np.linalg.solve(penalised_gram, moments)
        noise_variance = ((values - (design @ weights)[..., 0]) ** 2).mean(
            axis=1, keepdims=True
        )
        precision[:, n_normal_priors:] = 1 / (
            bend_prior
            * np.maximum(np.abs(weights[:, n_normal_priors:, 0]), _MIN_SLOPE_CHANGE)
        )
    return weights[..., 0], noise_variance, penalised_gram
