"""The augmented Dickey-Fuller test (Said and Dickey, 1984), with the number of lags chosen by AIC."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from spendlens.models.batches import fit_per_project

# Asymptotic critical values of the t statistic by significance level, for a regression with a constant.
CRITICAL_VALUES = {0.01: -3.43, 0.05: -2.86, 0.10: -2.57}
# A unit-norm column is collinear with the preceding columns if its orthogonal component is smaller than this.
_COLLINEARITY_TOLERANCE = 1e-10


def dickey_fuller(cents: Column | str, alpha: float = 0.05) -> Column:
    """Return a struct of ``lags``, ``adf_statistic`` and ``difference_order`` (0 for a stationary series, else 1).

    The first two are null where the regression is degenerate, e.g. for a constant series.
    Integer cents make the differences exact, so rounding error cannot mask a degenerate case.
    """
    critical_value = CRITICAL_VALUES[alpha]

    def fit(series: np.ndarray) -> list[np.ndarray]:
        lags, statistic = unit_root_test(series)
        return [
            np.where(lags >= 0, lags, None),
            statistic,
            np.where(statistic < critical_value, 0, 1),
        ]

    return fit_per_project(
        fit,
        [cents],
        {"lags": "INT", "adf_statistic": "DOUBLE", "difference_order": "INT"},
    )


def unit_root_test(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected lag order and the t statistic of the lagged level per row, or -1 and NaN if degenerate."""
    n_obs = series.shape[1]
    max_lags = min(math.ceil(12 * (n_obs / 100) ** 0.25), n_obs // 2 - 2)

    # The candidate regressions are nested, so one QR decomposition gives every residual sum of squares.
    r_factor = _compute_r_factor(_build_lag_matrix(series, max_lags))
    is_full_rank = (
        np.abs(np.diagonal(r_factor, axis1=1, axis2=2)) > _COLLINEARITY_TOLERANCE
    ).all(axis=1)
    rss = np.cumsum(r_factor[is_full_rank, :0:-1, -1] ** 2, axis=1)[:, ::-1]
    aic = (n_obs - 1 - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1)
    lags = np.full(len(series), -1)
    statistic = np.full(len(series), np.nan)
    lags[is_full_rank] = aic.argmin(axis=1)

    for n_lags in np.unique(lags[is_full_rank]):
        # With the lagged level as the last regressor, its t statistic follows from the bottom-right 2x2 block of R.
        column_order = [*range(1, n_lags + 1), 0, n_lags + 1]
        r_block = _compute_r_factor(
            _build_lag_matrix(series[lags == n_lags], n_lags)[..., column_order]
        )[:, -2:, -2:]
        residual_std = np.abs(r_block[:, 1, 1]) / math.sqrt(n_obs - 2 * n_lags - 3)
        statistic[lags == n_lags] = (
            np.sign(r_block[:, 0, 0]) * r_block[:, 0, 1] / residual_std
        )
    return lags, statistic


def _build_lag_matrix(series: np.ndarray, n_lags: int) -> np.ndarray:
    """Build a row per usable difference: lagged level, lagged differences (most recent first), current difference."""
    diffs = sliding_window_view(np.diff(series), n_lags + 1, axis=1)[..., ::-1]
    return np.concatenate(
        [series[:, n_lags:-1, None], diffs[..., 1:], diffs[..., :1]], axis=2
    )


def _compute_r_factor(matrix: np.ndarray) -> np.ndarray:
    """Return R of the QR decomposition after centring columns (in place of an intercept) and scaling to unit norm."""
    shifted = matrix - matrix[:, :1]
    centred = shifted - shifted.mean(axis=1, keepdims=True)
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    return np.linalg.qr(centred / np.where(norms > 0, norms, 1.0), mode="r")
