"""Seasonal-trend decomposition using LOESS (Cleveland, Cleveland, McRae and Terpenning, 1990).

All arrays hold one series per row, so a batch of equal-length series takes only a few matrix multiplications.
"""

import math
from functools import cache

import numpy as np

# Robust fits update outlier weights between short inner loops; non-robust fits run one longer loop.
_PLAIN_PASSES = [5]
_ROBUST_PASSES = [2] * 16
# Sales are integer counts, so a residual below this threshold is never an outlier.
_MIN_CUTOFF = 3.0


def decompose(
    observed: np.ndarray, period: int, seasonal_window: int, robust: bool
) -> tuple[np.ndarray, ...]:
    """Return the trend, seasonal component and robustness weights for series spanning at least two periods.

    A robust fit initially gives zero weight to outliers in the raw series. Otherwise the first pass would spread
    their effect to neighbouring points, making those indistinguishable from the outliers.
    """
    trend = np.zeros_like(observed)
    seasonal = np.zeros_like(observed)
    weights = (
        np.ceil(_robustness_weights(observed, trend))
        if robust
        else np.ones_like(observed)
    )

    kernel_fn = cache(_neighbourhood_weights)
    trend_window = math.ceil(1.5 * period / (1 - 1.5 / seasonal_window)) | 1
    low_pass_window = (period + 1) | 1
    for outer_iter, n_passes in enumerate(_ROBUST_PASSES if robust else _PLAIN_PASSES):
        if outer_iter:
            weights = _robustness_weights(observed, trend + seasonal)
        for _ in range(n_passes):
            detrended = observed - trend
            cycles = np.empty((len(observed), observed.shape[1] + 2 * period))
            for phase in range(period):
                phase_slice = np.s_[:, phase::period]
                cycles[phase_slice] = _loess(
                    detrended[phase_slice],
                    weights[phase_slice],
                    seasonal_window,
                    kernel_fn,
                )
            low_pass = _moving_mean(
                _moving_mean(_moving_mean(cycles, period), period), 3
            )
            low_pass = _loess(
                low_pass, np.ones_like(low_pass[:1]), low_pass_window, kernel_fn
            )[:, 1:-1]
            seasonal = cycles[:, period:-period] - low_pass
            trend = _loess(observed - seasonal, weights, trend_window, kernel_fn)[
                :, 1:-1
            ]
    return trend, seasonal, weights


def _neighbourhood_weights(length: int, window: int) -> list[np.ndarray]:
    """Return tricube weights per point (row) and target (column), multiplied by the offset to powers 0, 1 and 2."""
    offsets = np.arange(length)[:, None] - np.arange(-1, length + 1)
    distances = np.abs(offsets)
    bandwidth = (
        np.sort(distances, axis=0)[min(window, length) - 1]
        + max(window - length, 0) // 2
    )
    tricube = np.clip(1 - (distances / bandwidth) ** 3, 0, None) ** 3
    return [tricube * offsets**power for power in range(3)]


def _loess(
    values: np.ndarray, weights: np.ndarray, window: int, kernel_fn
) -> np.ndarray:
    """Fit a local linear regression at every point, extrapolating one point beyond each end."""
    length = values.shape[1]
    kernel, kernel_x, kernel_x2 = kernel_fn(length, window)
    weighted_values = weights * values
    weight_sum = weights @ kernel
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_y = weighted_values @ kernel / weight_sum
        mean_x = weights @ kernel_x / weight_sum
        var_x = weights @ kernel_x2 / weight_sum - mean_x**2
        slope = (weighted_values @ kernel_x / weight_sum - mean_x * mean_y) / var_x
    fitted = mean_y - mean_x * np.where(var_x > (0.001 * (length - 1)) ** 2, slope, 0)
    if not weight_sum.all():
        # If all neighbours are outliers, fall back to the input value, or the adjacent fit for extrapolated points.
        fitted[:, 1:-1] = np.where(weight_sum[:, 1:-1] > 0, fitted[:, 1:-1], values)
        fitted[:, [0, -1]] = np.where(
            weight_sum[:, [0, -1]] > 0, fitted[:, [0, -1]], fitted[:, [1, -2]]
        )
    return fitted


def _moving_mean(values: np.ndarray, width: int) -> np.ndarray:
    length = values.shape[1] - width + 1
    return sum(values[:, start : start + length] for start in range(width)) / width


def _robustness_weights(observed: np.ndarray, fitted: np.ndarray) -> np.ndarray:
    """Compute bisquare weights with a cutoff of six times the median absolute residual of active months.

    A month is active if it or an adjacent month has sales. Long runs of zeros are fitted exactly, so including
    them would make the median zero and flag every sale as an outlier.
    """
    abs_residuals = np.abs(observed - fitted)
    has_sales = np.pad(observed != 0, ((0, 0), (1, 1)))
    is_active = has_sales[:, :-2] | has_sales[:, 1:-1] | has_sales[:, 2:]
    n_active = is_active.sum(axis=1, keepdims=True)
    sorted_residuals = np.sort(np.where(is_active, abs_residuals, np.inf), axis=1)
    median = np.take_along_axis(
        sorted_residuals, np.hstack([(n_active - 1) // 2, n_active // 2]), axis=1
    ).mean(axis=1)
    return (
        np.clip(
            1 - (abs_residuals / np.maximum(6 * median, _MIN_CUTOFF)[:, None]) ** 2,
            0,
            None,
        )
        ** 2
    )
