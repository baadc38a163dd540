"""Autocorrelation (ACF) and partial autocorrelation (PACF) of a non-constant series, for lags 0 to `max_lag`."""

import numpy as np

# Standard normal quantile for a two-sided 95% confidence band.
Z_95 = 1.959964

_MAX_CONDITION = 1e6


def autocorrelation(series: np.ndarray, max_lag: int) -> np.ndarray:
    centred = series - series.mean()
    lag_products = np.correlate(np.append(centred, np.zeros(max_lag)), centred)
    return lag_products / lag_products[0]


def pacf_yule_walker(series: np.ndarray, max_lag: int) -> np.ndarray:
    """Estimate the PACF by solving the Yule-Walker equations with the Durbin-Levinson recursion."""
    acf = autocorrelation(series, max_lag)
    pacf = np.ones(max_lag + 1)
    coefficients = np.empty(0)
    error_variance = 1.0
    for order in range(1, max_lag + 1):
        reflection_coef = (
            acf[order] - coefficients @ acf[order - 1 : 0 : -1]
        ) / error_variance
        coefficients = np.append(
            coefficients - reflection_coef * coefficients[::-1], reflection_coef
        )
        error_variance *= 1 - reflection_coef**2
        pacf[order] = reflection_coef
    return pacf


def pacf_least_squares(series: np.ndarray, max_lag: int) -> np.ndarray:
    """Estimate the PACF at each lag k as the last coefficient of a least-squares AR(k) fit with an intercept.

    Conditioning improves as k decreases. Once a fit is well conditioned, all lower orders are
    derived from it, which takes cubic time overall rather than cubic time per order.
    """
    standardised = (series - series.mean()) / series.std()
    pacf = np.ones(max_lag + 1)
    for order in range(max_lag, 0, -1):
        design = _build_lag_matrix(standardised, order)
        coefficients, _, rank, singular_values = np.linalg.lstsq(
            design, standardised[order:]
        )
        if singular_values[0] < _MAX_CONDITION * singular_values[-1]:
            pacf[1 : order + 1] = _solve_lower_orders(
                standardised, design, coefficients
            )
            break
        if rank <= order:
            # The minimum-norm solution depends on location and scale, so refit on the original series.
            coefficients = np.linalg.lstsq(
                _build_lag_matrix(series, order), series[order:]
            )[0]
        pacf[order] = coefficients[-1]
    return pacf


def _build_lag_matrix(series: np.ndarray, order: int) -> np.ndarray:
    lagged_values = np.lib.stride_tricks.sliding_window_view(series[:-1], order)[
        :, ::-1
    ]
    return np.column_stack([np.ones(len(lagged_values)), lagged_values])


def _solve_lower_orders(
    series: np.ndarray, design: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Derive the PACF for orders 1 and up from the full-rank fit of the highest order.

    Each lower order drops one regressor and adds one observation. Both are rank-one updates to
    `cov_sqrt`, a square root of the inverse normal matrix (Potter's form of recursive least squares).
    """
    cov_sqrt = np.linalg.inv(np.linalg.qr(design, mode="r"))
    last_coefficients = [coefficients[-1]]
    for order in range(len(coefficients) - 2, 0, -1):
        dropped_row = cov_sqrt[-1]
        cov_sqrt = cov_sqrt[:-1]
        projection = cov_sqrt @ dropped_row / (dropped_row @ dropped_row)
        coefficients = coefficients[:-1] - projection * coefficients[-1]

        new_row = np.append(1.0, series[order - 1 :: -1])
        whitened_row = new_row @ cov_sqrt - (new_row @ projection) * dropped_row
        variance = 1 + whitened_row @ whitened_row
        gain = cov_sqrt @ whitened_row - projection * (dropped_row @ whitened_row)
        coefficients = (
            coefficients + gain * (series[order] - new_row @ coefficients) / variance
        )

        cov_sqrt -= np.column_stack(
            [projection, gain / (variance + np.sqrt(variance))]
        ) @ np.vstack([dropped_row, whitened_row])
        last_coefficients.append(coefficients[-1])
    return np.array(last_coefficients[::-1])


def bartlett_band(acf: np.ndarray, n_values: int) -> np.ndarray:
    """Compute Bartlett's 95% confidence band for the ACF, which widens with the correlations at smaller lags."""
    cumulative_squares = np.cumsum(acf[:-1] ** 2) - 1
    return np.append(0.0, Z_95 * np.sqrt((1 + 2 * cumulative_squares) / n_values))


def white_noise_band(pacf: np.ndarray, n_values: int) -> np.ndarray:
    return np.append(0.0, np.full(len(pacf) - 1, Z_95 / np.sqrt(n_values)))


ESTIMATORS = {
    "acf": (autocorrelation, bartlett_band),
    "yule_walker": (pacf_yule_walker, white_noise_band),
    "least_squares": (pacf_least_squares, white_noise_band),
}


def correlogram(estimator: str, series: np.ndarray, max_lag: int) -> np.ndarray:
    """Return correlations (row 0) and their confidence bands (row 1) using one of the `ESTIMATORS`."""
    estimate_fn, band_fn = ESTIMATORS[estimator]
    correlations = estimate_fn(series, max_lag)
    return np.array([correlations, band_fn(correlations, len(series))])
