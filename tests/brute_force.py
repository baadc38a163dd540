"""Naive reference implementations of the numerical methods, used to verify the optimised ones."""

import math

import numpy as np
import pandas as pd

Z_95 = 1.959964


def acf(series: np.ndarray, max_lag: int) -> pd.DataFrame:
    centred, n = series - series.mean(), len(series)
    values = [
        centred[: n - lag] @ centred[lag:] / (centred @ centred)
        for lag in range(max_lag + 1)
    ]
    bands = [
        Z_95 * math.sqrt((1 + 2 * np.square(values[1:lag]).sum()) / n)
        for lag in range(1, max_lag + 1)
    ]
    return _correlogram_frame(values, [0, *bands], n)


def pacf_yule_walker(series: np.ndarray, max_lag: int) -> pd.DataFrame:
    correlations = acf(series, max_lag).correlation.to_numpy()
    values = [1.0]
    for order in range(1, max_lag + 1):
        lag_matrix = np.abs(np.subtract.outer(np.arange(order), np.arange(order)))
        values.append(
            np.linalg.solve(correlations[lag_matrix], correlations[1 : order + 1])[-1]
        )
    return _pacf_frame(values, len(series))


def pacf_least_squares(series: np.ndarray, max_lag: int) -> pd.DataFrame:
    n, values = len(series), [1.0]
    for order in range(1, max_lag + 1):
        design = np.column_stack(
            [
                np.ones(n - order),
                *(series[order - lag : n - lag] for lag in range(1, order + 1)),
            ]
        )
        values.append(np.linalg.lstsq(design, series[order:])[0][-1])
    return _pacf_frame(values, n)


def top_lags(correlograms: pd.DataFrame, keys: list[str], top_n: int) -> pd.DataFrame:
    scored = correlograms.assign(
        score=(correlograms.correlation.abs() + correlograms.band).round(6)
    )
    top = (
        scored.sort_values(["score", "lag_days"], ascending=[False, True])
        .groupby(keys)
        .head(top_n)
    )
    return top.assign(
        place=top.groupby(keys).cumcount() + 1,
        is_significant=top.correlation.abs() > top.band,
    )


def min_norm_least_squares(
    features: np.ndarray, label: np.ndarray
) -> tuple[float, np.ndarray]:
    coefficients = np.linalg.lstsq(
        features - features.mean(axis=0), label - label.mean(), rcond=1e-10
    )[0]
    return label.mean() - features.mean(axis=0) @ coefficients, coefficients


def stl(observed: np.ndarray, robust: bool) -> tuple[np.ndarray, np.ndarray]:
    """Compute STL trend and seasonality pointwise, with period 4 and windows 7 (seasonal), 9 (trend), 5 (low-pass)."""
    n = len(observed)
    active_months = [
        month for month in range(n) if observed[max(month - 1, 0) : month + 2].any()
    ] or [0]

    def outlier_cutoff(residuals: np.ndarray) -> float:
        return max(6 * np.median(residuals[active_months]), 3)

    trend, weights = np.zeros(n), (
        (abs(observed) < outlier_cutoff(abs(observed))) * 1.0 if robust else np.ones(n)
    )
    for _ in range(16 if robust else 1):
        for _ in range(2 if robust else 5):
            cycles = np.zeros(n + 8)
            for phase in range(4):
                values = (observed - trend)[phase::4]
                cycles[phase::4] = [
                    _loess_estimate(values, weights[phase::4], 7, i)
                    for i in range(-1, len(values) + 1)
                ]
            low_pass = cycles
            for width in (4, 4, 3):
                low_pass = np.convolve(low_pass, np.ones(width) / width, "valid")
            seasonal = cycles[4:-4] - [
                _loess_estimate(low_pass, np.ones(n), 5, i) for i in range(n)
            ]
            trend = np.array(
                [_loess_estimate(observed - seasonal, weights, 9, i) for i in range(n)]
            )
        if robust:
            residuals = np.abs(observed - trend - seasonal)
            weights = (
                np.clip(1 - (residuals / outlier_cutoff(residuals)) ** 2, 0, 1) ** 2
            )
    return trend, seasonal


def _loess_estimate(
    values: np.ndarray, weights: np.ndarray, window: int, index: int
) -> float:
    offsets = np.arange(len(values)) - index
    radius = (
        sorted(abs(offsets))[min(window, len(values)) - 1]
        + max(window - len(values), 0) // 2
    )
    tricube_weights = np.clip(1 - (abs(offsets) / radius) ** 3, 0, 1) ** 3
    fit_weights = tricube_weights * weights
    if not fit_weights.any():
        clamped_index = min(max(index, 0), len(values) - 1)
        return (
            values[index]
            if index == clamped_index
            else _loess_estimate(values, weights, window, clamped_index)
        )
    is_degenerate = (
        np.cov(offsets, aweights=fit_weights, ddof=0)
        <= (0.001 * (len(values) - 1)) ** 2
    )
    return np.polyfit(
        offsets, values, 0 if is_degenerate else 1, w=np.sqrt(fit_weights)
    )[-1]


def _pacf_frame(values: list[float], n: int) -> pd.DataFrame:
    return _correlogram_frame(
        values, [0] + [Z_95 / math.sqrt(n)] * (len(values) - 1), n
    )


def _correlogram_frame(values: list[float], bands: list[float], n: int) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "lag_days": range(len(values)),
            "n_days": n,
            "correlation": values,
            "band": bands,
        }
    )
