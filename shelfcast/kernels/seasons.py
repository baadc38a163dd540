"""Leave-one-out cross-validation of trend and seasonal models for monthly series."""

import numpy as np

MONTHS_PER_TREND_SEGMENT = 12


def leave_one_out_errors(observed: np.ndarray, period: int) -> np.ndarray:
    """Return the leave-one-out MSE per series (row) for the combined, trend-only and seasonal-only models.

    The trend is piecewise linear with about one knot per year; seasonality uses one dummy per month of the period.
    A longer period always improves the in-sample fit, but lowers the held-out error only if that seasonality is real.
    """
    months = np.arange(observed.shape[1])
    knots = np.linspace(0, months[-1], -(-len(months) // MONTHS_PER_TREND_SEGMENT) + 1)
    trend_basis = np.column_stack(
        [np.interp(months, knots, knot_values) for knot_values in np.eye(len(knots))]
    )
    seasonal_basis = np.eye(period)[months % period]
    errors = []
    for design in (
        np.hstack([trend_basis, seasonal_basis]),
        trend_basis,
        seasonal_basis,
    ):
        residual_maker = np.eye(len(months)) - design @ np.linalg.pinv(design, 1e-10)
        errors.append(
            np.square(
                observed @ residual_maker / np.maximum(np.diag(residual_maker), 1e-9)
            ).mean(axis=1)
        )
    return np.array(errors)
