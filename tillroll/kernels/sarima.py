"""Seasonal ARIMA (1,1,1)(1,1,1) without a constant, for a single daily time series.

With B the backshift operator and s the seasonal period, the model is::

    (1 - ar B)(1 - sar B^s)(1 - B)(1 - B^s) y = (1 + ma B)(1 + sma B^s) e

Pre-sample differences and residuals are assumed to be 0. Maximizing this conditional Gaussian
likelihood is equivalent to minimizing the sum of squared residuals (Box and Jenkins, 1970).
"""

from __future__ import annotations

import numpy as np

COEFFICIENT_BOUND = 0.999
MAX_ITERATIONS = 200
MIN_IMPROVEMENT = 1e-7
MAX_DAMPING = 1e6

# The likelihood can have several local maxima, so use multiple starting points: a slowly varying
# level and weekly seasonality, a fixed level and seasonality, a random walk, and both ends of the
# ridge where the AR and MA factors cancel.
INITIAL_COEFFICIENTS = np.array(
    [
        pair * 2
        for pair in (
            (0.0, -0.9),
            (0.0, -COEFFICIENT_BOUND),
            (0.0, 0.0),
            (0.8, -0.9),
            (-0.8, 0.7),
        )
    ]
)


def fit(series: np.ndarray, period: int) -> tuple[np.ndarray, float]:
    """Return the bounded maximum-likelihood (ar, ma, sar, sma) and the residual variance."""
    differenced = _difference_series(series, period)
    scale = np.abs(differenced).max()
    if scale == 0:
        return np.zeros(4), 0.0
    params, costs = _fit_levenberg_marquardt(
        differenced / scale, INITIAL_COEFFICIENTS.copy(), period
    )
    best = costs.argmin()
    return params[best], float(costs[best] * scale**2)


def forecast(
    series: np.ndarray, params: np.ndarray, period: int, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast mean and standard error for each of the next ``horizon`` days."""
    ar, ma, sar, sma = params
    residuals = _residuals_and_jacobian(
        _difference_series(series, period), params[None], period
    )[0][0]

    def apply_arma(shocks: np.ndarray) -> np.ndarray:
        return _invert_lag_filter(
            _invert_lag_filter(
                _apply_lag_filter(_apply_lag_filter(shocks, ma, 1), sma, period), -ar, 1
            ),
            -sar,
            period,
        )

    future_diffs = apply_arma(np.pad(residuals, (0, horizon)))[-horizon:]
    seasonal_diffs = series[-1] - series[-1 - period] + np.cumsum(future_diffs)
    mean = _invert_lag_filter(
        np.concatenate([series[-period:], seasonal_diffs]), -1.0, period
    )[period:]
    impulse_response = _invert_lag_filter(
        np.cumsum(apply_arma(np.eye(1, horizon)[0])), -1.0, period
    )
    return mean, np.sqrt(np.mean(residuals**2) * np.cumsum(impulse_response**2))


def _fit_levenberg_marquardt(
    differenced: np.ndarray, params: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Levenberg-Marquardt from all starting points at once, stopping each as it converges."""
    residuals, jacobian = _residuals_and_jacobian(differenced, params, period)
    costs = np.mean(residuals**2, axis=1)
    damping = np.full(len(params), 1e-2)
    active = np.arange(len(params))
    for _ in range(MAX_ITERATIONS):
        gradient = (jacobian[active] @ residuals[active, :, None])[..., 0]
        is_free = (np.abs(params[active]) < COEFFICIENT_BOUND) | (
            gradient * params[active] > 0
        )
        free_jacobian = jacobian[active] * is_free[..., None]
        hessian = free_jacobian @ free_jacobian.transpose(0, 2, 1)
        hessian += np.eye(4) * (hessian * damping[active, None, None] + 1e-12)
        step = np.linalg.solve(hessian, (gradient * is_free)[..., None])[..., 0]

        trial_params = np.clip(
            params[active] - step, -COEFFICIENT_BOUND, COEFFICIENT_BOUND
        )
        trial_residuals, trial_jacobian = _residuals_and_jacobian(
            differenced, trial_params, period
        )
        improvement = costs[active] - np.mean(trial_residuals**2, axis=1)
        is_improved = improvement > 0
        accepted = active[is_improved]
        params[accepted], costs[accepted] = (
            trial_params[is_improved],
            costs[accepted] - improvement[is_improved],
        )
        residuals[accepted], jacobian[accepted] = (
            trial_residuals[is_improved],
            trial_jacobian[is_improved],
        )
        damping[active] = np.maximum(
            damping[active] * np.where(is_improved, 0.3, 10.0), 1e-8
        )
        active = active[
            (np.abs(improvement) > MIN_IMPROVEMENT * costs[active])
            & (damping[active] < MAX_DAMPING)
        ]
        if not len(active):
            break
    return params, costs


def _residuals_and_jacobian(
    differenced: np.ndarray, params: np.ndarray, period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's residuals and their Jacobian with respect to its four coefficients."""
    ar, ma, sar, sma = params.T[..., None]
    whitened = _invert_lag_filter(
        _invert_lag_filter(np.tile(differenced, (len(params), 1)), ma, 1), sma, period
    )
    without_sar = _apply_lag_filter(whitened, -ar, 1)
    without_ar = _apply_lag_filter(whitened, -sar, period)
    residuals = _apply_lag_filter(without_ar, -ar, 1)
    neg_jacobian = np.zeros((len(params), 4, len(differenced)))
    neg_jacobian[:, 0, 1:] = without_ar[:, :-1]
    neg_jacobian[:, 1, 1:] = _invert_lag_filter(residuals, ma, 1)[:, :-1]
    neg_jacobian[:, 2, period:] = without_sar[:, :-period]
    neg_jacobian[:, 3, period:] = _invert_lag_filter(residuals, sma, period)[
        :, :-period
    ]
    return residuals, -neg_jacobian


def _difference_series(series: np.ndarray, period: int) -> np.ndarray:
    """Apply first-order and seasonal differencing, zeroing out floating-point noise."""
    differenced = np.diff(series[period:] - series[:-period])
    tolerance = 8 * np.finfo(float).eps * np.abs(series).max()
    return np.where(np.abs(differenced) > tolerance, differenced, 0.0)


def _apply_lag_filter(
    values: np.ndarray, coefficient: np.ndarray | float, lag: int
) -> np.ndarray:
    """Apply (1 + coefficient B^lag)."""
    result = values.copy()
    result[..., lag:] += coefficient * values[..., :-lag]
    return result


def _invert_lag_filter(
    values: np.ndarray, coefficient: np.ndarray | float, lag: int
) -> np.ndarray:
    """Invert (1 + coefficient B^lag) by recursive doubling, avoiding a loop over time steps."""
    result, factor = values.copy(), -coefficient
    while lag < result.shape[-1]:
        result[..., lag:] += factor * result[..., :-lag]
        factor, lag = factor * factor, 2 * lag
    return result
