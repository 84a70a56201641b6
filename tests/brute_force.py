"""Naive reference implementations of the models, based on their textbook definitions."""

import math
from itertools import product

import numpy as np

from forecastframe.plans import customs_sql
from tests.support import run_sql, to_tuples

GRID = np.array(list(product(np.arange(11) / 10, repeat=3)))


def daily_totals(data_dir: str, key: str = "series_key") -> dict[str, dict[int, float]]:
    """Return the daily totals of each series, keyed by days since January 1."""
    select = f"SELECT {key} AS k, pos, sum(price) FROM priced WHERE k IS NOT NULL GROUP BY ALL"
    return query_nested_dict(
        data_dir, customs_sql.build_query(customs_sql.PRICED, select)
    )


def query_nested_dict(data_dir: str, sql: str) -> dict:
    """Run a three-column query and return the result as ``{col1: {col2: col3}}``."""
    result = {}
    for outer_key, inner_key, value in to_tuples(run_sql(data_dir, sql)):
        result.setdefault(outer_key, {})[inner_key] = value
    return result


def load_finite_vectors(data_dir: str) -> dict[int, tuple[int | None, np.ndarray]]:
    """Return the period and values of each non-empty series vector with only finite values."""
    rows = to_tuples(
        run_sql(data_dir, "SELECT series_id, season_len, vals FROM series_vectors")
    )
    return {
        series_id: (period, np.array(values))
        for series_id, period, values in rows
        if values
        and all(value is not None and math.isfinite(value) for value in values)
    }


def interpolate_series(
    totals: dict, first: int = 0, last: int = 180
) -> tuple[np.ndarray, int]:
    """Return the linearly interpolated series within a day range and its trailing gap in days."""
    days = sorted(day for day in totals if first <= day <= last)
    if not days:
        return np.array([]), 0
    values = np.interp(
        range(days[0], days[-1] + 1), days, [totals[day] for day in days]
    )
    return values, last - days[-1]


def can_smooth(y: np.ndarray, period: int | None, multiplicative: bool) -> bool:
    return bool(
        period
        and period >= 1
        and len(y) >= 2 * period
        and (not multiplicative or min(y) > 0)
    )


def holt_winters(y, period, multiplicative, alpha, beta, gamma) -> tuple:
    """Return the SSE and the final level, trend and season. Smoothing parameters may be arrays."""
    remove_component = np.divide if multiplicative else np.subtract
    half = period // 2
    kernel = (
        np.ones(period) if period % 2 else np.array([0.5, *[1] * (period - 1), 0.5])
    )
    moving_avg = np.convolve(y[: 2 * period], kernel / period, "valid")
    times = np.arange(half, 2 * period - half)
    detrended = remove_component(y[times], moving_avg)
    means = np.array(
        [detrended[times % period == phase].mean() for phase in range(period)]
    )
    season = list(remove_component(means, means.mean()))
    trend, level = np.polyfit(np.arange(1, len(moving_avg) + 1), moving_avg, 1)
    sse = 0 * alpha
    with np.errstate(all="ignore"):
        for t in range(period, len(y)):
            seasonal = season[t % period]
            fitted = (
                (level + trend) * seasonal
                if multiplicative
                else level + trend + seasonal
            )
            sse = sse + (y[t] - fitted) ** 2
            new_level = alpha * remove_component(y[t], seasonal) + (1 - alpha) * (
                level + trend
            )
            level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend
            season[t % period] = (
                gamma * remove_component(y[t], level) + (1 - gamma) * seasonal
            )
    return sse, level, trend, season


def compute_grid_sse(y: np.ndarray, period: int, multiplicative: bool) -> np.ndarray:
    return np.nan_to_num(
        holt_winters(y, period, multiplicative, *GRID.T)[0], nan=np.inf, posinf=np.inf
    )


def smoothing_forecast(
    y, period, multiplicative, smoothing_params, horizon, gap=0
) -> list[float]:
    _, level, trend, season = holt_winters(y, period, multiplicative, *smoothing_params)
    apply_season = np.multiply if multiplicative else np.add
    steps = range(gap + 1, gap + horizon + 1)
    return [
        apply_season(level + k * trend, season[(len(y) - 1 + k) % period])
        for k in steps
    ]


def is_flat(z: np.ndarray, y: np.ndarray) -> bool:
    return np.ptp(z) <= 1e-9 * np.abs(y).max()


def select_differencing_order(y: np.ndarray) -> int:
    for d in (0, 1):
        z = np.diff(y, d)
        u, lags = z - z.mean(), int(4 * (len(z) / 100) ** 0.25)
        weighted = (
            2 * (1 - k / (lags + 1)) * (u[k:] @ u[:-k]) for k in range(1, lags + 1)
        )
        if (
            is_flat(z, y)
            or (np.cumsum(u) ** 2).sum() / len(z) / (u @ u + sum(weighted)) < 0.463
        ):
            return d
    return 2


def residuals(z, intercept, ar, ma) -> list:
    """Return the ARMA residuals from index p onward. Coefficients may be arrays."""
    errors = []
    for t in range(len(ar), len(z)):
        ar_prediction = intercept + sum(
            coef * z[t - lag] for lag, coef in enumerate(ar, 1)
        )
        errors.append(
            z[t] - ar_prediction - sum(w * e for w, e in zip(ma, reversed(errors)))
        )
    return errors


def min_css(z: np.ndarray, ar: list, ma: list, with_intercept: bool) -> float:
    """Return the minimum CSS over coefficient arrays, fitting each intercept if requested."""
    base_errors = np.array(np.broadcast_arrays(*residuals(z, 0, ar, ma)))
    slope = base_errors - np.array(np.broadcast_arrays(*residuals(z, 1, ar, ma)))
    intercept = (
        (base_errors * slope).sum(axis=0) / (slope * slope).sum(axis=0) * with_intercept
    )
    return np.min(((base_errors - intercept * slope) ** 2).sum(axis=0))


def aic(css: float, n: int, p: int, n_coefficients: int) -> float:
    return (
        n * (math.log(2 * math.pi * max(css, 1e-300) / (n - p)) + 1)
        + 2 * n_coefficients
    )


def best_simple_aic(z: np.ndarray, with_intercept: bool) -> float:
    """Return the lowest AIC among white noise, AR(1) and MA(1) over a fine coefficient grid."""
    grid = [np.linspace(-0.999, 0.999, 667)]
    return min(
        aic(
            min_css(z, ar, ma, with_intercept),
            len(z),
            len(ar),
            len(ar + ma) + with_intercept,
        )
        for ar, ma in (([], []), (grid, []), ([], grid))
    )


def arima_forecast(y, d, intercept, ar, ma, horizon, gap=0) -> list[float]:
    z = list(np.diff(y, d))
    errors = residuals(z, intercept or 0, ar, ma)
    for _ in range(gap + horizon):
        ma_term = sum(w * e for w, e in zip(ma, reversed(errors)))
        z.append(
            (intercept or 0) + sum(w * v for w, v in zip(ar, reversed(z))) + ma_term
        )
        errors.append(0)
    forecast = np.array(z[-(gap + horizon) :])
    for order in reversed(range(d)):
        forecast = np.diff(y, order)[-1] + np.cumsum(forecast)
    return list(forecast[gap:])
