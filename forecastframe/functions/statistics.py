"""SQL expression builders for the test statistics used in model selection."""

import math

from forecastframe.functions import arrays
from forecastframe.functions.binding import let

# The 5% critical value of the KPSS level test (Kwiatkowski et al. 1992).
KPSS_CRITICAL_VALUE = 0.463
# Variation up to this fraction of a series' magnitude is treated as rounding error.
FLAT_TOLERANCE = 1e-9


def is_flat(values: str, original: str) -> str:
    """Return SQL testing if ``values``, derived from ``original``, are constant up to rounding."""
    tolerance = f"{FLAT_TOLERANCE}D * {arrays.max_abs(original)}"
    return f"(array_max({values}) - array_min({values}) <= {tolerance})"


def kpss(values: str) -> str:
    """Return SQL for the KPSS level-stationarity statistic.

    Uses Bartlett weights up to lag ``floor(4 * (n / 100) ** 0.25)``. The weighted sum of
    autocovariances equals the sum of squared rolling sums of ``lag + 1`` deviations, divided by
    that window width, so a single pass is enough for any lag.
    """
    entering = f"coalesce(get({values}, t) - centre, 0D)"
    leaving = f"coalesce(get({values}, t - width) - centre, 0D)"
    statistic = f"""aggregate(
        sequence(0, size({values}) + width - 1),
        struct(0D AS running, 0D AS moving, 0D AS running_squares, 0D AS moving_squares),
        (sums, t) -> struct(
            sums.running + {entering} AS running,
            sums.moving + {entering} - {leaving} AS moving,
            sums.running_squares + sums.running * sums.running AS running_squares,
            sums.moving_squares + sums.moving * sums.moving AS moving_squares),
        sums -> try_divide(sums.running_squares * width, sums.moving_squares * size({values})))"""
    width = f"CAST(4 * pow(size({values}) / 100, 0.25D) AS INT) + 1"
    return let("centre", arrays.mean(values), let("width", width, statistic))


def partial_autocorrelations(acf: str) -> str:
    """Return SQL for the PACF, given the autocorrelations at lags 1, 2, ... (Durbin-Levinson)."""
    partial = f"""try_divide(
        correlation - {arrays.dot("reverse(fit.weights)", acf)},
        1 - {arrays.dot("fit.weights", acf)})"""
    next_state = """struct(
        concat(zip_with(fit.weights, reverse(fit.weights), (a, b) -> a - newest * b),
               array(newest)) AS weights,
        concat(fit.partials, array(newest)) AS partials)"""
    return f"""aggregate(
        {acf},
        struct(array_repeat(0D, 0) AS weights, array_repeat(0D, 0) AS partials),
        (fit, correlation) -> {let("newest", partial, next_state)},
        fit -> fit.partials)"""


def chi_square_survival(statistic: str, dof: str) -> str:
    """Return SQL for the chi-square upper-tail probability with ``dof`` degrees of freedom.

    Uses the series expansion of the lower incomplete gamma function, accurate to about 1e-12.
    Above ``cutoff`` the probability is smaller than that, so the result is 0.
    """
    cutoff = f"(4 * {dof} + 80)"
    half = f"({statistic} / 2)"
    log_factorial = f"""aggregate(sequence({dof}, 1, -2),
        if({dof} % 2 = 1, {math.log(math.pi) / 2}D, 0D), (running, k) -> running + ln(k / 2))"""
    series = f"""aggregate(sequence(CAST({statistic} AS INT) + 40, 1, -1), 1D,
        (running, k) -> 1 + running * {half} / ({dof} / 2 + k))"""
    cdf = f"exp({dof} / 2 * ln({half}) - {half} - {log_factorial}) * {series}"
    return f"""CASE WHEN {statistic} <= 0 THEN 1D
                    WHEN {statistic} > {cutoff} THEN 0D
                    WHEN {statistic} > 0 THEN greatest(1 - {cdf}, 0D) END"""
