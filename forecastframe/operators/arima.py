"""Non-seasonal ARIMA on a DataFrame of series.

With z the series differenced ``d`` times, the model is
``z[t] = intercept + sum(ar[i] * z[t - i]) + sum(ma[j] * e[t - j]) + e[t]``, with lags from 1. A null
intercept means no intercept term. Residuals start at ``t = p``; earlier ones are treated as 0.

A model row holds ``status``, the orders, the coefficients, fit statistics, and the state needed to
forecast without the history: ``last_pos``, ``last_values`` and ``last_residuals``, newest
first. An invalid row never fails the job; it gets a status other than ``ok`` and null results.
Fitting stops at the convergence tolerance; if it reaches ``max_steps`` first, ``converged`` is false.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.functions import arrays, statistics
from forecastframe.functions.binding import evaluate_once, let
from forecastframe.kernels import arma, arma_fit
from forecastframe.kernels.least_squares import MAX_STEPS
from forecastframe.operators.horizon import (
    PerSeries,
    can_forecast,
    explode_forecast_paths,
)

MIN_VALUES = 10
# Below this residual variance, the likelihood of a user-supplied model is not meaningful.
MIN_VARIANCE = 1e-12
REPORT_COLUMNS = ("p", "d", "q", "coefficients", "log_likelihood", "aic")
STATE_COLUMNS = ("last_pos", "last_values", "last_residuals")
_ESTIMATES = ("intercept", "ar", "ma", "converged")
MODEL_COLUMNS = ("status", *REPORT_COLUMNS, *_ESTIMATES, "sigma2", *STATE_COLUMNS)

_NO_LAGS = "array_repeat(0D, 0)"
_IS_FLAT_SQL = statistics.is_flat("z", "vals")
_ROUNDING_VARIANCE = f"pow(1E-12D * {arrays.max_abs('vals')}, 2)"


def screen_series(series: DataFrame, min_values: int | str = MIN_VALUES) -> DataFrame:
    """Validate each series and add its ``status``: ``too_short``, ``has_gaps`` or ``ok``."""
    status = f"""CASE
        WHEN (size(vals) >= {min_values}) IS NOT TRUE THEN 'too_short'
        WHEN NOT {arrays.all_finite("vals")} THEN 'has_gaps'
        ELSE 'ok' END"""
    return evaluate_once(series, status=status)


def stationarity(series: DataFrame, max_d: int = 2) -> DataFrame:
    """Return ``kpss``, ``stationary`` and ``chosen`` for each valid series and differencing order ``d``.

    A constant series has a null statistic and is considered stationary. The smallest stationary
    ``d`` is chosen, or ``max_d`` if there is none; ``auto_fit`` follows the same rule.
    """
    require_at_least("max_d", max_d, 0)
    valid = screen_series(series).filter("status = 'ok'")
    tested = evaluate_once(
        valid, _tests=f"transform(sequence(0, {max_d}), d -> {_kpss_at_order('d')})"
    )
    stationarity_checks = [_is_stationary(f"_tests[{d}]") for d in range(max_d)]
    return tested.selectExpr("*", "posexplode(_tests) AS (d, kpss)").selectExpr(
        "* EXCEPT (_tests)",
        f"{_is_stationary('kpss')} AS stationary",
        f"d = {_first_passing_index(stationarity_checks)} AS chosen",
    )


def auto_fit(
    series: DataFrame,
    max_p: int = 5,
    max_d: int = 2,
    max_q: int = 5,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Select the orders of each series, estimate its coefficients and return its model row.

    KPSS tests select ``d``. A stepwise AIC search selects ``p``, ``q`` and, when ``d`` is below 2,
    whether to include an intercept. A series that is constant after differencing is extrapolated
    from that constant. As with any perfect fit, its likelihood and AIC are null.
    """
    for name, limit in (("max_p", max_p), ("max_d", max_d), ("max_q", max_q)):
        require_at_least(name, limit, 0)
    d = _first_passing_index([_is_stationary(_kpss_at_order(d)) for d in range(max_d)])
    differenced = _with_differences(
        evaluate_once(screen_series(series), d=f"if(status = 'ok', {d}, NULL)")
    )
    fit_result = arma_fit.search(
        F.expr(f"if({_IS_FLAT_SQL}, NULL, z)"),
        F.expr("d < 2"),
        F.lit(max_p),
        F.lit(max_q),
        F.expr(_ROUNDING_VARIANCE),
        F.lit(max_steps),
    )
    constant_fit = f"""struct(z[0] AS intercept, 0D AS css, array_repeat(0D, size(z)) AS residuals,
                           {_NO_LAGS} AS ar, {_NO_LAGS} AS ma, true AS converged)"""
    fitted = evaluate_once(differenced, _run=fit_result)
    return _estimates_to_models(
        evaluate_once(fitted, _run=f"if({_IS_FLAT_SQL}, {constant_fit}, _run)")
    )


def fit_order(
    series: DataFrame,
    order: tuple[int, int, int],
    intercept: bool = True,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Estimate the coefficients of a fixed ``(p, d, q)`` for each series and return its model row.

    A series needs at least three residuals per coefficient.
    """
    p, d, q = order
    for name, value in zip("pdq", order):
        require_at_least(name, value, 0)
    screened = screen_series(series, d + p + max(3 * (p + q + intercept), 1))
    differenced = _with_differences(screened.withColumn("d", F.lit(d)))
    fit_result = arma_fit.fit(
        "z", F.lit(intercept), F.lit(p), F.lit(q), F.lit(max_steps)
    )
    return _estimates_to_models(evaluate_once(differenced, _run=fit_result))


def score(series: DataFrame) -> DataFrame:
    """Score each series using its supplied ``d``, ``intercept``, ``ar`` and ``ma``.

    Returns its model row with the ``residuals``. Null arrays are treated as empty. The status is
    ``bad_model`` unless ``d`` is 0, 1 or 2 and all coefficients are finite.
    """
    lags = {name: F.expr(f"coalesce({name}, {_NO_LAGS})") for name in ("ar", "ma")}
    with_defaults = series.withColumns(lags | {"converged": F.lit(True)})
    all_finite = arrays.all_finite("concat(array(coalesce(intercept, 0D)), ar, ma)")
    status = f"if(d IN (0, 1, 2) AND {all_finite}, status, 'bad_model')"
    screened = evaluate_once(
        screen_series(with_defaults, "1L + size(ar) + d"), status=status
    )
    scored = evaluate_once(
        _with_differences(screened), _run=arma.score("z", "intercept", "ar", "ma")
    )
    return _to_models(scored, has_likelihood=f"sigma2 >= {MIN_VARIANCE}D")


def fitted_values(models: DataFrame) -> DataFrame:
    """Return ``value``, ``fitted`` and ``residual`` per ``pos`` of newly scored or fitted series."""
    padded_residuals = (
        "concat(array_repeat(CAST(NULL AS DOUBLE), p + d), residuals) AS residual"
    )
    steps = F.posexplode(
        F.arrays_zip(F.col("vals").alias("value"), F.expr(padded_residuals))
    )
    rows = models.filter("status = 'ok'").select("*", steps.alias("_offset", "_step"))
    return rows.selectExpr(
        "* EXCEPT (vals, residuals, _offset, _step)",
        "first_pos + _offset AS pos",
        "_step.*",
        "_step.value - _step.residual AS fitted",
    )


def with_path(
    models: DataFrame, horizon: PerSeries, origin: PerSeries = "last_pos"
) -> DataFrame:
    """Add ``path``: forecasts for the ``horizon`` positions after ``origin``, null unless status is ok.

    The recurrence runs from the end of the series, through any gap, with future residuals set to 0.
    """
    ma_term = arrays.dot("slice(ma, ahead, size(ma))", "last_residuals")
    inputs = f"""transform(sequence(1, {origin} - last_pos + {horizon}),
        ahead -> coalesce(intercept, 0D) + if(ahead <= size(ma), {ma_term}, 0D))"""
    path = _run_recurrence(inputs, "last_values", horizon)
    return evaluate_once(
        models, path=f"if({can_forecast(horizon, origin)}, {path}, NULL)"
    )


def forecast(
    models: DataFrame, horizon: PerSeries, origin: PerSeries = "last_pos"
) -> DataFrame:
    """Explode the result of ``with_path`` to one row per ``step``, with its ``pos`` and ``forecast``."""
    return explode_forecast_paths(with_path(models, horizon, origin), origin)


def forecast_with_errors(
    models: DataFrame, horizon: PerSeries, origin: PerSeries = "last_pos"
) -> DataFrame:
    """Run ``forecast`` and add each step's ``std_error``, computed from the model's impulse response."""
    steps = f"({origin} - last_pos + {horizon})"
    impulse = f"slice(concat(array(1D), ma, array_repeat(0D, {steps})), 1, {steps})"
    response = _run_recurrence(impulse, "array_repeat(0D, size(ar) + d)", steps)
    with_response = evaluate_once(
        models.filter(can_forecast(horizon, origin)), _response=response
    )
    psi_sum_sq = "aggregate(slice(_response, 1, pos - last_pos), 0D, (total, psi) -> total + psi * psi)"
    return forecast(with_response, horizon, origin).selectExpr(
        "* EXCEPT (_response)", f"sqrt(sigma2 * {psi_sum_sq}) AS std_error"
    )


def _kpss_at_order(d: int | str) -> str:
    return let(
        "z",
        arrays.differences("vals", d),
        f"if({_IS_FLAT_SQL}, NULL, {statistics.kpss('z')})",
    )


def _is_stationary(kpss: str) -> str:
    return f"(({kpss} < {statistics.KPSS_CRITICAL_VALUE}D) IS NOT FALSE)"


def _first_passing_index(conditions: list[str]) -> str:
    """Build SQL for the index of the first true condition; later ones are not evaluated."""
    cases = " ".join(
        f"WHEN {condition} THEN {d}"
        for d, condition in enumerate([*conditions, "true"])
    )
    return f"CASE {cases} END"


def _with_differences(screened: DataFrame) -> DataFrame:
    return evaluate_once(
        screened, z=f"if(status = 'ok', {arrays.differences('vals', 'd')}, NULL)"
    )


def _run_recurrence(inputs: str, reversed_history: str, count: PerSeries) -> str:
    """Build SQL for the last ``count`` values of the undifferenced recurrence applied to ``inputs``."""
    ar_weights = """aggregate(array_repeat(0, d), ar, (weights, _) ->
        zip_with(concat(weights, array(0D)), concat(array(-1D), weights), (a, b) -> a - b))"""
    values = f"""aggregate({inputs}, {reversed_history},
        (past, input) -> slice(concat(array(input + {arrays.dot("feedback", "past")}), past),
                               1, greatest({count}, size(feedback))),
        past -> reverse(slice(past, 1, {count})))"""
    return let("feedback", ar_weights, values)


def _estimates_to_models(fit_results: DataFrame) -> DataFrame:
    estimates = {name: F.col(f"_run.{name}") for name in _ESTIMATES}
    status = F.expr("if(_run.css = double('Infinity'), 'no_fit', status)")
    with_estimates = fit_results.withColumns({**estimates, "status": status})
    return _to_models(with_estimates, has_likelihood=f"sigma2 > {_ROUNDING_VARIANCE}")


def _to_models(fit_results: DataFrame, has_likelihood: str) -> DataFrame:
    with_variance = fit_results.withColumn(
        "sigma2", F.expr("try_divide(_run.css, size(_run.residuals))")
    )
    coefficients = (
        f"concat(if(intercept IS NULL, {_NO_LAGS}, array(intercept)), ar, ma)"
    )
    log_likelihood = (
        f"if({has_likelihood}, -size(z) / 2 * (ln(2 * pi() * sigma2) + 1), NULL)"
    )
    results = {name: name for name in ("d", *_ESTIMATES, "sigma2")} | {
        "p": "size(ar)",
        "q": "size(ma)",
        "coefficients": f"array_join(CAST({coefficients} AS ARRAY<STRING>), ',')",
        "residuals": "_run.residuals",
        "css": "_run.css",
        "log_likelihood": log_likelihood,
        "aic": f"2 * (size({coefficients}) - {log_likelihood})",
        "last_pos": "first_pos + size(vals) - 1",
        "last_values": f"reverse({arrays.take_last('vals', 'size(ar) + d')})",
        "last_residuals": f"""slice(concat(
            reverse({arrays.take_last("_run.residuals", "size(ma)")}),
            array_repeat(0D, size(ma))), 1, size(ma))""",
    }
    results = {name: f"if(status = 'ok', {sql}, NULL)" for name, sql in results.items()}
    return evaluate_once(with_variance, **results).drop("_run", "z")
