"""Autocorrelation of series and of model residuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.functions import arrays, statistics
from forecastframe.functions.binding import evaluate_once
from forecastframe.operators.arima import MIN_VARIANCE

# Scores within this tolerance are treated as tied, and the shortest period is selected.
SCORE_TIE_TOLERANCE = 1e-9


def autocorrelation(series: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    """Compute ``acf`` and ``pacf`` per ``lag`` for non-constant series without gaps."""
    require_at_least("max_lag", max_lag, 1)
    valid = series.filter(
        f"{arrays.all_finite('vals')} AND array_min(vals) < array_max(vals)"
    )
    with_acf = _compute_acf(valid, keys, "vals", range(1, max_lag + 1))
    truncated = evaluate_once(with_acf, acf="slice(acf, 1, n - 1)")
    with_pacf = evaluate_once(
        truncated, pacf=statistics.partial_autocorrelations("acf")
    )
    lags = with_pacf.select(
        *keys, F.posexplode(F.arrays_zip("acf", "pacf")).alias("lag", "both")
    )
    return lags.select(*keys, F.expr("lag + 1 AS lag"), "both.*")


def detect_period(
    series: DataFrame, keys: Sequence[str], candidates: Sequence[int]
) -> DataFrame:
    """Return the candidate ``period`` with the highest autocorrelation ``score`` per differenced series.

    A candidate is eligible if the first differences span at least two full periods. Series with
    gaps and perfectly linear series are omitted.
    """
    candidates = sorted(candidates)
    require_at_least("the shortest candidate", min(candidates, default=0), 1)
    valid = series.filter(
        f"size(vals) > {2 * candidates[0]} AND {arrays.all_finite('vals')}"
    )
    differenced = evaluate_once(valid, changes=arrays.differences("vals"))
    differenced = differenced.filter(f"NOT {statistics.is_flat('changes', 'vals')}")
    eligible = f"""filter(
        zip_with(array({", ".join(map(str, candidates))}), acf,
                 (period, score) -> named_struct('period', period, 'score', score)),
        rival -> n >= 2 * rival.period)"""
    best = f"filter(rivals, rival -> rival.score >= array_max(rivals.score) - {SCORE_TIE_TOLERANCE}D)"
    scored = evaluate_once(
        _compute_acf(differenced, keys, "changes", candidates), rivals=eligible
    )
    return scored.select(*keys, F.expr(f"inline(slice({best}, 1, 1))"))


def ljung_box(
    models: DataFrame, keys: Sequence[str], lags: int, significance: float = 0.05
) -> DataFrame:
    """Test the ``residuals`` of scored ARIMA models for autocorrelation up to ``lags``.

    Returns ``n_residuals``, ``ljung_box``, ``dof``, ``p_value`` and ``autocorrelated`` for models
    with more residuals than lags. Test results are null if the residual variance is near zero.
    """
    require_at_least("lags", lags, 1)
    valid = models.filter(f"status = 'ok' AND size(residuals) > {lags}")
    valid = valid.withColumn("dof", F.expr(f"greatest(1, {lags} - p - q)"))
    weighted_sum = arrays.total("transform(acf, (r, place) -> r * r / (n - place - 1))")
    tested = evaluate_once(
        _compute_acf(valid, [*keys, "dof"], "residuals", range(1, lags + 1)),
        ljung_box=f"if(variance >= {MIN_VARIANCE}D, n * (n + 2D) * {weighted_sum}, NULL)",
    )
    return evaluate_once(
        tested, p_value=statistics.chi_square_survival("ljung_box", "dof")
    ).select(
        *keys,
        F.col("n").alias("n_residuals"),
        "ljung_box",
        "dof",
        "p_value",
        (F.col("p_value") < significance).alias("autocorrelated"),
    )


def _compute_acf(
    df: DataFrame, keys: Sequence[str], array_col: str, lags: Sequence[int]
) -> DataFrame:
    """Compute the length ``n``, ``variance`` and ``acf`` at ``lags`` of each array in ``array_col``.

    The products are summed by an aggregate over the exploded array, in generated code and
    before any shuffle. That is several times faster than one interpreted fold per lag.
    """
    exploded = evaluate_once(df, centre=arrays.mean(array_col)).select(
        *keys, array_col, "centre", F.posexplode(array_col).alias("t", "entry")
    )
    sum_of_squares = "sum((entry - centre) * (entry - centre))"
    acf_exprs = [
        f"try_divide(sum((entry - centre) * (get({array_col}, t - {lag}) - centre)), {sum_of_squares})"
        for lag in lags
    ]
    return exploded.groupBy(*keys).agg(
        F.expr("CAST(count(*) AS INT) AS n"),
        F.expr(f"{sum_of_squares} / count(*) AS variance"),
        F.expr(f"array({', '.join(acf_exprs)}) AS acf"),
    )
