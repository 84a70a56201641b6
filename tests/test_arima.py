"""Tests for ARIMA using worked examples and series simulated from known models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecastframe import Arima
from forecastframe.functions import statistics
from forecastframe.operators import arima
from tests import brute_force
from tests.support import close, column, make_df, index_by_key, make_series_df


def simulate_arma(
    count: int, intercept: float, ar: list, ma: list, seed: int = 0
) -> np.ndarray:
    shocks = np.random.default_rng(seed).normal(size=count + 200)
    values = [0.0] * 5
    for t in range(5, len(shocks)):
        ma_term = sum(weight * shocks[t - lag] for lag, weight in enumerate(ma, 1))
        values.append(
            intercept + np.dot(ar, values[: -len(ar) - 1 : -1]) + ma_term + shocks[t]
        )
    return np.array(values[200:])


def with_model(series_df, d, intercept, ar, ma):
    array_cols = {
        "ar": F.lit(ar).cast("array<double>"),
        "ma": F.lit(ma).cast("array<double>"),
    }
    scalar_cols = {"d": F.lit(d), "intercept": F.lit(intercept).cast("double")}
    return series_df.withColumns(scalar_cols | array_cols)


@pytest.mark.parametrize(
    ("model", "residuals", "scores", "forecast"),
    [
        (
            (0, 1.0, [0.5], []),
            [1.5, -0.5, 3, 0.5, 3],
            (4.15, -12.782956, 29.565912),
            [4, 3, 2.5],
        ),
        (
            (1, None, [], [0.5]),
            [2, -2, 4, -3, 3.5],
            (9.05, -12.601605, 27.203209),
            [7.75] * 3,
        ),
    ],
)
def test_scores_and_forecasts_match_worked_examples(
    spark, model, residuals, scores, forecast
):
    scored_df = arima.score(
        with_model(make_series_df(spark, a=[1, 3, 2, 5, 4, 6]), *model)
    )
    row = arima.with_path(scored_df, 3).first()
    assert close((row.residuals, row.path), (residuals, forecast))
    assert close((row.sigma2, row.log_likelihood, row.aic), scores)


def test_long_series_and_high_orders_match_brute_force(spark):
    y = simulate_arma(3000, 0.1, [], []).cumsum()
    model = (1, 0.2, [0.01] * 30, [0.02, -0.03] * 10)
    scored_df = arima.score(
        with_model(make_series_df(spark, long=y, short=y[:35]), *model)
    )
    for row in arima.with_path(scored_df, 5, "last_pos + 40").collect():
        values = np.array(row.vals)
        assert close(row.residuals, brute_force.residuals(np.diff(values), *model[1:]))
        assert close(row.path, brute_force.arima_forecast(values, *model, 5, gap=40))


def test_random_walk_standard_errors_grow_across_gap(spark):
    scored_df = arima.score(
        with_model(make_series_df(spark, a=[0, 2, 0, 2]), 1, None, [], [])
    )
    std_errors = column(arima.forecast_with_errors(scored_df, 3, origin=5), "std_error")
    assert close(std_errors, 2 * np.sqrt([3, 4, 5]))


@pytest.mark.parametrize(
    ("d", "ar", "ma"),
    [(0, [0.5, -0.3], []), (0, [], [0.6, 0.3]), (1, [0.7], [0.4]), (1, [], [])],
)
def test_fixed_order_fit_recovers_coefficients(spark, d, ar, ma):
    z = simulate_arma(4000, 1.0, ar, ma)
    row = (
        Arima((len(ar), d, len(ma)))
        .fit(make_series_df(spark, a=z.cumsum() if d else z))
        .first()
    )
    assert close((row.ar, row.ma), (ar, ma), 0.05)
    assert close(row.intercept, 1.0, 0.15)


def test_order_search_aic_is_no_worse_than_true_model(spark):
    true_models = {
        "ar": (0, [0.6, -0.4, 0.3], []),
        "ma": (0, [], [0.7]),
        "walk": (1, [0.5], [0.4]),
    }
    series = {
        key: simulate_arma(1000, 0.5, ar, ma, seed=1)
        for key, (_, ar, ma) in true_models.items()
    }
    series["walk"] = series["walk"].cumsum()
    for key, row in index_by_key(Arima().fit(make_series_df(spark, **series))).items():
        d, ar, ma = true_models[key]
        z = np.diff(series[key], d)
        css = np.square(brute_force.residuals(z, 0.5, ar, ma)).sum()
        assert row.d == d and row.aic <= brute_force.aic(
            css, len(z), len(ar), len(ar + ma) + 1
        )


@pytest.mark.parametrize("limits", [(0, 0, 0), (1, 1, 0), (0, 2, 1)])
def test_order_search_respects_limits(spark, limits):
    y = simulate_arma(300, 0.5, [0.5], [0.4]).cumsum().cumsum()
    row = Arima(None, *limits).fit(make_series_df(spark, a=y)).first()
    assert (row.p, row.d, row.q) == limits


def test_higher_max_steps_has_no_effect_and_too_few_reports_non_convergence(spark):
    series_df = make_series_df(
        spark,
        **{
            str(n): simulate_arma(n, 1, [0.8], [-0.6], seed=n)
            for n in range(40, 200, 20)
        }
    )
    default_fits = index_by_key(arima.auto_fit(series_df))
    assert default_fits == index_by_key(arima.auto_fit(series_df, max_steps=10**9))
    assert all(row.converged for row in default_fits.values())
    assert not any(
        row.converged for row in arima.auto_fit(series_df, max_steps=1).collect()
    )


def test_auto_fit_includes_intercept_only_when_needed(spark):
    noise = simulate_arma(400, 0, [], [])
    fits = index_by_key(
        arima.auto_fit(
            make_series_df(spark, centred=noise - noise.mean(), raised=noise + 9)
        )
    )
    assert fits["centred"].intercept is None and fits["raised"].intercept is not None


def test_perfect_fits_have_null_aic_and_invalid_series_have_no_model(spark):
    series_df = make_series_df(
        spark,
        constant=[4] * 12,
        line=range(12),
        parabola=[t * t for t in range(30)],
        halving=[1000 * (-0.5) ** t for t in range(30)],
        short=range(9),
        hole=[*range(12), None],
        enormous=[1.7e308, -1.7e308, 1.7e308] * 4,
    )
    fits = index_by_key(arima.with_path(Arima().fit(series_df.coalesce(1)), 2))
    assert fits.pop("enormous").status == "no_fit"
    assert close(
        {key: (row.status, row.aic, row.path) for key, row in fits.items()},
        {
            "constant": ("ok", None, [4, 4]),
            "line": ("ok", None, [12, 13]),
            "parabola": ("ok", None, [900, 961]),
            "halving": ("ok", None, [1000 * 0.5**30, -1000 * 0.5**31]),
            "short": ("too_short", None, None),
            "hole": ("has_gaps", None, None),
        },
    )


def test_fit_is_independent_of_other_series_in_batch(spark):
    simulated = {
        str(n): simulate_arma(n, 1, [0.5], [0.4], seed=n) for n in range(20, 200, 15)
    }
    series_df = make_series_df(spark, **simulated)
    assert index_by_key(Arima().fit(series_df.coalesce(1))) == index_by_key(
        Arima().fit(series_df.repartition(9))
    )


def test_chi_square_survival_matches_reference_values(spark):
    reference_values = [
        (3.841458821, 1, 0.05),
        (5.991464547, 2, 0.05),
        (27.68824961, 13, 0.01),
        (124.3421134, 100, 0.05),
        (0.0, 3, 1.0),
        (1e12, 3, 0.0),
        (None, 3, None),
    ]
    df = make_df(spark, reference_values, "statistic DOUBLE, dof INT, expected DOUBLE")
    p_value = F.expr(statistics.chi_square_survival("statistic", "dof"))
    for row in df.withColumn("p", p_value).collect():
        assert close(row.p, row.expected, 1e-9)
