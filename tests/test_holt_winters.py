"""Tests for Holt-Winters using worked examples and general invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecastframe import HoltWinters
from forecastframe.operators import holt_winters, reshape
from forecastframe.operators.holt_winters import (
    MODEL_COLUMNS,
    MODEL_TYPES,
    STANDARD_WEIGHTS,
)
from tests import brute_force
from tests.support import (
    KEY,
    assert_same_rows,
    close,
    column,
    index_by_key,
    make_series_df,
    make_slots_df,
)

TWO_YEAR_SERIES = [10, 20, 30, 20, 14, 24, 34, 24]


def make_weekly_series(count: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        str(n): (500 + rng.normal(1, 8, n).cumsum())
        * np.resize([1, 1, 1, 1, 1.2, 0.7, 0.6], n)
        + rng.normal(0, 10, n)
        for n in range(30, 30 + 9 * count, 9)
    }


@pytest.mark.parametrize(
    ("model_type", "period", "values", "fitted", "final", "forecast"),
    [
        (
            "additive",
            4,
            TWO_YEAR_SERIES,
            [12, 22.66, 33.1622, 23.538874],
            (25.1772118, 1.13916778, 6.710146028),
            [17.95637958, 28.04934736, 38.15336114, 28.26616174, 22.5130507],
        ),
        (
            "Multiplicative",
            4,
            TWO_YEAR_SERIES,
            [12.638190963, 22.493027159, 34.489493588, 22.844804404],
            (25.162234466, 1.138420027, 5.699571835),
            [16.33274821, 27.892691728, 41.394587164, 27.483866893, 19.160590789],
        ),
        (
            "additive",
            3,
            [3, 9, 6, 6, 15, 9, 9],
            [2.9, 12.323, 9.69941, 9.2589147],
            (11.96424029, 1.544560259, 17.33254017),
            [17.696190549, 14.004402108, 13.796797038, 22.329871326],
        ),
    ],
)
def test_worked_examples(spark, model_type, period, values, fitted, final, forecast):
    model = HoltWinters(model_type, period, STANDARD_WEIGHTS)
    series_df = make_series_df(spark, a=values)
    components_df = holt_winters.compute_components(model.with_settings(series_df))
    assert close(column(components_df, "fitted"), [None] * period + fitted)
    row = model.with_path(model.fit(series_df), len(forecast)).first()
    assert close((row.level, row.trend, row.sse), final)
    assert close(row.path, forecast)


def test_initial_level_is_unadjusted_intercept(spark):
    model = HoltWinters("additive", 4, STANDARD_WEIGHTS)
    linear_df = model.with_settings(make_series_df(spark, a=range(1, 9)))
    assert close(column(holt_winters.compute_components(linear_df), "fitted")[4], 3)


def test_zero_difference_is_not_treated_as_missing(spark):
    model = HoltWinters("additive", 3, STANDARD_WEIGHTS)
    assert close(
        model.fit(make_series_df(spark, a=[1, 2, 3, 4, 8, 6])).first().sse, 17.265503348
    )


@pytest.mark.parametrize("weights", [STANDARD_WEIGHTS, None])
def test_invalid_series_report_status_without_affecting_valid_series(spark, weights):
    series_df = make_series_df(
        spark,
        plain=TWO_YEAR_SERIES,
        doubled=[2 * value for value in TWO_YEAR_SERIES],
        short=TWO_YEAR_SERIES[:7],
        missing=None,
        hole=[*TWO_YEAR_SERIES, None],
        zero=[*TWO_YEAR_SERIES, 0],
        enormous=[1.7e308] * 8,
    )
    model = HoltWinters("multiplicative", 4, weights, refine=False)
    actual = index_by_key(model.with_path(model.fit(series_df.coalesce(1)), 5))
    assert {key: row.status for key, row in actual.items() if row.path is None} == {
        "short": "too_short",
        "missing": "too_short",
        "hole": "has_gaps",
        "zero": "non_positive",
        "enormous": "no_fit",
    }
    assert close(actual["doubled"].path, [2 * value for value in actual["plain"].path])


@pytest.mark.parametrize("model_type", MODEL_TYPES)
def test_refinement_reaches_local_minimum_no_worse_than_grid_search(spark, model_type):
    series = make_weekly_series(20)
    multiplicative = model_type == "multiplicative"
    grid_fits = index_by_key(
        HoltWinters(model_type, refine=False).fit(make_series_df(spark, **series))
    )
    for key, row in index_by_key(
        HoltWinters(model_type).fit(make_series_df(spark, **series))
    ).items():
        nearby_weights = np.clip(
            [row.alpha, row.beta, row.gamma] + (brute_force.GRID - 0.5) / 50, 0, 1
        )
        assert row.sse <= grid_fits[key].sse
        nearby_sse = brute_force.holt_winters(
            series[key], 7, multiplicative, *nearby_weights.T
        )[0]
        assert row.sse <= 1.0001 * nearby_sse.min()


def test_higher_max_steps_has_no_effect_and_low_limit_reports_non_convergence(spark):
    series_df = HoltWinters().with_settings(
        make_series_df(spark, **make_weekly_series(20))
    )
    baseline = index_by_key(holt_winters.fit(series_df))
    assert baseline == index_by_key(holt_winters.fit(series_df, max_steps=10**9))
    assert all(row.converged for row in baseline.values())
    assert not all(
        row.converged for row in holt_winters.fit(series_df, max_steps=1).collect()
    )


def test_fitted_weights_are_scale_invariant(spark):
    series = make_weekly_series(20)
    model = HoltWinters()
    scaled_series = {key: values * 2.0**-40 for key, values in series.items()}
    baseline_df, scaled_df = (
        model.fit(make_series_df(spark, **data)) for data in (series, scaled_series)
    )
    columns = [*KEY, *holt_winters.WEIGHT_COLUMNS]
    assert_same_rows(scaled_df.select(columns), baseline_df.select(columns))


def test_fit_is_independent_of_partitioning(spark):
    series_df = make_series_df(spark, **make_weekly_series(12))
    model = HoltWinters("multiplicative")
    assert index_by_key(model.fit(series_df.coalesce(1))) == index_by_key(
        model.fit(series_df.repartition(9))
    )


@pytest.mark.parametrize("model_type", MODEL_TYPES)
def test_incremental_update_matches_full_refit(spark, model_type):
    model = HoltWinters(model_type, 7, STANDARD_WEIGHTS)
    columns = [*KEY, *MODEL_COLUMNS]
    slots_df = make_slots_df(spark, **make_weekly_series(3)).filter(
        "pos > 2 AND pos NOT BETWEEN 22 AND 26"
    )
    points_df = reshape.to_points(slots_df, KEY)
    initial_df = model.fit(
        reshape.to_series(reshape.to_points(slots_df.filter("pos < 25"), KEY))
    )
    updated_df = holt_winters.update_models(
        initial_df.select(columns).join(points_df, KEY)
    ).select(columns)
    assert_same_rows(
        updated_df, model.fit(reshape.to_series(points_df)).select(columns)
    )
    assert holt_winters.update_models(updated_df.join(points_df, KEY)).isEmpty()


def test_prediction_intervals_support_custom_weights_and_period(spark):
    alpha, beta, gamma = weights = (0.6, 0.25, 0.4)
    model = HoltWinters("additive", 3, weights)
    forecasts_df = model.forecast(
        model.fit(make_series_df(spark, a=TWO_YEAR_SERIES)), 10
    )
    intervals_df = holt_winters.with_prediction_interval(forecasts_df, 2).withColumn(
        "growth", F.expr("pow((upper_bound - lower_bound) / 4, 2) / (sse / n_errors)")
    )
    psi_weights = [
        alpha * (1 + j * beta) + gamma * (1 - alpha) * (j % 3 == 0)
        for j in range(1, 10)
    ]
    assert close(
        column(intervals_df, "growth"), np.cumsum(np.square([1, *psi_weights]))
    )
