"""Tests for moving averages and classical decomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecastframe import HoltWinters
from forecastframe.operators import decompose, holt_winters
from tests.support import (
    KEY,
    close,
    column,
    group_by_key,
    make_series_df,
    make_slots_df,
)


@pytest.mark.parametrize(
    "weights", [[2.0], [0.75, 0.25], np.linspace(-1, 2, 120), [1.0] * 151]
)
def test_weights_are_neither_reversed_nor_rescaled(spark, weights):
    values = np.random.default_rng(1).normal(size=150)
    smoothed_df = decompose.weighted_moving_average(
        make_slots_df(spark, a=values), KEY, weights
    )
    expected = [
        values[t : t + len(weights)] @ weights for t in range(151 - len(weights))
    ]
    assert close(column(smoothed_df, "smoothed"), expected)


@pytest.mark.parametrize(
    ("values", "period", "expected"),
    [
        (
            [10, 20, 30, 20, 14, 24, 34, 24],
            4,
            [None, None, 20.5, 21.5, 22.5, 23.5, None, None],
        ),
        ([3, 9, 6, 6, 15, 9], 3, [None, 6, 7, 9, 10, None]),
        ([-1, 0, 1, 2, None, 4], 3, [None, 0, 1, None, None, None]),
        ([5, 7], 1, [5, 7]),
    ],
)
def test_centered_moving_average_on_slots_and_arrays(spark, values, period, expected):
    trend_df = decompose.centered_moving_average(
        make_slots_df(spark, a=values), KEY, period
    )
    series_df = make_series_df(spark, a=values).withColumn("period", F.lit(period))
    assert close(column(trend_df, "trend"), expected)
    assert close(column(decompose.flatten_with_trend(series_df), "trend"), expected)


@pytest.mark.parametrize("period", [7, 8, 40, 41])
def test_outlier_or_gap_only_affects_windows_containing_it(spark, period):
    values = np.random.default_rng(4).normal(size=300)
    values[[100, 200]] = 1e18, np.nan
    kernel = (
        np.ones(period) if period % 2 else np.array([0.5, *[1] * (period - 1), 0.5])
    )
    padded = np.pad(values, period // 2, constant_values=np.nan)
    means = np.convolve(padded, kernel / period, "valid")
    inputs, expected = (
        [None if np.isnan(x) else x for x in array] for array in (values, means)
    )
    trend_df = decompose.centered_moving_average(
        make_slots_df(spark, a=inputs), KEY, period
    )
    assert close(column(trend_df, "trend"), expected)


@pytest.mark.parametrize("model_type", holt_winters.MODEL_TYPES)
def test_initial_state_matches_decomposition_of_first_two_periods(spark, model_type):
    values = np.random.default_rng(2).uniform(50, 100, 30)
    model = HoltWinters(model_type, weights=holt_winters.STANDARD_WEIGHTS)
    series_df = model.with_settings(
        make_series_df(spark, **dict.fromkeys(["1", "2", "7", "12"], values))
    )
    series_df = series_df.withColumn("period", F.col("key").cast("int"))
    components_by_key = group_by_key(
        holt_winters.compute_components(series_df), "key", "pos"
    )
    for key, phases in group_by_key(
        decompose.initial_state(series_df, KEY), "key", "phase"
    ).items():
        first_period = components_by_key[key][: int(key)]
        seasonal_indices = [row[f"{model_type}_index"] for row in phases]
        assert close(seasonal_indices, [row.season for row in first_period])
        assert close(
            (phases[0].level, phases[0].trend),
            (first_period[-1].level, first_period[-1].trend),
        )
