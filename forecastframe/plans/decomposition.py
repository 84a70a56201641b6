"""Queries for trend, seasonality and autocorrelation analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecastframe.functions import arrays
from forecastframe.operators import breaks, correlation, decompose
from forecastframe.operators.fill import fill_gaps
from forecastframe.plans import customs
from forecastframe.plans.customs import (
    LANE_KEYS,
    TERMINAL_KEYS,
    VECTOR_KEYS,
    DAYS_PER_WEEK,
    amount,
    day,
    slot_start,
)

RISING_WEIGHTS = (0.1, 0.2, 0.3, 0.4)
USUAL_PERIODS = (4, 7, 12)
MAX_LAG = 24


def weighted_moving_average(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = RISING_WEIGHTS
) -> DataFrame:
    """Compute each lane's weighted moving average (default: four days, increasing weights)."""
    smoothed = decompose.weighted_moving_average(
        _load_filled_lanes(spark, data_dir), LANE_KEYS, weights
    )
    return smoothed.select(*LANE_KEYS, day("window_start"), "smoothed")


def centered_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each terminal's trend with a centred 24-hour mean, removing intraday seasonality."""
    slots = fill_gaps(customs.load_terminal_slots(spark, data_dir), TERMINAL_KEYS)
    with_trend = decompose.centered_moving_average(
        slots, TERMINAL_KEYS, customs.SLOTS_PER_DAY
    )
    return with_trend.filter("trend IS NOT NULL").select(
        *TERMINAL_KEYS, slot_start(), "trend"
    )


def detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrend each all-finite series vector, both as a difference and as a ratio."""
    finite_series = customs.vectors(spark, data_dir).filter(arrays.all_finite("vals"))
    detrended = decompose.detrend(
        decompose.flatten_with_trend(finite_series.filter("period >= 1"))
    )
    return detrended.select(*VECTOR_KEYS, "pos", "trend", "difference", "ratio")


def seasonal_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean deviation from trend per lane and weekday; phase 0 is Monday."""
    with_trend = decompose.centered_moving_average(
        _load_two_week_lanes(spark, data_dir), LANE_KEYS, DAYS_PER_WEEK
    )
    means = decompose.seasonal_means(with_trend, LANE_KEYS, DAYS_PER_WEEK)
    return means.selectExpr(*LANE_KEYS, "phase", "n_slots AS n_days", "mean_difference")


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal indices per series vector; multiplicative indices require positive values."""
    series = _filter_two_full_periods(customs.vectors(spark, data_dir), "vals")
    with_trend = decompose.flatten_with_trend(series)
    return decompose.seasonal_indices(
        with_trend, [*VECTOR_KEYS, "positive"], "period"
    ).selectExpr(
        *VECTOR_KEYS,
        "phase",
        "additive_index",
        "if(positive, multiplicative_index, NULL) AS multiplicative_index",
    )


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each lane's series; the slope is the growth per day."""
    return decompose.linear_trend(_load_filled_lanes(spark, data_dir), LANE_KEYS)


def hw_initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the initial Holt-Winters level, trend and seasonal indices for each series vector."""
    first_two_periods = (
        "slice(vals, 1, int(least(greatest(2L * period, 0), size(vals))))"
    )
    series = _filter_two_full_periods(
        customs.vectors(spark, data_dir), first_two_periods
    )
    unpivot_expr = """stack(2, 'additive', additive_index, 'multiplicative', multiplicative_index)
        AS (model_type, season)"""
    return (
        decompose.initial_state(series, [*VECTOR_KEYS, "positive"])
        .selectExpr("*", unpivot_expr)
        .filter("positive OR model_type = 'additive'")
        .select(*VECTOR_KEYS, "model_type", "phase", "level", "trend", "season")
    )


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each strictly positive lane multiplicatively and adjust for weekly seasonality."""
    positive_lanes = _load_two_week_lanes(spark, data_dir).filter("lowest > 0")
    return decompose.seasonally_adjust(positive_lanes, LANE_KEYS, DAYS_PER_WEEK).select(
        *LANE_KEYS,
        day("obs_date"),
        amount(),
        "trend",
        "seasonal",
        "adjusted",
        "remainder",
    )


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily deviation from baseline trade across all lanes to identify holidays."""
    effects = breaks.shared_effects(
        customs.lane_totals(spark, data_dir),
        LANE_KEYS,
        customs.TRAINING_INDEX,
        DAYS_PER_WEEK,
    )
    metric_cols = ("n_keys", "trading_share", "value_ratio", "effect", "unusual")
    return effects.select(day("obs_date"), *metric_cols)


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts lasting at least two weeks, net of each lane's trend and weekday pattern."""
    shifts = breaks.detect_level_shifts(
        customs.load_lane_points(spark, data_dir),
        LANE_KEYS,
        DAYS_PER_WEEK,
        2 * DAYS_PER_WEEK,
    )
    return shifts.select(*LANE_KEYS, day("shift_date"), "shift", "gain")


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute autocorrelations and partial autocorrelations of the series vectors, up to lag 24."""
    return correlation.autocorrelation(
        customs.vectors(spark, data_dir), VECTOR_KEYS, MAX_LAG
    )


def detect_season_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best candidate period per series vector and compare it with the declared one."""
    series = customs.vectors(spark, data_dir)
    detected = correlation.detect_period(
        series, [*VECTOR_KEYS, "season_len"], USUAL_PERIODS
    )
    return detected.selectExpr(
        *VECTOR_KEYS,
        "period AS best_len",
        "score",
        "period <=> season_len AS matches_declared",
    )


def _load_filled_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_gaps(customs.lane_totals(spark, data_dir), LANE_KEYS)


def _load_two_week_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily rows for lanes spanning at least two weeks, with the lane minimum as ``lowest``."""
    lane_window = decompose.whole_series_window(LANE_KEYS)
    lane_stats = {
        "n_values": F.count("*").over(lane_window),
        "lowest": F.min("value").over(lane_window),
    }
    return (
        _load_filled_lanes(spark, data_dir)
        .withColumns(lane_stats)
        .filter(f"n_values >= {2 * DAYS_PER_WEEK}")
    )


def _filter_two_full_periods(series: DataFrame, values_expr: str) -> DataFrame:
    """Keep series with at least two periods and finite ``values_expr``, adding a ``positive`` flag."""
    is_valid = f"period >= 1 AND size(vals) >= 2L * period AND {arrays.all_finite(values_expr)}"
    return series.filter(is_valid).withColumn(
        "positive", F.expr(f"array_min({values_expr}) > 0")
    )
