"""Moving averages and classical decomposition of a series into trend and seasonal components.

Operators that take ``slots`` expect one row per position from the start to the end of each
series, as produced by ``fill_gaps``. A null value makes every moving average whose window
contains it null; zero is treated as a regular value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.functions import arrays
from forecastframe.functions.binding import evaluate_once

# The detrended ratio is null when the absolute trend is below this threshold.
MIN_TREND = 1e-9
# Spark recomputes a sliding frame's sum for every row, which is only fast up to this width.
MAX_FRAME_WIDTH = 31


def weighted_moving_average(
    slots: DataFrame, keys: Sequence[str], weights: Sequence[float]
) -> DataFrame:
    """Return the ``smoothed`` value of each complete window, indexed by its starting ``pos``.

    The first weight applies to the earliest value. Weights are neither reversed nor normalized.
    """
    require_at_least("the number of weights", len(weights), 1)
    collected = evaluate_once(
        _collect_slots(slots, keys),
        vals="_slots.value",
        _weights=f"CAST(split('{','.join(map(str, map(float, weights)))}', ',') AS ARRAY<DOUBLE>)",
    )
    products = (
        f"zip_with(slice(vals, place + 1, {len(weights)}), _weights, (y, w) -> y * w)"
    )
    windows = f"""transform(slice(_slots, 1, greatest(size(vals) - {len(weights) - 1}, 0)),
        (slot, place) -> named_struct('pos', slot.pos, 'smoothed', {arrays.total(products)}))"""
    return collected.select(*keys, F.inline(F.expr(windows)))


def centered_moving_average(
    slots: DataFrame, keys: Sequence[str], period: int
) -> DataFrame:
    """Add ``trend``, the centered moving average over one period (null for incomplete windows).

    For an even period, the window spans ``period + 1`` slots and both endpoints get half weight.
    """
    require_at_least("period", period, 1)
    half = period // 2
    if 2 * half + 1 > MAX_FRAME_WIDTH:
        collected = _with_trends(
            evaluate_once(_collect_slots(slots, keys), vals="_slots.value"), period
        )
        exploded = collected.select(*keys, F.inline(F.arrays_zip("_slots", "_trends")))
        return exploded.select(*keys, "_slots.*", F.col("_trends").alias("trend"))

    window = Window.partitionBy(*keys).orderBy("pos")
    frame = window.rowsBetween(-half, half)
    total = F.when(
        F.count("value").over(frame) == 2 * half + 1, F.sum("value").over(frame)
    )
    if period % 2 == 0:
        total -= (
            F.lag("value", half).over(window) + F.lead("value", half).over(window)
        ) / 2
    return slots.withColumn("trend", total / period)


def flatten_with_trend(series: DataFrame) -> DataFrame:
    """Explode each series into slots with a centered ``trend``, using its ``period`` column."""
    slots_expr = """transform(vals, (value, pos) ->
        named_struct('pos', pos, 'value', value, 'trend', _trends[pos]))"""
    trend_df = _with_trends(series, "period")
    return trend_df.select("*", F.inline(F.expr(slots_expr))).drop("vals", "_trends")


def detrend(trend_df: DataFrame) -> DataFrame:
    """Add the detrended columns ``difference`` (value - trend) and ``ratio`` (value / trend)."""
    ratio = f"if(abs(trend) >= {MIN_TREND}D, value / trend, NULL)"
    return trend_df.withColumns(
        {"difference": F.expr("value - trend"), "ratio": F.expr(ratio)}
    )


def seasonal_means(
    trend_df: DataFrame, keys: Sequence[str], period: int | str
) -> DataFrame:
    """Compute ``mean_difference`` and ``mean_ratio`` for each series and ``phase``.

    ``n_slots`` counts the slots with a non-null trend. The phase is the position modulo
    ``period``, which is an integer or a column name.
    """
    return trend_df.groupBy(*keys, F.expr(f"pmod(pos, {period}) AS phase")).agg(
        F.expr("CAST(count(trend) AS INT) AS n_slots"),
        F.expr("avg(value - trend) AS mean_difference"),
        F.expr("avg(try_divide(value, trend)) AS mean_ratio"),
    )


def seasonal_indices(
    trend_df: DataFrame, keys: Sequence[str], period: int | str
) -> DataFrame:
    """Compute the seasonal ``additive_index`` (mean 0) and ``multiplicative_index`` (mean 1)."""
    window = Window.partitionBy(*keys)
    difference = F.col("mean_difference")
    ratio = F.col("mean_ratio")
    return seasonal_means(trend_df, keys, period).select(
        *keys,
        "phase",
        (difference - F.avg(difference).over(window)).alias("additive_index"),
        F.try_divide(ratio, F.avg(ratio).over(window)).alias("multiplicative_index"),
    )


def linear_trend(
    slots: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Fit a least-squares line per series, returning ``n_values``, ``intercept`` and ``slope``.

    The first slot with a non-null ``value_col`` has x = 1. A series with a single value has a
    null intercept and slope.
    """
    slope = f"regr_slope({value_col}, pos)"
    return (
        slots.filter(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            F.expr("CAST(count(*) AS INT) AS n_values"),
            F.expr(
                f"avg({value_col}) - {slope} * (avg(pos) - min(pos) + 1) AS intercept"
            ),
            F.expr(f"{slope} AS slope"),
        )
    )


def initial_state(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the initial Holt-Winters state for series with a ``period`` column.

    Returns one row per series and ``phase``, with both seasonal indices estimated from the first
    two periods. ``level`` and ``trend`` are the intercept and slope of those periods' trend.
    """
    initial_slots = flatten_with_trend(
        evaluate_once(series, vals="slice(vals, 1, 2 * period)")
    )
    window = Window.partitionBy(*keys)
    x = F.expr("pos - shiftright(period, 1) + 1")
    fit = F.struct(
        F.regr_intercept("trend", x).over(window).alias("level"),
        F.regr_slope("trend", x).over(window).alias("trend"),
    )
    indices = seasonal_indices(
        initial_slots.withColumn("_line", fit), [*keys, "_line"], "period"
    )
    return indices.select("*", "_line.*").drop("_line")


def seasonally_adjust(slots: DataFrame, keys: Sequence[str], period: int) -> DataFrame:
    """Decompose values as ``trend * seasonal * remainder`` and add deseasonalized ``adjusted``."""
    trend_df = centered_moving_average(slots, keys, period)
    with_seasonal = (
        _with_short_season if period <= MAX_FRAME_WIDTH else _with_long_season
    )
    return (
        with_seasonal(
            trend_df.withColumn("_phase", F.expr(f"pmod(pos, {period})")), keys, period
        )
        .withColumn("adjusted", F.try_divide("value", "seasonal"))
        .withColumn("remainder", F.try_divide("adjusted", "trend"))
        .drop("_phase", "_ratio", "_repeats", "_total")
    )


def whole_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded series window, ordered like the sliding frames to reuse their sort."""
    window = Window.partitionBy(*keys).orderBy("pos")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _with_short_season(
    phased: DataFrame, keys: Sequence[str], period: int
) -> DataFrame:
    """Add ``seasonal`` using one conditional aggregate per phase, which avoids re-sorting."""
    window = whole_series_window(keys)
    ratio = F.try_divide("value", "trend")
    means, terms = [], []
    for phase in range(period):
        in_phase = F.col("_phase") == phase
        mean = F.avg(F.when(in_phase, ratio)).over(window)
        n_slots = F.count(F.when(in_phase, 1)).over(window).cast("int")
        means.append(mean)
        terms.append(
            F.array_repeat(F.try_divide(F.coalesce(mean, F.lit(0.0)), n_slots), n_slots)
        )
    # Each slot contributes its phase's mean / n_slots; the sum is only evaluated on the first row.
    total = F.aggregate(F.concat(*terms), F.lit(0.0), lambda acc, x: acc + x)
    is_first_row = F.col("pos") == F.min("pos").over(window)
    phase_stats = phased.withColumns(
        {
            "_ratio": F.array(*means)[F.col("_phase")],
            "_total": F.when(is_first_row, total),
        }
    )
    average_ratio = F.max("_total").over(window) / period
    return phase_stats.withColumn(
        "seasonal", F.try_divide(F.col("_ratio"), average_ratio)
    )


def _with_long_season(phased: DataFrame, keys: Sequence[str], period: int) -> DataFrame:
    """Add ``seasonal`` using a per-phase window, whose sort cost is independent of the period."""
    phase_window = Window.partitionBy(*keys, "_phase")
    phase_stats = phased.withColumns(
        {
            "_ratio": F.avg(F.try_divide("value", "trend")).over(phase_window),
            "_repeats": F.count("*").over(phase_window),
        }
    )
    average_ratio = (
        F.sum(F.expr("_ratio / _repeats")).over(Window.partitionBy(*keys)) / period
    )
    return phase_stats.withColumn(
        "seasonal", F.try_divide(F.col("_ratio"), average_ratio)
    )


def _collect_slots(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into a sorted ``_slots`` array, bounded in size by the calendar."""
    slot = F.struct(
        "pos", *(name for name in slots.columns if name not in (*keys, "pos"))
    )
    return slots.groupBy(*keys).agg(F.sort_array(F.collect_list(slot)).alias("_slots"))


def _with_trends(series: DataFrame, period: int | str) -> DataFrame:
    """Add the centered moving averages of ``vals`` as ``_trends``.

    For an even period, two adjacent windows are averaged.
    """
    start = f"place - shiftright({period}, 1)"
    centered_sum = (
        f"get(_sums, {start}) / 2 + get(_sums, {start} + 1 - {period} % 2) / 2"
    )
    sums_df = evaluate_once(series, _sums=arrays.window_sums("vals", period))
    trends_expr = f"transform(vals, (_, place) -> ({centered_sum}) / {period})"
    return evaluate_once(sums_df, _trends=trends_expr).drop("_sums")
