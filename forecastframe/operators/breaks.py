"""Detect holiday effects and level shifts, which smoothing would otherwise mistake for trend.

Both detectors use only observed values, since imputed values would count as real evidence.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.functions import arrays
from forecastframe.functions.binding import evaluate_once
from forecastframe.kernels import steps
from forecastframe.operators.align import reindex_slots
from forecastframe.time_index import TimeIndex

# A slot's baseline uses the same seasonal phase in up to this many periods before and after it.
BASELINE_PERIODS = 4


def shared_effects(
    slots: DataFrame,
    keys: Sequence[str],
    index: TimeIndex,
    period: int,
    min_effect: float = 0.1,
) -> DataFrame:
    """Estimate the ``effect`` common to all series at each ``pos`` of ``index``; 1 means no effect.

    A series is active in a slot if its value is positive. Its baseline comes from the same seasonal
    phase in the surrounding periods, excluding the slot itself. The effect is ``trading_share``
    (the active count ``n_keys`` divided by the expected count) times ``value_ratio`` (the geometric
    mean of the values divided by their baseline medians). Both are normalised by a rolling median
    to remove any common trend. A slot is flagged ``unusual`` if its effect differs from 1 by more
    than both ``min_effect`` and four standard errors.
    """
    require_at_least("period", period, 1)
    dense = reindex_slots(
        slots.filter("value > 0").select(*keys, "pos", "value"), keys, index
    )
    phase_window = Window.partitionBy(*keys, F.col("pos") % period).orderBy("pos")
    frames = (
        phase_window.rowsBetween(-BASELINE_PERIODS, -1),
        phase_window.rowsBetween(1, BASELINE_PERIODS),
    )
    baseline_values = F.concat(
        *(F.collect_list("value").over(frame) for frame in frames)
    )
    with_baseline = dense.select(
        "pos",
        "value",
        F.sort_array(baseline_values).alias("peers"),
        sum(F.count("*").over(frame) for frame in frames).alias("n_peers"),
    )
    log_ratios = with_baseline.selectExpr(
        "pos",
        "value",
        f"ln(value) - ln({arrays.median_of_sorted('peers')}) AS log",
        "try_divide(size(peers), n_peers) AS chance",
    )
    slot_stats = log_ratios.groupBy("pos").agg(
        F.expr("count(value) AS n_keys"),
        F.expr("try_divide(count(value), sum(chance)) AS trading_share"),
        F.expr("exp(avg(log)) AS value_ratio"),
        F.expr(
            "try_divide(sum(chance * (1 - chance)) + 1, pow(sum(chance), 2)) AS share_variance"
        ),
        F.expr("coalesce(var_samp(log) / count(log), 0) AS log_variance"),
    )
    std_error = "sqrt(share_variance + effect * effect * log_variance)"
    is_unusual = f"(abs(effect - 1) > greatest({min_effect}D, 4 * {std_error})) IS TRUE"
    return (
        _normalise_by_rolling_median(
            slot_stats, ["trading_share", "value_ratio"], 2 * period
        )
        .withColumn("effect", F.expr("trading_share * coalesce(value_ratio, 1)"))
        .withColumn("unusual", F.expr(is_unusual))
        .drop("share_variance", "log_variance")
    )


def detect_level_shifts(
    points: DataFrame, keys: Sequence[str], period: int, min_slots: int
) -> DataFrame:
    """Return one row per permanent level shift, after accounting for seasonality and linear trend.

    Each row has the ``pos`` of the first value at the new level, the ``shift`` size, and its
    ``gain``: the relative reduction in squared error. Every level lasts at least ``min_slots``.
    The detection threshold grows with the number of candidate change points, and a shift must
    explain the series better than a random-walk level.
    """
    require_at_least("period", period, 1)
    require_at_least("min_slots", min_slots, 2)
    shifts = steps.find("points.pos", "points.value", F.lit(period), F.lit(min_slots))
    return evaluate_once(points, _steps=shifts).select(*keys, F.inline("_steps"))


def _normalise_by_rolling_median(
    df: DataFrame, columns: Sequence[str], radius: int
) -> DataFrame:
    """Divide ``columns`` by their rolling medians within ``radius`` rows. Expects one row per slot."""
    window = Window.orderBy("pos").rowsBetween(-radius, radius)
    for name in columns:
        windowed = df.withColumn(
            "_around", F.sort_array(F.collect_list(name).over(window))
        )
        df = windowed.withColumn(
            name, F.expr(f"try_divide({name}, {arrays.median_of_sorted('_around')})")
        )
    return df.drop("_around")
