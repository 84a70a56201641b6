"""Intermittent demand forecasting for sparse series, where gap filling would fabricate demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.functions.binding import evaluate_once
from forecastframe.kernels import intermittent
from forecastframe.operators.reshape import to_points
from forecastframe.time_index import TimeIndex


def fit(
    slots: DataFrame, keys: Sequence[str], index: TimeIndex, min_demand: float = 0.0
) -> DataFrame:
    """Fit an intermittent demand model and return one row per series that has demand.

    A slot has demand if its value is nonzero and at least ``min_demand`` in absolute value.
    Demand size (``trade_size``) is smoothed over those ``n_trading`` slots with weight ``alpha``,
    and demand probability (``trade_chance``) over all slots of ``index`` with ``beta``. Both are
    initialized to their overall means, and their product is the forecast for any later slot.
    The weights are grid-searched in steps of 0.1 to minimize the one-step-ahead ``sse``.
    """
    points = to_points(
        slots.filter((F.abs("value") >= min_demand) & (F.col("value") != 0)), keys
    )
    kernel_result = intermittent.fit("points.pos", "points.value", F.lit(index.size))
    return evaluate_once(points, _run=kernel_result).select(
        *keys, F.size("points").alias("n_trading"), "_run.*"
    )
