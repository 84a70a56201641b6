"""Conversions between the slot, point and series formats, and range slicing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.functions import arrays, gaps
from forecastframe.functions.binding import evaluate_once
from forecastframe.functions.numbers import finite_or_null
from forecastframe.operators.balance import repartition_by_keys
from forecastframe.time_index import TimeIndex


def to_points(slots: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Collect the non-null slots of each series into one row, along with ``extra_aggs``.

    The input has at most one row per slot, so row size is bounded by the time index regardless
    of the number of raw observations per key.
    """
    return (
        repartition_by_keys(slots, keys)
        .groupBy(*keys)
        .agg(collect_points(), *extra_aggs)
    )


def collect_points() -> Column:
    """Return an aggregate that collects non-null slots into a sorted ``points`` array."""
    non_null_points = (
        "collect_list(struct(pos, value)) FILTER (WHERE value IS NOT NULL)"
    )
    return F.expr(f"sort_array({non_null_points}) AS points")


def points_between(start: str | int, end: str | int) -> str:
    """Return SQL that filters ``points`` to positions ``start`` through ``end``, inclusive."""
    return f"filter(points, point -> point.pos >= {start} AND point.pos <= {end})"


def to_series(points: DataFrame, method: str = "linear") -> DataFrame:
    """Add ``first_pos`` and ``vals`` spanning the observed range, filling gaps with ``method``."""
    return evaluate_once(
        points, first_pos="get(points, 0).pos", vals=gaps.dense_values("points", method)
    )


def pad_with_edge_values(series: DataFrame, index: TimeIndex) -> DataFrame:
    """Pad each series to the full index by repeating its first and last values."""
    padded_vals = f"""concat(
        array_repeat(get(vals, 0), first_pos),
        vals,
        array_repeat(try_element_at(vals, -1), {index.size} - first_pos - size(vals)))"""
    return evaluate_once(series, vals=padded_vals, first_pos="0")


def to_padded_series(points: DataFrame, start: str | int, end: str | int) -> DataFrame:
    """Add ``first_pos`` and ``vals`` for positions ``start`` through ``end``, leaving gaps null.

    The bounds are integers or column names. Null ``points`` produce an all-null series.
    """
    in_range = evaluate_once(points, points=points_between(start, end))
    null_value = "CAST(NULL AS DOUBLE)"
    padded_vals = f"""if(size(points) > 0,
        concat(array_repeat({null_value}, points[0].pos - {start}),
               {gaps.dense_values("points", None)},
               array_repeat({null_value}, {end} - element_at(points, -1).pos)),
        array_repeat({null_value}, {end} - {start} + 1))"""
    return evaluate_once(in_range, first_pos=str(start), vals=padded_vals)


def flatten(series: DataFrame) -> DataFrame:
    """Explode ``vals`` into rows with a zero-based ``pos`` and a ``value`` (null if not finite)."""
    exploded = series.select("*", F.posexplode("vals").alias("pos", "value")).drop(
        "vals"
    )
    return exploded.withColumn("value", finite_or_null(F.col("value")))


def tail(series: DataFrame, count: int) -> DataFrame:
    """Explode the last ``count`` values as in ``flatten``, adding a one-based ``step``."""
    require_at_least("count", count, 1)
    truncated = evaluate_once(
        series,
        _skipped=f"greatest(size(vals) - {count}, 0)",
        vals=arrays.take_last("vals", count),
    )
    position_cols = {"step": F.expr("pos + 1"), "pos": F.expr("pos + _skipped")}
    return flatten(truncated).withColumns(position_cols).drop("_skipped")
