"""Hierarchical forecast reconciliation and ranking of series within groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.functions import arrays
from forecastframe.functions.binding import evaluate_once
from forecastframe.operators.align import aggregate_to_slots
from forecastframe.operators.balance import salted_left_join
from forecastframe.operators.horizon import explode_forecast_paths
from forecastframe.operators.reshape import to_points
from forecastframe.workspace import materialize


def reconcile(
    points: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    forecast_fn: Callable[[DataFrame], DataFrame],
    origin: int,
) -> DataFrame:
    """Adjust the forecasts of a group's members so that they sum to the group forecast.

    ``forecast_fn`` takes points and adds the forecast ``path`` after ``origin``. It is applied to
    the members, then to each group's summed history, excluding members it could not forecast.
    The difference is allocated in proportion to each member's share of that history. The output
    has ``pos``, the member's ``forecast``, ``group_forecast`` and ``reconciled``.
    """
    members = forecast_fn(points).filter("path IS NOT NULL")
    volume = F.expr(arrays.total("points.value")).alias("volume")
    members = materialize(
        members.select(*keys, *group_keys, "points", "path", volume), "members"
    )

    history = aggregate_to_slots(
        members.select(*group_keys, F.inline("points")), group_keys, "sum"
    )
    top_down = forecast_fn(to_points(history, group_keys)).select(
        *group_keys, F.col("path").alias("group_path"), volume.alias("group_volume")
    )
    steps = members.select(*group_keys, F.posexplode("path").alias("pos", "value"))
    bottom_up = to_points(aggregate_to_slots(steps, group_keys, "sum"), group_keys)
    bottom_up = bottom_up.select(
        *group_keys, F.col("points.value").alias("summed_path")
    )

    groups = top_down.join(bottom_up, list(group_keys))
    difference = "group_path[step - 1] - summed_path[step - 1]"
    return explode_forecast_paths(
        salted_left_join(members.drop("points"), groups, group_keys, keys), origin
    ).select(
        *keys,
        *group_keys,
        "pos",
        "forecast",
        F.expr("group_path[step - 1] AS group_forecast"),
        F.expr(
            f"forecast + try_divide(volume, group_volume) * ({difference}) AS reconciled"
        ),
    )


def top_growth(
    paths: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    recent: int,
    count: int,
) -> DataFrame:
    """Return the top ``count`` series in each group by forecast growth.

    The output has ``recent_mean`` over the last ``recent`` values, ``forecast_mean``, their
    difference as ``growth``, and ``growth_rank``. Spark applies the rank limit within each
    partition before shuffling by group.
    """
    require_at_least("recent", recent, 1)
    require_at_least("count", count, 1)
    means = evaluate_once(
        paths.filter("path IS NOT NULL"),
        recent_mean=arrays.mean(arrays.take_last("vals", recent)),
        forecast_mean=arrays.mean("path"),
    ).select(*group_keys, *keys, "recent_mean", "forecast_mean")
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("growth"), *keys)
    return (
        means.withColumn("growth", F.expr("forecast_mean - recent_mean"))
        .withColumn("growth_rank", F.row_number().over(rank_window))
        .filter(F.col("growth_rank") <= count)
    )
