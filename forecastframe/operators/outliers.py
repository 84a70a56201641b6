"""Removing outliers from series before they are modelled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecastframe.functions import arrays, gaps
from forecastframe.functions.binding import evaluate_once, let
from forecastframe.operators.reshape import to_points


def clean_outliers(
    slots: DataFrame, keys: Sequence[str], n_sigma: float = 3.0, margin: float = 0.01
) -> DataFrame:
    """Apply iterative sigma clipping until no outliers remain, then impute the removed values.

    An outlier is further from the mean of the remaining values than ``n_sigma`` standard
    deviations plus ``margin``. Returns the known slots with ``removed_round`` (null for inliers)
    and ``cleaned``, in which outliers are interpolated between inliers or, at either end, copied
    from the nearest one. Each series iterates within its own row, so one that converges slowly
    does not force extra passes over the others.
    """
    with_bands = evaluate_once(
        to_points(slots, keys), bands=_clipping_bands_sql(n_sigma, margin)
    )
    outlier_flags = (
        "transform(bands, band -> abs(point.value - band.centre) > band.reach)"
    )
    flagged_points = f"""inline(transform(points, point -> struct(
        point.pos AS pos, point.value AS value,
        CAST(array_position({outlier_flags}, true) AS INT) AS removal)))"""
    window = Window.partitionBy(*keys).orderBy("pos")
    inlier = "if(removal = 0, struct(pos, value), NULL)"
    neighbours = with_bands.select(*keys, F.expr(flagged_points)).withColumns(
        {
            "earlier": F.expr(f"lag({inlier}, 1, NULL, true)").over(window),
            "later": F.expr(f"lead({inlier}, 1, NULL, true)").over(window),
        }
    )
    imputed_value = f"coalesce({gaps.estimate('linear')}, {gaps.estimate('nearest')})"
    return neighbours.select(
        *keys,
        "pos",
        "value",
        F.expr("nullif(removal, 0) AS removed_round"),
        F.expr(f"if(removal = 0, value, {imputed_value}) AS cleaned"),
    )


def _clipping_bands_sql(n_sigma: float, margin: float) -> str:
    """Return SQL for the band (mean and half-width) of each iteration that removes an outlier."""
    variance = "aggregate(clip.kept, 0D, (sum, v) -> sum + pow(v - centre, 2)) / size(clip.kept)"
    next_state = """if(size(inside) = size(clip.kept),
        struct(array_repeat(0D, 0) AS kept, clip.bands AS bands),
        struct(inside AS kept,
               concat(clip.bands, array(struct(centre AS centre, reach AS reach))) AS bands))"""
    next_state = let(
        "inside", "filter(clip.kept, v -> abs(v - centre) <= reach)", next_state
    )
    next_state = let("reach", f"{n_sigma}D * sqrt({variance}) + {margin}D", next_state)
    next_state = let("centre", arrays.mean("clip.kept"), next_state)
    return f"""aggregate(
        points,
        struct(points.value AS kept, array_repeat(struct(0D AS centre, 0D AS reach), 0) AS bands),
        (clip, _) -> if(size(clip.kept) = 0, clip, {next_state}),
        clip -> clip.bands)"""
