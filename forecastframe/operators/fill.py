"""Gap filling, gap detection and fill method evaluation for series in slot form."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecastframe.functions import gaps
from forecastframe.functions.numbers import is_finite
from forecastframe.operators.align import with_neighbours
from forecastframe.time_index import TimeIndex


def fill_gaps(
    slots: DataFrame,
    keys: Sequence[str],
    method: str = "linear",
    index: TimeIndex | None = None,
) -> DataFrame:
    """Return one row per series and position, with gaps filled using ``method``.

    The output covers ``index`` if given, otherwise each series' first to last known slot. Known
    values never change. ``linear`` leaves leading and trailing gaps null, ``previous`` leading
    gaps and ``next`` trailing gaps. ``filled`` flags imputed values, and methods that copy a
    value also add its ``source_pos``.
    """
    estimate = gaps.estimate(method)
    columns = [
        f"if(earlier.pos = pos, earlier.value, {estimate}) AS value",
        f"if(earlier.pos = pos, false, {estimate} IS NOT NULL) AS filled",
    ]
    if method in gaps.COPY_METHODS:
        columns.append(f"{gaps.source(method)}.pos AS source_pos")
    neighbours = with_neighbours(_known_slots(slots, keys), keys, index)
    return neighbours.select(*keys, "pos", *map(F.expr, columns))


def find_gaps(slots: DataFrame, keys: Sequence[str], index: TimeIndex) -> DataFrame:
    """Return ``from_pos``, ``to_pos`` and ``kind`` for each contiguous range of missing slots.

    ``kind`` is ``leading``, ``inner`` or ``trailing``.
    """
    gaps_sql = f"""inline(array(
        struct(0 AS from_pos, if(earlier IS NULL, pos - 1, -1) AS to_pos, 'leading' AS kind),
        struct(pos + 1 AS from_pos,
               coalesce(later.pos - 1, {index.last}) AS to_pos,
               if(later IS NULL, 'trailing', 'inner') AS kind)))"""
    return (
        _known_slots_with_neighbours(slots, keys)
        .select(*keys, F.expr(gaps_sql))
        .filter("from_pos <= to_pos")
    )


def fill_errors(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Evaluate each fill method by leave-one-out validation on the known interior slots.

    Returns one row per series and ``fill_method``, with ``n_slots``, ``mae`` and ``rmse``.
    """
    scores = []
    for method in gaps.FILL_METHODS:
        error = f"(value - {gaps.estimate(method)})"
        scores.append(
            f"""struct('{method}' AS fill_method, CAST(count(*) AS INT) AS n_slots,
            avg(abs({error})) AS mae, sqrt(avg({error} * {error})) AS rmse)"""
        )
    interior = _known_slots_with_neighbours(slots, keys).filter(
        "earlier IS NOT NULL AND later IS NOT NULL"
    )
    scored = interior.groupBy(*keys).agg(
        F.expr(f"array({', '.join(scores)}) AS scores")
    )
    return scored.select(*keys, F.inline("scores"))


def _known_slots(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    return slots.filter(is_finite(F.col("value"))).select(*keys, "pos", "value")


def _known_slots_with_neighbours(slots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each known slot with the previous (``earlier``) and next (``later``) known slot."""
    window = Window.partitionBy(*keys).orderBy("pos")
    slot = F.struct("pos", "value")
    return _known_slots(slots, keys).withColumns(
        {"earlier": F.lag(slot).over(window), "later": F.lead(slot).over(window)}
    )
