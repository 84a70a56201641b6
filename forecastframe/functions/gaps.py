"""SQL expression builders for imputing a missing time slot from its observed neighbours.

``earlier`` and ``later`` are structs of ``pos`` and ``value`` holding the nearest observation
on each side, or null if there is none.
"""

from forecastframe.arguments import require_choice

COPY_METHODS = ("nearest", "next", "previous")
FILL_METHODS = ("linear", *COPY_METHODS)


def source(
    method: str, pos: str = "pos", earlier: str = "earlier", later: str = "later"
) -> str:
    """Return SQL for the neighbour to copy from; ``nearest`` picks the earlier one on ties."""
    require_choice("fill method", method, COPY_METHODS)
    if method == "nearest":
        earlier_is_closer = (
            f"{later} IS NULL OR {pos} - {earlier}.pos <= {later}.pos - {pos}"
        )
        return f"if({earlier_is_closer}, {earlier}, {later})"
    return later if method == "next" else earlier


def estimate(
    method: str, pos: str = "pos", earlier: str = "earlier", later: str = "later"
) -> str:
    """Return SQL for the value imputed by ``method`` (null if a required neighbour is missing)."""
    require_choice("fill method", method, FILL_METHODS)
    if method in COPY_METHODS:
        return f"{source(method, pos, earlier, later)}.value"
    fraction = f"({pos} - {earlier}.pos) / ({later}.pos - {earlier}.pos)"
    return f"({earlier}.value + ({later}.value - {earlier}.value) * {fraction})"


def dense_values(points: str, method: str | None) -> str:
    """Return SQL for an array with one value per slot in the range of the sorted ``points``.

    Gaps are filled using ``method``, or left null if it is ``None``.
    """
    earlier = f"{points}[place - 1]"
    fill_value = (
        estimate(method, "slot", earlier, "point") if method else "CAST(NULL AS DOUBLE)"
    )
    gap = f"transform(sequence({earlier}.pos + 1, point.pos - 1), slot -> {fill_value})"
    return f"""flatten(transform({points}, (point, place) ->
        if(place = 0 OR {earlier}.pos = point.pos - 1,
           array(point.value),
           concat({gap}, array(point.value)))))"""
