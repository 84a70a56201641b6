"""SQL expression builders for arithmetic on ``ARRAY<DOUBLE>`` values."""


def total(values: str) -> str:
    """Return SQL for the sum of the elements."""
    return f"aggregate({values}, 0D, (running, entry) -> running + entry)"


def mean(values: str) -> str:
    """Return SQL for the mean of an array (null if empty)."""
    return f"try_divide({total(values)}, size({values}))"


def median_of_sorted(values: str) -> str:
    """Return SQL for the median of a sorted array (null if empty)."""
    lower, upper = (
        f"get({values}, shiftright(size({values}) - {offset}, 1))" for offset in (1, 0)
    )
    return f"({lower} / 2 + {upper} / 2)"


def dot(weights: str, values: str) -> str:
    """Return SQL for the dot product of ``weights`` and the leading elements of ``values``."""
    return total(f"transform({weights}, (weight, place) -> weight * {values}[place])")


def window_sums(values: str, width: str | int) -> str:
    """Return SQL for forward rolling sums of ``width`` elements; incomplete windows are null.

    The window size doubles for each bit of the width, so a width of 2,000 takes ten passes.
    Nothing is subtracted, so an outlier causes no rounding error in windows that exclude it.
    """
    width = f"least({width}, size({values}) + 1)"
    shifts = f"filter(sequence(29, 0, -1), digit -> shiftright({width}, digit + 1) > 0)"
    widths = f"transform({shifts}, digit -> shiftright({width}, digit))"
    return f"""aggregate({widths}, {values}, (sums, wide) -> transform(sums, (total, place) ->
        total + get(sums, place + shiftright(wide, 1))
              + if(wide % 2 = 1, get({values}, place + wide - 1), 0D)))"""


def take_last(values: str, count: str | int) -> str:
    """Return SQL for the last ``count`` elements, or the whole array if it is shorter."""
    return f"slice({values}, greatest(size({values}) - ({count}), 0) + 1, {count})"


def rotate(values: str, offset: str) -> str:
    """Return SQL that rotates the array left by ``offset`` positions."""
    start = f"pmod({offset}, greatest(size({values}), 1)) + 1"
    return f"slice(concat({values}, {values}), {start}, size({values}))"


def differences(values: str, order: str | int = 1) -> str:
    """Return SQL that applies first differencing ``order`` times."""
    return f"""aggregate(array_repeat(0, {order}), {values}, (entries, _) ->
        transform(slice(entries, 2, size(entries)), (entry, place) -> entry - entries[place]))"""


def max_abs(values: str) -> str:
    """Return SQL for the maximum absolute value."""
    return f"greatest(array_max({values}), -array_min({values}))"


def all_finite(values: str) -> str:
    """Return a SQL predicate that is true if no element is null, NaN or infinite.

    ``array_contains`` returns null instead of false when the array has a null element. Unlike
    ``forall``, the functions used here support codegen.
    """
    return f"""(array_contains({values}, double('NaN')) IS FALSE
        AND ({max_abs(values)} < double('Infinity')) IS NOT FALSE)"""
