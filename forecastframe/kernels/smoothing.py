"""The Holt-Winters recurrence (Winters 1960) for a batch of series and candidate weights.

The UDFs expect validated series and skip rows whose ``vals`` is null. Input and output seasonal
values are ordered by position in ``vals`` modulo the period. A ``state`` lists the level, trend and
seasonal values before the first of ``vals``; if null, it is initialised from the first two periods.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from forecastframe.kernels.batches import (
    DOUBLE_ARRAY,
    Lists,
    empty_aligned,
    group_into_cohorts,
    sliced_udf,
    result_schema,
    to_numpy,
    to_struct,
)
from forecastframe.kernels.least_squares import minimise

# Every (alpha, beta, gamma) in {0, 0.1, ..., 1}, ascending. Beta has no effect on the errors when
# alpha is 0, nor gamma when alpha is 1, so only the smallest equivalent candidate is kept.
GRID = np.array(
    [
        (alpha / 10, beta / 10, gamma / 10)
        for alpha, beta, gamma in product(range(11), repeat=3)
        if not (alpha == 0 and beta > 0 or alpha == 10 and gamma > 0)
    ]
)
# Errors within this relative tolerance of the minimum, plus a floor, count as ties.
TIE_SHARE = 1e-9
# A fit has converged when a step's predicted relative SSE reduction is below this value.
TOLERANCE = 1e-9
# Finite-difference step for the derivative with respect to each weight.
NUDGE = 1e-6
# Series per grid search chunk, sized to keep the state in the CPU cache.
SERIES_PER_SWEEP = 8
MAX_CELLS = 1_000_000

_MODEL = result_schema(
    ["alpha", "beta", "gamma", "sse", "level", "trend"], lists=["season"]
)
_MODEL.add("converged", "boolean")
_TRACE = result_schema([], lists=["fitted", "level", "trend", "season"]).add(
    "finite", "boolean"
)


class State(NamedTuple):
    """Level and trend indexed by (series, candidate); season by (phase, series, candidate)."""

    level: np.ndarray
    trend: np.ndarray
    season: np.ndarray

    def copies(self, n_candidates: int) -> "State":
        """Replicate a single-candidate state for ``n_candidates`` candidates."""
        return State(
            *(
                _broadcast_aligned(field, *field.shape[:-1], n_candidates)
                for field in self
            )
        )

    def is_finite(self) -> np.ndarray:
        """Return whether each run avoided division by zero and overflow; both persist in state."""
        return np.isfinite(self.level + self.trend + self.season.sum(axis=0))


class Cohort(NamedTuple):
    """Series of one model type and period, longest first, with their state before ``first``."""

    y: np.ndarray
    lengths: np.ndarray
    multiplicative: bool
    start: State
    first: int

    def part(self, rows: np.ndarray | slice) -> "Cohort":
        """Return the subset of series at ``rows``, preserving their order."""
        start = State(*(field[..., rows, :] for field in self.start))
        return self._replace(y=self.y[rows], lengths=self.lengths[rows], start=start)


def _broadcast_aligned(values: np.ndarray | float, *shape: int) -> np.ndarray:
    """Return an aligned copy of ``values``, broadcast to ``shape``."""
    copy = empty_aligned(*shape)
    copy[:] = values
    return copy


def _initial_state(y: np.ndarray, multiplicative: bool, period: int) -> State:
    """Initialise state by classical decomposition of the first two periods, with a linear trend."""
    remove_component = np.divide if multiplicative else np.subtract
    centres = np.arange(period // 2, 2 * period - period // 2)
    moving_avg = (
        sliding_window_view(y[:, : 2 * period], period, axis=1).sum(axis=2) / period
    )
    if period % 2 == 0:
        moving_avg = (moving_avg[:, :-1] + moving_avg[:, 1:]) / 2
    detrended = np.full((len(y), 2 * period), np.nan)
    detrended[:, centres] = remove_component(y[:, centres], moving_avg)
    season = np.nanmean(detrended.reshape(-1, 2, period), axis=1)
    season = remove_component(season, season.mean(axis=1, keepdims=True))
    x = centres - centres.mean()
    mean_level = moving_avg.mean(axis=1, keepdims=True)
    slope = ((moving_avg - mean_level) * x).sum(axis=1, keepdims=True) / (x @ x)
    return State(mean_level - slope * (len(x) + 1) / 2, slope, season.T[:, :, None])


def _steps(
    cohort: Cohort, weights: np.ndarray, state: State
) -> Iterator[tuple[int, np.ndarray]]:
    """Update ``state`` in place at each time step; yield the position and its one-step errors.

    ``weights`` has the shape (series or 1, candidates, 3). Series that have ended are trimmed from
    the end of the errors and keep their final state. Each step overwrites the previous errors.
    """
    alpha, beta, gamma = (
        _broadcast_aligned(weights[:, :, i], *state.level.shape) for i in range(3)
    )
    gamma *= 1 - alpha
    errors = empty_aligned(*alpha.shape)
    deltas = empty_aligned(*alpha.shape)
    combine = np.multiply if cohort.multiplicative else np.add
    start = cohort.first
    for stop in np.unique(cohort.lengths):
        active = slice(np.count_nonzero(cohort.lengths >= stop))
        level = state.level[active]
        trend = state.trend[active]
        seasons = list(state.season[:, active])
        level_gain = alpha[active]
        trend_gain = beta[active]
        season_gain = gamma[active]
        error, delta = errors[active], deltas[active]
        for t, value in enumerate(cohort.y.T[start:stop, active, None], start):
            season = seasons[t % len(seasons)]
            level += trend
            error[:] = value
            error -= combine(level, season, out=delta)
            np.multiply(level_gain, error, out=delta)
            if cohort.multiplicative:
                delta /= season
            level += delta
            delta *= trend_gain
            trend += delta
            np.multiply(season_gain, error, out=delta)
            if cohort.multiplicative:
                delta /= level
            season += delta
            yield t, error
        start = stop


def _run(cohort: Cohort, weights: np.ndarray) -> tuple[np.ndarray, State]:
    """Return the SSE per series and candidate (NaN on numerical failure) and the final state."""
    state = cohort.start.copies(weights.shape[1])
    sse = _broadcast_aligned(0, *state.level.shape)
    for _, error in _steps(cohort, weights, state):
        error *= error
        sse[: len(error)] += error
    return np.where(state.is_finite(), sse, np.nan), state


def _grid_sse(cohort: Cohort) -> np.ndarray:
    """Return the SSE of every ``GRID`` candidate, or infinity on numerical failure."""
    size = np.clip(
        MAX_CELLS // (len(GRID) * len(cohort.start.season)), 1, SERIES_PER_SWEEP
    )
    chunks = (
        cohort.part(slice(start, start + size))
        for start in range(0, len(cohort.y), size)
    )
    return np.fmin(np.vstack([_run(chunk, GRID[None])[0] for chunk in chunks]), np.inf)


def _best_weights(
    cohort: Cohort, refine: bool, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the first grid candidate tied for the lowest SSE, then optimise it if ``refine``.

    Also returns a convergence flag for each series.
    """

    def compute_gram(rows: np.ndarray, trial: np.ndarray) -> np.ndarray:
        subset = cohort.part(rows)
        errors = np.zeros((len(rows), cohort.y.shape[1], 4))
        base_and_perturbed = trial[:, None] + NUDGE * np.eye(4, 3, -1)
        for t, error in _steps(subset, base_and_perturbed, subset.start.copies(4)):
            errors[: len(error), t] = error
        errors[:, :, 1:] = (errors[:, :, 1:] - errors[:, :, :1]) / NUDGE
        return errors.mT @ errors

    sse = _grid_sse(cohort)
    min_sse = sse.min(axis=1, keepdims=True)
    # With tiny values, a fixed floor would tie all candidates and give the optimiser a poor start.
    floor = (
        np.minimum(TIE_SHARE * np.square(cohort.y).sum(axis=1)[:, None], 1)
        if refine
        else 1
    )
    weights = GRID[np.argmax(sse <= min_sse + TIE_SHARE * (min_sse + floor), axis=1)]
    if not refine:
        return weights, np.ones(len(weights), dtype=bool)
    bounds = np.zeros_like(weights), np.ones_like(weights)
    weights, _, converged = minimise(
        compute_gram, weights, *bounds, TOLERANCE, max_steps
    )
    return weights, converged


def _split_into_cohorts(
    series: Lists,
    multiplicative: pa.Array,
    period: pa.Array,
    state: pa.Array | None = None,
) -> Iterator[tuple[np.ndarray, Cohort]]:
    """Split a batch into cohorts, initialised from their first two periods or a stored state."""
    stored = Lists(0 * series.lengths) if state is None else Lists.from_arrow(state)
    settings = to_numpy(multiplicative, False), to_numpy(period, 0), stored.lengths > 0
    for rows, width, is_multiplicative, n_phases, has_state in group_into_cohorts(
        MAX_CELLS, series.lengths, *settings
    ):
        y = series.take(rows, width)
        if not has_state:
            start = _initial_state(y, is_multiplicative, n_phases)
            first_pos = n_phases
        else:
            components = stored.take(rows, 2 + n_phases).T[:, :, None]
            start = State(components[0], components[1], components[2:])
            first_pos = 0
        yield rows, Cohort(y, series.lengths[rows], is_multiplicative, start, first_pos)


def _build_model_structs(
    series: Lists,
    period: pa.Array,
    groups: Iterable[tuple[np.ndarray, Cohort]],
    get_weights: Callable[[np.ndarray, Cohort], tuple],
) -> pa.Array:
    scalars = np.full((6, len(series.lengths)), np.nan)
    converged = np.ones(len(series.lengths), dtype=bool)
    season = Lists(np.where(series.lengths > 0, to_numpy(period, 0), 0))
    with np.errstate(all="ignore"):
        for rows, cohort in groups:
            weights, converged[rows] = get_weights(rows, cohort)
            sse, final_state = _run(cohort, weights[:, None])
            scalars[:, rows] = np.hstack(
                [weights, sse, final_state.level, final_state.trend]
            ).T
            season.put(rows, final_state.season[:, :, 0].T)
    return to_struct(
        **dict(zip(_MODEL.names, scalars)), season=season, converged=converged
    )


@F.arrow_udf(_MODEL)
def fit(
    vals: pa.Array,
    multiplicative: pa.Array,
    period: pa.Array,
    refine: pa.Array,
    steps: pa.Array,
) -> pa.Array:
    """Fit each series and return its best weights, SSE and final state."""
    series = Lists.from_arrow(vals)
    options = (refine[0].as_py(), steps[0].as_py())
    groups = _split_into_cohorts(series, multiplicative, period)
    return _build_model_structs(
        series, period, groups, lambda _, cohort: _best_weights(cohort, *options)
    )


@F.arrow_udf(_MODEL)
def smooth(
    vals: pa.Array,
    multiplicative: pa.Array,
    period: pa.Array,
    given: pa.Array,
    state: pa.Array,
) -> pa.Array:
    """Return the SSE and final state of each series using the ``given`` weights."""
    series = Lists.from_arrow(vals)
    weights = Lists.from_arrow(given)
    groups = _split_into_cohorts(series, multiplicative, period, state)
    return _build_model_structs(
        series, period, groups, lambda rows, _: (weights.take(rows, 3), True)
    )


@sliced_udf(_TRACE)
def trace(
    vals: pa.Array,
    multiplicative: pa.Array,
    period: pa.Array,
    given: pa.Array,
    start: pa.Array,
) -> pa.Array:
    """Return the fitted value and state at every position using the ``given`` weights."""
    series = Lists.from_arrow(vals)
    weights = Lists.from_arrow(given)
    columns = [Lists(series.lengths) for _ in range(4)]
    finite = np.zeros(len(vals), dtype=bool)
    with np.errstate(all="ignore"):
        for rows, cohort in _split_into_cohorts(series, multiplicative, period, start):
            state, n_phases = cohort.start.copies(1), len(cohort.start.season)
            errors, level, trend, season = np.full((4, *cohort.y.T.shape, 1), np.nan)
            if cohort.first:
                level[n_phases - 1], trend[n_phases - 1], season[:n_phases] = state
            for t, error in _steps(cohort, weights.take(rows, 3)[:, None], state):
                errors[t, : len(error)] = error
                level[t], trend[t], season[t] = (
                    state.level,
                    state.trend,
                    state.season[t % n_phases],
                )
            finite[rows] = state.is_finite()[:, 0]
            fitted = cohort.y.T[:, :, None] - errors
            for column, history in zip(columns, (fitted, level, trend, season)):
                column.put(rows, history[:, :, 0].T)
    return to_struct(**dict(zip(_TRACE.names, columns)), finite=finite)


@sliced_udf(DOUBLE_ARRAY, cells_per_row=len(GRID))
def grid_errors(vals: pa.Array, multiplicative: pa.Array, period: pa.Array) -> pa.Array:
    """Return each series' SSE for every ``GRID`` candidate."""
    series = Lists.from_arrow(vals)
    errors = Lists(np.where(series.lengths > 0, len(GRID), 0))
    with np.errstate(all="ignore"):
        for rows, cohort in _split_into_cohorts(series, multiplicative, period):
            errors.put(rows, _grid_sse(cohort))
    return errors.to_arrow()
