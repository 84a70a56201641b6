"""Conditional-sum-of-squares estimates of ARMA models for a batch of differenced series.

The UDFs expect validated series and skip rows whose ``z`` is null.

Estimation optimises the partial autocorrelations of both polynomials within [-1, 1] rather than
the coefficients (Monahan 1984), so every candidate is stationary and invertible. A point is a
parameter vector: the constant of the centred series, then interleaved AR and MA partials.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from forecastframe.kernels.arma import (
    MAX_CELLS,
    block_length,
    build_regressors,
    residuals,
    response_indices,
    invert_ma_filter,
    impulse_responses,
)
from forecastframe.kernels.batches import (
    Lists,
    empty_aligned,
    group_into_cohorts,
    result_schema,
    to_numpy,
    to_struct,
)
from forecastframe.kernels.least_squares import minimise


class Orders(NamedTuple):
    """Models to fit: each one's row in the batch, its orders, and whether it has an intercept."""

    row: np.ndarray
    p: np.ndarray
    q: np.ndarray
    constant: np.ndarray


# A fit has converged when a step's predicted AIC improvement is below this value.
AIC_TOLERANCE = 1e-5
# Minimum root modulus: 1.001 (Hyndman and Khandakar 2008), plus a margin for rounding.
ROOT_MODULUS = 1.0011
PARTIAL_BOUND = 0.9999
# Initial (p, q) orders of the stepwise search, from the same paper.
FIRST_ORDERS = ((2, 2), (0, 0), (1, 0), (0, 1))
# Fixed-order fits start from white noise and from both ends of the ridge where AR and MA cancel.
RIDGE_STARTS = (0.0, 0.8, -0.8)
# Maximum number of cohorts whose regressors are held in memory at once.
COHORTS_PER_TEAM = 8
# Residual and derivative values computed per chunk, sized to fit in the CPU cache.
CELLS_PER_SWEEP = 150_000

_MODEL = result_schema(["intercept", "css"], lists=["residuals", "ar", "ma"])
_MODEL.add("converged", "boolean")


def _pacf_to_weights(partials: np.ndarray) -> np.ndarray:
    """Convert partial autocorrelations (lag on the first axis) to weights in place."""
    for lag in range(1, len(partials)):
        partials[:lag] -= partials[lag] * partials[lag - 1 :: -1]
    np.divide(
        partials.T, ROOT_MODULUS ** np.arange(1, len(partials) + 1), out=partials.T
    )
    return partials


def _params_to_coefficients(points: np.ndarray) -> np.ndarray:
    """Convert the parameter vectors in ``points`` to constant, AR and MA coefficients."""
    ar, ma = (_pacf_to_weights(points.T[offset::2].copy()).T for offset in (1, 2))
    return np.ascontiguousarray(np.hstack([points[:, :1], ar, -ma]))


def _coefficients_with_jacobian(
    points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the constant and AR coefficients, the MA coefficients, and their Jacobian."""
    n_fits, n_lags = len(points), points.shape[1] // 2
    # Coefficients are linear in each individual parameter, so a unit step gives exact derivatives.
    unit_steps = np.eye(n_lags, n_lags + 1, 1)[:, :, None, None]
    perturbed = _pacf_to_weights(
        points.T[1:].copy().reshape(n_lags, 1, 2, n_fits) + unit_steps
    )
    perturbed[:, :, 1] *= -1
    slopes = (perturbed[:, :1] - perturbed[:, 1:]).T
    jacobian = np.zeros((n_fits, 2 * n_lags + 2, 2 * n_lags + 2))
    jacobian[:, 0, 0], jacobian[:, 1, 1] = 1, points[:, 0] - (points[:, 0] + 1)
    jacobian[:, 2::2, 2 : n_lags + 2], jacobian[:, 3::2, n_lags + 2 :] = (
        slopes[:, 0],
        slopes[:, 1],
    )
    weights = np.empty((n_fits, 1, n_lags + 1))
    weights[:, 0, 0], weights[:, 0, 1:] = points[:, 0], perturbed[:, 0, 0].T
    return weights, perturbed[:, 0, 1].T, jacobian


class _FitGroup:
    """Regressors for fits with ``size`` lags, stacked per cohort with the longest series first."""

    def __init__(self, size: int, stacks: list[np.ndarray], lengths: np.ndarray):
        self.size = size
        self.stacks = stacks
        self.lengths = lengths.tolist()
        self.firsts = [0, *accumulate(map(len, stacks))]
        self.places = response_indices(size, block_length(stacks[0].shape[2]))
        self.room = {}
        for width in {regressors.shape[2] for regressors in stacks}:
            chunk_size = max(CELLS_PER_SWEEP // ((2 * size + 2) * width), 1)
            shapes = (2 * size + 2, width), (1, width), self.places.shape
            self.room[width] = [empty_aligned(chunk_size, *shape) for shape in shapes]

    def moments(self, active: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return each active fit's Gram matrix of residuals and their parameter derivatives."""
        weights, ma, jacobian = _coefficients_with_jacobian(points)
        impulses = impulse_responses(ma, self.places.shape[1])
        gram = np.empty_like(jacobian)
        spans = pairwise(active.searchsorted(self.firsts).tolist())
        for regressors, offset, (start, end) in zip(self.stacks, self.firsts, spans):
            width = regressors.shape[2]
            chunk_size = len(self.room[width][0])
            for chunk_start in range(start, end, chunk_size):
                chunk = slice(chunk_start, min(chunk_start + chunk_size, end))
                padding = width - self.lengths[active[chunk_start]]
                rows = self._derivatives(
                    regressors[active[chunk] - offset],
                    weights[chunk],
                    impulses[chunk],
                    padding,
                )
                np.matmul(rows, rows.mT, gram[chunk])
        return jacobian @ gram @ jacobian.mT

    def _derivatives(
        self,
        regressors: np.ndarray,
        weights: np.ndarray,
        impulses: np.ndarray,
        padding: int,
    ) -> np.ndarray:
        """Return each fit's residuals and negated derivatives for the constant and coefficients."""
        n_fits, n_terms, width = regressors.shape
        rows, scratch, response = (buffer[:n_fits] for buffer in self.room[width])
        impulses.take(self.places, axis=1, out=response, mode="clip")
        rows[:, :n_terms] = regressors
        invert_ma_filter(rows[:, :n_terms], response, padding)
        rows[:, :1] = np.subtract(
            rows[:, :1], np.matmul(weights, rows[:, 1:n_terms], scratch), scratch
        )
        invert_ma_filter(scratch, response, padding)
        for lag in range(1, self.size + 1):
            rows[:, n_terms + lag - 1, :lag], rows[:, n_terms + lag - 1, lag:] = (
                0,
                scratch[:, 0, :-lag],
            )
        return rows


def _group_cohorts(
    lengths: np.ndarray, lag_counts: np.ndarray
) -> Iterator[tuple[int, tuple]]:
    """Yield a lag count and a group of ``(fit_indices, width)`` cohorts to optimise together.

    Most iterations are spent on the few slowest fits, so grouping cohorts amortises that cost.
    """
    cohorts_by_shape = defaultdict(list)
    for fit_indices, width, n_lags in group_into_cohorts(
        MAX_CELLS, lengths, lag_counts
    ):
        cohorts_by_shape[n_lags, block_length(width)].append((fit_indices, width))
    for (n_lags, _), cohorts in cohorts_by_shape.items():
        yield from ((n_lags, group) for group in batched(cohorts, COHORTS_PER_TEAM))


def _estimate(
    series: Lists, orders: Orders, start: np.ndarray, max_steps: int
) -> tuple[np.ndarray, ...]:
    """Fit each order from ``start``; return parameters, centres, CSS and convergence flags."""
    lag = np.arange(start.shape[1] - 1) // 2
    in_use = lag < np.tile(np.column_stack([orders.p, orders.q]), start.shape[1] // 2)
    bound = np.column_stack(
        [np.where(orders.constant, np.inf, 0), in_use * PARTIAL_BOUND]
    )
    points = np.clip(start, -bound, bound)
    lengths = series.lengths[orders.row]
    (centres, css), converged = np.zeros((2, len(points))), np.ones(
        len(points), dtype=bool
    )
    for n_lags, group in _group_cohorts(lengths, np.maximum(orders.p, orders.q)):
        stacks = []
        for fits, width in group:
            z = series.take(orders.row[fits], width, pad_left=True)
            centres[fits] = orders.constant[fits] * z.sum(axis=1) / lengths[fits]
            stacks.append(
                build_regressors(
                    z - centres[fits, None], lengths[fits] - orders.p[fits], n_lags
                )
            )
        fits = np.concatenate([cohort for cohort, _ in group])
        index = np.s_[fits, : 2 * n_lags + 1]
        problem = (
            points[index],
            -bound[index],
            bound[index],
            AIC_TOLERANCE / lengths[fits],
            max_steps,
        )
        points[index], css[fits], converged[fits] = minimise(
            _FitGroup(n_lags, stacks, lengths[fits]).moments, *problem
        )
    return points, centres, np.fmin(css, np.inf), converged


def _build_model_structs(
    series: Lists,
    orders: Orders,
    points: np.ndarray,
    centres: np.ndarray,
    converged: np.ndarray,
) -> pa.Array:
    """Build each series' model struct, including residuals, from its parameter vector."""
    offset, ar_rows, ma_rows = np.split(
        _params_to_coefficients(points), [1, points.shape[1] // 2 + 1], axis=1
    )
    uncentred = offset[:, 0] + centres * (1 - ar_rows.sum(axis=1))
    intercept = np.where(orders.constant, uncentred, np.nan)
    ar, ma = Lists(orders.p), Lists(orders.q)
    ar.put(orders.row, ar_rows)
    ma.put(orders.row, ma_rows)
    residual_fields = residuals(series, intercept, ar, ma)
    return to_struct(
        intercept=intercept, **residual_fields, ar=ar, ma=ma, converged=converged
    )


@F.arrow_udf(_MODEL)
def fit(
    z: pa.Array, constant: pa.Array, p: pa.Array, q: pa.Array, max_steps: pa.Array
) -> pa.Array:
    """Fit the given order to each series by least squares, keeping the best of several starts."""
    series = Lists.from_arrow(z)
    n_starts = len(RIDGE_STARTS)
    orders = Orders(
        np.arange(len(z)), to_numpy(p, 0), to_numpy(q, 0), to_numpy(constant, False)
    )
    repeated = Orders(*(np.repeat(field, n_starts) for field in orders))
    starts = np.zeros((len(z) * n_starts, 2 * max(orders.p.max(), orders.q.max()) + 1))
    starts[:, 1:3] = np.tile(RIDGE_STARTS, len(z))[:, None]
    with np.errstate(all="ignore"):
        points, centres, css, converged = _estimate(
            series, repeated, starts, max_steps[0].as_py()
        )
        best = orders.row * n_starts + css.reshape(-1, n_starts).argmin(axis=1)
        all_converged = converged.reshape(-1, n_starts).all(axis=1)
        return _build_model_structs(
            series, orders, points[best], centres[best], all_converged
        )


@F.arrow_udf(_MODEL)
def search(
    z: pa.Array,
    may_have_constant: pa.Array,
    max_p: pa.Array,
    max_q: pa.Array,
    noise: pa.Array,
    max_steps: pa.Array,
) -> pa.Array:
    """Select a model for each series by stepwise AIC search.

    From the current best model, the search changes p, q or both by one, or adds or drops the
    intercept, until AIC stops improving. Every candidate is fitted to convergence. An order needs
    three residuals per coefficient. Residual variances are floored at ``noise``, so the smallest
    model is preferred among those that reach the floor.
    """
    series = Lists.from_arrow(z)
    noise = to_numpy(noise, 0)
    max_p, max_q, max_steps = (limit[0].as_py() for limit in (max_p, max_q, max_steps))
    p, q, constant = np.array(sorted(np.ndindex(max_p + 1, max_q + 1, 2), key=sum)).T
    n = series.lengths[:, None]
    allow_constant = to_numpy(may_have_constant, False)[:, None]
    unvisited = (
        (n > 0) & (n - p >= 3 * (p + q + constant)) & (constant <= allow_constant)
    )
    initial = np.any(
        [(p == min(i, max_p)) & (q == min(j, max_q)) for i, j in FIRST_ORDERS], axis=0
    )
    candidates = initial & (constant == allow_constant) | (p + q == 0)
    delta_p, delta_q = p - p[:, None], q - q[:, None]
    distance = np.maximum(abs(delta_p), abs(delta_q)) + (constant != constant[:, None])
    neighbours = (distance <= 1) & (delta_p * delta_q >= 0)
    aic = np.full(unvisited.shape, np.inf)
    converged = np.ones(len(z), dtype=bool)
    # A superseded model can never be the best again, so keep only each series' best estimates.
    points = np.zeros((len(z), 2 * max(max_p, max_q) + 1))
    centres = np.zeros(len(z))
    rows = np.arange(len(z))
    best = np.zeros(len(z), dtype=int)
    with np.errstate(all="ignore"):
        while (pending := unvisited & candidates).any():
            row, model = np.nonzero(pending)
            orders = Orders(row, p[model], q[model], constant[model])
            fit_points, fit_centres, css, fit_converged = _estimate(
                series, orders, points[row], max_steps
            )
            converged[row[~fit_converged]] = False
            variance = np.maximum(css / (n[row, 0] - orders.p), noise[row])
            aic[pending] = n[row, 0] * np.log(variance) + 2 * (p + q + constant)[model]
            unvisited &= ~pending
            best = aic.argmin(axis=1)
            is_best = model == best[row]
            points[row[is_best]], centres[row[is_best]] = (
                fit_points[is_best],
                fit_centres[is_best],
            )
            candidates = neighbours[best]
        best_orders = Orders(rows, p[best], q[best], constant[best])
        return _build_model_structs(series, best_orders, points, centres, converged)
