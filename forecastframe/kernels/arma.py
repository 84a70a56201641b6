"""Compute ARMA residuals for a batch of differenced series.

Matrices are left-padded with zeros, which matches the conditional sum of squares assumption
that pre-sample residuals are 0.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from forecastframe.kernels.batches import (
    Lists,
    empty_aligned,
    group_into_cohorts,
    result_schema,
    to_numpy,
    to_struct,
)

MAX_CELLS = 100_000


def lags(values: np.ndarray, n_lags: int) -> np.ndarray:
    """Return lags 1 to ``n_lags`` of each row, left-padded with zeros."""
    lagged = np.zeros((len(values), n_lags, values.shape[1]))
    for lag in range(1, n_lags + 1):
        lagged[:, lag - 1, lag:] = values[:, :-lag]
    return lagged


def build_regressors(z: np.ndarray, n_residuals: np.ndarray, n_lags: int) -> np.ndarray:
    """Stack each series with a constant and its lags, all zeroed before the first residual."""
    terms = np.concatenate(
        [z[:, None], np.ones_like(z)[:, None], lags(z, n_lags)], axis=1
    )
    return terms * (np.arange(z.shape[1]) >= z.shape[1] - n_residuals[:, None, None])


def block_length(width: int) -> int:
    """Return the number of time steps to process per block for a matrix of this width."""
    return 16 if width < 1000 else 96


def impulse_responses(ma: np.ndarray, block_size: int) -> np.ndarray:
    """Compute one block of impulse responses per series, for q prior residuals and the input."""
    q = ma.shape[1]
    response = np.zeros((q + block_size, q + 1, len(ma)))
    response[: q + 1] = np.eye(q + 1)[:, :, None]
    reversed_ma = ma.T[::-1, None].copy()
    for t, current in enumerate(response[q:]):
        current -= np.add.reduce(reversed_ma * response[t : q + t])
    flat = np.zeros((len(ma), 1 + block_size * (q + 1)))
    flat[:, 1:] = response[q:].reshape(-1, len(ma)).T
    return flat


def response_indices(q: int, block_size: int) -> np.ndarray:
    """Map ``block_response`` entries to indices in ``impulse_responses``; index 0 holds a zero."""
    source = np.arange(q + block_size)[:, None]
    delay = np.arange(block_size) - np.maximum(source - q, 0)
    return np.maximum(1 + delay * (q + 1) + np.minimum(source, q), 0)


def block_response(ma: np.ndarray, block_size: int) -> np.ndarray:
    """Build the per-series matrix mapping q prior residuals and an input block to its residuals.

    This lets the recurrence advance a whole block per matrix product instead of a single step.
    """
    return impulse_responses(ma, block_size).take(
        response_indices(ma.shape[1], block_size), axis=1
    )


def invert_ma_filter(
    rows: np.ndarray, response: np.ndarray, padding: int = 0
) -> np.ndarray:
    """Apply ``e[t] = x[t] - sum(ma[j] * e[t - j])`` along each series' rows, in place.

    Blocks within the first ``padding`` columns contain only zeros and are skipped.
    """
    span, block_size = response.shape[1:]
    result = empty_aligned(*rows.shape[:2], block_size)
    for stop in range(
        padding - padding % block_size + block_size, rows.shape[2] + 1, block_size
    ):
        if stop < span:
            np.matmul(rows[:, :, :stop], response[:, -stop:], result)
        else:
            np.matmul(rows[:, :, stop - span : stop], response, result)
        rows[:, :, stop - block_size : stop] = result
    return rows


def residuals(series: Lists, intercept: np.ndarray, ar: Lists, ma: Lists) -> dict:
    """Compute each model's ``residuals`` and sum of squares ``css`` (infinite on overflow)."""
    errors = Lists(np.maximum(series.lengths - ar.lengths, 0))
    css = np.full(len(intercept), np.nan)
    for rows, width, p, q in group_into_cohorts(
        MAX_CELLS, series.lengths, ar.lengths, ma.lengths
    ):
        terms = build_regressors(
            series.take(rows, width, pad_left=True), errors.lengths[rows], p
        )
        coefs = np.column_stack([np.nan_to_num(intercept[rows]), ar.take(rows, p)])
        ar_resid = terms[:, :1] - coefs[:, None] @ terms[:, 1:]
        resid = invert_ma_filter(
            ar_resid, block_response(ma.take(rows, q), block_length(width))
        )[:, 0]
        errors.put(rows, resid, pad_left=True)
        css[rows] = np.fmin((resid * resid).sum(axis=1), np.inf)
    return {"css": css, "residuals": errors}


@F.arrow_udf(result_schema(["css"], lists=["residuals"]))
def score(z: pa.Array, intercept: pa.Array, ar: pa.Array, ma: pa.Array) -> pa.Array:
    """Compute the residuals of each validated series under its model, skipping null ``z``."""
    series, ar, ma = map(Lists.from_arrow, (z, ar, ma))
    with np.errstate(all="ignore"):
        return to_struct(**residuals(series, to_numpy(intercept, np.nan), ar, ma))
