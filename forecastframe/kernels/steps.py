"""Level shift (changepoint) detection using only the observed values of a series."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from forecastframe.kernels.batches import Lists

# Minimum observations per segment, regardless of how many slots it spans.
MIN_VALUES = 5
# A shift is significant if its likelihood-ratio statistic exceeds 2 ln n by this margin. The false
# positive rate on constant-level noise is about 1% of series.
MARGIN = 5.0
# Candidate per-slot variances of a random-walk level, relative to the noise variance.
SPEEDS = np.append(0, np.geomspace(0.001, 100, 16))
# Values are clipped to within this many standard deviations of the rolling median.
SPIKE_DEVIATIONS = 4.0

_STEP_TYPE = pa.struct({"pos": pa.int32(), "shift": pa.float64(), "gain": pa.float64()})


class _Fit(NamedTuple):
    """A least-squares fit, with an orthonormal basis of its design matrix."""

    basis: np.ndarray
    residuals: np.ndarray
    sse: float


class _Series:
    """Seasonality, linear trend and level shifts, on a log scale if all values are positive."""

    def __init__(
        self, pos: np.ndarray, values: np.ndarray, period: int, min_slots: int
    ):
        self.pos = pos
        self.min_slots = min_slots
        self.as_ratio = values.min() > 0
        self.unit = np.abs(values).max() or 1.0
        self.y = np.log(values / self.unit) if self.as_ratio else values / self.unit
        self.terms = np.column_stack(
            [(pos % period)[:, None] == np.unique(pos % period), pos]
        )
        self._tame_spikes()

    def steps(self) -> list[tuple[int, float, float]]:
        """Detect level shifts by forward selection followed by backward elimination.

        Forward selection uses a lower threshold because a linear trend can mask either of two
        shifts in the same direction. Elimination keeps the model with the lowest penalised deviance.
        """
        splits, penalty = [], 2 * np.log(len(self.y)) + MARGIN
        while (split := self._best_cut(splits)) and self._evidence(
            [*splits, split], split
        ) > penalty / 3:
            splits = self._moved_to_best([*splits, split])
        if not splits:
            return []
        candidates = []
        while True:
            deviance, *reduced_deviances = self._deviances(splits)
            candidates.append((deviance + penalty * len(splits), splits))
            if not splits:
                break
            splits = self._moved_to_best(
                [
                    split
                    for split in splits
                    if split != splits[np.argmin(reduced_deviances)]
                ]
            )
        splits = min(candidates)[1]
        return [
            (self.pos[split], self._shift(splits, split), self._gain(splits, split))
            for split in sorted(splits)
        ]

    def _tame_spikes(self) -> None:
        residuals = self._fit([]).residuals
        windows = sliding_window_view(np.pad(residuals, 4, mode="reflect"), 9)
        deviations = residuals - np.median(np.delete(windows, 4, axis=1), axis=1)
        # 1.48 times the median absolute deviation estimates a standard deviation.
        limit = SPIKE_DEVIATIONS * 1.48 * np.median(np.abs(deviations))
        medians = np.median(windows, axis=1)
        self.y = (
            self.y - residuals + np.clip(residuals, medians - limit, medians + limit)
        )

    def _design(self, splits: list[int]) -> np.ndarray:
        return np.column_stack([self.terms, np.arange(len(self.y))[:, None] >= splits])

    def _fit(self, splits: list[int]) -> _Fit:
        basis = np.linalg.qr(self._design(splits))[0]
        residuals = self.y - basis @ (self.y @ basis)
        return _Fit(basis, residuals, residuals @ residuals + 1e-12 * len(residuals))

    def _best_cut(self, splits: list[int]) -> int:
        """Return the new split index that most reduces SSE, or 0; scored with cumulative sums."""
        fit = self._fit(splits)
        indices = np.arange(len(self.y))
        boundaries = np.array([0, *sorted(splits), len(indices)])
        segment = np.searchsorted(boundaries, indices, side="right")
        start = boundaries[segment - 1]
        end = boundaries[segment]
        spans = np.minimum(self.pos - self.pos[start], self.pos[end - 1] + 1 - self.pos)
        counts = np.minimum(indices - start, end - indices)
        is_valid = (counts >= MIN_VALUES) & (spans >= self.min_slots)
        suffix_sums = np.cumsum(
            np.column_stack([fit.residuals, fit.basis])[::-1], axis=0
        )[::-1]
        unexplained = len(indices) - indices - np.square(suffix_sums[:, 1:]).sum(axis=1)
        sse_reduction = np.where(
            is_valid & (unexplained > 1e-9), suffix_sums[:, 0] ** 2 / unexplained, -1
        )
        return int(sse_reduction.argmax())

    def _moved_to_best(self, splits: list[int]) -> list[int]:
        for _ in splits:
            splits = [*splits[1:], self._best_cut(splits[1:]) or splits[0]]
        return splits

    def _gain(self, splits: list[int], split: int) -> float:
        return (
            1
            - self._fit(splits).sse
            / self._fit([other for other in splits if other != split]).sse
        )

    def _evidence(self, splits: list[int], split: int) -> float:
        dof = self._freedom(splits)
        return -dof * np.log1p(-self._gain(splits, split)) if dof >= MIN_VALUES else 0.0

    def _freedom(self, splits: list[int]) -> int:
        return len(self.y) - self.terms.shape[1] - len(splits)

    def _deviances(self, splits: list[int]) -> np.ndarray:
        """Return the deviance with all shifts and without each, allowing a random-walk level.

        One Kalman filter per variance ratio in ``SPEEDS`` converts the regressors and values to
        independent innovations. Each model uses its maximum-likelihood ratio.
        """
        rows = np.column_stack([self._design(splits)[:, 1:], self.y])
        level = np.tile(rows[0], (len(SPEEDS), 1))
        level_variance = np.ones((len(SPEEDS), 1))
        innovations, variances = [], []
        for row, elapsed in zip(rows[1:], np.diff(self.pos)):
            variances.append(level_variance + SPEEDS[:, None] * elapsed + 1)
            innovations.append(row - level)
            level_variance = 1 - 1 / variances[-1]
            level = level + level_variance * innovations[-1]
        whitened = (np.array(innovations) / np.sqrt(variances)).swapaxes(0, 1)
        inverse = np.linalg.inv(
            whitened.mT @ whitened + 1e-12 * len(rows) * np.eye(rows.shape[1])
        )
        diagonal = inverse.diagonal(axis1=1, axis2=2)
        cross_terms = inverse[:, -1]
        reduced_sse = (
            1 / (diagonal[:, -1:] - cross_terms**2 / diagonal)[:, -1 - len(splits) : -1]
        )
        sse = np.column_stack([1 / diagonal[:, -1], reduced_sse])
        return np.fmin.reduce(
            self._freedom(splits) * np.log(sse) + np.log(variances).sum(axis=0)
        )

    def _shift(self, splits: list[int], split: int) -> float:
        """Return the size of a level shift in the original units, averaged over the season."""
        design = self._design(splits)
        n_phases = self.terms.shape[1] - 1
        coefs = np.linalg.lstsq(design, self.y)[0]
        shift = coefs[n_phases + 1 + splits.index(split)]
        if not self.as_ratio:
            return shift * self.unit
        level_after = np.exp(
            coefs[:n_phases] + design[split, n_phases:] @ coefs[n_phases:]
        ).mean()
        return -np.expm1(-shift) * level_after * self.unit


@F.arrow_udf(from_arrow_type(pa.list_(_STEP_TYPE)))
def find(
    pos: pa.Array, values: pa.Array, period: pa.Array, min_slots: pa.Array
) -> pa.Array:
    """Detect level shifts in each series, given as lists of its observed positions and values."""
    pos, values = Lists.from_arrow(pos.cast(pa.list_(pa.float64()))), Lists.from_arrow(
        values
    )
    settings = period[0].as_py(), min_slots[0].as_py()
    series = zip(
        *(np.split(lists.flat, lists.offsets[1:-1]) for lists in (pos, values))
    )
    with np.errstate(all="ignore"):
        shifts = [
            (
                _Series(positions.astype(int), y, *settings).steps()
                if len(y) >= 2 * MIN_VALUES
                else []
            )
            for positions, y in series
        ]
    return pa.array(shifts, pa.list_(_STEP_TYPE))
