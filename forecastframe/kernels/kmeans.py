"""Per-partition kernels for many k-means runs; centres are indexed by run, cluster and dimension.

Batches hold a list column of points and a column of hashes used as pseudorandom numbers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CANDIDATES_SCHEMA = "run LONG, bid DOUBLE, point ARRAY<DOUBLE>"
SUMS_SCHEMA = "cell LONG, value DOUBLE"


def bids(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's top-scoring candidate for each run's next centre (k-means++).

    The score (``bid``) is the squared distance to the nearest centre divided by an exponential
    draw, so the global maximum samples a point with probability proportional to squared distance.
    """
    runs = np.arange(len(centres))
    multipliers = np.random.default_rng(centres.shape[1]).integers(
        2**64, size=(2, len(runs)), dtype="u8"
    )
    for batch in batches:
        points = _to_point_matrix(batch)
        hashes = batch.column(1).to_numpy().view("u8")[:, None] * (multipliers[0] | 1)
        uniform = (
            (((hashes ^ hashes >> 32) * (multipliers[1] | 1)) >> 12) + 0.5
        ) / 2**52
        sampling_weights = (
            _squared_distances(points, centres).min(axis=2) if centres.size else 1
        )
        scores = sampling_weights / -np.log(uniform)
        best = scores.argmax(axis=0)
        yield pa.record_batch(
            {"run": runs, "bid": scores[best, runs], "point": list(points[best])}
        )


def sums(
    centres: np.ndarray, previous: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield flattened totals per run and cluster: points, reassigned points, cost and coordinates.

    In a run whose ``previous`` centres are NaN, every point counts as reassigned.
    """
    totals = np.zeros((*centres.shape[:2], 3 + centres.shape[2]))
    for batch in batches:
        points = _to_point_matrix(batch)
        costs = _squared_distances(points, centres)
        nearest = costs.argmin(axis=2)
        unchanged = nearest == _squared_distances(points, previous).argmin(axis=2)
        unchanged &= ~np.isnan(previous[:, 0, 0])
        membership = nearest[:, :, None] == np.arange(centres.shape[1])
        totals[:, :, 0] += membership.sum(axis=0)
        totals[:, :, 1] += (membership & ~unchanged[:, :, None]).sum(axis=0)
        totals[:, :, 2] += (membership * costs).sum(axis=0)
        totals[:, :, 3:] += np.tensordot(membership, points, (0, 0))
    yield pa.record_batch({"cell": np.arange(totals.size), "value": totals.ravel()})


def _to_point_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy().reshape(len(batch), -1)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    dims = range(points.shape[1])
    return sum(
        np.square(points[:, dim, None, None] - centres[:, :, dim]) for dim in dims
    )
