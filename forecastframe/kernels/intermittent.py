"""Separate smoothing of demand probability and size (TSB; Teunter, Syntetos and Babai 2011)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from forecastframe.kernels.batches import Lists, result_schema, to_struct

WEIGHTS = np.arange(11) / 10
# Series per grid search batch, sized to keep the state in the CPU cache.
SERIES_PER_BATCH = 256

_MODEL_SCHEMA = result_schema(
    ["alpha", "beta", "sse", "trade_chance", "trade_size"], lists=[]
)


def _fit_best_models(y: np.ndarray) -> np.ndarray:
    """Fit each column of ``y`` (0 means no demand) and return the ``_MODEL_SCHEMA`` fields."""
    demand_mask = y != 0
    weights = WEIGHTS[:, None]
    series = np.arange(y.shape[1])
    probability = np.tile(demand_mask.mean(axis=0), (len(WEIGHTS), 1))
    size = np.tile(y.sum(axis=0) / demand_mask.sum(axis=0), (len(WEIGHTS), 1))
    sse = np.zeros((len(WEIGHTS), len(WEIGHTS), len(series)))
    for value, has_demand in zip(y, demand_mask):
        sse += np.square(value - size[:, None] * probability)
        size = np.where(has_demand, weights * value + (1 - weights) * size, size)
        probability = weights * has_demand + (1 - weights) * probability
    alpha_idx, beta_idx = np.divmod(
        np.fmin(sse, np.inf).reshape(-1, len(series)).argmin(axis=0), len(WEIGHTS)
    )
    states = (
        sse[alpha_idx, beta_idx, series],
        probability[beta_idx, series],
        size[alpha_idx, series],
    )
    return np.stack([WEIGHTS[alpha_idx], WEIGHTS[beta_idx], *states])


@F.arrow_udf(_MODEL_SCHEMA)
def fit(pos: pa.Array, values: pa.Array, n_slots: pa.Array) -> pa.Array:
    """Grid search the lowest-SSE weights for each series, given only its slots with demand."""
    fields = []
    for start in range(0, len(pos), SERIES_PER_BATCH):
        demand = Lists.from_arrow(values.slice(start, SERIES_PER_BATCH))
        slots = pos.slice(start, SERIES_PER_BATCH).flatten().to_numpy()
        y = np.zeros((n_slots[0].as_py(), len(demand.lengths)))
        y[slots, np.repeat(np.arange(y.shape[1]), demand.lengths)] = demand.flat
        with np.errstate(all="ignore"):
            fields.append(_fit_best_models(y))
    return to_struct(**dict(zip(_MODEL_SCHEMA.names, np.hstack(fields))))
