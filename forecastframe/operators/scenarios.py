"""Quantiles of group forecast totals, estimated by bootstrapping residuals by time slot."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.functions import arrays
from forecastframe.functions.binding import evaluate_once
from forecastframe.models import HoltWinters
from forecastframe.operators import holt_winters
from forecastframe.workspace import materialize


def simulate_total_quantiles(
    series: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    model: HoltWinters,
    origin: int,
    horizon: int,
    quantiles: Mapping[str, float],
    n_scenarios: int = 20_000,
) -> DataFrame:
    """Return ``n_keys``, the ``expected`` horizon total and the named quantiles for each group.

    For each future slot, a scenario samples one historical slot after the first period and applies
    every series' centred one-step residual from that slot. This preserves cross-series correlation,
    and errors propagate through the model state. The model must be additive with fixed weights so
    that it is linear in its errors: a group then needs only the residual sums per slot, regardless
    of its number of series. The quantile rank error is about 0.5 / sqrt(``n_scenarios``).
    """
    require_at_least("horizon", horizon, 1)
    require_at_least("n_scenarios", n_scenarios, 1)
    if model.model_type.lower() != "additive" or model.weights is None:
        raise ValueError("scenarios need an additive model with given weights")
    impulse_response = _cumulative_impulse_response(model, origin, horizon)
    first_residual_pos = model.period
    probabilities = list(quantiles.values())

    def simulate_group(residuals: pa.StructArray) -> np.ndarray:
        last_pos, pos, error = (field.to_numpy() for field in residuals.flatten())
        shocks = np.zeros(origin + 1)
        totals = np.zeros(n_scenarios)
        for slot in range(last_pos.min() + 1, len(impulse_response)):
            shocks[pos[last_pos == slot - 1]] += error[last_pos == slot - 1]
            sampled_pos = np.random.default_rng(slot).integers(
                first_residual_pos, origin + 1, n_scenarios
            )
            totals += impulse_response[slot] * shocks[sampled_pos]
        return np.quantile(totals, probabilities)

    @F.arrow_udf("ARRAY<DOUBLE>")
    def simulate_offsets(groups: pa.Array) -> pa.Array:
        return pa.array([simulate_group(residuals.values) for residuals in groups])

    last_pos = F.expr("first_pos + size(vals) - 1 AS last_pos")
    with_last_pos = series.select(*keys, *group_cols, "first_pos", "vals", last_pos)
    eligible = materialize(
        model.with_settings(with_last_pos.filter(f"last_pos <= {origin}")), "series"
    )
    paths = model.with_path(model.fit(eligible), horizon, origin).filter(
        "path IS NOT NULL"
    )
    expected = paths.groupBy(*group_cols).agg(
        F.count("*").alias("n_keys"), F.expr(f"sum({arrays.total('path')}) AS expected")
    )
    components = holt_winters.compute_components(eligible).filter("fitted IS NOT NULL")
    error = F.expr("value - fitted")
    centred = components.withColumn(
        "error", error - F.avg(error).over(Window.partitionBy(*keys))
    )
    slot_sums = centred.groupBy(*group_cols, "last_pos", "pos").agg(
        F.sum("error").alias("error")
    )
    # The size of each group's collected array is bounded by the time index.
    residuals = slot_sums.groupBy(*group_cols).agg(
        F.expr("collect_list(struct(last_pos, pos, error)) AS cells")
    )
    simulated = evaluate_once(
        expected.join(residuals, list(group_cols)), off=simulate_offsets("cells")
    )
    quantile_cols = (
        F.expr(f"expected + off[{i}]").alias(name) for i, name in enumerate(quantiles)
    )
    return simulated.select(*group_cols, "n_keys", "expected", *quantile_cols)


def _cumulative_impulse_response(
    model: HoltWinters, origin: int, horizon: int
) -> np.ndarray:
    """Return the effect of a unit error at each position on the horizon total."""
    alpha, beta, gamma = model.weights
    lags = (
        np.arange(origin + 1, origin + horizon + 1)
        - np.arange(origin + horizon + 1)[:, None]
    )
    response = alpha * (1 + lags * beta) + gamma * (1 - alpha) * (
        lags % model.period == 0
    )
    return np.where(lags > 0, response, lags == 0).sum(axis=1)
