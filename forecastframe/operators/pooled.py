"""Pooled (global) models trained across all series.

Training reduces the data to normal equations in a single aggregation, so only a few dozen
numbers are collected to the driver.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastframe.arguments import require_at_least
from forecastframe.functions import arrays
from forecastframe.functions.binding import evaluate_once
from forecastframe.operators.balance import salted_left_join
from forecastframe.operators.evaluation import hold_out
from forecastframe.operators.horizon import explode_forecast_paths
from forecastframe.workspace import materialize

# Half-lives, in slots, of the exponentially weighted levels used by the global model.
HALF_LIVES = (4, 14, 60)
# Prior strength: with this many values, a series' seasonal factor weighs as much as its group's.
PRIOR_VALUES = 6


def fit_pooled_autoregression(
    series: DataFrame, keys: Sequence[str], order: int
) -> DataFrame:
    """Fit one autoregression to all series, each scaled by its mean; return ARIMA model rows.

    Uses the minimum-norm solution if the coefficients are not unique. Each series must have no
    gaps, be longer than ``order`` and have a nonzero mean.
    """
    require_at_least("order", order, 1)
    scaled = series.select(
        *keys, "first_pos", "vals", F.expr(f"{arrays.mean('vals')} AS scale")
    )
    scaled = materialize(scaled, "series")
    examples = scaled.selectExpr(
        "*", f"explode(sequence({order}, size(vals) - 1)) AS t"
    )
    lags = [f"vals[t - {lag}] / scale" for lag in range(1, order + 1)]
    gram, moments = _build_normal_equations(examples, ["1D", *lags], "vals[t] / scale")
    constant, *ar = (
        np.linalg.pinv(gram, rcond=1e-12, hermitian=True) @ moments
    ).tolist()
    return scaled.select(
        *keys,
        F.lit("ok").alias("status"),
        F.lit(0).alias("d"),
        (F.col("scale") * constant).alias("intercept"),
        F.lit(ar).alias("ar"),
        F.expr("array_repeat(0D, 0) AS ma"),
        F.expr("first_pos + size(vals) - 1 AS last_pos"),
        F.expr(f"reverse({arrays.take_last('vals', order)}) AS last_values"),
        F.expr("array_repeat(0D, 0) AS last_residuals"),
    )


def forecast_with_global_model(
    points: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    period: int,
    horizon: int,
    origin: int,
    n_backtests: int = 2,
) -> DataFrame:
    """Forecast every series with a value by ``origin``, including short, sparse or negative ones.

    Each series gets seasonal factors shrunk towards those of its group, and deseasonalized
    levels with short and long half-lives. A single regression over all series, trained on
    ``n_backtests`` earlier horizons, learns the feature weights. Nothing is interpolated, and
    values after ``origin`` are never used.
    """
    require_at_least("period", period, 1)
    origins = [origin - horizon * fold for fold in range(n_backtests + 1)]
    summaries = _summarize_phases(
        hold_out(points, origins, horizon), [*keys, *group_keys], period
    )
    dataset = _with_features(materialize(summaries, "phases"), keys, group_keys, period)
    features = [f"levels[{i}] * factors[phase]" for i in range(len(HALF_LIVES))]
    features.append("levels[1] * group_factors[phase]")

    examples = dataset.filter(f"origin < {origin} AND scale > 0").selectExpr(
        "*", "inline(phases)"
    )
    gram, moments = _build_normal_equations(
        examples.filter("actual IS NOT NULL"),
        [f"{feature} / scale" for feature in features],
        "actual / scale",
    )
    # A small ridge penalty towards the simple mean of the levels stabilizes tiny training sets.
    prior = np.append(np.full(len(HALF_LIVES), 1 / len(HALF_LIVES)), 0)
    weights = np.linalg.solve(gram + np.eye(len(features)), moments + prior).tolist()
    prediction = " + ".join(
        f"{weight}D * {feature}" for weight, feature in zip(weights, features)
    )
    phases = (
        f"transform(sequence(origin + 1, origin + {horizon}), pos -> pos % {period})"
    )
    paths = evaluate_once(
        dataset.filter(f"origin = {origin}"),
        path=f"transform({phases}, phase -> {prediction})",
    )
    return explode_forecast_paths(paths, origin).select(
        *keys, "step", "pos", "forecast"
    )


def _summarize_phases(splits: DataFrame, keys: Sequence[str], period: int) -> DataFrame:
    """Compute ``scale`` and per-phase aggregates of history and actuals per series and origin.

    Values are first clipped to one interdecile range beyond the history's first and ninth deciles.
    """
    ranked = evaluate_once(
        splits.filter("size(points) > 0"), ranked="sort_array(points.value)"
    )
    deciles = evaluate_once(
        ranked,
        low="ranked[int(size(ranked) / 10)]",
        high="ranked[size(ranked) - 1 - int(size(ranked) / 10)]",
    )
    slots = deciles.selectExpr("*", "inline(concat(points, actuals))").withColumn(
        "value", F.expr("least(greatest(value, 2 * low - high), 2 * high - low)")
    )
    history_filter = "FILTER (WHERE pos <= origin)"
    decays = [f"pow(0.5D, (origin - pos) / {half_life})" for half_life in HALF_LIVES]
    summary = f"""struct(
        count(*) {history_filter} AS n,
        sum(abs(value)) {history_filter} AS magnitude,
        array({", ".join(f"sum({decay}) {history_filter}" for decay in decays)}) AS decayed_n,
        array({", ".join(f"sum({decay} * value) {history_filter}" for decay in decays)}) AS decayed_total,
        avg(value) FILTER (WHERE pos > origin) AS actual,
        phase)"""
    return (
        slots.withColumn("phase", F.expr(f"pos % {period}"))
        .groupBy(*keys, "origin", "phase")
        .agg(F.expr(summary).alias("summary"))
        .groupBy(*keys, "origin")
        .agg(
            F.expr("collect_list(summary) AS phases"),
            F.expr("try_divide(sum(summary.magnitude), sum(summary.n)) AS scale"),
        )
        .filter("scale IS NOT NULL")
    )


def _with_features(
    summaries: DataFrame, keys: Sequence[str], group_keys: Sequence[str], period: int
) -> DataFrame:
    """Add per-phase ``group_factors`` and ``factors``, and a deseasonalized level per half-life."""
    join_keys = [*group_keys, "origin"]
    profiles = (
        summaries.filter("scale > 0")
        .select(*join_keys, "scale", F.inline("phases"))
        .groupBy(*join_keys, "phase")
        .agg(F.expr("try_divide(sum(magnitude / scale), sum(n)) AS factor"))
        .groupBy(*join_keys)
        .agg(F.expr("map_from_entries(collect_list(struct(phase, factor))) AS profile"))
    )

    def sum_phases(term: str) -> str:
        return arrays.total(f"transform(phases, own -> coalesce({term}, 0D))")

    scaled_total = sum_phases(
        "if(own.phase = phase, try_divide(own.magnitude, scale), 0D)"
    )
    count = sum_phases("if(own.phase = phase, own.n, 0)")
    factors = f"""transform(group_factors, (shared, phase) ->
        ({scaled_total} + {PRIOR_VALUES} * shared) / ({count} + {PRIOR_VALUES}))"""
    levels = [
        f"""coalesce(try_divide({sum_phases(f"own.decayed_total[{i}]")},
                                {sum_phases(f"own.decayed_n[{i}] * factors[own.phase]")}), 0D)"""
        for i in range(len(HALF_LIVES))
    ]
    priors = (
        f"transform(sequence(0, {period - 1}), phase -> coalesce(profile[phase], 1D))"
    )
    df = evaluate_once(
        salted_left_join(summaries, profiles, join_keys, keys), group_factors=priors
    )
    return evaluate_once(
        evaluate_once(df, factors=factors), levels=f"array({', '.join(levels)})"
    )


def _build_normal_equations(
    examples: DataFrame, features: Sequence[str], target: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``X'X`` and ``X'y`` for the SQL expressions ``features`` (X) and ``target`` (y)."""
    columns = [f"{sql} AS x{i}" for i, sql in enumerate([*features, target])]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    sums = examples.selectExpr(*columns).selectExpr(
        *(f"sum(x{i} * x{j})" for i, j in pairs)
    )
    products = np.zeros((len(columns), len(columns)))
    for (i, j), total in zip(pairs, sums.first()):
        products[i, j] = products[j, i] = total or 0
    return products[:-1, :-1], products[:-1, -1]
