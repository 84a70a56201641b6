"""Holt-Winters triple exponential smoothing on a table of series.

Settings are columns, so they can differ by row: ``model_type`` (additive or multiplicative,
case-insensitive), ``period`` and, unless they are to be fitted, ``alpha``, ``beta`` and ``gamma``.

A model row adds ``status``, ``sse``, ``n_errors`` and the final state: ``last_pos``,
``last_value``, ``level``, ``trend`` and ``season``, where ``season[pos % period]`` applies to
position ``pos``. This is enough to forecast without the history. An invalid row never fails the
job; it gets a status other than ``ok`` and a null state.

With fixed weights, smoothing can resume from the state returned by ``get_checkpoints``; see
``resume_from_checkpoint``.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecastframe.functions import arrays
from forecastframe.functions.binding import evaluate_once
from forecastframe.kernels import smoothing
from forecastframe.kernels.least_squares import MAX_STEPS
from forecastframe.operators import reshape
from forecastframe.operators.horizon import (
    PerSeries,
    can_forecast,
    explode_forecast_paths,
)

MODEL_TYPES = ("additive", "multiplicative")
WEIGHT_COLUMNS = ("alpha", "beta", "gamma")
STATE_COLUMNS = ("last_pos", "last_value", "level", "trend", "season")
REPORT_COLUMNS = (*WEIGHT_COLUMNS, "sse")
MODEL_COLUMNS = (
    *("status", "model_type", "period"),
    *(*REPORT_COLUMNS, "n_errors", "converged"),
    *STATE_COLUMNS,
)
CHECKPOINT_TYPE = """STRUCT<
    level: DOUBLE, trend: DOUBLE, season: ARRAY<DOUBLE>, sse: DOUBLE, n_errors: INT>"""
_CHECKPOINT = "struct(level, trend, season, sse, n_errors)"
# Conventional initial smoothing weights for level, trend and season.
STANDARD_WEIGHTS = (0.3, 0.1, 0.1)

VALID_MODEL_TYPE = rf"model_type RLIKE r'(?i)\A({'|'.join(MODEL_TYPES)})\z'"
_MULTIPLICATIVE = "(model_type RLIKE '(?i)multiplicative')"
_VALID_WEIGHTS = " AND ".join(f"{name} >= 0 AND {name} <= 1" for name in WEIGHT_COLUMNS)


def validate_series(series: DataFrame, given_weights: bool = False) -> DataFrame:
    """Add ``status``: ``ok``, or the first reason why the row cannot be modelled."""
    status = f"""CASE
        WHEN ({VALID_MODEL_TYPE}) IS NOT TRUE THEN 'bad_model_type'
        WHEN (period >= 1) IS NOT TRUE THEN 'bad_period'
        WHEN ({_VALID_WEIGHTS if given_weights else "true"}) IS NOT TRUE THEN 'bad_weights'
        WHEN (size(vals) >= if({earlier(series)} IS NULL, 2L * period, 1)) IS NOT TRUE
            THEN 'too_short'
        WHEN NOT {arrays.all_finite("vals")} THEN 'has_gaps'
        WHEN {_MULTIPLICATIVE} AND array_min(vals) <= 0 THEN 'non_positive'
        ELSE 'ok' END"""
    return evaluate_once(series, status=status)


def apply_smoothing(series: DataFrame) -> DataFrame:
    """Smooth each series using its weight columns and return its model row."""
    kernel_result = smoothing.smooth(
        *_kernel_inputs(), F.array(*WEIGHT_COLUMNS), _start(series)
    )
    return _to_models(validate_series(series, given_weights=True), kernel_result)


def fit(
    series: DataFrame, refine: bool = True, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Fit each series' weights in [0, 1] to minimize ``sse`` and return its model row.

    Runs a grid search over {0, 0.1, ..., 1}^3, breaking ties by the smallest weights. With
    ``refine``, it then descends from the best grid point to the nearest local minimum. If the
    descent hits the ``max_steps`` limit first, ``converged`` is false.
    """
    kernel_result = smoothing.fit(*_kernel_inputs(), F.lit(refine), F.lit(max_steps))
    return _to_models(validate_series(series), kernel_result)


def fit_group_weights(series: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Grid-search one set of weights per group and return ``n_keys``, the weights and ``loss``.

    The loss is the mean of each series' ``sse`` normalized by its own sum of squares, so large
    series do not dominate small ones. Series are scored within their partitions and only partial
    sums per candidate are shuffled, regardless of group size.
    """
    scored = evaluate_once(
        validate_series(series).filter("status = 'ok'"),
        errors=smoothing.grid_errors(*_kernel_inputs()),
        scale="aggregate(slice(vals, period + 1, size(vals)), 1D, (total, y) -> total + y * y)",
    )
    losses = (
        scored.select(
            *group_keys, "scale", F.posexplode("errors").alias("candidate", "sse")
        )
        .groupBy(*group_keys, "candidate")
        .agg(F.expr("avg(sse / scale) AS loss"), F.expr("count(*) AS n_keys"))
    )
    best = losses.groupBy(*group_keys).agg(
        F.expr("min(struct(loss, candidate, n_keys)) AS best")
    )
    grid = F.from_json(
        F.lit(json.dumps(smoothing.GRID.tolist())), "array<array<double>>"
    )
    best_weights = grid[F.col("best.candidate")]
    weight_cols = [best_weights[i].alias(name) for i, name in enumerate(WEIGHT_COLUMNS)]
    return best.select(*group_keys, "best.n_keys", *weight_cols, "best.loss")


def compute_components(series: DataFrame, **extra_arrays: str) -> DataFrame:
    """Return ``value``, ``fitted``, ``level``, ``trend`` and ``season`` per ``pos``.

    Only valid series are included. ``fitted`` is the one-step-ahead prediction and starts after
    the first period; level and trend start one step earlier. Each keyword argument adds a column
    from a SQL array expression aligned with ``vals``.
    """
    valid_series = validate_series(series, given_weights=True).filter("status = 'ok'")
    kernel_result = smoothing.trace(
        *_kernel_inputs(), F.array(*WEIGHT_COLUMNS), _start(series)
    )
    component_exprs = {
        name: f"_run.{name}" for name in ("fitted", "level", "trend", "season")
    }
    array_exprs = {"value": "vals", **component_exprs, **extra_arrays}
    array_cols = [F.expr(sql).alias(name) for name, sql in array_exprs.items()]
    steps = (
        evaluate_once(valid_series, _run=kernel_result)
        .filter("_run.finite")
        .select("*", F.posexplode(F.arrays_zip(*array_cols)).alias("_offset", "_step"))
    )
    passthrough_cols = [f"`{name}`" for name in series.columns if name != "vals"]
    return steps.select(
        *passthrough_cols, F.expr("first_pos + _offset AS pos"), "_step.*"
    )


def update_models(models: DataFrame) -> DataFrame:
    """Incrementally update model rows from the ``points`` joined to them, without their history.

    Points up to ``last_pos`` are ignored, so the update is idempotent. Gaps are interpolated
    starting from ``last_value``. Only models that received new points are returned.
    """
    points_sql = """concat(array(struct(last_pos AS pos, last_value AS value)),
                        filter(points, point -> point.pos > last_pos))"""
    pending = evaluate_once(
        models.filter("status = 'ok'"), points=points_sql, earlier=_CHECKPOINT
    )
    return apply_smoothing(
        resume_from_checkpoint(pending.filter("size(points) > 1"))
    ).drop("earlier")


def get_checkpoints(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each valid model's keys, last position (``since``) and state (``earlier``)."""
    valid = models.filter("status = 'ok'")
    return valid.select(
        *keys, F.expr("last_pos AS since"), F.expr(f"{_CHECKPOINT} AS earlier")
    )


def resume_from_checkpoint(points: DataFrame) -> DataFrame:
    """Convert ``points`` to series that resume from the checkpoint in ``earlier``.

    The result can be passed to ``apply_smoothing`` or ``compute_components``. If the checkpoint
    is not null, the first point must be the last one already processed, and is skipped.
    """
    skip = "int(earlier IS NOT NULL)"
    trimmed = {
        "first_pos": f"first_pos + {skip}",
        "vals": f"slice(vals, 1 + {skip}, size(vals))",
    }
    return evaluate_once(reshape.to_series(points), **trimmed)


def earlier(series: DataFrame) -> str:
    """Return SQL for the checkpoint each series resumes from, which is null if it has none."""
    return (
        "earlier" if "earlier" in series.columns else f"CAST(NULL AS {CHECKPOINT_TYPE})"
    )


def with_path(
    models: DataFrame, horizon: PerSeries, origin: PerSeries = "last_pos"
) -> DataFrame:
    """Add ``path``: forecasts for the ``horizon`` positions after ``origin``.

    The path is null unless ``status`` is ``ok``. A series that ends before ``origin`` is
    extrapolated across the gap. No damping or clipping is applied.
    """
    line = "(level + (pos - last_pos) * trend)"
    season = "season[pmod(pos, period)]"
    positions = f"sequence({origin} + 1, {origin} + {horizon})"
    path = f"""CASE WHEN ({can_forecast(horizon, origin)}) IS NOT TRUE THEN NULL
                    WHEN {_MULTIPLICATIVE} THEN transform({positions}, pos -> {line} * {season})
                    ELSE transform({positions}, pos -> {line} + {season}) END"""
    return evaluate_once(models, path=path)


def forecast(
    models: DataFrame, horizon: PerSeries, origin: PerSeries = "last_pos"
) -> DataFrame:
    """Explode the ``with_path`` result into one row per ``step``, with ``pos`` and ``forecast``."""
    return explode_forecast_paths(with_path(models, horizon, origin), origin)


def with_prediction_interval(forecasts: DataFrame, z_score: float = 1.96) -> DataFrame:
    """Add ``lower_bound`` and ``upper_bound`` to the forecasts of additive models.

    An error has weight ``alpha * (1 + j * beta)`` after j steps, plus ``gamma * (1 - alpha)`` when
    j is a multiple of the period. The squared weights are summed in closed form (Hyndman et al.
    2008). Multiplicative models have no such closed form, so their bounds are null.
    """
    j = "double(pos - last_pos - 1)"
    cycles = "((pos - last_pos - 1) DIV period)"
    seasonal = "(gamma * (1 - alpha))"
    var_factor = f"""1
        + alpha * alpha * {j} * (1 + beta * ({j} + 1) * (1 + beta * (2 * {j} + 1) / 6))
        + {seasonal} * {cycles} * ({seasonal} + alpha * (2 + beta * period * ({cycles} + 1)))"""
    margin = (
        F.expr(f"if({_MULTIPLICATIVE}, NULL, sqrt(sse / n_errors * ({var_factor})))")
        * z_score
    )
    mean = F.col("forecast")
    return forecasts.withColumns(
        {"lower_bound": mean - margin, "upper_bound": mean + margin}
    )


def _kernel_inputs() -> list[Column]:
    return [
        F.expr("if(status = 'ok', vals, NULL)"),
        F.expr(_MULTIPLICATIVE),
        F.col("period"),
    ]


def _start(series: DataFrame) -> Column:
    state = earlier(series)
    season = arrays.rotate(f"{state}.season", "first_pos")
    return F.expr(f"concat(array({state}.level, {state}.trend), {season})")


def _to_models(validated: DataFrame, kernel_result: Column) -> DataFrame:
    results = {
        name: f"_run.{name}"
        for name in (*WEIGHT_COLUMNS, "level", "trend", "converged")
    }
    results |= {
        "season": arrays.rotate("_run.season", "-first_pos"),
        "sse": f"coalesce({earlier(validated)}.sse, 0) + _run.sse",
        "n_errors": f"coalesce({earlier(validated)}.n_errors, -period) + size(vals)",
        "last_value": "element_at(vals, -1)",
    }
    return evaluate_once(
        evaluate_once(validated, _run=kernel_result),
        status="if(status = 'ok' AND _run.sse IS NULL, 'no_fit', status)",
        last_pos="first_pos + size(vals) - 1",
        **{name: f"if(_run.sse IS NULL, NULL, {sql})" for name, sql in results.items()},
    ).drop("_run")
